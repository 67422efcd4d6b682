"""Row images: JSON after-images to typed rows and back.

Images come from three database dialects and differ in key order, spacing,
time format (space or ``T``, offset or ``Z``, six or seven fraction digits)
and booleans for counts.  Every field is first read as text and then cast by
the table's declared type, so a value that cannot be read is seen as such
(``bad``) instead of silently becoming null.  Unknown fields are ignored and
missing ones are null.  Images are compared by parsed value, never as text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..specs import TableSpec

# Writes times in UTC to the microsecond and keeps null fields.
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def is_json_object(text: Column) -> Column:
    """True when the text parses as a JSON object."""
    return F.json_object_keys(text).isNotNull()


def text_fields(row_data: Column, spec: TableSpec) -> Column:
    """The image parsed once into a struct of each column's value text."""
    return F.from_json(row_data, T.StructType([T.StructField(c.name, T.StringType()) for c in spec.columns]))


def decode(row_data: Column, spec: TableSpec, raw: Column | None = None) -> dict[str, Column]:
    """Column expressions for a decoded image.

    Returns ``{column: typed value}`` plus ``"_bad"`` (a present field could not
    be read as its type) and ``"_object"`` (the text is a JSON object).  Pass
    ``raw``, a column already holding ``text_fields``, so that the text is
    parsed once per row rather than once per field.
    """
    raw = text_fields(row_data, spec) if raw is None else raw
    out: dict[str, Column] = {}
    bad = F.lit(False)
    for c in spec.columns:
        txt = raw[c.name]
        typed = _cast_field(txt, c.dtype)
        out[c.name] = typed
        bad = bad | (txt.isNotNull() & typed.isNull())
    out["_bad"] = bad
    out["_object"] = is_json_object(row_data)
    return out


def typed_row(row_data: Column, spec: TableSpec) -> Column:
    """The image as a struct of typed columns; what is missing or cannot be read is null."""
    fields = decode(row_data, spec)
    return F.struct(*[fields[c].alias(c) for c in spec.column_names])


def _cast_field(txt: Column, dtype: T.DataType) -> Column:
    """Cast JSON value text to a declared type; null when it cannot be read.
    Counts accept ``true``/``false`` (1/0) and whole numbers written with a
    fraction (``48.0``)."""
    if isinstance(dtype, T.StringType):
        return txt
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        name = dtype.simpleString()
        low = F.lower(F.trim(txt))
        as_dec = txt.try_cast("decimal(38,6)")
        return (
            F.when(low == "true", F.lit(1).cast(name))
            .when(low == "false", F.lit(0).cast(name))
            .when(as_dec == F.floor(as_dec), as_dec.try_cast(name))
        )
    if isinstance(dtype, T.DecimalType):
        return txt.try_cast(dtype)
    if isinstance(dtype, T.TimestampType):
        return txt.try_cast(T.TimestampType())
    raise TypeError(f"unsupported column type {dtype}")


def encode(spec: TableSpec, cols: dict[str, Column] | None = None) -> Column:
    """JSON text of a row with exactly the table's columns, nulls included."""
    cols = cols or {}
    fields = [cols.get(c.name, F.col(c.name)).cast(c.dtype).alias(c.name) for c in spec.columns]
    return F.to_json(F.struct(*fields), JSON_OPTIONS)


def effective_version(v: Column) -> Column:
    """Versions are compared with a missing or zero version counted as 1."""
    return F.when(F.coalesce(v, F.lit(0)) == 0, F.lit(1)).otherwise(v)
