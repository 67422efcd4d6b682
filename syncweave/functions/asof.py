"""As-of joins: for each row the newest fact that came before it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# No window holds more than this many steps of one key, however often the key changed.
SPAN = 1 << 16


def latest_below(rows: DataFrame, facts: DataFrame, keys: Sequence[str], at: str, value: str, span: int = SPAN) -> DataFrame:
    """``rows`` with ``value`` from the fact of the same keys whose whole number ``at``
    is the greatest below the row's own; null where there is none.

    A key with a large share of all facts is searched in pieces of ``span`` steps;
    what held before a piece comes from one row per piece.  Of facts with equal
    keys and ``at`` any one is taken.
    """
    piece = [*keys, "_piece"]
    both = rows.withColumn("_row", F.lit(True)).unionByName(
        facts.dropna(subset=list(keys)).select(*keys, at, value).withColumn("_row", F.lit(False)), allowMissingColumns=True
    ).withColumn("_piece", F.floor(F.col(at) / span))
    pieces = both.groupBy(*piece).agg(F.max_by(value, F.when(~F.col("_row"), F.col(at))).alias("_last"))
    earlier = Window.partitionBy(*keys).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    before = pieces.select(*piece, F.last("_last", ignorenulls=True).over(earlier).alias("_before"))
    # At equal steps the rows come first, so they do not see the fact.
    inside = Window.partitionBy(*piece).orderBy(at, F.col("_row").desc()).rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("_inside", F.last(value, ignorenulls=True).over(inside)).filter("_row")
    return found.join(before, piece, "left").select(*rows.columns, F.coalesce("_inside", "_before").alias(value))
