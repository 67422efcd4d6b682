"""Three-way merge of open conflicts."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import specs
from ..functions.asof import latest_below
from ..functions.images import JSON_OPTIONS, effective_version, is_json_object, typed_row


def merge_conflicts(conflicts: DataFrame, change_log: DataFrame) -> DataFrame:
    """What each open conflict comes to when both edits are merged from their last
    common version, the newest logged one below both.

    ``outcome`` is unreadable (an image is no JSON object), equal (no value
    differs), no_ancestor (no common version is logged, or sources logged different
    values under it), clash (both sides changed a column, or the merge would clear
    one, which an override cannot do) or merged.  ``row_override`` is ready for a
    custom decision: the merged values that the source image lacks.  ``fields``
    names the columns that an administrator has to decide.
    """
    disputed = conflicts.filter(F.col("status") == "OPEN")
    return reduce(DataFrame.unionByName, [_merged(disputed, change_log, s) for s in specs.SYNCED])


def _merged(disputed: DataFrame, change_log: DataFrame, spec: specs.TableSpec) -> DataFrame:
    names = sorted(spec.value_names)
    of_table = F.col("table_name") == spec.name
    sides = disputed.filter(of_table).select(
        "conflict_id", "pk_value",
        (is_json_object(F.col("source_row_data")) & is_json_object(F.col("target_row_data"))).alias("readable"),
        typed_row(F.col("source_row_data"), spec).alias("s"), typed_row(F.col("target_row_data"), spec).alias("t"),
    ).withColumn("version", F.least(effective_version(F.col("s.row_version")), effective_version(F.col("t.row_version"))))

    logged = change_log.filter(of_table & F.col("op_type").isin("I", "U") & is_json_object(F.col("row_data"))).join(
        disputed.filter(of_table).select("pk_value").distinct(), "pk_value", "left_semi"
    ).select("pk_value", typed_row(F.col("row_data"), spec).alias("v"))
    values = F.struct(*[F.col(f"v.{c}") for c in names])
    versions = logged.groupBy("pk_value", effective_version(F.col("v.row_version")).alias("version")).agg(
        F.struct(F.min(values).eqNullSafe(F.max(values)).alias("agreed"), F.max(values).alias("v")).alias("ancestor"))
    joined = latest_below(sides, versions, ["pk_value"], "version", "ancestor")

    differ, clash, override = {}, {}, []
    for c in names:
        s, t, a = F.col(f"s.{c}"), F.col(f"t.{c}"), F.col(f"ancestor.v.{c}")
        differ[c] = ~s.eqNullSafe(t)
        take_target = differ[c] & s.eqNullSafe(a)
        clash[c] = (differ[c] & ~s.eqNullSafe(a) & ~t.eqNullSafe(a)) | (take_target & t.isNull())
        override.append(F.when(take_target, t).alias(c))
    outcome = (
        F.when(~F.col("readable"), "unreadable")
        .when(~reduce(or_, differ.values()), "equal")
        .when(~F.coalesce(F.col("ancestor.agreed"), F.lit(False)), "no_ancestor")
        .when(reduce(or_, clash.values()), "clash")
        .otherwise("merged")
    )

    def listed(columns):
        return F.array_compact(F.array(*[F.when(hit, F.lit(c)) for c, hit in columns.items()]))

    return joined.withColumn("outcome", outcome).select(
        "conflict_id", "outcome",
        # Columns that keep the source's value are null here and left out of the text.
        F.when(F.col("outcome") == "equal", F.lit("{}")).when(F.col("outcome") == "merged", F.to_json(
            F.struct(*override), {"timestampFormat": JSON_OPTIONS["timestampFormat"]})).alias("row_override"),
        F.when(F.col("outcome") == "clash", listed(clash)).when(F.col("outcome") == "no_ancestor", listed(differ))
        .otherwise(F.array().cast("array<string>")).alias("fields"))
