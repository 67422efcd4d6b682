"""Gapless numbering without funnelling a whole group through one task.

``row_number()`` over ``partitionBy(group)`` sends every row of a group to a
single task; a group (one source replica, say) can hold a third of all rows.
Instead rows are cut into ordered buckets of a numeric order key, numbered
inside each bucket, and shifted by the running count of the earlier buckets of
their group.  Only the small table of bucket counts is scanned in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = 1 << 16


def number_within(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    bucket: Column,
    name: str = "position",
) -> DataFrame:
    """Add ``name`` = 1, 2, ... per ``group`` in ``order``.

    ``bucket`` must be a number, or a struct of numbers, that never decreases along
    ``order`` within a group (for example ``change_id div 65536``), so that whole buckets are in
    order; the order itself only has to be total inside a bucket.
    """
    group = list(group)
    tmp = df.withColumn("_bucket", bucket)
    w_in = Window.partitionBy(*group, "_bucket").orderBy(*order)
    local = tmp.withColumn("_rn", F.row_number().over(w_in))
    counts = tmp.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w_cum = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, "_bucket", F.coalesce(F.sum("_n").over(w_cum), F.lit(0)).alias("_off"))
    keys = group + ["_bucket"]
    joined = local.join(offsets, [local[k].eqNullSafe(offsets[k]) for k in keys])
    out_cols = [local[c] for c in df.columns]
    return joined.select(*out_cols, (local["_rn"] + offsets["_off"]).cast("long").alias(name))


def ids_above(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    bucket: Column,
    base: DataFrame,
    base_col: str,
    name: str,
) -> DataFrame:
    """Ids ``base + position`` per group, where ``base`` holds the current
    maximum per group (missing groups start from 0)."""
    numbered = number_within(df, group, order, bucket, "_pos")
    cond = [numbered[g].eqNullSafe(base[g]) for g in group]
    out = numbered.join(base, cond, "left")
    keep = [numbered[c] for c in df.columns]
    return out.select(*keep, (F.coalesce(base[base_col], F.lit(0)) + numbered["_pos"]).cast("long").alias(name))
