"""Global row positions for an arbitrary sort order.

The rows are range-partitioned and sorted, each row gets its partition and
its index inside it, and positions are the index plus the row count of all
earlier partitions (a table with one row per partition).  The sorted frame is
checkpointed first so that both uses see the same partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root


def ordered_positions(df: DataFrame, order: Sequence[Column | str], name: str = "position") -> DataFrame:
    checkpoint_root(df.sparkSession)
    sorted_rows = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint()
    )
    counts = sorted_rows.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    offsets = counts.select("_pid", "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    out = sorted_rows.join(F.broadcast(offsets), "_pid")
    return out.select(
        *[out[c] for c in df.columns],
        (F.col("_off") + F.col("_mono") - F.col("_first") + 1).cast("long").alias(name),
    )
