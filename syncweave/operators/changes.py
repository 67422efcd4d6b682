"""Change-log basics: distinct changes, the pending batch and routing.

A change is identified by ``(source_db, change_id)``; an export retried can
repeat a row exactly, so every consumer starts from ``distinct_changes``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.sequence import BUCKET, number_within

def distinct_changes(change_log: DataFrame) -> DataFrame:
    """One row per ``(source_db, change_id)``; repeated copies are identical."""
    return change_log.dropDuplicates(["source_db", "change_id"])


def pending(change_log: DataFrame) -> DataFrame:
    return distinct_changes(change_log.filter(F.col("processed") == 0))


def pending_changes(change_log: DataFrame, batch: int = 100) -> DataFrame:
    """The first ``batch`` pending changes of each source by ``change_id`` (0 = all)."""
    p = pending(change_log)
    if batch and batch > 0:
        # row_number with a bound becomes a per-partition group limit before the
        # shuffle, so a source's whole backlog never meets in one task.
        w = Window.partitionBy("source_db").orderBy("change_id")
        p = p.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= batch)
    else:
        p = number_within(p, ["source_db"], ["change_id"], F.floor(F.col("change_id") / BUCKET))
    return p.select(
        "source_db", "change_id", F.col("position").cast("int").alias("position"), "table_name", "pk_value",
        "op_type", "row_data", "created_at",
    )


def route(changes: DataFrame, replicas: Sequence[tuple[str, int]], source_col: str = "source_db") -> DataFrame:
    """One row per change and target replica other than its source.

    The replica list is a short literal array, so routing is a generator over
    each row rather than a join.  A source outside the list goes everywhere.
    """
    targets = F.array(*[F.struct(F.lit(r).alias("target_db"), F.lit(k).alias("target_rank")) for r, k in replicas])
    routed = changes.withColumn("_t", F.explode(F.filter(targets, lambda t: t["target_db"] != F.col(source_col))))
    return routed.withColumn("target_db", F.col("_t.target_db")).withColumn(
        "target_rank", F.col("_t.target_rank").cast("int")
    ).drop("_t")


def fan_out(change_log: DataFrame, replicas: Sequence[tuple[str, int]]) -> DataFrame:
    """Every pending change routed to each replica except its source."""
    return route(pending(change_log).select("source_db", "change_id"), replicas).select(
        "source_db", "change_id", "target_db", "target_rank"
    )


def to_archive(change_log: DataFrame, now, keep_days: int = 30) -> DataFrame:
    """Every change once, with ``archived``: it was handled more than
    ``keep_days`` before ``now``.  Each source's newest change stays, because new
    ids continue from it.  ``d`` is the day on which a change was handled."""
    changes = distinct_changes(change_log)
    newest = changes.groupBy("source_db").agg(F.max("change_id").alias("_newest"))
    old = F.col("processed_at") < F.lit(now).cast("timestamp") - F.make_dt_interval(F.lit(keep_days))
    archived = F.coalesce((F.col("processed") == 1) & old & (F.col("change_id") < F.col("_newest")), F.lit(False))
    return changes.join(F.broadcast(newest), "source_db").select(  # a row per source
        *change_log.columns, F.to_date("processed_at").alias("d"), archived.alias("archived"))


PENDING_CHANGES_SQL = """
SELECT source_db, change_id, CAST(position AS INTEGER) AS position, table_name, pk_value, op_type, row_data, created_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY source_db ORDER BY change_id) AS position
  FROM (SELECT DISTINCT * FROM change_log WHERE processed = 0) d
) p WHERE position <= 100
"""

FAN_OUT_SQL = """
SELECT c.source_db, c.change_id, r.replica AS target_db, CAST(r.rank AS INTEGER) AS target_rank
FROM (SELECT DISTINCT source_db, change_id FROM change_log WHERE processed = 0) c
JOIN replicas r ON r.replica <> c.source_db
"""

ARCHIVE_LOG_SQL = """
WITH c AS (SELECT DISTINCT * FROM change_log),
m AS (SELECT source_db, max(change_id) AS newest FROM c GROUP BY source_db),
judged AS (
  SELECT c.source_db, CAST(c.processed_at AS DATE) AS d,
         coalesce(c.processed = 1 AND c.change_id < m.newest
                  AND c.processed_at < (SELECT max(created_at) FROM change_log) - INTERVAL 30 DAY, false) AS archived
  FROM c JOIN m USING (source_db)
)
SELECT source_db, d, count(*) FILTER (archived) AS archived, count(*) FILTER (NOT archived) AS kept
FROM judged GROUP BY source_db, d
"""
