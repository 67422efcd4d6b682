"""Monitoring: daily series, replica statistics, conflict lists and the overview.

All of these aggregate first (partial aggregation before the shuffle) and only
then order, cut or densify the small aggregated result.  Nothing scans a
table-sized relation through an unpartitioned window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import specs
from ..functions.names import replica_array
from ..functions.ordering import ordered_positions
from .changes import distinct_changes

CONFLICT_LIST_COLS = ["conflict_id", "table_name", "pk_value", "source_db", "target_db", "status", "created_at",
                      "resolved_at", "resolved_by", "winner_db"]


# ------------------------------------------------------------------ daily series


def _processed_at_control(change_log: DataFrame, control: str) -> DataFrame:
    return distinct_changes(
        change_log.filter(
            (F.col("source_db") == control) & (F.col("processed") == 1) & F.col("processed_at").isNotNull()
        ).select("source_db", "change_id", "table_name", "processed_at")
    ).select("table_name", F.to_date("processed_at").alias("d"))


def _newest(counts: DataFrame, days: int) -> DataFrame:
    """Keep the newest ``days`` dates of a per-date series (a small table)."""
    return counts.orderBy(F.desc("d")).limit(max(0, int(days)))


def daily_changes(change_log: DataFrame, days: int = 7, control: str = specs.CONTROL_REPLICA) -> DataFrame:
    """Processed changes of the control replica per processing date, newest ``days`` dates."""
    counts = _processed_at_control(change_log, control).groupBy("d").agg(F.count(F.lit(1)).alias("changes"))
    return _newest(counts, days).orderBy("d")


def daily_conflicts(conflicts: DataFrame, days: int = 7) -> DataFrame:
    """Conflicts (any status, copies included) per creation date, newest ``days`` dates."""
    counts = conflicts.groupBy(F.to_date("created_at").alias("d")).agg(F.count(F.lit(1)).alias("conflicts"))
    return _newest(counts, days).orderBy("d")


def daily_table_changes(change_log: DataFrame, days: int = 7, control: str = specs.CONTROL_REPLICA) -> DataFrame:
    """Processed changes per date and table for the newest ``days`` dates with any."""
    per = _processed_at_control(change_log, control).groupBy("d", "table_name").agg(
        F.count(F.lit(1)).alias("changes")
    )
    kept = _newest(per.groupBy("d").agg(F.lit(1).alias("_one")), days).select("d")
    return per.join(F.broadcast(kept), "d").select("d", "table_name", "changes").orderBy("d", "table_name")


def _dense(per: DataFrame, dates: list, table_names: DataFrame) -> DataFrame:
    """Every table on every kept date, zero-filled.  The date list is bounded
    by ``days``, so it is expanded as a literal array rather than joined."""
    tables = table_names.unionByName(
        per.sparkSession.createDataFrame([(n,) for n in specs.SYNCED_NAMES], "table_name string")
    ).distinct()
    grid = tables.withColumn("d", F.explode(F.array(*[F.lit(d) for d in dates]).cast("array<date>")))
    return grid.join(per, ["d", "table_name"], "left").select(
        "d", "table_name", F.coalesce(F.col("changes"), F.lit(0)).cast("long").alias("changes")
    )


def table_trends(change_log: DataFrame, days: int = 7, control: str = specs.CONTROL_REPLICA) -> DataFrame:
    """``daily_table_changes`` made dense over the kept dates and every synced or seen table."""
    per = daily_table_changes(change_log, days, control)
    dates = [r["d"] for r in per.select("d").distinct().collect()]  # at most ``days`` dates
    if not dates:
        return per.limit(0)
    return _dense(per, dates, per.select("table_name")).orderBy("d", "table_name")


def daily_activity(change_log: DataFrame, conflicts: DataFrame, days: int = 7,
                   control: str = specs.CONTROL_REPLICA) -> DataFrame:
    """Changes and conflicts on the union of their (separately cut) dates, zero-filled."""
    ch = daily_changes(change_log, days, control)
    co = daily_conflicts(conflicts, days)
    return ch.join(co, "d", "full").select(
        "d",
        F.coalesce("changes", F.lit(0)).cast("long").alias("changes"),
        F.coalesce("conflicts", F.lit(0)).cast("long").alias("conflicts"),
    ).orderBy("d")


def recent_activity(change_log: DataFrame, conflicts: DataFrame, days: int = 7,
                    control: str = specs.CONTROL_REPLICA) -> DataFrame:
    """The five newest change dates, each with its conflict count or 0; newest first."""
    ch = daily_changes(change_log, days, control).orderBy(F.desc("d")).limit(5)
    co = daily_conflicts(conflicts, days)
    return ch.join(co, "d", "left").select(
        "d", "changes", F.coalesce("conflicts", F.lit(0)).cast("long").alias("conflicts")
    ).orderBy(F.desc("d"))


def daily_report(change_log: DataFrame, conflicts: DataFrame, days: int = 7,
                 control: str = specs.CONTROL_REPLICA) -> DataFrame:
    """``daily_activity`` with each date's changes per table as a map."""
    act = daily_activity(change_log, conflicts, days, control)
    per = daily_table_changes(change_log, days, control)
    dates = [r["d"] for r in act.select("d").collect()]  # at most 2 * ``days`` dates
    if not dates:
        return act.withColumn("by_table", F.create_map().cast("map<string,bigint>"))
    dense = _dense(per, dates, per.select("table_name"))
    maps = dense.groupBy("d").agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("table_name", "changes")))).alias("by_table")
    )
    return act.join(maps, "d", "left").select("d", "changes", "conflicts", "by_table").orderBy("d")


# ------------------------------------------------------------- replica statistics


def replica_stats(replicas: DataFrame, snapshots: dict[str, DataFrame], change_log: DataFrame) -> DataFrame:
    """Per replica: the five row counts, log size, pending changes and latest product update."""
    out = replicas.select("replica", "rank")
    for s in specs.SYNCED:
        counts = snapshots[s.name].groupBy("replica").agg(F.count(F.lit(1)).alias(s.name))
        out = out.join(counts, "replica", "left")
    log = distinct_changes(change_log.select("source_db", "change_id", "processed")).groupBy(
        F.col("source_db").alias("replica")
    ).agg(
        F.count(F.lit(1)).alias("change_log_total"),
        F.count_if(F.col("processed") == 0).alias("pending_changes"),
    )
    last = snapshots["products"].groupBy("replica").agg(F.max("updated_at").alias("last_product_update"))
    out = out.join(log, "replica", "left").join(last, "replica", "left")
    counted = [s.name for s in specs.SYNCED] + ["change_log_total", "pending_changes"]
    return out.select(
        "replica", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counted], "last_product_update",
        "rank",
    ).orderBy("rank", "replica").drop("rank")


def table_volume(snapshots: dict[str, DataFrame], change_log: DataFrame, conflicts: DataFrame,
                 control: str = specs.CONTROL_REPLICA) -> DataFrame:
    """Row counts of the seven tables at the control replica."""
    parts = [
        snapshots[s.name].filter(F.col("replica") == control).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(s.name).alias("table_name"), "row_count")
        for s in specs.SYNCED
    ]
    parts.append(
        distinct_changes(change_log.filter(F.col("source_db") == control).select("source_db", "change_id"))
        .agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("change_log").alias("table_name"), "row_count")
    )
    parts.append(conflicts.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("conflicts").alias("table_name"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", F.col("row_count").cast("long"))


def conflict_summary(conflicts: DataFrame) -> DataFrame:
    """Open conflicts (copies counted) and the latest resolution time."""
    return conflicts.agg(
        F.count_if(F.col("status") == "OPEN").cast("long").alias("open_count"),
        F.max(F.when(F.col("status") == "RESOLVED", F.col("resolved_at"))).alias("last_resolved_at"),
    )


def one_row(parts: list[DataFrame]) -> DataFrame:
    """Combine one-row results into a single row without a join: stack them
    (missing columns become null) and keep each column's non-null value."""
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in stacked.columns])


def sync_health(replicas: DataFrame, change_log: DataFrame, conflicts: DataFrame) -> DataFrame:
    """Backlog, open conflicts and a status where conflicts outrank backlog."""
    pend = distinct_changes(change_log.filter(F.col("processed") == 0).select("source_db", "change_id")).join(
        replicas.select(F.col("replica").alias("source_db")), "source_db", "left_semi"
    ).agg(F.count(F.lit(1)).cast("long").alias("total_pending"))
    opened = conflicts.agg(F.count_if(F.col("status") == "OPEN").cast("long").alias("open_count"))
    row = one_row([pend, opened])
    return row.select(
        "total_pending",
        "open_count",
        (F.col("open_count") > 0).alias("has_conflict"),
        F.when(F.col("open_count") > 0, "CONFLICT").when(F.col("total_pending") > 0, "PENDING").otherwise("OK")
        .alias("status"),
    )


def replication_lag(change_log: DataFrame) -> DataFrame:
    """Per source replica and processing date: processed changes and the
    seconds between a change being logged and being acknowledged (mean and
    maximum, both exact and computed with partial aggregation)."""
    done = distinct_changes(change_log.filter((F.col("processed") == 1) & F.col("processed_at").isNotNull()).select(
        "source_db", "change_id", "created_at", "processed_at"))
    lag_us = F.unix_micros("processed_at") - F.unix_micros("created_at")
    per = done.groupBy("source_db", F.to_date("processed_at").alias("d")).agg(
        F.count(F.lit(1)).alias("changes"), F.sum(lag_us).alias("_sum"), F.max(lag_us).alias("_max"))
    # mean in whole microseconds, rounded half up, in exact integer arithmetic
    mean_us = F.floor((F.col("_sum") * 2 + F.col("changes")) / (F.col("changes") * 2))
    return per.select(
        "source_db", "d", "changes",
        (mean_us.cast("decimal(38,0)") / F.lit(1_000_000)).cast("decimal(20,6)").alias("avg_lag_seconds"),
        (F.col("_max").cast("decimal(38,0)") / F.lit(1_000_000)).cast("decimal(20,6)").alias("max_lag_seconds"),
    )


def conflict_resolution_time(conflicts: DataFrame) -> DataFrame:
    """Per table: open and resolved conflicts and how long resolutions took."""
    took = (F.unix_micros("resolved_at") - F.unix_micros("created_at")) / F.lit(1_000_000.0)
    resolved = (F.col("status") == "RESOLVED") & F.col("resolved_at").isNotNull()
    return conflicts.groupBy("table_name").agg(
        F.count_if(F.col("status") == "OPEN").alias("open_count"),
        F.count_if(resolved).alias("resolved_count"),
        F.round(F.avg(F.when(resolved, took)), 6).alias("avg_seconds_to_resolve"),
        F.round(F.max(F.when(resolved, took)), 6).alias("max_seconds_to_resolve"),
    )


# ----------------------------------------------------------------- conflict lists


def list_conflicts(conflicts: DataFrame, status: str = "OPEN") -> DataFrame:
    """Conflicts of one status, newest id first, without their images."""
    return conflicts.filter(F.col("status") == status).select(*CONFLICT_LIST_COLS).orderBy(F.desc("conflict_id"))


def latest_open_conflict(conflicts: DataFrame) -> DataFrame:
    """The newest open conflict id and the open count for each table and key."""
    return conflicts.filter(F.col("status") == "OPEN").groupBy("table_name", "pk_value").agg(
        F.max("conflict_id").alias("conflict_id"), F.count(F.lit(1)).alias("open_count")
    )


def recent_open_conflicts(conflicts: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` newest open conflicts by creation time, numbered from 1."""
    top = conflicts.filter(F.col("status") == "OPEN").orderBy(F.desc("created_at"), F.desc("conflict_id")).limit(
        max(0, int(k))
    )
    w = Window.orderBy(F.desc("created_at"), F.desc("conflict_id"))  # over at most k rows
    return top.select(
        F.row_number().over(w).cast("int").alias("position"), "conflict_id", "table_name", "pk_value", "source_db",
        "target_db", "created_at",
    ).orderBy("position")


def open_conflict_growth(conflicts: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Each rise in the open-conflict count between consecutive bucket ends.

    A conflict is open at ``t`` when created before ``t`` and still open or
    resolved at or after ``t``.  It therefore adds +1 at the end of its creation
    bucket and -1 at the end of the bucket before its resolution bucket; the
    rise at a bucket end is exactly its net change, so only buckets with events
    are scanned, in order, over the small per-bucket table.
    """
    b = int(bucket_seconds)
    created = F.floor(F.unix_micros("created_at") / (b * 1_000_000))
    resolved = F.floor(F.unix_micros("resolved_at") / (b * 1_000_000))
    is_closed = (F.col("status") != "OPEN") & F.col("resolved_at").isNotNull()
    ev = conflicts.select(created.alias("cb"), F.when(is_closed, resolved).alias("rb"), (F.col("status") == "OPEN").alias("open"))
    # A conflict counts in buckets cb .. rb-1 (or onwards when open).
    plus = ev.filter(F.col("open") | (F.col("rb") > F.col("cb"))).select(F.col("cb").alias("bk"), F.lit(1).alias("delta"))
    minus = ev.filter(~F.col("open") & F.col("rb").isNotNull() & (F.col("rb") > F.col("cb"))).select(
        F.col("rb").alias("bk"), F.lit(-1).alias("delta")
    )
    deltas = plus.unionByName(minus).groupBy("bk").agg(F.sum("delta").alias("delta"))
    w = Window.orderBy("bk").rowsBetween(Window.unboundedPreceding, 0)  # one row per bucket with events
    running = deltas.select("bk", "delta", F.sum("delta").over(w).alias("open_count"))
    return running.filter(F.col("delta") > 0).select(
        F.timestamp_seconds((F.col("bk") + 1) * b).alias("observed_at"),
        F.col("open_count").cast("long"),
        F.col("delta").cast("long").alias("rise"),
    ).orderBy("observed_at")


# ---------------------------------------------------------- products side by side


def recent_per_replica(products: DataFrame, k: int = 8) -> DataFrame:
    """Each replica's ``k`` most recently updated products."""
    w = Window.partitionBy("replica").orderBy(F.desc("updated_at"), "product_id")
    cols = ["replica", "product_id", "product_name", "price", "stock", "created_at", "updated_at", "updated_by_db",
            "row_version"]
    return products.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= int(k)).select(
        F.col("position").cast("int"), *cols
    )


def list_products(products: DataFrame, replica: str, limit: int = 30) -> DataFrame:
    """One replica's products, newest update first; ``limit`` 0 keeps all."""
    rows = products.filter(F.col("replica") == replica).drop("replica")
    order = [F.desc("updated_at"), F.asc("product_id")]
    if limit and limit > 0:
        top = rows.orderBy(*order).limit(int(limit))
        w = Window.orderBy(*order)  # over at most ``limit`` rows
        out = top.withColumn("position", F.row_number().over(w).cast("int"))
    else:
        out = ordered_positions(rows, order).withColumn("position", F.col("position").cast("int"))
    return out.select("position", *[c for c in rows.columns]).orderBy("position")


def product_matrix(products: DataFrame, replicas: Sequence[tuple[str, int]], limit: int = 8) -> DataFrame:
    """Each replica's most recent products compared side by side."""
    recent = recent_per_replica(products, limit).join(
        products.sparkSession.createDataFrame(list(replicas), "replica string, rank int"), "replica"
    )
    version = F.when(F.coalesce(F.col("row_version"), F.lit(0)) == 0, F.lit(1)).otherwise(F.col("row_version"))
    grouped = recent.groupBy("product_id").agg(
        F.sort_array(F.collect_list(F.struct(
            "rank", "replica", "product_name", "price", "stock", version.cast("int").alias("row_version")
        ))).alias("rows"),
        F.count_distinct("price").alias("prices"),
        F.count_distinct("stock").alias("stocks"),
    )
    n = len(replicas)
    present = F.transform("rows", lambda r: r["replica"])
    out = grouped.select(
        "product_id",
        F.col("rows")[0]["product_name"].alias("product_name"),
        F.map_from_entries(F.transform("rows", lambda r: F.struct(
            r["replica"], F.struct(r["price"].alias("price"), r["stock"].alias("stock"), r["row_version"].alias("row_version"))
        ))).alias("per_db"),
        ((F.col("prices") > 1) | (F.col("stocks") > 1) | (F.size("rows") < n)).alias("has_diff"),
        F.filter(replica_array(replicas), lambda x: ~F.array_contains(present, x)).alias("missing_dbs"),
    )
    return out.orderBy("product_name", "product_id").limit(int(limit))


# DuckDB statements of the same reports over the stored tables.
DAILY_CHANGES_SQL = """
SELECT d, count(*) AS changes FROM (
  SELECT DISTINCT source_db, change_id, CAST(processed_at AS DATE) AS d FROM change_log
  WHERE source_db = 'postgres' AND processed = 1 AND processed_at IS NOT NULL
) c GROUP BY d ORDER BY d DESC LIMIT 7
"""

DAILY_CONFLICTS_SQL = """
SELECT CAST(created_at AS DATE) AS d, count(*) AS conflicts FROM conflicts
GROUP BY 1 ORDER BY d DESC LIMIT 7
"""

_CONTROL_PER_TABLE = """
  SELECT d, table_name, count(*) AS changes FROM (
    SELECT DISTINCT source_db, change_id, table_name, CAST(processed_at AS DATE) AS d FROM change_log
    WHERE source_db = 'postgres' AND processed = 1 AND processed_at IS NOT NULL
  ) c GROUP BY d, table_name
"""

ALL_DAILY_TABLE_CHANGES_SQL = """
SELECT CAST(d AS TIMESTAMP) AS window_start, CAST(d AS TIMESTAMP) + INTERVAL 1 DAY AS window_end, table_name,
       count(*) AS changes
FROM (SELECT DISTINCT source_db, change_id, table_name, CAST(processed_at AS DATE) AS d FROM change_log
      WHERE source_db = 'postgres' AND processed = 1 AND processed_at IS NOT NULL) c
GROUP BY d, table_name
"""

DAILY_TABLE_CHANGES_SQL = f"""
WITH per AS ({_CONTROL_PER_TABLE}),
kept AS (SELECT DISTINCT d FROM per ORDER BY d DESC LIMIT 7)
SELECT per.d, per.table_name, per.changes FROM per JOIN kept USING (d)
"""

TABLE_TRENDS_SQL = f"""
WITH per AS ({DAILY_TABLE_CHANGES_SQL}),
names AS (SELECT table_name FROM per UNION
          SELECT unnest(['users','customers','products','orders','order_items']))
SELECT k.d, n.table_name, coalesce(p.changes, 0) AS changes
FROM (SELECT DISTINCT d FROM per) k CROSS JOIN names n
LEFT JOIN per p ON p.d = k.d AND p.table_name = n.table_name
"""

DAILY_ACTIVITY_SQL = f"""
SELECT coalesce(a.d, b.d) AS d, coalesce(a.changes, 0) AS changes, coalesce(b.conflicts, 0) AS conflicts
FROM ({DAILY_CHANGES_SQL}) a FULL JOIN ({DAILY_CONFLICTS_SQL}) b ON a.d = b.d
"""

RECENT_ACTIVITY_SQL = f"""
SELECT a.d, a.changes, coalesce(b.conflicts, 0) AS conflicts
FROM (SELECT * FROM ({DAILY_CHANGES_SQL}) x ORDER BY d DESC LIMIT 5) a
LEFT JOIN ({DAILY_CONFLICTS_SQL}) b ON a.d = b.d
"""

REPLICA_STATS_SQL = """
SELECT r.replica,
  (SELECT count(*) FROM users t WHERE t.replica = r.replica) AS users,
  (SELECT count(*) FROM customers t WHERE t.replica = r.replica) AS customers,
  (SELECT count(*) FROM products t WHERE t.replica = r.replica) AS products,
  (SELECT count(*) FROM shop_orders t WHERE t.replica = r.replica) AS orders,
  (SELECT count(*) FROM order_items t WHERE t.replica = r.replica) AS order_items,
  (SELECT count(*) FROM (SELECT DISTINCT change_id FROM change_log c WHERE c.source_db = r.replica)) AS change_log_total,
  (SELECT count(*) FROM (SELECT DISTINCT change_id FROM change_log c WHERE c.source_db = r.replica AND processed = 0)) AS pending_changes,
  (SELECT max(updated_at) FROM products t WHERE t.replica = r.replica) AS last_product_update
FROM replicas r
"""

TABLE_VOLUME_SQL = """
SELECT 'users' AS table_name, count(*) AS row_count FROM users WHERE replica = 'postgres'
UNION ALL SELECT 'customers', count(*) FROM customers WHERE replica = 'postgres'
UNION ALL SELECT 'products', count(*) FROM products WHERE replica = 'postgres'
UNION ALL SELECT 'orders', count(*) FROM shop_orders WHERE replica = 'postgres'
UNION ALL SELECT 'order_items', count(*) FROM order_items WHERE replica = 'postgres'
UNION ALL SELECT 'change_log', count(*) FROM (SELECT DISTINCT change_id FROM change_log WHERE source_db = 'postgres')
UNION ALL SELECT 'conflicts', count(*) FROM conflicts
"""

CONFLICT_SUMMARY_SQL = """
SELECT count(*) FILTER (WHERE status = 'OPEN') AS open_count,
       max(resolved_at) FILTER (WHERE status = 'RESOLVED') AS last_resolved_at
FROM conflicts
"""

SYNC_HEALTH_SQL = """
WITH p AS (SELECT count(*) AS total_pending FROM (
             SELECT DISTINCT source_db, change_id FROM change_log
             WHERE processed = 0 AND source_db IN (SELECT replica FROM replicas))),
     o AS (SELECT count(*) FILTER (WHERE status = 'OPEN') AS open_count FROM conflicts)
SELECT total_pending, open_count, open_count > 0 AS has_conflict,
       CASE WHEN open_count > 0 THEN 'CONFLICT' WHEN total_pending > 0 THEN 'PENDING' ELSE 'OK' END AS status
FROM p, o
"""

REPLICATION_LAG_SQL = """
SELECT source_db, CAST(processed_at AS DATE) AS d, count(*) AS changes,
       CAST(CAST((sum(epoch_us(processed_at) - epoch_us(created_at)) * 2 + count(*)) // (count(*) * 2) AS DECIMAL(38,0))
         / 1000000 AS DECIMAL(20,6)) AS avg_lag_seconds,
       CAST(CAST(max(epoch_us(processed_at) - epoch_us(created_at)) AS DECIMAL(38,0)) / 1000000 AS DECIMAL(20,6))
         AS max_lag_seconds
FROM (SELECT DISTINCT source_db, change_id, created_at, processed_at FROM change_log
      WHERE processed = 1 AND processed_at IS NOT NULL) c
GROUP BY 1, 2
"""

CONFLICT_RESOLUTION_TIME_SQL = """
SELECT table_name, count(*) FILTER (WHERE status = 'OPEN') AS open_count,
       count(*) FILTER (WHERE status = 'RESOLVED' AND resolved_at IS NOT NULL) AS resolved_count,
       round(avg(epoch_us(resolved_at) - epoch_us(created_at))
             FILTER (WHERE status = 'RESOLVED' AND resolved_at IS NOT NULL) / 1e6, 6) AS avg_seconds_to_resolve,
       round(max(epoch_us(resolved_at) - epoch_us(created_at))
             FILTER (WHERE status = 'RESOLVED' AND resolved_at IS NOT NULL) / 1e6, 6) AS max_seconds_to_resolve
FROM conflicts GROUP BY table_name
"""

LIST_CONFLICTS_SQL = """
SELECT conflict_id, table_name, pk_value, source_db, target_db, status, created_at, resolved_at, resolved_by, winner_db
FROM conflicts WHERE status = 'OPEN' ORDER BY conflict_id DESC
"""

LATEST_OPEN_CONFLICT_SQL = """
SELECT table_name, pk_value, max(conflict_id) AS conflict_id, count(*) AS open_count
FROM conflicts WHERE status = 'OPEN' GROUP BY table_name, pk_value
"""

RECENT_OPEN_CONFLICTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, conflict_id DESC) AS INTEGER) AS position,
       conflict_id, table_name, pk_value, source_db, target_db, created_at
FROM conflicts WHERE status = 'OPEN' ORDER BY created_at DESC, conflict_id DESC LIMIT 5
"""

RECENT_PER_REPLICA_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (PARTITION BY replica ORDER BY updated_at DESC, product_id) AS INTEGER) AS position,
         replica, product_id, product_name, price, stock, created_at, updated_at, updated_by_db, row_version
  FROM products) t WHERE position <= 8
"""

LIST_PRODUCTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY updated_at DESC, product_id) AS INTEGER) AS position,
       product_id, product_name, price, stock, created_at, updated_at, updated_by_db, row_version
FROM products WHERE replica = 'mysql' ORDER BY updated_at DESC, product_id LIMIT 30
"""
