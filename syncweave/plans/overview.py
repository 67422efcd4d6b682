"""The operator overview: one row assembled from the monitoring reports.

Every part is a bounded, already-aggregated result (one row per replica, at
most ``limit`` products and conflicts, seven table counts), folded into one
row with ``collect_list`` over its ordering key; the one-row parts are then
stacked and collapsed into a single row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import specs
from ..operators import monitor


def dashboard_overview(replicas: DataFrame, replica_list: Sequence[tuple[str, int]], snapshots: dict[str, DataFrame],
                       change_log: DataFrame, conflicts: DataFrame, limit: int = 8,
                       control: str = specs.CONTROL_REPLICA) -> DataFrame:
    stats = monitor.replica_stats(replicas, snapshots, change_log).join(
        replicas.select("replica", "rank"), "replica")
    stat_cols = ["replica", "users", "customers", "products", "orders", "order_items", "change_log_total",
                 "pending_changes", "last_product_update"]
    db_stats = stats.agg(F.sort_array(F.collect_list(F.struct(
        F.col("rank").alias("_k"), F.struct(*stat_cols).alias("v")))).alias("_s")).select(
        F.transform("_s", lambda x: x["v"]).alias("db_stats"))
    matrix = monitor.product_matrix(snapshots["products"], replica_list, limit)
    pm_cols = ["product_id", "product_name", "per_db", "has_diff", "missing_dbs"]
    product_matrix = matrix.agg(F.collect_list(F.struct(
        F.struct("product_name", "product_id").alias("_k"), F.struct(*pm_cols).alias("v"))).alias("_s")).select(
        F.transform(F.array_sort("_s", lambda a, b: F.when(a["_k"] < b["_k"], -1).when(a["_k"] > b["_k"], 1)
                                 .otherwise(0)), lambda x: x["v"]).alias("product_matrix"))
    recent = monitor.recent_open_conflicts(conflicts, limit)
    rc_cols = ["position", "conflict_id", "table_name", "pk_value", "source_db", "target_db", "created_at"]
    open_list = recent.agg(F.sort_array(F.collect_list(F.struct(*rc_cols))).alias("conflicts"))
    summary = monitor.conflict_summary(conflicts)
    health = monitor.sync_health(replicas, change_log, conflicts).select(
        F.col("total_pending").alias("pending_changes_total"), "has_conflict", "status")
    volume = monitor.table_volume(snapshots, change_log, conflicts, control).agg(
        F.map_from_entries(F.collect_list(F.struct("table_name", "row_count"))).alias("table_volume"))
    row = monitor.one_row([db_stats, product_matrix, open_list, summary, health, volume])
    return row.select(
        "db_stats", "product_matrix", "conflicts", "open_count", "last_resolved_at", "pending_changes_total",
        "has_conflict", "status", "table_volume",
    )
