"""Jobs: each reads a folder of stored tables and runs one operator.

Every job is a function ``(spark, data_dir, **params) -> DataFrame``.  The
parameters default to the documented defaults; ``now`` defaults to the time
of the newest recorded change (``Tables.as_of``), so a job replays the same
way whatever the wall clock says.  Jobs that write tables put them in a new
run folder under the session's shared work folder and return what they wrote,
read back from storage.  Where a job appends to the change log, the run
folder holds the appended changes (``new_changes``), ready to be added to the
log table.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import session, specs
from .functions.names import names_of, resolve_name
from .operators import (
    alerts, analytics, capture, changes, deletes, edits, ingest, merge, migrate, monitor, quality, replicate, resolve, restore,
    worklists,
)
from .plans import adhoc, chained, continued, overview, retry, sync
from .streaming import jobs as streaming
from .sources import dumps
from .sources import replica as replica_source
from .sources.state import StateFolder
from .sources.tables import Tables, write_table


def _tables(spark: SparkSession, data_dir: str) -> Tables:
    session.configure(spark)
    return Tables(spark, data_dir)


# ---------------------------------------------------------------- business reports


def top_customers(spark: SparkSession, data_dir: str, replica="mysql", now=None, days=30, limit=10) -> DataFrame:
    t = _tables(spark, data_dir)
    return analytics.top_customers(
        t.snapshot("orders"), t.snapshot("order_items"), t.snapshot("customers"),
        replica=replica, now=now or t.as_of(), days=days, limit=limit,
    )


def customer_spend(spark: SparkSession, data_dir: str, replica="mysql", now=None, days=30) -> DataFrame:
    t = _tables(spark, data_dir)
    return analytics.customer_spend(
        t.snapshot("orders"), t.snapshot("order_items"), t.snapshot("customers"),
        replica=replica, now=now or t.as_of(), days=days,
    )


def customer_leaderboard(spark: SparkSession, data_dir: str, replica="mysql", now=None, days=30, limit=10) -> DataFrame:
    t = _tables(spark, data_dir)
    return analytics.customer_leaderboard(
        t.snapshot("orders"), t.snapshot("order_items"), t.snapshot("customers"),
        replica=replica, now=now or t.as_of(), days=days, limit=limit,
    )


def top_with_ties(spark: SparkSession, data_dir: str, replica="mysql", now=None, days=30, n=10) -> DataFrame:
    t = _tables(spark, data_dir)
    return analytics.top_with_ties(
        t.snapshot("orders"), t.snapshot("order_items"), t.snapshot("customers"),
        replica=replica, now=now or t.as_of(), days=days, n=n,
    )


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return analytics.order_totals(t.snapshot("orders"), t.snapshot("order_items"))


def bought_together(spark: SparkSession, data_dir: str, replica=specs.CONTROL_REPLICA) -> DataFrame:
    t = _tables(spark, data_dir)
    return analytics.bought_together(t.snapshot("order_items"), resolve_name(replica, names_of(t.replica_list())))


# ------------------------------------------------------------------- scans


def replica_scan(spark: SparkSession, data_dir: str, replica="pg", table="products") -> DataFrame:
    t = _tables(spark, data_dir)
    return replica_source.replica_scan(t.snapshot(table), replica, names_of(t.replica_list()))


def union_replicas(spark: SparkSession, data_dir: str, table="orders") -> DataFrame:
    t = _tables(spark, data_dir)
    return replica_source.union_replicas(t.snapshot(table), t.replicas())


def pending_changes(spark: SparkSession, data_dir: str, batch=100) -> DataFrame:
    t = _tables(spark, data_dir)
    return changes.pending_changes(t.change_log(), batch)


def fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return changes.fan_out(t.change_log(), t.replica_list())


# ------------------------------------------------------------------- monitoring


def daily_changes(spark, data_dir, days=7, control=specs.CONTROL_REPLICA) -> DataFrame:
    return monitor.daily_changes(_tables(spark, data_dir).change_log(), days, control)


def daily_conflicts(spark, data_dir, days=7) -> DataFrame:
    return monitor.daily_conflicts(_tables(spark, data_dir).conflicts(), days)


def daily_table_changes(spark, data_dir, days=7, control=specs.CONTROL_REPLICA) -> DataFrame:
    return monitor.daily_table_changes(_tables(spark, data_dir).change_log(), days, control)


def table_trends(spark, data_dir, days=7, control=specs.CONTROL_REPLICA) -> DataFrame:
    return monitor.table_trends(_tables(spark, data_dir).change_log(), days, control)


def daily_activity(spark, data_dir, days=7, control=specs.CONTROL_REPLICA) -> DataFrame:
    t = _tables(spark, data_dir)
    return monitor.daily_activity(t.change_log(), t.conflicts(), days, control)


def recent_activity(spark, data_dir, days=7, control=specs.CONTROL_REPLICA) -> DataFrame:
    t = _tables(spark, data_dir)
    return monitor.recent_activity(t.change_log(), t.conflicts(), days, control)


def daily_report(spark, data_dir, days=7, control=specs.CONTROL_REPLICA) -> DataFrame:
    t = _tables(spark, data_dir)
    return monitor.daily_report(t.change_log(), t.conflicts(), days, control)


def replica_stats(spark, data_dir) -> DataFrame:
    t = _tables(spark, data_dir)
    return monitor.replica_stats(t.replicas(), t.snapshots(), t.change_log())


def table_volume(spark, data_dir, control=specs.CONTROL_REPLICA) -> DataFrame:
    t = _tables(spark, data_dir)
    return monitor.table_volume(t.snapshots(), t.change_log(), t.conflicts(), control)


def conflict_summary(spark, data_dir) -> DataFrame:
    return monitor.conflict_summary(_tables(spark, data_dir).conflicts())


def sync_health(spark, data_dir) -> DataFrame:
    t = _tables(spark, data_dir)
    return monitor.sync_health(t.replicas(), t.change_log(), t.conflicts())


def list_conflicts(spark, data_dir, status="OPEN") -> DataFrame:
    return monitor.list_conflicts(_tables(spark, data_dir).conflicts(), status)


def latest_open_conflict(spark, data_dir) -> DataFrame:
    return monitor.latest_open_conflict(_tables(spark, data_dir).conflicts())


def recent_open_conflicts(spark, data_dir, k=5) -> DataFrame:
    return monitor.recent_open_conflicts(_tables(spark, data_dir).conflicts(), k)


def open_conflict_growth(spark, data_dir, bucket_seconds=3600) -> DataFrame:
    return monitor.open_conflict_growth(_tables(spark, data_dir).conflicts(), bucket_seconds)


def recent_per_replica(spark, data_dir, k=8) -> DataFrame:
    return monitor.recent_per_replica(_tables(spark, data_dir).snapshot("products"), k)


def list_products(spark, data_dir, replica="mysql", limit=30) -> DataFrame:
    t = _tables(spark, data_dir)
    return monitor.list_products(t.snapshot("products"), resolve_name(replica, names_of(t.replica_list())), limit)


def product_matrix(spark, data_dir, limit=8) -> DataFrame:
    t = _tables(spark, data_dir)
    return monitor.product_matrix(t.snapshot("products"), t.replica_list(), limit)


# ------------------------------------------------------------------- drift and migration


def replica_drift(spark, data_dir, table="orders") -> DataFrame:
    t = _tables(spark, data_dir)
    return migrate.replica_drift(t.snapshot(table), specs.spec(table), t.replica_list())


def digest_drift(spark, data_dir, table="orders", ranges=1 << 14) -> DataFrame:
    t = _tables(spark, data_dir)
    return migrate.digest_drift(t.snapshot(table), specs.spec(table), t.replica_list(), ranges)


def repair_drift(spark, data_dir, table="orders", source=specs.CONTROL_REPLICA, now=None) -> DataFrame:
    t = _tables(spark, data_dir)
    s = specs.spec(table)
    new_state, repaired = migrate.repair_drift(t.snapshot(table), s, t.replica_list(), source, now or t.as_of())
    out = session.run_folder(spark, "repair_drift")
    written = write_table(new_state, out, s.snapshot)
    return written.join(repaired.select(s.key).distinct(), s.key, "left_semi").select(*new_state.columns)


def migrate_table(spark, data_dir, source="mysql", table="products", target="all", now=None) -> DataFrame:
    t = _tables(spark, data_dir)
    s = specs.spec(table)
    names = names_of(t.replica_list())
    new_state, _, n_targets = migrate.migrate_table(t.snapshot(table), s, source, target, now or t.as_of(), names)
    source = resolve_name(source, names)
    targets = migrate.migration_targets(source, target, names)
    folder = session.run_folder(spark, "migrate_table")
    written = write_table(new_state, folder, s.snapshot)
    report = t.snapshot(table).filter(F.col("replica") == source).agg(
        (F.count(F.lit(1)) * n_targets).cast("long").alias("migrated")).select(F.lit(s.name).alias("table_name"),
                                                                               "migrated")
    write_table(report, folder, "migrated")
    return written.filter(F.col("replica").isin(targets))


def migrate_database(spark, data_dir, source="mysql", target="all", now=None) -> DataFrame:
    t = _tables(spark, data_dir)
    names = names_of(t.replica_list())
    now = now or t.as_of()
    folder = session.run_folder(spark, "migrate_database")
    snaps = t.snapshots()
    n_targets = 0
    for s in specs.SYNCED:  # parents first
        new_state, _, n_targets = migrate.migrate_table(snaps[s.name], s, source, target, now, names)
        write_table(new_state, folder, s.snapshot)
    return migrate.migrated_counts(snaps, resolve_name(source, names), n_targets)


# ------------------------------------------------------------------- replication


def _state(t: Tables) -> sync.State:
    return sync.State(t.snapshots(), t.change_log(), t.conflicts())


def decode_changes(spark, data_dir) -> DataFrame:
    return replicate.decode_products(_tables(spark, data_dir).change_log())


def detect_conflicts(spark, data_dir) -> DataFrame:
    t = _tables(spark, data_dir)
    return replicate.detect_conflicts(changes.pending(t.change_log()), t.snapshots(), t.replica_list())


def _full_pass(spark, data_dir, job, now=None, batch=0, recipients=None, writes=sync.FULL_PASS):
    t = _tables(spark, data_dir)
    now = now or t.as_of()
    folder = session.run_folder(spark, job)
    state = _state(t)
    new_state, outcomes, new_conflicts = sync.run_pass(
        spark, state, sync.pending_batch(t.change_log(), batch), t.replica_list(), now, folder, recipients,
        writes=writes,
    )
    return new_state, outcomes, new_conflicts


def apply_changes(spark, data_dir, now=None) -> DataFrame:
    _, outcomes, _ = _full_pass(spark, data_dir, "apply_changes", now, writes=frozenset({"touched"}))
    return sync.outcome_rows(outcomes)


def record_conflicts(spark, data_dir, now=None) -> DataFrame:
    _, _, new_conflicts = _full_pass(spark, data_dir, "record_conflicts", now, writes=frozenset({"new_conflicts"}))
    return new_conflicts


def ack_changes(spark, data_dir, now=None) -> DataFrame:
    new_state, _, _ = _full_pass(spark, data_dir, "ack_changes", now, writes=frozenset({"log"}))
    return new_state.change_log


def sync_pass(spark, data_dir, now=None, batch=100, recipients="ops@example.com", state_dir=None) -> DataFrame:
    """One replication pass.  With ``state_dir``, a folder on shared storage, it
    continues from the state that the last pass left there, takes up changes
    logged since, and rewrites only the parts it touches."""
    if state_dir:
        t = _tables(spark, data_dir)
        folder = StateFolder(spark, state_dir)
        continued.begin(folder, _state(t))
        return sync.outcome_rows(continued.advance(
            spark, folder, folder.before() + 1, t.change_log(), t.replica_list(), now or t.as_of(), recipients,
            batch=batch))
    _, outcomes, _ = _full_pass(spark, data_dir, "sync_pass", now, batch, recipients)
    return sync.outcome_rows(outcomes)


def replicate_deletes(spark, data_dir, now=None) -> DataFrame:
    """Carry logged deletions out at every replica, which the sync acknowledges
    without effect.  Blocked ones stay in the log and are tried again by the next
    run; ``blocked_deletions`` lists them."""
    t = _tables(spark, data_dir)
    replicas, snapshots, conflicts = t.replica_list(), t.snapshots(), t.conflicts()
    folder = session.run_folder(spark, "replicate_deletes")
    judged = deletes.judge_deletes(t.change_log(), snapshots, replicas, lambda df, name: write_table(df, folder, name))
    for s in specs.SYNCED:
        write_table(deletes.without_deleted(snapshots[s.name], judged[s.name], s), folder, s.snapshot)
    new = reduce(DataFrame.unionByName, [deletes.unrecorded_conflicts(judged[s.name], conflicts, s, replicas) for s in specs.SYNCED])
    new = write_table(replicate.number_conflicts(new, conflicts, now or t.as_of()), folder, "new_conflicts")
    write_table(conflicts.unionByName(sync.conflict_rows(new)), folder, "conflicts")
    outcomes = reduce(DataFrame.unionByName, judged.values()).select(
        "source_db", "change_id", "target_db", "table_name", "pk_value", "outcome")
    write_table(outcomes.filter("outcome = 'blocked'"), folder, "blocked_deletions")
    return outcomes


def restore_as_of(spark, data_dir, replica=specs.CONTROL_REPLICA, at=None) -> DataFrame:
    """Rebuild a replica's tables as they stood at ``at`` (default: a week before the
    newest change), apart from the live ones.  ``unknown_keys`` lists the keys that
    cannot be restored."""
    t = _tables(spark, data_dir)
    replicas = t.replica_list()
    replica = resolve_name(replica, names_of(replicas))
    if at is None:
        newest = t.as_of()
        at = newest and newest - dt.timedelta(days=7)
    folder = session.run_folder(spark, "restore_as_of")
    restored = restore.restore_as_of(replica, at, t.change_log(), t.conflicts(), t.snapshots(), replicas)
    rows = []
    for s in specs.SYNCED:
        kept = write_table(restored[s.name], folder, f"restored_{s.snapshot}")
        write_table(kept.filter("state = 'held'").select(F.lit(replica).alias("replica"), "row.*"), folder, s.snapshot)
        rows.append(restore.restored_rows(kept, s))
    rows = reduce(DataFrame.unionByName, rows)
    write_table(rows.filter("state = 'unknown'").select("table_name", "pk_value"), folder, "unknown_keys")
    return rows


# ------------------------------------------------------------------- alerts

# Jobs that take a time to start from cover the whole table without one.
FROM_THE_START = "0001-01-01 00:00:00"


def conflict_alerts(spark, data_dir, recipients="ops@example.com, admin@example.com", base_url=sync.DEFAULT_BASE_URL,
                    since=None) -> DataFrame:
    t = _tables(spark, data_dir)
    msgs = alerts.conflict_alerts(t.conflicts(), recipients, base_url, since or FROM_THE_START)
    return write_table(msgs, session.run_folder(spark, "conflict_alerts"), "outbox")


def resolution_alerts(spark, data_dir, recipients="ops@example.com, admin@example.com",
                      base_url=sync.DEFAULT_BASE_URL, since=None) -> DataFrame:
    t = _tables(spark, data_dir)
    msgs = alerts.resolution_alerts(t.conflicts(), recipients, base_url, since or FROM_THE_START)
    return write_table(msgs, session.run_folder(spark, "resolution_alerts"), "outbox")


# ------------------------------------------------------------------- resolution


def conflict_detail(spark, data_dir, ids=None) -> DataFrame:
    return resolve.conflict_detail(_tables(spark, data_dir).conflicts(), ids)


def duplicate_conflicts(spark, data_dir) -> DataFrame:
    return resolve.duplicate_conflicts(_tables(spark, data_dir).conflicts())


def merge_conflicts(spark, data_dir) -> DataFrame:
    t = _tables(spark, data_dir)
    return merge.merge_conflicts(t.conflicts(), t.change_log())


def close_conflicts(spark, data_dir) -> DataFrame:
    t = _tables(spark, data_dir)
    folder = session.run_folder(spark, "close_conflicts")
    judged = write_table(resolve.judge_decisions(t.decisions(), t.conflicts()), folder, "judged_decisions")
    write_table(resolve.rejected_decisions(judged), folder, "rejected_decisions")
    closed = write_table(resolve.close_conflicts(t.conflicts(), judged, keep_images=True), folder, "conflicts")
    return closed.select(*monitor.CONFLICT_LIST_COLS)


def _resolve(spark, data_dir, job, modes, recipients=None, base_url=sync.DEFAULT_BASE_URL):
    t = _tables(spark, data_dir)
    folder = session.run_folder(spark, job)
    judged = write_table(resolve.judge_decisions(t.decisions(), t.conflicts()), folder, "judged_decisions")
    rows, states, closed, new_changes = resolve.resolve(
        judged, t.conflicts(), t.snapshots(), t.change_log(), t.replica_list(), modes,
        materialize=lambda df, name: write_table(df, folder, name),
    )
    rows = write_table(rows, folder, "resolved_rows")
    for s in specs.SYNCED:
        write_table(states[s.name], folder, s.snapshot)
    closed = write_table(closed, folder, "conflicts")
    new_changes = write_table(new_changes, folder, "new_changes")
    write_table(resolve.rejected_decisions(judged), folder, "rejected_decisions")
    if recipients:
        accepted = judged.filter(F.col("outcome") == "accepted").select("conflict_id")
        msgs = alerts.resolution_alerts(closed.join(accepted, "conflict_id", "left_semi"), recipients, base_url,
                                        FROM_THE_START)
        write_table(msgs, folder, "outbox")
    return judged, rows


def resolve_by_winner(spark, data_dir) -> DataFrame:
    return _resolve(spark, data_dir, "resolve_by_winner", ("winner",))[1]


def resolve_custom(spark, data_dir) -> DataFrame:
    return _resolve(spark, data_dir, "resolve_custom", ("custom",))[1]


def resolve_conflicts(spark, data_dir, recipients="ops@example.com, admin@example.com") -> DataFrame:
    judged, _ = _resolve(spark, data_dir, "resolve_conflicts", ("winner", "custom"), recipients)
    return judged.select("decision_seq", "conflict_id", "outcome", "winner")


def resolve_then_sync(spark, data_dir, now=None, recipients="ops@example.com") -> DataFrame:
    """Resolve the decisions and spread the winners: the rows of every decided
    key as the replicas hold them after the pass."""
    t = _tables(spark, data_dir)
    folder = session.run_folder(spark, "resolve_then_sync")
    judged = write_table(resolve.judge_decisions(t.decisions(), t.conflicts()), folder, "judged_decisions")
    write_table(resolve.rejected_decisions(judged), folder, "rejected_decisions")
    state, rows = chained.resolve_then_sync(spark, _state(t), judged, t.replica_list(), now or t.as_of(), folder, recipients)
    accepted = judged.filter(F.col("outcome") == "accepted").select("conflict_id")
    write_table(alerts.resolution_alerts(state.conflicts.join(accepted, "conflict_id", "left_semi"), recipients,
                                         sync.DEFAULT_BASE_URL, FROM_THE_START), folder, "resolution_outbox")
    return rows


def write_then_sync(spark, data_dir, now=None, recipients="ops@example.com") -> DataFrame:
    """Apply the queued product writes and spread them: what became of each at
    every other replica."""
    t = _tables(spark, data_dir)
    return chained.write_then_sync(spark, _state(t), t.product_writes(), t.replica_list(), now or t.as_of(),
                                   session.run_folder(spark, "write_then_sync"), recipients)[1]


def concurrent_edits(spark, data_dir) -> DataFrame:
    return edits.concurrent_edits(_tables(spark, data_dir).change_log())


def archive_log(spark, data_dir, now=None, keep_days=30) -> DataFrame:
    """Split the change log into an archive by day and the live log that the
    sync still needs; counts per source and day."""
    t = _tables(spark, data_dir)
    folder = session.run_folder(spark, "archive_log")
    judged = changes.to_archive(t.change_log(), now or t.as_of(), keep_days)
    judged = write_table(judged, folder, "judged_changes", ["archived"])
    write_table(judged.filter("archived").drop("archived"), folder, "archive", ["d"])
    write_table(judged.filter("not archived").drop("archived", "d"), folder, "change_log")
    return judged.groupBy("source_db", "d").agg(F.count_if("archived").alias("archived"), F.count_if(~F.col("archived")).alias("kept"))


# ------------------------------------------------------------------- local writes and capture


def _names(t: Tables) -> list[str]:
    return names_of(t.replica_list())


def insert_defaults(spark, data_dir, now=None) -> DataFrame:
    t = _tables(spark, data_dir)
    return capture.insert_defaults(t.product_writes(), now or t.as_of(), _names(t))


def version_bump(spark, data_dir, now=None) -> DataFrame:
    t = _tables(spark, data_dir)
    return capture.version_bump(t.product_writes(), t.snapshot("products"), now or t.as_of(), _names(t))


def classify_ops(spark, data_dir) -> DataFrame:
    t = _tables(spark, data_dir)
    return capture.classify_ops(t.product_writes(), t.snapshot("products"), _names(t))


def capture_changes(spark, data_dir, since=None) -> DataFrame:
    t = _tables(spark, data_dir)
    return capture.capture_changes(t.snapshot("products"), since or FROM_THE_START)


def assign_sequence(spark, data_dir) -> DataFrame:
    t = _tables(spark, data_dir)
    return capture.assign_sequence(t.product_writes(), t.change_log(), _names(t))


def local_upsert(spark, data_dir, now=None) -> DataFrame:
    t = _tables(spark, data_dir)
    folder = session.run_folder(spark, "local_upsert")
    final, new_state, new_changes, rejected = capture.local_upsert(
        t.product_writes(), t.snapshot("products"), t.change_log(), now or t.as_of(), _names(t))
    final = write_table(final, folder, "written_products")
    write_table(new_state, folder, "products")
    write_table(new_changes.select(*specs.CHANGE_LOG.names), folder, "new_changes")
    write_table(rejected, folder, "rejected_writes")
    return final


def upsert_rows(spark, data_dir, now=None) -> DataFrame:
    t = _tables(spark, data_dir)
    new_state = capture.upsert_rows(t.snapshot("products"), t.product_writes(), now or t.as_of(), _names(t))
    return write_table(new_state, session.run_folder(spark, "upsert_rows"), "products")


# ------------------------------------------------------------------- quality


def credential_audit(spark, data_dir) -> DataFrame:
    return quality.credential_audit(_tables(spark, data_dir).snapshot("users"))


def validate_rows(spark, data_dir) -> DataFrame:
    t = _tables(spark, data_dir)
    checked = quality.validate_writes(t.product_writes())
    write_table(checked.filter(~F.col("valid")), session.run_folder(spark, "validate_rows"), "quarantine")
    return checked.select("write_seq", "valid", "reasons")


def orphan_rows(spark, data_dir) -> DataFrame:
    return quality.orphan_rows(_tables(spark, data_dir).snapshots())


def snapshot_quality(spark, data_dir) -> DataFrame:
    t = _tables(spark, data_dir)
    return write_table(quality.snapshot_quality(t.snapshots()), session.run_folder(spark, "snapshot_quality"),
                       "violations")


# ------------------------------------------------------------------- imports


def dump_ingest(spark, data_dir) -> DataFrame:
    t = _tables(spark, data_dir)
    parsed = write_table(dumps.dump_ingest(t.dump_files()), session.run_folder(spark, "dump_ingest"), "tuples")
    write_table(parsed.filter(F.col("reject").isNotNull()), session.run_folder(spark, "dump_ingest"), "rejects")
    return parsed


def coerce_import(spark, data_dir, replica="mysql", table="products") -> DataFrame:
    t = _tables(spark, data_dir)
    s = specs.spec(table)
    out = ingest.coerce(dumps.dump_ingest(t.dump_files()), s, resolve_name(replica, _names(t)))
    if s.name == "products":
        return out.select("file_id", "statement", "tuple", "product_id", "product_name", "price", "stock",
                          "updated_at", "updated_by_db", "row_version", "reject")
    return out


def insert_if_absent(spark, data_dir, replica="mysql", table="customers") -> DataFrame:
    t = _tables(spark, data_dir)
    s = specs.spec(table)
    return ingest.insert_if_absent(dumps.dump_ingest(t.dump_files()), t.snapshot(table), s,
                                   resolve_name(replica, _names(t)))


def unique_key_filter(spark, data_dir, replica="mysql") -> DataFrame:
    t = _tables(spark, data_dir)
    return ingest.unique_key_filter(dumps.dump_ingest(t.dump_files()), t.snapshot("users"),
                                    resolve_name(replica, _names(t)))


def _targets(t: Tables, target: str) -> list[str]:
    names = _names(t)
    return names if target.strip().lower() == "all" else [resolve_name(target, names)]


def _import(spark, data_dir, job, target, now, check_rules, check_parents):
    t = _tables(spark, data_dir)
    now = now or t.as_of()
    targets = _targets(t, target)
    folder = session.run_folder(spark, job)
    tuples = write_table(dumps.dump_ingest(t.dump_files()), folder, "tuples")
    snaps = t.snapshots()
    results = ingest.import_tuples(tuples, snaps, targets, now, check_rules, check_parents,
                                   materialize=lambda df, name: write_table(df, folder, name))
    inserted = {s.name: ingest.inserted_rows(results[s.name], s, now) for s in specs.SYNCED}
    for s in specs.SYNCED:
        write_table(snaps[s.name].unionByName(inserted[s.name].drop("_pos")), folder, s.snapshot)
    new_changes = write_table(ingest.insert_changes(inserted, t.change_log()), folder, "new_changes")
    rejects = None
    for s in specs.SYNCED:
        r = results[s.name].filter(F.col("outcome") == "rejected").select(
            "replica", F.lit(s.name).alias("table_name"), "file_id", "statement", "tuple", "reason")
        rejects = r if rejects is None else rejects.unionByName(r)
    write_table(rejects, folder, "rejects")
    counts = write_table(ingest.insert_counts(results, targets), folder, "insert_counts")
    return results, counts


def bulk_import(spark, data_dir, target="all", now=None) -> DataFrame:
    _, counts = _import(spark, data_dir, "bulk_import", target, now, check_rules=False, check_parents=False)
    return counts


def import_dump(spark, data_dir, target="mysql", now=None) -> DataFrame:
    results, _ = _import(spark, data_dir, "import_dump", target, now, check_rules=True, check_parents=True)
    out = None
    for s in specs.SYNCED:
        r = results[s.name].select("file_id", "statement", "tuple", "replica", F.lit(s.name).alias("table_name"),
                                   F.col(s.key).alias("pk_value"), "outcome", "reason")
        out = r if out is None else out.unionByName(r)
    return out


# ------------------------------------------------------------------- ad-hoc SQL and overview


def adhoc_sql(spark, data_dir, replica="mysql", sql=adhoc.STATUS_SUMMARY_SQL, limit=adhoc.DEFAULT_LIMIT) -> DataFrame:
    own = adhoc.private_session(spark)
    t = _tables(own, data_dir)
    return adhoc.run_adhoc(own, t.snapshots(), t.change_log(), t.conflicts(), resolve_name(replica, _names(t)),
                           sql, limit)


def sql_window(spark, data_dir, replica="mysql", limit=adhoc.MAX_LIMIT) -> DataFrame:
    return adhoc_sql(spark, data_dir, replica, adhoc.WINDOW_SQL, limit)


def sql_subquery(spark, data_dir, replica="mysql", limit=adhoc.MAX_LIMIT) -> DataFrame:
    return adhoc_sql(spark, data_dir, replica, adhoc.SUBQUERY_SQL, limit)


def dashboard_overview(spark, data_dir, limit=8) -> DataFrame:
    t = _tables(spark, data_dir)
    return overview.dashboard_overview(t.replicas(), t.replica_list(), t.snapshots(), t.change_log(), t.conflicts(),
                                       limit)


def drain_backlog(spark, data_dir, now=None, batch=100) -> DataFrame:
    t = _tables(spark, data_dir)
    now = now or t.as_of()
    folder = session.run_folder(spark, "drain_backlog")
    _, outcomes, _ = sync.run_pass(spark, _state(t), sync.drain_batches(t.change_log(), batch), t.replica_list(), now,
                                   folder)
    return outcomes.select("pass", *replicate.OUTCOME_COLS)


def sync_until_quiet(spark, data_dir, now=None, max_passes=10) -> DataFrame:
    t = _tables(spark, data_dir)
    folder = session.run_folder(spark, "sync_until_quiet")
    _, summary, _ = retry.until_quiet(spark, _state(t), t.replica_list(), now or t.as_of(), folder, max_passes)
    return spark.createDataFrame(summary, "pass int, acknowledged bigint, conflicts bigint, still_pending bigint")


def retry_failed(spark, data_dir, now=None, max_passes=10) -> DataFrame:
    t = _tables(spark, data_dir)
    folder = session.run_folder(spark, "retry_failed")
    _, _, failed = retry.until_quiet(spark, _state(t), t.replica_list(), now or t.as_of(), folder, max_passes)
    if not failed:
        return spark.createDataFrame([], "source_db string, change_id bigint, target_db string, table_name string, "
                                         "pk_value string, kind string, reason string, attempts int")
    allf = failed[0]
    for f in failed[1:]:
        allf = allf.unionByName(f)
    keys = ["source_db", "change_id", "target_db"]
    blocked = None
    for p in range(1, len(failed) + 1):
        b = spark.read.parquet(f"{folder}/pass-{p}/blocked.parquet").withColumn("pass", F.lit(p))
        blocked = b if blocked is None else blocked.unionByName(b)
    latest = allf.join(blocked.select(*keys, "pass", "reason"), keys + ["pass"], "left").groupBy(*keys).agg(
        F.max_by(F.struct("table_name", "pk_value", "kind", F.coalesce("reason", F.concat(
            F.lit("unreadable image or unknown source: "), F.col("kind"))).alias("reason")), F.col("pass")).alias("l"),
        F.count(F.lit(1)).cast("int").alias("attempts"))
    return latest.select(*keys, "l.table_name", "l.pk_value", "l.kind", "l.reason", "attempts")


# ------------------------------------------------------------------- streaming

# Progress and results are kept in ``state_dir``, a folder on shared storage: the
# next run with the same folder goes on where this one ended.  Without it, a run
# starts from the beginning in a folder of its own.


def stream_daily_counts(spark, data_dir, control=specs.CONTROL_REPLICA, state_dir=None) -> DataFrame:
    t = _tables(spark, data_dir)
    folder = state_dir or session.run_folder(spark, "stream_daily_counts")
    changes_stream = streaming.table_stream(spark, t.path("change_log"), "change_log")
    return streaming.stream_daily_counts(spark, changes_stream, f"{folder}/checkpoint", folder, control)


def stream_conflict_alerts(spark, data_dir, recipients="ops@example.com, admin@example.com",
                           base_url=sync.DEFAULT_BASE_URL, state_dir=None) -> DataFrame:
    t = _tables(spark, data_dir)
    folder = state_dir or session.run_folder(spark, "stream_conflict_alerts")
    conflicts_stream = streaming.table_stream(spark, t.path("conflicts"), "conflicts")
    return streaming.stream_conflict_alerts(spark, conflicts_stream, f"{folder}/checkpoint", folder, recipients,
                                            base_url)


def stream_replicate(spark, data_dir, now=None, recipients="ops@example.com", state_dir=None) -> DataFrame:
    t = _tables(spark, data_dir)
    folder = state_dir or session.run_folder(spark, "stream_replicate")
    changes_stream = streaming.table_stream(spark, t.path("change_log"), "change_log")
    return streaming.stream_replicate(spark, changes_stream, _state(t), t.replica_list(), now or t.as_of(),
                                      f"{folder}/checkpoint", f"{folder}/state", recipients)


def replication_lag(spark, data_dir) -> DataFrame:
    return monitor.replication_lag(_tables(spark, data_dir).change_log())


def conflict_resolution_time(spark, data_dir) -> DataFrame:
    return monitor.conflict_resolution_time(_tables(spark, data_dir).conflicts())


# ------------------------------------------------------------------- worklists


def disputed_keys(spark, data_dir) -> DataFrame:
    t = _tables(spark, data_dir)
    return worklists.disputed_keys(t.conflicts(), t.snapshots(), t.replica_list())


def key_history(spark, data_dir, table_name=None, pk_value=None) -> DataFrame:
    t = _tables(spark, data_dir)
    return worklists.key_history(t.change_log(), t.conflicts(), t.replica_list(), table_name, pk_value)


def replica_lag_per_key(spark, data_dir, now=None) -> DataFrame:
    t = _tables(spark, data_dir)
    return worklists.replica_lag_per_key(t.change_log(), t.snapshots(), t.replica_list(), now or t.as_of())


def explain_drift(spark, data_dir) -> DataFrame:
    t = _tables(spark, data_dir)
    return worklists.explain_drift(t.change_log(), t.conflicts(), t.snapshots(), t.replica_list())
