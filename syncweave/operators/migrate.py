"""Whole-table copies between replicas, drift detection and repair.

Snapshots keep one row per ``(replica, key)``; every operation here is a join
on that pair, so the shuffle is keyed and no key can hold more than one row
per replica.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import specs
from ..functions.names import names_of, rank_of, replica_array, resolve_name


def upsert(state: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert absent keys, replace every non-key column of present ones."""
    keys = list(keys)
    kept = state.join(incoming.select(*keys), keys, "left_anti")
    return kept.unionByName(incoming.select(*state.columns))


def migration_targets(source: str, target: str, replicas: Sequence[str]) -> list[str]:
    """``all`` means every other replica; a target equal to the source is skipped."""
    if target.strip().lower() == "all":
        return [r for r in replicas if r != source]
    t = resolve_name(target, replicas)
    return [] if t == source else [t]


def copy_rows(snapshot: DataFrame, spec: specs.TableSpec, source: str, targets: Sequence[str], now,
              keys: DataFrame | None = None) -> DataFrame:
    """The rows a copy from ``source`` writes at each target (no version check).

    Written rows carry the source's tag, version and creation time; their
    ``updated_at`` is ``now`` where the target already had the key (its update
    trigger restamps it) and the source's value on insert.
    """
    src = snapshot.filter(F.col("replica") == source).drop("replica")
    if keys is not None:
        src = src.join(keys, spec.key, "left_semi")
    if not targets:
        return snapshot.limit(0)
    routed = src.withColumn("replica", F.explode(F.array(*[F.lit(t) for t in targets])))
    had = snapshot.filter(F.col("replica").isin(list(targets))).select("replica", spec.key, F.lit(True).alias("_had"))
    joined = routed.join(had, ["replica", spec.key], "left")
    return joined.select(
        "replica",
        *[F.col(c) for c in spec.business_names],
        "created_at",
        F.when(F.col("_had"), F.lit(now).cast("timestamp")).otherwise(F.col("updated_at")).alias("updated_at"),
        F.lit(source.upper()).alias("updated_by_db"),
        "row_version",
    )


def migrate_table(snapshot: DataFrame, spec: specs.TableSpec, source: str, target: str, now,
                  replicas: Sequence[str]) -> tuple[DataFrame, DataFrame, int]:
    """Copy a table from ``source`` to one or all other replicas.

    Returns the whole new snapshot, the target replicas' part of it, and the
    number of target replicas (migrated = source rows times that number).
    """
    source = resolve_name(source, replicas)
    targets = migration_targets(source, target, replicas)
    written = copy_rows(snapshot, spec, source, targets, now)
    new_state = upsert(snapshot, written, ["replica", spec.key])
    return new_state, new_state.filter(F.col("replica").isin(targets)), len(targets)


def migrated_counts(snapshots: dict[str, DataFrame], source: str, n_targets: int) -> DataFrame:
    """Per-table migrated rows (source rows times targets) plus a total row."""
    parts = None
    for s in specs.SYNCED:
        part = snapshots[s.name].filter(F.col("replica") == source).agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(s.name).alias("table_name"), F.lit(specs.SYNCED.index(s)).alias("_ord"), "n"
        )
        parts = part if parts is None else parts.unionByName(part)
    rolled = parts.rollup("table_name").agg(
        F.sum(F.col("n") * n_targets).cast("long").alias("migrated"), F.min("_ord").alias("_ord")
    )
    return rolled.orderBy(F.col("table_name").isNull(), "_ord").select("table_name", "migrated")


def replica_drift(snapshot: DataFrame, spec: specs.TableSpec, replicas: Sequence[tuple[str, int]]) -> DataFrame:
    """Keys whose copies differ in business columns, or that some replica lacks.

    Metadata columns are ignored because replication restamps them.  Each key
    has at most one row per replica, so the per-key lists are bounded.
    """
    names = names_of(replicas)
    rows = snapshot.filter(F.col("replica").isin(names))
    values = F.struct(*[F.col(c) for c in spec.value_names])
    grouped = rows.groupBy(spec.key).agg(
        F.count_distinct(values).alias("variants"),
        F.sort_array(F.collect_list(F.struct(rank_of(F.col("replica"), replicas).alias("r"), F.col("replica")))).alias("_p"),
    )
    present = F.transform("_p", lambda x: x["replica"])
    out = grouped.select(
        spec.key,
        F.col("variants").cast("int"),
        present.alias("present"),
        F.filter(replica_array(replicas), lambda x: ~F.array_contains(present, x)).alias("missing"),
    )
    return out.filter((F.col("variants") > 1) | (F.size("missing") > 0))


def differing_rows(snapshot: DataFrame, spec: specs.TableSpec, replicas: Sequence[tuple[str, int]], ranges: int) -> DataFrame:
    """The rows of key ranges in which the replicas differ.

    Keys are dealt to ``ranges`` ranges by hash.  A range agrees if every replica has
    the same number of rows and the same sums of row hashes there (64 bits in all).
    """
    rows = snapshot.filter(F.col("replica").isin(names_of(replicas))).withColumn(
        "_range", F.pmod(F.xxhash64(spec.key), F.lit(ranges)))
    # Hashing skips nulls, so whether a value is null is hashed as well.
    whole = F.xxhash64(spec.key, *[x for c in spec.value_names for x in (F.col(c).isNull(), F.col(c))])
    digests = rows.select("_range", "replica", whole.alias("_hash")).groupBy("_range", "replica").agg(
        F.struct(F.count(F.lit(1)).alias("n"), F.sum(F.col("_hash").bitwiseAND(0xFFFFFFFF)).alias("low"),
                 F.sum(F.shiftrightunsigned("_hash", 32)).alias("high")).alias("digest"))
    differing = digests.groupBy("_range").agg(
        F.count(F.lit(1)).alias("n"), F.min("digest").alias("least"), F.max("digest").alias("greatest")
    ).filter((F.col("n") < len(replicas)) | (F.col("least") != F.col("greatest"))).select("_range")
    # At most ``ranges`` numbers are sent to the tasks.
    return rows.join(F.broadcast(differing), "_range", "left_semi").drop("_range")


def digest_drift(snapshot: DataFrame, spec: specs.TableSpec, replicas: Sequence[tuple[str, int]], ranges: int = 1 << 14
                 ) -> DataFrame:
    """``replica_drift`` for copies that mostly agree: only rows of key ranges with
    different digests are shuffled and compared.  Use more ranges the more keys drift."""
    return replica_drift(differing_rows(snapshot, spec, replicas, ranges), spec, replicas)


def repair_drift(snapshot: DataFrame, spec: specs.TableSpec, replicas: Sequence[tuple[str, int]], source: str, now
                 ) -> tuple[DataFrame, DataFrame]:
    """Copy every drifted key the source holds from the source to the others.

    Returns the new snapshot and the repaired keys' rows at every replica.
    """
    names = names_of(replicas)
    source = resolve_name(source, names)
    drifted = replica_drift(snapshot, spec, replicas).select(spec.key)
    targets = [r for r in names if r != source]
    written = copy_rows(snapshot, spec, source, targets, now, keys=drifted)
    new_state = upsert(snapshot, written, ["replica", spec.key])
    repaired_keys = snapshot.filter(F.col("replica") == source).select(spec.key).join(drifted, spec.key, "left_semi")
    return new_state, new_state.join(repaired_keys, spec.key, "left_semi")


REPLICA_DRIFT_SQL = """
WITH g AS (
  SELECT o.order_id,
         count(DISTINCT (o.customer_id, o.order_date, o.total_amount, o.status)) AS variants,
         list(o.replica ORDER BY r.rank) AS present
  FROM shop_orders o JOIN replicas r ON r.replica = o.replica
  GROUP BY o.order_id
)
SELECT order_id, CAST(variants AS INTEGER) AS variants, present,
       (SELECT coalesce(list(replica ORDER BY rank), []) FROM replicas WHERE NOT list_contains(g.present, replica)) AS missing
FROM g
WHERE variants > 1 OR len(present) < (SELECT count(*) FROM replicas)
"""

_NOW = "(SELECT max(created_at) FROM change_log)"

MIGRATE_TABLE_SQL = f"""
WITH src AS (SELECT * FROM products WHERE replica = 'mysql'),
     tgt AS (SELECT replica FROM replicas WHERE replica <> 'mysql')
SELECT t.replica, s.product_id, s.product_name, s.price, s.stock, s.created_at,
       CASE WHEN EXISTS (SELECT 1 FROM products p WHERE p.replica = t.replica AND p.product_id = s.product_id)
            THEN {_NOW} ELSE s.updated_at END AS updated_at,
       'MYSQL' AS updated_by_db, s.row_version
FROM src s CROSS JOIN tgt t
UNION ALL
SELECT p.* FROM products p
WHERE p.replica IN (SELECT replica FROM tgt) AND NOT EXISTS (SELECT 1 FROM src s WHERE s.product_id = p.product_id)
"""

MIGRATE_DATABASE_SQL = """
WITH n AS (SELECT count(*) - 1 AS targets FROM replicas),
per AS (
  SELECT 'users' AS table_name, count(*) AS c FROM users WHERE replica = 'mysql'
  UNION ALL SELECT 'customers', count(*) FROM customers WHERE replica = 'mysql'
  UNION ALL SELECT 'products', count(*) FROM products WHERE replica = 'mysql'
  UNION ALL SELECT 'orders', count(*) FROM shop_orders WHERE replica = 'mysql'
  UNION ALL SELECT 'order_items', count(*) FROM order_items WHERE replica = 'mysql'
)
SELECT table_name, CAST(c * (SELECT targets FROM n) AS BIGINT) AS migrated FROM per
UNION ALL SELECT NULL, CAST(sum(c) * (SELECT targets FROM n) AS BIGINT) FROM per
"""
