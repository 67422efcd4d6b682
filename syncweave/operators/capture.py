"""Local writes: defaults, version stamping, operation labels, capture into the
change log, and the upsert of user product writes.

A write is local when the row's writer equals its replica's tag; only local
writes are captured, so rows written by replication or by a resolver never
loop back into the log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import specs
from ..functions.images import encode
from ..functions.names import canonical_replica
from ..functions.sequence import BUCKET, ids_above, number_within
from .changes import distinct_changes
from .migrate import upsert
from .quality import validate_writes

PRODUCT_COLS = specs.PRODUCTS.column_names


def canonical_writes(writes: DataFrame, replicas: Sequence[str] = specs.DEFAULT_REPLICAS) -> DataFrame:
    """Writes whose replica names a replica, with the canonical lower-case name."""
    return writes.withColumn("replica", canonical_replica(F.col("replica"), replicas)).filter(
        F.col("replica").isNotNull())


def _seq_bucket() -> Column:
    return F.floor(F.col("write_seq") / BUCKET)


def insert_defaults(writes: DataFrame, now, replicas: Sequence[str] = specs.DEFAULT_REPLICAS) -> DataFrame:
    """Fill the row metadata of incoming product rows: times ``now``, the local writer, version 1."""
    ts = F.lit(now).cast("timestamp")
    return canonical_writes(writes, replicas).select(
        "write_seq", "replica", "product_id", "product_name", "price", "stock",
        ts.alias("created_at"), ts.alias("updated_at"), F.upper("replica").alias("updated_by_db"),
        F.lit(1).alias("row_version"),
    )


def _write_positions(writes: DataFrame) -> DataFrame:
    """Position of each write among the writes to its (replica, product_id)."""
    return number_within(writes, ["replica", "product_id"], ["write_seq"], _seq_bucket(), "k")


def version_bump(writes: DataFrame, products: DataFrame, now, replicas: Sequence[str] = specs.DEFAULT_REPLICAS
                 ) -> DataFrame:
    """Updates to existing products: the k-th write gets the stored version + k."""
    w = canonical_writes(writes, replicas).filter(F.col("product_id").isNotNull())
    stored = products.select("replica", "product_id", F.col("row_version").alias("_v"), F.col("created_at"))
    hits = w.join(stored.select("replica", "product_id"), ["replica", "product_id"], "left_semi")
    numbered = _write_positions(hits).join(stored, ["replica", "product_id"])
    return numbered.select(
        "write_seq", "replica", "product_id", (F.col("_v") + F.col("k")).cast("int").alias("row_version"),
        "created_at", F.lit(now).cast("timestamp").alias("updated_at"), F.upper("replica").alias("updated_by_db"),
    )


def classify_ops(writes: DataFrame, products: DataFrame, replicas: Sequence[str] = specs.DEFAULT_REPLICAS
                 ) -> DataFrame:
    """``U`` when the key exists at the replica or an earlier write wrote it, else ``I``."""
    w = canonical_writes(writes, replicas)
    first = w.filter(F.col("product_id").isNotNull()).groupBy("replica", "product_id").agg(
        F.min("write_seq").alias("_first"))
    have = products.select("replica", "product_id", F.lit(True).alias("_have"))
    j = w.join(first, ["replica", "product_id"], "left").join(have, ["replica", "product_id"], "left")
    op = F.when(F.col("product_id").isNull(), "I").when(
        F.col("_have") | (F.col("write_seq") > F.col("_first")), "U").otherwise("I")
    return j.select("write_seq", "replica", "product_id", op.alias("op_type"))


def capture_changes(products: DataFrame, since) -> DataFrame:
    """One change per local write at or after ``since``, with a JSON after-image."""
    local = products.filter(
        (F.col("updated_at") >= F.lit(since).cast("timestamp")) & (F.col("updated_by_db") == F.upper("replica")))
    return local.select(
        F.col("replica").alias("source_db"), F.lit("products").alias("table_name"),
        F.col("product_id").alias("pk_value"),
        F.when(F.col("created_at") == F.col("updated_at"), "I").otherwise("U").alias("op_type"),
        F.col("updated_at").alias("created_at"), encode(specs.PRODUCTS).alias("row_data"),
    )


def assign_sequence(writes: DataFrame, change_log: DataFrame, replicas: Sequence[str] = specs.DEFAULT_REPLICAS
                    ) -> DataFrame:
    """Change ids m+1, m+2, ... per replica in write order, m being the
    replica's largest existing change id (0 when none)."""
    w = canonical_writes(writes, replicas).select("write_seq", F.col("replica").alias("source_db"))
    base = change_log.groupBy("source_db").agg(F.max("change_id").alias("_m"))
    return ids_above(w, ["source_db"], ["write_seq"], _seq_bucket(), base, "_m", "change_id").select(
        "write_seq", "source_db", "change_id")


def generated_id(seed: Column) -> Column:
    """A UUID-shaped id derived from the write itself, so that recomputing a
    task (after a lost executor) gives the same id."""
    h = F.md5(seed)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def local_upsert(writes: DataFrame, products: DataFrame, change_log: DataFrame, now,
                 replicas: Sequence[str] = specs.DEFAULT_REPLICAS):
    """Apply user product writes at their replicas.

    Returns (final rows per written key, new products snapshot, new change
    rows with the ``write_seq`` and ``row_version`` behind them, rejected writes
    with reasons).  Ids of new products follow from the write and ``now``, so a
    later batch that numbers its writes from 1 again gets other ids.
    """
    ts = F.lit(now).cast("timestamp")
    checked = validate_writes(writes)
    rejected = checked.filter(~F.col("valid")).select("write_seq", "replica", "product_id", "reasons")
    ok = canonical_writes(checked.filter(F.col("valid")).drop("reasons", "valid"), replicas)
    ok = ok.withColumn("product_id", F.coalesce(
        F.col("product_id"), generated_id(F.concat_ws(":", F.lit("product"), F.col("write_seq").cast("string"), ts.cast("string")))))
    stored = products.select("replica", "product_id", F.col("row_version").alias("_v"),
                             F.col("created_at").alias("_created"))
    numbered = _write_positions(ok).join(stored, ["replica", "product_id"], "left")
    per_write = numbered.select(
        "write_seq", "replica", "product_id", "product_name", "price", "stock",
        F.coalesce(F.col("_created"), ts).alias("created_at"), ts.alias("updated_at"),
        F.upper("replica").alias("updated_by_db"),
        (F.coalesce(F.col("_v"), F.lit(0)) + F.col("k")).cast("int").alias("row_version"),
        F.when(F.col("_v").isNull() & (F.col("k") == 1), "I").otherwise("U").alias("op_type"),
    )
    final = per_write.groupBy("replica", "product_id").agg(
        F.max_by(F.struct(*PRODUCT_COLS), F.col("write_seq")).alias("r")).select("replica", "r.*")
    new_state = upsert(products, final, ["replica", "product_id"])
    changes = per_write.select(
        F.col("replica").alias("source_db"), "write_seq", F.lit("products").alias("table_name"),
        F.col("product_id").alias("pk_value"), "op_type", encode(specs.PRODUCTS).alias("row_data"),
        F.col("updated_at").alias("created_at"), "row_version",
    )
    base = distinct_changes(change_log).groupBy("source_db").agg(F.max("change_id").alias("_m"))
    numbered_changes = ids_above(changes, ["source_db"], ["write_seq"], _seq_bucket(), base, "_m", "change_id").select(
        "change_id", "table_name", "pk_value", "op_type", "row_data", "source_db", "created_at",
        F.lit(0).alias("processed"), F.lit(None).cast("timestamp").alias("processed_at"),
        F.lit(None).cast("string").alias("error"), "write_seq", "row_version",
    )
    return final, new_state, numbered_changes, rejected


def upsert_rows(products: DataFrame, writes: DataFrame, now, replicas: Sequence[str] = specs.DEFAULT_REPLICAS
                ) -> DataFrame:
    """Whole-row upsert of the latest write per key; the rest of the snapshot stays."""
    ts = F.lit(now).cast("timestamp")
    w = canonical_writes(writes, replicas).filter(F.col("product_id").isNotNull())
    last = w.groupBy("replica", "product_id").agg(
        F.max_by(F.struct("product_name", "price", "stock"), F.col("write_seq")).alias("r"))
    incoming = last.select(
        "replica", "product_id", "r.product_name", "r.price", "r.stock", ts.alias("created_at"),
        ts.alias("updated_at"), F.upper("replica").alias("updated_by_db"), F.lit(1).alias("row_version"))
    return upsert(products, incoming, ["replica", "product_id"])


_CANON = """CASE lower(trim(replica, ' ')) WHEN 'pg' THEN 'postgres' WHEN 'sqlserver' THEN 'mssql'
            ELSE lower(trim(replica, ' ')) END"""

INSERT_DEFAULTS_SQL = f"""
SELECT write_seq, r AS replica, product_id, product_name, price, stock,
       (SELECT max(created_at) FROM change_log) AS created_at, (SELECT max(created_at) FROM change_log) AS updated_at,
       upper(r) AS updated_by_db, 1 AS row_version
FROM (SELECT *, {_CANON} AS r FROM product_writes) w WHERE r IN ('mysql', 'postgres', 'mssql')
"""

CLASSIFY_OPS_SQL = f"""
WITH w AS (SELECT write_seq, {_CANON} AS replica, product_id FROM product_writes)
SELECT w.write_seq, w.replica, w.product_id,
  CASE WHEN w.product_id IS NULL THEN 'I'
       WHEN EXISTS (SELECT 1 FROM products p WHERE p.replica = w.replica AND p.product_id = w.product_id) THEN 'U'
       WHEN EXISTS (SELECT 1 FROM w w2 WHERE w2.replica = w.replica AND w2.product_id = w.product_id
                    AND w2.write_seq < w.write_seq) THEN 'U'
       ELSE 'I' END AS op_type
FROM w WHERE w.replica IN ('mysql', 'postgres', 'mssql')
"""

ASSIGN_SEQUENCE_SQL = f"""
WITH w AS (SELECT write_seq, {_CANON} AS source_db FROM product_writes)
SELECT write_seq, source_db,
       coalesce((SELECT max(change_id) FROM change_log c WHERE c.source_db = w.source_db), 0)
       + row_number() OVER (PARTITION BY source_db ORDER BY write_seq) AS change_id
FROM w WHERE source_db IN ('mysql', 'postgres', 'mssql')
"""

VERSION_BUMP_SQL = f"""
WITH w AS (SELECT write_seq, {_CANON} AS replica, product_id FROM product_writes)
SELECT w.write_seq, w.replica, w.product_id,
       CAST(p.row_version + row_number() OVER (PARTITION BY w.replica, w.product_id ORDER BY w.write_seq) AS INTEGER)
         AS row_version,
       p.created_at, (SELECT max(created_at) FROM change_log) AS updated_at, upper(w.replica) AS updated_by_db
FROM w JOIN products p ON p.replica = w.replica AND p.product_id = w.product_id
"""

UPSERT_ROWS_SQL = f"""
WITH w AS (SELECT *, {_CANON} AS r FROM product_writes),
last AS (
  SELECT r AS replica, product_id, arg_max(product_name, write_seq) AS product_name,
         arg_max(price, write_seq) AS price, arg_max(stock, write_seq) AS stock
  FROM w WHERE r IN ('mysql', 'postgres', 'mssql') AND product_id IS NOT NULL GROUP BY r, product_id
), incoming AS (
  SELECT replica, product_id, product_name, price, stock,
         (SELECT max(created_at) FROM change_log) AS created_at, (SELECT max(created_at) FROM change_log) AS updated_at,
         upper(replica) AS updated_by_db, 1 AS row_version
  FROM last
)
SELECT * FROM incoming
UNION ALL
SELECT * FROM products p WHERE NOT EXISTS (
  SELECT 1 FROM incoming i WHERE i.replica = p.replica AND i.product_id = p.product_id)
"""
