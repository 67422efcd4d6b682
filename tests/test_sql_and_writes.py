"""Ad-hoc SQL guards, resolution, imports and local writes on built rows."""

import json

from pyspark.sql import functions as F

from syncweave import jobs, specs
from syncweave.operators import capture
from syncweave.plans import adhoc

from .builders import REPLICAS, T0, change_log_df, conflicts_df, empty_snapshots, image, order, product


def test_adhoc_accepts_queries_and_rejects_the_rest(spark):
    spark.range(3).createOrReplaceTempView("others_view")
    spark.range(3).createOrReplaceGlobalTempView("shared_view")
    spark = adhoc.private_session(spark)
    snaps = empty_snapshots(spark, products=[product("mysql", f"p{i}", i) for i in range(5)])
    log, conf = change_log_df(spark, []), conflicts_df(spark)

    def run(sql, limit=3):
        return adhoc.run_adhoc(spark, snaps, log, conf, "mysql", sql, limit).first()

    r = run("SELECT product_id FROM products ORDER BY product_id;;")
    assert r.error is None and r.row_count == 3 and r.truncated and r.columns == ["product_id"]
    assert json.loads(r.rows)[0] == {"product_id": "p0"}
    r = run("WITH x AS (SELECT count(*) AS n FROM products) SELECT n FROM x", 5)
    assert json.loads(r.rows) == [{"n": 5}] and not r.truncated
    for bad in ["", "DELETE FROM products", "WITH x AS (SELECT 1) INSERT INTO products SELECT * FROM x",
                "SELECT 1; SELECT 2", "DROP TABLE products", "SELECT 1) AS a, (SELECT 2",
                "SELECT reflect('java.lang.System', 'getProperty', 'user.dir')", "SELECT * FROM parquet.`/some/file`"]:
        assert run(bad).error
    # Attempts to hide a call or a table from the check; all are made up for this test.
    call = "reflect('java.lang.System', 'getProperty', 'user.dir')"
    for hidden in [f"SELECT 1 AS `'`, {call}, 2 AS `'`", f"SELECT r'\\', {call}, '\\''", f"SELECT /* /* */ ' */ {call} --'",
                   f"SELECT 1 -- \\\n ' \n , {call} --'", f"SELECT `{call.replace('(', '`(', 1)}", f"SELECT $$'$$, {call}, $$'$$",
                   "SELECT IDENTIFIER('ref' || 'lect')('java.lang.System', 'getProperty', 'user.dir')",
                   "SELECT * FROM others_view", "SELECT * FROM global_temp.shared_view", "SELECT * FROM `global_temp`.shared_view",
                   "SELECT * FROM json.`file`"]:
        assert run(hidden).error, hidden
    r = run("SELECT 'it''s', \"(\", '${env:HOME}' AS `a b`, p.stock /* ' */ FROM products p -- it's")
    assert r.error is None and "${env:HOME}" in r.rows
    r = run("SELECT * FROM products a JOIN products b ON a.product_id = b.product_id WHERE a.product_name <> ') reflect('")
    assert r.error is None and r.columns.count("product_id") == 2
    assert snaps["products"].count() == 5


def test_adhoc_keeps_the_callers_views(spark):
    spark.range(3).createOrReplaceTempView("orders")
    snaps = empty_snapshots(spark, orders=[order("mysql", "1")])
    r = adhoc.run_adhoc(spark, snaps, change_log_df(spark, []), conflicts_df(spark), "mysql",
                        "SELECT count(*) AS n FROM orders", 5).first()
    assert json.loads(r.rows) == [{"n": 1}]
    assert spark.table("orders").count() == 3
    spark.catalog.dropTempView("orders")


def _conflict(cid, pk, src, tgt, src_row, tgt_row, status="OPEN"):
    return (cid, "orders", pk, src, tgt, image(src_row), image(tgt_row), status, T0, None, None, None)


def test_local_writes(spark):
    products = empty_snapshots(spark, products=[product("mysql", "p1", 4)])["products"]
    writes = spark.createDataFrame([
        (1, " MySQL", "p1", "Cup", 1.0, 5), (2, "mysql", "p1", "Cup v2", 2.0, 6), (3, "pg", None, "New", 3.0, 1),
        (4, "nowhere", "p9", "X", 1.0, 1), (5, "mysql", "p2", "", 1.0, -1),
    ], "write_seq long, replica string, product_id string, product_name string, price double, stock int").withColumn(
        "price", F.col("price").cast("decimal(10,2)"))
    ops = {r.write_seq: r.op_type for r in capture.classify_ops(writes, products).collect()}
    assert ops == {1: "U", 2: "U", 3: "I", 5: "I"}
    bumps = {r.write_seq: r.row_version for r in capture.version_bump(writes, products, T0).collect()}
    assert bumps == {1: 5, 2: 6}
    log = change_log_df(spark, [(7, "products", "p1", "U", "{}", "mysql", T0, 1, T0, None)])
    final, state, new_changes, rejected = capture.local_upsert(writes, products, log, T0)
    got = {(r.replica, r.product_id): (r.product_name, r.row_version) for r in final.collect()}
    assert got[("mysql", "p1")] == ("Cup v2", 6) and len(got) == 2
    assert sorted((r.source_db, r.change_id, r.op_type) for r in new_changes.collect()) == [
        ("mysql", 8, "U"), ("mysql", 9, "U"), ("postgres", 1, "I")]
    assert {r.write_seq for r in rejected.collect()} == {4, 5}


def test_repair_leaves_only_keys_the_source_lacks(spark, data_root):
    from syncweave.operators import migrate
    from syncweave.sources.tables import Tables

    t = Tables(spark, f"{data_root}/odd")
    rl = t.replica_list()
    orders = t.snapshot("orders")
    new_state, repaired = migrate.repair_drift(orders, specs.ORDERS, rl, "postgres", T0)
    new_state = new_state.cache()
    left = migrate.replica_drift(new_state, specs.ORDERS, rl)
    source_keys = {r.order_id for r in orders.filter(F.col("replica") == "postgres").collect()}
    assert all(r.order_id not in source_keys for r in left.collect())
    assert new_state.count() >= orders.count()
    assert {r.updated_by_db for r in repaired.filter(F.col("replica") != "postgres").collect()} <= {"POSTGRES"}


def test_migration_copies_without_version_check(spark):
    from syncweave.operators import migrate

    rows = [product("mysql", "p1", 1, name="Old"), product("mysql", "p2", 1),
            product("postgres", "p1", 9, "POSTGRES", name="Newer"), product("postgres", "p3", 1, "POSTGRES")]
    snap = empty_snapshots(spark, products=rows)["products"]
    later = T0.replace(hour=13)
    new_state, targets, n = migrate.migrate_table(snap, specs.PRODUCTS, "MySQL", "all", later,
                                                   [r for r, _ in REPLICAS])
    got = {(r.replica, r.product_id): (r.product_name, r.row_version, r.updated_by_db, r.updated_at)
           for r in new_state.collect()}
    assert n == 2
    assert got[("postgres", "p1")] == ("Old", 1, "MYSQL", later)
    assert got[("postgres", "p3")][0] == "Item p3"
    assert got[("mssql", "p2")] == ("Item p2", 1, "MYSQL", T0)


def test_generated_ids_repeat_on_recomputation(spark):
    products = empty_snapshots(spark)["products"]
    writes = spark.createDataFrame([(1, "mysql", None, "A", 1.0, 1), (2, "pg", None, "B", 2.0, 2)],
                                   "write_seq long, replica string, product_id string, product_name string, "
                                   "price double, stock int").withColumn("price", F.col("price").cast("decimal(10,2)"))
    log = change_log_df(spark, [])

    def ids():
        final, _, _, _ = capture.local_upsert(writes, products, log, T0)
        return sorted(r.product_id for r in final.collect())

    first = ids()
    assert first == ids() and len(set(first)) == 2 and all(len(i) == 36 for i in first)
