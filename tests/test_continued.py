"""Passes and streams that go on from the state an earlier run left."""

import os

from syncweave import jobs, specs

from .builders import T0, change, change_log_df, conflicts_df, empty_snapshots, product


def store(spark, folder, changes, products):
    for name, rows in empty_snapshots(spark, products=products).items():
        rows.write.parquet(f"{folder}/{specs.spec(name).snapshot}.parquet")
    conflicts_df(spark).write.parquet(f"{folder}/conflicts.parquet")
    spark.createDataFrame([("mysql", 0), ("postgres", 1), ("mssql", 2)], specs.REPLICAS).write.parquet(
        f"{folder}/replicas.parquet")
    log(spark, folder, changes)


def log(spark, folder, changes):
    change_log_df(spark, changes).coalesce(1).write.mode("append").parquet(f"{folder}/change_log.parquet")


def files(root):
    return {os.path.join(d, f) for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


def products(replicas, n):
    return [product(r, f"p{i}") for r in replicas for i in range(n)]


def edit(cid, pid, version, source="mysql", **more):
    return change(source, cid, "products", pid, product(source, pid, version, source.upper(), stock=version), **more)


def test_pass_that_was_cut_off_is_repeated(spark, tmp_path):
    data, state = str(tmp_path / "data"), str(tmp_path / "state")
    store(spark, data, [edit(1, "p1", 2)], products(["mysql", "postgres", "mssql"], 3))
    jobs.sync_pass(spark, data, now=T0, state_dir=state)
    os.remove(f"{state}/versions/v=1/_SUCCESS")  # as if the pass had died while it wrote its list
    again = jobs.sync_pass(spark, data, now=T0, state_dir=state)
    assert {(r.change_id, r.target_db, r.action) for r in again.collect()} == {
        (1, "postgres", "update"), (1, "mssql", "update")}
