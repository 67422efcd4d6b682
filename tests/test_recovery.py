"""Merging conflicts, carrying deletions out and restoring a past state, on small
tables.  All rows are made up."""

import datetime as dt
import json

from syncweave import jobs, specs
from syncweave.functions.asof import latest_below
from syncweave.operators.merge import merge_conflicts

from .builders import REPLICAS, T0, change, change_log_df, conflicts_df, empty_snapshots, image, order, product

NAMES = [r for r, _ in REPLICAS]


def hours(n):
    return T0 + dt.timedelta(hours=n)


def store(spark, folder, log, conflicts=(), **tables):
    for name, rows in empty_snapshots(spark, **tables).items():
        rows.write.parquet(f"{folder}/{specs.spec(name).snapshot}.parquet")
    change_log_df(spark, log).write.parquet(f"{folder}/change_log.parquet")
    conflicts_df(spark, conflicts).write.parquet(f"{folder}/conflicts.parquet")
    spark.createDataFrame(REPLICAS, specs.REPLICAS).write.parquet(f"{folder}/replicas.parquet")
    return str(folder)


def test_latest_fact_is_found_across_pieces(spark):
    rows = [(k, at) for k in ("a", "b", None) for at in range(0, 40, 3)]
    facts = [("a", 0, "a0"), ("a", 5, "a5"), ("a", 6, "a6"), ("a", 31, "a31"), ("b", 39, "b39"), (None, 1, "none")]
    found = latest_below(spark.createDataFrame(rows, "k string, at long"),
                         spark.createDataFrame(facts, "k string, at long, v string"), ["k"], "at", "v", span=4).collect()
    assert len(found) == len(rows)
    for r in found:
        earlier = [(at, v) for k, at, v in facts if k is not None and k == r.k and at < r["at"]]
        assert r.v == (max(earlier)[1] if earlier else None)


def test_conflicts_merge_from_their_last_common_version(spark):
    def p(pid, version, **values):
        return {**product("mysql", pid, version), **values}

    def conflict(cid, source, target, table="products", status="OPEN", pk=None):
        text = [x if isinstance(x, str) else image(x) for x in (source, target)]
        return (cid, table, pk or source["product_id"], "MYSQL", "MSSQL", *text, status, T0, None, None, None)

    log = [
        change("mysql", 1, "products", "p", p("p", 1, stock=99)), change("mysql", 2, "products", "p", p("p", 2)),
        change("mssql", 1, "products", "p", p("p", 2)), change("mssql", 9, "products", "p", p("p", 2, stock=7), "D"),
        change("mysql", 3, "products", "p", p("p", 3, stock=7)), change("mysql", 4, "products", "q", p("q", 1)),
        change("mssql", 4, "products", "q", p("q", 1, stock=2)), change("mysql", 5, "products", "p", "no object")]
    conflicts = [
        conflict(1, p("p", 3, stock=7), p("p", 4, price="5.00", product_name="x")),
        conflict(2, p("p", 3, stock=7, price="6.00"), p("p", 4, price="5.00", stock=8)),
        conflict(3, p("p", 3, stock=7), p("p", 4, stock=7, price="9.990")),
        conflict(4, p("q", 3, stock=7), p("q", 4)),                   # two first versions
        conflict(5, p("p", 0, stock=7), p("p", 4)),                   # version 0 is 1: nothing came before
        conflict(6, p("p", 3), p("p", 4, price=None)),                # an override cannot clear
        conflict(7, "[1]", p("p", 4), pk="p"), conflict(8, p("p", 3), p("p", 4), status="RESOLVED"),
        conflict(9, p("p", 3), p("p", 4), "audit_log")]
    found = {r.conflict_id: (r.outcome, r.row_override and json.loads(r.row_override), r.fields)
             for r in merge_conflicts(conflicts_df(spark, conflicts), change_log_df(spark, log)).collect()}
    assert found == {
        1: ("merged", {"price": 5.0, "product_name": "x"}, []), 2: ("clash", None, ["price", "stock"]), 3: ("equal", {}, []),
        4: ("no_ancestor", None, ["stock"]), 5: ("no_ancestor", None, ["stock"]), 6: ("clash", None, ["price"]),
        7: ("unreadable", None, [])}


def item(replica, iid, oid, pid):
    return {"replica": replica, "item_id": iid, "order_id": oid, "product_id": pid, "quantity": 1, "price": "1.00",
            "created_at": T0, "updated_at": T0, "updated_by_db": "MYSQL", "row_version": 1}


def test_deletions_go_from_children_to_parents(spark, tmp_path, monkeypatch):
    products = [product(r, p) for r in NAMES for p in ("p1", "p2", "p3")]
    products += [product("mssql", "p4", 9, "POSTGRES"), product("postgres", "p4", 9, "POSTGRES")]
    orders = [order(r, "o1") for r in NAMES] + [order("mysql", "o2")]
    items = [item(r, "i1", "o1", "p1") for r in NAMES] + [item("mssql", "i2", "o1", "p2")]
    log = [
        change("mysql", 1, "order_items", "i1", item("mysql", "i1", "o1", "p1"), "D", processed=1),
        change("mysql", 2, "orders", "o1", order("mysql", "o1"), "D"),
        change("mysql", 3, "products", "x", product("mysql", "p1"), "D"),          # the image's key counts
        change("mysql", 4, "products", "p3", product("mysql", "p3"), "D"), change("mysql", 5, "products", "p3", "{}"),
        change("mysql", 6, "products", "p4", "no object", "D"), change("mysql", 7, "audit_log", "p3", "{}", "D")]
    data = store(spark, tmp_path / "data", log + log[:3], products=products, orders=orders, order_items=items)
    run, second = str(tmp_path / "first"), str(tmp_path / "second")
    monkeypatch.setattr(jobs.session, "run_folder", lambda spark, job: run)
    found = {(r.change_id, r.target_db): r.outcome for r in jobs.replicate_deletes(spark, data, T0).collect()}
    expected = {(c, r): "deleted" for c in (1, 2, 3) for r in NAMES} | {(2, "mssql"): "blocked"}
    expected |= {(6, "mysql"): "absent", (6, "postgres"): "conflict", (6, "mssql"): "conflict"}
    assert found == expected
    assert {(r.replica, r.order_id) for r in spark.read.parquet(f"{run}/shop_orders.parquet").collect()} == {
        ("mssql", "o1"), ("mysql", "o2")}
    assert spark.read.parquet(f"{run}/conflicts.parquet").count() == 2

    # A second run on the written state repeats nothing.
    change_log_df(spark, log).write.parquet(f"{run}/change_log.parquet")
    spark.createDataFrame(REPLICAS, specs.REPLICAS).write.parquet(f"{run}/replicas.parquet")
    monkeypatch.setattr(jobs.session, "run_folder", lambda spark, job: second)
    assert jobs.replicate_deletes(spark, run, T0).filter("outcome = 'deleted'").count() == 0
    assert spark.read.parquet(f"{second}/new_conflicts.parquet").count() == 0


def test_replica_is_restored_to_a_past_moment(spark, tmp_path):
    def p(pid, stock, source="postgres"):
        return product(source, pid, stock, stock=stock)

    def logged(source, cid, pid, stock, op="U", at=0, arrived=None):
        row = change(source, cid, "products", pid, p(pid, stock) if stock else "no object", op, int(arrived is not None), hours(at))
        return (*row[:8], None if arrived is None else hours(arrived), None)

    def resolved(cid, pid, winner, at):
        return (cid, "products", pid, "MYSQL", "POSTGRES", image(p(pid, 70)), image(p(pid, 80)), "RESOLVED", T0, hours(at), "x", winner)

    log = [
        logged("postgres", 1, "own", 1), logged("postgres", 2, "own", 2, at=9),
        logged("mysql", 1, "sent", 3, arrived=1), logged("mssql", 1, "sent", 4, arrived=1), logged("mysql", 2, "sent", 5, arrived=9),
        logged("mysql", 3, "pending", 5), logged("postgres", 3, "gone", 1), logged("postgres", 4, "gone", 1, "D", at=1),
        logged("postgres", 5, "new", 1, "I", at=9), logged("postgres", 6, "old", 1, at=9),
        logged("postgres", 7, "text", 0), logged("postgres", 8, "solved", 1, at=2)]
    conflicts = [resolved(1, "solved", "MYSQL", 2), resolved(2, "third", "MSSQL", 2), resolved(3, "custom", "CUSTOM", 2),
                 resolved(4, "later", "MYSQL", 9)]
    held = [p("still", 6), {**p("young", 6), "created_at": hours(9)}, p("own", 2), p("still", 9, "mysql"), p("new", 1)]
    data = store(spark, tmp_path / "data", log, conflicts, products=held)
    found = {r.pk_value: (r.state, r.row_data and json.loads(r.row_data)["stock"])
             for r in jobs.restore_as_of(spark, data, " PG ", hours(5)).collect()}
    assert found == {
        "own": ("held", 1), "sent": ("held", 4), "old": ("unknown", None), "text": ("unknown", None), "solved": ("held", 70),
        "third": ("held", 80), "custom": ("unknown", None), "later": ("unknown", None), "still": ("held", 6)}
