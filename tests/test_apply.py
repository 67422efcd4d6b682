"""The set-based apply against the rule applied one change at a time."""

import random

from pyspark.sql import functions as F

from syncweave import specs
from syncweave.operators import changes, replicate
from syncweave.plans.sync import drain_batches

from .builders import REPLICAS, T0, change, change_log_df, empty_snapshots, order, product
from .sequential_model import apply_sequential


def outcomes(result):
    return {(r.source_db, r.change_id, r.target_db): r.action for r in result.outcomes.collect()}


def test_stale_versions_conflict_then_update(spark):
    # target at version 5 written by POSTGRES; mysql sends versions 3, 5, 2
    snaps = empty_snapshots(spark, products=[product("postgres", "p1", 5, "POSTGRES"),
                                             product("mssql", "p1", 5, "POSTGRES")])
    log = change_log_df(spark, [change("mysql", i + 1, "products", "p1", product("mysql", "p1", v))
                                for i, v in enumerate([3, 5, 2])])
    res = replicate.apply_batch(log, snaps, REPLICAS, T0)
    got = outcomes(res)
    assert [got[("mysql", i, "postgres")] for i in (1, 2, 3)] == ["conflict", "update", "update"]
    state = {r.replica: r for r in res.states["products"].collect()}
    assert state["postgres"].row_version == 2 and state["postgres"].updated_by_db == "MYSQL"


def test_same_writer_and_absent_target(spark):
    snaps = empty_snapshots(spark, products=[product("postgres", "p1", 5, "MYSQL")])
    log = change_log_df(spark, [change("mysql", i + 1, "products", "p1", product("mysql", "p1", v))
                                for i, v in enumerate([3, 5, 2])])
    got = outcomes(replicate.apply_batch(log, snaps, REPLICAS, T0))
    assert [got[("mysql", i, "postgres")] for i in (1, 2, 3)] == ["update"] * 3
    assert [got[("mysql", i, "mssql")] for i in (1, 2, 3)] == ["insert", "update", "update"]


def test_concurrent_edits_without_and_with_conflict(spark):
    synced = [order(r, "301", version=1, writer="MYSQL") for r, _ in REPLICAS]
    # postgres and mysql both move order 301 to version 2: no conflict, replicas disagree
    rows = [order("mysql", "301", status="CANCELLED", version=2), order("postgres", "301", status="PAID",
                                                                        version=2, writer="POSTGRES"),
            order("mssql", "301")]
    snaps = empty_snapshots(spark, orders=rows)
    log = change_log_df(spark, [change("mysql", 1, "orders", "301", rows[0]),
                                change("postgres", 1, "orders", "301", rows[1])])
    res = replicate.apply_batch(log, snaps, REPLICAS, T0)
    assert "conflict" not in outcomes(res).values()
    final = {r.replica: r.status for r in res.states["orders"].collect()}
    assert final == {"mysql": "PAID", "postgres": "CANCELLED", "mssql": "PAID"}
    # postgres writes twice (versions 2 and 3): one conflict, all end PAID at version 3
    pg3 = order("postgres", "301", status="PAID", version=3, writer="POSTGRES")
    snaps = empty_snapshots(spark, orders=[rows[0], pg3, synced[2]])
    log = change_log_df(spark, [change("mysql", 1, "orders", "301", rows[0]),
                                change("postgres", 1, "orders", "301", rows[1]),
                                change("postgres", 2, "orders", "301", pg3)])
    res = replicate.apply_batch(log, snaps, REPLICAS, T0)
    got = outcomes(res)
    assert [k for k, v in got.items() if v == "conflict"] == [("mysql", 1, "postgres")]
    final = {r.replica: (r.status, r.row_version) for r in res.states["orders"].collect()}
    assert final == {"mysql": ("PAID", 3), "postgres": ("PAID", 3), "mssql": ("PAID", 3)}
    c = res.conflicts.collect()[0]
    assert '"row_version":2' in c.source_row_data and '"row_version":3' in c.target_row_data


def test_odd_images(spark):
    # made-up images in the formats the three dialects write, plus broken ones
    imgs = [
        '{"product_id":"p1","product_name":"A","price":1.5,"stock":true,'
        '"updated_at":"2026-08-25T06:01:50.3589315Z","row_version":0}',
        '{"product_id":"","product_name":"B","price":"2.00","stock":3,"created_at":"2026-06-01 00:00:00.000000"}',
        'not json',
        '{"product_id":"p4","product_name":"D","price":"abc","stock":1}',
    ]
    log = change_log_df(spark, [change("mssql", i + 1, "products", pk, img, op="I")
                                for i, (pk, img) in enumerate(zip(["p1", "p2", "p3", "p4"], imgs))]
                        + [change("mssql", 9, "audit_log", "x", "{}", op="I")])
    dec = {r.change_id: r for r in replicate.decode_products(log).collect()}
    assert dec[1].stock == 1 and dec[1].row_version == 0 and dec[1].updated_at.microsecond == 358931
    assert dec[2].product_id == "p2" and not dec[2].bad
    assert dec[3].bad and dec[4].bad and 9 not in dec
    got = outcomes(replicate.apply_batch(log, empty_snapshots(spark), REPLICAS, T0))
    assert got[("mssql", 1, "mysql")] == "insert" and got[("mssql", 3, "mysql")] == "failed"
    assert got[("mssql", 9, "postgres")] == "ignored"


def _random_world(rng, n):
    """Many independent little worlds, each with its own keys."""
    snaps, log, model_changes, state = [], [], [], {}
    ids = {r: 0 for r, _ in REPLICAS}
    for w in range(n):
        keys = [f"w{w}-k{j}" for j in range(rng.randint(1, 2))]
        for k in keys:
            for r, _ in REPLICAS:
                if rng.random() < 0.7:
                    v = rng.randint(0, 4)
                    wr = rng.choice(["MYSQL", "POSTGRES", "MSSQL", "ADMIN"])
                    snaps.append(product(r, k, v, wr))
                    state[(r, "products", k)] = (v, wr)
        for _ in range(rng.randint(1, 8)):
            src = rng.choice([r for r, _ in REPLICAS])
            ids[src] += rng.randint(1, 3)
            k = rng.choice(keys)
            v = rng.randint(0, 5)
            op = rng.choice(["I", "U", "U", "D"])
            log.append(change(src, ids[src], "products", k, product(src, k, v, src.upper()), op=op))
            model_changes.append({"source_db": src, "change_id": ids[src], "table_name": "products", "op_type": op,
                                  "key": k, "version": v, "bad": False})
    return snaps, log, model_changes, state


def test_matches_sequential_model_on_random_batches(spark):
    rng = random.Random(7)
    snaps, log, model_changes, state = _random_world(rng, 400)
    res = replicate.apply_batch(change_log_df(spark, log), empty_snapshots(spark, products=snaps), REPLICAS, T0)
    want, final = apply_sequential(model_changes, state, [r for r, _ in REPLICAS], specs.SYNCED_NAMES)
    assert outcomes(res) == want
    got_state = {(r.replica, "products", r.product_id): (r.row_version, r.updated_by_db)
                 for r in res.states["products"].collect()}
    assert got_state == final


def test_bounded_passes_match_sequential_model(spark):
    rng = random.Random(11)
    snaps, log, model_changes, state = _random_world(rng, 150)
    log_df = change_log_df(spark, log)
    batches = drain_batches(log_df, 3)
    passes = {(r.source_db, r.change_id): r["pass"] for r in batches.collect()}
    for c in model_changes:
        c["pass"] = passes[(c["source_db"], c["change_id"])]
    res = replicate.apply_batch(batches, empty_snapshots(spark, products=snaps), REPLICAS, T0)
    want, _ = apply_sequential(model_changes, state, [r for r, _ in REPLICAS], specs.SYNCED_NAMES)
    assert outcomes(res) == want


def test_whole_tables_match_model(spark, data_root):
    for sub in ("odd", "sf0.01"):
        from syncweave.sources.tables import Tables

        t = Tables(spark, f"{data_root}/{sub}")
        rl = t.replica_list()
        batch = changes.pending(t.change_log())
        ch = replicate._decoded_batch(batch, rl).select(
            "source_db", "change_id", "table_name", "op_type", "key", "bad",
            F.col("image.row_version").alias("version")).collect()
        other = batch.filter(~F.col("table_name").isin(list(specs.SYNCED_NAMES))).select(
            "source_db", "change_id", "table_name", "op_type").collect()
        model = [r.asDict() for r in ch] + [dict(r.asDict(), key=None, bad=False, version=None) for r in other]
        state = {}
        for s in specs.SYNCED:
            for r in t.snapshot(s.name).select("replica", s.key, "row_version", "updated_by_db").collect():
                state[(r[0], s.name, r[1])] = (r[2], r[3])
        want, _ = apply_sequential(model, state, [n for n, _ in rl], specs.SYNCED_NAMES)
        assert outcomes(replicate.apply_batch(batch, t.snapshots(), rl, t.as_of())) == want


def test_conflict_ids_follow_batch_order(spark):
    snaps = empty_snapshots(spark, products=[product(r, "p1", 9, "ADMIN") for r, _ in REPLICAS])
    log = change_log_df(spark, [change("mssql", 5, "products", "p1", product("mssql", "p1", 1)),
                                change("mysql", 7, "products", "p1", product("mysql", "p1", 1))])
    res = replicate.apply_batch(log, snaps, REPLICAS, T0)
    existing = spark.createDataFrame([(41,)], "conflict_id long")
    rows = replicate.number_conflicts(res.conflicts, existing, T0).orderBy("conflict_id").collect()
    assert [(r.conflict_id, r.source_db, r.target_db) for r in rows] == [
        (42, "MYSQL", "POSTGRES"), (43, "MYSQL", "MSSQL"), (44, "MSSQL", "MYSQL"), (45, "MSSQL", "POSTGRES")]


def test_order_holds_for_large_ranks_and_ids(spark):
    far = 1 << 42
    ranks = [("mysql", 3), ("postgres", 5_000), ("mssql", 70_000)]
    snaps = empty_snapshots(spark, products=[product(r, "p1", 9, "ADMIN") for r, _ in ranks])
    log = change_log_df(spark, [change("mssql", 5, "products", "p1", product("mssql", "p1", 1)),
                                change("mysql", far, "products", "p1", product("mysql", "p1", 1)),
                                change("mysql", far * 2, "products", "p1", product("mysql", "p1", 1)),
                                change("postgres", 1, "products", "p1", product("postgres", "p1", 1))])
    batch = log.withColumn("pass", F.when(F.col("source_db") == "mssql", 1).otherwise(2))
    res = replicate.apply_batch(batch, snaps, ranks, T0)
    existing = spark.createDataFrame([(0,)], "conflict_id long")
    rows = replicate.number_conflicts(res.conflicts, existing, T0).orderBy("conflict_id").collect()
    assert [(r.source_db, r.change_id, r.target_db) for r in rows] == [
        ("MSSQL", 5, "MYSQL"), ("MSSQL", 5, "POSTGRES"), ("MYSQL", far, "POSTGRES"), ("MYSQL", far, "MSSQL"),
        ("MYSQL", far * 2, "POSTGRES"), ("MYSQL", far * 2, "MSSQL"), ("POSTGRES", 1, "MYSQL"), ("POSTGRES", 1, "MSSQL")]


def test_matches_model_when_changes_span_many_chunks(spark):
    # change ids spaced so that consecutive changes of one key fall in different chunks,
    # which exercises the prefix carried from earlier chunks
    rng = random.Random(23)
    snaps, log, model_changes, state = _random_world(rng, 200)
    spread = replicate.CHUNK // 3 + 7
    log = [(c[0] * spread,) + tuple(c[1:]) for c in log]
    for c in model_changes:
        c["change_id"] *= spread
    res = replicate.apply_batch(change_log_df(spark, log), empty_snapshots(spark, products=snaps), REPLICAS, T0)
    want, final = apply_sequential(model_changes, state, [r for r, _ in REPLICAS], specs.SYNCED_NAMES)
    assert outcomes(res) == want
    got_state = {(r.replica, "products", r.product_id): (r.row_version, r.updated_by_db)
                 for r in res.states["products"].collect()}
    assert got_state == final


def test_numbering_is_gapless_across_buckets(spark):
    from syncweave.functions.sequence import BUCKET, number_within

    rng = random.Random(5)
    rows = [(rng.choice(["a", "b", "c"]), rng.randrange(0, BUCKET * 40)) for _ in range(3000)]
    rows = list({(g, v): None for g, v in rows})
    df = spark.createDataFrame(rows, "g string, v long")
    from pyspark.sql import functions as F

    got = {(r.g, r.v): r.position for r in number_within(df, ["g"], ["v"], F.floor(F.col("v") / BUCKET)).collect()}
    want = {}
    for g in "abc":
        for i, v in enumerate(sorted(v for gg, v in rows if gg == g), 1):
            want[(g, v)] = i
    assert got == want
