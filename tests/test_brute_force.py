"""Queries without a SQL statement, checked against plain-Python versions."""

import datetime as dt
import json
from decimal import Decimal
from syncweave.operators import monitor
from syncweave.sources.tables import Tables

HASHED = ("$2a$", "$2b$", "$2y$", "$2x$", "$bcrypt", "$argon2", "pbkdf2:")


def _tables(spark, data_root):
    return Tables(spark, f"{data_root}/odd")


def test_open_conflict_growth(spark, data_root):
    t = _tables(spark, data_root)
    rows = t.conflicts().collect()
    hour = 3600
    epoch = dt.datetime(1970, 1, 1)

    def bucket(ts):
        return int((ts - epoch).total_seconds() // hour)

    first = min(bucket(r.created_at) for r in rows)
    last = max(max(bucket(r.created_at), bucket(r.resolved_at) if r.resolved_at else 0) for r in rows)
    want, prev = [], 0
    for b in range(first, last + 1):
        end = epoch + dt.timedelta(seconds=(b + 1) * hour)
        n = sum(1 for r in rows if r.created_at < end and (r.status == "OPEN" or (r.resolved_at and r.resolved_at >= end)))
        if n > prev:
            want.append((end, n, n - prev))
        prev = n
    got = [(r.observed_at, r.open_count, r.rise) for r in monitor.open_conflict_growth(t.conflicts()).collect()]
    assert got == want


def test_product_matrix(spark, data_root):
    t = _tables(spark, data_root)
    rl = t.replica_list()
    names = [n for n, _ in rl]
    rows = [r for r in t.snapshot("products").collect() if r.replica in names]
    recent = {}
    for n in names:
        mine = sorted((r for r in rows if r.replica == n), key=lambda r: (-r.updated_at.timestamp(), r.product_id))
        recent[n] = mine[:8]
    by_id = {}
    for n in names:
        for r in recent[n]:
            by_id.setdefault(r.product_id, {})[n] = r
    want = []
    for pid, per in by_id.items():
        first = per[[n for n in names if n in per][0]]
        prices = {r.price for r in per.values() if r.price is not None}
        stocks = {r.stock for r in per.values() if r.stock is not None}
        want.append((first.product_name, pid, len(prices) > 1 or len(stocks) > 1 or len(per) < len(names),
                     [n for n in names if n not in per],
                     {n: (r.price, r.stock, r.row_version or 1) for n, r in per.items()}))
    want = sorted(want, key=lambda x: (x[0].encode("utf-8"), x[1]))[:8]
    got = [(r.product_name, r.product_id, r.has_diff, r.missing_dbs,
            {k: (v.price, v.stock, v.row_version) for k, v in r.per_db.items()})
           for r in monitor.product_matrix(t.snapshot("products"), rl, 8).collect()]
    assert got == want


def test_unlimited_product_list_positions(spark, data_root):
    from syncweave import jobs

    rows = jobs.list_products(spark, f"{data_root}/sf0.1", replica=" MySQL ", limit=0).collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    keys = [(-r.updated_at.timestamp(), r.product_id) for r in rows]
    assert keys == sorted(keys)
    n = Tables(spark, f"{data_root}/sf0.1").snapshot("products").filter("replica = 'mysql'").count()
    assert len(rows) == n
