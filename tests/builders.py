"""Small tables built inside tests.  Names, ids and values are made up."""

from __future__ import annotations

import datetime as dt
import json

from syncweave import specs

T0 = dt.datetime(2026, 6, 1, 12, 0, 0)
REPLICAS = [("mysql", 0), ("postgres", 1), ("mssql", 2)]


def product(replica, pid, version=1, writer="MYSQL", stock=10, price="9.99", name=None, at=T0):
    return {"replica": replica, "product_id": pid, "product_name": name or f"Item {pid}", "price": price,
            "stock": stock, "created_at": at, "updated_at": at, "updated_by_db": writer, "row_version": version}


def order(replica, oid, customer="c1", status="PAID", version=1, writer="MYSQL", at=T0):
    return {"replica": replica, "order_id": oid, "customer_id": customer, "order_date": at, "total_amount": "0.00",
            "status": status, "created_at": at, "updated_at": at, "updated_by_db": writer, "row_version": version}


def snapshot_df(spark, table, rows):
    s = specs.spec(table)
    from decimal import Decimal

    cooked = []
    for r in rows:
        r = dict(r)
        for c in s.columns:
            if c.name in r and isinstance(c.dtype, specs.T.DecimalType) and r[c.name] is not None:
                r[c.name] = Decimal(str(r[c.name]))
        cooked.append(tuple(r.get(f.name) for f in s.snapshot_type().fields))
    return spark.createDataFrame(cooked, s.snapshot_type())


def empty_snapshots(spark, **tables):
    return {s.name: snapshot_df(spark, s.name, tables.get(s.name, [])) for s in specs.SYNCED}


def image(row: dict) -> str:
    out = {k: (v.isoformat(sep=" ") if isinstance(v, dt.datetime) else v) for k, v in row.items() if k != "replica"}
    return json.dumps(out, ensure_ascii=False)


def change(source, cid, table, pk, row, op="U", processed=0, at=T0):
    return (cid, table, pk, op, row if isinstance(row, str) else image(row), source, at, processed, None, None)


def change_log_df(spark, rows):
    return spark.createDataFrame(rows, specs.CHANGE_LOG)


def conflicts_df(spark, rows=()):
    return spark.createDataFrame(list(rows), specs.CONFLICTS)
