"""Administrator's worklists on small tables.  All rows are made up."""

import datetime as dt

from syncweave import specs
from syncweave.operators import migrate

from .builders import REPLICAS, T0, empty_snapshots, product

NAMES = [r for r, _ in REPLICAS]


def conflict(cid, table, pk, source, target, source_image, status="OPEN", at=T0):
    return (cid, table, pk, source, target, source_image, "{}", status, at, None, None, None)


def test_only_ranges_that_differ_are_compared(spark):
    def customer(replica, i, **values):
        return {**product(replica, "x"), "customer_id": f"c{i}", "customer_name": "Ann", "email": "a", "phone": None, **values}

    rows = [customer(r, i) for r in NAMES for i in range(300) if (r, i) != ("mssql", 7)]
    rows += [customer(r, "swapped", **({"email": None, "phone": "a"} if r == "mssql" else {})) for r in NAMES]
    rows += [customer("mysql", "alone")]
    spec, held = specs.CUSTOMERS, empty_snapshots(spark, customers=rows)["customers"]
    found = migrate.digest_drift(held, spec, REPLICAS).collect()
    assert {r.customer_id for r in found} == {"c7", "cswapped", "calone"}
    assert sorted(found) == sorted(migrate.replica_drift(held, spec, REPLICAS).collect())
    assert migrate.differing_rows(held, spec, REPLICAS, 1 << 14).count() < 30
    assert migrate.differing_rows(held.filter("customer_id = 'c1'"), spec, REPLICAS, 4).count() == 0
