"""Resolutions and local writes with the pass that follows, edits at once, the archive."""

import datetime as dt

from syncweave import jobs
from syncweave.operators import changes

from .builders import REPLICAS, T0, change_log_df

NAMES = [r for r, _ in REPLICAS]


def test_archive_keeps_what_the_sync_needs(spark):
    def handled(cid, days, source="mysql", processed=1):
        at = T0 - dt.timedelta(days=days)
        return (cid, "products", "p", "U", "{}", source, at, processed, at if processed else None, None)

    log = change_log_df(spark, [handled(1, 50), handled(1, 50), handled(2, 30), handled(3, 31), handled(4, 90, processed=0),
                                handled(5, 60), handled(1, 70, "mssql")])
    judged = changes.to_archive(log, T0)
    assert {(r.source_db, r.change_id): r.archived for r in judged.collect()} == {
        ("mysql", 1): True, ("mysql", 2): False, ("mysql", 3): True, ("mysql", 4): False, ("mysql", 5): False,
        ("mssql", 1): False}
    live = judged.filter("not archived").select(*log.columns)
    assert changes.to_archive(live, T0).filter("archived").count() == 0
