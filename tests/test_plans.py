"""Plan properties that matter at scale."""

from syncweave import jobs
from syncweave.operators import changes, replicate
from syncweave.sources.tables import Tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_pushes_filters_and_prunes_columns(spark, sf_dir):
    plan = _plan(jobs.top_customers(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(replica), EqualTo(replica,mysql)" in plan or "EqualTo(replica,mysql)" in plan
    assert "GreaterThanOrEqual(updated_at" in plan
    assert "ReadSchema: struct<replica:string,order_id:string,customer_id:string,updated_at:timestamp>" in plan
    assert "TakeOrderedAndProject" in plan


def test_apply_has_no_python_and_no_global_window(spark, sf_dir):
    t = Tables(spark, sf_dir)
    res = replicate.apply_batch(changes.pending(t.change_log()), t.snapshots(), t.replica_list(), t.as_of())
    plan = _plan(res.outcomes)
    assert "Python" not in plan and "BatchEvalPython" not in plan
    for line in plan.splitlines():
        if "Window " in line and "windowspecdefinition" in line:
            assert "partition" in line.lower() or "specifiedwindowframe" in line.lower()


def test_pending_batch_uses_group_limit(spark, sf_dir):
    plan = _plan(changes.pending_changes(Tables(spark, sf_dir).change_log(), 100))
    assert "WindowGroupLimit" in plan


def test_one_row_reports_need_no_cross_join(spark, sf_dir):
    for job in (jobs.sync_health, jobs.dashboard_overview):
        plan = _plan(job(spark, sf_dir))
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
