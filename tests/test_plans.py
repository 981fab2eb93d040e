"""Plan checks: no Python in the hot path, filters reach the scan, hot keys split."""

from metafold.operators import incremental as inc
from metafold.plans import load_planning as lp
from metafold.plans import record_reports as rr
from metafold.plans import run_reports as runr
from metafold.plans.settings import REPORT_TIME
from metafold.sources.landed import read_landed


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs(spark, sf001):
    for job in (rr.latest_activity_state_job, rr.project_activity_job, runr.consecutive_failures_job, lp.pending_runs_job):
        text = _plan(job(spark, sf001))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_factory_filter_reaches_scan(spark, sf001):
    df = read_landed(spark, sf001, "activity_run_feed", [("rg-finance-prod", "fct-ledger-core")])
    text = _plan(df)
    assert "PushedFilters" in text and "factory_name" in text.split("PushedFilters")[1].split("]")[0]


def test_load_window_reaches_scan(spark, sf001):
    for feed, stored in (("activity_run_feed", "stored_activity_runs"), ("pipeline_run_feed", "stored_pipeline_runs")):
        table, records = read_landed(spark, sf001, stored), read_landed(spark, sf001, feed)
        windows = inc.lookback_windows(inc.watermarks(inc.factories_of(table), table, REPORT_TIME), REPORT_TIME, 1)
        pushed = _plan(inc.in_window(records, windows)).split("PushedFilters: ")[1].split("ReadSchema")[0]
        assert "GreaterThanOrEqual(last_updated" in pushed


def test_column_pruning(spark, sf001):
    df = read_landed(spark, sf001, "activity_run_feed").select("factory_name", "status")
    text = _plan(df)
    assert "ReadSchema: struct<status:string,factory_name:string>" in text


def test_top_k_uses_window_group_limit(spark, sf001):
    text = _plan(lp.oldest_first_batch_job(spark, sf001))
    assert "WindowGroupLimit" in text


def test_results_do_not_depend_on_session_time_zone(spark, sf001):
    from metafold.plans import trigger_timing as tt

    jobs = (runr.daily_run_status_counts_job, rr.failed_activity_errors_job, tt.expected_schedule_fires_job)
    before = [sorted(map(tuple, j(spark, sf001).collect()), key=repr) for j in jobs]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        after = [sorted(map(tuple, j(spark, sf001).collect()), key=repr) for j in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
