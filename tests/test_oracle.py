import pytest
from metafold.plans import record_reports as rr
from metafold.plans import run_reports as runr
from tests.oracle import assert_same, duck


# Latest-state reports: the winner per key is unique at sf0.01 (the odd tables hold
# records tied on both recency columns, where either winner is right).
LATEST = {
    "latest_activity_state": (rr.latest_activity_state_job, rr.LATEST_ACTIVITY_STATE_SQL),
    "failed_activity_errors": (rr.failed_activity_errors_job, rr.FAILED_ACTIVITY_ERRORS_SQL),
    "activity_linked_service_usage": (rr.activity_linked_service_usage_job, rr.ACTIVITY_LINKED_SERVICE_USAGE_SQL),
    "longest_activities_top_k": (rr.longest_activities_top_k_job, rr.LONGEST_ACTIVITIES_TOP_K_SQL),
    "latest_workflow_run_state": (runr.latest_workflow_run_state_job, runr.LATEST_WORKFLOW_RUN_STATE_SQL),
    "workflow_success_rate": (runr.workflow_success_rate_job, runr.WORKFLOW_SUCCESS_RATE_SQL),
    "stuck_runs": (runr.stuck_runs_job, runr.STUCK_RUNS_SQL),
    "daily_run_status_counts": (runr.daily_run_status_counts_job, runr.DAILY_RUN_STATUS_COUNTS_SQL),
    "rerun_groups": (runr.rerun_groups_job, runr.RERUN_GROUPS_SQL),
    "workflow_duration_stats": (runr.workflow_duration_stats_job, runr.WORKFLOW_DURATION_STATS_SQL),
}


@pytest.mark.parametrize("name", sorted(LATEST))
def test_latest_state_report_matches_reference_sql(spark, sf001, name):
    job, sql = LATEST[name]
    assert_same(job(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_load_report_matches_reference_sql(spark, data_dir, scale):
    import os

    from metafold.plans import run_loads

    root = os.path.join(data_dir, scale)
    assert_same(run_loads.load_report_job(spark, root), duck(root), run_loads.LOAD_REPORT_SQL)


TRIGGER_JSON = ("additional_properties", "annotations", "pipelines_and_params", "events", "schedule_times", "schedule_week_days",
                "schedule_month_days", "schedule_monthly_occurrences", "retry_policy_properties", "depends_on")


def test_merge_upsert_matches_reference_sql(spark, sf001):
    from metafold.plans import run_loads

    df = run_loads.merge_upsert_job(spark, sf001)
    json_cols = ("additional_properties", "input", "output", "error")
    assert_same(df, duck(sf001), run_loads.MERGE_UPSERT_SQL, json_cols)
