"""Declared schemas of the landed inputs and of the ten output tables.

Landed inputs are always read with these schemas, never inferred, so a missing or extra
file column cannot change a job's types. Column order of the output tables is fixed.
"""

from __future__ import annotations

from pyspark.sql import types as T

FACTORY_KEYS = ("resource_group", "factory_name")

# Landed definition listing pages: one row per landed page.
LISTING_PAGES = (
    "page_id bigint, resource_group string, factory_name string, entity string, "
    "listing_at timestamp_ntz, page_no int, value array<string>, next_link string, "
    "landed_at timestamp_ntz"
)

ACTIVITY_FEED = (
    "additional_properties string, pipeline_name string, pipeline_run_id string, "
    "activity_name string, activity_type string, activity_run_id string, "
    "linked_service_name string, status string, activity_run_start string, "
    "activity_run_end string, duration_in_ms bigint, input string, output string, "
    "error string, last_updated timestamp_ntz, resource_group string, factory_name string, "
    "landed_at timestamp_ntz"
)

PIPELINE_RUN_FEED = (
    "additional_properties string, run_id string, run_group_id string, is_latest boolean, "
    "pipeline_name string, parameters string, run_dimensions string, invoked_by string, "
    "last_updated timestamp_ntz, run_start string, run_end string, duration_in_ms bigint, "
    "status string, message string, resource_group string, factory_name string, "
    "landed_at timestamp_ntz"
)

TRIGGER_RUN_FEED = (
    "additional_properties string, trigger_run_id string, trigger_name string, "
    "trigger_type string, trigger_run_timestamp string, status string, properties string, "
    "triggered_pipelines string, run_dimension string, dependency_status string, "
    "resource_group string, factory_name string, landed_at timestamp_ntz"
)

STORED_PIPELINE_RUNS = (
    "additional_properties string, run_id string, run_group_id string, is_latest boolean, "
    "pipeline_name string, parameters string, run_dimensions string, invoked_by string, "
    "last_updated timestamp_ntz, run_start string, run_end string, duration_in_ms bigint, "
    "duration_hh_mi_ss string, status string, message string, etl_insert_ts timestamp_ntz, "
    "etl_update_ts timestamp_ntz, etl_insert_id string, etl_update_id string, "
    "resource_group string, factory_name string"
)

STORED_ACTIVITY_RUNS = (
    "additional_properties string, pipeline_name string, pipeline_run_id string, "
    "activity_name string, activity_type string, activity_run_id string, "
    "linked_service_name string, status string, activity_run_start string, "
    "activity_run_end string, duration_in_ms bigint, duration_hh_mi_ss string, input string, "
    "output string, error string, etl_insert_ts timestamp_ntz, etl_update_ts timestamp_ntz, "
    "etl_insert_id string, etl_update_id string, resource_group string, factory_name string"
)

LOAD_REQUESTS = (
    "request_id bigint, api_name string, resource_group string, factory_name string, "
    "api_limit int, watermark_offset int, requested_at timestamp_ntz, body string"
)

LANDED = {
    "listing_pages": LISTING_PAGES,
    "activity_run_feed": ACTIVITY_FEED,
    "pipeline_run_feed": PIPELINE_RUN_FEED,
    "trigger_run_feed": TRIGGER_RUN_FEED,
    "stored_pipeline_runs": STORED_PIPELINE_RUNS,
    "stored_activity_runs": STORED_ACTIVITY_RUNS,
    "load_requests": LOAD_REQUESTS,
    "load_request_queue": LOAD_REQUESTS,
}

AUDIT = (
    "etl_insert_ts timestamp_ntz, etl_update_ts timestamp_ntz, "
    "etl_insert_id string, etl_update_id string"
)

# Output tables. Every table ends with the four audit columns; the factory columns
# follow them in the run tables and lead in the definition tables.
ACTIVITY_RUNS = (
    "additional_properties string, pipeline_name string, pipeline_run_id string, "
    "activity_name string, activity_type string, activity_run_id string, "
    "linked_service_name string, status string, activity_run_start timestamp_ntz, "
    "activity_run_end timestamp_ntz, duration_in_ms bigint, duration_hh_mi_ss string, "
    "input string, output string, error string, " + AUDIT + ", resource_group string, factory_name string"
)

PIPELINE_RUNS = (
    "additional_properties string, run_id string, run_group_id string, is_latest boolean, "
    "pipeline_name string, parameters string, run_dimensions string, invoked_by string, "
    "last_updated timestamp_ntz, run_start timestamp_ntz, run_end timestamp_ntz, "
    "duration_in_ms bigint, duration_hh_mi_ss string, status string, message string, "
    + AUDIT + ", resource_group string, factory_name string"
)

TRIGGER_RUNS = (
    "additional_properties string, trigger_run_id string, trigger_name string, "
    "trigger_type string, trigger_run_timestamp timestamp_ntz, status string, "
    "properties string, triggered_pipelines string, run_dimension string, "
    "dependency_status string, " + AUDIT + ", resource_group string, factory_name string"
)

CATALOG = (
    "resource_group string, factory_name string, id string, name string, type string, "
    "properties string, etag string, " + AUDIT
)

TRIGGER_MASTER = (
    "resource_group string, factory_name string, additional_properties string, id string, "
    "name string, etag string, type string, description string, runtime_state string, "
    "annotations string, pipelines_and_params string, " + AUDIT
)

EVENT_TRIGGER = (
    "resource_group string, factory_name string, additional_properties string, id string, "
    "name string, blob_path_begins_with string, blob_path_ends_with string, "
    "ignore_empty_blobs boolean, events string, scope string, " + AUDIT
)

SCHEDULE_TRIGGER = (
    "resource_group string, factory_name string, additional_properties string, id string, "
    "name string, frequency string, interval int, start_time timestamp_ntz, "
    "end_time timestamp_ntz, time_zone string, schedule_times string, "
    "schedule_week_days string, schedule_month_days string, "
    "schedule_monthly_occurrences string, " + AUDIT
)

TUMBLING_TRIGGER = (
    "resource_group string, factory_name string, additional_properties string, id string, "
    "name string, frequency string, interval int, start_time timestamp_ntz, "
    "end_time timestamp_ntz, time_zone string, delay string, max_concurrency int, "
    "retry_policy_properties string, retry_policy_count int, "
    "retry_policy_interval_in_seconds int, depends_on string, schedule_times string, " + AUDIT
)


def struct_of(ddl: str) -> T.StructType:
    """The StructType of a DDL column list."""
    return T.StructType.fromDDL(ddl)


def names_of(ddl: str) -> list[str]:
    """Column names of a DDL column list, in order (no session needed)."""
    names, depth, start = [], 0, 0
    for i, ch in enumerate(ddl + ","):
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        elif ch == "," and depth == 0:
            names.append(ddl[start:i].split()[0])
            start = i + 1
    return names
