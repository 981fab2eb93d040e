"""Records with faults that the landed tables rarely have. All rows here are made up."""

import datetime as dt
import shutil

from pyspark.sql import functions as F

from metafold import schemas
from metafold.operators import records as rec
from metafold.plans import record_reports, run_loads, run_reports

NOW = dt.datetime(2024, 4, 1)


def activity_feed(spark, rows):
    """Feed rows from (run, activity, start text, status, last_updated); the rest is null."""
    short = spark.createDataFrame(rows, "pipeline_run_id string, activity_run_id string, activity_run_start string, status string, last_updated timestamp_ntz")
    filled = short.withColumns({"factory_name": F.lit("f"), "resource_group": F.lit("g"), "landed_at": F.lit(NOW).cast("timestamp_ntz")})
    fields = schemas.struct_of(schemas.ACTIVITY_FEED).fields
    return filled.select(*[(F.col(f.name) if f.name in filled.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in fields])


def test_unreadable_activity_time_loads_as_null(spark, scratch):
    feed = activity_feed(spark, [("r", "a", "yesterday", "Succeeded", NOW), (None, "b", None, "Succeeded", NOW)])
    table = run_loads.run_table(spark, f"{scratch}/table", schemas.ACTIVITY_RUNS, fresh=True)
    result = run_loads.upsert_records(table, feed, rec.ACTIVITY, NOW, "me", f"{scratch}/work")
    row = table.read().first()
    assert (row.activity_run_id, row.activity_run_start) == ("a", None) and table.read().count() == 1
    assert rec.with_reject_reason(feed, rec.ACTIVITY).where("reject_reason = 'bad_time'").count() == 1
    assert result.report.first().records_rejected == 1


def test_rows_a_microsecond_apart_stay_distinct(spark):
    later = NOW + dt.timedelta(microseconds=1)
    feed = activity_feed(spark, [("r", "a", None, "Zeroth", NOW), ("r", "a", None, "Zeroth", later), ("r", "a", None, "Zeroth", later)])
    row = rec.activity_latest_state(feed, ["status"], records="records").first()
    assert row.records == 2 and row.last_updated == later


def test_pipelines_without_a_name_have_durations(spark):
    runs = spark.createDataFrame([("f", None, "Succeeded", 10), ("f", "p", "Succeeded", 20)], "factory_name string, pipeline_name string, status string, duration_in_ms long")
    got = {r.pipeline_name: r.p50_ms for r in run_reports.workflow_duration_stats(runs).collect()}
    assert got == {None: 10, "p": 20}


TWICE = '{"a": 1, "a": null}'


def with_output(feed, text):
    return feed.withColumn("output", F.lit(text))


def test_payloads_that_repeat_a_key_are_loaded(spark, scratch):
    one = activity_feed(spark, [("r", "a", None, "Succeeded", NOW)])
    table = run_loads.run_table(spark, f"{scratch}/table", schemas.ACTIVITY_RUNS, fresh=True)
    run_loads.upsert_records(table, with_output(one, TWICE), rec.ACTIVITY, NOW, "me", f"{scratch}/work")
    assert table.read().first().output == '{"a": 1, "a":"None"}'
    for text in ("{'a': 1}", TWICE + " {}", '{"a": 1,, "a": 2}'):
        assert rec.with_load_reject_reason(with_output(one, text), rec.ACTIVITY).first().reject_reason == "invalid_json"


def test_json_reports_accept_repeated_keys(spark, scratch):
    with_output(activity_feed(spark, [("r", "a", None, "Succeeded", NOW)]), TWICE).write.parquet(f"{scratch}/activity_run_feed.parquet")
    parsed = {r.text: r.is_valid for r in record_reports.json_parse_job(spark, scratch).collect()}
    filled = {r.text: r.filled for r in record_reports.json_fill_nulls_job(spark, scratch).collect()}
    assert parsed[TWICE] and filled[TWICE] == '{"a": 1, "a":"None"}'
