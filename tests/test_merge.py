"""The five-run merge scenario: stored runs r1..r5 on January 1..5, a landed feed in
January, now = the 10th and a one-day look-back."""

import datetime as dt

from pyspark.sql import functions as F

from metafold import schemas
from metafold.plans import run_loads as rl
from metafold.sinks.tables import VersionedTable

NOW = dt.datetime(2024, 1, 10)


def day(d, h=0):
    return dt.datetime(2024, 1, d, h)


def _stored_activity(run, act, status, d):
    return (
        "{}", "pl", run, act, "Copy", act, "ls", status, day(1), day(1, 1), 1000, "00:00:01",
        "{}", "{}", "{}", day(d), day(d), "old_actor", "old_actor", "rg", "f",
    )


def _feed(run, act, status, d):
    return (
        '{"x": null}', "pl", run, act, "Copy", act, "ls", status,
        "2024-01-02T00:00:00Z", "2024-01-02T01:00:00+01:00", 3_600_000, '{"i": 1}', None, "null",
        day(d), "rg", "f", day(d, 1),
    )


def _setup(spark, scratch):
    runs = spark.createDataFrame(
        [(None, f"r{i}", f"r{i}", True, "pl", None, None, None, day(i), "x", "y", 1, "00:00:00",
          "Succeeded", None, day(i), day(i), "a", "a", "rg", "f") for i in range(1, 6)],
        schemas.struct_of(schemas.STORED_PIPELINE_RUNS),
    )
    stored = spark.createDataFrame(
        [
            _stored_activity("r1", "a1", "Succeeded", 7),
            _stored_activity("r2", "a2", "InProgress", 8),
            _stored_activity("r2", "a3", "Succeeded", 8),
            _stored_activity("r5", "a6", "Queued", 8),
        ],
        schemas.struct_of(schemas.ACTIVITY_RUNS),
    )
    feed = spark.createDataFrame(
        [
            _feed("r1", "a1", "Failed", 9),
            _feed("r2", "a2", "Succeeded", 9),
            _feed("r2", "a2", "Succeeded", 9),
            _feed("r3", "a4", "Failed", 9),
            _feed("r4", "a5", "Succeeded", 4),
            _feed("r5", "a6", "Succeeded", 9),
        ],
        schemas.struct_of(schemas.ACTIVITY_FEED),
    )
    table = rl.seeded_table(spark, scratch, "activity_runs", schemas.ACTIVITY_RUNS, stored)
    return table, feed, runs


def test_merge_scenario(spark, scratch):
    table, feed, runs = _setup(spark, scratch)
    result = rl.load_activity_runs(table, feed, runs, scratch, now=NOW, lookback_days=1, max_runs=999)
    assert (result.inserted, result.updated, result.status) == (1, 1, "loaded")
    rows = {r.activity_run_id: r for r in table.read().collect()}
    assert len(rows) == 5
    assert rows["a1"].status == "Succeeded"
    a2 = rows["a2"]
    assert a2.status == "Succeeded" and a2.etl_update_ts == NOW
    assert (a2.etl_insert_ts, a2.etl_insert_id, a2.etl_update_id) == (day(8), "old_actor", "old_actor")
    assert a2.additional_properties == '{"x":"None"}'
    assert a2.error == "{}" and a2.output == "{}"
    assert a2.activity_run_end == dt.datetime(2024, 1, 2, 0, 0)
    assert a2.duration_hh_mi_ss == "01:00:00"
    assert rows["a3"].etl_update_ts == day(8)
    assert rows["a4"].etl_insert_ts == NOW and rows["a4"].etl_insert_id == "svc_spark_loader"
    assert rows["a6"].status == "Queued"
    report = {r.factory_name: r for r in result.report.collect()}
    assert (report["f"].inserted, report["f"].updated, report["f"].records_read) == (1, 1, 3)


def test_replay_changes_only_update_time(spark, scratch):
    table, feed, runs = _setup(spark, scratch)
    rl.upsert_records(table, feed, rl.rec.ACTIVITY, NOW, "svc", scratch)
    first = {r.activity_run_id: r.asDict() for r in table.read().collect()}
    later = dt.datetime(2024, 1, 11)
    again = rl.upsert_records(table, feed, rl.rec.ACTIVITY, later, "svc", scratch)
    assert again.inserted == 0
    second = {r.activity_run_id: r.asDict() for r in table.read().collect()}
    assert first.keys() == second.keys()
    for key, row in second.items():
        before = first[key]
        changed = {c for c in row if row[c] != before[c]}
        assert changed <= {"etl_update_ts"}
    keys = table.read().groupBy("pipeline_run_id", "activity_run_id").count()
    assert keys.where(F.col("count") > 1).count() == 0


def test_empty_batch_skips_merge(spark, scratch):
    table, feed, runs = _setup(spark, scratch)
    before = sorted(map(tuple, table.read().collect()))
    result = rl.upsert_records(table, feed.limit(0), rl.rec.ACTIVITY, NOW, "svc", scratch)
    assert (result.records_read, result.inserted, result.updated, result.status) == (0, 0, 0, "empty")
    assert sorted(map(tuple, table.read().collect())) == before


def test_failed_write_keeps_old_table(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t", schemas.CATALOG, fresh=True)
    good = spark.createDataFrame(
        [("rg", "f", "1", "n", "t", "{}", "e", NOW, NOW, "a", "a")], schemas.struct_of(schemas.CATALOG)
    )
    table.replace(good)
    bad = good.withColumn("name", F.when(F.lit(True), F.raise_error(F.lit("boom"))).cast("string"))
    try:
        table.replace(bad)
        raised = False
    except Exception:
        raised = True
    assert raised
    assert [r.name for r in table.read().collect()] == ["n"]


def test_refresh_to_empty_empties_partition(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t", schemas.CATALOG, fresh=True)
    rows = [("rg", f, "1", "n", "t", "{}", "e", NOW, NOW, "a", "a") for f in ("f1", "f2")]
    table.replace(spark.createDataFrame(rows, schemas.struct_of(schemas.CATALOG)))
    empty = spark.createDataFrame([], schemas.struct_of(schemas.CATALOG))
    table.replace(empty, scope=[("rg", "f1")])
    assert [r.factory_name for r in table.read().collect()] == ["f2"]


def test_files_follow_partitions_not_tasks(spark, scratch):
    rows = [(*_stored_activity(f"r{i}", f"a{i}", "Succeeded", 7)[:-1], f"f{i % 3}") for i in range(300)]
    stored = spark.createDataFrame(rows, schemas.struct_of(schemas.ACTIVITY_RUNS)).repartition(8)
    table = rl.seeded_table(spark, scratch, "activity_runs", schemas.ACTIVITY_RUNS, stored)
    assert len(table.read().inputFiles()) == 3
    assert table.read().count() == 300
    assert {r.factory_name for r in table.read([("rg", "f1")]).collect()} == {"f1"}
