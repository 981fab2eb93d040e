"""Queues of load requests. All requests here are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from metafold import schemas
from metafold.plans import request_runs, run_loads, settings

NOW = settings.REPORT_TIME


def queue_of(spark, rows):
    """Requests from (api_name, group, factory, limit, days), a minute apart, with ids that fall."""
    full = [(100 - i, *r, NOW + dt.timedelta(minutes=i), "{}") for i, r in enumerate(rows)]
    return spark.createDataFrame(full, schemas.LOAD_REQUESTS)


def table_rows(table):
    return sorted(map(repr, table.read().drop("etl_update_ts").collect()))


def two_factories(spark, root):
    pages = spark.read.parquet(f"{root}/listing_pages.parquet")
    feed = spark.read.parquet(f"{root}/activity_run_feed.parquet")
    names = pages.select("resource_group", "factory_name").intersect(feed.select("resource_group", "factory_name"))
    return [tuple(r) for r in names.orderBy("factory_name").limit(2).collect()]


def test_grouped_requests_equal_single_ones(spark, data_dir, scratch, monkeypatch):
    root = f"{data_dir}/sf0.001"
    (a, b), (c, d) = two_factories(spark, root)
    rows = [
        ("GetPipelineRuns", a, b, None, 30),
        ("GetActivityRuns", a, b, 5, 60),
        ("GetActivityRuns", c, d, 0, 60),
        ("GetTriggerRuns", a, b, None, 90),
        ("getpipelines", a, b, None, None),
        ("GetTriggerRuns", c, d, None, 90),
        ("GetActivityRuns", a, b, -1, None),
        ("GetDatasets", a, "nowhere", None, None),
        ("GetDatasets", None, b, None, None),
        ("GetDatasets", a, b, 0, None),
        ("GetTriggers", c, d, None, None),
        ("GetActivityRuns", a, b, None, 90),
    ]
    queue = queue_of(spark, rows)
    real = run_loads.load_trigger_runs

    def failing(table, feed, *args, **more):
        """Stands for a load that breaks while it runs for the second factory."""
        if not feed.where(F.col("factory_name") == d).isEmpty():
            raise RuntimeError("the feed can't be read")
        return real(table, feed, *args, **more)

    monkeypatch.setattr(run_loads, "load_trigger_runs", failing)
    tables = request_runs.landed_run_tables(spark, root, f"{scratch}/all")
    got = {r.request_id: r for r in request_runs.run_load_requests(spark, queue, root, tables, f"{scratch}/all", f"{scratch}/all").collect()}

    alone = request_runs.landed_run_tables(spark, root, f"{scratch}/one")
    for i in range(len(rows)):
        one = queue.where(F.col("request_id") == 100 - i)
        want = request_runs.run_load_requests(spark, one, root, alone, f"{scratch}/one", f"{scratch}/one").first()
        assert got[100 - i] == want, rows[i]
    assert [got[100 - i].status_code for i in range(len(rows))] == [200, 200, 200, 200, 400, 500, 500, 500, 400, 200, 200, 200]
    assert "can't be read" in got[95].reason and got[95].rows_changed is None
    assert got[98].rows_changed == 0 and got[91].rows_changed > 0 and got[99].rows_changed > 0
    for name in ("activity_runs", "pipeline_runs", "trigger_runs"):
        assert table_rows(getattr(tables, name)) == table_rows(getattr(alone, name)), name
    assert {r.factory_name for r in tables.trigger_runs.read().select("factory_name").distinct().collect()} == {b}


def test_an_empty_queue_has_no_answers(spark, data_dir, scratch):
    tables = request_runs.landed_run_tables(spark, f"{data_dir}/sf0.001", scratch)
    assert request_runs.run_load_requests(spark, queue_of(spark, []), f"{data_dir}/sf0.001", tables, scratch, scratch).count() == 0


def test_each_factory_finds_its_own_limit(spark):
    names = [f'f"{i}\\é' for i in range(2000)]
    requests = [Row(resource_group="rg", factory_name=n, limit_value=None if i == 7 else i) for i, n in enumerate(names)]
    rows = spark.createDataFrame([("rg", n, i) for i, n in enumerate([*names, "other"])], "resource_group string, factory_name string, i int")
    limits = request_runs.per_factory(requests, "limit_value")
    got = {r.i: r.n for r in rows.select("i", limits.alias("n")).collect()}
    assert got == {i: None if i in (7, 2000) else i for i in range(2001)}
