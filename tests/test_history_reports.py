"""Small feeds made up for these tests, with the rows that each report must give."""

import datetime as dt
import json

from metafold import schemas
from metafold.operators import graph
from metafold.plans import catalog_reports, history_reports

T0 = dt.datetime(2024, 1, 1, 12)


def feed_of(spark, rows):
    """Activity records from dicts; members that are left out are null."""
    schema = schemas.struct_of(schemas.LANDED["activity_run_feed"])
    base = {"pipeline_run_id": "r", "resource_group": "g", "factory_name": "f", "landed_at": T0, "last_updated": T0}
    return spark.createDataFrame([tuple({**base, **r}.get(n) for n in schema.names) for r in rows], schema)


def copy(run, output, **more):
    return {"activity_run_id": run, "activity_type": "Copy", "status": "Succeeded", "output": output, **more}


def test_daily_copy_volume(spark):
    moved = json.dumps({"rowsCopied": 10, "dataRead": 100, "dataWritten": 50})
    rows = [
        copy("a", moved), copy("a", moved), copy("a", '{"rowsCopied": 99}', last_updated=T0 - dt.timedelta(hours=1)),
        copy("b", '{"rowsCopied": 0}'), copy("c", '{"rowsCopied": "7", "dataRead": 1.5}'), copy("d", None), copy("e", "[1]"),
        copy("h", moved, status="Failed"), copy("i", moved, activity_type="copy"), copy("j", "{'rowsCopied': 5}"),
        copy("k", moved, pipeline_name="p", last_updated=T0 + dt.timedelta(days=1)),
    ]
    got = {tuple(r) for r in history_reports.daily_copy_volume(feed_of(spark, rows)).collect()}
    assert got == {
        ("g", "f", None, T0.date(), 5, 10, 100, 50, 1, 3),
        ("g", "f", "p", T0.date() + dt.timedelta(days=1), 1, 10, 100, 50, 0, 0),
    }


def test_disagreements(spark):
    landed = spark.createDataFrame([("a", "Succeeded"), ("b", "Succeeded"), ("c", "Failed"), ("d", "Failed"), ("e", "Failed")], "run_id string, status string")
    stored = spark.createDataFrame([("b", "InProgress"), ("c", "Failed"), ("d", "Failed"), ("d", "Queued"), ("e", None), ("x", "Failed")], landed.schema)
    got = {tuple(r) for r in history_reports.disagreements(landed, stored, ["run_id"]).collect()}
    assert got == {
        ("a", "missing", "Succeeded", 0), ("b", "outdated", "Succeeded", 1), ("d", "duplicate", "Failed", 2),
        ("e", "outdated", "Failed", 1), ("x", "unconfirmed", None, 1),
    }


def test_history_keeps_every_row_in_batches(spark, scratch):
    late = T0.replace(hour=23, minute=59, second=59, microsecond=999999)
    rows = [copy("a", "not json"), copy("a", "not json"), copy(None, None, landed_at=late), copy("b", "{}", landed_at=late + dt.timedelta(microseconds=1))]
    feed = feed_of(spark, rows)
    report = [tuple(r) for r in history_reports.append_history(feed, f"{scratch}/history").collect()]
    assert report == [(T0.date(), 3, 3), (T0.date() + dt.timedelta(days=1), 1, 4)]
    table = spark.read.parquet(f"{scratch}/history")
    assert table.columns == feed.columns
    assert table.exceptAll(feed).isEmpty() and feed.exceptAll(table).isEmpty()


def test_derived_datasets(spark, scratch):
    def act(ins, outs):
        return {"inputs": [{"referenceName": x} for x in ins], "outputs": [{"referenceName": x} for x in outs]}

    items = [
        ("f", [act(["a"], ["b", "B"]), act(["b"], ["c"])]), ("f", [act(["c"], ["a"]), act([], ["z"]), act(["c"], ["a"])]),
        ("other", [act(["c"], ["d"])]),
    ]
    rows = [(i, 1, "g", f, json.dumps({"name": "p", "properties": {"activities": acts}})) for i, (f, acts) in enumerate(items)]
    pages = spark.createDataFrame(rows, "page_id long, position int, resource_group string, factory_name string, text string")
    pipelines = pages.selectExpr("*", "parse_json(text) AS item")
    got = {tuple(r)[1:] for r in catalog_reports.derived_datasets(pipelines, scratch).collect()}
    loop = {(x, y, (j - i) % 3 or 3) for i, x in enumerate("abc") for j, y in enumerate("abc")}
    assert got == {("f", *r) for r in loop | {("a", "B", 1), ("c", "B", 2), ("b", "B", 3)}} | {("other", "c", "d", 1)}


def test_walk_lists_starts_and_the_deepest_chain(spark, scratch):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("a", "c"), ("c", "d")], "src string, dst string")
    starts = spark.createDataFrame([("a",), ("x",)], "node string")
    got = {tuple(r) for r in graph.reachable(edges, starts, [], scratch, include_start=True).collect()}
    assert got == {("a", "a", 0), ("a", "b", 1), ("a", "c", 1), ("a", "d", 2), ("x", "x", 0)}
