"""Reports and loads over a small landing folder, with the rows they must give. All definitions and runs are made up."""

import datetime as dt
import json

import pytest

from metafold import schemas
from metafold.plans import catalog_reports, record_reports, run_loads, run_reports

T0 = dt.datetime(2024, 3, 1)
NOW = dt.datetime(2024, 4, 1)
OLD, MID, NEW = (T0 + dt.timedelta(days=d) for d in (0, 1, 2))


def land(spark, folder, table, rows):
    """Write dictionaries as a landed table; what they leave out is null."""
    ddl = schemas.LANDED[table]
    names = schemas.names_of(ddl)
    base = {"resource_group": "g", "factory_name": "f", "landed_at": NOW}
    data = [tuple({**base, **row}.get(n) for n in names) for row in rows]
    spark.createDataFrame(data, schemas.struct_of(ddl)).write.parquet(f"{folder}/{table}.parquet")


def item(name, properties=None, key=None, etag="e"):
    return json.dumps({"id": key or name, "name": name, "type": "t", "etag": etag, "properties": properties})


def ref(name):
    return {"referenceName": name}


@pytest.fixture(scope="module")
def listings(spark, tmp_path_factory):
    """Two pipelines, a few datasets and triggers, and an older listing that must not count."""
    folder = str(tmp_path_factory.mktemp("landing"))
    load = {"name": "load", "type": "Copy", "linkedServiceName": ref("ls"), "inputs": [ref("in"), ref("in")], "outputs": [ref("out"), {}], "dependsOn": [{"activity": "b"}, {"activity": "a"}, {"activity": "b"}, {}]}
    call = {"name": "a", "type": "ExecutePipeline", "typeProperties": {"pipeline": ref("child")}}
    pipelines = [
        item("main", {"activities": [load, call, {"name": "b", "dependsOn": [{"activity": "a"}, {"activity": "elsewhere"}]}]}),
        item("child", {"activities": [{"name": "x", "dependsOn": [{"activity": "y"}]}, {"name": "y", "dependsOn": [{"activity": "x"}]}, {"name": "z", "dependsOn": [{"activity": "x"}]}, {"name": "s", "typeProperties": {"pipeline": ref("self")}}]}),
        item("self", {"activities": [{"name": "s", "typeProperties": {"pipeline": ref("self")}}]}),
        item("idle", {}), item("paused", None), "not json", '{"name": "no id"}',
    ]
    datasets = [
        item("in", {"schema": [{"name": "c1", "type": "int"}, {"type": "text"}], "linkedServiceName": ref("ls")}),
        item("In", {"schema": {"name": "not a list"}, "linkedServiceName": ref("ls1")}), item("In", {"linkedServiceName": ref("ls2")}, key="second"),
    ]

    def trigger(name, state, *flows, kind="schedule", waits=()):
        targets = [{"pipelineReference": ref(p), **({"parameters": q} if q else {})} for p, q in flows]
        return item(name, {"kind": kind, "runtime_state": state, "pipelines_and_params": targets, "depends_on": [{"referenceTrigger": ref(w)} for w in waits]})

    triggers = [
        trigger("t1", "Started", ("main", {"b": 1, "a": None}), ("main", {"a": None, "b": 1}), ("main", None)), trigger("t2", "Stopped", ("paused", None)),
        trigger("w1", "Started", kind="tumbling", waits=["w2", "t1"]), trigger("w2", "Started", kind="tumbling", waits=["w3"]), trigger("w3", "Started", kind="tumbling", waits=["w1", "w3"]),
    ]
    pages = [{"page_id": i, "entity": e, "listing_at": NEW, "page_no": 1, "value": v} for i, (e, v) in enumerate([("pipelines", pipelines), ("datasets", datasets), ("triggers", triggers)])]
    pages.append({"page_id": 9, "entity": "datasets", "listing_at": OLD, "page_no": 1, "value": [item("dropped")]})
    land(spark, folder, "listing_pages", pages + pages[:2])
    return folder


def rows(df, drop=0):
    """Rows as a sorted list, without the first ``drop`` columns."""
    return sorted((tuple(r)[drop:] for r in df.collect()), key=repr)


def test_catalogs(spark, listings):
    assert rows(catalog_reports.dataset_column_catalog_job(spark, listings), 2) == [(1, "g", "f", "in", "c1", "int"), (2, "g", "f", "in", None, "text")]
    acts = {(r.workflow_name, r.activity_name): tuple(r)[2:] for r in catalog_reports.workflow_activity_catalog_job(spark, listings).collect()}
    assert len(acts) == 8
    assert acts["main", "load"] == (1, "g", "f", "main", "load", "Copy", "ls", ["a", "b"], 2, 2, None)
    assert acts["main", "a"] == (2, "g", "f", "main", "a", "ExecutePipeline", None, [], 0, 0, "child")


def test_dataset_use(spark, listings):
    assert rows(catalog_reports.dataset_references_job(spark, listings), 2) == [("main", "load", "in", "in", True), ("main", "load", "out", "out", False)]
    assert rows(catalog_reports.unused_datasets_job(spark, listings), 2) == [("In", "ls2")]


def test_triggers_and_their_pipelines(spark, listings):
    found = [(t, w, json.loads(p), k, s) for t, w, p, k, s in rows(catalog_reports.trigger_workflow_map_job(spark, listings), 2)]
    assert sorted(found, key=repr) == [("t1", "main", {"a": None, "b": 1}, "schedule", "Started"), ("t1", "main", {}, "schedule", "Started"), ("t2", "paused", {}, "schedule", "Stopped")]
    assert rows(catalog_reports.untriggered_workflows_job(spark, listings), 2) == [("idle", False), ("paused", True)]


def test_dependencies(spark, listings):
    closure = rows(catalog_reports.tumbling_dependency_closure_job(spark, listings), 2)
    assert closure == [("w1", "w1", 3), ("w1", "w2", 1), ("w1", "w3", 2), ("w2", "w1", 2), ("w2", "w2", 3), ("w2", "w3", 1), ("w3", "w1", 1), ("w3", "w2", 2), ("w3", "w3", 1)]
    depth = {(w, a): d for a, w, d in rows(catalog_reports.activity_dependency_depth_job(spark, listings), 2)}
    assert depth == {("main", "a"): 0, ("main", "b"): 1, ("main", "load"): 2, ("child", "x"): None, ("child", "y"): None, ("child", "z"): None, ("child", "s"): 0, ("self", "s"): 0}


def run(name, started_by=None, **more):
    return {"run_id": name, "run_group_id": name, "pipeline_name": "p", "status": "Succeeded", "last_updated": NOW, "invoked_by": started_by and json.dumps(started_by), **more}


def test_runs_and_what_started_them(spark, scratch):
    land(spark, scratch, "pipeline_run_feed", [
        run("a", {"id": "t1", "pipelineRunId": "unknown"}, run_start="2024-03-01T00:00:01.5Z"), run("b", {"id": "t1", "pipelineRunId": "a"}), run("c", {"pipelineRunId": "b"}, pipeline_name=None),
        run("c", {"pipelineRunId": "x"}, last_updated=OLD), run("x", {"pipelineRunId": "y"}), run("y", {"pipelineRunId": "x"}), run("bad", {"id": "t1"}, parameters="{"),
    ])
    land(spark, scratch, "trigger_run_feed", [
        {"trigger_run_id": "t1", "trigger_name": "late", "trigger_type": "s", "trigger_run_timestamp": "2024-03-01T01:00:03+01:00", "status": "x"},
        {"trigger_run_id": "t1", "trigger_name": "early", "trigger_type": "s", "trigger_run_timestamp": "2024-03-01T00:00:02Z", "status": "x"},
    ])
    assert rows(run_reports.run_tree_descendants_job(spark, scratch)) == [("a", "a", 0, "p"), ("a", "b", 1, "p"), ("a", "c", 2, None)]
    fired = T0 + dt.timedelta(seconds=3)
    assert rows(run_reports.trigger_to_run_lag_job(spark, scratch)) == [
        ("a", "t1", "late", "s", fired, T0 + dt.timedelta(seconds=1.5), -1500), ("b", "t1", "late", "s", fired, None, None),
    ]


def test_peak_concurrency_reads_the_feed_once(spark, scratch):
    spans = [("a", 1, 5), ("b", 2, 3), ("c", 3, 6), ("d", 4, 4), ("e", 4, 7)]
    feed = [{"pipeline_run_id": "p", "activity_run_id": n, "last_updated": NEW, "activity_run_start": f"2024-03-01T0{a}:30:00Z", "activity_run_end": f"2024-03-01T0{b}:30:00Z"} for n, a, b in spans]
    land(spark, scratch, "activity_run_feed", feed)
    report = record_reports.peak_concurrency_job(spark, scratch)
    assert [tuple(r) for r in report.collect()] == [("f", 3, T0 + dt.timedelta(hours=4, minutes=30))]
    assert not [f for f in report.inputFiles() if "activity_run_feed" in f]


def test_approximate_figures_are_close(spark, scratch):
    feed = [{"pipeline_run_id": "r", "activity_run_id": str(i), "activity_type": "Copy", "status": "Succeeded", "duration_in_ms": i, "last_updated": OLD} for i in range(1, 2001)]
    land(spark, scratch, "activity_run_feed", [*feed, *feed, {**feed[0], "activity_run_id": "none", "duration_in_ms": None}])
    (q,) = rows(record_reports.approx_duration_quantiles_job(spark, scratch))
    assert q[:3] == ("f", "Copy", 2000) and all(abs(got - 2000 * p) <= 20 for got, p in zip(q[3:], (0.5, 0.9, 0.99)))
    ((name, day, n),) = rows(record_reports.approx_distinct_activity_runs_job(spark, scratch))
    assert (name, day) == ("f", OLD.date()) and abs(n - 2001) < 100


def test_workflow_runs_are_merged_inside_their_window(spark, scratch):
    stored = {"run_id": "kept", "status": "InProgress", "pipeline_name": "p", "run_start": "2024-03-01 00:00:00", "run_end": "2999-01-01 00:00:00", "duration_hh_mi_ss": "00:00:00", "etl_insert_ts": OLD, "etl_update_ts": NEW, "etl_insert_id": "first", "etl_update_id": "first"}
    land(spark, scratch, "stored_pipeline_runs", [stored, {**stored, "run_id": "other"}])
    land(spark, scratch, "pipeline_run_feed", [
        run("kept", last_updated=MID, status="Succeeded", pipeline_name=None, duration_in_ms=61_000), run("kept", last_updated=MID - dt.timedelta(seconds=1)),
        run("new", {"name": None}, last_updated=NEW, run_start="2024-03-03T01:00:00+01:00"), run("new", last_updated=MID, status="Queued"),
        run("other", last_updated=MID - dt.timedelta(microseconds=1)), run("future", last_updated=NOW + dt.timedelta(seconds=1)), run("bad", last_updated=NEW, parameters="{"), run(None, last_updated=NEW),
    ])
    got = {r.run_id: r for r in run_loads.load_workflow_runs_job(spark, scratch).collect()}
    assert set(got) == {"kept", "other", "new"}
    kept, other, new = got["kept"], got["other"], got["new"]
    assert (kept.status, kept.pipeline_name, kept.duration_hh_mi_ss, kept.etl_insert_ts, kept.etl_update_ts, kept.etl_insert_id, kept.etl_update_id) == ("Succeeded", None, "00:01:01", OLD, NOW, "first", "first")
    assert (other.status, other.etl_update_ts) == ("InProgress", NEW)
    assert (new.status, new.invoked_by, new.parameters, new.run_start, new.run_end, new.etl_insert_ts) == ("Succeeded", '{"name":"None"}', "{}", NEW, dt.datetime(2999, 1, 1), NOW)


def test_trigger_runs_need_a_readable_time_inside_the_window(spark, scratch):
    def fired(name, time, **more):
        return {"trigger_run_id": name, "trigger_name": "t", "trigger_type": "s", "status": "Succeeded", "trigger_run_timestamp": time, **more}

    land(spark, scratch, "trigger_run_feed", [
        fired("edge", "2024-03-31T02:00:00+02:00"), fired("before", "2024-03-30T23:59:59Z"), fired("twice", "2024-03-31T05:00:00Z", status="Failed"), fired("twice", "2024-03-31T06:00:00Z", status="succeeded "),
        fired("unreadable", "soon"), fired("timeless", None), fired("bad", "2024-03-31T05:00:00Z", properties="[1"), fired(None, "2024-03-31T05:00:00Z"), fired("after", "2024-04-01T00:00:01Z"),
    ])
    got = {r.trigger_run_id: (r.trigger_run_timestamp, r.status, r.properties, r.etl_insert_ts) for r in run_loads.load_trigger_runs_job(spark, scratch).collect()}
    assert got == {"edge": (dt.datetime(2024, 3, 31), "Succeeded", "{}", NOW), "twice": (dt.datetime(2024, 3, 31, 6), "succeeded ", "{}", NOW)}


def test_backfill_reads_all_records_of_pending_runs(spark, scratch):
    base = {"run_start": "2024-03-01 00:00:00", "run_end": "2024-03-01 00:00:00", "duration_hh_mi_ss": "00:00:00", "etl_insert_ts": OLD, "etl_update_ts": NEW, "etl_insert_id": "i", "etl_update_id": "i"}
    land(spark, scratch, "stored_pipeline_runs", [{**base, "run_id": r, "status": "Succeeded"} for r in ("empty", "open", "done")])
    times = {"activity_run_start": "2024-03-01 00:00:00", "activity_run_end": "2024-03-01 00:00:00"}
    land(spark, scratch, "stored_activity_runs", [{**base, **times, "pipeline_run_id": r, "activity_run_id": "1", "status": s} for r, s in (("open", "InProgress"), ("done", "inprogress"))])
    land(spark, scratch, "activity_run_feed", [
        {"pipeline_run_id": r, "activity_run_id": "1", "activity_name": "a", "activity_type": "Copy", "status": "Succeeded", "last_updated": dt.datetime(2020, 1, 1)} for r in ("empty", "open", "done", "not stored")
    ])
    got = {(r.pipeline_run_id, r.status) for r in run_loads.backfill_activity_runs_job(spark, scratch).collect()}
    assert got == {("empty", "Succeeded"), ("open", "Succeeded"), ("done", "inprogress")}
