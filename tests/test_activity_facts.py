"""The fact table, the payload fields and the freshness of datasets. All runs and definitions are made up."""

import datetime as dt
import json
import random

from metafold.plans import activity_facts, catalog_reports
from tests.test_definition_graphs import items_of
from tests.test_outcome_reports import activity_feed, at


def test_payload_fields_equal_a_walk_through_every_payload(spark, scratch):
    r = random.Random(3)
    names = ["a", "b.c", 'q"uo\\te', "", "ü", "a:1", "true", "n 5", "[]"]

    def value(depth):
        kind = r.randrange(9 if depth else 6)
        if kind > 6:
            return [value(depth - 1) for _ in range(r.randrange(4))]
        if kind == 6:
            return {r.choice(names): value(depth - 1) for _ in range(r.randrange(4))}
        return [None, True, -1.5e-7, 12, 'x"\\": 5, {"no": 1}', ""][kind]

    rows, wanted = [], {}

    def walk(v, path, found):
        if isinstance(v, dict):
            for name, inner in v.items():
                below = name if path is None else f"{path}.{name}"
                kind = "object" if isinstance(inner, dict) else "array" if isinstance(inner, list) else "null" if inner is None else "boolean" if isinstance(inner, bool) else "string" if isinstance(inner, str) else "number"
                found.setdefault(below, set()).add(kind)
                walk(inner, below, found)
        elif isinstance(v, list):
            for inner in v:
                walk(inner, (path or "") + "[]", found)

    for i in range(300):
        row = {"activity_run_id": str(i), "activity_type": r.choice(["Copy", None]), "last_updated": at(i)}
        for payload in ("additional_properties", "input", "output", "error"):
            v = {"top": value(4)} if r.random() < 0.7 else value(4)
            row[payload] = r.choice([None, json.dumps(v), json.dumps(v, ensure_ascii=False, indent=1)])
            found = {}
            walk(v if row[payload] else None, None, found)
            for path, kinds in found.items():
                field = wanted.setdefault((row["activity_type"], payload, path), [0, set(), None])
                field[0] += 1
                field[1] |= kinds
                field[2] = at(i)
        rows.append(row)
    got = activity_facts.payload_fields(activity_feed(spark, rows + rows[:50]), scratch).collect()
    assert {(x.activity_type, x.payload, x.path): [x.records, x.kinds, x.last_seen] for x in got} == {k: [n, sorted(s), t] for k, (n, s, t) in wanted.items()}
    assert len(got) == len(wanted) > 100


def test_the_last_of_repeated_names_counts(spark, scratch):
    feed = activity_feed(spark, [{"activity_run_id": "a", "input": '{"x": {"y": 1}, "x": "text"}'}])
    assert [(x.path, x.kinds) for x in activity_facts.payload_fields(feed, scratch).collect()] == [("x", ["string"])]


def test_facts_keep_every_activity_run_once(spark, scratch):
    run = "run_id string, pipeline_name string, status string, invoked_by string"
    runs = spark.createDataFrame(
        [
            ("top", "p", "Succeeded", '{"name": "tr", "pipelineRunId": "unknown"}'), ("child", "q", "Failed", '{"name": "p", "pipelineRunId": "top"}'),
            ("x", "q", "Failed", '{"pipelineRunId": "y"}'), ("y", "q", "Failed", '{"pipelineRunId": "x"}'), ("odd", None, "Queued", '{"name": 5}'),
        ],
        run,
    )
    items = items_of(spark, [
        ("linked_services", "ls", {"type": "Blob"}), ("linked_services", "ls", {"type": "Sql"}), ("linked_services", "LS", {"type": 7}),
        ("pipelines", "p", {"folder": {"name": "daily"}}), ("pipelines", "q", {"folder": None}), ("datasets", "ls", {"type": "Zip"}),
    ])
    facts = {c: None for c in activity_facts.MEASURES}
    rows = [("child", "1", "p", "ls"), ("top", "1", "q", "LS"), ("x", "1", "p ", None), ("none", "1", None, "ls"), ("odd", "1", "p", "ls ")]
    ddl = "pipeline_run_id string, activity_run_id string, " + ", ".join(f"{c} string" for c in facts)
    latest = spark.createDataFrame([(a, b, *{**facts, "resource_group": "g", "factory_name": "f", "pipeline_name": p, "linked_service_name": s}.values()) for a, b, p, s in rows], ddl)
    got = activity_facts.activity_run_facts(latest, runs, items, scratch).collect()
    assert len(got) == len(rows) and {(x[0], *x[-6:]) for x in got} == {
        ("child", "Failed", "top", "p", "tr", "Sql", "daily"),
        ("top", "Succeeded", "top", "p", "tr", None, None),
        ("x", "Failed", None, None, None, None, None),
        ("none", None, None, None, None, "Sql", None),
        ("odd", "Queued", "odd", None, None, None, "daily"),
    }


def test_freshness_follows_lineage(spark, scratch):
    def step(name, ins, outs):
        return {"name": name, "inputs": [{"referenceName": n} for n in ins], "outputs": [{"referenceName": n} for n in outs]}

    acts = [step("one", ["raw"], ["a", "b"]), step("two", ["a"], ["c"]), step("three", ["c"], ["d", "c"]), step(None, [], ["e"]), step("again", [], ["b"])]
    items = items_of(spark, [("pipelines", "p", {"activities": acts}), ("pipelines", "p", {"activities": acts[:1]})])
    ends = [("one", "Succeeded", 50), ("one", "Failed", 50), ("one", "Failed", 51), ("one", "Failed", 51), ("two", "Succeeded", 40), ("three", "Failed", 90), ("two", "Failed", None), ("again", "Succeeded", 60), ("two", "Cancelled", 99)]
    ddl = "resource_group string, factory_name string, pipeline_name string, activity_name string, status string, activity_run_end timestamp_ntz"
    latest = spark.createDataFrame([("g", "f", "p", n, s, at(t)) for n, s, t in ends] + [("g", "f", "P", "one", "Succeeded", at(99))], ddl)
    got = {tuple(x)[2:] for x in catalog_reports.dataset_freshness(items, latest, scratch).collect()}
    assert got == {
        ("a", at(50), 2, None, False),
        ("b", at(60), 0, None, False),
        ("c", at(40), 1, at(50), True),
        ("d", None, 1, at(50), True),
        ("e", None, 0, None, False),
    }
    assert all(x is None or isinstance(x, dt.datetime) for _, x, *_ in got)
