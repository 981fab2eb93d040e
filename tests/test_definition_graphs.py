"""Dependencies and references between definitions, against brute force. All definitions are made up."""

import json
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from metafold.operators import listing
from metafold.plans import catalog_reports


def items_of(spark, rows):
    """Accepted items from (entity, name, properties), three to a page."""
    texts = [(i // 3, i % 3, "g", "f", e, json.dumps({"id": str(i), "name": n, "type": "t", "etag": "e", "properties": p})) for i, (e, n, p) in enumerate(rows)]
    df = spark.createDataFrame(texts, "page_id long, position int, resource_group string, factory_name string, entity string, item_text string")
    return listing.classify_items(df).where("reason is null")


def activity(name, *waits):
    return {"name": name, "dependsOn": [{"activity": w} for w in waits]}


def longest(names, preds, weight):
    """Heaviest chain by trying all of them; None if the activities go round in a circle."""
    best = 0.0

    def walk(name, seen, length):
        nonlocal best
        if name in seen:
            raise RecursionError
        best = max(best, length + weight[name])
        for p in preds[name]:
            walk(p, {*seen, name}, length + weight[name])

    try:
        for name in names:
            walk(name, set(), 0.0)
    except RecursionError:
        return None
    return best


def test_critical_paths_equal_brute_force(spark, scratch):
    r = random.Random(2)
    flows, runs = [], []
    for k in range(40):
        names = [f"a{i}" for i in range(r.randrange(0, 7))]
        preds = {n: {p for p in names if r.random() < 0.4 and (p < n or r.random() < 0.05)} for n in names}
        flows.append((f"p{k}", names, preds))
        for n in names:
            for _ in range(r.randrange(4)):
                runs.append(("g", "f", f"p{k}", n, r.choice(["Succeeded", "Succeeded", "Failed"]), r.choice([None, -5, 0, 10, 10, 25, 31])))
    runs += [("g", "f", None, "a0", "Succeeded", 7), ("g", "other", "p1", "a0", "Succeeded", 10_000)]
    items = items_of(spark, [("pipelines", k, {"activities": [activity(n, *p[n], "elsewhere") for n in names]}) for k, names, p in flows])
    latest = spark.createDataFrame(runs, "resource_group string, factory_name string, pipeline_name string, activity_name string, status string, duration_in_ms long")
    got = {x.workflow_name: x for x in catalog_reports.critical_paths(items, latest, scratch).collect()}
    assert set(got) == {k for k, names, _ in flows if names}
    circles = 0
    for k, names, preds in flows:
        if not names:
            continue
        times = {n: [d for g, f, p, a, s, d in runs if (f, p, a, s) == ("f", k, n, "Succeeded") and d is not None and d >= 0] for n in names}
        weight = {n: float(statistics.median(t)) if t else 0.0 for n, t in times.items()}
        best = longest(names, preds, weight)
        circles += best is None
        assert (got[k].path_ms, got[k].total_ms) == (best, sum(weight.values())), k
        if best is None:
            assert got[k].path is None
        else:
            assert sum(weight[n] for n in got[k].path) == best
            assert all(a in preds[b] for a, b in zip(got[k].path, got[k].path[1:]))
    assert 0 < circles < 20


def reference(kind, name, **more):
    return {"type": kind, "referenceName": name, **more}


def test_broken_references_are_found_at_any_depth(spark, scratch):
    ds, ls = "DatasetReference", "LinkedServiceReference"
    inner = {"name": "in", "inputs": [reference(ds, "gone"), reference(ds, "here")], "ls": reference(ls, "Here", parameters={"x": reference(ds, "gone")})}
    nested = {"activities": [{"name": "loop", "typeProperties": {"activities": [[inner]]}}], "text": json.dumps(reference(ds, "in a text"))}
    rows = [
        ("datasets", "here", {"linkedServiceName": reference(ls, "here")}),
        ("datasets", "here", {"linkedServiceName": reference(ls, "lost")}),
        ("datasets", "here", {"linkedServiceName": reference(ls, "lost")}),
        ("linked_services", "here", None),
        ("pipelines", "p", nested),
        ("pipelines", None, reference("PipelineReference", "p")),
        ("triggers", "t", [reference("PipelineReference", "q"), reference("TriggerReference", "t "), reference("Other", "q"), reference(ds, 5), reference(ds, None)]),
    ]
    got = {tuple(r)[2:] for r in catalog_reports.broken_references(items_of(spark, rows), scratch).collect()}
    assert got == {
        ("datasets", "here", "linked_services", "lost", 2),
        ("pipelines", "p", "datasets", "gone", 2),
        ("pipelines", "p", "linked_services", "Here", 1),
        ("triggers", "t", "pipelines", "q", 1),
        ("triggers", "t", "triggers", "t ", 1),
    }


@pytest.mark.parametrize("job", [catalog_reports.broken_references, lambda i, f: catalog_reports.critical_paths(i, i.select("resource_group", "factory_name", *(F.lit(None).cast("string").alias(c) for c in ("pipeline_name", "activity_name", "status")), F.lit(1).alias("duration_in_ms")), f)])
def test_no_definitions(spark, scratch, job):
    assert job(items_of(spark, [("datasets", "x", {})]).where("false"), scratch).count() == 0


def test_references_on_landed_listings(spark, sf001):
    """Each reported name is missing from its factory, by a search of the listings' text."""
    found = catalog_reports.broken_references_job(spark, sf001).collect()
    accepted = catalog_reports.accepted_in_use(spark, sf001)
    names = {tuple(r) for r in accepted.select("resource_group", "factory_name", "entity", F.try_variant_get("item", "$.name", "string")).collect()}
    assert found and not any((r.resource_group, r.factory_name, r.target_entity, r.target_name) in names for r in found)
    wanted = Counter()

    def walk(value, item):
        if isinstance(value, dict):
            kind = catalog_reports.REFERENCES.get(str(value.get("type")))
            if kind and isinstance(value.get("referenceName"), str) and (*item[:2], kind, value["referenceName"]) not in names:
                wanted[(*item, kind, value["referenceName"])] += 1
        for inner in value.values() if isinstance(value, dict) else value if isinstance(value, list) else ():
            walk(inner, item)

    for r in accepted.select("resource_group", "factory_name", "entity", "item_text").collect():
        item = json.loads(r.item_text)
        walk(item["properties"], (r.resource_group, r.factory_name, r.entity, item["name"]))
    assert {tuple(r)[:6]: r.uses for r in found} == wanted
