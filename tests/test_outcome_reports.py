"""Incidents, failure patterns, run trees and version outcomes, against brute force. All runs are made up."""

import datetime as dt
import json
import random
import re
import statistics

from metafold.plans import outcome_reports

T0 = dt.datetime(2024, 1, 1)


def at(minutes):
    return None if minutes is None else T0 + dt.timedelta(minutes=minutes)


def test_incidents_end_with_the_next_success(spark):
    r = random.Random(4)
    rows = [
        ("g", "f", r.choice(["a", "a", "A", None]), r.choice(["p", "q", None]), r.choice(["Failed", "Failed", "Failed", "Succeeded", "failed"]), f"r{r.randrange(9)}", at(r.choice([r.randrange(0, 40), r.randrange(0, 3000)])))
        for _ in range(400)
    ]
    latest = spark.createDataFrame(rows, "resource_group string, factory_name string, linked_service_name string, pipeline_name string, status string, pipeline_run_id string, last_updated timestamp_ntz")
    wanted = set()
    for name in ("a", "A"):
        mine = [x for x in rows if x[2] == name]
        successes = sorted(x[6] for x in mine if x[4] == "Succeeded")
        groups = []
        for x in sorted((x for x in mine if x[4] == "Failed"), key=lambda x: x[6]):
            if not groups or any(groups[-1][-1][6] <= s < x[6] for s in successes):
                groups.append([])
            groups[-1].append(x)
        for g in groups:
            recovered = next((s for s in successes if s >= g[-1][6]), None)
            wanted.add(("g", "f", name, g[0][6], g[-1][6], recovered, len(g), len({x[5] for x in g}), len({x[3] for x in g} - {None})))
    got = outcome_reports.failure_incidents(latest).collect()
    assert len(got) == len(wanted) > 20 and {tuple(x) for x in got} == wanted


def activity_feed(spark, rows):
    """A landed feed from dictionaries; what they leave out is null."""
    ddl = (
        "resource_group string, factory_name string, pipeline_name string, pipeline_run_id string, activity_run_id string, activity_name string, activity_type string, status string, "
        "activity_run_start string, activity_run_end string, duration_in_ms long, additional_properties string, input string, output string, error string, last_updated timestamp_ntz, landed_at timestamp_ntz"
    )
    names = [c.split()[0] for c in ddl.split(", ")]
    base = {"resource_group": "g", "factory_name": "f", "pipeline_run_id": "r", "last_updated": T0, "landed_at": T0}
    return spark.createDataFrame([tuple({**base, **row}.get(n) for n in names) for row in rows], ddl)


def test_patterns_ignore_numbers_and_ids(spark):
    messages = ["Row 17 of job 3f2a-b: Zürich", "Row 99 of job 0000-b: Zürich", "row 17 of job 3f2a-b: Zürich", "", "no digits", "ü1ü", "a1" * 3000 + " x", "١٢ 12", None, 5]
    rows = [
        {"activity_run_id": f"{i}-{k}", "status": "Failed", "factory_name": f"f{k % 2}", "pipeline_name": [None, "p", "q"][k], "last_updated": at(10 * i + k), "error": json.dumps({"message": m, "errorCode": "7"} if k else {"message": m})}
        for i, m in enumerate(messages) for k in range(3)
    ]
    rows += [{"activity_run_id": "list", "status": "Failed", "error": '["message"]'}, {"activity_run_id": "fine", "status": "Succeeded", "error": '{"message": "no digits"}'}]
    wanted = {}
    for row in rows[:-2]:
        error = json.loads(row["error"])
        if isinstance(error["message"], str):
            pattern = re.sub("[A-Za-z0-9]+", lambda m: "#" if re.search("[0-9]", m[0]) else m[0], error["message"])
            wanted.setdefault((error.get("errorCode"), pattern), []).append((row, error["message"]))
    got = {(x.error_code, x.pattern): x for x in outcome_reports.failure_patterns(activity_feed(spark, rows + rows)).collect()}
    assert set(got) == set(wanted) and got["7", "Row # of job #-b: Zürich"].failures == 4
    for key, found in wanted.items():
        x, runs = got[key], [row for row, _ in found]
        flows = {(row["factory_name"], row["pipeline_name"]) for row in runs if row["pipeline_name"]}
        assert (x.failures, x.factories, x.workflows) == (len(runs), len({row["factory_name"] for row in runs}), len(flows))
        assert (x.first_seen, x.last_seen) == (min(row["last_updated"] for row in runs), max(row["last_updated"] for row in runs))
        assert x.example_message in {m for _, m in found}


def test_run_trees_report_their_first_failure(spark, scratch):
    def run(name, parent, status, start, end):
        return (name, "g", "f", f"p_{name}", status, at(start), at(end), json.dumps({"pipelineRunId": parent}) if parent else None)

    runs = spark.createDataFrame(
        [
            run("top", None, "Succeeded", 5, 60), run("child", "top", "Failed", 3, 20), run("leaf", "child", "Cancelled", None, 70),
            run("open", "gone", "Succeeded", 0, 9), run("under", "open", "Queued", 1, None),
            run("x", "y", "Failed", 0, 1), run("y", "x", "Failed", 0, 1),
            run("alone", None, "succeeded", None, None),
        ],
        "run_id string, resource_group string, factory_name string, pipeline_name string, status string, run_start timestamp_ntz, run_end timestamp_ntz, invoked_by string",
    )
    activities = spark.createDataFrame(
        [
            ("leaf", "b", "late", "Failed", "m1", at(9)), ("leaf", "a", "tied", "Failed", None, at(8)), ("child", "b", "tied too", "Failed", "m3", at(8)),
            ("top", "0", "fine", "Succeeded", "m4", at(1)), ("x", "0", "circle", "Failed", "m5", at(1)), ("elsewhere", "0", "lost", "Failed", "m6", at(0)),
        ],
        "pipeline_run_id string, activity_run_id string, activity_name string, status string, message string, last_updated timestamp_ntz",
    )
    got = {tuple(x) for x in outcome_reports.end_to_end_outcomes(runs, activities, scratch).collect()}
    assert got == {
        ("top", "g", "f", "p_top", "Succeeded", 3, 1, 0, at(3), at(70), 67 * 60_000, "leaf", "tied", None),
        ("open", "g", "f", "p_open", "Succeeded", 2, 0, 1, at(0), None, None, None, None, None),
        ("alone", "g", "f", "p_alone", "succeeded", 1, 0, 1, None, None, None, None, None, None),
    }


def test_versions_get_the_runs_that_started_while_they_were_valid(spark, scratch):
    spans = [("a", 0, 10, "p", "e1"), ("a", 10, 20, "p", "e2"), ("a", 30, None, "renamed", "e3"), ("b", 5, None, "p", "e1")]
    versions = spark.createDataFrame([("g", "f", i, at(s), at(e), n, t) for i, s, e, n, t in spans], "resource_group string, factory_name string, id string, valid_from timestamp_ntz, valid_to timestamp_ntz, name string, etag string")
    r = random.Random(1)
    rows = [(r.choice(["g", "g", "G"]), "f", r.choice(["p", "renamed", None]), at(r.choice([None, 0, 5, 10, 19, 20, 31])), r.choice(["Succeeded", "Succeeded", "Failed"]), r.choice([None, -1, 0, 3, 10, 44])) for _ in range(150)]
    runs = spark.createDataFrame(rows, "resource_group string, factory_name string, pipeline_name string, run_start timestamp_ntz, status string, duration_in_ms long")
    wanted, before = {}, {}
    for i, start, end, name, etag in spans:
        mine = [x for x in rows if x[0] == "g" and x[2] == name and x[3] and at(start) <= x[3] and (end is None or x[3] < at(end))]
        times = [x[5] for x in mine if x[4] == "Succeeded" and x[5] is not None and x[5] >= 0]
        figures = (len(mine), sum(x[4] == "Failed" for x in mine), statistics.median(times) if times else None)
        wanted["g", "f", i, at(start)] = (name, etag, *figures, *before.get(i, (None,) * 3))
        before[i] = figures
    got = outcome_reports.definition_version_outcomes(versions, runs, scratch).collect()
    assert {tuple(x)[:4]: tuple(x)[4:] for x in got} == wanted and len(got) == 4


def test_nothing_failed(spark):
    feed = activity_feed(spark, [{"activity_run_id": "a", "status": "Succeeded"}])
    assert outcome_reports.failure_patterns(feed).count() == 0
