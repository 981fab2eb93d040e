"""Running a queue of load requests against the warehouse tables.

Requests take effect in the order they were made. Most of them don't affect each other: a
load only changes its own tables in its own factory, and only an activity load reads what
another load writes (the stored pipeline runs). So the queue is cut into waves. A request
waits for the last earlier one that affects it, and all requests of a wave that ask for
the same load run as one job, with each factory's own limits. The number of jobs depends
on how often one factory is loaded, not on the number of factories.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from metafold import schemas
from metafold.plans import definitions, run_loads, settings
from metafold.plans.dispatch import resolve_requests
from metafold.session import new_run_folder
from metafold.sinks.tables import VersionedTable
from metafold.sources.landed import read_landed

FACTORY = ["resource_group", "factory_name"]
DEFINITIONS = {
    "load_datasets": ("datasets",),
    "load_workflows": ("pipelines",),
    "load_linked_services": ("linked_services",),
    "load_triggers": ("trigger_master", "event_trigger", "schedule_trigger", "tumblingwindow_trigger"),
}
ANSWER = "request_id bigint, status_code int, load_name string, reason string, rows_changed bigint"


@dataclass
class RunTables:
    """The three run tables that loads merge into."""

    activity_runs: VersionedTable
    pipeline_runs: VersionedTable
    trigger_runs: VersionedTable


def affects(earlier: str, later: str) -> bool:
    """Whether a load changes what another load of the same factory reads or writes."""
    return earlier == later or {earlier, later} == {"load_activity_runs", "load_workflow_runs"}


def waves(requests: Iterable[Row]) -> list[list[Row]]:
    """Requests, given in their order, as groups that can run one after the other."""
    out: list[list[Row]] = []
    last: dict[tuple, dict[str, int]] = {}
    for r in requests:
        own = last.setdefault((r.resource_group, r.factory_name), {})
        wave = 1 + max((n for name, n in own.items() if affects(name, r.load_name)), default=-1)
        own[r.load_name] = wave
        if wave == len(out):
            out.append([])
        out[wave].append(r)
    return out


def per_factory(requests: list[Row], field: str) -> Column:
    """The value of ``field`` that each row's factory asked for."""
    values = {"\x1f".join(r[c] for c in FACTORY): r[field] for r in requests}
    kind = "int" if all(v is None or abs(v) < 1 << 31 for v in values.values()) else "bigint"
    # One JSON text is one constant of the plan, however many factories there are.
    table = F.from_json(F.lit(json.dumps(values)), f"map<string,{kind}>")
    return F.try_element_at(table, F.concat(FACTORY[0], F.lit("\x1f"), FACTORY[1]))


def run_load_requests(spark: SparkSession, requests: DataFrame, root: str, tables: RunTables, warehouse: str, workdir: str, now=settings.REPORT_TIME) -> DataFrame:
    """Run every valid request and answer each with its status, changed rows and reason.

    Loads read the landed tables under ``root``, merge into ``tables`` and replace the
    definition tables under ``warehouse``. ``rows_changed`` counts written definitions, or
    inserted and updated runs. A request with a fault has status 400. A load has status
    500 if its factory was never listed, its limit of runs is negative or it fails while
    running; its tables then stay as they were, and later requests still run.
    """
    answers = resolve_requests(requests)
    orders = answers.join(requests.select("request_id", "requested_at", *FACTORY), "request_id")
    # The queue is a short control list; loads are distributed jobs.
    queue = orders.orderBy(F.col("requested_at").asc_nulls_last(), "request_id").collect()
    valid = [r for r in queue if r.status_code == 200]
    wanted = orders.where("status_code = 200").select(*FACTORY).distinct()
    listed = read_landed(spark, root, "listing_pages").select(*FACTORY)
    known = {tuple(r) for r in wanted.join(listed, FACTORY, "left_semi").collect()}

    result = {r.request_id: (r.status_code, r.reason, None) for r in queue}
    runnable = []
    for r in valid:
        if (r.resource_group, r.factory_name) not in known:
            result[r.request_id] = (500, f"no listing of factory {r.factory_name} in {r.resource_group}", None)
        elif r.load_name == "load_activity_runs" and r.limit_value < 0:
            result[r.request_id] = (500, f"negative limit of runs: {r.limit_value}", None)
        else:
            runnable.append(r)
    for wave in waves(runnable):
        groups = [[r for r in wave if r.load_name == name] for name in sorted({r.load_name for r in wave})]
        # The loads of a wave don't affect each other, so their jobs share the cluster.
        with ThreadPoolExecutor(len(groups)) as pool:
            for answers_of in pool.map(lambda group: _answers(spark, root, tables, warehouse, workdir, now, group), groups):
                result |= answers_of
    return spark.createDataFrame([(r.request_id, result[r.request_id][0], r.load_name, *result[r.request_id][1:]) for r in queue], ANSWER)


def _answers(spark, root, tables, warehouse, workdir, now, group: list[Row]) -> dict:
    """Run one load for all factories of ``group``; after a failure, each on its own."""
    try:
        changed = _run(spark, root, tables, warehouse, workdir, now, group)
    except Exception as error:
        if len(group) == 1:
            reason = f"{type(error).__name__}: {error}".splitlines()[0]
            return {group[0].request_id: (500, reason, None)}
        return {k: v for r in group for k, v in _answers(spark, root, tables, warehouse, workdir, now, [r]).items()}
    return {r.request_id: (200, None, changed.get((r.resource_group, r.factory_name), 0)) for r in group}


def _run(spark, root, tables, warehouse, workdir, now, group: list[Row]) -> dict[tuple, int]:
    """Rows that the load changed in every factory."""
    name, scope = group[0].load_name, [(r.resource_group, r.factory_name) for r in group]
    if name in DEFINITIONS:
        wanted = tuple(definitions.BY_NAME[t] for t in DEFINITIONS[name])
        pages = read_landed(spark, root, "listing_pages", scope)
        report = definitions.refresh_definitions(warehouse, pages, workdir, wanted, now, max_pages=per_factory(group, "limit_value"))
        changed = report.groupBy(*FACTORY).agg(F.sum("rows_written"))
    else:
        days = per_factory(group, "lookback_days")
        if name == "load_activity_runs":
            feed, runs = read_landed(spark, root, "activity_run_feed", scope), tables.pipeline_runs.read(scope)
            loaded = run_loads.load_activity_runs(tables.activity_runs, feed, runs, workdir, now, lookback_days=days, max_runs=per_factory(group, "limit_value"))
        elif name == "load_workflow_runs":
            loaded = run_loads.load_workflow_runs(tables.pipeline_runs, read_landed(spark, root, "pipeline_run_feed", scope), workdir, now, lookback_days=days)
        else:
            loaded = run_loads.load_trigger_runs(tables.trigger_runs, read_landed(spark, root, "trigger_run_feed", scope), workdir, now, lookback_days=days)
        changed = loaded.report.select(*FACTORY, F.col("inserted") + F.col("updated"))
    return {(r[0], r[1]): r[2] for r in changed.collect()}


def landed_run_tables(spark: SparkSession, root: str, folder: str) -> RunTables:
    """New run tables under ``folder`` with the landed stored rows; no trigger run is stored yet."""
    activities = run_loads.stored_activity_table(read_landed(spark, root, "stored_activity_runs"))
    runs = run_loads.stored_pipeline_run_table(read_landed(spark, root, "stored_pipeline_runs"))
    return RunTables(
        run_loads.seeded_table(spark, folder, "activity_runs", schemas.ACTIVITY_RUNS, activities),
        run_loads.seeded_table(spark, folder, "pipeline_runs", schemas.PIPELINE_RUNS, runs),
        run_loads.run_table(spark, f"{folder}/trigger_runs", schemas.TRIGGER_RUNS, fresh=True),
    )


def run_load_requests_job(spark: SparkSession, root: str) -> DataFrame:
    """Answers to all queued load requests, run against copies of the stored tables."""
    folder = new_run_folder(spark, "run_load_requests")
    queue = read_landed(spark, root, "load_request_queue")
    return run_load_requests(spark, queue, root, landed_run_tables(spark, root, folder), folder, folder)
