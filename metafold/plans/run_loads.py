"""Incremental upserts of the three run tables.

Every load follows one path: select the landed records to read, set rejects aside,
stage the accepted batch, resolve repeated records to one per key, merge into the
stored table, write the merged partitions to a new location and switch. An empty batch
skips the merge and leaves the table untouched.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metafold import schemas
from metafold.functions.times import utc_timestamp
from metafold.operators import incremental as inc
from metafold.operators import records as rec
from metafold.operators.merge import merge_upsert, touched_partitions
from metafold.plans import settings
from metafold.session import new_run_folder
from metafold.sinks.tables import VersionedTable, stage
from metafold.sources.landed import read_landed

FACTORY = ["resource_group", "factory_name"]


@dataclass
class LoadResult:
    """Outcome of one incremental load."""

    records_read: int
    records_rejected: int
    inserted: int
    updated: int
    status: str
    report: DataFrame
    rejects: DataFrame


def upsert_records(
    table: VersionedTable,
    records: DataFrame,
    spec: rec.FeedSpec,
    now,
    actor: str,
    workdir: str,
    report_factories: DataFrame | None = None,
    recency: VersionedTable | None = None,
) -> LoadResult:
    """Quarantine, stage, resolve and merge ``records`` into ``table``.

    ``report_factories`` lists the factories the per-factory report covers (default:
    the factories of the records read). With a ``recency`` table (key, recency columns
    and factory of the last record applied per key) only records newer than the one
    already applied are merged, and the table is advanced after the merge; repeated
    loads of overlapping records then never move a key back in time.
    """
    spark = records.sparkSession
    batch_id = uuid.uuid4().hex[:12]
    classified = rec.with_load_reject_reason(rec.with_recency(records, spec), spec).withColumn(
        "_ok", F.col("reject_reason").isNull()
    )
    # One pass writes accepted records and rejects side by side.
    staged, n_read, got = stage(
        classified,
        f"{workdir}/staging/{batch_id}/records",
        partition_by=["_ok"],
        rejected=F.count_if(~F.col("_ok")),
    )
    n_rejected = int(got["rejected"])
    rejects = staged.where(~F.col("_ok")).drop("_ok")
    per_factory = staged.groupBy(*FACTORY).agg(
        F.count(F.lit(1)).alias("records_read"),
        F.count_if(~F.col("_ok")).alias("records_rejected"),
    )
    if report_factories is None:
        report_factories = per_factory.select(*FACTORY)
    n_accepted = n_read - n_rejected
    if n_accepted == 0:
        report = _report(report_factories, per_factory, None, None)
        return LoadResult(n_read, n_rejected, 0, 0, "empty", report, rejects)

    accepted = staged.where(F.col("_ok")).drop("_ok", "reject_reason")
    cleaned = rec.clean(accepted, spec, now, actor, keep=spec.order_cols)
    extra = [c for c in spec.order_cols if c not in table.columns]
    winners = rec.latest_per_key(cleaned, spec.keys, spec.order_cols)
    if recency is not None:
        winners = newer_than_applied(winners, recency.read(), spec)
    staged_batch, n_batch, _ = stage(winners, f"{workdir}/staging/{batch_id}/batch")
    if n_batch == 0:
        report = _report(report_factories, per_factory, None, None)
        return LoadResult(n_read, n_rejected, 0, 0, "empty", report, rejects)
    batch = staged_batch.drop(*extra)

    target_all = table.read()
    touched = [tuple(r) for r in touched_partitions(table, target_all, batch, spec.keys).collect()]
    target = table.read(touched)
    merged = merge_upsert(target, batch, spec.keys, now)

    keys = list(spec.keys)
    updated_by_factory = (
        target.select(*keys, *FACTORY)
        .join(batch.select(*keys), keys, "left_semi")
        .groupBy(*FACTORY)
        .agg(F.count(F.lit(1)).alias("updated"))
    )
    inserted_by_factory = (
        batch.select(*keys, *FACTORY)
        .join(target.select(*keys).where(F.col(keys[0]).isNotNull()).distinct(), keys, "left_anti")
        .groupBy(*FACTORY)
        .agg(F.count(F.lit(1)).alias("inserted"))
    )
    report = _report(report_factories, per_factory, inserted_by_factory, updated_by_factory)
    result = table.replace(
        merged,
        scope=touched,
        inserted=F.count_if(F.col("_action") == "insert"),
        updated=F.count_if(F.col("_action") == "update"),
    )
    if recency is not None:
        advance_recency(recency, staged_batch, spec)
    return LoadResult(
        n_read,
        n_rejected,
        int(result.metrics["inserted"]),
        int(result.metrics["updated"]),
        "loaded",
        report,
        rejects,
    )


def recency_ddl(spec: rec.FeedSpec) -> str:
    """Columns of the per-key recency table of a feed."""
    types = {"trigger_run_timestamp_utc": "timestamp_ntz", "last_updated": "timestamp_ntz", "landed_at": "timestamp_ntz"}
    cols = [f"{k} string" for k in spec.keys] + [f"{c} {types[c]}" for c in spec.order_cols]
    return ", ".join(cols + ["resource_group string", "factory_name string"])


def newer_than_applied(winners: DataFrame, applied: DataFrame, spec: rec.FeedSpec) -> DataFrame:
    """Winners whose recency is greater than that of the record applied for the key."""
    keys = list(spec.keys)
    seen = applied.groupBy(*keys).agg(
        F.max(F.struct(*spec.order_cols)).alias("_seen")
    )
    joined = winners.join(seen, keys, "left")
    newer = F.col("_seen").isNull() | (F.struct(*spec.order_cols) > F.col("_seen"))
    return joined.where(newer).drop("_seen")


def recency_table(spark: SparkSession, root: str, spec: rec.FeedSpec) -> VersionedTable:
    """Per-key recency of applied records, partitioned by factory and the month of the
    record's time, so advancing it rewrites only the months a batch touches. A key whose
    record moves to a later month leaves an older row behind; readers take the greatest."""
    return VersionedTable(spark, root, recency_ddl(spec), date_of=spec.order_cols[0])


def advance_recency(recency: VersionedTable, applied: DataFrame, spec: rec.FeedSpec) -> None:
    """Record the recency of the records just applied (greatest per key)."""
    parts = [tuple(r) for r in recency.partition_of(applied).distinct().collect()]
    cols = recency.columns
    both = recency.read(parts).unionByName(applied.select(*cols))
    order = [c for c in cols if c not in (*spec.keys, *FACTORY)]
    latest = rec.latest_per_key(both, [*spec.keys, *FACTORY], order)
    recency.replace(latest, scope=parts)


def _report(factories, per_factory, inserted, updated) -> DataFrame:
    out = factories.join(per_factory, FACTORY, "left")
    if inserted is not None:
        out = out.join(inserted, FACTORY, "left").join(updated, FACTORY, "left")
    else:
        out = out.withColumn("inserted", F.lit(0)).withColumn("updated", F.lit(0))
    read = F.coalesce("records_read", F.lit(0))
    rejected = F.coalesce("records_rejected", F.lit(0))
    accepted = read - rejected
    status = F.when(accepted > 0, "loaded").otherwise("empty")
    return out.select(
        *FACTORY,
        read.cast("bigint").alias("records_read"),
        rejected.cast("bigint").alias("records_rejected"),
        F.when(accepted > 0, F.coalesce("inserted", F.lit(0))).otherwise(0).cast("bigint").alias("inserted"),
        F.when(accepted > 0, F.coalesce("updated", F.lit(0))).otherwise(0).cast("bigint").alias("updated"),
        status.alias("status"),
    )


# ---- the three loads -------------------------------------------------------------


def load_activity_runs(
    table: VersionedTable,
    feed: DataFrame,
    pipeline_runs: DataFrame,
    workdir: str,
    now=settings.REPORT_TIME,
    actor: str = settings.ACTOR,
    lookback_days: int | Column | None = settings.LOOKBACK_DAYS,
    max_runs: int | Column | None = None,
) -> LoadResult:
    """Upsert the activities of pending runs, oldest first, into the activity table.

    Per factory the watermark is the latest stored activity update (``now`` if none)
    and records are read when last updated in ``[watermark - lookback_days, now]``.
    The work list holds every pending run, or each factory's first ``max_runs``. ``None``
    for both reads every record of every pending run (a backfill).
    """
    stored = table.read()
    factories = pipeline_runs.select(*FACTORY).distinct()
    pending = inc.pending_runs(pipeline_runs, stored)
    work = inc.oldest_first(pending, max_runs)
    records = inc.records_of_runs(feed, work)
    if lookback_days is not None:
        windows = inc.lookback_windows(inc.watermarks(factories, stored, now), now, lookback_days)
        records = inc.in_window(records, windows)
    return upsert_records(table, records, rec.ACTIVITY, now, actor, workdir, factories)


def backfill_activity_runs(
    table: VersionedTable,
    feed: DataFrame,
    pipeline_runs: DataFrame,
    workdir: str,
    now=settings.REPORT_TIME,
    actor: str = settings.ACTOR,
) -> LoadResult:
    """First or catch-up load: every record of every pending run, no cap, no window."""
    return load_activity_runs(table, feed, pipeline_runs, workdir, now, actor, None, None)


def load_workflow_runs(
    table: VersionedTable,
    feed: DataFrame,
    workdir: str,
    now=settings.REPORT_TIME,
    actor: str = settings.ACTOR,
    lookback_days: int | Column = settings.LOOKBACK_DAYS,
) -> LoadResult:
    """Upsert pipeline-run records last updated inside each factory's window."""
    stored = table.read()
    factories = inc.factories_of(feed, stored)
    windows = inc.lookback_windows(inc.watermarks(factories, stored, now), now, lookback_days)
    records = inc.in_window(feed, windows)
    return upsert_records(table, records, rec.PIPELINE_RUN, now, actor, workdir)


def load_trigger_runs(
    table: VersionedTable,
    feed: DataFrame,
    workdir: str,
    now=settings.REPORT_TIME,
    actor: str = settings.ACTOR,
    lookback_days: int | Column = settings.LOOKBACK_DAYS,
) -> LoadResult:
    """Upsert trigger firings whose UTC firing time lies inside each factory's window."""
    stored = table.read()
    factories = inc.factories_of(feed, stored)
    windows = inc.lookback_windows(inc.watermarks(factories, stored, now), now, lookback_days)
    timed = feed.withColumn("_fired", utc_timestamp(F.col("trigger_run_timestamp")))
    # Firings without a readable time go on, to be set aside with a reason.
    untimed = timed.where(F.col("_fired").isNull())
    records = inc.in_window(timed, windows, "_fired").unionByName(untimed).drop("_fired")
    return upsert_records(table, records, rec.TRIGGER_RUN, now, actor, workdir)


# ---- stored tables as landed -----------------------------------------------------


def stored_activity_table(stored: DataFrame) -> DataFrame:
    """Rows of a landed stored activity table in the table's types (start and end text
    is UTC)."""
    return _conform(stored, schemas.ACTIVITY_RUNS)


def stored_pipeline_run_table(stored: DataFrame) -> DataFrame:
    """Rows of a landed stored pipeline-run table in the table's types."""
    return _conform(stored, schemas.PIPELINE_RUNS)


def _conform(stored: DataFrame, ddl: str) -> DataFrame:
    cols = []
    for f in schemas.struct_of(ddl).fields:
        c = F.col(f.name)
        if f.dataType.typeName() == "timestamp_ntz" and dict(stored.dtypes)[f.name] == "string":
            c = utc_timestamp(c)
        cols.append(c.cast(f.dataType).alias(f.name))
    return stored.select(*cols)


RUN_TABLE_DATE = "etl_insert_ts"


def run_table(spark: SparkSession, root: str, ddl: str, fresh: bool = False) -> VersionedTable:
    """A run table: partitioned by factory and insert month, which a merge never
    changes, so a load rewrites only the months it touches."""
    return VersionedTable(spark, root, ddl, fresh=fresh, date_of=RUN_TABLE_DATE)


def seeded_table(spark: SparkSession, folder: str, name: str, ddl: str, rows: DataFrame) -> VersionedTable:
    """A new run table under ``folder`` whose first version holds ``rows``."""
    table = run_table(spark, f"{folder}/{name}", ddl, fresh=True)
    table.replace(rows)
    return table


# ---- jobs over a folder of landed tables -----------------------------------------


def _activity_setup(spark: SparkSession, root: str, name: str):
    folder = new_run_folder(spark, name)
    stored = stored_activity_table(read_landed(spark, root, "stored_activity_runs"))
    table = seeded_table(spark, folder, "activity_runs", schemas.ACTIVITY_RUNS, stored)
    runs = read_landed(spark, root, "stored_pipeline_runs")
    feed = read_landed(spark, root, "activity_run_feed")
    return folder, table, feed, runs


def load_activity_runs_job(spark: SparkSession, root: str) -> DataFrame:
    """The activity table after one default incremental load over ``root``."""
    folder, table, feed, runs = _activity_setup(spark, root, "load_activity_runs")
    load_activity_runs(table, feed, runs, folder, max_runs=settings.MAX_RUNS)
    return table.read()


def load_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-factory report of one default incremental activity load over ``root``."""
    folder, table, feed, runs = _activity_setup(spark, root, "load_report")
    return load_activity_runs(table, feed, runs, folder, max_runs=settings.MAX_RUNS).report


def backfill_activity_runs_job(spark: SparkSession, root: str) -> DataFrame:
    """The activity table after a backfill of every pending run over ``root``."""
    folder, table, feed, runs = _activity_setup(spark, root, "backfill_activity_runs")
    backfill_activity_runs(table, feed, runs, folder)
    return table.read()


def merge_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    """The activity table after merging every accepted landed record (no window)."""
    folder, table, feed, _ = _activity_setup(spark, root, "merge_upsert")
    upsert_records(table, feed, rec.ACTIVITY, settings.REPORT_TIME, settings.ACTOR, folder)
    return table.read()


def load_workflow_runs_job(spark: SparkSession, root: str) -> DataFrame:
    """The pipeline-run table after one default incremental load over ``root``."""
    folder = new_run_folder(spark, "load_workflow_runs")
    stored = stored_pipeline_run_table(read_landed(spark, root, "stored_pipeline_runs"))
    table = seeded_table(spark, folder, "pipeline_runs", schemas.PIPELINE_RUNS, stored)
    load_workflow_runs(table, read_landed(spark, root, "pipeline_run_feed"), folder)
    return table.read()


def load_trigger_runs_job(spark: SparkSession, root: str) -> DataFrame:
    """The trigger-run table, starting empty, after one default incremental load."""
    folder = new_run_folder(spark, "load_trigger_runs")
    table = run_table(spark, f"{folder}/trigger_runs", schemas.TRIGGER_RUNS, fresh=True)
    load_trigger_runs(table, read_landed(spark, root, "trigger_run_feed"), folder)
    return table.read()


# ---- reference SQL (DuckDB, over views named as the landed tables) ----------------

LOAD_REPORT_SQL = r"""
WITH acts AS (
  SELECT pipeline_run_id, count(*) FILTER (WHERE status = 'InProgress') AS open_n
  FROM stored_activity_runs WHERE pipeline_run_id IS NOT NULL GROUP BY 1),
pending AS (
  SELECT DISTINCT r.resource_group, r.factory_name, r.run_id, r.etl_update_ts
  FROM stored_pipeline_runs r LEFT JOIN acts a ON r.run_id = a.pipeline_run_id
  WHERE r.run_id IS NOT NULL AND (a.pipeline_run_id IS NULL OR a.open_n > 0)),
work AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY resource_group, factory_name
                               ORDER BY etl_update_ts ASC NULLS LAST, run_id) AS k FROM pending)
  WHERE k <= 999),
factories AS (SELECT DISTINCT resource_group, factory_name FROM stored_pipeline_runs),
wm AS (SELECT f.resource_group, f.factory_name,
              coalesce(max(a.etl_update_ts), TIMESTAMP '2024-04-01 00:00:00') - INTERVAL 1 DAY AS ws
       FROM factories f LEFT JOIN stored_activity_runs a USING (resource_group, factory_name) GROUP BY ALL),
rec AS (SELECT e.* FROM activity_run_feed e JOIN wm USING (resource_group, factory_name)
        WHERE e.last_updated BETWEEN wm.ws AND TIMESTAMP '2024-04-01 00:00:00'
          AND EXISTS (SELECT 1 FROM work w WHERE w.run_id = e.pipeline_run_id
                      AND w.resource_group = e.resource_group AND w.factory_name = e.factory_name)),
cls AS (SELECT *, (pipeline_run_id IS NULL OR activity_run_id IS NULL
                   OR (additional_properties IS NOT NULL AND NOT json_valid(additional_properties))
                   OR (input IS NOT NULL AND NOT json_valid(input))
                   OR (output IS NOT NULL AND NOT json_valid(output))
                   OR (error IS NOT NULL AND NOT json_valid(error))) AS rejected FROM rec),
win AS (SELECT DISTINCT ON (pipeline_run_id, activity_run_id) pipeline_run_id, activity_run_id,
               resource_group, factory_name
        FROM cls WHERE NOT rejected ORDER BY pipeline_run_id, activity_run_id, last_updated DESC, landed_at DESC),
upd AS (SELECT s.resource_group, s.factory_name, count(*) AS n FROM stored_activity_runs s
        JOIN win USING (pipeline_run_id, activity_run_id) GROUP BY ALL),
ins AS (SELECT resource_group, factory_name, count(*) AS n FROM win
        WHERE NOT EXISTS (SELECT 1 FROM stored_activity_runs s WHERE s.pipeline_run_id = win.pipeline_run_id
                          AND s.activity_run_id = win.activity_run_id) GROUP BY ALL),
io AS (SELECT resource_group, factory_name, count(*) AS n_read, count(*) FILTER (WHERE rejected) AS n_rej
       FROM cls GROUP BY ALL)
SELECT f.resource_group, f.factory_name, coalesce(io.n_read, 0) AS records_read,
       coalesce(io.n_rej, 0) AS records_rejected,
       CASE WHEN coalesce(io.n_read - io.n_rej, 0) > 0 THEN coalesce(ins.n, 0) ELSE 0 END AS inserted,
       CASE WHEN coalesce(io.n_read - io.n_rej, 0) > 0 THEN coalesce(upd.n, 0) ELSE 0 END AS updated,
       CASE WHEN coalesce(io.n_read - io.n_rej, 0) > 0 THEN 'loaded' ELSE 'empty' END AS status
FROM factories f LEFT JOIN io USING (resource_group, factory_name)
LEFT JOIN ins USING (resource_group, factory_name) LEFT JOIN upd USING (resource_group, factory_name)
"""

_UTC = r"(try_cast(regexp_replace({c}, '(\.\d{{6}})\d+', '\1') AS TIMESTAMPTZ) AT TIME ZONE 'UTC')"
_FILL = r"""CASE WHEN {c} IS NULL OR trim({c}, ' ' || chr(9) || chr(10) || chr(13)) IN ('null', '"None"') THEN '{{}}'
          ELSE regexp_replace({c}, '("(?:[^"\\]|\\.)*"\s*:\s*)null', '\1"None"', 'g') END"""
_HMS = """printf('%02d:%02d:%02d', CAST(floor(s / 3600.0) AS BIGINT),
              CAST(floor(s / 60.0) AS BIGINT) - 60 * CAST(floor(s / 3600.0) AS BIGINT),
              s - 60 * CAST(floor(s / 60.0) AS BIGINT))"""

MERGE_UPSERT_SQL = """
WITH ok AS (SELECT * FROM activity_run_feed
            WHERE pipeline_run_id IS NOT NULL AND activity_run_id IS NOT NULL
              AND (additional_properties IS NULL OR json_valid(additional_properties))
              AND (input IS NULL OR json_valid(input)) AND (output IS NULL OR json_valid(output))
              AND (error IS NULL OR json_valid(error))),
win AS (SELECT DISTINCT ON (pipeline_run_id, activity_run_id) *,
               CAST(floor(coalesce(duration_in_ms, 0) / 1000.0) AS BIGINT) AS s
        FROM ok ORDER BY pipeline_run_id, activity_run_id, last_updated DESC, landed_at DESC),
src AS (SELECT """ + _FILL.format(c="additional_properties") + """ AS additional_properties,
               pipeline_name, pipeline_run_id, activity_name, activity_type, activity_run_id,
               linked_service_name, status,
               CASE WHEN activity_run_start IS NULL THEN TIMESTAMP '1900-01-01 00:00:00'
                    ELSE """ + _UTC.format(c="activity_run_start") + """ END AS activity_run_start,
               CASE WHEN activity_run_end IS NULL THEN TIMESTAMP '2999-01-01 00:00:00'
                    ELSE """ + _UTC.format(c="activity_run_end") + """ END AS activity_run_end,
               duration_in_ms, """ + _HMS + """ AS duration_hh_mi_ss,
               """ + _FILL.format(c="input") + """ AS input, """ + _FILL.format(c="output") + """ AS output,
               """ + _FILL.format(c="error") + """ AS error, resource_group, factory_name
        FROM win),
tgt AS (SELECT * REPLACE (""" + _UTC.format(c="activity_run_start") + """ AS activity_run_start,
                          """ + _UTC.format(c="activity_run_end") + """ AS activity_run_end)
        FROM stored_activity_runs)
SELECT CASE WHEN s.activity_run_id IS NULL THEN t.additional_properties ELSE s.additional_properties END,
       CASE WHEN s.activity_run_id IS NULL THEN t.pipeline_name ELSE s.pipeline_name END,
       t.pipeline_run_id,
       CASE WHEN s.activity_run_id IS NULL THEN t.activity_name ELSE s.activity_name END,
       CASE WHEN s.activity_run_id IS NULL THEN t.activity_type ELSE s.activity_type END,
       t.activity_run_id,
       CASE WHEN s.activity_run_id IS NULL THEN t.linked_service_name ELSE s.linked_service_name END,
       CASE WHEN s.activity_run_id IS NULL THEN t.status ELSE s.status END,
       CASE WHEN s.activity_run_id IS NULL THEN t.activity_run_start ELSE s.activity_run_start END,
       CASE WHEN s.activity_run_id IS NULL THEN t.activity_run_end ELSE s.activity_run_end END,
       CASE WHEN s.activity_run_id IS NULL THEN t.duration_in_ms ELSE s.duration_in_ms END,
       CASE WHEN s.activity_run_id IS NULL THEN t.duration_hh_mi_ss ELSE s.duration_hh_mi_ss END,
       CASE WHEN s.activity_run_id IS NULL THEN t.input ELSE s.input END,
       CASE WHEN s.activity_run_id IS NULL THEN t.output ELSE s.output END,
       CASE WHEN s.activity_run_id IS NULL THEN t.error ELSE s.error END,
       t.etl_insert_ts,
       CASE WHEN s.activity_run_id IS NULL THEN t.etl_update_ts ELSE TIMESTAMP '2024-04-01 00:00:00' END,
       t.etl_insert_id, t.etl_update_id, t.resource_group, t.factory_name
FROM tgt t LEFT JOIN src s ON t.pipeline_run_id = s.pipeline_run_id AND t.activity_run_id = s.activity_run_id
UNION ALL
SELECT s.additional_properties, s.pipeline_name, s.pipeline_run_id, s.activity_name, s.activity_type,
       s.activity_run_id, s.linked_service_name, s.status, s.activity_run_start, s.activity_run_end,
       s.duration_in_ms, s.duration_hh_mi_ss, s.input, s.output, s.error,
       TIMESTAMP '2024-04-01 00:00:00', TIMESTAMP '2024-04-01 00:00:00', 'svc_spark_loader', 'svc_spark_loader',
       s.resource_group, s.factory_name
FROM src s
WHERE NOT EXISTS (SELECT 1 FROM tgt t WHERE t.pipeline_run_id = s.pipeline_run_id
                  AND t.activity_run_id = s.activity_run_id)
"""
