"""What an incremental load would read: watermarks, windows, pending runs, work lists,
fetched records and the load-gate counts, each as its own report over landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metafold.operators import incremental as inc
from metafold.plans import settings
from metafold.sources.landed import read_landed

FACTORY = ["resource_group", "factory_name"]
FEEDS = ("activity_run_feed", "pipeline_run_feed", "trigger_run_feed")
# Work-list size of the sample load requests.
SAMPLE_MAX_RUNS = 100


def _stored(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return (
        read_landed(spark, root, "stored_pipeline_runs"),
        read_landed(spark, root, "stored_activity_runs"),
    )


def pending_runs_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored runs whose activities still need loading, with the reason."""
    runs, acts = _stored(spark, root)
    return inc.pending_runs(runs, acts)


def oldest_first_batch_job(spark: SparkSession, root: str) -> DataFrame:
    """Per factory, the first 100 pending runs, oldest update first."""
    runs, acts = _stored(spark, root)
    return inc.oldest_first(inc.pending_runs(runs, acts), SAMPLE_MAX_RUNS)


def distinct_run_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored run keys with their stored activity row counts and open row counts."""
    runs, acts = _stored(spark, root)
    return inc.runs_with_activity_counts(runs, acts).select(
        "run_id", "etl_update_ts", "activity_rows", "open_rows"
    ).dropDuplicates(["run_id", "etl_update_ts"])


def high_watermarks(runs: DataFrame, acts: DataFrame, now) -> DataFrame:
    """Per factory and run table: the latest stored update, or ``now`` when none."""
    factories = inc.factories_of(runs, acts)
    out = None
    for name, table in (("stored_pipeline_runs", runs), ("stored_activity_runs", acts)):
        wm = inc.watermarks(factories, table, now).select(
            F.lit(name).alias("table_name"), *FACTORY, "watermark", "is_default"
        )
        out = wm if out is None else out.unionByName(wm)
    return out


def high_watermark_job(spark: SparkSession, root: str) -> DataFrame:
    runs, acts = _stored(spark, root)
    return high_watermarks(runs, acts, settings.REPORT_TIME)


def activity_windows(runs: DataFrame, acts: DataFrame, now, lookback_days: int) -> DataFrame:
    """Per factory of either stored table: the activity load's read window."""
    wm = inc.watermarks(inc.factories_of(runs, acts), acts, now)
    return inc.lookback_windows(wm, now, lookback_days)


def lookback_window_job(spark: SparkSession, root: str) -> DataFrame:
    runs, acts = _stored(spark, root)
    return activity_windows(runs, acts, settings.REPORT_TIME, settings.LOOKBACK_DAYS)


def time_window_filter_job(spark: SparkSession, root: str) -> DataFrame:
    """Landed activity records last updated inside their factory's load window."""
    runs, acts = _stored(spark, root)
    feed = read_landed(spark, root, "activity_run_feed")
    windows = activity_windows(runs, acts, settings.REPORT_TIME, settings.LOOKBACK_DAYS)
    return inc.in_window(feed, windows).select(*feed.columns)


def fetch_for_runs_job(spark: SparkSession, root: str) -> DataFrame:
    """Every landed activity record of a pending run: no window, no cap."""
    runs, acts = _stored(spark, root)
    feed = read_landed(spark, root, "activity_run_feed")
    return inc.records_of_runs(feed, inc.pending_runs(runs, acts))


def dedup_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """The landed activity feed with whole-row repeats collapsed."""
    return read_landed(spark, root, "activity_run_feed").distinct()


def feed_counts(name: str, feed: DataFrame) -> DataFrame:
    """Rows, non-null first column and distinct whole rows of one feed, in one pass
    over the shuffled distinct rows."""
    first = feed.columns[0]
    grouped = feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("_n"))
    return grouped.agg(
        F.lit(name).alias("table_name"),
        F.sum("_n").cast("bigint").alias("row_count"),
        F.sum(F.when(F.col(first).isNotNull(), F.col("_n")).otherwise(0)).cast("bigint").alias(
            "first_column_count"
        ),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    )


def count_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Load-gate counts of each landed run feed."""
    out = None
    for name in FEEDS:
        c = feed_counts(name, read_landed(spark, root, name))
        out = c if out is None else out.unionByName(c)
    return out


# ---- reference SQL (DuckDB, over views named as the landed tables) ----------------

_PENDING = """
acts AS (
  SELECT pipeline_run_id, count(*) AS n, count(*) FILTER (WHERE status = 'InProgress') AS open_n
  FROM stored_activity_runs WHERE pipeline_run_id IS NOT NULL GROUP BY 1),
pending AS (
  SELECT DISTINCT r.resource_group, r.factory_name, r.run_id, r.etl_update_ts,
         CASE WHEN a.pipeline_run_id IS NULL THEN 'no_activity' ELSE 'in_progress' END AS reason
  FROM stored_pipeline_runs r LEFT JOIN acts a ON r.run_id = a.pipeline_run_id
  WHERE r.run_id IS NOT NULL AND (a.pipeline_run_id IS NULL OR a.open_n > 0))
"""

PENDING_RUNS_SQL = "WITH " + _PENDING + "SELECT * FROM pending"

OLDEST_FIRST_BATCH_SQL = "WITH " + _PENDING + """
SELECT resource_group, factory_name, batch_rank, run_id, etl_update_ts FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY resource_group, factory_name
                 ORDER BY etl_update_ts ASC NULLS LAST, run_id) AS INTEGER) AS batch_rank
  FROM pending) WHERE batch_rank <= 100
"""

DISTINCT_RUN_KEYS_SQL = """
WITH acts AS (
  SELECT pipeline_run_id, count(*) AS n, count(*) FILTER (WHERE status = 'InProgress') AS o
  FROM stored_activity_runs WHERE pipeline_run_id IS NOT NULL GROUP BY 1)
SELECT DISTINCT r.run_id, r.etl_update_ts, CAST(coalesce(a.n, 0) AS BIGINT) AS activity_rows,
       CAST(coalesce(a.o, 0) AS BIGINT) AS open_rows
FROM stored_pipeline_runs r LEFT JOIN acts a ON r.run_id = a.pipeline_run_id
WHERE r.run_id IS NOT NULL
"""

_FACTORIES = """
f AS (SELECT resource_group, factory_name FROM stored_pipeline_runs
      UNION SELECT resource_group, factory_name FROM stored_activity_runs),
p AS (SELECT resource_group, factory_name, max(etl_update_ts) AS m FROM stored_pipeline_runs GROUP BY ALL),
a AS (SELECT resource_group, factory_name, max(etl_update_ts) AS m FROM stored_activity_runs GROUP BY ALL),
w AS (SELECT f.resource_group, f.factory_name,
             coalesce(a.m, TIMESTAMP '2024-04-01 00:00:00') - INTERVAL 1 DAY AS window_start,
             TIMESTAMP '2024-04-01 00:00:00' AS window_end
      FROM f LEFT JOIN a USING (resource_group, factory_name))
"""

HIGH_WATERMARK_SQL = "WITH " + _FACTORIES + """
SELECT 'stored_pipeline_runs' AS table_name, f.resource_group, f.factory_name,
       coalesce(p.m, TIMESTAMP '2024-04-01 00:00:00') AS watermark, p.m IS NULL AS is_default
FROM f LEFT JOIN p USING (resource_group, factory_name)
UNION ALL
SELECT 'stored_activity_runs', f.resource_group, f.factory_name,
       coalesce(a.m, TIMESTAMP '2024-04-01 00:00:00'), a.m IS NULL
FROM f LEFT JOIN a USING (resource_group, factory_name)
"""

LOOKBACK_WINDOW_SQL = "WITH " + _FACTORIES + "SELECT * FROM w"

TIME_WINDOW_FILTER_SQL = "WITH " + _FACTORIES + """
SELECT e.* FROM activity_run_feed e JOIN w USING (resource_group, factory_name)
WHERE e.last_updated BETWEEN w.window_start AND w.window_end
"""

FETCH_FOR_RUNS_SQL = "WITH " + _PENDING + """
SELECT e.* FROM activity_run_feed e
WHERE EXISTS (SELECT 1 FROM pending p WHERE p.run_id = e.pipeline_run_id
              AND p.resource_group = e.resource_group AND p.factory_name = e.factory_name)
"""

DEDUP_ROWS_SQL = "SELECT DISTINCT * FROM activity_run_feed"

COUNT_ROWS_SQL = """
SELECT 'activity_run_feed' AS table_name, count(*) AS row_count, count(additional_properties) AS first_column_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM activity_run_feed)) AS distinct_rows FROM activity_run_feed
UNION ALL
SELECT 'pipeline_run_feed', count(*), count(additional_properties),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM pipeline_run_feed)) FROM pipeline_run_feed
UNION ALL
SELECT 'trigger_run_feed', count(*), count(additional_properties),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM trigger_run_feed)) FROM trigger_run_feed
"""
