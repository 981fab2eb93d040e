"""Reports over the landed pipeline-run and trigger-run records."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from metafold.functions.json_text import member_string, parse_strict
from metafold.functions.times import hours_between, micros_between, ntz, utc_timestamp
from metafold.operators import graph
from metafold.operators import records as rec
from metafold.plans import settings
from metafold.session import new_run_folder
from metafold.sources.landed import read_landed

FINISHED = ("Succeeded", "Failed", "Cancelled")
WORKFLOW = ["factory_name", "pipeline_name"]


def _runs(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "pipeline_run_feed")


def latest_runs(feed: DataFrame, columns, records: str | None = None) -> DataFrame:
    return rec.run_latest_state(feed, columns, records)


def latest_workflow_run_state_job(spark: SparkSession, root: str) -> DataFrame:
    cols = [
        "run_group_id", "pipeline_name", "factory_name", "status", "is_latest",
        "run_start", "run_end", "duration_in_ms",
    ]
    latest = latest_runs(_runs(spark, root), cols, records="records")
    return latest.select("run_id", *cols, "last_updated", "records")


def nearest_rank(values: DataFrame, group, value: str, quantiles: dict[str, int]) -> DataFrame:
    """Exact nearest-rank percentiles per group: the smallest value with at least
    ``q`` percent of the group's values at or below it.

    Percents are integers, so the rank test is exact.
    """
    # The rank is ceil(pct * n / 100), in integers.
    ranks = {name: lambda n, pct=pct: F.floor((n * pct + 99) / 100) for name, pct in quantiles.items()}
    return values_at_ranks(values, group, value, ranks)


def medians(values: DataFrame, group, value: str) -> DataFrame:
    """Exact median per group, as ``median``: the mean of the middle two for an even count."""
    middle = values_at_ranks(values, group, value, {"_low": lambda n: F.floor((n + 1) / 2), "_high": lambda n: F.floor(n / 2) + 1})
    return middle.select(*group, ((F.col("_low") + F.col("_high")) / 2).cast("double").alias("median"))


def values_at_ranks(values: DataFrame, group, value: str, ranks: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """Per group, the values at some ranks of its sorted values; ranks come from the group's size.

    Two levels, so no task sorts all values of a big group: values are counted into
    log-scale buckets (1/16 octave, sign-aware, so bucket order is value order); a small
    window over each group's buckets finds the bucket holding each target rank; only
    the values of those buckets are then sorted, and a bucket spans a bounded range.
    """
    group = list(group)
    v = F.col(value)
    bucket = (F.signum(v) * F.floor(F.log2(F.abs(v) + 1) * 16)).cast("bigint")
    counted = values.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c")).withColumn("_b", bucket)
    per_bucket = counted.groupBy(*group, "_b").agg(F.sum("_c").alias("_bc"))
    w = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    per_bucket = per_bucket.withColumn("_upto", F.sum("_bc").over(w)).withColumn(
        "_n", F.sum("_bc").over(Window.partitionBy(*group))
    ).withColumn("_before", F.col("_upto") - F.col("_bc"))
    out = None
    for name, of in ranks.items():
        rank = of(F.col("_n"))
        target = per_bucket.where((F.col("_before") < rank) & (F.col("_upto") >= rank)).select(
            *group, "_b", "_before", rank.alias("_r")
        )
        inside = _null_safe_join(counted, target, [*group, "_b"])
        wi = Window.partitionBy(*group, "_b").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
        inside = inside.withColumn("_cum", F.col("_before") + F.sum("_c").over(wi))
        pick = inside.where(F.col("_cum") >= F.col("_r")).groupBy(*group).agg(F.min(value).alias(name))
        out = pick if out is None else _null_safe_join(out, pick, group)
    return out


def workflow_duration_stats(latest: DataFrame) -> DataFrame:
    ok = latest.where((F.col("status") == "Succeeded") & F.col("duration_in_ms").isNotNull())
    basic = ok.groupBy(*WORKFLOW).agg(
        F.count(F.lit(1)).alias("runs"),
        F.min("duration_in_ms").alias("min_ms"),
        F.max("duration_in_ms").alias("max_ms"),
        F.avg("duration_in_ms").cast("double").alias("mean_ms"),
    )
    pct = nearest_rank(ok, WORKFLOW, "duration_in_ms", {"p50_ms": 50, "p95_ms": 95})
    return _null_safe_join(basic, pct, WORKFLOW).select(
        *WORKFLOW, "runs", "min_ms", "max_ms", "mean_ms", "p50_ms", "p95_ms"
    )


def _null_safe_join(left: DataFrame, right: DataFrame, keys) -> DataFrame:
    """Inner join where null keys match each other (a null pipeline is its own group)."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(r, cond, "inner").drop(*[f"_r_{k}" for k in keys])


def workflow_duration_stats_job(spark: SparkSession, root: str) -> DataFrame:
    latest = latest_runs(_runs(spark, root), ["factory_name", "pipeline_name", "status", "duration_in_ms"])
    return workflow_duration_stats(latest)


def daily_run_status_counts_job(spark: SparkSession, root: str) -> DataFrame:
    latest = latest_runs(_runs(spark, root), ["factory_name", "status", "run_group_id", "run_start"])
    sizes = latest.groupBy("run_group_id").agg(F.count_distinct("run_id").alias("_g"))
    tagged = latest.join(sizes, "run_group_id", "left")
    return tagged.groupBy(
        "factory_name", F.to_date("run_start").alias("run_date"), "status"
    ).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.coalesce(F.col("_g"), F.lit(1)) > 1).alias("rerun_runs"),
    )


def workflow_success_rate_job(spark: SparkSession, root: str) -> DataFrame:
    latest = latest_runs(_runs(spark, root), ["factory_name", "pipeline_name", "status"])
    done = latest.where(F.col("status").isin(*FINISHED))
    agg = done.groupBy(*WORKFLOW).agg(
        F.count(F.lit(1)).alias("finished"),
        F.count_if(F.col("status") == "Succeeded").alias("succeeded"),
        F.count_if(F.col("status") == "Failed").alias("failed"),
        F.count_if(F.col("status") == "Cancelled").alias("cancelled"),
    )
    return agg.withColumn("success_rate", (F.col("succeeded") / F.col("finished")).cast("double"))


def stuck_runs(latest: DataFrame, now) -> DataFrame:
    old = F.col("last_updated") < ntz(now) - F.make_dt_interval(F.lit(1))
    stuck = latest.where(F.col("status").isin("Queued", "InProgress") & old)
    return stuck.select(
        "run_id",
        "factory_name",
        "pipeline_name",
        "status",
        "last_updated",
        hours_between(F.col("last_updated"), ntz(now)).alias("hours_since_update"),
    )


def stuck_runs_job(spark: SparkSession, root: str) -> DataFrame:
    latest = latest_runs(_runs(spark, root), ["factory_name", "pipeline_name", "status"])
    return stuck_runs(latest, settings.REPORT_TIME)


def latest_firings(feed: DataFrame) -> DataFrame:
    """Per trigger run id, the record with the latest UTC firing time, then landing."""
    timed = feed.where(F.col("trigger_run_id").isNotNull()).withColumn(
        "fired_at", utc_timestamp(F.col("trigger_run_timestamp"))
    )
    return rec.latest_per_key(timed, ["trigger_run_id"], ["fired_at", "landed_at"])


def trigger_to_run_lag_job(spark: SparkSession, root: str) -> DataFrame:
    latest = latest_runs(_runs(spark, root), ["invoked_by", "run_start"])
    invoker = member_string(parse_strict(F.col("invoked_by")), "$.id")
    runs = latest.select("run_id", "run_start", invoker.alias("trigger_run_id")).where(
        F.col("trigger_run_id").isNotNull()
    )
    fired = latest_firings(read_landed(spark, root, "trigger_run_feed")).select(
        "trigger_run_id", "trigger_name", "trigger_type", "fired_at"
    )
    joined = runs.join(fired, "trigger_run_id", "inner")
    lag = F.floor(micros_between(F.col("fired_at"), F.col("run_start")) / 1000).cast("bigint")
    return joined.select(
        "run_id", "trigger_run_id", "trigger_name", "trigger_type", "fired_at", "run_start",
        lag.alias("lag_ms"),
    )


def rerun_groups_job(spark: SparkSession, root: str) -> DataFrame:
    latest = latest_runs(_runs(spark, root), ["run_group_id", "run_start", "status"])
    order = F.struct(F.col("run_start").isNotNull(), F.col("run_start"), F.col("run_id"))
    agg = latest.groupBy("run_group_id").agg(
        F.count_distinct("run_id").alias("attempts"),
        F.min("run_start").alias("first_start"),
        F.max("run_start").alias("last_start"),
        F.max_by(F.struct("run_id", "status"), order).alias("_final"),
        F.count_if(F.col("status") == "Failed").alias("_failed"),
    )
    final_status = F.col("_final.status")
    return agg.select(
        "run_group_id",
        "attempts",
        "first_start",
        "last_start",
        F.col("_final.run_id").alias("final_run_id"),
        final_status.alias("final_status"),
        ((final_status == "Succeeded") & (F.col("_failed") > 0)).alias("recovered"),
    )


def failure_streaks(runs: DataFrame) -> DataFrame:
    """Longest and current streak of consecutive failed runs per pipeline.

    Streaks are measured inside (pipeline, day) segments with windows, then segments
    are chained in day order: a segment that failed throughout extends the streak
    that ended the segment before it. No window spans a whole pipeline's runs.
    """
    seg = ["factory_name", "pipeline_name", "day"]
    r = runs.withColumn("day", F.to_date("run_start")).withColumn(
        "failed", F.col("status") == "Failed"
    )
    w = Window.partitionBy(*seg).orderBy("run_start", "run_id")
    r = r.withColumn("rn", F.row_number().over(w))
    last_ok = F.max(F.when(~F.col("failed"), F.col("rn"))).over(
        w.rowsBetween(Window.unboundedPreceding, 0)
    )
    r = r.withColumn("streak", F.when(F.col("failed"), F.col("rn") - F.coalesce(last_ok, F.lit(0))).otherwise(0))
    segs = r.groupBy(*seg).agg(
        F.count(F.lit(1)).alias("n"),
        F.max("streak").alias("inner"),
        F.max_by("streak", "rn").alias("suf"),
        F.coalesce(F.min(F.when(~F.col("failed"), F.col("rn"))) - 1, F.count(F.lit(1))).alias("pre"),
        F.max(F.when(F.col("failed"), F.col("run_start"))).alias("last_fail"),
    )
    wp = Window.partitionBy(*WORKFLOW).orderBy("day")
    segs = segs.withColumn("all_failed", F.col("pre") == F.col("n"))
    segs = segs.withColumn(
        "island", F.sum(F.when(F.col("all_failed"), 0).otherwise(1)).over(wp.rowsBetween(Window.unboundedPreceding, 0))
    )
    wi = Window.partitionBy(*WORKFLOW, "island").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    segs = segs.withColumn(
        "ending", F.sum(F.when(F.col("all_failed"), F.col("n")).otherwise(F.col("suf"))).over(wi)
    )
    segs = segs.withColumn("before", F.coalesce(F.lag("ending").over(wp), F.lit(0)))
    segs = segs.withColumn("best", F.greatest("inner", F.col("pre") + F.col("before")))
    return segs.groupBy(*WORKFLOW).agg(
        F.max("best").cast("int").alias("longest_streak"),
        F.max_by("ending", "day").cast("int").alias("current_streak"),
        F.max("last_fail").alias("last_failure_start"),
    )


def consecutive_failures_job(spark: SparkSession, root: str) -> DataFrame:
    latest = latest_runs(_runs(spark, root), ["factory_name", "pipeline_name", "status", "run_start"])
    done = latest.where(F.col("status").isin(*FINISHED) & F.col("run_start").isNotNull())
    return failure_streaks(done)


def run_tree_descendants(latest: DataFrame, folder: str) -> DataFrame:
    """For every top-level run, every run it started directly or through child
    pipelines, with the depth; a breadth-first walk over parent links."""
    parent = member_string(parse_strict(F.col("invoked_by")), "$.pipelineRunId")
    runs = latest.select("run_id", "pipeline_name", parent.alias("parent"))
    known = runs.select(F.col("run_id").alias("parent"))
    links = runs.join(known, "parent", "left_semi").select(
        F.col("parent").alias("src"), F.col("run_id").alias("dst")
    )
    roots = runs.join(links.select(F.col("dst").alias("run_id")), "run_id", "left_anti").select(
        F.col("run_id").alias("node")
    )
    walk = graph.reachable(links, roots, [], folder, include_start=True)
    names = runs.select(F.col("run_id").alias("node"), "pipeline_name")
    return walk.join(names, "node", "left").select(
        F.col("start").alias("root_run_id"),
        F.col("node").alias("run_id"),
        F.col("hops").cast("int").alias("depth"),
        "pipeline_name",
    )


def run_tree_descendants_job(spark: SparkSession, root: str) -> DataFrame:
    latest = latest_runs(_runs(spark, root), ["pipeline_name", "invoked_by"])
    return run_tree_descendants(latest, new_run_folder(spark, "run_tree_descendants"))


# ---- reference SQL (DuckDB, over views named as the landed tables) ----------------

_UTC = r"(try_cast(regexp_replace({c}, '(\.\d{{6}})\d+', '\1') AS TIMESTAMPTZ) AT TIME ZONE 'UTC')"

_LATEST_RUN = """
ok AS (SELECT * FROM pipeline_run_feed
       WHERE run_id IS NOT NULL
         AND (additional_properties IS NULL OR json_valid(additional_properties))
         AND (parameters IS NULL OR json_valid(parameters))
         AND (run_dimensions IS NULL OR json_valid(run_dimensions))
         AND (invoked_by IS NULL OR json_valid(invoked_by))),
d AS (SELECT DISTINCT * FROM ok),
latest AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, count(*) OVER (PARTITION BY run_id) AS records,
           row_number() OVER (PARTITION BY run_id ORDER BY last_updated DESC, landed_at DESC) AS rn
    FROM d) WHERE rn = 1)
"""

LATEST_WORKFLOW_RUN_STATE_SQL = "WITH " + _LATEST_RUN + """
SELECT run_id, run_group_id, pipeline_name, factory_name, status, is_latest,
       """ + _UTC.format(c="run_start") + """ AS run_start, """ + _UTC.format(c="run_end") + """ AS run_end,
       duration_in_ms, last_updated, records FROM latest
"""

WORKFLOW_SUCCESS_RATE_SQL = "WITH " + _LATEST_RUN + """
SELECT factory_name, pipeline_name, count(*) AS finished,
       count(*) FILTER (WHERE status = 'Succeeded') AS succeeded,
       count(*) FILTER (WHERE status = 'Failed') AS failed,
       count(*) FILTER (WHERE status = 'Cancelled') AS cancelled,
       count(*) FILTER (WHERE status = 'Succeeded') / count(*) AS success_rate
FROM latest WHERE status IN ('Succeeded', 'Failed', 'Cancelled') GROUP BY ALL
"""

STUCK_RUNS_SQL = "WITH " + _LATEST_RUN + """
SELECT run_id, factory_name, pipeline_name, status, last_updated,
       date_diff('microsecond', last_updated, TIMESTAMP '2024-04-01 00:00:00') / 3600000000.0 AS hours_since_update
FROM latest
WHERE status IN ('Queued', 'InProgress') AND last_updated < TIMESTAMP '2024-04-01 00:00:00' - INTERVAL 1 DAY
"""

DAILY_RUN_STATUS_COUNTS_SQL = "WITH " + _LATEST_RUN + """,
g AS (SELECT run_group_id, count(DISTINCT run_id) AS n FROM latest GROUP BY 1)
SELECT factory_name, CAST(""" + _UTC.format(c="run_start") + """ AS DATE) AS run_date, status,
       count(*) AS runs, count(*) FILTER (WHERE g.n > 1) AS rerun_runs
FROM latest JOIN g USING (run_group_id) GROUP BY ALL
"""

RERUN_GROUPS_SQL = "WITH " + _LATEST_RUN + """,
t AS (SELECT *, """ + _UTC.format(c="run_start") + """ AS start_utc FROM latest),
f AS (SELECT run_group_id, run_id AS final_run_id, status AS final_status FROM (
        SELECT *, row_number() OVER (PARTITION BY run_group_id
                                     ORDER BY start_utc DESC NULLS LAST, run_id DESC) AS rn FROM t)
      WHERE rn = 1)
SELECT t.run_group_id, count(DISTINCT run_id) AS attempts, min(start_utc) AS first_start,
       max(start_utc) AS last_start, any_value(f.final_run_id) AS final_run_id,
       any_value(f.final_status) AS final_status,
       any_value(f.final_status) = 'Succeeded' AND count(*) FILTER (WHERE status = 'Failed') > 0 AS recovered
FROM t JOIN f USING (run_group_id) GROUP BY t.run_group_id
"""

WORKFLOW_DURATION_STATS_SQL = "WITH " + _LATEST_RUN + """,
s AS (SELECT factory_name, pipeline_name, duration_in_ms,
             row_number() OVER (PARTITION BY factory_name, pipeline_name ORDER BY duration_in_ms) AS k,
             count(*) OVER (PARTITION BY factory_name, pipeline_name) AS n
      FROM latest WHERE status = 'Succeeded' AND duration_in_ms IS NOT NULL)
SELECT factory_name, pipeline_name, any_value(n) AS runs, min(duration_in_ms) AS min_ms,
       max(duration_in_ms) AS max_ms, avg(duration_in_ms) AS mean_ms,
       min(duration_in_ms) FILTER (WHERE k * 100 >= n * 50) AS p50_ms,
       min(duration_in_ms) FILTER (WHERE k * 100 >= n * 95) AS p95_ms
FROM s GROUP BY ALL
"""
