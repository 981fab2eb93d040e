"""Reports over the landed activity records: cleaning functions, quarantine, latest
state and the activity-level analytics built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from metafold.functions.json_text import (
    default_empty,
    fill_nulls,
    json_top_type,
    member_count,
    member_string,
    parse_strict,
)
from metafold.functions.times import (
    END_SENTINEL,
    START_SENTINEL,
    duration_hms,
    hours_between,
    utc_timestamp,
    with_sentinel,
)
from metafold.operators import graph
from metafold.operators import records as rec
from metafold.plans import settings
from metafold.session import new_run_folder
from metafold.sources.landed import read_landed

PAYLOADS = ("input", "output", "error", "additional_properties")
KEYS = ["pipeline_run_id", "activity_run_id"]


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "activity_run_feed")


def _distinct_texts(feed: DataFrame, cols) -> DataFrame:
    out = None
    for c in cols:
        t = feed.select(F.col(c).alias("text")).where(F.col("text").isNotNull())
        out = t if out is None else out.unionByName(t)
    return out.distinct()


# ---- cleaning functions, one row per distinct input ------------------------------


def duration_hms_job(spark: SparkSession, root: str) -> DataFrame:
    d = _feed(spark, root).select("duration_in_ms").distinct()
    return d.select("duration_in_ms", duration_hms(F.col("duration_in_ms")).alias("duration_hh_mi_ss"))


def utc_timestamps_job(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct time text of the three feeds with its UTC instant."""
    texts = _distinct_texts(_feed(spark, root), ["activity_run_start", "activity_run_end"])
    runs = _distinct_texts(read_landed(spark, root, "pipeline_run_feed"), ["run_start", "run_end"])
    fired = _distinct_texts(read_landed(spark, root, "trigger_run_feed"), ["trigger_run_timestamp"])
    texts = texts.unionByName(runs).unionByName(fired).distinct()
    return texts.select("text", utc_timestamp(F.col("text")).alias("utc"))


def sentinel_bounds_job(spark: SparkSession, root: str) -> DataFrame:
    pairs = _feed(spark, root).select("activity_run_start", "activity_run_end").distinct()
    return pairs.select(
        "activity_run_start",
        "activity_run_end",
        with_sentinel(F.col("activity_run_start"), START_SENTINEL).alias("start_value"),
        with_sentinel(F.col("activity_run_end"), END_SENTINEL).alias("end_value"),
    )


def json_fill_nulls_job(spark: SparkSession, root: str) -> DataFrame:
    texts = _distinct_texts(_feed(spark, root), PAYLOADS)
    valid = texts.where(parse_strict(F.col("text")).isNotNull())
    return valid.select("text", fill_nulls(F.col("text")).alias("filled"))


def json_default_empty_job(spark: SparkSession, root: str) -> DataFrame:
    errors = _feed(spark, root).select("error").distinct()
    return errors.select("error", default_empty(F.col("error")).alias("result"))


def json_parse_job(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct payload text: valid JSON or not, its top-level kind and size."""
    texts = _distinct_texts(_feed(spark, root), PAYLOADS)
    ok = parse_strict(F.col("text")).isNotNull()
    kind = F.when(ok, json_top_type(F.col("text")))
    return texts.select(
        "text",
        ok.alias("is_valid"),
        kind.alias("top_type"),
        F.when(kind == "object", member_count(F.col("text"))).alias("member_count"),
    )


# ---- quarantine and projection ---------------------------------------------------


def quarantine_run_records_job(spark: SparkSession, root: str) -> DataFrame:
    """Rejected landed activity records with their reason, repeats kept."""
    tagged = rec.with_reject_reason(_feed(spark, root), rec.ACTIVITY)
    bad = tagged.where(F.col("reject_reason").isNotNull())
    return bad.select(*KEYS, "last_updated", "landed_at", F.col("reject_reason").alias("reason"))


def project_activity_job(spark: SparkSession, root: str) -> DataFrame:
    """Every accepted landed activity record as an activity-table row."""
    ok = rec.with_load_reject_reason(_feed(spark, root), rec.ACTIVITY).where("reject_reason is null").drop("reject_reason")
    return rec.clean(ok, rec.ACTIVITY, settings.REPORT_TIME, settings.ACTOR)


# ---- latest state ----------------------------------------------------------------


def latest_activity_state_job(spark: SparkSession, root: str) -> DataFrame:
    cols = ["factory_name", "pipeline_name", "activity_name", "status"]
    latest = rec.activity_latest_state(_feed(spark, root), cols, records="records")
    return latest.select(*KEYS, *cols, "last_updated", "records")


def conflicting_keys(feed: DataFrame) -> DataFrame:
    """Keys whose distinct landed rows disagree; one 64-character digest per row is
    shuffled instead of the payloads."""
    digest = rec.row_digest(feed.columns)
    slim = (
        feed.where(F.col("pipeline_run_id").isNotNull() & F.col("activity_run_id").isNotNull())
        .select(*KEYS, "status", "last_updated", digest.alias("_row"))
        .repartition(*KEYS)
        .dropDuplicates([*KEYS, "_row"])
    )
    agg = slim.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.array_sort(F.collect_set("status")).alias("statuses"),
        F.max("last_updated").alias("latest_update"),
        F.collect_list("last_updated").alias("_times"),
    )
    tied = F.size(F.filter("_times", lambda t: t == F.col("latest_update"))).cast("bigint")
    return agg.where(F.col("distinct_rows") >= 2).select(
        *KEYS, "distinct_rows", "statuses", "latest_update", tied.alias("tied_at_latest")
    )


def conflicting_keys_job(spark: SparkSession, root: str) -> DataFrame:
    return conflicting_keys(_feed(spark, root))


def failed_activity_errors_job(spark: SparkSession, root: str) -> DataFrame:
    """Failed activities (latest state) with code, failure type and message."""
    cols = ["factory_name", "pipeline_name", "activity_name", "activity_type", "activity_run_end", "status", "error"]
    latest = rec.activity_latest_state(_feed(spark, root), cols)
    failed = latest.where(F.col("status") == "Failed")
    err = parse_strict(F.col("error"))
    return failed.select(
        *KEYS,
        "factory_name",
        "pipeline_name",
        "activity_name",
        "activity_type",
        "activity_run_end",
        member_string(err, "$.errorCode").alias("error_code"),
        member_string(err, "$.failureType").alias("failure_type"),
        member_string(err, "$.message").alias("message"),
    )


def orphan_activity_runs_job(spark: SparkSession, root: str) -> DataFrame:
    """Runs with landed activity records but no stored run row."""
    feed = _feed(spark, root).where(F.col("pipeline_run_id").isNotNull())
    stored = read_landed(spark, root, "stored_pipeline_runs").select(
        F.col("run_id").alias("pipeline_run_id")
    )
    orphans = feed.join(stored, "pipeline_run_id", "left_anti")
    return orphans.groupBy("pipeline_run_id").agg(
        F.count_distinct("activity_run_id").alias("activity_runs"),
        F.min("last_updated").alias("first_update"),
        F.max("last_updated").alias("last_update"),
        F.count_distinct("factory_name").alias("factories"),
    )


def late_arrival_records(feed: DataFrame, lookback_days: int) -> DataFrame:
    late = feed.where(
        F.col("landed_at") > F.col("last_updated") + F.make_dt_interval(F.lit(int(lookback_days)))
    ).distinct()
    return late.select(
        *KEYS,
        "factory_name",
        "status",
        "last_updated",
        "landed_at",
        hours_between(F.col("last_updated"), F.col("landed_at")).alias("delay_hours"),
    )


def late_arrival_records_job(spark: SparkSession, root: str) -> DataFrame:
    return late_arrival_records(_feed(spark, root), settings.LOOKBACK_DAYS)


# ---- approximate aggregates ------------------------------------------------------


def approx_duration_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate duration percentiles per factory and activity type (latest states)."""
    latest = rec.activity_latest_state(_feed(spark, root), ["factory_name", "activity_type", "duration_in_ms"])
    vals = latest.where(F.col("duration_in_ms").isNotNull())
    q = F.percentile_approx("duration_in_ms", [0.5, 0.9, 0.99], 10000)
    agg = vals.groupBy("factory_name", "activity_type").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    return agg.select(
        "factory_name",
        "activity_type",
        "n",
        F.col("_q")[0].cast("bigint").alias("p50_ms"),
        F.col("_q")[1].cast("bigint").alias("p90_ms"),
        F.col("_q")[2].cast("bigint").alias("p99_ms"),
    )


def approx_distinct_activity_runs_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct activity runs per factory and day from mergeable HLL sketches; small
    groups stay in the sketch's exact list mode."""
    feed = _feed(spark, root).withColumn("day", F.to_date("last_updated"))
    agg = feed.groupBy("factory_name", "day").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("activity_run_id", 12)).alias("approx_activity_runs")
    )
    return agg.select("factory_name", "day", F.col("approx_activity_runs").cast("bigint"))


def top_linked_services(feed: DataFrame, min_share: float = 0.045) -> DataFrame:
    """Connections carrying at least ``min_share`` of their factory's records. Counts
    are combined map-side, so the shuffle carries one row per (factory, connection)."""
    per = feed.groupBy("factory_name", "linked_service_name").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("factory_name"))
    shared = per.withColumn("_n", total).where(F.col("rows") >= F.lit(min_share) * F.col("_n"))
    return shared.select(
        "factory_name", "linked_service_name", F.col("rows").cast("bigint").alias("approx_rows")
    )


def approx_top_linked_services_job(spark: SparkSession, root: str) -> DataFrame:
    return top_linked_services(_feed(spark, root))


# ---- analytics on latest activity states -----------------------------------------


def activity_linked_service_usage_job(spark: SparkSession, root: str) -> DataFrame:
    cols = ["factory_name", "linked_service_name", "status", "duration_in_ms", "pipeline_name"]
    latest = rec.activity_latest_state(_feed(spark, root), cols)
    return latest.groupBy("factory_name", "linked_service_name").agg(
        F.count(F.lit(1)).alias("activity_runs"),
        F.count_if(F.col("status") == "Failed").alias("failed"),
        F.coalesce(F.sum("duration_in_ms"), F.lit(0)).cast("bigint").alias("total_duration_ms"),
        F.count_distinct("pipeline_name").alias("workflows"),
    )


def longest_activities(latest: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` longest activity runs per factory and activity type; the rank filter
    runs as a window group limit before the shuffle."""
    order = Window.partitionBy("factory_name", "activity_type").orderBy(
        F.col("duration_in_ms").desc(), F.col("activity_run_id").asc()
    )
    ranked = latest.where(F.col("duration_in_ms").isNotNull()).withColumn(
        "rank", F.row_number().over(order).cast("int")
    )
    return ranked.where(F.col("rank") <= k).select(
        "factory_name",
        "activity_type",
        "rank",
        *KEYS,
        "pipeline_name",
        "activity_name",
        "duration_in_ms",
    )


def longest_activities_top_k_job(spark: SparkSession, root: str) -> DataFrame:
    cols = ["factory_name", "activity_type", "pipeline_name", "activity_name", "duration_in_ms"]
    return longest_activities(rec.activity_latest_state(_feed(spark, root), cols))


def peak_concurrency(intervals: DataFrame) -> DataFrame:
    """Greatest number of half-open ``[start, end)`` intervals open at one instant per
    factory, and the earliest instant it is reached.

    A two-level prefix sum: deltas are summed per instant, then per hour; a small window
    over hours gives each hour's opening count, and the running sum inside each
    (factory, hour) adds to it. A hot factory is spread over its hours.
    """
    ok = intervals.where(
        F.col("start").isNotNull() & F.col("end").isNotNull() & (F.col("end") > F.col("start"))
    )
    opened = F.struct(F.col("start").alias("t"), F.lit(1).alias("d"))
    closed = F.struct(F.col("end").alias("t"), F.lit(-1).alias("d"))
    events = ok.select("factory_name", F.inline(F.array(opened, closed)))
    per_t = events.groupBy("factory_name", "t").agg(F.sum("d").alias("d")).withColumn(
        "hour", F.date_trunc("hour", "t")
    )
    per_hour = per_t.groupBy("factory_name", "hour").agg(F.sum("d").alias("hd"))
    before = Window.partitionBy("factory_name").orderBy("hour").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = per_hour.withColumn("opening", F.coalesce(F.sum("hd").over(before), F.lit(0)))
    inside = Window.partitionBy("factory_name", "hour").orderBy("t").rowsBetween(
        Window.unboundedPreceding, 0
    )
    running = per_t.join(offsets.select("factory_name", "hour", "opening"), ["factory_name", "hour"])
    running = running.withColumn("open", F.col("opening") + F.sum("d").over(inside))
    best = running.groupBy("factory_name").agg(
        F.max("open").alias("peak_running"),
        F.min_by("t", F.struct(-F.col("open"), F.col("t"))).alias("peak_at"),
    )
    return best.select("factory_name", F.col("peak_running").cast("bigint"), "peak_at")


def peak_concurrency_job(spark: SparkSession, root: str) -> DataFrame:
    cols = ["factory_name", "activity_run_start", "activity_run_end"]
    latest = rec.activity_latest_state(_feed(spark, root), cols)
    intervals = latest.select(
        "factory_name",
        F.col("activity_run_start").alias("start"),
        F.col("activity_run_end").alias("end"),
    )
    # Written once, as the sums read them twice and the feed's payloads are slow to check.
    return peak_concurrency(graph.persisted(intervals, new_run_folder(spark, "peak_concurrency")))


# ---- reference SQL (DuckDB, over views named as the landed tables) ----------------

DURATION_HMS_SQL = """
WITH d AS (SELECT DISTINCT duration_in_ms FROM activity_run_feed),
s AS (SELECT duration_in_ms, CAST(floor(coalesce(duration_in_ms, 0) / 1000.0) AS BIGINT) AS s FROM d)
SELECT duration_in_ms,
       printf('%02d:%02d:%02d', CAST(floor(s / 3600.0) AS BIGINT),
              CAST(floor(s / 60.0) AS BIGINT) - 60 * CAST(floor(s / 3600.0) AS BIGINT),
              s - 60 * CAST(floor(s / 60.0) AS BIGINT)) AS duration_hh_mi_ss
FROM s
"""

JSON_DEFAULT_EMPTY_SQL = """
SELECT DISTINCT error,
       CASE WHEN error IS NULL OR trim(error, ' ' || chr(9) || chr(10) || chr(13)) IN ('null', '"None"')
            THEN '{}' ELSE error END AS result
FROM activity_run_feed
"""

ORPHAN_ACTIVITY_RUNS_SQL = """
SELECT pipeline_run_id, count(DISTINCT activity_run_id) AS activity_runs,
       min(last_updated) AS first_update, max(last_updated) AS last_update,
       count(DISTINCT factory_name) AS factories
FROM activity_run_feed e
WHERE pipeline_run_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stored_pipeline_runs s WHERE s.run_id = e.pipeline_run_id)
GROUP BY pipeline_run_id
"""

LATE_ARRIVAL_RECORDS_SQL = """
SELECT pipeline_run_id, activity_run_id, factory_name, status, last_updated, landed_at,
       date_diff('microsecond', last_updated, landed_at) / 3600000000.0 AS delay_hours
FROM (SELECT DISTINCT * FROM activity_run_feed WHERE landed_at > last_updated + INTERVAL 1 DAY)
"""

CONFLICTING_KEYS_SQL = """
WITH d AS (SELECT DISTINCT * FROM activity_run_feed
           WHERE pipeline_run_id IS NOT NULL AND activity_run_id IS NOT NULL),
g AS (SELECT pipeline_run_id, activity_run_id, count(*) AS distinct_rows,
             list_sort(list_distinct(list(status))) AS statuses, max(last_updated) AS latest_update
      FROM d GROUP BY ALL HAVING count(*) >= 2)
SELECT g.pipeline_run_id, g.activity_run_id, g.distinct_rows, g.statuses, g.latest_update,
       count(*) FILTER (WHERE d.last_updated = g.latest_update) AS tied_at_latest
FROM g JOIN d USING (pipeline_run_id, activity_run_id)
GROUP BY ALL
"""

QUARANTINE_RUN_RECORDS_SQL = r"""
SELECT pipeline_run_id, activity_run_id, last_updated, landed_at,
  CASE WHEN pipeline_run_id IS NULL OR activity_run_id IS NULL THEN 'null_key'
       WHEN (additional_properties IS NOT NULL AND NOT json_valid(additional_properties))
         OR (input IS NOT NULL AND NOT json_valid(input))
         OR (output IS NOT NULL AND NOT json_valid(output))
         OR (error IS NOT NULL AND NOT json_valid(error)) THEN 'invalid_json'
       WHEN (activity_run_start IS NOT NULL AND NOT regexp_full_match(activity_run_start,
               '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?'))
         OR (activity_run_end IS NOT NULL AND NOT regexp_full_match(activity_run_end,
               '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?')) THEN 'bad_time'
  END AS reason
FROM activity_run_feed
WHERE reason IS NOT NULL
"""

APPROX_TOP_LINKED_SERVICES_SQL = """
WITH c AS (SELECT factory_name, linked_service_name, count(*) AS approx_rows FROM activity_run_feed GROUP BY ALL),
n AS (SELECT factory_name, count(*) AS n FROM activity_run_feed GROUP BY ALL)
SELECT c.factory_name, c.linked_service_name, c.approx_rows FROM c JOIN n USING (factory_name)
WHERE c.approx_rows >= 0.045 * n.n
"""

_UTC = r"(try_cast(regexp_replace({c}, '(\.\d{{6}})\d+', '\1') AS TIMESTAMPTZ) AT TIME ZONE 'UTC')"

_LATEST_ACTIVITY = """
ok AS (SELECT * FROM activity_run_feed
       WHERE pipeline_run_id IS NOT NULL AND activity_run_id IS NOT NULL
         AND (additional_properties IS NULL OR json_valid(additional_properties))
         AND (input IS NULL OR json_valid(input)) AND (output IS NULL OR json_valid(output))
         AND (error IS NULL OR json_valid(error))),
d AS (SELECT DISTINCT * FROM ok),
latest AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, count(*) OVER (PARTITION BY pipeline_run_id, activity_run_id) AS records,
           row_number() OVER (PARTITION BY pipeline_run_id, activity_run_id
                              ORDER BY last_updated DESC, landed_at DESC) AS rn
    FROM d) WHERE rn = 1)
"""

LATEST_ACTIVITY_STATE_SQL = "WITH " + _LATEST_ACTIVITY + """
SELECT pipeline_run_id, activity_run_id, factory_name, pipeline_name, activity_name, status,
       last_updated, records FROM latest
"""

FAILED_ACTIVITY_ERRORS_SQL = "WITH " + _LATEST_ACTIVITY + """
SELECT pipeline_run_id, activity_run_id, factory_name, pipeline_name, activity_name, activity_type,
       """ + _UTC.format(c="activity_run_end") + """ AS activity_run_end,
       CASE WHEN json_type(error) = 'OBJECT' THEN json_extract_string(error, '$.errorCode') END AS error_code,
       CASE WHEN json_type(error) = 'OBJECT' THEN json_extract_string(error, '$.failureType') END AS failure_type,
       CASE WHEN json_type(error) = 'OBJECT' THEN json_extract_string(error, '$.message') END AS message
FROM latest WHERE status = 'Failed'
"""

ACTIVITY_LINKED_SERVICE_USAGE_SQL = "WITH " + _LATEST_ACTIVITY + """
SELECT factory_name, linked_service_name, count(*) AS activity_runs,
       count(*) FILTER (WHERE status = 'Failed') AS failed,
       CAST(coalesce(sum(duration_in_ms), 0) AS BIGINT) AS total_duration_ms,
       count(DISTINCT pipeline_name) AS workflows
FROM latest GROUP BY ALL
"""

LONGEST_ACTIVITIES_TOP_K_SQL = "WITH " + _LATEST_ACTIVITY + """
SELECT factory_name, activity_type, CAST(rank AS INTEGER) AS rank, pipeline_run_id, activity_run_id,
       pipeline_name, activity_name, duration_in_ms FROM (
  SELECT *, row_number() OVER (PARTITION BY factory_name, activity_type
                               ORDER BY duration_in_ms DESC, activity_run_id ASC) AS rank
  FROM latest WHERE duration_in_ms IS NOT NULL) WHERE rank <= 10
"""

_TEXTS = """
t AS (SELECT input AS text FROM activity_run_feed UNION SELECT output FROM activity_run_feed
      UNION SELECT error FROM activity_run_feed UNION SELECT additional_properties FROM activity_run_feed),
texts AS (SELECT DISTINCT text FROM t WHERE text IS NOT NULL)
"""

JSON_PARSE_SQL = "WITH " + _TEXTS + """
SELECT text, json_valid(text) AS is_valid,
       CASE WHEN json_valid(text) THEN lower(CASE json_type(text) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
            WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END) END AS top_type,
       CASE WHEN json_valid(text) AND json_type(text) = 'OBJECT' THEN CAST(len(json_keys(text)) AS INTEGER) END AS member_count
FROM texts
"""

JSON_FILL_NULLS_SQL = "WITH " + _TEXTS + r"""
SELECT text, regexp_replace(text, '("(?:[^"\\]|\\.)*"\s*:\s*)null', '\1"None"', 'g') AS filled
FROM texts WHERE json_valid(text)
"""

UTC_TIMESTAMPS_SQL = r"""
WITH t AS (SELECT activity_run_start AS text FROM activity_run_feed UNION SELECT activity_run_end FROM activity_run_feed
           UNION SELECT run_start FROM pipeline_run_feed UNION SELECT run_end FROM pipeline_run_feed
           UNION SELECT trigger_run_timestamp FROM trigger_run_feed)
SELECT DISTINCT text, """ + _UTC.format(c="text") + """ AS utc FROM t WHERE text IS NOT NULL
"""

SENTINEL_BOUNDS_SQL = """
SELECT DISTINCT activity_run_start, activity_run_end,
       CASE WHEN activity_run_start IS NULL THEN TIMESTAMP '1900-01-01 00:00:00'
            ELSE """ + _UTC.format(c="activity_run_start") + """ END AS start_value,
       CASE WHEN activity_run_end IS NULL THEN TIMESTAMP '2999-01-01 00:00:00'
            ELSE """ + _UTC.format(c="activity_run_end") + """ END AS end_value
FROM activity_run_feed
"""
