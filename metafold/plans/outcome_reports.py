"""How things turned out: outages of connections, recurring problems, whole run trees, and
the runs of every version of a pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from metafold.functions.json_text import member_string, parse_strict, string_member
from metafold.functions.times import micros_between
from metafold.operators import records as rec
from metafold.operators.graph import persisted
from metafold.plans.listing_reports import definition_history
from metafold.plans.run_reports import FINISHED, medians, run_tree_descendants
from metafold.session import new_run_folder
from metafold.sources.landed import read_landed

FACTORY = ["resource_group", "factory_name"]
CONNECTION = [*FACTORY, "linked_service_name"]
VERSION = [*FACTORY, "id", "valid_from"]

#: A run of ASCII letters and digits with a digit in it: a number, an id, a hash.
VARIABLE_PART = r"(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+"


def failure_incidents(latest: DataFrame) -> DataFrame:
    """Failed activity runs of each connection, joined into incidents that a success ends.

    ``latest`` is the current state of activity runs. Failures belong together if the
    same success is the first one after them. It is looked for within the hour, then in
    the first success of the hours that follow, so no task sorts all runs of a connection.
    """
    runs = latest.where(F.col("linked_service_name").isNotNull() & F.col("status").isin("Failed", "Succeeded"))
    runs = runs.withColumn("hour", F.date_trunc("hour", "last_updated").cast("timestamp_ntz"))
    success = F.when(F.col("status") == "Succeeded", F.col("last_updated"))
    # Latest first, so that both windows only ever grow.
    within = Window.partitionBy(*CONNECTION, "hour").orderBy(F.col("last_updated").desc()).rangeBetween(Window.unboundedPreceding, 0)
    later = Window.partitionBy(*CONNECTION).orderBy(F.col("hour").desc()).rowsBetween(Window.unboundedPreceding, -1)
    hours = runs.groupBy(*CONNECTION, "hour").agg(F.min(success).alias("first")).withColumn("next", F.min("first").over(later))
    failures = runs.withColumn("soon", F.min(success).over(within)).where(F.col("status") == "Failed")
    failures = failures.join(hours.drop("first"), [*CONNECTION, "hour"]).withColumn("recovered_at", F.coalesce("soon", "next"))
    return failures.groupBy(*CONNECTION, "recovered_at").agg(
        F.min("last_updated").alias("started_at"),
        F.max("last_updated").alias("ended_at"),
        F.count(F.lit(1)).alias("failures"),
        F.count_distinct("pipeline_run_id").alias("runs"),
        F.count_distinct("pipeline_name").alias("workflows"),
    ).select(*CONNECTION, "started_at", "ended_at", "recovered_at", "failures", "runs", "workflows")


def failure_incidents_job(spark: SparkSession, root: str) -> DataFrame:
    """Every outage of every connection as one row."""
    feed = read_landed(spark, root, "activity_run_feed")
    return failure_incidents(rec.activity_latest_state(feed, [*CONNECTION, "pipeline_name", "status"]))


def failure_patterns(feed: DataFrame) -> DataFrame:
    """Messages of failed activity runs, grouped by what is left without numbers and ids.

    Only the code and message of failed records are shuffled, not their payloads. The
    counts are built up from pipelines over factories, which needs no distinct counts.
    """
    failed = F.col("status") == "Failed"
    error = parse_strict(F.col("error"))
    read = feed.withColumns({
        "error_code": F.when(failed, member_string(error, "$.errorCode")),
        "message": F.when(failed, string_member(error, "$.message")),
    })
    latest = rec.activity_latest_state(read, [*FACTORY, "pipeline_name", "status", "error_code", "message"])
    problems = latest.where(failed & F.col("message").isNotNull()).withColumn("pattern", F.regexp_replace("message", VARIABLE_PART, "#"))
    problem = ["error_code", "pattern"]
    merged = [F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), F.min("example_message").alias("example_message")]
    per_workflow = problems.groupBy(*problem, *FACTORY, "pipeline_name").agg(
        F.count(F.lit(1)).alias("failures"),
        F.min("last_updated").alias("first_seen"),
        F.max("last_updated").alias("last_seen"),
        F.min("message").alias("example_message"),
    )
    per_factory = per_workflow.groupBy(*problem, *FACTORY).agg(F.sum("failures").alias("failures"), F.count("pipeline_name").alias("workflows"), *merged)
    return per_factory.groupBy(*problem).agg(
        F.sum("failures").alias("failures"), F.count(F.lit(1)).alias("factories"), F.sum("workflows").alias("workflows"), *merged
    )


def failure_patterns_job(spark: SparkSession, root: str) -> DataFrame:
    """The distinct problems behind all failed activity runs."""
    return failure_patterns(read_landed(spark, root, "activity_run_feed"))


def end_to_end_outcomes(runs: DataFrame, activities: DataFrame, folder: str) -> DataFrame:
    """Per top-level run, how it and all runs that it started ended, and what failed first.

    ``runs`` and ``activities`` are current states; activities have their error's
    ``message``. A tree with open runs has no end yet.
    """
    runs = persisted(runs, folder)
    tree = run_tree_descendants(runs, folder).select("root_run_id", "run_id")
    status = F.col("status")
    per_tree = tree.join(runs, "run_id").groupBy("root_run_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(status == "Failed").alias("failed_runs"),
        F.count_if(~F.coalesce(status.isin(*FINISHED), F.lit(False))).alias("open_runs"),
        F.min("run_start").alias("started_at"),
        F.max("run_end").alias("last_end"),
    )
    # One failure a run before the join, so that a run with many doesn't weigh on it.
    failure = F.min(F.struct("last_updated", "activity_run_id", "pipeline_run_id", "activity_name", "message"))
    first = activities.where(status == "Failed").groupBy("pipeline_run_id").agg(failure.alias("first"))
    first = tree.join(first, F.col("run_id") == F.col("pipeline_run_id")).groupBy("root_run_id").agg(F.min("first").alias("first"))
    roots = runs.select(F.col("run_id").alias("root_run_id"), *FACTORY, "pipeline_name", status.alias("root_status"))
    ended = F.when(F.col("open_runs") == 0, F.col("last_end"))
    return per_tree.join(roots, "root_run_id").join(first, "root_run_id", "left").select(
        "root_run_id", *FACTORY, "pipeline_name", "root_status", "runs", "failed_runs", "open_runs", "started_at",
        ended.alias("ended_at"),
        (micros_between(F.col("started_at"), ended) / 1000).cast("bigint").alias("elapsed_ms"),
        F.col("first.pipeline_run_id").alias("failed_run_id"),
        F.col("first.activity_name").alias("failed_activity"),
        F.col("first.message").alias("error_message"),
    )


def end_to_end_outcomes_job(spark: SparkSession, root: str) -> DataFrame:
    """The outcome of every top-level run with everything that it started."""
    runs = rec.run_latest_state(
        read_landed(spark, root, "pipeline_run_feed"), [*FACTORY, "pipeline_name", "status", "run_start", "run_end", "invoked_by"]
    )
    feed = read_landed(spark, root, "activity_run_feed")
    message = F.when(F.col("status") == "Failed", member_string(parse_strict(F.col("error")), "$.message"))
    activities = rec.activity_latest_state(feed.withColumn("message", message), ["activity_name", "status", "message"])
    return end_to_end_outcomes(runs, activities, new_run_folder(spark, "end_to_end_outcomes"))


def definition_version_outcomes(versions: DataFrame, runs: DataFrame, folder: str) -> DataFrame:
    """Per version of a pipeline, how its runs went, beside the version before.

    ``versions`` are validity spans of pipeline definitions and ``runs`` current states. A
    run belongs to the version of its pipeline that was valid when it started.
    """
    versions = persisted(versions.select(*VERSION, "valid_to", "name", "etag"), folder)
    started = runs.select(*FACTORY, F.col("pipeline_name").alias("name"), "run_start", "status", "duration_in_ms")
    valid = (F.col("run_start") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("run_start") < F.col("valid_to")))
    # Written once, as the median reads the runs several times.
    matched = persisted(started.join(versions, [*FACTORY, "name"]).where(valid).select(*VERSION, "status", "duration_in_ms"), folder)
    counts = matched.groupBy(*VERSION).agg(F.count(F.lit(1)).alias("runs"), F.count_if(F.col("status") == "Failed").alias("failed_runs"))
    typical = medians(matched.where((F.col("status") == "Succeeded") & (F.col("duration_in_ms") >= 0)), VERSION, "duration_in_ms")
    out = versions.join(counts, VERSION, "left").join(typical.withColumnRenamed("median", "median_ms"), VERSION, "left")
    out = out.na.fill(0, ["runs", "failed_runs"])
    before = Window.partitionBy(*FACTORY, "id").orderBy("valid_from")
    figures = ["runs", "failed_runs", "median_ms"]
    return out.select(*VERSION, "name", "etag", *figures, *[F.lag(c).over(before).alias(f"previous_{c}") for c in figures])


def definition_version_outcomes_job(spark: SparkSession, root: str) -> DataFrame:
    """Did a change break a pipeline or slow it down?"""
    pages = read_landed(spark, root, "listing_pages").where(F.col("entity") == "pipelines")
    runs = rec.run_latest_state(read_landed(spark, root, "pipeline_run_feed"), [*FACTORY, "pipeline_name", "status", "run_start", "duration_in_ms"])
    return definition_version_outcomes(definition_history(pages), runs, new_run_folder(spark, "definition_version_outcomes"))
