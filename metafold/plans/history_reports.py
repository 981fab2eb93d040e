"""Reports that hold the landed history against what is stored: volumes that copies moved,
runs on which stored tables and feeds disagree, and a history of every observed state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metafold.functions.json_text import parse_strict
from metafold.operators import records as rec
from metafold.session import new_run_folder
from metafold.sinks.tables import append_batch
from metafold.sources.landed import read_landed

ACTIVITY_KEYS = ["pipeline_run_id", "activity_run_id"]


def integer_member(value: Column, name: str) -> Column:
    """An integer member of a JSON object; null if it is absent or of another type."""
    member = F.try_variant_get(value, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(member) == "BIGINT", F.try_variant_get(member, "$", "bigint"))


def daily_copy_volume(feed: DataFrame) -> DataFrame:
    """Rows and bytes that succeeded copies moved, per pipeline and day of their last update.

    Volumes are read from the payload before the latest state of a run is picked, so no
    payload is shuffled. ``unknown_copies`` don't tell how many rows they copied.
    """
    output = parse_strict(F.col("output"))
    volumes = {"_rows": "rowsCopied", "_read": "dataRead", "_written": "dataWritten"}
    measured = feed.withColumns({c: integer_member(output, name) for c, name in volumes.items()})
    # The first four settle ties between records like the latest-state report does.
    columns = ["factory_name", "pipeline_name", "activity_name", "status", "resource_group", "activity_type", *volumes]
    latest = rec.activity_latest_state(measured, columns)
    copies = latest.where((F.col("activity_type") == "Copy") & (F.col("status") == "Succeeded"))

    def total(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast("bigint")

    return copies.groupBy("resource_group", "factory_name", "pipeline_name", F.to_date("last_updated").alias("day")).agg(
        F.count(F.lit(1)).alias("copies"),
        total("_rows").alias("rows_copied"),
        total("_read").alias("bytes_read"),
        total("_written").alias("bytes_written"),
        F.count_if(F.col("_rows") == 0).alias("empty_copies"),
        F.count_if(F.col("_rows").isNull()).alias("unknown_copies"),
    )


def daily_copy_volume_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_copy_volume(read_landed(spark, root, "activity_run_feed"))


def disagreements(landed: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose stored rows don't match their landed state (one row per key, with status).

    ``difference`` is missing (landed only), unconfirmed (stored only), duplicate (stored
    more than once) or outdated (another status), whichever comes first.
    """
    have = stored.groupBy(*keys).agg(F.count(F.lit(1)).alias("stored_rows"), F.max("status").alias("_status"))
    both = landed.select(*keys, F.col("status").alias("landed_status"), F.lit(True).alias("_landed")).join(have, keys, "full")
    difference = (
        F.when(F.col("stored_rows").isNull(), "missing")
        .when(F.col("_landed").isNull(), "unconfirmed")
        .when(F.col("stored_rows") > 1, "duplicate")
        .when(~F.col("_status").eqNullSafe(F.col("landed_status")), "outdated")
    )
    return both.select(
        *keys, difference.alias("difference"), "landed_status", F.coalesce("stored_rows", F.lit(0)).cast("bigint").alias("stored_rows")
    ).where(F.col("difference").isNotNull())


def reconcile_run_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """Every pipeline and activity run on which the stored tables and the feeds disagree."""
    columns = ["difference", "landed_status", "stored_rows"]
    # The columns before the status settle ties like the latest-state reports do.
    runs = disagreements(
        rec.run_latest_state(read_landed(spark, root, "pipeline_run_feed"), ["run_group_id", "pipeline_name", "factory_name", "status"]),
        read_landed(spark, root, "stored_pipeline_runs"),
        ["run_id"],
    ).select(F.lit("pipeline_runs").alias("table_name"), F.col("run_id").alias("pipeline_run_id"), F.lit(None).cast("string").alias("activity_run_id"), *columns)
    activities = disagreements(
        rec.activity_latest_state(read_landed(spark, root, "activity_run_feed"), ["factory_name", "pipeline_name", "activity_name", "status"]),
        read_landed(spark, root, "stored_activity_runs"),
        ACTIVITY_KEYS,
    ).select(F.lit("activity_runs").alias("table_name"), *ACTIVITY_KEYS, *columns)
    return runs.unionByName(activities)


def append_history(feed: DataFrame, path: str) -> DataFrame:
    """Append ``feed`` to the history table at ``path``, one batch per landing date in order.

    Rows stay as they landed, repeated and faulty ones too. Returns landed_date,
    rows_appended and rows_after of each batch. The first batch that fails raises its
    error; the batches before it stay.
    """
    spark = feed.sparkSession
    day = F.to_date("landed_at")
    dates = [r.day for r in feed.select(day.alias("day")).distinct().orderBy("day").collect()]
    report, total = [], 0
    for date in dates:
        # A range on the column itself lets the scan skip the other days.
        start = F.lit(str(date)).cast("timestamp_ntz")
        batch = feed.where(F.col("landed_at").isNull() if date is None else (F.col("landed_at") >= start) & (F.col("landed_at") < start + F.expr("INTERVAL 1 DAY")))
        rows = append_batch(batch, path)
        total += rows
        report.append((date, rows, total))
    return spark.createDataFrame(report, "landed_date date, rows_appended bigint, rows_after bigint")


def append_activity_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Keep every observed state of activity runs, batch by batch."""
    path = f"{new_run_folder(spark, 'activity-history')}/table"
    return append_history(read_landed(spark, root, "activity_run_feed"), path)
