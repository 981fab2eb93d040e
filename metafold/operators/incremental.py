"""Incremental-load planning: watermark, look-back window, pending runs and work list.

The state of an incremental load is not kept apart: it is recomputed from the stored
tables on every load, as small aggregates keyed by factory or by run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from metafold.functions.times import ntz

FACTORY = ["resource_group", "factory_name"]
# Activity status that makes a stored run be polled again; case matters.
OPEN_STATUSES = ("InProgress",)


def factories_of(*tables: DataFrame) -> DataFrame:
    """Distinct (resource_group, factory_name) present in any of the tables."""
    out = None
    for t in tables:
        f = t.select(*FACTORY)
        out = f if out is None else out.unionByName(f)
    return out.distinct()


def latest_update(table: DataFrame) -> DataFrame:
    """Latest ``etl_update_ts`` per factory (nulls ignored): a partial aggregate."""
    return table.groupBy(*FACTORY).agg(F.max("etl_update_ts").alias("latest"))


def watermarks(factories: DataFrame, table: DataFrame, now) -> DataFrame:
    """Per factory: the latest stored update time of ``table``, or ``now`` if none."""
    joined = factories.join(latest_update(table), FACTORY, "left")
    return joined.select(
        *FACTORY,
        F.coalesce(F.col("latest"), ntz(now)).alias("watermark"),
        F.col("latest").isNull().alias("is_default"),
    )


def lookback_windows(watermark: DataFrame, now, lookback_days: int | Column) -> DataFrame:
    """Per factory: ``[watermark - lookback_days, now]``, both ends included.

    A column for ``lookback_days`` can differ by factory.
    """
    back = F.make_dt_interval(lookback_days if isinstance(lookback_days, Column) else F.lit(int(lookback_days)))
    return watermark.select(
        *FACTORY,
        (F.col("watermark") - back).alias("window_start"),
        ntz(now).alias("window_end"),
    )


def in_window(records: DataFrame, windows: DataFrame, time_col: str = "last_updated") -> DataFrame:
    """Records of a factory with a window whose ``time_col`` lies inside it.

    The earliest start and the latest end of all windows are computed first. As constants
    they reach the scan of the records, which can then skip most of a long history. The
    window table has one row per factory; adaptive execution broadcasts it, and a hot
    factory among the records is split by the skew-join handling otherwise.
    """
    start, end = windows.agg(F.min("window_start"), F.max("window_end")).first()
    if start is None:
        return records.where(F.lit(False))
    records = records.where(F.col(time_col).between(ntz(start), ntz(end)))
    w = windows.select(*FACTORY, "window_start", "window_end")
    joined = records.join(w, FACTORY, "inner")
    keep = F.col(time_col).between(F.col("window_start"), F.col("window_end"))
    return joined.where(keep).drop("window_start", "window_end")


def run_activity_counts(activities: DataFrame, open_statuses: Sequence[str] = OPEN_STATUSES) -> DataFrame:
    """Per stored pipeline run id: number of stored activity rows and of open ones."""
    return (
        activities.where(F.col("pipeline_run_id").isNotNull())
        .groupBy("pipeline_run_id")
        .agg(
            F.count(F.lit(1)).alias("activity_rows"),
            F.count_if(F.col("status").isin(*open_statuses)).alias("open_rows"),
        )
    )


def stored_run_keys(runs: DataFrame) -> DataFrame:
    """Distinct (factory, run_id, etl_update_ts) of stored runs with a run id.

    Partitioned by run id, so the join with the per-run activity counts that follows
    needs no second shuffle of the runs.
    """
    keys = runs.where(F.col("run_id").isNotNull()).select(*FACTORY, "run_id", "etl_update_ts")
    return keys.repartition("run_id").dropDuplicates()


def runs_with_activity_counts(
    runs: DataFrame, activities: DataFrame, open_statuses: Sequence[str] = OPEN_STATUSES
) -> DataFrame:
    """Stored run keys with the counts of their stored activity rows (0 when none)."""
    counts = run_activity_counts(activities, open_statuses)
    joined = stored_run_keys(runs).join(
        counts, F.col("run_id") == F.col("pipeline_run_id"), "left"
    )
    return joined.select(
        *FACTORY,
        "run_id",
        "etl_update_ts",
        F.coalesce("activity_rows", F.lit(0)).cast("bigint").alias("activity_rows"),
        F.coalesce("open_rows", F.lit(0)).cast("bigint").alias("open_rows"),
    )


def pending_runs(
    runs: DataFrame, activities: DataFrame, open_statuses: Sequence[str] = OPEN_STATUSES
) -> DataFrame:
    """Stored runs whose activities still need loading, with a reason.

    A run is pending when no stored activity row names it (``no_activity``) or one of
    them has an open status (``in_progress``). Activities are reduced to one row per run
    before the join.
    """
    counted = runs_with_activity_counts(runs, activities, open_statuses)
    pending = counted.where((F.col("activity_rows") == 0) | (F.col("open_rows") > 0))
    reason = F.when(F.col("activity_rows") == 0, "no_activity").otherwise("in_progress")
    return pending.select(*FACTORY, "run_id", "etl_update_ts", reason.alias("reason"))


def oldest_first(pending: DataFrame, max_runs: int | Column | None) -> DataFrame:
    """Per factory, the first ``max_runs`` pending runs by update time, then run id.

    The rank filter becomes a window group limit, so each map task forwards at most
    ``max_runs`` rows per factory to the shuffle. ``None`` keeps every pending run, and a
    column can set another limit for every factory.
    """
    order = Window.partitionBy(*FACTORY).orderBy(
        F.col("etl_update_ts").asc_nulls_last(), F.col("run_id").asc()
    )
    ranked = pending.withColumn("batch_rank", F.row_number().over(order).cast("int"))
    if max_runs is not None:
        ranked = ranked.where(F.col("batch_rank") <= (max_runs if isinstance(max_runs, Column) else int(max_runs)))
    return ranked.select(*FACTORY, "batch_rank", "run_id", "etl_update_ts")


def records_of_runs(records: DataFrame, work: DataFrame) -> DataFrame:
    """Landed records whose run is on the work list of its factory.

    A semi join: a run listed twice does not repeat its records, and the join keys
    include the run id, so a hot factory spreads over many tasks.
    """
    runs = work.select(*FACTORY, F.col("run_id").alias("pipeline_run_id")).distinct()
    return records.join(runs, [*FACTORY, "pipeline_run_id"], "left_semi").select(*records.columns)
