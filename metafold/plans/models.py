"""Learned reports: failure risk of activity runs and duration forecasts of pipelines."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from metafold.functions.times import ntz
from metafold.operators import records as rec
from metafold.session import new_run_folder
from metafold.sinks.tables import stage
from metafold.sources.landed import read_landed

FINISHED = ("Succeeded", "Failed", "Cancelled")
# Descriptive fields a model may use: never status, error, output or duration.
RISK_CATEGORIES = ("activity_type", "linked_service_name", "pipeline_name", "factory_name", "activity_name")
# Runs starting before this instant train the failure model; later runs are scored.
RISK_SPLIT = dt.datetime(2024, 3, 15)


def _risk_features(df: DataFrame) -> DataFrame:
    start = F.col("activity_run_start")
    out = df.withColumn("start_hour", F.hour(start)).withColumn("start_weekday", F.dayofweek(start))
    for c in RISK_CATEGORIES:
        # Landed names vary in case and surrounding space; one spelling, one level.
        out = out.withColumn(c, F.coalesce(F.lower(F.trim(F.col(c))), F.lit("(none)")))
    return out


# Pseudo-count of the smoothing toward the overall failure rate.
RISK_SMOOTHING = 100.0
RISK_FEATURES = (*RISK_CATEGORIES, "start_hour", "start_weekday")


def fit_failure_risk(train: DataFrame, smoothing: float = RISK_SMOOTHING) -> tuple[float, dict[str, DataFrame]]:
    """Per-feature failure evidence learned from labelled runs.

    For every feature value: the smoothed failure rate ``(failures + m * prior) /
    (runs + m)`` as log-odds relative to the prior. Each table has one row per distinct
    value and is built by a map-side combined aggregate, so a value held by a third of
    the runs costs no more than any other.
    """
    prior = train.agg(F.avg("label")).first()[0] or 0.0
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    base = math.log(prior / (1 - prior))
    tables = {}
    for c in RISK_FEATURES:
        counts = train.groupBy(c).agg(F.sum("label").alias("_k"), F.count(F.lit(1)).alias("_n"))
        rate = (F.col("_k") + F.lit(smoothing * prior)) / (F.col("_n") + F.lit(smoothing))
        tables[c] = counts.select(c, (F.log(rate / (1 - rate)) - F.lit(base)).alias(f"_w_{c}"))
    return base, tables


def score_failure_risk(rows: DataFrame, base: float, tables: dict[str, DataFrame]) -> DataFrame:
    """Add ``p_fail``: the prior log-odds plus the evidence of every feature value seen
    in training (unseen values add none), through the logistic function."""
    out = rows
    for c, t in tables.items():
        out = out.join(t, c, "left")
    evidence = sum((F.coalesce(F.col(f"_w_{c}"), F.lit(0.0)) for c in tables), F.lit(0.0))
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.lit(base) + evidence)))
    return out.withColumn("p_fail", p.cast("double")).drop(*[f"_w_{c}" for c in tables])


def activity_failure_risk(feed: DataFrame, workdir: str, split=RISK_SPLIT) -> DataFrame:
    """Learn from finished activity runs starting before ``split``; score those after.

    Features are the descriptive fields and the start hour and weekday, never status,
    error, output or duration. The feature rows are staged under ``workdir`` first, so
    training and scoring read them instead of recomputing latest states.
    """
    cols = [*RISK_CATEGORIES, "status", "activity_run_start"]
    latest = rec.activity_latest_state(feed, cols)
    done = latest.where(F.col("status").isin(*FINISHED) & F.col("activity_run_start").isNotNull())
    done = _risk_features(done).withColumn("label", (F.col("status") == "Failed").cast("double"))
    keep = ["pipeline_run_id", "activity_run_id", "activity_run_start", "label", *RISK_FEATURES]
    done, _, _ = stage(done.select(*keep), f"{workdir}/features")
    train = done.where(F.col("activity_run_start") < ntz(split))
    test = done.where(F.col("activity_run_start") >= ntz(split))
    base, tables = fit_failure_risk(train)
    return score_failure_risk(test, base, tables).select("pipeline_run_id", "activity_run_id", "p_fail")


def activity_failure_risk_job(spark: SparkSession, root: str) -> DataFrame:
    folder = new_run_folder(spark, "activity_failure_risk")
    return activity_failure_risk(read_landed(spark, root, "activity_run_feed"), folder)


# ---- duration forecast -----------------------------------------------------------

# Days after which a run counts half as much as one of the pipeline's last day.
HALF_LIFE_DAYS = 14.0
# Standard deviations from the middle to the 10th and 90th percentile.
BAND = 1.2816


def run_duration_forecast(latest_runs: DataFrame, half_life_days: float = HALF_LIFE_DAYS) -> DataFrame:
    """Forecast of the next run's duration per (factory, pipeline).

    From all succeeded runs with a start and a duration of 0 or more, on a log scale, as
    durations vary by factors: the weighted mean is the forecast, and its spread gives
    the band from the 10th to the 90th percentile. ``daily_trend`` is the relative change
    a day, so a drifting pipeline is visible.

    Runs are summed by day first, so a busy pipeline costs as many rows as it has days.
    """
    ok = latest_runs.where(
        (F.col("status") == "Succeeded") & (F.col("duration_in_ms") >= 0) & F.col("run_start").isNotNull()
    )
    pipeline, log = ["factory_name", "pipeline_name"], F.log1p(F.col("duration_in_ms").cast("double"))
    days = ok.groupBy(*pipeline, F.to_date("run_start").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(log).alias("s"), F.sum(log * log).alias("q"), F.max("run_start").alias("last")
    )
    age = F.datediff(F.max("day").over(Window.partitionBy(*pipeline)), F.col("day")).cast("double")
    w = F.pow(F.lit(0.5), F.col("age") / half_life_days)
    x = -F.col("age")
    sums = days.withColumn("age", age).groupBy(*pipeline).agg(
        F.sum("n").alias("runs_used"),
        F.max("last").alias("last_run_start"),
        F.sum(w * F.col("n")).alias("w"),
        *(F.sum(w * v).alias(name) for name, v in {
            "y": F.col("s"), "yy": F.col("q"), "x": x * F.col("n"), "xx": x * x * F.col("n"), "xy": x * F.col("s"),
        }.items()),
    )
    mean = {c: F.col(c) / F.col("w") for c in ("y", "yy", "x", "xx", "xy")}
    spread = F.sqrt(F.greatest(F.lit(0.0), mean["yy"] - mean["y"] * mean["y"]))
    across = mean["xx"] - mean["x"] * mean["x"]
    slope = F.when(across > 1e-9, (mean["xy"] - mean["x"] * mean["y"]) / across).otherwise(0.0)

    def ms(value):
        return F.round(F.expm1(value)).cast("bigint")

    return sums.select(
        *pipeline,
        "runs_used",
        "last_run_start",
        ms(mean["y"]).alias("forecast_ms"),
        ms(F.greatest(F.lit(0.0), mean["y"] - BAND * spread)).alias("low_ms"),
        ms(mean["y"] + BAND * spread).alias("high_ms"),
        F.expm1(slope).alias("daily_trend"),
    )


def run_duration_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    cols = ["factory_name", "pipeline_name", "status", "duration_in_ms", "run_start"]
    latest = rec.run_latest_state(read_landed(spark, root, "pipeline_run_feed"), cols)
    return run_duration_forecast(latest)
