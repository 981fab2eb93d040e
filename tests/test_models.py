import datetime as dt
import math


from metafold.plans import models
from metafold.operators import records as rec
from metafold.sources.landed import read_landed


def _auc(pairs):
    """Rank-based area under the ROC curve (ties count half)."""
    pos = [s for s, y in pairs if y]
    neg = [s for s, y in pairs if not y]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_failure_risk_held_out_auc(spark, sf001, scratch):
    import os

    root = os.path.join(os.path.dirname(sf001), "sf0.1")
    scored = models.activity_failure_risk(read_landed(spark, root, "activity_run_feed"), scratch)
    truth = rec.activity_latest_state(read_landed(spark, root, "activity_run_feed"), ["status"])
    rows = scored.join(truth, ["pipeline_run_id", "activity_run_id"]).collect()
    assert all(0.0 <= r.p_fail <= 1.0 for r in rows)
    pairs = [(r.p_fail, r.status == "Failed") for r in rows]
    assert sum(y for _, y in pairs) >= 50
    assert _auc(pairs) >= 0.65


def test_failure_risk_learns_a_planted_signal(spark):
    # Made-up runs: one connection fails a third of the time, the others rarely.
    t0 = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(600):
        ls = "ls_bad" if i % 4 == 0 else f"ls_{i % 7}"
        failed = (ls == "ls_bad" and i % 3 == 0) or i % 97 == 0
        rows.append(("Copy", ls, "pl", "f", "a", t0.hour, 2, 1.0 if failed else 0.0))
    schema = "activity_type string, linked_service_name string, pipeline_name string, factory_name string, activity_name string, start_hour int, start_weekday int, label double"
    df = spark.createDataFrame(rows, schema)
    base, tables = models.fit_failure_risk(df)
    probe = spark.createDataFrame([r[:7] + (0.0,) for r in (rows[0], rows[1])], schema)
    got = {r.linked_service_name: r.p_fail for r in models.score_failure_risk(probe, base, tables).collect()}
    assert got["ls_bad"] > 3 * got[rows[1][1]]


def test_duration_forecast_brute_force(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [("f", "p", f"r{i:02d}", "Succeeded", 1000 * (i + 1), t0 + dt.timedelta(hours=9 * i)) for i in range(90)]
    rows += [
        ("f", "p", "rx", "Failed", 10**9, t0 + dt.timedelta(days=50)), ("f", "p", "rz", "Succeeded", -7, t0),
        ("f", "p", "ru", "Succeeded", None, t0), ("f", None, "ry", "Succeeded", 5, t0),
    ]
    df = spark.createDataFrame(rows, "factory_name string, pipeline_name string, run_id string, status string, duration_in_ms bigint, run_start timestamp_ntz")
    got = {r.pipeline_name: r for r in models.run_duration_forecast(df, half_life_days=10).collect()}
    assert (got[None].runs_used, got[None].low_ms, got[None].forecast_ms, got[None].high_ms, got[None].daily_trend) == (1, 5, 5, 5, 0)

    runs = [(r[5].date(), math.log1p(r[4])) for r in rows[:90]]
    ages = [(runs[-1][0] - day).days for day, _ in runs]
    weights = [0.5 ** (age / 10) for age in ages]
    mean = sum(w * y for w, (_, y) in zip(weights, runs)) / sum(weights)
    spread = math.sqrt(sum(w * (y - mean) ** 2 for w, (_, y) in zip(weights, runs)) / sum(weights))
    age = sum(w * a for w, a in zip(weights, ages)) / sum(weights)
    slope = -sum(w * (a - age) * (y - mean) for w, a, (_, y) in zip(weights, ages, runs)) / sum(w * (a - age) ** 2 for w, a in zip(weights, ages))
    p = got["p"]
    assert p.runs_used == 90 and p.last_run_start == rows[89][5]
    assert abs(p.forecast_ms - math.expm1(mean)) <= 1
    assert abs(p.low_ms - math.expm1(mean - 1.2816 * spread)) <= 1
    assert abs(p.high_ms - math.expm1(mean + 1.2816 * spread)) <= 1
    assert abs(p.daily_trend - math.expm1(slope)) < 1e-6 and slope > 0
