import datetime as dt

from metafold.plans import trigger_timing as tt
from tests.test_landed_reports import item, land

T = "resource_group string, factory_name string, trigger_name string, frequency string, interval int, start_time timestamp_ntz, end_time timestamp_ntz, time_zone string, delay string, hours array<int>, minutes array<int>, week_days array<string>, month_days array<int>, occurrences array<struct<day: string, occurrence: int>>"
FIRES = "resource_group string, factory_name string, trigger_name string, trigger_run_id string, fired_at timestamp_ntz, status string, window_end timestamp_ntz"
D = dt.datetime


def test_expected_fires_brute_force(spark):
    lo, hi = D(2024, 1, 1), D(2024, 1, 31, 23, 59)
    rows = [
        ("rg", "f", "hourly", "Hour", 5, D(2023, 12, 31, 22), None, "UTC", None, None, None, None, None, None),
        ("rg", "f", "daily", "Day", 3, D(2023, 12, 30), None, "UTC", None, [1, 13], [0, 30], None, None, None),
        ("rg", "f", "weekly", "Week", 2, D(2024, 1, 1), D(2024, 1, 20), "UTC", None, [6], [15], ["Monday", "Friday"], None, None),
        ("rg", "f", "monthly", "Month", 1, D(2023, 11, 1), None, "UTC", None, [7], [0], None, [1, 15], None),
        ("rg", "f", "berlin", "Day", 1, D(2024, 1, 1), None, "W. Europe Standard Time", None, [9], [0], None, None, None),
        ("rg", "f", "iana", "Month", 1, D(2023, 1, 1), None, "Asia/Tokyo", None, [9], [0], None, [2], [("Friday", -1), ("Monday", 1)]),
        ("rg", "f", "nowhere", "Day", 1, D(2024, 1, 1), None, "Atlantis Standard Time", None, [9], [0], None, None, None),
    ]
    got = {}
    for r in tt.expected_fires(spark.createDataFrame(rows, T), lo, hi).collect():
        got.setdefault(r.trigger_name, set()).add(r.expected_at)
    hour = {D(2023, 12, 31, 22) + dt.timedelta(hours=5 * k) for k in range(200)}
    assert got["hourly"] == {t for t in hour if lo <= t <= hi}
    daily = {D(2023, 12, 30) + dt.timedelta(days=3 * k, hours=h, minutes=m) for k in range(15) for h in (1, 13) for m in (0, 30)}
    assert got["daily"] == {t for t in daily if lo <= t <= hi}
    weekly = set()
    for k in range(31):
        day = D(2024, 1, 1) + dt.timedelta(days=k)
        week = (day - D(2024, 1, 1)).days // 7
        if day.weekday() in (0, 4) and week % 2 == 0 and day + dt.timedelta(hours=6, minutes=15) <= D(2024, 1, 20):
            weekly.add(day + dt.timedelta(hours=6, minutes=15))
    assert got["weekly"] == weekly
    assert got["monthly"] == {D(2024, 1, 1, 7), D(2024, 1, 15, 7)}
    # The last Friday, the first Monday and the second day of the month, at nine in Tokyo.
    assert got["iana"] == {D(2024, 1, 26), D(2024, 1, 1), D(2024, 1, 2)} and "nowhere" not in got
    assert D(2024, 1, 10, 8) in got["berlin"] and len(got["berlin"]) == 31


def test_tumbling_gaps(spark):
    trig = spark.createDataFrame(
        [("rg", "f", "tw", "Hour", 1, D(2024, 1, 1), None, "UTC", "00:10:00", None, None, None, None, None)], T
    )
    fired = [D(2024, 1, 1, 1, 10), D(2024, 1, 1, 2, 12), D(2024, 1, 1, 5, 11), D(2024, 1, 1, 9, 0)]
    rows = [("rg", "f", "tw", f"id{i}", t, "Succeeded", None) for i, t in enumerate(fired)]
    rows.append(("rg", "f", "tw", "bad", D(2024, 1, 1, 3, 10), "Failed", None))
    got = sorted((r.gap_start, r.gap_end, r.missing_windows) for r in tt.tumbling_window_gaps(trig, spark.createDataFrame(rows, FIRES)).collect())
    # Windows 2..8 lie wholly in the span (01:10 to 09:00). Firings cover windows 0, 1,
    # 4 and 7 (each firing belongs to the last window ending by firing time - delay).
    assert got == [
        (D(2024, 1, 1, 2), D(2024, 1, 1, 4), 2),
        (D(2024, 1, 1, 5), D(2024, 1, 1, 7), 2),
        (D(2024, 1, 1, 8), D(2024, 1, 1, 9), 1),
    ]


def test_compare_fires_counts(spark):
    trig = spark.createDataFrame([("rg", "f", "h", "Hour", 1, D(2024, 1, 1), None, "UTC", None, None, None, None, None, None)], T)
    fires = spark.createDataFrame(
        [("rg", "f", "h", "a", D(2024, 1, 1, 1, 5), "Succeeded", None), ("rg", "f", "h", "b", D(2024, 1, 1, 2, 40), "Failed", None),
         ("rg", "f", "h", "c", D(2024, 1, 1, 3, 0), "Succeeded", None)],
        FIRES,
    )
    lo, hi = D(2024, 1, 1, 1), D(2024, 1, 1, 3)
    r = tt.compare_fires(tt.expected_fires(trig, lo, hi), fires, trig).first()
    assert (r.expected_fires, r.landed_fires, r.matched_fires, r.missed_fires, r.unexpected_fires) == (3, 3, 2, 1, 1)


def test_a_late_firing_counts_for_its_own_window(spark):
    trig = spark.createDataFrame([("rg", "f", "tw", "Hour", 1, D(2024, 1, 1), None, "UTC", None, None, None, None, None, None)], T)
    rows = [(0, D(2024, 1, 1, 0), None), (1, D(2024, 1, 1, 4, 30), D(2024, 1, 1, 1)), (2, D(2024, 1, 1, 4, 40), D(2024, 1, 1, 3, 2))]
    fires = spark.createDataFrame([("rg", "f", "tw", f"id{i}", at, "Succeeded", end) for i, at, end in rows], FIRES)
    got = sorted((r.gap_start, r.gap_end) for r in tt.tumbling_window_gaps(trig, fires).collect())
    assert got == [(D(2024, 1, 1, 1), D(2024, 1, 1, 2)), (D(2024, 1, 1, 3), D(2024, 1, 1, 4))]


def test_unknown_zones_have_no_expected_firings(spark):
    trig = spark.createDataFrame([("rg", "f", "h", "Hour", 1, D(2024, 1, 1), None, "Atlantis Standard Time", None, None, None, None, None, None)], T)
    fires = spark.createDataFrame([("rg", "f", "h", "a", D(2024, 1, 1, 1, 5), "Succeeded", None)], FIRES)
    r = tt.compare_fires(tt.expected_fires(trig, D(2024, 1, 1), D(2024, 1, 2)), fires, trig).first()
    assert (r.expected_fires, r.landed_fires, r.matched_fires, r.missed_fires, r.unexpected_fires) == (None, 1, None, None, None)


def test_reports_read_the_landed_tables_once(spark, scratch):
    """The definitions and firings are made up."""
    steps = {"frequency": "Hour", "interval": 1, "start_time": "2024-01-01T00:00:00Z"}
    value = [item("s", {"kind": "schedule", **steps}), item("w", {"kind": "tumbling", **steps})]
    land(spark, scratch, "listing_pages", [{"page_id": 1, "entity": "triggers", "listing_at": D(2024, 1, 1), "page_no": 1, "value": value}])
    fired = [("s", 1), ("s", 4), ("w", 1), ("w", 4)]
    land(spark, scratch, "trigger_run_feed", [{"trigger_run_id": f"{n}{h}", "trigger_name": n, "status": "Succeeded", "trigger_run_timestamp": f"2024-01-01T0{h}:00:00Z"} for n, h in fired])
    fires, gaps = tt.expected_schedule_fires_job(spark, scratch), tt.tumbling_window_gaps_job(spark, scratch)
    assert [(r.expected_fires, r.landed_fires, r.missed_fires) for r in fires.collect()] == [(4, 2, 2)]
    assert [(r.gap_start, r.gap_end) for r in gaps.collect()] == [(D(2024, 1, 1, 1), D(2024, 1, 1, 3))]
    for report in (fires, gaps):
        assert not [f for f in report.inputFiles() if "listing_pages" in f or "trigger_run_feed" in f]
