"""Trigger timing reports: schedule triggers against their landed firings, and
tumbling-window triggers' windows without a succeeded firing.

The span examined is the run-history span of the landed firings (earliest to latest
UTC firing time). Schedules are expanded in the trigger's own time zone.
"""

from __future__ import annotations

from zoneinfo import available_timezones

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from metafold.functions.json_text import member_string, parse_strict
from metafold.functions.times import ntz, utc_timestamp
from metafold.operators import graph
from metafold.operators import listing as lst
from metafold.operators import records as rec
from metafold.session import new_run_folder
from metafold.sources.landed import read_landed

FACTORY = ["resource_group", "factory_name"]
TRIGGER = [*FACTORY, "trigger_name"]
# Orchestrator (Windows) time-zone names and the IANA zones they denote, after the
# public CLDR windowsZones mapping.
ZONES = {
    "UTC": "UTC",
    "GMT Standard Time": "Europe/London",
    "W. Europe Standard Time": "Europe/Berlin",
    "Romance Standard Time": "Europe/Paris",
    "Central Europe Standard Time": "Europe/Budapest",
    "Eastern Standard Time": "America/New_York",
    "Central Standard Time": "America/Chicago",
    "Mountain Standard Time": "America/Denver",
    "Pacific Standard Time": "America/Los_Angeles",
    "India Standard Time": "Asia/Kolkata",
    "China Standard Time": "Asia/Shanghai",
    "Tokyo Standard Time": "Asia/Tokyo",
    "AUS Eastern Standard Time": "Australia/Sydney",
}
UNIT_SECONDS = {"Minute": 60, "Hour": 3600}
MATCH_MINUTES = 15


def _p(path: str) -> str:
    return f"$.properties.{path}"


def trigger_definitions(pages: DataFrame, kind: str) -> DataFrame:
    """Accepted trigger items of the listings in use with ``properties.kind == kind``."""
    items = lst.accepted_items(lst.pages_in_use(pages.where(F.col("entity") == "triggers")))
    item = F.col("item")
    return items.where(member_string(item, _p("kind")) == kind).select(
        *FACTORY,
        member_string(item, "$.name").alias("trigger_name"),
        member_string(item, _p("frequency")).alias("frequency"),
        F.try_variant_get(item, _p("interval"), "int").alias("interval"),
        utc_timestamp(member_string(item, _p("start_time"))).alias("start_time"),
        utc_timestamp(member_string(item, _p("end_time"))).alias("end_time"),
        member_string(item, _p("time_zone")).alias("time_zone"),
        member_string(item, _p("delay")).alias("delay"),
        F.try_variant_get(item, _p("schedule_times.hours"), "array<int>").alias("hours"),
        F.try_variant_get(item, _p("schedule_times.minutes"), "array<int>").alias("minutes"),
        F.try_variant_get(item, _p("schedule_week_days"), "array<string>").alias("week_days"),
        F.try_variant_get(item, _p("schedule_month_days"), "array<int>").alias("month_days"),
        F.try_variant_get(item, _p("schedule_monthly_occurrences"), "array<struct<day: string, occurrence: int>>").alias("occurrences"),
    ).dropDuplicates(TRIGGER)


def landed_firings(feed: DataFrame) -> DataFrame:
    """Latest record per trigger run id with its UTC firing time and the end of its own window."""
    timed = feed.where(F.col("trigger_run_id").isNotNull()).withColumn(
        "fired_at", utc_timestamp(F.col("trigger_run_timestamp"))
    ).where(F.col("fired_at").isNotNull())
    window_end = utc_timestamp(member_string(parse_strict(F.col("properties")), "$.windowEndTime"))
    latest = rec.latest_per_key(
        timed.select("trigger_run_id", "fired_at", "landed_at", *TRIGGER, "status", window_end.alias("window_end")),
        ["trigger_run_id"],
        ["fired_at", "landed_at"],
    )
    return latest.select(*TRIGGER, "trigger_run_id", "fired_at", "status", "window_end")


def _seconds(interval: Column) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), interval.cast("decimal(18,6)"))


def _delay_seconds(text: Column) -> Column:
    parts = F.split(F.coalesce(text, F.lit("00:00:00")), ":")
    return (
        F.coalesce(parts[0].try_cast("int"), F.lit(0)) * 3600
        + F.coalesce(parts[1].try_cast("int"), F.lit(0)) * 60
        + F.coalesce(parts[2].try_cast("int"), F.lit(0))
    )


def span_of(firings: DataFrame) -> tuple:
    """Earliest and latest UTC firing time: a one-row aggregate read on the driver."""
    row = firings.agg(F.min("fired_at").alias("a"), F.max("fired_at").alias("b")).first()
    return row.a, row.b


def _secs(a: Column, b: Column) -> Column:
    return F.timestamp_diff("SECOND", a, b)


def _plus_seconds(ts: Column, secs: Column) -> Column:
    return ts + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs.cast("decimal(18,6)"))


def _floor_div(a: Column, b: Column) -> Column:
    return F.floor(a.cast("double") / b.cast("double")).cast("bigint")


# ---- tumbling windows ------------------------------------------------------------


def tumbling_window_gaps(triggers: DataFrame, firings: DataFrame) -> DataFrame:
    """Runs of consecutive windows inside the span with no succeeded firing.

    Window ``k`` of a trigger is ``[start + k*size, start + (k+1)*size)``. A firing belongs
    to the window whose end is nearest to the ``window_end`` it carries, however late it
    fired. One at ``t`` that carries none belongs to the latest window ending at or before
    ``t - delay``. Gaps are read
    off the sorted covered window numbers per trigger, bounded by sentinels at the
    span's ends, so windows themselves are never expanded.
    """
    lo, hi = span_of(firings)
    if lo is None:
        return triggers.sparkSession.createDataFrame([], GAPS)
    unit = F.create_map(*[F.lit(x) for kv in UNIT_SECONDS.items() for x in kv])
    size = (unit[F.col("frequency")] * F.col("interval")).cast("bigint")
    stop = F.least(ntz(hi), F.coalesce("end_time", ntz(hi)))
    t = triggers.where((F.col("interval") > 0) & F.col("start_time").isNotNull()).select(
        *TRIGGER, "frequency", "interval", "start_time",
        size.alias("size_s"), _delay_seconds(F.col("delay")).alias("delay_s"),
        stop.alias("_stop"),
    ).where(F.col("size_s").isNotNull())
    t = t.withColumn(
        "k_lo", F.greatest(F.lit(0), -_floor_div(-_secs(F.col("start_time"), ntz(lo)), F.col("size_s")))
    ).withColumn("k_hi", _floor_div(_secs(F.col("start_time"), F.col("_stop")), F.col("size_s")) - 1)
    t = t.where(F.col("k_hi") >= F.col("k_lo"))
    ok = firings.where(F.col("status") == "Succeeded").select(*TRIGGER, "fired_at", "window_end")
    hits = ok.join(t.select(*TRIGGER, "start_time", "size_s", "delay_s", "k_lo", "k_hi"), TRIGGER, "inner")
    carried = F.round(_secs(F.col("start_time"), F.col("window_end")) / F.col("size_s")).cast("bigint")
    k = F.coalesce(carried, _floor_div(_secs(F.col("start_time"), F.col("fired_at")) - F.col("delay_s"), F.col("size_s"))) - 1
    covered = hits.select(*TRIGGER, k.alias("k"), "k_lo", "k_hi").where(
        F.col("k").between(F.col("k_lo"), F.col("k_hi"))
    ).select(*TRIGGER, "k").distinct()
    ends = t.select(*TRIGGER, (F.col("k_lo") - 1).alias("k")).unionByName(
        t.select(*TRIGGER, (F.col("k_hi") + 1).alias("k"))
    )
    marks = covered.unionByName(ends)
    w = Window.partitionBy(*TRIGGER).orderBy("k")
    marks = marks.withColumn("prev", F.lag("k").over(w)).where(F.col("k") - F.col("prev") > 1)
    gaps = marks.join(t.select(*TRIGGER, "start_time", "size_s", "frequency", "interval"), TRIGGER, "inner")
    return gaps.select(
        *TRIGGER,
        _plus_seconds(F.col("start_time"), (F.col("prev") + 1) * F.col("size_s")).alias("gap_start"),
        _plus_seconds(F.col("start_time"), F.col("k") * F.col("size_s")).alias("gap_end"),
        (F.col("k") - F.col("prev") - 1).alias("missing_windows"),
        (F.col("size_s") / 60).cast("int").alias("window_minutes"),
    )


def triggers_and_firings(spark: SparkSession, root: str, kind: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """The landed definitions of one kind of trigger, and the landed firings.

    Both are written once, as the reports use them many times and would otherwise parse
    the landed tables in every branch of one very large plan.
    """
    triggers = trigger_definitions(read_landed(spark, root, "listing_pages"), kind)
    firings = landed_firings(read_landed(spark, root, "trigger_run_feed"))
    return graph.persisted(triggers, folder), graph.persisted(firings, folder)


GAPS = (
    "resource_group string, factory_name string, trigger_name string, gap_start timestamp_ntz, "
    "gap_end timestamp_ntz, missing_windows bigint, window_minutes int"
)


def tumbling_window_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    triggers, firings = triggers_and_firings(spark, root, "tumbling", new_run_folder(spark, "tumbling_window_gaps"))
    return tumbling_window_gaps(triggers, firings)


# ---- schedule triggers -----------------------------------------------------------

WEEKDAYS = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")


def zone_of(triggers: DataFrame) -> Column:
    """The IANA zone of each trigger's ``time_zone``, UTC for null, null for a name nobody knows."""
    names = {r.time_zone for r in triggers.select("time_zone").distinct().collect()} - {None}
    zones = {n: ZONES.get(n, n) for n in names if ZONES.get(n, n) in available_timezones()}
    known = F.create_map(*[F.lit(x) for pair in zones.items() for x in pair]) if zones else F.create_map().cast("map<string,string>")
    return F.when(F.col("time_zone").isNull(), "UTC").otherwise(F.try_element_at(known, F.col("time_zone")))


def on_occurrence(weekday: Column) -> Column:
    """Whether day ``d`` is one of the month's listed weekdays, such as the first Monday.

    Negative occurrences count from the month's end: -1 is the last one.
    """
    day = F.dayofmonth("d")
    from_start, from_end = F.ceil(day / 7), -F.ceil((F.dayofmonth(F.last_day("d")) - day + 1) / 7)
    return F.exists("occurrences", lambda x: (x["day"] == weekday) & x["occurrence"].isin(from_start, from_end))


def expected_fires(triggers: DataFrame, lo, hi) -> DataFrame:
    """Every firing time (UTC) a schedule trigger should have produced in ``[lo, hi]``.

    Minute and hour schedules step from the start time. Day, week and month schedules
    step over local calendar days of the trigger's zone, keep the days the recurrence
    selects, and fire at each listed hour and minute (the start's time of day when none
    is listed); local times are converted to UTC with the zone's rules. A trigger whose
    time zone is unknown has no expected times.
    """
    lo_c, hi_c = ntz(lo), ntz(hi)
    t = triggers.where((F.col("interval") > 0) & F.col("start_time").isNotNull()).withColumn(
        "zone", zone_of(triggers)
    ).where("zone is not null").withColumn("_stop", F.least(hi_c, F.coalesce("end_time", hi_c)))

    unit = F.create_map(*[F.lit(x) for kv in UNIT_SECONDS.items() for x in kv])
    step = (unit[F.col("frequency")] * F.col("interval")).cast("bigint")
    fast = t.where(F.col("frequency").isin(*UNIT_SECONDS)).withColumn("size_s", step)
    n0 = F.greatest(F.lit(0), -_floor_div(-_secs(F.col("start_time"), lo_c), F.col("size_s")))
    n1 = _floor_div(_secs(F.col("start_time"), F.col("_stop")), F.col("size_s"))
    fast = fast.where(n1 >= n0).select(*TRIGGER, "start_time", "size_s", F.explode(F.sequence(n0, n1)).alias("n"))
    fast = fast.select(*TRIGGER, _plus_seconds(F.col("start_time"), F.col("n") * F.col("size_s")).alias("expected_at"))

    cal = t.where(F.col("frequency").isin("Day", "Week", "Month"))
    local_start = F.convert_timezone(F.lit("UTC"), F.col("zone"), F.col("start_time"))
    cal = cal.withColumn("_ls", local_start).withColumn(
        "_d0", F.to_date(F.greatest(F.col("_ls"), F.convert_timezone(F.lit("UTC"), F.col("zone"), lo_c)))
    ).withColumn("_d1", F.to_date(F.convert_timezone(F.lit("UTC"), F.col("zone"), F.col("_stop"))))
    days = cal.where(F.col("_d1") >= F.col("_d0")).withColumn("d", F.explode(F.sequence("_d0", "_d1")))
    start_day = F.to_date("_ls")
    weeks = F.floor(F.datediff(F.date_trunc("week", "d"), F.date_trunc("week", "_ls")) / 7)
    months = F.round(F.months_between(F.trunc("d", "month"), F.trunc(start_day, "month"))).cast("int")
    wd_names = F.array(*[F.lit(x) for x in WEEKDAYS])
    weekday = wd_names[F.dayofweek("d") - 1]
    on_week_day = F.coalesce(F.array_contains("week_days", weekday), weekday == wd_names[F.dayofweek(start_day) - 1])
    on_month_day = F.coalesce(
        F.when(F.col("month_days").isNull() & F.col("occurrences").isNull(), F.dayofmonth("d") == F.dayofmonth(start_day)),
        F.coalesce(F.array_contains("month_days", F.dayofmonth("d")), F.lit(False)) | F.coalesce(on_occurrence(weekday), F.lit(False)),
    )
    keep = (
        ((F.col("frequency") == "Day") & (F.datediff("d", start_day) % F.col("interval") == 0))
        | ((F.col("frequency") == "Week") & on_week_day & (weeks % F.col("interval") == 0))
        | ((F.col("frequency") == "Month") & on_month_day & (months % F.col("interval") == 0))
    )
    days = days.where(keep)
    hours = F.coalesce(F.col("hours"), F.array(F.hour("_ls")))
    minutes = F.coalesce(F.col("minutes"), F.array(F.minute("_ls")))
    times = days.select(
        *TRIGGER, "zone", "start_time", "_stop", "d", minutes.alias("_mins"), F.explode(hours).alias("h")
    ).select("*", F.explode("_mins").alias("m"))
    local = F.make_timestamp_ntz(F.year("d"), F.month("d"), F.dayofmonth("d"), F.col("h"), F.col("m"), F.lit(0))
    utc = F.convert_timezone(F.col("zone"), F.lit("UTC"), local)
    times = times.select(*TRIGGER, utc.alias("expected_at"), "start_time", "_stop").where(
        (F.col("expected_at") >= F.col("start_time")) & F.col("expected_at").between(lo_c, F.col("_stop"))
    ).select(*TRIGGER, "expected_at")
    return fast.where(F.col("expected_at").between(lo_c, hi_c)).unionByName(times).distinct()


def compare_fires(expected: DataFrame, firings: DataFrame, triggers: DataFrame, minutes: int = MATCH_MINUTES) -> DataFrame:
    """Per schedule trigger: expected, landed, matched, missed and unexpected firings.

    All but the landed ones are null if the trigger's time zone is unknown.

    A landed firing matches an expected one within ``minutes``. The match is an equi
    join on (trigger, time bucket) with each landed firing probing its neighbouring
    buckets, never a cross product of the two lists.
    """
    width = minutes * 60
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    exp = expected.withColumn("bucket", _floor_div(_secs(epoch, F.col("expected_at")), F.lit(width)))
    landed = firings.join(triggers.select(*TRIGGER), TRIGGER, "left_semi")
    probe = landed.withColumn("bucket", F.explode(F.array(*[
        _floor_div(_secs(epoch, F.col("fired_at")), F.lit(width)) + d for d in (-1, 0, 1)
    ])))
    pairs = probe.join(exp, [*TRIGGER, "bucket"], "inner").where(
        F.abs(_secs(F.col("expected_at"), F.col("fired_at"))) <= width
    )
    matched_landed = pairs.select(*TRIGGER, "trigger_run_id").distinct().groupBy(*TRIGGER).agg(
        F.count(F.lit(1)).alias("matched_fires")
    )
    matched_expected = pairs.select(*TRIGGER, "expected_at").distinct().groupBy(*TRIGGER).agg(
        F.count(F.lit(1)).alias("_me")
    )
    n_exp = expected.groupBy(*TRIGGER).agg(F.count(F.lit(1)).alias("expected_fires"))
    n_land = landed.groupBy(*TRIGGER).agg(F.count(F.lit(1)).alias("landed_fires"))
    out = triggers.select(*TRIGGER, "frequency", "interval", "time_zone", zone_of(triggers).isNotNull().alias("known"))
    for part in (n_exp, n_land, matched_landed, matched_expected):
        out = out.join(part, TRIGGER, "left")
    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return out.select(
        *TRIGGER, "frequency", "interval", "time_zone",
        F.when(F.col("known"), z("expected_fires")).alias("expected_fires"),
        z("landed_fires").alias("landed_fires"),
        F.when(F.col("known"), z("matched_fires")).alias("matched_fires"),
        F.when(F.col("known"), z("expected_fires") - z("_me")).alias("missed_fires"),
        F.when(F.col("known"), z("landed_fires") - z("matched_fires")).alias("unexpected_fires"),
    )


def expected_schedule_fires_job(spark: SparkSession, root: str) -> DataFrame:
    folder = new_run_folder(spark, "expected_schedule_fires")
    triggers, firings = triggers_and_firings(spark, root, "schedule", folder)
    lo, hi = span_of(firings)
    if lo is None:
        return compare_fires(spark.createDataFrame([], "resource_group string, factory_name string, trigger_name string, expected_at timestamp_ntz"), firings, triggers)
    return compare_fires(graph.persisted(expected_fires(triggers, lo, hi), folder), firings, triggers)
