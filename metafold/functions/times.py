"""Times and durations.

All instants are stored as ``timestamp_ntz`` holding UTC wall-clock time. Parsing never
consults the session time zone, so a job gives the same answer on any cluster.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time: date, 'T' (or a space), time with optional fraction, optional zone.
_ISO = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)(Z|[+-]\d{2}(?::?\d{2})?)?$"

_ZONE = r"(Z|[+-]\d{2}(?::?\d{2})?)$"

# Fill values for a missing start and a missing end of a run.
START_SENTINEL = "1900-01-01 00:00:00"
END_SENTINEL = "2999-01-01 00:00:00"


def ntz(value: str | _dt.datetime | _dt.date) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session time zone."""
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    elif isinstance(value, _dt.date):
        value = value.isoformat() + " 00:00:00"
    return F.lit(value).cast("timestamp_ntz")


def utc_timestamp(text: Column) -> Column:
    """ISO-8601 text to its UTC instant; null for text that is not an ISO date-time.

    An offset such as ``+02:00`` is subtracted, ``Z`` or no zone means UTC, and fraction
    digits beyond microseconds are cut. Other text is null from the start, so that no step
    is conditional and Spark computes each of them once.
    """
    trimmed = F.trim(text)
    iso = F.when(trimmed.rlike(_ISO), trimmed)
    local = F.regexp_replace(iso, _ZONE, "")
    zone = F.substring(iso, F.length(local) + 1, 6)
    # The offset as a signed number hhmm; Z and no zone give 0.
    offset = F.rpad(F.translate(zone, ":Z", ""), 5, "0").try_cast("int")
    minutes = offset - F.call_function("div", offset, F.lit(100)).cast("int") * 40
    return F.timestamp_add("MINUTE", -minutes, local.try_cast("timestamp_ntz"))


def with_sentinel(text: Column, sentinel: str) -> Column:
    """UTC instant of ``text``; the sentinel when the text is null, null if unparsable."""
    return utc_timestamp(F.coalesce(text, F.lit(sentinel)))


def duration_hms(ms: Column) -> Column:
    """Milliseconds as ``H:MM:SS`` text: null counts as 0, fractions are cut toward
    minus infinity, hours do not wrap and print with at least two characters."""
    m = F.coalesce(ms.cast("bigint"), F.lit(0).cast("bigint"))
    s = _floor_div(m, 1000)
    h = _floor_div(s, 3600)
    mm = _floor_div(F.pmod(s, F.lit(3600)), 60)
    ss = F.pmod(s, F.lit(60))
    return F.format_string("%02d:%02d:%02d", h, mm, ss)


def _floor_div(x: Column, d: int) -> Column:
    """Exact floor division of a bigint by a positive constant."""
    return F.call_function("div", x - F.pmod(x, F.lit(d)), F.lit(d))


def micros_between(start: Column, end: Column) -> Column:
    """Whole microseconds from ``start`` to ``end`` (negative when end is earlier)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def hours_between(start: Column, end: Column) -> Column:
    """Hours from ``start`` to ``end`` as a double."""
    return micros_between(start, end).cast("double") / F.lit(3_600_000_000.0)
