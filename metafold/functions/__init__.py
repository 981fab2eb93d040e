"""Column -> Column helpers. All are built-in Spark expressions, so they stay inside
whole-stage code generation and never leave the JVM."""

from metafold.functions.json_text import (
    default_empty,
    fill_nulls,
    json_member,
    json_member_text,
    json_top_type,
    member_count,
    parse_strict,
    variant_text,
)
from metafold.functions.times import (
    END_SENTINEL,
    START_SENTINEL,
    duration_hms,
    hours_between,
    micros_between,
    ntz,
    with_sentinel,
    utc_timestamp,
)

__all__ = [
    "END_SENTINEL",
    "START_SENTINEL",
    "default_empty",
    "duration_hms",
    "fill_nulls",
    "hours_between",
    "json_member",
    "json_member_text",
    "json_top_type",
    "member_count",
    "micros_between",
    "ntz",
    "parse_strict",
    "utc_timestamp",
    "variant_text",
    "with_sentinel",
]
