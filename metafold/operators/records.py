"""Landed run records: quarantine, cleaning and latest state per key.

Three feeds share one shape of work: set aside records that cannot be loaded, clean the
rest into the table's row, and resolve repeated records of one key to a single winner.
Everything is built-in expressions and hash aggregates keyed by run or activity id, so
no key of the data (a factory, a pipeline) ever lands in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metafold import schemas
from metafold.functions.json_text import clean_payload, is_valid_json
from metafold.functions.times import (
    END_SENTINEL,
    START_SENTINEL,
    duration_hms,
    ntz,
    utc_timestamp,
    with_sentinel,
)


@dataclass(frozen=True)
class FeedSpec:
    """How one landed run feed maps to its table."""

    keys: tuple[str, ...]
    json_cols: tuple[str, ...]
    time_cols: tuple[str, ...]
    # Record recency: the winner among records of one key is the greatest of these.
    order_cols: tuple[str, ...]
    table_ddl: str
    # Times kept as text in the feed but stored as instants, with their fill value.
    sentinels: dict
    # Times whose unparsable text is reported as a fault of the record.
    checked_times: tuple[str, ...]
    # Times without which a record can't be loaded; other unparsable times load as null.
    required_times: tuple[str, ...] = ()


ACTIVITY = FeedSpec(
    keys=("pipeline_run_id", "activity_run_id"),
    json_cols=("additional_properties", "input", "output", "error"),
    time_cols=("activity_run_start", "activity_run_end"),
    order_cols=("last_updated", "landed_at"),
    table_ddl=schemas.ACTIVITY_RUNS,
    sentinels={"activity_run_start": START_SENTINEL, "activity_run_end": END_SENTINEL},
    checked_times=("activity_run_start", "activity_run_end"),
)

PIPELINE_RUN = FeedSpec(
    keys=("run_id",),
    json_cols=("additional_properties", "parameters", "run_dimensions", "invoked_by"),
    time_cols=("run_start", "run_end"),
    order_cols=("last_updated", "landed_at"),
    table_ddl=schemas.PIPELINE_RUNS,
    sentinels={"run_start": START_SENTINEL, "run_end": END_SENTINEL},
    checked_times=(),
)

TRIGGER_RUN = FeedSpec(
    keys=("trigger_run_id",),
    json_cols=(
        "additional_properties",
        "properties",
        "triggered_pipelines",
        "run_dimension",
        "dependency_status",
    ),
    time_cols=("trigger_run_timestamp",),
    order_cols=("trigger_run_timestamp_utc", "landed_at"),
    table_ddl=schemas.TRIGGER_RUNS,
    sentinels={},
    checked_times=("trigger_run_timestamp",),
    required_times=("trigger_run_timestamp",),
)


def row_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of a whole row in JSON form, times to the microsecond."""
    options = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns]), options), 256)


def reject_reason(spec: FeedSpec, times: Sequence[str]) -> Column:
    """Why a landed record is set aside, or null when it isn't.

    null_key: a key column is null; invalid_json: a payload is text that is not one
    JSON value; bad_time: one of ``times`` is text that is not an ISO-8601 date-time.
    """
    null_key = F.lit(False)
    for k in spec.keys:
        null_key = null_key | F.col(k).isNull()
    bad_json = F.lit(False)
    for c in spec.json_cols:
        bad_json = bad_json | (F.col(c).isNotNull() & ~is_valid_json(F.col(c)))
    bad_time = F.lit(False)
    for c in times:
        t = F.col(c)
        if c in spec.required_times:
            bad_time = bad_time | utc_timestamp(t).isNull()
        else:
            bad_time = bad_time | (t.isNotNull() & utc_timestamp(t).isNull())
    return (
        F.when(null_key, F.lit("null_key"))
        .when(bad_json, F.lit("invalid_json"))
        .when(bad_time, F.lit("bad_time"))
    )


def with_reject_reason(feed: DataFrame, spec: FeedSpec) -> DataFrame:
    """Add ``reject_reason`` with every fault that records are checked for."""
    return feed.withColumn("reject_reason", reject_reason(spec, spec.checked_times))


def with_load_reject_reason(feed: DataFrame, spec: FeedSpec) -> DataFrame:
    """Add ``reject_reason`` with the faults that keep a record out of its table."""
    return feed.withColumn("reject_reason", reject_reason(spec, spec.required_times))


def accepted(feed: DataFrame, spec: FeedSpec) -> DataFrame:
    """Records that can be loaded (JSON not yet cleaned)."""
    return with_reject_reason(feed, spec).where(F.col("reject_reason").isNull()).drop(
        "reject_reason"
    )


def clean(records: DataFrame, spec: FeedSpec, now, actor: str, keep: Sequence[str] = ()) -> DataFrame:
    """Accepted records as rows of the spec's table.

    Payloads get null members filled and empty payloads turned into ``{}``; start and
    end become UTC instants with sentinels for missing ones; the display duration is
    derived; both audit times are ``now`` and both audit ids ``actor``. ``keep`` names
    extra feed columns carried after the table columns (for example for recency).
    """
    table_cols = schemas.names_of(spec.table_ddl)
    exprs = {}
    for c in table_cols:
        if c in spec.json_cols:
            exprs[c] = clean_payload(F.col(c))
        elif c in spec.sentinels:
            exprs[c] = with_sentinel(F.col(c), spec.sentinels[c])
        elif c in spec.time_cols:
            exprs[c] = utc_timestamp(F.col(c))
        elif c == "duration_hh_mi_ss":
            exprs[c] = duration_hms(F.col("duration_in_ms"))
        elif c in ("etl_insert_ts", "etl_update_ts"):
            exprs[c] = ntz(now)
        elif c in ("etl_insert_id", "etl_update_id"):
            exprs[c] = F.lit(actor)
        else:
            exprs[c] = F.col(c)
    struct = schemas.struct_of(spec.table_ddl)
    cols = [exprs[f.name].cast(f.dataType).alias(f.name) for f in struct.fields]
    return records.select(*cols, *[F.col(k) for k in keep if k not in table_cols])


def with_recency(feed: DataFrame, spec: FeedSpec) -> DataFrame:
    """Add the recency columns a spec orders by, when they are derived."""
    if spec is TRIGGER_RUN:
        return feed.withColumn(
            "trigger_run_timestamp_utc", utc_timestamp(F.col("trigger_run_timestamp"))
        )
    return feed


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], count_distinct_rows: str | None = None
) -> DataFrame:
    """The winning row per key: greatest ``order`` columns, then the greatest row.

    An aggregate on the key, so duplicates collapse map-side before the shuffle.
    With ``count_distinct_rows`` the result also counts the key's distinct whole rows;
    rows are then compared by a SHA-256 of their JSON form, so the shuffle carries a
    64-character digest instead of the payloads.
    """
    cols = list(df.columns)
    rest = [c for c in cols if c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    if count_distinct_rows is None:
        agg = df.groupBy(*keys).agg(F.max(packed).alias("_w"))
        return agg.select(*[F.col(f"_w.{c}").alias(c) for c in cols])
    digest = row_digest(cols)
    tagged = df.withColumn("_row", digest).repartition(*keys)
    distinct = tagged.dropDuplicates([*keys, "_row"])
    agg = distinct.groupBy(*keys).agg(
        F.max(packed).alias("_w"), F.count(F.lit(1)).alias(count_distinct_rows)
    )
    return agg.select(*[F.col(f"_w.{c}").alias(c) for c in cols], count_distinct_rows)


def activity_latest_state(feed: DataFrame, columns: Sequence[str], records: str | None = None) -> DataFrame:
    """Latest state per activity run from accepted landed records.

    ``columns`` are the feed columns the caller needs (keys and recency are added);
    with ``records`` the count of the key's distinct whole rows is added under that name.
    Times named in ``columns`` come back as UTC instants.
    """
    return _latest_state(feed, ACTIVITY, columns, records)


def run_latest_state(feed: DataFrame, columns: Sequence[str], records: str | None = None) -> DataFrame:
    """Latest state per pipeline run from accepted landed run records."""
    return _latest_state(feed, PIPELINE_RUN, columns, records)


def _latest_state(feed: DataFrame, spec: FeedSpec, columns: Sequence[str], records: str | None) -> DataFrame:
    ok = accepted(feed, spec)
    wanted = list(dict.fromkeys([*spec.keys, *spec.order_cols, *columns]))
    if records is None:
        latest = latest_per_key(ok.select(*wanted), spec.keys, spec.order_cols)
    else:
        # Distinct whole rows are judged on all feed columns, so hash them all first.
        digest = row_digest(feed.columns)
        slim = ok.select(*wanted, digest.alias("_row")).repartition(*spec.keys)
        distinct = slim.dropDuplicates([*spec.keys, "_row"]).drop("_row")
        rest = [c for c in wanted if c not in spec.order_cols]
        packed = F.struct(*[F.col(c) for c in spec.order_cols], *[F.col(c) for c in rest])
        agg = distinct.groupBy(*spec.keys).agg(
            F.max(packed).alias("_w"), F.count(F.lit(1)).alias(records)
        )
        latest = agg.select(*[F.col(f"_w.{c}").alias(c) for c in wanted], records)
    for c in spec.time_cols:
        if c in columns:
            latest = latest.withColumn(c, utc_timestamp(F.col(c)))
    return latest
