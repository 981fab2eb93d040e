"""Upsert of a staged batch into a stored table.

Matched stored rows take every non-audit column from the batch (nulls included) and a
new update time; their insert time and both ids stay. Unmatched batch rows are inserted.
Stored rows are never deleted. Keys match by plain equality, so null keys never match.

The merge avoids shuffling the wide stored rows when it can: stored rows meet the batch
in a left join (the batch side is broadcast when its measured size allows, else both
sides shuffle by key), and new rows come from an anti join against the stored keys only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metafold.functions.times import ntz

AUDIT_KEEP = ("etl_insert_ts", "etl_insert_id", "etl_update_id")
PARTITION = ("resource_group", "factory_name")


def merge_upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    now,
) -> DataFrame:
    """The merged rows of ``target`` and ``batch`` with an ``_action`` column
    (``update``, ``keep`` or ``insert``).

    ``batch`` has one row per key and the target's columns, with its audit columns set
    for insertion. Columns outside the audit set and the factory columns are updated.
    """
    cols = target.columns
    updated_cols = [c for c in cols if c not in (*AUDIT_KEEP, "etl_update_ts", *PARTITION)]
    src = batch.select(
        *[F.col(k) for k in keys],
        *[F.col(c).alias(f"_src_{c}") for c in updated_cols if c not in keys],
        F.lit(True).alias("_matched"),
    )
    joined = target.join(src, list(keys), "left")
    hit = F.coalesce(F.col("_matched"), F.lit(False))
    out = []
    for c in cols:
        if c in updated_cols and c not in keys:
            out.append(F.when(hit, F.col(f"_src_{c}")).otherwise(F.col(c)).alias(c))
        elif c == "etl_update_ts":
            out.append(F.when(hit, ntz(now)).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    kept = joined.select(*out, F.when(hit, "update").otherwise("keep").alias("_action"))

    target_keys = target.select(*keys).where(_all_not_null(keys))
    new = batch.join(target_keys.distinct(), list(keys), "left_anti")
    inserted = new.select(*cols, F.lit("insert").alias("_action"))
    return kept.unionByName(inserted)


def touched_partitions(table, target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Partitions of ``table`` a merge changes: those of the stored rows whose key the
    batch holds, and those the batch's rows would be inserted into. Reads only key and
    partition columns of the target."""
    hit = target.join(batch.select(*keys).distinct(), list(keys), "left_semi")
    return table.partition_of(hit).unionByName(table.partition_of(batch)).distinct()


def _all_not_null(keys: Sequence[str]):
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond
