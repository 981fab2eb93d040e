"""Read landed tables with their declared schema.

A landed table lives at ``<root>/<name>.parquet`` (a file or a folder of files). Reads
never infer a schema; factory filters applied afterwards are pushed into the Parquet scan
by Catalyst, so a job for a few factories skips the row groups of the others.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metafold import schemas


def landed_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_landed(
    spark: SparkSession,
    root: str,
    name: str,
    factories: Iterable[tuple[str, str]] | None = None,
) -> DataFrame:
    """Read the landed table ``name`` under ``root`` with its declared schema.

    ``factories`` optionally limits the read to ``(resource_group, factory_name)`` pairs.
    """
    df = spark.read.schema(schemas.LANDED[name]).parquet(landed_path(root, name))
    return only_factories(df, factories)


def only_factories(df: DataFrame, factories: Iterable[tuple[str, str]] | None) -> DataFrame:
    """Keep rows of the given factories; the predicate reaches the scan as an IN filter."""
    if factories is None:
        return df
    pairs = list(factories)
    groups = sorted({rg for rg, _ in pairs})
    names = sorted({f for _, f in pairs})
    cond = F.col("resource_group").isin(groups) & F.col("factory_name").isin(names)
    pair = F.struct("resource_group", "factory_name")
    return df.where(cond & pair.isin([F.struct(F.lit(rg), F.lit(f)) for rg, f in pairs]))
