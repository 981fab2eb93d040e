"""Versioned Parquet tables, switched by a commit manifest.

Layout under a table root::

    data/version=<v>/resource_group=.../factory_name=.../[part_date=.../]part-*.parquet
    _commits/<seq>/part-*.json     one row per live partition: which version holds it

A write adds a new ``version=<v>`` folder holding only the partitions it rewrites. Only
after it succeeds is a manifest for the next sequence number written, listing every
live partition: the ones just written and, for a partial rewrite, the untouched ones of
the previous manifest, which keep pointing at their older versions. Readers take the
newest complete manifest and scan ``data`` once, pruned to the live (version,
partition) pairs. A write that fails therefore never becomes visible.

Partitions are per factory. A run table adds the month of a timestamp column that a
merge never changes (the insert time), so a merge rewrites only the months its matched
and inserted rows live in, not a whole factory; a hot factory stays cheap to update.
The manifest holds one row per live partition, never table data. Assumes one writer
per table at a time.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from metafold import schemas

_COMMIT = (
    "seq bigint, parts bigint, version string, resource_group string, factory_name string, "
    "part_date date"
)
FACTORY = schemas.FACTORY_KEYS
_BETWEEN = "\x1f"
PartKey = tuple  # (resource_group, factory_name) or (resource_group, factory_name, date)


@dataclass
class WriteResult:
    """Outcome of one table write."""

    version: str
    rows: int
    partitions: list[PartKey]
    metrics: dict = field(default_factory=dict)


def _observe_write(
    df: DataFrame,
    path: str,
    partition_cols: Iterable[str] | None,
    metrics: dict[str, Column],
    columns: list[str] | None = None,
    mode: str = "errorifexists",
    part_cols_observed: list[str] | None = None,
) -> tuple[int, list, dict]:
    """Write ``df`` (its ``columns``, default all) to ``path`` and return row count,
    partitions and metrics gathered by that same job: no second pass over the data."""
    obs = Observation(f"write-{uuid.uuid4().hex}")
    exprs = [F.count(F.lit(1)).alias("_rows")]
    pcols = list(partition_cols or [])
    seen = part_cols_observed if part_cols_observed is not None else pcols
    if seen:
        exprs.append(F.collect_set(F.struct(*seen)).alias("_parts"))
    exprs += [c.alias(n) for n, c in metrics.items()]
    observed = df.observe(obs, *exprs)
    if columns is not None:
        observed = observed.select(*columns)
    writer = observed.write.mode(mode)
    if pcols:
        writer = writer.partitionBy(*pcols)
    writer.parquet(path)
    got = obs.get
    parts = [tuple(p) for p in got.get("_parts", [])] if seen else []
    return int(got["_rows"]), parts, {n: got[n] for n in metrics}


def stage(
    df: DataFrame, path: str, partition_by: Iterable[str] | None = None, **metrics: Column
) -> tuple[DataFrame, int, dict]:
    """Write a batch to a staging folder and read it back.

    The read-back cuts the lineage, so a lost executor later recomputes from the staged
    files instead of re-running the cleaning. Returns the staged frame, its row count
    and any extra metrics gathered in the same write.
    """
    spark = df.sparkSession
    rows, _, got = _observe_write(df, path, partition_by, metrics)
    return spark.read.schema(df.schema).parquet(path), rows, got


def append_batch(df: DataFrame, path: str) -> int:
    """Append ``df`` to the plain Parquet table at ``path`` and return its number of rows.

    Files of earlier batches are never touched, and new ones only appear when the whole
    batch is written.
    """
    rows, _, _ = _observe_write(df, path, None, {}, mode="append")
    return rows


@dataclass(frozen=True)
class _Entry:
    version: str
    resource_group: str | None
    factory_name: str | None
    part_date: dt.date | None

    def key(self, dated: bool) -> PartKey:
        base = (self.resource_group, self.factory_name)
        return (*base, self.part_date) if dated else base


class VersionedTable:
    """A table of ``ddl`` columns under ``root``, partitioned by factory and, when
    ``date_of`` names a timestamp column, by that column's month."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        ddl: str,
        fresh: bool = False,
        date_of: str | None = None,
    ):
        """``fresh`` declares that ``root`` was just created for this table, so the
        table is known to be empty until this object commits to it."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.ddl = ddl
        self.columns = schemas.names_of(ddl)
        self.date_of = date_of
        self.partition_cols = [*FACTORY, "part_date"] if date_of else list(FACTORY)
        self._unborn = fresh
        self._known: tuple[int, list[_Entry]] | None = None

    # ---- partitions --------------------------------------------------------------
    def _period(self) -> Column:
        # The month of the date column: fine enough that a merge rewrites a small share
        # of a hot factory, coarse enough to keep files large.
        return F.trunc(F.to_date(F.col(self.date_of)), "month")

    def partition_of(self, df: DataFrame) -> DataFrame:
        """The partition key columns of ``df``'s rows (as this table would store them)."""
        cols = [F.col(c) for c in FACTORY]
        if self.date_of:
            cols.append(self._period().alias("part_date"))
        return df.select(*cols)

    def _with_partition(self, df: DataFrame) -> DataFrame:
        if self.date_of:
            return df.withColumn("part_date", self._period())
        return df

    # ---- reading -----------------------------------------------------------------
    def _manifest(self) -> tuple[int, list[_Entry]]:
        """Sequence number and entries of the newest complete manifest (0, [] if none)."""
        if self._unborn:
            return 0, []
        if self._known is not None:
            return self._known
        try:
            rows = (
                self.spark.read.schema(_COMMIT)
                .option("recursiveFileLookup", "true")
                .json(f"{self.root}/_commits")
                .collect()
            )
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                return 0, []
            raise
        by_seq: dict[int, list] = {}
        for r in rows:
            by_seq.setdefault(r.seq, []).append(r)
        complete = [s for s, rs in by_seq.items() if len(rs) == rs[0].parts]
        if not complete:
            return 0, []
        seq = max(complete)
        entries = [
            _Entry(r.version, r.resource_group, r.factory_name, r.part_date)
            for r in by_seq[seq]
            if r.version is not None
        ]
        self._known = (seq, entries)
        return self._known

    def partitions(self) -> list[PartKey]:
        """Live partitions of the current version."""
        return [e.key(bool(self.date_of)) for e in self._manifest()[1]]

    def exists(self) -> bool:
        return self._manifest()[0] > 0

    def read(self, partitions: Iterable[PartKey] | None = None) -> DataFrame:
        """The current version; an absent table reads as empty.

        ``partitions`` limits the read to those partition keys: (resource_group,
        factory_name) pairs, or with a date level also full (group, factory, date)
        keys. The scan is pruned to the live (version, partition) folders.
        """
        _, entries = self._manifest()
        dated = bool(self.date_of)
        if partitions is not None:
            wanted = set(partitions)
            entries = [
                e for e in entries
                if e.key(dated) in wanted or (e.resource_group, e.factory_name) in wanted
            ]
        if not entries:
            return self.spark.createDataFrame([], schemas.struct_of(self.ddl))
        part_ddl = ", version string" + (", part_date date" if dated else "")
        data = self.spark.read.schema(self.ddl + part_ddl).parquet(f"{self.root}/data")
        return data.where(_live(entries, dated)).select(*self.columns)

    # ---- writing -----------------------------------------------------------------
    def replace(
        self,
        df: DataFrame,
        scope: Iterable[PartKey] | None = None,
        **metrics: Column,
    ) -> WriteResult:
        """Write ``df`` as the new content of the partitions in ``scope`` (all
        partitions when ``scope`` is None) and switch to it. Partitions of the scope
        that receive no rows become empty; partitions outside it are kept as they are.
        A scope key without a date covers every date of that factory.
        """
        version = uuid.uuid4().hex
        # Rows of one partition come together, so the number of files follows that of the
        # partitions and their size, whatever tasks the rows were made in.
        staged = self._with_partition(df).hint("rebalance", *self.partition_cols).withColumn("version", F.lit(version))
        rows, parts, got = _observe_write(
            staged,
            f"{self.root}/data",
            ["version", *self.partition_cols],
            metrics,
            [*self.columns, "version", *[c for c in self.partition_cols if c not in self.columns]],
            mode="append",
            part_cols_observed=self.partition_cols,
        )
        seq, old = self._manifest()
        dated = bool(self.date_of)
        replaced = None if scope is None else set(scope) | set(parts)
        kept = [
            e for e in old
            if replaced is not None
            and e.key(dated) not in replaced
            and (e.resource_group, e.factory_name) not in replaced
        ]
        new = [_Entry(version, p[0], p[1], p[2] if dated else None) for p in parts]
        self._commit(seq + 1, kept + new)
        return WriteResult(version, rows, sorted(parts, key=_sort_key), got)

    def _commit(self, seq: int, entries: list[_Entry]) -> None:
        # An empty table still needs a manifest: one row without a version marks it.
        rows = [(e.version, e.resource_group, e.factory_name, e.part_date) for e in entries]
        rows = rows or [(None, None, None, None)]
        n = len(rows)
        manifest = self.spark.createDataFrame(
            [(seq, n, *r) for r in rows], schemas.struct_of(_COMMIT)
        )
        manifest.coalesce(1).write.mode("errorifexists").json(f"{self.root}/_commits/{seq:020d}")
        self._unborn = False
        # This object is the table's single writer, so what it committed is current.
        self._known = (seq, list(entries))


def _live(entries: list[_Entry], dated: bool) -> Column:
    """Predicate on the partition columns keeping exactly the live (version, partition)
    folders; it only references partition columns, so it prunes the file listing."""
    names = ["version", *FACTORY] + (["part_date"] if dated else [])
    plain, others = [], []
    for e in entries:
        values = [e.version, e.resource_group, e.factory_name] + ([e.part_date] if dated else [])
        (others if None in values else plain).append(values)
    cond = F.lit(False)
    if plain:
        # One text per folder, as a long list of structs takes long to plan.
        key = F.concat(*[x for n in names for x in (F.col(n).cast("string"), F.lit(_BETWEEN))])
        cond = key.isin(["".join(f"{v}{_BETWEEN}" for v in values) for values in plain])
    for values in others:
        clause = F.lit(True)
        for n, v in zip(names, values):
            clause = clause & (F.col(n).isNull() if v is None else F.col(n) == F.lit(v))
        cond = cond | clause
    return cond


def _sort_key(p: tuple) -> tuple:
    return tuple("" if v is None else str(v) for v in p)
