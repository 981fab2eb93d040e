"""Counted tuples of numbers as sorted hash arrays that workers map into memory.

Tasks count tuples (n-grams, pairs of ids) in numpy. The first bits of a tuple's 64-bit
hash name its bucket, and each task sends a bucket's share as one compact row. Every
bucket is then merged in one task and written to the shared folder as an uncompressed
Arrow file, sorted by hash. Hashes spread evenly, so no bucket depends on how often a
tuple occurs. Readers map the files: memory holds only the pages that lookups touch.
"""

from __future__ import annotations

import functools
import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from metafold.llm.staging import stored
from metafold.llm.text_arrays import mix
from metafold.session import new_run_folder

#: Shares of buckets on their way: ``numbers`` holds one packed array per id and value.
SHARES = "bucket int, size bigint, numbers array<binary>"
SENT = ["bucket", "size", "numbers"]
#: Tuples that a task counts before it sends them.
SENT_TUPLES = 2_000_000


def hashed(ids: list[np.ndarray]) -> np.ndarray:
    """One 64-bit hash per tuple. Up to two 32-bit ids never share one."""
    keys = ids[0].astype(np.uint64)
    if len(ids) > 1:
        keys = keys << np.uint64(32) | ids[1].astype(np.uint64)
    keys = mix(keys)
    for column in ids[2:]:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column.astype(np.uint64) + np.uint64(1))
    return keys


def added_up(keys: np.ndarray, ids: list[np.ndarray], values: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Distinct tuples in the order of their hashes, with the sums of their values."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    if not len(first):
        return keys, ids, values
    return keys[first], [x[order[first]] for x in ids], [np.add.reduceat(x[order], first) for x in values]


def _packed(numbers: np.ndarray) -> bytes:
    """The numbers' bytes, all lowest ones first, so that compression finds the zeros."""
    small = numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))))
    return np.ascontiguousarray(small.view(np.uint8).reshape(len(small), -1).T).tobytes()


def _unpacked(data: bytes, size: int) -> np.ndarray:
    width = len(data) // size
    planes = np.frombuffer(data, np.uint8).reshape(width, size)
    return np.ascontiguousarray(planes.T).view(f"<u{width}").ravel().astype(np.int64)


def shares(keys: np.ndarray, ids: list[np.ndarray], values: list[np.ndarray], bits: int) -> pa.RecordBatch:
    """A row for every bucket that has some of these tuples, which are sorted by hash."""
    bucket = _bucket(keys, bits)
    edges = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1], True][: len(bucket) + 1]) if len(bucket) else np.zeros(1, np.int64)
    parts = [[_packed(x[a:b]) for x in (*ids, *values)] for a, b in zip(edges[:-1], edges[1:], strict=True)]
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket[edges[:-1]], pa.int32()), pa.array(np.diff(edges), pa.int64()), pa.array(parts, pa.list_(pa.binary()))],
        SENT,
    )


def _bucket(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), np.int64)


class Counter:
    """Adds up the tuples of one task and gives them out in large shares."""

    def __init__(self, bits: int, most: int = SENT_TUPLES):
        self.bits, self.most, self.waiting, self.size = bits, most, [], 0

    def add(self, keys: np.ndarray, ids: list[np.ndarray], values: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        keys, ids, values = added_up(keys, ids, values)
        self.waiting.append((keys, *ids, *values))
        self.size, self.width = self.size + len(keys), len(ids)
        if self.size >= self.most:
            yield from self.rest()

    def rest(self) -> Iterator[pa.RecordBatch]:
        if self.size:
            keys, *columns = (np.concatenate(x) for x in zip(*self.waiting, strict=True))
            yield shares(*added_up(keys, columns[: self.width], columns[self.width :]), self.bits)
        self.waiting, self.size = [], 0


def build(
    sent: DataFrame,
    bits: int,
    id_count: int,
    names: list[str],
    finish: Callable[[list[np.ndarray], list[np.ndarray]], tuple[list[int], list[pa.RecordBatch]]],
) -> tuple[HashArrays, np.ndarray, DataFrame]:
    """Hash arrays of the sums of all ``sent`` shares, whose tuples have ``id_count`` ids.

    ``finish(ids, values)`` sees the distinct tuples of a bucket. It returns some totals,
    which come back as one row per bucket, and further shares, which come back as a table.
    """
    folder = new_run_folder(sent.sparkSession, "hash-arrays")

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, parts in _by_bucket(batches):
            columns = [np.concatenate(x) for x in zip(*parts, strict=True)]
            ids, values = columns[:id_count], columns[id_count:]
            keys, ids, values = added_up(hashed(ids), ids, values)
            write_part(folder, bucket, keys, dict(zip(names, values, strict=True)))
            totals, further = finish(ids, values)
            yield pa.RecordBatch.from_arrays(
                [pa.array([bucket], pa.int32()), pa.array([len(keys)]), pa.nulls(1, pa.list_(pa.binary())), pa.array([totals], pa.list_(pa.int64()))],
                [*SENT, "totals"],
            )
            for batch in further:
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.nulls(batch.num_rows, pa.list_(pa.int64()))], [*SENT, "totals"])

    merged = sent.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(merge, f"{SHARES}, totals array<bigint>")
    merged = stored(merged, "merged-buckets")
    sizes, totals = np.zeros(1 << bits, np.int64), []
    for row in merged.where("totals is not null").select("bucket", "size", "totals").collect():
        sizes[row.bucket] = row["size"]
        totals.append(row.totals)
    return HashArrays(folder, sizes, names), np.array(totals, np.int64), merged.where("totals is null").drop("totals")


def _by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[list[np.ndarray]]]]:
    """The shares of one bucket after the other; rows come sorted by bucket."""
    bucket, parts = None, []
    for batch in batches:
        for row in zip(*(batch.column(n).to_pylist() for n in SENT), strict=True):
            if parts and row[0] != bucket:
                yield bucket, parts
                parts = []
            bucket = row[0]
            parts.append([_unpacked(x, row[1]) for x in row[2]])
    if parts:
        yield bucket, parts


def write_part(folder: str, bucket: int, keys: np.ndarray, values: dict[str, np.ndarray]) -> None:
    """One bucket's file. A repeated task puts the same content in its place."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    small = {n: x.astype(np.min_scalar_type(int(x.max(initial=0)))) for n, x in values.items()}
    table = pa.table({"hash": keys, **small})
    draft = f"{path}/draft-{uuid.uuid4().hex}"
    with store.open_output_stream(draft) as sink, pa.ipc.new_file(sink, table.schema) as out:
        out.write_table(table)
    store.move(draft, f"{path}/{bucket}.arrow")


@functools.cache
def _mapped(folder: str, bucket: int) -> dict[str, np.ndarray]:
    store, path = fs.FileSystem.from_uri(folder)
    path = f"{path}/{bucket}.arrow"
    if not isinstance(store, fs.LocalFileSystem):  # not a mounted folder: keep a copy beside the worker
        copy = os.path.join(tempfile.mkdtemp(), "part.arrow")
        fs.copy_files(path, copy, source_filesystem=store, destination_filesystem=fs.LocalFileSystem())
        path = copy
    table = pa.ipc.open_file(pa.memory_map(path)).read_all()
    return {n: table.column(n).chunk(0).to_numpy() for n in table.column_names}


@dataclass
class HashArrays:
    """The files of one folder. ``sizes`` has the rows of every bucket, 0 where there is no file."""

    folder: str
    sizes: np.ndarray
    names: list[str]

    @property
    def bits(self) -> int:
        return (len(self.sizes) - 1).bit_length()

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Place among all rows (-1: none) and values (0 where there is none) of every key."""
        wanted, back = np.unique(keys, return_inverse=True)
        place = np.full(len(wanted), -1)
        values = [np.zeros(len(wanted), np.int64) for _ in self.names]
        starts = np.cumsum(self.sizes) - self.sizes
        bucket = _bucket(wanted, self.bits)
        edges = np.searchsorted(bucket, np.arange(len(self.sizes) + 1))
        for b in np.flatnonzero((np.diff(edges) > 0) & (self.sizes > 0)):
            part, own = _mapped(self.folder, int(b)), slice(edges[b], edges[b + 1])
            at = np.minimum(np.searchsorted(part["hash"], wanted[own]), len(part["hash"]) - 1)
            hit = part["hash"][at] == wanted[own]
            place[own] = np.where(hit, starts[b] + at, -1)
            for column, name in zip(values, self.names, strict=True):
                column[own] = np.where(hit, part[name][at], 0)
        return place[back], [x[back] for x in values]
