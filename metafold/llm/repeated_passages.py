"""Removal of long passages that occur more than once anywhere in a corpus.

Every byte goes that is covered by a string of ``length`` bytes which also starts
elsewhere. Three steps keep this exact without sorting all suffixes of the corpus:

1. Anchors. In every window of ``length`` bytes the 32-byte piece with the smallest hash
   is its anchor. Equal windows have equal anchors, so windows can only repeat where an
   anchor does. Neighbouring windows with one anchor are a segment.
2. Equal segments (most of a copied text) are settled by their cryptographic digests.
3. Segments that share an anchor but differ, at the edges of copied passages, have their
   suffixes sorted: a mergesort whose comparisons find the common extension of two
   suffixes by binary search over prefix hashes. Neighbours in that order with
   ``length`` bytes in common are checked byte by byte.

An anchor with very many different segments (a passage that is everywhere) is sorted in
parts. Equal windows have their anchor at the same distance, so windows are parted by that
distance, and where a single distance is still too much, by a hash of the window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metafold.llm.staging import documents, stored
from metafold.llm.text_arrays import Hasher, chunks, mix, ragged

LENGTH = 400
PIECE = 32
#: Whole segments of one anchor that are sorted in one go; more are sorted in parts of this size.
SORTED_SEGMENTS = 2_000
BATCH_BYTES = 1_000_000


def segments(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Text, first window, number of windows, anchor's place and hash of every segment."""
    hashes = Hasher(data)
    spots = np.arange(max(0, len(data) - PIECE + 1))
    piece = mix(hashes.spans(spots, spots + PIECE))
    # Smallest (hash, place) of each window by doubling; places break ties to the left.
    least = (piece >> np.uint64(32) << np.uint64(32)) | spots.astype(np.uint64)
    span, reach = length - PIECE + 1, 1
    while reach * 2 <= span:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < span:
        least = np.minimum(least[: len(least) - (span - reach)], least[span - reach :])
    text = np.repeat(np.arange(len(offsets) - 1), np.maximum(0, np.diff(offsets) - length + 1))
    window = ragged(offsets[:-1], np.maximum(0, np.diff(offsets) - length + 1))
    if not len(window):
        none = np.zeros(0, np.int64)
        return none, none, none, none, none
    anchor = (least[window] & np.uint64((1 << 32) - 1)).astype(np.int64)
    start = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])])
    count = np.diff(np.append(start, len(window)))
    return text[start], window[start], count, anchor[start], piece[anchor[start]].view(np.int64)


def sort_suffixes(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """``starts`` in the order of their first ``length`` bytes, and each one's common length with the next.

    Every suffix must have ``length`` bytes. Suffixes are first set apart by their first
    eight bytes; those that agree on them are mergesorted.
    """
    hashes = Hasher(data)
    steps = [1 << k for k in range(length.bit_length() - 1, -1, -1)]

    def common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        found = np.zeros(len(a), np.int64)
        for step in steps:
            longer = np.flatnonzero(found + step <= length)
            x, y = a[longer] + found[longer], b[longer] + found[longer]
            same = hashes.spans(x, x + step) == hashes.spans(y, y + step)
            found[longer[same]] += step
        return found

    def before(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        same = common(a, b)
        at = np.minimum(same, length - 1)
        return np.where(same == length, a < b, data[a + at] < data[b + at])

    head = np.zeros(len(starts), np.uint64)
    for k in range(min(8, length)):
        head = head << np.uint64(8) | data[starts + k].astype(np.uint64)
    order = np.argsort(head, kind="stable")
    starts, head = starts[order], head[order]
    first = np.flatnonzero(np.r_[True, head[1:] != head[:-1]]) if len(head) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(first, len(starts)))
    base, size = np.repeat(first, sizes), np.repeat(sizes, sizes)
    run, longest = 1, int(sizes.max(initial=0))
    while run < longest:
        place = np.arange(len(starts))
        own = place - base
        block = own // (2 * run) * (2 * run)
        left = own - block < run
        low = np.where(left, block + run, block)
        high = np.minimum(np.where(left, block + 2 * run, block + run), size)
        moving = np.flatnonzero(low < high)  # a run without a partner stays
        low, high = base[moving] + low[moving], base[moving] + high[moving]
        begin = low.copy()
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            less = before(starts[middle], starts[moving[open_]])
            low[open_[less]] = middle[less] + 1
            high[open_[~less]] = middle[~less]
        target = place.copy()
        in_run = own[moving] - block[moving] - np.where(left[moving], 0, run)
        target[moving] = base[moving] + block[moving] + in_run + (low - begin)
        merged = np.empty_like(starts)
        merged[target] = starts
        starts, run = merged, run * 2
    return starts, common(starts[:-1], starts[1:])


def repeated_starts(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of ``starts`` begin ``length`` bytes that also begin at another one."""
    if len(starts) < 2:
        return np.zeros(len(starts), bool)
    ordered, same = sort_suffixes(data, starts, length)
    pair = np.flatnonzero(same == length)
    equal = np.ones(len(pair), bool)
    for k in range(length):  # hashes can collide, bytes can't
        equal &= data[ordered[pair] + k] == data[ordered[pair + 1] + k]
    found = np.zeros(len(data) + 1, bool)
    found[ordered[pair[equal]]] = found[ordered[pair[equal] + 1]] = True
    return found[starts]


def _bytes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    raw = [t.encode() for t in texts]
    return np.frombuffer(b"".join(raw), np.uint8), np.concatenate([[0], np.cumsum([len(r) for r in raw])]).astype(np.int64)


def _runs(flags: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of every run of flagged neighbours with one owner."""
    new = np.r_[True, owner[1:] != owner[:-1]]
    first = np.flatnonzero(flags & (new | ~np.r_[False, flags[:-1]]))
    last = np.flatnonzero(flags & np.r_[new[1:] | ~flags[1:], True])
    return first, last


RANGES = "doc_id long, first long, last long"


def repeated_ranges(docs: DataFrame, length: int = LENGTH, sorted_segments: int = SORTED_SEGMENTS) -> DataFrame:
    """doc_id, first, last: runs of byte positions at which a repeated string starts."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in chunks(batches):
            data, offsets = _bytes(texts)
            text, first, count, anchor, piece = segments(data, offsets, length)
            raw = data.tobytes()
            whole = [hashlib.blake2b(raw[a:b], digest_size=16).digest() for a, b in zip(first.tolist(), (first + count - 1 + length).tolist(), strict=True)]
            columns = [pa.array(piece), pa.array(whole, pa.binary()), rows.column("doc_id").take(pa.array(text))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array((first - offsets[text]) << 24 | (anchor - first) << 12 | count)], ["anchor", "digest", "doc_id", "place"])

    found = stored(docs.mapInArrow(cut, "anchor long, digest binary, doc_id long, place long"), "segments")
    place = F.struct("doc_id", "place")
    distinct = stored(found.groupBy("anchor", "digest").agg(F.count(F.lit(1)).alias("copies"), F.min(place).alias("at")), "distinct-segments")
    start, count = F.shiftright("place", 24), F.col("place").bitwiseAND(F.lit(4095))
    copied = found.join(distinct.where("copies > 1").select("anchor", "digest"), ["anchor", "digest"])
    settled = copied.select("doc_id", start.alias("first"), (start + count - 1).alias("last"))

    # Anchors with differing segments, one of which at least has no equal.
    open_ = distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("segments"), F.min("copies").alias("fewest")).where("segments > 1 and fewest = 1")
    wanted = distinct.join(open_.select("anchor", "segments"), "anchor").select("at.doc_id", F.struct("anchor", "segments", "at.place").alias("segment"))
    by_doc = docs.join(wanted.groupBy("doc_id").agg(F.collect_list("segment").alias("wanted")), "doc_id")

    def parts_of(raw: bytes, segment: dict) -> Iterator[tuple[int, int, bytes]]:
        """Group, start and bytes of the windows of a segment that are sorted together."""
        start, lead, count = segment["place"] >> 24, segment["place"] >> 12 & 4095, segment["place"] & 4095
        if segment["segments"] <= sorted_segments:
            yield segment["anchor"], start, raw[start : start + count - 1 + length]
            return
        width = max(1, length * sorted_segments // segment["segments"])
        first = 0
        while first < count:
            distance = (lead - first) // width
            last = min(count - 1, lead - distance * width)
            data = raw[start + first : start + last + length]
            about = f"{segment['anchor']}:{distance}".encode() + (data if width == 1 else b"")
            yield int.from_bytes(hashlib.blake2b(about, digest_size=8).digest(), signed=True), start + first, data
            first = last + 1

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in chunks(batches):
            for doc, text, own in zip(rows.column("doc_id").to_pylist(), texts, rows.column("wanted").to_pylist(), strict=True):
                raw = text.encode()
                found = [part for segment in own for part in parts_of(raw, segment)]
                columns = [pa.array(c) for c in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays([columns[0], pa.array([doc] * len(found)), *columns[1:]], ["part", "doc_id", "start", "data"])

    parts = by_doc.select("doc_id", "text", "wanted").mapInArrow(read, "part long, doc_id long, start long, data binary")

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        size = 0
        for batch in batches:
            for row in zip(*(batch.column(n).to_pylist() for n in ("part", "doc_id", "start", "data")), strict=True):
                if size > BATCH_BYTES and row[0] != rows[-1][0]:
                    yield settle(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[3])
        if rows:
            yield settle(rows)

    def settle(rows: list[tuple]) -> pa.RecordBatch:
        data = np.frombuffer(b"".join(r[3] for r in rows), np.uint8)
        sizes = np.array([len(r[3]) for r in rows])
        begin, windows = np.cumsum(sizes) - sizes, sizes - length + 1
        owner, starts = np.repeat(np.arange(len(rows)), windows), ragged(begin, windows)
        first, last = _runs(repeated_starts(data, starts, length), owner)
        shift = np.array([r[2] for r in rows]) - begin
        doc = np.array([r[1] for r in rows], np.int64)[owner[first]]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (doc, starts[first] + shift[owner[first]], starts[last] + shift[owner[last]])], ["doc_id", "first", "last"])

    by_sort = parts.repartition("part").sortWithinPartitions("part").mapInArrow(sort, RANGES)
    return settled.unionByName(by_sort)


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH, sorted_segments: int = SORTED_SEGMENTS) -> DataFrame:
    """What is left of every document without its repeated passages.

    Columns: doc_id, n_bytes, n_removed, n_spans (runs of removed bytes), kept_sha256 and
    kept, the remaining bytes: a run can begin or end inside a character. A null text
    counts as empty, and texts shorter than ``length`` bytes stay whole. doc_id must be
    unique. Other columns are left out.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ranges = repeated_ranges(docs, length, sorted_segments).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in chunks(batches):
            out = []
            for text, own in zip(texts, rows.column("ranges").to_pylist(), strict=True):
                raw = np.frombuffer(text.encode(), np.uint8)
                edges = np.zeros(len(raw) + 1, np.int64)
                if own:
                    np.add.at(edges, [r["first"] for r in own], 1)
                    np.add.at(edges, [r["last"] + length for r in own], -1)
                gone = np.cumsum(edges)[:-1] > 0
                kept = raw[~gone].tobytes()
                spans = int(np.count_nonzero(gone & ~np.r_[False, gone[:-1]])) if len(raw) else 0
                out.append((len(raw), len(raw) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *(pa.array(c) for c in zip(*out, strict=True))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return docs.join(ranges, "doc_id", "left").mapInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )


def repeated_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats elsewhere, and what is left of it.

    The text is for reading: a character that a passage cut through is replaced by a mark.
    """
    found = remove_repeated_passages(documents(spark, root))
    return found.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string"))).drop("kept")
