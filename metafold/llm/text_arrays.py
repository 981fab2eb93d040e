"""Texts as numpy arrays: character classes, word boundaries and substring hashes.

A batch of texts is joined into one array of code points, so that splitting and hashing
are array operations over the batch instead of a Python loop over words. Substring
hashes are differences of prefix sums: with an odd base ``B`` modulo 2**64,
``sum(mix(c[i]) * B**i)`` over a substring, times ``B**-start``, depends on the
substring's characters only.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

OTHER, LETTER, NUMBER, SPACE = 0, 1, 2, 3
BASE = 0x9E3779B97F4A7C15 | 1
BATCH_CHARS = 2_000_000


@functools.cache
def character_classes() -> np.ndarray:
    """Class of every code point by its Unicode properties."""
    import regex

    classes = np.zeros(0x110000, np.uint8)
    points = np.r_[0:0xD800, 0xE000:0x110000].astype("<u4")
    text = points.tobytes().decode("utf-32-le")
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\s+", SPACE)):
        for m in regex.finditer(pattern, text):
            classes[points[m.start() : m.end()]] = kind
    return classes


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit mixer (wrapping arithmetic)."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.cache
def _mixed_points() -> np.ndarray:
    return mix(np.arange(1, 0x110001, dtype=np.uint64))


_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept and grown as longer texts come."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = 1 << max(16, int(n - 1).bit_length())
        have = np.ones(1, np.uint64)
        while len(have) < size:
            have = np.concatenate([have, have * np.uint64(pow(base, len(have), 1 << 64))])
        _powers[base] = have
    return have[:n]


class Hasher:
    """Hashes of any substring of a code array in constant time."""

    def __init__(self, codes: np.ndarray, base: int = BASE):
        self.inverse = pow(base, -1, 1 << 64)
        values = _mixed_points()[codes] * powers(base, len(codes))
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(values, out=self.sums[1:])
        self.back = powers(self.inverse, len(codes) + 1)

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.back[start]


def codes_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts in a row, and the len(texts) + 1 offsets of the texts."""
    offsets = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) for t in texts], out=offsets[1:])
    return np.frombuffer("".join(texts).encode("utf-32-le"), "<u4"), offsets


def word_spans(codes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text index of every run of non-space characters."""
    inside = np.zeros(len(codes) + 1, bool)
    inside[:-1] = character_classes()[codes] != SPACE
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[offsets[:-1]] = inside[offsets[:-1]]
    starts = np.flatnonzero(first)
    last = inside[:-1] & ~(inside[1:] & ~first[1:])
    return starts, np.flatnonzero(last) + 1, np.searchsorted(offsets, starts, "right") - 1


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start .. start + length - 1 of every range, in a row."""
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return np.zeros(0, np.int64)
    return np.arange(ends[-1]) + np.repeat(starts - (ends - lengths), lengths)


def chunks(batches: Iterable[pa.RecordBatch], text: str = "text", chars: int = BATCH_CHARS) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Row ranges of about ``chars`` bytes of text with their texts; null counts as empty.

    A single longer text comes alone and whole.
    """
    for batch in batches:
        column = batch.column(text)
        sizes = np.asarray(column.cast(pa.large_binary()).fill_null(b"").to_pandas().str.len(), np.int64)
        done, total = 0, 0
        for i, size in enumerate(sizes):
            if total and total + size > chars:
                yield batch.slice(done, i - done), [t or "" for t in column.slice(done, i - done).to_pylist()]
                done, total = i, 0
            total += size
        if done < batch.num_rows:
            yield batch.slice(done), [t or "" for t in column.slice(done).to_pylist()]
