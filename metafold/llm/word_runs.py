"""Runs of words that repeat with a period, such as a looping generator leaves behind.

A run is a longest stretch of words in which words ``period`` apart are equal. Long
periods aren't tried one by one. At every scale of 4, 8, 16... words, positions are
selected by the hash of the words that follow: a position counts if the smallest hash in
its window is at one of the window's ends. Equal surroundings make equal choices, so two
neighbouring selected positions with equal contexts in a run lie exactly one period
apart. Each such pair proposes a period, and the run is extended both ways.

Stretches with a period of up to three words would fill these sets with positions. They
are found by comparing neighbours and left out of the sets.

Words are compared through names: equal stretches of 1, 2, 4... words have equal numbers,
and these come from the words themselves, not from hashes. So every result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from metafold.llm.text_arrays import mix
from metafold.llm.words import numbered_words, slices

#: Fewest words of a run, and fewest periods. Four periods are what the selected positions need.
WORDS, PERIODS = 6, 4
#: Periods that are found by comparing neighbours.
SHORT = (1, 2, 3)
NEVER = np.iinfo(np.int64).max


class Stretches:
    """Names of all stretches of 1, 2, 4... words, and how far two places agree."""

    def __init__(self, words: np.ndarray, ends: np.ndarray):
        lengths = np.diff(ends)
        place = np.arange(len(words))
        self.text = np.repeat(np.arange(len(lengths)), lengths)
        self.behind = np.append(place - ends[:-1][self.text], 0)
        self.left = np.append(ends[1:][self.text] - place, 0)
        self.names = [np.append(words, -1).astype(np.int32)]
        longest = int(lengths.max(initial=0))
        while (size := 1 << len(self.names)) <= longest:
            half, last = size // 2, self.names[-1]
            at = np.flatnonzero(self.left >= size)
            pairs = last[at].astype(np.int64) << 32 | last[at + half]
            names = np.full(len(last), -1, np.int32)
            names[at] = pd.factorize(pairs)[0]
            self.names.append(names)

    def ahead(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from ``a`` on equal those from ``b`` on, where b follows a in its text."""
        same = np.zeros(len(a), np.int64)
        for k in range(len(self.names) - 1, -1, -1):
            room = self.left[b] - same >= 1 << k
            same += (1 << k) * (room & (self.names[k][a + same] == self.names[k][b + same]))
        return same

    def back(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words just before ``a`` equal those just before ``b``."""
        same = np.zeros(len(a), np.int64)
        for k in range(len(self.names) - 1, -1, -1):
            size = 1 << k
            room = self.behind[a] - same >= size
            x, y = np.where(room, a - same - size, 0), np.where(room, b - same - size, 0)
            same += size * (room & (self.names[k][x] == self.names[k][y]))
        return same


def _window_least(values: np.ndarray, size: int) -> np.ndarray:
    """Least of ``size`` values from every place on, as far as there are so many."""
    reach = 1
    while reach * 2 <= size:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (size - reach)], values[size - reach :]) if reach < size else values


def _close_runs(known: Stretches, period: int) -> np.ndarray:
    """How many words from every place on equal the word ``period`` later."""
    words, places = known.names[0][:-1], np.arange(len(known.text))
    same = np.zeros(len(words), bool)
    same[: -period or None] = words[:-period] == words[period:]
    same &= known.left[:-1] > period
    following = np.where(same, len(words), places)
    return np.minimum.accumulate(following[::-1])[::-1] - places


def _proposals(known: Stretches, close: list[np.ndarray], scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods from ``scale`` up to twice that, as selected positions propose them."""
    lengths = known.behind[:-1] + known.left[:-1]
    at = np.flatnonzero(lengths >= PERIODS * scale)
    level = scale.bit_length() - 1
    if not len(at):
        return at, at
    name = known.names[level][at]
    value = (mix(name) >> np.uint64(1)).astype(np.int64)
    value[name < 0] = NEVER
    for period, run in zip(SHORT, close, strict=True):
        if period * 3 <= scale:
            value[run[at] >= scale - period] = NEVER
    least = _window_least(value, scale + 1)
    ends = np.minimum(value[: len(least)], value[scale : scale + len(least)])
    chosen = at[: len(least)][(ends == least) & (least < NEVER) & (known.left[at[: len(least)]] >= 2 * scale)]
    context = known.names[level + 1][chosen]
    order = np.argsort(context, kind="stable")
    first, second = chosen[order[:-1]], chosen[order[1:]]
    period = second - first
    fits = (np.diff(context[order]) == 0) & (known.text[first] == known.text[second]) & (period >= scale) & (period < 2 * scale)
    return first[fits], period[fits]


def find_runs(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, start in the text, length and smallest period of all runs, by text, start and period."""
    known = Stretches(words, ends)
    close = [_close_runs(known, period) for period in SHORT]
    found = []
    for period, run in zip(SHORT, close, strict=True):
        start = np.flatnonzero((run > 0) & np.r_[True, run[:-1] == 0][: len(run)])
        found.append((start, start + run[start] + period, np.full(len(start), period)))
    scale = SHORT[-1] + 1
    while PERIODS * scale <= int(known.left.max()):
        place, period = _proposals(known, close, scale)
        start = place - known.back(place, place + period)
        found.append((start, place + period + known.ahead(place, place + period), period))
        scale *= 2
    start, end, period = (np.concatenate(x) for x in zip(*found, strict=True))
    long = np.flatnonzero(end - start >= np.maximum(WORDS, PERIODS * period))
    # A multiple of a period has the same run; the smallest one stays.
    long = long[np.lexsort((period[long], end[long], start[long]))]
    start, end, period = start[long], end[long], period[long]
    new = np.ones(len(long), bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, start))
    start, end, period = start[order], end[order], period[order]
    return known.text[start], known.behind[start], end - start, period


def collapse_runs(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, runs and what is left of every text with one period of each run.

    ``runs`` has start (a word's number, from 0), length and period, all in words, by
    start and period: every stretch of at least six words and four periods. ``collapsed``
    has the words that no run repeats, joined by blanks. A null text has no words. Other
    columns of ``docs`` are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            words, ends, distinct = numbered_words(rows.column("text"))
            text, start, length, period = find_runs(words, ends)
            gone = np.zeros(len(words) + 1, np.int64)
            np.add.at(gone, ends[text] + start + period, 1)
            np.add.at(gone, ends[text] + start + length, -1)
            kept = np.cumsum(gone)[:-1] == 0
            left = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(kept)])[ends], pa.int32()), distinct.take(pa.array(words[kept])))
            found = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], ["start", "length", "period"])
            own = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(ends))), pa.int32()), found)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(np.diff(ends)), own, pc.binary_join(left, " ")], ["doc_id", "n_words", "runs", "collapsed"]
            )

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    )
