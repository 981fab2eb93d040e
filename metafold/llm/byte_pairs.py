"""Byte-pair encoding as array operations over many words at once.

The words of a batch are split with array operations, equal words are encoded once, and
the distinct ones are sorted into padded matrices by length. In every round each row
merges its leftmost pair of the lowest rank. Pair ranks come from a hash table; rows
with nothing left to merge leave the matrix. Very long words (runs without a break)
would need as many rounds as they have symbols over their whole width, so they merge
the same pairs in the same order with a heap.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import heapq
import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from metafold.llm.text_arrays import (
    LETTER,
    NUMBER,
    OTHER,
    SPACE,
    character_classes,
    chunks,
    codes_of,
    ragged,
)

NONE = np.iinfo(np.int32).max
LONG_WORD = 256


class PairTable:
    """Rank and merged symbol of a pair of symbols, by open hashing."""

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray, merged: np.ndarray):
        keys = (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)
        self.bits = int(len(keys) * 4).bit_length()
        self.keys = np.full(1 << self.bits, np.uint64(0xFFFFFFFFFFFFFFFF))
        self.rank = np.full(1 << self.bits, NONE, np.int32)
        self.merged = np.zeros(1 << self.bits, np.int32)
        self.probes, waiting = 0, np.arange(len(keys))
        while len(waiting):
            slot = self._slot(keys[waiting], self.probes)
            free = self.keys[slot] == np.uint64(0xFFFFFFFFFFFFFFFF)
            _, first = np.unique(np.where(free, slot, -1 - np.arange(len(slot))), return_index=True)
            taken = first[free[first]]
            self.keys[slot[taken]] = keys[waiting[taken]]
            self.rank[slot[taken]] = rank[waiting[taken]]
            self.merged[slot[taken]] = merged[waiting[taken]]
            waiting = np.delete(waiting, taken)
            self.probes += 1

    def _slot(self, keys: np.ndarray, probe: int) -> np.ndarray:
        home = (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)
        return ((home + np.uint64(probe)) & np.uint64((1 << self.bits) - 1)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank (NONE if the pair never merges) and merged symbol. Symbols below 0 are padding."""
        shape = left.shape
        keys = ((left.astype(np.int64) << 32) | (right.astype(np.int64) & 0xFFFFFFFF)).astype(np.uint64).ravel()
        slot = self._slot(keys, 0)
        rank, merged = self.rank[slot], self.merged[slot]
        missed = np.flatnonzero((self.keys[slot] != keys) & (rank != NONE))
        rank[missed] = NONE
        for probe in range(1, self.probes):
            if not len(missed):
                break
            slot = self._slot(keys[missed], probe)
            hit = self.keys[slot] == keys[missed]
            rank[missed[hit]], merged[missed[hit]] = self.rank[slot[hit]], self.merged[slot[hit]]
            missed = missed[~hit & (self.rank[slot] != NONE)]
        return rank.reshape(shape), merged.reshape(shape)


def merge_matrix(symbols: np.ndarray, pairs: PairTable) -> np.ndarray:
    """Fully merged rows of a matrix padded with -1 on the right."""
    out, rows = symbols.copy(), np.arange(len(symbols))
    live = symbols
    rank, merged = pairs.find(live[:, :-1], live[:, 1:])
    columns = np.arange(symbols.shape[1] - 1)
    while len(live):
        at = rank.argmin(axis=1)
        each = np.arange(len(live))
        going = rank[each, at] != NONE
        if not going.all():
            out[rows[~going]] = -1
            out[rows[~going], : live.shape[1]] = live[~going]
            live, rank, merged, rows, at = live[going], rank[going], merged[going], rows[going], at[going]
            if not len(live):
                break
            width = max(2, int((live >= 0).sum(axis=1).max()))
            live, rank, merged, columns = live[:, :width], rank[:, : width - 1], merged[:, : width - 1], np.arange(width - 1)
            each = np.arange(len(live))
        new, after = merged[each, at], columns >= at[:, None]
        shifted = np.full_like(live, -1)
        shifted[:, :-1] = np.where(after, live[:, 1:], live[:, :-1])
        shifted[each, at] = new
        moved = np.full_like(rank, NONE)
        moved[:, :-1] = np.where(after[:, :-1], rank[:, 1:], rank[:, :-1])
        codes = np.zeros_like(merged)
        codes[:, :-1] = np.where(after[:, :-1], merged[:, 1:], merged[:, :-1])
        live, rank, merged = shifted, moved, codes
        # Only the pairs on both sides of the new symbol have changed.
        left = np.flatnonzero(at > 0)
        rank[left, at[left] - 1], merged[left, at[left] - 1] = pairs.find(live[left, at[left] - 1], live[left, at[left]])
        right = np.flatnonzero(at < live.shape[1] - 1)
        rank[right, at[right]], merged[right, at[right]] = pairs.find(live[right, at[right]], live[right, at[right] + 1])
    return out


def merge_long(symbols: np.ndarray, pairs: PairTable) -> np.ndarray:
    """The same merges for one long row: a heap of (rank, position) over a linked list."""
    symbol = symbols.tolist()
    n = len(symbol)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    known: dict[tuple[int, int], tuple[int, int]] = {}

    def find(a: int, b: int) -> tuple[int, int]:
        if (a, b) not in known:
            rank, merged = pairs.find(np.array([a]), np.array([b]))
            known[a, b] = int(rank[0]), int(merged[0])
        return known[a, b]

    heap = [(r, i, symbol[i], symbol[i + 1]) for i in range(n - 1) if (r := find(symbol[i], symbol[i + 1])[0]) != NONE]
    heapq.heapify(heap)
    while heap:
        _, i, a, b = heapq.heappop(heap)
        j = after[i]
        if symbol[i] != a or j >= n or symbol[j] != b:
            continue
        symbol[i], symbol[j] = find(a, b)[1], -1
        after[i] = after[j]
        if after[j] < n:
            before[after[j]] = i
        for k in (before[i], i):
            if k >= 0 and after[k] < n and (r := find(symbol[k], symbol[after[k]])[0]) != NONE:
                heapq.heappush(heap, (r, k, symbol[k], symbol[after[k]]))
    return np.array([s for s in symbol if s >= 0], np.int32)


def merge_words(symbols: np.ndarray, lengths: np.ndarray, pairs: PairTable) -> tuple[np.ndarray, np.ndarray]:
    """Merged symbols of all words in a row, and how many each word has."""
    starts = np.cumsum(lengths) - lengths
    sizes = np.zeros(len(lengths), np.int64)
    parts: list[tuple[np.ndarray, np.ndarray]] = []
    lower = 0
    for width in (1, 2, 3, 4, 6, 8, 11, 16, 24, 32, 64, 128, LONG_WORD):
        rows = np.flatnonzero((lengths > lower) & (lengths <= width))
        lower = width
        for some in np.array_split(rows, 1 + len(rows) * width // 2_000_000) if len(rows) else []:
            matrix = np.full((len(some), max(width, 2)), -1, np.int32)
            filled = np.arange(matrix.shape[1]) < lengths[some][:, None]
            matrix[filled] = symbols[ragged(starts[some], lengths[some])]
            matrix = merge_matrix(matrix, pairs)
            sizes[some] = (matrix >= 0).sum(axis=1)
            parts.append((some, matrix[matrix >= 0]))
    for row in np.flatnonzero(lengths > LONG_WORD):
        merged = merge_long(symbols[starts[row] : starts[row] + lengths[row]], pairs)
        sizes[row] = len(merged)
        parts.append((np.array([row]), merged))
    out = np.zeros(sizes.sum(), np.int32)
    begins = np.cumsum(sizes) - sizes
    for some, merged in parts:
        out[ragged(begins[some], sizes[some])] = merged
    return out, sizes


def split_starts(codes: np.ndarray, offsets: np.ndarray, spaces: bool, digits_apart: bool) -> np.ndarray:
    """Where a new token word starts.

    Words are runs of letters, of numbers (or single ones with ``digits_apart``) or of
    other characters; a contraction such as 's or 're that begins such a run is a word.
    With ``spaces``, a single blank before a word belongs to it, and the rest of a run of
    white space is a word of its own.
    """
    n = len(codes)
    kind = np.full(n + 1, 9, np.uint8)
    kind[:-1] = character_classes()[codes]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    start = edge.copy()
    start[1:] |= kind[1:] != kind[:-1]
    if digits_apart:
        start |= kind == NUMBER
    # The contraction rule looks at the apostrophe's run, so it comes before blanks move.
    point = np.concatenate([codes, np.zeros(3, codes.dtype)])
    quote = np.flatnonzero(start[:-1] & (codes == ord("'")))
    if spaces:
        quote = quote[(quote == 0) | edge[quote] | (point[quote - 1] != 32)]
    for text in ("s", "t", "re", "ve", "m", "ll", "d"):
        size = len(text)
        fits = quote[quote + size < n + 1]
        for k, c in enumerate(text, 1):
            fits = fits[(point[fits + k] == ord(c)) & ~edge[fits + k]]
        start[fits + 1] = False
        start[fits + size + 1] = True
        if size > 1:
            quote = np.setdiff1d(quote, fits, assume_unique=True)
    if spaces:
        # The last character of a run of white space before a word: a blank joins the
        # word, any other one is a word of its own.
        last = np.flatnonzero((kind[:-1] == SPACE) & start[1:] & ~edge[1:])
        start[last] = True
        start[last[codes[last] == 32] + 1] = False
    return np.flatnonzero(start[:-1])


class ByteEncoder:
    """Encodes texts by a rank file: one base64 token and its rank in each line."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            tokens = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines) if a}
        self.single = np.array([tokens[bytes([i])] for i in range(256)], np.int32)
        found = [
            (tokens[t[:i]], tokens[t[i:]], rank)
            for t, rank in tokens.items()
            for i in range(1, len(t))
            if t[:i] in tokens and t[i:] in tokens
        ]
        left, right, rank = np.array(found, np.int64).T
        self.pairs = PairTable(left, right, rank, rank)
        by_rank = sorted(tokens.items(), key=lambda x: x[1])
        size = by_rank[-1][1] + 1
        self.token_sizes = np.zeros(size, np.int64)
        self.token_sizes[[r for _, r in by_rank]] = [len(t) for t, _ in by_rank]
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes
        self.token_bytes = np.frombuffer(b"".join(t for t, _ in by_rank), np.uint8)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the offsets of the texts in them."""
        codes, offsets = codes_of(texts)
        starts = split_starts(codes, offsets, spaces=True, digits_apart=False)
        return encode_words(codes, offsets, starts, None, lambda data, lengths: self.single[data], self.pairs)

    def decode(self, ids: np.ndarray) -> bytes:
        return self.token_bytes[ragged(self.token_starts[ids], self.token_sizes[ids])].tobytes()


class WordEncoder:
    """Encodes texts by a tokenizer file whose words end in a marked symbol.

    Texts are composed (NFC) and lower-cased, white space only separates words.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        # Printable stand-ins of the 256 bytes in such files: printable characters stand
        # for themselves, the others for the code points from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        stand_in = {b: chr(b) for b in plain} | {
            b: chr(256 + i) for i, b in enumerate(x for x in range(256) if x not in set(plain))
        }
        self.inner = np.array([vocab[stand_in[b]] for b in range(256)], np.int32)
        self.final = np.array([vocab[stand_in[b] + end] for b in range(256)], np.int32)
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left, right, merged = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in merges], np.int64).T
        self.pairs = PairTable(left, right, np.arange(len(merges)), merged)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the offsets of the texts in them."""
        import unicodedata

        # One final-sigma rule apart, lower() works character by character.
        plain = [unicodedata.normalize("NFC", t).replace("Σ", "σ").lower() for t in texts]
        codes, offsets = codes_of(plain)
        starts = split_starts(codes, offsets, spaces=False, digits_apart=True)
        word = character_classes()[codes[starts]] != SPACE
        return encode_words(codes, offsets, starts, word, self._symbols, self.pairs)

    def _symbols(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        symbols = self.inner[data]
        last = np.cumsum(lengths) - 1
        symbols[last] = self.final[data[last]]
        return symbols


def distinct_words(codes: np.ndarray, starts: np.ndarray, kept: np.ndarray | None = None) -> tuple[np.ndarray, pa.Array]:
    """Which distinct word every word is, and the distinct ones. A word ends where the next starts.

    With ``kept``, only the marked words count. Words are told apart by their text.
    """
    bytes_ahead = np.zeros(len(codes) + 1, np.int64)
    np.cumsum(1 + (codes > 0x7F) + (codes > 0x7FF).astype(np.int8) + (codes > 0xFFFF), out=bytes_ahead[1:])
    edges = bytes_ahead[np.append(starts, len(codes))].astype(np.int32)
    data = codes.tobytes().decode("utf-32-le").encode()
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(edges), pa.py_buffer(data))
    found = (words if kept is None else words.filter(pa.array(kept))).dictionary_encode()
    return found.indices.to_numpy(), found.dictionary


def word_bytes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all words in a row, and the length of each."""
    lengths = pc.binary_length(words).to_numpy().astype(np.int64)
    return np.frombuffer(words.buffers()[2] or b"", np.uint8)[: lengths.sum()], lengths


def encode_words(
    codes: np.ndarray,
    offsets: np.ndarray,
    starts: np.ndarray,
    kept: np.ndarray | None,
    symbols_of: Callable[[np.ndarray, np.ndarray], np.ndarray],
    pairs: PairTable,
) -> tuple[np.ndarray, np.ndarray]:
    """Encode every distinct word once and put the ids in the order of the texts."""
    which, distinct = distinct_words(codes, starts, kept)
    if not len(which):
        return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
    data, lengths = word_bytes(distinct)
    merged, sizes = merge_words(symbols_of(data, lengths), lengths, pairs)
    return in_text_order(merged, sizes, which, np.searchsorted(starts if kept is None else starts[kept], offsets))


def in_text_order(ids: np.ndarray, sizes: np.ndarray, which: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words from those of the distinct ones, and the texts' offsets; ``at`` has each text's first word."""
    begins = np.cumsum(sizes) - sizes
    return ids[ragged(begins[which], sizes[which])], np.concatenate([[0], np.cumsum(sizes[which])])[at]


@functools.cache
def byte_encoder(path: str) -> ByteEncoder:
    return ByteEncoder(path)


@functools.cache
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A file of the tokenizer folder, which TOKENIZER_DIR names unless given."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_documents(docs: DataFrame, ranks: str, keep_ids: bool = True) -> DataFrame:
    """doc_id, n_tokens, ids (array), ids_sha256 and decoded_sha256 of every text.

    ``ranks`` is a rank file that every executor can open. A null text counts as empty
    and has no ids; other columns of ``docs`` are left out. ``decoded_sha256`` is over
    the bytes that the ids decode to, and so equals the hash of the text. Without
    ``keep_ids`` the ids stay in the task.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(ranks)
        for rows, texts in chunks(batches):
            ids, at = encoder.encode(texts)
            own = [ids[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]
            columns = [rows.column("doc_id"), pa.array(np.diff(at), pa.int64())]
            if keep_ids:
                columns.append(pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids, pa.int32())))
            columns.append(pa.array([hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in own]))
            columns.append(pa.array([hashlib.sha256(encoder.decode(x)).hexdigest() for x in own]))
            yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "n_tokens", *["ids"] * keep_ids, "ids_sha256", "decoded_sha256"]
    kinds = dict(docs.dtypes)
    schema = f"doc_id {kinds['doc_id']}, n_tokens bigint, {'ids array<int>, ' * keep_ids}ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def byte_pair_round_trip_job(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and the hashes of ids and decoded bytes of every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return encode_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"), keep_ids=False)
