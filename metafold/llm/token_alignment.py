"""Alignment of two tokenizers' tokens over the same bytes.

Every text is encoded twice: by byte-level ranks (A) and by a sentence-piece model (B). A
token is an interval of bytes. All intervals of a batch, sorted by start, fall into
groups: a new group begins where a start reaches the largest end so far. Within a group,
tokens whose intervals overlap are linked. How often two ids are linked in the whole
corpus tells which token of A stands for a token of B.

The encoded texts are stored once, as encoding costs most. The counts of id pairs are
hash arrays, which the last step maps into memory.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from metafold.llm.byte_pairs import byte_encoder, distinct_words, in_text_order, tokenizer_file
from metafold.llm.hash_arrays import SHARES, Counter, build, hashed
from metafold.llm.staging import documents, stored
from metafold.llm.text_arrays import chunks, codes_of, ragged
from metafold.llm.words import slices

#: Texts are encoded and tokens aligned in batches of so many, which bounds a task's memory.
BATCH_BYTES, BATCH_TOKENS = 500_000, 100_000
#: A bucket of the pair counts has at most a 64th of all pairs of ids.
BUCKET_BITS = 6
#: Different pairs that a task counts before it sends them.
SENT_PAIRS = 500_000


class PieceEncoder:
    """Encodes texts by a sentence-piece model and knows the bytes of its pieces."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(self.model.get_piece_size())
        pieces = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i in ids for p in [self.model.id_to_piece(i)]]
        self.sizes = np.array([len(p) for p in pieces], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(pieces), np.uint8)
        self.blank = self.model.piece_to_id("▁")
        self.by_word = not any(b" " in p.lstrip(b" ") for p in pieces)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each with a blank before it, and the offsets of the texts in them."""
        codes, offsets = codes_of([f" {t}" for t in texts])
        # No piece goes on over a blank after another character, so each word is encoded once.
        blank = np.append(codes == 32, True)
        starts = np.ones(len(codes), bool)
        starts[1:] = blank[1:-1] & ~blank[:-2] if self.by_word else False
        starts[offsets[:-1]] = True
        starts = np.flatnonzero(starts)
        which, distinct = distinct_words(codes, starts)
        # The model puts the first blank there itself, but not before nothing.
        found = [x or [self.blank] for x in self.model.encode([w[1:] for w in distinct.to_pylist()], num_threads=1)]
        sizes = np.array([len(x) for x in found], np.int64)
        ids = np.fromiter(chain.from_iterable(found), np.int32, sizes.sum())
        return in_text_order(ids, sizes, which, np.searchsorted(starts, offsets))

    def decode(self, ids: np.ndarray) -> np.ndarray:
        return self.data[ragged(self.starts[ids], self.sizes[ids])]


@functools.cache
def piece_encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


@dataclass
class Alignment:
    """Tokens of a batch of texts: ``side`` 0 for A and 1 for B, in the order of their groups."""

    side: np.ndarray
    ids: np.ndarray
    #: Number of the token's group; groups are numbered through the batch.
    group: np.ndarray
    #: Linked tokens, as places in the arrays above.
    link_a: np.ndarray
    link_b: np.ndarray


def align(ids: tuple[np.ndarray, np.ndarray], starts: tuple[np.ndarray, np.ndarray], ends: tuple[np.ndarray, np.ndarray]) -> Alignment:
    """Group and link the tokens of A and B, each given by its bytes from start to end."""
    side = np.repeat([0, 1], [len(ids[0]), len(ids[1])])
    start, end = np.concatenate(starts), np.concatenate(ends)
    order = np.lexsort((side, start))
    reach = np.maximum.accumulate(end[order])
    new = np.ones(len(order), bool)
    new[1:] = start[order][1:] >= reach[:-1]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(new) - 1
    # B's tokens from the first that ends behind an A token's start to the last that starts before its end.
    low = np.searchsorted(ends[1], starts[0], "right")
    count = np.searchsorted(starts[1], ends[0], "left") - low
    by_group = np.lexsort((side, group))
    place = np.empty(len(order), np.int64)
    place[by_group] = np.arange(len(order))
    return Alignment(
        side[by_group],
        np.concatenate(ids)[by_group],
        group[by_group],
        place[: len(ids[0])][np.repeat(np.arange(len(ids[0])), count)],
        place[len(ids[0]) :][ragged(low, count)],
    )


def _id_type(ranks: str, pieces: str) -> np.dtype:
    """The smallest type that holds the ids of both tokenizers."""
    return np.min_scalar_type(max(len(byte_encoder(ranks).token_sizes), len(piece_encoder(pieces).sizes)) - 1)


def _packed(ids: np.ndarray, offsets: np.ndarray, kind: np.dtype) -> pa.Array:
    """Every text's ids as bytes, which take a fraction of the memory that lists take on their way."""
    buffers = [None, pa.py_buffer((offsets * kind.itemsize).astype(np.int32)), pa.py_buffer(ids.astype(kind))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _unpacked(column: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """All ids in a row, and how many each text has."""
    _, offsets, data = column.buffers()
    edges = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8)[edges[0] : edges[-1]].view(kind).astype(np.int64), np.diff(edges) // kind.itemsize


def _batches(batches: Iterator[pa.RecordBatch], kind: np.dtype) -> Iterator[tuple[pa.Array, list[np.ndarray], list[np.ndarray]]]:
    """Document ids, the two tokenizers' ids, and how many each document has, for some rows at a time."""
    for batch in batches:
        for own in slices([batch], "a_ids", BATCH_TOKENS * kind.itemsize):
            ids, sizes = zip(*(_unpacked(own.column(n), kind) for n in ("a_ids", "b_ids")), strict=True)
            yield own.column("doc_id"), list(ids), list(sizes)


def encode_twice(docs: DataFrame, ranks: str, pieces: str) -> DataFrame:
    """doc_id, a_ids and b_ids (packed) of every text with a blank before it.

    B's model puts that blank there itself. Both are empty for a null or empty text
    and for one that B's pieces don't spell byte by byte.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b, kind = byte_encoder(ranks), piece_encoder(pieces), _id_type(ranks, pieces)
        for rows, texts in chunks(batches, chars=BATCH_BYTES):
            raw = [f" {t}".encode() for t in texts]
            (b_ids, b_at), sizes = b.encode(texts), np.array([len(r) for r in raw])
            ends = np.concatenate([[0], np.cumsum(b.sizes[b_ids])])[b_at]
            spelt = np.array([bool(t) for t in texts]) & (np.diff(ends) == sizes)
            own = b.decode(b_ids)
            for i in np.flatnonzero(spelt):
                spelt[i] = own[ends[i] : ends[i + 1]].tobytes() == raw[i]
            a_ids, a_at = a.encode([f" {t}" if s else "" for t, s in zip(texts, spelt, strict=True)])
            b_sizes = np.diff(b_at)
            b_ids, b_at = b_ids[np.repeat(spelt, b_sizes)], np.concatenate([[0], np.cumsum(b_sizes * spelt)])
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), _packed(a_ids, a_at, kind), _packed(b_ids, b_at, kind)], ["doc_id", "a_ids", "b_ids"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, a_ids binary, b_ids binary")


def align_documents(docs: DataFrame, ranks: str, pieces: str, keep_tokens: bool = True) -> DataFrame:
    """How the tokens of two tokenizers match in every text.

    Columns: doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links whose pair of
    ids is the most frequent one for its B id, ties included), count_sum (the corpus-wide
    counts of all links' pairs) and groups_sha256: the digest of the groups written as
    ``a1,a2|b1;a3|b2,b3``, empty without tokens. With ``keep_tokens`` also a_ids, b_ids,
    and a_groups and b_groups, each token's group in its text. Texts that are null, empty
    or not spelt byte by byte have no tokens. Other columns of ``docs`` are left out.
    """
    encoded = stored(encode_twice(docs, ranks, pieces), "encoded-twice")

    def matched(ids: list[np.ndarray]) -> Alignment:
        sizes = byte_encoder(ranks).token_sizes[ids[0]], piece_encoder(pieces).sizes[ids[1]]
        ends = tuple(np.cumsum(s) for s in sizes)
        return align(tuple(ids), tuple(e - s for e, s in zip(ends, sizes, strict=True)), ends)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(BUCKET_BITS, SENT_PAIRS)
        for _, ids, _ in _batches(batches, _id_type(ranks, pieces)):
            found = matched(ids)
            linked = [found.ids[found.link_b], found.ids[found.link_a]]
            yield from counter.add(hashed(linked), linked, [np.ones(len(linked[0]), np.int64)])
        yield from counter.rest()

    def highest(ids: list[np.ndarray], values: list[np.ndarray]) -> tuple[list[int], list[pa.RecordBatch]]:
        most = np.zeros(len(piece_encoder(pieces).sizes), np.int64)
        np.maximum.at(most, ids[0], values[0])
        return most.tolist(), []

    counts, most_by_bucket, _ = build(encoded.mapInArrow(pairs, SHARES), BUCKET_BITS, 2, ["count"], highest)
    # One number per B id and bucket came back.
    most = most_by_bucket.max(axis=0) if len(most_by_bucket) else np.zeros(0, np.int64)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written = np.array([f"{i}{sign}" for i in range(max(len(byte_encoder(ranks).token_sizes), len(piece_encoder(pieces).sizes))) for sign in (",", "|", ";")], object)
        for doc, ids, sizes in _batches(batches, _id_type(ranks, pieces)):
            found = matched(ids)
            text = np.repeat(np.arange(len(doc)), sizes[0] + sizes[1])  # groups keep the texts' order
            last = np.ones(len(text), bool)
            last[:-1] = (found.group[1:] != found.group[:-1]) | (found.side[1:] != found.side[:-1])
            parts = written[found.ids * 3 + last * (1 + found.side)].tolist()
            ends = np.concatenate([[0], np.cumsum(sizes[0] + sizes[1])])
            digests = [hashlib.sha256("".join(parts[a:b])[:-1].encode()).hexdigest() if b > a else "" for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
            a, b = found.ids[found.link_a], found.ids[found.link_b]
            _, (count,) = counts.find(hashed([b, a]))
            owner = text[found.link_a]
            first = np.ones(len(text), bool)
            first[1:] = found.group[1:] != found.group[:-1]
            groups = np.bincount(text[first], minlength=len(doc))
            sums = np.concatenate([[0], np.cumsum(count)])
            links = np.bincount(owner, minlength=len(doc))
            at = np.concatenate([[0], np.cumsum(links)])
            numbers = [sizes[0], sizes[1], groups, links, np.bincount(owner[count == most[b]], minlength=len(doc)), sums[at[1:]] - sums[at[:-1]]]
            columns = [doc, *(pa.array(x.astype(np.int64)) for x in numbers), pa.array(digests, pa.string())]
            if keep_tokens:
                before = np.cumsum(groups) - groups
                own = found.group - before[text]
                for values in (found.ids, own):
                    for side in (0, 1):
                        at = pa.array(np.concatenate([[0], np.cumsum(sizes[side])]), pa.int32())
                        columns.append(pa.ListArray.from_arrays(at, pa.array(values[found.side == side], pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    schema = ", ".join([f"doc_id {dict(docs.dtypes)['doc_id']}", *(f"{n} bigint" for n in names[1:-1]), "groups_sha256 string"])
    if keep_tokens:
        tokens = ["a_ids", "b_ids", "a_groups", "b_groups"]
        names, schema = names + tokens, ", ".join([schema, *(f"{n} array<int>" for n in tokens)])
    return encoded.mapInArrow(summarise, schema)


def token_alignment_job(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two public tokenizers match in every document."""
    return align_documents(documents(spark, root), tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model"), keep_tokens=False)
