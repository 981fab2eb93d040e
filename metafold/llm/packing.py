"""Packing of tokenised documents into training sequences of several lengths.

Documents are routed by their length to context sizes (tiers). Whole windows of the
longest tier are cut off long documents. The rest is packed longest first: a piece opens
a window of its own tier, and shorter pieces fill the gap, the largest one that fits
first. When none fits, the shortest one is cut, so windows are full. Only the last
window of a block of documents can need padding.

Blocks are packed inside the task that tokenises them, so no token is ever shuffled and
the result does not depend on how many documents a source has. Sequences of a block are
dealt to step groups of about equal size and attention cost.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from metafold.llm.byte_pairs import tokenizer_file, word_encoder
from metafold.llm.staging import documents
from metafold.llm.text_arrays import chunks

TIERS = (512, 1024, 2048)
END_ID = 1
STEP_TOKENS = 65_536
BLOCK_CHARS = 4_000_000

Piece = tuple[int, int, int]  # document, start, length


def pack(lengths: Sequence[int], tiers: Sequence[int] = TIERS) -> list[tuple[int, list[Piece]]]:
    """Sequences (tier, pieces) that hold every token of documents of these lengths once."""
    longest, sequences = tiers[-1], []
    pool: list[tuple[int, int, int]] = []  # length, document, start: the tails, shortest first
    for doc, length in enumerate(lengths):
        whole = length - length % longest
        sequences += [(longest, [(doc, at, longest)]) for at in range(0, whole, longest)]
        if length > whole:
            pool.append((length - whole, doc, whole))
    pool.sort()
    while pool:
        length, doc, start = pool.pop()
        tier = next(t for t in tiers if length <= t)
        pieces, gap = [(doc, start, length)], tier - length
        while gap and pool:
            fits = bisect_right(pool, (gap, float("inf"), 0))
            length, doc, start = pool.pop(max(fits - 1, 0))
            if length > gap:
                insort(pool, (length - gap, doc, start + gap))
                length = gap
            pieces.append((doc, start, length))
            gap -= length
        sequences.append((tier if not gap else longest, pieces))
    return sequences


def step_groups(sequences: list[tuple[int, list[Piece]]], step_tokens: int) -> list[int]:
    """A group for every sequence: groups get as many windows of each tier, give or take one."""
    groups = max(1, round(sum(tier for tier, _ in sequences) / step_tokens))
    order = sorted(range(len(sequences)), key=lambda i: -sequences[i][0])
    out = [0] * len(sequences)
    for rank, i in enumerate(order):
        turn, place = divmod(rank, groups)
        out[i] = place if turn % 2 == 0 else groups - 1 - place
    return out


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    tiers: Sequence[int] = TIERS,
    step_tokens: int = STEP_TOKENS,
    keep_ids: bool = True,
) -> DataFrame:
    """One row per piece of a document in a packed sequence.

    Columns: doc_id, start and length (the piece in its document's ids), ids_crc32,
    doc_tokens (with the end id), sequence_id, offset (the piece in its sequence), tier
    (the sequence's context size), step_group, and with ``keep_ids`` the ids. A null or
    empty text is its end id alone. Other columns of ``docs`` are left out.
    """
    tiers = tuple(sorted(tiers))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        # Numbers of a task start at its partition's own range, so a retry gives the same.
        sequence_id = step = TaskContext.get().partitionId() << 36
        for rows, texts in chunks(batches, chars=BLOCK_CHARS):
            ids, at = encoder.encode(texts)
            own = [np.append(ids[a:b], END_ID).astype("<u4") for a, b in zip(at[:-1], at[1:], strict=True)]
            sequences = pack([len(x) for x in own], tiers)
            groups = step_groups(sequences, step_tokens)
            out = []
            for (tier, pieces), group in zip(sequences, groups, strict=True):
                offset = 0
                for doc, start, length in pieces:
                    part = own[doc][start : start + length]
                    out.append((doc, start, length, zlib.crc32(part.tobytes()), len(own[doc]), sequence_id, offset, tier, step + group, part))
                    offset += length
                sequence_id += 1
            step += max(groups, default=-1) + 1
            doc, *numbers, parts = zip(*out, strict=True)
            columns = [rows.column("doc_id").take(pa.array(doc)), *(pa.array(x, pa.int64()) for x in numbers)]
            if keep_ids:
                ends = np.concatenate([[0], np.cumsum(numbers[1])])
                columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(parts).astype(np.int32))))
            yield pa.RecordBatch.from_arrays(columns, names)

    numbers = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "tier", "step_group"]
    names = ["doc_id", *numbers, *["ids"] * keep_ids]
    schema = ", ".join([f"doc_id {dict(docs.dtypes)['doc_id']}", *(f"{n} bigint" for n in numbers), *["ids array<int>"] * keep_ids])
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def packed_sequences_job(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    return pack_documents(documents(spark, root), tokenizer_file("word_bpe_49k.json"), keep_ids=False)
