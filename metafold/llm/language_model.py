"""An interpolated modified Kneser-Ney n-gram model, counted by Spark.

Training numbers the words by a vocabulary table, counts all n-grams of the highest order
and derives the lower orders from them: a shorter n-gram counts the different words seen
before it. Every order is a table of hash arrays (``hash_arrays``). A row has the n-gram's
count and, for the n-gram as a context, the sum and the numbers of followers with counts
of one, two and more. Workers map these files and score whole texts with them.

Tokens are the words of a text, A-Z in lower case, and one end mark, which also stands
before the first word. Nothing is pruned: the model grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metafold.llm.hash_arrays import SHARES, Counter, HashArrays, build, hashed
from metafold.llm.staging import documents
from metafold.llm.text_arrays import Hasher, mix
from metafold.llm.words import numbered_words, slices

ORDER = 2
#: Text whose n-grams one bucket gets, in bytes.
BUCKET_BYTES = 16_000_000
#: Discounts where a corpus is too small to estimate them.
FALLBACK = (0.5, 1.0, 1.5)
END_HASH = 0x9E3779B97F4A7C15
LONG_WORD = 256


def word_hashes(words: pa.Array) -> np.ndarray:
    """63-bit hashes of the distinct words, and at the end that of the end mark."""
    _, offsets, data = words.buffers()
    edges = np.frombuffer(offsets, np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
    lengths = np.diff(edges)
    hashes = np.full(len(words) + 1, END_HASH, np.uint64)
    if len(words):
        letters = np.frombuffer(data, np.uint8)[edges[0] : edges[-1]]
        hashes[:-1] = mix(Hasher(letters).spans(edges[:-1] - edges[0], edges[1:] - edges[0]) ^ mix(lengths))
    # Two long words can be made up to share such a sum of powers.
    for i in np.flatnonzero(lengths > LONG_WORD):
        hashes[i] = xxhash.xxh3_64_intdigest(words[i].as_py())
    return (hashes >> np.uint64(1)).astype(np.int64)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every token's place among the distinct ones, the offsets of the texts, and the distinct hashes."""
    numbers, ends, words = numbered_words(texts, lower=True)
    return np.insert(numbers, ends[1:], len(words)), ends + np.arange(len(ends)), word_hashes(words)


def grams(ids: np.ndarray, offsets: np.ndarray, order: int, end: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The ``order`` tokens up to every token, end marks before a text's first, and the texts' new offsets.

    The end marks before a text have n-grams as well.
    """
    pads = order - 1
    padded = np.insert(ids, np.repeat(offsets[:-1], pads), end)
    lead = np.full(pads, end, ids.dtype)
    own = np.concatenate([lead, padded])
    return [own[k : k + len(padded)] for k in range(order)], offsets + pads * np.arange(len(offsets))


@dataclass
class LanguageModel:
    """``levels[k]`` holds the n-grams of k + 1 words; ``discounts`` and ``roots`` belong to them."""

    order: int
    vocabulary: HashArrays
    levels: list[HashArrays]
    discounts: list[tuple[float, float, float]]
    #: Sum and numbers of counts of one, two and more of the single words.
    root: tuple[int, int, int, int]
    #: Training tokens.
    size: int

    @property
    def words(self) -> int:
        return int(self.vocabulary.sizes.sum())

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Per text: tokens, tokens seen in training, log10 probability by single words and by the model."""
        place, offsets, hashes = tokens(texts)
        found, (count,) = self.vocabulary.find(hashed([hashes]))
        ids = np.where(found < 0, self.words, found)
        columns, padded = grams(ids[place], offsets, self.order, int(ids[-1]))
        chance = np.full(len(columns[0]), 1 / (self.words + 1))
        context = [np.full(len(chance), x) for x in self.root]
        for level, (arrays, discounts) in enumerate(zip(self.levels, self.discounts, strict=True), 1):
            _, (seen, *own) = arrays.find(hashed(columns[self.order - level :]))
            total, *followers = context
            known = total > 0
            off = np.array([0, *discounts])[np.minimum(seen, 3)]
            freed = sum(d * n for d, n in zip(discounts, followers, strict=True))
            chance = np.where(known, (seen - off + freed * chance) / np.maximum(total, 1), chance)
            # The context of a token is the n-gram that ends just before it.
            context = [np.concatenate([x[:1], x[:-1]]) for x in own]
        real = np.ones(len(chance), bool)
        for k in range(self.order - 1):
            real[padded[:-1] + k] = False
        unigram = np.log10((count + 1) / (self.size + self.words + 1))[place]
        return {
            "n_tokens": np.diff(offsets),
            "n_known": np.add.reduceat((count > 0)[place], offsets[:-1], dtype=np.int64),
            "base_score": np.add.reduceat(unigram, offsets[:-1]),
            "score": np.add.reduceat(np.log10(chance[real]), offsets[:-1]),
        }


def discounts(counts: np.ndarray) -> tuple[float, float, float]:
    """Modified Kneser-Ney discounts from how many n-grams have a count of one, two, three and four."""
    one, two, three, four = (float(x) for x in counts)
    if min(one, two, three) > 0:
        y = one / (one + 2 * two)
        found = (1 - 2 * y * two / one, 2 - 3 * y * three / two, 3 - 4 * y * four / three)
        if all(0 < d <= k for k, d in enumerate(found, 1)):
            return found
    return FALLBACK


def _context_counts(count: np.ndarray) -> list[np.ndarray]:
    return [count, *((count == k).astype(np.int64) for k in (1, 2)), (count > 2).astype(np.int64)]


def train(docs: DataFrame, order: int = ORDER) -> LanguageModel:
    """Learn from the column ``text`` of all ``docs``. The driver gets a few totals per bucket."""
    texts = docs.select("text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = int(size // BUCKET_BYTES).bit_length()

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(bits)
        for rows in slices(batches):
            place, _, hashes = tokens(rows.column("text"))
            distinct, counts = np.unique(place, return_counts=True)
            yield from counter.add(hashed([hashes[distinct]]), [hashes[distinct]], [counts])
        yield from counter.rest()

    vocabulary, totals, _ = build(texts.mapInArrow(words, SHARES), bits, 1, ["count"], lambda ids, values: ([int(values[0].sum())], []))

    def highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(bits)
        for rows in slices(batches):
            place, offsets, hashes = tokens(rows.column("text"))
            ids, _ = vocabulary.find(hashed([hashes]))
            columns, padded = grams(ids[place], offsets, order, int(ids[-1]))
            real = np.ones(len(columns[0]), bool)
            for k in range(order - 1):
                real[padded[:-1] + k] = False
            columns = [x[real] for x in columns]
            yield from counter.add(hashed(columns), columns, [np.ones(len(columns[0]), np.int64)])
        yield from counter.rest()

    sent, levels, found, root = texts.mapInArrow(highest, SHARES), [], [], np.zeros(4, np.int64)
    for level in range(order, 0, -1):

        def finish(ids: list[np.ndarray], values: list[np.ndarray], level: int = level) -> tuple[list[int], list[pa.RecordBatch]]:
            """Totals of this order, and what its n-grams add to the order below."""
            seen = values[0] > 0
            count, ids = values[0][seen], [x[seen] for x in ids]
            totals = [int((count == k).sum()) for k in (1, 2, 3, 4)] + [int(x.sum()) for x in _context_counts(count)]
            if level == 1:
                return totals, []
            none, counter = np.zeros(len(count), np.int64), Counter(bits)
            further = list(counter.add(hashed(ids[1:]), ids[1:], [none + 1, none, none, none, none]))
            further += counter.add(hashed(ids[:-1]), ids[:-1], [none, *_context_counts(count)])
            return totals, [*further, *counter.rest()]

        names = ["count"] if level == order else ["count", "total", "ones", "twos", "more"]
        arrays, by_bucket, sent = build(sent, bits, level, names, finish)
        sums = by_bucket.sum(axis=0) if len(by_bucket) else np.zeros(8, np.int64)
        levels.insert(0, arrays)
        found.insert(0, discounts(sums[:4]))
        root = sums[4:]
    return LanguageModel(order, vocabulary, levels, found, tuple(int(x) for x in root), int(totals.sum()))


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score, score and perplexity of every text.

    Scores are log10 probabilities of the whole text: ``base_score`` from single words
    alone (one added to every count), ``score`` from the model. A null text counts as
    empty and has its end mark only. Other columns of ``docs`` are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            scores = model.score(rows.column("text"))
            scores["perplexity"] = 10 ** np.minimum(-scores["score"] / scores["n_tokens"], 300)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *map(pa.array, scores.values())], ["doc_id", *scores])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_tokens bigint, n_known bigint, base_score double, score double, perplexity double"
    )


def held_out() -> F.Column:
    """True for the seventh of the documents that training never sees."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2


def document_likelihoods_job(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is by a model of the documents that aren't held out."""
    docs = documents(spark, root)
    model = train(docs.where(~held_out()))
    return score_documents(docs, model).select("*", held_out().alias("held_out"), F.lit(model.size).alias("train_tokens"))
