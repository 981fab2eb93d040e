"""Toxicity scores from character n-grams, so that unseen misspellings still count.

A passage of a few words is the bag of the 3- to 5-character pieces of its words, word
edges included. Every piece has an embedding (by hash), a passage is the average of its
pieces' embeddings, and a softmax over that average scores it. A misspelt word shares
most of its pieces with the known one. A text scores as its most toxic passage, so a few
words count as much in a long text as in a short one.

Embeddings and softmax are trained jointly. As labels belong to texts, not passages,
training uses one passage of each text: the one whose pieces occur most in toxic texts
against clean ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metafold.llm.staging import documents, stored
from metafold.llm.text_arrays import SPACE, Hasher, character_classes, chunks, codes_of

SIZES = (3, 4, 5)
BITS = 17
WIDTH = 8
PASSAGE_WORDS = 6
#: Most labelled texts of each class that training reads; they are picked by a hash of their id.
TRAINING_ROWS = 5_000
#: Characters of text that are scored at a time, which bounds a task's memory.
SCORED_CHARS = 500_000
#: Gradient steps of 32 passages each, however many texts are labelled.
STEPS = 1_500
#: A passage's average is multiplied by this, so that embeddings stay small.
GAIN = 10.0
RATE = 0.1


def pieces(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed pieces of all texts, the passage each is in, and the first passage of every text."""
    # A blank before each text and one at the end mark the edges of its first and last word.
    codes, offsets = codes_of([" " + t.lower() for t in texts] + [" "])
    space = character_classes()[codes] == SPACE
    codes = np.where(space, 32, codes)
    word = np.zeros(len(codes), np.int64)
    np.cumsum(space[:-1] & ~space[1:], out=word[:-1])
    word[-1:] = word[-2:-1]
    ahead = np.concatenate([[0], word])[offsets]
    passages = np.maximum(1, -(-np.diff(ahead) // PASSAGE_WORDS))
    first = np.concatenate([[0], np.cumsum(passages)])[:-1]
    text = np.repeat(np.arange(len(texts) + 1), np.diff(offsets))
    passage = first[text] + np.maximum(word - 1 - ahead[text], 0) // PASSAGE_WORDS
    hashes, buckets, places = Hasher(codes), [], []
    for size in SIZES:
        start = np.arange(max(0, len(codes) - size + 1))
        inner = np.zeros(len(start), bool)
        for k in range(1, size - 1):
            inner |= space[k : k + len(start)]
        start = start[~inner]
        buckets.append((hashes.spans(start, start + size) >> np.uint64(64 - BITS)).astype(np.int64))
        places.append(passage[start])
    return np.concatenate(buckets), np.concatenate(places), first


@dataclass
class ToxicityModel:
    """The trained softmax, folded into one weight per hashed piece."""

    weights: np.ndarray
    intercept: float

    def passage_scores(self, bucket: np.ndarray, passage: np.ndarray, count: int) -> np.ndarray:
        total = np.bincount(passage, self.weights[bucket], count)
        return total / np.maximum(np.bincount(passage, minlength=count), 1)

    def score(self, texts: list[str]) -> np.ndarray:
        """Scores from 0 to 1; a text without any piece gets the intercept's."""
        if not texts:
            return np.zeros(0)
        bucket, passage, first = pieces(texts)
        most = np.maximum.reduceat(self.passage_scores(bucket, passage, first[-1] + 1), first)[:-1]
        return 1 / (1 + np.exp(-np.clip(self.intercept + most, -30, 30)))

    def worst_passages(self, texts: list[str]) -> list[np.ndarray]:
        """The pieces of each text's most toxic passage."""
        bucket, passage, first = pieces(texts)
        scores = self.passage_scores(bucket, passage, first[-1] + 1)
        text = np.repeat(np.arange(len(first)), np.diff(np.append(first, first[-1] + 1)))
        order = np.lexsort((-scores, text))
        picked = order[first[:-1]]
        rank = np.full(first[-1] + 1, -1)
        rank[picked] = np.arange(len(picked))
        place = rank[passage]
        own = np.argsort(place, kind="stable")[np.count_nonzero(place < 0) :]
        return np.split(bucket[own], np.searchsorted(place[own], np.arange(1, len(picked))))


def fit(bags: list[tuple[int, np.ndarray]], prior: float, seed: int = 7) -> ToxicityModel:
    """Train on (label, pieces) of passages; ``prior`` is the true share of label 1.

    Plain gradient steps: a piece moves as far as its texts agree on it, so the many
    pieces that are seen once stay near zero.
    """
    random = np.random.default_rng(seed)
    embed = random.normal(0, 0.01, (1 << BITS, WIDTH)).astype(np.float32)
    out = random.normal(0, 0.3, (WIDTH, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    bags = [(label, own) for label, own in bags if len(own)]
    labels, sizes = np.array([b[0] for b in bags]), np.array([len(b[1]) for b in bags])
    # Both classes weigh the same while training; the true share then moves the intercept.
    weight = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9)).astype(np.float32)
    epochs = max(1, round(STEPS * 32 / len(bags)))
    for epoch in range(epochs):
        rate = RATE * (1 - epoch / epochs)
        for some in np.array_split(random.permutation(len(bags)), max(1, len(bags) // 32)):
            bucket, own = np.concatenate([bags[i][1] for i in some]), sizes[some]
            share = np.repeat(GAIN / own, own).astype(np.float32)[:, None]
            mean = np.add.reduceat(embed[bucket] * share, np.cumsum(own) - own)
            logits = mean @ out + bias
            soft = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = soft / soft.sum(axis=1, keepdims=True)
            error[np.arange(len(some)), labels[some]] -= 1
            error *= weight[some][:, None]
            to_piece = np.repeat(error @ out.T, own, axis=0) * share
            rows, place = np.unique(bucket, return_inverse=True)
            slope = np.stack([np.bincount(place, to_piece[:, k], len(rows)) for k in range(WIDTH)], axis=1)
            embed[rows] -= (rate * slope).astype(np.float32)
            out -= rate / 32 * mean.T @ error
            bias -= rate / 32 * error.sum(axis=0)
    odds = np.log(max(prior, 1e-6) / max(1 - prior, 1e-6))
    return ToxicityModel((GAIN * embed @ (out[:, 1] - out[:, 0])).astype(np.float32), float(bias[1] - bias[0] + odds))


def first_weights(counts: np.ndarray) -> ToxicityModel:
    """Log-odds of every piece from its number of clean and toxic texts."""
    share = (counts + 0.5) / (counts.sum(axis=1, keepdims=True) + 1)
    return ToxicityModel(np.log(share[1] / share[0]).astype(np.float32), 0.0)


def _text_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many clean and toxic texts of this task have each piece."""
    counts = np.zeros((2, 1 << BITS), np.int64)
    for rows, texts in chunks(batches, chars=SCORED_CHARS):
        bucket, passage, first = pieces(texts)
        text = np.searchsorted(first, passage, "right") - 1
        keys = np.unique(text << BITS | bucket)
        labels = np.append(np.asarray(rows.column("label")), 0)[keys >> BITS]
        for label in (0, 1):
            counts[label] += np.bincount(keys[labels == label] & ((1 << BITS) - 1), minlength=1 << BITS)
    label, bucket = np.nonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (label, bucket, counts[label, bucket])], ["label", "bucket", "texts"])


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, label 0 or 1) and the whole texts of ``docs``.

    At most ``rows`` texts of each class are read, picked by a hash of doc_id; rows with
    a null label or id are left out, and the class shares come from all labels. The
    caller gets one passage of each text and one number per hashed piece at a time.
    Without labels of both classes every score is 0.
    """
    nothing = ToxicityModel(np.zeros(1 << BITS, np.float32), -30.0)
    labels = labels.where("doc_id is not null and label in (0, 1)").select("doc_id", F.col("label").cast("int").alias("label"))
    counts = {r.label: r["count"] for r in labels.groupBy("label").count().collect()}
    if len(counts) < 2:
        return nothing
    picked = [labels.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows) for k in (0, 1)]
    # At most 2 * rows ids and labels are broadcast.
    sample = docs.select("doc_id", "text").join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")
    sample = stored(sample.select("label", "text"), "toxicity-sample")
    table = np.zeros((2, 1 << BITS))
    found = sample.mapInArrow(_text_counts, "label long, bucket long, texts long").groupBy("label", "bucket").sum("texts").toArrow()
    table[np.asarray(found[0]), np.asarray(found[1])] = np.asarray(found[2])
    odds = first_weights(table)

    def worst(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches, chars=SCORED_CHARS):
            own = pa.array([x.astype(np.int32) for x in odds.worst_passages(texts)], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("label"), own], ["label", "pieces"])

    found = sample.mapInArrow(worst, "label int, pieces array<int>").toArrow()
    bags = list(zip(found["label"].to_pylist(), map(np.array, found["pieces"].to_pylist()), strict=True))
    if len({label for label, own in bags if len(own)}) < 2:
        return nothing
    return fit(bags, counts[1] / sum(counts.values()))


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score of every document; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in chunks(batches, chars=SCORED_CHARS):
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(model.score(texts))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in chunks(batches, chars=SCORED_CHARS):
            yield rows.filter(pa.array(model.score(texts) < threshold))

    return docs.mapInArrow(run, docs.schema)


def held_out() -> F.Column:
    """True for the fifth of the documents that training never sees."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def train_on_labels(docs: DataFrame, spark: SparkSession, root: str) -> ToxicityModel:
    labels = spark.read.parquet(f"{root}/labels.parquet")
    return train(docs, labels.where(~held_out()).select("doc_id", F.col("toxic").alias("label")))


def toxicity_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Score, held-out mark and decision for every document."""
    docs = documents(spark, root)
    scored = score_documents(docs, train_on_labels(docs, spark, root))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
