"""Near-duplicate documents by consistent weighted sampling of their shingles.

A document is a bag of five-word shingles, weighted by how often it has them (TF) and
how few documents do (IDF). Improved consistent weighted sampling draws a shingle from
each bag so that two bags draw the same one with a chance equal to their weighted
Jaccard similarity. Draws are combined into bands; documents that agree on a band are
compared on their whole bags.

- IDF is damped to lie between 1 and 1 + IDF_SPREAD. Undamped, the shared text of a
  large group of copies would weigh next to nothing and its members would look unlike.
- Document frequencies are counted by hash in a table of fixed size over all documents.
- Equal bags are one candidate, however many copies there are.
- Within a band's group, documents are first compared with the most typical one only.
  Links between those that match it are implied. Documents left out take turns: one of
  each group is compared with the closest member of every part of it, which mostly links
  the rest of a large group in a few rounds. After that, every document is compared with
  all members of its groups that it isn't linked with yet, however they are linked among
  themselves. So two similar documents that agree on a band always end up together.
- Only texts that agree with others on a band are compared. They are stored by doc_id once,
  so that a comparison moves one text of a pair to the other.
- Before whole bags are compared, total weights and all draws must allow a match.
- In large groups, so must the shingles that each of the two has in common with any other
  document there. Edited copies have some of their own, so most of them needn't be compared.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metafold.llm.components import connected_components
from metafold.llm.staging import documents, stored
from metafold.llm.text_arrays import Hasher, chunks, codes_of, mix, word_spans
from metafold.session import new_run_folder

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BANDS, BAND_ROWS = 12, 4
IDF_SPREAD = 0.25
#: Standard deviations by which the draws of two documents may disagree more than expected
#: at the threshold. Less than one similar pair in 100,000 disagrees more.
DRAW_MARGIN = 5
#: Shingles are dealt by hash into this many parts to limit what two documents can share.
SHARED_PARTS = 32
#: In groups of up to this many documents, pairs are too few for that to pay.
LARGE_GROUP = 50
SLOT_BITS = 18
POOL_BITS = 14


def bags(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles (48-bit hashes) of each text, their counts, and the texts' offsets.

    Words are lower-cased runs of non-space characters. A text of fewer than five words
    is one shingle of all its words; a text without words has none.
    """
    codes, offsets = codes_of([t.lower() for t in texts])
    start, end, text = word_spans(codes, offsets)
    word = mix(Hasher(codes).spans(start, end))
    first = np.searchsorted(text, np.arange(len(texts) + 1))
    place, last = np.arange(len(word)), first[text + 1] if len(word) else first[:0]
    total = np.zeros(len(word), np.uint64)
    for k in range(SHINGLE_WORDS):
        inside = place + k < last
        total[inside] = total[inside] * np.uint64(0x9E3779B97F4A7C15) + word[place[inside] + k]
    whole = (place + SHINGLE_WORDS <= last) | (place == first[text])
    keys = text[whole].astype(np.uint64) << np.uint64(48) | mix(total[whole]) >> np.uint64(16)
    keys, counts = np.unique(keys, return_counts=True)
    at = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(48))
    return keys & np.uint64((1 << 48) - 1), counts, at


def slot_of(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(48 - SLOT_BITS)).astype(np.int64)


def shingle_weights(docs: DataFrame) -> np.ndarray:
    """The IDF factor of every slot, from all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(1 << SLOT_BITS, np.int64)
        for _, texts in chunks(batches):
            shingles, _, _ = bags(texts)
            found += np.bincount(slot_of(shingles), minlength=len(found))
        slot = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(found[slot])], ["slot", "docs"])

    rows = max(2, docs.count())
    found = docs.select("text").mapInArrow(count, "slot long, docs long").groupBy("slot").sum("docs").toArrow()
    share = np.full(1 << SLOT_BITS, 1 / rows)
    share[np.asarray(found[0])] = np.minimum(1, np.asarray(found[1]) / rows)
    return (1 + IDF_SPREAD * np.log(share) / np.log(1 / rows)).astype(np.float32)


@functools.cache
def _pool() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random r ~ Gamma(2, 1), ln c with c ~ Gamma(2, 1), and b ~ Uniform(0, 1)."""
    random = np.random.default_rng(11)
    size = 1 << POOL_BITS
    return tuple(
        x.astype(np.float32) for x in (random.gamma(2, 1, size), np.log(random.gamma(2, 1, size)), random.random(size))
    )


def samples(shingles: np.ndarray, weights: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One row of hashed draws per bag; no bag may be empty."""
    r, log_c, b = _pool()
    log_weight, sizes, starts = np.log(weights).astype(np.float32), np.diff(at), at[:-1]
    found = np.zeros((len(starts), BANDS * BAND_ROWS), np.uint64)
    for draw in range(BANDS * BAND_ROWS):
        own = mix(np.array([draw + 1]))[0] | np.uint64(1)
        pick = ((shingles * own) >> np.uint64(64 - POOL_BITS)).astype(np.int64)
        step, shift = r[pick], b[pick]
        level = np.floor(log_weight / step + shift)
        value = log_c[pick] - step * (level - shift + 1)
        least = np.flatnonzero(value == np.repeat(np.minimum.reduceat(value, starts), sizes))
        drawn = least[np.searchsorted(least, starts)]
        found[:, draw] = mix(shingles[drawn] ^ (level[drawn].astype(np.int64).astype(np.uint64) << np.uint64(48)))
    return found


def bands_of(drawn: np.ndarray) -> np.ndarray:
    """The band keys of every row of draws."""
    keys = np.zeros((len(drawn), BANDS), np.uint64)
    for draw in range(BANDS * BAND_ROWS):
        band = draw // BAND_ROWS
        keys[:, band] = mix(keys[:, band] * np.uint64(31) + drawn[:, draw] + np.uint64(band))
    return keys


def band_keys(shingles: np.ndarray, weights: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One row of band keys per bag; no bag may be empty."""
    return bands_of(samples(shingles, weights, at))


def sketches(drawn: np.ndarray) -> np.ndarray:
    """Eight bits of every draw, packed into 64-bit numbers."""
    return np.ascontiguousarray((drawn >> np.uint64(56)).astype(np.uint8)).view(np.int64)


def _distance(a: str, b: str) -> Column:
    """Bits in which two sketches differ: about four for every draw that does."""
    words = range(BANDS * BAND_ROWS // 8)
    return functools.reduce(Column.__add__, (F.bit_count(F.col(f"{a}.sketch")[k].bitwiseXOR(F.col(f"{b}.sketch")[k])) for k in words))


def _may_match(a: str, b: str, threshold: float) -> Column:
    """Whether total weights and draws let two bags reach the threshold."""
    apart, draws = 1 - threshold, BANDS * BAND_ROWS
    most = 4 * draws * apart + DRAW_MARGIN * (draws * apart * (16 * threshold + 2)) ** 0.5
    weights = F.col(f"{a}.weight"), F.col(f"{b}.weight")
    return (F.least(*weights) >= F.greatest(*weights) * (threshold - 1e-6)) & (_distance(a, b) <= most)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two bags (sorted shingles, weights)."""
    _, left, right = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    common = np.minimum(a[1][left], b[1][right]).sum()
    return float(common / (a[1].sum() + b[1].sum() - common))


def _signatures(docs: DataFrame, idf: np.ndarray) -> DataFrame:
    """doc_id, a 128-bit key of its bag, its total weight, band keys and sketch (none without words)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in chunks(batches):
            for low in range(0, len(texts), 1 << 15):  # a text's number has 16 bits in bags()
                some = texts[low : low + (1 << 15)]
                shingles, counts, at = bags(some)
                sums = [np.concatenate([[0], np.cumsum(mix(shingles + np.uint64(k)) * counts.astype(np.uint64))]).astype(np.uint64) for k in (1, 2)]
                full = np.flatnonzero(np.diff(at))
                weights, total = counts * idf[slot_of(shingles)], np.zeros(len(some))
                drawn = np.zeros((0, BANDS * BAND_ROWS), np.uint64)
                if len(full):
                    total[full] = np.add.reduceat(weights, at[full])
                    drawn = samples(shingles, weights, np.append(at[full], at[-1]))
                ends = np.concatenate([[0], np.cumsum(np.diff(at) > 0)])
                columns = [rows.column("doc_id").slice(low, len(some)), *(pa.array((s[at[1:]] - s[at[:-1]]).view(np.int64)) for s in sums)]
                lists = [
                    pa.ListArray.from_arrays(pa.array(ends * x.shape[1], pa.int32()), pa.array(x.ravel()))
                    for x in (bands_of(drawn).view(np.int64), sketches(drawn))
                ]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(total), *lists], ["doc_id", "bag", "bag2", "weight", "bands", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, bag long, bag2 long, weight double, bands array<long>, sketch array<long>")


def _verified(pairs: DataFrame, texts: DataFrame, idf: np.ndarray, threshold: float) -> DataFrame:
    """``pairs`` (a, b, ...) with similar: whether the whole bags reach the threshold."""

    def bag_list(some: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        shingles, counts, at = bags(some)
        weights = counts * idf[slot_of(shingles)]
        return [(shingles[i:j], weights[i:j]) for i, j in zip(at[:-1], at[1:], strict=True)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, left in chunks(batches, chars=500_000):
            right = rows.column("other").to_pylist()
            distinct = {t: i for i, t in enumerate(dict.fromkeys(right))}
            others = bag_list(list(distinct))
            found = [similarity(a, others[distinct[t]]) >= threshold for a, t in zip(bag_list(left), right, strict=True)]
            yield pa.RecordBatch.from_arrays([rows.column("a"), rows.column("b"), pa.array(found)], ["a", "b", "similar"])

    both = pairs.join(texts.select(F.col("doc_id").alias("a"), "text"), "a").join(
        texts.select(F.col("doc_id").alias("b"), F.col("text").alias("other")), "b"
    )
    return both.select("a", "b", "text", "other").mapInArrow(run, "a long, b long, similar boolean")


def _typical_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) of every document with the most typical one of each of its groups.

    That is the one whose groups are largest: the less a copy was edited, the more
    draws it shares with the others.
    """
    score = members.groupBy("a").agg(F.sum("size").alias("score"))
    typical = members.join(score, "a").groupBy("band").agg(F.max_by(F.struct("a", "weight", "sketch"), F.struct("score", "a")).alias("typical"))
    pairs = members.alias("x").join(typical.select("band", "typical.*").alias("y"), "band").where("x.a <> y.a").where(_may_match("x", "y", threshold))
    return pairs.select(F.least("x.a", "y.a").alias("a"), F.greatest("x.a", "y.a").alias("b")).distinct()


def _texts_by_id(docs: DataFrame, members: DataFrame) -> str:
    """Name of a table with the texts of all ``members``, bucketed by doc_id."""
    spark = docs.sparkSession
    name = f"near_duplicate_texts_{uuid.uuid4().hex[:12]}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.repartition(buckets, "doc_id").join(members.select(F.col("a").alias("doc_id")).distinct(), "doc_id", "left_semi")
    texts.write.bucketBy(buckets, "doc_id").sortBy("doc_id").option("path", f"{new_run_folder(spark, 'texts')}/{name}").saveAsTable(name)
    return name


def _with_shared_weights(members: DataFrame, texts: DataFrame, idf: np.ndarray) -> DataFrame:
    """``members`` with shared: the weights of the shingles that others have too, added up in parts.

    It is worked out among all members of large groups, and null for the rest.
    """
    large = members.groupBy("band").count().where(F.col("count") > LARGE_GROUP)
    ids = members.join(large, "band", "left_semi").select(F.col("a").alias("doc_id")).distinct()
    wanted = texts.join(ids, "doc_id", "left_semi")

    def list_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, some in chunks(batches):
            shingles, _, at = bags(some)
            owner = np.repeat(np.arange(len(some)), np.diff(at))
            yield pa.RecordBatch.from_arrays([pa.array(shingles.view(np.int64)), rows.column("doc_id").take(pa.array(owner))], ["shingle", "owner"])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, some in chunks(batches):
            shingles, counts, at = bags(some)
            weights, own = counts * idf[slot_of(shingles)], rows.column("own")
            found = np.zeros((len(some), SHARED_PARTS), np.float32)
            for i, (low, high) in enumerate(zip(at[:-1], at[1:], strict=True)):
                bag, weight = shingles[low:high].view(np.int64), weights[low:high]
                common = ~np.isin(bag, own[i].values.to_numpy(), assume_unique=True) if own[i].is_valid else np.ones(len(bag), bool)
                found[i] = np.bincount(bag[common] % SHARED_PARTS, weight[common], SHARED_PARTS)
            shared = pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1, dtype=np.int32) * SHARED_PARTS), pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), shared], ["a", "shared"])

    found = wanted.select("doc_id", "text").mapInArrow(list_shingles, "shingle long, owner long")
    single = found.groupBy("shingle").agg(F.count("*").alias("docs"), F.min("owner").alias("doc_id")).where("docs = 1")
    own = single.groupBy("doc_id").agg(F.collect_list("shingle").alias("own"))
    shared = wanted.join(own, "doc_id", "left").select("doc_id", "text", "own").mapInArrow(weigh, "a long, shared array<float>")
    return members.join(shared, "a", "left")


def _may_share(a: str, b: str, threshold: float) -> Column:
    """Whether two bags can have enough in common: in each part, no more than the smaller shared weight."""
    least = F.zip_with(f"{a}.shared", f"{b}.shared", lambda x, y: F.least(x, y))
    most = F.aggregate(least, F.lit(0.0), lambda total, part: total + part)
    needed = (F.col(f"{a}.weight") + F.col(f"{b}.weight")) * (threshold / (1 + threshold) - 1e-6)
    return F.coalesce(most >= needed, F.lit(True))


def _unlinked(members: DataFrame, compared: DataFrame) -> DataFrame:
    """Members of every band whose documents aren't all linked, with their component and the band's largest one."""
    labels = connected_components(compared.where("similar")).withColumnRenamed("node", "a")
    placed = members.join(labels, "a", "left").withColumn("component", F.coalesce("component", "a"))
    parts = placed.groupBy("band", "component").count().groupBy("band")
    mixed = parts.agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("parts")).where("parts > 1")
    return stored(placed.join(mixed, "band").drop("parts"), "unlinked")


def _unlinked_pairs(some: DataFrame, placed: DataFrame, compared: DataFrame, threshold: float, nearest: bool) -> DataFrame:
    """Pairs (a, b) of ``some`` of the ``placed`` with others of their band that aren't linked with them and weren't compared yet.

    With ``nearest``, a document meets only the closest member of each other component.
    """
    pairs = (
        some.alias("x")
        .join(placed.alias("y"), F.col("x.band") == F.col("y.band"))
        .where(F.col("x.component") != F.col("y.component"))
        .where(_may_match("x", "y", threshold) & _may_share("x", "y", threshold))
    )
    if nearest:
        pairs = pairs.groupBy(F.col("x.a").alias("one"), F.col("y.component")).agg(F.min(F.struct(_distance("x", "y").alias("bits"), F.col("y.a").alias("other"))).alias("best")).select("one", "best.other")
    else:
        pairs = pairs.select(F.col("x.a").alias("one"), F.col("y.a").alias("other"))
    pairs = pairs.select(F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b")).distinct()
    return stored(pairs.join(compared, ["a", "b"], "left_anti"), "pairs")


def _one_of_each(placed: DataFrame, turn: int) -> DataFrame:
    """One document of every band outside the band's largest component, another one each turn.

    Bands with the same documents mostly choose the same one.
    """
    chosen = F.min_by(F.struct("a", "weight", "sketch", "shared", "component"), F.struct(F.xxhash64("a", F.lit(turn)), "a"))
    return placed.where("component <> main").groupBy("band").agg(chosen.alias("one")).select("band", "one.*")


def near_duplicate_groups(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """doc_id and group_id of every document; group_id is the group's smallest doc_id.

    A null text counts as empty, and texts without words form one group. Other columns
    are left out.
    """
    docs = docs.select("doc_id", "text")
    idf = shingle_weights(docs)
    signed = stored(_signatures(docs, idf), "signatures")
    alike = signed.groupBy("bag", "bag2").agg(F.min("doc_id").alias("first"), F.first(F.struct("weight", "bands", "sketch")).alias("own"))
    firsts = stored(alike.select("bag", "bag2", "first", "own.*"), "distinct-bags")
    members = firsts.select(F.col("first").alias("a"), "weight", "sketch", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(members.join(shared, "band"), "band-members")
    spark = docs.sparkSession
    table = _texts_by_id(docs, members)

    def verified(pairs: DataFrame) -> DataFrame:
        return stored(_verified(pairs, spark.table(table), idf, threshold), "compared")

    compared = verified(stored(_typical_pairs(members, threshold), "pairs"))
    placed = stored(_with_shared_weights(_unlinked(members, compared), spark.table(table), idf), "unlinked-members")
    members = placed.drop("component", "main")  # the others are linked with all of their groups
    left, turn = placed.where("component <> main").count(), 0
    while left:
        turn += 1
        compared = compared.union(verified(_unlinked_pairs(_one_of_each(placed, turn), placed, compared, threshold, nearest=True)))
        placed, before = _unlinked(members, compared), left
        left = placed.where("component <> main").count()
        if left > before / 2:  # what is left is mostly unlike the rest of its groups
            break
    # Members of a group's largest component are partners for the others only. The closest
    # pairs link most of what belongs together, so that few are left for the last pass.
    for nearest in (True, False) if left else ():
        pairs = _unlinked_pairs(placed.where("component <> main"), placed, compared, threshold, nearest)
        if not pairs.isEmpty():
            compared = compared.union(verified(pairs))
            placed = _unlinked(members, compared) if nearest else placed
    spark.sql(f"DROP TABLE {table}")
    found = connected_components(compared.where("similar")).withColumnRenamed("node", "first")
    groups = firsts.select("bag", "bag2", "first").join(found, "first", "left").withColumn("first", F.coalesce("component", "first"))
    return signed.select("doc_id", "bag", "bag2").join(groups, ["bag", "bag2"]).select("doc_id", F.col("first").alias("group_id"))


def without_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The document with the smallest doc_id of every group, with all its columns."""
    kept = near_duplicate_groups(docs, threshold).where("doc_id = group_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one that stays."""
    groups = near_duplicate_groups(documents(spark, root))
    return groups.withColumn("kept", F.col("doc_id") == F.col("group_id"))
