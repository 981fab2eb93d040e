"""Near-duplicate lines across documents by an exact set-similarity join.

A line is the set of its words. Two lines match if the Jaccard similarity of their sets
reaches the threshold, and a line goes when an earlier one (by doc_id, then position)
matches it. The join finds every such pair without comparing all lines:

- Words of a line are ordered by rarity. Lines that match share a word among their first
  few (prefix filter), so lines meet only on those, the rarest ones.
- Lines of too different sizes can't match (length filter), nor can those with too few
  words left after the shared one (positional filter).
- Sets whose sketches differ in too many bits can't match either (``parity_sketch``).
- What is left is verified on the words themselves, as different words can have one hash.

Equal lines are joined as one, so a line that is everywhere costs one row. Variants of
one line all match each other; most are first settled against a single earlier variant,
so that they don't meet in pairs. Everything here is DataFrame operations.

Texts are large and lines that match are few, so texts are read again rather than moved:
only lines of likely pairs and documents that lose a line are shuffled, picked out by a
bitmap of fixed size (``marks``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metafold.llm.staging import documents, stored

THRESHOLD = 0.8
#: Word frequencies are counted by hash in a table of this fixed size. It only sets the
#: order of words, so words that share a place make the join slower, never wrong.
RARITY_SLOTS = 1 << 16
#: Lines with more words than this have a sketch of 128 bits, as 64 would tell little.
LONG_LINE = 80
#: Bits of a bitmap of ids, in blocks of 4 KB. Ids that share a bit cost time, never a result.
MARK_BITS = 1 << 26
BLOCK_BITS = 1 << 15


def plain_words(line: Column) -> Column:
    """The distinct lower-cased words of a line."""
    return F.array_distinct(F.array_remove(F.split(F.lower(line), r"\s+"), ""))


def words(line: Column) -> Column:
    """A 32-bit hash of every distinct word of a line; different words may share one."""
    return F.transform(plain_words(line), lambda w: F.hash(w))


def parity_sketch(words: Column) -> Column:
    """64 bits, each of which tells whether an odd number of the words fall on it.

    The sketches of two sets differ in at most as many bits as the sets do in words.
    """
    one = F.lit(1).cast("long")
    return F.aggregate(words, F.lit(0).cast("long"), lambda bits, w: bits.bitwiseXOR(F.call_function("shiftleft", one, w)))


def half_sketch(words: Column) -> Column:
    """The sketch of about half of a long line's words, null for other lines.

    What it leaves of the whole sketch is that of the other half, so the two make 128 bits.
    """
    return F.when(F.size(words) > LONG_LINE, parity_sketch(F.filter(words, lambda w: w.bitwiseAND(64) == 0)))


def profile(words: Column) -> list[Column]:
    """size, sketch and half: what ``may_match`` compares.

    The first two are never null, or joins would work them out once more to check that.
    """
    size = F.coalesce(F.size(words), F.lit(0))
    sketch = F.coalesce(parity_sketch(words), F.lit(0).cast("long"))
    return [size.alias("size"), sketch.alias("sketch"), half_sketch(words).alias("half")]


def may_match(a: str, b: str, threshold: float) -> Column:
    """Whether sizes and sketches let two sets reach the threshold."""
    sizes = F.col(f"{a}.size") + F.col(f"{b}.size")
    whole = F.col(f"{a}.sketch").bitwiseXOR(F.col(f"{b}.sketch"))
    half = F.col(f"{a}.half").bitwiseXOR(F.col(f"{b}.half"))
    apart = F.coalesce(F.bit_count(half) + F.bit_count(whole.bitwiseXOR(half)), F.bit_count(whole))
    return (F.least(f"{a}.size", f"{b}.size") >= F.greatest(f"{a}.size", f"{b}.size") * threshold - 1e-9) & (
        apart <= sizes * ((1 - threshold) / (1 + threshold)) + 1e-9
    )


def marks(ids: DataFrame) -> DataFrame:
    """A bitmap of the hashed values of the only column of ``ids``, one row a block."""
    bit = F.pmod(F.xxhash64(ids.columns[0]), F.lit(MARK_BITS))
    return ids.select(bit.alias("bit")).groupBy(F.floor(F.col("bit") / BLOCK_BITS).alias("block")).agg(
        F.bitmap_construct_agg(F.col("bit") % BLOCK_BITS).alias("bits")
    )


def split_by_marks(rows: DataFrame, column: str, marked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``column`` may be among the marked values, and those where it surely isn't."""
    bit = F.pmod(F.xxhash64(column), F.lit(MARK_BITS))
    at = bit % BLOCK_BITS
    byte = F.conv(F.hex(F.substring("bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    both = rows.join(F.broadcast(marked), F.floor(bit / BLOCK_BITS) == F.col("block"), "left")
    return both.where(found).select(rows.columns), both.where(~found).select(rows.columns)


def split_lines(docs: DataFrame) -> DataFrame:
    """doc_id, position and text of every line; a null text is one empty line."""
    return docs.select("doc_id", F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("position", "line"))


def worded_lines(docs: DataFrame) -> DataFrame:
    """line_id (equal for equal lines), doc_id, position and text of every line with words."""
    return split_lines(docs).where(r"line rlike '\\S'").select(F.xxhash64("line").alias("line_id"), "doc_id", "position", "line")


def first_lines(lines: DataFrame) -> DataFrame:
    """line_id, first (doc_id and position of the earliest copy) and number of copies of every different line."""
    return lines.groupBy("line_id").agg(F.min(F.struct("doc_id", "position")).alias("first"), F.count("*").alias("copies"))


def rarity_table(lines: DataFrame) -> Column:
    """How often a word occurs in the lines, by the word's hash, as one constant array."""
    found = lines.select(F.explode_outer(F.split(F.lower("line"), r"\s+")).alias("word")).where("word <> ''")
    slots = found.groupBy(F.pmod(F.hash("word"), F.lit(RARITY_SLOTS)).alias("slot")).count()
    counts = [0] * RARITY_SLOTS
    for row in slots.collect():
        counts[row.slot] = min(row["count"], (1 << 31) - 1)
    return F.split(F.lit(",".join(map(str, counts))), ",").cast("array<bigint>")


def verified(pairs: DataFrame, lines: DataFrame, threshold: float) -> DataFrame:
    """line_id of the later line of every pair (line_id, other_id) that matches."""
    pairs = stored(pairs, "line-pairs")
    ids = pairs.select("line_id").union(pairs.select("other_id"))
    likely, _ = split_by_marks(lines, "line_id", marks(ids))
    texts = likely.groupBy("line_id").agg(F.min(F.struct("doc_id", "position")).alias("first"), F.first("line").alias("line"))
    both = pairs.join(texts, "line_id").join(texts.toDF("other_id", "other_first", "other"), "other_id")
    # Held in an array of one pair, each line is split into words only once.
    sets = F.array(F.struct(plain_words(F.col("line")).alias("a"), plain_words(F.col("other")).alias("b")))
    return (
        both.where(F.exists(sets, lambda s: F.size(F.array_intersect(s.a, s.b)) / F.size(F.array_union(s.a, s.b)) >= threshold - 1e-9))
        .select(F.when(F.col("first") > F.col("other_first"), F.col("line_id")).otherwise(F.col("other_id")).alias("line_id"))
        .distinct()
    )


def settled_variants(lines: DataFrame, threshold: float) -> DataFrame:
    """line_id of lines that match the earliest line with the same two smallest or two largest word hashes.

    Similar sets mostly agree on these. What is missed here is left to the join.
    """
    sets = lines.select("line_id", "doc_id", "position", F.sort_array(words(F.col("line"))).alias("words"))
    keys = sets.select(
        "line_id",
        "doc_id",
        "position",
        *profile(F.col("words")),
        F.explode(F.array(F.xxhash64(F.slice("words", 1, 2)), F.xxhash64(F.slice(F.reverse("words"), 1, 2)))).alias("key"),
    ).repartition("key")
    leaders = keys.groupBy("key").agg(F.min(F.struct("doc_id", "position", "line_id", "size", "sketch", "half")).alias("leader")).select("key", "leader.*")
    later = F.struct("a.doc_id", "a.position") > F.struct("b.doc_id", "b.position")
    pairs = keys.alias("a").join(leaders.alias("b"), "key").where(later & (F.col("a.line_id") != F.col("b.line_id"))).where(may_match("a", "b", threshold))
    return verified(pairs.select("a.line_id", F.col("b.line_id").alias("other_id")).distinct(), lines, threshold)


def matched_lines(lines: DataFrame, firsts: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """line_id of every one of the ``worded_lines`` that an earlier, different one matches."""
    rarity = rarity_table(lines)
    settled = stored(settled_variants(lines, threshold), "settled-lines")

    def prefixes(lines: DataFrame) -> DataFrame:
        sets = lines.select("line_id", words(F.col("line")).alias("words"))
        ordered = F.sort_array(
            F.transform("words", lambda w: F.shiftleft(F.get(rarity, F.pmod(w, F.lit(RARITY_SLOTS))), 32) + w.cast("long") + (1 << 31))
        )
        size = F.size("words")
        # The smallest overlap that reaches the threshold leaves this many words in front.
        prefix = size - F.ceil(size * threshold - 1e-9).cast("int") + 1
        front = F.transform(F.slice(ordered, 1, prefix), lambda w: (w.bitwiseAND(F.lit((1 << 32) - 1)) - F.lit(1 << 31)).cast("int"))
        return sets.select("line_id", *profile(F.col("words")), front.alias("front"))

    # Only lines with copies have to be brought together, and settled ones to be told apart.
    special = firsts.where("copies > 1").select("line_id").union(settled)
    again, once = split_by_marks(lines, "line_id", marks(special))
    again = prefixes(again).groupBy("line_id").agg(*(F.first(c).alias(c) for c in ("size", "sketch", "half", "front")))
    again = again.withColumns({c: F.coalesce(c, F.lit(0)) for c in ("size", "sketch")})
    again = again.join(settled.withColumn("settled", F.lit(True)), "line_id", "left").withColumn("open", F.col("settled").isNull()).drop("settled")
    heads = prefixes(once).withColumn("open", F.lit(True)).unionByName(again)
    # No line is without words. The plain posexplode would work out every front twice, to check that.
    heads = heads.select("line_id", "sketch", "half", "size", "open", F.posexplode_outer("front").alias("at", "word"))
    a, b = heads.alias("a"), heads.alias("b")
    left = F.least(F.col("a.size") - F.col("a.at"), F.col("b.size") - F.col("b.at"))
    needed = (F.col("a.size") + F.col("b.size")) * (threshold / (1 + threshold)) - 1e-9
    pairs = (
        a.join(b, F.col("a.word") == F.col("b.word"))
        .where(F.col("a.line_id") < F.col("b.line_id"))
        .where(F.col("a.open") | F.col("b.open"))
        .where((left >= needed) & may_match("a", "b", threshold))
        .select(F.col("a.line_id").alias("line_id"), F.col("b.line_id").alias("other_id"))
        .distinct()
    )
    return settled.union(verified(pairs, lines, threshold))


def remaining_lines(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """doc_id and position of every line with words that no earlier line equals or matches.

    An earlier line counts even if it goes itself.
    """
    lines = worded_lines(docs)
    firsts = stored(first_lines(lines), "first-lines")
    return firsts.join(matched_lines(lines, firsts, threshold), "line_id", "left_anti").select("first.*")


def repeated_lines(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """doc_id and position of every line that an earlier line matches; lines without words never do."""
    lines = worded_lines(docs).select("doc_id", "position")
    return lines.join(remaining_lines(docs, threshold), ["doc_id", "position"], "left_anti")


def without_repeated_lines(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the lines that an earlier line matches; every document stays.

    Documents keep their other columns, and n_chars follows the text if it is there.
    Texts that lose no line, null ones too, stay as they are. doc_id must be unique.
    """
    stay = remaining_lines(docs, threshold).groupBy(F.col("doc_id").alias("of")).agg(F.sort_array(F.collect_list("position")).alias("stay"))
    stay = stored(stay, "remaining-lines")
    worded = F.size(F.filter(F.split("text", "\n"), lambda x: x.rlike(r"\S")))
    counts = docs.where("text is not null").select(F.col("doc_id").alias("id"), worded.alias("worded"))
    fewer = counts.join(stay, F.col("id").eqNullSafe(F.col("of")), "left").where(F.coalesce(F.size("stay"), F.lit(0)) < F.col("worded"))
    shorter, whole = split_by_marks(docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("id")), "id", marks(fewer.select("id")))
    # One byte a line, 1 if it stays, so that a line finds its own at once in any long text.
    gap = F.transform("stay", lambda x, i: F.concat(F.repeat(F.lit("0"), x - F.coalesce(F.get("stay", i - 1), F.lit(-1)) - 1), F.lit("1")))
    stay = stay.select("of", F.array_join(gap, "").cast("binary").alias("flags"))
    out = shorter.join(stay, F.col("id").eqNullSafe(F.col("of")), "left")
    kept = F.array_join(F.filter(F.split("row.text", "\n"), lambda x, i: (F.substring("flags", i + 1, F.lit(1)) == F.lit(b"1")) | ~x.rlike(r"\S")), "\n")
    out = out.select("row", kept.alias("kept"))
    columns = {n: F.col(f"row.`{n}`") for n in docs.columns}
    if "n_chars" in columns:
        kind = docs.schema["n_chars"].dataType
        same = F.col("kept").eqNullSafe(F.col("row.text"))
        columns["n_chars"] = F.when(same, columns["n_chars"]).otherwise(F.char_length("kept")).cast(kind)
    columns["text"] = F.col("kept")
    return out.select(*(c.alias(n) for n, c in columns.items())).union(whole.select("row.*"))


def line_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents without lines that nearly repeat an earlier one."""
    return without_repeated_lines(documents(spark, root))
