"""Document fingerprints that add up: a homomorphic hash of a text's paragraphs.

A fingerprint is a vector of sums over the text's paragraphs, each sum modulo a power of
two. The order of paragraphs doesn't matter, and a paragraph can be added to or taken
from a fingerprint without the text (``combine``). It has two parts:

- checks: 40-bit hashes of whole paragraphs, summed modulo 2**40. Equal checks mean the
  same paragraphs.
- lanes: every word starts a run of up to three words of its paragraph, so an edit only
  changes the runs around it. A run's hash picks one lane and whether the run adds one to
  it or takes one off. Two texts' lanes differ by about as much as their runs do, which
  gives a likeness without comparing texts.

Everything here is DataFrame operations. A document's runs are summed where they are
read, so only one row per document is shuffled after that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHECKS = 4
CHECK_MASK = (1 << 40) - 1
#: Lanes are summed in groups, so that a run touches few sums and a text few rows.
LANE_GROUPS, GROUP_LANES = 16, 8
LANE_MASK = (1 << 32) - 1
#: Looks ahead, so that the next run can start at the next word.
RUN = r"(?<!\S)(?=((?:\S++[^\S\n]*+){1,3}))"


def paragraph_checks(text: Column) -> Column:
    """Order-free sums of the hashes of all non-empty paragraphs."""
    lines = F.filter(F.split(text, "\n"), lambda x: x != "")

    def total(seed: int) -> Column:
        # With the seed first, paragraphs that collide in one check still differ in the others.
        return F.aggregate(lines, F.lit(0).cast("long"), lambda t, x: _wrapped(t + _wrapped(F.xxhash64(F.lit(seed), x))))

    return F.array(*(total(seed) for seed in range(CHECKS)))


def _wrapped(x: Column) -> Column:
    return x.bitwiseAND(F.lit(CHECK_MASK))


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` and the fingerprint's parts: checks, runs (their number) and lanes.

    A null text counts as empty: no runs, all sums zero. ``keys`` must tell rows apart.
    Nothing is shuffled if ``texts`` is already partitioned by some of the keys.
    """
    plain = F.coalesce(F.col(text), F.lit(""))
    # Exploding the one array of checks fixes it here; else it would be computed again for every run.
    checked = texts.select(*keys, plain.alias("_text"), F.explode(F.array(paragraph_checks(plain))).alias("checks"))
    each = checked.select(*keys, "checks", F.explode_outer(F.regexp_extract_all("_text", F.lit(RUN), F.lit(1))).alias("run"))
    bits = each.select(*keys, "checks", F.xxhash64(F.trim("run")).alias("hash"), F.col("run").isNotNull().cast("long").alias("found"))
    lane = F.shiftright("hash", 1).bitwiseAND(F.lit(GROUP_LANES - 1))
    value = F.col("found") * (1 - 2 * F.col("hash").bitwiseAND(F.lit(1)))
    sums = [F.sum(F.when(lane == k, value).otherwise(0)) for k in range(GROUP_LANES)]
    group = F.shiftright("hash", 8).bitwiseAND(F.lit(LANE_GROUPS - 1)).cast("int")
    groups = bits.groupBy(*keys, "checks", group.alias("group")).agg(F.sum("found").alias("runs"), F.array(*sums).alias("sums"))
    both = groups.groupBy(*keys, "checks").agg(F.sum("runs").alias("runs"), F.map_from_entries(F.collect_list(F.struct("group", "sums"))).alias("by_group"))
    none = F.array(*[F.lit(0).cast("long")] * GROUP_LANES)
    lanes = F.flatten(F.array(*(F.coalesce(F.try_element_at("by_group", F.lit(k)), none) for k in range(LANE_GROUPS))))
    return both.select(*keys, "checks", "runs", lanes.alias("lanes"))


def combine(a: Column, b: Column, sign: int = 1) -> Column:
    """The fingerprint (struct of checks, runs, lanes) of two texts' paragraphs together.

    With ``sign`` -1, b's paragraphs are taken out of a.
    """
    return F.struct(
        F.zip_with(a["checks"], b["checks"], lambda x, y: _wrapped(x + sign * y)).alias("checks"),
        (a["runs"] + sign * b["runs"]).alias("runs"),
        F.zip_with(a["lanes"], b["lanes"], lambda x, y: x + sign * y).alias("lanes"),
    )


def as_text(print_: Column) -> Column:
    lanes = F.transform(print_["lanes"], lambda x: x.bitwiseAND(F.lit(LANE_MASK)))
    parts = F.concat(print_["checks"], F.array(print_["runs"]), lanes)
    return F.array_join(F.transform(parts, lambda x: F.lower(F.hex(x))), ".")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common runs, 0 to 1; 1 for equal fingerprints."""

    def square(lanes: Column) -> Column:
        return F.aggregate(lanes, F.lit(0.0), lambda total, x: total + x * x.cast("double"))

    apart = square(F.zip_with(a["lanes"], b["lanes"], lambda x, y: x - y))
    both = square(a["lanes"]) + square(b["lanes"])
    return F.when(both > 0, F.greatest(F.lit(0.0), 1 - apart / both)).otherwise(1.0)
