"""Graph walks over edge tables, as iterated joins.

Each iteration is written to the work folder and read back, which cuts the lineage
(the plan of iteration k never contains iterations 1..k-1) and lets a lost executor
recompute only the current step.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def persisted(df: DataFrame, folder: str) -> DataFrame:
    """``df`` written to a new file set under ``folder`` and read back."""
    path = f"{folder}/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def reachable(
    edges: DataFrame,
    starts: DataFrame,
    scope: Sequence[str],
    folder: str,
    include_start: bool,
) -> DataFrame:
    """Breadth-first reachability from every start node.

    ``edges`` has ``scope`` columns, ``src`` and ``dst``; ``starts`` has ``scope`` and
    ``node``. Returns (scope, start, node, hops) with the fewest hops per pair. With
    ``include_start`` each start is listed at 0 hops; otherwise a start appears only
    when a cycle leads back to it. Every pair is produced once, at its first level, so
    the walk ends after the longest shortest path.
    """
    scope = list(scope)
    # Written once, so that no level computes the edges again.
    e = persisted(edges.select(*scope, F.col("src"), F.col("dst")).distinct(), folder)
    if include_start:
        frontier = starts.select(*scope, F.col("node").alias("start"), "node", F.lit(0).alias("hops"))
    else:
        first = starts.select(*scope, F.col("node").alias("start")).join(
            e.withColumnRenamed("src", "start"), [*scope, "start"], "inner"
        )
        frontier = first.select(*scope, "start", F.col("dst").alias("node"), F.lit(1).alias("hops")).distinct()
    frontier = persisted(frontier, folder)
    levels = [frontier]
    while not frontier.isEmpty():
        step = frontier.join(e.withColumnRenamed("src", "node"), [*scope, "node"], "inner").select(
            *scope, "start", F.col("dst").alias("node"), (F.col("hops") + 1).alias("hops")
        )
        step = step.dropDuplicates([*scope, "start", "node"])
        # Every earlier level is a plain scan of written files, so the plan stays flat.
        for lv in levels:
            step = step.join(lv.select(*scope, "start", "node"), [*scope, "start", "node"], "left_anti")
        frontier = persisted(step, folder)
        levels.append(frontier)
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out


def longest_path_depth(nodes: DataFrame, edges: DataFrame, scope: Sequence[str], folder: str) -> DataFrame:
    """Depth of every node: 0 without predecessors, else 1 + the deepest predecessor.

    ``nodes`` has ``scope`` and ``node``; ``edges`` has ``scope``, ``node`` and
    ``pred``. A node is settled once all its predecessors are; nodes on a cycle, or
    after one, never settle and get a null depth.
    """
    scope = list(scope)
    # Written once, so that no level computes nodes or edges again.
    e = persisted(edges.select(*scope, "node", "pred").distinct(), folder)
    n = persisted(nodes.select(*scope, "node").distinct(), folder)
    indeg = n.join(e.groupBy(*scope, "node").agg(F.count(F.lit(1)).alias("k")), [*scope, "node"], "left")
    indeg = persisted(indeg.withColumn("k", F.coalesce("k", F.lit(0))), folder)
    newest = persisted(indeg.where("k = 0").select(*scope, "node", F.lit(0).alias("depth")), folder)
    levels = [newest]
    settled = newest
    while not newest.isEmpty():
        known = e.join(
            settled.select(*scope, F.col("node").alias("pred"), "depth"), [*scope, "pred"], "inner"
        )
        ready = known.groupBy(*scope, "node").agg(
            F.count(F.lit(1)).alias("done"), F.max("depth").alias("deepest")
        )
        ready = ready.join(indeg, [*scope, "node"], "inner").where(F.col("done") == F.col("k"))
        newest = ready.join(settled.select(*scope, "node"), [*scope, "node"], "left_anti").select(
            *scope, "node", (F.col("deepest") + 1).alias("depth")
        )
        newest = persisted(newest, folder)
        levels.append(newest)
        settled = levels[0]
        for lv in levels[1:]:
            settled = settled.unionByName(lv)
    return n.join(settled, [*scope, "node"], "left")


def heaviest_paths(nodes: DataFrame, edges: DataFrame, scope: Sequence[str], folder: str) -> DataFrame:
    """The heaviest path that ends at every node: ``length`` and ``path``.

    ``nodes`` has ``scope``, ``node`` and a non-negative ``weight``, one row each;
    ``edges`` has ``scope``, ``node`` and ``pred``. A path's length is the sum of its
    nodes' weights. Nodes on a cycle, or after one, have null for both. A node keeps the
    best path of its settled predecessors and how many are still open, so each round only
    follows the edges of the nodes that were settled in the round before.
    """
    scope = list(scope)
    key = [*scope, "node"]
    e = persisted(edges.select(*key, "pred").distinct(), folder)
    waiting = nodes.join(e.groupBy(*key).agg(F.count(F.lit(1)).alias("open")), key, "left")
    none = F.lit(None).cast("struct<length: double, path: array<string>>")
    state = persisted(waiting.select(*key, F.col("weight").cast("double").alias("weight"), F.coalesce("open", F.lit(0)).alias("open"), none.alias("best")), folder)
    levels = []
    while True:
        before = F.coalesce("best.path", F.array().cast("array<string>"))
        length = F.coalesce("best.length", F.lit(0.0)) + F.col("weight")
        ready = persisted(state.where("open = 0").select(*key, length.alias("length"), F.concat(before, F.array("node")).alias("path")), folder)
        levels.append(ready)
        if ready.isEmpty():
            break
        came = e.join(ready.withColumnRenamed("node", "pred"), [*scope, "pred"]).groupBy(*key)
        came = came.agg(F.count(F.lit(1)).alias("done"), F.max(F.struct("length", "path")).alias("new"))
        left = state.where("open > 0").join(came, key, "left")
        best = F.when(F.col("best").isNull() | (F.col("new.length") > F.col("best.length")), F.col("new")).otherwise(F.col("best"))
        state = persisted(left.select(*key, "weight", (F.col("open") - F.coalesce("done", F.lit(0))).alias("open"), F.when(F.col("new").isNull(), F.col("best")).otherwise(best).alias("best")), folder)
    settled = levels[0]
    for more in levels[1:]:
        settled = settled.unionByName(more)
    return nodes.select(*key).join(settled, key, "left")
