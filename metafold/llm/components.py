"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metafold.llm.staging import stored


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) of every node in ``links`` (a, b).

    Each round gives a node the smallest label among its own and its neighbours', then
    that label's label, so long chains shrink by half a round. Rounds end when no label
    changes, and each is written to the shared folder.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("component")), "components")
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        next_labels = labels.join(near, "node").select("node", F.least("component", "near").alias("via"), F.col("component").alias("before"))
        of = labels.select(F.col("node").alias("via"), F.col("component").alias("further"))
        step = stored(next_labels.join(of, "via").select("node", F.least("via", "further").alias("component"), "before"), "components")
        if step.where("component <> before").isEmpty():
            return step.select("node", "component")
        labels = step.select("node", "component")
