"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import discard, settle


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node in ``links(a, b)``.

    Each round takes the smallest label among a node and its neighbours, then
    follows labels one step further, so long chains shrink by half.  Nothing
    is gathered per node, so a node may have any number of links.
    """
    both = settle(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("component"))
    labels, changed = settle(labels, "labels"), 1
    while changed:
        own = labels.select("node", "component", F.col("component").alias("before"))
        around = both.join(labels, both.b == labels.node).select(F.col("a").alias("node"), "component", F.lit(None).alias("before"))
        near = own.union(around).groupBy("node").agg(F.min("component").alias("near"), F.max("before").alias("before"))
        further = labels.select(F.col("node").alias("near"), F.col("component").alias("far"))
        new = near.join(further, "near").select("node", F.least("near", "far").alias("component"), "before")
        new = settle(new, "labels")
        changed = new.where("component != before").limit(1).count()
        discard(labels)
        labels = new.select("node", "component")
    discard(both)
    return labels
