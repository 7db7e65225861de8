"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.sources.store import TableStore


def connected_components(store: TableStore, links: DataFrame, name: str = "components") -> DataFrame:
    """`node` and `component` (the smallest node reachable) for every node of `links(a, b)`.

    Every node takes the smallest label among its neighbours and itself, then the label
    of that label, until nothing changes. Each pass is written, so lineage stays short.
    """
    both = store.write(links.select("a", "b").union(links.select("b", "a")).distinct(), f"{name}_links")
    labels = store.write(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
                         .select("node", F.least("node", "near").alias("component")), f"{name}_0")
    step = 0
    while True:
        step += 1
        near = (both.join(labels.select(F.col("node").alias("b"), "component"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        nearer = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("via"))
        jump = labels.select(F.col("node").alias("via"), F.col("component").alias("jumped"))
        new = store.write(nearer.join(jump, "via").select("node", "old", F.least("via", "jumped").alias("component")), f"{name}_{step}")
        labels = new.select("node", "component")
        if new.where("old != component").isEmpty():
            return labels
