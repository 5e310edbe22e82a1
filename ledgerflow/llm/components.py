"""Connected components of a graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.stored import Scratch, stored


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); the component is its least id.

    Each id takes the least label among its neighbours and then that label's own
    label, so long chains halve with each pass. The least label is found by an
    aggregation, so no task gathers the neighbours of an id.
    """
    scratch = Scratch(links.sparkSession)
    both = scratch.stored(links.select("a", "b").union(links.select("b", "a")), "links")
    labels = scratch.stored(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("a"), F.min("b")).alias("component")), "labels")
    while True:
        near = both.join(labels.select(F.col("id").alias("b"), "component"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        closer = labels.join(near, "id").select("id", F.least("component", "near").alias("component"), F.col("component").alias("before"))
        closer = scratch.stored(closer, "closer")
        own = closer.select(F.col("id").alias("component"), F.col("component").alias("further"))
        nearest = F.least("component", F.coalesce("further", "component"))
        moved = scratch.stored(closer.join(own, "component", "left").select("id", nearest.alias("component"), (nearest != F.col("before")).alias("moved")), "labels")
        labels = moved.select("id", "component")
        if moved.where("moved").isEmpty():
            labels = stored(labels, "components")
            scratch.remove()
            return labels
