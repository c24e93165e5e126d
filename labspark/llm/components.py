"""Connected components of a graph kept as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labspark.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Alternates two steps until nothing changes: every node hands its larger neighbours to the
    smallest node it knows, then its smaller ones. Each needs one aggregate and one join, and the
    number of rounds grows with the logarithm of the longest path. Links of a node with itself add
    nothing; an empty table gives no rows.
    """
    edges = materialize(
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
        .distinct(),
        "links",
    )
    state = None
    while True:
        found = edges.agg(
            F.count(F.lit(1)), F.coalesce(F.sum(F.xxhash64("node", "component").cast("decimal(38,0)")), F.lit(0))
        ).first()
        if found == state or not found[0]:
            return edges.unionByName(
                edges.select(F.col("component").alias("node"), "component").distinct()
            )
        state = found
        both = edges.unionByName(edges.select(F.col("component").alias("node"), F.col("node").alias("component")))
        nearest = both.groupBy("node").agg(F.min("component").alias("least"))
        nearest = nearest.select("node", F.least("node", "least").alias("least"))
        larger = (
            both.where("component > node").join(nearest, "node")
            .select(F.col("component").alias("node"), F.col("least").alias("component")).distinct()
        )
        lowest = larger.groupBy("node").agg(F.min("component").alias("least"))
        edges = materialize(
            larger.join(lowest, "node").where("component <> least")
            .select(F.col("component").alias("node"), F.col("least").alias("component"))
            .unionByName(lowest.select("node", F.col("least").alias("component")))
            .distinct(),
            "links",
        )
