"""Connected components of graphs whose links are spread over the cluster.

Each round has two steps. First every node links its larger neighbours to its
smallest one, then every node links its smaller neighbours to the smallest of
them. Components contract to stars around their smallest node in a number of
rounds that grows with the logarithm of the graph, so long chains finish too.
Every round's links are checkpointed, and a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.session import checkpoint_dir


def _toward_smallest(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest node among it and its neighbours."""
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.where(F.col("b") > F.col("a")).join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _under_smallest(links: DataFrame) -> DataFrame:
    """Link each node, and its smaller neighbours, to the smallest of these; ``a`` is the larger end of each link."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(smallest, "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(smallest.withColumnRenamed("m", "b")).distinct()


def linked_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b); the component is its smallest node.

    Links with a null end or from a node to itself are left out.
    """
    checkpoint_dir(links.sparkSession)
    ends = [F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")]
    links = links.where(F.col("a") != F.col("b")).select(*ends).distinct().checkpoint(eager=True)
    before = None
    while True:
        # Count and sum of hashes tell whether the round changed any link.
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
        links = _under_smallest(_toward_smallest(links)).checkpoint(eager=True)


def connected_components(nodes: DataFrame, links: DataFrame, node: str, link: str, label: str) -> DataFrame:
    """Label every row of ``nodes`` with the smallest ``node`` value of its component.

    ``links`` holds (node, link) pairs, and nodes that share a link value are
    connected. Nodes without links are their own component.
    """
    pairs = links.select(F.col(node).alias("a"), F.col(link).alias("v")).where(F.col("v").isNotNull())
    hubs = pairs.groupBy("v").agg(F.min("a").alias("b"))
    found = linked_components(pairs.join(hubs, "v").select("a", "b"))
    distinct_nodes = nodes.select(node).distinct()
    return distinct_nodes.join(found.withColumnRenamed("node", node), node, "left").select(
        node, F.coalesce("component", node).alias(label)
    )
