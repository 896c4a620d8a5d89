"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.session import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node with a link.

    ``edges`` has columns ``a`` and ``b`` of one orderable type; direction, repeats,
    self-links and nulls don't matter. Every round links each node's larger
    neighbours, then its smaller ones, to the smallest node near it. That roughly
    squares the distance covered, so the rounds grow with the logarithm of the
    longest chain, and they go on until a round changes nothing.

    Each round is written out. The minimum per node is a table of its own, so
    adaptive execution can split the join on a node with very many neighbours.
    """
    links = edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    links = staged(links, "components")
    before = _fingerprint(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        links = _link_to_smallest(both, both.where(F.col("v") > F.col("u")))
        links = staged(_link_to_smallest(links, links), "components")
        now = _fingerprint(links)
        if now == before:
            break
        before = now
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _link_to_smallest(neighbours: DataFrame, moved: DataFrame) -> DataFrame:
    """Each node linked to the smallest of itself and its neighbours, and ``moved`` ones too."""
    smallest = staged(neighbours.groupBy("u").agg(F.min("v").alias("m"))
                      .withColumn("m", F.least("u", "m")), "smallest")
    onward = moved.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = smallest.select("u", F.col("m").alias("v"))
    return onward.unionByName(own).where(F.col("u") != F.col("v")).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())
