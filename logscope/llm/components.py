"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.llm.store import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for the nodes of ``edges(src, dst)``; the component is its smallest node.

    Alternates large-star and small-star steps until no edge changes. A hub's
    edges are spread by the joins, its minimum comes from a partial aggregate,
    and the edge table never grows. NULL ends and self-loops are ignored;
    repeated edges count once.
    """
    links = edges.where((F.col("src") != F.col("dst"))).select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    )
    links, before = _settle(links)
    while before[0]:
        links, after = _settle(_small_star(_large_star(links)))
        if after == before:
            break
        before = after
    smallest = links.select("dst", "dst").distinct()
    return links.union(smallest).toDF("node", "component")


def _settle(links: DataFrame) -> tuple[DataFrame, tuple]:
    """The distinct links, stored, with a checksum that tells when they stop changing."""
    links = stored(links.distinct(), "components")
    return links, tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst"))).first())


def _smallest(links: DataFrame) -> DataFrame:
    return links.groupBy(F.col("src").alias("at")).agg(F.min("dst").alias("low"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    joined = links.join(_smallest(links), F.col("dst") == F.col("at"), "left")
    return joined.select("src", F.coalesce("low", "dst").alias("dst")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    low = _smallest(links)
    moved = links.join(low, F.col("src") == F.col("at")).where("dst <> low")
    return moved.select(F.col("dst").alias("src"), F.col("low").alias("dst")).union(low)
