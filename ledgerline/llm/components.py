"""Connected components of a graph whose edges stay in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node each node can reach: ``(node, root)``, without the roots themselves.

    ``edges`` has two columns of one comparable type; direction, repeats and loops do not matter, rows with
    a null end are ignored, and a table without edges gives an empty result. Large-star and small-star steps
    alternate (Kiveris et al., 2014) until every edge points at its component's smallest node. Minima are
    pre-aggregated, so a node with very many neighbours does not gather them in one task. Each pass is stored
    in the shared checkpoint folder, so a lost executor costs one pass, not the whole run.
    """
    left, right = (F.col(name) for name in edges.columns)
    pairs = (edges.where(left != right)
             .select(F.greatest(left, right).alias("node"), F.least(left, right).alias("root")).distinct())
    pairs = cut_lineage(pairs, "components")
    before = _digest(pairs)
    while before[0]:
        pairs = cut_lineage(_small_star(_large_star(pairs)), "components")
        after = _digest(pairs)
        if after == before:
            break
        before = after
    return pairs


def _large_star(pairs: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = pairs.unionByName(pairs.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
    return (both.where(F.col("root") > F.col("node")).join(least, "node")
            .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())


def _small_star(pairs: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = pairs.groupBy("node").agg(F.min("root").alias("least"))
    moved = (pairs.join(least, "node").where(F.col("root") != F.col("least"))
             .select(F.col("root").alias("node"), F.col("least").alias("root")))
    return moved.unionByName(least.select("node", F.col("least").alias("root"))).distinct()


def _digest(pairs: DataFrame) -> tuple:
    """Row count and an order-free checksum, to see whether a pass changed anything."""
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())
