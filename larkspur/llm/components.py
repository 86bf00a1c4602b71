"""Connected components of a link table, kept distributed from start to end."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from larkspur.workspace import checkpoint_root


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node that some link names; component is its smallest reachable node.

    Each round first moves every node's larger neighbours to the smallest node that it sees, then
    its smaller ones. Only minima are aggregated and joined back, so a node with very many
    links never sits in one task as a list. Rounds end when the links no longer change, after a number
    that grows with the logarithm of the longest chain. Null ends and self-links are ignored.
    """
    checkpoint_root(links.sparkSession)
    pairs = (links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("root"))
             .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("node") != F.col("root")))
             .distinct().checkpoint())
    before = None
    while (now := _digest(pairs)) != before:
        before = now
        pairs = _towards_smallest(_both_ways(pairs), larger_only=True)
        pairs = _towards_smallest(pairs, larger_only=False).checkpoint()
    return pairs.groupBy("node").agg(F.min("root").alias("component")).union(
        pairs.select("root", "root").distinct())


def _both_ways(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array(
        F.struct("node", "root"), F.struct(F.col("root").alias("node"), F.col("node").alias("root")))).alias("p")).select("p.*")


def _towards_smallest(pairs: DataFrame, larger_only: bool) -> DataFrame:
    """Re-hang neighbours on each node's smallest one: those above the node, or all of them and the node itself."""
    least = pairs.groupBy("node").agg(F.min("root").alias("other")).select(
        F.col("node").alias("centre"), F.least("node", "other").alias("smallest"))
    hung = pairs.join(least, F.col("node") == F.col("centre"))
    if larger_only:
        moved = hung.where(F.col("root") > F.col("node")).select(F.col("root").alias("node"), F.col("smallest").alias("root"))
    else:
        moved = hung.select(F.col("root").alias("node"), F.col("smallest").alias("root")).union(
            least.select("centre", "smallest"))
    return moved.where("node != root").distinct()


def _digest(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root")), F.min("root")).first())
