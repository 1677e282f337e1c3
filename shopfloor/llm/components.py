"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.operators.relational import join_per_key
from shopfloor.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of ``edges`` (``a``, ``b``).

    Every round replaces the edges of a node by edges to the smallest node near
    it, first towards larger and then towards smaller neighbours, until each
    component is a star. Rounds grow with the logarithm of the longest path.
    Edges are never gathered per node: minima are pre-aggregated and joined
    back, so a node with very many edges can be split. Each round is
    checkpointed.
    """
    edges = cut_lineage(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        edges = join_per_key(both.filter("b > a"), least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        edges = join_per_key(edges, least, "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
        edges = cut_lineage(edges.distinct())
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)


def local_roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` nodes the smallest one connected to it by the edges ``a``-``b``."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for ends in (a, b):
            np.minimum.at(new, ends, low)
            np.minimum.at(new, root[ends], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new
