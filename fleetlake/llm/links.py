"""Groups of linked items: inside one task with numpy, and across tasks with Spark."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.common import land


def merge_links(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of ``a[i]`` and ``b[i]`` for every i.

    ``root`` maps each position to the smallest position of its group and is
    updated in place.
    """
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while (root[root] != root).any():
            root[:] = root[root]


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable node for every node that has a link.

    ``links`` has two bigint columns ``a`` and ``b``.  Returns ``node`` and
    ``component``.  Every step hangs each node's neighbours on its smallest
    neighbour, first the larger ones and then the smaller ones, until only
    stars around the smallest nodes remain.  The number of steps grows with
    the logarithm of the longest chain, and each step's links are written to
    the shared checkpoint folder.
    """
    def hang(pairs: DataFrame) -> DataFrame:
        """Pairs (node, other), each with ``least``, the smallest of node and its others."""
        least = pairs.groupBy("node").agg(F.min("other").alias("least"))
        return pairs.join(least, "node").withColumn("least", F.least("node", "least"))

    def ordered(a: str, b: str):
        return F.greatest(a, b).alias("node"), F.least(a, b).alias("other")

    pairs = land(links.where("a <> b").select(*ordered("a", "b")).distinct(), "links")
    before = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return pairs.select("node", F.col("other").alias("component")).unionByName(
                pairs.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct())
        before = state
        both = pairs.unionByName(pairs.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = hang(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        smaller = hang(larger.distinct())
        pairs = land(
            smaller.select(F.explode(F.array(
                F.struct(F.col("node").alias("node"), F.col("least").alias("other")),
                F.struct(F.col("other").alias("node"), F.col("least").alias("other")))).alias("p"))
            .select("p.*").where("node <> other").distinct(), "links")
