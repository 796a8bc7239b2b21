"""Connected components over links that are too many for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.sources.store import checkpoint


def _state(edges: DataFrame) -> tuple:
    """Number of edges and a sum over their hashes: equal for equal edge sets."""
    digest = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count("*"), digest).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Give every linked node the smallest node it can reach.

    ``links`` has two long columns, ``a`` and ``b``, one row per link in either direction. The
    result has ``node`` and ``component``; nodes without a link to another node are absent.
    Links with a null end and links of a node to itself are ignored.

    Large-star and small-star steps alternate until nothing changes: each step moves links to the
    smallest neighbour, so a path of n nodes takes about log n rounds. Only minima are aggregated
    (with partial aggregation), so a node with very many links never meets them all in one task.
    Each round is checkpointed, so a lost executor costs at most one round.
    """
    edges = checkpoint(links.where("a <> b")
                       .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                       .distinct())
    before = _state(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(nearest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a")
        edges = checkpoint(small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                           .union(lowest.select("a", "m")).distinct())
        now = _state(edges)
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now


def spanning_links(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For rows 0 to n-1 linked as a[i]-b[i], the smallest row each of them can reach."""
    root = np.arange(n)
    while len(a):
        ra, rb = root[a], root[b]
        open_ = ra != rb
        a, b, ra, rb = a[open_], b[open_], ra[open_], rb[open_]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while True:
            up = root[root]
            if np.array_equal(up, root):
                break
            root = up
    return root
