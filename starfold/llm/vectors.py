"""Near-duplicate vectors by their nearest pivots.

Random directions serve as pivots, the reference points. Each vector is described by its nearest
pivots in order, and stands in the inverted list of each of them. Two near vectors have most of their
nearest pivots in common, and at similar ranks. So a pivot counts as shared if its ranks in the two
descriptions are close, and only pairs that share enough pivots are compared by their cosine. A pair
that meets in several lists is judged in that of the first pivot it shares.

How likely two vectors share pivots depends on their cosine alone, not on the other vectors: pivots
taken from the table would crowd inside large groups, whose members would then each have their own.

The number of pivots grows with the square root of the number of vectors, and so does the length of
an average list: both the search for the nearest pivots and the comparison stay far below all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.llm.components import connected_components, spanning_links
from starfold.llm.groups import into_cells, whole_groups
from starfold.sources.store import checkpoint

NEAREST = 10
SHARED = 2
#: Ranks of a shared pivot differ by at most this.
APART = 7
#: Of the pairs just at the threshold, this share may miss each other.
MISSED = 0.001
DISTANCES_AT_ONCE = 4_000_000


def _units(lists: pa.Array, width: int) -> np.ndarray:
    x = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    x = x / np.abs(x).max(axis=1, keepdims=True, initial=0)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


@lru_cache(maxsize=4)
def directions(width: int, n: int) -> np.ndarray:
    """``n`` random unit vectors, the same in every process."""
    x = np.random.default_rng(9).normal(size=(n, width))
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def nearest_pivots(units: np.ndarray, pivots: np.ndarray, nearest: int) -> np.ndarray:
    """The numbers of the ``nearest`` pivots of each row, the nearest one first."""
    nearest = min(nearest, len(pivots))
    far = -units @ pivots.T
    found = np.argpartition(far, nearest - 1, axis=1)[:, :nearest]
    return np.take_along_axis(found, np.argsort(np.take_along_axis(far, found, 1), axis=1, kind="stable"), 1)


def shared_pivots(x: np.ndarray, y: np.ndarray, own: int, apart: int) -> tuple[np.ndarray, np.ndarray]:
    """Compare each description in ``x`` with each in ``y``.

    Returns how many pivots they share at ranks at most ``apart`` from each other, and whether ``own`` is
    the first of these.
    """
    names, codes = np.unique(np.concatenate([x.ravel(), y.ravel(), [own]]), return_inverse=True)
    codes = codes.astype(np.min_scalar_type(len(names)))  # narrow numbers are compared faster
    x, y, own = codes[:x.size].reshape(x.shape), np.ascontiguousarray(codes[x.size:-1].reshape(y.shape).T), codes[-1]
    count = np.zeros((len(x), y.shape[1]), np.min_scalar_type(x.shape[1]))
    first, here = np.ones(count.shape, bool), np.zeros(count.shape, bool)
    for i in range(x.shape[1]):
        mine = x[:, i, None]
        lower, same = np.flatnonzero(x[:, i] < own), np.flatnonzero(x[:, i] == own)
        for j in range(max(0, i - apart), min(len(y), i + apart + 1)):
            equal = mine == y[j]
            count += equal.view(np.uint8)
            first[lower] &= ~equal[lower]
            here[same] |= equal[same]
    return count, first & here


def most_pivots(width: int, n: int, nearest: int, shared: int, threshold: float, apart: int = APART, trials: int = 5000) -> int:
    """``n``, halved until random pairs whose cosine is ``threshold`` share enough pivots.

    In few dimensions many pivots would lie between two near vectors.
    """
    rng = np.random.default_rng(10)
    a, b = rng.normal(size=(2, trials, width))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b /= np.maximum(np.linalg.norm(b, axis=1, keepdims=True), 1e-300)
    b = threshold * a + max(0.0, 1 - threshold ** 2) ** 0.5 * b
    ranks = np.arange(nearest)
    close = np.abs(ranks[:, None] - ranks) <= apart
    while n > nearest:
        missed = 0
        for i in range(0, trials, 1000):
            x, y = (nearest_pivots(v[i:i + 1000], directions(width, n), nearest) for v in (a, b))
            missed += (((x[:, :, None] == y[:, None]) & close).sum(axis=(1, 2)) < shared).sum()
        if missed <= MISSED * trials:
            break
        n = max(nearest, n // 2)
    return n


def _describe(pivots: dict[int, tuple[int, int]], nearest: int):
    """``pivots`` has, for each length of vectors, the number of its first pivot and how many it has."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = pc.list_value_length(batch.column("embedding"))
            for width in pc.unique(widths).to_pylist():
                own, (first, n) = batch.filter(pc.equal(widths, width)), pivots[width]
                yield from described(own, width, first, n)

    def described(batch: pa.RecordBatch, width: int, first: int, n: int) -> Iterator[pa.RecordBatch]:
        step = max(1, min(1000, DISTANCES_AT_ONCE // n))
        for rows in (batch.slice(i, step) for i in range(0, batch.num_rows, step)):
            found = first + nearest_pivots(_units(rows.column("embedding"), width), directions(width, n), nearest)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]), pa.array(found.astype(np.int32).ravel()))
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in ("rep", "weight", "embedding")), lists],
                                             ["rep", "weight", "embedding", "pivots"])
    return run


def _verify(shared: int, apart: int, threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, first in whole_groups(batches, ["pivot", "cell"]):
            ids, weights = table.column("rep").to_numpy(), table.column("weight").to_numpy()
            embeddings, lists = (table.column(c).combine_chunks() for c in ("embedding", "pivots"))
            home, visits, own = (table.column(c).to_numpy() for c in ("home", "visits", "pivot"))
            out = []
            for a, b in zip(first, [*first[1:], len(ids)]):
                at_home, there = a + np.flatnonzero(home[a:b]), a + np.flatnonzero(visits[a:b])
                vectors = _units(embeddings[a:b], len(embeddings[a]))  # a pivot has vectors of one length
                nearest = len(lists[a])
                described = lists[a:b].flatten().to_numpy().reshape(b - a, nearest)
                for part in (at_home[i:i + 500] for i in range(0, len(at_home), 500)):
                    count, near = shared_pivots(described[part - a], described[there - a], own[a], apart)
                    near &= count >= min(shared, nearest)
                    rows, columns = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
                    close = vectors[part[rows] - a] @ vectors[there[columns] - a].T >= threshold
                    near[np.ix_(rows, columns)] &= close
                    near &= ids[part][:, None] != ids[there]
                    x, y = np.nonzero(near)
                    if len(x):
                        root = spanning_links(b - a, part[x] - a, there[y] - a)
                        linked = np.flatnonzero(root != np.arange(b - a))
                        out.append((ids[part], near @ weights[there], ids[part]))
                        out.append((ids[a + linked], np.zeros(len(linked), np.int64), ids[a + root[linked]]))
            if out:
                rep, n, to = (np.concatenate(c) for c in zip(*out))
                useful = (n > 0) | (rep != to)
                yield pa.RecordBatch.from_arrays([pa.array(c[useful]) for c in (rep, n, to)], ["a", "n", "b"])
    return run


def vector_groups(vectors: DataFrame, threshold: float = 0.95, nearest: int = NEAREST, shared: int = SHARED,
                  apart: int = APART, pivots: int | None = None, rows_per_cell: int = 4096) -> DataFrame:
    """Link vectors whose cosine is at least ``threshold`` and name the groups they form.

    ``vectors`` needs ``vec_id`` and ``embedding``, an array of numbers. Returns one row per input row:
    ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (the smallest vec_id
    reachable) and ``kept`` (whether that is its own). Cosines are taken in double precision. Vectors
    that are null or zero, hold null or non-finite numbers, or lack an id link with nothing. Vectors of
    different lengths are never linked. Equal vectors are merged first, so copies cost nothing.

    A pair is found if its vectors share ``shared`` of their ``nearest`` pivots, each at ranks at most
    ``apart`` from each other. ``pivots`` sets the
    number of reference points for each length, by default four times the square root of the number of
    its vectors, or fewer where more than one in a thousand pairs at the threshold would be missed.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    fit = vectors.select("vec_id", "embedding").where(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0))
    classes = checkpoint(fit.groupBy("embedding").agg(F.min("vec_id").alias("rep"), F.count("*").alias("weight")))
    of_width, first = {}, 0
    for width, count in classes.groupBy(F.size("embedding").alias("width")).count().orderBy("width").collect():
        n = pivots or most_pivots(width, 4 * isqrt(count) + 1, nearest, shared, threshold, apart)
        of_width[width] = first, n
        first += n
    kind = classes.schema["embedding"].dataType.simpleString()
    lists = checkpoint(classes.select("rep", "weight", "embedding").mapInArrow(
        _describe(of_width, nearest), f"rep long, weight long, embedding {kind}, pivots array<int>"))
    posted = lists.select(F.explode("pivots").alias("pivot"), F.lit(True).alias("home"), "rep", "weight", "embedding", "pivots")
    found = checkpoint(into_cells(posted, "pivot", "rep", rows_per_cell).mapInArrow(_verify(shared, apart, threshold), "a long, n long, b long"))
    degree = found.groupBy(F.col("a").alias("rep")).agg(F.sum("n").alias("n"))
    groups = connected_components(found.select("a", "b")).withColumnRenamed("node", "rep")
    named = (classes.join(degree, "rep", "left").join(groups, "rep", "left")
             .select("embedding", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "rep").alias("component_id")))
    linked = fit.join(named, "embedding").select("vec_id", "n_links", "component_id")
    rest = vectors.select("vec_id", "embedding").where(
        F.col("vec_id").isNull() | F.col("embedding").isNull() | F.coalesce(bad, F.lit(False))
        | ~F.coalesce(F.exists("embedding", lambda x: F.coalesce(x, F.lit(0)) != 0), F.lit(False)))
    return (linked.union(rest.select("vec_id", F.lit(0).cast("long"), "vec_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
