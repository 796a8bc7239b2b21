"""Dealing rows into shards of exact size, in uniformly random order."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starfold.sources.store import checkpoint


def draw_without_replacement(rng: np.random.Generator, wanted: int, others: int, n: int) -> int:
    """How many of ``n`` rows, drawn at random from wanted and other rows, are wanted ones.

    A hypergeometric draw for populations of any size: the distribution is built outwards from its
    mode, over a range outside which less than rounding error is left, and inverted.
    """
    low, high = max(0, n - others), min(n, wanted)
    if low == high:
        return low
    total = wanted + others
    mode = min(high, max(low, (n + 1) * (wanted + 1) // (total + 2)))
    width = int(12 * (n * (wanted / total) * (others / total) * (total - n) / max(total - 1, 1)) ** 0.5) + 60
    low, high = max(low, mode - width), min(high, mode + width)
    k = np.arange(low, high, dtype=np.float64)
    steps = np.log(wanted - k) + np.log(n - k) - np.log(k + 1) - np.log(others - n + k + 1)
    chance = np.exp((heights := np.append(0.0, np.cumsum(steps))) - heights.max())
    return low + int(np.searchsorted(np.cumsum(chance), rng.random() * chance.sum(), "right"))


def communication_matrix(partition_rows: list[int], shard_rows: list[int], seed: int) -> list[list[int]]:
    """Rows that each partition sends to each shard under a uniformly random permutation.

    Row sums are the partitions' sizes and column sums the shards' sizes, exactly.
    """
    rng = np.random.default_rng(seed)
    left = list(shard_rows)
    matrix = []
    for rows in partition_rows:
        sent, rest = [], sum(left)
        for free in left:
            rest -= free
            take = draw_without_replacement(rng, free, rest, rows)
            sent.append(take)
            rows -= take
        left = [free - take for free, take in zip(left, sent)]
        matrix.append(sent)
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int = 16, seed: int = 17, rows_per_cell: int = 1_000_000) -> DataFrame:
    """Deal all rows into ``shards`` shards in random order; shard sizes differ by one at most.

    Adds ``shard`` (0 to shards-1) and ``slot`` (the row's place in its shard, gapless from 0) to
    the columns of ``rows``; existing columns of these names are replaced. An empty table stays
    empty. Rows may hold nulls and may repeat: each is dealt on its own.

    Every partition puts its rows in random order and cuts them where the communication matrix
    says, which makes the whole a uniform permutation. The matrix has one row per partition, so the
    driver handles counts only. The exchange sends rows to cells, ranges of random numbers within a
    shard, which are ordered anew; no task needs to hold a shard.
    """
    plain = rows.drop("shard", "slot")
    names = plain.columns
    order = F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in names])
    placed = checkpoint(plain.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), order.alias("order"))
                        .sortWithinPartitions("order")
                        .withColumn("source", F.spark_partition_id())
                        .withColumn("place", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)))
    counts = placed.groupBy("source").count().orderBy("source").collect()
    total = sum(c["count"] for c in counts)
    lucky = set(np.random.default_rng([seed, 1]).permutation(shards)[:total % shards].tolist())
    sizes = [total // shards + (s in lucky) for s in range(shards)]
    matrix = communication_matrix([c["count"] for c in counts], sizes, seed)
    cuts = rows.sparkSession.createDataFrame(
        [(c["source"], np.cumsum(sent).tolist()) for c, sent in zip(counts, matrix)], "source int, cuts array<long>")
    cells = max(1, -(-total // (shards * rows_per_cell)))
    again = F.xxhash64(F.lit(seed + 1), "source", "place")
    dealt = (placed.join(cuts, "source")
             .withColumn("shard", F.size(F.filter("cuts", lambda c: c <= F.col("place"))))
             .withColumn("again", again).withColumn("cell", F.pmod(F.shiftright("again", 20), F.lit(cells)))
             .select("row", "shard", "again", "cell", "source", "place"))
    before = (dealt.groupBy("shard", "cell").count()
              .withColumn("before", F.coalesce(F.sum("count").over(
                  Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .drop("count"))
    within = Window.partitionBy("shard", "cell").orderBy("again", "source", "place")
    return (dealt.withColumn("at", F.row_number().over(within) - 1).join(before, ["shard", "cell"])
            .select("row.*", "shard", (F.col("before") + F.col("at")).alias("slot")))
