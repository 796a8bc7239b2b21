"""Joins on keys of which a few hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starfold.sources.store import checkpoint


def hot_keys(counts: DataFrame, rows: str, parts: int = 1000) -> DataFrame:
    """The rows of ``counts`` whose number of ``rows`` is over one in ``parts`` of them all.

    There can't be more than ``parts`` of these, however large the data is.
    """
    total = counts.agg(F.sum(rows)).first()[0] or 0
    return checkpoint(counts.where(F.col(rows) > F.lit(total) / parts))


def join_beside_hot(rows: DataFrame, lookup: DataFrame, hot: DataFrame, keys: list[str],
                    condition: Column | None = None) -> DataFrame:
    """Left join ``lookup`` to ``rows`` on ``keys``, leaving the rows of hot keys where they are.

    ``hot`` has one row for each hot key, few enough to broadcast, and ``lookup`` has few rows for
    each key. So what it holds for hot keys is broadcast, and only the other rows are shuffled. Rows
    with a null key match nothing and stay where they are as well. ``condition`` may restrict matches
    further.
    """
    hot = hot.select(*keys).distinct()
    marked = rows.join(F.broadcast(hot.withColumn("_hot", F.lit(True))), keys, "left")
    stays = F.col("_hot").isNotNull()
    for k in keys:
        stays = stays | F.col(k).isNull()

    def joined(part: DataFrame, found: DataFrame) -> DataFrame:
        found = found.select(*[F.col(c).alias(f"_{c}") if c in keys else F.col(c) for c in found.columns])
        match = F.lit(True) if condition is None else condition
        for k in keys:
            match = match & (F.col(k) == F.col(f"_{k}"))
        return part.drop("_hot").join(found, match, "left").drop(*[f"_{k}" for k in keys])

    often = joined(marked.where(stays), F.broadcast(lookup.join(F.broadcast(hot), keys, "left_semi")))
    return often.unionByName(joined(marked.where(~stays), lookup))


def split_by_known(rows: DataFrame, key: str, known: DataFrame, most_broadcast: int = 1_000_000) -> tuple[DataFrame, DataFrame]:
    """(rows whose ``key`` is in ``known``, all other rows), without a shuffle of whole rows.

    Only the keys are compared with ``known``, which may be large and hold keys several times. Those it lacks
    are usually few and are broadcast; over ``most_broadcast`` of them are joined as Spark sees fit.
    """
    missing = checkpoint(rows.select(key).distinct().join(known.select(key), key, "left_anti").withColumnRenamed(key, "_missing"))
    if missing.count() <= most_broadcast:
        missing = F.broadcast(missing)
    lacks = F.col(key).eqNullSafe(F.col("_missing"))
    return rows.join(missing, lacks, "left_anti"), rows.join(missing, lacks, "left_semi")
