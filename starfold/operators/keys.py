"""Consecutive surrogate keys and key lookups.

A global ``row_number()`` would put every row in one task, and ``monotonically_increasing_id``
is neither consecutive nor repeatable. Instead rows are range-partitioned on the sort key (Spark
samples the boundaries, so a hot value of a leading column is still split when later columns
differ), sorted within each range, and materialised in the checkpoint folder together with their
position. Per-range row counts (one number per partition) come back to the driver and become
offsets, and every row gets ``after + offset(range) + position + 1``. Because the numbering is a
function of the global order alone, the keys do not depend on how the data was split.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from starfold.functions.dates import OPEN_END
from starfold.sources.store import checkpoint

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def _order_cols(order_by: list[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def assign_surrogate_keys(df: DataFrame, key: str, order_by: list[str | Column], after: int = 0,
                          weight: str | None = None, partitions: int | None = None,
                          key_type: str = "bigint") -> DataFrame:
    """Add ``key`` numbering the rows ``after + 1, after + 2, ...`` in ``order_by`` order.

    With ``weight``, a row takes a block of ``weight`` consecutive numbers and ``key`` is the
    number just before its block: the count of numbers used by all earlier rows, plus ``after``.
    Rows equal in ``order_by`` get distinct numbers in an arbitrary order, which is only
    repeatable when such rows are identical.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = _order_cols(order_by)
    tagged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_sk_id", F.monotonically_increasing_id()))
    tagged = tagged.select(
        "*",
        F.shiftright(F.col("_sk_id"), _POSITION_BITS).alias("_sk_part"),
        F.col("_sk_id").bitwiseAND((1 << _POSITION_BITS) - 1).alias("_sk_pos"),
    ).drop("_sk_id")
    tagged = checkpoint(tagged)

    if weight is None:
        sizes = tagged.groupBy("_sk_part").agg(F.count(F.lit(1)).alias("_sk_n"))
        within = F.col("_sk_pos")
    else:
        sizes = tagged.groupBy("_sk_part").agg(F.sum(weight).alias("_sk_n"))
        before = Window.partitionBy("_sk_part").orderBy("_sk_pos").rowsBetween(
            Window.unboundedPreceding, -1)
        tagged = tagged.withColumn("_sk_before", F.coalesce(F.sum(weight).over(before), F.lit(0)))
        within = F.col("_sk_before")

    offsets, running = [], 0
    for row in sorted(sizes.collect(), key=lambda r: r["_sk_part"]):
        offsets.append((row["_sk_part"], running))
        running += int(row["_sk_n"] or 0)
    offset_schema = StructType([StructField("_sk_part", LongType()),
                                StructField("_sk_offset", LongType())])
    offset_df = spark.createDataFrame(offsets, offset_schema)
    # One row per partition: the broadcast is bounded by the partition count.
    base = F.lit(after).cast("bigint") + F.col("_sk_offset") + within
    keyed = (tagged.join(F.broadcast(offset_df), "_sk_part")
             .withColumn(key, (base if weight is not None else base + 1).cast(key_type)))
    return keyed.drop("_sk_part", "_sk_pos", "_sk_offset", "_sk_before")


def max_key(df: DataFrame, key: str) -> int:
    """Highest issued key, 0 for an empty table."""
    value = df.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0


def lookup_keys(df: DataFrame, lookups: list[tuple[DataFrame, str, str, str]]) -> DataFrame:
    """Swap business keys for surrogate keys with left joins.

    Each lookup is ``(dimension, business_key_in_dim, surrogate_key, column_in_df)``; an unmatched
    row keeps a NULL surrogate key. Dimensions must hold one row per business key.
    """
    out = df
    for dim, business, surrogate, column in lookups:
        out = out.join(dim.select(F.col(business).alias(column), F.col(surrogate)), column, "left")
    return out


def in_force(dim: DataFrame, day: dt.date | Column) -> DataFrame:
    """Versions in force on ``day``: ``ValidFrom <= day < ValidTo``.

    A version closed on ``day`` is not in force, and an empty version ``[d, d)`` never is.
    """
    d = day if isinstance(day, Column) else F.lit(day)
    return dim.filter((F.col("ValidFrom") <= d) & (d < F.col("ValidTo")))


def open_versions(dim: DataFrame, day: dt.date | None = None) -> DataFrame:
    """Open versions (``ValidTo = 9999-12-31``), optionally only those started by ``day``."""
    cond = F.col("ValidTo") == F.lit(OPEN_END)
    if day is not None:
        cond = cond & (F.col("ValidFrom") <= F.lit(day))
    return dim.filter(cond)
