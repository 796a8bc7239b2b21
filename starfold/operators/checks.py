"""Declared limits, primary keys and foreign keys, checked as DataFrame jobs.

Parquet does not enforce NOT NULL, lengths, numeric ranges or keys, so every load checks them
explicitly before it stores anything.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Limit:
    """One declared limit of a dimension column.

    ``kind`` is ``null`` (required column), ``length`` (at most ``bound`` characters) or
    ``overflow`` (absolute value below ``bound``). NULL only breaks a ``null`` rule.
    """

    column: str
    kind: str
    bound: int | None = None

    @property
    def rule(self) -> str:
        return f"{self.column}:{self.kind}"

    def broken(self, value: Column) -> Column:
        if self.kind == "null":
            return value.isNull()
        if self.kind == "length":
            return F.coalesce(F.length(value) > self.bound, F.lit(False))
        if self.kind == "overflow":
            return F.coalesce(F.abs(value) >= F.lit(self.bound), F.lit(False))
        raise ValueError(f"unknown limit kind {self.kind}")


def required(column: str) -> Limit:
    return Limit(column, "null")


def max_length(column: str, n: int) -> Limit:
    return Limit(column, "length", n)


def below(column: str, bound: int) -> Limit:
    return Limit(column, "overflow", bound)


def broken_rules(limits: list[Limit]) -> Column:
    """Array of the rules a row breaks, in declaration order (empty when it breaks none)."""
    flagged = F.array(*[F.when(lim.broken(F.col(lim.column)), F.lit(lim.rule)) for lim in limits])
    return F.filter(flagged, lambda r: r.isNotNull())


def split_by_limits(df: DataFrame, limits: list[Limit]) -> tuple[DataFrame, DataFrame]:
    """Rows that keep every limit, and the others with a ``rules`` array of what they break.

    One pass and no shuffle: both outputs filter the same flagged rows.
    """
    flagged = df.withColumn("_broken", broken_rules(limits))
    accepted = flagged.filter(F.size("_broken") == 0).drop("_broken")
    rejected = flagged.filter(F.size("_broken") > 0).withColumnRenamed("_broken", "rules")
    return accepted, rejected


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values held by several rows or with a NULL part, with ``row_count`` and ``identical``.

    ``identical`` is true when all rows of the key are equal in every column: two digests of 64 bits each
    are then the same in all of them. One grouping finds both, and partial aggregation collapses copies
    before the shuffle, so a key with many copies stays cheap.
    """
    marked = [c for name in df.columns for c in (F.col(name), F.col(name).isNull())]  # NULL alone changes no digest
    digests = [F.xxhash64(F.lit(seed), *marked) for seed in (1, 2)]
    same = F.lit(True)
    for i in range(len(digests)):
        same = same & (F.col(f"_low{i}") == F.col(f"_high{i}"))
    per_key = df.select(*keys, *[d.alias(f"_d{i}") for i, d in enumerate(digests)]).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("row_count"),
        *[f(f"_d{i}").alias(f"_{name}{i}") for i in range(len(digests)) for name, f in (("low", F.min), ("high", F.max))])
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return per_key.filter((F.col("row_count") > 1) | any_null).select(*keys, "row_count", same.alias("identical"))


def orphan_values(child: DataFrame, column: str, parent_ids: DataFrame,
                  parent_column: str = "id") -> DataFrame:
    """Non-NULL values of ``child.column`` that no parent row holds, with their row counts.

    Counting first shrinks every value to one row per task before the shuffle, so a hot value
    never lands in one task with all of its rows.
    """
    counts = (child.filter(F.col(column).isNotNull())
              .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("row_count")))
    parents = parent_ids.select(F.col(parent_column).alias("value"))
    return counts.join(parents, "value", "left_anti")


def assert_unique_columns(df: DataFrame, columns: list[str], what: str) -> None:
    """Raise when any of ``columns`` (each a single-column key) is NULL or repeats.

    One job: the row count is compared with each column's non-NULL and distinct counts.
    """
    stats = df.agg(F.count(F.lit(1)).alias("_rows"),
                   *[F.count(c).alias(f"_filled_{i}") for i, c in enumerate(columns)],
                   *[F.countDistinct(c).alias(f"_distinct_{i}") for i, c in enumerate(columns)]
                   ).first()
    for i, c in enumerate(columns):
        if not stats["_rows"] == stats[f"_filled_{i}"] == stats[f"_distinct_{i}"]:
            raise ValueError(f"{what}: key {c} is NULL or repeated")


def assert_all_references(child: DataFrame, references: list[tuple[str, DataFrame, str]],
                          what: str) -> None:
    """Raise when a non-NULL child value has no parent row, for several references at once.

    ``references`` holds ``(child_column, parent, parent_column)``. The child is read once: each row gives
    one (column, value) pair for each reference, and the pairs are counted before any is looked up.
    """
    def pair(column: str, value: Column) -> Column:
        return F.struct(F.lit(column).alias("column"), value.cast("string").alias("value"))

    held = child.select(F.explode(F.array(*[pair(c, F.col(c)) for c, _, _ in references])).alias("p")).select("p.*")
    counts = held.filter("value is not null").groupBy("column", "value").agg(F.count(F.lit(1)).alias("row_count"))
    parents = None
    for column, parent, parent_column in references:
        part = parent.select(pair(column, F.col(parent_column)).alias("p")).select("p.*")
        parents = part if parents is None else parents.unionByName(part)
    bad = counts.join(parents, ["column", "value"], "left_anti").limit(5).collect()
    if bad:
        raise ValueError(f"{what}: keys without a parent row, e.g. {[tuple(r) for r in bad]}")
