"""Comparing the rows of a group with each other, however large the group is."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.sources.store import checkpoint

#: Groups that were split are few; beyond this many, the table of them is not broadcast.
BROADCAST_GROUPS = 10_000


def into_cells(rows: DataFrame, key: str, spread: str, rows_per_cell: int) -> DataFrame:
    """Split groups with over ``rows_per_cell`` rows, so that no task gets a whole hot group.

    ``rows`` has the group's ``key``, a column ``spread`` to hash rows by, and the boolean ``home``:
    within a group, each home row is to be compared with each row. The result has the columns of
    ``rows``, and ``cell`` and ``visits``: within each key and cell, home rows are to be compared
    with those that visit. A group cut in k parts makes k x k cells; home rows of part i are home in
    the cells (i, 0..k-1), and all rows of part j visit the cells (0..k-1, j), so each pair is
    compared once. Rows are sorted by key, cell and home rows first, each cell in one partition.
    """
    large = checkpoint(rows.groupBy(key).agg(F.count("*").alias("_n")).where(F.col("_n") > rows_per_cell)
                       .select(key, F.ceil(F.col("_n") / rows_per_cell).cast("int").alias("_k")))
    found = large.count()
    if found:
        large = F.broadcast(large) if found <= BROADCAST_GROUPS else large
        part, k = F.pmod(F.xxhash64(spread), F.col("_k")), F.col("_k")
        every = F.sequence(F.lit(0), k - 1)
        cell = lambda at, home, visits: F.struct(at.cast("long").alias("cell"), home.alias("home"), visits.alias("visits"))
        at_home = F.transform(every, lambda i: cell(part * k + i, F.lit(True), i == part))
        visiting = F.transform(F.filter(every, lambda i: ~F.col("home") | (i != part)), lambda i: cell(i * k + part, F.lit(False), F.lit(True)))
        cells = (F.when(k.isNull(), F.array(cell(F.lit(0), F.col("home"), F.lit(True))))
                 .when(F.col("home"), F.concat(at_home, visiting)).otherwise(visiting))
        rows = rows.join(large, key, "left").withColumn("_c", F.explode(cells))
        rows = rows.drop("_k", "home").select("*", "_c.*").drop("_c")
    else:
        rows = rows.withColumns({"cell": F.lit(0).cast("long"), "visits": F.lit(True)})
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(n, key, "cell").sortWithinPartitions(key, "cell", F.desc("home"))


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Cut sorted batches between groups: tables of whole groups, with the first row of each.

    Only the last group of a batch is carried over, so memory holds a batch and a group.
    """
    rest: list[pa.RecordBatch] = []

    def starts(table: pa.Table) -> np.ndarray:
        new = np.zeros(table.num_rows, bool)
        new[0] = True
        for k in keys:
            v = table.column(k).to_numpy()
            new[1:] |= v[1:] != v[:-1]
        return np.flatnonzero(new)

    for batch in batches:
        if not batch.num_rows:
            continue
        rest.append(batch)
        last = [batch.column(k)[batch.num_rows - 1].as_py() for k in keys]
        if [rest[0].column(k)[0].as_py() for k in keys] == last:
            continue
        table = pa.Table.from_batches(rest)
        first = starts(table)
        yield table.slice(0, first[-1]), first[:-1]
        rest = table.slice(first[-1]).combine_chunks().to_batches()
    if rest:
        table = pa.Table.from_batches(rest)
        yield table, starts(table)
