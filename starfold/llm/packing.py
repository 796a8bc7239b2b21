"""Packing documents into training sequences of bounded length with little padding.

Documents are cut where a sequence is full. Whole pieces are sequences of their own; what is left of
each document is packed by first-fit decreasing: the longest piece first, each into the first
sequence with room for it. A tournament tree over the sequences' free space finds that sequence in
logarithmic time. Groups of documents drawn at random are packed independently. Pieces arrive sorted and
leave as soon as they have their place, so a task holds the tree and a few pieces, but never a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from starfold.llm.tokens import encoder
from starfold.sources.store import checkpoint

LENGTH = 1024


class Bins:
    """Bins of equal capacity, as many as needed; items go into the first bin with room."""

    def __init__(self, capacity: int):
        self._capacity, self._leaves = capacity, 1
        self._free = [0, capacity]  # each node from 1 on holds the most free space below it

    def _double(self) -> None:
        free, width = [0, self._capacity], 1
        while width <= self._leaves:
            free += self._free[width:2 * width] + [self._capacity] * width
            width *= 2
        self._free, self._leaves = free, width

    def place(self, n: int) -> tuple[int, int]:
        """Bin and offset of the next item, which is no longer than the capacity."""
        if self._free[1] < n:
            self._double()
        free, node = self._free, 1
        while node < self._leaves:
            node *= 2
            if free[node] < n:
                node += 1
        at = node - self._leaves, self._capacity - free[node]
        free[node] -= n
        while node > 1:
            node //= 2
            most = max(free[2 * node], free[2 * node + 1])
            if free[node] == most:
                break
            free[node] = most
        return at


def token_pieces(docs: DataFrame, tokenizer: str, length: int = LENGTH, end_id: int = 0) -> DataFrame:
    """Encode whole texts, end each with ``end_id`` and cut them every ``length`` ids.

    Null texts count as empty. Columns: ``doc_id``, ``start``, ``length``, ``ids`` and ``doc_tokens``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            for rows in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                row, start, size, total, encoded = [], [], [], [], []
                for i, ids in enumerate(encoder(tokenizer).encode([t or "" for t in rows.column("text").to_pylist()])):
                    ids += end
                    encoded.append(ids)
                    n = len(ids) // 4
                    for at in range(0, n, length):
                        row.append(i)
                        start.append(at)
                        size.append(min(length, n - at))
                        total.append(n)
                pieces = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *size]), pa.int32()), pa.array(np.frombuffer(b"".join(encoded), np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(pa.array(row, pa.int32())), *(pa.array(c, pa.int64()) for c in (start, size)), pieces, pa.array(total, pa.int64())],
                    ["doc_id", "start", "length", "ids", "doc_tokens"])
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, start long, length long, ids array<int>, doc_tokens long")


def pack(pieces: DataFrame, length: int = LENGTH, tokens_per_group: int = 2_000_000, seed: int = 3) -> DataFrame:
    """Place each piece in a sequence: adds ``sequence_id`` and ``offset``, gapless from 0 in each.

    ``pieces`` needs ``doc_id``, ``start`` and ``length`` (at most ``length``). All other columns stay; those named
    as the added ones are replaced. Pieces of full length are sequences of their own and aren't shuffled. The
    others are dealt to groups by a hash of their values. Ties in length go by doc_id and start. Ids may be
    null or repeat: each piece is placed on its own. No pieces give an empty table.
    """
    pieces = checkpoint(pieces.drop("sequence_id", "offset"))
    names = [F.col(f"`{c}`") for c in pieces.columns]
    rest = pieces.where(F.col("length") < length)
    groups = max(1, -(-(rest.agg(F.sum("length")).first()[0] or 0) // tokens_per_group))
    n = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped = (rest.select(F.struct(*names).alias("piece"), F.pmod(F.xxhash64(F.lit(seed), *names), F.lit(groups)).alias("group"), "length", "doc_id", "start")
               .repartition(n, "group").sortWithinPartitions("group", F.desc("length"), "doc_id", "start").select("piece", "group", "length"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, bins = None, None
        for batch in batches:
            sequence, offset = [], []
            for group, size in zip(batch.column("group").to_pylist(), batch.column("length").to_pylist()):
                if group != current:
                    current, bins = group, Bins(length)
                bin_, at = bins.place(size)
                sequence.append((group << 32) + bin_ << 1)
                offset.append(at)
            yield pa.RecordBatch.from_arrays([batch.column("piece"), pa.array(sequence, pa.int64()), pa.array(offset, pa.int64())],
                                             ["piece", "sequence_id", "offset"])

    placed = grouped.mapInArrow(run, StructType([StructField("piece", pieces.schema), StructField("sequence_id", LongType()), StructField("offset", LongType())]))
    # Odd numbers are left to the full pieces, whose place in the stored table makes them unique.
    full = pieces.where(F.col("length") == length).withColumns({
        "sequence_id": F.shiftleft(F.monotonically_increasing_id(), 1) + 1, "offset": F.lit(0).cast("long")})
    return full.unionByName(placed.select("piece.*", "sequence_id", "offset"))
