"""Token ids of documents as ORC files that readers can split and skip through.

Files hold documents in ascending doc_id order. ORC run-length encodes the integer ids, and its row
indexes and Bloom filters on doc_id let a reader skip stripes by their metadata alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starfold.llm.tokens import encoder

COLUMNS = "doc_id long, part int, before long, n_tokens long, ids array<int>"


def _encode(tokenizer: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, part = 0, TaskContext.get().partitionId()
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            for rows in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                ids = [i + end for i in encoder(tokenizer).encode([t or "" for t in rows.column("text").to_pylist()])]
                n = np.array([len(i) // 4 for i in ids], np.int64)
                ends = np.cumsum(n)
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(np.frombuffer(b"".join(ids), np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(np.full(len(n), part, np.int32)), pa.array(before + ends - n), pa.array(n), lists],
                    ["doc_id", "part", "before", "n_tokens", "ids"])
                before += int(ends[-1])
    return run


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode whole texts and write them to ORC files in the new folder ``path``.

    ``docs`` needs ``doc_id`` and ``text``; null texts count as empty. Each document's ids end with
    ``end_id``. ``tokenizer`` is the path of a tokenizers file that every worker can read. Rows
    without a doc_id come first; rows that share one are all written, in text order.
    """
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (docs.select("doc_id", "text").repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(_encode(tokenizer, end_id), COLUMNS)
     .write.option("orc.create.index", "true").option("orc.bloom.filter.columns", "doc_id")
     .option("orc.row.index.stride", "1000").option("compression", "lz4").orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents in ``path``: ``doc_id``, ``start`` (ids of all documents before), ``n_tokens``, ``ids``.

    The counts of earlier files are broadcast, one row for each file. Conditions on ``doc_id`` reach the files, where indexes and Bloom filters skip what can't match.
    """
    rows = spark.read.schema(COLUMNS).orc(path)
    parts = (rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)),
                                        F.lit(0)).alias("ahead")))
    return rows.join(F.broadcast(parts), "part").select("doc_id", (F.col("ahead") + F.col("before")).alias("start"), "n_tokens", "ids")


def with_checksums(documents: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, over the ids as little-endian unsigned 32-bit integers; other columns stay."""
    names = documents.columns
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            values, ends = ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
            crcs = [zlib.crc32(values[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(crcs, pa.int64()) if c == "ids" else batch.column(c) for c in names],
                                             ["ids_crc32" if c == "ids" else c for c in names])

    schema = ", ".join("ids_crc32 long" if f.name == "ids" else f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return documents.mapInArrow(run, schema)
