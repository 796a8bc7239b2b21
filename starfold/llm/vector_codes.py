"""Compressing vectors to a few bytes: one codebook entry for each part of a vector.

Vectors are made integer and cut into parts. Each part has a codebook, fitted in a fixed number of
rounds: every part goes to its nearest entry, and entries move to the mean of their parts. As the
components are integers, a batch of vectors holds few different values in each position. Their squared
differences to all entries are tabulated once, and the distances of whole parts are then gathered from
these tables and added up. All sums are exact, so the result doesn't depend on how rows are spread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.operators.skew import hot_keys, join_beside_hot
from starfold.sources.store import checkpoint

#: Components are kept within this range, so that sums of squared differences fit in 64 bits.
WIDEST = 1 << 24


def whole_numbers(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id``, ``label`` and ``v``, the components times ``scale`` rounded down, of all usable vectors."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    whole = lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(WIDEST)), F.lit(-WIDEST)).cast("int")
    return vectors.where(F.col("embedding").isNotNull() & F.forall("embedding", finite)).select(
        "vec_id", "label", F.transform("embedding", whole).alias("v"))


def nearest_entries(values: np.ndarray, entries: np.ndarray, rows: int = 1000) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each row, the first one on ties, and its squared distance."""
    reach = int(max(np.abs(values).max(initial=0), np.abs(entries).max(initial=0)))
    kind = np.int32 if (2 * reach) ** 2 * max(1, entries.shape[1]) < 1 << 31 else np.int64
    tables = []
    for position in range(values.shape[1]):
        known, code = np.unique(values[:, position], return_inverse=True)
        tables.append((np.square(np.subtract.outer(known, entries[:, position])).astype(kind), code))
    best, error = np.empty(len(values), np.int64), np.empty(len(values), np.int64)
    for at in range(0, len(values), rows):
        part = slice(at, at + rows)
        total = np.zeros((len(values[part]), len(entries)), kind)
        for table, code in tables:
            total += table[code[part]]
        best[part] = total.argmin(1)
        error[part] = total[np.arange(len(total)), best[part]]
    return best, error


def _matrix(batch: pa.RecordBatch, length: int) -> np.ndarray:
    """The vectors of a batch as rows, with zeros behind them up to ``length``: these change no distance."""
    values = batch.column("v").flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.int64)
    return np.pad(values, ((0, 0), (0, length - values.shape[1])))


def _moved(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks after one round; entries that no part is nearest to stay as they are."""
    parts, entries, width = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, width + 1), np.int64)  # the last column counts
        for batch in batches:
            if batch.num_rows:
                for p, values in enumerate(np.split(_matrix(batch, parts * width), parts, axis=1)):
                    best, _ = nearest_entries(values, books[p])
                    order = np.argsort(best, kind="stable")
                    used, first = np.unique(best[order], return_index=True)
                    total[p, used, :width] += np.add.reduceat(values[order], first, axis=0)
                    total[p, used, width] += np.diff(np.append(first, len(best)))
        flat = total.ravel()
        at = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(flat[at])], ["at", "total"])

    total = np.zeros(parts * entries * (width + 1), np.int64)
    for at, n in rows.select("v").mapInArrow(sums, "at long, total long").groupBy("at").agg(F.sum("total")).collect():
        total[at] = n
    total = total.reshape(parts, entries, width + 1)
    count = total[:, :, width:]
    return np.where(count > 0, total[:, :, :width] // np.maximum(count, 1), books)


def compress(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """Code every vector by its nearest codebook entries; return the coded rows and the codebooks.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``; other columns are ignored. Rows whose vector is null
    or holds null or non-finite components are left out. The coded rows have ``vec_id``, ``label``, ``code``
    (for each part, the entry's number in two hex digits, or more for over 256 entries) and ``error`` (the
    squared distance to the coded vector). The codebooks are whole numbers by part, entry and position.

    Codebooks start from the vectors with the smallest ids; equal ids go by their vectors. Of vectors of
    different lengths, those of the commonest length are coded and the others have a null code and error.
    A length that ``parts`` doesn't divide is filled up with zeros. An empty table gives an empty one.

    The driver holds the codebooks and their sums, whose size doesn't depend on the number of vectors.
    """
    rows = checkpoint(whole_numbers(vectors, scale))
    schema = "vec_id long, label {}, code string, error long".format(rows.schema["label"].dataType.simpleString())
    sizes = rows.groupBy(F.size("v").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if sizes is None:
        return rows.sparkSession.createDataFrame([], schema), np.zeros((parts, 0, 0), np.int64)
    length = -(-sizes["length"] // parts) * parts
    same = rows.where(F.size("v") == sizes["length"])
    start = same.orderBy(F.asc_nulls_last("vec_id"), "v").select("v").limit(entries).collect()
    books = np.zeros((len(start), length), np.int64)
    books[:, :sizes["length"]] = [r["v"] for r in start]
    books = np.stack(np.split(books, parts, axis=1))
    for _ in range(rounds):
        books = _moved(same, books)
    digits = max(2, len(f"{entries - 1:x}"))

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([f"{i:0{digits}x}" for i in range(entries)], object)
        for batch in batches:
            if batch.num_rows:
                code, error = np.full(batch.num_rows, "", object), np.zeros(batch.num_rows, np.int64)
                for p, values in enumerate(np.split(_matrix(batch, length), parts, axis=1)):
                    best, far = nearest_entries(values, books[p])
                    code, error = code + names[best], error + far
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(code, pa.string()), pa.array(error)],
                                                 ["vec_id", "label", "code", "error"])

    others = rows.where(F.size("v") != sizes["length"]).select("vec_id", "label", F.lit(None).cast("string").alias("code"),
                                                               F.lit(None).cast("long").alias("error"))
    return same.mapInArrow(codes, schema).unionByName(others), books


def with_label_errors(coded: DataFrame) -> DataFrame:
    """Add ``label_error``, the errors of all rows of the same label added up; rows without a label share one sum (null if it exceeds 64 bits).

    A label may have any share of the rows: the sums of common labels are sent to the rows, not the reverse.
    """
    coded = checkpoint(coded.withColumns({"_none": F.col("label").isNull(), "_label": F.hash("label")}))
    sums = checkpoint(coded.groupBy("_none", "_label", F.col("label").alias("_value")).agg(F.count("*").alias("_rows"), F.try_sum("error").alias("label_error")))
    same = F.col("label").eqNullSafe(F.col("_value"))
    joined = join_beside_hot(coded, sums.drop("_rows"), hot_keys(sums, "_rows"), ["_none", "_label"], same)
    return joined.drop("_none", "_label", "_value")


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in order, written as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
