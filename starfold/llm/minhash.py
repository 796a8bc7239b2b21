"""Document fingerprints by one-permutation MinHash.

Each word shingle of a text is hashed once. The high bits of a hash choose one of the bins, and
each bin keeps its smallest hash. Empty bins copy from bins chosen by a fixed random sequence that
is the same for all documents (optimal densification), which keeps the estimate unbiased. Only the
low-order bits of each bin are stored; the estimate subtracts the matches that so few bits give by
chance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

BINS = 512
BITS = 4
SHINGLE_WORDS = 5
#: For each attempt and bin, the bin to copy from.
_DONORS = np.random.default_rng(11).integers(0, BINS, (1024, BINS), dtype=np.int16)


def _densify(values: np.ndarray, filled: np.ndarray) -> np.ndarray:
    if filled.sum() == 1:
        return np.full(BINS, values[filled][0])
    empty = np.flatnonzero(~filled)
    attempt = 0
    while len(empty):  # a few hundred attempts suffice but for a handful of bins; then they start over, shifted
        tries = _DONORS[attempt % 1024:attempt % 1024 + 32][:, (empty + attempt // 1024) % BINS]
        found = filled[tries]
        hit = found.any(axis=0)
        values[empty[hit]] = values[tries[found.argmax(axis=0), np.arange(len(empty))][hit]]
        empty = empty[~hit]
        attempt += 32
    return values


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The low-order bits of each bin, one byte per bin.

    Words are split at ASCII white space and compared as they are. A text with fewer words than a
    shingle has one shingle, all its words; a text without words has the empty shingle.
    """
    words = text.encode().split()
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if n > 1 else [b" ".join(words)]
    hashes = np.sort(np.fromiter(map(xxh64_intdigest, shingles, repeat(0)), np.uint64, n))
    bins = (hashes >> np.uint64(55)).astype(np.int64)
    first = np.flatnonzero(np.append(True, bins[1:] != bins[:-1]))
    values, filled = np.zeros(BINS, np.uint8), np.zeros(BINS, bool)
    values[bins[first]] = (hashes[first] & np.uint64((1 << BITS) - 1)).astype(np.uint8)
    filled[bins[first]] = True
    return values if filled.all() else _densify(values, filled)


def pack(values: np.ndarray) -> str:
    """Two bins a byte, as hex digits."""
    return (values[0::2] << 4 | values[1::2]).tobytes().hex()


def unpack(packed: str) -> np.ndarray:
    both = np.frombuffer(bytes.fromhex(packed), np.uint8)
    return np.stack([both >> 4, both & 15], axis=1).ravel()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common shingles, corrected for matches by chance."""
    chance = 2.0 ** -BITS
    return float(max(0.0, ((a == b).mean() - chance) / (1 - chance)))


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and packed ``fingerprint`` of each row's text; null texts count as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [pack(fingerprint(t.as_py() or "", shingle_words)) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.string())], ["doc_id", "fingerprint"])
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint string")


def beside_next(docs: DataFrame) -> DataFrame:
    """Lay documents out by descending doc_id so that each partition also holds its successor.

    Columns: ``doc_id``, ``text`` (null becomes empty) and ``lent``. Within a partition, rows are in
    order, and the row after the last is lent by the partition that follows (the first of all,
    after the last of all). Rows without a doc_id come last; rows that share one are in text order.
    Texts are shuffled once; only ids decide the layout.
    """
    spark = docs.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    low = -(1 << 63)
    ids = docs.select(F.coalesce("doc_id", F.lit(low)).alias("at"))
    shares = [i / n for i in range(1, n)]
    cuts = np.unique(np.array((ids.agg(F.percentile_approx("at", F.array(*map(F.lit, shares)), 10_000)).first()[0] or [])
                              if shares else [], np.int64))

    @F.pandas_udf("int")
    def part(at: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, at.to_numpy(), "right").astype(np.int32))

    heads = sorted((r.part, r.head) for r in ids.groupBy(part("at").alias("part")).agg(F.max("at").alias("head")).collect())
    lends = {head: heads[(i + 1) % len(heads)][0] for i, (_, head) in enumerate(heads)}
    keys = np.array(sorted(lends), np.int64)
    to = np.array([lends[k] for k in sorted(lends)], np.int32)

    @F.pandas_udf("int")
    def borrower(at: pd.Series) -> pd.Series:
        i = np.minimum(np.searchsorted(keys, at.to_numpy()), max(len(keys) - 1, 0))
        return pd.Series(to[i]).where(pd.Series(keys[i] == at.to_numpy())).astype("Int32") if len(keys) else pd.Series([None] * len(at), dtype="Int32")

    copies = F.array(F.struct(part("at").alias("part"), F.lit(False).alias("lent")),
                     F.struct(borrower("at").alias("part"), F.lit(True).alias("lent")))
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("doc_id", F.lit(low)).alias("at"))
            .withColumn("copy", F.explode(F.filter(copies, lambda c: c["part"].isNotNull())))
            .select("doc_id", "text", "at", "copy.part", "copy.lent")
            .repartitionById(n, "part").sortWithinPartitions("lent", F.desc("at"), "text")
            .select("doc_id", "text", "lent"))


def compare_with_next(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Fingerprint each text, and the same text after its second half was replaced.

    The last half of the code points (rounded down) gives way to the first as many of the next
    document by descending doc_id. Returns for each row ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, and ``near_edited`` and ``near_next``, the estimated
    likeness to the edited text and to the next document. A lone document is its own next one.
    """
    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            out = []
            for doc, text, lent in zip(*(c.to_pylist() for c in batch.columns)):
                own = fingerprint(text, shingle_words) if not lent or before else None
                if before:
                    old, was, its = before
                    half = len(was) // 2
                    edited = was[:len(was) - half] + text[:half]
                    other = fingerprint(edited, shingle_words)
                    out.append((old, len(was), hashlib.sha256(edited.encode()).hexdigest(), pack(its), pack(other),
                                likeness(its, other), likeness(its, own)))
                before = None if lent else (doc, text, own)
            yield pa.RecordBatch.from_pylist([dict(zip(names, o)) for o in out], schema=arrow)

    names = [c.split()[0] for c in schema.split(", ")]
    kinds = {"long": pa.int64(), "string": pa.string(), "double": pa.float64()}
    arrow = pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in schema.split(", ")])
    return beside_next(docs).mapInArrow(run, schema)
