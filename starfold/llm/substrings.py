"""Removing passages that repeat across documents, found by super-k-mers.

A window is a fixed number of consecutive words. Its minimiser is the smallest hash among the
shorter word runs inside it, so equal windows have equal minimisers, and neighbouring windows mostly
share theirs. Consecutive windows with one minimiser form a super-k-mer and travel together, as one
packed string, to the minimiser's bucket. There the windows are unpacked and sorted, which brings
equal windows together and tells the first document of each.

Only minimisers that occur in several documents can have repeated windows, so only their
super-k-mers travel. Equal super-k-mers are merged on the way. A minimiser that still has very many
different super-k-mers has its windows counted one by one, spread by their own hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh64_intdigest

from starfold.llm.groups import whole_groups
from starfold.sources.store import checkpoint

WINDOW = 50
RUN = 8
#: Number of windows that stands for all of a document.
ALL = 1 << 30
SPANS = "array<struct<at: int, n: int, low: long>>"
_SPANS = pa.list_(pa.struct([("at", pa.int32()), ("n", pa.int32()), ("low", pa.int64())]))


def super_kmers(words: list[bytes], window: int, run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and minimiser of each super-k-mer of a text."""
    if len(words) < window:
        return (np.zeros(0, np.int64),) * 3
    one = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    n = len(words) - run + 1
    low = np.zeros(n, np.uint64)
    for i in range(run):
        low = low * np.uint64(0x9E3779B97F4A7C15) + one[i:i + n]
    low ^= low >> np.uint64(32)
    low *= np.uint64(0xD6E8FEB86659FD93)
    low ^= low >> np.uint64(32)
    width, covered = window - run + 1, 1
    while covered < width:  # minima over ranges that double in width
        step = min(covered, width - covered)
        low = np.minimum(low[:-step], low[step:])
        covered += step
    first = np.flatnonzero(np.append(True, low[1:] != low[:-1]))
    return first, np.diff(np.append(first, len(low))), low[first].view(np.int64)


def _minimisers(window: int, run: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(super_kmers((t.as_py() or b"").split(), window, run)[2]) for t in batch.column("text")]
            row = np.repeat(np.arange(len(found)), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(row)), batch.column("print").take(pa.array(row)),
                                              pa.array(np.concatenate(found))], ["doc_id", "print", "minimiser"])
    return of


def _packed(window: int, run: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                rows, firsts, sizes, keys, strings = [], [], [], [], []
                for i, (text, shared) in enumerate(zip(part.column("text").to_pylist(), part.column("shared"))):
                    words = text.split()
                    first, n, key = super_kmers(words, window, run)
                    for k in np.flatnonzero(np.isin(key, shared.values.to_numpy())):
                        rows.append(i)
                        firsts.append(int(first[k]))
                        sizes.append(int(n[k]))
                        keys.append(int(key[k]))
                        strings.append(b" ".join(words[first[k]:first[k] + n[k] + window - 1]))
                row = pa.array(rows, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(row), part.column("print").take(row), pa.array(firsts, pa.int32()), pa.array(sizes, pa.int32()), pa.array(keys, pa.int64()),
                     pa.array([xxh3_128_digest(s) for s in strings], pa.binary()), pa.array(strings, pa.binary())],
                    ["doc_id", "print", "first", "n", "minimiser", "name", "packed"])
    return of


def windows_of(packed: bytes, window: int) -> list[bytes]:
    """The windows in a packed string, in order."""
    ends = list(accumulate((len(w) + 1 for w in packed.split(b" ")), initial=0))
    return [packed[a:b - 1] for a, b in zip(ends, ends[window:])]


def _count(window: int):
    def spans(lows: list[int]) -> list[dict]:
        lows = np.array(lows)
        at = np.flatnonzero(np.append(True, lows[1:] != lows[:-1]))
        return [{"at": a, "n": n, "low": low} for a, n, low in
                zip(at.tolist(), np.diff(np.append(at, len(lows))).tolist(), lows[at].tolist())]

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, first in whole_groups(batches, ["minimiser"]):
            packed, low = table.column("packed").to_pylist(), table.column("low").to_pylist()
            found = []
            for a, b in zip(first, np.append(first[1:], len(low))):
                if b == a + 1:
                    found.append([{"at": 0, "n": packed[a].count(b" ") + 2 - window, "low": low[a]}])
                    continue
                mine = [windows_of(p, window) for p in packed[a:b]]
                lows = [[0] * len(w) for w in mine]
                last, lowest = None, 0
                for text, doc, k, i in sorted((w, low[a + k], k, i) for k, ws in enumerate(mine) for i, w in enumerate(ws)):
                    if text != last:
                        last, lowest = text, doc
                    lows[k][i] = lowest
                found += map(spans, lows)
            yield pa.RecordBatch.from_arrays([table.column("name").combine_chunks(), pa.array(found, _SPANS)], ["name", "spans"])
    return of


def _singly(window: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            windows = [windows_of(p, window) for p in batch.column("packed").to_pylist()]
            n = [len(w) for w in windows]
            row = pa.array(np.repeat(np.arange(len(n)), n))
            at = np.concatenate([np.arange(k) for k in n]) if n else np.zeros(0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("name").take(row), batch.column("low").take(row), pa.array(at.astype(np.int32)),
                 pa.array([xxh3_128_digest(w) for ws in windows for w in ws], pa.binary())], ["name", "low", "at", "window"])
    return of


def _strip(window: int, carried: list[str]):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for text, repeats in zip(batch.column("text").to_pylist(), batch.column("repeats").to_pylist()):
                words = (text or b"").split()
                n_words.append(len(words))
                if repeats and len(words) >= window:
                    keep = np.ones(len(words), bool)
                    for r in repeats:
                        keep[r["at"]:r["at"] + r["n"] + window - 1] = False
                    words = [words[i] for i in np.flatnonzero(keep)]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in carried), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary())],
                [*carried, "n_words", "n_removed", "kept"])
    return of


def _find_repeats(texts: DataFrame, window: int = WINDOW, run: int = RUN, most_in_bucket: int = 2000) -> DataFrame:
    """Windows to remove, as ``repeats`` (first window and number of windows) by ``doc_id`` and ``print``."""
    n = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = ["doc_id", "print"]
    texts = texts.where("doc_id is not null and text is not null")
    # A copy of an earlier text repeats it from end to end, so it needs no search of its own.
    whole = texts.select(*key, F.xxhash64(F.lit(1), "text").alias("check"))
    first = whole.groupBy("print", "check").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    copies = checkpoint(whole.join(first, ["print", "check"]).where("doc_id > low").select(*key))

    held = checkpoint(texts.mapInArrow(_minimisers(window, run), "doc_id long, print long, minimiser long")
                      .join(copies, key, "left_anti"))
    shared = (held.groupBy("minimiser").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
              .where("low < high").select("minimiser"))
    marked = held.join(shared, "minimiser").groupBy(*key).agg(F.collect_set("minimiser").alias("shared"))
    travelling = checkpoint(texts.join(marked, key).mapInArrow(
        _packed(window, run), "doc_id long, print long, first int, n int, minimiser long, name binary, packed binary"))

    # A minimiser with a single super-k-mer has nothing to count: its windows are all in the same documents.
    several = checkpoint(travelling.select("minimiser", "name").distinct().groupBy("minimiser").agg(F.count("*").alias("names"))
                         .where("names > 1"))
    one_span = F.array(F.struct(F.lit(0).alias("at"), "n", "low")).alias("spans")
    alone = (travelling.join(several, "minimiser", "left_anti").groupBy("name")
             .agg(F.min("doc_id").alias("low"), F.max("n").alias("n")).select("name", one_span))
    strings = (travelling.join(several, "minimiser").groupBy("minimiser", "names", "name", "packed").agg(F.min("doc_id").alias("low")))
    lows = alone.union(strings.where(F.col("names") <= most_in_bucket).repartition(n, "minimiser").sortWithinPartitions("minimiser")
                       .select("minimiser", "name", "packed", "low").mapInArrow(_count(window), f"name binary, spans {SPANS}"))
    if not several.where(F.col("names") > most_in_bucket).isEmpty():
        single = checkpoint(strings.where(F.col("names") > most_in_bucket).select("name", "packed", "low")
                            .mapInArrow(_singly(window), "name binary, low long, at int, window binary"))
        again = (single.join(single.groupBy("window").agg(F.min("low").alias("first"), F.max("low").alias("last")).where("first < last"), "window")
                 .groupBy("name").agg(F.collect_list(F.struct("at", F.lit(1).alias("n"), F.col("first").alias("low"))).alias("again")))
        own = single.groupBy("name").agg(F.min("low").alias("low"), (F.max("at") + 1).alias("n")).select("name", one_span)
        lows = lows.union(own.join(again, "name", "left").select(
            "name", F.concat("spans", F.coalesce("again", F.array().cast(SPANS))).cast(SPANS)))
    passages = (travelling.select(*key, "first", "name").join(lows, "name")
                .select(*key, F.transform(F.filter("spans", lambda s: s["low"] < F.col("doc_id")),
                                          lambda s: F.struct((s["at"] + F.col("first")).alias("at"), s["n"].alias("n"))).alias("found"))
                .where(F.size("found") > 0).groupBy(*key).agg(F.flatten(F.collect_list("found")).alias("repeats")))
    everything = F.array(F.struct(F.lit(0).alias("at"), F.lit(ALL).alias("n"))).alias("repeats")
    return passages.union(copies.distinct().select(*key, everything))


def _texts(docs: DataFrame, *more) -> DataFrame:
    text = F.col("text").cast("binary")
    return docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("print"), *more)


def remove_repeats(docs: DataFrame, window: int = WINDOW, **options) -> DataFrame:
    """Remove each word covered by a window that also starts in a document with a smaller doc_id.

    ``docs`` needs ``doc_id`` and ``text``. Words are split at ASCII white space and compared as they
    are; windows are judged on the input, not on what is left of it. Returns one row per input row:
    ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the kept words joined by one space. Null
    texts have no words. Texts shorter than a window and rows without a doc_id stay whole. Rows that
    share a doc_id are one document: none of them is before another.

    Buckets with over ``most_in_bucket`` different super-k-mers are counted window by window.
    """
    texts = _texts(docs)
    return (texts.join(_find_repeats(texts, window, **options), ["doc_id", "print"], "left").select("doc_id", "text", "repeats")
            .mapInArrow(_strip(window, ["doc_id"]), "doc_id long, n_words long, n_removed long, kept binary")
            .withColumn("kept", F.col("kept").cast("string")))


def cut_repeats(docs: DataFrame, window: int = WINDOW, **options) -> DataFrame:
    """Return ``docs`` with shorter texts: without the words that :func:`remove_repeats` removes.

    Texts that lose no word stay as they are; the others have their words joined by one space. If
    there is a column ``n_chars``, it follows the text. All other columns stay.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    texts = _texts(docs, F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in others]).alias("row"))
    stripped = (texts.join(_find_repeats(_texts(docs), window, **options), ["doc_id", "print"], "left").select("doc_id", "text", "repeats", "row"))
    carried = stripped.select("doc_id", "text", "row")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in carried.schema)
    cut = stripped.mapInArrow(_strip(window, carried.columns), f"{schema}, n_words long, n_removed long, kept binary")
    changed = F.col("n_removed") > 0
    text = F.when(changed, F.col("kept")).otherwise(F.col("text")).cast("string")
    columns = {"doc_id": F.col("doc_id"), "text": text} | {c: F.col(f"row.`{c}`") for c in others}
    if "n_chars" in others:
        columns["n_chars"] = F.when(changed, F.char_length(text).cast(docs.schema["n_chars"].dataType)).otherwise(columns["n_chars"])
    return cut.select(*[columns[c].alias(c) for c in docs.columns])
