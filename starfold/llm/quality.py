"""A quality score for documents: ridge regression on random Fourier features, then calibration.

Each document is described by a few statistics of its whole text. Cosines of random projections of
these statistics approximate a Gaussian kernel, so a linear fit on them bends like a kernel method
while its normal equations stay small: partitions sum them and the sums are added. The equations
are summed by fold, so that each fold's rows can be scored by a fit on the other folds; these
honest scores teach the isotonic calibration what share of documents is good at each score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.sources.store import checkpoint

FOLDS = 4
STATISTICS = ("log_words", "word_length", "word_length_spread", "distinct_words", "repeated_neighbours",
              "top_word", "upper", "digits", "marks", "doubled_marks", "odd_marks", "words_without_letters",
              "words_ending_in_marks", "lines_per_word", "repeated_lines", "stops")
_DOUBLED = regex.compile(rb"([^\w\s\x80-\xff])\1")


def describe(text: bytes | None) -> list[float]:
    """Statistics of a text, in the order of STATISTICS; all zero for a null or blank text."""
    words = text.split() if text else []
    if not words:
        return [0.0] * len(STATISTICS)
    n = len(words)
    codes = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    letters = codes[65:91].sum() + codes[97:123].sum() + codes[128:].sum()
    marks = codes[33:48].sum() + codes[58:65].sum() + codes[91:97].sum() + codes[123:127].sum()
    common = codes[[33, 34, 39, 40, 41, 44, 45, 46, 58, 59, 63]].sum()
    stops = codes[[33, 46, 63]].sum()
    lengths = np.fromiter(map(len, words), np.float64, n)
    counts = Counter(words)
    lines = text.split(b"\n")
    ends = sum(1 for w in words if w[-1] < 65 and w[-1:] not in b".,;:?!)'\"" and not w[-1:].isdigit())
    bare = sum(k for w, k in counts.items() if w.upper() == w.lower() and max(w) < 128)
    return [float(np.log1p(n)) / 5, lengths.mean() / 10, min(lengths.std(), 20) / 5, len(counts) / n ** 0.9,
            sum(map(bytes.__eq__, words, words[1:])) / n, max(counts.values()) / n,
            codes[65:91].sum() / max(letters, 1), codes[48:58].sum() / len(text), marks / n,
            len(_DOUBLED.findall(text)) / n, (marks - common) / n, bare / n,
            ends / n, len(lines) / n, 1 - len(set(lines)) / len(lines), stops / n]


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``stats`` (array of doubles) for each row of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = [describe(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(stats, pa.list_(pa.float64()))], ["doc_id", "stats"])
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, "doc_id long, stats array<double>")


@dataclass
class QualityModel:
    """Scales, random projections, ridge weights and the calibration's steps."""

    centre: np.ndarray
    scale: np.ndarray
    projection: np.ndarray
    phase: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    shares: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        z = np.clip((stats - self.centre) / self.scale, -6, 6)
        waves = np.cos(z @ self.projection + self.phase) * np.sqrt(2 / len(self.phase))
        return np.hstack([waves, np.ones((len(z), 1))])

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.features(stats) @ self.weights, self.steps, self.shares)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``values`` in weighted squares (pool adjacent violators)."""
    pools: list[list[float]] = []
    for v, w in zip(values, weights):
        pools.append([v, w, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v2, w2, n2 = pools.pop()
            v1, w1, n1 = pools[-1]
            pools[-1] = [(v1 * w1 + v2 * w2) / (w1 + w2), w1 + w2, n1 + n2]
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def _arrays(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch.column("stats").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def fit_quality(labelled: DataFrame, features: int = 256, kernel_width: float = 4.0, ridge: float = 1e-3,
                seed: int = 5, max_rows: int = 200_000) -> QualityModel | None:
    """Fit on rows with ``doc_id``, ``stats`` and ``quality`` (0 or 1).

    Rows with a null among the three are left out; None is returned if none is left. Of more than
    ``max_rows`` rows, a share that gives about so many is taken by a hash of the id, so the fit's
    cost is bounded.
    """
    rows = labelled.where("doc_id is not null and stats is not null and quality is not null")
    n = rows.count()
    if not n:
        return None
    if n > max_rows:
        rows = rows.where(F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 20)) < (max_rows << 20) // n)
    rows = checkpoint(rows.select("stats", F.col("quality").cast("double").alias("quality"),
                                  F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id"), F.lit(FOLDS)).cast("int").alias("fold"))
                      .repartition(16))
    width = len(STATISTICS)
    spread = rows.select(*[f(F.col("stats")[i]).alias(f"{k}{i}") for i in range(width)
                           for k, f in (("m", F.avg), ("s", F.stddev_pop))]).first()
    rng = np.random.default_rng(seed)
    scale = np.array([spread[f"s{i}"] for i in range(width)])
    model = QualityModel(np.array([spread[f"m{i}"] for i in range(width)]), np.where(scale > 1e-9, scale, 1.0),
                         rng.normal(size=(width, features)) / kernel_width, rng.uniform(0, 2 * np.pi, features),
                         np.zeros(features + 1), np.array([0.0]), np.array([0.0]))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FOLDS, features + 1, features + 2))
        for batch in batches:
            x = model.features(_arrays(batch, width))
            fold, y = batch.column("fold").to_numpy(), batch.column("quality").to_numpy()
            for k in range(FOLDS):
                own = x[fold == k]
                total[k] += own.T @ np.column_stack([own, y[fold == k]])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["sums"])

    total = sum(np.frombuffer(r.sums).reshape(FOLDS, features + 1, features + 2)
                for r in rows.mapInArrow(sums, "sums binary").toLocalIterator())

    def solve(equations: np.ndarray) -> np.ndarray:
        a, b = equations[:, :-1], equations[:, -1]
        return np.linalg.solve(a + ridge * max(a[-1, -1], 1) * np.eye(len(b)) / features, b)

    model.weights = solve(total.sum(axis=0))
    folds = np.stack([solve(total.sum(axis=0) - total[k]) for k in range(FOLDS)])

    def honest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, fold = model.features(_arrays(batch, width)), batch.column("fold").to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(np.einsum("ij,ij->i", x, folds[fold]).round(2)), batch.column("quality")],
                                             ["raw", "quality"])

    steps = (rows.mapInArrow(honest, "raw double, quality double").groupBy("raw")
             .agg(F.avg("quality").alias("share"), F.count("*").alias("n")).orderBy("raw").collect())
    model.steps = np.array([s.raw for s in steps])
    model.shares = np.clip(isotonic(np.array([s.share for s in steps]), np.array([float(s.n) for s in steps])), 0, 1)
    return model


def score_quality(docs: DataFrame, labels: DataFrame, learn_from=None, **options) -> DataFrame:
    """Score every document: ``doc_id`` and ``score``, the likelihood that its quality label is 1.

    ``labels`` has ``doc_id`` and ``quality``; ``learn_from`` is a condition on doc_id that limits
    the labels used. Nothing but the text enters a score. Null and empty texts are scored like a
    text without words. Without any usable label, each score is 0.5. Options go to
    :func:`fit_quality`.
    """
    stats = checkpoint(document_statistics(docs))
    usable = labels.select("doc_id", "quality").where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    if learn_from is not None:
        usable = usable.where(learn_from)
    model = fit_quality(stats.join(usable, "doc_id"), **options)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _arrays(batch, len(STATISTICS))
            scores = model.score(x) if model else np.full(len(x), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])
    return stats.mapInArrow(run, "doc_id long, score double")
