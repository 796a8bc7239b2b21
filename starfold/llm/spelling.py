"""Grouping the spelling variants of a corpus: rare words one edit away from a much commoner one.

A word's letter counts are a vector. One inserted or deleted letter moves it by a squared distance of one,
one replaced letter by two, so only words at most two apart can be variants. The distances of whole
blocks of words come from one matrix product each, and the few pairs that are near are then compared
letter by letter.

Blocks hold words of equal length that have equally many letters of each of a few sets. One edit
changes these numbers by one at most, so a word is compared with its own block and its neighbours,
and the work for a word stays far below the number of words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.llm.groups import into_cells, whole_groups
from starfold.sources.store import checkpoint

#: Number of letter sets: letters belong to them by their code point, modulo this number.
SETS = 5
_STEP = np.random.default_rng(13).integers(1 << 62, size=SETS, dtype=np.int64)
#: One word is compared with: its own block, one letter more in a set, one letter moved from a set to an earlier one.
_MOVES = [(None, None), *((i, None) for i in range(SETS)), *((i, j) for j in range(SETS) for i in range(j))]


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all words in a row, and where each word starts, with the end."""
    texts = words.to_pylist()
    return np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32), np.cumsum([0, *map(len, texts)])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the blocks each word is in: its own first, then those it visits."""
    for batch in batches:
        codes, ends = _letters(batch.column("word"))
        row = np.repeat(np.arange(batch.num_rows), np.diff(ends))
        held = np.bincount(row * SETS + codes % SETS, minlength=batch.num_rows * SETS).reshape(-1, SETS)
        own = held @ _STEP  # wraps around; moving a letter between sets changes it by a constant
        blocks = np.stack([own + (0 if i is None else _STEP[i]) - (0 if j is None else _STEP[j]) for i, j in _MOVES], 1)
        possible = np.stack([np.ones(len(own), bool) if j is None else held[:, j] > 0 for _, j in _MOVES], 1)
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, possible.sum(1).cumsum()), pa.int32()), pa.array(blocks[possible]))
        yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), lists], ["word", "n", "blocks"])


def one_edit_apart(a: np.ndarray, b: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Which rows of ``a`` and ``b`` differ by exactly one edit; both are filled up with zeros.

    ``longer`` tells how many letters the row of ``a`` has more. Two neighbours in length differ by one edit
    if leaving out the first letter of the longer one that differs makes them equal.
    """
    a, b, longer = np.where(longer[:, None] < 0, b, a), np.where(longer[:, None] < 0, a, b), np.abs(longer)
    differ = a != b
    first = differ.argmax(1)
    moved = np.ones_like(differ)
    moved[:, :-1] = a[:, 1:] == b[:, :-1]
    without = (moved | (np.arange(a.shape[1]) < first[:, None])).all(1) & differ.any(1)
    return np.where(longer == 0, differ.sum(1) == 1, (longer == 1) & without)


def _near_pairs(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """For each word, the words one edit away that share a block with it, with their counts."""
    for table, first in whole_groups(batches, ["block", "cell"]):
        words, n = table.column("word").combine_chunks(), table.column("n").combine_chunks()
        home, visits, own = (table.column(c).to_numpy() for c in ("home", "visits", "own"))
        codes, ends = _letters(words)
        size = np.diff(ends)
        _, column = np.unique(codes, return_inverse=True)
        column %= 256  # more letters than this share columns, which brings no two words further apart
        word, near = [], []
        for a, b in zip(first, [*first[1:], table.num_rows]):
            homes, guests = a + np.flatnonzero(home[a:b]), a + np.flatnonzero(visits[a:b])
            if not len(homes) or len(guests) < 2:
                continue
            at = np.arange(ends[a], ends[b])
            row = np.repeat(np.arange(b - a), size[a:b])
            width = int(column[at].max()) + 1
            counts = np.bincount(row * width + column[at], minlength=(b - a) * width).reshape(b - a, width).astype(np.float32)
            letters = np.zeros((b - a, size[a:b].max()), np.uint32)
            letters[row, at - np.repeat(ends[a:b], size[a:b])] = codes[at]
            length = np.square(counts).sum(1)
            for few in (homes[i:i + rows] for i in range(0, len(homes), rows)):
                apart = length[few - a][:, None] + length[guests - a] - 2 * (counts[few - a] @ counts[guests - a].T)
                i, j = np.nonzero(apart <= 2)
                i, j = few[i], guests[j]
                for some in (slice(s, s + 100_000) for s in range(0, len(i), 100_000)):
                    x, y = i[some], j[some]
                    edit = one_edit_apart(letters[x - a], letters[y - a], size[x] - size[y])
                    x, y = x[edit], y[edit]
                    back = ~own[y]  # words of the same block meet twice, once from either side
                    word += [x, y[back]]
                    near += [y, x[back]]
        if word:
            word, near = pa.array(np.concatenate(word)), pa.array(np.concatenate(near))
            yield pa.RecordBatch.from_arrays([words.take(word), words.take(near), n.take(near)], ["word", "near", "near_n"])


def group_variants(words: DataFrame, least_letters: int = 7, least_count: int = 2, times: int = 10,
                   rows_per_cell: int = 8000) -> DataFrame:
    """Find the usual form of each word's spelling.

    ``words`` has one row for each occurrence, in column ``word``; other columns are ignored, and so are null
    words, those with fewer than ``least_letters`` code points and those that occur less than
    ``least_count`` times. Words are near if they differ by exactly one inserted, deleted or replaced
    code point. A word's ``form`` is its commonest near word (the first in code-point order on ties), if
    that is at least ``times`` as common as the word.

    The result has one row for each word: ``word``, ``form`` (null if none), ``root`` (reached from the word by
    following forms to the last; the word itself if it has none), ``n`` (occurrences), ``n_near`` (near words)
    and ``form_n`` (occurrences of the form). No words give an empty table.
    """
    if times < 2:
        raise ValueError("a form must be at least twice as common as its variants")
    counted = checkpoint(words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count))
    blocks = counted.mapInArrow(_blocks, "word string, n long, blocks array<long>")
    placed = blocks.select("word", "n", F.posexplode("blocks").alias("pos", "block")).select(
        "block", "word", "n", (F.col("pos") == 0).alias("home"), (F.col("pos") == 0).alias("own"))
    near = into_cells(placed, "block", "word", rows_per_cell).mapInArrow(_near_pairs, "word string, near string, near_n long")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best"))
    usual = -F.col("best.less") >= times * F.col("n")
    formed = checkpoint(counted.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.less")).alias("form_n")))

    # Each form is much commoner than the word before, so a chain is short. Every round doubles the steps taken.
    most = formed.agg(F.max("n")).first()[0] or 1
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(1 + math.log(most, times)))):
        roots = checkpoint(roots)
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
