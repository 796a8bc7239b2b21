"""Near-duplicate documents by SimHash fingerprints and anchor points.

Two fingerprints of 64 bits that differ in at most four bits are found without comparing all
pairs. The bits are cut in three pieces. If four bits differ, then at most one differs in the first
piece, or at most one in the second, or none in the third. Each of the first two pieces has its own
covering code: the product of the perfect [15, 11] Hamming code and all words over the nine bits
left, with covering radius 1. Its code words are the anchors. A fingerprint's home is the anchor
next to it, and it also visits each anchor within the covering radius plus one differing bit that
can be the home of a fingerprint so near. The third piece has every word as an anchor. At each
anchor, the fingerprints at home are compared with all visitors over their full 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starfold.llm.components import connected_components, spanning_links
from starfold.llm.groups import into_cells, whole_groups
from starfold.sources.store import checkpoint

SEED = 42
MAX_DISTANCE = 4
#: First bit, number of bits and differing bits allowed for each piece of a fingerprint.
PIECES = ((0, 24, 1), (24, 24, 1), (48, 16, 0))
PAIRS_AT_ONCE = 2_000_000


def fingerprint(text: bytes | None, shingle_words: int = 4) -> int:
    """SimHash of the XXH64 hashes of a text's word shingles, ASCII letters in lower case.

    A text with fewer words than a shingle has one shingle, all its words; no words give zero.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if n > 1 else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 65536):
        bits = np.unpackbits(hashes[i:i + 65536].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def _home(values: np.ndarray) -> np.ndarray:
    """The code word next to each piece: flips the bit of the lowest 15 that the syndrome names."""
    syndrome = np.zeros(values.shape, np.int64)
    for i in range(15):
        syndrome ^= (values >> i & 1) * (i + 1)
    return values ^ np.where(syndrome > 0, 1 << np.maximum(syndrome - 1, 0), 0)


def anchors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, anchor and whether it is the row's home, for every anchor that a fingerprint visits."""
    rows, keys, homes = [], [], []
    every = np.arange(len(prints))
    for number, (first, bits, differ) in enumerate(PIECES):
        piece = (prints >> np.uint64(first)).astype(np.int64) & ((1 << bits) - 1)
        home = _home(piece) if differ else piece
        near = np.sort(_home(piece[:, None] ^ (1 << np.arange(bits))), axis=1) if differ else piece[:, None][:, :0]
        new = near != home[:, None]
        new[:, 1:] &= near[:, 1:] != near[:, :-1]
        row, column = np.nonzero(new)
        for r, k, h in ((every, home, True), (row, near[row, column], False)):
            rows.append(r)
            keys.append(k << 2 | number)
            homes.append(np.full(len(r), h))
    return np.concatenate(rows), np.concatenate(keys), np.concatenate(homes)


def _fingerprints(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "print"])
    return run


def _visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in (batch.slice(i, 10_000) for i in range(0, batch.num_rows, 10_000)):
            prints, ids = part.column("print").to_numpy(), part.column("rep").to_numpy()
            row, key, home = anchors(prints.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(home), pa.array(prints[row]), pa.array(ids[row])],
                                             ["anchor", "home", "print", "rep"])


def _compare(max_distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, first in whole_groups(batches, ["anchor", "cell"]):
            prints, ids = table.column("print").to_numpy().view(np.uint64), table.column("rep").to_numpy()
            visits = table.column("visits").to_numpy()
            size = np.diff(np.append(first, len(ids)))
            at_home = np.flatnonzero(table.column("home").to_numpy())
            group = np.searchsorted(first, at_home, "right") - 1
            others = size[group]
            ends = np.cumsum(others)
            begin = 0
            linked = []
            while begin < len(at_home):  # some home rows at a time, each with its whole group
                done = ends[begin - 1] if begin else 0
                end = max(begin + 1, int(np.searchsorted(ends, done + PAIRS_AT_ONCE, "right")))
                count = others[begin:end]
                a = np.repeat(at_home[begin:end], count)
                b = np.arange(len(a)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first[group[begin:end]], count)
                near = (np.bitwise_count(prints[a] ^ prints[b]) <= max_distance) & (a != b) & visits[b]
                a, b = a[near], b[near]
                root = spanning_links(len(ids), a, b) if len(a) else np.arange(len(ids))
                linked.append(np.stack([np.flatnonzero(root != np.arange(len(ids))), root[root != np.arange(len(ids))]]))
                begin = end
            if linked and (found := np.concatenate(linked, axis=1)).size:
                yield pa.RecordBatch.from_arrays([pa.array(ids[found[0]]), pa.array(ids[found[1]])], ["a", "b"])
    return run


def simhash_groups(docs: DataFrame, shingle_words: int = 4, max_distance: int = MAX_DISTANCE,
                   rows_per_cell: int = 4096) -> DataFrame:
    """Fingerprint whole texts and group documents whose fingerprints nearly agree.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per input
    row: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest doc_id
    reachable over fingerprints that differ in at most ``max_distance`` bits (4 at most). A null or
    empty text has the fingerprint zero and is linked like any other. Rows without a doc_id are
    kept and never stand for a group; rows that share a doc_id are one node, so they link their texts.

    Equal fingerprints are merged before any comparison, so exact copies cost nothing. Anchors
    with over ``rows_per_cell`` fingerprints are split over tasks.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the pieces find distances of 0 to {MAX_DISTANCE}, not {max_distance}")
    prints = checkpoint(docs.select("doc_id", F.col("text").cast("binary"))
                        .mapInArrow(_fingerprints(shingle_words), "doc_id long, print long"))
    distinct = checkpoint(prints.groupBy("print").agg(F.min("doc_id").alias("rep")))
    visits = distinct.where("rep is not null").mapInArrow(_visits, "anchor long, home boolean, print long, rep long")
    near = into_cells(visits, "anchor", "print", rows_per_cell).mapInArrow(_compare(max_distance), "a long, b long")
    groups = connected_components(near)
    named = (distinct.join(groups, distinct.rep == groups.node, "left")
             .select("print", F.coalesce("component", "rep").alias("component_id")))
    return (prints.join(named, "print")
            .select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"))


def drop_near_copies(docs: DataFrame, **options) -> DataFrame:
    """Keep one document of each group: the one whose doc_id names the group.

    Options are those of :func:`simhash_groups`. All columns are returned. Rows without a doc_id
    are kept, and so are repeated rows with one doc_id, as nothing tells them apart.
    """
    other = simhash_groups(docs, **options).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(other, "doc_id", "left_anti")
