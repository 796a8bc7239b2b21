"""The best few segmentations of a text into the pieces of a SentencePiece vocabulary.

All pieces that match somewhere in a text form a lattice. A forward Viterbi pass finds the best score
with which each position can be reached. These scores are exact, so a backward A* search that adds
them to the score of the path so far meets complete segmentations in order, best first.

No piece spans words, so a text's lattice is a chain of word lattices: the words are searched apart,
and the text's best segmentations differ from the best of all in the words where that costs least.
"""

from __future__ import annotations

import heapq
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starfold.llm.token_counts import SPACE, load_model, words_of

#: How much less than the worst piece a character outside the vocabulary scores.
UNKNOWN = 10.0


def _trie(pieces: dict[str, tuple[float, int]]) -> dict:
    """Score, id and longer pieces by character; a beginning that is no piece has the score None and the id -1."""
    root: dict = {}
    for piece in sorted(pieces):  # the beginnings of a piece come before it
        node = root
        for char in piece[:-1]:
            node = node.setdefault(char, (None, -1, {}))[2]
        node[piece[-1]] = *pieces[piece], {}
    return root


class PieceLattice:
    """Segmentations by total piece score, keeping those of words that come again."""

    def __init__(self, path: str, most_words: int = 1_000_000):
        self._model, self._id = load_model(path)
        model, size = self._model, range(self._model.get_piece_size())
        self._trie = _trie({p: (model.get_score(i), i) for p, i in self._id.items()})
        self._bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self._unknown = min(map(model.get_score, self._id.values())) - UNKNOWN
        self._text = [bytes([self._bytes.index(i)]) if model.is_byte(i) else model.id_to_piece(i).replace(SPACE, " ").encode() for i in size]
        self._recent: dict[str, tuple[float, bytes, float]] = {}
        self._few: dict[tuple[str, int], list[tuple[float, list[int]]]] = {}
        self._most = most_words

    def _ids(self, piece: str) -> list[int]:
        if piece in self._id:
            return [self._id[piece]]
        return [self._bytes[b] for b in piece.encode()]

    def _forward(self, word: str, ending: list[list[tuple[int, float]]] | None = None) -> tuple[list[float], float, list[int], list[int]]:
        """Viterbi: the best score of each position, the second of the last, and where each last piece starts and which it is.

        The pieces that end at each position are added to ``ending``, if given. A character without a piece has the number -1.
        """
        size, trie, none = len(word), self._trie, float("-inf")
        reach, second, back, which = [0.0] + [none] * size, [none] * (size + 1), [0] * (size + 1), [-1] * (size + 1)
        for start in range(size):
            base, other, node, end = reach[start], second[start], trie, start
            for char in word[start:]:
                end += 1
                found = node.get(char)
                if found is None:
                    if end > start + 1:
                        break
                    score, piece, node = self._unknown, -1, {}
                else:
                    score, piece, node = found
                    if score is None:
                        if end > start + 1:
                            continue
                        score = self._unknown
                if ending is not None:
                    ending[end].append((start, score))
                total = base + score
                if total > reach[end]:
                    before, after = reach[end], other + score
                    second[end] = before if before > after else after
                    reach[end], back[end], which[end] = total, start, piece
                elif total > second[end]:
                    second[end] = total
                if not node:
                    break
        return reach, second[size], back, which

    def best(self, word: str, n: int) -> list[tuple[float, list[int]]]:
        """The ``n`` best segmentations of a normalised word as score and ids, best first.

        Among equal scores, the one found first comes first; the order is the same in each run.
        """
        size = len(word)
        ending: list[list[tuple[int, float]]] = [[] for _ in range(size + 1)]
        reach, *_ = self._forward(word, ending)
        turn = count()
        open_: list[tuple] = [(-reach[size], 0, size, 0.0, None)]
        found: list[tuple[float, list[int]]] = []
        while open_ and len(found) < n:
            _, _, at, behind, path = heapq.heappop(open_)
            if at == 0:
                ids = []
                while path:
                    ids += self._ids(word[path[0]:path[1]])
                    path = path[2]
                found.append((behind, ids))
                continue
            for start, score in ending[at]:
                total = behind + score
                heapq.heappush(open_, (-(total + reach[start]), next(turn), start, total, (start, at, path)))
        return found

    def _word(self, word: str) -> tuple[float, bytes, float]:
        """Score and ids of the best segmentation, and how much the second costs."""
        word = SPACE + word
        reach, second, back, which = self._forward(word)
        at, ids = len(word), []
        while at:
            if which[at] >= 0:
                ids.append(which[at])
            else:
                ids += reversed(self._ids(word[back[at]:at]))
            at = back[at]
        ids.reverse()
        return reach[-1], array("I", ids).tobytes(), reach[-1] - second

    def _options(self, word: str, n: int) -> list[tuple[float, list[int]]]:
        found = self._few.get((word, n))
        if found is None:
            if len(self._few) > 20_000:
                self._few.clear()
            found = self._few[word, n] = self.best(SPACE + word, n)
        return found

    def normalise(self, text: str) -> str:
        return self._model.normalize(text)

    def segment(self, text: str, n: int) -> list[tuple[float, bytes]]:
        """The ``n`` best segmentations of a whole text as score and ids (little-endian, 32 bits)."""
        return self.segment_normal(self.normalise(text), n)

    def segment_normal(self, normal: str, n: int) -> list[tuple[float, bytes]]:
        """The same for a text that is normalised already."""
        if not normal:
            return [(0.0, b"")]
        words = words_of(normal)
        known = list(map(self._recent.get, words))
        if None in known:
            for i, word in enumerate(words):
                if known[i] is None:
                    known[i] = self._recent.get(word) or self._word(word)
                    self._recent[word] = known[i]
            if len(self._recent) > self._most:
                self._recent = {}
        scores, ids, costs = zip(*known)
        total, best = sum(scores), b"".join(ids)
        # At most n-1 words can differ from their best at once, and only those where it costs least.
        costs, at = list(costs), []
        for _ in range(min(n - 1, len(words))):
            at.append(costs.index(min(costs)))
            costs[at[-1]] = float("inf")
        at = sorted(set(at))
        options = [self._options(words[i], n) for i in at]
        loss = [[o[0][0] - s for s, _ in o] for o in options]
        starts = [sum(map(len, ids[:i])) for i in at]
        open_, seen, out = [(0.0, (0,) * len(at))], {(0,) * len(at)}, []
        while open_ and len(out) < n:
            lost, choice = heapq.heappop(open_)
            parts, done = [], 0
            for i, k, option, start in zip(at, choice, options, starts):
                parts += best[done:start], array("I", option[k][1]).tobytes()
                done = start + len(ids[i])
            out.append((total - lost, b"".join([*parts, best[done:]])))
            for j, k in enumerate(choice):
                then = choice[:j] + (k + 1,) + choice[j + 1:]
                if k + 1 < len(loss[j]) and then not in seen:
                    seen.add(then)
                    heapq.heappush(open_, (sum(x[c] for x, c in zip(loss, then)), then))
        return out

    def decode(self, ids: bytes) -> str:
        """The text that ids (little-endian, 32 bits) stand for, without the space put before it."""
        return b"".join(map(self._text.__getitem__, memoryview(ids).cast("I"))).decode(errors="replace")[1:]


@lru_cache(maxsize=2)
def lattice(path: str) -> PieceLattice:
    """One lattice for each model and Python worker."""
    return PieceLattice(path)


def _lists(rows: list[list[bytes]]) -> pa.Array:
    """An array of lists of ids for each row, without a Python object for each id."""
    flat = [ids for row in rows for ids in row]
    ends = lambda sizes: pa.array(np.cumsum([0, *sizes]), pa.int32())
    ids = pa.ListArray.from_arrays(ends(len(i) // 4 for i in flat), pa.array(np.frombuffer(b"".join(flat), np.int32)))
    return pa.ListArray.from_arrays(ends(map(len, rows)), ids)


def _told(pieces: PieceLattice, text: str, n: int) -> tuple[dict, list[bytes]]:
    """What is told about a text's ``n`` best segmentations, and their ids."""
    found = pieces.segment(text, n)
    told = [{"score": score, "n_pieces": len(ids) // 4, "ids_crc32": zlib.crc32(ids)} for score, ids in found]
    return told[0] | {"decodes": pieces.decode(found[0][1]) == text, "others": told[1:]}, [ids for _, ids in found]


def best_segmentations(docs: DataFrame, model: str, n: int = 3, with_ids: bool = False) -> DataFrame:
    """The ``n`` best segmentations of each whole text.

    One row per input row: ``doc_id``, then of the best segmentation ``score``, ``n_pieces``,
    ``ids_crc32`` (over the ids as little-endian unsigned 32-bit integers) and ``decodes`` (whether the ids
    decode to the text), and ``others``, an array of the next best with ``score``, ``n_pieces`` and
    ``ids_crc32``. With ``with_ids``, the column ``ids`` has the ids of all, best first. Short texts may
    have fewer segmentations; null and empty texts have one, without pieces. ``model`` is the path of
    a SentencePiece model that workers can read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = lattice(model)
        for batch in batches:
            for rows in (batch.slice(i, 200) for i in range(0, batch.num_rows, 200)):
                out, every = [], []
                for text in rows.column("text").to_pylist():
                    told, ids = _told(pieces, text or "", n)
                    out.append(told)
                    every.append(ids if with_ids else [])
                columns = [rows.column("doc_id"), *pa.RecordBatch.from_pylist(out, schema=arrow).columns]
                yield pa.RecordBatch.from_arrays(columns + [_lists(every)] * with_ids, ["doc_id", *arrow.names] + ["ids"] * with_ids)

    one = [("score", pa.float64()), ("n_pieces", pa.int64()), ("ids_crc32", pa.int64())]
    arrow = pa.schema([*one, ("decodes", pa.bool_()), ("others", pa.list_(pa.struct(one)))])
    told = "score double, n_pieces long, ids_crc32 long"
    schema = f"doc_id long, {told}, decodes boolean, others array<struct<{told.replace(' ', ': ').replace(',:', ',')}>>"
    return docs.select("doc_id", "text").mapInArrow(run, schema + ", ids array<array<int>>" * with_ids)


def decode_segmentations(segmentations: DataFrame, model: str) -> DataFrame:
    """Turn stored ids back into texts: ``doc_id`` and ``texts``, one for each segmentation in ``ids``.

    ``segmentations`` needs ``doc_id`` and ``ids`` as ``best_segmentations`` gives them, and ``model`` is the
    path of the same model. Texts come back as the model normalises them; null ids give null.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = lattice(model).decode
        for batch in batches:
            for rows in (batch.slice(i, 200) for i in range(0, batch.num_rows, 200)):
                texts = [row and [decode(array("I", ids).tobytes()) for ids in row] for row in rows.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(texts, pa.list_(pa.string()))], ["doc_id", "texts"])

    return segmentations.select("doc_id", "ids").mapInArrow(run, "doc_id long, texts array<string>")
