"""Exact token counts of texts and of all their prefixes, for SentencePiece BPE models.

The encoding of a prefix ends in one token, and what comes before it is the encoding of a shorter
prefix. So the counts follow one from the other: the last token of a prefix is the piece that BPE
leaves as it is beside the last token of the shorter prefix. With a count for every prefix, a text
can be cut to a budget of tokens without being encoded again. The counts are stored as steps from one
prefix to the next, small numbers that repeat.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

SPACE = "▁"
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


def words_of(plain: str) -> list[str]:
    """The words of a normalised text, without the first space mark of each."""
    if SPACE * 2 not in plain and plain[-1:] != SPACE:
        return plain[1:].split(SPACE)
    return [w[1:] for w in _WORD.findall(plain)]


def load_model(path: str) -> tuple[SentencePieceProcessor, dict[str, int]]:
    """A SentencePiece model and the ids of its ordinary pieces.

    Models in which words can't be taken apart from each other are refused: those with pieces that span
    words, with symbols of the user's own, which are found before a text is cut into words, or without
    bytes for unknown characters, which the library joins over several characters.
    """
    model = SentencePieceProcessor(model_file=path)
    size, kind = range(model.get_piece_size()), ModelProto.SentencePiece
    if any(p.type == kind.USER_DEFINED for p in ModelProto.FromString(model.serialized_model_proto()).pieces):
        raise ValueError(f"{path} has user-defined symbols")
    if not any(map(model.is_byte, size)):
        raise ValueError(f"{path} has no bytes for unknown characters")
    pieces = {model.id_to_piece(i): i for i in size
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}
    if any(SPACE in p.lstrip(SPACE) for p in pieces) or model.normalize("a") != f"{SPACE}a":
        raise ValueError(f"{path} has pieces that span words, or puts no space before a text")
    return model, pieces


class PrefixCounter:
    """Counts by prefix, keeping those of words that come again.

    No piece holds a space mark behind another character, so the words of a text, each with the
    space before it, are encoded independently of each other.
    """

    def __init__(self, path: str, most_words: int = 1_200_000):
        self._model, pieces = load_model(path)
        self._score = {p: self._model.get_score(i) for p, i in pieces.items()}
        self._pieces = {p[:n]: p[:n] in self._score for p in self._score for n in range(1, len(p) + 1)}
        self._stays: dict[tuple[str, str], bool] = {}
        self._recent: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._most = most_words

    def _merged(self, text: str) -> list[str]:
        """BPE by its definition: joins the best-scored neighbours, the first of equals, until none can be."""
        parts = list(text)
        while True:
            best = max(((self._score[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self._score), default=None)
            if best is None:
                return parts
            i = -best[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def _beside(self, a: str, b: str) -> bool:
        stays = self._stays.get((a, b))
        if stays is None:
            if len(self._stays) > 2_000_000:
                self._stays.clear()
            stays = self._stays[a, b] = self._merged(a + b) == ([a, b] if a else [b])
        return stays

    def by_prefix(self, word: str) -> list[int]:
        """Tokens of the first 0, 1, 2, ... characters of a normalised word."""
        size = len(word)
        counts, last = [0] * (size + 1), [""] + [None] * size
        pieces, stays = self._pieces, self._stays
        for start in range(size):
            before, used = last[start], counts[start]
            for end in range(start + 1, size + 1):
                piece = word[start:end]
                whole = pieces.get(piece)
                if last[end] is None and (whole or end == start + 1):
                    fits = stays.get((before, piece))
                    if self._beside(before, piece) if fits is None else fits:
                        last[end] = piece
                        counts[end] = used + (1 if whole else len(piece.encode()))
                if whole is None:
                    break
        return counts

    def _steps(self, word: str) -> bytes:
        counts = self.by_prefix(SPACE + word)
        return array("h", [b - a for a, b in zip(counts, counts[1:])]).tobytes()

    def steps(self, text: str) -> np.ndarray:
        """By how much each character of a text changes the number of tokens up to it."""
        if not text:
            return np.zeros(0, np.int16)
        words = words_of(self._model.normalize(text))
        found = list(map(self._recent.get, words))
        if None in found:
            for i, word in enumerate(words):
                if found[i] is None:
                    found[i] = self._recent[word] = self._recent.get(word) or self._older.get(word) or self._steps(word)
            if len(self._recent) > self._most:
                self._older, self._recent = self._recent, {}
        steps = np.frombuffer(b"".join(found), np.int16)
        # The model puts one space mark before a text: it counts with the first character.
        return np.concatenate([[steps[:2].sum()], steps[2:]]).astype(np.int16)


def chars_within(steps: np.ndarray, limit: int) -> int:
    """The length of the longest prefix with at most ``limit`` tokens."""
    fits = np.flatnonzero(np.cumsum(steps, dtype=np.int64) <= limit)
    return int(fits[-1]) + 1 if len(fits) else 0


@lru_cache(maxsize=2)
def counter(path: str) -> PrefixCounter:
    """One counter for each model and Python worker."""
    return PrefixCounter(path)


def count_tokens(docs: DataFrame, model: str, limit: int = 4096) -> DataFrame:
    """Count the tokens of each whole text and find where to cut it.

    Returns for each row ``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit``, ``chars_in_limit``, the
    length of the longest prefix that has at most ``limit`` tokens, and ``steps``: by how much each
    character changes the number of tokens up to it, from which ``cut_to_limit`` answers any other limit.
    ``model`` is the path of a SentencePiece BPE model that every worker can read. Null texts count as empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps_of = counter(model).steps
        for batch in batches:
            for rows in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                texts = [t or "" for t in rows.column("text").to_pylist()]
                steps = [steps_of(t) for t in texts]
                n = [int(s.sum(dtype=np.int64)) for s in steps]
                chars = [len(t) if k <= limit else chars_within(s, limit) for t, s, k in zip(texts, steps, n)]
                lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, steps)]), pa.int32()), pa.array(np.concatenate(steps)))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array(n, pa.int64()),
                     pa.array([k > limit for k in n], pa.bool_()), pa.array(chars, pa.int64()), lists],
                    ["doc_id", "n_bytes", "n_tokens", "over_limit", "chars_in_limit", "steps"])
    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean, chars_in_limit long, steps array<smallint>")


def cut_to_limit(counted: DataFrame, limit: int) -> DataFrame:
    """Find where to cut texts for another limit, from the ``steps`` that ``count_tokens`` gave.

    Returns ``doc_id``, ``n_tokens``, ``over_limit`` and ``chars_in_limit``. No text is encoded again.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps, n = batch.column("steps"), batch.column("n_tokens")
            chars = [chars_within(s.values.to_numpy(), limit) for s in steps]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), n, pa.array([k > limit for k in n.to_pylist()], pa.bool_()), pa.array(chars, pa.int64())],
                                             ["doc_id", "n_tokens", "over_limit", "chars_in_limit"])
    return counted.select("doc_id", "n_tokens", "steps").mapInArrow(run, "doc_id long, n_tokens long, over_limit boolean, chars_in_limit long")
