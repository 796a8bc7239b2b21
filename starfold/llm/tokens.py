"""Token ids of many texts with a byte-level BPE tokenizer file."""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

import regex
from tokenizers import Tokenizer

#: White space that the tokenizer's pattern keeps apart from the next word: all of a run but its last
#: character, or all of it at the end of a text.
_SPACE = "[\\t-\\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_APART = re.compile(f"({_SPACE}+(?={_SPACE}[^\\s])|{_SPACE}+\\Z)")
_RUN = re.compile(r" (?:\s|\Z)")
#: Marks that form one token of the pattern when they follow a word.
_MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
#: The pattern by which byte-level BPE cuts texts, and characters of which each Unicode version tells the same.
_CUT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_PLAIN = re.compile("[\t\n\r -~\u00a1-\u024f]+")
#: Byte-level BPE writes visible Latin-1 characters as they are and the other bytes as U+0100 onwards.
_VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_LETTERS = {b: 0x100 + i for i, b in enumerate(b for b in range(256) if b not in _VISIBLE)}


def _letters(piece: str) -> str:
    """The letters by which byte-level BPE writes a piece's bytes."""
    if piece.isascii() and piece.isprintable():
        return piece.replace(" ", "\u0120")
    text = piece.encode().decode("latin-1")
    return text.replace(" ", "\u0120") if text.isprintable() else text.translate(_LETTERS)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TokenEncoder:
    """Encodes texts with a tokenizers file, keeping the ids of words that come again.

    A byte-level BPE tokenizer without a normalizer never joins characters across a single space, so the
    words at such spaces can be encoded apart and their ids kept. Longer white space is cut out first.
    Texts with special strings, and tokenizers of another kind, take the whole text at once. The ids are
    those of ``encode(text, add_special_tokens=False)`` in any case.
    """

    def __init__(self, path: str, most_words: int = 500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        split = spec["pre_tokenizer"] or {}
        self._by_word = (spec["normalizer"] is None and split.get("type") == "ByteLevel" and split.get("use_regex", True)
                         and not split.get("add_prefix_space") and spec["model"]["type"] == "BPE")
        self._model = self._tokenizer.model
        self._special = [t["content"] for t in spec["added_tokens"]]
        self._recent: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._most = most_words

    def _library(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes()
                for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _ids(self, piece: str) -> bytes:
        """The ids of one piece of the pattern: the model alone is much faster than the whole library call."""
        known = self._recent.get(piece) or self._older.get(piece)
        if known is None:
            known = array("I", [t.id for t in self._model.tokenize(_letters(piece))]).tobytes()
            self._recent[piece] = known
        return known

    def _word(self, word: str) -> bytes:
        """The ids of a plain word with what follows it: most are letters, marks, or two of these and a line feed."""
        line, feed, rest = word.partition("\n")
        if feed and line.strip() and rest and not rest[0].isspace() and not line[-1].isspace():
            return self._word(line) + self._ids(feed) + self._word(rest)
        stem = word.rstrip(_MARKS)
        if (stem[1:] or stem.strip()).isalpha() and (stem[0] == " " or stem[0].isalpha()):
            return self._ids(stem) + (self._ids(word[len(stem):]) if len(stem) < len(word) else b"")
        return b"".join(map(self._ids, _CUT.findall(word)))

    def _words(self, text: str) -> list[str]:
        """Cut a text where no token can reach across; each word keeps the space before it."""
        if not _RUN.search(text):
            return text.replace(" ", "\0 ").split("\0")
        parts = _APART.split(text)
        return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else part.replace(" ", "\0 ").split("\0"))]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        apart = [self._by_word and "\0" not in t and not any(s in t for s in self._special) for t in texts]
        words = [self._words(t) if a else None for t, a in zip(texts, apart)]
        kept = [ws and list(map(self._recent.get, ws)) for ws in words]
        missing = {w for ws, ids in zip(words, kept) if ws and None in ids for w, i in zip(ws, ids) if i is None}
        found = {w: self._older[w] for w in missing if w in self._older}
        missing -= found.keys()
        found.update([(w, self._word(w)) for w in missing if _PLAIN.fullmatch(w)])
        odd = list(missing - found.keys())
        found.update(zip(odd, self._library(odd)))
        if len(self._recent) + len(found) > self._most:  # words not met since the last time are forgotten
            self._older, self._recent = self._recent, {}
        self._recent.update(found)
        whole = iter(self._library([t for t, ws in zip(texts, words) if ws is None]))
        return [next(whole) if ws is None else b"".join([found[w] if i is None else i for w, i in zip(ws, ids)])
                for ws, ids in zip(words, kept)]


@lru_cache(maxsize=4)
def encoder(path: str) -> TokenEncoder:
    """One encoder for each file and Python worker."""
    return TokenEncoder(path)
