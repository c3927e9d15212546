"""Token ids of whole texts, looked up piece by piece.

A BPE tokenizer first cuts a text into pre-tokens (roughly words) and encodes
each on its own, so equal pre-tokens always give equal ids, and so do equal
stretches between single spaces.  Text is repetitive: encoding each distinct
stretch once per worker and looking up the rest is several times faster than
encoding every text in full.

The cutting rules of two common tokenizer layouts are understood: byte-level
BPE, and lower-cased BPE with word ends.  The tokenizer library itself encodes
texts with characters for which the rules could differ, texts that contain a
special token's string, and every text under another layout.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

# Last character for which the cutting rules below are used.
_LAST = 0x17F
# UTF-8 bytes of the characters up to _LAST, but for most control characters.
_PLAIN = bytes([9, 10, 13, *range(0x20, 0x7F), *range(0x80, 0xC6)])
# Entries a worker holds before it starts a cache anew.
CACHE_ENTRIES = 200_000


def _char_class(major: str) -> str:
    """Characters up to _LAST of one major Unicode category, for use in brackets."""
    return "".join(re.escape(chr(c)) for c in range(_LAST + 1) if unicodedata.category(chr(c))[0] == major)


def _pattern(source: str) -> re.Pattern:
    letters, numbers = _char_class("L"), _char_class("N")
    inside = source.replace(r"[^\s\p{L}\p{N}]", rf"[^\s{letters}{numbers}]")
    for name, chars in ((r"\p{L}", letters), (r"\p{N}", numbers)):
        inside = inside.replace(f"[{name}]", f"[{chars}]").replace(name, f"[{chars}]")
    return re.compile(inside)


# How byte-level BPE cuts text: endings after an apostrophe, then runs of
# letters, numbers or other signs with one space before them, then white space.
_BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies use for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class PieceEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    ``known`` holds frequent pieces and their numbers of ids; ``count`` looks
    there before it uses the worker's own cache.
    """

    def __init__(self, path: str, known: dict[str, int] | None = None):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as f:
            layout = json.load(f)
        self.special = [t["content"] for t in layout["added_tokens"]]
        self.pattern, self.lower = _cutting_rule(layout)
        self.letters = _byte_letters()
        self.known = known or {}
        self.lengths: dict[str, int] = {}
        self.ids: dict[str, bytes] = {}

    def pieces(self, text: str) -> list[str] | None:
        """Stretches that can be encoded apart, or None if the library must see the whole text.

        Byte-level pieces after the first begin with the space before them.
        """
        if self.pattern is None or text.encode().translate(None, _PLAIN) or any(s in text for s in self.special):
            return None
        if self.lower:
            return text.lower().split()
        if _SPACE_RUN.search(text):
            return self.pattern.findall(text)
        return text.replace(" ", "\0 ").split("\0")

    def encode(self, text: str) -> bytes:
        pieces = self.pieces(text)
        if pieces is None:
            return self._library(text)
        ids = self.ids
        if len(ids) > CACHE_ENTRIES:
            ids.clear()
        try:
            return b"".join([ids[p] for p in pieces])
        except KeyError:
            for piece in set(pieces).difference(ids):
                ids[piece] = self._piece(piece)
            return b"".join([ids[p] for p in pieces])

    def count(self, text: str) -> int:
        pieces = self.pieces(text)
        if pieces is None:
            return len(self._library(text)) // 4
        known, lengths = self.known, self.lengths
        if len(lengths) + len(self.ids) > CACHE_ENTRIES:
            lengths.clear()
            self.ids.clear()
        total = 0
        for piece in pieces:
            n = known.get(piece)
            if n is None:
                n = lengths.get(piece)
                if n is None:
                    n = lengths[piece] = len(self._piece(piece)) // 4
            total += n
        return total

    def _piece(self, piece: str) -> bytes:
        """Ids of a piece.  Pre-tokens of a mixed piece are pieces themselves and share their cache."""
        tokens = self.pattern.findall(piece)
        if len(tokens) == 1:
            return self._pre_token(tokens[0])
        for token in tokens:
            if token not in self.ids:
                self.ids[token] = self._pre_token(token)
        return b"".join([self.ids[t] for t in tokens])

    def _pre_token(self, token: str) -> bytes:
        shown = token.encode().decode("latin-1").translate(self.letters)
        return b"".join([t.id.to_bytes(4, "little") for t in self.tokenizer.model.tokenize(shown)])

    def _library(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


_SPACE_RUN = re.compile(r"\s\s")


def _cutting_rule(layout: dict) -> tuple[re.Pattern | None, bool]:
    """The pre-token pattern of a tokenizer file, and whether text is lower-cased first."""
    cut, clean = layout.get("pre_tokenizer") or {}, layout.get("normalizer")
    if cut.get("type") == "ByteLevel" and cut["use_regex"] and not cut["add_prefix_space"] and clean is None:
        return _pattern(_BYTE_LEVEL), False
    cleaning = [n["type"] for n in (clean or {}).get("normalizers", [])]
    steps = cut.get("pretokenizers", [])
    if cleaning == ["NFC", "Replace", "Lowercase"] and [s["type"] for s in steps] == ["Split", "ByteLevel"]:
        split, level = steps
        if split["invert"] and split["behavior"] == "Removed" and not level["use_regex"] and not level["add_prefix_space"]:
            return _pattern(split["pattern"]["Regex"]), True
    return None, False


@lru_cache(maxsize=2)
def worker_encoder(path: str) -> PieceEncoder:
    """One encoder per worker process and tokenizer file, so caches outlive a task."""
    return PieceEncoder(path)
