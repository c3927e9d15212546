"""Small invented documents with copies, near copies and odd rows for the corpus tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
VOCABULARY = ["".join(p) for p in __import__("itertools").product(["lo", "mi", "ra", "té", "Zu"], repeat=3)]


def prose(rng: random.Random, words: int) -> str:
    return "".join(rng.choice(VOCABULARY) + rng.choice([" ", " ", " ", "  ", "\n", "\t"]) for _ in range(words))


def edited(rng: random.Random, text: str, edits: int) -> str:
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = rng.choice(VOCABULARY)
    return " ".join(words)


def rows(texts: list[str | None]) -> list[tuple]:
    return [(i, t, "en", "made up", None if t is None else len(t)) for i, t in enumerate(texts)]


def odd_texts() -> list[str | None]:
    """Null, empty, blank, one-word, short, non-ASCII and control-character texts."""
    return [None, "", "  \n\t ", "word", "word", "two words", "Two WORDS", "ÄÖ äö \x0b x\x1cy", "a b c d e", "." * 50]
