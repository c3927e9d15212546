"""Words of whole Arrow text columns as NumPy arrays.

Texts are never looped over word by word.  A column's UTF-8 bytes are one
array; a 256-entry table says which bytes belong to words, and word hashes
come from one pass of sums over that array.  Everything downstream (shingles,
windows, minimisers) is arithmetic on the word hashes.

Hashes are 64-bit polynomials over per-byte random values.  Two different
words or windows share a hash with a chance of about 2**-64 per pair.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = (0x20, *range(0x09, 0x0E))
# Text bytes handled at once; a longer document is handled alone.
SLICE_BYTES = 1 << 19

# Gives free heap memory back to the system; only the GNU C library has it.
_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)

_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits; works in place."""
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


class _Powers:
    """Powers of an odd number modulo 2**64 and of its inverse, grown on demand."""

    def __init__(self, base: int):
        self.bases = (base, pow(base, -1, 1 << 64))
        self.tables = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.tables[0]) < n:
            for k, base in enumerate(self.bases):
                table = np.full(max(n, SLICE_BYTES), base, np.uint64)
                table[0] = 1
                self.tables[k] = np.multiply.accumulate(table)
        return self.tables[0][:n], self.tables[1]


_byte_powers = _Powers(_BASE)
_word_powers = _Powers(_WORD_BASE)


class WordRule:
    """Which bytes form words, and whether A-Z count as a-z.

    ``separators`` are the byte values that end a word; every other byte is
    part of one.
    """

    def __init__(self, separators: Iterable[int] = WHITESPACE, fold_case: bool = False):
        self.is_word = np.ones(256, bool)
        self.is_word[list(separators)] = False
        values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
        if fold_case:
            values[65:91] = values[97:123]
        self.values = np.where(self.is_word, values, np.uint64(0))


@dataclass
class Words:
    """Words of several texts: hashes, byte positions, and each text's first word."""

    data: np.ndarray
    hashes: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Start word and hash of every run of ``size`` words within one text."""
        counts = np.maximum(self.counts - size + 1, 0)
        at = spans(self.first[:-1], counts)
        return at, self.window_hashes(at, size)

    def window_hashes(self, at: np.ndarray, size: int) -> np.ndarray:
        """Hashes of the windows of ``size`` words that start at words ``at``."""
        up, down = _word_powers.get(len(self.hashes) + 1)
        sums = np.zeros(len(self.hashes) + 1, np.uint64)
        np.cumsum(self.hashes * up[:-1], out=sums[1:])
        return mix((sums[at + size] - sums[at]) * down[at] + np.uint64(size))


def spans(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """first[0], first[0] + 1, ... (counts[0] numbers), then first[1], ..."""
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total, dtype=np.int64) + np.repeat(first - (ends - counts), counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each text starts; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def split_words(texts: pa.Array, rule: WordRule) -> Words:
    """The words of every text, null and empty texts having none."""
    data, bounds = text_bytes(texts)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = rule.is_word[data]
    edge = np.diff(inside)
    starts, ends = edge == 1, edge == -1
    # Neighbouring texts touch in the buffer: a word also ends where its text does.
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    cuts = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)]
    starts[cuts] = ends[cuts] = True
    start, stop = np.flatnonzero(starts), np.flatnonzero(ends)
    if len(start):
        up, down = _byte_powers.get(len(data))
        hashes = mix(np.add.reduceat(rule.values[data] * up, start) * down[start])
    else:
        hashes = np.zeros(0, np.uint64)
    return Words(data, hashes, start, stop, np.searchsorted(start, bounds))


def slices(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice's texts hold about SLICE_BYTES, or one long text.

    Freed memory goes back to the system after the last batch, since the worker
    process lives on and shares its machine with the JVM.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes)
        at = 0
        while at < len(sizes):
            base = int(total[at - 1]) if at else 0
            end = max(at + 1, int(np.searchsorted(total, base + SLICE_BYTES, side="right")))
            yield batch.slice(at, end - at)
            at = end
    batch = None
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of every ``size`` neighbouring values, by doubling window sizes."""
    if len(values) < size:
        return values[:0]
    out, done = values, 1
    while done * 2 <= size:
        out = np.minimum(out[: len(out) - done], out[done:])
        done *= 2
    rest = size - done
    return np.minimum(out[: len(out) - rest], out[rest:]) if rest else out


def signed(values: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's signed BIGINT."""
    return values.view(np.int64)
