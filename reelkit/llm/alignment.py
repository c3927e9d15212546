"""Links between the tokens that two tokenizers cut the same text into.

Each tokenizer's tokens are rows of a sparse token-by-byte matrix in
compressed rows (CSR).  The product of one matrix with the other's transpose
has an entry for every pair of tokens that share bytes, and the entry is their
number.  Bytes where tokens of both sides end cut the text into groups; the
product of the two token-by-group matrices pairs all tokens of a group.
Products are built row by row (Gustavson): a row of the result adds up the
rows that the left row names.

Neither tokenizer joins anything across a space that follows a visible
character, so a text is cut there into stretches that are aligned on their
own.  Each worker aligns a distinct stretch once and looks it up afterwards.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reelkit.llm.pretokens import _byte_letters
from reelkit.llm.scratch import stored
from reelkit.llm.token_counts import tokenizer_file
from reelkit.llm.words import slices, spans

# Stretches a worker remembers before it starts anew, and the longest it keeps.
CACHE_STRETCHES = 150_000
LONGEST_KEPT = 100
# Id pairs whose corpus counts are copied to every executor; rarer ones are joined.
FREQUENT_PAIRS = 250_000

_STRETCH = re.compile(r" \s*\S*(?:[^\S ]\s*\S*)*")
_DOUBLE_SPACE = re.compile(r"\s\s|[^\S ]")


@dataclass
class Rows:
    """A sparse matrix in compressed rows."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    def transposed(self) -> Rows:
        order = np.argsort(self.columns, kind="stable")
        starts = np.concatenate([[0], np.cumsum(np.bincount(self.columns, minlength=self.width))])
        return Rows(starts, self.row_numbers()[order], self.values[order], len(self.starts) - 1)

    def row_numbers(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def times(self, other: Rows) -> Rows:
        """The matrix product; every row adds up the rows of ``other`` that it names."""
        lengths = np.diff(other.starts)[self.columns]
        picked = spans(other.starts[self.columns], lengths)
        cell = np.repeat(self.row_numbers(), lengths) * other.width + other.columns[picked]
        value = np.repeat(self.values, lengths) * other.values[picked]
        order = np.argsort(cell, kind="stable")
        cell, value = cell[order], value[order]
        first = np.flatnonzero(np.diff(cell, prepend=-1))
        value = np.add.reduceat(value, first) if len(first) else value
        row, column = np.divmod(cell[first], max(other.width, 1))
        starts = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(self.starts) - 1))])
        return Rows(starts, column, value, other.width)


def byte_rows(ends: np.ndarray) -> Rows:
    """Token-by-byte matrix of tokens that lie one after the other and end at ``ends``."""
    size = int(ends[-1]) if len(ends) else 0
    return Rows(np.concatenate([[0], ends]), np.arange(size), np.ones(size, np.int64), size)


def group_rows(ends: np.ndarray, cuts: np.ndarray) -> Rows:
    """Token-by-group matrix; groups end at the sorted ``cuts``."""
    n = len(ends)
    return Rows(np.arange(n + 1), np.searchsorted(cuts, ends), np.ones(n, np.int64), len(cuts))


def links(a_ends: np.ndarray, b_ends: np.ndarray, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """Positions of linked tokens of two cuttings of the same bytes.

    ``kind`` is ``overlap`` (they share bytes), ``end`` (they share their last
    byte) or ``group`` (they lie in one group).
    """
    if kind == "group":
        cuts = np.intersect1d(a_ends, b_ends)
        found = group_rows(a_ends, cuts).times(group_rows(b_ends, cuts).transposed())
        return found.row_numbers(), found.columns
    found = byte_rows(a_ends).times(byte_rows(b_ends).transposed())
    a, b = found.row_numbers(), found.columns
    same = a_ends[a] == b_ends[b] if kind == "end" else slice(None)
    return a[same], b[same]


@dataclass(slots=True, eq=False)
class Aligned:
    """One stretch: token numbers, groups as text, and linked id pairs as ``a << 32 | b``."""

    n_a: int
    n_b: int
    n_groups: int
    groups: str
    pairs: bytes


class StretchAligner:
    """Aligns a byte-level BPE file (A) with a sentencepiece model that adds a space (B)."""

    def __init__(self, a_path: str, b_path: str, kind: str):
        self.kind = kind
        self.a = Tokenizer.from_file(a_path)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True
        byte = {letter: b for b, letter in _byte_letters().items()}
        self.a_bytes = {i: bytes(byte.get(c, 0) for c in token) for token, i in self.a.get_vocab(False).items()}
        self.b = SentencePieceProcessor(model_file=b_path)
        self.space = self.b.piece_to_id("▁")
        self.b_bytes = [self._piece_bytes(i) for i in range(self.b.get_piece_size())]
        self.known: dict[str, Aligned | None] = {}

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def texts(self, texts: list[str | None]) -> list[list[Aligned] | None]:
        """The stretches of each text; None where a side doesn't give the text back."""
        cut = [self._stretches(" " + text) if text else [] for text in texts]
        if len(self.known) > CACHE_STRETCHES:
            self.known.clear()
        known = self.known
        new = sorted({s for stretches in cut for s in stretches if s not in known})
        known.update(zip(new, self._align(new)))
        out = [[known[s] for s in stretches] for stretches in cut]
        for s in new:
            if len(s) > LONGEST_KEPT:
                del known[s]
        return [None if None in found else found for found in out]

    @staticmethod
    def _stretches(text: str) -> list[str]:
        if _DOUBLE_SPACE.search(text):
            return _STRETCH.findall(text)
        return text.replace(" ", "\0 ").split("\0")[1:] if "\0" not in text else _STRETCH.findall(text)

    def _align(self, stretches: list[str]) -> list[Aligned | None]:
        """All stretches at once: their bytes in a row are one matrix with blocks on its diagonal."""
        a_ids = [e.ids for e in self.a.encode_batch_fast(stretches, add_special_tokens=False)]
        b_ids = self.b.encode([s[1:] for s in stretches], num_threads=1)
        if " " in stretches:
            b_ids[stretches.index(" ")] = [self.space]
        out: list[Aligned | None] = [None] * len(stretches)
        good = self._unchanged(stretches, a_ids, b_ids)
        if not good:
            return out
        a_from, a_flat, a_ends = self._flat([a_ids[i] for i in good], self.a_bytes)
        b_from, b_flat, b_ends = self._flat([b_ids[i] for i in good], self.b_bytes)
        a_at, b_at = links(a_ends, b_ends, self.kind)
        pairs = ((a_flat[a_at] << 32) | b_flat[b_at]).tobytes()
        pair_from = 8 * np.searchsorted(a_at, a_from)
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_cut, b_cut = (np.searchsorted(ends, cuts, side="right").tolist() for ends in (a_ends, b_ends))
        a_text, b_text = ([*map(str, flat.tolist())] for flat in (a_flat, b_flat))
        texts = [
            ",".join(a_text[a0:a1]) + "|" + ",".join(b_text[b0:b1])
            for a0, a1, b0, b1 in zip([0, *a_cut], a_cut, [0, *b_cut], b_cut)
        ]
        group_from = np.searchsorted(a_cut, a_from, side="right")
        edges = [x.tolist() for x in (np.diff(a_from), np.diff(b_from), group_from, group_from[1:], pair_from, pair_from[1:])]
        for i, n_a, n_b, g0, g1, p0, p1 in zip(good, *edges):
            out[i] = Aligned(n_a, n_b, g1 - g0, ";".join(texts[g0:g1]), pairs[p0:p1])
        return out

    def _unchanged(self, stretches: list[str], a_ids: list[list[int]], b_ids: list[list[int]]) -> list[int]:
        """Which stretches both sides give back byte for byte."""

        def same(some: range) -> bool:
            raw = [stretches[i].encode() for i in some]
            ends = np.cumsum([len(r) for r in raw])
            for table, ids in ((self.a_bytes, a_ids), (self.b_bytes, b_ids)):
                tokens = [table[t] for i in some for t in ids[i]]
                if b"".join(tokens) != b"".join(raw) or not np.isin(ends, np.cumsum([len(t) for t in tokens])).all():
                    return False
            return True

        # Halves are looked at apart only where something differs.
        good, open_ranges = [], [range(len(stretches))]
        while open_ranges:
            some = open_ranges.pop()
            if same(some):
                good += some
            elif len(some) > 1:
                middle = len(some) // 2
                open_ranges += [some[middle:], some[:middle]]
        return good

    @staticmethod
    def _flat(ids: list[list[int]], table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each stretch's tokens begin, all tokens in a row, and the byte after each."""
        flat = [t for some in ids for t in some]
        return np.cumsum([0, *map(len, ids)]), np.array(flat, np.int64), np.cumsum([len(table[t]) for t in flat])


@lru_cache(maxsize=1)
def _worker_aligner(a_path: str, b_path: str, kind: str) -> StretchAligner:
    return StretchAligner(a_path, b_path, kind)


def align_tokens(documents: DataFrame, a_path: str, b_path: str, kind: str = "end") -> DataFrame:
    """Align the tokens of two tokenizers over every whole text.

    ``a_path`` is a byte-level BPE file, ``b_path`` a sentencepiece model that
    puts a space before the text; A gets the same space, so both cut the same
    bytes.  Returns for each row ``doc_id``, the numbers of tokens ``n_a`` and
    ``n_b`` and of groups ``n_groups``, the ids of each group as text
    (``a1,a2|b1;a3|b2,b3``), and ``links``: the id pairs linked in it and how
    often.  ``kind`` says what links two tokens: a common last byte (``end``),
    a common byte (``overlap``) or a common group (``group``; a long group then
    gives all its pairs).

    Special tokens' strings inside texts are plain text.  Null and empty texts,
    and texts that one of the tokenizers changes, have no tokens, groups or
    links.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _worker_aligner(a_path, b_path, kind)
        for batch in slices(batches, "text"):
            found = [f or [] for f in aligner.texts(batch.column("text").to_pylist())]
            each = [np.unique(np.frombuffer(b"".join([s.pairs for s in f]), np.int64), return_counts=True) for f in found]
            ends = np.cumsum([0, *(len(p) for p, _ in each)]).astype(np.int32)
            pairs, times = (np.concatenate([e[k] for e in each]) if each else np.zeros(0, np.int64) for k in (0, 1))
            link = pa.StructArray.from_arrays(
                [pa.array((pairs >> 32).astype(np.int32)), pa.array(pairs.astype(np.int32)), pa.array(times.astype(np.int64))],
                ["a", "b", "n"],
            )
            counts = [pa.array([sum(map(attrgetter(c), f)) for f in found], pa.int64()) for c in ("n_a", "n_b", "n_groups")]
            groups = pa.array([";".join([s.groups for s in f]) for f in found], pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *counts, groups, pa.ListArray.from_arrays(pa.array(ends), link)],
                ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"],
            )

    docs = documents.select("doc_id", "text")
    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(
        run,
        f"doc_id {key}, n_a long, n_b long, n_groups long, groups string, links array<struct<a:int,b:int,n:long>>",
    )


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each id pair is linked in the whole corpus: ``a``, ``b``, ``count``, and whether no A id is linked more often to this B id (``best``)."""
    counts = aligned.select(F.explode("links").alias("l")).groupBy("l.a", "l.b").agg(F.sum("l.n").alias("count"))
    counts = stored(counts, "link_counts")
    # One row for each id of B's vocabulary.
    most = counts.groupBy("b").agg(F.max("count").alias("most"))
    return counts.join(F.broadcast(most), "b").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best"))


def _least_frequent(counts: DataFrame) -> int:
    """The smallest power of two that at most FREQUENT_PAIRS counts reach."""
    sizes = counts.groupBy(F.floor(F.log2("count")).cast("int").alias("power")).count().orderBy(F.desc("power"))
    total, least = 0, 62
    for power, n in sizes.collect():
        total += n
        if total > FREQUENT_PAIRS:
            break
        least = power
    return 1 << least


def link_support(aligned: DataFrame) -> DataFrame:
    """``aligned`` (a stored table with a unique ``row``) with each row's links weighed by the corpus.

    Adds ``n_links``, ``n_best`` (links that are the most frequent of their B
    id) and ``count_sum`` (the corpus counts of all its links).  Frequent pairs
    are looked up where the documents are; only rare pairs, none of which can
    be a hot key, are shuffled.
    """
    counts = stored(link_counts(aligned), "pair_counts")
    least = _least_frequent(counts)
    own = aligned.select("row", F.explode("links").alias("l")).select("row", "l.a", "l.b", "l.n")
    looked_up = own.join(F.broadcast(counts.where(F.col("count") >= least)), ["a", "b"], "left")
    rare = counts.where(F.col("count") < least)
    weighed = looked_up.where("count IS NOT NULL")
    if not rare.isEmpty():
        rest = looked_up.where("count IS NULL").select("row", "a", "b", "n").join(rare.hint("merge"), ["a", "b"])
        weighed = weighed.unionByName(rest)
    sums = weighed.groupBy("row").agg(
        F.sum("n").alias("n_links"),
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
        F.sum(F.col("n") * F.col("count")).alias("count_sum"),
    )
    return aligned.join(sums, "row", "left").na.fill(0, ["n_links", "n_best", "count_sum"])


def align_corpus(spark, data_dir: str) -> DataFrame:
    """How byte-level and piece tokens of every document line up, with a digest of the groups."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    aligned = align_tokens(documents, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = aligned.withColumn("groups_sha256", digest).withColumn("row", F.monotonically_increasing_id())
    return link_support(stored(aligned.drop("groups"), "aligned")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
