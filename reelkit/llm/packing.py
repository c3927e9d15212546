"""Packs tokenised documents into as few fixed-length training sequences as possible.

Only the histogram of piece lengths decides how to pack, so the packing problem
is the same size for any corpus.  A pattern is a set of lengths that fits one
sequence.  Patterns are filled greedily: each length has a price, a knapsack
dynamic program finds the most valuable patterns at these prices, each is used
as often as the remaining pieces allow, and lengths that get served become
cheaper.  The pieces left over after a fixed number of rounds are placed by
best fit.

Spark then numbers the pieces within each length and looks up each number's
place among the patterns.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelkit.llm.pretokens import worker_encoder
from reelkit.llm.scratch import stored
from reelkit.llm.token_counts import tokenizer_file
from reelkit.llm.words import slices

CAPACITY = 4096
# Rounds of the greedy fill, patterns priced in each, and how far prices may
# move from a length's plain share of a sequence.
ROUNDS = 24
PRICED_TOGETHER = 32
TILT = 0.05
# Pieces numbered together within one task.
RANK_ROWS = 500_000

Pattern = tuple[tuple[int, int], ...]


def best_patterns(lengths: np.ndarray, values: np.ndarray, capacity: int) -> list[dict[int, int]]:
    """For each row of ``values``, the most valuable multiset of lengths that fits.

    ``lengths`` ascend; a pattern maps positions in ``lengths`` to copies.
    """
    rows = np.arange(len(values))
    best = np.zeros((len(values), capacity + 1), np.float32)
    last = np.full((len(values), capacity + 1), -1, np.int32)
    fits = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        best[:, room] = best[:, room - 1]
        if fits[room]:
            worth = best[:, room - lengths[: fits[room]]] + values[:, : fits[room]]
            k = worth.argmax(axis=1)
            better = worth[rows, k] > best[:, room]
            best[better, room], last[better, room] = worth[rows, k][better], k[better]
    found = []
    for row in last:
        chosen, room = Counter(), capacity
        while room:
            if row[room] < 0:
                room -= 1
            else:
                chosen[int(row[room])] += 1
                room -= int(lengths[row[room]])
        found.append(dict(chosen))
    return found


def fractional_patterns(lengths: np.ndarray, demand: np.ndarray, capacity: int, rounds: int) -> list[tuple[dict, float]]:
    """Patterns and how often to use each, by a greedy fill at changing prices.

    A length's weight starts at its share of a sequence and shrinks by a
    factor for every part of its demand that gets served, so patterns turn to
    the lengths that are behind.  Each round prices several patterns at
    slightly different weights.
    """
    rng = np.random.default_rng(0)
    weight = np.ones(len(lengths))
    left = demand.copy()
    found = []
    for _ in range(rounds):
        open_ = np.flatnonzero(left >= 1)
        if not len(open_):
            break
        ahead = np.log1p(left[open_]) / np.log1p(left.max())
        price = lengths[open_] / capacity * weight[open_] * (1 + TILT * ahead)
        nearby = price * (1 + TILT * rng.random((PRICED_TOGETHER, len(open_))))
        for pattern in best_patterns(lengths[open_], nearby.astype(np.float32), capacity):
            kinds = open_[list(pattern)]
            times = np.array(list(pattern.values()))
            use = float((left[kinds] / times).min())
            if use >= 1:
                left[kinds] -= use * times
                weight[kinds] *= (1 - TILT) ** (use * times / demand[kinds])
                found.append((dict(zip(kinds.tolist(), times.tolist())), use))
    return found


def plan_patterns(histogram: dict[int, int], capacity: int = CAPACITY, rounds: int = ROUNDS) -> list[tuple[Pattern, int]]:
    """Patterns of (length, copies) and how many sequences use each.

    Every piece counted in ``histogram`` gets exactly one place.
    """
    plan = [(((capacity, 1),), histogram[capacity])] if histogram.get(capacity) else []
    lengths = np.array(sorted(n for n, count in histogram.items() if count and n < capacity), np.int64)
    if not len(lengths):
        return plan
    demand = np.array([histogram[int(n)] for n in lengths], np.int64)
    left = demand.copy()
    for pattern, use in sorted(fractional_patterns(lengths, demand.astype(float), capacity, rounds), key=lambda x: -x[1]):
        times = min([int(use), *(int(left[k]) // n for k, n in pattern.items())])
        if times:
            for k, n in pattern.items():
                left[k] -= n * times
            plan.append((tuple((int(lengths[k]), n) for k, n in sorted(pattern.items(), reverse=True)), times))
    return plan + best_fit(dict(zip(lengths.tolist(), left.tolist())), capacity)


def best_fit(histogram: dict[int, int], capacity: int) -> list[tuple[Pattern, int]]:
    """Best-fit decreasing over whole groups of equally filled sequences."""
    open_groups: dict[int, Counter] = {}
    rooms: list[int] = []
    for length in sorted(histogram, reverse=True):
        count = histogram[length]
        while count:
            room = next((r for r in rooms if r >= length), None)
            if room is None:
                source, available, content = None, count, ()
                room, copies = capacity, capacity // length
            else:
                source = open_groups[room]
                content, available = next(iter(source.items()))
                copies = room // length
            copies = min(copies, count)
            used = min(available, count // copies)
            if source is not None:
                source[content] -= used
                if not source[content]:
                    del source[content]
                if not source:
                    del open_groups[room]
            open_groups.setdefault(room - copies * length, Counter())[(*content, (length, copies))] += used
            count -= used * copies
            rooms = sorted(open_groups)
    return [(content, n) for group in open_groups.values() for content, n in group.items()]


def token_pieces(documents: DataFrame, tokenizer_path: str, end_id: int = 1, capacity: int = CAPACITY) -> DataFrame:
    """Each document's ids and ``end_id``, cut only where longer than ``capacity``."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_path)
        step, end = 4 * capacity, end_id.to_bytes(4, "little")
        for batch in slices(batches, "text"):
            row, piece, length, crc = [], [], [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                ids = encoder.encode(text or "") + end
                for at in range(0, len(ids), step):
                    part = ids[at : at + step]
                    row.append(i)
                    piece.append(at // step)
                    length.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(row, pa.int64())),
                    pa.array(piece, pa.int32()),
                    pa.array([p * capacity for p in piece], pa.int64()),
                    pa.array(length, pa.int64()),
                    pa.array(crc, pa.int64()),
                ],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    docs = documents.select("doc_id", "text")
    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(cut, f"doc_id {key}, piece int, start long, length long, ids_crc32 long")


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored ``pieces`` by their ``length``.

    Sequences are filled from offset 0 without gaps.
    """
    spark = pieces.sparkSession
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    taken: Counter = Counter()
    places, sequences = [], 0
    for pattern, times in plan_patterns(histogram, capacity):
        offset = 0
        for length, copies in pattern:
            places.append((length, taken[length], taken[length] + copies * times, copies, sequences, offset))
            taken[length] += copies * times
            offset += copies * length
        sequences += times
    table = spark.createDataFrame(
        places, "length long, low long, high long, copies long, first_sequence long, first_offset long"
    )

    # Number the pieces of a length in several tasks, each starting where the one before ends.
    parts = 1 + sum(histogram.values()) // RANK_ROWS
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy("length", "part")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead"))
    )
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    numbered = (
        dealt.withColumn("number", F.row_number().over(within) - 1)
        .join(starts, ["length", "part"])
        .withColumn("number", F.col("number") + F.col("ahead"))
    )
    rank = F.col("number") - F.col("low")
    return (
        numbered.join(F.broadcast(table), "length")
        .where("number >= low AND number < high")
        .select(
            *pieces.columns,
            (F.col("first_sequence") + F.floor(rank / F.col("copies"))).alias("sequence_id"),
            (F.col("first_offset") + rank % F.col("copies") * F.col("length")).alias("offset"),
        )
    )


def pack_documents(documents: DataFrame, tokenizer_path: str, end_id: int = 1, capacity: int = CAPACITY) -> DataFrame:
    """Place every document's tokens in training sequences of ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece``, ``start`` (the document's
    ids before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.
    A null or empty text is its end token alone.  Repeated rows are packed once
    per row.
    """
    return pack(stored(token_pieces(documents, tokenizer_path, end_id, capacity), "token_pieces"), capacity)


def pack_corpus(spark, data_dir: str) -> DataFrame:
    """Training sequences of 4096 tokens from the whole ``documents`` table."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_documents(documents, tokenizer_file("word_bpe_49k.json"))
