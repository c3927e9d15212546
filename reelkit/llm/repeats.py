"""Removes passages that occur more than once in a corpus, by super-k-mers.

Every run of ``WINDOW`` words is a window.  A window's minimiser is the
smallest hash among its ``GRAM``-word grams.  Neighbouring windows mostly share
their minimiser, so a document falls into stretches of windows with one
minimiser each.  Such a stretch travels to the minimiser's bucket as one packed
string, and equal windows always meet there, since they have equal minimisers.
In the bucket, sorting the windows counts them.

Three things keep this cheap and even:

* Minimisers are counted first.  One that stands at a single place in the
  corpus proves its windows unique, and their text is never sent.
* Equal strings are counted before they travel, so thousands of copies of one
  passage arrive as one row.
* A bucket with many different strings is split by window hash; a string
  then goes only to the parts that one of its windows belongs to.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.llm.scratch import join_small, stored
from reelkit.llm.words import Words, WordRule, signed, sliding_min, slices, spans, split_words

WINDOW = 35
GRAM = 6
# Different strings of one minimiser that are counted in one place.
BUCKET_STRINGS = 4_000

_RULE = WordRule()
_PLACE = np.uint64((1 << 28) - 1)


def _minimisers(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each window's start word, its minimiser's place, and the minimiser."""
    at = spans(words.first[:-1], np.maximum(words.counts - WINDOW + 1, 0))
    if not len(at):
        return at, at, np.zeros(0, np.int64)
    grams = words.window_hashes(np.arange(len(words.hashes) - GRAM + 1), GRAM)
    # Ordered by the upper hash bits, then by place, so ties go to the left.
    ranked = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    place = (sliding_min(ranked, WINDOW - GRAM + 1)[at] & _PLACE).astype(np.int64)
    return at, place, signed(grams[place])


def _anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The minimisers of each text, once for every place they stand at."""
    for batch in slices(batches, "text"):
        words = split_words(batch.column("text"), _RULE)
        at, place, key = _minimisers(words)
        fresh = np.flatnonzero(np.diff(place, prepend=-1))
        # A place belongs to one text, so a new text always starts a new place.
        bounds = np.searchsorted(place[fresh], words.first).astype(np.int32)
        keys = pa.ListArray.from_arrays(bounds, pa.array(key[fresh]))
        yield pa.RecordBatch.from_arrays([batch.column("row"), keys], ["row", "keys"])


def _stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packed strings of neighbouring windows that share a repeated minimiser."""
    for batch in slices(batches, "text"):
        words = split_words(batch.column("text"), _RULE)
        at, _, key = _minimisers(words)
        owner = np.searchsorted(words.first, at, side="right") - 1
        wanted = batch.column("keys")
        listed = np.asarray(wanted.flatten(), np.int64)
        list_owner = np.repeat(np.arange(len(batch)), np.diff(np.asarray(wanted.offsets)))
        salted = lambda values, who: values ^ (who.astype(np.int64) * np.int64(0x5851F42D4C957F2D))
        keep = np.flatnonzero(np.isin(salted(key, owner), salted(listed, list_owner)))
        at, key, owner = at[keep], key[keep], owner[keep]
        new = np.flatnonzero(
            np.concatenate([[True], (np.diff(at) != 1) | (np.diff(key) != 0) | (np.diff(owner) != 0)])[: len(at)]
        )
        last = np.append(new[1:], len(at))[: len(new)] - 1
        begin, end = words.start[at[new]], words.stop[at[last] + WINDOW - 1]
        data = words.data.tobytes()
        packed = [b" ".join(data[a:b].split()) for a, b in zip(begin.tolist(), end.tolist())]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("row").take(pa.array(owner[new])),
                pa.array(key[new]),
                pa.array((at[new] - words.first[owner[new]]).astype(np.int32)),
                pa.array(packed, pa.binary()).cast(pa.string()),
            ],
            ["row", "key", "start", "packed"],
        )


def _deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Send each string to the parts of its bucket that count one of its windows."""
    for batch in slices(batches, "packed"):
        parts = batch.column("parts").to_numpy()
        words = split_words(batch.column("packed"), _RULE)
        _, hashes = words.windows(WINDOW)
        owner = np.repeat(np.arange(len(batch)), words.counts - WINDOW + 1)
        part = (hashes % parts[owner].astype(np.uint64)).astype(np.int64)
        pairs = np.unique(np.stack([owner, part]), axis=1)
        sent = batch.take(pa.array(pairs[0]))
        yield pa.RecordBatch.from_arrays([*sent.columns, pa.array(pairs[1].astype(np.int32))], [*sent.schema.names, "part"])


def _repeated_windows(rows: pa.Table) -> pa.RecordBatch:
    """Word ranges of each string that are covered by windows seen twice or more."""
    rows = rows.combine_chunks()
    words = split_words(rows["packed"].combine_chunks(), _RULE)
    at, hashes = words.windows(WINDOW)
    owner = np.repeat(np.arange(len(rows)), words.counts - WINDOW + 1)
    own = hashes % rows["parts"].to_numpy()[owner].astype(np.uint64) == rows["part"].to_numpy()[owner].astype(np.uint64)
    at, hashes, owner = at[own], hashes[own], owner[own]
    order = np.argsort(hashes, kind="stable")
    first = np.flatnonzero(np.concatenate([[True], hashes[order][1:] != hashes[order][:-1]])[: len(order)])
    seen = np.add.reduceat(rows["copies"].to_numpy()[owner[order]], first) if len(first) else first
    twice = np.sort(order[np.repeat(seen > 1, np.diff(np.append(first, len(order))))])
    at, owner = at[twice], owner[twice]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 1) | (np.diff(owner) != 0)])[: len(at)])
    last = np.append(new[1:], len(at))[: len(new)] - 1
    text = owner[new]
    base = words.first[text]
    return pa.RecordBatch.from_arrays(
        [
            rows["key"].combine_chunks().take(pa.array(text)),
            rows["string_id"].combine_chunks().take(pa.array(text)),
            pa.array((at[new] - base).astype(np.int32)),
            pa.array((at[last] + WINDOW - base).astype(np.int32)),
        ],
        ["key", "string_id", "low", "high"],
    )


def _count_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Streams sorted buckets; only a bucket part that is not complete is held back."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        key, part = held["key"].to_numpy(), held["part"].to_numpy()
        cuts = np.flatnonzero((np.diff(key) != 0) | (np.diff(part) != 0)) + 1
        if len(cuts):
            yield _repeated_windows(held.slice(0, cuts[-1]))
            held = held.slice(cuts[-1])
    if held is not None and len(held):
        yield _repeated_windows(held)


def _merged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join touching word ranges; a row's ranges become low, high, low, high, ..."""
    for batch in batches:
        out = []
        for ranges in batch.column("ranges").to_pylist():
            joined: list[int] = []
            for r in sorted((r["low"], r["high"]) for r in ranges):
                if joined and r[0] <= joined[-1]:
                    joined[-1] = max(joined[-1], r[1])
                else:
                    joined += r
            out.append(joined)
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(out, pa.list_(pa.int32()))], ["row", "removed"])


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        counts, removed, kept = [], [], []
        for text, ranges in zip(batch.column("text").to_pylist(), batch.column("removed").to_pylist()):
            words = (text or "").encode().split()
            counts.append(len(words))
            for low, high in reversed(list(zip((ranges or [])[::2], (ranges or [])[1::2]))):
                del words[low:high]
            removed.append(counts[-1] - len(words))
            kept.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(counts, pa.int64()),
                pa.array(removed, pa.int64()),
                pa.array(kept, pa.binary()).cast(pa.string()),
            ],
            ["doc_id", "n_words", "n_removed", "text"],
        )


def repeated_ranges(texts: DataFrame) -> DataFrame:
    """``row`` and ``removed`` (word ranges) for the texts that hold a repeated window.

    ``texts`` has ``row`` (one value per distinct row) and ``text``.
    """
    anchors = stored(texts.mapInArrow(_anchors, "row long, keys array<long>"), "anchors")
    places = anchors.select("row", F.explode("keys").alias("key"))
    common = places.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    suspects = stored(places.join(common, "key").groupBy("row").agg(F.collect_set("key").alias("keys")), "suspects")
    stretches = stored(
        join_small(texts, suspects, "row", "inner", array="keys")
        .mapInArrow(_stretches, "row long, key long, start int, packed string")
        .withColumn("string_id", F.xxhash64("packed")),
        "stretches",
    )
    strings = stored(
        stretches.groupBy("key", "string_id", "packed").agg(F.count(F.lit(1)).alias("copies")), "strings"
    )
    parts = strings.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / BUCKET_STRINGS).cast("int").alias("parts"))
    found = (
        strings.join(parts, "key")
        .select("key", "string_id", "packed", "copies", "parts")
        .mapInArrow(_deal, "key long, string_id long, packed string, copies long, parts int, part int")
        .repartition("key", "part")
        .sortWithinPartitions("key", "part")
        .mapInArrow(_count_windows, "key long, string_id long, low int, high int")
    )
    spread = stretches.select("row", "key", "start", "string_id").join(found, ["key", "string_id"])
    ranges = F.struct((F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high"))
    return stored(
        spread.groupBy("row").agg(F.collect_set(ranges).alias("ranges")).mapInArrow(_merged, "row long, removed array<int>"),
        "repeated_ranges",
    )


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Cut every word that lies in a window of 35 words found more than once.

    A window counts as repeated if its words also start at any other place, in
    another document or the same one.  Returns one row per document row:
    ``doc_id``, ``n_words``, ``n_removed`` and ``text`` (the words kept, joined
    by single spaces).  Null, empty and short texts lose nothing; of repeated
    rows each counts as a copy.  Window equality is decided on 64-bit hashes.
    """
    docs = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    ranges = repeated_ranges(docs.select("row", "text"))
    key = docs.schema["doc_id"].dataType.simpleString()
    return join_small(docs, ranges, "row", "left", array="removed").mapInArrow(
        _cut, f"doc_id {key}, n_words long, n_removed long, text string"
    )


def remove_repeated_passages(spark, data_dir: str) -> DataFrame:
    """Words kept and removed in the whole ``documents`` table."""
    cleaned = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
