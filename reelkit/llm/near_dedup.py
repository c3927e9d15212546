"""Near-duplicate documents by b-bit MinHash.

A document is the set of its distinct word shingles.  For each of 256 hash
functions only the low byte of the set's minimum is kept, so a signature is
256 bytes.  Groups of a few such bytes are band keys; documents that share a
band key are candidates, and the count of equal bytes, corrected for chance
collisions, estimates their Jaccard similarity.  Every link is then confirmed
on the full shingle sets.

Groups of copies never turn into all their pairs:

* documents with equal sets are one vertex;
* in each band bucket only a spanning forest of the likeliest links is sent
  to be confirmed, which joins most of a group;
* what remains are pairs across the parts found so far.  Documents whose
  estimate leaves such a link possible meet again with their full sets, and the
  task that holds them joins parts as it confirms links.  So fewer links than
  documents leave a bucket.

A bucket of more than ``BLOCK`` documents is dealt into blocks.  In the second
pass the documents outside the bucket's largest part are dealt into blocks of
their own, and each pair of blocks is one task, so each possible cross pair
meets once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.llm.scratch import join_small, stored
from reelkit.llm.words import WordRule, mix, signed, slices, split_words
from reelkit.operators.graph import connected_components

HASHES = 256
BLOCK = 1024
# Shingles that the documents of a block hold together.
BLOCK_SHINGLES = 4 << 20
# Accepted chance of missing a link of exactly the stated similarity.
MISSED = 3e-7

_RULE = WordRule(fold_case=True)
_multipliers = mix(np.arange(1, HASHES + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
_addends = mix(np.arange(1001, HASHES + 1001, dtype=np.uint64)).astype(np.uint32)


def band_layout(percent: int) -> tuple[int, int]:
    """Bytes per band and number of bands that find a pair of this similarity.

    The longest bands are taken whose number still fits into a signature and
    leaves at most a chance of MISSED that none agrees.
    """
    share = percent / 100
    for rows in range(8, 0, -1):
        bands = 1 if share == 1 else math.ceil(math.log(MISSED) / math.log1p(-(share**rows)))
        if rows * bands <= HASHES:
            return rows, bands
    raise ValueError(f"a signature of {HASHES} bytes can't find pairs of {percent}%")


def _shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes per text; a shorter text is one shingle."""
    words = split_words(texts, _RULE)
    counts = words.counts
    hashes = [np.zeros(0, np.uint64)] * len(texts)
    at, values = words.windows(size)
    ends = np.cumsum(np.maximum(counts - size + 1, 0))
    for i in np.flatnonzero(counts >= size):
        hashes[i] = np.unique(values[ends[i] - (counts[i] - size + 1) : ends[i]])
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        for i, value in zip(short, words.window_hashes(words.first[short], n)):
            hashes[i] = np.array([value], np.uint64)
    return hashes


def signature(shingles: np.ndarray) -> bytes:
    """One byte of the minimum of each hash function over a set of 64-bit hashes."""
    low = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(values), 2048):
        low = np.minimum(low, (values[at : at + 2048, None] * _multipliers + _addends).min(axis=0))
    return ((low * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8).tobytes()


def estimated_similarity(equal_bytes: np.ndarray) -> np.ndarray:
    """Jaccard estimate from equal signature bytes; 1 in 256 agree by chance."""
    return (equal_bytes / HASHES - 1 / 256) / (1 - 1 / 256)


def _signatures(size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = _shingle_sets(batch.column("text"), size)
            # Two sums of independently mixed elements identify a set.
            keys = [(s.sum(dtype=np.uint64), mix(s + np.uint64(7)).sum(dtype=np.uint64)) for s in sets]
            pair = np.array(keys, np.uint64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(signed(pair[:, 0].copy())),
                    pa.array(signed(pair[:, 1].copy())),
                    pa.array([signature(s) if len(s) else None for s in sets], pa.binary()),
                ],
                ["doc_id", "n_shingles", "set_a", "set_b", "signature"],
            )

    return run


def _full_sets(size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = [signed(s) for s in _shingle_sets(batch.column("text"), size)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"]
            )

    return run


def _equal_counts(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Equal bytes between each row and each other row, by counting set bits.

    A byte of the exclusive-or is folded onto its lowest bit, which is then
    set where the bytes differ.
    """
    x = rows[:, None, :] ^ others[None, :, :]
    for shift in (4, 2, 1):
        x |= x >> np.uint64(shift)
    x &= np.uint64(0x0101010101010101)
    return HASHES - np.bitwise_count(x).sum(axis=2, dtype=np.int64)


def _forest(ids: np.ndarray, sigs: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Maximum spanning forest over the pairs whose estimate is at least ``least``."""
    n = len(ids)
    best, via = np.full(n, -1.0), np.full(n, -1)
    waiting = np.ones(n, bool)
    links, at = [], 0
    for _ in range(n - 1):
        waiting[at] = False
        near = estimated_similarity(_equal_counts(sigs[at : at + 1], sigs)[0])
        closer = waiting & (near > best)
        best[closer], via[closer] = near[closer], at
        at = int(np.argmax(np.where(waiting, best, -2.0)))
        if best[at] >= least and ids[at] != ids[via[at]]:
            links.append((int(ids[at]), int(ids[via[at]])))
    return links


def _cross_pairs(rows: pa.Table, least: float, band_rows: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of possible links between different parts, each in the first band it shares."""
    sigs, band = _signature_rows(rows), rows["band"][0].as_py()
    part, resident, visitor = (rows[c].to_numpy() for c in ("part", "resident", "visitor"))
    keys = sigs.view(np.uint8)[:, : band * band_rows].reshape(len(rows), band, band_rows)
    home, visitors = np.flatnonzero(resident), np.flatnonzero(visitor)
    for at in range(0, len(visitors), 64):
        some = visitors[at : at + 64]
        near = estimated_similarity(_equal_counts(sigs[some], sigs[home]))
        a, b = np.nonzero((near >= least) & (part[some][:, None] != part[home][None, :]))
        a, b = some[a], home[b]
        if len(a) and band:
            earlier = (keys[a] == keys[b]).all(axis=2).any(axis=1)
            a, b = a[~earlier], b[~earlier]
        yield a, b


def _signature_rows(rows: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint64).reshape(len(rows), HASHES // 8)


def _link_batch(found: list[tuple[int, int]]) -> pa.Table:
    pairs = np.sort(np.array(found, np.int64).reshape(-1, 2), axis=1)
    return pa.table({"a": pairs[:, 0].copy(), "b": pairs[:, 1].copy()})


def _likeliest_links(least: float) -> Callable[[pa.Table], pa.Table]:
    return lambda rows: _link_batch(_forest(rows["doc_id"].to_numpy(), _signature_rows(rows), least))


def _open_documents(least: float, band_rows: int) -> Callable[[pa.Table], pa.Table]:
    """Keeps the rows that may link to another part of their bucket."""

    def kept(rows: pa.Table) -> pa.Table:
        chosen = np.zeros(len(rows), bool)
        for a, b in _cross_pairs(rows, least, band_rows):
            chosen[a] = chosen[b] = True
        return rows.filter(pa.array(chosen))

    return kept


def _joining_links(least: float, band_rows: int, percent: int) -> Callable[[pa.Table], pa.Table]:
    """Links that join two parts, confirmed on full sets; parts once joined need no other link."""

    def links(rows: pa.Table) -> pa.Table:
        ids, part = rows["doc_id"].to_numpy(), rows["part"].to_pylist()
        lists = rows["shingles"].combine_chunks()
        ends, hashes = lists.offsets.to_numpy(), lists.values.to_numpy().view(np.uint64)
        joined: dict[int, int] = {}

        def top(p: int) -> int:
            while p in joined:
                p = joined[p]
            return p

        found = []
        for pairs in _cross_pairs(rows, least, band_rows):
            for a, b in zip(*(x.tolist() for x in pairs)):
                of_a, of_b = top(part[a]), top(part[b])
                if of_a == of_b:
                    continue
                one, other = hashes[ends[a] : ends[a + 1]], hashes[ends[b] : ends[b + 1]]
                at = np.minimum(np.searchsorted(other, one), len(other) - 1)
                both = int(np.count_nonzero(other[at] == one))
                if 100 * both >= percent * (len(one) + len(other) - both):
                    joined[max(of_a, of_b)] = min(of_a, of_b)
                    found.append((ids[a], ids[b]))
        return _link_batch(found)

    return links


def _per_bucket(work: Callable[[pa.Table], pa.Table]):
    """Streams buckets sorted by key and block; holds one block at a time."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            key = np.stack([held["key"].to_numpy(), held["block"].to_numpy()])
            cuts = np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1
            for a, b in zip([0, *cuts[:-1]], cuts):
                yield from work(held.slice(a, b - a)).to_batches()
            held = held.slice(cuts[-1]) if len(cuts) else held
        if held is not None and len(held):
            yield from work(held).to_batches()

    return run


def _by_bucket(rows: DataFrame, work: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    return rows.repartition("key", "block").sortWithinPartitions("key", "block").mapInArrow(_per_bucket(work), schema)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets overlap enough: 100 * both >= percent * either."""
    a = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    b = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    return (
        pairs.distinct()
        .join(a, "a")
        .join(b, "b")
        .select("a", "b", both.alias("both"), (F.size("of_a") + F.size("of_b") - both).alias("either"))
        .where(100 * F.col("both") >= percent * F.col("either"))
        .select(F.col("a").alias("src"), F.col("b").alias("dst"))
        .distinct()
    )


def near_duplicates(documents: DataFrame, percent: int = 85, shingle_words: int = 5) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (smallest id reachable over links) and ``kept`` (true for
    that smallest id).  A text of fewer than ``shingle_words`` words is one
    shingle.  Null, empty and blank texts have no shingles and link with
    nothing.  A row without an id is kept, unlinked.  Repeated rows of one id
    get the same component.  A link of exactly the stated similarity is missed
    with a chance of at most 3 in 10 million.  The lower ``percent``, the more
    documents become candidates.
    """
    docs = documents.select("doc_id", "text")
    key = docs.schema["doc_id"].dataType.simpleString()
    sets = stored(
        docs.mapInArrow(
            _signatures(shingle_words), f"doc_id {key}, n_shingles long, set_a long, set_b long, signature binary"
        ),
        "signatures",
    )
    usable = sets.where("n_shingles > 0 AND doc_id IS NOT NULL")
    # Equal sets have equal signatures, so any one stands for all copies.
    groups = stored(
        usable.groupBy("set_a", "set_b").agg(
            F.min("doc_id").alias("doc_id"),
            F.any_value("signature").alias("signature"),
            F.max("n_shingles").alias("n_shingles"),
            F.count(F.lit(1)).alias("copies"),
        ),
        "vertices",
    )
    vertices = groups.select("doc_id", "signature", "n_shingles")
    band_rows, band_count = band_layout(percent)
    bands = vertices.select(
        "doc_id",
        "n_shingles",
        F.posexplode(
            F.array(
                *[F.xxhash64(F.lit(i), F.substring("signature", i * band_rows + 1, band_rows)) for i in range(band_count)]
            )
        ).alias("band", "key"),
    )
    crowded = bands.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = stored(bands.join(crowded, "key"), "band_members")

    ids = stored(members.select("doc_id").distinct(), "candidate_ids")
    full = stored(
        join_small(docs, ids, "doc_id", "left_semi").mapInArrow(
            _full_sets(shingle_words), f"doc_id {key}, shingles array<long>"
        ),
        "shingle_sets",
    )
    signatures = stored(
        join_small(vertices.select("doc_id", "signature"), ids, "doc_id", "left_semi").distinct(), "candidate_signatures"
    )
    # An estimate strays from the truth by its standard error; five of them
    # below the threshold lose no true link in practice.
    share = percent / 100
    least = share - 5 * (share * (1 - share) / HASHES) ** 0.5

    own_block = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("n") / BLOCK)).cast("int")
    first = _by_bucket(
        members.withColumn("block", own_block).join(signatures, "doc_id").select("key", "block", "doc_id", "signature"),
        _likeliest_links(least),
        "a long, b long",
    )
    links = stored(_confirmed(first, full, percent), "first_links")
    parts = stored(connected_components(ids.withColumnRenamed("doc_id", "id"), links), "parts").select(
        F.col("id").alias("doc_id"), F.col("component").alias("part")
    )

    known = members.join(parts, "doc_id")
    sizes = known.groupBy("key", "part").agg(F.count(F.lit(1)).alias("size"), F.sum("n_shingles").alias("shingles"))

    def blocks(size, shingles):
        return F.greatest(F.ceil(size / BLOCK), F.ceil(shingles / BLOCK_SHINGLES), F.lit(1)).cast("int")

    mixed = (
        sizes.groupBy("key")
        .agg(
            F.max_by("part", F.struct("size", "part")).alias("main"),
            F.count(F.lit(1)).alias("parts"),
            blocks(F.sum("size"), F.sum("shingles")).alias("homes"),
            blocks(
                F.sum("size") - F.max("size"), F.sum("shingles") - F.max_by("shingles", F.struct("size", "part"))
            ).alias("trips"),
        )
        .where("parts > 1")
    )
    # Block h * trips + t holds the residents of home h and the visitors of trip t.
    placed = (
        known.join(mixed, "key")
        .withColumn("home", F.pmod(F.xxhash64("doc_id"), "homes").cast("int"))
        .withColumn("trip", F.when(F.col("part") != F.col("main"), F.pmod(F.xxhash64("doc_id", F.lit(1)), "trips").cast("int")))
        .withColumn(
            "block",
            F.explode(
                F.array_union(
                    F.expr("transform(sequence(0, trips - 1), t -> home * trips + t)"),
                    F.expr("if(trip IS NULL, array(), transform(sequence(0, homes - 1), h -> h * trips + trip))"),
                )
            ),
        )
        .join(signatures, "doc_id")
        .select(
            "key", "block", "band", "doc_id", "part", "signature",
            F.expr("block div trips = home").alias("resident"),
            F.expr("coalesce(block % trips = trip, false)").alias("visitor"),
        )
    )
    columns = f"key long, block int, band int, doc_id {key}, part {key}, signature binary, resident boolean, visitor boolean"
    undecided = stored(_by_bucket(placed, _open_documents(least, band_rows), columns), "undecided")
    more = stored(
        _by_bucket(undecided.join(full, "doc_id"), _joining_links(least, band_rows, percent), "a long, b long").select(
            F.col("a").alias("src"), F.col("b").alias("dst")
        ),
        "second_links",
    )
    joined = more.select(F.col("src").alias("doc_id"), "dst").join(parts, "doc_id").select(
        F.col("part").alias("src"), F.col("dst").alias("doc_id")
    ).join(parts, "doc_id").select("src", F.col("part").alias("dst"))
    merged = connected_components(parts.select(F.col("part").alias("id")).distinct(), joined).select(
        F.col("id").alias("part"), "component"
    )
    components = stored(
        parts.join(merged, "part").where("component != doc_id").select(F.col("doc_id").alias("vertex"), "component"),
        "components",
    )

    copied = stored(groups.where("copies > 1").select("set_a", "set_b", F.col("doc_id").alias("vertex")), "copied_sets")
    vertex_of = join_small(sets.drop("signature"), copied, ["set_a", "set_b"], "left").withColumn(
        "vertex", F.when(F.col("n_shingles") > 0, F.coalesce("vertex", "doc_id"))
    )
    component = F.coalesce("component", "vertex", "doc_id")
    return join_small(vertex_of, components, "vertex", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def mark_near_duplicates(spark, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
