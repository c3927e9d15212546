"""URL allow and block lists as exact Bloom filter cascades.

A Bloom filter says "listed" for every listed key and, rarely, for others.  A
cascade removes those errors: the first filter holds the listed keys, the next
the corpus keys that the first got wrong, the next the listed keys that this
one got wrong, and so on until nobody is left.  Since the levels are built over
every key that the corpus can ask for, its answers are exact, and pages need
neither a join nor the lists themselves.

A cascade's size follows the number of listed keys and only the logarithm of
the corpus, and is checked before it is sent to the executors.  Lists too long
for one cascade are split by key hash, and the pages pass by one after the other.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.llm.scratch import stored
from reelkit.llm.words import mix

# Largest cascade that is sent to the executors.
MAX_FILTER_BYTES = 64 << 20

# (host, path, verdict): a rule covers its host, all subdomains, and paths that start with its path.
SITE_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


class FilterTooLarge(ValueError):
    """The listed keys need more filter bytes than allowed."""


@dataclass
class Cascade:
    """Bloom filters over 64-bit key hashes, as (bits, hash functions)."""

    levels: list[tuple[np.ndarray, int]] = field(default_factory=list)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key is listed: the parity of the first filter that lacks it."""
        listed = np.zeros(len(keys), bool)
        waiting = np.arange(len(keys))
        for level in range(len(self.levels)):
            waiting = waiting[self.passes(level, keys[waiting])]
            listed[waiting] = level % 2 == 0
        return listed

    def passes(self, level: int, keys: np.ndarray) -> np.ndarray:
        bits, functions = self.levels[level]
        inside = np.ones(len(keys), bool)
        for k in range(functions):
            at = _position(keys, level, k, len(bits) * 8)
            inside &= (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
        return inside

    @property
    def bytes(self) -> int:
        return sum(len(bits) for bits, _ in self.levels)


def _position(keys: np.ndarray, level: int, function: int, size: int) -> np.ndarray:
    salt = np.uint64((level * 64 + function + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    return (mix(keys ^ salt) % np.uint64(size)).astype(np.int64)


def _filter_bits(keys: DataFrame, level: int, size: int, functions: int) -> np.ndarray:
    """Set the bits of all keys; tasks send only distinct 64-bit words of the filter."""

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("key").to_numpy().view(np.uint64)
            at = np.concatenate([_position(values, level, k, size) for k in range(functions)])
            yield pa.RecordBatch.from_arrays([pa.array(at >> 6), pa.array(np.int64(1) << (at & 63))], ["word", "bit"])

    set_words = keys.mapInArrow(place, "word long, bit long").groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()
    words = np.zeros(size // 64, "<i8")
    words[set_words["word"].to_numpy(np.int64)] = set_words["bits"].to_numpy(np.int64)
    return words.view(np.uint8)


def build_cascade(listed: DataFrame, universe: DataFrame, max_bytes: int = MAX_FILTER_BYTES) -> Cascade:
    """A cascade that answers exactly for every key in ``listed`` or ``universe``.

    Both have one column ``key`` of distinct 64-bit hashes.  Raises FilterTooLarge
    if the filters would exceed ``max_bytes``.
    """
    inside, outside = listed, universe.join(listed, "key", "left_anti")
    cascade = Cascade()
    count, others = inside.count(), outside.count()
    while count:
        # The first level lets few others through; later levels halve what is left.
        wrong = min(0.5, count / (others * math.sqrt(2))) if not cascade.levels and others else 0.5
        functions = max(1, round(-math.log2(wrong)))
        size = 64 * math.ceil(count * functions / math.log(2) / 64)
        if cascade.bytes + size // 8 > max_bytes:
            raise FilterTooLarge(f"{count} keys need more than {max_bytes} bytes of filters")
        cascade.levels.append((_filter_bits(inside, len(cascade.levels), size, functions), functions))

        def errors(batches: Iterable[pa.RecordBatch], level=len(cascade.levels) - 1) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(cascade.passes(level, batch.column("key").to_numpy().view(np.uint64))))

        inside, outside = stored(outside.mapInArrow(errors, "key long"), "filter_errors"), inside
        count = inside.count()
    return cascade


def url_parts(url):
    """Lower-cased host and path of a URL; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + F.lit(3), F.length(url)))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    part = lambda n: F.coalesce(F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", n), F.lit(""))
    return F.translate(part(1), upper, lower), part(2)


def _candidate_rules(labels: int, lengths: list[int]):
    """Every rule that could cover a page, longest first: host endings times path starts.

    Rules have at most ``labels`` host labels and paths of the given ``lengths``.
    """
    hosts = F.array_distinct(F.array(*[F.substring_index("host", ".", -n) for n in range(1, labels + 1)]))
    starts = F.array_compact(
        F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths]).cast("array<string>")
    )
    rules = F.flatten(
        F.transform(hosts, lambda h: F.transform(starts, lambda p: F.struct(F.length(F.concat(h, p)).alias("n"), F.length(h).alias("of_host"), F.concat(h, p).alias("rule"))))
    )
    return F.transform(F.sort_array(rules, asc=False), lambda r: r["rule"])


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]], default: str = "allow") -> DataFrame:
    """Verdict of the longest rule that covers each page's ``url``.

    ``rules`` are (host, path, "allow" or "block").  Returns ``page_id``,
    ``host``, ``path``, ``rule`` and ``verdict`` for every row.  Of rules of
    equal length the one with the longer host wins.  Pages that no rule
    covers, those without a usable URL included, have a null rule and the
    verdict ``default``.
    """
    spark = pages.sparkSession
    rules = list(rules)
    lengths = sorted({len(path) for _, path, _ in rules})
    labels = max((h.count(".") + 1 for h, _, _ in rules), default=1)
    host, path = url_parts(F.col("url"))
    asked = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("rules", _candidate_rules(labels, lengths))
    asked = asked.withColumn("keys", F.transform("rules", lambda r: F.xxhash64(r)))
    judged = stored(asked.selectExpr("*", "int(null) AS place", "false AS blocked"), "page_rules")
    universe = stored(judged.select(F.explode("keys").alias("key")).distinct(), "url_keys")
    table = spark.createDataFrame([(h + p, v) for h, p, v in rules], "rule string, verdict string")
    listed = table.select(F.xxhash64("rule").alias("key"), "verdict").distinct()

    # Shares of the keys still to look up, as (number of shares, this share).
    shares = [(1, 0)]
    while shares:
        of, share = shares.pop()
        mine = F.pmod("key", F.lit(of)) == share
        try:
            cascades = [
                build_cascade(listed.where(mine & (F.col("verdict") == v)).select("key"), universe.where(mine), MAX_FILTER_BYTES)
                for v in ("allow", "block")
            ]
        except FilterTooLarge:
            shares += [(2 * of, share), (2 * of, share + of)]
            continue
        sent = spark.sparkContext.broadcast(cascades)
        judged = judged.mapInArrow(_longest_rule(sent, of, share), judged.schema)
        if shares:
            judged = stored(judged, "judged_pages")
            sent.unpersist()

    verdict = F.when(F.col("place").isNull(), default).when(F.col("blocked"), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.get("rules", F.col("place")).alias("rule"), verdict.alias("verdict"))


def _longest_rule(cascades, of: int, share: int):
    """Set ``place`` and ``blocked`` where this share of the keys has a longer rule than those before."""

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("keys")
            bounds = np.asarray(keys.offsets) - keys.offsets[0].as_py()
            flat = np.asarray(keys.flatten(), np.int64).view(np.uint64)
            asked = np.flatnonzero(flat % np.uint64(of) == share)
            allow, block = (c.contains(flat[asked]) for c in cascades.value)
            found, block = asked[allow | block], block[allow | block]
            first = np.searchsorted(found, bounds[:-1])
            place = np.append(found, len(flat))[first]
            before = batch.column("place").fill_null(np.iinfo(np.int32).max).to_numpy()
            better = (place < bounds[1:]) & (place - bounds[:-1] < before)
            place = np.where(better, place - bounds[:-1], before).astype(np.int32)
            blocked = np.where(better, np.append(block, False)[first], batch.column("blocked").to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c) for c in ("page_id", "host", "path", "rules", "keys")),
                    pa.array(place, mask=place == np.iinfo(np.int32).max),
                    pa.array(blocked.astype(bool)),
                ],
                batch.schema.names,
            )

    return judge


def judge_page_urls(spark, data_dir: str) -> DataFrame:
    """The site's URL rules applied to the whole ``pages`` table."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), SITE_RULES)
