"""Quality rules whose cutoffs come with a guarantee.

A rule rejects documents whose score on one measure exceeds a cutoff.  Instead
of guessing cutoffs, they are chosen per stratum (language) from labelled
documents: those that catch most bad documents while the share of good ones
they reject is proven small.  "Proven" means that the exact binomial
(Clopper-Pearson) upper bound on that share stays below the allowed risk.

The risk allowed per stratum is split over its measures, so it holds for all
rules together.  Cutoffs are tested from the loosest to the strictest and the
test stops at the first that fails; such a sequence needs no correction of its
own, and the confidence is split over the pairs of stratum and measure.

Where too few labelled documents exist to prove anything, the rule stays off
and the stratum keeps its documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.llm.scratch import join_small, stored
from reelkit.llm.words import WordRule, slices, split_words

SYMBOLS = b"#*$%&|<>"
MEASURES = ("marks_per_word", "repeated_share", "duplicate_line_share")
# Cutoffs tried for each measure.
CUTOFFS = (0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.75, 1.0, 1.5)
MAX_RISK = 0.05
CONFIDENCE = 0.95

_WORDS = WordRule()
_LINES = WordRule(separators=[0x0A])
_table = lambda chars: np.isin(np.arange(256), list(chars))
_SYMBOL, _MARK = _table(SYMBOLS), _table(b"#*$%&|<>!?=+~^_{}[]\\\\")
_CONTINUES = _table(range(0x80, 0xC0))


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def _repeats(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries occur twice or more within their text, and which follow an equal one."""
    order = np.lexsort((hashes, owner))
    same = (owner[order][1:] == owner[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
    after, twice = np.zeros(len(order), bool), np.zeros(len(order), bool)
    after[order[1:]] = same
    twice[order[1:]] |= same
    twice[order[:-1]] |= same
    return twice, after


def _measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        texts = batch.column("text")
        words = split_words(texts, _WORDS)
        lines = split_words(texts, _LINES)
        data, n = words.data, len(texts)
        bounds = np.concatenate([[0], np.cumsum(_text_sizes(texts))])
        inside = _WORDS.is_word[data]

        at, hashes = words.windows(3)
        owner = np.repeat(np.arange(n), np.maximum(words.counts - 2, 0))
        twice, _ = _repeats(owner, hashes)
        covered = np.zeros(len(words.hashes) + 3, np.int64)
        starts = at[twice]
        np.add.at(covered, starts, 1)
        np.add.at(covered, starts + 3, -1)
        repeated = _per_text((np.cumsum(covered) > 0)[: len(words.hashes)], words.first)

        # Lines count only if they hold a word.
        filled = np.searchsorted(words.start, lines.start) < np.searchsorted(words.start, lines.stop)
        line_owner = np.repeat(np.arange(n), lines.counts)
        _, later = _repeats(line_owner[filled], lines.hashes[filled])
        duplicate_lines = np.bincount(line_owner[filled][later], minlength=n)

        columns = {
            "n_words": words.counts,
            "word_chars": _per_text(inside & ~_CONTINUES[data], bounds),
            "n_symbols": _per_text(_SYMBOL[data], bounds),
            "n_dup_lines": duplicate_lines,
            "n_repeat_words": repeated,
            "n_lines": np.bincount(line_owner[filled], minlength=n),
            "n_marks": _per_text(_MARK[data], bounds),
        }
        arrays = [pa.array(np.asarray(v, np.int64)) for v in columns.values()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("stratum"), *arrays], ["doc_id", "stratum", *columns])


def _text_sizes(texts: pa.Array) -> np.ndarray:
    return pa.compute.fill_null(pa.compute.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def text_measures(documents: DataFrame, stratum: str = "lang") -> DataFrame:
    """Word, line and character counts of every text, with the scores that rules use.

    Null texts have no words.  A null stratum is a stratum of its own.
    """
    docs = documents.select("doc_id", F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"), "text")
    key = docs.schema["doc_id"].dataType.simpleString()
    counts = docs.mapInArrow(
        _measure,
        f"doc_id {key}, stratum string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
        "n_repeat_words long, n_lines long, n_marks long",
    )
    share = lambda part, whole: F.col(part) / F.greatest(whole, F.lit(1))
    return counts.select(
        "doc_id", "stratum", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        share("n_repeat_words", F.col("n_words")).alias("repeated_share"),
        share("n_dup_lines", F.col("n_lines")).alias("duplicate_line_share"),
        share("n_marks", F.col("n_words")).alias("marks_per_word"),
    )


def rejection_bound(rejected: int, total: int, error: float) -> float:
    """Upper bound on a rate, exceeded with a chance of at most ``error``.

    The rate at which ``rejected`` or fewer of ``total`` would occur with
    chance ``error`` under the binomial distribution, found by bisection.
    """
    if rejected >= total:
        return 1.0
    ways = [math.lgamma(total + 1) - math.lgamma(k + 1) - math.lgamma(total - k + 1) for k in range(rejected + 1)]
    low, high = rejected / total, 1.0
    for _ in range(50):
        rate = (low + high) / 2
        if rate <= 0 or rate >= 1:
            break
        chance = sum(math.exp(w + k * math.log(rate) + (total - k) * math.log1p(-rate)) for k, w in enumerate(ways))
        low, high = (rate, high) if chance > error else (low, rate)
    return high


def fails_base_rules():
    """Fewer than 50 words, or more than half of them in repeated three-word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def safe_cutoffs(
    measures: DataFrame, labels: DataFrame, max_risk: float = MAX_RISK, confidence: float = CONFIDENCE
) -> dict[tuple[str, str], float]:
    """The most useful proven cutoff per (stratum, measure).

    ``labels`` has ``doc_id`` and ``quality`` (1: good, 0: bad).  Of the proven
    cutoffs the loosest that catches the most bad documents is taken, and none
    if all catch bad documents no more often than good ones.  Documents that fail the base rules are left out.
    Only counts per stratum and cutoff reach the driver.
    """
    judged = stored(labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality")), "labels")
    left = join_small(measures.where(~fails_base_rules()), judged, "doc_id", "inner")
    risk = max_risk / len(MEASURES)
    chosen: dict[tuple[str, str], float] = {}
    for m in MEASURES:
        # A measure is worth what it catches of the documents that earlier ones let through.
        above = [F.count_if((F.col("quality") == q) & (F.col(m) > c)).alias(f"{i}:{q}") for i, c in enumerate(CUTOFFS) for q in (0, 1)]
        totals = [F.count_if(F.col("quality") == q).alias(name) for q, name in enumerate(("bad", "good"))]
        counts = left.groupBy("stratum").agg(*totals, *above).collect()
        error = (1 - confidence) / max(1, len(counts) * len(MEASURES))
        for row in counts:
            caught = 0
            for i in reversed(range(len(CUTOFFS))):
                rejected = row[f"{i}:1"]
                if rejected > risk * row["good"] or rejection_bound(rejected, row["good"], error) > risk:
                    break
                # It must catch a larger share of the bad documents than it rejects of the good ones.
                if row[f"{i}:0"] > caught and row[f"{i}:0"] * row["good"] > rejected * row["bad"]:
                    caught = row[f"{i}:0"]
                    chosen[row["stratum"], m] = CUTOFFS[i]
        left = left.where(~exceeds({k: c for k, c in chosen.items() if k[1] == m}))
    return chosen


def exceeds(cutoffs: dict[tuple[str, str], float]):
    """Whether a document's score is above a cutoff of its stratum."""
    above = F.lit(False)
    for (stratum, measure), cutoff in sorted(cutoffs.items()):
        above = above | ((F.col("stratum") == stratum) & (F.col(measure) > cutoff))
    return above


def judge_quality(
    documents: DataFrame, labels: DataFrame, max_risk: float = MAX_RISK, confidence: float = CONFIDENCE
) -> DataFrame:
    """Measures of every document, ``base_failed``, and ``kept``.

    ``base_failed`` documents have fewer than 50 words or repeat more than
    half of them; others are rejected when a proven cutoff of their language
    is exceeded.  Unlabelled languages are judged by the base rules alone.
    Repeated rows are judged once per row.
    """
    measures = stored(text_measures(documents), "text_measures")
    cutoffs = safe_cutoffs(measures, labels, max_risk, confidence)
    return measures.withColumn("base_failed", fails_base_rules()).withColumn("kept", ~F.col("base_failed") & ~exceeds(cutoffs))


def judge_documents(spark, data_dir: str) -> DataFrame:
    """Quality verdicts on the whole ``documents`` table, cutoffs proven on ``labels``."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return judge_quality(documents, labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
