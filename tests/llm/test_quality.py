"""Text measures against plain Python, bounds against the binomial, and the risk guarantee."""

import math
import random
import re
from collections import Counter

import pytest

from reelkit.llm.quality import MAX_RISK, judge_quality, rejection_bound, safe_cutoffs, text_measures
from tests.llm.corpus import SCHEMA, odd_texts, prose, rows


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    seen, duplicates = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            duplicates += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), duplicates, len(covered)


def test_measures_match_plain_python(spark):
    rng = random.Random(3)
    texts = odd_texts() + ["a b a b a b", "x\nx\n\n x\nx", "# *$ |é|\n# *$ |é|", "no no no no", "\n\n"]
    texts += [prose(rng, n) + "#" * n for n in (3, 50, 700)] + ["ab " * 60 + "\n" + "cd\n" * 9]
    found = text_measures(spark.createDataFrame(rows(texts), SCHEMA)).collect()
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found}
    assert got == {i: plain_measures(t) for i, t in enumerate(texts)}


@pytest.mark.parametrize("rejected,total", [(0, 60), (2, 100), (7, 400)])
def test_bound_is_where_the_binomial_tail_meets_the_error(rejected, total):
    rate = rejection_bound(rejected, total, 0.01)
    tail = sum(math.comb(total, k) * rate**k * (1 - rate) ** (total - k) for k in range(rejected + 1))
    assert tail == pytest.approx(0.01, rel=1e-6)
    assert rejection_bound(total, total, 0.01) == 1


def test_cutoffs_reject_junk_and_spare_good_documents(spark):
    rng = random.Random(4)
    good = [prose(rng, 80) for _ in range(600)]
    junk = [prose(rng, 80).replace(" ", "%%% ") for _ in range(50)]
    documents = spark.createDataFrame(rows(good + junk), SCHEMA)
    labels = spark.createDataFrame([(i, 1) for i in range(300)] + [(i, 0) for i in range(600, 620)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in judge_quality(documents, labels).collect()}
    assert sum(not kept[i] for i in range(300, 600)) <= MAX_RISK * 300
    assert not any(kept[i] for i in range(600, 650))


def test_without_labels_only_base_rules_apply(spark):
    documents = spark.createDataFrame([(1, "a%% b " * 3, None), (2, None, None)] , "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.kept for r in judge_quality(documents, labels).collect()] == [False, False]
    assert judge_quality(documents.limit(0), labels).collect() == []


def test_rare_junk_is_caught_where_no_good_document_is_lost(spark):
    """One bad document in a hundred exceeds a cutoff that no good one does."""
    measures = spark.range(1100).selectExpr(
        "id AS doc_id", "'en' AS stratum", "100L AS n_words", "0L AS n_repeat_words",
        "IF(id = 0, 2.0D, 0.0D) AS marks_per_word", "0.0D AS repeated_share", "0.0D AS duplicate_line_share",
    )
    labels = spark.range(1100).selectExpr("id AS doc_id", "IF(id < 100, 0, 1) AS quality")
    assert safe_cutoffs(measures, labels) == {("en", "marks_per_word"): 1.5}
