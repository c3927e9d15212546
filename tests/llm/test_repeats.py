"""Repeated passages against a count of every window."""

import random
import re
from collections import Counter

from reelkit.llm.repeats import WINDOW, remove_repeats
from tests.llm.corpus import SCHEMA, odd_texts, prose, rows


def expected(texts):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i : i + WINDOW]) for w in words for i in range(len(w) - WINDOW + 1))
    out = []
    for w in words:
        gone = {i + k for i in range(len(w) - WINDOW + 1) if seen[tuple(w[i : i + WINDOW])] > 1 for k in range(WINDOW)}
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def corpus(rng):
    passages = [prose(rng, n) for n in (34, 35, 36, 80, 400)]
    texts = odd_texts() + [prose(rng, 300) for _ in range(10)]
    for passage in passages * 3:
        texts.append(prose(rng, rng.randrange(50)) + " " + passage + " " + prose(rng, rng.randrange(50)))
    texts += [passages[3]] * 5 + ["lo " * 200, "lo mi ra " * 14, "once " * 35, "twice " * 36]
    return texts


def check(spark, texts):
    found = remove_repeats(spark.createDataFrame(rows(texts), SCHEMA)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found} == dict(enumerate(expected(texts)))


def test_matches_a_count_of_every_window(spark):
    check(spark, corpus(random.Random(1)))


def test_split_buckets_and_shuffled_joins_give_the_same(spark, monkeypatch):
    monkeypatch.setattr("reelkit.llm.repeats.BUCKET_STRINGS", 2)
    monkeypatch.setattr("reelkit.llm.scratch.BROADCAST_BYTES", 0)
    check(spark, corpus(random.Random(2)))


def test_repeated_rows_null_ids_and_empty_table(spark):
    text = " ".join(f"w{i}" for i in range(40))
    documents = spark.createDataFrame([(None, text, 1), (5, text, 2), (5, text, 2), (None, None, 3)], "doc_id long, text string, row int")
    assert sorted(r.n_removed for r in remove_repeats(documents).collect()) == [0, 40, 40, 40]
    assert remove_repeats(documents.limit(0)).collect() == []
