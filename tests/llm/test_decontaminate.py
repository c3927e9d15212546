"""Benchmark overlap against a search for every window."""

import random
import re

from reelkit.llm.decontaminate import benchmark_overlap
from tests.llm.corpus import SCHEMA, odd_texts, prose, rows


def words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected(text, items):
    own, hit, found = words(text), set(), set()
    for item, other in items:
        other = words(other)
        size = min(13, len(other))
        windows = {tuple(other[i : i + size]) for i in range(len(other) - size + 1)} if other else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(str(item))
    return len(own), len(hit), sorted(found)


def test_every_shared_window_is_found(spark):
    rng = random.Random(8)
    items = [prose(rng, n) for n in (5, 12, 13, 14, 40, 90)] + ["word", "", None, "x, y!"]
    items.append(items[4])
    texts = odd_texts() + [prose(rng, 120) for _ in range(10)]
    for item in items[:8]:
        cut = item.split()
        for part in (cut, cut[:12], cut[1:14], cut[-20:]):
            texts.append(prose(rng, 30) + " ".join(part).upper() + " " + prose(rng, 9))
    benchmark = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(items)], "item_id long, text string, doc_id string")
    found = benchmark_overlap(spark.createDataFrame(rows(texts), SCHEMA), benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == {
        i: expected(t, list(enumerate(items))) for i, t in enumerate(texts)
    }


def test_large_benchmarks_are_joined_instead_of_copied(spark, monkeypatch):
    monkeypatch.setattr("reelkit.llm.decontaminate.BROADCAST_BYTES", 0)
    text = " ".join(f"w{i}" for i in range(40))
    benchmark = spark.createDataFrame([(1, text)], "item_id long, text string")
    documents = spark.createDataFrame([(7, "before " + text[:90]), (7, "before " + text[:90]), (8, None)], "doc_id long, text string")
    found = benchmark_overlap(documents, benchmark).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit) for r in found) == [(7, 26, 25), (7, 26, 25), (8, 0, 0)]


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    empty = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.n_hit, r["items"]) for r in benchmark_overlap(documents, empty).collect()] == [(3, 0, [])]
    assert benchmark_overlap(documents.limit(0), empty).collect() == []
