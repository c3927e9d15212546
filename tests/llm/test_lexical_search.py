"""Ranked search against scores worked out one document and item at a time."""

import math
import random
import re
from collections import Counter

from reelkit.llm import lexical_search
from reelkit.llm.lexical_search import ranked_search
from tests.llm.corpus import SCHEMA, odd_texts, prose, rows


def terms(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def expected(texts, items, k):
    counts = {i: Counter(terms(t)) for i, t in texts if terms(t)}
    n_docs, length = len(counts), sum(map(Counter.total, counts.values()))
    holding = Counter(t for c in counts.values() for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c in counts.items():
            m = 75 + 25 * c.total() * n_docs // length
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                for t in terms(text)
            )
            scores.append((-score, doc))
        out += [(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(x for x in scores if x[0] < 0)[:k], 1)]
    return sorted(out)


def corpus():
    rng = random.Random(4)
    texts = [*odd_texts(), *(prose(rng, rng.choice([3, 20, 200])) for _ in range(150)), prose(rng, 20_000)]
    texts += texts[20:40]
    return texts, [(1, "lomi " * 3 + prose(rng, 10)), (2, texts[50]), (3, None), (4, "unheard-of"), (5, "WORD two"), (6, prose(rng, 60))]


def test_equals_scores_of_every_document(spark, monkeypatch):
    texts, items = corpus()
    documents, asked = spark.createDataFrame(rows(texts), SCHEMA), spark.createDataFrame(items, "item_id long, text string")
    wanted = expected(list(enumerate(texts)), items, 20)
    assert sorted(map(tuple, ranked_search(documents, asked).collect())) == wanted
    # A small index and small score tables only change the number of passes.
    monkeypatch.setattr(lexical_search, "INDEX_ENTRIES", 20)
    monkeypatch.setattr(lexical_search, "CELLS", 50)
    assert sorted(map(tuple, ranked_search(documents.repartition(40), asked).collect())) == wanted


def test_empty_tables_repeats_null_ids_and_clashing_columns(spark):
    items = spark.createDataFrame([(7, "a b", 0), (7, "a b", 0), (None, "b", 0)], "item_id long, text string, score long")
    documents = spark.createDataFrame([(None, "a", 1), (2, "a", 1), (2, "a", 1), (3, None, 1)], "doc_id long, text string, rank int")
    found = ranked_search(documents, items).collect()
    assert [(r.item_id, r.rank, r.doc_id) for r in sorted(found, key=lambda r: r.rank)] == [(7, 1, 2), (7, 2, 2), (7, 3, None)]
    assert ranked_search(documents, items.limit(0)).collect() == []
    assert ranked_search(documents.limit(0), items).collect() == []
