"""Near-duplicate groups against brute force over all pairs."""

import random
import re

import pyarrow as pa
import pytest

from reelkit.llm import near_dedup
from reelkit.llm.near_dedup import band_layout, near_duplicates
from tests.llm.corpus import SCHEMA, edited, odd_texts, prose, rows


def shingles(text, size=5):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return set()
    if len(words) < size:
        return {tuple(words)}
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def expected(documents, percent=85):
    sets = {i: shingles(t) for i, t in documents}
    label = {i: i for i in sets}
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return {(i, len(sets[i]), label[i], label[i] == i) for i in ids}


def test_matches_all_pairs_on_copies_of_copies(spark):
    rng = random.Random(5)
    texts = odd_texts()
    for _ in range(6):
        family = [prose(rng, rng.choice([40, 150, 400]))]
        for _ in range(25):
            family.append(edited(rng, rng.choice(family), rng.randrange(4)))
        texts += family
    texts.append(prose(rng, 20_000))
    found = near_duplicates(spark.createDataFrame(rows(texts), SCHEMA))
    assert {tuple(r) for r in found.collect()} == expected(list(enumerate(texts)))


@pytest.mark.parametrize("percent", [60, 80, 85])
def test_large_bucket_is_split_into_blocks(spark, monkeypatch, percent):
    monkeypatch.setattr("reelkit.llm.near_dedup.BLOCK", 8)
    monkeypatch.setattr("reelkit.llm.near_dedup.BLOCK_SHINGLES", 1500)
    rng = random.Random(6)
    family = [prose(rng, 120)]
    for _ in range(60):
        family.append(edited(rng, rng.choice(family), rng.randrange(3)))
    found = near_duplicates(spark.createDataFrame(rows(family), SCHEMA), percent=percent)
    assert {tuple(r) for r in found.collect()} == expected(list(enumerate(family)), percent)


def test_many_almost_linked_documents_leave_few_links(spark, monkeypatch):
    """Copies of one text with five edits each lie just below the threshold of each other."""
    sent = []
    real = near_dedup._joining_links

    def counted(*args):
        work = real(*args)
        return lambda bucket: pa.table({"a": [len(bucket)], "b": [len(work(bucket))]})

    rng = random.Random(8)
    base = prose(rng, 300)
    family = [edited(rng, base, 6) for _ in range(120)]
    documents = spark.createDataFrame(rows(family), SCHEMA)
    assert {tuple(r) for r in near_duplicates(documents, 80).collect()} == expected(list(enumerate(family)), 80)
    monkeypatch.setattr(near_dedup, "_joining_links", counted)
    stored = near_dedup.stored
    monkeypatch.setattr(near_dedup, "stored", lambda df, name: sent.append(stored(df, name)) or sent[-1] if name == "second_links" else stored(df, name))
    near_duplicates(documents, 80)
    assert all(r.dst < r.src for r in sent[0].collect())


def test_bands_find_pairs_of_the_stated_similarity():
    for percent in (50, 80, 85, 95, 100):
        rows_, bands = band_layout(percent)
        assert rows_ * bands <= 256 and (1 - (percent / 100) ** rows_) ** bands <= 3e-7
    with pytest.raises(ValueError):
        band_layout(5)


def test_empty_table_null_ids_and_repeated_rows(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
    texts = [(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (1, "A B C D E F"), (None, None)]
    documents = spark.createDataFrame([(i, t, 7) for i, t in texts], "doc_id long, text string, component_id long")
    found = sorted(near_duplicates(documents).collect(), key=str)
    assert [(r.doc_id, r.component_id, r.kept) for r in found if r.doc_id] == [(1, 1, True), (3, 1, False), (3, 1, False)]
    assert all(r.kept for r in found if r.doc_id is None)
