"""The corpus pipeline over made-up tables: planted cases go, clean documents stay."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from reelkit.llm.secrets import REDACTED
from tests.llm.corpus import SCHEMA, edited, odd_texts, prose, rows

# Extra columns named like ones that the operators use themselves.
EXTRA = ", component_id long, kept boolean, items string, secrets string, document string, stratum string, row long"


def tables(spark, folder, documents, labels=(), benchmark=()):
    for name, data, schema in (
        ("documents", [(*d, 1, False, "x", "y", None, "z", 2) for d in documents], SCHEMA + EXTRA),
        ("labels", labels, "doc_id long, quality int, toxic int"),
        ("benchmark", benchmark, "item_id string, text string"),
    ):
        spark.createDataFrame(list(data), schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def through_stages(spark, folder):
    """Rows left after every stage but the last, by stage name."""
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns
        left[name] = docs.collect()
    return left


def test_planted_cases_go_and_clean_documents_stay(spark, tmp_path):
    rng = random.Random(11)
    clean = [prose(rng, 120) for _ in range(12)]
    item = prose(rng, 30)
    # A random value made up for the test; no real credential.
    value = "".join(rng.choice("0123456789abcdef") for _ in range(40))
    texts = clean + [clean[0], edited(rng, clean[1], 1), prose(rng, 60) + item + prose(rng, 60)]
    texts += [prose(rng, 60) + f' token = "{value}" ' + prose(rng, 60)] + odd_texts()
    documents = rows(texts) + [(3, *rows(texts)[3][1:]), (None, clean[2], None, None, None), (None,) * 5]
    documents.append((None, f'{prose(rng, 70)} token = "{value}"', "en", None, None))
    left = through_stages(spark, tables(spark, tmp_path, documents, benchmark=[("b1", item), (None, None)]))
    ids = {name: Counter(r.doc_id for r in found) for name, found in left.items()}
    assert ids["quality_rules"] == Counter([*range(16), 3, None, None])
    assert ids["near_dedup"] == Counter([*range(12), 14, 15, None])
    assert ids["decontamination"] == Counter([*range(12), 15, None])
    assert ids["secret_scan"] == ids["decontamination"]
    for row in left["secret_scan"]:
        assert value not in row.text
        if row.doc_id is not None:
            assert row.text == texts[row.doc_id].replace(value, REDACTED) and row.n_chars == len(row.text)
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert Counter(r.doc_id for r in packed) == ids["secret_scan"]


@pytest.mark.parametrize("texts", [[], odd_texts()])
def test_nothing_left_to_pack(spark, tmp_path, texts):
    assert corpus_pipeline.run(spark, tables(spark, tmp_path, rows(texts))).collect() == []
