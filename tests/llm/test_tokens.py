"""Token ids and counts against the tokenizer library; packing against its own rules."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelkit.llm import token_counts as counting
from reelkit.llm.packing import pack_documents, plan_patterns
from reelkit.llm.pretokens import PieceEncoder
from reelkit.llm.token_counts import token_counts, tokenizer_file
from tests.llm.corpus import SCHEMA, odd_texts, prose, rows

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def texts():
    rng = random.Random(9)
    signs = " \n\t\r'srtvemld.aZ1éßÄΣıﬁ中-<|>_  \xa0\x85"
    noise = ["".join(rng.choice(signs) for _ in range(rng.randrange(40))) for _ in range(400)]
    return odd_texts() + noise + ["a<|endoftext|> b", "it's  they'll\n\nDON'T", "日本語 text ½", prose(rng, 9000)]


@pytest.mark.parametrize("name", FILES)
def test_ids_equal_the_library(name):
    library, encoder = Tokenizer.from_file(tokenizer_file(name)), PieceEncoder(tokenizer_file(name))
    for text in texts():
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text or ""), "<u4").tolist() == ids
        assert encoder.count(text or "") == len(ids)


def test_counts_of_every_row(spark):
    library = Tokenizer.from_file(tokenizer_file(FILES[0]))
    documents = spark.createDataFrame(rows(texts()), SCHEMA)
    found = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts(documents, tokenizer_file(FILES[0])).collect()}
    for i, text in enumerate(texts()):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert found[i] == (len((text or "").encode()), n, n > 1024)
    assert token_counts(documents.limit(0), tokenizer_file(FILES[0])).collect() == []


def test_frequent_pieces_come_from_all_texts(spark, monkeypatch):
    """A word of the last texts only is in the table, and many rare words don't push it out."""
    monkeypatch.setattr(counting, "FREQUENT_PIECES", 3)
    texts = [" ".join(f"{chr(97 + i % 26)}{'x' * (j % 20)}" for j in range(40)) + " often" * 50 for i in range(60)] + [" late" * 900] * 4 + [None]
    documents = spark.createDataFrame([(t,) for t in texts], "text string").repartitionByRange(6, "text")
    library = Tokenizer.from_file(tokenizer_file(FILES[0]))
    found = counting.frequent_lengths(documents, tokenizer_file(FILES[0]))
    assert len(found) == 3 and {" often", " late"} <= set(found)
    assert all(n == len(library.encode(piece, add_special_tokens=False).ids) for piece, n in found.items())


def test_packing_is_gapless_and_round_trips(spark):
    library = Tokenizer.from_file(tokenizer_file(FILES[1]))
    documents = rows(texts()) + [(3, "word", None, None, None)] * 2
    placed = pack_documents(spark.createDataFrame(documents, SCHEMA), tokenizer_file(FILES[1]), capacity=256).collect()
    expected = Counter()
    for i, text, *_ in documents:
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        for at in range(0, len(ids), 256):
            part = ids[at : at + 256]
            expected[i, at // 256, at, len(part), zlib.crc32(np.array(part, "<u4").tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in placed) == expected
    sequences = defaultdict(list)
    for r in placed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= 1 + 1.02 * sum(r.length for r in placed) / 256


@pytest.mark.parametrize("size", [1, 40, 5000])
def test_patterns_use_every_piece_once(size):
    lengths = np.random.default_rng(size).integers(1, 301, size)
    plan = plan_patterns(dict(Counter(lengths.tolist())), capacity=300)
    used = Counter()
    for pattern, times in plan:
        assert times > 0 and sum(length * copies for length, copies in pattern) <= 300
        for length, copies in pattern:
            used[length] += copies * times
    assert used == Counter(lengths.tolist())
    assert plan_patterns({}, 300) == []
