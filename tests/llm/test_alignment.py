"""Token links against plain encodings of whole texts and a search over all token pairs."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reelkit.llm import alignment
from reelkit.llm.token_counts import tokenizer_file
from tests.llm.corpus import SCHEMA, odd_texts, prose, rows

A, B = "byte_bpe_50k.json", "piece_bpe_32k.model"


def spans_of(text):
    """(id, first byte, byte after the last) of each side's tokens, or none if a side changes the text."""
    a_side = Tokenizer.from_file(tokenizer_file(A))
    a_side.encode_special_tokens = True
    b_side = SentencePieceProcessor(model_file=tokenizer_file(B))
    level = {v: k for k, v in alignment._byte_letters().items()}
    raw = (" " + text).encode() if text else b""
    a = [(i, bytes(level[c] for c in a_side.id_to_token(i))) for i in a_side.encode(" " + text, add_special_tokens=False).ids] if text else []
    b = []
    for i in b_side.encode(text or ""):
        piece = b_side.id_to_piece(i)
        b.append((i, bytes([int(piece[3:5], 16)]) if b_side.is_byte(i) else piece.replace("▁", " ").encode()))
    if b"".join(t for _, t in a) != raw or b"".join(t for _, t in b) != raw:
        return [], []
    out = []
    for side in (a, b):
        ends = np.cumsum([len(t) for _, t in side]).tolist()
        out.append([(i, end - len(t), end) for (i, t), end in zip(side, ends)])
    return out


def expected(texts):
    cut = [spans_of(t) for t in texts]
    linked = [[(x[0], y[0]) for x in a for y in b if x[2] == y[2]] for a, b in cut]
    counts = Counter(p for pairs in linked for p in pairs)
    most = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    out = []
    for (a, b), pairs in zip(cut, linked):
        ends = sorted({x[2] for x in a} & {y[2] for y in b})
        groups = ";".join(
            "|".join(",".join(str(i) for i, _, end in side if low < end <= high) for side in (a, b))
            for low, high in zip([0, *ends], ends)
        )
        out.append(
            (len(a), len(b), len(ends), len(pairs), sum(counts[p] == most[p[1]] for p in pairs), sum(counts[p] for p in pairs),
             hashlib.sha256(groups.encode()).hexdigest() if a else "")
        )
    return out


# Special tokens' strings, the space mark, control characters and rare scripts.
STRANGE = ["<|endoftext|> </s><0x41>", "a▁b", "  two  spaces ", "a\n b\n\n  c\t d ", "a\0b c", "\x1c x　 y", "日本語 テキスト", " ", "éá ﬁn"]


@pytest.mark.parametrize("frequent", [alignment.FREQUENT_PAIRS, 3])
def test_corpus_alignment_equals_plain_encodings(spark, tmp_path, monkeypatch, frequent):
    monkeypatch.setattr(alignment, "FREQUENT_PAIRS", frequent)
    rng = random.Random(3)
    texts = odd_texts() + STRANGE + [prose(rng, n) for n in (5, 60, 300)] + ["x" * 3000]
    spark.createDataFrame(rows(texts), SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    found = sorted(alignment.align_corpus(spark, str(tmp_path)).collect())
    assert [tuple(r)[1:] for r in found] == expected(texts)


def test_link_kinds_equal_a_search_over_all_pairs():
    rng = np.random.default_rng(1)
    for _ in range(50):
        size = int(rng.integers(1, 30))
        a, b = (np.unique([*rng.integers(1, size + 1, 8), size]) for _ in range(2))
        cuts = sorted(set(a.tolist()) & set(b.tolist()))
        group = lambda end: next(k for k, cut in enumerate(cuts) if end <= cut)
        pairs = [(i, j) for i in range(len(a)) for j in range(len(b))]
        start = lambda ends, i: ends[i - 1] if i else 0
        wanted = {
            "end": [p for p in pairs if a[p[0]] == b[p[1]]],
            "overlap": [(i, j) for i, j in pairs if max(start(a, i), start(b, j)) < min(a[i], b[j])],
            "group": [p for p in pairs if group(a[p[0]]) == group(b[p[1]])],
        }
        for kind, want in wanted.items():
            assert list(zip(*(x.tolist() for x in alignment.links(a, b, kind)))) == want


def test_overlap_counts_shared_bytes():
    shared = alignment.byte_rows(np.array([2, 5])).times(alignment.byte_rows(np.array([1, 5])).transposed())
    assert (shared.columns.tolist(), shared.values.tolist()) == ([0, 1, 1], [1, 1, 3])


def test_empty_table_repeated_rows_and_clashing_columns(spark):
    paths = tokenizer_file(A), tokenizer_file(B)
    assert alignment.align_tokens(spark.createDataFrame([], SCHEMA), *paths).collect() == []
    documents = spark.createDataFrame([(1, "a b", 5), (1, "a b", 5), (None, None, 5)], "doc_id long, text string, n_a long")
    found = alignment.align_tokens(documents, *paths).collect()
    assert sorted((r.doc_id or 0, r.n_a) for r in found) == [(0, 0), (1, 2), (1, 2)]
