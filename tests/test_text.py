import itertools
import unicodedata

import pytest
from pyspark.sql import functions as F

from reelkit.plans import text as X
from tests.oracle import assert_same, duck

CASES = [
    (X.review_word_count, X.REVIEW_WORD_COUNT_SQL),
    (X.review_tf_idf, X.REVIEW_TF_IDF_SQL),
    (X.review_lexicon_scores, X.REVIEW_LEXICON_SCORES_SQL),
    (X.review_reposts, X.REVIEW_REPOSTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_oracle(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), duck(data_dir, sql))


def _words(text):
    import regex

    return [w.lower() for w in regex.findall(r"\p{L}+", text)]


def test_bigrams_brute_force(spark, sf0001):
    got = {r["bigram"]: (r["count"], r["reviews"]) for r in X.review_bigrams(spark, sf0001).collect()}
    rows = duck(sf0001, "SELECT review_id, text FROM reviews").rows
    want = {}
    for rid, text in rows:
        w = [x for x in _words(text)]
        seen = set()
        for a, b in zip(w, w[1:]):
            k = f"{a} {b}"
            c, n = want.get(k, (0, 0))
            want[k] = (c + 1, n + (k not in seen))
            seen.add(k)
    assert got == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_near_duplicates_against_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = duck(folder, "SELECT review_id, text FROM reviews").rows
    sets = {rid: set(_words(t or "")) for rid, t in rows}
    truth = set()
    for (a, sa), (b, sb) in itertools.combinations(sorted(sets.items()), 2):
        if sa and sb and len(sa & sb) / len(sa | sb) >= 0.8:
            truth.add((a, b))
    got = {(r["review_a"], r["review_b"]): r["jaccard"] for r in X.near_duplicate_reviews(spark, folder).collect()}
    assert set(got) <= truth
    assert len(truth) == 0 or len(set(got) & truth) >= 0.9 * len(truth)
    for (a, b), j in got.items():
        assert abs(j - len(sets[a] & sets[b]) / len(sets[a] | sets[b])) < 1e-12


def test_copies_of_one_text_send_no_pairs(spark):
    """Ninety copies in three word orders, one close text and an empty one: a single pair is compared."""
    words = [f"w{i}" for i in range(20)]
    texts = [words, words[::-1], words + words[:3]] * 30 + [words + ["more"], [], None]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, words array<string>")
    found = {(r["a"], r["b"]): r["jaccard"] for r in X.near_duplicate_pairs(docs).collect()}
    wanted = dict.fromkeys(itertools.combinations(range(90), 2), 1.0) | {(i, 90): 20 / 21 for i in range(90)}
    assert found == wanted


def _canon(t):
    return " ".join(unicodedata.normalize("NFC", t).lower().split())


def test_tag_normalize_and_edit_pairs(spark, sf001):
    rows = duck(sf001, "SELECT user_id, movie_id, tag FROM tags WHERE tag IS NOT NULL").rows
    groups = {}
    for u, m, t in rows:
        c = _canon(t)
        if c:
            groups.setdefault(c, []).append((u, m, t))
    got = {r["tag"]: (r["rows"], r["forms"], r["members"], r["movies"]) for r in X.tag_normalize(spark, sf001).collect()}
    want = {c: (len(v), len({x[2] for x in v}), len({x[0] for x in v}), len({x[1] for x in v})) for c, v in groups.items()}
    assert got == want

    def dist1(a, b):
        if abs(len(a) - len(b)) > 1 or a == b:
            return False
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        s, l = (a, b) if len(a) < len(b) else (b, a)
        return any(l[:i] + l[i + 1:] == s for i in range(len(l)))

    terms = sorted(groups)
    truth = {(a, b) for a, b in itertools.combinations(terms, 2) if dist1(a, b)}
    got_pairs = {(r["tag_a"], r["tag_b"]) for r in X.similar_tag_pairs(spark, sf001).collect()}
    assert got_pairs == truth


def test_edit_pairs_odd_cases(spark):
    terms = spark.createDataFrame([("a",), ("b",), ("ab",), ("ba",), ("abc",), ("é",), ("e",), ("",)], "term string")
    got = {(r["tag_a"], r["tag_b"]) for r in X.one_edit_pairs(terms).collect()}
    assert ("ab", "ba") not in got  # a transposition is two edits
    assert {("a", "b"), ("a", "ab"), ("ab", "abc"), ("e", "é"), ("", "a")} <= got


def test_similar_tags_broadcast_nothing(spark, sf0001):
    pairs = X.similar_tag_pairs(spark, sf0001)
    pairs.collect()
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_frequent_tags(spark, sf001):
    got = {r["tag"]: r["share"] for r in X.frequent_tags_approx(spark, sf001).collect()}
    rows = duck(sf001, "SELECT tag, count(*) * 1.0 / sum(count(*)) OVER () AS s FROM tags WHERE tag IS NOT NULL GROUP BY tag").rows
    exact = dict(rows)
    for t, s in exact.items():
        if s > 0.01:
            assert t in got
    for t, s in got.items():
        assert abs(exact[t] - s) < 1e-12 and exact[t] >= 0.005
