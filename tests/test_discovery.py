"""Search records and keywords against DuckDB; learned tag vectors against counting shared films."""

import collections
import itertools
import os
import random

import pytest

from reelkit.plans import discovery as D
from tests.oracle import assert_same, duck

JOBS = [(D.film_keywords, D.FILM_KEYWORDS_SQL), (D.film_search_documents, D.FILM_SEARCH_DOCUMENTS_SQL)]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_matches_oracle(spark, data_root, tables, job, sql):
    folder = os.path.join(data_root, tables)
    assert_same(job(spark, folder), duck(folder, sql))


def test_related_tags_beat_shared_films_on_unseen_films(spark):
    """Made-up films: each has one theme, three of its ten tags, and two of the tags that go everywhere."""
    rng = random.Random(8)

    def film():
        theme = rng.randrange(15)
        return [f"theme {theme} tag {i}" for i in rng.sample(range(10), 3)], [f"common {i}" for i in rng.sample(range(6), 2)]

    films, unseen = [film() for _ in range(300)], [film()[0] for _ in range(300)]
    uses = [(m, tag, 1) for m, (own, common) in enumerate(films) for tag in own + common]
    learned = collections.defaultdict(set)
    for r in D.similar_tags(spark.createDataFrame(uses, "movie_id long, tag string, members long"), k=9).collect():
        assert r.tag != r.related_tag and 1 <= r.rank <= 9
        learned[r.tag].add(r.related_tag)
    shared = collections.defaultdict(collections.Counter)
    for own, common in films:
        for a, b in itertools.permutations(own + common, 2):
            shared[a][b] += 1
    counted = {tag: {t for t, _ in others.most_common(9)} for tag, others in shared.items()}
    pairs = [p for own in unseen for p in itertools.permutations(own, 2)]
    hits = lambda related: sum(b in related.get(a, ()) for a, b in pairs) / len(pairs)
    assert hits(learned) > 0.8 and hits(learned) > hits(counted) + 0.1


def test_related_tags_of_tables(spark, data_root):
    for tables in ("sf0.001", "odd"):
        rows = D.related_tags(spark, os.path.join(data_root, tables)).collect()
        assert rows and all(-1.001 <= r.similarity <= 1.001 and r.tag != r.related_tag for r in rows)
        assert max(collections.Counter(r.tag for r in rows).values()) <= 10
    assert D.similar_tags(spark.createDataFrame([], "movie_id long, tag string, members long")).collect() == []
