"""URL verdicts and filter cascades against plain Python."""

import re

import numpy as np
import pytest

from reelkit.llm.url_filter import SITE_RULES, build_cascade, judge_urls

URLS = [
    None, "", "no scheme/en/", "http://", "http://com", "http://com/", "HTTP://WWW.Example.COM/en/x?y#z",
    "https://example.com/en/", "https://a.b.example.com/en/1", "https://notexample.com/en/", "http://x.net/es",
    "http://x.net/es/", "http://x.net/fr/?q=/es/", "http://net/fr/a", "http://a.org/fr/", "x://y://z/en/",
    "http://example.com?x=/en/", "http://example.com#/en/", "http://example.com/EN/", "http://ÄB.com/é\n/", "//a.com/",
]


def expected(url, rules=SITE_RULES):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups()
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fitting = [
        (len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    return (host, path, *(max(fitting)[1:] if fitting else (None, "allow")))


def test_longest_rule_wins(spark):
    pages = spark.createDataFrame([*enumerate(URLS), (0, None)], "page_id long, url string").selectExpr("*", "'x' AS rule")
    found = judge_urls(pages, SITE_RULES).collect()
    assert len(found) == len(URLS) + 1
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found} == {i: expected(u) for i, u in enumerate(URLS)}
    assert judge_urls(pages.limit(0), SITE_RULES).collect() == []


def test_long_lists_are_split(spark, monkeypatch):
    rules = [*SITE_RULES, *((f"s{i}.org", "/x/" if i % 3 else "/", "allow" if i % 2 else "block") for i in range(150))]
    urls = URLS + [f"http://{sub}s{i}.org/{path}" for i in range(0, 200, 3) for sub in ("", "www.") for path in ("", "x/y")]
    sizes = []

    def build(listed, universe, max_bytes):
        cascade = build_cascade(listed, universe, max_bytes)
        sizes.append(cascade.bytes)
        return cascade

    monkeypatch.setattr("reelkit.llm.url_filter.build_cascade", build)
    monkeypatch.setattr("reelkit.llm.url_filter.MAX_FILTER_BYTES", 80)
    found = judge_urls(spark.createDataFrame([*enumerate(urls)], "page_id long, url string"), rules).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found} == {i: expected(u, rules) for i, u in enumerate(urls)}
    assert len(sizes) > 2 and max(sizes) <= 80


def test_hosts_of_many_labels_and_long_paths(spark):
    urls = ["http://" + "a." * 100_000 + "www.example.com/en/" + "x/" * 100_000, "http://" + "." * 100_000, "http://" + "net." * 50_000 + "net/es/"]
    found = judge_urls(spark.createDataFrame([*enumerate(urls)], "page_id long, url string"), SITE_RULES).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found} == {i: expected(u) for i, u in enumerate(urls)}


def test_cascade_is_exact_over_its_universe(spark):
    listed = spark.range(500).selectExpr("xxhash64(id) AS key")
    universe = spark.range(60_000).selectExpr("xxhash64(id) AS key")
    cascade = build_cascade(listed, universe)
    keys = np.array([r.key for r in universe.collect()]).view(np.uint64)
    assert cascade.contains(keys).sum() == 500
    assert cascade.contains(np.array([r.key for r in listed.collect()]).view(np.uint64)).all()
    with pytest.raises(ValueError):
        build_cascade(listed, universe, max_bytes=100)
