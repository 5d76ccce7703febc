import itertools
import random
import time

import pytest

from deedframe.llm.url_rules import equivalent_addresses, judge_pages, links_of_page

PAGES = "page_id long, url string, html string, host string, rule string"
RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block")]


def canonical(url):
    return f'<head><link rel="canonical" href="{url}"></head>'


def judge(spark, pages, rules=RULES, links=None):
    rows = [(i, u, h, "x", "x") for i, (u, h) in enumerate(pages)]
    rules = spark.createDataFrame(rules, "host string, path string, verdict string")
    links = links and spark.createDataFrame(links, "url string, target string")
    judged = judge_pages(spark.createDataFrame(rows, PAGES), rules, links)
    assert judged.columns == ["page_id", "host", "path", "rule", "verdict"]
    return [tuple(r)[1:] for r in sorted(judged.collect())]


def test_longest_rule_decides(spark):
    pages = ["http://a.example.com/en/1", "HTTPS://WWW.Example.COM/en/?q#f", "http://example.com/EN/", "http://example.net/es/", "http://example.com"]
    pages += ["http://anexample.com/en/", None, "", "/es/", "net/es/", "http://example.org/es/"]
    assert judge(spark, [(p, None) for p in pages]) == [
        ("a.example.com", "/en/1", "example.com/en/", "block"),
        ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("example.com", "/EN/", "com/", "allow"),
        ("example.net", "/es/", "net/es/", "block"),
        ("example.com", "", None, "allow"),
        ("anexample.com", "/en/", "com/", "allow"),
        *[("", "", None, "allow")] * 4,
        ("example.org", "/es/", None, "allow"),
    ]


def test_blocks_reach_other_addresses_of_a_page(spark):
    pages = [
        ("http://a.org/1", canonical("https://a.org/2#top")),
        ("http://a.org/2", "<meta content='0; URL=/3' http-equiv=Refresh>"),
        ("http://a.org/3", canonical("http://b.net/es/page")),  # a blocked page that was never fetched
        ("http://a.org/4", "<!-- " + canonical("http://b.net/es/page") + " -->"),
        ("http://a.org/5", canonical("http://b.net/es/other")),
        ("http://c.com/5", canonical("http://a.org/5")),  # allowed, and so is what it is tied to
        ("http://b.net/es/other", ""),
        ("http://a.org/1", None),
        ("http://a.org/6", None),
    ]
    verdicts = [v for *_, v in judge(spark, pages, links=[("http://a.org/6", "http://a.org/1"), (None, "http://a.org/4")])]
    assert verdicts == ["block", "block", "block", "allow", "allow", "allow", "block", "block", "block"]


def test_no_pages_or_no_rules(spark):
    assert judge(spark, []) == []
    assert judge(spark, [("http://a.com/", canonical("http://b.com/"))], rules=[]) == [("a.com", "/", None, "allow")]


@pytest.mark.parametrize("seed", range(3))
def test_groups_match_brute_force(spark, seed):
    rng = random.Random(seed)
    edges = [(f"n{rng.randrange(150):03}", f"n{rng.randrange(150):03}") for _ in range(90)]
    edges += [(f"chain{i:02}", f"chain{i + 1:02}") for i in range(40)] + [("hub", f"spoke{i}") for i in range(60)]
    group = {n: n for n in itertools.chain(*edges)}
    for _ in group:
        for a, b in edges:
            group[a] = group[b] = min(group[a], group[b])
    found = {tuple(r) for r in equivalent_addresses(spark.createDataFrame(edges, "a string, b string")).collect()}
    linked = {n for a, b in edges if a != b for n in (a, b)}
    assert found == {(n, group[n]) for n in linked}


def test_reads_odd_html_in_linear_time():
    started = time.time()
    for page in ("<link " * 200_000, "<script " * 200_000, "<!-- " * 200_000, "<link " + "a" * 1_000_000, '<meta "="' * 100_000):
        assert links_of_page("http://a.org/", page) == []
    assert time.time() - started < 20
    assert links_of_page("http://a.org/x/", '<link href="../y?a=1&amp;b=2" rel="nofollow Canonical">') == ["http://a.org/y?a=1&b=2"]
    assert links_of_page("http://a.org/", '<link rel=canonical href="http://[x/">') == []
