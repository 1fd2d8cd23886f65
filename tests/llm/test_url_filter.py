"""Address filters: splitting, site rules and the vocabulary, checked against plain searches."""

from __future__ import annotations

import random
import re

import pytest

from sensorlake.llm import url_filter
from sensorlake.llm.url_filter import PAGE_RULES, SOFT_TERMS, STRICT_TERMS, SiteRule


def judged(spark, urls, *args, **options):
    table = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rows = table.select("page_id", "host", url_filter.judge("url", *args, **options).alias("judged")).collect()
    return [r.judged for r in sorted(rows, key=lambda r: r.page_id)]


@pytest.mark.parametrize("url, host, path", [
    (None, "", ""), ("", "", ""), ("example.com/a", "", ""), ("https://WWW.Example.ORG", "www.example.org", ""),
    ("http://a.b/C/d?x=/y#z", "a.b", "/C/d"), ("http://a.b#f/g", "a.b", ""), ("x://É.net/://?", "É.net", "/://"),
    ("http://a.b?next=http://c.d/e", "a.b", "")])
def test_split(url, host, path):
    assert url_filter.split_url(url) == (host, path)


def test_the_longest_site_rule_wins(spark):
    urls = ["http://a.example.net/en/1", "http://example.net/de/1", "http://net/", "http://badexample.com/de/", "http://example.com/de/1",
            "http://x.org/fr/casino", "http://x.org/fr", "http://example.net"]
    assert [(r.rule, r.verdict) for r in judged(spark, urls, PAGE_RULES)] == [
        ("example.net/en/", "allow"), ("net/", "block"), ("net/", "block"), (None, "allow"), ("example.com/de/", "block"),
        ("org/fr/", "allow"), (None, "allow"), (None, "allow")]
    assert judged(spark, ["http://a.b/x/y"], [SiteRule("block", "a.b"), SiteRule("allow", "b", "/x/y")])[0].verdict == "allow"


def test_terms_count_as_words_only(spark):
    urls = ["http://essex.gov/sextant", "http://a.com/free", "http://a.com/free-free", "http://free.a.com/?q=win", "http://CASINO8.com",
            "http://a.com/%63asino", "http://a.com/éporn", None, ""]
    got = judged(spark, urls)
    assert [r.verdict for r in got] == ["allow", "allow", "allow", "block", "block", "block", "allow", "allow", "allow"]
    assert (got[3].strict, got[3].soft) == ([], ["free", "win"])
    assert judged(spark, urls[3:4], soft_limit=3)[0].verdict == "allow"
    assert judged(spark, ["http://casino.com"], (), (), ())[0].verdict == "allow"


def test_hits_equal_a_search_term_by_term():
    rng = random.Random(4)
    terms = url_filter.vocabulary(STRICT_TERMS, SOFT_TERMS)
    for _ in range(300):
        url = "".join(rng.choice([*STRICT_TERMS, *SOFT_TERMS, "-", "/", ".", "a", "7", "ß"]) for _ in range(12))
        word = "(?<![^\\W\\d_]){}(?![^\\W\\d_])"
        assert url_filter.term_hits(url, terms) == tuple(
            sorted(t for t in words if re.search(word.format(t), url)) for words in (STRICT_TERMS, SOFT_TERMS))


def test_an_empty_table(spark):
    assert spark.createDataFrame([], "url string").select(url_filter.judge("url")).count() == 0
