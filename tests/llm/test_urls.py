"""Addresses judged by rules and by their words."""

from __future__ import annotations

from remitledger.llm.urls import Rule, url_verdicts

RULES = [Rule("com", "/", "allow"), Rule("example.com", "/en/", "block"), Rule("www.example.com", "/en/", "allow"), Rule("net", "/es/", "block")]

# Made-up addresses: host, path, rule, verdict.
CASES = {
    "https://Blog.Example.COM/en/1?x=/de/": ("blog.example.com", "/en/1", "example.com/en/", "block"),
    "http://www.example.com/en/1": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
    "http://a.www.example.com/en/#t": ("a.www.example.com", "/en/", "www.example.com/en/", "allow"),
    "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
    "http://casino.com/": ("casino.com", "/", "com/", "allow"),
    "http://casino.com": ("casino.com", "", None, "block"),
    "http://x.net/es": ("x.net", "/es", None, "allow"),
    "http://x.net/es/ö": ("x.net", "/es/ö", "net/es/", "block"),
    "http://my-casino24.org/a": ("my-casino24.org", "/a", None, "block"),
    "http://casinoville.org/bets": ("casinoville.org", "/bets", None, "allow"),
    "http://free-bets.org": ("free-bets.org", "", None, "block"),
    "http://free-free.org/FREE": ("free-free.org", "/FREE", None, "allow"),
    "http://éfree.org/bets": ("éfree.org", "/bets", None, "allow"),
    "no address": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    "http://long.org/" + "a-" * 200_000 + "porn": ("long.org", "/" + "a-" * 200_000 + "porn", None, "block"),
    "HTTP://one.org://two?q": ("one.org:", "//two", None, "allow"),
}


def test_hosts_paths_rules_and_terms(spark):
    rows = [(i, url, "x", 1) for i, url in enumerate(CASES)] + [(None, None, None, None), (0, next(iter(CASES)), "again", 2)]
    found = url_verdicts(spark.createDataFrame(rows, "page_id bigint, url string, host string, terms int"), RULES).collect()
    assert len(found) == len(rows)
    for r in found:
        if r.page_id is not None:
            assert (r.host, r.path, r.rule, r.verdict) == list(CASES.values())[r.page_id]
    assert url_verdicts(spark.createDataFrame([], "page_id bigint, url string"), RULES).collect() == []


def test_without_rules_and_terms_all_pass(spark):
    pages = spark.createDataFrame([(1, "http://casino.com/")], "page_id int, url string")
    assert url_verdicts(pages, [], strict=[], soft=[]).collect()[0].verdict == "allow"
