"""URL verdicts against trying every rule on every URL."""

import re

from aerolake.llm import url_filter
from aerolake.llm.url_filter import page_url_verdicts

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def judged(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fit = [r for r in RULES if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith("/" + r.split("/", 1)[1])]
    rule = max(fit, key=len, default=None)
    return host, path, rule, RULES.get(rule)


URLS = [None, "", "no scheme", "http://", "http://net", "http://net/", "HTTPS://A.NET/x?y=1#z", "http://xnet/", "http://a.b.example.net/en/1",
        "http://example.net/EN/1", "http://example.net/en", "http://notexample.net/en/", "http://example.com/de/", "http://example.com/de?x=/de/",
        "http://x.org/fr/a://b", "http://org/fr/", "http://é.org/fr/", "http://İ.net/a", "http://example.com#/de/", "//example.com/de/",
        "http://u@example.com:80/de/", "http://a.example.com/de/" + "x" * 50_000, "http://x.net/\nen/", "http://.net/", "http://example.com/a b/c"]


def test_site_rules_equal_trying_every_rule(spark, tables):
    rows = [(i, u) for i, u in enumerate(URLS)] + [(0, URLS[7]), (8, URLS[8]), (8, URLS[8])]
    path = tables(pages=spark.createDataFrame(rows, "page_id long, url string"))
    got = sorted(((r.page_id, r.host, r.path, r.rule, r.verdict) for r in page_url_verdicts(spark, path).collect()), key=str)
    expected = []
    for i, u in rows:
        host, path, rule, verdict = judged(u)
        expected.append((i, host, path, rule, verdict or "allow"))
    assert got == sorted(expected, key=str)


def test_words_and_rules_without_tokens(spark):
    pages = spark.createDataFrame([("http://a.com/Casino/x", 1), ("http://a.com/casinos", 2), ("http://a.com/--x", 3)], "url string, host int")
    rules = (*url_filter.DEFAULT_RULES, url_filter.UrlRule("dashes", "block", "--", ()))
    got = {r.url: (r.rule, r.verdict) for r in url_filter.with_url_verdict(pages, rules).collect()}
    assert got == {"http://a.com/Casino/x": ("casino", "block"), "http://a.com/casinos": (None, "allow"), "http://a.com/--x": ("dashes", "block")}


def test_no_pages(spark):
    assert url_filter.with_url_verdict(spark.createDataFrame([], "page_id long, url string")).count() == 0
