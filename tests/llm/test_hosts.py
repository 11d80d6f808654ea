"""URL filters: rules against a plain loop, and reputations of made-up hosts."""

from __future__ import annotations

from pyspark.sql import functions as F

from wayfare.llm import hosts
from wayfare.llm.queries import URL_RULES

URLS = [
    None, "", "no scheme", "http://", "https://Example.COM/en/x?q#f", "http://www.example.com/en/", "http://xexample.com/en/a",
    "http://a.net/es/1", "http://a.net/es", "http://net/fr/?a", "ftp://u@h.net:80/es/#", "http://org?x/://b.com/", "a://b://c/d",
    "http://example.com", "http://ÉXAMPLE.com/\nen/", "http://blog.example.com/en/a",
]


def plain(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([i for i in map(rest.find, "/?#") if i >= 0], default=len(rest))
        host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
        path = rest[end:].split("?")[0].split("#")[0]
    best = None
    for r in URL_RULES:
        if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path):
            if best is None or len(r.host + r.path) > len(best.host + best.path):
                best = r
    return host, path, best and best.host + best.path, best and best.verdict


def test_rules(spark):
    pages = spark.createDataFrame(list(enumerate(URLS)), "page_id int, url string")
    for r in hosts.judge(pages, URL_RULES, F.lit(None)).collect():
        host, path, rule, verdict = plain(URLS[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")


def test_few_pages_are_judged_by_their_domain(spark):
    rows = [("bad.spam.org", 1)] * 60 + [("new.spam.org", 0)] + [("fine.org", 0)] * 60 + [("one.org", 1)] + [("fine.org", None)]
    rows += [(f"h{i}.org", 0) for i in range(30)]
    found = {r.host: r for r in hosts.reputations(spark.createDataFrame(rows, "host string, bad int")).collect()}
    assert found["bad.spam.org"].at_least > 0.5 > found["one.org"].at_least
    assert found["new.spam.org"].bad_share > found["h1.org"].bad_share
    assert found["fine.org"].pages == 60 and found["fine.org"].bad_share < 0.1


def test_domains(spark):
    names = spark.createDataFrame([("a.b.co.uk",), ("x.example.com",), ("localhost",), ("",)], "h string")
    rows = names.select(hosts.domain_of(names.h).alias("d"), hosts.suffix_of(names.h).alias("s")).collect()
    assert [tuple(r) for r in rows] == [("b.co.uk", "co.uk"), ("example.com", "com"), ("localhost", "localhost"), ("", "")]


def test_clashing_columns_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.net/es/", "x", "y")], "page_id int, url string, host string, rule string")
    row = hosts.judge(pages, URL_RULES, F.lit(None)).collect()[0]
    assert (row.host, row.rule, row.verdict) == ("a.net", "net/es/", "block")
    assert hosts.judge(pages.limit(0), URL_RULES, F.lit(None)).count() == 0


def test_pages_without_a_rule_are_judged_by_their_host(spark):
    thin, full = "<p>buy now</p>" * 3, "<p>" + "some <b>words</b> " * 40 + "</p>"
    rows = [("http://mill.org/a", thin)] * 40 + [("http://mill.org/b", full), ("http://mill.org/c", None)] + [("http://fine.org/a", full)] * 40 + [("http://fine.org/b", thin)]
    rows += [("http://mill.example.com/", thin)] * 9
    pages = spark.createDataFrame(rows, "url string, html string")
    found = {r.url: r for r in hosts.judge(pages, URL_RULES, hosts.is_thin(F.col("html"))).collect()}
    assert {url: r.verdict for url, r in found.items()} == {
        "http://mill.org/a": "block", "http://mill.org/b": "block", "http://mill.org/c": "block",
        "http://fine.org/a": "allow", "http://fine.org/b": "allow", "http://mill.example.com/": "allow",
    }
    assert found["http://mill.org/b"].rule is None
