"""URL rules and what aliases inherit, on hand-checked URLs."""

from __future__ import annotations

from mercato.llm import url_filter

CASES = [
    # url, html, host, path, rule, verdict
    ("https://a.example.net/en/x?q#f", None, "a.example.net", "/en/x", "example.net/en/", "allow"),
    ("https://A.Example.NET/de/x", None, "a.example.net", "/de/x", "net/", "block"),
    ("http://example.com/de/1", "", "example.com", "/de/1", "example.com/de/", "block"),
    ("http://badexample.com/de/1", "", "badexample.com", "/de/1", None, "allow"),
    ("http://x.org/fr/1", "", "x.org", "/fr/1", "org/fr/", "allow"),
    ("http://x.net", "", "x.net", "", None, "allow"),
    # Aliases: a canonical link to a blocked page, then one hop further by redirect.
    ("http://mirror.com/1", '<link rel="canonical" href="http://example.com/de/1">', "mirror.com", "/1", None, "block"),
    ("http://hop.com/a/2", "<meta http-equiv=refresh content='0;url=http://mirror.com/1'>", "hop.com", "/a/2", None, "block"),
    ("https://hop.com/a/2/", "", "hop.com", "/a/2/", None, "block"),
    ("http://hop.com/b", "<link href='/a/2' rel=canonical>", "hop.com", "/b", None, "block"),
    # An allowed member outweighs a blocked one.
    ("http://both.com/", '<link rel="canonical" href="http://x.org/fr/1">', "both.com", "/", None, "allow"),
    ("http://tie.com/", '<link rel="canonical" href="http://both.com/"><meta http-equiv="refresh" content="1; URL=http://b.net/">', "tie.com", "/", None, "allow"),
    ("no scheme", "", "", "", None, "allow"),
    (None, "<p>", "", "", None, "allow"),
    ("", None, "", "", None, "allow"),
]


def test_rules_and_aliases(spark):
    rows = [(i, url, html, "x") for i, (url, html, *_) in enumerate(CASES)]
    pages = spark.createDataFrame(rows + rows, "page_id long, url string, html string, host string")
    out = url_filter.filter_urls(pages).collect()
    assert len(out) == 2 * len(CASES)
    for r in out:
        assert tuple(r)[1:] == CASES[r["page_id"]][2:], CASES[r["page_id"]]


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert url_filter.filter_urls(pages).count() == 0
