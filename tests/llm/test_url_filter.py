"""Url rules against a plain search of the whole list."""

import re

import numpy as np

from loanwise.llm import url_filter
from loanwise.llm.jobs import URL_RULES, url_verdicts
from loanwise.llm.url_filter import DigestArray, Rule, judge_urls
from tests.conftest import data_dir


def plain(url, rules):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fit = [r for r in rules if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    best = max(fit, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best.verdict if best else "allow"


def test_pages_and_odd_urls(spark):
    urls = [
        None, "", "no scheme", "http://", "HTTP://A.Example.NET/en/x?y#z", "https://example.net", "https://example.net/EN/", "a://b://net/",
        "http://example.com/de/", "http://example.com/de", "http://notexample.com/de/", "http://x.org/fr/é", "http://ÀB.net/#", "http://a..net/\n/",
        "http://" + "a." * 300 + "net/" + "p/" * 5000,
    ]
    pages = spark.createDataFrame([*enumerate(urls)], "page_id int, url string").selectExpr("*", "1 as rule", "'x' as host")
    table = spark.read.parquet(f"{data_dir('odd')}/pages.parquet")
    for rows in (judge_urls(pages, URL_RULES).collect(), url_verdicts(spark, data_dir("odd")).join(table, "page_id").collect()):
        assert rows
        for r in rows:
            assert (r.host, r.path, r.rule, r.verdict) == plain(r.url, URL_RULES)


def test_equal_digests_of_different_strings_do_no_harm(tmp_path, monkeypatch):
    monkeypatch.setattr(url_filter, "xxh64_intdigest", lambda key: len(key))
    DigestArray.write([Rule("block", "a.b"), Rule("allow", "c.d"), Rule("block", "longer.e")], str(tmp_path / "rules"))
    index = DigestArray(str(tmp_path / "rules"))
    assert isinstance(index.digests, np.memmap)
    assert index.find([b"a.b/", b"c.d/", b"x.y/", b"longer.e/", b""]) == ["block", "allow", None, "block", None]


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([("http://a.b/",)], "url string")
    assert judge_urls(pages, [], default="block").first().verdict == "block"
    assert judge_urls(pages.limit(0), URL_RULES).count() == 0
