"""URL rules against a plain reading, and learned templates on a made-up site."""

import re

import pytest
from pyspark.sql import functions as F

from costsplit.llm.jobs import URL_RULES
from costsplit.llm.url_templates import judge_urls, learn_templates


def parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.split("[/?#]", rest, maxsplit=1)[0]
    return "".join(c.lower() if c.isascii() else c for c in host), re.split("[?#]", rest[len(host) :], maxsplit=1)[0]


def test_rules_and_parts(spark, odd):
    urls = ["HTTP://A.Example.NET/en/1?x://y/", "x://net", "x://net/", "x://net?/a", "ftp://É.org/fr/\n2#a", "://org/fr/", "a/b", "", None,
            "x://example.com/de", "x://example.com/de/", "x://badexample.com/de/", "x://www.example.net/en", "a://b://c/d", "x://h//a//b/c/d/e/f"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    pages = pages.union(spark.read.parquet(f"{odd}/pages.parquet").select(F.col("page_id") + 1000, "url")).withColumn("host", F.lit("clash"))
    given = sorted((r.page_id or 0, *parts(r.url)) for r in pages.collect())
    judged = judge_urls(pages, URL_RULES).collect()
    assert sorted((r.page_id or 0, r.host, r.path) for r in judged) == given
    for r in judged:
        fits = [(len(h + p), h + p, v) for h, p, v in URL_RULES if (r.host == h or r.host.endswith("." + h)) and r.path.startswith(p)]
        assert r.rule == (max(fits)[1] if fits else None)
        assert r.verdict == max(fits)[2] if fits else r.verdict in ("allow", "block")


def test_templates_of_a_made_up_site(spark):
    rows = [("h", f"/{kind}/{i}", bad if i % 3 == 0 else None) for kind, bad in (("spam", 1), ("news", 0), ("blog", 0)) for i in range(100)]
    learned = {r.path: r for r in learn_templates(spark.createDataFrame(rows, "host string, path string, bad int")).collect()}
    assert len(learned) == 300
    assert all(r.template == re.sub("[0-9]+", "*", p) and r.rejected == p.startswith("/spam/") for p, r in learned.items())


@pytest.mark.parametrize("blocked", [400, 10])
def test_a_small_blocked_section_leaves_others_alone(spark, blocked):
    sections = {"de": blocked, "it": 20} | {f"s{i}": 320 for i in range(30)} | {f"t{i}": 5 for i in range(30)}  # a made-up site
    rows = [(f"x://example.com/{name}/{name}{i}",) for name, n in sections.items() for i in range(n)]
    pages = spark.createDataFrame(rows, "url string").withColumn("page_id", F.monotonically_increasing_id())
    result = judge_urls(pages, URL_RULES).collect()
    assert len(result) == len(rows)
    assert all((r.verdict == "block") == r.path.startswith("/de/") for r in result)
    assert {r.template for r in result if r.path.startswith("/de/")} == {"/de/*" if blocked == 400 else "/*/*"}


def test_templates_block_pages_without_a_rule(spark):
    """A path without its first slash is under no rule; its host's other pages are all blocked, or all allowed."""
    sites = {"bad.net": "/x/", "good.example.net": "/en/", "example.com": "/de/", "other.info": "/x/"}  # made up for the test
    rows = [(f"http://{host}{path}{i}",) for host, path in sites.items() for i in range(20)] + [(f"http://{host}?q",) for host in sites]
    pages = spark.createDataFrame(rows, "url string").withColumn("page_id", F.monotonically_increasing_id())
    found = {r.host: r for r in judge_urls(pages, URL_RULES).collect() if r.path == ""}
    assert all(r.rule is None for r in found.values())
    assert {host: r.verdict for host, r in found.items()} == {"bad.net": "block", "good.example.net": "allow", "example.com": "allow", "other.info": "allow"}


def test_many_blocked_sections_are_a_pattern(spark):
    rules = [("h.org", f"/user{i}/", "block") for i in range(8)]
    rows = [(f"x://h.org/user{i}/{j}",) for i in range(60) for j in range(3)]  # a made-up site
    pages = spark.createDataFrame(rows, "url string").withColumn("page_id", F.monotonically_increasing_id())
    for used, verdict in ((rules[:1], "allow"), (rules, "block")):
        assert {r.verdict for r in judge_urls(pages, used).collect() if r.rule is None} == {verdict}


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), URL_RULES).count() == 0
