"""URL verdicts through the word index against every rule tried on every address."""

import pytest
from pyspark.sql import functions as F

from staywise.llm.url_rules import RuleIndex, UrlRule, judge_urls

RULES = [UrlRule("||org/", "allow", 1), UrlRule("||example.org/es/", "block", 1), UrlRule("||example.org/en/1", "block", 1),
         UrlRule("^casino^", "block"), UrlRule("/ads*banner", "block"), UrlRule("track", "block"), UrlRule("^a.b^", "block"),
         UrlRule("Café/", "block"), UrlRule("||", "allow", -1)]
URLS = ["http://www.example.org/en/17?x=1", "https://EXAMPLE.org/es/", "http://notexample.org/es/3", "http://b.org", "http://b.org/",
        "http://my-casino.com", "http://casinos.com/", "http://x.com/ads/big/banner.gif", "http://x.com/ads", "http://x.com/Tracked",
        "http://x.com/tracked", "http://x.com/a.b", "http://x.com/a.bc", "http://x.com/aXb", "http://x.com/Café/x", "http://",
        "no scheme", "", None, "http://x.com/" + "long/" * 20_000 + "casino", "a://b://example.org/es/x", "http://x\n.org/y"]


@pytest.fixture(scope="module")
def judged(spark):
    pages = spark.createDataFrame([(n, u, "old", "old") for n, u in enumerate(URLS + URLS[:3])],
                                  "page_id long, url string, verdict string, word string")
    return {r["page_id"]: r for r in judge_urls(pages.repartition(3), RULES).collect()}


def test_same_verdicts_as_all_rules_in_turn(judged):
    assert len(judged) == len(URLS) + 3
    order = sorted(RULES, key=lambda r: (-r.rank, -len(r.pattern)))
    for row in judged.values():
        hit = next((r for r in order if r.regex().search(row["host"] + row["path"])), None)
        assert (row["rule"], row["verdict"]) == ((hit.pattern, hit.verdict) if hit else (None, "allow"))


def test_known_cases(judged):
    by_url = {URLS[i]: r for i, r in judged.items() if i < len(URLS)}
    assert by_url["http://www.example.org/en/17?x=1"]["rule"] == "||example.org/en/1"
    assert by_url["https://EXAMPLE.org/es/"]["host"] == "example.org"
    assert by_url["http://notexample.org/es/3"]["rule"] == "||org/"
    assert by_url["http://my-casino.com"]["verdict"] == "block" and by_url["http://casinos.com/"]["verdict"] == "allow"
    assert by_url["http://x.com/ads/big/banner.gif"]["verdict"] == "block"
    assert by_url["http://x.com/tracked"]["verdict"] == "block" and by_url["http://x.com/Tracked"]["verdict"] == "allow"
    assert by_url[None]["host"] == by_url["no scheme"]["path"] == "" and by_url[None]["word"] == "old"


def test_rules_are_filed_under_their_rarest_word():
    index = RuleIndex(RULES, {"org": 900, "example": 40, "es": 5, "en": 700, "casino": 1})
    assert {w: [index.rules[i].pattern for i in found] for w, found in index.by_word.items() if w in ("es", "example")} == {
        "es": ["||example.org/es/"], "example": ["||example.org/en/1"]}
    tried = [index.rules[i].pattern for i in index.candidates("www.example.org/en/1")]
    assert "||example.org/es/" not in tried and "^casino^" not in tried and "||example.org/en/1" in tried


def test_no_pages_and_no_rules(spark):
    pages = spark.createDataFrame([], "page_id long, url string")
    assert judge_urls(pages, RULES).count() == 0
    one = judge_urls(spark.range(1).withColumn("url", F.lit("http://a.b/c")), [], default="block").first()
    assert (one["host"], one["path"], one["rule"], one["verdict"]) == ("a.b", "/c", None, "block")
