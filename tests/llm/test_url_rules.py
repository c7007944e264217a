"""Verdicts on made-up web addresses."""

import pytest
from pyspark.sql import functions as F

from approxframe.llm.url_rules import Rule, address_parts, judge_addresses

RULES = [Rule("allow", "org"), Rule("block", "a.org", "/x/"), Rule("allow", "a.org", "/x/y"), Rule("block", "com", "/bad/")]
SCHEMA = "page_id long, url string, parts string, listed int, host string"


def judged(spark, urls):
    rows = [(i, u, "p", 1, "h") for i, u in enumerate(urls)]
    return [tuple(r) for r in judge_addresses(spark.createDataFrame(rows, SCHEMA), RULES).orderBy("page_id")
            .select("host", "path", "rule", "verdict").collect()]


def test_the_longest_listed_rule_decides(spark):
    assert judged(spark, [
        "http://A.ORG/x/1?q=/y", "x://b.a.org/x/y#z", "http://ba.org/x/", "http://a.org", "http://x.com/bad/1", "x://c.com/", None,
        "a.org/x/", "", "http://a.org?x://b.com/bad/", "http://É.org/"]) == [
        ("a.org", "/x/1", "a.org/x/", "block"), ("b.a.org", "/x/y", "a.org/x/y", "allow"), ("ba.org", "/x/", "org/", "allow"),
        ("a.org", "", None, "allow"), ("x.com", "/bad/1", "com/bad/", "block"), ("c.com", "/", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("a.org", "", None, "allow"),
        ("É.org", "/", "org/", "allow")]


def test_associations_decide_the_rest(spark):
    urls = [f"http://shop{i % 9}.com/bad/{i}?buy={i}" for i in range(60)] + [f"http://s{i % 9}.org/good/{i}" for i in range(60)]
    asked = ["http://new.net/bad/7", "http://new.net/good/7", "http://new.net/x?buy=1", "http://new.net/other"]
    found = judged(spark, urls + asked + asked)
    assert [r[3] for r in found[120:]] == ["block", "allow", "block", "allow"] * 2
    assert all(r[2] is None for r in found[120:])


def test_associations_equal_brute_force(spark):
    # Every subset of parts that goes with a verdict often enough, counted one by one.
    from itertools import combinations

    from approxframe.llm.url_rules import associations
    rows = [(["a", "b"], "block")] * 8 + [(["a", "c"], "allow")] * 7 + [(["b", "c", "d"], "allow")] * 5 + [(["b"], "block")]
    df = spark.createDataFrame(rows, "parts array<string>, verdict string")
    expected = {}
    for verdict in ("allow", "block"):
        for size in (1, 2, 3):
            for parts in combinations("abcd", size):
                having = [v for p, v in rows if set(parts) <= set(p)]
                if having.count(verdict) >= 4 and having.count(verdict) >= 0.6 * len(having):
                    expected[parts, verdict] = (having.count(verdict) / len(having), having.count(verdict) / len(rows))
    found = {(tuple(r.parts), r.verdict): r for r in associations(df, "parts", "verdict", 0.19, 0.6).collect()}
    assert found.keys() == expected.keys()
    count = {p: sum(p in parts for parts, _ in rows) for p in "abcd"}
    for key, (confidence, support) in expected.items():
        assert found[key].confidence == pytest.approx(confidence) and found[key].support == pytest.approx(support)
        assert count[found[key].rarest] == min(count[p] for p in key[0])


def test_parts_cover_long_addresses_in_few_pieces(spark):
    url = "http://" + "a." * 500 + "b.c.d/1/2/3" + "/x" * 5000 + "?k=1&l=2#z"
    df = spark.createDataFrame([(url,)], "url string").select(
        address_parts(F.col("url"), F.lit("a." * 500 + "b.c.d"), F.lit("/1/2/3" + "/x" * 5000)).alias("p"))
    parts = df.first().p
    assert parts[:3] == ["domain0=d", "domain1=c", "domain2=b"] and parts[-1] == "query=k&l" and len(parts) == 8


def test_an_empty_table_has_no_verdicts(spark):
    assert judged(spark, []) == []
