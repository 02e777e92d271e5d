"""Url rules: taking urls apart, stated rules, and rules learned from made-up labels."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventide.llm.url_rules import host_of, judge_urls, learn_rules, path_of, url_tokens

STATED = [("block", "net", "/"), ("allow", "example.net", "/en/")]


def test_urls_are_taken_apart(spark):
    urls = {
        "HTTP://A.Example.NET:80/En/a-b.html?page=2&x=1#top": ("a.example.net:80", "/En/a-b.html", ["scheme=http", "host=a", "host=example", "host=net", "path=en", "path=a", "path=b", "path=html", "query=page", "query=x"]),
        "http://b.org?q": ("b.org", "", ["scheme=http", "host=b", "host=org", "query=q"]),
        "x://y/a://z": ("y", "/a://z", ["scheme=x", "host=y", "path=a", "path=z"]),
        "no scheme": ("", "", []),
        "": ("", "", []),
    }
    table = spark.createDataFrame([(u,) for u in urls], "url string")
    found = table.select("url", host_of(F.col("url")), path_of(F.col("url")), url_tokens(F.col("url"))).collect()
    assert {row[0]: tuple(row)[1:] for row in found} == urls


def labelled_urls(spark):
    rows = []
    for k in range(3000):
        host, land = ["shop", "news", "pills"][k % 3], ["com", "org"][k // 3 % 2]
        rows.append((f"http://{host}.{land}/a/{k}", (host == "pills" and land == "com") or k % 50 == 0))
    return spark.createDataFrame([*rows, (None, True), ("http://x.com/", None)], "url string, blocked boolean")


def test_learned_rules_are_the_shortest_that_hold(spark):
    rules = learn_rules(labelled_urls(spark), "url", "blocked").collect()
    assert [(r["needs"], r["filed_under"], r["confidence"]) for r in rules] == [(["host=com", "host=pills"], "host=pills", 1.0)]
    assert learn_rules(labelled_urls(spark).limit(0), "url", "blocked").count() == 0


def test_stated_rules_come_before_learned_ones(spark):
    urls = {
        "http://pills.com/": (None, "block", "host=com host=pills"),
        "http://pills.org/": (None, "allow", None),
        "http://pills.com.net/": ("net/", "block", None),
        "http://pills.com.example.net/en/1": ("example.net/en/", "allow", None),
        "http://anexample.net/en/1": ("net/", "block", None),
        "http://example.net": (None, "allow", None),
        "no scheme": (None, "allow", None),
        None: (None, "allow", None),
    }
    table = spark.createDataFrame([(u, "old") for u in [*urls, "http://pills.com/"]], "url string, Verdict string")
    rules = learn_rules(labelled_urls(spark), "url", "blocked")
    found = judge_urls(table, rules, STATED)
    assert found.columns == ["url", "host", "path", "rule", "verdict", "learned_rule"]
    rows = found.collect()
    assert len(rows) == 9 and {r["url"]: (r["rule"], r["verdict"], r["learned_rule"]) for r in rows} == urls
    assert judge_urls(table.limit(0), rules, STATED).count() == 0
