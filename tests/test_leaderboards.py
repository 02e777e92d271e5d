"""Sliding windows, top-N and reports on small hand-made inputs."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from eventide.operators import ingest
from eventide.operators.windows import sliding_count, sliding_min
from eventide.plans import leaderboards
from eventide.plans.leaderboards import category_conversion_of, leaderboard, page_views_of
from eventide.operators.ranking import leaderboard_report
from eventide.plans.sensors import sensor_min_of

T0 = 1704067200  # 2024-01-01 00:00:00 UTC


def _lines(spark, rows):
    return spark.createDataFrame(list(enumerate(rows, start=1)), "line_id bigint, line string")


def _secs(ts):
    return int(ts.timestamp())


# Behaviour and access-log lines made up for the tests.
BEHAVIOR = [
    "1,10,7,pv,1704067200",
    "2, 10 ,7, pv ,1704067499",
    "3,20,7,pv,1704067500",
    "4,20,7,buy,1704067501",
    "5,30,8,PV,1704067502",
    "6,5,8,pv,1704067503,extra",
]


def test_hot_items_ranks_per_window_with_ties_by_item(spark):
    events = ingest.good(ingest.parse_behavior(_lines(spark, BEHAVIOR)), ingest.BEHAVIOR_COLUMNS)
    rows = leaderboard(page_views_of(events), "item_id", "ts", "60 minutes", "5 minutes", 2).collect()
    assert len(rows) == 25
    by_end = {}
    for r in rows:
        by_end.setdefault(_secs(r["window_end"]) - T0, []).append((r["rank"], r["item_id"], r["cnt"]))
    assert sorted(by_end[300]) == [(1, 10, 2)]
    for end in range(600, 3601, 300):
        assert sorted(by_end[end]) == [(1, 10, 2), (2, 5, 1)]
    assert sorted(by_end[3900]) == [(1, 5, 1), (2, 20, 1)]


ACCESS = [
    "10.0.0.1 - - 01/01/2024:00:00:03 +0000 GET /a",
    "10.0.0.2 - bob 01/01/2024:00:00:04 +0800 POST /a",
    "10.0.0.1 - - 01/01/2024:00:00:01 +0000 GET /b?x=1",
    "10.0.0.1 - - 01/01/2024:00:00:05 +0000 GET /b",
]


def test_hot_urls_and_hot_ips(spark):
    req = ingest.good(ingest.parse_access_log(_lines(spark, ACCESS)), ingest.ACCESS_COLUMNS)
    urls = leaderboard(req, "url", "ts", "1 minute", "5 seconds", 5).collect()
    ips = leaderboard(req, "ip", "ts", "1 minute", "5 seconds", 5).collect()
    assert len(urls) == 36 and len(ips) == 25

    def at(rows, key, end):
        return sorted((r["rank"], r[key], r["cnt"]) for r in rows if _secs(r["window_end"]) - T0 == end)

    assert at(urls, "url", 5) == [(1, "/a", 2), (2, "/b?x=1", 1)]
    assert at(urls, "url", 30) == [(1, "/a", 2), (2, "/b", 1), (3, "/b?x=1", 1)]
    assert at(urls, "url", 65) == [(1, "/b", 1)]
    assert at(ips, "ip", 5) == [(1, "10.0.0.1", 2), (2, "10.0.0.2", 1)]
    assert at(ips, "ip", 60) == [(1, "10.0.0.1", 3), (2, "10.0.0.2", 1)]


def test_sensor_minimum_in_event_time(spark):
    rows = ["s1,1704067200,35.5", "s1, 1704067204 , 31.0", "s1,1704067205,33.0", "s2,1704067214,-2.5"]
    readings = ingest.good(ingest.parse_sensor(_lines(spark, rows)), ingest.SENSOR_COLUMNS)
    got = sorted((r["sensor_id"], _secs(r["window_end"]) - T0, r["min_temperature"]) for r in sensor_min_of(readings).collect())
    assert got == [
        ("s1", 5, 31.0), ("s1", 10, 31.0), ("s1", 15, 31.0), ("s1", 20, 33.0),
        ("s2", 15, -2.5), ("s2", 20, -2.5), ("s2", 25, -2.5),
    ]


def test_window_fan_out_matches_per_row_windows(spark):
    # Sizes that are not a multiple of the slide still give every window.
    data = [(k % 3, T0 + (k * 37) % 1000) for k in range(200)]
    df = spark.createDataFrame(data, "k int, s long").withColumn("ts", F.timestamp_seconds("s"))
    for size, slide in [(60, 20), (50, 20), (20, 50), (7, 3)]:
        got = {(r["k"], _secs(r["window_end"])): r["cnt"] for r in sliding_count(df, ["k"], "ts", size, slide).collect()}
        want = {}
        for k, s in data:
            j = s // slide
            while j * slide > s - size:
                if j * slide <= s:
                    want[(k, j * slide + size)] = want.get((k, j * slide + size), 0) + 1
                j -= 1
        assert got == want, (size, slide)
        mins = {(r["k"], _secs(r["window_end"])) for r in sliding_min(df, ["k"], "ts", "s", size, slide, "m").collect()}
        assert mins == set(want)


@pytest.mark.parametrize("job", ["hot_users", "window_visitors", "hot_items_per_category", "item_window_counts", "url_window_counts"])
def test_keys_are_counted_before_windows_are_spelled_out(spark, sf0001, job):
    """Merging a row for each key and window would take many times the memory and disk."""
    plan = getattr(leaderboards, job)(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    later, windows, _ = plan.partition("Generate explode(")
    assert windows and not re.search(r"Aggregate \[[^\]]*\b(user_id|item_id|url)#", later)


def test_keys_are_ranked_in_their_group_where_they_are_counted(spark, sf0001):
    """Sending a row for each key and window to the ranking would take many times the log's size."""
    plan = leaderboards.hot_items_per_category(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    later, windows, _ = plan.partition("Generate explode(")
    assert windows and "Window" in later and "Exchange" not in later


@pytest.mark.parametrize("size, slide", [(60, 20), (50, 20), (20, 50)])
def test_ranks_within_groups_match_counting_each_window(spark, size, slide):
    # Made-up rows before and after the epoch, over many stretches of windows.
    data = [(k % 3 or None, k * k % 5, (k * 37) % 3000 - 1000) for k in range(600)]
    df = spark.createDataFrame(data, "g int, k int, s long").withColumn("ts", F.timestamp_seconds("s"))
    counts = {}
    for g, k, s in data:
        for j in range((s - size) // slide + 1, s // slide + 1):
            held = counts.setdefault((j * slide + size, g), {})
            held[k] = held.get(k, 0) + 1
    want = {
        (end, g, rank, k, n)
        for (end, g), held in counts.items()
        for rank, (k, n) in enumerate(sorted(held.items(), key=lambda x: (-x[1], x[0]))[:2], start=1)
    }
    got = [(_secs(r[0]), *r[1:]) for r in leaderboard(df, "k", "ts", size, slide, 2, ["g"]).collect()]
    assert len(got) == len(want) and set(got) == want


def test_report_shows_every_ranked_entry(spark):
    end = dt.datetime(2024, 1, 1, 1, 0, tzinfo=dt.timezone.utc)
    ranked = spark.createDataFrame(
        [(end, 1, 10, 5), (end, 2, 7, 3)], "window_end timestamp, rank int, item_id bigint, cnt bigint"
    )
    (row,) = leaderboard_report(ranked, "window_end", "rank", "item_id", "cnt", "Hot items", "item", "views").collect()
    assert row["entries"] == 2
    lines = row["report"].split("\n")
    assert lines[0] == lines[-1] and set(lines[0]) == {"="}
    assert "2024-01-01 01:00:00" in lines[1]
    assert lines[2] == "No.1: item=10 views=5" and lines[3] == "No.2: item=7 views=3"


# Funnel lines made up for the test: user 1 views, carts and buys in category 7;
# user 2 views and buys later; user 3 carts without viewing; user 4 writes PV in
# upper case (not a view) and buys in category 8, which then has no viewers.
FUNNEL = [
    "1,10,7,pv,1704067200",
    "1,11,7,cart,1704067210",
    "1,11,7,buy,1704067220",
    "2,10,7,pv,1704067230",
    "3,12,7,cart,1704067240",
    "4,30,7,PV,1704067250",
    "4,31,8,buy,1704067260",
    "2,12,7,buy,1704070200",
]


def test_category_conversion_counts_viewers_who_also_carted_or_bought(spark):
    events = ingest.good(ingest.parse_behavior(_lines(spark, FUNNEL)), ingest.BEHAVIOR_COLUMNS)
    rows = category_conversion_of(events).collect()
    got = {
        _secs(r["window_end"]) - T0: (r["category_id"], r["viewers"], r["carted"], r["bought"], r["buy_rate"])
        for r in rows
    }
    assert len(rows) == len(got) == 12
    for end in range(300, 3601, 300):
        bought = 2 if end >= 3300 else 1
        assert got[end] == (7, 2, 1, bought, bought / 2)
