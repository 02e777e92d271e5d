"""Running counts, arrival-order high-water marks and bounded-memory summaries,
each against a direct computation on small inputs."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventide.operators.arrival import prior_high_water, windows_closed
from eventide.operators.sketches import approx_distinct_per_window, approx_top_overall, approx_top_per_window, merge_per_window
from eventide.plans.topics import topic_lines_of, topic_tokens_of
from eventide.plans.words import counts_of, running_counts_of, tokens_of


def test_word_totals_and_running_counts_across_blocks(spark):
    lines = ["a b a", " a  b  ", "", "   ", "b\tc a.", "A a"]
    df = spark.createDataFrame(list(enumerate(lines, start=1)), "line_id bigint, value string")
    tokens = tokens_of(df)
    totals = {r.word: r.cnt for r in counts_of(tokens).collect()}
    assert totals == {"a": 4, "b": 2, "": 3, "b\tc": 1, "a.": 1, "A": 1}
    want, seen = {}, Counter()
    for lid, line in enumerate(lines, start=1):
        stripped = line.rstrip(" ")
        toks = [""] if line == "" else ([] if stripped == "" else stripped.split(" "))
        for pos, w in enumerate(toks):
            seen[w] += 1
            want[(lid, pos)] = (w, seen[w])
    for block in (1, 2, 1 << 20):
        got = {(r.line_id, r.pos): (r.word, r.running_cnt) for r in running_counts_of(tokens, block).collect()}
        assert got == want, block


def test_prior_high_water_across_blocks_and_batches(spark):
    rng = random.Random(7)
    rows = [(i, rng.randint(0, 50), rng.random() < 0.8) for i in range(1, 400)]
    df = spark.createDataFrame(rows, "id bigint, t bigint, ok boolean")
    for block, carried in [(7, None), (64, 30), (1 << 20, None)]:
        out = prior_high_water(df, "id", "t", valid=F.col("ok"), carried=None if carried is None else F.lit(carried), block=block)
        got = {r.id: r.prior_max for r in out.collect()}
        best = carried
        for i, t, ok in rows:
            assert got[i] == best, (block, i)
            if ok:
                best = t if best is None else max(best, t)


def test_windows_closed_counts(spark):
    df = spark.createDataFrame([(100, None), (100, 99), (100, 300), (100, 10000), (1000, 960)], "t bigint, p bigint")
    got = [r[0] for r in df.select(windows_closed(F.col("t"), F.col("p"), 60, 5, 0)).collect()]
    # windows of t=100 end at 105 .. 160
    assert got == [0, 0, 12, 12, 0]
    late = [r[0] for r in df.select(windows_closed(F.col("t"), F.col("p"), 60, 5, 60)).collect()]
    assert late == [0, 0, 12, 12, 0]


def _zipf(rng, n, keys):
    weights = [1 / (k + 1) for k in range(keys)]
    return rng.choices(range(keys), weights, k=n)


@pytest.mark.parametrize("error", [0.05, 0.2])
def test_frequent_keys_per_window_keep_the_stated_error(spark, error):
    rng = random.Random(3)
    keys = _zipf(rng, 3000, 200)
    rows = [(k, 1704067200 + rng.randint(0, 600)) for k in keys]
    df = spark.createDataFrame(rows, "k bigint, s bigint").withColumn("ts", F.timestamp_seconds("s"))
    got = approx_top_per_window(df, "k", "ts", 120, 30, 5, error).collect()
    exact = {}
    for k, s in rows:
        j = s // 30
        for end in range((j + 1) * 30, (j + 1) * 30 + 120, 30):
            exact.setdefault(end, Counter())[k] += 1
    by_end = {}
    for r in got:
        by_end.setdefault(int(r.window_end.timestamp()), []).append(r)
    assert set(by_end) == set(exact)
    for end, counts in exact.items():
        n_rows = sum(counts.values())
        ranked = sorted(by_end[end], key=lambda r: r["rank"])
        assert [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1)) and len(ranked) <= 5
        c5 = sorted(counts.values(), reverse=True)[4] if len(counts) >= 5 else 0
        reported = {r.k: r.cnt for r in ranked}
        for k, cnt in reported.items():
            assert counts[k] <= cnt <= counts[k] + error * n_rows
            assert counts[k] >= c5 - 2 * error * n_rows
        for k, c in counts.items():
            if c > c5 + 2 * error * n_rows:
                assert k in reported
        assert [r.cnt for r in ranked] == sorted((r.cnt for r in ranked), reverse=True)


def test_frequent_words_overall_keep_the_stated_error(spark):
    rng = random.Random(5)
    words = [f"w{k}" for k in _zipf(rng, 5000, 300)]
    df = spark.createDataFrame([(i // 50, w) for i, w in enumerate(words)], "b bigint, word string")
    error = 0.02
    got = approx_top_overall(df, "word", 10, error).collect()
    counts = Counter(words)
    n = len(words)
    c10 = sorted(counts.values(), reverse=True)[9]
    assert len(got) == 10
    for r in got:
        assert counts[r.word] <= r.cnt <= counts[r.word] + error * n
        assert counts[r.word] >= c10 - 2 * error * n


def test_default_error_holds_with_more_keys_than_a_sketch_tracks(spark):
    """A tenth of the rows go to ten keys; each other key comes once."""
    rows = spark.range(200_000).select(F.when(F.col("id") % 10 == 0, F.col("id") % 100).otherwise(F.col("id") + 100).alias("k"))
    rows = rows.withColumn("ts", F.timestamp_seconds(F.lit(1704067200)))
    frequent = {10 * k: 2000 for k in range(10)}
    for found in (approx_top_overall(rows, "k", 10, 0.001), approx_top_per_window(rows, "k", "ts", 60, 60, 10, 0.001)):
        got = {r.k: r.cnt for r in found.collect()}
        assert set(got) == set(frequent)
        assert all(2000 <= cnt <= 2000 + 200 for cnt in got.values())


def test_no_rows_have_no_frequent_keys(spark):
    assert approx_top_overall(spark.createDataFrame([], "k string"), "k", 5, 0.01).collect() == []


def test_distinct_visitors_are_close_and_capped(spark):
    rng = random.Random(9)
    rows = [(rng.randint(1, 3000), 1704067200 + rng.randint(0, 1800)) for _ in range(20000)]
    df = spark.createDataFrame(rows, "u bigint, s bigint").withColumn("ts", F.timestamp_seconds("s"))
    got = approx_distinct_per_window(df, "u", "ts", 600, 300).collect()
    close = 0
    for r in got:
        end = int(r.window_end.timestamp())
        inside = [u for u, s in rows if end - 600 <= s < end]
        true = len(set(inside))
        assert r.views == len(inside)
        assert r.visitors <= r.views
        close += abs(r.visitors - true) <= 0.02 * true
    assert close >= 0.95 * len(got) > 0


def test_merged_windows_are_those_of_all_their_grains(spark):
    rng = random.Random(6)
    for size, slide in ((60, 5), (60, 60), (50, 20), (10, 30)):
        grain = math.gcd(size, slide)
        grains = {rng.randint(-60, 60): rng.randint(1, 9) for _ in range(30)}  # most are empty
        table = spark.createDataFrame(list(grains.items()), "_g bigint, n bigint")
        found = merge_per_window(table, {"n": F.sum}, grain, size, slide).collect()
        ends = [e for e in range(-4000, 4000) if (e - size) % slide == 0]
        expected = {e: sum(n for g, n in grains.items() if e - size <= g * grain < e) for e in ends}
        assert {r["_end"]: r["n"] for r in found} == {e: n for e, n in expected.items() if n} and len(found) == len({r["_end"] for r in found})


def test_topic_relay_decodes_and_keeps_every_record(spark, sf001):
    records = spark.read.parquet(f"{sf001}/topic_records.parquet")
    got = sorted((r.partition, r.offset, r.value) for r in topic_lines_of(records).collect())
    want = sorted(
        (r.partition, r.offset, None if r.value is None else bytes(r.value).decode("utf-8", "replace"))
        for r in records.where("topic = 'word-lines'").collect()
    )
    assert got == want
    words = Counter()
    for _, _, v in want:
        if v is not None:
            s = v.rstrip(" ")
            words.update([""] if v == "" else ([] if s == "" else s.split(" ")))
    assert Counter({r.word: r.cnt for r in counts_of(topic_tokens_of(topic_lines_of(records))).collect()}) == words
