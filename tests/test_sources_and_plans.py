"""Readers, sinks, the processing-clock stream, and plan shape of the batch jobs."""

from __future__ import annotations

import io
import os
import time
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from eventide.plans import approx, lateness, leaderboards, logins, orders, sensors, topics, words
from eventide.plans.ingest import run_line_ingest
from eventide.plans.orders import order_timeouts, write_order_results
from eventide.sources.sinks import stream_to_table, write_table
from eventide.sources.tables import read_line_stream, read_text_lines
from eventide.sources.topics import kafka_options
from eventide.streaming.clock import RESULT, open_window_ends, sensor_min_on_arrival

BATCH_JOBS = [
    leaderboards.hot_items,
    leaderboards.hot_urls,
    leaderboards.hot_items_report,
    leaderboards.window_visitors,
    sensors.coldest_sensors,
    words.word_running_counts,
    words.top_words,
    topics.topic_word_counts,
    logins.login_bursts,
    logins.login_pattern_three,
    orders.order_timeouts,
    orders.order_timeouts_relaxed,
    lateness.late_behavior_lines,
    approx.approx_hot_items,
]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_batch_plans_stay_in_the_jvm_and_never_pair_all_rows(spark, sf0001, job):
    buf = io.StringIO()
    with redirect_stdout(buf):
        job(spark, sf0001).explain()
    plan = buf.getvalue()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


PARSED_JOBS = [
    (leaderboards.page_views, 1),
    (leaderboards.hot_items, 1),
    (leaderboards.hot_urls, 2),
    (sensors.sensor_min, 1),
]


@pytest.mark.parametrize("job,splits", PARSED_JOBS, ids=[j.__name__ for j, _ in PARSED_JOBS])
def test_each_line_is_split_once(spark, sf0001, job, splits):
    """The validity filter and the typed columns read one parse of the line
    (the access log splits its time field a second time)."""
    buf = io.StringIO()
    with redirect_stdout(buf):
        job(spark, sf0001).explain()
    plan = buf.getvalue()
    assert plan.count("split(") == splits, plan


def test_text_lines_and_table_sink(spark, scratch_dir):
    # Two made-up behaviour lines and one broken line.
    src = os.path.join(scratch_dir, "lines.txt")
    with open(src, "w") as fh:
        fh.write("1,10,7,pv,1704067200\n2,11,7,pv,1704067201\nbroken\n")
    lines = read_text_lines(spark, src)
    rows = [(r.line_id, r.line) for r in lines.orderBy("line_id").collect()]
    assert [line for _, line in rows] == ["1,10,7,pv,1704067200", "2,11,7,pv,1704067201", "broken"]
    assert [i for i, _ in rows] == sorted(i for i, _ in rows)
    out = os.path.join(scratch_dir, "out")
    write_table(lines, out, mode="overwrite")
    assert spark.read.parquet(out).count() == 3


def test_processing_clock_windows_close_on_a_quiet_feed(spark, scratch_dir):
    landing, out = f"{scratch_dir}/landing", f"{scratch_dir}/out"
    rows = [(1, "s1,1704067200,3.5"), (2, "s1,1704067201,1.5"), (3, "s2,1,2.0"), (4, "bad line")]
    spark.createDataFrame(rows, "line_id bigint, line string").coalesce(1).write.parquet(f"{landing}/a")
    found = sensor_min_on_arrival(read_line_stream(spark, f"{landing}/*"), "6 seconds", "2 seconds")
    query = stream_to_table(found, out, f"{scratch_dir}/ck", "sensor_min_on_arrival", processingTime="1 second")
    closed, until = [], time.monotonic() + 120
    try:
        # Nothing more lands; each reading is in three windows, which the clock alone has to close.
        while len(closed) < 6 and time.monotonic() < until and query.isActive:
            time.sleep(1)
            if os.path.isdir(f"{out}/_spark_metadata"):
                closed = spark.read.schema(RESULT).parquet(out).collect()
    finally:
        query.stop()
    assert sorted((r["sensor_id"], r["min_temperature"]) for r in closed) == [("s1", 1.5)] * 3 + [("s2", 2.0)] * 3
    ends = sorted({r["window_end"].timestamp() for r in closed})
    assert len(ends) == 3 and ends[2] - ends[0] == 4 and ends[0] % 2 == 0


def test_windows_that_hold_a_time():
    assert list(open_window_ends(7_000, 6_000, 2_000)) == [8_000, 10_000, 12_000]
    assert list(open_window_ends(8_000, 6_000, 2_000)) == [10_000, 12_000, 14_000]


def test_topic_reader_options():
    options = kafka_options("a:1,b:2", "lines", group="g", extra={"startingOffsets": "earliest"})
    assert options == {
        "kafka.bootstrap.servers": "a:1,b:2",
        "subscribe": "lines",
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
        "kafka.group.id": "g",
    }
    assert kafka_options("a:1", "lines")["startingOffsets"] == "latest"


def test_order_results_go_to_a_main_and_a_side_output(spark, sf0001, scratch_dir):
    results = order_timeouts(spark, sf0001)
    write_order_results(results, f"{scratch_dir}/paid", f"{scratch_dir}/late")
    for folder, status in (("paid", "paid"), ("late", "timeout")):
        written = spark.read.parquet(f"{scratch_dir}/{folder}")
        assert 0 < written.count() == results.where(F.col("status") == status).count() == written.where(F.col("status") == status).count()


def test_line_ingest_writes_both_tables_or_fails(spark, sf0001, scratch_dir):
    lines = f"{sf0001}/sensor_lines.parquet"
    run_line_ingest(spark, "sensor", lines, f"{scratch_dir}/good", f"{scratch_dir}/bad")
    good, bad = (spark.read.parquet(f"{scratch_dir}/{name}").count() for name in ("good", "bad"))
    assert good > 0 < bad and good + bad == spark.read.parquet(lines).count()
    with pytest.raises(Exception, match="bad line"):
        run_line_ingest(spark, "sensor", lines, f"{scratch_dir}/strict", f"{scratch_dir}/none", on_error="fail")
