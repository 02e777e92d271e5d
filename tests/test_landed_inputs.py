"""Inputs as they land in practice: tables of several files, text logs, times far in the future."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from eventide.functions.parse import parse_log_time, strict_int, strict_long
from eventide.functions.text import space_tokens
from eventide.operators import ingest
from eventide.plans import leaderboards
from eventide.plans.ingest import access_log_rejects, behavior_rejects, merge_new_keys
from eventide.sources.tables import LOGIN_EVENT_SCHEMA, ORDER_EVENT_SCHEMA, read_line_stream, read_text_lines, text_line_stream
from eventide.streaming import jobs, sequences, windowed


@pytest.mark.parametrize(
    "job, table, order",
    [
        (jobs.stream_topic_lines, "topic_records", "offset"),
        (jobs.stream_word_counts, "text_lines", "line_id"),
        (jobs.stream_sensor_min, "sensor_lines", "line_id"),
        (jobs.stream_login_pairs, "login_events", "event_id"),
    ],
)
def test_a_table_may_be_a_folder_of_part_files(spark, sf0001, scratch_dir, job, table, order):
    whole = spark.read.parquet(f"{sf0001}/{table}.parquet")
    whole.repartitionByRange(3, order).sortWithinPartitions(order).write.parquet(f"{scratch_dir}/{table}.parquet")
    split, single = job(spark, scratch_dir).collect(), job(spark, sf0001).collect()
    assert split and sorted(map(str, split)) == sorted(map(str, single))


FAR = 1_772_409_600_000  # milliseconds where seconds are meant: the year 58135


def test_windows_around_a_far_future_time_still_close(spark, scratch_dir):
    # Made-up readings, one stamped in milliseconds.
    rows = [(1, "s,100,2.0"), (2, f"s,{FAR},1.0")]
    spark.createDataFrame(rows, "line_id bigint, line string").coalesce(1).write.parquet(f"{scratch_dir}/in")
    out = windowed.sensor_min_job(spark, f"{scratch_dir}/run").run_to_end(read_line_stream(spark, f"{scratch_dir}/in"))
    ends = sorted(r[0] for r in out.select(F.unix_seconds("window_end")).collect())
    assert ends == [105, 110, 115, FAR + 5, FAR + 10, FAR + 15]


def test_alerts_and_orders_around_a_far_future_time_still_come(spark, scratch_dir):
    # Made-up attempts and one order.
    fails = [(1, 7, None, "fail", 100), (2, 7, None, "fail", 101), (3, 8, None, "fail", FAR), (4, 8, None, "fail", FAR + 1)]
    spark.createDataFrame(fails, LOGIN_EVENT_SCHEMA).coalesce(1).write.parquet(f"{scratch_dir}/logins")
    stream = spark.readStream.schema(LOGIN_EVENT_SCHEMA).parquet(f"{scratch_dir}/logins")
    out = sequences.login_bursts_job(spark, f"{scratch_dir}/bursts").run_to_end(stream)
    assert sorted(map(tuple, out.collect())) == [(7, 100, 101, 2), (8, FAR, FAR + 1, 2)]
    spark.createDataFrame([(1, 5, "create", FAR)], ORDER_EVENT_SCHEMA).coalesce(1).write.parquet(f"{scratch_dir}/orders")
    stream = spark.readStream.schema(ORDER_EVENT_SCHEMA).parquet(f"{scratch_dir}/orders")
    out = sequences.order_timeouts_job(spark, f"{scratch_dir}/timeouts").run_to_end(stream)
    assert list(map(tuple, out.collect())) == [(5, 1, FAR, FAR + 900, "timeout")]


def test_text_lines_count_up_by_file_time_and_position(spark, scratch_dir):
    files = [("b.log", ["first", "second"]), ("a.log", ["x" * 500] * 3), ("c.log", ["last"])]
    for k, (name, lines) in enumerate(files):
        path = os.path.join(scratch_dir, name)
        with open(path, "w") as file:
            file.write("\n".join(lines) + "\n")
        os.utime(path, (1_700_000_000 + k, 1_700_000_000 + k))
    got = [tuple(r) for r in read_text_lines(spark, scratch_dir).orderBy("line_id").collect()]
    assert got == list(enumerate(line for _, lines in files for line in lines))


def test_windows_over_text_files_follow_arrival(spark, scratch_dir):
    # Made-up readings: the last file brings one that is late for the windows up to 105.
    for k, (name, lines) in enumerate([("b.log", ["s,101,3.0", "s,107,2.0"]), ("c.log", ["s,108,4.0"]), ("a.log", ["s,102,1.0"])]):
        path = os.path.join(scratch_dir, "in", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as file:
            file.write("\n".join(lines) + "\n")
        os.utime(path, (1_700_000_000 + k, 1_700_000_000 + k))
    for files in (1, None):
        job = windowed.WindowedStreamJob(
            spark, f"{scratch_dir}/run-{files}", ingest.parse_sensor, "sensor_id", "string", 15, 5, 0
        )
        out = job.run_to_end(text_line_stream(spark, f"{scratch_dir}/in", files))
        got = {r[0]: r[1] for r in out.select(F.unix_seconds("window_end"), "cnt").collect()}
        assert got == {105: 1, 110: 4, 115: 4, 120: 2}


def test_leaderboards_count_the_lines_they_leave_out(spark, sf0001):
    for job, rejects in [(leaderboards.hot_items, behavior_rejects), (leaderboards.hot_urls, access_log_rejects)]:
        seen = Observation()
        job(spark, sf0001, seen=seen).collect()
        assert seen.get["bad_lines"] == rejects(spark, sf0001).count() < seen.get["lines"]


def test_tokens_before_a_line_ending_are_kept(spark):
    lines = ["foo  \n", "a \r\n", "a \u2028", "a  ", " a b", "", "  "]
    df = spark.createDataFrame([(x,) for x in lines], "v string").select(space_tokens("v"))
    expected = [["foo", "", "\n"], ["a", "\r\n"], ["a", "\u2028"], ["a"], ["", "a", "b"], [""], []]
    assert [r[0] for r in df.collect()] == expected


def test_fields_must_match_as_a_whole(spark):
    df = spark.createDataFrame([("12\x7f",), ("12\n",), (" 12",), ("+12",), ("-3",)], "v string")
    assert [tuple(r) for r in df.select(strict_long("v"), strict_int("v")).collect()] == [(None, None)] * 3 + [(12, 12), (-3, -3)]
    times = spark.createDataFrame([("02/03/2026:10:00:00\n",), ("02/03/2026:10:00:00",)], "v string")
    assert [r[0] is None for r in times.select(parse_log_time("v")).collect()] == [True, False]


def test_replaying_a_load_adds_nothing(spark, scratch_dir):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "id int, v string")
    target = os.path.join(scratch_dir, "target")
    assert [merge_new_keys(spark, rows, target, "id") for _ in range(2)] == [2, 0]
    assert spark.read.parquet(target).count() == 2
