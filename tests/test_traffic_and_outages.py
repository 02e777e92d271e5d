"""Continuous site traffic and sensor outages: split into any files, stopped and started again."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from eventide.plans import lateness_sql
from eventide.sources.tables import read_line_stream, text_line_stream
from eventide.streaming import jobs, outages, windowed
from eventide.streaming.folders import write_once
from oracle import assert_same_rows


def land(folder: str, name: str, lines: list[str], at: int) -> None:
    """A text file that changed at second ``at``."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w") as file:
        file.write("".join(f"{line}\n" for line in lines))
    os.utime(path, (1_700_000_000 + at, 1_700_000_000 + at))


def test_site_traffic_survives_restarts_of_both_stages(spark, sf0001, scratch_dir):
    lines = [r["line"] for r in spark.read.parquet(f"{sf0001}/access_log_lines.parquet").orderBy("line_id").collect()]
    logs, step = os.path.join(scratch_dir, "logs"), len(lines) // 4 + 1
    job = windowed.site_traffic_job(spark, f"{scratch_dir}/run")
    # One file lands, both stages run and stop; the rest lands, and both go on from their checkpoints.
    for pieces in ([0], [1, 2, 3]):
        for k in pieces:
            land(logs, f"{9 - k}.log", lines[k * step : (k + 1) * step], k)
        stream = text_line_stream(spark, logs, max_files_per_trigger=1)
        job.start_gate(stream, f"{scratch_dir}/gate", availableNow=True).awaitTermination()
        job.start_aggregate(f"{scratch_dir}/merge", availableNow=True).awaitTermination()
        if pieces == [0]:
            assert 0 < job.results().count()
    job.end_of_input()
    job.start_aggregate(f"{scratch_dir}/merge", availableNow=True).awaitTermination()
    assert job.results().columns == ["window_end", "requests", "clients"]
    assert_same_rows(job.results(), sf0001, lateness_sql.STREAM_SITE_TRAFFIC)


@pytest.mark.parametrize("pieces", [1, 5])
def test_sensor_outages_match_sql(spark, sf001, scratch_dir, pieces):
    lines = spark.read.parquet(f"{sf001}/sensor_lines.parquet")
    lines.repartitionByRange(pieces, "line_id").write.parquet(f"{scratch_dir}/in")
    for k, name in enumerate(sorted(n for n in os.listdir(f"{scratch_dir}/in") if n.startswith("part-"))):
        os.utime(f"{scratch_dir}/in/{name}", (1_700_000_000 + k, 1_700_000_000 + k))
    job = outages.SensorOutageJob(spark, f"{scratch_dir}/run")
    for _ in range(2):  # the second start finds nothing new
        stream = read_line_stream(spark, f"{scratch_dir}/in", max_files_per_trigger=1)
        job.start(stream, f"{scratch_dir}/ck", availableNow=True).awaitTermination()
    assert assert_same_rows(job.results(), sf001, lateness_sql.STREAM_SENSOR_OUTAGES) > 0


def test_an_outage_is_raised_while_the_sensor_is_silent(spark, scratch_dir):
    # Made-up readings with a silence of 10 seconds and no delay.
    job = outages.SensorOutageJob(spark, f"{scratch_dir}/run", 10, 0)
    steps = [
        (["a,100,1.0", "b,100,1.0", "b,109,1.0"], set()),
        (["b,110,1.0", "b,110,1.0"], {("a", 100)}),
        (["a,100,1.0", "a,105,2.0", "b,114,1.0"], {("a", 100)}),  # the first is too old to count
        (["a,121,1.0", "bad line", "a,131,1.0"], {("a", 100), ("a", 105), ("b", 114), ("a", 121)}),
    ]
    for k, (lines, expected) in enumerate(steps):
        land(f"{scratch_dir}/in", f"{k}.log", lines, k)
        job.start(text_line_stream(spark, f"{scratch_dir}/in", 1), f"{scratch_dir}/ck", availableNow=True).awaitTermination()
        found = [tuple(r) for r in job.results().select("sensor_id", F.unix_seconds("last_ts")).collect()]
        assert set(found) == expected and len(found) == len(expected), k


def test_outages_over_an_empty_feed(spark, scratch_dir):
    spark.createDataFrame([], "line_id bigint, line string").write.parquet(f"{scratch_dir}/sensor_lines.parquet")
    assert jobs.stream_sensor_outages(spark, scratch_dir).count() == 0


def test_a_half_moved_batch_is_completed(spark, scratch_dir):
    rows = spark.range(40).repartition(4)
    rows.write.parquet(f"{scratch_dir}/t/_tmp-3-made0up0")
    staged = sorted(n for n in os.listdir(f"{scratch_dir}/t/_tmp-3-made0up0") if n.startswith("part-"))
    os.makedirs(f"{scratch_dir}/t/batch_id=3")
    os.rename(f"{scratch_dir}/t/_tmp-3-made0up0/{staged[0]}", f"{scratch_dir}/t/batch_id=3/{staged[0]}")
    assert write_once(rows, f"{scratch_dir}/t", 3)
    assert not write_once(rows, f"{scratch_dir}/t", 3)
    assert sorted(r["id"] for r in spark.read.parquet(f"{scratch_dir}/t").collect()) == list(range(40))
