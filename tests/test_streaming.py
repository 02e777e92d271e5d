"""Continuous jobs: the result must not depend on how input is split into
files and micro-batches, nor on stops and restarts."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from eventide.operators import ingest
from eventide.plans import ingest_sql, lateness_sql, words_sql
from eventide.sources.tables import LOGIN_EVENT_SCHEMA, ORDER_EVENT_SCHEMA, TEXT_LINE_SCHEMA, read_line_stream
from eventide.streaming import sequences, text, windowed
from oracle import assert_same_rows


def _land(spark, df, folder, order_col, pieces, only=None):
    """Write ``df`` into ``folder`` as ``pieces`` files in arrival order
    (or just the pieces listed in ``only``)."""
    bounds = df.agg(F.min(order_col), F.max(order_col)).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // pieces + 1
    for i in only if only is not None else range(pieces):
        part = df.where((F.col(order_col) >= lo + i * step) & (F.col(order_col) < lo + (i + 1) * step))
        part.coalesce(1).write.parquet(os.path.join(folder, f"part-{i:03d}"))


def _files(folder):
    return [os.path.join(folder, d) for d in sorted(os.listdir(folder))]


def test_hot_items_stream_equals_arrival_order_result(spark, sf0001, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    lines = spark.read.parquet(f"{sf0001}/behavior_lines.parquet")
    job = windowed.hot_items_job(spark, os.path.join(scratch_dir, "run"))
    gate_ck = os.path.join(scratch_dir, "run", "checkpoints", "gate")
    # Two files land, the job stops; three more land and it resumes from its checkpoint.
    for pieces in ([0, 1], [2, 3, 4]):
        _land(spark, lines, landing, "line_id", 5, only=pieces)
        stream = read_line_stream(spark, landing + "/*", max_files_per_trigger=1)
        job.start_gate(stream, gate_ck, availableNow=True).awaitTermination()
    job.end_of_input()
    job.start_aggregate(os.path.join(scratch_dir, "run", "checkpoints", "merge"), availableNow=True).awaitTermination()
    assert_same_rows(job.results(), sf0001, lateness_sql.STREAM_HOT_ITEMS)


def test_late_rows_miss_only_closed_windows(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    batches = [[101, 107], [108], [102]]
    line_id = 0
    for i, times in enumerate(batches):
        rows = []
        for t in times:
            line_id += 1
            rows.append((line_id, f"s,{t},1.0"))
        spark.createDataFrame(rows, "line_id bigint, line string").coalesce(1).write.parquet(f"{landing}/b{i}")
    job = windowed.WindowedStreamJob(
        spark, os.path.join(scratch_dir, "run"), ingest.parse_sensor, "sensor_id", "string", 15, 5, 0
    )
    out = job.run_to_end(read_line_stream(spark, landing + "/*", max_files_per_trigger=1))
    got = {int(r.window_end.timestamp()): r.cnt for r in out.collect()}
    assert got == {105: 1, 110: 4, 115: 4, 120: 2}


def test_login_alert_streams_survive_restarts(spark, sf001, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    events = spark.read.parquet(f"{sf001}/login_events.parquet")
    _land(spark, events, landing, "event_id", 6)
    files = _files(landing)
    for name, job, sql, cols in [
        ("pairs", sequences.login_pairs_job, lateness_sql.STREAM_LOGIN_PAIRS, ["first_event_id", "last_event_id"]),
        ("bursts", sequences.login_bursts_job, lateness_sql.STREAM_LOGIN_BURSTS, ["failures"]),
    ]:
        run = os.path.join(scratch_dir, name)
        j = job(spark, run)
        source = spark.readStream.schema(LOGIN_EVENT_SCHEMA).option("maxFilesPerTrigger", "2").parquet(landing + "/*")
        j.start(source, f"{run}/checkpoint", availableNow=True).awaitTermination()
        # A second start finds nothing new and repeats nothing.
        j.start(source, f"{run}/checkpoint", availableNow=True).awaitTermination()
        j.end_of_input()
        out = j.results().select(
            "user_id",
            F.timestamp_seconds("first_sec").alias("first_ts"),
            F.timestamp_seconds("last_sec").alias("last_ts"),
            *cols,
        )
        assert_same_rows(out, sf001, sql)
    assert len(files) == 6


def test_word_totals_stream_only_grow_and_end_at_batch_totals(spark, sf0001, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    lines = spark.read.parquet(f"{sf0001}/text_lines.parquet")
    _land(spark, lines, landing, "line_id", 3)
    job = text.WordTotalsJob(spark, os.path.join(scratch_dir, "run"), merge_every=2)
    stream = read_line_stream(spark, landing + "/*", schema=TEXT_LINE_SCHEMA, max_files_per_trigger=1)
    job.start(stream, os.path.join(scratch_dir, "run", "ck"), availableNow=True).awaitTermination()
    updates = spark.read.parquet(job.updates_root)
    assert updates.select("batch_id").distinct().count() == 3
    shrinking = updates.alias("a").join(updates.alias("b"), "word").where(
        (F.col("a.batch_id") < F.col("b.batch_id")) & (F.col("a.cnt") > F.col("b.cnt"))
    )
    assert shrinking.count() == 0
    assert [r[0] for r in spark.read.parquet(job.merged_root).select("batch_id").distinct().collect()] == [1]
    assert_same_rows(job.table(), sf0001, words_sql.WORD_COUNTS)


def test_ingest_stream_writes_each_line_once_across_restarts(spark, sf0001, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    lines = spark.read.parquet(f"{sf0001}/behavior_lines.parquet")
    _land(spark, lines, landing, "line_id", 4)
    job = text.BehaviorIngestJob(spark, os.path.join(scratch_dir, "run"))
    ck = os.path.join(scratch_dir, "run", "ck")
    for _ in range(2):
        stream = read_line_stream(spark, landing + "/*", max_files_per_trigger=1)
        job.start(stream, ck, availableNow=True).awaitTermination()
    assert_same_rows(job.typed(), sf0001, ingest_sql.INGEST_BEHAVIOR)
    assert job.typed().count() + job.rejects().count() == lines.count()


def test_behavior_ingest_keeps_no_parsed_lines(spark, scratch_dir, monkeypatch):
    """They would be several times as large as the files they come from."""
    kept = []
    monkeypatch.setattr(type(spark.range(1)), "persist", lambda frame, *_: kept.append(frame) or frame)
    lines = spark.createDataFrame([(1, "1,10,7,pv,1704067200"), (2, "no fields")], "line_id bigint, line string")
    job = text.BehaviorIngestJob(spark, os.path.join(scratch_dir, "run"))
    job._batch(lines, 0)
    assert [r["line_id"] for r in job.typed().collect()] == [1]
    assert [r["line_id"] for r in job.rejects().collect()] == [2]
    assert not kept


def test_order_streams_match_strict_and_relaxed_rules(spark, sf001, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    events = spark.read.parquet(f"{sf001}/order_events.parquet")
    _land(spark, events, landing, "event_id", 4)
    for strict, sql in [(True, lateness_sql.STREAM_ORDER_TIMEOUTS), (False, lateness_sql.STREAM_ORDER_TIMEOUTS_RELAXED)]:
        run = os.path.join(scratch_dir, f"orders-{strict}")
        job = sequences.order_timeouts_job(spark, run, strict=strict)
        source = spark.readStream.schema(ORDER_EVENT_SCHEMA).option("maxFilesPerTrigger", "1").parquet(landing + "/*")
        job.start(source, f"{run}/checkpoint", availableNow=True).awaitTermination()
        job.end_of_input()
        out = job.results().select(
            "order_id",
            "create_event_id",
            F.timestamp_seconds("created_sec").alias("created_ts"),
            F.timestamp_seconds("resolved_sec").alias("resolved_ts"),
            "status",
        )
        assert_same_rows(out, sf001, sql)
        for status in ("paid", "timeout"):
            sunk = spark.read.parquet(job.sinks[status])
            assert sunk.select("status").distinct().collect() == [(status,)]
            assert sunk.count() == out.where(F.col("status") == status).count()


@pytest.mark.parametrize("pieces", [1, 7])
def test_alerts_do_not_depend_on_the_split(spark, scratch_dir, pieces):
    """Made-up attempts within a few seconds of each other, many at equal times, with copies and late ones."""
    rng = random.Random(12)
    rows, sec = [], 100
    for k in range(400):
        sec += rng.choice([0, 0, 0, 1, 1, 2, 5])
        late = rng.random() < 0.05
        rows.append((k, rng.randint(1, 4), None, rng.choice(["fail", "fail", "fail", "success", None]), sec - 3 * late))
    rows = sorted(rows + rng.sample(rows, 30))
    table = spark.createDataFrame(rows, LOGIN_EVENT_SCHEMA)
    os.makedirs(f"{scratch_dir}/tables")
    table.toPandas().to_parquet(f"{scratch_dir}/tables/login_events.parquet")
    _land(spark, table, f"{scratch_dir}/in", "event_id", pieces)
    for name, job, sql in [
        ("pairs", sequences.login_pairs_job(spark, f"{scratch_dir}/pairs"), lateness_sql.STREAM_LOGIN_PAIRS),
        ("bursts", sequences.login_bursts_job(spark, f"{scratch_dir}/bursts"), lateness_sql.STREAM_LOGIN_BURSTS),
    ]:
        source = spark.readStream.schema(LOGIN_EVENT_SCHEMA).option("maxFilesPerTrigger", "1").parquet(f"{scratch_dir}/in/*")
        out = job.run_to_end(source)
        renamed = out.select("user_id", F.timestamp_seconds("first_sec").alias("first_ts"), F.timestamp_seconds("last_sec").alias("last_ts"), *out.columns[3:])
        assert assert_same_rows(renamed, f"{scratch_dir}/tables", sql) > 10, name
