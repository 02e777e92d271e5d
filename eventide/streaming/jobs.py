"""The continuous jobs run end to end over a folder of tables.

Each function starts the job's streaming queries on the table files found in
``base`` (as if they had just landed), lets them process everything with an
``availableNow`` trigger, signals the end of input, and returns the job's
output table.  Checkpoints and intermediate tables go to a fresh folder under
the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.plans.topics import DEFAULT_TOPIC
from eventide.session import new_run_folder, use_utc
from eventide.sources.tables import read_table_stream
from eventide.streaming import outages, sequences, text, windowed
from eventide.streaming.text import relay_topic


def stream_hot_items(spark: SparkSession, base: str) -> DataFrame:
    """Hot items computed continuously over behaviour log files as they land."""
    use_utc(spark)
    job = windowed.hot_items_job(spark, new_run_folder(spark, "stream_hot_items"))
    return job.run_to_end(read_table_stream(spark, base, "behavior_lines"))


def stream_hot_urls(spark: SparkSession, base: str) -> DataFrame:
    """Hot URLs computed continuously over access-log files, 60 seconds of disorder allowed."""
    use_utc(spark)
    job = windowed.hot_urls_job(spark, new_run_folder(spark, "stream_hot_urls"))
    return job.run_to_end(read_table_stream(spark, base, "access_log_lines"))


def stream_hot_ips(spark: SparkSession, base: str) -> DataFrame:
    """Hot client IPs computed continuously over access-log files, 60 seconds of disorder allowed."""
    use_utc(spark)
    job = windowed.hot_ips_job(spark, new_run_folder(spark, "stream_hot_ips"))
    return job.run_to_end(read_table_stream(spark, base, "access_log_lines"))


def stream_sensor_min(spark: SparkSession, base: str) -> DataFrame:
    """Sensor minimum computed continuously over a reading feed, 1 second of disorder allowed."""
    use_utc(spark)
    job = windowed.sensor_min_job(spark, new_run_folder(spark, "stream_sensor_min"))
    out = job.run_to_end(read_table_stream(spark, base, "sensor_lines"))
    return out.select("sensor_id", "window_end", "min_temperature")


def stream_sensor_outages(spark: SparkSession, base: str) -> DataFrame:
    """Alerts on sensors that have sent no reading for an hour, raised while they are still silent."""
    use_utc(spark)
    run = new_run_folder(spark, "stream_sensor_outages")
    job = outages.SensorOutageJob(spark, run)
    job.start(read_table_stream(spark, base, "sensor_lines"), f"{run}/checkpoint", availableNow=True).awaitTermination()
    return job.results()


def _alerts(out: DataFrame) -> DataFrame:
    return out.select(
        "user_id",
        F.timestamp_seconds("first_sec").alias("first_ts"),
        F.timestamp_seconds("last_sec").alias("last_ts"),
        *[c for c in out.columns if c in ("failures", "first_event_id", "last_event_id")],
    )


def stream_login_bursts(spark: SparkSession, base: str) -> DataFrame:
    """Failed-login burst alerts computed continuously over a login event stream."""
    use_utc(spark)
    job = sequences.login_bursts_job(spark, new_run_folder(spark, "stream_login_bursts"))
    return _alerts(job.run_to_end(read_table_stream(spark, base, "login_events")))


def stream_login_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Back-to-back failed-login alerts computed continuously."""
    use_utc(spark)
    job = sequences.login_pairs_job(spark, new_run_folder(spark, "stream_login_pairs"))
    return _alerts(job.run_to_end(read_table_stream(spark, base, "login_events")))


def stream_login_pattern(spark: SparkSession, base: str) -> DataFrame:
    """The two-failure login pattern matched continuously (same rule as the pairs)."""
    use_utc(spark)
    job = sequences.login_pairs_job(spark, new_run_folder(spark, "stream_login_pattern"), length=2)
    return _alerts(job.run_to_end(read_table_stream(spark, base, "login_events")))


def stream_order_timeouts(spark: SparkSession, base: str) -> DataFrame:
    """Order payment tracking run continuously: paid at once, timeouts when 15 minutes pass."""
    use_utc(spark)
    job = sequences.order_timeouts_job(spark, new_run_folder(spark, "stream_order_timeouts"))
    return _order_results(job.run_to_end(read_table_stream(spark, base, "order_events")))


def stream_order_timeouts_relaxed(spark: SparkSession, base: str) -> DataFrame:
    """Relaxed payment matching run continuously: any pay within 15 minutes settles a creation."""
    use_utc(spark)
    job = sequences.order_timeouts_job(spark, new_run_folder(spark, "stream_order_timeouts_relaxed"), strict=False)
    return _order_results(job.run_to_end(read_table_stream(spark, base, "order_events")))


def _order_results(out: DataFrame) -> DataFrame:
    return out.select(
        "order_id",
        "create_event_id",
        F.timestamp_seconds("created_sec").alias("created_ts"),
        F.timestamp_seconds("resolved_sec").alias("resolved_ts"),
        "status",
    )


def stream_word_counts(spark: SparkSession, base: str) -> DataFrame:
    """Running word totals over a stream of text lines, upserted per batch."""
    job = text.WordTotalsJob(spark, new_run_folder(spark, "stream_word_counts"))
    return job.run_to_end(read_table_stream(spark, base, "text_lines"))


def stream_topic_lines(spark: SparkSession, base: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Continuous relay of one topic's records as text lines.

    Here the records come from a dump of the topic landing as files; with a
    broker, pass ``sources.topics.topic_stream(spark, servers, topic)`` to
    ``streaming.text.relay_topic`` instead.
    """
    run = new_run_folder(spark, "stream_topic_lines")
    records = read_table_stream(spark, base, "topic_records")
    relay_topic(records, f"{run}/lines", f"{run}/checkpoints/relay", topic, availableNow=True).awaitTermination()
    return spark.read.schema("topic string, partition int, offset bigint, value string").parquet(f"{run}/lines")


def stream_ingest_behavior(spark: SparkSession, base: str) -> DataFrame:
    """Continuous ingest of behaviour log files into the typed and quarantine tables."""
    use_utc(spark)
    job = text.BehaviorIngestJob(spark, new_run_folder(spark, "stream_ingest_behavior"))
    return job.run_to_end(read_table_stream(spark, base, "behavior_lines"))
