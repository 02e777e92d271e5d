"""Ingest jobs: raw lines and typed event feeds into clean tables.

Line jobs (behaviour log, access log, sensor feed) parse every line once and
split the result into a typed table and a quarantine table that together hold
each line exactly once.  Event-feed jobs (logins, orders) merge redelivered
rows by event id so that loading the same rows again adds nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import ingest
from eventide.session import use_utc
from eventide.sources.tables import read_lines, read_table
from eventide.streaming.folders import exists

PARSERS = {
    "behavior": (ingest.parse_behavior, ingest.BEHAVIOR_COLUMNS, "behavior_lines"),
    "access_log": (ingest.parse_access_log, ingest.ACCESS_COLUMNS, "access_log_lines"),
    "sensor": (ingest.parse_sensor, ingest.SENSOR_COLUMNS, "sensor_lines"),
}


def parsed_lines(spark: SparkSession, base: str, kind: str) -> DataFrame:
    use_utc(spark)
    parse, _, table = PARSERS[kind]
    return parse(read_table(spark, base, table))


def ingest_behavior(spark: SparkSession, base: str) -> DataFrame:
    """Typed behaviour events of every good line, repeats included."""
    return ingest.good(parsed_lines(spark, base, "behavior"), ingest.BEHAVIOR_COLUMNS)


def behavior_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Behaviour lines that cannot be parsed, verbatim, with the first failed check."""
    return ingest.rejects(parsed_lines(spark, base, "behavior"))


def ingest_access_log(spark: SparkSession, base: str) -> DataFrame:
    """Typed requests of every good access-log line."""
    return ingest.good(parsed_lines(spark, base, "access_log"), ingest.ACCESS_COLUMNS)


def access_log_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Access-log lines that cannot be parsed, with a reason."""
    return ingest.rejects(parsed_lines(spark, base, "access_log"))


def ingest_sensor(spark: SparkSession, base: str) -> DataFrame:
    """Typed readings of every good sensor line."""
    return ingest.good(parsed_lines(spark, base, "sensor"), ingest.SENSOR_COLUMNS)


def sensor_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Sensor lines that cannot be parsed, with a reason."""
    return ingest.rejects(parsed_lines(spark, base, "sensor"))


def log_quality(spark: SparkSession, base: str) -> DataFrame:
    """``log, outcome, lines``: how many lines of each raw log are good, short or invalid.

    A short line has too few fields; any other line that can't be parsed is invalid.
    """
    short = F.startswith(F.col("reason"), F.lit("fewer than"))
    outcome = F.when(F.col("reason").isNull(), "good").when(short, "short").otherwise("invalid")
    logs = [parsed_lines(spark, base, kind).select(F.lit(table).alias("log"), outcome.alias("outcome")) for kind, (_, _, table) in PARSERS.items()]
    return reduce(DataFrame.union, logs).groupBy("log", "outcome").agg(F.count(F.lit(1)).alias("lines"))


def run_line_ingest(
    spark: SparkSession,
    kind: str,
    lines_path: str,
    typed_path: str,
    rejects_path: str,
    on_error: str = "quarantine",
    fmt: str = "parquet",
) -> None:
    """Parse a folder of line files and write the typed and quarantine tables.

    ``on_error="fail"`` makes the first bad line fail the job instead.  The
    parse is cached so that the two writes share one scan; a lost executor
    only recomputes its own partitions.
    """
    use_utc(spark)
    parse, columns, _ = PARSERS[kind]
    parsed = parse(read_lines(spark, lines_path, fmt))
    if on_error == "fail":
        ingest.good(ingest.fail_on_bad(parsed), columns).write.mode("overwrite").parquet(typed_path)
        return
    parsed = parsed.persist()
    try:
        ingest.good(parsed, columns).write.mode("overwrite").parquet(typed_path)
        ingest.rejects(parsed).write.mode("overwrite").parquet(rejects_path)
    finally:
        parsed.unpersist()


# ----------------------------------------------------------- event feeds


def login_events_typed(events: DataFrame) -> DataFrame:
    return events.select(
        "event_id", "user_id", "ip", "event_type", F.timestamp_seconds("event_time").alias("ts")
    )


def order_events_typed(events: DataFrame) -> DataFrame:
    return events.select("event_id", "order_id", "event_type", F.timestamp_seconds("event_time").alias("ts"))


def ingest_login_events(spark: SparkSession, base: str) -> DataFrame:
    """Login events with redelivered copies merged: one row per event id."""
    use_utc(spark)
    return login_events_typed(read_table(spark, base, "login_events").dropDuplicates(["event_id"]))


def ingest_order_events(spark: SparkSession, base: str) -> DataFrame:
    """Order events with redelivered copies merged: one row per event id."""
    use_utc(spark)
    return order_events_typed(read_table(spark, base, "order_events").dropDuplicates(["event_id"]))


def merge_new_keys(spark: SparkSession, new_rows: DataFrame, target_path: str, key: str) -> int:
    """Append to a Parquet table only the rows whose ``key`` it does not hold yet.

    Copies inside ``new_rows`` are merged first, so replaying a batch, or the
    same rows split into other batches, leaves the table unchanged.  Returns
    the number of rows appended.
    """
    fresh = new_rows.dropDuplicates([key])
    if exists(spark, target_path):
        fresh = fresh.join(spark.read.parquet(target_path).select(key), key, "left_anti")
    fresh = fresh.persist()
    try:
        added = fresh.count()
        if added:
            fresh.write.mode("append").parquet(target_path)
    finally:
        fresh.unpersist()
    return added
