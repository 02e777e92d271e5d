"""Lateness audits: which rows the continuous jobs leave out, and why.

The continuous jobs read input in arrival order (line id or event id) and
check a row against the newest event time seen before it.  These batch jobs
apply the same rule to a whole table and list the rows that lose some or all
of their windows, or that the alert jobs ignore, with how far behind they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import ingest
from eventide.operators.arrival import prior_high_water, windows_closed
from eventide.session import use_utc
from eventide.sources.tables import read_table

HOUR_S, FIVE_MIN_S = 3600, 300
MINUTE_S, FIVE_S = 60, 5
URL_DELAY_S = 60


def behavior_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """Good behaviour lines with ``sec`` and ``prior_max``: the newest event
    time among good lines (any behaviour) that arrived before each line."""
    use_utc(spark)
    parsed = ingest.parse_behavior(read_table(spark, base, "behavior_lines"))
    parsed = parsed.withColumn("sec", F.unix_seconds("ts"))
    marked = prior_high_water(parsed, "line_id", "sec", valid=F.col("reason").isNull())
    return marked.where(F.col("reason").isNull()).drop("reason")


def access_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """Good access-log lines with ``sec`` and ``prior_max`` in arrival order."""
    use_utc(spark)
    parsed = ingest.parse_access_log(read_table(spark, base, "access_log_lines"))
    parsed = parsed.withColumn("sec", F.unix_seconds("ts"))
    marked = prior_high_water(parsed, "line_id", "sec", valid=F.col("reason").isNull())
    return marked.where(F.col("reason").isNull()).drop("reason")


def feed_arrivals(events: DataFrame) -> DataFrame:
    """An event feed with copies of an event id merged, and ``prior_max``: the
    newest event time among events with a smaller id."""
    return prior_high_water(events.dropDuplicates(["event_id"]), "event_id", "event_time")


def late_behavior_lines(spark: SparkSession, base: str) -> DataFrame:
    """Page-view lines that arrived after some of their hour windows had closed."""
    rows = behavior_arrivals(spark, base).where(F.col("behavior") == "pv")
    missed = windows_closed(F.col("sec"), F.col("prior_max"), HOUR_S, FIVE_MIN_S)
    return (
        rows.withColumn("missed", missed)
        .where(F.col("missed") > 0)
        .select("line_id", "ts", "missed", (F.col("prior_max") - F.col("sec")).alias("behind_seconds"))
    )


def late_access_lines(spark: SparkSession, base: str) -> DataFrame:
    """Access-log lines that arrived after some of their minute windows had
    closed, despite the 60-second delay."""
    rows = access_arrivals(spark, base)
    missed = windows_closed(F.col("sec"), F.col("prior_max"), MINUTE_S, FIVE_S, URL_DELAY_S)
    return rows.withColumn("missed", missed).where(F.col("missed") > 0).select("line_id", "ts", "url", "missed")


def late_login_events(spark: SparkSession, base: str) -> DataFrame:
    """Login events older than an event that arrived before them."""
    use_utc(spark)
    rows = feed_arrivals(read_table(spark, base, "login_events"))
    return rows.where(F.col("event_time") < F.col("prior_max")).select(
        "event_id",
        "user_id",
        "event_type",
        F.timestamp_seconds("event_time").alias("ts"),
        (F.col("prior_max") - F.col("event_time")).alias("behind_seconds"),
    )


def on_time(events: DataFrame) -> DataFrame:
    """The events of a feed that a continuous job accepts: copies merged and
    rows older than an earlier arrival left out (equal times are kept)."""
    rows = feed_arrivals(events)
    return rows.where(F.col("prior_max").isNull() | (F.col("event_time") >= F.col("prior_max"))).drop("prior_max")
