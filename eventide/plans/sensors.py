"""Sensor jobs: lowest temperature per sensor over sliding 15-second windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import ingest
from eventide.operators.ranking import top_n
from eventide.operators.windows import sliding_min
from eventide.session import use_utc
from eventide.sources.tables import read_table

SIZE, SLIDE = "15 seconds", "5 seconds"


def readings(spark: SparkSession, base: str) -> DataFrame:
    """Typed readings of the good lines of ``sensor_lines``."""
    use_utc(spark)
    parsed = ingest.parse_sensor(read_table(spark, base, "sensor_lines"))
    return ingest.good(parsed, ingest.SENSOR_COLUMNS)


def sensor_min_of(readings_df: DataFrame, size=SIZE, slide=SLIDE, cluster_by_window: bool = False) -> DataFrame:
    """Lowest temperature per sensor and sliding window, as sensor_id, window_end, min_temperature."""
    out = sliding_min(
        readings_df, ["sensor_id"], "ts", "temperature", size, slide, "min_temperature", cluster_by_window
    )
    return out.select("sensor_id", "window_end", "min_temperature")


def sensor_min(spark: SparkSession, base: str, size=SIZE, slide=SLIDE) -> DataFrame:
    """Lowest temperature per sensor over sliding 15-second windows every 5 seconds, in event time."""
    return sensor_min_of(readings(spark, base), size, slide)


def sensor_min_processing_time(spark: SparkSession, base: str, size=SIZE, slide=SLIDE) -> DataFrame:
    """The sensor minimum with windows on the processing clock instead of event time.

    Each reading is stamped with the time the job processes it; in one batch
    run every reading gets the same processing time, so all land in the same
    windows.  The continuous job stamps readings as they arrive.
    """
    stamped = readings(spark, base).withColumn("ts", F.current_timestamp())
    return sensor_min_of(stamped, size, slide)


def coldest_sensors(spark: SparkSession, base: str, n: int = 5, size=SIZE, slide=SLIDE) -> DataFrame:
    """The ``n`` sensors with the lowest minimum temperature in every sliding window."""
    mins = sensor_min_of(readings(spark, base), size, slide)
    ranked = top_n(mins, ["window_end"], [F.col("min_temperature").asc(), F.col("sensor_id").asc()], n)
    return ranked.select("window_end", F.col("rank").cast("int"), "sensor_id", "min_temperature")
