"""Continuous alerts on sensors that have fallen silent.

The clock is the newest event time of all sensors' readings so far, less a
delay.  A sensor is out once the clock is ``silence`` past its latest reading.
Nothing has to come from the sensor itself: the others' readings move the clock.

What a sensor has sent before matters only through its latest reading, so the
job carries one row for each live sensor from batch to batch.  Readings are
first reduced to one row per sensor and second, however often a sensor sends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.durations import to_seconds
from eventide.operators import ingest
from eventide.operators.arrival import prior_high_water
from eventide.sources.tables import number_lines
from eventide.streaming import gate
from eventide.streaming.folders import last_state, read_batches, write_once

OUTAGES = "sensor_id string, last_ts timestamp, batch_id bigint"


class SensorOutageJob:
    """Reads raw sensor lines and appends ``sensor_id, last_ts`` to ``results_root`` when a sensor falls silent.

    A reading that arrives ``silence`` or more behind the clock is ignored.
    Results depend neither on how lines are split into files and batches nor on
    restarts.
    """

    def __init__(self, spark: SparkSession, run_root: str, silence: int | str = "1 hour", delay: int | str = "1 second"):
        self.spark, self.root = spark, run_root
        self.silence, self.delay = to_seconds(silence), to_seconds(delay)
        self.clock_root, self.live_root, self.results_root = f"{run_root}/clock", f"{run_root}/live", f"{run_root}/outages"

    def _batch(self, batch: DataFrame, batch_id: int) -> None:
        good = F.col("reason").isNull()
        lines = ingest.parse_sensor(number_lines(batch)).withColumn("sec", F.unix_seconds("ts")).persist()
        try:
            newest = gate.carried_high_water(batch, self.clock_root, batch_id)
            seen = lines.where(good).agg(F.max("sec")).first()[0]
            carried = None if newest is None else F.lit(newest)
            newest = max((t for t in (newest, seen) if t is not None), default=None)
            marked = prior_high_water(lines, "line_id", "sec", valid=good, carried=carried)
            clock = F.greatest("prior_max", "sec") - self.delay
            heard = marked.where(good).withColumn("clock", clock).where(F.col("sec") > F.col("clock") - self.silence)
            heard = heard.groupBy("sensor_id", "sec").agg(F.min("clock").alias("clock"))
            live = last_state(self.spark, self.live_root, batch_id)
            if live is not None:
                heard = heard.union(live.select("sensor_id", "sec", F.lit(None).cast("bigint")))
            states = self._states(heard, newest).persist()
            try:
                out = states.where("is_out").select("sensor_id", F.timestamp_seconds("sec").alias("last_ts"))
                write_once(out, self.results_root, batch_id)
                write_once(states.where("is_live").select("sensor_id", "sec"), self.live_root, batch_id)
            finally:
                states.unpersist()
        finally:
            lines.unpersist()
        gate.save_high_water(batch, self.clock_root, batch_id, newest)

    def _states(self, heard: DataFrame, newest: int | None) -> DataFrame:
        """Which readings turned out to be a sensor's last ones before an outage, and which may still do so.

        ``clock`` says how far the clock was when a reading arrived; null is an earlier batch.
        """
        later = Window.partitionBy("sensor_id").orderBy("sec").rowsBetween(1, Window.unboundedFollowing)
        next_clock = F.min(F.coalesce("clock", F.lit(-(2**62)))).over(later)
        due = F.col("sec") + self.silence
        reached = due <= F.lit(newest).cast("bigint") - self.delay
        return heard.select(
            "sensor_id",
            "sec",
            (reached & F.coalesce(next_clock >= due, F.lit(True))).alias("is_out"),
            (~reached & next_clock.isNull()).alias("is_live"),
        )

    def start(self, lines: DataFrame, checkpoint: str, **trigger) -> StreamingQuery:
        """Watch a stream of raw sensor lines (``line_id, line``) or of text files' lines."""
        return (
            lines.writeStream.foreachBatch(self._batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "5 seconds"}))
            .start()
        )

    def results(self) -> DataFrame:
        return read_batches(self.spark, self.results_root, OUTAGES).drop("batch_id")
