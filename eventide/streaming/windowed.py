"""Continuous sliding-window jobs: hot items, hot URLs and the sensor minimum.

Two streaming queries per job:

1. The arrival gate (``foreachBatch``) parses each batch of landed lines,
   works out for every line which of its windows are still open (a window
   closes once an earlier-arriving valid line reaches its end plus the
   delay) and writes per-batch partial results for the open windows only:
   a count or a minimum per (window_end, key).
2. A stateful aggregation reads those partials, merges them per
   (window_end, key) in Spark's state store, and in append mode emits each
   window once its watermark has passed; a ``foreachBatch`` sink ranks the
   emitted windows (leaderboards) and writes them once per batch.

The second query's watermark trails the newest window end by the window
size plus the delay, which is exactly enough that no partial the gate lets
through is ever dropped as late.  At end of input a marker beyond all windows
moves the watermark past every window so all of them are emitted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.durations import to_seconds
from eventide.operators import ingest
from eventide.operators.arrival import windows_closed
from eventide.operators.ranking import top_n
from eventide.session import use_rocksdb_state
from eventide.sources.tables import number_lines
from eventide.streaming import gate
from eventide.streaming.folders import read_batches, write_once


class WindowedStreamJob:
    """A continuous windowed count (with optional top-N) or minimum per key.

    ``parse`` turns raw line rows into parsed rows with ``reason`` (null for
    good lines) and ``ts``; ``keep`` selects the rows that count (all good
    lines still advance time).  ``measure`` is ``"count"`` or ``"min"`` of
    ``value``.  ``summarise`` turns the rows of closed windows, all keys of a
    window together, into the job's result.
    """

    def __init__(
        self,
        spark: SparkSession,
        run_root: str,
        parse: Callable[[DataFrame], DataFrame],
        key: str,
        key_type: str,
        size: int | str,
        slide: int | str,
        delay: int | str = 0,
        keep: Callable[[DataFrame], DataFrame] = lambda df: df,
        measure: str = "count",
        value: str | None = None,
        n: int | None = None,
        summarise: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.spark = spark
        self.root = run_root
        self.parse, self.keep = parse, keep
        self.key, self.key_type = key, key_type
        self.size, self.slide, self.delay = to_seconds(size), to_seconds(slide), to_seconds(delay)
        self.measure, self.value, self.n, self.summarise = measure, value, n, summarise
        self.state_root = f"{run_root}/gate_state"
        self.staging_root = f"{run_root}/partials"
        self.results_root = f"{run_root}/results"
        part = "n bigint" if measure == "count" else "m double"
        self.partial_schema = f"window_end timestamp, {key} {key_type}, {part}, batch_id bigint"

    # ---------------------------------------------------------- stage 1

    def _partials(self, marked: DataFrame) -> DataFrame:
        rows = self.keep(marked.where(F.col("reason").isNull()))
        k = self.size // self.slide
        missed = windows_closed(F.col("sec"), F.col("prior_max"), self.size, self.slide, self.delay)
        counts = self.measure == "count"
        slot = F.floor(F.col("sec") / F.lit(self.slide)).cast("bigint").alias("_slot")
        # Rows of one slot that missed as many windows share all the others: reduce them first.
        first: Column = F.count(F.lit(1)).alias("n") if counts else F.min(self.value).alias("m")
        slots = rows.groupBy(self.key, slot, missed.alias("_missed")).agg(first).where(F.col("_missed") < k)
        fanned = slots.withColumn("_i", F.explode(F.sequence(F.col("_missed") + 1, F.lit(k))))
        end = (F.col("_slot") + F.col("_i")) * self.slide
        agg: Column = F.sum("n").alias("n") if counts else F.min("m").alias("m")
        return fanned.groupBy(F.timestamp_seconds(end).alias("window_end"), self.key).agg(agg)

    def _gate(self, batch: DataFrame, batch_id: int) -> None:
        parsed = self.parse(number_lines(batch)).withColumn("sec", F.unix_seconds("ts"))
        gate.gate_batch(
            parsed, batch_id, "line_id", "sec", F.col("reason").isNull(), self.state_root, self.staging_root, self._partials
        )

    def start_gate(self, lines: DataFrame, checkpoint: str, **trigger) -> StreamingQuery:
        """Run the gate over a stream of raw line rows (``line_id, line``) or of text files' lines."""
        return (
            lines.writeStream.foreachBatch(self._gate)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "5 seconds"}))
            .start()
        )

    def end_of_input(self) -> None:
        """Close every window: the input has ended."""
        value = "CAST(0 AS BIGINT) AS n" if self.measure == "count" else "CAST(NULL AS DOUBLE) AS m"
        # Windows end up to a size after the newest line; the watermark trails by a size and the delay.
        end = gate.end_of_input_sec(self.spark, self.state_root, 2 * self.size + self.slide + self.delay)
        marker = self.spark.range(1).selectExpr(
            f"timestamp_seconds({end}) AS window_end",
            f"CAST(NULL AS {self.key_type}) AS {self.key}",
            value,
        )
        gate.write_end_marker(marker, self.staging_root)

    # ---------------------------------------------------------- stage 2

    def _emit(self, closed: DataFrame, batch_id: int) -> None:
        closed = closed.where(F.col(self.key).isNotNull())
        if self.n is not None:
            ranked = top_n(closed, ["window_end"], [F.col("cnt").desc(), F.col(self.key).asc()], self.n)
            closed = ranked.select("window_end", F.col("rank").cast("int"), self.key, "cnt")
        write_once(self.summarise(closed), self.results_root, batch_id)

    def start_aggregate(self, checkpoint: str, **trigger) -> StreamingQuery:
        use_rocksdb_state(self.spark)
        partials = self.spark.readStream.schema(self.partial_schema).parquet(self.staging_root)
        merged = (
            partials.withWatermark("window_end", f"{self.size + self.delay} seconds")
            .groupBy("window_end", self.key)
            .agg(F.sum("n").alias("cnt") if self.measure == "count" else F.min("m").alias("min_temperature"))
        )
        return (
            merged.writeStream.outputMode("append")
            .foreachBatch(self._emit)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "5 seconds"}))
            .start()
        )

    def results(self) -> DataFrame:
        return read_batches(self.spark, self.results_root).drop("batch_id")

    def run_to_end(self, lines: DataFrame) -> DataFrame:
        """Process everything available, close all windows, return all results."""
        q = self.start_gate(lines, f"{self.root}/checkpoints/gate", availableNow=True)
        q.awaitTermination()
        self.end_of_input()
        q = self.start_aggregate(f"{self.root}/checkpoints/merge", availableNow=True)
        q.awaitTermination()
        return self.results()


def hot_items_job(spark: SparkSession, run_root: str, n: int = 5) -> WindowedStreamJob:
    """Most viewed items per sliding hour every 5 minutes; late lines dropped per window."""
    return WindowedStreamJob(
        spark, run_root, ingest.parse_behavior, "item_id", "bigint", "60 minutes", "5 minutes", 0,
        keep=lambda df: df.where(F.col("behavior") == "pv"), n=n,
    )


def hot_urls_job(spark: SparkSession, run_root: str, n: int = 5, delay: int | str = "60 seconds") -> WindowedStreamJob:
    """Most requested URLs per sliding minute every 5 seconds, 60 seconds of disorder allowed."""
    return WindowedStreamJob(spark, run_root, ingest.parse_access_log, "url", "string", "1 minute", "5 seconds", delay, n=n)


def hot_ips_job(spark: SparkSession, run_root: str, n: int = 5, delay: int | str = "60 seconds") -> WindowedStreamJob:
    """Most active client IPs per sliding minute every 5 seconds, 60 seconds of disorder allowed."""
    return WindowedStreamJob(spark, run_root, ingest.parse_access_log, "ip", "string", "1 minute", "5 seconds", delay, n=n)


def site_traffic_job(spark: SparkSession, run_root: str, delay: int | str = "60 seconds") -> WindowedStreamJob:
    """Requests and distinct clients per sliding minute every 5 seconds, 60 seconds of disorder allowed.

    The state holds a count for each client of an open window, so the number of
    distinct clients is exact.
    """
    return WindowedStreamJob(
        spark, run_root, ingest.parse_access_log, "ip", "string", "1 minute", "5 seconds", delay,
        summarise=lambda closed: closed.groupBy("window_end").agg(F.sum("cnt").alias("requests"), F.count(F.lit(1)).alias("clients")),
    )


def sensor_min_job(spark: SparkSession, run_root: str, delay: int | str = "1 second") -> WindowedStreamJob:
    """Lowest temperature per sensor over sliding 15-second windows, 1 second of disorder allowed."""
    return WindowedStreamJob(
        spark, run_root, ingest.parse_sensor, "sensor_id", "string", "15 seconds", "5 seconds", delay,
        measure="min", value="temperature",
    )
