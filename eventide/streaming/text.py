"""Continuous word totals, topic relay and behaviour-log ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.text import space_tokens
from eventide.operators import ingest
from eventide.plans.topics import DEFAULT_TOPIC, topic_lines_of
from eventide.session import use_rocksdb_state
from eventide.streaming.folders import exists, read_batches, write_once


class WordTotalsJob:
    """Running word totals over a stream of text lines.

    The count per word lives in Spark's state store; in update mode each
    micro-batch emits only the words whose totals changed, and the sink
    upserts them into a table keyed by word: every batch's changes are written
    once, and every ``merge_every`` batches they are merged with the table
    before them, so reading it never goes further back than that.
    """

    def __init__(self, spark: SparkSession, run_root: str, merge_every: int = 20):
        self.spark = spark
        self.root = run_root
        self.updates_root = f"{run_root}/updates"
        self.merged_root = f"{run_root}/merged"
        self.merge_every = merge_every

    def _upsert(self, changed: DataFrame, batch_id: int) -> None:
        write_once(changed, self.updates_root, batch_id)
        if (batch_id + 1) % self.merge_every == 0:
            write_once(self.table(), self.merged_root, batch_id)

    def start(self, lines: DataFrame, checkpoint: str, text_col: str = "value", **trigger) -> StreamingQuery:
        use_rocksdb_state(self.spark)
        words = lines.where(F.col(text_col).isNotNull()).select(F.explode(space_tokens(text_col)).alias("word"))
        totals = words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
        return (
            totals.writeStream.outputMode("update")
            .foreachBatch(self._upsert)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "5 seconds"}))
            .start()
        )

    def table(self) -> DataFrame:
        """The current total of every word."""
        schema = "word string, cnt bigint, batch_id bigint"
        totals = read_batches(self.spark, self.updates_root, schema)
        if exists(self.spark, self.merged_root):
            merged = read_batches(self.spark, self.merged_root, schema)
            last = merged.agg(F.max("batch_id")).first()[0]
            if last is not None:
                totals = totals.where(F.col("batch_id") > last).union(merged.where(F.col("batch_id") == last))
        return totals.groupBy("word").agg(F.max_by("cnt", "batch_id").alias("cnt"))

    def run_to_end(self, lines: DataFrame, text_col: str = "value") -> DataFrame:
        self.start(lines, f"{self.root}/checkpoints/words", text_col, availableNow=True).awaitTermination()
        return self.table()


def relay_topic(
    records: DataFrame, out_path: str, checkpoint: str, topic: str = DEFAULT_TOPIC, **trigger
) -> StreamingQuery:
    """Relay one topic's records as text lines to a Parquet sink.

    The file sink commits each micro-batch exactly once and the source offsets
    live in the checkpoint, so a stopped job resumes without loss or repeats.
    """
    return (
        topic_lines_of(records, topic)
        .writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "5 seconds"}))
        .start()
    )


class BehaviorIngestJob:
    """Continuous ingest of landing behaviour log files.

    Good rows of each micro-batch go to the typed table and bad lines, with
    their reason, to the quarantine table.  Both are written once per batch, so
    a restarted job neither loses nor repeats lines.  Each write parses the
    files again: parsed lines, kept for the second one, are several times as
    large as the files.
    """

    def __init__(self, spark: SparkSession, run_root: str):
        self.spark = spark
        self.root = run_root
        self.typed_root = f"{run_root}/typed"
        self.rejects_root = f"{run_root}/rejects"

    def _batch(self, lines: DataFrame, batch_id: int) -> None:
        parsed = ingest.parse_behavior(lines)
        write_once(ingest.good(parsed, ingest.BEHAVIOR_COLUMNS), self.typed_root, batch_id)
        write_once(ingest.rejects(parsed), self.rejects_root, batch_id)

    def start(self, lines: DataFrame, checkpoint: str, **trigger) -> StreamingQuery:
        return (
            lines.writeStream.foreachBatch(self._batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "5 seconds"}))
            .start()
        )

    def typed(self) -> DataFrame:
        schema = "line_id bigint, user_id bigint, item_id bigint, category_id int, behavior string, ts timestamp, batch_id bigint"
        return read_batches(self.spark, self.typed_root, schema).drop("batch_id")

    def rejects(self) -> DataFrame:
        return read_batches(self.spark, self.rejects_root, "line_id bigint, line string, reason string, batch_id bigint").drop(
            "batch_id"
        )

    def run_to_end(self, lines: DataFrame) -> DataFrame:
        self.start(lines, f"{self.root}/checkpoints/ingest", availableNow=True).awaitTermination()
        return self.typed()

