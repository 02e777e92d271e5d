"""Message-topic sources.

``topic_stream`` subscribes to a topic through Spark's Kafka source; the
record layout it yields is the one of ``TOPIC_RECORD_SCHEMA``.  Offsets are
kept in the streaming query's checkpoint, so a restarted query resumes where
it stopped; a first run starts from the latest offsets.  Dumps of the same
records (Parquet files with the record columns) are read with
``read_topic_dump`` / ``topic_dump_stream``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.sources.tables import TOPIC_RECORD_SCHEMA


def kafka_options(
    servers: str,
    topic: str,
    group: str | None = None,
    starting_offsets: str = "latest",
    extra: dict[str, str] | None = None,
) -> dict[str, str]:
    """Reader options for Spark's Kafka source subscribed to one topic by name."""
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    if group:
        opts["kafka.group.id"] = group
    opts.update(extra or {})
    return opts


def topic_stream(spark: SparkSession, servers: str, topic: str, group: str | None = None, **extra: str) -> DataFrame:
    """A stream of the topic's records (needs the spark-sql-kafka package on the classpath)."""
    return spark.readStream.format("kafka").options(**kafka_options(servers, topic, group, extra=extra)).load()


def read_topic_dump(spark: SparkSession, path: str) -> DataFrame:
    """A dump of topic records stored as Parquet, with the broker record schema."""
    return spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(path)


def topic_dump_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, glob: str | None = None
) -> DataFrame:
    """Record files landing in a folder, read as a stream."""
    reader = spark.readStream.schema(TOPIC_RECORD_SCHEMA).format("parquet")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)
