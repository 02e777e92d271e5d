"""Fixed-schema readers for the raw input tables.

Every reader states its schema instead of inferring it, so a column that
changes type upstream fails loudly, and Catalyst can prune columns and push
filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# One raw text line per row, keyed by its arrival position.
LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Free-text lines for word counting.
TEXT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

LOGIN_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("ip", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_time", T.LongType()),
    ]
)

ORDER_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_time", T.LongType()),
    ]
)

# The message-broker record layout (the same columns Spark's Kafka source gives).
TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
    ]
)

SCHEMAS = {
    "behavior_lines": LINE_SCHEMA,
    "access_log_lines": LINE_SCHEMA,
    "sensor_lines": LINE_SCHEMA,
    "text_lines": TEXT_LINE_SCHEMA,
    "login_events": LOGIN_EVENT_SCHEMA,
    "order_events": ORDER_EVENT_SCHEMA,
    "topic_records": TOPIC_RECORD_SCHEMA,
    "documents": DOCUMENT_SCHEMA,
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under a folder of Parquet tables."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one of the known input tables from ``base`` with its fixed schema."""
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(base, name))


def read_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read raw line files (``line_id bigint, line string``) with a fixed schema, or plain text."""
    if fmt == "text":
        return read_text_lines(spark, path)
    return spark.read.schema(LINE_SCHEMA).format(fmt).load(path)


def read_line_stream(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    schema: T.StructType = LINE_SCHEMA,
    max_files_per_trigger: int | None = None,
    glob: str | None = None,
) -> DataFrame:
    """Watch a landing folder and read each new file of lines once.

    The file source records processed files in the query checkpoint, so a
    restarted query picks up exactly the files it had not finished.  ``glob``
    restricts the folder to matching file names.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def read_table_stream(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One of the known tables under ``base`` as a stream of the files it consists of.

    A table may be a folder of part files or a single file.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(base, name))
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return read_line_stream(spark, table_path(base, name), schema=SCHEMAS[name])
    return read_line_stream(spark, base, schema=SCHEMAS[name], glob=f"{name}.parquet")


# Where a line of a text file stands, in the order of arrival.
_PLACE = ["file_modification_time", "file_path", "file_block_start"]


def _with_places(lines: DataFrame) -> DataFrame:
    return lines.select("value", *[F.col(f"_metadata.{n}").alias(n) for n in _PLACE])


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read plain text files, one record per line, as ``line_id, line``."""
    return number_lines(_with_places(spark.read.text(path)))


def number_lines(lines: DataFrame) -> DataFrame:
    """``line_id, line`` of text lines that carry their places; lines with an id of their own stay as they are.

    ``line_id`` counts lines from 0 by the files' time of change, then their
    paths, then the position in the file: the arrival order that the lateness
    rules need when lines carry no id of their own.  Lines are counted per
    file block first, so only one row for each block is put in order.
    """
    if "line_id" in lines.columns:
        return lines
    lines = lines.withColumn("seen", F.monotonically_increasing_id())
    blocks = lines.groupBy(*_PLACE).agg(F.min("seen").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy(*_PLACE).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    blocks = blocks.select(*_PLACE, "first", (before - F.col("n")).alias("before"))
    line_id = F.col("before") + F.col("seen") - F.col("first")
    return lines.join(blocks, _PLACE).select(line_id.alias("line_id"), F.col("value").alias("line"))


def text_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Watch a folder of plain text files; each new line arrives as ``value``, with its place.

    The windowed jobs number the lines of each micro-batch by their places.
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _with_places(reader.load(path))


def socket_line_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP text feed as ``value`` (Spark's socket source).

    The socket source keeps no offsets and cannot replay after a failure, so
    it suits demonstrations only; production feeds land in a folder
    (``text_line_stream``) or a topic (``sources.topics``).
    """
    return spark.readStream.format("socket").option("host", host).option("port", str(port)).load()
