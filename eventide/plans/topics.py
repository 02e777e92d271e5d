"""Topic relay: message records to plain text lines, and word totals over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import space_tokens, utf8_text
from eventide.plans.words import counts_of
from eventide.sources.tables import read_table

DEFAULT_TOPIC = "word-lines"


def topic_lines_of(records: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The records of one topic as text lines: topic, partition, offset, value.

    Keys, timestamps and other topics are ignored; the value is decoded from
    UTF-8 and nothing is split, trimmed or deduplicated.
    """
    return records.where(F.col("topic") == topic).select(
        "topic", "partition", "offset", utf8_text("value").alias("value")
    )


def topic_lines(spark: SparkSession, base: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Relay of one topic's records as plain text lines."""
    return topic_lines_of(read_table(spark, base, "topic_records"), topic)


def topic_tokens_of(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("value").isNotNull()).select(F.explode(space_tokens("value")).alias("word"))


def topic_word_counts(spark: SparkSession, base: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Word totals over the text lines of one topic (null values give no tokens)."""
    return counts_of(topic_tokens_of(topic_lines(spark, base, topic)))
