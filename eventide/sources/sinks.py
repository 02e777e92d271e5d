"""Labelled result sinks for batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def write_table(df: DataFrame, path: str, mode: str = "append", partition_by: list[str] | None = None) -> None:
    """Write a job's result as a Parquet table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def stream_to_table(
    df: DataFrame,
    path: str,
    checkpoint: str,
    label: str,
    mode: str = "append",
    partition_by: list[str] | None = None,
    **trigger,
) -> StreamingQuery:
    """Run a streaming result into a Parquet table under a query name.

    The file sink records committed batches in its own log, so each
    micro-batch lands exactly once; append mode only.
    """
    writer = df.writeStream.queryName(label).format("parquet").outputMode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return (
        writer.option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "5 seconds"}))
        .start()
    )


def stream_to_console(df: DataFrame, label: str, mode: str = "append", rows: int = 20) -> StreamingQuery:
    """Print each micro-batch of a streaming result, for inspection."""
    return (
        df.writeStream.queryName(label)
        .format("console")
        .outputMode(mode)
        .option("numRows", str(rows))
        .option("truncate", "false")
        .start()
    )
