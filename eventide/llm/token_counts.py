"""Exact statistics of document lengths in tokens, for every context limit.

The texts are encoded once and counted by length.  Everything else follows
from sums over the lengths from the top down: how many documents are at least
so long, which share of them that is, and how many tokens remain when each
document is cut to a given limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.encoding import encoder
from eventide.llm.tables import settle
from eventide.session import ship_package

_BLOCK = 4096


def token_lengths(texts: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """``n_tokens`` of each row's text; a null text has none."""
    ship_package(texts.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            lengths = [len(encode(text.as_py())) // 4 for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(lengths, pa.int64())], names=["n_tokens"])

    return texts.select(F.col(f"`{text}`").cast("string")).mapInArrow(count, "n_tokens bigint")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row for each length that occurs, with what holds at that context limit.

    ``n_docs`` documents are ``n_tokens`` long, ``docs_at_least`` are as long or
    longer, ``rank_share`` is the share of documents that are no longer (so the
    q-quantile is the smallest length with a share of at least q),
    ``tokens_up_to`` counts the tokens of documents no longer than it and
    ``truncated_tokens`` those left when every document is cut to it.  Null
    lengths are left out; an empty table gives no rows.

    Lengths are summed in blocks first, so no task sees more than one block
    and one row for each block.  The counts are read twice, so they are written
    to the checkpoint folder first: one row for each length.
    """
    counts = lengths.where("n_tokens is not null").groupBy("n_tokens").agg(F.count("*").alias("n_docs"))
    counts = settle(counts, "length-counts")
    counts = counts.withColumn("block", F.floor(F.col("n_tokens") / _BLOCK))
    weight = F.col("n_docs") * F.col("n_tokens")
    inside = Window.partitionBy("block").orderBy(F.desc("n_tokens"))
    above = Window.partitionBy(F.lit(0)).orderBy(F.desc("block"))
    blocks = counts.groupBy("block").agg(F.sum("n_docs").alias("docs"), F.sum(weight).alias("tokens"))
    blocks = blocks.select(
        "block",
        (F.sum("docs").over(above) - F.col("docs")).alias("docs_above"),
        (F.sum("tokens").over(above) - F.col("tokens")).alias("tokens_above"),
        F.sum("docs").over(Window.partitionBy(F.lit(0))).alias("all_docs"),
        F.sum("tokens").over(Window.partitionBy(F.lit(0))).alias("all_tokens"),
    )
    summed = counts.select(
        "*", F.sum("n_docs").over(inside).alias("docs_from"), F.sum(weight).over(inside).alias("tokens_from")
    ).join(blocks, "block")
    longer = F.col("docs_from") + F.col("docs_above") - F.col("n_docs")
    up_to = F.col("all_tokens") - F.col("tokens_from") - F.col("tokens_above") + weight
    return summed.select(
        "n_tokens",
        "n_docs",
        (longer + F.col("n_docs")).alias("docs_at_least"),
        ((F.col("all_docs") - longer) / F.col("all_docs")).alias("rank_share"),
        up_to.alias("tokens_up_to"),
        (up_to + longer * F.col("n_tokens")).alias("truncated_tokens"),
    )
