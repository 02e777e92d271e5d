"""Word-count jobs over free-text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.text import space_tokens
from eventide.operators.ranking import global_top_n
from eventide.sources.tables import read_table

# Lines per block for running counts: a block's occurrences of one word are
# numbered in one task, earlier blocks contribute a single offset.
RUNNING_COUNT_BLOCK = 1 << 20


def tokens_of(lines: DataFrame, id_col: str = "line_id", text_col: str = "value") -> DataFrame:
    """One row per token: line id, 0-based position among the line's tokens, word."""
    return lines.select(id_col, F.posexplode(space_tokens(text_col)).alias("pos", "word")).select(
        F.col(id_col).alias("line_id"), F.col("pos").cast("int"), "word"
    )


def counts_of(tokens: DataFrame) -> DataFrame:
    """Occurrences per distinct token.  Partial counts combine map-side, so a
    very frequent token never sends all its occurrences through one shuffle."""
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def tokenize_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every text line split into its space-separated tokens with their positions."""
    return tokens_of(read_table(spark, base, "text_lines"))


def word_counts(spark: SparkSession, base: str) -> DataFrame:
    """Total count of every token over all text lines, the empty token included."""
    return counts_of(tokenize_lines(spark, base))


def top_words(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """The ``n`` most frequent tokens, ties by word in code-point order."""
    ranked = global_top_n(word_counts(spark, base), [F.col("cnt").desc(), F.col("word").asc()], n)
    return ranked.select(F.col("rank").cast("int"), "word", "cnt")


def running_counts_of(tokens: DataFrame, block_lines: int = RUNNING_COUNT_BLOCK) -> DataFrame:
    """For each occurrence, how many times its word has occurred so far in
    (line_id, pos) order.

    A frequent word is not numbered in one task: occurrences are grouped by
    (word, block of lines), numbered within the block, and shifted by the
    word's count in all earlier blocks.  Those per-block counts are small
    (one row per word and block), so their running sum per word is cheap.
    """
    blocked = tokens.withColumn("_block", F.floor(F.col("line_id") / F.lit(block_lines)).cast("bigint"))
    # Per-block counts combine map-side before their shuffle.
    per_block = blocked.groupBy("word", "_block").agg(F.count(F.lit(1)).alias("_n"))
    earlier = per_block.select(
        "word",
        "_block",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy("word").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    within = Window.partitionBy("word", "_block").orderBy("line_id", "pos")
    numbered = blocked.withColumn("_k", F.row_number().over(within))
    return numbered.join(earlier, ["word", "_block"]).select(
        "line_id", "pos", "word", (F.col("_offset") + F.col("_k")).cast("bigint").alias("running_cnt")
    )


def word_running_counts(spark: SparkSession, base: str, block_lines: int = RUNNING_COUNT_BLOCK) -> DataFrame:
    """Running count of each token occurrence in line order."""
    return running_counts_of(tokenize_lines(spark, base), block_lines)
