"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns the next one's documents;
``run`` writes every stage's result to the shared checkpoint folder and reads
it again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import contamination, line_windows, near_copies, packing, quality_rules
from eventide.llm.encoding import tokenizer_file
from eventide.llm.jobs import DOCUMENT_END
from eventide.llm.tables import read, settle


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the voting quality rules accept."""
    return quality_rules.keep_good(docs)


def new_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without passages of three lines or more, or whole shorter texts, that came before.

    Documents of which nothing is left go.
    """
    cut = line_windows.drop_repeated_lines(docs).where(F.length(F.btrim("text", F.lit(" \t\n\x0b\x0c\r"))) > 0)
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.keep_first(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that no benchmark text makes up a twentieth of."""
    marked = contamination.mark_contamination(docs, read(spark, folder, "benchmark"))
    return marked.where(~F.col("contamination.contaminated")).drop("contamination")


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of up to 2048 tokens, a row for each piece of a document."""
    return packing.pack_texts(docs, tokenizer_file(), DOCUMENT_END)


STAGES = [
    ("quality rules", good_documents),
    ("repeated lines", new_lines),
    ("near copies", distinct_documents),
    ("benchmark passages", clean_documents),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` in ``folder``."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
