"""Ready-made queries over a folder of tables.

Each takes (spark, folder), applies one operator with its production
parameters to the whole table and returns a row for each document, or what
the operator's own docstring says.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import (
    classifier,
    contamination,
    language_model,
    line_windows,
    near_copies,
    packing,
    quality_rules,
    ranked_search,
    repeated_strings,
    sharding,
    token_counts,
    url_rules,
)
from eventide.llm.encoding import tokenizer_file
from eventide.llm.tables import read, settle

DOCUMENT_END = 1
# What to do with pages of a host and its subdomains whose path starts so.
STATED_URL_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of up to 2048 tokens, a row for each piece."""
    documents = read(spark, folder, "documents")
    return packing.pack_texts(documents, tokenizer_file(), DOCUMENT_END, with_ids=False)


def document_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals, quantiles and truncated totals of the documents for every context limit."""
    return token_counts.length_histogram(token_counts.token_lengths(read(spark, folder, "documents"), tokenizer_file()))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which of its items."""
    documents, benchmark = read(spark, folder, "documents"), read(spark, folder, "benchmark")
    found = contamination.mark_contamination(documents, benchmark, keep=["doc_id"])
    return found.select(
        "doc_id",
        "contamination.n_words",
        "contamination.n_hit",
        F.size("contamination.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("contamination.items", ","), 256).alias("items_sha256"),
        "contamination.contaminated",
    )


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_copies.near_copies(read(spark, folder, "documents"), words=4)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for each document, learned from two thirds of the labelled ones."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    held_out = classifier.held_out("doc_id", 3, 1)
    labels = read(spark, folder, "labels").where(~held_out).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    model = classifier.fit(documents, labels, "doc_id", "quality")
    scored = classifier.score(documents, model, keep=["doc_id"])
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality statistics of each document and whether the voting rules keep it."""
    measured = quality_rules.with_metrics(read(spark, folder, "documents").select("doc_id", "text")).drop("text")
    measured = settle(measured, "text-metrics")
    model = quality_rules.fit_votes(measured)
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return measured.select(
        "doc_id",
        *[f"quality_metrics.{c}" for c in columns],
        quality_rules.base_failed().alias("base_failed"),
        quality_rules.accepted(model).alias("kept"),
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without passages of three lines or more that came before."""
    marked = line_windows.mark_repeated_lines(read(spark, folder, "documents").select("doc_id", "text"))
    return marked.select(
        "doc_id",
        F.size("repeated_lines").cast("bigint").alias("n_removed_lines"),
        line_windows.without_lines(F.col("text"), F.col("repeated_lines")).alias("text"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards whose row counts differ by one at most."""
    dealt = sharding.deal_into_shards(read(spark, folder, "documents"), 8)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a model of nine tenths of them."""
    return language_model.score_texts(read(spark, folder, "documents"), classifier.held_out("doc_id", 10, 0))


def documents_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 50 bytes that an earlier one has."""
    cut = repeated_strings.remove_repeated_strings(read(spark, folder, "documents"))
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that match each benchmark item best, among all of them."""
    index = ranked_search.build_index(read(spark, folder, "documents"))
    found = ranked_search.search(index, read(spark, folder, "benchmark"), "item_id", n=50)
    return found.select(F.col("query").alias("item_id"), "rank", F.col("document").alias("doc_id"), "score")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to block by their urls.

    The number that ends a page's path is that of the document taken from it.
    Rules are learned from the urls of labelled documents: those of low
    quality or toxic ones are to be blocked.
    """
    pages = read(spark, folder, "pages").select("page_id", "url")
    document = F.regexp_extract(url_rules.path_of(F.col("url")), r"([0-9]{1,18})(?:\.[A-Za-z]+)?/?$", 1).try_cast("bigint")
    labels = read(spark, folder, "labels").groupBy("doc_id").agg((F.min("quality") == 0).alias("poor"), (F.max("toxic") == 1).alias("toxic"))
    labelled = pages.select("url", document.alias("doc_id")).join(labels, "doc_id").select("url", (F.col("poor") | F.col("toxic")).alias("blocked"))
    judged = url_rules.judge_urls(pages, url_rules.learn_rules(labelled, "url", "blocked"), STATED_URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "learned_rule")
