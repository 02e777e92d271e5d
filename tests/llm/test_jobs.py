"""The ready-made queries and the pipeline over a folder of made-up tables, against plain versions."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from eventide.llm import jobs

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def items(texts) -> dict[str, str]:
    long = [t for t in texts.values() if 40 < len(t.split()) < 300]
    return {"b": " ".join(long[0].split()[3:30]), "a": " ".join(long[7].split()[:14]) + " unseen words follow", "short": "one two", "none": "?"}


@pytest.fixture(scope="module")
def folder(spark, documents, texts, items, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("tables"))
    documents.withColumn("kept_key", F.lit("clash")).withColumn("n_chars", F.char_length("text")).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(list(items.items()), "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    labels = [(k, int("changed" not in t), 0) for k, t in texts.items() if k % 2]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def rows_of(found, *columns: str) -> dict:
    rows = found.collect()
    assert len({r["doc_id"] for r in rows}) == len(rows)
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in rows}


def test_repeated_strings(spark, folder, texts):
    seen, expected = set(), {}
    for key, text in sorted(texts.items()):
        data = text.encode()
        own = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = bytearray(len(data))
        for k, string in enumerate(own):
            if string in seen:
                gone[k : k + 50] = b"\1" * 50
        seen.update(own)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        expected[key] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest())
    assert rows_of(jobs.documents_without_repeated_strings(spark, folder), "n_bytes", "n_removed", "n_spans", "kept_sha256") == expected


def test_benchmark_passages(spark, folder, texts, items):
    words = {name: TERM.findall(lower(t)) for name, t in items.items()}
    expected = {}
    for key, text in texts.items():
        own, found, hit = TERM.findall(lower(text)), set(), set()
        for name, phrase in words.items():
            size = min(13, len(phrase))
            windows = {tuple(phrase[k : k + size]) for k in range(len(phrase) - size + 1)} if size else set()
            for k in range(len(own) - size + 1):
                if tuple(own[k : k + size]) in windows:
                    found.add(name)
                    hit |= set(range(k, k + size))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        expected[key] = (len(own), len(hit), len(found), digest, 0 < len(hit) and 20 * len(hit) >= len(own))
    columns = ("n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert rows_of(jobs.contaminated_documents(spark, folder), *columns) == expected


def test_rule_statistics(spark, folder, texts):
    expected = {}
    for key, text in texts.items():
        words = SPACED.findall(text)
        lines = [line for line in text.split("\n") if SPACED.search(line)]
        runs = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        repeated = {j for k in range(len(words) - 7) if runs[tuple(words[k : k + 8])] > 1 for j in range(k, k + 8)}
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        expected[key] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)
    found = jobs.document_rules(spark, folder)
    assert rows_of(found, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == expected
    assert found.where("kept and base_failed").count() == 0 < found.where("kept").count()


def test_shards(spark, folder, texts):
    found = rows_of(jobs.document_shards(spark, folder), "size", "text_crc32", "shard", "slot")
    assert {k: v[:2] for k, v in found.items()} == {k: (len(t.encode()) + 1, zlib.crc32(t.encode())) for k, t in texts.items()}
    shards = {s: sorted(v[3] for v in found.values() if v[2] == s) for s in range(8)}
    assert all(slots == list(range(len(slots))) for slots in shards.values())
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1


def test_quality_scores(spark, folder, texts):
    found = rows_of(jobs.document_quality(spark, folder), "held_out", "score", "predicted")
    assert {k: v[0] for k, v in found.items()} == {k: zlib.crc32(str(k).encode()) % 3 == 1 for k in texts}
    assert all(0 <= score <= 1 and predicted == (score >= 0.5) for _, score, predicted in found.values())


def test_pipeline(spark, folder, texts):
    docs, columns = spark.read.parquet(f"{folder}/documents.parquet"), None
    for name, stage in corpus_pipeline.STAGES:
        before = docs.count()
        columns, docs = docs.columns, stage(spark, docs, folder)
        if name != "packing":
            assert docs.columns == columns and 0 < docs.count() <= before
        if name == "repeated lines":
            assert docs.where("trim(text) = ''").count() == 0
    whole = docs.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("of"))
    assert whole.count() == before and whole.where("n != of").count() == 0
    empty = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        empty = stage(spark, empty, folder)
        assert empty.count() == 0
