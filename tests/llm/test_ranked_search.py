"""Ranked search against a plain score of every document."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from eventide.llm import ranked_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms_of(text: str | None) -> Counter:
    return Counter(TERM.findall((text or "").translate(LOWER)))


def plain_ranking(texts: dict, queries: dict, n: int) -> set[tuple]:
    counts = {key: terms_of(text) for key, text in texts.items()}
    lengths = {key: c.total() for key, c in counts.items()}
    documents, words = sum(x > 0 for x in lengths.values()), sum(lengths.values())
    having = Counter(term for c in counts.values() for term in c)
    found = set()
    for query, text in queries.items():
        weights = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * having[t] + 1))) for t in terms_of(text) if having[t]}
        scores = []
        for key, c in counts.items():
            norm = 50 + 50 * lengths[key] * documents // words
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 20 * norm)) for t, w in weights.items() if t in c)
            if score > 0:
                scores.append((-score, key))
        found |= {(query, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:n], 1)}
    return found


@pytest.mark.parametrize("shard_words, n", [(3_000_000, 5), (2000, 5), (2000, 50)])
def test_best_documents_are_those_of_a_plain_search(spark, documents, texts, monkeypatch, shard_words, n):
    monkeypatch.setattr(ranked_search, "SHARD_WORDS", shard_words)
    queries = {f"q{k}": texts[3 * k] for k in range(0, 60, 4)} | {"long": texts[3 * 61], "none": "?!", "null": None, "rare": "One x" + "x" * 2999}
    table = spark.createDataFrame(list(queries.items()), "item string, text string")
    found = ranked_search.search(ranked_search.build_index(documents), table, "item", n=n)
    assert found.columns == ["query", "rank", "document", "score"]
    assert {tuple(row) for row in found.collect()} == plain_ranking(texts, queries, n)


def test_frequent_terms_and_far_apart_documents(spark):
    texts = {k: "the " * (300 * (k % 7 == 0)) + ("rare " if k % 400 == 3 else "") + f"w{k % 90}" for k in range(3000)}
    documents = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").coalesce(1)
    queries = {1: "the rare w5", 2: "THE", 3: "w1 w2 w3 rare"}
    found = ranked_search.search(ranked_search.build_index(documents), spark.createDataFrame(list(queries.items()), "q int, text string"), "q", n=20)
    assert {tuple(row) for row in found.collect()} == plain_ranking(texts, queries, 20)


def test_empty_tables_nulls_and_repeated_queries(spark, nothing, nulls, documents):
    one = spark.createDataFrame([("q", "one"), ("q", "two"), (None, "b")], "doc_id string, text string")
    assert ranked_search.search(ranked_search.build_index(nothing), one, "doc_id").count() == 0
    assert ranked_search.search(ranked_search.build_index(documents), nothing, "doc_id").count() == 0
    found = ranked_search.search(ranked_search.build_index(nulls), one, "doc_id").collect()
    assert [(r["query"], r["rank"], r["document"]) for r in found if r["query"]] == [("q", 1, None)]
    assert [(r["rank"], r["document"]) for r in found if not r["query"]] == [(1, 4), (2, 4)]


def test_a_text_of_several_megabytes_is_hashed_in_pieces_of_whole_words(spark):
    texts = {1: "some words " * 300_000 + "needle", 2: "needle and thread"}
    documents = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    found = ranked_search.search(ranked_search.build_index(documents), spark.createDataFrame([("q", "needle thread words")], "q string, text string"), "q")
    assert {tuple(row) for row in found.collect()} == plain_ranking(texts, {"q": "needle thread words"}, 50)
