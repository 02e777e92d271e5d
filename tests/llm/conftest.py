"""Made-up documents with the odd rows that every operator has to bear."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id bigint, text string, n_words string, score string"


def invented_documents() -> list[tuple]:
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6))) for _ in range(300)]

    def text(n: int) -> str:
        return "".join(w + ("\n" if rng.random() < 0.08 else " ") for w in rng.choices(words, k=n)).strip()

    texts = [text(rng.randint(30, 200)) for _ in range(40)]
    shared = text(60)
    texts += [t + "\n" + shared for t in texts[:5]] + texts[5:9] + [texts[9]] * 8
    texts += [" ".join([*t.split(" ")[:-1], "changed"]) for t in texts[10:16]]
    texts += [None, "", " \n\t ", "One", "one two three", "x" * 3000, "a b " * 4000, text(9000), "ab  c \n\n  d ", "<|endoftext|> it's !'s"]
    return [(3 * k, t, "clash", None) for k, t in enumerate(texts)]


@pytest.fixture(scope="session")
def documents(spark):
    return spark.createDataFrame(invented_documents(), COLUMNS).repartition(3).cache()


@pytest.fixture(scope="session")
def texts() -> dict[int, str]:
    return {row[0]: row[1] or "" for row in invented_documents()}


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.fixture(scope="session")
def nulls(spark):
    """Rows without key or text, and one row twice."""
    return spark.createDataFrame([(None, None, None, None), (None, "one two", "", ""), (4, "a b c", "", ""), (4, "a b c", "", "")], COLUMNS)
