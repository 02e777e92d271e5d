"""Near words and forms against a comparison of every pair."""

from __future__ import annotations

import random

import pytest

from eventide.llm.spelling_variants import near_words, spelling_variants


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if a == b or len(a) - len(b) > 1:
        return False
    same = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    return a[same + 1 :] == b[same + (len(a) == len(b)) :]


@pytest.fixture(scope="module")
def counts() -> dict[str, int]:
    rng = random.Random(5)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 7))) for _ in range(400)}
    return {word: rng.choice([2, 3, 5, 40, 700]) for word in sorted(words)}


@pytest.mark.parametrize("most", [4, 60, 100_000])
def test_near_words_are_those_of_a_comparison_of_all_pairs(spark, counts, most):
    found = near_words(spark.createDataFrame(list(counts.items()), "word string, n bigint"), most).collect()
    expected = set()
    for word, n in counts.items():
        near = sorted((-counts[other], other) for other in counts if one_edit_apart(word, other))
        expected.add((word, n, len(near), near[0][1] if near else None, -near[0][0] if near else None))
    assert len(found) == len(counts) and {tuple(row) for row in found} == expected


def test_forms_and_roots(spark):
    occurrences = {"letters": 1000, "leters": 40, "leers": 2, "lettres": 5, "once": 1, "ab": 9, None: 7}
    rows = [(word, "clash") for word, n in occurrences.items() for _ in range(n)]
    words = spark.createDataFrame(rows, "word string, root string")
    found = {r["word"]: tuple(r)[1:] for r in spelling_variants(words, min_length=4).collect()}
    assert found == {
        "letters": (None, "letters", 1000, 1, None),
        "leters": ("letters", "letters", 40, 2, 1000),
        "leers": ("leters", "letters", 2, 1, 40),
        "lettres": (None, "lettres", 5, 0, None),
    }
    assert spelling_variants(words.limit(0)).count() == 0
    with pytest.raises(ValueError):
        spelling_variants(words, times=1)
