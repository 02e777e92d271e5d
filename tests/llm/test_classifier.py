"""What the classifier learns from."""

from __future__ import annotations

import numpy as np

from eventide.llm import classifier


def test_copies_take_no_places_in_the_sample(spark):
    # Made-up labels: texts full of symbols are bad.
    rng = np.random.default_rng(1)
    rows = [(" ".join(f"w{x}" + "$$" * (k % 2) for x in rng.integers(0, 500, 40)), 1 - k % 2) for k in range(60)]
    def model(copies: int) -> classifier.FactorisationMachine:
        all_ = [(k, *row) for k, row in enumerate(r for r in rows for _ in range(copies))]
        table = spark.createDataFrame(all_, "doc_id int, text string, label int")
        return classifier.fit(table.drop("label"), table.drop("text"), "doc_id", "label", most_rows=40)

    once, copied = model(1), model(30)
    assert np.array_equal(once.weights, copied.weights) and np.array_equal(once.factors, copied.factors)


def test_pairwise_terms_are_those_of_a_plain_sum():
    rng = np.random.default_rng(2)
    machine = classifier.FactorisationMachine(0.3, rng.normal(size=9), rng.normal(size=(9, 4)))
    texts = [([0, 3, 8], [1.0, 0.5, -2.0]), ([5], [1.5]), ([1, 2, 4, 7], [0.1, 0.2, 0.3, 0.4])]
    numbers, values = (np.concatenate([t[k] for t in texts]) for k in (0, 1))
    expected = []
    for number, value in texts:
        total = machine.bias + sum(machine.weights[i] * x for i, x in zip(number, value))
        for a in range(len(number)):
            for b in range(a):
                total += machine.factors[number[a]] @ machine.factors[number[b]] * value[a] * value[b]
        expected.append(total)
    assert np.allclose(machine.logits(numbers, values, np.array([0, 3, 4])), expected)
