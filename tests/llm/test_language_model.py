"""How the language model's counts are spread and what it makes of them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from eventide.llm import blocks, classifier, language_model


def test_bigrams_after_a_common_word_are_spread_over_shards():
    text = " ".join(f"the w{k}" for k in range(4000)).encode()
    keys = pa.array([{"key": 1, "held_out": False}])
    asked = language_model._questions(language_model._PAIRS, 4)(0, keys, np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    sizes = [len(language_model._opened(pa.py_buffer(data), 1)[0]) for *_, data in asked]
    assert len(sizes) == 16 and sum(sizes) == 8001 and max(sizes) < 700


def test_scores_do_not_depend_on_the_number_of_shards(documents, monkeypatch):
    def scores():
        rows = language_model.score_texts(documents, classifier.held_out("doc_id", 4, 0)).collect()
        return {r.doc_id: r.score for r in rows}

    whole = scores()
    monkeypatch.setattr(blocks, "_SHARD_BYTES", 1 << 13)
    assert scores() == pytest.approx(whole)
