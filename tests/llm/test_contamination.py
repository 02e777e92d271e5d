"""Benchmark passages in a text so long that its words are hashed piece by piece."""

from __future__ import annotations

import random

import pyarrow as pa

from eventide.llm import contamination


def test_long_text_like_plain_search(monkeypatch):
    monkeypatch.setattr(contamination, "_INDEXED", 1 << 18)  # several indexes for one text
    rng = random.Random(6)
    letters = ["an", "be", "cé", "do", "ex"]
    items = {f"item {k}": [rng.choice(letters) for _ in range(rng.choice([3, 9, 13, 14, 40]))] for k in range(30)}
    words = [rng.choice([*letters, "unknown"]) for _ in range(1_300_000)]
    for at in range(0, len(words) - 50, 997):
        some = rng.choice(list(items.values()))
        words[at : at + len(some)] = some
    text = ", ".join(words)

    hit, found, patterns = bytearray(len(words)), set(), {}
    for name, item in items.items():
        size = min(len(item), 9)
        for k in range(len(item) - size + 1):
            patterns.setdefault(tuple(item[k : k + size]), set()).add(name)
    for size in {len(p) for p in patterns}:
        for at in range(len(words) - size + 1):
            names = patterns.get(tuple(words[at : at + size]))
            if names:
                found |= names
                hit[at : at + size] = b"\1" * size

    find = contamination._finder(contamination._phrases(list(items), pa.array([" ".join(w).upper().replace("É", "é") for w in items.values()]), 9))
    short, long, missing = find(pa.array(["an be", text, None]))
    assert (short["n_words"], long["n_words"], missing["n_words"]) == (2, len(words), 0)
    assert set(long["items"]) == found and len(long["items"]) == len(found) and not missing["spans"]
    covered = bytearray(len(words))
    data = text.encode()
    for s in long["spans"]:
        covered[s["first_word"] : s["end_word"]] = b"\1" * (s["end_word"] - s["first_word"])
        assert data[s["first_byte"] : s["end_byte"]].decode() == ", ".join(words[s["first_word"] : s["end_word"]])
    assert covered == hit
