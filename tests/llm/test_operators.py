"""Each operator against a plain version, on the same made-up documents."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import (
    classifier,
    contamination,
    language_model,
    line_windows,
    near_copies,
    packing,
    quality_rules,
    repeated_strings,
    sharding,
    token_counts,
)
from eventide.llm.encoding import tokenizer_file

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def words(text: str) -> list[bytes]:
    return WORD.findall(text.encode().lower())


@pytest.fixture(scope="module")
def ids(texts) -> dict[int, list[int]]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return {k: tokenizer.encode(t, add_special_tokens=False).ids for k, t in texts.items()}


def test_packed_pieces_give_every_text_back(documents, ids):
    limits = packing.Limits(tokens=256, segments=3, loss_tokens=200)
    rows = packing.pack_texts(documents, tokenizer_file(), 1, limits).collect()
    found, sequences = defaultdict(dict), defaultdict(list)
    for r in rows:
        found[r.doc_id][r.start] = r.input_ids
        sequences[r.sequence_id].append(r)
        assert zlib.crc32(np.array(r.input_ids, "<u4").tobytes()) == r.ids_crc32
    assert {k: [i for s in sorted(v) for i in v[s]] for k, v in found.items()} == {k: [*v, 1] for k, v in ids.items()}
    for pieces in sequences.values():
        length = sum(p.length for p in pieces)
        assert length == 256 or length & (length - 1) == 0
        assert len(pieces) <= 3 and sum(p.loss_tokens for p in pieces) <= 200
        assert [p.offset for p in pieces] == [sum(q.length for q in pieces[:k]) for k in range(len(pieces))]


def test_prompts_bear_no_loss(spark):
    chat = spark.createDataFrame([(1, "What is it?", "A cat."), (2, None, "Yes.")], "doc_id int, q string, a string")  # made up
    rows = packing.pack_texts(chat, tokenizer_file(), 1, text="a", prompt="q").groupBy("doc_id").agg(F.sum("loss_tokens"), F.max("doc_tokens"))
    got = {r[0]: r[1:] for r in rows.collect()}
    assert got[2][0] == got[2][1] and 0 < got[1][0] < got[1][1]


def test_length_histogram(documents, ids):
    lengths = [len(v) for v in ids.values()]
    rows = token_counts.length_histogram(token_counts.token_lengths(documents, tokenizer_file())).collect()
    assert {r.n_tokens: r.n_docs for r in rows} == Counter(lengths)
    for r in rows:
        assert r.docs_at_least == sum(n >= r.n_tokens for n in lengths)
        assert r.tokens_up_to == sum(n for n in lengths if n <= r.n_tokens)
        assert r.truncated_tokens == sum(min(n, r.n_tokens) for n in lengths)
        assert r.rank_share == pytest.approx(sum(n <= r.n_tokens for n in lengths) / len(lengths))


def test_repeated_strings(documents, texts):
    got = {r.doc_id: bytes(r.kept) for r in repeated_strings.remove_repeated_strings(documents).collect()}
    seen, expected = set(), {}
    for key in sorted(texts):
        data = texts[key].encode()
        own = {data[k : k + 50]: None for k in range(len(data) - 49)}
        gone = {p for k in range(len(data) - 49) if data[k : k + 50] in seen for p in range(k, k + 50)}
        seen |= own.keys()
        expected[key] = bytes(b for p, b in enumerate(data) if p not in gone)
    assert got == expected


def near_copy_rows(texts: dict[int, str]) -> dict[int, tuple]:
    """Set size, smallest reachable key and verdict of each text, from all pairs."""
    sets = {}
    for key, text in texts.items():
        w = words(text)
        sets[key] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    links = [(a, b) for a in texts for b in texts if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    smallest, before = {k: k for k in texts}, None
    while smallest != before:
        before = dict(smallest)
        for a, b in links:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    return {k: (len(sets[k]), smallest[k], smallest[k] == k) for k in texts}


def test_near_copies(documents, texts):
    rows = near_copies.near_copies(documents).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == near_copy_rows(texts)


@pytest.mark.parametrize("part_size", [3000, 1 << 21])
def test_copies_on_both_sides_of_the_threshold(spark, part_size):
    """Made-up copies of one text with up to eight changed words, so that many pairs just miss the threshold."""
    rng = np.random.default_rng(11)
    text = [f"w{k}" for k in range(150)]
    texts = {}
    for key in range(160):
        changed = list(text)
        for place in rng.integers(0, 150, rng.integers(0, 9)):
            changed[place] = f"c{key}x{place}"
        texts[key] = " ".join(changed)
    documents = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    rows = near_copies.near_copies(documents, part_size=part_size).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == near_copy_rows(texts)


def test_estimate_follows_the_true_similarity():
    rng = np.random.default_rng(5)
    for share in (0.3, 0.8, 0.95):
        both = rng.integers(0, 2**63, 2000).astype(np.uint64)
        n = int(2000 * share)
        one, two = both[: n + (2000 - n) // 2], np.concatenate([both[:n], both[n + (2000 - n) // 2 :]])
        a, b = (near_copies.registers(x, np.zeros(len(x), np.int64), 1) for x in (one, two))
        assert near_copies.estimate(a, b, *(near_copies.level_shares(np.array([len(x)])) for x in (one, two)))[0] == pytest.approx(share, abs=0.15)


def test_quality_metrics_and_verdicts(spark, documents, texts):
    rows = {r.doc_id: r.quality_metrics for r in quality_rules.with_metrics(documents).collect()}
    for key, text in texts.items():
        w = re.findall("[^\x20\x09-\x0d]+", text)
        runs = [tuple(w[k : k + 8]) for k in range(len(w) - 7)]
        count = Counter(runs)
        repeated = {p for k, run in enumerate(runs) if count[run] > 1 for p in range(k, k + 8)}
        lines = [x for x in text.split("\n") if x.strip("\x20\x09\x0b\x0c\r")]
        m = rows[key]
        assert (m.n_words, m.word_chars, m.n_repeat_words, m.n_dup_lines) == (len(w), sum(map(len, w)), len(repeated), len(lines) - len(set(lines)))
    # Made-up prose and text spoilt by symbols or capitals.
    prose = [(k, " ".join(f"word{(k * 7 + j * j) % 997} and" for j in range(60)), None, None) for k in range(60)]
    spoilt = [(100, prose[0][1].replace(" ", "### "), None, None), (101, prose[1][1].upper(), None, None)]
    kept = quality_rules.keep_good(spark.createDataFrame(prose + spoilt, documents.schema))
    assert kept.columns == documents.columns and {r.doc_id for r in kept.collect()} == set(range(60))


def test_language_model(documents, texts):
    held = classifier.held_out("doc_id", 4, 0)
    rows = {r.doc_id: r for r in language_model.score_texts(documents, held).collect()}
    tokens = {k: [*words(t), None] for k, t in texts.items()}
    trained = Counter(w for k, ws in tokens.items() if zlib.crc32(str(k).encode()) % 4 for w in ws)
    total, known = sum(trained.values()), len(trained)
    for key, ws in tokens.items():
        r = rows[key]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ws), sum(w in trained for w in ws), total)
        assert r.base_score == pytest.approx(sum(np.log10((trained[w] + 0.1) / (total + 0.1 * (known + 1))) for w in ws))
        assert r.score < 0
    learned = [r for r in rows.values() if not r.held_out]
    assert sum(r.score for r in learned) > sum(r.base_score for r in learned)


def test_classifier_on_texts_it_has_not_seen(spark, documents):
    # Made-up labels: texts full of symbols are bad.
    rng = np.random.default_rng(1)
    rows = [(k, " ".join(f"w{x}" + "$$" * (k % 2) for x in rng.integers(0, 500, 80)), 1 - k % 2) for k in range(300)]
    table = spark.createDataFrame(rows, "doc_id int, text string, label int")
    model = classifier.fit(table.where("doc_id < 200"), table, "doc_id", "label")
    scored = classifier.score(table.where("doc_id >= 200"), model).collect()
    assert sum((r.score >= 0.5) == bool(r.label) for r in scored) >= 98
    assert all(0 <= r.score <= 1 for r in classifier.score(documents, model).collect())


def test_contamination(spark, documents, texts):
    w = texts[0].split()
    items = [(1, " ".join(w[2:30])), (2, "ONE two, three"), (3, None), (4, "never seen anywhere in here at all"), (5, " ".join(w[10:24]))]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    alphanumeric = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for item, text in items:
        own = alphanumeric.findall((text or "").encode().lower())
        size = min(13, len(own))
        for k in range(len(own) - size + 1 if own else 0):
            windows[tuple(own[k : k + size])].add(str(item))
    for r in contamination.mark_contamination(documents, benchmark).collect():
        own, hit, found = alphanumeric.findall(texts[r.doc_id].encode().lower()), set(), set()
        for window, by in windows.items():
            for k in range(len(own) - len(window) + 1):
                if tuple(own[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= by
        c = r.contamination
        assert (c.n_words, c.n_hit, c.items, c.contaminated) == (len(own), len(hit), sorted(found), 0 < len(own) <= 20 * len(hit))
        assert sum(s.end_word - s.first_word for s in c.spans) == len(hit)


def test_repeated_lines(documents, texts):
    got = {r.doc_id: r.text for r in line_windows.drop_repeated_lines(documents).collect()}
    first = {}
    for key in sorted(texts):
        lines, gone = texts[key].split("\n"), set()
        for k in range(max(1, len(lines) - 2)):
            window = tuple(lines[k : k + 3])
            if "".join(window).strip() and first.setdefault(window, (key, k)) != (key, k):
                gone |= {*range(k, k + len(window))}
        assert (got[key] or "") == "\n".join(x for k, x in enumerate(lines) if k not in gone)


def test_short_texts_are_windows_of_their_own(spark):
    rows = ["one", "one", "one\ntwo", "one\ntwo", "one\ntwo\n", "one\ntwo\n", " ", " ", "two\none", "one\ntwo\n\nfour"]
    marked = line_windows.mark_repeated_lines(spark.createDataFrame(list(enumerate(rows)), "doc_id int, text string"))
    gone = {r.doc_id: r.repeated_lines for r in marked.collect() if r.repeated_lines}
    assert gone == {1: [0], 3: [0, 1], 5: [0, 1, 2], 9: [0, 1, 2]}


def test_shards_are_even_and_keep_equal_texts_together(documents, texts):
    rows = sharding.deal_into_shards(documents, 4).collect()
    slots, groups = defaultdict(list), defaultdict(set)
    for r in rows:
        assert (r.size, r.text_crc32) == (len(texts[r.doc_id].encode()) + 1, zlib.crc32(texts[r.doc_id].encode()))
        slots[r.shard].append(r.slot)
        groups[texts[r.doc_id]].add(r.shard)
    assert len(rows) == len(texts) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(s) for s in slots.values()]
    assert max(sizes) - min(sizes) <= 1 and all(len(g) == 1 for g in groups.values())


def _operators(benchmark):
    return {
        "packing": lambda d: packing.pack_texts(d, tokenizer_file(), 1).where("start = 0"),
        "lengths": lambda d: token_counts.length_histogram(token_counts.token_lengths(d, tokenizer_file())),
        "strings": repeated_strings.remove_repeated_strings,
        "copies": near_copies.near_copies,
        "distinct": near_copies.keep_first,
        "rules": quality_rules.keep_good,
        "model": lambda d: language_model.score_texts(d, classifier.held_out("doc_id", 4, 0)),
        "classifier": lambda d: classifier.score(d, classifier.fit(d, d.withColumn("label", F.lit(1)), "doc_id", "label")),
        "contamination": lambda d: contamination.mark_contamination(d, benchmark),
        "lines": line_windows.drop_repeated_lines,
        "shards": lambda d: sharding.deal_into_shards(d, 4),
    }


@pytest.mark.parametrize("name", list(_operators(None)))
def test_empty_tables_nulls_and_repeated_rows(spark, nothing, nulls, name):
    operator = _operators(spark.createDataFrame([(None, "one two")], "item_id int, text string"))[name]
    assert operator(nothing).count() == 0
    rows = {"lengths": 3, "rules": 0}.get(name, 4)
    assert operator(nulls).count() == rows
