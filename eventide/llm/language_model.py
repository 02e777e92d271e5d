"""Score texts with a bigram model, smoothed by interpolated modified Kneser-Ney.

The counts live in shards of sorted hash arrays (see ``blocks``), which count
the training texts' bigrams and answer how often each bigram of a block
occurs.  A second exchange does the same for words: how often each one occurs,
how many different words stand before it, and what follows it how often.

In bigrams a word is known by the first 32 bits of its hash.  Both halves are
mixed, so the bigrams after a common word are spread over all shards; what
each shard has counted after a word is summed where the words are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm import blocks as B
from eventide.llm.tables import settle
from eventide.llm.wordbytes import SPACED, distinct, hashed_words

_BEGIN, _END = np.uint64(0x1234567890ABCDEF), np.uint64(0xFEDCBA0987654321)
_PAIRS, _WORDS, _CONTEXT, _BEFORE = range(4)
_TOTALS = _ONCE, _TWICE, _THRICE, _FOUR_TIMES, _KINDS_OF_PAIRS, _TOKENS, _KINDS_OF_WORDS = range(10, 17)
_LOW = np.uint64(32)
_ADDED = 0.1
_MIX = 0x9E3779B97F4A7C15
_UNMIX = pow(_MIX, -1, 1 << 64)


def _tokens(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words and one end for each text, the hash before each, and text numbers."""
    hashes, owner = [], []
    for first, n, words, text in hashed_words(data, starts, SPACED):
        at = np.cumsum(np.bincount(text, minlength=n))
        hashes.append(np.insert(words, at, _END))
        owner.append(np.insert(text, at, np.arange(n)) + first)
    token, text = np.concatenate(hashes), np.concatenate(owner)
    before = np.concatenate([[_BEGIN], token[:-1]])
    before[1:][text[1:] != text[:-1]] = _BEGIN
    return token, before, text


def _mixed(keys: np.ndarray, factor: int = _MIX) -> np.ndarray:
    """Other numbers, one for each, whose leading bits depend on all bits; ``_UNMIX`` as the factor leads back."""
    keys = (keys ^ (keys >> _LOW)) * np.uint64(factor)
    return keys ^ (keys >> _LOW)


def _pairs(token: np.ndarray, before: np.ndarray) -> np.ndarray:
    return _mixed((before >> _LOW << _LOW) | (token >> _LOW))


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with their summed counts, of which each key can have several rows."""
    keys, counts = np.concatenate(keys), np.concatenate(counts, axis=-1)
    order = np.argsort(keys)
    keys, counts = keys[order], counts[..., order].astype(np.int64)
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    return keys[first], np.add.reduceat(counts, first, axis=-1) if len(first) else counts


def _packed(keys: np.ndarray, *numbers: np.ndarray) -> bytes:
    return B.squeeze(B.pack_hashes(keys) + b"".join(n.astype("<u4").tobytes() for n in numbers))


def _opened(data: pa.Buffer, numbers: int) -> tuple[np.ndarray, np.ndarray]:
    data = B.expand(data)
    n = data.size // (8 + 4 * numbers)
    return B.open_hashes(data, n), np.frombuffer(data, "<u4", n * numbers, 8 * n).reshape(numbers, n)


def _questions(kind: int, bits: int):
    """A block's distinct bigrams or words with their counts in its training texts."""

    def ask(block: int, keys: pa.Array, data: np.ndarray, starts: np.ndarray):
        token, before, text = _tokens(data, starts)
        trained = ~np.array(keys.field("held_out").to_pylist(), bool)
        asked = [_pairs(token, before)] if kind == _PAIRS else [token, np.array([_BEGIN])]
        names, counts = _summed(asked, [trained[text], np.zeros(1, bool)][: len(asked)])
        for shard, own in B.slices(names, bits):
            yield shard, block, kind, _packed(names[own], counts[own])

    return ask


def _count_pairs(bits: int):
    def count(shard: int, rows: list[tuple]):
        asked = [_opened(data, 1) for _, _, data in rows]
        keys, counts = _summed([k for k, _ in asked], [c[0] for _, c in asked])
        for (block, _, _), (own, _) in zip(rows, asked):
            yield shard, block, _PAIRS, B.squeeze(B.pack_numbers(counts[np.searchsorted(keys, own)]))
        keys, counts = keys[counts > 0], counts[counts > 0]
        pairs = _mixed(keys, _UNMIX)
        context, kinds = _summed([pairs >> _LOW << _LOW], [np.stack([counts, counts == 1, counts == 2, counts > 2])])
        for other, own in B.slices(context, bits):
            yield other, None, _CONTEXT, _packed(context[own], *kinds[:, own])
        word, before = np.unique(pairs << _LOW, return_counts=True)
        for other, own in B.slices(word, bits):
            yield other, None, _BEFORE, _packed(word[own], before[own])
        for times, kind in enumerate(_TOTALS[:4], 1):
            yield shard, None, kind, None, int((counts == times).sum())
        yield shard, None, _KINDS_OF_PAIRS, None, len(keys)

    return count


def _count_words(shard: int, rows: list[tuple]):
    asked = [(block, *_opened(data, 1)) for block, kind, data in rows if kind == _WORDS]
    known = [_opened(data, 4) for _, kind, data in rows if kind == _CONTEXT]
    before = [_opened(data, 1) for _, kind, data in rows if kind == _BEFORE]
    none = np.zeros(0, np.uint64)
    keys, counts = _summed([none, *(k for _, k, _ in asked)], [none, *(c[0] for _, _, c in asked)])
    word, kinds = _summed([none, *(k for k, _ in before)], [none, *(c[0] for _, c in before)])
    context, follow = _summed([none, *(k for k, _ in known)], [np.zeros((4, 0), np.int64), *(c for _, c in known)])

    def look(table: np.ndarray, values: np.ndarray, own: np.ndarray) -> np.ndarray:
        at = np.searchsorted(table, own).clip(0, max(0, len(table) - 1))
        return np.where(table[at] == own, values[..., at], 0) if len(table) else np.zeros((*values.shape[:-1], len(own)), np.int64)

    for block, own, _ in asked:
        short = own >> _LOW << _LOW
        reply = np.concatenate([look(keys, counts, own)[None], look(word, kinds, short)[None], look(context, follow, short)])
        yield shard, block, _WORDS, B.squeeze(B.pack_numbers(reply))
    yield shard, None, _TOKENS, None, int(counts.sum())
    yield shard, None, _KINDS_OF_WORDS, None, int((counts > 0).sum())


def _discounts(total: dict[int, int]) -> np.ndarray:
    """What is taken off a count of 0, 1, 2 and 3 or more."""
    n = [max(total.get(k, 0), 1) for k in _TOTALS[:4]]
    share = n[0] / (n[0] + 2 * n[1])
    return np.array([0.0] + [float(np.clip(k - (k + 1) * share * n[k] / n[k - 1], 0.1, k - 0.1)) for k in (1, 2, 3)])


def _scorer(total: dict[int, int]):
    discount = _discounts(total)
    n_tokens, n_words, n_pairs = (max(total.get(k, 0), 0) for k in (_TOKENS, _KINDS_OF_WORDS, _KINDS_OF_PAIRS))

    def score(block: int, keys: pa.Array, data: np.ndarray, starts: np.ndarray, replies: list[tuple]) -> pa.Table:
        token, before, text = _tokens(data, starts)
        pairs, words = distinct(_pairs(token, before)), distinct(np.append(token, _BEGIN))
        count = np.concatenate([B.open_numbers(B.expand(d)) for _, kind, d in replies if kind == _PAIRS])
        about = np.concatenate([B.open_numbers(B.expand(d)).reshape(6, -1) for _, kind, d in replies if kind == _WORDS], axis=1).astype(float)
        count = count[np.searchsorted(pairs, _pairs(token, before))]
        known, kinds_before = about[:2, np.searchsorted(words, token)]
        follow, once, twice, more = about[2:, np.searchsorted(words, before)]
        # A word alone: by how many different words stand before it, with a share for unknown words.
        alone = np.maximum(kinds_before - 0.75, 0) / max(n_pairs, 1)
        spare = 1 - max(n_pairs - 0.75 * n_words, 0) / max(n_pairs, 1)
        alone += spare / (n_words + 1)
        taken = discount[1] * once + discount[2] * twice + discount[3] * more
        after = np.maximum(count - discount[np.minimum(count, 3)], 0) + taken * alone
        chance = np.where(follow > 0, after / np.maximum(follow, 1), alone)
        base = np.log10((known + _ADDED) / (n_tokens + _ADDED * (n_words + 1)))
        n = len(keys)
        sums = [np.bincount(text, x, minlength=n) for x in (base, np.log10(chance))]
        whole = [np.bincount(text, minlength=n), np.bincount(text[known > 0], minlength=n), np.full(n, n_tokens)]
        columns = [keys.field("key"), keys.field("held_out"), *map(pa.array, (*whole, *sums))]
        return pa.Table.from_arrays(columns, names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return score


def score_texts(texts: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``score``, the log10 probability of each whole text, learned from the rows not ``held_out``.

    Words end at white space and are lower-cased in ASCII; each text has an end
    as its last token.  Beside the key (as ``doc_id``) stand ``held_out``,
    ``n_tokens``, ``n_known`` (tokens that the training texts have),
    ``train_tokens`` and ``base_score``, the same under word counts with a
    tenth added to each.  The perplexity is 10 to the power of
    -score / n_tokens.

    A null text is empty, so only its end is scored.  Where ``held_out`` is
    null the row is learned from.  Null and repeated keys get a row each.
    """
    held = F.coalesce(held_out, F.lit(False)).alias("held_out")
    rows = texts.select(F.struct(F.col(f"`{key}`").alias("key"), held).alias("key"), F.col(f"`{text}`").alias("text"))
    blocks = B.make_blocks(rows, "key", "text")
    bits = B.shard_bits(blocks)
    pairs = settle(B.answer(B.send(blocks, _questions(_PAIRS, bits)), _count_pairs(bits)), "bigram-counts")
    asked = B.send(blocks, _questions(_WORDS, bits)).union(pairs.where(F.col("kind").isin(_CONTEXT, _BEFORE)))
    words = settle(B.answer(asked, _count_words), "word-counts")
    total = B.totals(pairs.union(words))
    numbers = [T.StructField(n, T.LongType()) for n in ("n_tokens", "n_known", "train_tokens")]
    scores = [T.StructField(n, T.DoubleType()) for n in ("base_score", "score")]
    kind = rows.schema["key"].dataType
    schema = T.StructType([T.StructField("doc_id", kind["key"].dataType), T.StructField("held_out", T.BooleanType()), *numbers, *scores])
    return B.finish(blocks, pairs.where(F.col("kind") == _PAIRS).union(words.where(F.col("kind") == _WORDS)), _scorer(total), schema)
