"""A text quality classifier: a factorisation machine over words and structure.

A text's features are its hashed words and bands of structure statistics
(shares of capitals, digits, symbols, line breaks and repeated words, sizes of
the text and its words).  Besides a weight each feature has a short vector,
and each pair of features adds the product of their vectors; with the
sum-of-squares identity that takes time linear in the features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm.tables import settle
from eventide.llm.textcolumn import add_from_text
from eventide.llm.wordbytes import LOWER, SPACED, parts, text_bytes, word_hashes, word_spans

WORDS = 1 << 14  # numbers for hashed words; the bands of statistics follow
_BANDS = 32
_KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#$%&*<>|{}[]\\^~", b"!?", b".,;:", b"\n", b" \t\r")
_FACTORS = 8

_FEATURES = T.StructType([T.StructField("number", T.ArrayType(T.IntegerType())), T.StructField("value", T.ArrayType(T.FloatType()))])


@dataclass(frozen=True)
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, number: np.ndarray, value: np.ndarray, first: np.ndarray) -> np.ndarray:
        """For texts whose features begin at ``first``; every text has some."""
        scaled = self.factors[number] * value[:, None]
        total, squares = np.add.reduceat(scaled, first), np.add.reduceat(scaled**2, first)
        return self.bias + np.add.reduceat(self.weights[number] * value, first) + 0.5 * (total**2 - squares).sum(axis=1)


def _features(column: pa.Array):
    """Feature numbers, values and first places of the texts, some at a time."""
    data, starts = text_bytes(column)
    for _, some, own in parts(data, starts):
        n, size = len(own) - 1, np.maximum(np.diff(own), 1)
        begin, end, text = word_spans(some, own, SPACED)
        hashed = (word_hashes(LOWER[some], begin, end) >> np.uint64(40)).astype(np.int64) % WORDS
        spot, count = np.unique(text * WORDS + hashed, return_counts=True)
        owner, words = spot // WORDS, np.maximum(np.bincount(text, minlength=n), 1)
        value = np.sqrt(count)
        value /= np.sqrt(words)[owner]
        shares = []
        for kind in _KINDS:
            table = np.zeros(256, bool)
            table[list(kind)] = True
            seen = np.concatenate([[0], np.cumsum(table[some])])
            shares.append((seen[own[1:]] - seen[own[:-1]]) / size)
        shares.append(np.bincount(owner, minlength=n) / words)
        shares.append(np.bincount(owner, count**2, minlength=n) / words**2)
        bands = [np.sqrt(s) * (_BANDS - 1) for s in shares] + [2 * np.log2(words), 2 * size / words]
        bands = np.stack(bands, axis=1).astype(np.int64).clip(0, _BANDS - 1)
        bands += WORDS + np.arange(bands.shape[1]) * _BANDS
        number = np.concatenate([spot % WORDS, bands.ravel()])
        value = np.concatenate([value, np.full(bands.size, 0.5)])
        owner = np.concatenate([owner, np.repeat(np.arange(n), bands.shape[1])])
        order = np.argsort(owner, kind="stable")
        yield number[order], value[order].astype(np.float32), np.searchsorted(owner[order], np.arange(n))


_SIZE = WORDS + _BANDS * (len(_KINDS) + 4)


def _feature_lists(column: pa.Array) -> list[dict]:
    out = []
    for number, value, first in _features(column):
        for a, b in zip(first, [*first[1:], len(number)]):
            out.append({"number": number[a:b].astype(np.int32), "value": value[a:b]})
    return out


def fit(
    texts: DataFrame, labels: DataFrame, key: str, label: str, text: str = "text", most_rows: int = 6000, passes: int = 12
) -> FactorisationMachine:
    """Learn from the texts that have a row in ``labels``, at most ``most_rows`` of them, chosen by a hash of the text.

    Rows that agree in text and label count once, so copies take no places.
    Rows with a null key or label are left out.  Without any row the model
    gives one half for every text.  The rows' features are few and go to the driver.
    """
    given = labels.select(F.col(f"`{key}`").alias("key"), F.col(f"`{label}`").cast("double").alias("label")).where("label is not null")
    rows = texts.select(F.col(f"`{key}`").alias("key"), F.xxhash64(F.col(f"`{text}`")).alias("hash"), F.col(f"`{text}`").alias("text"))
    place = ["hash", "label"]
    # The places are dealt by hashes alone; only the chosen texts are then fetched.
    places = rows.select("key", "hash").join(given, "key").groupBy(*place).agg(F.min("key").alias("key"))
    places = settle(places.orderBy(*place).limit(most_rows), "sampled-texts")
    chosen = rows.join(F.broadcast(places), ["key", "hash"]).dropDuplicates(place).orderBy(*place)
    table = add_from_text(chosen, "text", "features", _FEATURES, lambda: _feature_lists, ["label"]).toArrow().combine_chunks()
    random = np.random.Generator(np.random.PCG64(7))
    weights, factors, bias = np.zeros(_SIZE), random.normal(0, 0.01, (_SIZE, _FACTORS)), 0.0
    if not len(table):
        return FactorisationMachine(bias, weights, factors * 0)
    labels = table.column("label").to_numpy()
    features = pa.chunked_array(table.column("features")).combine_chunks()
    lists = features.field("number")
    edges = lists.offsets.to_numpy()
    numbers, values = lists.values.to_numpy(), features.field("value").values.to_numpy().astype(float)
    seen_w, seen_f, seen_b = np.full(_SIZE, 1e-6), np.full((_SIZE, _FACTORS), 1e-6), 1e-6
    for _ in range(passes):
        for some in np.array_split(random.permutation(len(labels)), max(1, len(labels) // 64)):
            length = edges[some + 1] - edges[some]
            first = np.cumsum(length) - length
            at = np.arange(length.sum()) + np.repeat(edges[some] - first, length)
            number, value, row = numbers[at], values[at], np.repeat(np.arange(len(some)), length)
            model = FactorisationMachine(bias, weights, factors)
            error = (1 / (1 + np.exp(-model.logits(number, value, first))) - labels[some]) / len(some)
            scaled = factors[number] * value[:, None]
            total = np.add.reduceat(scaled, first)
            used, place = np.unique(number, return_inverse=True)
            slope_w, slope_f = np.zeros(len(used)), np.zeros((len(used), _FACTORS))
            np.add.at(slope_w, place, error[row] * value)
            np.add.at(slope_f, place, (error[row] * value)[:, None] * (total[row] - scaled))
            slope_w, slope_f = slope_w + 1e-6 * weights[used], slope_f + 1e-5 * factors[used]
            seen_w[used] += slope_w**2
            seen_f[used] += slope_f**2
            seen_b += error.sum() ** 2
            weights[used] -= 0.1 * slope_w / np.sqrt(seen_w[used])
            factors[used] -= 0.03 * slope_f / np.sqrt(seen_f[used])
            bias -= 0.1 * error.sum() / np.sqrt(seen_b)
    return FactorisationMachine(bias, weights, factors)


def score(texts: DataFrame, model: FactorisationMachine, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``texts`` (or its columns in ``keep``) with ``score``, the probability of label 1.

    Null texts score as empty ones.  A column called ``score`` is replaced.
    The model has a fixed size of about a megabyte and goes to every task.
    """
    model = FactorisationMachine(model.bias, model.weights.astype(np.float32), model.factors.astype(np.float32))

    def start():
        def scores(column: pa.Array) -> pa.Array:
            logits = [model.logits(*f) for f in _features(column)]
            return pa.array(1 / (1 + np.exp(-np.concatenate(logits).astype(float)))) if logits else pa.array([], pa.float64())

        return scores

    return add_from_text(texts, text, "score", T.DoubleType(), start, keep)


def held_out(key: str, share: int, remainder: int) -> Column:
    """Whether a key's CRC-32 leaves this remainder when divided by ``share``."""
    return F.crc32(F.col(f"`{key}`").cast("string")) % share == remainder
