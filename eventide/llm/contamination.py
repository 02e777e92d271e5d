"""Find benchmark passages in training text.

Each batch of documents is a shard with an FM-index of its own, over words.
All windows of the benchmark are searched in it at once, and the places found
are merged into spans.  Words that no benchmark text has can't be part of a
match, so only runs of benchmark words as long as a window are indexed.

Words are runs of letters and digits, lower-cased in ASCII only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm.fmindex import FMIndex
from eventide.llm.textcolumn import add_from_text
from eventide.llm.wordbytes import ALPHANUMERIC, LOWER, PART_BYTES, distinct, parts, pieces, text_bytes, word_hashes, word_spans

WINDOW = 13
_PART_BYTES = 16 << 20  # of the benchmark, sent together
_WINDOWS = 1 << 18  # searched at a time
_INDEXED = 1 << 21  # words in one index
_SPAN = T.StructType([T.StructField(n, T.LongType()) for n in ("first_word", "end_word", "first_byte", "end_byte")])
_HITS = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("spans", T.ArrayType(_SPAN)),
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
)


@dataclass(frozen=True)
class _Phrases:
    """The benchmark's texts as numbers of the words in ``vocabulary`` (from 1), one text after the other.

    Windows are places in that sequence, so the benchmark takes less space than as text.
    """

    vocabulary: np.ndarray
    words: np.ndarray
    first: np.ndarray  # each item's first word, and the end
    items: list[str]
    window: int

    def shortest(self) -> int:
        sizes = np.diff(self.first)
        return int(np.minimum(sizes[sizes > 0], self.window).min(initial=self.window))

    def windows(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """End, length and item of all windows, a bounded number at a time."""
        for start in range(0, len(self.words), _WINDOWS):
            at = np.arange(start, min(start + _WINDOWS, len(self.words)))
            item = np.searchsorted(self.first, at, "right") - 1
            length = np.minimum(self.first[item + 1] - self.first[item], self.window)
            fits = at + length <= self.first[item + 1]
            yield (at + length)[fits], length[fits], item[fits]


def _words(column: pa.Array):
    """Hash, text number, place in the text and byte span of every word, some texts or a piece of a long text at a time."""
    data, starts = text_bytes(column)
    for first, some, own in parts(data, starts):
        long = len(some) > 2 * PART_BYTES  # then it is a single text
        offset = before = 0
        for piece in pieces(some, ALPHANUMERIC) if long else [some]:
            piece = LOWER[piece]
            begin, end, text = word_spans(piece, np.array([0, len(piece)]) if long else own, ALPHANUMERIC)
            place = before + np.arange(len(text)) - np.searchsorted(text, text)
            shift = offset - own[text]
            yield word_hashes(piece, begin, end), text + first, place, begin + shift, end + shift
            offset, before = offset + len(piece), before + len(text)


def _phrases(items: list[str], texts: pa.Array, window: int) -> _Phrases:
    found = [(hashes, np.bincount(text, minlength=len(items))) for hashes, text, *_ in _words(texts)]
    hashes = np.concatenate([np.zeros(0, np.uint64), *[f[0] for f in found]])
    vocabulary = distinct(hashes)
    counts = sum((f[1] for f in found), np.zeros(len(items), np.int64))
    number = (np.searchsorted(vocabulary, hashes) + 1).astype(np.int32)
    return _Phrases(vocabulary, number, np.concatenate([[0], np.cumsum(counts)]), items, window)


def _occurrences(phrases: _Phrases, symbols: np.ndarray, opens: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Place, length and item of all windows in runs of words, where ``opens`` marks each run's first word.

    Long sequences are indexed in parts that overlap by a window less a word, so some places come twice.
    """
    for start in range(0, len(symbols), _INDEXED):
        part = slice(start, start + _INDEXED + phrases.window - 1)
        # A word number of 0 stands before each run, so no match goes over its edge.
        spot = np.arange(len(symbols[part])) + np.cumsum(opens[part])
        line, source = np.zeros(spot[-1] + 1, np.int64), np.zeros(spot[-1] + 1, np.int64)
        line[spot], source[spot] = symbols[part], np.arange(start, start + len(spot))
        index = FMIndex(line)
        for ends, lengths, item in phrases.windows():
            low, high = index.search(phrases.words, ends, lengths)
            which = np.repeat(np.arange(len(low)), high - low)
            rows = np.arange(len(which)) - np.repeat(np.cumsum(high - low) - high + low, high - low) + low[which]
            yield source[index.locate(rows)], lengths[which], item[which]


def _finder(phrases: _Phrases):
    shortest = phrases.shortest()

    def number(hashes: np.ndarray) -> np.ndarray:
        if not len(phrases.vocabulary):
            return np.zeros(len(hashes), np.int32)
        at = np.minimum(np.searchsorted(phrases.vocabulary, hashes), len(phrases.vocabulary) - 1)
        return np.where(phrases.vocabulary[at] == hashes, at + 1, 0).astype(np.int32)

    def find(column: pa.Array) -> list[dict]:
        counts, kept = np.zeros(len(column), np.int64), [[np.zeros(0, np.int32)] * 5]
        for hashes, *where in _words(column):
            counts += np.bincount(where[0], minlength=len(column))
            symbols = number(hashes)
            # No text has 2^31 bytes, so half the space does for places.
            kept.append([x[symbols > 0].astype(np.int32) for x in (symbols, *where)])
        out = [{"n_words": int(n), "spans": [], "items": []} for n in counts]
        symbols, text, place, begin, end = (np.concatenate(x) for x in zip(*kept))
        del kept
        opens = np.ones(len(symbols), bool)
        opens[1:] = (text[1:] != text[:-1]) | (place[1:] != place[:-1] + 1)
        length = np.diff(np.append(np.flatnonzero(opens), len(symbols)))
        run = np.repeat(length >= shortest, length)
        symbols, text, place, begin, end, opens = (x[run] for x in (symbols, text, place, begin, end, opens))
        if not len(symbols):
            return out
        edges, pairs = np.zeros(len(symbols) + 1, np.int64), []
        for at, lengths, item in _occurrences(phrases, symbols, opens):
            np.add.at(edges, at, 1)
            np.add.at(edges, at + lengths, -1)
            pairs.append(distinct(text[at].astype(np.int64) * len(phrases.items) + item))
        hit = np.cumsum(edges[:-1]) > 0
        joined = np.zeros(len(symbols), bool)  # a hit word that goes on with the span before it
        joined[1:] = hit[1:] & hit[:-1] & ~opens[1:]
        first = np.flatnonzero(hit & ~joined)
        last = np.flatnonzero(hit & ~np.append(joined[1:], False))
        for a, b in zip(first.tolist(), last.tolist()):
            out[text[a]]["spans"].append(
                {"first_word": int(place[a]), "end_word": int(place[b]) + 1, "first_byte": int(begin[a]), "end_byte": int(end[b])}
            )
        for pair in distinct(np.concatenate(pairs)).tolist():
            out[pair // len(phrases.items)]["items"].append(phrases.items[pair % len(phrases.items)])
        return out

    return find


def mark_contamination(
    documents: DataFrame, benchmark: DataFrame, text: str = "text", keep: list[str] | None = None, window: int = WINDOW
) -> DataFrame:
    """``documents`` (or its columns in ``keep``) with a struct ``contamination``.

    A benchmark text occurs where ``window`` of its consecutive words do, or
    all of them if it has fewer.  The struct has ``n_words`` of the document,
    ``n_hit`` (words inside any occurrence), ``items`` (sorted ids, as strings,
    of the benchmark texts that occur), ``spans`` (merged word and byte
    ranges, for removal) and ``contaminated``: the words hit are a twentieth of
    the text or more.

    Null texts have no words; a null item id reads as an empty string, and
    repeated ids count as one item.  Rows stay as many as they are.  The
    benchmark is searched in parts of bounded size, each sent to all tasks.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), F.col("text").cast("string"))
    size = items.agg(F.sum(F.octet_length("text") + F.octet_length("item"))).first()[0] or 0
    n, names, marked = 1 + size // _PART_BYTES, [], documents
    kept = [c for c in (documents.columns if keep is None else keep) if c.lower() != "contamination"]
    for k in range(n):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == k).toArrow().combine_chunks()
        texts = pa.chunked_array(part.column("text")).combine_chunks() if len(part) else pa.array([], pa.string())
        phrases = _phrases(part.column("item").to_pylist(), texts, window)
        names.append(f"contamination_{k}")
        columns = kept + names[:-1] + [text] * (k < n - 1 and text not in kept)
        marked = add_from_text(marked, text, names[-1], _HITS, lambda p=phrases: _finder(p), columns)
    spans = F.array_sort(F.flatten(F.array(*[F.col(f"{c}.spans") for c in names])))
    words = F.aggregate(
        spans,
        F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("reach")),
        lambda a, x: F.struct(
            (a["n"] + F.greatest(F.lit(0), x["end_word"] - F.greatest(x["first_word"], a["reach"]))).alias("n"),
            F.greatest(a["reach"], x["end_word"]).alias("reach"),
        ),
        lambda a: a["n"],
    )
    found = F.array_sort(F.array_distinct(F.flatten(F.array(*[F.col(f"{c}.items") for c in names]))))
    n_words = F.col(f"{names[0]}.n_words")
    struct = F.struct(
        n_words.alias("n_words"),
        words.alias("n_hit"),
        found.alias("items"),
        spans.alias("spans"),
        ((words > 0) & (20 * words >= n_words)).alias("contaminated"),
    )
    return marked.select(*[F.col(f"`{c}`") for c in kept], struct.alias("contamination"))
