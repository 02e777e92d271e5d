"""Find the documents that match queries best, with an inverted index that skips what can't win.

The index is a table of shards.  A shard holds some megabytes of text as one
list for each term: the documents that have it and how often, in blocks of 128
documents.  A block also states its highest count and its shortest document,
which bound what the term can add to a score there.

A search knows each term's highest possible gain in the whole corpus.  Terms
whose gains together can't lift a document into the best ones found so far
are not essential: only documents with an essential term are looked at, and of
the other lists only those blocks are unpacked whose own bound still lets such
a document win (block-max MaxScore).  A task carries its best documents on
from shard to shard; the tasks' best are merged at the end.

A term is known by 64 bits of its hash: in a corpus of a billion different
terms, one of a million query terms shares its list with a chance of 1 in 20,000.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from eventide.llm.blocks import expand, open_hashes, pack_hashes, squeeze
from eventide.llm.tables import discard, settle
from eventide.llm.textcolumn import add_from_text
from eventide.llm.wordbytes import ALPHANUMERIC, distinct, hashed_words, text_bytes
from eventide.session import ship_package

BLOCK = 128
SHARD_WORDS = 3_000_000
_SHARD_DOCUMENTS = 1 << 20
QUERY_TERMS = 2_000_000
_MANY = 255  # stands for this count and any higher one
_GAIN_LIMIT = 1_000_000

# What a shard holds, with the type of each array's numbers.
_LISTS = {
    "sizes": "<u4",  # documents in each term's list
    "first": "<u4",  # of each block: its first document,
    "most": "u1",  # the highest count,
    "least": "<u2",  # the fewest words of a document
    "wide": "?",  # and whether distances from the first document take more than a byte
    "low": "u1",  # of each place in a list: the distance's lowest byte
    "high": "<u2",  # and, in wide blocks, the rest of it
    "times": "u1",  # the count
    "many": "<i8",  # counts of _MANY and more
    "lengths": "<i8",  # words of each document
}


def _runs(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers ``first[k] ... first[k] + size[k] - 1`` of each run, one run after the other."""
    return np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)


def _list_blocks(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many blocks each list has, and where each block begins."""
    n_blocks = -(-sizes // BLOCK)
    within = _runs(np.zeros(len(sizes), np.int64), n_blocks)
    return n_blocks, np.repeat(np.cumsum(sizes) - sizes, n_blocks) + within * BLOCK


def make_lists(terms: np.ndarray, documents: np.ndarray, n: int) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """The sorted terms and their lists, from the term and the document's number of each word."""
    lengths = np.bincount(documents, minlength=n)
    order = np.lexsort((documents, terms))
    terms, documents = terms[order], documents[order]
    new = np.ones(len(terms), bool)
    new[1:] = (terms[1:] != terms[:-1]) | (documents[1:] != documents[:-1])
    at = np.flatnonzero(new)
    times, terms, documents = np.diff(at, append=len(terms)), terms[at], documents[at]
    new = np.ones(len(terms), bool)
    new[1:] = terms[1:] != terms[:-1]
    begins = np.flatnonzero(new)
    sizes = np.diff(begins, append=len(terms))
    _, blocks = _list_blocks(sizes)
    size = np.diff(blocks, append=len(terms))
    distance = documents - np.repeat(documents[blocks], size)
    wide = distance[blocks + size - 1] > 255

    def each(reduce_: np.ufunc, values: np.ndarray) -> np.ndarray:
        return reduce_.reduceat(values, blocks) if len(blocks) else blocks

    return terms[begins], {
        "sizes": sizes,
        "first": documents[blocks],
        "most": np.minimum(each(np.maximum, times), _MANY),
        "least": np.minimum(each(np.minimum, lengths[documents]), 65535),
        "wide": wide,
        "low": distance & 255,
        "high": (distance >> 8)[np.repeat(wide, size)],
        "times": np.minimum(times, _MANY),
        "many": times[times >= _MANY],
        "lengths": lengths,
    }


class Corpus:
    """What scores depend on besides a document: how many documents and words there are."""

    def __init__(self, documents: int, words: int):
        self.documents, self.words = documents, words

    def norm(self, lengths: np.ndarray) -> np.ndarray:
        return 50 + 50 * lengths.astype(np.int64) * self.documents // self.words

    def weight(self, having: int) -> int:
        return floor(1000 * log((2 * self.documents + 2) / (2 * having + 1)))

    def gain(self, times: np.ndarray, norm: np.ndarray) -> np.ndarray:
        return 1_000_000_000 * times // (1000 * times + 20 * norm)

    def bound(self, most: np.ndarray, least: np.ndarray) -> np.ndarray:
        """What no document of a block gains more than."""
        return np.where(most == _MANY, _GAIN_LIMIT, self.gain(most.astype(np.int64), self.norm(least)))


class Shard:
    """A shard's lists, unpacked block by block."""

    def __init__(self, terms: np.ndarray, lists: dict[str, np.ndarray], corpus: Corpus):
        self.terms, self.lists, self.corpus = terms, lists, corpus
        self.n_blocks, self.begin = _list_blocks(lists["sizes"].astype(np.int64))
        self.first_block = np.cumsum(self.n_blocks) - self.n_blocks
        self.size = np.diff(self.begin, append=len(lists["low"]))
        high = np.where(lists["wide"], self.size, 0)
        self.high_begin = np.cumsum(high) - high
        self.many_at = np.flatnonzero(lists["times"] == _MANY)
        self.first = lists["first"].astype(np.int64)
        self.bounds = corpus.bound(lists["most"], lists["least"])
        self.norm = corpus.norm(lists["lengths"])
        self._whole: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def unpack(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The documents in these blocks and what each gains."""
        size, wide = self.size[blocks], self.lists["wide"][blocks]
        places = _runs(self.begin[blocks], size)
        documents = np.repeat(self.first[blocks], size) + self.lists["low"][places]
        if wide.any():
            far = blocks[wide]
            documents[np.repeat(wide, size)] += self.lists["high"][_runs(self.high_begin[far], self.size[far])].astype(np.int64) << 8
        times = self.lists["times"][places].astype(np.int64)
        many = times == _MANY
        if many.any():
            times[many] = self.lists["many"][np.searchsorted(self.many_at, places[many])]
        return documents, self.corpus.gain(times, self.norm[documents])

    def whole(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        if term not in self._whole:
            self._whole[term] = self.unpack(np.arange(self.first_block[term], self.first_block[term] + self.n_blocks[term]))
        return self._whole[term]

    def best(self, terms: np.ndarray, weights: np.ndarray, limits: np.ndarray, least: int, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of the ``n`` best with a score of ``least`` or more; equal scores by number.

        The terms come with their weights and highest gains in the corpus, lowest gain first.
        """
        place = np.searchsorted(self.terms, terms)
        here = place < len(self.terms)
        here[here] = self.terms[place[here]] == terms[here]
        place, weights, limits = place[here], weights[here], np.cumsum(limits[here])
        essential = int(np.searchsorted(limits, least, "left"))
        scores = np.zeros(len(self.norm), np.int64)
        for term, weight in zip(place[essential:], weights[essential:]):
            documents, gains = self.whole(int(term))
            scores[documents] += weight * gains
        left = np.flatnonzero(scores)
        for k in range(essential - 1, -1, -1):
            left = left[scores[left] + limits[k] >= least]
            if not len(left):
                break
            first, term = self.first_block[place[k]], place[k]
            block = first + np.searchsorted(self.first[first : first + self.n_blocks[term]], left, "right") - 1
            rest = limits[k - 1] if k else 0
            has = block >= first
            hopeful = has & (scores[left] + weights[k] * self.bounds[np.where(has, block, first)] + rest >= least)
            documents, gains = self.unpack(np.unique(block[hopeful]))
            # Documents that are out of the race may gain too; nothing reads their scores again.
            scores[documents] += weights[k] * gains
        left = left[scores[left] >= max(least, 1)]
        order = np.lexsort((left, -scores[left]))[:n]
        return left[order], scores[left[order]]


def build_index(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The index of a corpus, as a table of shards.

    Terms are runs of ASCII letters and digits and of everything beyond ASCII,
    lower-cased in ASCII.  Null texts have no terms.
    """
    ship_package(documents.sparkSession)
    rows = documents.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))
    fields = [T.StructField("keys", T.ArrayType(rows.schema["key"].dataType)), T.StructField("with_words", T.LongType()), T.StructField("words", T.LongType())]
    schema = T.StructType([*fields, *(T.StructField(name, T.BinaryType()) for name in ("terms", *_LISTS))])

    def shard(keys: list[pa.Array], words: list[np.ndarray], owners: list[np.ndarray]) -> pa.RecordBatch:
        key, words_ = pa.concat_arrays(keys), np.concatenate(words)
        order = pc.sort_indices(key)  # documents are numbered by key, which settles equal scores
        number = np.empty(len(key), np.int64)
        number[order.to_numpy()] = np.arange(len(key))
        terms, lists = make_lists(words_, number[np.concatenate(owners)], len(key))
        values = [pa.ListArray.from_arrays([0, len(key)], key.take(order)), pa.array([int((lists["lengths"] > 0).sum())]), pa.array([len(words_)])]
        packed = [squeeze(pack_hashes(terms)), *(squeeze(lists[name].astype(kind).tobytes()) for name, kind in _LISTS.items())]
        return pa.RecordBatch.from_arrays([*values, *(pa.array([p], pa.binary()) for p in packed)], names=schema.names)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, words, owners, n, size = [], [], [], 0, 0
        for batch in batches:
            for first, count, hashes, owner in hashed_words(*text_bytes(batch.column(1)), ALPHANUMERIC):
                keys.append(batch.column(0).slice(first, count))
                words.append(hashes)
                owners.append(owner + n)
                n, size = n + count, size + len(hashes)
                if size >= SHARD_WORDS or n >= _SHARD_DOCUMENTS:
                    yield shard(keys, words, owners)
                    keys, words, owners, n, size = [], [], [], 0, 0
        if n:
            yield shard(keys, words, owners)

    return settle(rows.mapInArrow(build, schema), "search-index")


def _open(batch: pa.RecordBatch, k: int, names: list[str]) -> dict[str, np.ndarray]:
    return {name: np.frombuffer(expand(batch.column(name)[k].as_buffer()), _LISTS[name]) for name in names}


def _open_terms(batch: pa.RecordBatch, k: int) -> np.ndarray:
    data = expand(batch.column("terms")[k].as_buffer())
    return open_hashes(data, len(data) // 8)


def _query_terms(queries: DataFrame, key: str, text: str) -> DataFrame:
    """``key, terms`` of each query; rows with the same key are one query."""

    def start():
        def terms(column: pa.Array) -> list[np.ndarray]:
            found = []
            for _, n, words, owner in hashed_words(*text_bytes(column), ALPHANUMERIC):
                found += [distinct(some).view(np.int64) for some in np.split(words, np.searchsorted(owner, np.arange(1, n)))]
            return found

        return terms

    rows = queries.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    rows = add_from_text(rows, "text", "terms", T.ArrayType(T.LongType()), start, ["key"])
    return settle(rows.groupBy("key").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms")), "query-terms")


def _term_gains(index: DataFrame, terms: np.ndarray, corpus: Corpus) -> tuple[np.ndarray, np.ndarray]:
    """Each term's weight and the most that it adds to any document's score."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        having, highest = np.zeros(len(terms), np.int64), np.zeros(len(terms), np.int64)
        for batch in batches:
            for k in range(len(batch)):
                own, lists = _open_terms(batch, k), _open(batch, k, ["sizes", "most", "least"])
                if not len(own):
                    continue
                place = np.searchsorted(own, terms).clip(0, len(own) - 1)
                here = np.flatnonzero(own[place] == terms)
                n_blocks, _ = _list_blocks(lists["sizes"].astype(np.int64))
                bounds = np.maximum.reduceat(corpus.bound(lists["most"], lists["least"]), np.cumsum(n_blocks) - n_blocks)
                having[here] += lists["sizes"][place[here]]
                highest[here] = np.maximum(highest[here], bounds[place[here]])
        found = np.flatnonzero(having)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(having[found]), pa.array(highest[found])], names=["term", "having", "highest"])

    counted = index.select("terms", "sizes", "most", "least").mapInArrow(count, "term bigint, having bigint, highest bigint")
    counted = counted.groupBy("term").agg(F.sum("having").alias("having"), F.max("highest").alias("highest")).toArrow()
    weights, limits = np.zeros(len(terms), np.int64), np.zeros(len(terms), np.int64)
    found = counted.column("term").to_numpy()
    weights[found] = [corpus.weight(n) for n in counted.column("having").to_pylist()]
    limits[found] = weights[found] * counted.column("highest").to_numpy()
    return weights, limits


def _best_of_tasks(index: DataFrame, queries: pa.Table, corpus: Corpus, n: int, schema: T.StructType) -> DataFrame:
    """``query, document, score``: each task's ``n`` best documents for each query."""
    keys, lists = queries.column("key").combine_chunks(), [np.array(t, np.int64).view(np.uint64) for t in queries.column("terms").to_pylist()]
    terms, document_type = distinct(np.concatenate(lists)), to_arrow_type(schema["document"].dataType)
    weights, limits = _term_gains(index, terms, corpus)
    plans = []
    for own in lists:
        own = np.searchsorted(terms, own)
        own = own[weights[own] > 0]
        plans.append(own[np.argsort(limits[own], kind="stable")])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in plans]
        for batch in batches:
            for k in range(len(batch)):
                shard, own_keys = Shard(_open_terms(batch, k), _open(batch, k, list(_LISTS)), corpus), batch.column("keys")[k].values
                for q, plan in enumerate(plans):
                    least = -best[q][-1][0] if len(best[q]) == n else 1
                    found, scores = shard.best(terms[plan], weights[plan], limits[plan], least, n)
                    if len(found):
                        new = [(-score, key is None, key) for score, key in zip(scores.tolist(), own_keys.take(pa.array(found)).to_pylist())]
                        best[q] = sorted(best[q] + new, key=lambda row: row[:2] if row[1] else row)[:n]
        which = np.repeat(np.arange(len(best)), [len(b) for b in best])
        rows = [row for some in best for row in some]
        documents = pa.array([key for _, _, key in rows], document_type)
        yield pa.RecordBatch.from_arrays([keys.take(pa.array(which)), documents, pa.array([-s for s, _, _ in rows], pa.int64())], names=schema.names)

    return index.mapInArrow(search, schema)


def search(index: DataFrame, queries: DataFrame, key: str, text: str = "text", n: int = 50) -> DataFrame:
    """``query, rank, document, score``: the ``n`` documents of ``index`` that match each query best.

    A term that ``having`` of the ``N`` documents with a term hold weighs
    ``floor(1000 * ln((2 * N + 2) / (2 * having + 1)))``.  A document in which
    it occurs ``t`` times gains that times ``10**9 * t // (1000 * t + 20 * m)``,
    with ``m = 50 + 50 * its words * N // all words``.  Each term counts once for a
    query.  Equal scores rank by the document's key, null last; documents
    without a score above 0 are left out.  Rows with the same query key, null
    included, are one query; a query without terms has no result.

    Queries go to the tasks in groups of about ``QUERY_TERMS`` terms, one query at least.
    """
    totals = index.agg(F.sum("with_words"), F.sum("words")).first()
    asked = _query_terms(queries, key, text)
    types = [T.StructField("query", asked.schema["key"].dataType), T.StructField("document", index.schema["keys"].dataType.elementType), T.StructField("score", T.LongType())]
    schema = T.StructType(types)
    found = [index.sparkSession.createDataFrame([], schema)]
    if totals[1]:
        n_terms = asked.agg(F.sum(F.size("terms"))).first()[0] or 0
        groups = n_terms // QUERY_TERMS + 1
        for group in range(groups):
            some = asked.where((F.pmod(F.xxhash64("key"), F.lit(groups)) == group) & (F.size("terms") > 0)).toArrow()
            if len(some):
                found.append(settle(_best_of_tasks(index, some, Corpus(*totals), n, schema), "task-results"))
    discard(asked)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("document"))
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return ranked.select("query", "rank", "document", "score")
