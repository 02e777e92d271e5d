"""Group words that are spelled almost alike, by composing finite-state machines.

Two words are near if one inserted, deleted or replaced code point turns one
into the other.  The pairs are those that the vocabulary's minimal acceptor,
a machine that makes exactly one edit, and the acceptor again let through
together.

The composition is split by its initial state.  A pair whose longer word has
``m`` code points and is edited between places ``low`` and ``high`` agrees in
the first ``low`` code points and in the last ``m - high``; so the words that
share such a beginning and end form a partition, and only their middles go
through the machines.  Each word is in a partition for edits in its first half
and in one for its second half.  A partition with too many words is split at
the middle of its places again, until at one place only the alphabet is left,
so no task grows with the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import discard, settle
from eventide.session import ship_package

PARTITION_WORDS = 100_000
_PART = ["long", "low", "high", "head", "tail"]
_FOUND = "word string, n_near bigint, less bigint, best string"
_NOTHING = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("less", pa.int64()), ("best", pa.string())]).empty_table()


class Acceptors:
    """Minimal acceptors of sets of equally long words; equal states are shared among all of them.

    State 0 accepts the empty word alone.  ``arcs[s]`` maps a code point to the
    next state and to the number of words before those, so a path spells a word
    and sums up to its place in the sorted set.
    """

    def __init__(self) -> None:
        self.arcs: list[dict[str, tuple[int, int]]] = [{}]
        self.sizes = [1]
        self._known: dict[tuple, int] = {}
        self._common: dict[tuple[int, int], list[tuple[int, int]]] = {}

    def add(self, words: list[str], at: int = 0) -> int:
        """The start state for sorted distinct words that agree before ``at``."""
        if at == len(words[0]):
            return 0
        arcs, before = {}, 0
        for letter, some in groupby(words, itemgetter(at)):
            some = list(some)
            arcs[letter] = (self.add(some, at + 1), before)
            before += len(some)
        key = tuple(arcs.items())
        if key not in self._known:
            self._known[key] = len(self.arcs)
            self.arcs.append(arcs)
            self.sizes.append(before)
        return self._known[key]

    def common(self, a: int, b: int) -> list[tuple[int, int]]:
        """The places, in each of two states' words, of the words they share."""
        if a == b:
            return [(i, i) for i in range(self.sizes[a])]
        if (a, b) not in self._common:
            theirs = self.arcs[b]
            self._common[a, b] = [
                (i + x, j + y)
                for letter, (next_a, i) in self.arcs[a].items()
                if letter in theirs
                for next_b, j in [theirs[letter]]
                for x, y in self.common(next_a, next_b)
            ]
        return self._common[a, b]


def near_pairs(longer: list[str], shorter: list[str], after: str = "") -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Pairs one replacement apart within ``longer``, and one insertion apart between ``shorter`` and it.

    Both lists are sorted and distinct; the words of ``shorter`` have one code
    point less.  ``after`` is the code point that follows all of them: an
    insertion in a run of equal code points counts as one at the run's end, so
    one that ``after`` goes on with is left to the next partition.
    """
    machine, replaced, inserted = Acceptors(), [], []
    if not longer:
        return replaced, inserted
    end = len(longer[0])
    waiting = [(0, machine.add(longer), 0, machine.add(shorter) if shorter else None, 0)]
    while waiting:
        at, state, first, other, other_first = waiting.pop()
        arcs = list(machine.arcs[state].items())
        others = machine.arcs[other] if other is not None else {}
        for k, (letter, (after_letter, before)) in enumerate(arcs):
            i = first + before
            for _, (after_second, second_before) in arcs[k + 1 :]:
                j = first + second_before
                replaced += [(i + x, j + y) for x, y in machine.common(after_letter, after_second)]
            if other is not None and at + 1 == end:
                if letter != after:
                    inserted.append((i, other_first))
            elif other is not None:
                for second, (from_longer, x0) in machine.arcs[after_letter].items():
                    if second != letter and second in others:
                        from_shorter, y0 = others[second]
                        inserted += [(i + x0 + x, other_first + y0 + y) for x, y in machine.common(from_longer, from_shorter)]
            if at + 1 < end:
                same, same_before = others.get(letter, (None, 0))
                waiting.append((at + 1, after_letter, i, same, other_first + same_before))
    return replaced, inserted


def _near_words(rows: pa.Table) -> pa.Table:
    """For each word of some partitions: how many near words they show, and the most frequent one."""
    rows = rows.sort_by([(c, "ascending") for c in (*_PART, "word")])
    words, counts = rows.column("word").to_pylist(), rows.column("n").to_numpy()
    parts = list(zip(*(rows.column(c).to_pylist() for c in _PART)))
    out_word, out_near, out_best = [], [], []
    at = 0
    while at < len(words):
        part, first = parts[at], at
        while at < len(words) and parts[at] == part:
            at += 1
        if at - first < 2:
            continue
        size, low, high, _, tail = part
        own = sorted(range(first, at), key=lambda k: (-len(words[k]), words[k]))
        n_long = sum(len(words[k]) == size for k in own)
        middles = [words[k][low : len(words[k]) - (size - high)] for k in own]
        replaced, inserted = near_pairs(middles[:n_long], middles[n_long:], tail[:1])
        pairs = np.array(replaced + [(i, n_long + j) for i, j in inserted], np.int64).reshape(-1, 2)
        if not len(pairs):
            continue
        one, other = np.array(own)[np.concatenate([pairs, pairs[:, ::-1]])].T
        order = np.lexsort((other, -counts[other], one))  # within a partition places follow the words
        one, other = one[order], other[order]
        new = np.flatnonzero(np.diff(one, prepend=-1))
        out_word.append(one[new])
        out_near.append(np.diff(new, append=len(one)))
        out_best.append(other[new])
    if not out_word:
        return _NOTHING
    best = np.concatenate(out_best)
    word = rows.column("word")
    return pa.table({"word": word.take(np.concatenate(out_word)), "n_near": np.concatenate(out_near), "less": -counts[best], "best": word.take(best)})


def _partitions(rows: DataFrame) -> DataFrame:
    """Each word's partitions for edits in the first and in the second half of its places."""
    middle = F.floor((F.col("low") + F.col("high") + 1) / 2).cast("int")
    halves = F.array(F.struct("low", middle.alias("high")), F.struct(middle.alias("low"), "high"))
    rows = rows.select("word", "n", "long", F.explode(halves).alias("place")).select("word", "n", "long", "place.*").where("low < high")
    head, rest = F.substring("word", F.lit(1), F.col("low")), F.col("long") - F.col("high")
    tail = F.substring("word", F.char_length("word") - rest + 1, rest)
    return rows.select("*", head.alias("head"), tail.alias("tail"))


def _split(vocabulary: DataFrame, most: int) -> Iterator[DataFrame]:
    """The vocabulary in partitions of at most ``most`` words, or of a single place."""
    size = F.char_length("word")
    rows = vocabulary.select("word", "n", F.explode(F.array(size, size + 1)).alias("long"), F.lit(0).alias("low"))
    rows = _partitions(rows.withColumn("high", F.col("long")))
    while True:
        large = settle(rows.groupBy(*_PART).count().where(F.col("count") > most).where("high - low > 1").drop("count"), "large-partitions")
        if large.isEmpty():
            yield rows
            return
        yield rows.join(large, _PART, "left_anti")
        rows = _partitions(rows.join(large, _PART, "left_semi"))


def near_words(vocabulary: DataFrame, most: int = PARTITION_WORDS) -> DataFrame:
    """``word, n, n_near, best, best_n`` for distinct words with their counts ``n``.

    ``n_near`` counts the near words; ``best`` is the most frequent one (of
    several the first in code-point order), null without any.  ``most`` bounds
    the words of a partition.
    """
    ship_package(vocabulary.sparkSession)
    found = vocabulary.select("word", "n", F.lit(0).cast("bigint").alias("n_near"), F.lit(None).cast("struct<less:bigint,best:string>").alias("best"))
    groups = F.greatest(F.lit(1), F.ceil(F.lit(8 * vocabulary.count() / most))).cast("int")
    for rows in _split(vocabulary, most):
        rows = rows.withColumn("group", F.pmod(F.xxhash64(*_PART), groups))
        near = rows.groupBy("group").applyInArrow(_near_words, _FOUND)
        found = found.union(near.select("word", F.lit(None).cast("bigint"), "n_near", F.struct("less", "best")))
    found = found.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    return found.select("word", "n", "n_near", F.col("best.best").alias("best"), (-F.col("best.less")).alias("best_n"))


def spelling_variants(words: DataFrame, word: str = "word", min_length: int = 7, min_count: int = 2, times: int = 10) -> DataFrame:
    """The usual form of each word: ``word, form, root, n, n_near, form_n``.

    ``words`` has a row for each occurrence.  The vocabulary holds the distinct
    words of at least ``min_length`` code points and ``min_count`` occurrences;
    ``n`` counts a word's.  ``form`` is its most frequent near word if that
    occurs ``times`` as often, else null, and ``root`` is where following the
    forms ends.  Null words are left out, repeated rows are occurrences of
    their own, other columns are ignored, and an empty table gives an empty one.
    """
    if times < 2:
        raise ValueError("a form has to be more frequent than its variants, or following forms may never end")
    own = words.select(F.col(f"`{word}`").alias("word")).where(F.char_length("word") >= max(min_length, 1))
    vocabulary = settle(own.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count), "vocabulary")
    near = near_words(vocabulary)
    is_form = F.col("best_n") >= times * F.col("n")
    near = near.select("word", F.when(is_form, F.col("best")).alias("form"), "n", "n_near", F.when(is_form, F.col("best_n")).alias("form_n"))
    near = settle(near, "near-words")
    # Counts grow at each step, so paths are short; following them doubles its stride each time.
    steps, going = settle(near.where("form is not null").select("word", F.col("form").alias("root")), "roots"), True
    while going:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        new = settle(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        going = not new.where("moved").isEmpty()
        discard(steps)
        steps = new.drop("moved")
    return near.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
