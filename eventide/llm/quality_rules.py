"""Judge text quality by rules that vote instead of rules that must all pass.

Each rule looks at one statistic of a text and votes bad (-1) or good (1) or
abstains (0).  How far a rule can be trusted is not set by hand: from all
texts' votes, expectation-maximisation estimates how often each rule votes
which way on good and on bad texts, and each text gets the probability that it
is good given all its votes.

Everything runs as Spark expressions.  The model sees the votes only as
counts for each combination of votes, of which there are few.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import settle

_SPACE = " \t\n\x0b\x0c\r"
_WINDOW = 8
_METRICS = "quality_metrics"


def _without(text: Column, characters: str) -> Column:
    return F.char_length(F.translate(text, characters, ""))


def _repeated(words: Column) -> Column:
    """How many words lie in runs of eight that the text has twice or more."""

    def at(array: Column, k: Column) -> Column:
        return F.get(array, k)

    def run_hash(array: Column) -> Column:
        runs = F.slice(array, 1, F.greatest(F.size(array) - (_WINDOW - 1), F.lit(0)))
        return F.transform(runs, lambda h, i: F.xxhash64(h, *[at(array, i + k) for k in range(1, _WINDOW)]))

    def places(runs: Column) -> Column:
        """Sorted places of the runs that are not the only ones of their kind."""
        ordered = F.array(F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
        same = F.transform(
            ordered,
            lambda o: F.filter(o, lambda x, k: (x["h"] == at(o, k + 1)["h"]) | (F.when(k > 0, x["h"] == at(o, k - 1)["h"]))),
        )
        return F.sort_array(F.transform(same[0], lambda x: x["i"]))

    def covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda p, k: F.least(F.lit(_WINDOW), F.coalesce(at(starts, k + 1) - p, F.lit(_WINDOW))))
        return F.aggregate(gaps, F.lit(0), lambda a, x: a + x)

    # An array of one element, so that each step is computed once and then named by the lambda.
    hashes = F.transform(F.array(words), lambda w: F.transform(w, lambda x: F.xxhash64(x)))
    runs = F.transform(hashes, run_hash)
    return F.transform(
        runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(F.transform(F.array(places(r)), covered)[0])
    )[0].cast("bigint")


def with_metrics(texts: DataFrame, text: str = "text") -> DataFrame:
    """``texts`` with a struct ``quality_metrics``; null texts count as empty.

    Words end at white space.  ``word_chars`` counts the characters in words,
    ``n_symbols`` those of ``#*$%&|<>``, ``n_dup_lines`` the lines with a word
    that equal an earlier one, ``n_repeat_words`` the words in runs of eight
    that occur twice or more.
    """
    body = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    trimmed = F.btrim(body, F.lit(_SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\t\\n\\x0B\\f\\r]+"))
    lines = F.transform(F.array(F.split(body, "\n")), lambda ls: F.filter(ls, lambda x: F.btrim(x, F.lit(_SPACE)) != ""))
    sizes = F.transform(lines, lambda ls: F.struct(F.size(ls).alias("n"), F.size(F.array_distinct(ls)).alias("distinct")))[0]
    counts = F.transform(F.array(words), lambda w: F.struct(F.size(w).cast("bigint").alias("n"), _repeated(w).alias("repeated")))[0]
    length = F.char_length(body)

    def number(c: Column) -> Column:
        return c.cast("bigint")

    made = F.transform(
        F.array(F.struct(counts.alias("words"), sizes.alias("lines"))),
        lambda x: F.struct(
            x["words"]["n"].alias("n_words"),
            number(_without(body, _SPACE)).alias("word_chars"),
            number(length - _without(body, "#*$%&|<>")).alias("n_symbols"),
            number(x["lines"]["n"] - x["lines"]["distinct"]).alias("n_dup_lines"),
            x["words"]["repeated"].alias("n_repeat_words"),
            number(x["lines"]["n"]).alias("n_lines"),
            number(length - _without(body, "ABCDEFGHIJKLMNOPQRSTUVWXYZ")).alias("n_capitals"),
            number(length - _without(body, "|\t")).alias("n_cell_marks"),
        ),
    )[0]
    return texts.withColumn(_METRICS, made)


def _votes() -> dict[str, Column]:
    """What each rule says of a text's metrics."""
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_cell_marks")
    m = {c: F.col(f"{_METRICS}.{c}") for c in names}

    def too_many(part: str, whole: str, most: float) -> Column:
        return F.when(m[part] > most * m[whole], -1).otherwise(0)

    return {
        "symbols": too_many("n_symbols", "word_chars", 0.05),
        "capitals": too_many("n_capitals", "word_chars", 0.25),
        "repeated_lines": too_many("n_dup_lines", "n_lines", 0.4),
        "repeated_words": too_many("n_repeat_words", "n_words", 0.25),
        "table_cells": too_many("n_cell_marks", "n_words", 0.1),
        "word_length": F.when(m["word_chars"].between(3 * m["n_words"], 12 * m["n_words"]), 1)
        .when(m["word_chars"].between(2 * m["n_words"], 20 * m["n_words"]), 0)
        .otherwise(-1),
        "length": F.when(m["n_words"] >= 50, 1).otherwise(0),
    }


@dataclass(frozen=True)
class VoteModel:
    """``good``: share of good texts; ``likelihood[rule][vote]``: how often it votes so on (bad, good) texts."""

    good: float
    likelihood: dict[str, dict[int, tuple[float, float]]]

    def log_odds(self, rule: str, vote: int) -> float:
        """What a vote adds to the odds that the text is good; to abstain adds nothing."""
        bad, good = self.likelihood[rule][vote]
        return math.log(good / bad) if vote else 0.0

    def probability(self, votes: dict[str, Column]) -> Column:
        """The probability that a text with these votes is good."""
        odds = F.lit(math.log(self.good / (1 - self.good)))
        for rule in self.likelihood:
            odds += F.when(votes[rule] < 0, self.log_odds(rule, -1)).when(votes[rule] > 0, self.log_odds(rule, 1)).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def fit_votes(measured: DataFrame, rounds: int = 100) -> VoteModel:
    """Estimate the model from all texts' votes (see ``with_metrics``).

    Texts without any bad vote anchor the good side; those with one start as
    bad and are judged anew in each round.  Without texts every vote counts
    nothing.  Spark counts the combinations of votes;
    with seven rules of three votes the driver gets at most 2187 counts.
    """
    votes = _votes()
    rows = measured.select(*[v.alias(r) for r, v in votes.items()]).groupBy(*votes).count().collect()
    patterns = [(row["count"], {r: row[r] for r in votes}) for row in rows]
    doubted = [min(p.values()) < 0 for _, p in patterns]
    chances = [0.05 if d else 0.99 for d in doubted]
    total = sum(n for n, _ in patterns)
    for _ in range(rounds):
        good = sum(n * c for (n, _), c in zip(patterns, chances))
        sums = {r: {v: [0.1, 0.1] for v in (-1, 0, 1)} for r in votes}
        for (n, pattern), chance in zip(patterns, chances):
            for rule, vote in pattern.items():
                sums[rule][vote][0] += n * (1 - chance)
                sums[rule][vote][1] += n * chance
        likelihood = {r: {v: (b / (total - good + 0.3), g / (good + 0.3)) for v, (b, g) in x.items()} for r, x in sums.items()}
        model = VoteModel((good + 1) / (total + 2), likelihood)
        odds = [math.log(model.good / (1 - model.good)) + sum(model.log_odds(r, v) for r, v in p.items()) for _, p in patterns]
        chances = [1 / (1 + math.exp(-min(max(o, -500), 500))) if d else c for o, d, c in zip(odds, doubted, chances)]
    return model


def base_failed() -> Column:
    """Texts of under 20 words, or with over 30 in 100 of their words in repeated runs."""
    words, repeated = F.col(f"{_METRICS}.n_words"), F.col(f"{_METRICS}.n_repeat_words")
    return (words < 20) | (100 * repeated > 30 * words)


def accepted(model: VoteModel) -> Column:
    """Whether a measured text passes the base rules and is more likely good than bad."""
    return ~base_failed() & (model.probability(_votes()) >= 0.5)


def keep_good(texts: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``texts`` whose text is judged good, with their columns as they were.

    Null and empty texts go; repeated rows are judged alike; an empty table
    stays empty.
    """
    columns = [F.col(f"`{c}`") for c in texts.columns]
    # Written once, since the statistics cost far more than the texts' place on disk.
    measured = settle(with_metrics(texts.select(F.struct(*columns).alias("row"), F.col(f"`{text}`").alias("text"))).drop("text"), "measured-texts")
    return measured.where(accepted(fit_votes(measured))).select("row.*")
