"""Remove passages of three or more lines that a corpus has seen before.

Every three consecutive lines form a window; a text with fewer lines is one
window as a whole, so its later copies go too.  Windows are hashed and counted
over all documents; of a repeated one the first occurrence stays, and the
lines under its later occurrences are removed.  Overlapping windows join, so
a long repeated passage goes as a whole, while a single common line within a
longer text stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import settle

LINES = 3
_KEY = ("key", "text_hash")


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _windows(documents: DataFrame, key: str, text: str) -> DataFrame:
    """``key, text_hash``, the ``place`` and ``last`` line and the 128-bit hash ``h1, h2`` of each window with a word."""
    body = F.col(f"`{text}`")

    def hashed(lines: Column) -> Column:
        starts = F.slice(lines, 1, F.greatest(F.size(lines) - (LINES - 1), F.lit(1)))

        def window(line: Column, at: Column) -> Column:
            # Lines after the end of a short text are null, which neither adds to the hash nor to the text.
            own = [line, *[F.get(lines, at + k) for k in range(1, LINES)]]
            blank = F.length(F.btrim(F.concat_ws("", *own), F.lit(" \t\x0b\x0c\r"))) == 0
            last = F.least(at + LINES, F.size(lines)) - 1
            return F.when(~blank, F.struct(last.alias("last"), F.xxhash64(*own).alias("h1"), F.xxhash64(F.lit(1), *own).alias("h2")))

        return F.transform(starts, window)

    windows = F.transform(F.array(_lines(body)), hashed)[0]
    rows = documents.select(F.col(f"`{key}`").alias("key"), F.xxhash64(body).alias("text_hash"), F.posexplode(windows).alias("place", "hash"))
    return rows.where("hash is not null").select(*_KEY, "place", "hash.*")


def mark_repeated_lines(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with ``repeated_lines``: the sorted places (from 0) of lines to remove.

    What comes first is decided by the key, then by the place in the text.
    Rows that agree in key and text count as one document, so neither loses
    lines to the other.  Null and blank texts have no window; they get an
    empty list.  A column of that name is replaced.
    """
    windows = _windows(documents, key, text)
    spot = F.struct(*_KEY, "place")
    repeated = windows.groupBy("h1", "h2").agg(F.count("*").alias("n"), F.min(spot).alias("first")).where("n > 1").drop("n")
    # Written first, so that the join can split a window that very many documents share.
    repeated = settle(repeated, "repeated-windows")
    later = windows.join(repeated.hint("shuffle_hash"), ["h1", "h2"]).where(spot > F.col("first"))
    places = later.groupBy(*_KEY).agg(F.collect_set(F.struct("place", "last")).alias("places"))
    covered = F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p["place"], p["last"]))))
    places = places.select(F.struct(*_KEY).alias("of"), F.sort_array(covered).alias("places"))
    kept = [F.col(f"d.`{c}`") for c in documents.columns if c.lower() != "repeated_lines"]
    same = F.col(f"d.`{key}`").eqNullSafe(F.col("p.of.key")) & (F.xxhash64(F.col(f"d.`{text}`")) == F.col("p.of.text_hash"))
    # Both joins grow with the corpus; the hints plan them alike at every size and spare sorting the texts.
    joined = documents.alias("d").join(settle(places, "repeated-lines").hint("shuffle_hash").alias("p"), same, "left")
    return joined.select(*kept, F.coalesce("p.places", F.array().cast("array<int>")).alias("repeated_lines"))


def without_lines(text: Column, places: Column) -> Column:
    """The text without the lines at these places."""

    def rest(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), places)
        return F.array_join(F.transform(kept, lambda k: F.get(lines, k)), "\n")

    return F.when(F.size(places) == 0, text).otherwise(F.transform(F.array(_lines(text)), rest)[0])


def drop_repeated_lines(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with the same columns and rows, repeated passages cut from the text."""
    plain = documents.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"), F.struct("*").alias("row"))
    marked = mark_repeated_lines(plain, "key", "text")
    cut = marked.withColumn("row", F.col("row").withField(f"`{text}`", without_lines(F.col("text"), F.col("repeated_lines"))))
    return cut.select("row.*")
