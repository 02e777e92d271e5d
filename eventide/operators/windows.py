"""Sliding event-time windows over batch DataFrames.

Windows hold ``[start, end)``, start every ``slide`` seconds, are aligned to
the epoch and are labelled by their exclusive end.  A window with no rows
gives no output.

Rather than copying every input row into each of its ``size / slide``
windows (what ``F.window`` with a slide does), rows are first reduced to one
partial aggregate per *grain* (the greatest common divisor of size and slide)
and key.  All times inside one grain fall in exactly the same windows, so
only the partials are fanned out to windows and merged.  The fan-out then
costs ``size / slide`` rows per distinct (grain, key) instead of per input
row, and the first aggregation combines map-side before its shuffle, which
also absorbs hot keys.  Counts can be taken back when a window is over, so
they need no fan-out before they are merged (``sliding_count``).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.durations import to_seconds

_TASKS_PER_PARTITION = 4
# A stretch of windows is this many times as long as the windows that one row lies in.
_STRETCH = 8


def epoch_seconds(ts: str | Column) -> Column:
    """Whole epoch seconds (floored) of a timestamp column."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_seconds(c)


def _windows_of_grain(grain_idx: Column, grain: int, size: int, slide: int) -> tuple[Column, Column]:
    """The first and last window holding a grain; window j starts at ``j * slide``."""
    lo = grain_idx * grain
    # Windows cover a grain when start <= lo and start + size >= lo + grain.
    first = F.ceil((lo + grain - F.lit(size)) / F.lit(slide)).cast("bigint")
    return first, F.floor(lo / F.lit(slide)).cast("bigint")


def window_ends_of_grain(grain_idx: Column, grain: int, size: int, slide: int) -> Column:
    """Array of the end times (epoch seconds) of every window holding a grain."""
    j_lo, j_hi = _windows_of_grain(grain_idx, grain, size, slide)
    # The ends form one arithmetic run; a plain sequence() keeps this inside
    # generated code.  When windows are shorter than the slide a grain may lie
    # in none, and sequence() would count down, hence the guard.
    ends = F.sequence(j_lo * slide + size, j_hi * slide + size, F.lit(slide).cast("bigint"))
    return F.when(j_lo <= j_hi, ends).otherwise(F.array().cast("array<bigint>"))


def sliding_aggregate(
    df: DataFrame,
    keys: list[str],
    ts: str,
    size: int | str,
    slide: int | str,
    partial: list[Column],
    merge: list[Column],
    cluster_by_window: bool = False,
) -> DataFrame:
    """Aggregate ``df`` per key and sliding window.

    ``partial`` are aggregate expressions computed per (grain, keys); ``merge``
    are aggregate expressions over those partial columns per (window, keys).
    The result has ``window_end`` (timestamp), the keys and the merged columns.

    With ``cluster_by_window`` the fanned-out partials are hash-partitioned by
    window only, so a following per-window step (ranking, report rendering)
    reuses that partitioning instead of shuffling again.
    """
    size_s, slide_s = to_seconds(size), to_seconds(slide)
    grain = math.gcd(size_s, slide_s)
    sec = epoch_seconds(ts)
    grain_idx = F.floor(sec / F.lit(grain)).cast("bigint").alias("_grain")
    pre = df.where(F.col(ts).isNotNull()).groupBy(grain_idx, *keys).agg(*partial)
    fanned = pre.select(
        F.explode(window_ends_of_grain(F.col("_grain"), grain, size_s, slide_s)).alias("_end"),
        *keys,
        *[c for c in pre.columns if c not in keys and c != "_grain"],
    )
    if cluster_by_window:
        fanned = fanned.repartition("_end")
    out = fanned.groupBy("_end", *keys).agg(*merge)
    return out.select(F.timestamp_seconds(F.col("_end")).alias("window_end"), *keys, *[
        c for c in out.columns if c not in keys and c != "_end"
    ])


def sliding_count(
    df: DataFrame,
    keys: list[str],
    ts: str,
    size: int | str,
    slide: int | str,
    count_col: str = "cnt",
    cluster_by_window: bool = False,
    together: list[str] | None = None,
) -> DataFrame:
    """Rows per key and sliding window, as ``window_end, *keys, cnt``.

    A grain's rows count from its first window on and stop after its last one,
    so a running sum over these changes gives a key's counts.  Only two changes
    per (grain, key) are sorted, and windows are spelled out last, on their way
    to the next step.  A busy key puts two rows for each grain of the time span
    into one task, never its raw rows.

    ``together`` names some of the keys: rows that are equal in them are counted
    in one task for a stretch of windows, whose number is added as ``_stretch``.
    A step per window, stretch and these keys then needs no shuffle of its own,
    and a busy group is spread over its stretches.
    """
    size_s, slide_s = to_seconds(size), to_seconds(slide)
    grain = math.gcd(size_s, slide_s)
    grain_idx = F.floor(epoch_seconds(ts) / F.lit(grain)).cast("bigint").alias("_grain")
    partial = df.where(F.col(ts).isNotNull()).groupBy(grain_idx, *keys).agg(F.count(F.lit(1)).alias("_c"))
    # A task puts out many times the rows that it reads, hence the higher number of smaller tasks.
    tasks = _TASKS_PER_PARTITION * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    first, last = _windows_of_grain(F.col("_grain"), grain, size_s, slide_s)
    partial = partial.where(first <= last)
    dealt_by = keys
    if together:
        length = _STRETCH * math.ceil(size_s / slide_s)
        stretches = F.sequence(F.floor(first / F.lit(length)), F.floor(last / F.lit(length)))
        partial = partial.select("*", F.explode(stretches).alias("_stretch"))
        start = F.col("_stretch") * length
        first, last = F.greatest(first, start), F.least(last, start + (length - 1))
        keys, dealt_by = [*keys, "_stretch"], [*together, "_stretch"]
    changes = F.array(
        F.struct(first.alias("_j"), F.col("_c").alias("_change")), F.struct((last + 1).alias("_j"), (-F.col("_c")).alias("_change"))
    )
    changed = partial.repartition(tasks, *dealt_by).select(*keys, F.inline(changes))

    in_order = Window.partitionBy(*keys).orderBy("_j")
    so_far = F.sum("_change").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counts = changed.select(*keys, "_j", so_far.alias(count_col), F.lead("_j").over(in_order).alias("_next"))
    # Of several changes at one window, the last one has them all.
    held = counts.where((F.col(count_col) > 0) & (F.col("_next") > F.col("_j")))
    out = held.select(F.explode(F.sequence("_j", F.col("_next") - 1)).alias("_j"), *keys, count_col)
    out = out.select(F.timestamp_seconds(F.col("_j") * slide_s + size_s).alias("window_end"), *keys, count_col)
    return out.repartition("window_end") if cluster_by_window else out


def sliding_min(
    df: DataFrame,
    keys: list[str],
    ts: str,
    value: str,
    size: int | str,
    slide: int | str,
    out_col: str,
    cluster_by_window: bool = False,
) -> DataFrame:
    """Lowest ``value`` per key and sliding window, as ``window_end, *keys, out_col``."""
    return sliding_aggregate(
        df,
        keys,
        ts,
        size,
        slide,
        [F.min(value).alias("_m")],
        [F.min("_m").alias(out_col)],
        cluster_by_window,
    )


def tumbling_start(ts: str | Column, width: int | str) -> Column:
    """Start of the epoch-aligned tumbling window of ``width`` holding ``ts``."""
    w = to_seconds(width)
    sec = epoch_seconds(ts)
    return F.timestamp_seconds(F.floor(sec / F.lit(w)).cast("bigint") * w)
