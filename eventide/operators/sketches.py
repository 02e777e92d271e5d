"""Bounded-memory summaries: frequent keys and distinct counts.

Frequent keys use Spark's mergeable frequent-items sketches.  A sketch tracks
a fixed number of keys, however many distinct ones the data has, and is built
in each task before anything is shuffled.  A reported count lies in
``[true count, true count + e * N]`` for ``N`` summarised rows.

Distinct counts use HyperLogLog sketches, built per grain and unioned.
"""

from __future__ import annotations

import math

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def tracked_for(error: float) -> int:
    """Keys that a sketch has to track for an error bound of ``error * N``.

    A sketch whose table has ``2**k`` slots, of which it fills three quarters,
    errs by at most ``3.5 / 2**k`` of its rows.
    """
    return 3 * 2 ** max(3, math.ceil(math.log2(3.5 / error))) // 4


def grain_index(ts: str, grain: int) -> Column:
    return F.floor(F.unix_seconds(F.col(ts)) / F.lit(grain)).cast("bigint")


def merge_per_window(per_grain: DataFrame, merges: dict[str, Callable[[str], Column]], grain: int, size: int, slide: int) -> DataFrame:
    """Merge the summaries of grains ``_g`` into those of sliding windows, as ``_end`` and the merged columns.

    Grains are put into blocks as long as a window.  Within a block, summaries
    are merged step by step from its start to each grain and from each grain to
    its end.  A window lies in two blocks at most, so it only joins the end of
    one and the start of the next, however many grains it holds.
    """
    n = size // grain
    first = F.floor(F.col("_g") / F.lit(n)).cast("bigint") * n  # of the block
    rows = per_grain.withColumn("_block", first)
    up, down = (Window.partitionBy("_block").orderBy(order) for order in (F.asc("_g"), F.desc("_g")))
    so_far = [merge(name).over(up.rowsBetween(Window.unboundedPreceding, 0)).alias(f"{name}_so_far") for name, merge in merges.items()]
    to_come = [merge(name).over(down.rowsBetween(Window.unboundedPreceding, 0)).alias(f"{name}_to_come") for name, merge in merges.items()]
    # A merged start also serves the windows that end in the empty grains after it, and a merged end those that begin in the ones before.
    until = F.coalesce(F.lead("_g").over(up), F.col("_block") + n) - 1
    since = F.coalesce(F.lag("_g").over(up) + 1, F.col("_block") + 1)
    rows = rows.select("_g", until.alias("_until"), since.alias("_since"), *so_far, *to_come)
    starts = F.struct((F.col("_g") + 1).alias("low"), (F.col("_until") + 1).alias("high"), *[F.col(f"{name}_so_far").alias(name) for name in merges])
    ends = F.struct((F.col("_since") + n).alias("low"), (F.col("_g") + n).alias("high"), *[F.col(f"{name}_to_come").alias(name) for name in merges])
    halves = rows.select(F.explode(F.array(starts, ends)).alias("_half")).where("_half.low <= _half.high")
    windows = halves.select(F.explode(F.sequence("_half.low", "_half.high")).alias("_end"), *[F.col(f"_half.{name}").alias(name) for name in merges])
    windows = windows.withColumn("_end", F.col("_end") * grain).where((F.col("_end") - size) % slide == 0)
    return windows.groupBy("_end").agg(*[merge(name).alias(name) for name, merge in merges.items()])


def _ranked(summaries: DataFrame, key: str, n: int, tracked: int, *keep: str) -> DataFrame:
    """The ``n`` most frequent keys of each sketch ``_sk``; ties go to the smaller key."""
    found = F.call_function("approx_top_k_estimate", F.col("_sk"), F.lit(tracked))
    ordered = F.array_sort(F.transform(found, lambda x: F.struct((-x["count"]).alias("less"), x["item"].alias("item"))))
    best = summaries.select(*keep, F.posexplode(F.slice(ordered, 1, n)).alias("_at", "_best"))
    return best.select(
        *keep, (F.col("_at") + 1).cast("int").alias("rank"), F.col("_best.item").alias(key), (-F.col("_best.less")).cast("bigint").alias("cnt")
    )


def approx_top_per_window(
    df: DataFrame,
    key: str,
    ts: str,
    size: int,
    slide: int,
    n: int,
    error: float,
) -> DataFrame:
    """Top ``n`` keys per sliding window from one sketch per grain.

    Reported counts lie in ``[c, c + error * N]`` where ``N`` is the window's
    row count.  Columns: window_end, rank, key, cnt.
    """
    grain, tracked = math.gcd(size, slide), tracked_for(error)
    summary = F.call_function("approx_top_k_accumulate", F.col(key), F.lit(tracked))
    per_grain = df.where(F.col(ts).isNotNull()).groupBy(grain_index(ts, grain).alias("_g")).agg(summary.alias("_sk"))
    combine = {"_sk": lambda name: F.call_function("approx_top_k_combine", F.col(name), F.lit(tracked))}
    merged = merge_per_window(per_grain, combine, grain, size, slide)
    merged = merged.select(F.timestamp_seconds("_end").alias("window_end"), "_sk")
    return _ranked(merged, key, n, tracked, "window_end")


def approx_top_overall(df: DataFrame, key: str, n: int, error: float) -> DataFrame:
    """Top ``n`` keys overall from one sketch per task, merged at the end.

    Reported counts lie in ``[c, c + error * N]``.  Columns: rank, key, cnt.
    """
    tracked = tracked_for(error)
    summary = F.call_function("approx_top_k_accumulate", F.col(key), F.lit(tracked))
    return _ranked(df.agg(summary.alias("_sk")), key, n, tracked)


def approx_distinct_per_window(
    df: DataFrame, value: str, ts: str, size: int, slide: int, lg_k: int = 14
) -> DataFrame:
    """Estimated distinct ``value`` and exact row count per sliding window.

    One HyperLogLog sketch per grain (2^lg_k registers, about 0.8% relative
    error at lg_k=14), unioned over the window's grains.  The estimate is
    capped by the row count.  Columns: window_end, visitors, views.
    """
    grain = math.gcd(size, slide)
    per_grain = df.where(F.col(ts).isNotNull()).groupBy(grain_index(ts, grain).alias("_g")).agg(
        F.hll_sketch_agg(value, lg_k).alias("_sk"), F.count(F.lit(1)).alias("_n")
    )
    merged = merge_per_window(per_grain, {"_sk": F.hll_union_agg, "_n": F.sum}, grain, size, slide)
    return merged.select(
        F.timestamp_seconds("_end").alias("window_end"),
        F.least(F.hll_sketch_estimate("_sk"), F.col("_n")).cast("bigint").alias("visitors"),
        F.col("_n").cast("bigint").alias("views"),
    )
