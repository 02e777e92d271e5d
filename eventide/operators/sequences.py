"""Ordered per-key sequence detection: failure bursts, back-to-back events,
event patterns and start-to-completion deadlines.

All detectors here look at a key's events in a fixed order (time, then a
tie-breaking sequence such as the event id) and only relate events that are
at most a bounded time apart.  That bound lets the work for one key be split
by time: events are cut into *slices* of ``slice_seconds`` per key, and each
slice also receives, as read-only context, the few events of the
neighbouring slice that lie within the bound.  A slice then decides exactly
the results it owns, so a key holding a large share of all events (an
attacked account, a hot order) is spread over many tasks instead of one.

Every step is a DataFrame expression: one shuffle on (key, slice), then
window functions and aggregations that reuse that partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.durations import to_seconds

# Slices are SLICE_FACTOR times as long as the context they need, so that the
# copied context stays a small fraction of the data.  Rules with a long reach
# get shorter ones, since a slice is what one task has to hold of a busy key.
MIN_SLICE_SECONDS = 300
LONG_SLICE_SECONDS = 4 * 3600
SLICE_FACTOR = 64


def default_slice_seconds(reach_seconds: int) -> int:
    return max(MIN_SLICE_SECONDS, min(SLICE_FACTOR * reach_seconds, LONG_SLICE_SECONDS), 2 * reach_seconds)


def time_slices(
    df: DataFrame,
    key: str,
    sec_col: str,
    slice_seconds: int,
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Assign every row to its key's time slice and copy boundary rows as context.

    Adds ``_slice`` (the slice index) and ``_own`` (true for the slice the row
    belongs to).  A row within ``before`` seconds of the next slice's start is
    copied into that slice, and a row within ``after`` seconds of its own
    slice's start is copied into the previous slice, both with ``_own`` false.
    The rows are then hash-partitioned by (key, slice).
    """
    if slice_seconds < max(before, after, 1):
        raise ValueError("slice_seconds must cover the context on either side")
    sec = F.col(sec_col)
    s = F.floor(sec / F.lit(slice_seconds)).cast("bigint")
    own = F.struct(s.alias("s"), F.lit(True).alias("o"))
    places = [own]
    if before:
        places.append(F.when(sec >= (s + 1) * slice_seconds - before, F.struct((s + 1).alias("s"), F.lit(False).alias("o"))))
    if after:
        places.append(F.when(sec < s * slice_seconds + after, F.struct((s - 1).alias("s"), F.lit(False).alias("o"))))
    placed = df.withColumn("_place", F.explode(F.filter(F.array(*places), lambda p: p.isNotNull())))
    placed = placed.withColumn("_slice", F.col("_place.s")).withColumn("_own", F.col("_place.o")).drop("_place")
    return placed.repartition(key, "_slice")


def _prepare(
    events: DataFrame,
    key: str,
    sec_col: str,
    dedup_cols: list[str],
    slice_seconds: int,
    before: int,
    after: int,
) -> DataFrame:
    sliced = time_slices(events, key, sec_col, slice_seconds, before, after)
    # Copies of one event share key and time, hence slice: merging them here
    # reuses the (key, slice) partitioning instead of shuffling by event id.
    return sliced.dropDuplicates([key, "_slice", *dedup_cols])


def adjacent_runs(
    events: DataFrame,
    key: str,
    sec_col: str,
    order_cols: list[str],
    is_hit: Column,
    length: int,
    within: int | str,
    id_col: str = "event_id",
    dedup_cols: list[str] | None = None,
    slice_seconds: int | None = None,
) -> DataFrame:
    """Runs of ``length`` consecutive events of a key that all satisfy ``is_hit``,
    where the last is less than ``within`` after the first.

    Consecutive means no other event of the key lies between them in
    ``(sec_col, *order_cols)`` order; any other event breaks the run.  Runs
    may overlap.  Output: key, first_sec, last_sec, first_id, last_id.
    """
    within_s = to_seconds(within)
    slice_s = slice_seconds or default_slice_seconds(within_s)
    x = events.withColumn("_hit", F.coalesce(is_hit, F.lit(False)))
    x = _prepare(x, key, sec_col, dedup_cols or [id_col], slice_s, before=within_s, after=0)
    w = Window.partitionBy(key, "_slice").orderBy(sec_col, *order_cols)
    back = length - 1
    cond = F.col("_own") & F.col("_hit")
    for j in range(1, length):
        cond = cond & F.coalesce(F.lag("_hit", j).over(w), F.lit(False))
    first_sec = F.lag(sec_col, back).over(w) if back else F.col(sec_col)
    first_id = F.lag(id_col, back).over(w) if back else F.col(id_col)
    marked = x.select(
        key,
        cond.alias("_match"),
        first_sec.alias("first_sec"),
        F.col(sec_col).alias("last_sec"),
        first_id.alias("first_id"),
        F.col(id_col).alias("last_id"),
    )
    return marked.where(F.col("_match") & ((F.col("last_sec") - F.col("first_sec")) < within_s)).drop("_match")


def deadline_bursts(
    events: DataFrame,
    key: str,
    sec_col: str,
    order_cols: list[str],
    is_hit: Column,
    gap: int | str,
    min_count: int,
    dedup_cols: list[str],
    slice_seconds: int | None = None,
) -> DataFrame:
    """Bursts of hits collected until deadlines.

    Per key, in ``(sec_col, *order_cols)`` order: a hit at ``t`` joins a
    buffer and sets a deadline at ``t + gap``; any other event empties the
    buffer but cancels no deadline; every deadline empties the buffer and,
    when it held at least ``min_count`` hits, gives a result.  Events at
    exactly a deadline's time come before it, and deadlines after the last
    event still fire.  Output: key, first_sec, last_sec, hits, closed_sec (the
    deadline's time).

    Deadlines are rows too: each hit adds one at ``t + gap``, and the buffer
    between two resets (other events or deadlines) is a segment numbered by
    a running count of resets.  A slice owns the deadlines that fall in it;
    the buffer a deadline empties only holds hits of the last ``gap`` seconds,
    whose own resets come from hits of the ``gap`` before, so two gaps of
    context are enough.
    """
    gap_s = to_seconds(gap)
    slice_s = slice_seconds or default_slice_seconds(2 * gap_s)
    x = events.withColumn("_hit", F.coalesce(is_hit, F.lit(False)))
    x = _prepare(x, key, sec_col, dedup_cols, slice_s, before=2 * gap_s, after=0)
    # Each event row also yields its deadline row (for hits) in the same pass.
    event = F.struct(F.col(sec_col).alias("t"), F.lit(0).alias("kind"), F.col("_hit").alias("hit"))
    deadline = F.when(
        F.col("_hit"), F.struct((F.col(sec_col) + gap_s).alias("t"), F.lit(1).alias("kind"), F.lit(False).alias("hit"))
    )
    both = x.select(
        key, "_slice", *order_cols, F.explode(F.filter(F.array(event, deadline), lambda r: r.isNotNull())).alias("_r")
    ).select(key, "_slice", *order_cols, F.col("_r.t").alias("_t"), F.col("_r.kind").alias("_kind"), F.col("_r.hit").alias("_hit"))
    is_reset = (F.col("_kind") == 1) | ~F.col("_hit")
    w = Window.partitionBy(key, "_slice").orderBy("_t", "_kind", *order_cols)
    seg = F.coalesce(F.sum(is_reset.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    segmented = both.select(key, "_slice", "_t", "_kind", "_hit", is_reset.alias("_reset"), seg.alias("_seg"))
    per_segment = segmented.groupBy(key, "_slice", "_seg").agg(
        F.sum(F.col("_hit").cast("int")).alias("hits"),
        F.min(F.when(F.col("_hit"), F.col("_t"))).alias("first_sec"),
        F.max(F.when(F.col("_hit"), F.col("_t"))).alias("last_sec"),
        F.max(F.when(F.col("_reset"), F.col("_kind"))).alias("_closer_kind"),
        F.max(F.when(F.col("_reset"), F.col("_t"))).alias("_closer_t"),
    )
    lo = F.col("_slice") * slice_s
    owned = (F.col("_closer_t") >= lo) & (F.col("_closer_t") < lo + slice_s)
    return per_segment.where(
        (F.col("_closer_kind") == 1) & owned & (F.col("hits") >= min_count)
    ).select(key, "first_sec", "last_sec", F.col("hits").cast("bigint"), F.col("_closer_t").alias("closed_sec"))


def next_event_outcome(
    events: DataFrame,
    key: str,
    sec_col: str,
    order_cols: list[str],
    is_start: Column,
    is_done: Column,
    within: int | str,
    id_col: str,
    dedup_cols: list[str],
    strict: bool = True,
    slice_seconds: int | None = None,
) -> DataFrame:
    """Settle every start event by what follows it within ``within``.

    Strict: the very next event of the key settles a start: ``paid`` if it is
    a completion less than ``within`` later, ``timeout`` if there is none or
    it comes ``within`` or later, otherwise ``interrupted``.  Relaxed: a start
    is ``paid`` by the earliest later completion less than ``within`` after
    it, whatever lies between, else ``timeout``.  ``resolved_sec`` is the
    settling event's time, or the start plus ``within`` for a timeout.
    Output: key, start_id, start_sec, resolved_sec, status.
    """
    within_s = to_seconds(within)
    slice_s = slice_seconds or default_slice_seconds(within_s)
    x = events.withColumn("_start", F.coalesce(is_start, F.lit(False))).withColumn(
        "_done", F.coalesce(is_done, F.lit(False))
    )
    x = _prepare(x, key, sec_col, dedup_cols, slice_s, before=0, after=within_s)
    sec = F.col(sec_col)
    if strict:
        w = Window.partitionBy(key, "_slice").orderBy(sec_col, *order_cols)
        nxt_sec, nxt_done = F.lead(sec_col).over(w), F.lead("_done").over(w)
        settled = x.select(key, id_col, sec_col, "_start", "_own", nxt_sec.alias("_ns"), nxt_done.alias("_nd"))
        timed_out = F.col("_ns").isNull() | ((F.col("_ns") - sec) >= within_s)
        status = F.when(timed_out, "timeout").when(F.col("_nd"), "paid").otherwise("interrupted")
        resolved = F.when(timed_out, sec + within_s).otherwise(F.col("_ns"))
    else:
        rev = Window.partitionBy(key, "_slice").orderBy(*[F.col(c).desc() for c in [sec_col, *order_cols]])
        first_done = F.min(F.when(F.col("_done"), sec)).over(rev.rowsBetween(Window.unboundedPreceding, -1))
        settled = x.select(key, id_col, sec_col, "_start", "_own", first_done.alias("_ns"))
        paid = F.col("_ns").isNotNull() & ((F.col("_ns") - sec) < within_s)
        status = F.when(paid, "paid").otherwise("timeout")
        resolved = F.when(paid, F.col("_ns")).otherwise(sec + within_s)
    return settled.where(F.col("_start") & F.col("_own")).select(
        key,
        F.col(id_col).alias("start_id"),
        F.col(sec_col).alias("start_sec"),
        resolved.alias("resolved_sec"),
        status.alias("status"),
    )
