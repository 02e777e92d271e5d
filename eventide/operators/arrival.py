"""Arrival-order high-water marks: how far event time had advanced when each
row arrived.

A continuous job decides lateness against the newest event time seen so far
in *arrival* order, not event-time order.  For every row this module computes
the largest event time among valid rows that arrived strictly before it, so a
batch job can say exactly which rows a streaming job would treat as late, and
a streaming job can apply the same rule row by row inside each micro-batch.

The computation is a prefix maximum over the arrival sequence, done without
putting all rows in one task: rows are grouped into blocks of consecutive
arrival positions; each block's maximum is one small row, and a running
maximum over those block rows (one row per block) gives what every block
inherits from the ones before it.  Inside a block a window ordered by arrival
finishes the job.  An optional ``carried`` value folds in the high-water mark
left by earlier micro-batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Consecutive arrival positions per block (and blocks per super-block).
ARRIVAL_BLOCK = 1 << 16


def prior_high_water(
    df: DataFrame,
    order_col: str,
    time_col: str,
    valid: Column | None = None,
    carried: Column | None = None,
    out_col: str = "prior_max",
    block: int = ARRIVAL_BLOCK,
) -> DataFrame:
    """Add ``out_col``: the largest ``time_col`` among rows with ``valid`` true
    and a strictly smaller ``order_col``; null when there is none.

    ``carried`` (a literal or scalar column) is a lower bound from input that
    arrived before ``df`` altogether.
    """
    v = F.lit(True) if valid is None else F.coalesce(valid, F.lit(False))
    t_valid = F.when(v, F.col(time_col))
    x = df.withColumn("_blk", F.floor(F.col(order_col) / F.lit(block)).cast("bigint")).withColumn("_tv", t_valid)
    before_block = _inherited_max(x.groupBy("_blk").agg(F.max("_tv").alias("_bmax")), block)
    within = Window.partitionBy("_blk").orderBy(F.col(order_col)).rangeBetween(Window.unboundedPreceding, -1)
    x = x.withColumn("_local", F.max("_tv").over(within))
    x = x.join(before_block, "_blk", "left")
    parts = [F.col("_local"), F.col("_inherit")]
    if carried is not None:
        parts.append(carried)
    # greatest() skips nulls, so a row with no earlier valid row stays null.
    return x.withColumn(out_col, F.greatest(*parts)).drop("_blk", "_tv", "_local", "_inherit")


def _inherited_max(per_block: DataFrame, block: int) -> DataFrame:
    """For each block, the maximum over all earlier blocks (``_inherit``).

    Blocks are grouped again into super-blocks of ``block`` blocks: the running
    maximum runs within each super-block, and only one row per super-block
    goes through the final single-partition running maximum.  However sparse
    the arrival positions are, no task sees more than ``block`` rows.
    """
    sup = F.floor(F.col("_blk") / F.lit(block)).cast("bigint")
    x = per_block.withColumn("_sup", sup)
    earlier = Window.partitionBy("_sup").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    x = x.withColumn("_in_sup", F.max("_bmax").over(earlier))
    per_sup = x.groupBy("_sup").agg(F.max("_bmax").alias("_smax"))
    before_sup = per_sup.select(
        "_sup", F.max("_smax").over(Window.orderBy("_sup").rowsBetween(Window.unboundedPreceding, -1)).alias("_from_sups")
    )
    return x.join(before_sup, "_sup").select("_blk", F.greatest("_in_sup", "_from_sups").alias("_inherit"))


def windows_closed(ts_sec: Column, prior_sec: Column, size: int, slide: int, delay: int = 0) -> Column:
    """How many of a row's sliding windows were closed when it arrived.

    A window closes once an earlier row's event time reaches its end plus
    ``delay``.  The row's windows end at ``(floor(t / slide) + i) * slide`` for
    ``i`` in ``1 .. size / slide``; those with end ``<= prior - delay`` are closed.
    """
    k = size // slide
    closed = F.floor((prior_sec - F.lit(delay)) / F.lit(slide)).cast("bigint") - F.floor(ts_sec / F.lit(slide)).cast("bigint")
    return F.when(prior_sec.isNull(), F.lit(0)).otherwise(F.least(F.lit(k), F.greatest(F.lit(0), closed))).cast("int")
