"""What shop users do over time: visits, returns, carts, purchases and the items they go on to.

All jobs read the good lines of the behaviour log; a behaviour counts as a
view, cart or purchase only if it is exactly ``pv``, ``cart`` or ``buy``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.durations import to_seconds
from eventide.operators.ranking import top_n
from eventide.operators.runs import linked_runs
from eventide.operators.sequences import time_slices
from eventide.plans.leaderboards import behavior_events, page_views_of

GAP = "30 minutes"


def _count_if(condition: Column) -> Column:
    return F.coalesce(F.sum(condition.cast("bigint")), F.lit(0))


def user_sessions(spark: SparkSession, base: str, gap: int | str = GAP) -> DataFrame:
    """Visits of each user: a new one starts ``gap`` or more after the action before."""
    return sessions_of(behavior_events(spark, base), gap)


def sessions_of(events: DataFrame, gap: int | str = GAP) -> DataFrame:
    """``user_id, start_ts, end_ts, actions, views, buys`` of each visit.

    Actions within one span of ``gap`` seconds always belong together, so they
    are first summed per user and span, before anything is shuffled.  What has
    to be put in order is one row per user and span, however busy the user.
    """
    gap_s = to_seconds(gap)
    sec = F.unix_seconds("ts")
    spans = events.groupBy("user_id", F.floor(sec / F.lit(gap_s)).cast("bigint").alias("_span")).agg(
        F.min(sec).alias("_first"),
        F.max(sec).alias("_last"),
        F.count(F.lit(1)).alias("_actions"),
        _count_if(F.col("behavior") == "pv").alias("_views"),
        _count_if(F.col("behavior") == "buy").alias("_buys"),
    )
    by_user = Window.partitionBy("user_id").orderBy("_span")
    starts = F.coalesce(F.col("_first") - F.lag("_last").over(by_user) >= gap_s, F.lit(True))
    visits = spans.withColumn("_starts", starts.cast("int"))
    visits = visits.withColumn("_visit", F.sum("_starts").over(by_user))
    return (
        visits.groupBy("user_id", "_visit")
        .agg(
            F.timestamp_seconds(F.min("_first")).alias("start_ts"),
            F.timestamp_seconds(F.max("_last")).alias("end_ts"),
            F.sum("_actions").alias("actions"),
            F.sum("_views").alias("views"),
            F.sum("_buys").alias("buys"),
        )
        .drop("_visit")
    )


def next_items(spark: SparkSession, base: str, n: int = 5, gap: int | str = GAP) -> DataFrame:
    """For every item, the ``n`` items that its viewers most often view next."""
    return next_items_of(page_views_of(behavior_events(spark, base)), n, gap)


def next_items_of(views: DataFrame, n: int = 5, gap: int | str = GAP, slice_seconds: int | None = None) -> DataFrame:
    """``item_id, rank, next_item_id, moves``.

    A move is a user's view of another item less than ``gap`` after the view
    just before.  Users' views are cut into time slices that also see the last
    ``gap`` before them, so a crawler's views are spread; moves are counted
    per pair of items in each task before they are shuffled.
    """
    gap_s = to_seconds(gap)
    rows = views.select("user_id", "item_id", "line_id", F.unix_seconds("ts").alias("_sec"))
    rows = time_slices(rows, "user_id", "_sec", slice_seconds or 8 * gap_s, before=gap_s)
    by_user = Window.partitionBy("user_id", "_slice").orderBy("_sec", "line_id")
    rows = rows.select("_own", "_sec", F.lag("_sec").over(by_user).alias("_before"), F.lag("item_id").over(by_user).alias("_from"), F.col("item_id").alias("next_item_id"))
    moved = F.col("_own") & (F.col("_from") != F.col("next_item_id")) & (F.col("_sec") - F.col("_before") < gap_s)
    moves = rows.where(moved).groupBy(F.col("_from").alias("item_id"), "next_item_id").agg(F.count(F.lit(1)).alias("moves"))
    ranked = top_n(moves, ["item_id"], [F.desc("moves"), F.asc("next_item_id")], n)
    return ranked.select("item_id", F.col("rank").cast("int"), "next_item_id", "moves")


def abandoned_carts(spark: SparkSession, base: str) -> DataFrame:
    """Items that users put into the cart and didn't buy at that time or later.

    The latest cart and purchase per user and item are two maxima, which need
    neither a join nor an order.
    """
    sec = F.unix_seconds("ts")
    latest = behavior_events(spark, base).where(F.col("behavior").isin("cart", "buy")).groupBy("user_id", "item_id").agg(
        F.max(F.when(F.col("behavior") == "cart", sec)).alias("_cart"), F.max(F.when(F.col("behavior") == "buy", sec)).alias("_buy")
    )
    open_ = F.col("_cart").isNotNull() & F.coalesce(F.col("_buy") < F.col("_cart"), F.lit(True))
    return latest.where(open_).select("user_id", "item_id", F.timestamp_seconds("_cart").alias("added_ts"))


def user_retention(spark: SparkSession, base: str) -> DataFrame:
    """How many users of each first day come back how many days later.

    Users are reduced to one row per active day before they are put in order.
    """
    days = behavior_events(spark, base).select("user_id", F.to_date("ts").alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("user_id"))
    active = days.select(first.alias("cohort_day"), F.date_diff("day", first).alias("days_later"))
    counts = active.groupBy("cohort_day", "days_later").agg(F.count(F.lit(1)).alias("active_users"))
    of_cohort = F.max(F.when(F.col("days_later") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_day"))
    return counts.select("cohort_day", "days_later", "active_users", of_cohort.alias("cohort_users"))


def purchase_paths(spark: SparkSession, base: str) -> DataFrame:
    """What led up to each purchase: the buyer's views and carts of the item since the purchase before."""
    return purchase_paths_of(behavior_events(spark, base))


def purchase_paths_of(events: DataFrame, slice_seconds: int = 86400) -> DataFrame:
    """``line_id, user_id, item_id, bought_ts, first_ts, views, carts`` of each purchase.

    A path is a run of a user's rows on an item that a purchase ends; it may
    be of any length and age.
    """
    is_ = {name: F.col("behavior") == name for name in ("pv", "cart", "buy")}
    rows = events.withColumn("_sec", F.unix_seconds("ts"))
    paths = linked_runs(
        rows,
        ["user_id", "item_id"],
        ["_sec", "line_id"],
        lambda before, _: before["behavior"] != "buy",
        {
            "line_id": ("max", F.when(is_["buy"], F.col("line_id"))),
            "bought_ts": ("max", F.when(is_["buy"], F.col("ts"))),
            "first_ts": ("min", F.col("ts")),
            "views": ("sum", is_["pv"].cast("bigint")),
            "carts": ("sum", is_["cart"].cast("bigint")),
        },
        state=["behavior"],
        slice_seconds=slice_seconds,
    )
    return paths.where("line_id is not null").select("line_id", "user_id", "item_id", "bought_ts", "first_ts", "views", "carts")
