"""Sliding-window leaderboards and the window counts behind them.

Behaviour log: most viewed items per hour every 5 minutes (and the same job
for other behaviours, categories, items per category and users).  Access log:
most requested URLs and most active client IPs per minute every 5 seconds.
Each job reads raw lines, parses them with the validating parsers (bad lines
are left out), counts per key and window, and ranks per window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.durations import to_seconds
from eventide.operators import ingest
from eventide.operators.ranking import leaderboard_report, top_n
from eventide.operators.windows import sliding_count
from eventide.session import use_utc
from eventide.sources.tables import read_table

HOUR, FIVE_MINUTES = "60 minutes", "5 minutes"
MINUTE, FIVE_SECONDS = "1 minute", "5 seconds"


# ---------------------------------------------------------------- inputs


def behavior_events(spark: SparkSession, base: str, seen: Observation | None = None) -> DataFrame:
    """Typed behaviour rows of the good lines of ``behavior_lines``."""
    use_utc(spark)
    parsed = ingest.parse_behavior(read_table(spark, base, "behavior_lines"))
    return ingest.good(ingest.count_bad(parsed, seen), ingest.BEHAVIOR_COLUMNS)


def access_requests(spark: SparkSession, base: str, seen: Observation | None = None) -> DataFrame:
    """Typed requests of the good lines of ``access_log_lines``."""
    use_utc(spark)
    parsed = ingest.parse_access_log(read_table(spark, base, "access_log_lines"))
    return ingest.good(ingest.count_bad(parsed, seen), ingest.ACCESS_COLUMNS)


# ---------------------------------------------------------- generic form


def leaderboard(
    events: DataFrame,
    key: str,
    ts: str = "ts",
    size: int | str = HOUR,
    slide: int | str = FIVE_MINUTES,
    n: int = 5,
    group_by: list[str] | None = None,
) -> DataFrame:
    """Top ``n`` keys by row count per sliding window (and optional extra groups).

    Ranks follow the count descending, ties broken by the key ascending
    (code-point order for strings).  Columns: window_end, *group_by, rank, key, cnt.
    """
    groups = list(group_by or [])
    # Without groups, counts are made per key and the ranking then moves at most n rows per window and task.
    # With groups that would be nearly all rows, so a group's keys are counted where they are ranked.
    counts = sliding_count(events, groups + [key], ts, size, slide, together=groups)
    ranked_in = ["window_end", *groups, "_stretch"] if groups else ["window_end"]
    ranked = top_n(counts, ranked_in, [F.col("cnt").desc(), F.col(key).asc()], n)
    return ranked.select("window_end", *groups, F.col("rank").cast("int"), key, "cnt")


# --------------------------------------------------------- behaviour log


def page_views_of(events: DataFrame, behavior: str = "pv") -> DataFrame:
    """Rows whose trimmed behaviour equals ``behavior`` exactly (case matters)."""
    return events.where(F.col("behavior") == behavior)


def page_views(spark: SparkSession, base: str) -> DataFrame:
    """Page-view events: typed behaviour rows whose behaviour is exactly ``pv``."""
    return page_views_of(behavior_events(spark, base)).select(
        "line_id", "user_id", "item_id", "category_id", "ts"
    )


def item_window_counts(spark: SparkSession, base: str, size=HOUR, slide=FIVE_MINUTES) -> DataFrame:
    """Page views per item in every sliding hour window (each view adds to 12 windows)."""
    views = page_views_of(behavior_events(spark, base))
    return sliding_count(views, ["item_id"], "ts", size, slide)


def behavior_window_counts(spark: SparkSession, base: str, size=HOUR, slide=FIVE_MINUTES) -> DataFrame:
    """Lines per behaviour value (case kept) in every sliding hour window, for funnels."""
    return sliding_count(behavior_events(spark, base), ["behavior"], "ts", size, slide)


def window_visitors(spark: SparkSession, base: str, size=HOUR, slide=FIVE_MINUTES) -> DataFrame:
    """Exact distinct viewing users and page views per sliding hour window.

    Views are first counted per user and window; each task then adds up its
    users for every window.
    """
    per_user = sliding_count(page_views_of(behavior_events(spark, base)), ["user_id"], "ts", size, slide)
    return per_user.groupBy("window_end").agg(
        F.count(F.lit(1)).alias("visitors"), F.sum("cnt").cast("bigint").alias("views")
    )


# The steps of the conversion funnel, in order.
FUNNEL_STEPS = ("pv", "cart", "buy")


def category_conversion(spark: SparkSession, base: str, size=HOUR, slide=FIVE_MINUTES) -> DataFrame:
    """Per category and sliding hour: the users who viewed it, and how many of
    them also added one of its items to the cart or bought one."""
    return category_conversion_of(behavior_events(spark, base), size, slide)


def category_conversion_of(events: DataFrame, size=HOUR, slide=FIVE_MINUTES) -> DataFrame:
    """The conversion funnel over typed behaviour rows.

    Columns: window_end, category_id, viewers, carted, bought, cart_rate,
    buy_rate.  A user counts for a window and category when they viewed it
    there; carted and bought count those viewers who also did that there.
    Only windows and categories with at least one viewer are listed.

    An event lies in a run of consecutive windows, so instead of copying each
    event into all of its windows the job records where coverage starts and
    stops:

    1. Each event adds +1 at its first window and -1 after its last, per
       (category, user) and step; these combine map-side per position.
    2. A running sum per (category, user) over positions tells, from each
       change on, whether the user is a viewer, a viewer who carted, a viewer
       who bought; the difference to the previous change is that user's +1 or
       -1 to the category's counts.
    3. Those differences are summed per (category, position); a running sum
       per category turns them into counts, which hold until the next change
       and are spread over those windows at the end.

    Shuffled rows grow with the events, not with events times windows per
    event.  The window functions see one row per change position, so a very
    active user or category puts at most one row per window of the time span,
    never its raw rows, into one task.
    """
    size_s, slide_s = to_seconds(size), to_seconds(slide)
    rows = events.where(F.col("behavior").isin(*FUNNEL_STEPS) & F.col("ts").isNotNull())
    sec = F.unix_seconds("ts")
    # Window j ends at j * slide and holds [j * slide - size, j * slide).
    first = F.floor(sec / F.lit(slide_s)).cast("bigint") + 1
    last = F.floor((sec + F.lit(size_s)) / F.lit(slide_s)).cast("bigint")
    steps = list(FUNNEL_STEPS)

    def marks(pos: Column, sign: int) -> Column:
        deltas = [F.when(F.col("behavior") == name, F.lit(sign)).otherwise(F.lit(0)).alias(name) for name in steps]
        return F.struct(pos.alias("_j"), *deltas)

    edges = rows.where(first <= last).select(
        "category_id", "user_id", F.inline(F.array(marks(first, 1), marks(last + F.lit(1), -1)))
    )
    per_position = edges.groupBy("category_id", "user_id", "_j").agg(*[F.sum(n).alias(n) for n in steps])

    by_user = Window.partitionBy("category_id", "user_id").orderBy("_j")
    covered = {n: F.sum(n).over(by_user) > 0 for n in steps}
    viewer = covered["pv"]
    state = per_position.select(
        "category_id",
        "user_id",
        "_j",
        viewer.cast("int").alias("viewers"),
        (viewer & covered["cart"]).cast("int").alias("carted"),
        (viewer & covered["buy"]).cast("int").alias("bought"),
    )
    counted = ["viewers", "carted", "bought"]
    flips = state.select(
        "category_id", "_j", *[(F.col(c) - F.lag(c, 1, 0).over(by_user)).alias(c) for c in counted]
    ).where(" OR ".join(f"{c} != 0" for c in counted))
    per_category = flips.groupBy("category_id", "_j").agg(*[F.sum(c).alias(c) for c in counted])

    by_category = Window.partitionBy("category_id").orderBy("_j")
    running = per_category.select(
        "category_id",
        "_j",
        F.lead("_j").over(by_category).alias("_next"),
        *[F.sum(c).over(by_category).alias(c) for c in counted],
    )
    # Every run of coverage ends, so a change with viewers always has a next one.
    spread = running.where((F.col("viewers") > 0) & F.col("_next").isNotNull()).select(
        F.explode(F.sequence("_j", F.col("_next") - F.lit(1))).alias("_j"), "category_id", *counted
    )
    return spread.select(
        F.timestamp_seconds(F.col("_j") * F.lit(slide_s)).alias("window_end"),
        "category_id",
        *[F.col(c).cast("bigint").alias(c) for c in counted],
        (F.col("carted") / F.col("viewers")).alias("cart_rate"),
        (F.col("bought") / F.col("viewers")).alias("buy_rate"),
    )


def hot_items_of(events: DataFrame, behavior: str = "pv", n: int = 5, size=HOUR, slide=FIVE_MINUTES) -> DataFrame:
    return leaderboard(page_views_of(events, behavior), "item_id", "ts", size, slide, n)


def hot_items(
    spark: SparkSession,
    base: str,
    behavior: str = "pv",
    n: int = 5,
    size=HOUR,
    slide=FIVE_MINUTES,
    seen: Observation | None = None,
) -> DataFrame:
    """Most viewed items per sliding hour, refreshed every 5 minutes.

    ``seen`` counts the lines read and those left out as bad.
    """
    return hot_items_of(behavior_events(spark, base, seen), behavior, n, size, slide)


def hot_bought_items(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """Most bought items per sliding hour: the hot-items job with behaviour ``buy``."""
    return hot_items(spark, base, behavior="buy", n=n)


def hot_categories(spark: SparkSession, base: str, n: int = 5, size=HOUR, slide=FIVE_MINUTES) -> DataFrame:
    """Most viewed categories (as written on each line) per sliding hour."""
    views = page_views_of(behavior_events(spark, base))
    return leaderboard(views, "category_id", "ts", size, slide, n)


def hot_items_per_category(spark: SparkSession, base: str, n: int = 3, size=HOUR, slide=FIVE_MINUTES) -> DataFrame:
    """Top ``n`` viewed items within each category per sliding hour."""
    views = page_views_of(behavior_events(spark, base))
    return leaderboard(views, "item_id", "ts", size, slide, n, group_by=["category_id"])


def hot_users(spark: SparkSession, base: str, n: int = 5, size=HOUR, slide=FIVE_MINUTES) -> DataFrame:
    """Most active users per sliding hour over all behaviours, to spot crawlers."""
    return leaderboard(behavior_events(spark, base), "user_id", "ts", size, slide, n)


def hot_items_report(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """One printable leaderboard block per window of the hot-items ranking."""
    ranked = hot_items(spark, base, n=n)
    return leaderboard_report(ranked, "window_end", "rank", "item_id", "cnt", "Hot items", "item", "views")


# ------------------------------------------------------------ access log


def url_window_counts(spark: SparkSession, base: str, size=MINUTE, slide=FIVE_SECONDS) -> DataFrame:
    """Requests per URL (exact text) in every sliding one-minute window."""
    return sliding_count(access_requests(spark, base), ["url"], "ts", size, slide)


def ip_window_counts(spark: SparkSession, base: str, size=MINUTE, slide=FIVE_SECONDS) -> DataFrame:
    """Requests per client IP in every sliding one-minute window."""
    return sliding_count(access_requests(spark, base), ["ip"], "ts", size, slide)


def url_method_counts(spark: SparkSession, base: str, size=MINUTE, slide=FIVE_SECONDS) -> DataFrame:
    """Requests per HTTP method (exact text) in every sliding one-minute window."""
    return sliding_count(access_requests(spark, base), ["method"], "ts", size, slide)


def hot_urls(
    spark: SparkSession, base: str, n: int = 5, size=MINUTE, slide=FIVE_SECONDS, seen: Observation | None = None
) -> DataFrame:
    """Most requested URLs per sliding minute, refreshed every 5 seconds.

    ``seen`` counts the lines read and those left out as bad.
    """
    return leaderboard(access_requests(spark, base, seen), "url", "ts", size, slide, n)


def hot_ips(spark: SparkSession, base: str, n: int = 5, size=MINUTE, slide=FIVE_SECONDS) -> DataFrame:
    """Most active client IPs per sliding minute, refreshed every 5 seconds."""
    return leaderboard(access_requests(spark, base), "ip", "ts", size, slide, n)


def hot_urls_report(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """One printable leaderboard block per window of the hot-URL ranking."""
    ranked = hot_urls(spark, base, n=n)
    return leaderboard_report(ranked, "window_end", "rank", "url", "cnt", "Hot URLs", "url", "requests")
