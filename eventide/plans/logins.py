"""Failed-login alert jobs.

A login event is a failure only when its type is exactly ``fail``; anything
else, a null type included, is a non-failure that breaks a chain of
failures.  Redelivered copies of an event id count once.  A user's events
are ordered by (event time, event id); the IP is ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.durations import to_seconds
from eventide.operators import sequences
from eventide.operators.runs import linked_runs
from eventide.operators.windows import sliding_aggregate
from eventide.session import use_utc
from eventide.plans.leaderboards import behavior_events
from eventide.sources.tables import read_table

GAP = "2 seconds"
PAIR_COLUMNS = ["user_id", "first_ts", "last_ts", "first_event_id", "last_event_id"]
BURST_COLUMNS = ["user_id", "first_ts", "last_ts", "failures"]


def login_rows(spark: SparkSession, base: str) -> DataFrame:
    """The login feed as (user_id, event_id, event_type, sec)."""
    use_utc(spark)
    return read_table(spark, base, "login_events").select(
        "user_id", "event_id", "event_type", F.col("event_time").alias("sec")
    )


def is_failure(event_type: str = "event_type", failure: str = "fail") -> Column:
    return F.col(event_type) == failure


def runs_of(
    rows: DataFrame,
    length: int = 2,
    within: int | str = GAP,
    order_cols: list[str] | None = None,
    dedup_cols: list[str] | None = None,
    failure: str = "fail",
    slice_seconds: int | None = None,
) -> DataFrame:
    """Runs of ``length`` back-to-back failures of a user within ``within``."""
    runs = sequences.adjacent_runs(
        rows,
        "user_id",
        "sec",
        order_cols or ["event_id"],
        is_failure(failure=failure),
        length,
        within,
        id_col="event_id",
        dedup_cols=dedup_cols or ["event_id"],
        slice_seconds=slice_seconds,
    )
    return runs.select(
        "user_id",
        F.timestamp_seconds("first_sec").alias("first_ts"),
        F.timestamp_seconds("last_sec").alias("last_ts"),
        F.col("first_id").alias("first_event_id"),
        F.col("last_id").alias("last_event_id"),
    )


def bursts_of(
    rows: DataFrame,
    gap: int | str = GAP,
    min_count: int = 2,
    order_cols: list[str] | None = None,
    dedup_cols: list[str] | None = None,
    failure: str = "fail",
    slice_seconds: int | None = None,
) -> DataFrame:
    """Failure bursts collected until the 2-second deadline after each failure."""
    bursts = sequences.deadline_bursts(
        rows,
        "user_id",
        "sec",
        order_cols or ["event_id"],
        is_failure(failure=failure),
        gap,
        min_count,
        dedup_cols=dedup_cols or ["event_id"],
        slice_seconds=slice_seconds,
    )
    return bursts.select(
        "user_id",
        F.timestamp_seconds("first_sec").alias("first_ts"),
        F.timestamp_seconds("last_sec").alias("last_ts"),
        F.col("hits").alias("failures"),
    )


def login_bursts(spark: SparkSession, base: str, gap: int | str = GAP, min_count: int = 2) -> DataFrame:
    """Alerts on bursts of failed logins per user, with the failure count.

    A failure joins the user's buffer and sets a deadline ``gap`` later; a
    non-failure empties the buffer without cancelling deadlines; each deadline
    empties the buffer and alerts if it held ``min_count`` or more failures.
    """
    return bursts_of(login_rows(spark, base), gap, min_count)


def login_pairs(spark: SparkSession, base: str, gap: int | str = GAP) -> DataFrame:
    """An alert for each failure that directly follows another failure of the
    same user less than ``gap`` earlier (equal times qualify)."""
    return runs_of(login_rows(spark, base), 2, gap)


def login_pattern(spark: SparkSession, base: str, within: int | str = GAP, length: int = 2) -> DataFrame:
    """The back-to-back failure alerts stated as a pattern: ``length`` adjacent
    failure steps, the last less than ``within`` after the first."""
    return runs_of(login_rows(spark, base), length, within)


def login_pattern_three(spark: SparkSession, base: str, within: int | str = GAP) -> DataFrame:
    """Three consecutive failed logins of a user within 2 seconds."""
    return login_pattern(spark, base, within, length=3)


def login_failure_counts(spark: SparkSession, base: str, size="1 minute", slide="5 seconds") -> DataFrame:
    """Failed logins per user over sliding one-minute windows every 5 seconds.

    Copies of an event id count once; as copies share user and time they are
    merged inside each (grain, user) group, with no shuffle by event id.
    """
    fails = login_rows(spark, base).where(is_failure()).withColumn("ts", F.timestamp_seconds("sec"))
    counts = sliding_aggregate(
        fails,
        ["user_id"],
        "ts",
        size,
        slide,
        [F.count_distinct("event_id").alias("_n")],
        [F.sum("_n").alias("failures")],
    )
    return counts.select("user_id", "window_end", "failures")


def login_break_ins(spark: SparkSession, base: str, gap: int | str = GAP, min_count: int = 2) -> DataFrame:
    """Alerts on successful logins that end a rapid run of failed ones."""
    use_utc(spark)
    return break_ins_of(read_table(spark, base, "login_events").withColumnRenamed("event_time", "sec"), gap, min_count)


def break_ins_of(rows: DataFrame, gap: int | str = GAP, min_count: int = 2, slice_seconds: int = 3600) -> DataFrame:
    """``event_id, user_id, ip, first_failed_ts, success_ts, failures`` of each break-in.

    The run holds the user's failures directly before the success, each less
    than ``gap`` before the event after it; it may be of any length.  ``ip`` is
    the success's own.
    """
    gap_s = to_seconds(gap)
    failed, entered = is_failure(), F.col("event_type") == "success"
    runs = linked_runs(
        rows,
        ["user_id"],
        ["sec", "event_id"],
        lambda before, event: (before["event_type"] == "fail") & (event["sec"] - before["sec"] < gap_s),
        {
            "failures": ("sum", F.coalesce(failed, F.lit(False)).cast("bigint")),
            "first_failed": ("min", F.when(failed, F.col("sec"))),
            "success": ("max", F.when(entered, F.struct("sec", "event_id", "ip"))),
        },
        state=["event_type"],
        copies=["event_id"],
        slice_seconds=slice_seconds,
    )
    return runs.where(F.col("success").isNotNull() & (F.col("failures") >= min_count)).select(
        "success.event_id",
        "user_id",
        "success.ip",
        F.timestamp_seconds("first_failed").alias("first_failed_ts"),
        F.timestamp_seconds("success.sec").alias("success_ts"),
        "failures",
    )


def ip_blocklist(spark: SparkSession, base: str, within: int | str = "24 hours", min_users: int = 3) -> DataFrame:
    """Client addresses whose logins failed on ``min_users`` accounts or more within a day."""
    use_utc(spark)
    return blocklist_of(read_table(spark, base, "login_events").withColumnRenamed("event_time", "sec"), within, min_users)


def blocklist_of(rows: DataFrame, within: int | str = "24 hours", min_users: int = 3) -> DataFrame:
    """``ip, blocked_ts, failed_users, entered_users``; copies of an event change nothing.

    Logins are first reduced to one row per address, user and span of
    ``within`` with the user's first and last failure there.  The moment when
    one user too many has failed only depends, in each span, on the
    ``min_users`` users that failed first and on those that failed last, so a
    few rows per address and span are put in order, however many users it tries.
    """
    within_s = to_seconds(within)
    failed, entered = is_failure(), F.col("event_type") == "success"
    users = rows.where(F.col("ip").isNotNull() & (failed | entered)).groupBy("ip", "user_id", F.floor(F.col("sec") / F.lit(within_s)).alias("_span"))
    users = users.agg(
        F.min(F.when(failed, F.col("sec"))).alias("_first"), F.max(F.when(failed, F.col("sec"))).alias("_last"), F.max(entered.cast("int")).alias("_entered")
    )
    spans = users.where("_first is not null")

    def few(order: Column, sec: str) -> DataFrame:
        place = F.row_number().over(Window.partitionBy("ip", "_span").orderBy(order, "user_id"))
        return spans.withColumn("_place", place).where(F.col("_place") <= min_users).select("ip", "user_id", F.col(sec).alias("sec"))

    some = few(F.asc("_first"), "_first").union(few(F.desc("_last"), "_last"))
    recent = Window.partitionBy("ip").orderBy("sec").rangeBetween(1 - within_s, 0)
    reached = some.select("ip", "sec", F.size(F.collect_set("user_id").over(recent)).alias("_users"))
    blocked = reached.where(F.col("_users") >= min_users).groupBy("ip").agg(F.min("sec").alias("_blocked"))
    per_user = users.groupBy("ip", "user_id").agg(F.count("_first").alias("_failed"), F.max("_entered").alias("_entered"))
    counts = per_user.groupBy("ip").agg(
        F.count(F.when(F.col("_failed") > 0, 1)).alias("failed_users"), F.sum("_entered").cast("bigint").alias("entered_users")
    )
    return blocked.join(counts, "ip").select("ip", F.timestamp_seconds("_blocked").alias("blocked_ts"), "failed_users", "entered_users")


def break_in_purchases(spark: SparkSession, base: str, within: int | str = "24 hours") -> DataFrame:
    """Purchases less than ``within`` after a break-in to the buyer's account."""
    purchases = behavior_events(spark, base).where(F.col("behavior") == "buy")
    return tainted_purchases(purchases, login_break_ins(spark, base), within)


def tainted_purchases(purchases: DataFrame, break_ins: DataFrame, within: int | str = "24 hours", span_seconds: int = 3600) -> DataFrame:
    """Each purchase that a break-in precedes by less than ``within``, with the latest such break-in.

    Purchases are spread by user and span of time.  A span also gets the
    latest break-in of each earlier span within reach; break-ins are rare, so
    those copies are few.
    """
    within_s = to_seconds(within)
    sec = F.unix_seconds("success_ts")
    own = F.floor(sec / F.lit(span_seconds)).cast("bigint")
    entry = F.struct(sec.alias("sec"), F.col("event_id").alias("event_id"))
    here = break_ins.select("user_id", own.alias("_span"), entry.alias("_entry"))
    latest = here.groupBy("user_id", "_span").agg(F.max("_entry").alias("_entry"))
    reach = F.sequence(F.col("_span") + 1, F.col("_span") + F.lit(-(-within_s // span_seconds)))
    later = latest.select("user_id", F.explode(reach).alias("_span"), "_entry")
    entries = here.union(later).select("user_id", "_span", F.col("_entry.sec").alias("_sec"), "_entry", F.lit(None).cast("struct<line_id:bigint,item_id:bigint>").alias("_bought"))
    bought = F.unix_seconds("ts")
    rows = purchases.select(
        "user_id",
        F.floor(bought / F.lit(span_seconds)).cast("bigint").alias("_span"),
        bought.alias("_sec"),
        F.lit(None).cast("struct<sec:bigint,event_id:bigint>").alias("_entry"),
        F.struct("line_id", "item_id").alias("_bought"),
    )
    # A range frame takes in break-ins at the purchase's own time.
    before = Window.partitionBy("user_id", "_span").orderBy("_sec").rangeBetween(Window.unboundedPreceding, 0)
    found = entries.union(rows).withColumn("_latest", F.max("_entry").over(before))
    found = found.where(F.col("_bought").isNotNull() & (F.col("_sec") - F.col("_latest.sec") < within_s))
    return found.select(
        "_bought.line_id",
        "user_id",
        "_bought.item_id",
        F.timestamp_seconds("_sec").alias("bought_ts"),
        F.col("_latest.event_id").alias("break_in_event_id"),
        F.timestamp_seconds("_latest.sec").alias("break_in_ts"),
    )
