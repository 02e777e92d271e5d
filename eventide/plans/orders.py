"""Order payment tracking: each order creation matched to a payment within a
deadline, paid orders split from timed-out ones.

An event is a create or a pay only when its type is exactly ``create`` or
``pay``; anything else, a null type included, is another event.
Redelivered copies of an event id count once.  An order's events are ordered
by (event time, event id).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import sequences
from eventide.session import use_utc
from eventide.sources.tables import read_table

WITHIN = "15 minutes"
RESULT_COLUMNS = ["order_id", "create_event_id", "created_ts", "resolved_ts", "status"]


def order_rows(spark: SparkSession, base: str) -> DataFrame:
    """The order feed as (order_id, event_id, event_type, sec)."""
    use_utc(spark)
    return read_table(spark, base, "order_events").select(
        "order_id", "event_id", "event_type", F.col("event_time").alias("sec")
    )


def outcomes_of(
    rows: DataFrame,
    within: int | str = WITHIN,
    strict: bool = True,
    order_cols: list[str] | None = None,
    dedup_cols: list[str] | None = None,
    create: str = "create",
    pay: str = "pay",
    slice_seconds: int | None = None,
) -> DataFrame:
    """One result per create: order_id, create_event_id, created_ts, resolved_ts, status."""
    settled = sequences.next_event_outcome(
        rows,
        "order_id",
        "sec",
        order_cols or ["event_id"],
        F.col("event_type") == create,
        F.col("event_type") == pay,
        within,
        id_col="event_id",
        dedup_cols=dedup_cols or ["event_id"],
        strict=strict,
        slice_seconds=slice_seconds,
    )
    return settled.select(
        "order_id",
        F.col("start_id").alias("create_event_id"),
        F.timestamp_seconds("start_sec").alias("created_ts"),
        F.timestamp_seconds("resolved_sec").alias("resolved_ts"),
        "status",
    )


def order_timeouts(spark: SparkSession, base: str, within: int | str = WITHIN) -> DataFrame:
    """Strict matching: each create is settled by the very next event of its order.

    ``paid`` when that is a pay less than ``within`` later, ``timeout`` when
    there is none or it comes ``within`` or later, ``interrupted`` otherwise.
    """
    return outcomes_of(order_rows(spark, base), within, strict=True)


def order_timeouts_relaxed(spark: SparkSession, base: str, within: int | str = WITHIN) -> DataFrame:
    """Relaxed matching: a create is paid by any later pay less than ``within``
    after it, whatever comes between; otherwise it times out."""
    return outcomes_of(order_rows(spark, base), within, strict=False)


def status_counts_of(results: DataFrame) -> DataFrame:
    """Hourly totals of results by creation hour and status, with the mean time to pay."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("created_ts") / 3600).cast("bigint") * 3600)
    pay_seconds = F.when(
        F.col("status") == "paid", F.unix_seconds("resolved_ts") - F.unix_seconds("created_ts")
    )
    return results.groupBy(hour.alias("hour_start"), "status").agg(
        F.count(F.lit(1)).alias("created"), F.avg(pay_seconds).alias("avg_pay_seconds")
    )


def order_status_counts(spark: SparkSession, base: str, within: int | str = WITHIN) -> DataFrame:
    """Hourly totals of orders paid, timed out and interrupted, by hour of creation."""
    return status_counts_of(order_timeouts(spark, base, within))


def write_order_results(results: DataFrame, paid_path: str, timeout_path: str, mode: str = "append") -> None:
    """Paid results to the main output, timed-out ones to the side output.

    Interrupted results go to neither.  The results are cached so the
    matching runs once for both writes.
    """
    results = results.persist()
    try:
        results.where(F.col("status") == "paid").write.mode(mode).parquet(paid_path)
        results.where(F.col("status") == "timeout").write.mode(mode).parquet(timeout_path)
    finally:
        results.unpersist()


def payment_audit(spark: SparkSession, base: str) -> DataFrame:
    """Payments of orders that were never created, already paid or already cancelled."""
    return payment_problems_of(order_rows(spark, base))


def payment_problems_of(rows: DataFrame) -> DataFrame:
    """``event_id, problem, order_id, paid_ts``: a row for each payment and problem.

    All that matters of an order's history is its first creation, payment and
    cancellation, three minima that are taken before anything is shuffled.
    Each payment is then compared with them, whenever it comes.
    """
    at = F.struct("sec", "event_id")

    def first(kind: str) -> Column:
        return F.min(F.when(F.col("event_type") == kind, at)).alias(kind)

    history = rows.where(F.col("event_type").isin("create", "pay", "cancel")).groupBy("order_id").agg(first("create"), first("pay"), first("cancel"))
    payments = rows.where(F.col("event_type") == "pay").select("order_id", "sec", "event_id").distinct()
    problems = F.array(
        F.when(F.col("create").isNull(), "no_order"), F.when(F.col("pay") < at, "paid_before"), F.when(F.col("cancel") < at, "cancelled")
    )
    found = payments.join(history, "order_id").withColumn("problem", F.explode(F.array_compact(problems)))
    return found.select("event_id", "problem", "order_id", F.timestamp_seconds("sec").alias("paid_ts"))
