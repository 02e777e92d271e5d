"""Continuous failed-login alerts and order payment tracking.

Each micro-batch goes through the rules of ``operators.sequences``, the same
DataFrame steps as in the batch jobs, together with the few earlier events that
can still matter:

1. Redelivered copies of an event id are merged, and events older than one
   that arrived before them are dropped (equal times are kept), across batch
   borders too.  So accepted events never go back in time, and the newest one
   is the clock.
2. The rule runs over the accepted events and those carried on from earlier
   batches: the events within its reach, or the orders still open.  Results
   that no later event can change are written at once; deadlines count as
   passed when the clock has passed them.
3. What can still matter is carried on.

A long backlog that arrives at once is one large batch job: it is spread by key
and time and may spill, and nothing is held in Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.durations import to_seconds
from eventide.operators.arrival import prior_high_water
from eventide.operators.sequences import adjacent_runs, deadline_bursts, next_event_outcome
from eventide.streaming import gate
from eventide.streaming.folders import last_state, read_batches, write_once

EVENT = "key bigint, event_id bigint, event_type string, sec bigint"


# ---------------------------------------------------------------- rules
#
# ``find`` runs a rule over new (``fresh``) and carried events.  ``final`` picks
# the results that can't change any more and were not final when the clock
# stood at ``since``; ``waiting`` picks the events to carry on.  ``until`` is the
# clock now; null means that the input has ended.


@dataclass(frozen=True)
class BurstRule:
    """Per user: failures buffer until deadlines (see ``operators.sequences.deadline_bursts``)."""

    gap: int
    min_count: int
    failure: str = "fail"
    schema = "user_id bigint, first_sec bigint, last_sec bigint, failures bigint"

    def find(self, events: DataFrame) -> DataFrame:
        failed = F.col("event_type") == self.failure
        return deadline_bursts(events, "key", "sec", ["event_id"], failed, self.gap, self.min_count, ["event_id"])

    def final(self, found: DataFrame, since: int | None, until: int | None) -> DataFrame:
        # Events at a deadline's own time still come before it.
        closed = F.lit(True) if until is None else F.col("closed_sec") < until
        if since is not None:
            closed &= F.col("closed_sec") >= since
        return found.where(closed).select(F.col("key").alias("user_id"), "first_sec", "last_sec", F.col("hits").alias("failures"))

    def waiting(self, events: DataFrame, found: DataFrame, until: int) -> DataFrame:
        return events.where(F.col("sec") >= until - 2 * self.gap)


@dataclass(frozen=True)
class RunRule:
    """Per user: ``length`` adjacent failures, the last less than ``within`` after the first."""

    length: int
    within: int
    failure: str = "fail"
    schema = "user_id bigint, first_sec bigint, last_sec bigint, first_event_id bigint, last_event_id bigint"

    def find(self, events: DataFrame) -> DataFrame:
        marked = events.withColumn("mark", F.struct("event_id", "fresh"))
        failed = F.col("event_type") == self.failure
        return adjacent_runs(marked, "key", "sec", ["event_id"], failed, self.length, self.within, "mark", ["event_id"])

    def final(self, found: DataFrame, since: int | None, until: int | None) -> DataFrame:
        ids = [F.col(f"{end}_id.event_id").alias(f"{end}_event_id") for end in ("first", "last")]
        return found.where("last_id.fresh").select(F.col("key").alias("user_id"), "first_sec", "last_sec", *ids)

    def waiting(self, events: DataFrame, found: DataFrame, until: int) -> DataFrame:
        return events.where(F.col("sec") > until - self.within)


@dataclass(frozen=True)
class OrderRule:
    """Per order: what settles each creation (see ``operators.sequences.next_event_outcome``)."""

    within: int
    strict: bool = True
    create: str = "create"
    pay: str = "pay"
    schema = "order_id bigint, create_event_id bigint, created_sec bigint, resolved_sec bigint, status string"

    def find(self, events: DataFrame) -> DataFrame:
        created, paid = F.col("event_type") == self.create, F.col("event_type") == self.pay
        return next_event_outcome(events, "key", "sec", ["event_id"], created, paid, self.within, "event_id", ["event_id"], self.strict)

    def _open(self, until: int | None) -> Column:
        """Without a payment so far, and not yet too late for one."""
        return F.lit(False) if until is None else (F.col("status") == "timeout") & (F.col("resolved_sec") > until)

    def final(self, found: DataFrame, since: int | None, until: int | None) -> DataFrame:
        names = {"key": "order_id", "start_id": "create_event_id", "start_sec": "created_sec"}
        return found.where(~self._open(until)).withColumnsRenamed(names)

    def waiting(self, events: DataFrame, found: DataFrame, until: int) -> DataFrame:
        return found.where(self._open(until)).select(
            "key", F.col("start_id").alias("event_id"), F.lit(self.create).alias("event_type"), F.col("start_sec").alias("sec")
        )


# ------------------------------------------------------------------ jobs


class SequenceStreamJob:
    """One rule over a typed event feed.

    Results are appended to ``results_root``, and those of each status in
    ``sinks`` also to a folder of their own.  They depend neither on how the
    feed is split into files and batches nor on restarts.
    """

    def __init__(self, spark: SparkSession, run_root: str, key_col: str, rule, sinks: tuple[str, ...] = ()):
        self.spark, self.root, self.key_col, self.rule = spark, run_root, key_col, rule
        self.clock_root = f"{run_root}/clock"
        self.newest_root = f"{run_root}/newest"
        self.waiting_root = f"{run_root}/waiting"
        self.results_root = f"{run_root}/results"
        self.sinks = {status: f"{run_root}/{status}" for status in sinks}

    def _batch(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(F.col(self.key_col).alias("key"), "event_id", "event_type", F.col("event_time").alias("sec"))
        rows = rows.dropDuplicates(["event_id"])
        # Copies of an event of an earlier batch: only those at the newest time could pass as new.
        newest = last_state(self.spark, self.newest_root, batch_id)
        if newest is not None:
            rows = rows.join(newest, "event_id", "left_anti")
        since = gate.carried_high_water(batch, self.clock_root, batch_id)
        rows = rows.persist()
        marked = prior_high_water(rows, "event_id", "sec", carried=None if since is None else F.lit(since))
        accepted = marked.where(F.col("prior_max").isNull() | (F.col("sec") >= F.col("prior_max"))).drop("prior_max").persist()
        try:
            seen = accepted.agg(F.max("sec")).first()[0]
            until = since if seen is None else seen  # accepted events are never older than the clock
            if until is not None:
                self._apply(accepted, batch_id, since, until)
            at_newest = accepted.where(F.col("sec") == F.lit(until)).select("event_id")
            if newest is not None and since == until:
                at_newest = at_newest.union(newest.select("event_id"))
            write_once(at_newest, self.newest_root, batch_id)
        finally:
            accepted.unpersist()
            rows.unpersist()
        gate.save_high_water(batch, self.clock_root, batch_id, until)

    def _apply(self, accepted: DataFrame, batch_id: int, since: int | None, until: int | None) -> None:
        events = accepted.withColumn("fresh", F.lit(True))
        carried = last_state(self.spark, self.waiting_root, batch_id)
        if carried is not None:
            events = events.unionByName(carried.withColumn("fresh", F.lit(False)))
        found = self.rule.find(events).persist()
        try:
            final = self.rule.final(found, since, until)
            for status, folder in self.sinks.items():
                write_once(final.where(F.col("status") == status), folder, batch_id)
            write_once(final, self.results_root, batch_id)
            if until is not None:
                waiting = self.rule.waiting(events, found, until)
                write_once(waiting.select("key", "event_id", "event_type", "sec"), self.waiting_root, batch_id)
        finally:
            found.unpersist()

    def start(self, events: DataFrame, checkpoint: str, **trigger) -> StreamingQuery:
        return (
            events.writeStream.foreachBatch(self._batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "5 seconds"}))
            .start()
        )

    def end_of_input(self) -> None:
        """Let every pending deadline pass: the input has ended."""
        clock = last_state(self.spark, self.clock_root, gate.END_BATCH_ID)
        since = None if clock is None else clock.first()["hw"]
        self._apply(self.spark.createDataFrame([], EVENT), gate.END_BATCH_ID, since, None)

    def results(self) -> DataFrame:
        return read_batches(self.spark, self.results_root, f"{self.rule.schema}, batch_id bigint").drop("batch_id")

    def run_to_end(self, events: DataFrame) -> DataFrame:
        """Process everything available, let all deadlines pass, return all results."""
        self.start(events, f"{self.root}/checkpoint", availableNow=True).awaitTermination()
        self.end_of_input()
        return self.results()


def login_bursts_job(spark: SparkSession, run_root: str, gap="2 seconds", min_count: int = 2) -> SequenceStreamJob:
    return SequenceStreamJob(spark, run_root, "user_id", BurstRule(to_seconds(gap), min_count))


def login_pairs_job(spark: SparkSession, run_root: str, gap="2 seconds", length: int = 2) -> SequenceStreamJob:
    return SequenceStreamJob(spark, run_root, "user_id", RunRule(length, to_seconds(gap)))


def order_timeouts_job(spark: SparkSession, run_root: str, within="15 minutes", strict: bool = True) -> SequenceStreamJob:
    return SequenceStreamJob(spark, run_root, "order_id", OrderRule(to_seconds(within), strict), sinks=("paid", "timeout"))
