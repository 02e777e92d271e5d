"""Arrival-order gate: the first stage of the continuous jobs.

Spark's watermark advances once per micro-batch, so on its own it would
accept a row that arrived after a newer one within the same batch.  The gate
runs in ``foreachBatch`` and checks each row against the newest event time of
every row that arrived before it: earlier rows of the same batch (a prefix
maximum in arrival order) and all earlier batches (a high-water mark it
carries in a small state table).  The result does not depend on how the input
was cut into files or batches.

What passes is written, once per batch, to a staging folder that the second
stage (a stateful Structured Streaming query) reads as its source.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.arrival import prior_high_water
from eventide.streaming.folders import last_state, write_once

END_BATCH_ID = 2**62


def carried_high_water(df: DataFrame, state_root: str, batch_id: int) -> int | None:
    state = last_state(df.sparkSession, state_root, batch_id)
    return None if state is None else state.first()["hw"]


def end_of_input_sec(spark: SparkSession, state_root: str, reach: int) -> int:
    """An event time that lies more than ``reach`` seconds past everything seen."""
    state = last_state(spark, state_root, END_BATCH_ID)
    newest = None if state is None else state.first()["hw"]
    return (newest or 0) + reach + 2


def save_high_water(df: DataFrame, state_root: str, batch_id: int, hw: int | None) -> None:
    spark = df.sparkSession
    write_once(spark.createDataFrame([(hw,)], "hw bigint"), state_root, batch_id)


def gate_batch(
    batch: DataFrame,
    batch_id: int,
    order_col: str,
    sec_col: str,
    valid: F.Column,
    state_root: str,
    staging_root: str,
    emit: Callable[[DataFrame], DataFrame],
) -> None:
    """Mark every row with ``prior_max`` (the newest valid event time that
    arrived before it, this batch and earlier ones), write ``emit`` of the
    marked rows as this batch's staging output, and carry the new high-water
    mark forward."""
    carried = carried_high_water(batch, state_root, batch_id)
    # The batch is read by both passes of the prefix maximum: parse it once.
    batch = batch.persist()
    try:
        marked = prior_high_water(
            batch, order_col, sec_col, valid=valid, carried=None if carried is None else F.lit(carried)
        )
        write_once(emit(marked), staging_root, batch_id)
        batch_max = batch.where(valid).agg(F.max(sec_col)).first()[0]
    finally:
        batch.unpersist()
    hw = max([v for v in (carried, batch_max) if v is not None], default=None)
    save_high_water(batch, state_root, batch_id, hw)


def write_end_marker(marker: DataFrame, staging_root: str) -> None:
    """Append the end-of-input marker to the staging folder (once)."""
    write_once(marker, staging_root, END_BATCH_ID)
