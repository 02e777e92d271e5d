"""Unbroken runs of a key's events, of any length.

Whether an event goes on with the run before it depends only on the event
just before.  Each key's events are cut into time slices, and runs are first
formed within a slice; each becomes one row of sums, minima and maxima.  Only a
slice's first and last run can go on across its borders.  Those few rows are
then put in order per key and joined where they belong together.  So a key that
holds a large share of all events, or a run that lasts for weeks, never has
its events in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MERGE = {"sum": F.sum, "min": F.min, "max": F.max}


def linked_runs(
    events: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    linked: Callable[[Column, Column], Column],
    measures: dict[str, tuple[str, Column]],
    state: Sequence[str] = (),
    copies: Sequence[str] = (),
    slice_seconds: int = 3600,
) -> DataFrame:
    """One row per run: the keys and the merged ``measures``.

    ``order`` names the columns that order a key's events, epoch seconds
    first.  ``linked(before, event)`` says whether an event belongs to the run
    of the one before it; both are structs of the ``order`` and ``state``
    columns, and null counts as no.  A measure is merged by ``sum``, ``min`` or
    ``max``.  Events of a key that agree in time and in the ``copies`` columns
    count once.
    """
    fields = [*order, *state]
    values = {name: column for name, (_, column) in measures.items()}
    rows = events.select(*keys, *[c for c in dict.fromkeys([*fields, *copies]) if c not in keys], *[c.alias(f"_{n}") for n, c in values.items()])
    rows = rows.withColumn("_slice", F.floor(F.col(order[0]) / F.lit(slice_seconds)).cast("bigint"))
    if copies:
        # Copies share key and time, hence the slice, so this takes no shuffle of its own.
        rows = rows.repartition(*keys, "_slice").dropDuplicates([*keys, "_slice", order[0], *copies])

    in_slice = Window.partitionBy(*keys, "_slice").orderBy(*order)
    rows = rows.withColumn("_event", F.struct(*fields))
    rows = rows.withColumn("_starts", ~F.coalesce(linked(F.lag("_event").over(in_slice), F.col("_event")), F.lit(False)))
    rows = rows.withColumn("_run", F.sum(F.col("_starts").cast("int")).over(in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    merged = [_MERGE[how](f"_{name}").alias(f"_{name}") for name, (how, _) in measures.items()]
    runs = rows.groupBy(*keys, "_slice", "_run").agg(F.min("_event").alias("_first"), F.max("_event").alias("_last"), *merged)

    at_border = (F.col("_run") == 1) | (F.col("_run") == F.max("_run").over(Window.partitionBy(*keys, "_slice")))
    # Runs within a slice stay spread by slice; those at the borders meet per key.
    runs = runs.withColumn("_inside", F.when(~at_border, F.col("_slice")))
    in_order = Window.partitionBy(*keys, "_inside").orderBy("_slice", "_run")
    goes_on = (F.col("_run") == 1) & F.coalesce(linked(F.lag("_last").over(in_order), F.col("_first")), F.lit(False))
    runs = runs.withColumn("_starts", (~goes_on).cast("int"))
    runs = runs.withColumn("_whole", F.sum("_starts").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    merged = [_MERGE[how](f"_{name}").alias(name) for name, (how, _) in measures.items()]
    return runs.groupBy(*keys, "_inside", "_whole").agg(*merged).drop("_inside", "_whole")
