"""Validating parsers for raw log lines.

Each parser keeps every input row and adds the typed fields plus a ``reason``
column: null for a good line, otherwise a short text naming the first check
that failed.  ``good`` and ``rejects`` split that one parse, so the typed
table and the quarantine table always cover every line exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from eventide.functions.parse import (
    computed_once,
    field,
    log_time_from_parts,
    log_time_parts,
    strict_finite_double,
    strict_int,
    strict_long,
    trim_controls,
)

# Epoch seconds whose microsecond value still fits in 64 bits.
_MAX_EPOCH_SECONDS = 9_223_372_036_854


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    """The message of the first failing check, or null when all pass."""
    expr = None
    for failed, message in checks:
        expr = F.when(failed, F.lit(message)) if expr is None else expr.when(failed, F.lit(message))
    return expr


def _epoch_to_ts(epoch: Column) -> Column:
    return F.timestamp_seconds(epoch)


def _epoch_ok(epoch: Column) -> Column:
    return epoch.isNotNull() & (F.abs(epoch) <= _MAX_EPOCH_SECONDS)


BEHAVIOR_COLUMNS = ["line_id", "user_id", "item_id", "category_id", "behavior", "ts"]
ACCESS_COLUMNS = ["line_id", "ip", "user_name", "ts", "method", "url"]
SENSOR_COLUMNS = ["line_id", "sensor_id", "ts", "temperature"]
REJECT_COLUMNS = ["line_id", "line", "reason"]


def parse_behavior(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse ``user_id,item_id,category_id,behavior,epoch_seconds`` lines.

    Fields are split on commas, fields past the fifth are ignored and each
    field is trimmed of characters up to U+0020.  The behaviour keeps its case.
    """
    split = computed_once(lines, F.split(F.col(line_col), ",", -1).alias("_parts"))
    parts = F.col("_parts")
    f = [trim_controls(field(parts, i)) for i in range(5)]
    parsed = computed_once(
        split,
        F.size(parts).alias("_n"),
        strict_long(f[0]).alias("user_id"),
        strict_long(f[1]).alias("item_id"),
        strict_int(f[2]).alias("category_id"),
        f[3].alias("behavior"),
        strict_long(f[4]).alias("_epoch"),
    ).drop("_parts")
    reason = _first_failure(
        [
            (F.col("_n") < 5, "fewer than 5 fields"),
            (F.col("user_id").isNull(), "user_id is not an integer"),
            (F.col("item_id").isNull(), "item_id is not an integer"),
            (F.col("category_id").isNull(), "category_id is not a 32-bit integer"),
            (~_epoch_ok(F.col("_epoch")), "epoch seconds is not an integer in range"),
        ]
    )
    ts = _epoch_to_ts(F.when(_epoch_ok(F.col("_epoch")), F.col("_epoch")))
    return parsed.select("*", reason.alias("reason"), ts.alias("ts")).drop("_n", "_epoch")


def parse_access_log(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse ``ip - user dd/MM/yyyy:HH:mm:ss zone METHOD url`` lines.

    Lines are split on single spaces with empty fields kept; fields 0, 2, 3, 5
    and 6 are taken verbatim and the zone field is ignored.
    """
    split = computed_once(lines, F.split(F.col(line_col), " ", -1).alias("_parts"))
    parts = F.col("_parts")
    fields = computed_once(
        split,
        F.size(parts).alias("_n"),
        field(parts, 0).alias("ip"),
        field(parts, 2).alias("user_name"),
        log_time_parts(field(parts, 3)).alias("_time_parts"),
        field(parts, 5).alias("method"),
        field(parts, 6).alias("url"),
    ).drop("_parts")
    parsed = computed_once(fields, log_time_from_parts("_time_parts").alias("_ts")).drop("_time_parts")
    reason = _first_failure(
        [
            (F.col("_n") < 7, "fewer than 7 fields"),
            (F.col("_ts").isNull(), "time is not a valid dd/MM/yyyy:HH:mm:ss"),
        ]
    )
    return parsed.select("*", reason.alias("reason")).withColumnRenamed("_ts", "ts").drop("_n")


def parse_sensor(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse ``sensor_id,epoch_seconds,temperature`` lines.

    Fields past the third are ignored; each field is trimmed of characters up
    to U+0020.  Implausible but finite temperatures are kept.
    """
    split = computed_once(lines, F.split(F.col(line_col), ",", -1).alias("_parts"))
    parts = F.col("_parts")
    f = [trim_controls(field(parts, i)) for i in range(3)]
    parsed = computed_once(
        split,
        F.size(parts).alias("_n"),
        f[0].alias("sensor_id"),
        strict_long(f[1]).alias("_epoch"),
        strict_finite_double(f[2]).alias("temperature"),
    ).drop("_parts")
    reason = _first_failure(
        [
            (F.col("_n") < 3, "fewer than 3 fields"),
            (F.col("sensor_id") == "", "empty sensor id"),
            (~_epoch_ok(F.col("_epoch")), "epoch seconds is not an integer in range"),
            (F.col("temperature").isNull(), "temperature is not a finite number"),
        ]
    )
    ts = _epoch_to_ts(F.when(_epoch_ok(F.col("_epoch")), F.col("_epoch")))
    return parsed.select("*", reason.alias("reason"), ts.alias("ts")).drop("_n", "_epoch")


def good(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """The typed rows of the lines that passed every check."""
    return parsed.where(F.col("reason").isNull()).select(*columns)


def rejects(parsed: DataFrame, line_col: str = "line") -> DataFrame:
    """The quarantined lines, verbatim, with the reason they failed."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "line_id", F.col(line_col).alias("line"), "reason"
    )


def count_bad(parsed: DataFrame, seen: Observation | None) -> DataFrame:
    """Count ``lines`` and ``bad_lines`` while the rows pass; ``seen.get`` has them once the job has run."""
    if seen is None:
        return parsed
    return parsed.observe(seen, F.count(F.lit(1)).alias("lines"), F.count("reason").alias("bad_lines"))


def fail_on_bad(parsed: DataFrame) -> DataFrame:
    """Make the job fail on the first bad line instead of quarantining it."""
    message = F.format_string("bad line %s: %s", F.col("line_id"), F.col("reason"))
    return parsed.where(
        F.when(F.col("reason").isNull(), F.lit(True)).otherwise(F.raise_error(message).isNull())
    )
