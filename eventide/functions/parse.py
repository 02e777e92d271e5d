"""Column expressions for strict, total parsing of text fields.

Every function returns a Column that evaluates to null for input it cannot
read, instead of throwing, so a job can route bad lines to a quarantine table
rather than fail.  All of them run inside the JVM (no Python UDFs).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The characters U+0000 to U+0020 (controls, tab, space), trimmed from field edges.
_CONTROLS_AND_SPACE = "".join(chr(i) for i in range(0x21))
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_INTEGER = r"^[+-]?[0-9]+\z"
_LOG_TIME = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2})\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_controls(c: str | Column) -> Column:
    """Strip characters up to U+0020 from both ends (Spark's plain ``trim`` keeps tabs)."""
    return F.btrim(col_of(c), F.lit(_CONTROLS_AND_SPACE))


def strict_long(c: str | Column) -> Column:
    """A base-10 integer (optional sign, ASCII digits) that fits in 64 bits, else null.

    The pattern check comes first because the cast also trims control characters.
    """
    c = col_of(c)
    return F.when(c.rlike(_INTEGER), c.try_cast("bigint"))


def strict_int(c: str | Column) -> Column:
    """A base-10 integer that fits in 32 bits, else null."""
    c = col_of(c)
    return F.when(c.rlike(_INTEGER), c.try_cast("int"))


def strict_finite_double(c: str | Column) -> Column:
    """A finite decimal number, else null (NaN, Infinity and words are rejected).

    The pattern check comes first because the floating-point cast also reads
    forms such as ``1d`` or hexadecimal floats.
    """
    c = col_of(c)
    value = c.try_cast("double")
    return F.when(c.rlike(_DECIMAL) & ~F.isnan(value) & (F.abs(value) != float("inf")), value)


def field(parts: Column, i: int) -> Column:
    """Field ``i`` (from 0) of a split array, null when the array is shorter."""
    return F.get(parts, i)


def computed_once(df: DataFrame, *cols: Column) -> DataFrame:
    """``df`` with ``cols`` added, each evaluated exactly once per row.

    The optimizer inlines a projected expression into every filter and
    projection that reads it (a filter is pushed below the projection that
    defined its inputs), so a field parsed from a line would otherwise be
    parsed again by each check and each output that uses it.  Columns produced
    by a one-row ``inline`` are computed once: a filter on them stays above the
    generator, and later expressions read the stored values.
    """
    return df.select("*", F.inline(F.array(F.struct(*cols))))


def log_time_parts(c: str | Column) -> Column:
    """The six numeric parts of a well-formed ``dd/MM/yyyy:HH:mm:ss``, else null."""
    c = col_of(c)
    return F.when(c.rlike(_LOG_TIME), F.split(c, "[/:]", -1))


def log_time_from_parts(parts: str | Column) -> Column:
    """The UTC time of ``log_time_parts`` output; null when the date or time does not exist."""
    parts = col_of(parts)

    def part(i: int) -> Column:
        return F.get(parts, i).try_cast("int")

    # make_timestamp reads second 60 as the next minute; a log time never has it.
    stamp = F.try_make_timestamp(
        part(2), part(1), part(0), part(3), part(4), part(5).cast("decimal(16,6)"), F.lit("UTC")
    )
    return F.when(part(5) < 60, stamp)


def parse_log_time(c: str | Column) -> Column:
    """Parse ``dd/MM/yyyy:HH:mm:ss`` as a UTC time.

    Every part but the year must have exactly two digits and the date and time
    must exist; otherwise the result is null.  Any zone written next to the
    time is ignored: the time is read as UTC whatever the session zone is.
    """
    return log_time_from_parts(log_time_parts(c))
