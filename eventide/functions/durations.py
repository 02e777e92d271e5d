"""Durations given as seconds or as Spark-style interval text."""

from __future__ import annotations

import re

_UNITS = {
    "ms": 0.001,
    "millisecond": 0.001,
    "milliseconds": 0.001,
    "s": 1,
    "sec": 1,
    "second": 1,
    "seconds": 1,
    "m": 60,
    "min": 60,
    "minute": 60,
    "minutes": 60,
    "h": 3600,
    "hour": 3600,
    "hours": 3600,
    "d": 86400,
    "day": 86400,
    "days": 86400,
}


def to_seconds(d: int | float | str) -> int:
    """``"60 minutes"`` -> 3600; numbers pass through as whole seconds."""
    if isinstance(d, (int, float)):
        return int(d)
    m = re.fullmatch(r"\s*(\d+(?:\.\d+)?)\s*([a-zA-Z]+)\s*", d)
    if not m or m.group(2).lower() not in _UNITS:
        raise ValueError(f"cannot read duration {d!r}")
    value = float(m.group(1)) * _UNITS[m.group(2).lower()]
    if value != int(value):
        raise ValueError(f"duration {d!r} is not a whole number of seconds")
    return int(value)
