"""The sensor minimum over windows of the processing clock.

Readings belong to the windows that are open when they are processed,
whatever time they state.  Each sensor keeps the lowest temperature of its open
windows and a timer for each window's end, so a window's result comes when the
clock passes its end, even if the feed has gone quiet.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from eventide.functions.durations import to_seconds
from eventide.operators import ingest
from eventide.session import ship_package, use_rocksdb_state

RESULT = "sensor_id string, window_end timestamp, min_temperature double"


def open_window_ends(now_ms: int, size_ms: int, slide_ms: int) -> range:
    """The ends of the windows ``[end - size, end)`` that hold this time."""
    first = now_ms // slide_ms * slide_ms + slide_ms
    return range(first, now_ms + size_ms + 1, slide_ms)


class ClockMinimum(StatefulProcessor):
    """One sensor's lowest temperature in each open window."""

    def __init__(self, size_ms: int, slide_ms: int):
        self.size_ms, self.slide_ms = size_ms, slide_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.lowest = handle.getMapState("lowest", "end bigint", "temperature double")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        lowest = min(float(some["temperature"].min()) for some in rows)
        for end in open_window_ends(timerValues.getCurrentProcessingTimeInMs(), self.size_ms, self.slide_ms):
            if self.lowest.containsKey((end,)):
                self.lowest.updateValue((end,), (min(lowest, self.lowest.getValue((end,))[0]),))
            else:
                self.lowest.updateValue((end,), (lowest,))
                self.handle.registerTimer(end)
        yield pd.DataFrame()

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        end = expiredTimerInfo.getExpiryTimeInMs()
        temperature = self.lowest.getValue((end,))[0]
        self.lowest.removeKey((end,))
        yield pd.DataFrame({"sensor_id": [key[0]], "window_end": [pd.Timestamp(end, unit="ms")], "min_temperature": [temperature]})

    def close(self) -> None:
        pass


def sensor_min_on_arrival(lines: DataFrame, size: int | str = "15 seconds", slide: int | str = "5 seconds") -> DataFrame:
    """``sensor_id, window_end, min_temperature`` of a stream of raw sensor lines, for append mode.

    Run it with a processing-time trigger; the windows that are open when the
    query stops go on when it starts again.
    """
    spark = lines.sparkSession
    ship_package(spark)
    use_rocksdb_state(spark)
    readings = ingest.good(ingest.parse_sensor(lines), ["sensor_id", "temperature"])
    processor = ClockMinimum(1000 * to_seconds(size), 1000 * to_seconds(slide))
    return readings.groupBy("sensor_id").transformWithStateInPandas(
        statefulProcessor=processor, outputStructType=RESULT, outputMode="Append", timeMode="ProcessingTime"
    )
