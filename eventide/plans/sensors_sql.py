"""Expected-result SQL (DuckDB dialect) for the sensor jobs."""

from eventide.plans.ingest_sql import SENSOR_ROWS

# Lowest temperature per sensor in 15 s windows every 5 s.
SENSOR_MIN = f"""
SELECT sensor_id, make_timestamp(((floor(epoch / 5)::BIGINT + i) * 5) * 1000000) AS window_end,
       min(temperature) AS min_temperature
FROM ({SENSOR_ROWS}) r, range(1, 4) t(i)
GROUP BY ALL
"""

COLDEST_SENSORS = f"""
SELECT window_end, rank::INTEGER AS rank, sensor_id, min_temperature
FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY min_temperature, sensor_id) AS rank
  FROM ({SENSOR_MIN})
)
WHERE rank <= 5
"""
