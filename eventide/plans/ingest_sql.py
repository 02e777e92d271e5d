"""Expected-result SQL (DuckDB dialect) for the ingest jobs."""

from eventide.plans.leaderboards_sql import ACCESS_ROWS, BEHAVIOR_ROWS

_TRIM = r"regexp_replace({}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"

# Good sensor lines as typed rows; epoch is the event time in seconds.
SENSOR_ROWS = rf"""
SELECT line_id, sensor_id, TRY_CAST(e AS BIGINT) AS epoch, TRY_CAST(t AS DOUBLE) AS temperature
FROM (
  SELECT line_id, len(f) AS n, {_TRIM.format('f[1]')} AS sensor_id, {_TRIM.format('f[2]')} AS e,
         {_TRIM.format('f[3]')} AS t
  FROM (SELECT line_id, string_split(line, ',') AS f FROM sensor_lines)
)
WHERE n >= 3 AND sensor_id <> ''
  AND regexp_full_match(e, '[+-]?[0-9]+') AND TRY_CAST(e AS BIGINT) IS NOT NULL
  AND regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND isfinite(TRY_CAST(t AS DOUBLE))
"""

INGEST_BEHAVIOR = f"""
SELECT line_id, user_id, item_id, category_id, behavior, make_timestamp(epoch * 1000000) AS ts
FROM ({BEHAVIOR_ROWS})
"""

_INT = "regexp_full_match({0}, '[+-]?[0-9]+')"

# Quarantined behaviour lines with the first failed check, in check order.
BEHAVIOR_REJECTS = rf"""
SELECT line_id, line, reason FROM (
  SELECT line_id, line,
         CASE WHEN n < 5 THEN 'fewer than 5 fields'
              WHEN NOT coalesce({_INT.format('f0')} AND TRY_CAST(f0 AS BIGINT) IS NOT NULL, false) THEN 'user_id is not an integer'
              WHEN NOT coalesce({_INT.format('f1')} AND TRY_CAST(f1 AS BIGINT) IS NOT NULL, false) THEN 'item_id is not an integer'
              WHEN NOT coalesce({_INT.format('f2')} AND TRY_CAST(f2 AS INTEGER) IS NOT NULL, false) THEN 'category_id is not a 32-bit integer'
              WHEN NOT coalesce({_INT.format('f4')} AND abs(TRY_CAST(f4 AS BIGINT)) <= 9223372036854, false)
                THEN 'epoch seconds is not an integer in range'
         END AS reason
  FROM (
    SELECT line_id, line, len(f) AS n, {_TRIM.format('f[1]')} AS f0, {_TRIM.format('f[2]')} AS f1,
           {_TRIM.format('f[3]')} AS f2, {_TRIM.format('f[5]')} AS f4
    FROM (SELECT line_id, line, string_split(line, ',') AS f FROM behavior_lines)
  )
) WHERE reason IS NOT NULL
"""

INGEST_ACCESS_LOG = f"""
SELECT line_id, ip, user_name, make_timestamp(epoch * 1000000) AS ts, method, url FROM ({ACCESS_ROWS})
"""

ACCESS_LOG_REJECTS = f"""
SELECT line_id, line,
       CASE WHEN len(string_split(line, ' ')) < 7 THEN 'fewer than 7 fields'
            ELSE 'time is not a valid dd/MM/yyyy:HH:mm:ss' END AS reason
FROM access_log_lines
WHERE line_id NOT IN (SELECT line_id FROM ({ACCESS_ROWS}))
"""

INGEST_SENSOR = f"""
SELECT line_id, sensor_id, make_timestamp(epoch * 1000000) AS ts, temperature FROM ({SENSOR_ROWS})
"""

SENSOR_REJECTS = rf"""
SELECT line_id, line, reason FROM (
  SELECT line_id, line,
         CASE WHEN n < 3 THEN 'fewer than 3 fields'
              WHEN sensor_id = '' THEN 'empty sensor id'
              WHEN NOT coalesce({_INT.format('e')} AND abs(TRY_CAST(e AS BIGINT)) <= 9223372036854, false)
                THEN 'epoch seconds is not an integer in range'
              WHEN NOT coalesce(regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                                AND isfinite(TRY_CAST(t AS DOUBLE)), false)
                THEN 'temperature is not a finite number'
         END AS reason
  FROM (
    SELECT line_id, line, len(f) AS n, {_TRIM.format('f[1]')} AS sensor_id, {_TRIM.format('f[2]')} AS e,
           {_TRIM.format('f[3]')} AS t
    FROM (SELECT line_id, line, string_split(line, ',') AS f FROM sensor_lines)
  )
) WHERE reason IS NOT NULL
"""

INGEST_LOGIN_EVENTS = """
SELECT DISTINCT event_id, user_id, ip, event_type, make_timestamp(event_time * 1000000) AS ts
FROM login_events
"""

INGEST_ORDER_EVENTS = """
SELECT DISTINCT event_id, order_id, event_type, make_timestamp(event_time * 1000000) AS ts
FROM order_events
"""

LOG_QUALITY = f"""
SELECT log, outcome, count(*) AS lines
FROM (
  SELECT 'behavior_lines' AS log,
         CASE WHEN line_id IN (SELECT line_id FROM ({BEHAVIOR_ROWS})) THEN 'good' WHEN len(string_split(line, ',')) < 5 THEN 'short' ELSE 'invalid' END AS outcome
  FROM behavior_lines
  UNION ALL SELECT 'access_log_lines',
         CASE WHEN line_id IN (SELECT line_id FROM ({ACCESS_ROWS})) THEN 'good' WHEN len(string_split(line, ' ')) < 7 THEN 'short' ELSE 'invalid' END
  FROM access_log_lines
  UNION ALL SELECT 'sensor_lines',
         CASE WHEN line_id IN (SELECT line_id FROM ({SENSOR_ROWS})) THEN 'good' WHEN len(string_split(line, ',')) < 3 THEN 'short' ELSE 'invalid' END
  FROM sensor_lines
)
GROUP BY log, outcome
"""
