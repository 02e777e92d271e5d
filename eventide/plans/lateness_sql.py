"""Expected-result SQL (DuckDB dialect) for the lateness audits and for the final
results of the continuous jobs (rows taken in arrival order)."""

from eventide.plans import logins_sql, orders_sql
from eventide.plans.ingest_sql import SENSOR_ROWS
from eventide.plans.leaderboards_sql import ACCESS_ROWS, BEHAVIOR_ROWS


def _prior(rows: str, order: str = "line_id") -> str:
    return f"""
SELECT *, max(epoch) OVER (ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
FROM ({rows})
"""


def _missed(size: int, slide: int, delay: int = 0) -> str:
    return (
        f"CASE WHEN prior IS NULL THEN 0 ELSE least({size // slide}, greatest(0, "
        f"floor((prior - {delay}) / {slide})::BIGINT - floor(epoch / {slide})::BIGINT)) END"
    )


LATE_BEHAVIOR_LINES = f"""
SELECT line_id, make_timestamp(epoch * 1000000) AS ts, missed::INTEGER AS missed, prior - epoch AS behind_seconds
FROM (SELECT *, {_missed(3600, 300)} AS missed FROM ({_prior(BEHAVIOR_ROWS)}) WHERE behavior = 'pv')
WHERE missed > 0
"""

LATE_ACCESS_LINES = f"""
SELECT line_id, make_timestamp(epoch * 1000000) AS ts, url, missed::INTEGER AS missed
FROM (SELECT *, {_missed(60, 5, 60)} AS missed FROM ({_prior(ACCESS_ROWS)}))
WHERE missed > 0
"""

_LOGINS = "SELECT DISTINCT event_id, user_id, ip, event_type, event_time AS epoch FROM login_events"
_ORDERS = "SELECT DISTINCT event_id, order_id, event_type, event_time AS epoch FROM order_events"

LATE_LOGIN_EVENTS = f"""
SELECT event_id, user_id, event_type, make_timestamp(epoch * 1000000) AS ts, prior - epoch AS behind_seconds
FROM ({_prior(_LOGINS, 'event_id')})
WHERE epoch < prior
"""

# Events a continuous job accepts, under the original column names.
ON_TIME_LOGINS = f"""
SELECT event_id, user_id, ip, event_type, epoch AS event_time
FROM ({_prior(_LOGINS, 'event_id')}) WHERE prior IS NULL OR epoch >= prior
"""
ON_TIME_ORDERS = f"""
SELECT event_id, order_id, event_type, epoch AS event_time
FROM ({_prior(_ORDERS, 'event_id')}) WHERE prior IS NULL OR epoch >= prior
"""


def _stream_ranked(rows: str, key: str, size: int, slide: int, delay: int, n: int, where: str = "TRUE") -> str:
    return f"""
SELECT make_timestamp(window_end * 1000000) AS window_end, rank::INTEGER AS rank, {key}, cnt
FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, {key}) AS rank
  FROM (
    SELECT (floor(epoch / {slide})::BIGINT + i) * {slide} AS window_end, {key}, count(*) AS cnt
    FROM (SELECT *, {_missed(size, slide, delay)} AS missed FROM ({_prior(rows)})) r,
         range(1, {size // slide + 1}) t(i)
    WHERE {where} AND i > missed
    GROUP BY ALL
  )
) WHERE rank <= {n}
"""


STREAM_HOT_ITEMS = _stream_ranked(BEHAVIOR_ROWS, "item_id", 3600, 300, 0, 5, "behavior = 'pv'")
STREAM_HOT_URLS = _stream_ranked(ACCESS_ROWS, "url", 60, 5, 60, 5)
STREAM_HOT_IPS = _stream_ranked(ACCESS_ROWS, "ip", 60, 5, 60, 5)


def site_traffic_over(rows: str) -> str:
    """Requests and distinct clients per minute over the lines that are on time."""
    return f"""
SELECT make_timestamp(((floor(epoch / 5)::BIGINT + i) * 5) * 1000000) AS window_end, count(*) AS requests, count(DISTINCT ip) AS clients
FROM (SELECT *, {_missed(60, 5, 60)} AS missed FROM ({_prior(rows)})) r, range(1, 13) t(i)
WHERE i > missed
GROUP BY ALL
"""


STREAM_SITE_TRAFFIC = site_traffic_over(ACCESS_ROWS)

# Each reading in order of arrival, with the clock it moved; then the times at which a sensor's latest reading was an hour old.
STREAM_SENSOR_OUTAGES = f"""
WITH c AS (SELECT line_id, sensor_id, epoch, greatest(coalesce(prior, epoch), epoch) - 1 AS clock FROM ({_prior(SENSOR_ROWS)})),
a AS (SELECT * FROM c WHERE epoch > clock - 3600),
m AS (SELECT *, max(epoch) OVER (PARTITION BY sensor_id ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last FROM a)
SELECT sensor_id, make_timestamp(last * 1000000) AS last_ts
FROM (
  SELECT sensor_id, last FROM m WHERE clock >= last + 3600
  UNION SELECT sensor_id, max(epoch) FROM a GROUP BY sensor_id HAVING max(epoch) + 3600 <= (SELECT max(clock) FROM c)
)
"""

STREAM_SENSOR_MIN = f"""
SELECT sensor_id, make_timestamp(((floor(epoch / 5)::BIGINT + i) * 5) * 1000000) AS window_end,
       min(temperature) AS min_temperature
FROM (SELECT *, {_missed(15, 5, 1)} AS missed FROM ({_prior(SENSOR_ROWS)})) r, range(1, 4) t(i)
WHERE i > missed
GROUP BY ALL
"""

_ON_TIME_LOGINS = logins_sql.events_from(ON_TIME_LOGINS)
STREAM_LOGIN_BURSTS = logins_sql.bursts_over(_ON_TIME_LOGINS)
STREAM_LOGIN_PAIRS = logins_sql.runs_over(2, 2, _ON_TIME_LOGINS)
STREAM_LOGIN_PATTERN = STREAM_LOGIN_PAIRS
STREAM_ORDER_TIMEOUTS = orders_sql.strict_over(orders_sql.events_from(ON_TIME_ORDERS))
STREAM_ORDER_TIMEOUTS_RELAXED = orders_sql.relaxed_over(orders_sql.events_from(ON_TIME_ORDERS))
