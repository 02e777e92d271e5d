"""Expected-result SQL (DuckDB dialect) for the failed-login jobs."""

from eventide.plans.leaderboards_sql import BEHAVIOR_ROWS

_EVENTS = "SELECT DISTINCT event_id, user_id, event_type, event_time AS sec FROM login_events"


def events_from(source: str) -> str:
    """Distinct login events of ``source`` (a table or a sub-query) with ``sec``."""
    return f"SELECT DISTINCT event_id, user_id, event_type, event_time AS sec FROM ({source})"


def runs_over(length: int, within: int, events: str = _EVENTS) -> str:
    lags = " AND ".join(f"lag(f, {j}) OVER w" for j in range(1, length))
    return f"""
SELECT user_id, make_timestamp(fs * 1000000) AS first_ts, make_timestamp(sec * 1000000) AS last_ts,
       fid AS first_event_id, event_id AS last_event_id
FROM (
  SELECT *, f AND coalesce({lags}, false) AS run,
         lag(sec, {length - 1}) OVER w AS fs, lag(event_id, {length - 1}) OVER w AS fid
  FROM (SELECT *, coalesce(event_type = 'fail', false) AS f FROM ({events}))
  WINDOW w AS (PARTITION BY user_id ORDER BY sec, event_id)
)
WHERE run AND sec < fs + {within}
"""


LOGIN_PAIRS = runs_over(2, 2)
LOGIN_PATTERN = LOGIN_PAIRS
LOGIN_PATTERN_THREE = runs_over(3, 2)


def bursts_over(events: str = _EVENTS) -> str:
    """Bursts: deadlines are rows at failure time + 2 s, placed after events of
    the same second; the buffer is the run of rows between two resets."""
    return f"""
WITH r AS (
  SELECT user_id, sec AS t, 0 AS kind, event_id, coalesce(event_type = 'fail', false) AS hit FROM ({events})
  UNION ALL
  SELECT user_id, sec + 2, 1, event_id, false FROM ({events}) WHERE event_type = 'fail'
), s AS (
  SELECT *, (kind = 1 OR NOT hit) AS reset,
         coalesce(sum(CASE WHEN kind = 1 OR NOT hit THEN 1 ELSE 0 END) OVER (
           PARTITION BY user_id ORDER BY t, kind, event_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS seg
  FROM r
), g AS (
  SELECT user_id, seg, sum(hit::INTEGER) AS hits, min(CASE WHEN hit THEN t END) AS f,
         max(CASE WHEN hit THEN t END) AS l, max(CASE WHEN reset THEN kind END) AS closer
  FROM s GROUP BY user_id, seg
)
SELECT user_id, make_timestamp(f * 1000000) AS first_ts, make_timestamp(l * 1000000) AS last_ts,
       hits::BIGINT AS failures
FROM g WHERE closer = 1 AND hits >= 2
"""


LOGIN_BURSTS = bursts_over()

LOGIN_FAILURE_COUNTS = """
SELECT user_id, make_timestamp(((floor(sec / 5)::BIGINT + i) * 5) * 1000000) AS window_end, count(*) AS failures
FROM (SELECT DISTINCT event_id, user_id, event_time AS sec FROM login_events WHERE event_type = 'fail'),
     range(1, 13) t(i)
GROUP BY ALL
"""

# The run number of an event is that of the last event that no failure less than 2 s before it leads up to.
LOGIN_BREAK_INS = """
WITH e AS (
  SELECT *, coalesce(lag(event_type) OVER w = 'fail' AND event_time - lag(event_time) OVER w < 2, false) AS linked
  FROM (SELECT DISTINCT * FROM login_events) WINDOW w AS (PARTITION BY user_id ORDER BY event_time, event_id)
), r AS (
  SELECT *, sum((NOT linked)::INTEGER) OVER (PARTITION BY user_id ORDER BY event_time, event_id) AS run FROM e
), s AS (
  SELECT user_id, run, count(*) AS failures, min(event_time) AS first_failed FROM r WHERE event_type = 'fail' GROUP BY ALL
)
SELECT event_id, user_id, ip, make_timestamp(first_failed * 1000000) AS first_failed_ts,
       make_timestamp(event_time * 1000000) AS success_ts, failures
FROM r JOIN s USING (user_id, run) WHERE event_type = 'success' AND failures >= 2
"""

IP_BLOCKLIST = """
WITH f AS (SELECT DISTINCT ip, user_id, event_time AS t FROM login_events WHERE event_type = 'fail' AND ip IS NOT NULL),
q AS (
  SELECT a.ip, a.t FROM (SELECT DISTINCT ip, t FROM f) a JOIN f b ON a.ip = b.ip AND b.t > a.t - 86400 AND b.t <= a.t
  GROUP BY a.ip, a.t HAVING count(DISTINCT b.user_id) >= 3
)
SELECT ip, make_timestamp(min(q.t) * 1000000) AS blocked_ts,
       (SELECT count(DISTINCT user_id) FROM login_events l WHERE l.ip = q.ip AND event_type = 'fail') AS failed_users,
       (SELECT count(DISTINCT user_id) FROM login_events l WHERE l.ip = q.ip AND event_type = 'success') AS entered_users
FROM q GROUP BY ip
"""

BREAK_IN_PURCHASES = f"""
WITH b AS ({LOGIN_BREAK_INS}), p AS (
  SELECT line_id, user_id, item_id, make_timestamp(epoch * 1000000) AS bought_ts FROM ({BEHAVIOR_ROWS}) WHERE behavior = 'buy'
)
SELECT line_id, user_id, item_id, bought_ts, event_id AS break_in_event_id, success_ts AS break_in_ts
FROM (
  SELECT p.*, event_id, success_ts, row_number() OVER (PARTITION BY line_id ORDER BY success_ts DESC, event_id DESC) AS k
  FROM p JOIN b ON p.user_id = b.user_id AND bought_ts >= success_ts AND bought_ts < success_ts + INTERVAL 24 HOUR
)
WHERE k = 1
"""
