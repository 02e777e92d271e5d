"""Expected-result SQL (DuckDB dialect) for the order payment jobs."""

_EVENTS = "SELECT DISTINCT event_id, order_id, event_type, event_time AS sec FROM order_events"


def events_from(source: str) -> str:
    """Distinct order events of ``source`` (a table or a sub-query) with ``sec``."""
    return f"SELECT DISTINCT event_id, order_id, event_type, event_time AS sec FROM ({source})"


def strict_over(events: str = _EVENTS) -> str:
    """Strict matching: the very next event of the order settles a create."""
    return f"""
SELECT order_id, event_id AS create_event_id, make_timestamp(sec * 1000000) AS created_ts,
       make_timestamp((CASE WHEN ns IS NULL OR ns - sec >= 900 THEN sec + 900 ELSE ns END) * 1000000) AS resolved_ts,
       CASE WHEN ns IS NULL OR ns - sec >= 900 THEN 'timeout' WHEN nt = 'pay' THEN 'paid' ELSE 'interrupted' END AS status
FROM (
  SELECT *, lead(sec) OVER w AS ns, lead(event_type) OVER w AS nt
  FROM ({events}) WINDOW w AS (PARTITION BY order_id ORDER BY sec, event_id)
)
WHERE event_type = 'create'
"""


ORDER_TIMEOUTS = strict_over()


def relaxed_over(events: str = _EVENTS) -> str:
    """Relaxed matching: the earliest later pay within the bound settles a create."""
    return f"""
SELECT order_id, event_id AS create_event_id, make_timestamp(sec * 1000000) AS created_ts,
       make_timestamp((CASE WHEN np - sec < 900 THEN np ELSE sec + 900 END) * 1000000) AS resolved_ts,
       CASE WHEN np - sec < 900 THEN 'paid' ELSE 'timeout' END AS status
FROM (
  SELECT *, min(CASE WHEN event_type = 'pay' THEN sec END) OVER (
           PARTITION BY order_id ORDER BY sec, event_id
           ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS np
  FROM ({events})
)
WHERE event_type = 'create'
"""


ORDER_TIMEOUTS_RELAXED = relaxed_over()

ORDER_STATUS_COUNTS = f"""
SELECT make_timestamp((floor(epoch(created_ts) / 3600)::BIGINT * 3600) * 1000000) AS hour_start, status,
       count(*) AS created,
       avg(CASE WHEN status = 'paid' THEN epoch(resolved_ts) - epoch(created_ts) END) AS avg_pay_seconds
FROM ({ORDER_TIMEOUTS})
GROUP BY ALL
"""

PAYMENT_AUDIT = """
WITH e AS (SELECT DISTINCT event_id, order_id, event_type, event_time FROM order_events),
p AS (SELECT * FROM e WHERE event_type = 'pay'),
earlier AS (
  SELECT p.event_id, e.event_type FROM p JOIN e USING (order_id)
  WHERE (e.event_time, e.event_id) < (p.event_time, p.event_id)
)
SELECT event_id, problem, order_id, make_timestamp(event_time * 1000000) AS paid_ts
FROM (
  SELECT p.*, 'no_order' AS problem FROM p WHERE order_id NOT IN (SELECT order_id FROM e WHERE event_type = 'create')
  UNION ALL SELECT p.*, 'paid_before' FROM p WHERE event_id IN (SELECT event_id FROM earlier WHERE event_type = 'pay')
  UNION ALL SELECT p.*, 'cancelled' FROM p WHERE event_id IN (SELECT event_id FROM earlier WHERE event_type = 'cancel')
)
"""
