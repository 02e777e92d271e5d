"""Expected-result SQL (DuckDB dialect) for the jobs on shop users."""

from eventide.plans.leaderboards_sql import BEHAVIOR_ROWS

USER_SESSIONS = f"""
SELECT user_id, make_timestamp(min(epoch) * 1000000) AS start_ts, make_timestamp(max(epoch) * 1000000) AS end_ts,
       count(*) AS actions, count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'buy') AS buys
FROM (
  SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY epoch, line_id) AS visit
  FROM (
    SELECT *, CASE WHEN epoch - lag(epoch) OVER (PARTITION BY user_id ORDER BY epoch, line_id) < 1800 THEN 0 ELSE 1 END AS starts
    FROM ({BEHAVIOR_ROWS})
  )
)
GROUP BY user_id, visit
"""

NEXT_ITEMS = f"""
SELECT item_id, rank::INTEGER AS rank, next_item_id, moves
FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY moves DESC, next_item_id) AS rank
  FROM (
    SELECT item_id, next_item_id, count(*) AS moves
    FROM (
      SELECT item_id, epoch, lead(item_id) OVER w AS next_item_id, lead(epoch) OVER w AS next_epoch
      FROM ({BEHAVIOR_ROWS}) WHERE behavior = 'pv' WINDOW w AS (PARTITION BY user_id ORDER BY epoch, line_id)
    )
    WHERE item_id <> next_item_id AND next_epoch - epoch < 1800
    GROUP BY item_id, next_item_id
  )
)
WHERE rank <= 5
"""

ABANDONED_CARTS = f"""
WITH r AS ({BEHAVIOR_ROWS}),
c AS (SELECT user_id, item_id, max(epoch) AS added FROM r WHERE behavior = 'cart' GROUP BY ALL)
SELECT user_id, item_id, make_timestamp(added * 1000000) AS added_ts FROM c
WHERE NOT EXISTS (
  SELECT 1 FROM r WHERE r.user_id = c.user_id AND r.item_id = c.item_id AND behavior = 'buy' AND epoch >= added
)
"""

USER_RETENTION = f"""
WITH d AS (SELECT DISTINCT user_id, make_timestamp(epoch * 1000000)::DATE AS day FROM ({BEHAVIOR_ROWS})),
c AS (SELECT user_id, min(day) AS cohort_day FROM d GROUP BY user_id),
s AS (SELECT cohort_day, count(*) AS cohort_users FROM c GROUP BY cohort_day)
SELECT cohort_day, (day - cohort_day)::INTEGER AS days_later, count(*) AS active_users, any_value(cohort_users) AS cohort_users
FROM d JOIN c USING (user_id) JOIN s USING (cohort_day)
GROUP BY cohort_day, days_later
"""

PURCHASE_PATHS = f"""
WITH r AS (
  SELECT *, coalesce(sum((behavior = 'buy')::INTEGER) OVER (
           PARTITION BY user_id, item_id ORDER BY epoch, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS path
  FROM ({BEHAVIOR_ROWS})
)
SELECT max(CASE WHEN behavior = 'buy' THEN line_id END) AS line_id, user_id, item_id,
       make_timestamp(max(CASE WHEN behavior = 'buy' THEN epoch END) * 1000000) AS bought_ts,
       make_timestamp(min(epoch) * 1000000) AS first_ts,
       count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'cart') AS carts
FROM r GROUP BY user_id, item_id, path HAVING max(CASE WHEN behavior = 'buy' THEN line_id END) IS NOT NULL
"""
