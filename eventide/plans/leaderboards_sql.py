"""Expected-result SQL (DuckDB dialect) for the leaderboard jobs.

Each constant states a job's result directly in SQL over the raw tables,
registered as views under their own names.  The tests run these next to the
Spark jobs and compare the rows.
"""

# Good behaviour lines as typed rows; epoch is the event time in seconds.
BEHAVIOR_ROWS = r"""
SELECT line_id, user_id, item_id, category_id, behavior, epoch
FROM (
  SELECT line_id, n,
         TRY_CAST(f0 AS BIGINT) AS user_id, TRY_CAST(f1 AS BIGINT) AS item_id,
         TRY_CAST(f2 AS INTEGER) AS category_id, f3 AS behavior, TRY_CAST(f4 AS BIGINT) AS epoch,
         regexp_full_match(f0, '[+-]?[0-9]+') AND regexp_full_match(f1, '[+-]?[0-9]+')
           AND regexp_full_match(f2, '[+-]?[0-9]+') AND regexp_full_match(f4, '[+-]?[0-9]+') AS digits_ok
  FROM (
    SELECT line_id, len(f) AS n,
           regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f0,
           regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1,
           regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2,
           regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f3,
           regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f4
    FROM (SELECT line_id, string_split(line, ',') AS f FROM behavior_lines)
  )
)
WHERE n >= 5 AND digits_ok AND user_id IS NOT NULL AND item_id IS NOT NULL
  AND category_id IS NOT NULL AND epoch IS NOT NULL
"""

# Good access-log lines as typed rows; epoch is the event time in seconds.
ACCESS_ROWS = r"""
SELECT line_id, ip, user_name, method, url, epoch(ts)::BIGINT AS epoch
FROM (
  SELECT line_id, f[1] AS ip, f[3] AS user_name, f[6] AS method, f[7] AS url,
         CASE WHEN regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') END AS ts
  FROM (SELECT line_id, string_split(line, ' ') AS f FROM access_log_lines)
  WHERE len(f) >= 7
)
WHERE ts IS NOT NULL
"""


def _windows(rows: str, size: int, slide: int) -> str:
    """Rows fanned out to the windows holding them, as window_end seconds."""
    k = size // slide
    return (
        f"SELECT r.*, (floor(r.epoch / {slide})::BIGINT + i) * {slide} AS window_end "
        f"FROM ({rows}) r, range(1, {k + 1}) t(i)"
    )


def _ranked(rows: str, key: str, size: int, slide: int, n: int, where: str = "TRUE", groups: str = "") -> str:
    g = f"{groups}, " if groups else ""
    return f"""
SELECT make_timestamp(window_end * 1000000) AS window_end, {g}rank::INTEGER AS rank, {key}, cnt
FROM (
  SELECT window_end, {g}{key}, cnt,
         row_number() OVER (PARTITION BY window_end{', ' + groups if groups else ''} ORDER BY cnt DESC, {key}) AS rank
  FROM (SELECT window_end, {g}{key}, count(*) AS cnt FROM ({_windows(rows, size, slide)}) WHERE {where}
        GROUP BY ALL)
)
WHERE rank <= {n}
"""


def _counts(rows: str, key: str, size: int, slide: int, where: str = "TRUE") -> str:
    return f"""
SELECT make_timestamp(window_end * 1000000) AS window_end, {key}, count(*) AS cnt
FROM ({_windows(rows, size, slide)}) WHERE {where} GROUP BY ALL
"""


PAGE_VIEWS = f"""
SELECT line_id, user_id, item_id, category_id, make_timestamp(epoch * 1000000) AS ts
FROM ({BEHAVIOR_ROWS}) WHERE behavior = 'pv'
"""

HOT_ITEMS = _ranked(BEHAVIOR_ROWS, "item_id", 3600, 300, 5, "behavior = 'pv'")
HOT_BOUGHT_ITEMS = _ranked(BEHAVIOR_ROWS, "item_id", 3600, 300, 5, "behavior = 'buy'")
HOT_CATEGORIES = _ranked(BEHAVIOR_ROWS, "category_id", 3600, 300, 5, "behavior = 'pv'")
HOT_ITEMS_PER_CATEGORY = _ranked(BEHAVIOR_ROWS, "item_id", 3600, 300, 3, "behavior = 'pv'", "category_id")
HOT_USERS = _ranked(BEHAVIOR_ROWS, "user_id", 3600, 300, 5)
ITEM_WINDOW_COUNTS = _counts(BEHAVIOR_ROWS, "item_id", 3600, 300, "behavior = 'pv'")
BEHAVIOR_WINDOW_COUNTS = _counts(BEHAVIOR_ROWS, "behavior", 3600, 300)

HOT_URLS = _ranked(ACCESS_ROWS, "url", 60, 5, 5)
HOT_IPS = _ranked(ACCESS_ROWS, "ip", 60, 5, 5)
URL_WINDOW_COUNTS = _counts(ACCESS_ROWS, "url", 60, 5)
IP_WINDOW_COUNTS = _counts(ACCESS_ROWS, "ip", 60, 5)
URL_METHOD_COUNTS = _counts(ACCESS_ROWS, "method", 60, 5)

WINDOW_VISITORS = f"""
SELECT make_timestamp(window_end * 1000000) AS window_end, count(DISTINCT user_id) AS visitors, count(*) AS views
FROM ({_windows(BEHAVIOR_ROWS, 3600, 300)}) WHERE behavior = 'pv'
GROUP BY window_end
"""

# Viewers per category and window, and how many of them also carted or bought there.
CATEGORY_CONVERSION = f"""
SELECT make_timestamp(window_end * 1000000) AS window_end, category_id,
       count(*) AS viewers, count(*) FILTER (WHERE carted) AS carted, count(*) FILTER (WHERE bought) AS bought,
       (count(*) FILTER (WHERE carted))::DOUBLE / count(*) AS cart_rate,
       (count(*) FILTER (WHERE bought))::DOUBLE / count(*) AS buy_rate
FROM (
  SELECT window_end, category_id, user_id,
         bool_or(behavior = 'pv') AS viewed, bool_or(behavior = 'cart') AS carted, bool_or(behavior = 'buy') AS bought
  FROM ({_windows(BEHAVIOR_ROWS, 3600, 300)}) GROUP BY window_end, category_id, user_id
)
WHERE viewed GROUP BY window_end, category_id
"""


def _report(ranked: str, title: str, key: str, key_label: str, count_label: str) -> str:
    """One text block per window: rule, window end, one line per entry, rule."""
    rule = "=" * 40
    return f"""
SELECT window_end, count(*)::INTEGER AS entries,
       '{rule}' || chr(10) || '{title} for the window ending ' || strftime(window_end, '%Y-%m-%d %H:%M:%S')
       || chr(10) || string_agg('No.' || rank || ': {key_label}=' || {key} || ' {count_label}=' || cnt, chr(10) ORDER BY rank)
       || chr(10) || '{rule}' AS report
FROM ({ranked}) GROUP BY window_end
"""


HOT_ITEMS_REPORT = _report(HOT_ITEMS, "Hot items", "item_id", "item", "views")
HOT_URLS_REPORT = _report(HOT_URLS, "Hot URLs", "url", "url", "requests")
