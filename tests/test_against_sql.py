"""Every batch job against its expected-result SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from eventide.plans import (
    ingest,
    ingest_sql,
    lateness,
    lateness_sql,
    leaderboards,
    leaderboards_sql,
    logins,
    logins_sql,
    orders,
    orders_sql,
    sensors,
    sensors_sql,
    shoppers,
    shoppers_sql,
    words,
    words_sql,
)
from oracle import assert_same_rows

CASES = [
    (ingest.ingest_behavior, ingest_sql.INGEST_BEHAVIOR),
    (ingest.ingest_access_log, ingest_sql.INGEST_ACCESS_LOG),
    (ingest.ingest_sensor, ingest_sql.INGEST_SENSOR),
    (ingest.ingest_login_events, ingest_sql.INGEST_LOGIN_EVENTS),
    (ingest.ingest_order_events, ingest_sql.INGEST_ORDER_EVENTS),
    (leaderboards.page_views, leaderboards_sql.PAGE_VIEWS),
    (leaderboards.item_window_counts, leaderboards_sql.ITEM_WINDOW_COUNTS),
    (leaderboards.behavior_window_counts, leaderboards_sql.BEHAVIOR_WINDOW_COUNTS),
    (leaderboards.hot_items, leaderboards_sql.HOT_ITEMS),
    (leaderboards.hot_bought_items, leaderboards_sql.HOT_BOUGHT_ITEMS),
    (leaderboards.hot_categories, leaderboards_sql.HOT_CATEGORIES),
    (leaderboards.hot_items_per_category, leaderboards_sql.HOT_ITEMS_PER_CATEGORY),
    (leaderboards.hot_users, leaderboards_sql.HOT_USERS),
    (leaderboards.window_visitors, leaderboards_sql.WINDOW_VISITORS),
    (leaderboards.category_conversion, leaderboards_sql.CATEGORY_CONVERSION),
    (leaderboards.hot_items_report, leaderboards_sql.HOT_ITEMS_REPORT),
    (leaderboards.hot_urls_report, leaderboards_sql.HOT_URLS_REPORT),
    (leaderboards.url_window_counts, leaderboards_sql.URL_WINDOW_COUNTS),
    (leaderboards.ip_window_counts, leaderboards_sql.IP_WINDOW_COUNTS),
    (leaderboards.url_method_counts, leaderboards_sql.URL_METHOD_COUNTS),
    (leaderboards.hot_urls, leaderboards_sql.HOT_URLS),
    (leaderboards.hot_ips, leaderboards_sql.HOT_IPS),
    (sensors.sensor_min, sensors_sql.SENSOR_MIN),
    (sensors.coldest_sensors, sensors_sql.COLDEST_SENSORS),
    (words.tokenize_lines, words_sql.TOKENIZE_LINES),
    (words.word_counts, words_sql.WORD_COUNTS),
    (words.word_running_counts, words_sql.WORD_RUNNING_COUNTS),
    (words.top_words, words_sql.TOP_WORDS),
    (logins.login_bursts, logins_sql.LOGIN_BURSTS),
    (logins.login_pairs, logins_sql.LOGIN_PAIRS),
    (logins.login_pattern, logins_sql.LOGIN_PATTERN),
    (logins.login_pattern_three, logins_sql.LOGIN_PATTERN_THREE),
    (logins.login_failure_counts, logins_sql.LOGIN_FAILURE_COUNTS),
    (orders.order_timeouts, orders_sql.ORDER_TIMEOUTS),
    (orders.order_timeouts_relaxed, orders_sql.ORDER_TIMEOUTS_RELAXED),
    (orders.order_status_counts, orders_sql.ORDER_STATUS_COUNTS),
    (lateness.late_behavior_lines, lateness_sql.LATE_BEHAVIOR_LINES),
    (lateness.late_access_lines, lateness_sql.LATE_ACCESS_LINES),
    (lateness.late_login_events, lateness_sql.LATE_LOGIN_EVENTS),
    (shoppers.user_sessions, shoppers_sql.USER_SESSIONS),
    (shoppers.next_items, shoppers_sql.NEXT_ITEMS),
    (shoppers.abandoned_carts, shoppers_sql.ABANDONED_CARTS),
    (shoppers.user_retention, shoppers_sql.USER_RETENTION),
    (shoppers.purchase_paths, shoppers_sql.PURCHASE_PATHS),
    (logins.login_break_ins, logins_sql.LOGIN_BREAK_INS),
    (logins.ip_blocklist, logins_sql.IP_BLOCKLIST),
    (logins.break_in_purchases, logins_sql.BREAK_IN_PURCHASES),
    (orders.payment_audit, orders_sql.PAYMENT_AUDIT),
    (ingest.log_quality, ingest_sql.LOG_QUALITY),
]

REJECTS = [
    (ingest.behavior_rejects, ingest_sql.BEHAVIOR_REJECTS),
    (ingest.access_log_rejects, ingest_sql.ACCESS_LOG_REJECTS),
    (ingest.sensor_rejects, ingest_sql.SENSOR_REJECTS),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


# Ingest, behaviour-log counts, the conversion funnel, and everything from the login alerts on.
ODD_CASES = CASES[:12] + [c for c in CASES if c[0] is leaderboards.category_conversion] + CASES[28:]


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_job_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


@pytest.mark.parametrize("job,sql", REJECTS, ids=[c[0].__name__ for c in REJECTS])
def test_quarantine_matches_sql(spark, sf001, job, sql):
    got = job(spark, sf001)
    assert got.where("reason IS NULL OR reason = ''").count() == 0
    assert_same_rows(got, sf001, sql)


@pytest.mark.parametrize("kind", ["behavior", "access_log", "sensor"])
def test_typed_and_quarantine_cover_every_line_once(spark, odd, kind):
    good = getattr(ingest, f"ingest_{kind}")(spark, odd).select("line_id")
    bad = getattr(ingest, f"{kind}_rejects" if kind != "behavior" else "behavior_rejects")(spark, odd).select("line_id")
    table = {"behavior": "behavior_lines", "access_log": "access_log_lines", "sensor": "sensor_lines"}[kind]
    total = spark.read.parquet(f"{odd}/{table}.parquet")
    both = good.unionByName(bad)
    assert both.count() == total.count() == both.distinct().count()
