"""Leaderboards and visitor counts computed in bounded memory per window.

The exact jobs keep one counter per key and window; these keep one fixed-size
sketch per time grain, whatever the number of distinct keys, and state
their error: a reported count is never below the true count and exceeds it
by at most ``e`` times the window's row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators.sketches import approx_distinct_per_window, approx_top_overall, approx_top_per_window
from eventide.plans.leaderboards import access_requests, behavior_events, page_views_of
from eventide.plans.words import tokenize_lines


def approx_hot_items(spark: SparkSession, base: str, n: int = 5, error: float = 0.001) -> DataFrame:
    """Hot items per sliding hour every 5 minutes, counts within ``error * N``."""
    views = page_views_of(behavior_events(spark, base))
    return approx_top_per_window(views, "item_id", "ts", 3600, 300, n, error)


def approx_hot_urls(spark: SparkSession, base: str, n: int = 5, error: float = 0.001) -> DataFrame:
    """Hot URLs per sliding minute every 5 seconds, counts within ``error * N``."""
    return approx_top_per_window(access_requests(spark, base), "url", "ts", 60, 5, n, error)


def approx_window_visitors(spark: SparkSession, base: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct viewing users and exact views per sliding hour window."""
    views = page_views_of(behavior_events(spark, base))
    return approx_distinct_per_window(views, "user_id", "ts", 3600, 300, lg_k)


def approx_top_words(spark: SparkSession, base: str, n: int = 20, error: float = 0.0001) -> DataFrame:
    """The most frequent tokens over all lines, counts within ``error * N``."""
    return approx_top_overall(tokenize_lines(spark, base), "word", n, error)
