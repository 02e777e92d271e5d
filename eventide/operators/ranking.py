"""Top-N per group and printable leaderboard reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(
    df: DataFrame,
    group_by: list[str],
    order_by: list[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``n`` rows of each group, numbered 1, 2, ... in ``order_by``.

    Numbering is by position (``row_number``), so ties are broken by the later
    sort keys and a group never has more than ``n`` rows.  Spark plans this as
    a ``WindowGroupLimit``: each task keeps at most ``n`` rows per group before
    the shuffle, so a group's volume never lands whole in one task.
    """
    w = Window.partitionBy(*group_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def global_top_n(df: DataFrame, order_by: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows overall, numbered 1..n.

    ``orderBy().limit()`` runs as a distributed top-k (each task keeps n rows);
    the numbering window then sees at most ``n`` rows.
    """
    head = df.orderBy(*order_by).limit(n)
    w = Window.orderBy(*order_by)
    return head.withColumn(rank_col, F.row_number().over(w))


def leaderboard_report(
    ranked: DataFrame,
    window_col: str,
    rank_col: str,
    key_col: str,
    count_col: str,
    title: str,
    key_label: str,
    count_label: str,
) -> DataFrame:
    """One text block per window from ranked rows.

    The block is a rule, the window end in UTC, one line per ranked entry in
    rank order, and a closing rule.  Rows of a window are gathered with
    ``collect_list``, which holds at most N entries per window.
    """
    entry = F.struct(F.col(rank_col).alias("r"), F.col(key_col).cast("string").alias("k"), F.col(count_col).alias("c"))
    rule = F.lit("=" * 40)
    grouped = ranked.groupBy(window_col).agg(F.sort_array(F.collect_list(entry)).alias("_entries"))
    lines = F.transform(
        F.col("_entries"),
        lambda e: F.format_string(f"No.%d: {key_label}=%s {count_label}=%d", e["r"], e["k"], e["c"]),
    )
    report = F.concat_ws(
        "\n",
        rule,
        F.concat(F.lit(f"{title} for the window ending "), F.date_format(F.col(window_col), "yyyy-MM-dd HH:mm:ss")),
        F.array_join(lines, "\n"),
        rule,
    )
    return grouped.select(
        F.col(window_col).alias("window_end"),
        F.size("_entries").cast("int").alias("entries"),
        report.alias("report"),
    )
