"""Compare a Spark result with expected-result SQL run by DuckDB over the same tables."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb
import pandas as pd


def duckdb_rows(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64().astype("datetime64[us]").astype("int64")
    if hasattr(v, "item"):
        return _norm(v.item())
    import datetime as _dt

    if isinstance(v, _dt.date):
        return _norm(pd.Timestamp(v))
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def row_bag(df: pd.DataFrame, columns: list[str]) -> Counter:
    rows = df[columns].astype(object).where(df[columns].notna(), None)
    return Counter(tuple(_norm(v) for v in r) for r in rows.itertuples(index=False, name=None))


def spark_rows(sdf) -> pd.DataFrame:
    return pd.DataFrame([r.asDict() for r in sdf.collect()], columns=sdf.columns)


def assert_same_rows(sdf, base: str, sql: str, columns: list[str] | None = None) -> int:
    """The Spark DataFrame and the SQL give the same multiset of rows."""
    got = spark_rows(sdf)
    want = duckdb_rows(base, sql)
    columns = columns or list(sdf.columns)
    assert list(want.columns)[: len(columns)] == columns or set(columns) <= set(want.columns), (
        f"columns differ: {list(want.columns)} vs {columns}"
    )
    g, w = row_bag(got, columns), row_bag(want, columns)
    if g != w:
        extra = list((g - w).items())[:5]
        missing = list((w - g).items())[:5]
        raise AssertionError(
            f"rows differ: spark {sum(g.values())} vs sql {sum(w.values())}; "
            f"only in spark {extra}; only in sql {missing}"
        )
    return sum(g.values())
