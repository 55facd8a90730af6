"""Comparison of Spark results with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "feed_actions",
    "message_actions",
    "delivery_orders",
    "order_items",
    "cancellations",
    "replacements",
    "player_events",
    "payments",
]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if abs(value) < 1e-9:
            return 0.0
        return float(f"{value:.{digits}g}")
    if isinstance(value, decimal.Decimal):
        return str(value.normalize()) if value != 0 else "0"
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def rows_of_spark(df, digits: int = 9):
    cols = df.columns
    return cols, sorted((tuple(_norm(r[c], digits) for c in cols) for r in df.collect()), key=repr)


def rows_of_sql(con, sql: str, digits: int = 9):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, sorted((tuple(_norm(v, digits) for v in row) for row in cur.fetchall()), key=repr)


def assert_same(df, con, sql: str, digits: int = 9) -> None:
    s_cols, s_rows = rows_of_spark(df, digits)
    d_cols, d_rows = rows_of_sql(con, sql, digits)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    assert len(s_rows) == len(d_rows), f"row counts differ: {len(s_rows)} vs {len(d_rows)}"
    for a, b in zip(s_rows, d_rows):
        assert a == b, f"first differing row:\n spark  {a}\n duckdb {b}"
