"""Compare a Spark DataFrame with rows from DuckDB as multisets, tolerant only for floats."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = (
    "payments", "tenders", "accounts", "payouts", "chargebacks", "ledger", "merchants",
    "bank_accounts", "application_cases", "applications", "application_vars", "shoppers",
    "customer", "orders",
)


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9) if abs(v) < 1e6 else float(f"{v:.12g}")
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bool):
        return int(v)
    return v


def rows_of_spark(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(norm(r[i]) for i in idx) for r in rel.fetchall()]


def assert_same_rows(spark_rows, duck_rows, label=""):
    a, b = Counter(spark_rows), Counter(duck_rows)
    if a == b:
        return
    only_a = list((a - b).elements())[:5]
    only_b = list((b - a).elements())[:5]
    raise AssertionError(
        f"{label}: {len(spark_rows)} spark rows vs {len(duck_rows)} sql rows\n"
        f"only in spark: {only_a}\nonly in sql: {only_b}"
    )
