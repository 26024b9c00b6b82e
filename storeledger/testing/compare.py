"""Compare a Spark result with rows from DuckDB as multisets.

Doubles compare with a relative tolerance of 1e-9; everything else exactly.
Used by the test suites to check queries against their plain SQL statements.
"""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame


def duckdb_connection(folder: str, tables: list[str]) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder.rstrip('/')}/{name}.parquet')")
    return con


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.{digits}g}")
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value else value
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_equal(spark_rows: list[tuple], duck_rows: list[tuple], digits: int = 10) -> tuple[bool, str]:
    left = Counter(tuple(_norm(v, digits) for v in r) for r in spark_rows)
    right = Counter(tuple(_norm(v, digits) for v in r) for r in duck_rows)
    if left == right:
        return True, ""
    only_left = list((left - right).elements())[:5]
    only_right = list((right - left).elements())[:5]
    return False, f"{len(spark_rows)} vs {len(duck_rows)} rows; only spark: {only_left}; only sql: {only_right}"


def compare_with_sql(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, digits: int = 10) -> tuple[bool, str]:
    """True when ``df`` and the SQL result hold the same rows with the same column names."""
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    duck_rows = result.fetchall()
    if names != df.columns:
        return False, f"columns differ: spark {df.columns} vs sql {names}"
    spark_rows = [tuple(r) for r in df.collect()]
    return rows_equal(spark_rows, duck_rows, digits)
