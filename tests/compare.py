"""Comparing a Spark result with a DuckDB result as a multiset (or a list)."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["shop_events", "lake_events", "stored_sessions", "job_runs"]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def normalise(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if math.isinf(value):
            return "inf" if value > 0 else "-inf"
        return round(value, 6) + 0.0
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value else "nan"
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def _key(row: tuple) -> tuple:
    return tuple((v is None, str(type(v).__name__), str(v)) for v in row)


def differences(spark_rows: list, spark_names: list[str], sql_rows: list, sql_names: list[str], ordered: bool) -> list[str]:
    problems = []
    if [n.lower() for n in spark_names] != [n.lower() for n in sql_names]:
        problems.append(f"columns differ: {spark_names} vs {sql_names}")
        return problems
    left = [tuple(normalise(v) for v in r) for r in spark_rows]
    right = [tuple(normalise(v) for v in r) for r in sql_rows]
    if len(left) != len(right):
        problems.append(f"row count {len(left)} vs {len(right)}")
    if not ordered:
        left.sort(key=_key)
        right.sort(key=_key)
    for a, b in zip(left, right):
        if a != b:
            problems.append(f"first difference: {a} vs {b}")
            break
    return problems
