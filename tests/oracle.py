"""Comparing a Spark result with the DuckDB SQL that states it."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

PACKAGE = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "payrecon")
TABLES = ("payout_ledger", "sellers", "sales_feed")


def oracle_text(name: str) -> str:
    """The DuckDB SQL stored beside the code of dataset ``name``."""
    for folder, _, files in os.walk(PACKAGE):
        if f"{name}.sql" in files:
            with open(os.path.join(folder, f"{name}.sql"), encoding="utf-8") as f:
                return f.read()
    raise KeyError(name)


def run_oracle(name: str, data_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        source = os.path.join(path, "*.parquet") if os.path.isdir(path) else path
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source}')")
    return [tuple(r) for r in con.execute(oracle_text(name)).fetchall()]


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, Decimal):
        return value.quantize(Decimal("0.0001"))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def rows_of(df) -> list[tuple]:
    return [tuple(normalise(v) for v in r) for r in df.collect()]


def sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False) -> None:
    expected = [tuple(normalise(v) for v in r) for r in expected]
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=sort_key)
        expected = sorted(expected, key=sort_key)
    for a, e in zip(actual, expected):
        assert a == e, f"row differs:\n  got      {a}\n  expected {e}"
