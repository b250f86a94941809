"""CSV exchange keeps every value: nulls apart from empty text, spaces, case,
commas, quotes, line breaks, non-Latin scripts and long names."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from oracle import sort_key

from payrecon.plans.exchange import csv_round_trip
from payrecon.schemas import LEDGER, SELLERS
from payrecon.sources.tables import export_csv, load_csv

# Seller names made up for the test, chosen to stress the CSV format.
ODD_NAMES = [
    None,
    "",
    " ",
    "  Leading and trailing  ",
    "Comma, Ampersand & Co",
    'Quote "unquote"',
    "Line\nbreak",
    "Ünïcödé 名前 ✨🛒",
    "x" * 700,
    "null",
    "\\backslash\\",
]


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=sort_key)


def test_sellers_round_trip_keeps_odd_values(spark, scratch):
    rows = [
        (f"SLR{i:08d}", name, None if i % 3 == 0 else "Home & Kitchen", "Gold " if i % 2 else None, "north", dt.date(2020, 1, 1) if i % 4 else None)
        for i, name in enumerate(ODD_NAMES)
    ]
    df = spark.createDataFrame(rows, SELLERS)
    back = csv_round_trip(spark, df, "sellers", scratch)
    assert back.schema == SELLERS
    assert _sorted(back.collect()) == _sorted(rows)


def test_ledger_round_trip_keeps_decimals_dates_and_repeats(spark, scratch):
    row = ("TXN1", " slr1", dt.date(2024, 2, 29), "2024-03", Decimal("0.01"), Decimal("0.1500"), Decimal("0.00"),
           Decimal("40.00"), None, Decimal("-499.99"), Decimal("-1234567890123.45"), "On Hold", None)
    df = spark.createDataFrame([row, row, row[:12] + ("",)], LEDGER)
    back = csv_round_trip(spark, df, "payout_ledger", scratch)
    assert back.schema == LEDGER
    assert _sorted(back.collect()) == _sorted([row, row, row[:12] + ("",)])


def test_malformed_line_fails_the_read(spark, scratch):
    folder = os.path.join(scratch, "bad")
    os.makedirs(folder)
    with open(os.path.join(folder, "part.csv"), "w", encoding="utf-8") as f:
        f.write("seller_id,seller_name,category,tier,region,onboarding_date\n")
        f.write("SLR1,Fine,Books,Gold,North,2021-01-01\n")
        f.write("SLR2,Broken,Books,Gold,North,not-a-date\n")
    with pytest.raises(Exception):
        load_csv(spark, folder, "sellers").collect()


def test_export_then_load_csv(spark, scratch):
    df = spark.createDataFrame([("S", "n", "c", "t", "r", dt.date(2021, 1, 1))], SELLERS)
    path = export_csv(df, os.path.join(scratch, "x"))
    assert [tuple(r) for r in load_csv(spark, path, "sellers").collect()] == [("S", "n", "c", "t", "r", dt.date(2021, 1, 1))]
