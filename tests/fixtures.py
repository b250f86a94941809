"""Small hand-built inputs with worked-out expected values.

Seller names, ids and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from payrecon.schemas import LEDGER, SALES_FEED, SELLERS


def D(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


SELLER_ROWS = [
    ("SLR00001", "Alpha Books", "Books", "Platinum", "North", dt.date(2021, 1, 3)),
    ("SLR00002", "Beta Books", "Books", "Gold", "South", dt.date(2021, 2, 3)),
    ("SLR00003", "Gamma Toys", "Toys", "Silver", "East", dt.date(2021, 3, 3)),
    ("SLR00004", "Delta Toys", "Toys", "Bronze", "West", dt.date(2021, 4, 3)),
    ("SLR00005", "Epsilon Food", "Food", "Gold", "Central", dt.date(2021, 5, 3)),
]

# id, seller, date, gmv, shipping, refund, discrepancy, flagged, pending
SALES = [
    ("T1", "SLR00001", dt.date(2024, 10, 1), "1000.00", 40, 0, 0, False, False),
    ("T2", "SLR00001", dt.date(2024, 10, 31), "500.00", 0, 120, 450, True, False),
    ("T3", "SLR00002", dt.date(2024, 10, 15), "200.00", 60, 0, -400, True, False),
    ("T4", "SLR00002", dt.date(2024, 11, 1), "2000.00", 100, 200, -400, True, True),
    ("T5", "SLR00003", dt.date(2024, 11, 30), "100.00", 0, 0, 0, True, False),
    ("T6", "SLR00003", dt.date(2024, 12, 1), "1000.00", 80, 0, 0, False, True),
    ("T7", "SLR00004", dt.date(2024, 12, 31), "0.00", 0, 0, 0, False, False),
    ("T8", "SLR00009", dt.date(2024, 12, 10), "100.30", 0, 0, 0, False, False),
]

# id -> commission, net, status after posting
EXPECTED_POSTING = {
    "T1": (D(80), D(880), "Processed"),
    "T2": (D(40), D(790), "Discrepancy"),
    "T3": (D(20), D(-280), "On Hold"),
    "T4": (D(200), D(1100), "Discrepancy"),
    "T5": (D(12), D(88), "Discrepancy"),
    "T6": (D(120), D(800), "Pending"),
    "T7": (D(0), D(0), "Processed"),
    "T8": (D("15.04"), D("85.26"), "Processed"),
}

ARRIVAL = dt.datetime(2025, 1, 5, 10, 0, 0)


def feed_rows(sales=SALES, received_at=ARRIVAL, batch_id=2025010510):
    return [
        (tid, sid, day, D(gmv), D(ship), D(refund), D(disc), flag, pending, "NEFT", received_at, batch_id)
        for tid, sid, day, gmv, ship, refund, disc, flag, pending in sales
    ]


def sellers_df(spark, rows=SELLER_ROWS):
    return spark.createDataFrame(rows, SELLERS)


def feed_df(spark, rows=None):
    return spark.createDataFrame(feed_rows() if rows is None else rows, SALES_FEED)


def ledger_df(spark, rows):
    return spark.createDataFrame(rows, LEDGER)


def edge_ledger(spark):
    """The edge sales posted by the library's own posting rules."""
    from payrecon.operators.ledger import build_payout_ledger

    return build_payout_ledger(feed_df(spark), sellers_df(spark))
