"""Operations follow-up views on small hand-built ledgers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from fixtures import D, ledger_df, sellers_df

from payrecon.operators import exposure as X


def _row(tid, sid, day, month, gmv, net, status, refund="0"):
    return (tid, sid, day, month, D(gmv), Decimal("0.1"), D(0), D(0), D(refund), D(0), D(net), status, "UPI")


def test_on_hold_exposure(spark):
    rows = [
        _row("A", "SLR00001", dt.date(2024, 10, 1), "2024-10", 100, -30, "On Hold"),
        _row("B", "SLR00001", dt.date(2024, 10, 2), "2024-10", 100, -20, "On Hold"),
        _row("C", "SLR00002", dt.date(2024, 10, 2), "2024-10", 300, 0, "On Hold"),
        _row("D", "SLR00002", dt.date(2024, 11, 2), "2024-11", 100, 90, "Processed"),
    ]
    out = [tuple(r) for r in X.on_hold_exposure(ledger_df(spark, rows)).collect()]
    assert out == [("2024-10", 3, 2, D(50), D(-30), 10.0), ("2024-11", 0, 0, D(0), None, 0.0)]


def test_refund_outliers_use_exact_margin(spark):
    day = dt.date(2024, 10, 1)
    rows = [
        _row("A", "SLR00001", day, "2024-10", "100.00", 0, "Processed", refund="20.00"),  # Books 20 %
        _row("B", "SLR00002", day, "2024-10", "900.00", 0, "Processed", refund="0.00"),   # Books 0 %
        _row("C", "SLR00003", day, "2024-10", "100.00", 0, "Processed", refund="5.00"),   # Toys
        _row("D", "SLR00004", day, "2024-10", "100.00", 0, "Processed", refund="5.00"),   # Toys
    ]
    out = [(r["seller_id"], r["refund_rate_pct"], r["category_refund_rate_pct"], r["excess_points"])
           for r in X.seller_refund_outliers(ledger_df(spark, rows), sellers_df(spark)).collect()]
    assert out == [("SLR00001", 20.0, 2.0, 18.0)]


def test_pending_aging_bands(spark):
    rows = [
        _row("A", "SLR00001", dt.date(2024, 12, 31), "2024-12", 10, 5, "Pending"),
        _row("B", "SLR00001", dt.date(2024, 11, 30), "2024-11", 10, 5, "Pending"),  # 31 days
        _row("C", "SLR00002", dt.date(2024, 10, 1), "2024-10", 10, -5, "On Hold"),
        _row("D", "SLR00002", dt.date(2024, 10, 1), "2024-10", 10, 5, "Processed"),
    ]
    out = [tuple(r) for r in X.pending_payout_aging(ledger_df(spark, rows)).collect()]
    asof = dt.date(2024, 12, 31)
    assert out == [(asof, "On Hold", "91+", 1, 1, D(-5)), (asof, "Pending", "0-30", 1, 1, D(5)), (asof, "Pending", "31-60", 1, 1, D(5))]
