"""Reports, exports and the nightly close on eight sales whose figures were worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from fixtures import D, SALES, edge_ledger, feed_df, feed_rows, sellers_df
from pyspark.sql import functions as F

from payrecon.plans import jobs


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """The posted sales, and a feed that delivers them again and then gives T6 a refund of 300."""
    path = str(tmp_path_factory.mktemp("worked"))
    method = F.when(F.col("transaction_id").isin("T5", "T6"), "UPI").when(F.col("transaction_id") == "T8", "upi")
    ledger = edge_ledger(spark).withColumn("payment_method", method.when(F.col("transaction_id") != "T7", "NEFT"))
    refunded = [(*s[:5], 300, *s[6:]) for s in SALES if s[0] == "T6"]
    feed = feed_df(spark, feed_rows() + feed_rows(refunded, dt.datetime(2025, 1, 6), 2025010600))
    for name, table in (("payout_ledger", ledger), ("sellers", sellers_df(spark)), ("sales_feed", feed)):
        table.write.parquet(os.path.join(path, f"{name}.parquet"))
    return path


BOOKS = ("Books", 2, D(3700), 8.65, 2, 9.0)
TOYS = ("Toys", 2, D(1100), 0.0, 1, 13.0)

EXPECTED = {
    "category_refund_rates": [BOOKS, TOYS],
    "payment_method_breakdown": [
        ("NEFT", 4, 50.0, D(3700), D(2490), 8.65, 9.0),
        ("UPI", 2, 25.0, D(1100), D(888), 0.0, 12.0),
        ("upi", 1, 12.5, D("100.30"), D("85.26"), 0.0, 15.0),
        (None, 1, 12.5, D(0), D(0), None, 15.0),
    ],
    "monthly_refund_rate": [
        ("2024-10", 3, 37.5, D(1700), D(1390), D(120), 7.06, 1, 8.67),
        ("2024-11", 2, 25.0, D(2100), D(1188), D(200), 9.52, 1, 11.0),
        ("2024-12", 3, 37.5, D("1100.30"), D("885.26"), D(0), 0.0, 0, 14.0),
    ],
    "seller_monthly_payout": [
        ("SLR00001", "Alpha Books", "Platinum", "2024-10", 2, D(1500), D(120), D(40), D(120), D(1670), 1, 0, 1, 0),
        ("SLR00002", "Beta Books", "Gold", "2024-10", 1, D(200), D(20), D(60), D(0), D(-280), 0, 0, 0, 1),
        ("SLR00002", "Beta Books", "Gold", "2024-11", 1, D(2000), D(200), D(100), D(200), D(1100), 0, 0, 1, 0),
        ("SLR00003", "Gamma Toys", "Silver", "2024-11", 1, D(100), D(12), D(0), D(0), D(88), 0, 0, 1, 0),
        ("SLR00003", "Gamma Toys", "Silver", "2024-12", 1, D(1000), D(120), D(80), D(0), D(800), 0, 1, 0, 0),
        ("SLR00004", "Delta Toys", "Bronze", "2024-12", 1, D(0), D(0), D(0), D(0), D(0), 1, 0, 0, 0),
    ],
    "feed_monthly_summary": [
        ("2024-10", 2, 3, D(1700), D(140), D(120), D(1390), 81.76, 1, D(450)),
        ("2024-11", 2, 2, D(2100), D(212), D(200), D(1188), 56.57, 2, D(400)),
        ("2024-12", 3, 3, D("1100.30"), D("135.04"), D(300), D("585.26"), 53.19, 0, D(0)),
    ],
    "register_sql_views": [
        ("2024-10", 2, 3, D(1700), D(140), D(1390), 81.76, 1, D(450)),
        ("2024-11", 2, 2, D(2100), D(212), D(1188), 56.57, 2, D(400)),
        ("2024-12", 3, 3, D("1100.30"), D("135.04"), D("885.26"), 80.46, 0, D(0)),
    ],
    "export_dashboard_views": [
        ("overview_kpis", 1, D("4900.30")), ("monthly_payout_summary", 3, D("4900.30")), ("status_breakdown", 4, D("4900.30")),
        ("category_performance", 2, D(4800)), ("payment_method_breakdown", 4, D("4900.30")), ("monthly_refund_rate", 3, D("4900.30")),
        ("detect_discrepancies", 2, D(2500)), ("seller_reconciliation", 4, D(4800)), ("tier_summary", 4, D(4800)),
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_figures_worked_out_by_hand(spark, folder, name):
    assert [tuple(r) for r in getattr(jobs, name)(spark, folder).collect()] == EXPECTED[name]


def test_reconciliation_of_a_period(spark, folder):
    found = jobs.period_seller_reconciliation(spark, folder, "2024-10-31", "2024-11-30")
    names = ["seller_id", "total_txns", "total_gmv", "total_payout", "avg_commission_pct", "refund_rate_pct", "discrepancies", "risk_score", "risk_tier"]
    assert [tuple(r) for r in found.select(*names).collect()] == [
        ("SLR00002", 1, D(2000), D(1100), 10.0, 10.0, 1, 8, "Medium"),
        ("SLR00001", 1, D(500), D(790), 8.0, 24.0, 1, 8, "Medium"),
        ("SLR00003", 1, D(100), D(88), 12.0, 0.0, 1, 3, "Low"),
    ]


def test_alerts_of_the_nightly_close(spark, folder):
    """The refund of 300 lifts SLR00003 to 27.27 %; SLR00001 has 8 % exactly, which is no alert."""
    assert [(r["type"], r["message"]) for r in jobs.feed_to_alerts(spark, folder).collect()] == [
        ("Large Discrepancy", "1 transactions with discrepancy > ₹400"),
        ("High Refund Rate", "2 sellers with refund rate > 8%"),
    ]
