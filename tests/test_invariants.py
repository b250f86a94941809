"""Relations that must hold between datasets on real tables, whatever the data."""

from __future__ import annotations

import os

import pytest
from oracle import sort_key
from pyspark.sql import functions as F

from payrecon.operators import bank, dashboard, ledger as posting, reports
from payrecon.sources.tables import load_tables


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return load_tables(spark, os.path.join(data_root, "sf0.01"), "payout_ledger", "sellers", "sales_feed")


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=sort_key)


def test_posted_rows_satisfy_the_ledger_identity(tables):
    _, sellers, feed = tables
    built = posting.build_payout_ledger(feed, sellers)
    broken = built.where(
        (F.col("net_payout") != F.col("gmv") - F.col("commission_amount") - F.col("shipping_fee")
         - F.col("refund_amount") + F.col("discrepancy_amount"))
        | ((F.col("status") == "On Hold") != (F.col("net_payout") < 0))
    )
    assert broken.count() == 0
    assert built.select("transaction_id").distinct().count() == built.count()


def test_status_counts_add_up(tables):
    ledger = tables[0]
    total = sum(r["txns"] for r in dashboard.status_breakdown(ledger).collect())
    assert total == ledger.count()


def test_seller_and_category_reports_agree(tables):
    ledger, sellers, _ = tables
    recon = reports.seller_reconciliation(ledger, sellers).agg(F.sum("total_gmv"), F.sum("total_txns")).first()
    cats = reports.category_performance(ledger, sellers).agg(F.sum("total_gmv"), F.sum("transactions")).first()
    tie = reports.report_tie_out(ledger, sellers).first()
    assert tuple(recon) == tuple(cats)
    assert recon[0] == tie["matched_gmv"] and tie["ledger_gmv"] == tie["matched_gmv"] + tie["orphan_gmv"]


def test_two_risk_scores_differ_by_the_refund_term(tables):
    ledger, sellers, _ = tables
    full = reports.seller_reconciliation(ledger, sellers).select("seller_id", "risk_score")
    plain = bank.high_risk_sellers(ledger, sellers, min_score=-1).select("seller_id", F.col("risk_score").alias("plain"))
    diffs = {r["d"] for r in full.join(plain, "seller_id").select((F.col("risk_score") - F.col("plain")).alias("d")).collect()}
    assert diffs <= {0, 5}
    assert full.count() == plain.count()


def test_month_over_month_rows_are_growth_pairs(tables):
    ledger = tables[0]
    pairs = set(_sorted(bank.payout_growth_pairs(ledger)))
    mom = _sorted(bank.payout_growth_mom(ledger))
    assert set(mom) <= pairs
    months = ledger.select("month").distinct().count()
    assert len(pairs) == months * (months - 1) // 2 + 1


def test_discrepancy_types_partition_the_queue(tables):
    ledger, sellers, _ = tables
    queue = _sorted(reports.detect_discrepancies(ledger, sellers))
    parts = _sorted(dashboard.discrepancies_by_type(ledger, sellers, "Overpayment")) + _sorted(
        dashboard.discrepancies_by_type(ledger, sellers, "Underpayment")
    )
    assert sorted(parts, key=sort_key) == queue


def test_repartitioning_changes_nothing(tables):
    ledger, sellers, _ = tables
    shuffled = ledger.repartition(13, "transaction_id")
    for op in (reports.seller_reconciliation, reports.category_performance, dashboard.overview_kpis):
        assert _sorted(op(shuffled, sellers)) == _sorted(op(ledger, sellers))
    assert _sorted(reports.monthly_payout_summary(shuffled)) == _sorted(reports.monthly_payout_summary(ledger))
