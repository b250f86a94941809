"""The reconciliation run writes its four reports to a new folder per run, leaves
earlier runs alone, and derives the summary from what it wrote."""

from __future__ import annotations

import os

from fixtures import D, edge_ledger, sellers_df
from oracle import sort_key

from payrecon.operators import reports as R
from payrecon.plans.reconciliation import run_reconciliation

REPORTS = {"Monthly Summary", "Discrepancies", "Seller Reconciliation", "Category Performance"}


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=sort_key)


def test_run_writes_reports_and_summary(spark, scratch):
    ledger, sellers = edge_ledger(spark), sellers_df(spark)
    first = run_reconciliation(spark, ledger, sellers, scratch)
    second = run_reconciliation(spark, ledger, sellers, scratch)
    assert first.folder != second.folder
    assert REPORTS <= set(os.listdir(first.folder)) and REPORTS <= set(os.listdir(second.folder))
    assert _sorted(first.reports["Seller Reconciliation"]) == _sorted(R.seller_reconciliation(ledger, sellers))
    assert _sorted(first.reports["Discrepancies"]) == _sorted(R.detect_discrepancies(ledger, sellers))
    assert tuple(first.amount_at_risk.collect()[0]) == (2, D(850))
    assert [r["risk_tier"] for r in first.risk_breakdown.collect()] == ["Low", "Medium", "High", "Critical"]
    assert [r["severity"] for r in first.alerts.collect()] == ["HIGH", "MEDIUM"]
    assert [r["category"] for r in first.category_digest.collect()] == ["Books", "Toys"]
    assert {"amount_at_risk", "risk_breakdown", "alerts"} <= set(os.listdir(os.path.join(first.folder, "summary")))
