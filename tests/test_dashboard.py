"""Dashboard datasets: paging, search and filters, shares, tiers and the
approximate active-seller count."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from fixtures import edge_ledger, sellers_df

from payrecon.operators import dashboard as V
from payrecon.operators import reports as R
from payrecon.sources.tables import load_tables


@pytest.fixture(scope="module")
def recon(spark):
    return R.seller_reconciliation(edge_ledger(spark), sellers_df(spark)).cache()


def test_pages_are_stable_and_cover_everything(recon):
    ids = [r["seller_id"] for r in recon.collect()]
    pages = [V.seller_profiles_page(recon, page=p, page_size=3).collect() for p in (1, 2, 3)]
    assert [r["seller_id"] for page in pages for r in page] == ids
    assert pages[2] == []


def test_search_trims_and_ignores_case(recon):
    got = [r["seller_id"] for r in V.seller_profiles_page(recon, search="  gAMMA ").collect()]
    assert got == ["SLR00003"]
    got = [r["seller_id"] for r in V.seller_profiles_page(recon, search="slr0000").collect()]
    assert len(got) == 4
    assert V.seller_profiles_page(recon, search="   ").count() == 4


def test_tier_filter_and_ascending_sort_puts_nulls_last(recon):
    assert [r["seller_id"] for r in V.seller_profiles_page(recon, tier="Gold").collect()] == ["SLR00002"]
    asc = [r["seller_id"] for r in V.seller_profiles_page(recon, sort_by="refund_rate_pct", descending=False).collect()]
    assert asc == ["SLR00003", "SLR00001", "SLR00002", "SLR00004"]


def test_unknown_sort_column_is_refused(recon):
    with pytest.raises(ValueError):
        V.seller_profiles_page(recon, sort_by="seller_name; drop")


def test_discrepancies_by_type_partition_the_queue(spark):
    ledger, sellers = edge_ledger(spark), sellers_df(spark)
    over = [r["transaction_id"] for r in V.discrepancies_by_type(ledger, sellers, "Overpayment").collect()]
    under = [r["transaction_id"] for r in V.discrepancies_by_type(ledger, sellers, "Underpayment").collect()]
    assert (over, under) == (["T2"], ["T4"])


def test_tier_summary_keeps_idle_and_misspelled_tiers(spark):
    sellers = sellers_df(
        spark,
        [("SLR00001", "a", "x", "Platinum", "N", None), ("SLR00002", "b", "x", "gold", "N", None),
         ("SLR00003", "c", "x", None, "N", None), ("SLR00004", "d", "x", "Platinum", "N", None)],
    )
    rows = {r["tier"]: r for r in V.tier_summary(edge_ledger(spark), sellers).collect()}
    assert set(rows) == {"Platinum", "gold", None}
    assert (rows["Platinum"]["registered_sellers"], rows["Platinum"]["active_sellers"]) == (2, 2)
    idle = V.tier_summary(edge_ledger(spark).where("seller_id = 'nobody'"), sellers).collect()
    assert all(r["txns"] == 0 and r["total_gmv"] == Decimal("0.00") and r["refund_rate_pct"] is None for r in idle)


def test_status_shares_add_up(spark):
    rows = V.status_breakdown(edge_ledger(spark)).collect()
    assert abs(sum(r["share_pct"] for r in rows) - 100) < 0.05
    assert rows[0]["status"] == "Discrepancy" and rows[0]["txns"] == 3


def test_overview_matches_amount_at_risk(spark):
    ledger, sellers = edge_ledger(spark), sellers_df(spark)
    row = V.overview_kpis(ledger, sellers).collect()[0]
    risk = R.amount_at_risk(ledger, sellers).collect()[0]
    assert (row["transactions"], row["active_sellers"]) == (8, 5)
    assert (row["discrepancy_count"], row["amount_at_risk"]) == (risk["discrepancy_rows"], risk["amount_at_risk"])


def test_approx_active_sellers_within_five_percent(spark, data_root):
    (ledger,) = load_tables(spark, os.path.join(data_root, "sf0.1"), "payout_ledger")
    approx = {r["month"]: r for r in V.approx_active_sellers_by_month(ledger).collect()}
    exact = {r["month"]: r for r in R.monthly_payout_summary(ledger).collect()}
    assert set(approx) == set(exact)
    for month, e in exact.items():
        a = approx[month]
        assert abs(a["active_sellers_approx"] - e["active_sellers"]) <= 0.05 * e["active_sellers"]
        assert (a["total_transactions"], a["total_gmv"]) == (e["total_transactions"], e["total_gmv"])
