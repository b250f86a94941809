"""The query bank in Spark SQL over the registered views returns what the
DataFrame operators return."""

from __future__ import annotations

import os

import pytest
from oracle import assert_same_rows, rows_of

from payrecon.operators import bank, reports
from payrecon.sources import QUERY_BANK, load_tables, register_views, run_bank_query

OPERATORS = {
    "monthly_discrepancy_tracking": lambda ledger, sellers: bank.monthly_discrepancy_tracking(ledger),
    "top_sellers_by_gmv": bank.top_sellers_by_gmv,
    "discrepancy_review_queue": bank.discrepancy_review_queue,
    "category_refund_rates": reports.category_refund_rates,
    "high_risk_sellers": bank.high_risk_sellers,
    "payout_growth_pairs": lambda ledger, sellers: bank.payout_growth_pairs(ledger),
    "payout_growth_mom": lambda ledger, sellers: bank.payout_growth_mom(ledger),
}


@pytest.fixture(scope="module")
def tables(spark, data_root):
    ledger, sellers, feed = load_tables(spark, os.path.join(data_root, "odd"), "payout_ledger", "sellers", "sales_feed")
    assert register_views(ledger, sellers, feed) == ["payout_ledger", "sellers", "sales_feed"]
    return ledger, sellers


def test_every_bank_query_has_an_operator():
    assert set(QUERY_BANK) == set(OPERATORS)


@pytest.mark.parametrize("name", sorted(OPERATORS))
def test_bank_sql_equals_operator(spark, tables, name):
    ledger, sellers = tables
    sql = run_bank_query(spark, name)
    op = OPERATORS[name](ledger, sellers)
    assert sql.columns == op.columns
    assert_same_rows(rows_of(sql), [tuple(r) for r in op.collect()], ordered=True)


def test_bank_parameters_bind(spark, tables):
    assert run_bank_query(spark, "top_sellers_by_gmv", k=3).count() == 3
    assert run_bank_query(spark, "high_risk_sellers", min_score=10**9).count() == 0
