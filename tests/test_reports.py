"""Reports, risk scoring, alerts and the query bank on the hand-built edge ledger."""

from __future__ import annotations

import datetime as dt

import pytest
from fixtures import D, edge_ledger, feed_df, feed_rows, ledger_df, sellers_df

from payrecon.operators import bank as B
from payrecon.operators import reports as R
from payrecon.operators.ledger import build_payout_ledger
from payrecon.operators.risk import alert_drilldown, generate_alerts


@pytest.fixture(scope="module")
def edge(spark):
    ledger = edge_ledger(spark).cache()
    return ledger, sellers_df(spark)


def test_monthly_summary(edge):
    ledger, _ = edge
    rows = [tuple(r) for r in R.monthly_payout_summary(ledger).collect()]
    assert rows == [
        ("2024-10", 2, 3, D(1700), D(140), D(120), D(1390), 81.76, 1, D(450)),
        ("2024-11", 2, 2, D(2100), D(212), D(200), D(1188), 56.57, 2, D(400)),
        ("2024-12", 3, 3, D("1100.30"), D("135.04"), D(0), D("885.26"), 80.46, 0, D(0)),
    ]


def test_seller_reconciliation_order_rates_and_tiers(edge):
    ledger, sellers = edge
    rows = R.seller_reconciliation(ledger, sellers).collect()
    got = [(r["seller_id"], r["total_gmv"], r["refund_rate_pct"], r["risk_score"], r["risk_tier"]) for r in rows]
    assert got == [
        ("SLR00002", D(2200), 9.09, 10, "High"),
        ("SLR00001", D(1500), 8.0, 3, "Low"),
        ("SLR00003", D(1100), 0.0, 4, "Medium"),
        ("SLR00004", D(0), None, 0, "Low"),
    ]


def test_detect_discrepancies_hides_on_hold_and_zero_amounts(edge):
    ledger, sellers = edge
    assert [r["transaction_id"] for r in R.detect_discrepancies(ledger, sellers).collect()] == ["T2", "T4"]
    queue = B.discrepancy_review_queue(ledger, sellers).collect()
    assert [(r["transaction_id"], r["discrepancy_type"]) for r in queue] == [
        ("T2", "Overpayment"), ("T4", "Underpayment"), ("T5", "Underpayment"),
    ]
    assert tuple(R.amount_at_risk(ledger, sellers).collect()[0]) == (2, D(850))


def test_high_threshold_empties_the_queue_and_the_high_alert(edge):
    ledger, sellers = edge
    disc = R.detect_discrepancies(ledger, sellers, threshold=450)
    assert disc.count() == 0
    alerts = generate_alerts(disc, R.seller_reconciliation(ledger, sellers)).collect()
    assert [a["severity"] for a in alerts] == ["MEDIUM"]


def test_category_performance(edge):
    ledger, sellers = edge
    rows = [tuple(r) for r in R.category_performance(ledger, sellers).collect()]
    assert rows == [
        ("Books", 2, 4, D(3700), D(2490), 9.0, 8.65, 2),
        ("Toys", 2, 3, D(1100), D(888), 13.0, 0.0, 1),
    ]


def test_alerts_and_breakdown(edge):
    ledger, sellers = edge
    disc = R.detect_discrepancies(ledger, sellers)
    recon = R.seller_reconciliation(ledger, sellers)
    alerts = [tuple(r) for r in generate_alerts(disc, recon).collect()]
    assert alerts == [
        ("HIGH", "Large Discrepancy", "1 transactions with discrepancy > ₹400", "Immediate review required"),
        ("MEDIUM", "High Refund Rate", "1 sellers with refund rate > 8%", "Review return policies"),
    ]
    assert [tuple(r) for r in R.risk_breakdown(recon).collect()] == [("Low", 2), ("Medium", 1), ("High", 1), ("Critical", 0)]
    drill = sorted((r["alert_type"], r["subject_id"]) for r in alert_drilldown(disc, recon).collect())
    assert drill == [("High Refund Rate", "SLR00002"), ("Large Discrepancy", "T2")]


def test_bank_queries(edge):
    ledger, sellers = edge
    assert B.high_risk_sellers(ledger, sellers).count() == 0
    pairs = [(r["month"], r["mom_growth_pct"]) for r in B.payout_growth_pairs(ledger).collect()]
    assert pairs == [("2024-10", None), ("2024-11", -14.53), ("2024-12", -36.31), ("2024-12", -25.48)]
    mom = [(r["month"], r["mom_growth_pct"]) for r in B.payout_growth_mom(ledger).collect()]
    assert mom == [("2024-10", None), ("2024-11", -14.53), ("2024-12", -25.48)]
    assert B.monthly_discrepancy_tracking(ledger).columns == [
        "month", "active_sellers", "total_transactions", "total_gmv", "total_commission",
        "total_net_payout", "payout_ratio_pct", "discrepancy_count", "discrepancy_value",
    ]


def test_risk_bands_are_right_closed(spark):
    import pyspark.sql.functions as F

    scores = spark.createDataFrame([(s,) for s in (0, 3, 4, 8, 9, 15, 16, 999, 1000)], "risk_score bigint")
    got = [r["t"] for r in scores.select(R.risk_tier().alias("t")).orderBy(F.col("risk_score")).collect()]
    assert got == ["Low", "Low", "Medium", "Medium", "High", "High", "Critical", "Critical", None]


def _sale(tid, sid, day, gmv, refund=0, flag=False, pending=False, disc=0, ship=0):
    return (tid, sid, day, gmv, ship, refund, disc, flag, pending)


def test_refund_term_uses_the_rounded_rate(spark):
    day = dt.date(2024, 10, 1)
    sales = [_sale("A", "SLR00001", day, "1000.00", "80.04"), _sale("B", "SLR00002", day, "1000.00", "80.05")]
    ledger = build_payout_ledger(feed_df(spark, feed_rows(sales)), sellers_df(spark))
    got = {r["seller_id"]: (r["refund_rate_pct"], r["risk_score"]) for r in R.seller_reconciliation(ledger, sellers_df(spark)).collect()}
    assert got == {"SLR00001": (8.0, 0), "SLR00002": (8.01, 5)}


def _ledger_row(tid, sid, month, gmv, net, status="Processed"):
    day = dt.date(int(month[:4]), int(month[5:]), 1)
    return (tid, sid, day, month, D(gmv), D("0.1"), D(0), D(0), D(0), D(0), D(net), status, "UPI")


def test_q5_limit_is_strict(spark):
    rows = [_ledger_row(f"A{i}", "SLR00001", "2024-10", 1, 1, "Pending") for i in range(10)]
    rows += [_ledger_row(f"B{i}", "SLR00002", "2024-10", 1, 1, "Pending") for i in range(11)]
    out = B.high_risk_sellers(ledger_df(spark, rows), sellers_df(spark)).collect()
    assert [(r["seller_id"], r["risk_score"]) for r in out] == [("SLR00002", 11)]


def test_top_k_breaks_ties_on_seller_id(spark):
    rows = [_ledger_row("A", "SLR00003", "2024-10", 50, 1), _ledger_row("B", "SLR00002", "2024-10", 50, 1),
            _ledger_row("C", "SLR00001", "2024-10", 90, 1)]
    out = B.top_sellers_by_gmv(ledger_df(spark, rows), sellers_df(spark), k=2).collect()
    assert [r["seller_id"] for r in out] == ["SLR00001", "SLR00002"]


def test_month_gap_and_zero_previous_payout(spark):
    rows = [_ledger_row("A", "SLR00001", "2024-10", 10, 0), _ledger_row("B", "SLR00001", "2024-12", 10, 5),
            _ledger_row("C", "SLR00001", "2025-01", 10, 10)]
    out = [(r["month"], r["prev_payout"], r["mom_growth_pct"]) for r in B.payout_growth_mom(ledger_df(spark, rows)).collect()]
    assert out == [("2024-10", None, None), ("2024-12", D(0), None), ("2025-01", D(5), 100.0)]


def test_empty_ledger(spark):
    empty = ledger_df(spark, [])
    sellers = sellers_df(spark)
    assert R.monthly_payout_summary(empty).count() == 0
    assert tuple(R.amount_at_risk(empty, sellers).collect()[0]) == (0, D(0))
    assert [tuple(r) for r in R.risk_breakdown(R.seller_reconciliation(empty, sellers)).collect()] == [
        ("Low", 0), ("Medium", 0), ("High", 0), ("Critical", 0)
    ]
    recon = R.seller_reconciliation(empty, sellers)
    assert generate_alerts(R.detect_discrepancies(empty, sellers), recon).count() == 0
    assert generate_alerts(R.detect_discrepancies(empty, sellers), recon).columns == ["severity", "type", "message", "action"]


def test_status_spellings_only_count_in_totals(spark):
    rows = [_ledger_row("A", "SLR00001", "2024-10", 10, 5, "discrepancy"), _ledger_row("B", "SLR00001", "2024-10", 10, 5, "Discrepancy ")]
    m = R.monthly_payout_summary(ledger_df(spark, rows)).collect()[0]
    assert (m["total_transactions"], m["discrepancy_count"]) == (2, 0)


def test_null_and_orphan_sellers_count_monthly_but_not_per_seller(spark):
    rows = [_ledger_row("A", None, "2024-10", 10, 5), _ledger_row("B", " SLR00001", "2024-10", 10, 5),
            _ledger_row("C", "SLR00001", "2024-10", 10, 5)]
    ledger = ledger_df(spark, rows)
    m = R.monthly_payout_summary(ledger).collect()[0]
    assert (m["active_sellers"], m["total_transactions"]) == (2, 3)
    assert R.seller_reconciliation(ledger, sellers_df(spark)).count() == 1
    tie = R.report_tie_out(ledger, sellers_df(spark)).collect()[0]
    assert (tie["ledger_rows"], tie["matched_rows"], tie["orphan_rows"]) == (3, 1, 2)


def test_posting_steps_compose_to_the_ledger(spark):
    from payrecon.operators import ledger as L
    from payrecon.schemas import LEDGER_COLUMNS

    sales = L.latest_valid_deliveries(feed_df(spark))
    stepped = (
        sales.transform(L.with_month)
        .transform(L.with_commission_rate, sellers_df(spark))
        .transform(L.with_commission)
        .transform(L.with_net_payout)
        .transform(L.with_status)
        .select(*LEDGER_COLUMNS)
    )
    assert sorted(map(tuple, stepped.collect())) == sorted(map(tuple, edge_ledger(spark).collect()))


def test_custom_rates_and_open_top_band(spark):
    from decimal import Decimal

    from payrecon.operators import ledger as L

    sales = L.latest_valid_deliveries(feed_df(spark))
    rated = L.with_commission_rate(sales, sellers_df(spark), rates={"Platinum": Decimal("0.05")}, default=Decimal("0.2"))
    got = {r["transaction_id"]: r["commission_rate"] for r in rated.collect()}
    assert got["T1"] == Decimal("0.0500") and got["T3"] == Decimal("0.2000")
    scores = spark.createDataFrame([(5000,)], "risk_score bigint")
    open_bands = R.RISK_BANDS[:-1] + ((15, None, "Critical"),)
    assert scores.select(R.risk_tier("risk_score", open_bands)).first()[0] == "Critical"


def test_discrepancy_totals_and_digest(edge):
    ledger, sellers = edge
    totals = R.discrepancy_totals(R.detect_discrepancies(ledger, sellers)).collect()[0]
    assert tuple(totals) == (2, D(850))
    digest = R.category_digest(R.category_performance(ledger, sellers))
    assert digest.columns == ["category", "total_gmv", "refund_rate_pct", "discrepancy_count"]
