"""Audits list the offending records: seller master data, posting-rule breaks,
duplicates, orphans, late postings and feed ingestion figures."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from fixtures import ARRIVAL, D, feed_df, feed_rows, ledger_df, sellers_df

from payrecon.operators import audits as A


def _row(tid, sid="SLR00001", month="2024-10", day=dt.date(2024, 10, 5), gmv="100.00", rate="0.0800",
         commission="8.00", ship="0", refund="0", disc="0", net="92.00", status="Processed"):
    return (tid, sid, day, month, D(gmv), Decimal(rate), D(commission), D(ship),
            None if refund is None else D(refund), None if disc is None else D(disc), D(net), status, "UPI")


def test_seller_master_checks(spark):
    sellers = sellers_df(
        spark,
        [("S1", "Fine", "Books", "Gold", "North", None), ("S2", " Padded", "Books", "Gold", "North", None),
         ("S3", "Name", None, "Diamond", None, None), ("S4", "   ", "Books", "Platinum ", "North", None),
         ("S5", None, "Books", None, "North", None)],
    )
    rows = {r["seller_id"]: r for r in A.seller_master_checks(sellers).collect()}
    assert sorted(rows) == ["S2", "S3", "S4", "S5"]
    assert rows["S2"]["bad_name"] and not rows["S2"]["bad_tier"]
    assert rows["S3"]["bad_tier"] and rows["S3"]["missing_category"] and rows["S3"]["missing_region"]
    assert rows["S4"]["bad_tier"] and rows["S4"]["effective_commission_rate"] == Decimal("0.1500")
    assert rows["S5"]["bad_name"] and rows["S5"]["bad_tier"]


def test_integrity_audit_flags_each_rule(spark):
    rows = [
        _row("OK"),
        _row("RATE", rate="0.1000", commission="10.00", net="90.00"),
        _row("COMM", commission="9.00", net="91.00"),
        _row("NET", net="95.00"),
        _row("HOLD", status="On Hold"),
        _row("SPELL", status="processed"),
        _row("NULLS", refund=None, disc=None),
    ]
    out = {r["transaction_id"]: r for r in A.ledger_integrity_audit(ledger_df(spark, rows), sellers_df(spark)).collect()}
    assert sorted(out) == ["COMM", "HOLD", "NET", "RATE", "SPELL"]
    assert out["RATE"]["rate_mismatch"] and not out["RATE"]["commission_mismatch"]
    assert out["COMM"]["commission_mismatch"] and not out["COMM"]["net_mismatch"]
    assert out["NET"]["net_mismatch"] and out["NET"]["expected_net_payout"] == D(92)
    assert out["HOLD"]["status_mismatch"] and out["SPELL"]["status_mismatch"]


def test_duplicates_orphans_and_idle_sellers(spark):
    rows = [_row("D1"), _row("D1"), _row("D1"), _row("X", sid=None), _row("Y", sid="slr00001"), _row("Z", net="-5.00", status="On Hold")]
    rows.append(rows[-1])
    ledger = ledger_df(spark, rows)
    dup = [tuple(r) for r in A.duplicate_postings(ledger).collect()]
    assert dup == [("D1", "SLR00001", "2024-10", D(92), 3, D(184)), ("Z", "SLR00001", "2024-10", D(-5), 2, D(-5))]
    orphans = sorted((r["transaction_id"], r["reason"]) for r in A.orphan_transactions(ledger, sellers_df(spark)).collect())
    assert orphans == [("X", "missing_seller_id"), ("Y", "unknown_seller")]
    idle = [r["seller_id"] for r in A.sellers_without_transactions(ledger, sellers_df(spark)).collect()]
    assert idle == ["SLR00002", "SLR00003", "SLR00004", "SLR00005"]


def test_late_postings_count_months_both_ways(spark):
    rows = [_row("A", month="2025-01", day=dt.date(2024, 11, 30)), _row("B", month="2024-09", day=dt.date(2024, 10, 1)), _row("C")]
    out = {r["transaction_id"]: r["months_late"] for r in A.late_postings(ledger_df(spark, rows)).collect()}
    assert out == {"A": 2, "B": -1}


def test_late_arrivals_use_the_utc_month(spark):
    day = dt.date(2024, 9, 30)
    just_before = feed_rows([("A", "SLR00001", day, "10.00", 0, 0, 0, False, False)], dt.datetime(2024, 9, 30, 23, 59), 1)
    after = feed_rows([("B", "SLR00001", day, "20.00", 0, 0, 0, False, False)], dt.datetime(2024, 10, 3, 0, 1), 2)
    rows = just_before + after + after
    out = [tuple(r) for r in A.late_arrivals_by_month(feed_df(spark, rows)).collect()]
    assert out == [("2024-09", 2, 1, 50.0, D(20), 3)]


def test_feed_batch_audit_and_restatements(spark):
    day = dt.date(2024, 10, 2)
    first = feed_rows([("R1", "SLR00001", day, "10.00", 0, 0, 0, False, False)], ARRIVAL, 1)
    again = feed_rows([("R1", "SLR00001", day, "12.00", 0, 0, 0, False, False)], ARRIVAL + dt.timedelta(hours=1), 2)
    bad = feed_rows([("R2", None, day, "5.00", 0, 0, 0, False, False)], ARRIVAL + dt.timedelta(hours=1), 2)
    feed = feed_df(spark, first + first + again + bad)
    ledger = ledger_df(spark, [_row("R1")])
    out = {r["batch_id"]: r for r in A.feed_batch_audit(feed, ledger).collect()}
    assert (out[1]["feed_rows"], out[1]["deliveries"], out[1]["repeated_rows"], out[1]["restatements"]) == (2, 1, 1, 1)
    assert (out[2]["corrections"], out[2]["invalid_deliveries"], out[2]["valid_gmv"]) == (1, 1, D(12))
    rest = A.feed_restatements(ledger_df(spark, [_row("R1"), _row("R1")]), feed, sellers_df(spark)).collect()
    assert [(r["transaction_id"], r["ledger_net_payout"], r["new_net_payout"], r["net_change"]) for r in rest] == [
        ("R1", D(92), D("11.04"), D("-80.96"))
    ]
