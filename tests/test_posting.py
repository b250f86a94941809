"""Posting rules: rates by tier, half-even commission, net payout, status order,
latest valid delivery per sale, and quarantine of invalid deliveries."""

from __future__ import annotations

import datetime as dt

from fixtures import ARRIVAL, D, EXPECTED_POSTING, SALES, edge_ledger, feed_df, feed_rows, sellers_df

from payrecon.operators import ledger as L
from payrecon.schemas import LEDGER_COLUMNS


def test_edge_sales_post_as_worked_out(spark):
    rows = {r["transaction_id"]: r for r in edge_ledger(spark).collect()}
    assert set(rows) == set(EXPECTED_POSTING)
    for tid, (commission, net, status) in EXPECTED_POSTING.items():
        r = rows[tid]
        assert (r["commission_amount"], r["net_payout"], r["status"]) == (commission, net, status), tid
    assert rows["T8"]["commission_rate"] == D("0.15")  # unknown seller pays the default rate
    assert rows["T1"]["month"] == "2024-10"


def test_ledger_has_the_declared_columns(spark):
    assert edge_ledger(spark).columns == LEDGER_COLUMNS


def test_tier_must_match_exactly(spark):
    sellers = sellers_df(
        spark,
        [
            ("S1", "a", "x", "gold", "North", None),
            ("S2", "b", "x", "Platinum ", "North", None),
            ("S3", "c", "x", None, "North", None),
            ("S4", "d", "x", "Silver", "North", None),
        ],
    )
    sales = [(f"T{i}", sid, dt.date(2024, 10, 1), "100.00", 0, 0, 0, False, False) for i, sid in enumerate(["S1", "S2", "S3", "S4"])]
    out = {r["seller_id"]: r["commission_rate"] for r in L.build_payout_ledger(feed_df(spark, feed_rows(sales)), sellers).collect()}
    assert out == {"S1": D("0.15"), "S2": D("0.15"), "S3": D("0.15"), "S4": D("0.12")}


def test_latest_valid_delivery_wins_and_copies_collapse(spark):
    early = feed_rows([("X1", "SLR00001", dt.date(2024, 10, 2), "100.00", 0, 0, 0, False, False)], ARRIVAL, 1)
    late = feed_rows([("X1", "SLR00001", dt.date(2024, 10, 2), "300.00", 0, 0, 0, False, True)], ARRIVAL + dt.timedelta(days=1), 2)
    later_invalid = feed_rows([("X1", "SLR00001", dt.date(2024, 10, 2), "-5.00", 0, 0, 0, False, False)], ARRIVAL + dt.timedelta(days=2), 3)
    rows = late + early + late + later_invalid  # the newer delivery arrives first, twice
    out = L.build_payout_ledger(feed_df(spark, rows), sellers_df(spark)).collect()
    assert len(out) == 1
    assert out[0]["gmv"] == D(300) and out[0]["status"] == "Pending"


def test_null_amounts_and_flags(spark):
    row = ("N1", "SLR00004", dt.date(2024, 10, 2), D(100), D(0), None, None, None, None, None, ARRIVAL, 1)
    out = L.build_payout_ledger(feed_df(spark, [row]), sellers_df(spark)).collect()[0]
    assert out["refund_amount"] == D(0) and out["discrepancy_amount"] == D(0)
    assert out["net_payout"] == D(85) and out["status"] == "Processed"


def test_quarantine_reasons_in_check_order(spark):
    base = ("Q", "SLR00001", dt.date(2024, 10, 2), D(10), D(0), None, None, False, False, "UPI", ARRIVAL, 1)

    def variant(tid, **changes):
        r = list(base)
        r[0] = tid
        for idx, v in changes.items():
            r[int(idx[1:])] = v
        return tuple(r)

    rows = [
        variant("Q1", c2=None, c1=None),
        variant("Q2", c1=None, c3=None),
        variant("Q3", c3=None),
        variant("Q4", c3=D(-1)),
        variant("Q5"),
        variant("Q6", c1="NOPE"),
    ]
    out = {r["transaction_id"]: r["reason"] for r in L.quarantine_invalid_sales(feed_df(spark, rows + rows[:1])).collect()}
    assert out == {"Q1": "missing_transaction_date", "Q2": "missing_seller_id", "Q3": "missing_gmv", "Q4": "negative_gmv"}
    assert L.quarantine_invalid_sales(feed_df(spark, rows + rows[:1])).count() == 5  # repeats are listed


def test_profile_counts_flags_hidden_by_on_hold(spark):
    posted = L.posted_sales(feed_df(spark), sellers_df(spark))
    p = L.ledger_profile(posted, sellers_df(spark)).collect()[0]
    assert (p["transactions"], p["sellers"], p["flagged"]) == (8, 5, 4)
    assert p["flagged_pct"] == 50.0
    hidden = [r["transaction_id"] for r in L.hidden_discrepancies(posted).collect()]
    assert hidden == ["T3"]


def test_profile_of_nothing(spark):
    empty = L.posted_sales(feed_df(spark, []), sellers_df(spark))
    p = L.ledger_profile(empty, sellers_df(spark)).collect()[0]
    assert p["transactions"] == 0 and p["flagged_pct"] is None and p["total_gmv"] == D(0)


def test_every_sale_of_the_fixture_is_posted_once(spark):
    assert edge_ledger(spark).count() == len(SALES)
