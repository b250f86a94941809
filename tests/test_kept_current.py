"""Reports and versions that are kept while deliveries are merged, against full recomputation."""

from __future__ import annotations

import datetime as dt
import os

from fixtures import D, feed_df, feed_rows, ledger_df, sellers_df
from test_closing import _posting
from test_plans import session_settings

from payrecon.operators import debts
from payrecon.operators.reports import monthly_payout_summary
from payrecon.plans.closes import replay_monthly_closes
from payrecon.plans.feed import merge_feed_into_ledger, read_ledger, store_posted_ledger
from payrecon.plans.history import ledger_as_known, posting_history
from payrecon.plans.reconciliation import run_reconciliation
from payrecon.plans.tracked import trace_monthly_changes

rows = lambda df: sorted(map(tuple, df.collect()), key=repr)


def sale(tid, gmv, month=10, seller="SLR00001", discrepancy=0):
    return (tid, seller, dt.date(2024, month, 1), gmv, 0, 0, discrepancy, discrepancy != 0, False)


# The last batch brings an older delivery of B, which changes nothing, and an invalid one.
BATCHES = {
    1: feed_rows([sale("A", 100), sale("B", 100)], dt.datetime(2024, 10, 20, 12), 1),
    2: feed_rows([sale("B", 200, 11), sale("C", 300, 11, "SLR00002", 5)], dt.datetime(2024, 10, 31, 12), 2),
    3: feed_rows([sale("A", 100), sale("D", 50, seller="SLR00009")], dt.datetime(2024, 11, 1, 12), 3),
    4: feed_rows([sale("B", 150), sale("E", -1)], dt.datetime(2024, 10, 25, 12), 4),
}


def _ledger(spark):
    return ledger_df(spark, [_posting("A", "SLR00001", gmv=50, commission=4, net=46), _posting("Z", "SLR00002"), _posting("Z", "SLR00002")])


def test_monthly_changes_equal_recomputation_after_every_batch(spark, scratch):
    sellers, feed = sellers_df(spark), lambda n: feed_df(spark, sum((BATCHES[k] for k in range(1, n + 1)), []))
    totals = {0: {r["month"]: r for r in monthly_payout_summary(_ledger(spark).distinct()).collect()}}
    want = []
    names = ["total_transactions", "total_gmv", "total_commission", "total_refunds", "total_net_payout", "discrepancy_count"]
    for n in BATCHES:
        merged = merge_feed_into_ledger(spark, _ledger(spark), feed(n), sellers, f"{scratch}/merged{n}")
        totals[n] = {r["month"]: r for r in monthly_payout_summary(merged).collect()}
        for month in totals[n].keys() | totals[n - 1].keys():
            now, before = ([t[month][c] if month in t else 0 for c in names] for t in (totals[n], totals[n - 1]))
            change = [a - b for a, b in zip(now, before, strict=True)]
            if any(change):
                want.append((n, month, *change, now[4]))
    root = f"{scratch}/traced"
    trace_monthly_changes(spark, _ledger(spark), feed(4), sellers, root, batches_per_step=1, max_steps=2)
    assert rows(spark.read.parquet(f"{root}/summary").select(*monthly_payout_summary(_ledger(spark)).columns)) == rows(spark.createDataFrame(list(totals[2].values())))
    found = trace_monthly_changes(spark, _ledger(spark), feed(4), sellers, root)
    assert rows(found) == sorted(want, key=repr)
    files = {os.path.join(d, f) for d, _, names in os.walk(root) for f in names}
    assert rows(trace_monthly_changes(spark, _ledger(spark), feed(4), sellers, root)) == rows(found)
    assert files == {os.path.join(d, f) for d, _, names in os.walk(root) for f in names}
    assert rows(trace_monthly_changes(spark, _ledger(spark), feed(4), sellers, f"{scratch}/at once")) == rows(found)


def test_late_batches_of_a_closed_month_are_not_lost(spark, scratch):
    sellers, whole = sellers_df(spark), feed_df(spark, sum(BATCHES.values(), []))
    want = replay_monthly_closes(spark, _ledger(spark), whole, sellers, f"{scratch}/once").collect()
    for first, root in ((BATCHES[1], "half"), (BATCHES[1] + BATCHES[3], "later"), (BATCHES[3], "backwards")):
        replay_monthly_closes(spark, _ledger(spark), feed_df(spark, first), sellers, f"{scratch}/{root}")
        assert replay_monthly_closes(spark, _ledger(spark), whole, sellers, f"{scratch}/{root}").collect() == want
        assert rows(read_ledger(spark, f"{scratch}/{root}")) == rows(read_ledger(spark, f"{scratch}/once"))
        assert spark.read.parquet(f"{scratch}/{root}/quarantine/batches").count() == 1


def _files(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names}


def test_closes_write_what_they_change_and_not_the_ledger(spark, scratch):
    """November restates A of October; only two ids may be broadcast, so that the restated sales are searched."""
    sellers, root = sellers_df(spark), f"{scratch}/closes"
    replay_monthly_closes(spark, _ledger(spark), feed_df(spark, BATCHES[1]), sellers, root)
    stored, later = _files(f"{root}/ledger"), feed_df(spark, BATCHES[1] + feed_rows([sale("A", 70), sale("C", 5), sale("D", 5)], dt.datetime(2024, 11, 1, 12), 3))
    with session_settings(spark, {"spark.payrecon.broadcastMaxRows": "2"}):
        replay_monthly_closes(spark, _ledger(spark), later, sellers, root)
        assert _files(f"{root}/ledger") == stored
        assert rows(read_ledger(spark, root)) == rows(merge_feed_into_ledger(spark, _ledger(spark), later, sellers, f"{scratch}/merged"))


def test_traced_merges_leave_the_stored_months_as_they_are(spark, scratch):
    """Batch 3 restates A; no ids may be broadcast."""
    sellers, feed, root = sellers_df(spark), feed_df(spark, BATCHES[1] + BATCHES[3]), f"{scratch}/traced"
    trace_monthly_changes(spark, _ledger(spark), feed, sellers, root, max_steps=0)
    stored = _files(f"{root}/ledger")
    with session_settings(spark, {"spark.payrecon.broadcastMaxRows": "0"}):
        trace_monthly_changes(spark, _ledger(spark), feed, sellers, root)
        assert _files(f"{root}/ledger") == stored
        assert rows(read_ledger(spark, root)) == rows(merge_feed_into_ledger(spark, _ledger(spark), feed, sellers, f"{scratch}/merged"))


def test_traced_merges_follow_only_sales_of_several_batches(spark, scratch):
    """A and B come in several batches, C and D in one; the stored posting of C is from a later delivery."""
    sellers, feed, root = sellers_df(spark), feed_df(spark, sum(BATCHES.values(), [])), f"{scratch}/traced"
    trace_monthly_changes(spark, _ledger(spark), feed_df(spark, feed_rows([sale("C", 9)], dt.datetime(2024, 12, 1), 0)), sellers, root)
    trace_monthly_changes(spark, _ledger(spark), feed, sellers, root)
    followed = spark.read.parquet(f"{root}/_search/several/step=1-4")
    assert rows(followed) == rows(spark.createDataFrame([("A",), ("B",)], "id string").selectExpr("xxhash64(id)"))
    summary = monthly_payout_summary(read_ledger(spark, root))
    assert rows(spark.read.parquet(f"{root}/summary").select(*summary.columns)) == rows(summary)


def test_a_ledger_is_copied_without_gathering_its_months(spark, scratch):
    """Two tasks read October's postings, and each writes its own."""
    ledger = ledger_df(spark, [_posting(f"T{n}", "SLR00001") for n in range(40)]).repartition(2)
    store_posted_ledger(spark, ledger, scratch)
    assert len([f for f in _files(f"{scratch}/ledger") if f.endswith(".parquet")]) == 2
    assert rows(read_ledger(spark, scratch)) == rows(ledger)


def test_reports_of_each_close_equal_those_of_the_whole_ledger(spark, scratch):
    """Made-up postings without a refund, a seller or a registered seller; B's discrepancy is settled in November."""
    odd = [_posting("A", "SLR00001", refund=None), _posting("N", None, refund=9), _posting("X", "SLR99999", discrepancy=5, status="Discrepancy"), _posting("F", "SLR00003", discrepancy=None, status="Discrepancy")]
    october = feed_rows([sale("A", 100, discrepancy=7), sale("B", 100, discrepancy=-3)], dt.datetime(2024, 10, 20, 12), 1)
    november = feed_rows([sale("B", 200, 11), sale("C", 300, 11, "SLR00002", 5), sale("F", 80, 9, "SLR00004")], dt.datetime(2024, 11, 2, 12), 2)
    sellers, ledger = sellers_df(spark), ledger_df(spark, odd + odd[:1])
    replay_monthly_closes(spark, ledger, feed_df(spark, october + november), sellers, f"{scratch}/closes")
    for month, deliveries in (("2024-10", october), ("2024-11", october + november)):
        merged = merge_feed_into_ledger(spark, ledger, feed_df(spark, deliveries), sellers, f"{scratch}/{month}")
        whole = run_reconciliation(spark, merged, sellers, f"{scratch}/{month}/runs")
        (run,) = os.listdir(f"{scratch}/closes/reconciliation/{month}")
        for name, report in whole.reports.items():
            kept = spark.read.parquet(f"{scratch}/closes/reconciliation/{month}/{run}/{name}")
            assert kept.dtypes == report.dtypes
            assert kept.collect() == report.collect()


def test_ledger_as_known_at_any_moment(spark, scratch):
    sellers, feed = sellers_df(spark), feed_df(spark, sum(BATCHES.values(), []))
    history = posting_history(spark, _ledger(spark), feed, sellers, f"{scratch}/history")
    for k, moment in enumerate([dt.datetime(2024, 10, 1), dt.datetime(2024, 10, 25, 12), dt.datetime(2024, 10, 31, 13), dt.datetime(2025, 1, 1)]):
        known = feed.where(feed.received_at <= moment)
        assert rows(ledger_as_known(history, moment)) == rows(merge_feed_into_ledger(spark, _ledger(spark), known, sellers, f"{scratch}/{k}"))


def test_debts_are_paid_by_later_payouts_oldest_first(spark):
    """Made-up payouts: 50 comes too early to pay anything, and 30 of the last debt stay open."""
    made = [("a", "S", 50), ("b", "S", -40), ("c", "S", -20), ("d", "S", 45), ("e", "S", 100), ("f", "S", -30), ("g", None, -5), ("h", None, 9), ("i", "T", 7), ("b", "S", -40)]
    sales = debts.with_debts_paid(ledger_df(spark, [_posting(i, s, net=net) for i, s, net in made]))
    found = [(r["debt_id"], r["paid_by"], r["amount"]) for r in debts.settled_debts(sales).collect()]
    assert sorted(found, key=repr) == [("b", "d", D(40)), ("c", "d", D(5)), ("c", "e", D(15)), ("f", None, D(30)), ("g", None, D(5))]
    assert {r["transaction_id"]: r["left_to_pay"] for r in debts.left_to_pay(sales).collect()} == {"a": D(50), "d": D(0), "e": D(85), "h": D(9), "i": D(7)}
