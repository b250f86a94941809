"""Cleaning the ledger, correction statements, monthly closes and CSV downloads, on worked examples."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from fixtures import D, feed_df, feed_rows, ledger_df, sellers_df

from payrecon.operators import cleaning
from payrecon.operators.corrections import seller_correction_statement
from payrecon.plans.cleaning import clean_payout_ledger
from payrecon.plans.closes import replay_monthly_closes
from payrecon.plans.exchange import export_views
from payrecon.plans.reconciliation import run_reconciliation
from payrecon.sources.tables import export_csv, load_csv

DAY = dt.date(2024, 10, 5)


def _posting(tid, seller, gmv=100, rate="0.08", commission=8, refund=0, discrepancy=0, net=92, status="Processed", method="UPI"):
    none_or = lambda x: None if x is None else D(x)
    return (tid, seller, DAY, "2024-10", D(gmv), Decimal(rate), D(commission), D(0), none_or(refund), none_or(discrepancy), D(net), status, method)


def test_cleaning_repairs_or_quarantines_every_sale_once(spark, scratch):
    rows = [
        _posting("exact", "SLR00001"),
        _posting("loose", " slr00001　", refund=None, status=" on HOLD", method="neft "),
        _posting("loose", " slr00001　", refund=None, status=" on HOLD", method="neft "),
        _posting("other method", "SLR00002", method="Cash "),
        _posting("no seller", None, status="?"),
        _posting("stranger", "SLR99999"),
        _posting("ambiguous", "Twin"),
        _posting("no status", "SLR00001", status="Paid"),
    ]
    twins = [(name, "Twin", None, None, None, None) for name in ("TWIN", "twin")]  # differ in case only
    sellers = sellers_df(spark).union(spark.createDataFrame(twins, sellers_df(spark).schema))
    clean = clean_payout_ledger(spark, ledger_df(spark, rows), sellers, scratch)
    assert sorted((r["transaction_id"], r["seller_id"], r["refund_amount"], r["status"], r["payment_method"]) for r in clean.collect()) == [
        ("exact", "SLR00001", D(0), "Processed", "UPI"),
        ("loose", "SLR00001", D(0), "On Hold", "NEFT"),
        ("other method", "SLR00002", D(0), "Processed", "Cash "),
    ]
    kept_out = spark.read.parquet(os.path.join(scratch, "quarantine"))
    assert {(r["transaction_id"], r["reason"]) for r in kept_out.collect()} == {
        ("no seller", "missing_seller_id"), ("stranger", "unknown_seller"), ("ambiguous", "unknown_seller"), ("no status", "unknown_status"),
    }
    repairs = {r["repair"]: r["postings"] for r in spark.read.parquet(os.path.join(scratch, "repairs")).collect()}
    assert repairs == {"seller_id": 1, "status": 1, "payment_method": 1, "refund_amount": 1, "discrepancy_amount": 0}
    again = cleaning.cleaned_ledger(cleaning.repaired_postings(clean, sellers))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, clean.collect()))


def test_correction_statement_nets_all_findings(spark):
    twice = _posting("twice", "SLR00001")
    rows = [
        twice, twice, twice,  # 184 paid again
        _posting("over", "SLR00001", discrepancy=50, status="Discrepancy"),
        _posting("under", "SLR00001", discrepancy=-20, status="Discrepancy"),
        _posting("not flagged", "SLR00001", discrepancy=70),
        _posting("gold", "SLR00002", rate="0.15", commission=15),  # Gold pays 10
        _posting("right", "SLR00003", rate="0.12", commission=12),
        _posting("stranger", "SLR99999", discrepancy=50, status="Discrepancy"),
    ]
    out = seller_correction_statement(ledger_df(spark, rows), sellers_df(spark)).collect()
    assert [tuple(r) for r in out] == [
        ("SLR00001", "Alpha Books", D(50), D(20), D(184), D(0), D(-214)),
        ("SLR00002", "Beta Books", D(0), D(0), D(0), D(5), D(5)),
    ]


def _files(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names}


def test_closes_count_new_and_changed_sales_and_are_done_once(spark, scratch):
    sale = lambda tid, gmv: (tid, "SLR00001", dt.date(2024, 10, 1), gmv, 0, 0, 0, False, False)
    october = feed_rows([sale("A", 100), sale("B", 100)], dt.datetime(2024, 10, 31, 12), 1)
    november = feed_rows([sale("B", 200), sale("A", 100), sale("C", 300)], dt.datetime(2024, 11, 1, 12), 2)
    ledger = ledger_df(spark, [_posting("A", "SLR00001", gmv=50, commission=4, net=46), _posting("Z", "SLR00002")])
    first = replay_monthly_closes(spark, ledger, feed_df(spark, october), sellers_df(spark), scratch).collect()
    assert [tuple(r)[:6] for r in first] == [("2024-10", 1, 1, 3, D(300), D(276))]
    both = feed_df(spark, october + november)
    second = replay_monthly_closes(spark, ledger, both, sellers_df(spark), scratch).collect()
    assert [tuple(r)[:6] for r in second] == [("2024-10", 1, 1, 3, D(300), D(276)), ("2024-11", 1, 1, 4, D(700), D(644))]
    before = _files(scratch)
    assert replay_monthly_closes(spark, ledger, both, sellers_df(spark), scratch).collect() == second
    assert _files(scratch) == before


def test_exported_views_are_counted_from_their_files(spark, scratch):
    ledger = ledger_df(spark, [_posting("A", "SLR00001"), _posting("B", None, gmv=50)])
    out = export_views(spark, {"ledger": ledger, "sellers": sellers_df(spark), "none": ledger.limit(0)}, scratch)
    assert {tuple(r) for r in out.collect()} == {("ledger", 2, D(150)), ("sellers", 5, D(0)), ("none", 0, D(0))}


def test_large_csv_exports_take_several_files(spark, scratch):
    path = export_csv(sellers_df(spark).coalesce(1), os.path.join(scratch, "sellers"), rows_per_file=2)
    assert sum(name.endswith(".csv") for name in os.listdir(path)) == 3
    assert load_csv(spark, path, "sellers").count() == 5


def test_run_as_csv_equals_the_run_as_parquet(spark, scratch):
    ledger = ledger_df(spark, [_posting("over", "SLR00001", discrepancy=500, status="Discrepancy"), _posting("B", "SLR00002", refund=50)])
    runs = [run_reconciliation(spark, ledger, sellers_df(spark), scratch, fmt=fmt) for fmt in ("parquet", "csv")]
    for name, report in runs[0].reports.items():
        assert report.collect() == runs[1].reports[name].collect()
    assert runs[0].alerts.collect() == runs[1].alerts.collect()
    assert any(f.endswith(".csv") for f in os.listdir(os.path.join(runs[1].folder, "summary", "alerts")))
