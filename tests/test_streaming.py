"""Streaming versions end with the batch result, and a stop and restart from the
saved progress neither loses nor repeats input."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil

import pytest
from fixtures import ARRIVAL, feed_df, feed_rows, ledger_df, sellers_df
from oracle import sort_key
from pyspark.sql import functions as F
from test_closing import _posting

from payrecon.operators import bank, dashboard, ledger as posting, reports
from payrecon.sources.tables import load_tables
from payrecon.streaming import streams as S


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=sort_key)


def _split_into_files(df, parts: int, staging: str) -> list[str]:
    """Write ``df`` as ``parts`` single-file chunks that together hold every row."""
    files = []
    for k in range(parts):
        target = os.path.join(staging, f"chunk{k}")
        df.where(F.pmod(F.hash("transaction_id"), F.lit(parts)) == k).coalesce(1).write.mode("overwrite").parquet(target)
        files += sorted(glob.glob(os.path.join(target, "*.parquet")))
    return files


def _deliver(files: list[str], inbox: str) -> None:
    os.makedirs(inbox, exist_ok=True)
    for i, f in enumerate(files):
        shutil.copy(f, os.path.join(inbox, f"{i:04d}-{os.path.basename(f)}"))


@pytest.fixture(scope="module")
def small(spark, data_root):
    return load_tables(spark, os.path.join(data_root, "sf0.001"), "payout_ledger", "sellers", "sales_feed")


def test_monthly_summary_survives_restart(spark, small, scratch):
    ledger, _, _ = small
    files = _split_into_files(ledger, 4, os.path.join(scratch, "chunks"))
    inbox, root = os.path.join(scratch, "inbox"), os.path.join(scratch, "state")
    _deliver(files[:2], inbox)
    S.start_monthly_summary(S.read_stream(spark, inbox, "payout_ledger", max_files_per_trigger=1), root)
    _deliver(files[2:], inbox)
    S.start_monthly_summary(S.read_stream(spark, inbox, "payout_ledger", max_files_per_trigger=1), root)
    S.start_monthly_summary(S.read_stream(spark, inbox, "payout_ledger"), root)  # nothing new
    assert _sorted(S.monthly_summary_result(spark, root)) == _sorted(reports.monthly_payout_summary(ledger))


def test_overview_kpis_survives_restart(spark, small, scratch):
    ledger, sellers, _ = small
    files = _split_into_files(ledger, 3, os.path.join(scratch, "chunks"))
    inbox, root = os.path.join(scratch, "inbox"), os.path.join(scratch, "state")
    _deliver(files[:1], inbox)
    S.start_overview_kpis(S.read_stream(spark, inbox, "payout_ledger"), root)
    _deliver(files[1:], inbox)
    S.start_overview_kpis(S.read_stream(spark, inbox, "payout_ledger", max_files_per_trigger=1), root)
    assert _sorted(S.overview_kpis_result(spark, root, sellers)) == _sorted(dashboard.overview_kpis(ledger, sellers))


def test_discrepancy_queue_adds_no_row_twice(spark, small, scratch):
    ledger, sellers, _ = small
    files = _split_into_files(ledger, 3, os.path.join(scratch, "chunks"))
    inbox, root = os.path.join(scratch, "inbox"), os.path.join(scratch, "queue")
    _deliver(files[:2], inbox)
    S.start_discrepancy_queue(S.read_stream(spark, inbox, "payout_ledger"), sellers, root)
    _deliver(files[2:], inbox)
    S.start_discrepancy_queue(S.read_stream(spark, inbox, "payout_ledger"), sellers, root)
    S.start_discrepancy_queue(S.read_stream(spark, inbox, "payout_ledger"), sellers, root)
    assert _sorted(S.discrepancy_queue_result(spark, root)) == _sorted(bank.discrepancy_review_queue(ledger, sellers))


def test_ledger_build_survives_restart(spark, small, scratch):
    _, sellers, feed = small
    files = _split_into_files(feed, 4, os.path.join(scratch, "chunks"))
    inbox, root = os.path.join(scratch, "inbox"), os.path.join(scratch, "ledger")
    _deliver(files[:2], inbox)
    S.start_ledger_build(S.read_stream(spark, inbox, "sales_feed", max_files_per_trigger=1), sellers, root)
    _deliver(files[2:], inbox)
    S.start_ledger_build(S.read_stream(spark, inbox, "sales_feed", max_files_per_trigger=1), sellers, root)
    assert _sorted(S.ledger_build_result(spark, root)) == _sorted(posting.build_payout_ledger(feed, sellers))
    assert os.path.isdir(os.path.join(root, "quarantine"))


def test_older_delivery_arriving_later_never_wins(spark, scratch):
    day = dt.date(2024, 10, 2)
    newer = feed_rows([("X1", "SLR00001", day, "300.00", 0, 0, 0, False, False)], ARRIVAL + dt.timedelta(days=1), 2)
    older = feed_rows([("X1", "SLR00001", day, "100.00", 0, 0, 0, True, False)], ARRIVAL, 1)
    staging, inbox, root = (os.path.join(scratch, p) for p in ("staging", "inbox", "ledger"))
    feed_df(spark, newer).coalesce(1).write.parquet(os.path.join(staging, "a"))
    feed_df(spark, older).coalesce(1).write.parquet(os.path.join(staging, "b"))
    sellers = sellers_df(spark)
    _deliver(glob.glob(os.path.join(staging, "a", "*.parquet")), inbox)
    S.start_ledger_build(S.read_stream(spark, inbox, "sales_feed"), sellers, root)
    _deliver(glob.glob(os.path.join(staging, "b", "*.parquet")), os.path.join(inbox))
    S.start_ledger_build(S.read_stream(spark, inbox, "sales_feed"), sellers, root)
    out = S.ledger_build_result(spark, root).collect()
    assert [(r["transaction_id"], str(r["gmv"]), r["status"]) for r in out] == [("X1", "300.00", "Processed")]


def test_snapshots_keep_the_result(spark, small, scratch):
    ledger, _, _ = small
    files = _split_into_files(ledger, 6, os.path.join(scratch, "chunks"))
    inbox, root = os.path.join(scratch, "inbox"), os.path.join(scratch, "state")
    _deliver(files[:4], inbox)
    S.start_monthly_summary(S.read_stream(spark, inbox, "payout_ledger", max_files_per_trigger=1), root, snapshot_every=2)
    _deliver(files[4:], inbox)
    S.start_monthly_summary(S.read_stream(spark, inbox, "payout_ledger", max_files_per_trigger=1), root, snapshot_every=2)
    assert os.path.isdir(os.path.join(root, "snapshots"))
    assert _sorted(S.monthly_summary_result(spark, root)) == _sorted(reports.monthly_payout_summary(ledger))


def test_continuous_run_with_an_interval(spark, small, scratch):
    ledger, _, _ = small
    files = _split_into_files(ledger, 2, os.path.join(scratch, "chunks"))
    inbox, root = os.path.join(scratch, "inbox"), os.path.join(scratch, "state")
    _deliver(files, inbox)
    query = S.start_monthly_summary(S.read_stream(spark, inbox, "payout_ledger"), root, available_now=False, interval="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert _sorted(S.monthly_summary_result(spark, root)) == _sorted(reports.monthly_payout_summary(ledger))


def test_a_stream_without_its_progress_refuses_old_output(spark, small, scratch):
    ledger, sellers, _ = small
    inbox, root = os.path.join(scratch, "inbox"), os.path.join(scratch, "state")
    _deliver(_split_into_files(ledger, 1, os.path.join(scratch, "chunks")), inbox)
    postings = S.read_stream(spark, inbox, "payout_ledger")
    for folder, start in (("a", S.start_monthly_summary), ("b", S.start_overview_kpis), ("c", lambda p, r: S.start_discrepancy_queue(p, sellers, r))):
        own = os.path.join(root, folder)
        start(postings, own)
        os.rename(os.path.join(own, "_checkpoints"), os.path.join(own, "_lost"))
        with pytest.raises(ValueError, match="progress"):
            start(postings, own)


def test_ledger_build_with_new_progress_loses_nothing(spark, small, scratch):
    _, sellers, feed = small
    files = _split_into_files(feed, 2, os.path.join(scratch, "chunks"))
    root = os.path.join(scratch, "ledger")
    for k, file in enumerate(files):
        _deliver([file], os.path.join(scratch, f"inbox{k}"))
        S.start_ledger_build(S.read_stream(spark, os.path.join(scratch, f"inbox{k}"), "sales_feed"), sellers, root)
        os.rename(os.path.join(root, "_checkpoints"), os.path.join(root, f"_lost{k}"))
    assert _sorted(S.ledger_build_result(spark, root)) == _sorted(posting.build_payout_ledger(feed, sellers))


def test_seller_alerts_do_not_depend_on_the_order_of_reading(spark, scratch):
    """Made-up sales: SLR00003 opens on the posted ledger, closes, opens again; SLR00001 loses its only sale."""
    day = dt.date(2024, 10, 2)
    sale = lambda tid, seller, refund, when, flagged=False: feed_rows([(tid, seller, day, 100, 0, refund, 0, flagged, False)], dt.datetime(2024, 10, when, 23, 59), when)
    ledger = ledger_df(spark, [_posting("A", "SLR00003", refund=9), _posting("A", "SLR00003", refund=9), _posting("B", "SLR00001", refund=20)])
    deliveries = [
        sale("A", "SLR00003", 8, 3), sale("B", "SLR00002", 1, 4), sale("A", "SLR00003", 30, 5), sale("X", None, 50, 5),
        sum((sale(f"D{k}", "SLR00004", 0, 6, True) for k in range(6)), []), sale("D0", "SLR00004", 0, 7) + sale("D1", "SLR00004", 0, 7),
    ]
    want = [
        ("High Refund Rate", "SLR00001", None, "opened", 20.0), ("High Refund Rate", "SLR00001", dt.date(2024, 10, 4), "closed", None),
        ("High Refund Rate", "SLR00003", None, "opened", 9.0), ("High Refund Rate", "SLR00003", dt.date(2024, 10, 3), "closed", 8.0),
        ("High Refund Rate", "SLR00003", dt.date(2024, 10, 5), "opened", 30.0),
        ("Seller Risk", "SLR00004", dt.date(2024, 10, 6), "opened", 18.0), ("Seller Risk", "SLR00004", dt.date(2024, 10, 7), "closed", 12.0),
    ]
    sellers, files = sellers_df(spark), []
    for k, rows in enumerate(deliveries):
        feed_df(spark, rows).coalesce(1).write.parquet(os.path.join(scratch, f"file{k}"))
        files += glob.glob(os.path.join(scratch, f"file{k}", "*.parquet"))
    for name, order in (("forward", files), ("backward", files[::-1])):
        inbox, root = os.path.join(scratch, f"inbox-{name}"), os.path.join(scratch, name)
        for part in (order[:2], order):  # the second start goes on after the first two files
            _deliver(part, inbox)
            S.start_seller_alerts(S.read_stream(spark, inbox, "sales_feed", max_files_per_trigger=1), ledger, sellers, root)
        assert _sorted(S.seller_alerts_result(spark, root, sellers)) == sorted(want, key=sort_key)
