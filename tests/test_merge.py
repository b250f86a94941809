"""Merging the feed into a posted ledger: restatements replace postings, new sales
are added, batches apply in order, and a stopped merge resumes to the same table."""

from __future__ import annotations

import datetime as dt
import os

from fixtures import ARRIVAL, D, feed_df, feed_rows, ledger_df, sellers_df
from oracle import sort_key

from payrecon.operators.ledger import build_payout_ledger
from payrecon.plans.feed import build_ledger_table, merge_feed_into_ledger, read_progress
from payrecon.sources.tables import load_tables


def _ledger_row(tid, sid, day, month, gmv, net, status="Processed"):
    return (tid, sid, day, month, D(gmv), D("0.1"), D(0), D(0), D(0), D(0), D(net), status, "UPI")


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=sort_key)


def _small_case(spark):
    posted = ledger_df(
        spark,
        [
            _ledger_row("L1", "SLR00001", dt.date(2024, 9, 28), "2024-10", 100, 90),  # posted late
            _ledger_row("L1", "SLR00001", dt.date(2024, 9, 28), "2024-10", 100, 90),  # exact repeat
            _ledger_row("L2", "SLR00002", dt.date(2024, 9, 2), "2024-09", 50, 45),
        ],
    )
    day = dt.date(2024, 9, 28)
    restated = feed_rows([("L1", "SLR00001", day, "120.00", 0, 0, 0, False, False)], ARRIVAL, 2025010510)
    newer = feed_rows([("N1", "SLR00003", dt.date(2024, 12, 1), "10.00", 0, 0, 0, False, True)], ARRIVAL + dt.timedelta(hours=1), 2025010511)
    older_late = feed_rows([("N1", "SLR00003", dt.date(2024, 12, 1), "99.00", 0, 0, 0, False, False)], ARRIVAL - dt.timedelta(hours=1), 2025010512)
    invalid = feed_rows([("B1", None, dt.date(2024, 12, 1), "1.00", 0, 0, 0, False, False)], ARRIVAL, 2025010512)
    feed = feed_df(spark, restated + newer + older_late + invalid)
    return posted, feed, sellers_df(spark)


def test_restatement_replaces_and_moves_month(spark, scratch):
    posted, feed, sellers = _small_case(spark)
    out = {r["transaction_id"]: r for r in merge_feed_into_ledger(spark, posted, feed, sellers, scratch).collect()}
    assert set(out) == {"L1", "L2", "N1"}
    assert out["L1"]["month"] == "2024-09" and out["L1"]["gmv"] == D(120)
    assert out["L2"]["net_payout"] == D(45)  # kept exactly as stored
    # the delivery received last wins even though its batch came first
    assert out["N1"]["gmv"] == D(10) and out["N1"]["status"] == "Pending"
    quarantined = spark.read.parquet(os.path.join(scratch, "quarantine"))
    assert [r["transaction_id"] for r in quarantined.collect()] == ["B1"]
    # the month the restated posting left is now empty
    months = {r["month"] for r in spark.read.parquet(os.path.join(scratch, "ledger")).select("month").collect()}
    assert months == {"2024-09", "2024-12"}


def test_batch_by_batch_equals_one_run_and_reruns_change_nothing(spark, scratch):
    posted, feed, sellers = _small_case(spark)
    one = _sorted(merge_feed_into_ledger(spark, posted, feed, sellers, os.path.join(scratch, "one")))
    root = os.path.join(scratch, "steps")
    merge_feed_into_ledger(spark, posted, feed, sellers, root, batches_per_step=1, max_steps=1)
    assert len({r["batch_id"] for r in read_progress(spark, root) if r["phase"] == "applied"}) == 1
    resumed = _sorted(merge_feed_into_ledger(spark, posted, feed, sellers, root, batches_per_step=1))
    assert resumed == one
    again = _sorted(merge_feed_into_ledger(spark, posted, feed, sellers, root, batches_per_step=1))
    assert again == one


def test_merge_on_real_tables_matches_one_shot_posting(spark, data_root, scratch):
    ledger, feed, sellers = load_tables(spark, os.path.join(data_root, "sf0.001"), "payout_ledger", "sales_feed", "sellers")
    merged = merge_feed_into_ledger(spark, ledger, feed, sellers, os.path.join(scratch, "a"), batches_per_step=200)
    built = build_payout_ledger(feed, sellers)
    built_ids = built.select("transaction_id")
    kept = ledger.join(built_ids, "transaction_id", "left_anti").dropDuplicates(["transaction_id"])
    expected = built.unionByName(kept)
    assert _sorted(merged) == _sorted(expected)


def test_build_job_writes_partitioned_ledger_csv_and_profile(spark, data_root, scratch):
    feed, sellers = load_tables(spark, os.path.join(data_root, "sf0.001"), "sales_feed", "sellers")
    result = build_ledger_table(spark, feed, sellers, scratch)
    assert _sorted(result.ledger) == _sorted(build_payout_ledger(feed, sellers))
    assert any(name.startswith("month=") for name in os.listdir(result.ledger_path))
    assert result.quarantine.count() == feed.where("transaction_date is null or seller_id is null or gmv is null or gmv < 0").count()
    assert result.profile.collect()[0]["transactions"] == result.ledger.count()
    assert os.path.isdir(os.path.join(scratch, "profile"))
    assert spark.read.option("header", True).csv(result.csv_path).count() == result.ledger.count()
