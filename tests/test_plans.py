"""Physical plans: work stays in the JVM, filters and column lists reach the scan,
and results do not change when the seller register is too large to broadcast."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from payrecon.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

READ_ONLY = [
    "monthly_payout_summary", "detect_discrepancies", "seller_reconciliation", "category_performance",
    "amount_at_risk", "risk_breakdown", "top_sellers_by_gmv", "discrepancy_review_queue", "high_risk_sellers",
    "payout_growth_pairs", "payout_growth_mom", "overview_kpis", "status_breakdown", "tier_summary",
    "seller_profiles_page", "alert_drilldown", "seller_monthly_payout", "report_tie_out", "ledger_integrity_audit",
    "duplicate_postings", "orphan_transactions", "late_arrivals_by_month", "feed_restatements", "feed_batch_audit",
    "ledger_profile", "feed_monthly_summary", "on_hold_exposure", "seller_refund_outliers",
]


@contextlib.contextmanager
def session_settings(spark, settings: dict):
    """Apply SQL settings for the block, then restore the previous values."""
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_and_no_cartesian_product(spark, folder, name):
    plan = plan_of(getattr(jobs, name)(spark, folder))
    assert not any(node in plan for node in PYTHON_NODES), name
    assert "CartesianProduct" not in plan
    if name != "payout_growth_pairs":
        assert "NestedLoopJoin" not in plan, name


def test_status_filter_reaches_the_scan(spark, folder):
    plan = plan_of(jobs.detect_discrepancies(spark, folder))
    assert "EqualTo(status,Discrepancy)" in plan


def test_monthly_summary_reads_only_its_columns(spark, folder):
    plan = plan_of(jobs.monthly_payout_summary(spark, folder))
    schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    for unused in ("transaction_id", "payment_method", "shipping_fee", "transaction_date"):
        assert unused not in schema


def test_seller_reports_aggregate_before_joining(spark, folder):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(jobs.seller_reconciliation(spark, folder))
    tree = plan.split("\n\n")[0]
    join_at = tree.index("SortMergeJoin")
    assert "HashAggregate" in tree[join_at:], "the ledger side of the join is aggregated first"


def test_few_orphan_ids_are_broadcast(spark, folder):
    plan = plan_of(jobs.orphan_transactions(spark, folder))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_counted_broadcast_respects_its_bound(spark):
    from payrecon.operators.joins import broadcast_if_small

    keys = spark.range(100).selectExpr("cast(id as string) as k")
    big = spark.range(10_000).selectExpr("cast(id as string) as k", "id")
    small_join = big.join(broadcast_if_small(keys, max_rows=100), "k", "left_semi")
    assert "BroadcastHashJoin" in plan_of(small_join) and small_join.count() == 100
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1",
                                  "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}):
        large_join = big.join(broadcast_if_small(keys, max_rows=99), "k", "left_semi")
        assert "BroadcastHashJoin" not in plan_of(large_join) and large_join.count() == 100
        with session_settings(spark, {"spark.payrecon.broadcastMaxRows": "0"}):
            assert "BroadcastHashJoin" not in plan_of(big.join(broadcast_if_small(keys), "k", "left_semi"))
