"""Tier changes between quarters, risk settings, and jobs that go on in a lasting folder."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from fixtures import D, ledger_df, sellers_df

from payrecon.__main__ import main
from payrecon.operators import reports as R
from payrecon.plans import jobs
from payrecon.plans.settings_trial import risk_settings_trial
from payrecon.streaming import jobs as streaming_jobs


def _postings(seller, day, n, status="Discrepancy"):
    return [
        (f"{seller}{day}{k}", seller, day, f"{day:%Y-%m}", D(100), Decimal("0.1"), D(10), D(0), D(0), D(500), D(90), status, "UPI")
        for k in range(n)
    ]


def test_tier_changes_compare_neighbouring_quarters_only(spark):
    rows = [
        *_postings("SLR00001", dt.date(2023, 12, 31), 1),  # 3, Low
        *_postings("SLR00001", dt.date(2024, 1, 1), 2),  # 6, Medium: a change across the year's end
        *_postings("SLR00001", dt.date(2024, 4, 1), 2),  # Medium again
        *_postings("SLR00002", dt.date(2024, 1, 1), 1),
        *_postings("SLR00002", dt.date(2024, 7, 1), 4),  # no quarter directly before
        *_postings("SLR00003", dt.date(2024, 1, 1), 334),  # 1002, above all tiers
        *_postings("SLR00003", dt.date(2024, 4, 1), 335),
        *_postings("SLR00003", dt.date(2024, 7, 1), 6),
    ]
    out = R.seller_risk_changes(ledger_df(spark, rows), sellers_df(spark)).drop("seller_name", "category").collect()
    assert [tuple(r) for r in out] == [
        ("SLR00001", "2024-Q1", 3, "Low", 6, "Medium"),
        ("SLR00003", "2024-Q3", 1005, None, 18, "Critical"),
    ]


def test_settings_trial_opens_the_top_tier(spark, scratch):
    rows = [*_postings("SLR00001", dt.date(2024, 1, 1), 334), *_postings("SLR00002", dt.date(2024, 1, 1), 1)]
    out = {r["setting"]: tuple(r)[1:] for r in risk_settings_trial(spark, ledger_df(spark, rows), sellers_df(spark), scratch).collect()}
    assert out == {"reference": (1, 0, 0, 0, 1, 0, 335), "open_top": (1, 0, 0, 1, 0, 0, 335)}
    assert spark.read.parquet(os.path.join(scratch, "reconciliation")).count() == 4


def test_settings_trial_of_an_empty_ledger_has_a_row_per_setting(spark, scratch):
    out = risk_settings_trial(spark, ledger_df(spark, []), sellers_df(spark), scratch).collect()
    assert sorted(tuple(r) for r in out) == [("open_top", *[0] * 7), ("reference", *[0] * 7)]


def _files(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_second_merge_into_the_same_folder_writes_nothing(spark, data_root, scratch):
    data, target = os.path.join(data_root, "sf0.001"), os.path.join(scratch, "ledger")
    first = jobs.merge_feed_into_ledger(spark, data, target=target).count()
    before = _files(target)
    assert jobs.merge_feed_into_ledger(spark, data, target=target).count() == first
    assert _files(target) == before


@pytest.mark.parametrize("name", ["streaming_monthly_summary", "streaming_overview_kpis", "streaming_discrepancy_queue", "streaming_ledger_build"])
def test_stream_goes_on_in_the_same_folder(spark, data_root, scratch, name):
    data, job = os.path.join(data_root, "sf0.001"), getattr(streaming_jobs, name)
    first = sorted(map(str, job(spark, data, target=scratch).collect()))
    assert first and sorted(map(str, job(spark, data, target=scratch).collect())) == first


def test_command_line_passes_parameters(spark, data_root, scratch):
    data, out = os.path.join(data_root, "sf0.001"), os.path.join(scratch, "under")
    main(["run", "discrepancies_by_type", "--data", data, "--set", "discrepancy_type=Underpayment", "--out", out])
    found = spark.read.parquet(out)
    assert {r[0] for r in found.select("discrepancy_type").distinct().collect()} == {"Underpayment"}
