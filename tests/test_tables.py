"""Writing tables, and values that only the full range of inputs shows."""

from __future__ import annotations

import datetime as dt

from payrecon.operators.audits import seller_master_checks
from payrecon.operators.dashboard import ledger_breakdown
from payrecon.schemas import LEDGER, SELLERS
from payrecon.sources.tables import save_table


def test_save_table_replaces_all_partitions(spark, scratch):
    rows = spark.createDataFrame([("2024-01", 1), ("2024-02", 2)], "month string, n int")
    save_table(rows, f"{scratch}/t", "month")
    save_table(rows.where("n = 2"), f"{scratch}/t", "month")
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/t").select("n").collect()] == [(2,)]


def test_names_with_any_white_space_at_an_edge_are_flagged(spark):
    names = ["ok name", "end\u00a0", "\u3000start", "\u00a0", "", " a", "b\n", None]
    rows = [(f"S{k}", n, "Books", "Gold", "North", dt.date(2024, 1, 1)) for k, n in enumerate(names)]
    found = seller_master_checks(spark.createDataFrame(rows, SELLERS)).where("bad_name")
    assert [r["seller_id"] for r in found.collect()] == [f"S{k}" for k in range(1, 8)]


def test_rate_sums_have_room(spark):
    plan = ledger_breakdown(spark.createDataFrame([], LEDGER), "status")._jdf.queryExecution().analyzed().toString()
    assert "cast(commission_rate" in plan and "decimal(20,4)" in plan
