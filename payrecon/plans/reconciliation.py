"""The reconciliation run over a posted ledger."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrecon.operators import reports as R
from payrecon.operators.risk import generate_alerts
from payrecon.sources.tables import REPORT_NAMES, export_csv, export_report, new_run_folder, read_csv, save_table


@dataclass
class ReconciliationRun:
    """What one run produced: its folder, the written reports read back, and the
    run summary (amount at risk, risk breakdown, alerts)."""

    folder: str
    reports: dict[str, DataFrame]
    amount_at_risk: DataFrame
    risk_breakdown: DataFrame
    alerts: DataFrame
    category_digest: DataFrame


def run_reconciliation(
    spark: SparkSession,
    ledger: DataFrame,
    sellers: DataFrame,
    out_dir: str,
    threshold=0,
    settings: R.RiskSettings = R.RiskSettings(),
    fmt: str = "parquet",
) -> ReconciliationRun:
    """Write the four reports under a new run folder inside ``out_dir``, then derive
    the run summary from the written reports.

    Reading the reports back cuts the lineage: the amount at risk, the risk
    breakdown and the alerts are computed from the stored results, never by
    re-running the ledger aggregations. The summary is written to ``summary/`` in
    the run folder and returned as ordered DataFrames over the stored reports.
    Earlier run folders are left untouched. With ``fmt`` ``csv`` the run can be opened
    directly: reports and summary are headered CSV.
    """
    frames = (
        R.monthly_payout_summary(ledger),
        R.detect_discrepancies(ledger, sellers, threshold=threshold),
        R.seller_reconciliation(ledger, sellers, settings),
        R.category_performance(ledger, sellers),
    )
    return store_run(spark, frames, out_dir, settings, fmt)


def store_run(
    spark: SparkSession, frames: tuple, out_dir: str, settings: R.RiskSettings = R.RiskSettings(), fmt: str = "parquet"
) -> ReconciliationRun:
    """Write the four reports (monthly, discrepancies, sellers, categories) and the run summary."""
    folder = new_run_folder(out_dir)
    written = export_report(*frames, folder, fmt)
    reports = {
        name: read_csv(spark, path, frame.schema) if fmt == "csv" else spark.read.parquet(path)
        for (name, path), frame in zip(written.items(), frames, strict=True)
    }
    discrepancies = reports[REPORT_NAMES["discrepancies"]]
    reconciliation = reports[REPORT_NAMES["reconciliation"]]

    at_risk = R.discrepancy_totals(discrepancies)
    breakdown = R.risk_breakdown(reconciliation)
    summary = os.path.join(folder, "summary")
    alerts = generate_alerts(discrepancies, reconciliation, settings.discrepancy_limit, settings.refund_limit)
    save = export_csv if fmt == "csv" else save_table
    for name, part in (("amount_at_risk", at_risk), ("risk_breakdown", breakdown), ("alerts", alerts)):
        save(part, os.path.join(summary, name))
    return ReconciliationRun(
        folder=folder,
        reports=reports,
        amount_at_risk=at_risk,
        risk_breakdown=breakdown,
        alerts=alerts,
        category_digest=R.category_digest(reports[REPORT_NAMES["categories"]]).orderBy(
            F.desc("total_gmv"), F.asc_nulls_last("category")
        ),
    )
