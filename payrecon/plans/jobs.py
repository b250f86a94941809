"""One entry point per dataset the library produces.

Each function takes a Spark session and a data folder holding the input tables as
``payout_ledger.parquet``, ``sellers.parquet`` and ``sales_feed.parquet``, and
returns the dataset as a DataFrame. Jobs that write (the ledger build, the merge,
the reconciliation run, CSV exchange, streaming) write under the session's shared
work folder (``spark.checkpoint.dir``) in a new folder per run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from payrecon.operators import audits, bank, corrections, cube, dashboard, debts, exposure, ledger as posting, reports, risk
from payrecon.plans.cleaning import clean_payout_ledger as _clean
from payrecon.plans.closes import replay_monthly_closes as _replay
from payrecon.plans.exchange import csv_round_trip as _csv_round_trip, export_views
from payrecon.plans.feed import build_ledger_table, merge_feed_into_ledger as _merge
from payrecon.plans.history import posting_history as _history
from payrecon.plans.reconciliation import run_reconciliation as _run
from payrecon.plans.review_sample import draw_review_sample as _sample
from payrecon.plans.settings_trial import risk_settings_trial as _trial
from payrecon.plans.tracked import trace_monthly_changes as _trace
from payrecon.sources.tables import load_tables, new_run_folder, save_table, work_folder
from payrecon.sources.views import register_views, run_bank_query


def _ledger_sellers(spark: SparkSession, data_dir: str):
    return load_tables(spark, data_dir, "payout_ledger", "sellers")


def _feed_sellers(spark: SparkSession, data_dir: str):
    return load_tables(spark, data_dir, "sales_feed", "sellers")


def _run_folder(spark: SparkSession, job: str) -> str:
    return new_run_folder(os.path.join(work_folder(spark), "payrecon", job))


# --- reports over the posted ledger -----------------------------------------------


def monthly_payout_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals of the posted ledger: sellers, transactions, money, payout ratio, discrepancies."""
    (ledger,) = load_tables(spark, data_dir, "payout_ledger")
    return reports.monthly_payout_summary(ledger)


def detect_discrepancies(spark: SparkSession, data_dir: str, threshold=0) -> DataFrame:
    """Discrepancy postings above an amount threshold, with seller attributes and an over/under label."""
    return reports.detect_discrepancies(*_ledger_sellers(spark, data_dir), threshold=threshold)


def seller_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-seller totals, commission and refund rates, status counts, risk score and risk tier."""
    return reports.seller_reconciliation(*_ledger_sellers(spark, data_dir))


def period_seller_reconciliation(spark: SparkSession, data_dir: str, start="2024-07-01", end="2024-09-30") -> DataFrame:
    """Seller reconciliation over sales dated in a chosen period, since scores grow with volume."""
    return reports.period_seller_reconciliation(*_ledger_sellers(spark, data_dir), start=start, end=end)


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller category: sellers, transactions, GMV, payout, commission, refund rate, discrepancies."""
    return reports.category_performance(*_ledger_sellers(spark, data_dir))


def amount_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline count and amount of detected discrepancies."""
    return reports.amount_at_risk(*_ledger_sellers(spark, data_dir))


def risk_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of sellers in each risk tier."""
    return reports.risk_breakdown(reports.seller_reconciliation(*_ledger_sellers(spark, data_dir)))


def seller_monthly_payout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly payout statement per seller with status counts."""
    return reports.seller_monthly_payout(*_ledger_sellers(spark, data_dir))


def report_tie_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger totals split into what the seller join keeps and what it leaves out."""
    return reports.report_tie_out(*_ledger_sellers(spark, data_dir))


def alert_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transactions and sellers behind each reconciliation alert."""
    ledger, sellers = _ledger_sellers(spark, data_dir)
    return risk.alert_drilldown(
        reports.detect_discrepancies(ledger, sellers, ordered=False), reports.seller_reconciliation(ledger, sellers, ordered=False)
    )


def seller_risk_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sellers whose risk tier changed from one quarter to the next."""
    return reports.seller_risk_changes(*_ledger_sellers(spark, data_dir))


def risk_settings_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sellers per risk tier and alerts under several risk settings side by side."""
    return _trial(spark, *_ledger_sellers(spark, data_dir), _run_folder(spark, "risk_settings_trial"))


def on_hold_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: On Hold postings and the amount sellers owe back."""
    (ledger,) = load_tables(spark, data_dir, "payout_ledger")
    return exposure.on_hold_exposure(ledger)


def seller_refund_outliers(spark: SparkSession, data_dir: str, margin_points: float = 5.0) -> DataFrame:
    """Sellers whose refund rate is well above their category's."""
    return exposure.seller_refund_outliers(*_ledger_sellers(spark, data_dir), margin_points=margin_points)


def pending_payout_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending and On Hold postings by age since the sale."""
    (ledger,) = load_tables(spark, data_dir, "payout_ledger")
    return exposure.pending_payout_aging(ledger)


# --- query bank -----------------------------------------------------------------


def monthly_discrepancy_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bank query: monthly summary with discrepancy tracking, without the refund total."""
    (ledger,) = load_tables(spark, data_dir, "payout_ledger")
    return bank.monthly_discrepancy_tracking(ledger)


def top_sellers_by_gmv(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Bank query: the k sellers with the highest GMV."""
    return bank.top_sellers_by_gmv(*_ledger_sellers(spark, data_dir), k=k)


def discrepancy_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bank query: every discrepancy posting for review, whatever its amount."""
    return bank.discrepancy_review_queue(*_ledger_sellers(spark, data_dir))


def category_refund_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bank query: refund rate, discrepancies and commission per category, by discrepancies."""
    return reports.category_refund_rates(*_ledger_sellers(spark, data_dir))


def high_risk_sellers(spark: SparkSession, data_dir: str, min_score: int = 10) -> DataFrame:
    """Bank query: sellers whose status-weighted score exceeds a limit."""
    return bank.high_risk_sellers(*_ledger_sellers(spark, data_dir), min_score=min_score)


def payout_growth_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bank query as written: each month's payout against every earlier month."""
    (ledger,) = load_tables(spark, data_dir, "payout_ledger")
    return bank.payout_growth_pairs(ledger)


def payout_growth_mom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month payout growth against the previous month present."""
    (ledger,) = load_tables(spark, data_dir, "payout_ledger")
    return bank.payout_growth_mom(ledger)


def register_sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the three tables as views and run the monthly bank query through
    SQL, which is what an analyst would do first."""
    ledger, sellers, feed = load_tables(spark, data_dir, "payout_ledger", "sellers", "sales_feed")
    register_views(ledger, sellers, feed)
    return run_bank_query(spark, "monthly_discrepancy_tracking")


# --- dashboard --------------------------------------------------------------------


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard headline figures."""
    return dashboard.overview_kpis(*_ledger_sellers(spark, data_dir))


def status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard breakdown per payout status."""
    (ledger,) = load_tables(spark, data_dir, "payout_ledger")
    return dashboard.status_breakdown(ledger)


def payment_method_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard breakdown per payment method."""
    (ledger,) = load_tables(spark, data_dir, "payout_ledger")
    return dashboard.payment_method_breakdown(ledger)


def monthly_refund_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard refund-rate analysis per posting month."""
    (ledger,) = load_tables(spark, data_dir, "payout_ledger")
    return dashboard.monthly_refund_rate(ledger)


def tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard tier view: registered and active sellers, GMV, payout, rates per tier."""
    return dashboard.tier_summary(*_ledger_sellers(spark, data_dir))


def discrepancies_by_type(spark: SparkSession, data_dir: str, discrepancy_type: str = "Overpayment") -> DataFrame:
    """Detected discrepancies of one type: Overpayment or Underpayment."""
    return dashboard.discrepancies_by_type(*_ledger_sellers(spark, data_dir), discrepancy_type=discrepancy_type)


def seller_profiles_page(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """One filtered, searched, sorted page of seller reconciliation rows."""
    recon = reports.seller_reconciliation(*_ledger_sellers(spark, data_dir))
    return dashboard.seller_profiles_page(recon, **params)


def approx_active_sellers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly active sellers estimated cheaply, with exact counts and GMV."""
    (ledger,) = load_tables(spark, data_dir, "payout_ledger")
    return dashboard.approx_active_sellers_by_month(ledger)


def seller_correction_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller, what payout errors, double postings and wrong commission come to."""
    return corrections.seller_correction_statement(*_ledger_sellers(spark, data_dir))


def settle_negative_payouts(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """What sellers owe, set off against their later payouts; also writes what is left to pay of each payout."""
    (ledger,) = load_tables(spark, data_dir, "payout_ledger")
    folder = target or _run_folder(spark, "settle_negative_payouts")
    sales = spark.read.parquet(save_table(debts.with_debts_paid(ledger), os.path.join(folder, "sales")))
    save_table(debts.left_to_pay(sales), os.path.join(folder, "left_to_pay"))
    return debts.settled_debts(sales)


def payout_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payout totals for every mix of month, tier, category and region."""
    return cube.payout_cube(*_ledger_sellers(spark, data_dir))


def draw_review_sample(spark: SparkSession, data_dir: str, n: int = 1000, start: str | float = 0.5) -> DataFrame:
    """A sample of payouts for review, drawn in proportion to their size."""
    (ledger,) = load_tables(spark, data_dir, "payout_ledger")
    return _sample(spark, ledger, _run_folder(spark, "draw_review_sample"), int(n), start)


# --- audits -----------------------------------------------------------------------


def seller_master_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seller records whose tier, category, region or name would distort reports."""
    (sellers,) = load_tables(spark, data_dir, "sellers")
    return audits.seller_master_checks(sellers)


def ledger_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows that break a posting rule."""
    return audits.ledger_integrity_audit(*_ledger_sellers(spark, data_dir))


def duplicate_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales posted more than once and the payout paid again."""
    (ledger,) = load_tables(spark, data_dir, "payout_ledger")
    return audits.duplicate_postings(ledger)


def orphan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings whose seller cannot be matched."""
    return audits.orphan_transactions(*_ledger_sellers(spark, data_dir))


def sellers_without_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered sellers with no posting at all."""
    return audits.sellers_without_transactions(*_ledger_sellers(spark, data_dir))


def late_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings stored in a later (or earlier) month than the sale."""
    (ledger,) = load_tables(spark, data_dir, "payout_ledger")
    return audits.late_postings(ledger)


def late_arrivals_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sale month, feed deliveries that arrived after the month had closed."""
    (feed,) = load_tables(spark, data_dir, "sales_feed")
    return audits.late_arrivals_by_month(feed)


def feed_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posted sales that the feed restates, old against new payout and status."""
    ledger, feed, sellers = load_tables(spark, data_dir, "payout_ledger", "sales_feed", "sellers")
    return audits.feed_restatements(ledger, feed, sellers)


def feed_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery batch: rows, repeats, invalid deliveries, corrections, restatements."""
    feed, ledger = load_tables(spark, data_dir, "sales_feed", "payout_ledger")
    return audits.feed_batch_audit(feed, ledger)


# --- the feed ---------------------------------------------------------------------


def quarantine_invalid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed deliveries that cannot be posted, with the reason, written to their own table."""
    (feed,) = load_tables(spark, data_dir, "sales_feed")
    target = os.path.join(_run_folder(spark, "quarantine_invalid_sales"), "quarantine")
    posting.quarantine_invalid_sales(feed).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def ledger_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row profile of the ledger posted from the feed."""
    return posting.ledger_profile(posting.posted_sales(*_feed_sellers(spark, data_dir)), load_tables(spark, data_dir, "sellers")[0])


def hidden_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged sales that went On Hold and so vanish from discrepancy counts."""
    return posting.hidden_discrepancies(posting.posted_sales(*_feed_sellers(spark, data_dir)))


def feed_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly payout summary of the sales in the feed, posted first."""
    return reports.monthly_payout_summary(posting.build_payout_ledger(*_feed_sellers(spark, data_dir)))


def build_payout_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post the feed into a new ledger table; returns the stored ledger."""
    feed, sellers = _feed_sellers(spark, data_dir)
    return build_ledger_table(spark, feed, sellers, _run_folder(spark, "build_payout_ledger")).ledger


def merge_feed_into_ledger(spark: SparkSession, data_dir: str, batches_per_step: int | None = None, target: str | None = None) -> DataFrame:
    """Upsert the posted ledger with the feed, batch by batch, restartably.

    With the same ``target`` folder, a later call applies only batches that are new.
    """
    ledger, feed, sellers = load_tables(spark, data_dir, "payout_ledger", "sales_feed", "sellers")
    return _merge(spark, ledger, feed, sellers, target or _run_folder(spark, "merge_feed_into_ledger"), batches_per_step)


def trace_monthly_changes(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """How far each merged batch moved each month's totals, with the monthly report kept current.

    With the same ``target`` folder, a later call merges only batches that are new.
    """
    ledger, feed, sellers = load_tables(spark, data_dir, "payout_ledger", "sales_feed", "sellers")
    return _trace(spark, ledger, feed, sellers, target or _run_folder(spark, "trace_monthly_changes"))


def posting_history(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Every version of each posting with the time it held, written as a table."""
    ledger, feed, sellers = load_tables(spark, data_dir, "payout_ledger", "sales_feed", "sellers")
    return _history(spark, ledger, feed, sellers, os.path.join(target or _run_folder(spark, "posting_history"), "history"))


def clean_payout_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The posted ledger repaired for reporting, written apart from the posted one."""
    return _clean(spark, *_ledger_sellers(spark, data_dir), _run_folder(spark, "clean_payout_ledger"))


def replay_monthly_closes(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The figures of every monthly close on one lasting ledger.

    With the same ``target`` folder, a later call closes only months that are new.
    """
    ledger, feed, sellers = load_tables(spark, data_dir, "payout_ledger", "sales_feed", "sellers")
    return _replay(spark, ledger, feed, sellers, target or _run_folder(spark, "replay_monthly_closes"))


def run_reconciliation(spark: SparkSession, data_dir: str, fmt: str = "parquet", target: str | None = None) -> DataFrame:
    """Write the four reports to a new run folder (Parquet or CSV) and return the run's alerts."""
    ledger, sellers = _ledger_sellers(spark, data_dir)
    return _run(spark, ledger, sellers, target or _run_folder(spark, "run_reconciliation"), fmt=fmt).alerts


def feed_to_alerts(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Nightly close: merge the feed into the ledger, then reconcile the result.

    With the same ``target`` folder every night, only new batches are merged.
    """
    ledger, feed, sellers = load_tables(spark, data_dir, "payout_ledger", "sales_feed", "sellers")
    root = target or _run_folder(spark, "feed_to_alerts")
    merged = _merge(spark, ledger, feed, sellers, os.path.join(root, "merged"))
    return _run(spark, merged, sellers, os.path.join(root, "reconciliation")).alerts


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ledger as CSV and read it back with the declared schema."""
    (ledger,) = load_tables(spark, data_dir, "payout_ledger")
    return _csv_round_trip(spark, ledger, "payout_ledger", os.path.join(work_folder(spark), "payrecon", "exchange"))


def sellers_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the seller register as CSV and read it back with the declared schema."""
    (sellers,) = load_tables(spark, data_dir, "sellers")
    return _csv_round_trip(spark, sellers, "sellers", os.path.join(work_folder(spark), "payrecon", "exchange"))


def export_dashboard_views(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write every dashboard view as a CSV download; returns what was written."""
    views = (
        overview_kpis, monthly_payout_summary, status_breakdown, category_performance, payment_method_breakdown,
        monthly_refund_rate, detect_discrepancies, seller_reconciliation, tier_summary,
    )
    return export_views(spark, {view.__name__: view(spark, data_dir) for view in views}, target or _run_folder(spark, "export_dashboard_views"))


def datasets() -> dict:
    """Every batch dataset of this module by name (streaming ones live in
    ``payrecon.streaming.jobs``)."""
    names = [
        "monthly_payout_summary", "detect_discrepancies", "seller_reconciliation",
        "period_seller_reconciliation", "category_performance", "amount_at_risk", "risk_breakdown",
        "seller_monthly_payout", "report_tie_out", "alert_drilldown", "monthly_discrepancy_tracking",
        "top_sellers_by_gmv", "discrepancy_review_queue", "category_refund_rates", "high_risk_sellers",
        "payout_growth_pairs", "payout_growth_mom", "register_sql_views", "overview_kpis",
        "status_breakdown", "payment_method_breakdown", "monthly_refund_rate", "tier_summary",
        "discrepancies_by_type", "seller_profiles_page", "approx_active_sellers_by_month",
        "seller_master_checks", "ledger_integrity_audit", "duplicate_postings", "orphan_transactions",
        "sellers_without_transactions", "late_postings", "late_arrivals_by_month", "feed_restatements",
        "feed_batch_audit", "quarantine_invalid_sales", "ledger_profile", "hidden_discrepancies",
        "feed_monthly_summary", "build_payout_ledger", "merge_feed_into_ledger", "run_reconciliation",
        "feed_to_alerts", "csv_round_trip", "sellers_csv_round_trip", "on_hold_exposure",
        "seller_refund_outliers", "pending_payout_aging", "seller_risk_changes", "risk_settings_trial",
        "clean_payout_ledger", "replay_monthly_closes", "export_dashboard_views", "seller_correction_statement",
        "settle_negative_payouts", "payout_cube", "draw_review_sample", "posting_history",
        "trace_monthly_changes",
    ]
    module = globals()
    return {name: module[name] for name in names}
