"""Streaming datasets as jobs of (spark, data_dir): each starts its stream over the
data folder, runs it until the input is drained, and returns the result the stream
maintained. Progress and result are kept in the ``target`` folder, where a later call
goes on; without one, each call starts in a new run folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from payrecon.sources.tables import load_tables, new_run_folder, table_path, work_folder
from payrecon.streaming import streams as S


def _root(spark: SparkSession, name: str) -> str:
    return new_run_folder(os.path.join(work_folder(spark), "payrecon", name))


def streaming_monthly_summary(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Monthly payout summary kept current while postings stream in."""
    root = target or _root(spark, "streaming_monthly_summary")
    S.start_monthly_summary(S.read_stream(spark, table_path(data_dir, "payout_ledger"), "payout_ledger"), root)
    return S.monthly_summary_result(spark, root)


def streaming_overview_kpis(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Live dashboard headline figures over streaming postings."""
    root = target or _root(spark, "streaming_overview_kpis")
    (sellers,) = load_tables(spark, data_dir, "sellers")
    S.start_overview_kpis(S.read_stream(spark, table_path(data_dir, "payout_ledger"), "payout_ledger"), root)
    return S.overview_kpis_result(spark, root, sellers)


def streaming_discrepancy_queue(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Discrepancy review queue appended as postings stream in."""
    root = target or _root(spark, "streaming_discrepancy_queue")
    (sellers,) = load_tables(spark, data_dir, "sellers")
    S.start_discrepancy_queue(S.read_stream(spark, table_path(data_dir, "payout_ledger"), "payout_ledger"), sellers, root)
    return S.discrepancy_queue_result(spark, root)


def streaming_ledger_build(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Ledger kept current as feed deliveries stream in."""
    root = target or _root(spark, "streaming_ledger_build")
    (sellers,) = load_tables(spark, data_dir, "sellers")
    S.start_ledger_build(S.read_stream(spark, table_path(data_dir, "sales_feed"), "sales_feed"), sellers, root)
    return S.ledger_build_result(spark, root)


def streaming_seller_alerts(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Log of sellers' risk and refund alerts, by the day on which they opened or closed."""
    root = target or _root(spark, "streaming_seller_alerts")
    ledger, sellers = load_tables(spark, data_dir, "payout_ledger", "sellers")
    S.start_seller_alerts(S.read_stream(spark, table_path(data_dir, "sales_feed"), "sales_feed"), ledger, sellers, root)
    return S.seller_alerts_result(spark, root, sellers)
