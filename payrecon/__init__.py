"""Payout reconciliation for marketplace sellers, built on Spark DataFrames.

The library turns a raw sales feed into a payout ledger and reconciles that ledger:
monthly, seller and category reports, discrepancy queues, risk scores and alerts,
dashboard datasets, data-quality audits and streaming variants of the main reports.

Operators take and return DataFrames and start no Spark job; only the functions in
``payrecon.plans`` and ``payrecon.sources`` that write output run jobs.
"""

__all__ = ["schemas"]
