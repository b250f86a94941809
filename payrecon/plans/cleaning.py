"""Writing the cleaned ledger, what could not be cleaned, and what was repaired."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from payrecon.operators import cleaning
from payrecon.plans.feed import by_month_files
from payrecon.schemas import LEDGER, LEDGER_COLUMNS
from payrecon.sources.tables import save_table


def clean_payout_ledger(spark: SparkSession, ledger: DataFrame, sellers: DataFrame, folder: str) -> DataFrame:
    """Writes ``ledger`` (partitioned by month), ``quarantine`` and ``repairs`` into ``folder``
    and returns the cleaned ledger. The posted ledger is left as it is."""
    postings = cleaning.repaired_postings(ledger, sellers)
    path = save_table(by_month_files(cleaning.cleaned_ledger(postings)), os.path.join(folder, "ledger"), "month")
    save_table(cleaning.beyond_repair(postings), os.path.join(folder, "quarantine"))
    save_table(cleaning.repair_counts(postings), os.path.join(folder, "repairs"))
    return spark.read.schema(LEDGER).parquet(path).select(*LEDGER_COLUMNS)
