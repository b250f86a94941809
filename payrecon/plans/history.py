"""Every version of each posting, with the time it held."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrecon.operators.ledger import is_valid_delivery, one_per_sale, post_deliveries
from payrecon.schemas import LEDGER_COLUMNS, SALES_FEED_COLUMNS
from payrecon.sources.tables import save_table


def posting_history(spark: SparkSession, ledger: DataFrame, feed: DataFrame, sellers: DataFrame, path: str) -> DataFrame:
    """Writes the history to ``path`` and returns it: the ledger's columns, ``known_from`` and ``known_to``.

    The posted ledger's row of a sale comes first (``known_from`` null), then one version for each
    valid delivery, posted as if it were the only one.
    """
    copies = ["transaction_id", "received_at"]
    rest = [c for c in SALES_FEED_COLUMNS if c not in copies]
    deliveries = feed.where(is_valid_delivery()).groupBy(*copies).agg(F.max(F.struct(*rest)).alias("d")).select(*copies, "d.*")
    posted = post_deliveries(deliveries, sellers).select(*LEDGER_COLUMNS, F.col("received_at").alias("known_from"))
    first = one_per_sale(ledger).select(*LEDGER_COLUMNS, F.lit(None).cast("timestamp").alias("known_from"))
    versions = Window.partitionBy("transaction_id").orderBy(F.col("known_from").asc_nulls_first())
    history = first.unionByName(posted).withColumn("known_to", F.lead("known_from").over(versions))
    return spark.read.parquet(save_table(history, path))


def ledger_as_known(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The ledger as it was known at ``moment``."""
    at = F.lit(moment)
    held = (F.col("known_from").isNull() | (F.col("known_from") <= at)) & (F.col("known_to").isNull() | (F.col("known_to") > at))
    return history.where(held).select(*LEDGER_COLUMNS)
