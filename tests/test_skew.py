"""Hot keys: one seller with a third of all postings, a third of postings without
a seller, and one sale delivered and posted thousands of times. The datasets run
with broadcasting switched off (so every join shuffles) and must still equal
their SQL."""

from __future__ import annotations

import os

import pytest
from oracle import assert_same_rows, rows_of, run_oracle
from pyspark.sql import functions as F
from test_plans import session_settings
from payrecon.schemas import LEDGER, SALES_FEED, SELLERS
from payrecon.streaming.jobs import streaming_seller_alerts

ROWS = 30_000

NO_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.payrecon.broadcastMaxRows": "0",
}


def _cast(df, schema):
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


@pytest.fixture(scope="module")
def hot_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("hot"))
    # ids below 3000 all become 0, so their rows are identical copies of one sale
    ids = spark.range(ROWS).select(F.when(F.col("id") < 3000, 0).otherwise(F.col("id")).alias("id"))
    seller = (
        F.when(F.col("id") % 3 == 0, F.lit("SLR00000001"))
        .when(F.col("id") % 3 == 1, F.lit(None))
        .otherwise(F.format_string("SLR%08d", (F.col("id") % 97) + 2))
    )
    day = F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 270).cast("int"))
    gmv = ((F.col("id") * 7919) % 100000) / 100
    rate = F.when(F.col("id") % 5 == 0, F.lit(0.08)).otherwise(F.lit(0.15))
    tid = F.format_string("TXN%011d", F.col("id"))
    ledger = ids.select(
        tid.alias("transaction_id"), seller.alias("seller_id"), day.alias("transaction_date"),
        F.date_format(day, "yyyy-MM").alias("month"), gmv.alias("gmv"), rate.alias("commission_rate"),
        F.bround(gmv * rate, 2).alias("commission_amount"), F.lit(40).alias("shipping_fee"),
        F.when(F.col("id") % 11 == 0, gmv / 2).alias("refund_amount"),
        F.when(F.col("id") % 13 == 0, F.lit(-120.5)).otherwise(F.lit(0)).alias("discrepancy_amount"),
        (gmv - F.bround(gmv * rate, 2) - 40).alias("net_payout"),
        F.when(F.col("id") % 13 == 0, F.lit("Discrepancy")).when(F.col("id") % 17 == 0, F.lit("Pending"))
        .otherwise(F.lit("Processed")).alias("status"),
        F.lit("UPI").alias("payment_method"),
    )
    _cast(ledger, LEDGER).write.parquet(os.path.join(folder, "payout_ledger.parquet"))

    sellers = spark.range(100).select(
        F.format_string("SLR%08d", F.col("id") + 1).alias("seller_id"),
        F.format_string("Seller %d", F.col("id")).alias("seller_name"),
        F.when(F.col("id") % 4 == 0, F.lit("Books")).otherwise(F.lit("Toys")).alias("category"),
        F.when(F.col("id") == 0, F.lit("Platinum")).otherwise(F.lit("Bronze")).alias("tier"),
        F.lit("North").alias("region"), F.lit("2021-01-01").cast("date").alias("onboarding_date"),
    )
    _cast(sellers, SELLERS).write.parquet(os.path.join(folder, "sellers.parquet"))

    arrival = F.timestamp_seconds(F.lit(1735689600) + F.col("id") * 60)
    feed = ids.select(
        tid.alias("transaction_id"),
        F.when(F.col("id") % 3 == 1, F.lit("SLR00000001")).otherwise(seller).alias("seller_id"),
        day.alias("transaction_date"), gmv.alias("gmv"), F.lit(60).alias("shipping_fee"),
        F.lit(None).alias("refund_amount"), F.lit(None).alias("discrepancy_amount"),
        (F.col("id") % 29 == 0).alias("is_discrepancy"), F.lit(False).alias("is_pending"),
        F.lit("NEFT").alias("payment_method"), arrival.alias("received_at"),
        F.date_format(arrival, "yyyyMMddHH").cast("bigint").alias("batch_id"),
    )
    _cast(feed, SALES_FEED).write.parquet(os.path.join(folder, "sales_feed.parquet"))
    return folder


def test_alerts_of_a_hot_seller_without_broadcast(spark, hot_folder):
    with session_settings(spark, NO_BROADCAST):
        found = rows_of(streaming_seller_alerts(spark, hot_folder))
        assert found
        assert_same_rows(found, run_oracle("streaming_seller_alerts", hot_folder))
