"""Declared schemas of the three input tables and of the ledger the library writes.

Money is ``decimal(18,2)`` in one currency and rates are fractions in ``decimal(5,4)``,
so every total is exact and independent of partitioning and row order.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
RATE = DecimalType(5, 4)
TOTAL = DecimalType(38, 2)

SELLERS = StructType(
    [
        StructField("seller_id", StringType()),
        StructField("seller_name", StringType()),
        StructField("category", StringType()),
        StructField("tier", StringType()),
        StructField("region", StringType()),
        StructField("onboarding_date", DateType()),
    ]
)

LEDGER = StructType(
    [
        StructField("transaction_id", StringType()),
        StructField("seller_id", StringType()),
        StructField("transaction_date", DateType()),
        StructField("month", StringType()),
        StructField("gmv", MONEY),
        StructField("commission_rate", RATE),
        StructField("commission_amount", MONEY),
        StructField("shipping_fee", MONEY),
        StructField("refund_amount", MONEY),
        StructField("discrepancy_amount", MONEY),
        StructField("net_payout", MONEY),
        StructField("status", StringType()),
        StructField("payment_method", StringType()),
    ]
)

SALES_FEED = StructType(
    [
        StructField("transaction_id", StringType()),
        StructField("seller_id", StringType()),
        StructField("transaction_date", DateType()),
        StructField("gmv", MONEY),
        StructField("shipping_fee", MONEY),
        StructField("refund_amount", MONEY),
        StructField("discrepancy_amount", MONEY),
        StructField("is_discrepancy", BooleanType()),
        StructField("is_pending", BooleanType()),
        StructField("payment_method", StringType()),
        StructField("received_at", TimestampType()),
        StructField("batch_id", LongType()),
    ]
)

TABLES = {"sellers": SELLERS, "payout_ledger": LEDGER, "sales_feed": SALES_FEED}

LEDGER_COLUMNS = [f.name for f in LEDGER.fields]
SALES_FEED_COLUMNS = [f.name for f in SALES_FEED.fields]
SELLER_COLUMNS = [f.name for f in SELLERS.fields]
