"""When sellers' alerts open and close, from what each day changed in their figures.

A sale has one version in the posted ledger and one for each valid delivery. On a day it has
the latest version received by then. So a seller's figures on a day are the sum of signed
entries up to it: a version is put on when it arrives and taken off when the next one does.
Entries can be added in any order, which lets a stream correct days that it has seen before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrecon.functions import percent, utc_date
from payrecon.operators.ledger import one_per_sale
from payrecon.operators.reports import RiskSettings, with_risk
from payrecon.operators.risk import HIGH_REFUND_RATE, SELLER_RISK
from payrecon.schemas import TOTAL

VERSION = "transaction_id string, received_at timestamp, seller_id string, gmv decimal(18,2), refund_amount decimal(18,2), status string"
VERSION_COLUMNS = ["transaction_id", "received_at", "seller_id", "gmv", "refund_amount", "status"]
_COUNTS = ["txns", "refunds", "discrepancies", "on_hold_txns", "pending_txns"]
_SUMS = ["gmv_sum", "refund_sum"]


def ledger_versions(ledger: DataFrame) -> DataFrame:
    """The first version of each posted sale, received at no known time."""
    return one_per_sale(ledger).withColumn("received_at", F.lit(None).cast("timestamp")).select(*VERSION_COLUMNS)


def _entries(signed: DataFrame) -> DataFrame:
    """Sums per seller and day of versions put on (``sign`` 1) and taken off (-1)."""
    count = lambda condition: F.sum(F.when(condition, F.col("sign")).otherwise(0))
    money = lambda name: F.coalesce(F.sum(F.col(name) * F.col("sign")), F.lit(0)).cast(TOTAL)
    return signed.where("seller_id is not null").groupBy("seller_id", "day").agg(
        F.sum("sign").alias("txns"), count(F.col("refund_amount").isNotNull()).alias("refunds"),
        *[count(F.col("status") == status).alias(name) for status, name in (("Discrepancy", "discrepancies"), ("On Hold", "on_hold_txns"), ("Pending", "pending_txns"))],
        money("gmv").alias("gmv_sum"), money("refund_amount").alias("refund_sum"),
    )


def first_entries(ledger: DataFrame) -> DataFrame:
    """The sellers' figures in the posted ledger, under no day."""
    return _entries(ledger_versions(ledger).select("*", F.lit(1).alias("sign"), F.lit(None).cast("date").alias("day")))


def _held(versions: DataFrame, sign: int) -> DataFrame:
    """Each day's last version of a sale, put on that day and taken off when the next one comes."""
    last = versions.groupBy("transaction_id", utc_date("received_at").alias("day")).agg(F.max(F.struct(*VERSION_COLUMNS[1:])).alias("v"))
    following = F.lead("day").over(Window.partitionBy("transaction_id").orderBy(F.col("day").asc_nulls_first()))
    both = F.array(F.struct(F.lit(sign).alias("sign"), "day"), F.struct(F.lit(-sign).alias("sign"), F.col("next").alias("day")))
    # The last version stays: only its first entry has a day or, for the posted ledger, none.
    steps = last.withColumn("next", following).withColumn("e", F.when(F.col("next").isNull(), F.slice(both, 1, 1)).otherwise(both))
    return steps.select("v.*", F.inline("e"))


def entries_of(new: DataFrame, known: DataFrame) -> DataFrame:
    """What versions change in the sellers' figures; ``known`` has the earlier versions of the same sales."""
    changed = _entries(_held(known.unionByName(new), 1).unionByName(_held(known, -1)))
    return changed.where(" or ".join(f"{c} <> 0" for c in [*_COUNTS, *_SUMS]))


def alert_log(entries: DataFrame, sellers: DataFrame, settings: RiskSettings = RiskSettings()) -> DataFrame:
    """One row per alert, registered seller and day on which the alert opened or closed.

    ``event_date`` is null for alerts that the posted ledger has before any delivery. ``metric`` is the
    seller's risk score or refund rate on that day, null if the seller has no posting left.
    """
    days = entries.groupBy("seller_id", "day").agg(*[F.sum(c).alias(c) for c in [*_COUNTS, *_SUMS]])
    days = days.join(sellers.select("seller_id"), "seller_id", "left_semi")
    by_day = Window.partitionBy("seller_id").orderBy(F.col("day").asc_nulls_first())
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row per day
    figures = days.select("seller_id", "day", *[F.sum(c).over(so_far).alias(c) for c in _COUNTS], *[F.sum(c).over(so_far).cast(TOTAL).alias(c) for c in _SUMS])
    rate = F.when(F.col("refunds") > 0, percent("refund_sum", "gmv_sum"))
    scored = with_risk(figures.withColumn("refund_rate_pct", rate), settings)
    alerts = F.array(*[
        F.struct(F.lit(rule[1]).alias("alert_type"), F.coalesce(on, F.lit(False)).alias("on"), F.when(F.col("txns") > 0, F.col(metric)).cast("double").alias("metric"))
        for rule, on, metric in (
            (SELLER_RISK, (F.col("txns") > 0) & (F.col("risk_tier") == "Critical"), "risk_score"),
            (HIGH_REFUND_RATE, F.col("refund_rate_pct") > F.lit(float(settings.refund_limit)), "refund_rate_pct"),
        )
    ])
    states = scored.select("seller_id", "day", F.inline(alerts))
    before = F.lag("on", 1, False).over(Window.partitionBy("seller_id", "alert_type").orderBy(F.col("day").asc_nulls_first()))
    return states.withColumn("before", before).where("on <> before").select(
        "alert_type", "seller_id", F.col("day").alias("event_date"), F.when(F.col("on"), "opened").otherwise("closed").alias("event"), "metric"
    )
