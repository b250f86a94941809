"""Alerts raised from the reconciliation reports, and the items behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrecon.operators.reports import DISCREPANCY_LIMIT, REFUND_LIMIT

# Alert texts: severity, type, message template (n = count) and action, per rule.
LARGE_DISCREPANCY = ("HIGH", "Large Discrepancy", "%d transactions with discrepancy > ₹%s", "Immediate review required")
SELLER_RISK = ("CRITICAL", "Seller Risk", "%d sellers flagged as Critical risk", "Escalate to Channel Lead")
HIGH_REFUND_RATE = ("MEDIUM", "High Refund Rate", "%d sellers with refund rate > %s%%", "Review return policies")
AMOUNT_LIMIT = DISCREPANCY_LIMIT

ALERT_COLUMNS = ["severity", "type", "message", "action"]


def _limit_text(value) -> str:
    return str(int(value)) if float(value).is_integer() else str(value)


def generate_alerts(
    discrepancies: DataFrame,
    reconciliation: DataFrame,
    amount_limit=AMOUNT_LIMIT,
    refund_limit=REFUND_LIMIT,
) -> DataFrame:
    """Zero to three alerts, each only when its count is above zero, in rule order:
    large discrepancies, Critical sellers, sellers with a high refund rate."""
    disc_counts = discrepancies.agg(
        F.count_if(F.col("abs_discrepancy") > F.lit(amount_limit)).alias("n")
    ).select(F.lit(0).alias("ordinal"), "n", F.lit(_limit_text(amount_limit)).alias("limit"))
    recon_counts = reconciliation.agg(
        F.count_if(F.col("risk_tier") == "Critical").alias("n1"),
        F.count_if(F.col("refund_rate_pct") > F.lit(float(refund_limit))).alias("n2"),
    ).select(
        F.inline(
            F.array(
                F.struct(F.lit(1).alias("ordinal"), F.col("n1").alias("n"), F.lit("").alias("limit")),
                F.struct(F.lit(2).alias("ordinal"), F.col("n2").alias("n"), F.lit(_limit_text(refund_limit)).alias("limit")),
            )
        )
    )
    counts = disc_counts.unionByName(recon_counts).where(F.col("n") > 0)
    rules = (LARGE_DISCREPANCY, SELLER_RISK, HIGH_REFUND_RATE)

    def pick(i: int) -> F.Column:
        expr = None
        for ordinal, rule in enumerate(rules):
            value = F.lit(rule[i])
            expr = F.when(F.col("ordinal") == ordinal, value) if expr is None else expr.when(F.col("ordinal") == ordinal, value)
        return expr

    message = (
        F.when(F.col("ordinal") == 0, F.format_string(LARGE_DISCREPANCY[2], F.col("n"), F.col("limit")))
        .when(F.col("ordinal") == 1, F.format_string(SELLER_RISK[2], F.col("n")))
        .otherwise(F.format_string(HIGH_REFUND_RATE[2], F.col("n"), F.col("limit")))
    )
    return counts.orderBy("ordinal").select(
        pick(0).alias("severity"), pick(1).alias("type"), message.alias("message"), pick(3).alias("action")
    )


def alert_drilldown(
    discrepancies: DataFrame,
    reconciliation: DataFrame,
    amount_limit=AMOUNT_LIMIT,
    refund_limit=REFUND_LIMIT,
) -> DataFrame:
    """One row per transaction or seller behind each alert, with the measured value."""
    large = discrepancies.where(F.col("abs_discrepancy") > F.lit(amount_limit)).select(
        F.lit(LARGE_DISCREPANCY[1]).alias("alert_type"),
        F.col("transaction_id").alias("subject_id"),
        "seller_id",
        F.col("abs_discrepancy").cast("double").alias("metric"),
    )
    critical = reconciliation.where(F.col("risk_tier") == "Critical").select(
        F.lit(SELLER_RISK[1]).alias("alert_type"),
        F.col("seller_id").alias("subject_id"),
        "seller_id",
        F.col("risk_score").cast("double").alias("metric"),
    )
    refunds = reconciliation.where(F.col("refund_rate_pct") > F.lit(float(refund_limit))).select(
        F.lit(HIGH_REFUND_RATE[1]).alias("alert_type"),
        F.col("seller_id").alias("subject_id"),
        "seller_id",
        F.col("refund_rate_pct").cast("double").alias("metric"),
    )
    return large.unionByName(critical).unionByName(refunds)
