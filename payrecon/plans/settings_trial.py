"""The reconciliation under several risk settings side by side.

What a setting changes, the score and what follows from it, is cheap. The ledger is
aggregated once; every setting then scores the stored figures of the sellers.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrecon.operators import reports as R

OPEN_TOP = R.RiskSettings(bands=(*R.RISK_BANDS[:-1], (15, None, "Critical")))
DEFAULT_TRIAL = (("reference", R.RiskSettings()), ("open_top", OPEN_TOP))


def risk_settings_trial(
    spark: SparkSession, ledger: DataFrame, sellers: DataFrame, folder: str, settings: Sequence[tuple[str, R.RiskSettings]] = DEFAULT_TRIAL
) -> DataFrame:
    """One row per named setting: sellers in each risk tier and in none, sellers with
    high refunds, and large discrepancies.

    The seller reconciliation of each setting is written to ``reconciliation`` in
    ``folder``, partitioned by setting.
    """
    stored = os.path.join(folder, "seller_figures")
    R.seller_figures(ledger, sellers).write.parquet(stored)
    figures = spark.read.parquet(stored)
    target = os.path.join(folder, "reconciliation")
    scored = reduce(DataFrame.unionByName, [R.with_risk(figures, s).withColumn("setting", F.lit(name)) for name, s in settings])
    scored.write.partitionBy("setting").parquet(target)
    recon = spark.read.schema(scored.schema).parquet(target)

    def tier(label: str):
        return F.col("risk_tier") == label

    def per_setting(df: DataFrame, counts) -> DataFrame:
        rows = [F.struct(F.lit(name).alias("setting"), *[c.alias(k) for k, c in counts(name, s).items()]) for name, s in settings]
        return df.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))

    def seller_counts(name: str, s: R.RiskSettings) -> dict:
        own = F.col("setting") == name
        return {
            **{f"{label.lower()}_sellers": F.count_if(own & tier(label)) for label in R.RISK_TIERS},
            "untiered_sellers": F.count_if(own & F.col("risk_tier").isNull()),
            "high_refund_sellers": F.count_if(own & (F.col("refund_rate_pct") > float(s.refund_limit))),
        }

    detected = R.detect_discrepancies(ledger, sellers, ordered=False)
    large = per_setting(detected, lambda _, s: {"large_discrepancies": F.count_if(F.col("abs_discrepancy") > s.discrepancy_limit)})
    return per_setting(recon, seller_counts).join(large, "setting")
