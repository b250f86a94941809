"""Payout totals for every mix of month, tier, category and region."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrecon.functions import count_status, money_sum, percent

SELLER_DIMENSIONS = ["tier", "category", "region"]
_SUMS = ["transactions", "total_gmv", "total_refunds", "total_net_payout", "discrepancy_count"]


def payout_cube(ledger: DataFrame, sellers: DataFrame) -> DataFrame:
    """One row per subset of the four dimensions (``grouped_by``) and combination of their values.

    The ledger is reduced to one row per month and seller before it meets the register. A
    seller then counts once in each month, and once in all, so that active sellers are exact
    without collecting ids: mixes with the month use the first rows, the others those per seller.
    """
    monthly = ledger.groupBy("month", "seller_id").agg(
        F.count("*").alias("transactions"), money_sum("gmv").alias("total_gmv"), money_sum("refund_amount").alias("total_refunds"),
        money_sum("net_payout").alias("total_net_payout"), count_status("Discrepancy").alias("discrepancy_count"),
    )
    overall = monthly.groupBy("seller_id").agg(*[F.sum(c).alias(c) for c in _SUMS])
    register = sellers.select("seller_id", *SELLER_DIMENSIONS)
    subsets = [list(s) for n in range(4) for s in combinations(SELLER_DIMENSIONS, n)]
    parts = []
    for rows, also in ((monthly, ["month"]), (overall, [])):
        names = also + SELLER_DIMENSIONS
        sets = [[F.col(c) for c in also + s] for s in subsets]
        grouped_by = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in names]).alias("grouped_by")
        sums = [F.sum(c).cast(rows.schema[c].dataType if c.startswith("total") else "long").alias(c) for c in _SUMS]
        found = rows.join(register, "seller_id", "left").groupingSets(sets, *names).agg(grouped_by, F.count("seller_id").alias("active_sellers"), *sums)
        parts.append(found)
    cube = parts[0].unionByName(parts[1], allowMissingColumns=True)
    for c in ("total_gmv", "total_refunds", "total_net_payout"):
        cube = cube.withColumn(c, F.col(c).cast("decimal(38,2)"))
    return cube.select(
        "grouped_by", "month", *SELLER_DIMENSIONS, "active_sellers", "transactions", "total_gmv", "total_refunds", "total_net_payout",
        percent("total_refunds", "total_gmv").alias("refund_rate_pct"), "discrepancy_count",
    )
