"""A payout sample for review in which every rupee has the same chance."""

from __future__ import annotations

import os
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrecon.operators.ledger import one_per_sale

ORDER = ["month", "status", "transaction_id"]


def draw_review_sample(spark: SparkSession, ledger: DataFrame, folder: str, n: int = 1000, start: str | float = 0.5) -> DataFrame:
    """Lays all sales end to end by size (the absolute payout), in the order of month, status and id, and
    picks those that cover one of ``n`` evenly spaced points; the first lies at ``start`` of the spacing.

    ``weight`` projects what is found in a sale to the ledger. Sales are sorted into ranges,
    which are summed on their own and then moved by the sum of the ranges before: no task holds
    them all. The sorted sales are stored in ``folder``.
    """
    sales = one_per_sale(ledger).withColumn("size", (F.abs("net_payout") * 100).cast("long")).where("size > 0")
    path = os.path.join(folder, "sorted-sales")
    sales.repartitionByRange(*ORDER).withColumn("range", F.spark_partition_id()).write.parquet(path)
    sales = spark.read.parquet(path)
    sums = sales.groupBy("range").agg(F.sum("size").alias("sum"))  # one row per task of the sort
    every = Window.orderBy("range")
    sums = sums.select("range", (F.sum("sum").over(every) - F.col("sum")).alias("before"), F.sum("sum").over(every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("total"))
    end = F.sum("size").over(Window.partitionBy("range").orderBy(*ORDER)) + F.col("before")
    sales = sales.join(F.broadcast(sums), "range").withColumn("end", end)

    share = Fraction(str(start))
    # Points up to x: as many k as (k - 1 + start) * total / n <= x has, in whole numbers.
    exact = "cast({} as decimal(38,0))".format
    points = f"(({exact('{x}')} * {n * share.denominator} + {exact('total')} * {share.denominator - share.numerator}) div ({exact('total')} * {share.denominator}))"
    hits = F.expr(f"{points.format(x='end')} - {points.format(x='end - size')}")
    weight = F.col("hits") * F.col("total").cast("double") / (F.lit(float(n)) * F.col("size"))
    columns = ["transaction_id", "seller_id", "month", "status", "gmv", "discrepancy_amount", "net_payout"]
    return sales.withColumn("hits", hits.cast("long")).where("hits > 0").select(*columns, "hits", weight.alias("weight"))
