"""Setting negative payouts off against a seller's later payouts, oldest debt first.

Lay a seller's debts end to end: each covers a stretch of the total. So do the parts of
payouts that pay debts, in order, since a payout pays the oldest debt that is open. A debt is
paid by the payouts whose stretches overlap its own.

Where a payout's stretch begins follows from running sums alone: what is owed at a moment is
the sum of all debts and payouts so far, less the lowest value that this sum had (money paid
while nothing was owed pays no debt). The sums are taken within each day and then over days,
so that no task needs all sales of a large seller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrecon.operators.ledger import one_per_sale
from payrecon.schemas import MONEY

STRETCHES_PER_BIN = 32


def with_debts_paid(ledger: DataFrame) -> DataFrame:
    """Every sale with a payout other than 0: ``size`` in cents, ``pays`` (the cents of it that pay debts), and
    where its stretch begins on the seller's line of debts. Sales without a seller pay nothing."""
    sales = one_per_sale(ledger).where("net_payout <> 0").select("seller_id", "transaction_date", "transaction_id", "net_payout")
    owed = (-F.col("net_payout") * 100).cast("long")
    sales = sales.withColumn("owed", owed).withColumn("debt", F.greatest("owed", F.lit(0)))
    day = ["seller_id", "transaction_date"]
    so_far = Window.partitionBy(*day).orderBy("transaction_id").rowsBetween(Window.unboundedPreceding, 0)
    known = sales.where("seller_id is not null").withColumn("sum", F.sum("owed").over(so_far)).withColumn("debts", F.sum("debt").over(so_far))
    earlier = Window.partitionBy("seller_id").orderBy("transaction_date").rowsBetween(Window.unboundedPreceding, -1)
    days = known.groupBy(*day).agg(F.sum("owed").alias("owed"), F.sum("debt").alias("debt"), F.min("sum").alias("low"))
    days = days.select(*day, "low", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("owed", "debt")])
    days = days.select(*day, "owed_before", "debt_before", F.least(F.min(F.col("owed_before") + F.col("low")).over(earlier), F.lit(0)).alias("low_before"))

    rows = known.withColumn("low", F.min("sum").over(so_far.rowsBetween(Window.unboundedPreceding, -1))).join(days, day)
    low = F.least("low_before", F.col("owed_before") + F.col("low"))
    still_owed = F.col("owed_before") + F.col("sum") - F.col("owed") - low
    debts = F.col("debt_before") + F.col("debts") - F.col("debt")
    rows = rows.withColumn("pays", F.when(F.col("owed") < 0, F.least(still_owed, -F.col("owed"))).otherwise(0))
    begin = F.when(F.col("owed") > 0, debts).otherwise(debts - still_owed)
    columns = ["seller_id", "transaction_date", "transaction_id", F.abs("owed").alias("size"), (F.col("owed") > 0).alias("is_debt")]
    strangers = sales.where("seller_id is null").select(*columns, F.lit(0).cast("long").alias("pays"), F.lit(0).cast("long").alias("begin"))
    return rows.select(*columns, "pays", begin.alias("begin")).unionByName(strangers)


def left_to_pay(sales: DataFrame) -> DataFrame:
    """What remains of each payout above 0 once it has paid the seller's debts."""
    money = lambda c: (c / 100).cast(MONEY)
    return sales.where("not is_debt").select(
        "seller_id", "transaction_id", "transaction_date", money(F.col("size")).alias("net_payout"), money(F.col("pays")).alias("set_off"),
        money(F.col("size") - F.col("pays")).alias("left_to_pay"),
    )


def settled_debts(sales: DataFrame) -> DataFrame:
    """One row per debt and sale that pays part of it, and one per debt that stays open in part (``paid_by`` null).

    ``sales`` is the output of :func:`with_debts_paid`, best stored, as it is read several times.
    """
    totals = sales.where("seller_id is not null and (is_debt or pays > 0)").groupBy("seller_id").agg(
        F.sum("pays").alias("paid"), F.ceil(F.sum(F.when(F.col("is_debt"), F.col("size"))) * STRETCHES_PER_BIN / F.count("*")).alias("width")
    )
    # Each stretch is listed in all bins that it touches; a bin has few stretches on average.
    bins = F.explode(F.expr("sequence(begin div width, (end - 1) div width)")).alias("bin")
    debts = sales.where("is_debt").withColumn("end", F.col("begin") + F.col("size"))
    payouts = sales.where("pays > 0").withColumn("end", F.col("begin") + F.col("pays")).join(totals, "seller_id")
    payouts = payouts.select("seller_id", bins, F.col("transaction_id").alias("paid_by"), F.col("transaction_date").alias("paid_on"), F.col("begin").alias("from"), F.col("end").alias("to"))
    own = debts.join(totals, "seller_id").where("paid > begin").select("*", bins)
    pairs = own.join(payouts, ["seller_id", "bin"]).where("from < end and begin < to and bin = greatest(from, begin) div width")
    paid = pairs.withColumn("cents", F.least("to", "end") - F.greatest("from", "begin"))
    rest = debts.join(totals.select("seller_id", "paid"), "seller_id", "left").withColumn("cents", F.col("end") - F.greatest("begin", F.coalesce("paid", F.lit(0)))).where("cents > 0")
    columns = ["seller_id", F.col("transaction_id").alias("debt_id"), F.col("transaction_date").alias("debt_date")]
    amount = (F.col("cents") / 100).cast(MONEY).alias("amount")
    return paid.select(*columns, "paid_by", "paid_on", amount).unionByName(
        rest.select(*columns, F.lit(None).cast("string").alias("paid_by"), F.lit(None).cast("date").alias("paid_on"), amount)
    )
