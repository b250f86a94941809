"""Month after month on one lasting ledger: merge what has arrived, reconcile, keep the figures."""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from payrecon.functions import utc_date
from payrecon.operators.balances import add_balances, balances, changed_postings, known_sums, open_discrepancies, totals_by
from payrecon.operators.joins import broadcast_if_small
from payrecon.operators.reports import REFUND_LIMIT, categories_from_totals, detect_discrepancies, monthly_summary_from_partials, reconciliation_from_totals
from payrecon.plans.feed import applied_steps, apply_step, read_ledger, read_progress, record_progress, store_posted_ledger
from payrecon.plans.reconciliation import store_run
from payrecon.schemas import TOTAL
from payrecon.sources.tables import REPORT_NAMES, save_table

_MONEY = ("total_gmv", "total_net_payout", "amount_at_risk")
_FIGURES = (
    "new_transactions", "changed_transactions", "transactions", "total_gmv", "total_net_payout",
    "discrepancy_rows", "amount_at_risk", "critical_sellers", "high_refund_sellers",
)
CLOSES = StructType([StructField("close_month", StringType()), *(StructField(c, TOTAL if c in _MONEY else LongType()) for c in _FIGURES)])


def _one_row(*parts: DataFrame) -> DataFrame:
    """Frames of one row each, side by side."""
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return rows.agg(*[F.max(c).alias(c) for c in rows.columns])


def _reports(kept: DataFrame, by_seller: DataFrame, flagged: DataFrame, sellers: DataFrame) -> tuple:
    """The four reports, from the ledger's balances, their totals by seller and open discrepancies."""
    by_month = known_sums(kept).select(
        "month", "seller_id", F.col("txns").alias("rows"), F.col("gmv_sum").alias("gmv"), F.col("commission_sum").alias("commission"),
        F.col("refund_sum").alias("refunds"), F.col("net_sum").alias("net"), "discrepancies", "discrepancy_value",
    )
    return (
        monthly_summary_from_partials(by_month), detect_discrepancies(flagged, sellers),
        reconciliation_from_totals(by_seller, sellers), categories_from_totals(by_seller, sellers),
    )


def _received_in(month: str):
    """Whether a delivery arrived in a calendar month (UTC); a plain range, which reaches the scan."""
    first = dt.datetime.strptime(month, "%Y-%m").replace(tzinfo=dt.timezone.utc)
    following = (first + dt.timedelta(days=32)).replace(day=1)
    return (F.col("received_at") >= F.lit(first)) & (F.col("received_at") < F.lit(following))


def replay_monthly_closes(spark: SparkSession, ledger: DataFrame, feed: DataFrame, sellers: DataFrame, root: str) -> DataFrame:
    """One row per month in which deliveries arrived: what its close changed, and the ledger's figures after it.

    The ledger under ``root`` starts as a copy of ``ledger``. Each close applies the month's
    deliveries and writes its four reports to a run folder of its own. Closes that are done
    are skipped when the job runs again; one that stopped is finished. If batches of a closed
    month arrive later, the ledger is put back to where that month began, and its close and
    all later ones are done again, so that no delivery is lost.

    Reports and figures come from the balances of the close before and what this one
    changed, both kept under ``root``, so that a close doesn't read the ledger for them.
    """
    month_of = F.date_format(utc_date("received_at"), "yyyy-MM").alias("month")
    arrived: dict[str, set] = {}
    for r in feed.select(month_of, "batch_id").distinct().collect():  # one row per batch
        arrived.setdefault(r["month"], set()).add(r["batch_id"])
    months = sorted(arrived)
    progress = read_progress(spark, root)
    done = {(r["step"], r["phase"]) for r in progress}
    reopened = [r["step"] for r in progress if r["phase"] == "reopened"]
    applied: dict[str, set] = {}
    for r in progress:
        if r["phase"] == "applied":
            applied.setdefault(r["step"], set()).add(r["batch_id"])

    def step_of(month: str) -> str:
        """The month's step: named after it, and after how often it was reopened."""
        times = sum(first <= month for first in reopened)
        return f"{month}.{times}" if times else month

    def kept(step: str, part: str) -> str:
        return os.path.join(root, "kept", step, part)

    if ("init", "init") not in done:
        store_posted_ledger(spark, ledger, root)
    if ("init", "kept") not in done:
        start = read_ledger(spark, root).withColumn("sign", F.lit(1))
        save_table(balances(start), kept("init", "balances"))
        save_table(open_discrepancies(start), kept("init", "flagged"))
        record_progress(spark, root, "init", "kept", [])
    behind = [m for m in months if step_of(m) in applied and not arrived[m] <= applied[step_of(m)]]
    behind += [m for m in months if step_of(m) not in applied and any(later > m and step_of(later) in applied for later in months)]
    if behind:
        later = [(step, "taken back", []) for step in applied_steps(progress) if step[:7] >= min(behind)]
        record_progress(spark, root, min(behind), "reopened", [], also=later)
        reopened.append(min(behind))
    for month in months:
        step = step_of(month)
        if (step, "closed") in done:
            continue
        changes = os.path.join(root, "changes", step)
        if (step, "applied") not in done:
            note = lambda before, after, path=changes: save_table(changed_postings(broadcast_if_small(before), after), path)
            apply_step(spark, root, feed.where(_received_in(month)), sellers, step, sorted(arrived[month]), note)
        changed = spark.read.parquet(changes)
        earlier = [s for s, phase in done if phase == "closed" and s[:7] < month and s == step_of(s[:7])]
        last = max(earlier, default="init")
        now = spark.read.parquet(save_table(add_balances(spark.read.parquet(kept(last, "balances")), balances(changed)), kept(step, "balances")))
        flagged = spark.read.parquet(save_table(open_discrepancies(spark.read.parquet(kept(last, "flagged")), changed), kept(step, "flagged")))
        by_seller = spark.read.parquet(save_table(totals_by(now.where("seller_id is not null"), "seller_id"), kept(step, "sellers")))
        run = store_run(spark, _reports(now, by_seller, flagged, sellers), os.path.join(root, "reconciliation", month))
        counts = changed.agg(F.sum("sign").alias("new_transactions"), F.count_if(F.col("sign") < 0).alias("changed_transactions"))
        totals = now.agg(F.sum("txns").alias("transactions"), F.sum("gmv_sum").alias("total_gmv"), F.sum("net_sum").alias("total_net_payout"))
        risk = run.reports[REPORT_NAMES["reconciliation"]].agg(
            F.count_if(F.col("risk_tier") == "Critical").alias("critical_sellers"),
            F.count_if(F.col("refund_rate_pct") > REFUND_LIMIT).alias("high_refund_sellers"),
        )
        figures = _one_row(counts, totals, run.amount_at_risk, risk)
        figures = figures.select(*[F.coalesce(c, F.lit(0)).cast(CLOSES[c].dataType).alias(c) for c in _FIGURES])
        figures.write.mode("overwrite").parquet(os.path.join(root, "closes", f"close_month={month}"))
        record_progress(spark, root, step, "closed", [])
        done.add((step, "closed"))
    if not months:
        return spark.createDataFrame([], CLOSES)
    return spark.read.schema(CLOSES).parquet(os.path.join(root, "closes")).select(*CLOSES.names).orderBy("close_month")
