"""A monthly report that is kept current while delivery batches are merged.

A merge knows which postings it adds and which it replaces. Each is entered in a table of
signed changes per batch, month and seller: the old posting taken off, the new one put on. A
month's report is the sum of its entries, as of any batch, so no merge reads the ledger for
it, and months that a merge doesn't touch keep their stored rows.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrecon.functions import percent
from payrecon.operators.joins import broadcast_if_small
from payrecon.operators.ledger import is_valid_delivery, post_deliveries
from payrecon.plans.feed import CARRIED_OVER, STORED_COLUMNS, apply_step, feed_of, read_progress, read_stored, record_progress, store_posted_ledger, with_hash
from payrecon.schemas import MONEY, SALES_FEED_COLUMNS, TOTAL
from payrecon.sources.tables import save_table

_SUMS = {"gmv": "gmv", "commission": "commission_amount", "refunds": "refund_amount", "net_payout": "net_payout"}
_CHANGES = ["transactions", *_SUMS, "discrepancies"]
_POSTING = [c for c in STORED_COLUMNS if c not in ("transaction_id", "posted_at", "is_discrepancy")]


def _entries(postings: DataFrame, *keys: str) -> DataFrame:
    """Sums of postings by ``keys``, month and seller; ``sign`` says whether one comes or goes."""
    zero, flagged = F.lit(0).cast(MONEY), (F.col("status") == "Discrepancy").cast("int")
    money = {**{name: F.coalesce(c, zero) for name, c in _SUMS.items()}, "discrepancy_value": F.abs(F.coalesce("discrepancy_amount", zero)) * flagged}
    return postings.groupBy(*keys, "month", "seller_id").agg(
        F.sum("sign").alias("transactions"), *[F.sum(F.when(F.col("sign") > 0, v).otherwise(-v)).cast(TOTAL).alias(name) for name, v in money.items()],
        F.sum(F.col("sign") * flagged).alias("discrepancies"),
    )


def _version(at: str) -> Column:
    """A posting with the time it is from; of two versions of a sale, the greater one holds."""
    return F.struct(F.coalesce(at, F.lit(CARRIED_OVER)).alias("rank"), F.struct(*_POSTING).alias("posting"))


def _held_in_turn(posted: DataFrame, deliveries: DataFrame, sellers: DataFrame) -> DataFrame:
    """The version of a sale that holds ``now``, after each batch that changes it, and the one ``before``."""
    key = ["transaction_id", "batch_id"]
    rest = [c for c in SALES_FEED_COLUMNS if c not in (*key, "received_at")]
    latest = deliveries.groupBy(*key).agg(F.max(F.struct("received_at", *rest)).alias("d")).select(*key, "d.*")
    new = post_deliveries(latest, sellers).select(*key, _version("received_at").alias("version"))
    old = posted.select("transaction_id", F.lit(None).cast("long").alias("batch_id"), _version("posted_at").alias("version"))
    in_order = Window.partitionBy("transaction_id").orderBy(F.col("batch_id").asc_nulls_first())
    held = new.unionByName(old).select(*key, F.max("version").over(in_order).alias("now"))
    return held.withColumn("before", F.lag("now").over(in_order)).where("batch_id is not null").select("batch_id", "now", "before")


def changes_by_batch(spark: SparkSession, posted: DataFrame, added: DataFrame, deliveries: DataFrame, sellers: DataFrame, folder: str) -> DataFrame:
    """What each batch changes: signed sums per ``batch_id``, month and seller.

    ``posted`` has the stored postings of the sales that the batches restate, ``added`` the posting of
    each sale's latest delivery. After a batch a sale has the posting of its latest delivery so far,
    whatever order the batches come in. Only sales that came in several batches are followed from
    batch to batch; they are found by hashes of their ids, which ``folder`` takes. Any other sale
    changes once, from its stored posting to the added one.
    """
    valid = deliveries.where(is_valid_delivery())
    spans = valid.groupBy(F.xxhash64("transaction_id").alias("hash")).agg(F.min("batch_id").alias("first"), F.max("batch_id").alias("last"))
    several = broadcast_if_small(spark.read.parquet(save_table(spans.where("first < last").select("hash"), folder)))
    old = broadcast_if_small(posted.select("transaction_id", _version("posted_at").alias("before")))
    once = with_hash(added, several, "left_anti").select("transaction_id", "batch_id", _version("posted_at").alias("now"))
    once = once.join(old, "transaction_id", "left").select("batch_id", F.greatest("now", "before").alias("now"), "before")
    in_turn = _held_in_turn(with_hash(posted, several, "left_semi"), with_hash(valid, several, "left_semi"), sellers)
    changed = once.unionByName(in_turn).where("not (now.posting <=> before.posting)")
    signed = F.array(F.struct(F.lit(1).alias("sign"), F.col("now.posting").alias("posting")), F.struct(F.lit(-1).alias("sign"), F.col("before.posting").alias("posting")))
    return _entries(changed.select("batch_id", F.inline(signed)).where("posting is not null").select("batch_id", "sign", "posting.*"), "batch_id")


def _read_entries(spark: SparkSession, root: str, steps: list[str]) -> DataFrame:
    """The entries of steps that were finished; those of a step that stopped early were written for nothing."""
    return spark.read.parquet(*[os.path.join(root, "changes", f"step={step}") for step in ["init", *steps]])


def monthly_summary_after(entries: DataFrame, batch_id: int | None = None) -> DataFrame:
    """The monthly payout summary once the batches up to ``batch_id`` (or all) are merged."""
    if batch_id is not None:
        entries = entries.where(F.col("batch_id").isNull() | (F.col("batch_id") <= batch_id))
    sums = [*_CHANGES, "discrepancy_value"]
    months = entries.groupBy("month", "seller_id").agg(*[F.sum(c).alias(c) for c in sums]).where("transactions <> 0")
    months = months.groupBy("month").agg(F.count("seller_id").alias("active_sellers"), *[F.sum(c).cast(TOTAL if c in _SUMS or c == "discrepancy_value" else "long").alias(c) for c in sums])
    return months.select(
        "month", "active_sellers", F.col("transactions").alias("total_transactions"), F.col("gmv").alias("total_gmv"), F.col("commission").alias("total_commission"),
        F.col("refunds").alias("total_refunds"), F.col("net_payout").alias("total_net_payout"), percent("net_payout", "gmv").alias("payout_ratio_pct"),
        F.col("discrepancies").alias("discrepancy_count"), "discrepancy_value",
    )


def trace_monthly_changes(spark: SparkSession, ledger: DataFrame, feed: DataFrame, sellers: DataFrame, root: str, batches_per_step: int | None = None, max_steps: int | None = None) -> DataFrame:
    """Merges the feed's batches into the ledger under ``root``; one row per batch and month whose totals it changed.

    Batches that were merged before are skipped, and a merge that stopped goes on with the first
    batch not yet applied. ``<root>/summary`` has the monthly summary of the merged ledger, one
    folder per month, rewritten for the months that a step changed.
    """
    entries_path = lambda step: os.path.join(root, "changes", f"step={step}")

    def finish(step: str, batches: list) -> None:
        """Rewrites the stored summary of the months that the step changed."""
        own = spark.read.parquet(entries_path(step)).select("month").distinct()
        done = sorted({r["step"] for r in read_progress(spark, root) if r["phase"] == "applied"})
        found = monthly_summary_after(_read_entries(spark, root, done).join(F.broadcast(own), "month", "left_semi"))
        found.repartition("month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(os.path.join(root, "summary"))
        record_progress(spark, root, step, "reported", batches)

    progress = read_progress(spark, root)
    phases = {(r["step"], r["phase"]) for r in progress}
    if ("init", "init") not in phases:
        store_posted_ledger(spark, ledger, root)
    if ("init", "reported") not in phases:
        start = read_stored(spark, root).withColumn("sign", F.lit(1))
        save_table(_entries(start).withColumn("batch_id", F.lit(None).cast("long")), entries_path("init"))
        finish("init", [])
    for step in sorted({r["step"] for r in progress if r["phase"] == "applied"} - {r["step"] for r in progress if r["phase"] == "reported"}):
        finish(step, [])

    applied = {r["batch_id"] for r in progress if r["phase"] == "applied"}
    pending = sorted({r["batch_id"] for r in feed.select("batch_id").distinct().collect()} - applied)
    size = batches_per_step or max(1, len(pending))
    for at in range(0, len(pending), size)[:max_steps]:
        batches = pending[at : at + size]
        step, deliveries = f"{batches[0]}-{batches[-1]}", feed_of(spark, feed, batches)
        several = os.path.join(root, "_search", "several", f"step={step}")
        enter = lambda posted, added: save_table(changes_by_batch(spark, posted, added, deliveries, sellers, several), entries_path(step))
        apply_step(spark, root, deliveries, sellers, step, batches, inspect=enter)
        finish(step, [])

    done = sorted({r["step"] for r in read_progress(spark, root) if r["phase"] == "applied"})
    by_batch = _read_entries(spark, root, done).groupBy("batch_id", "month").agg(*[F.sum(c).cast(TOTAL if c in _SUMS else "long").alias(f"{c}_change") for c in _CHANGES])
    so_far = Window.partitionBy("month").orderBy(F.col("batch_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)  # one row per batch
    by_batch = by_batch.withColumn("total_net_payout", F.sum("net_payout_change").over(so_far).cast(TOTAL))
    changed = " or ".join(f"{c}_change <> 0" for c in _CHANGES)
    return by_batch.where(f"batch_id is not null and ({changed})").select("batch_id", "month", *[f"{c}_change" for c in _CHANGES], "total_net_payout")
