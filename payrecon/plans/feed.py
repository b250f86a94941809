"""Posting the sales feed into a stored ledger table partitioned by month.

The stored table carries two provenance columns beside the thirteen ledger
columns: ``posted_at`` (when the delivery that produced the row arrived; null for
rows carried over from a previously posted ledger) and ``is_discrepancy`` (the
delivery's flag). ``posted_at`` lets an upsert keep the latest delivery of a sale
even when deliveries are applied out of order.

Upserts don't rewrite the table. Each step adds a folder with its own postings and one
that names the postings that no longer hold; the table is what was written first and
what was added since, without those. A step counts once the progress log says that it was
applied, so one that stopped is simply done again, and one can be taken back.
"""

from __future__ import annotations

import datetime as _dt
import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType, TimestampType

from payrecon.operators.joins import broadcast_if_small, fits_broadcast
from payrecon.operators.ledger import ledger_profile, posted_sales, quarantine_invalid_sales
from payrecon.schemas import LEDGER, LEDGER_COLUMNS
from payrecon.sources.tables import export_csv, path_exists, save_table

STORED_LEDGER = StructType(
    list(LEDGER.fields)
    + [StructField("posted_at", TimestampType()), StructField("is_discrepancy", BooleanType())]
)
STORED_COLUMNS = [f.name for f in STORED_LEDGER.fields]

# The postings that a step adds, with the batch of the delivery that each comes from.
ADDED = StructType([*STORED_LEDGER.fields, StructField("batch_id", LongType())])

# A posting that no longer holds: its sale, and the step that added it.
REPLACED = StructType([StructField("transaction_id", StringType()), StructField("since", StringType())])

PROGRESS = StructType(
    [
        StructField("step", StringType()),
        StructField("phase", StringType()),
        StructField("batch_id", LongType()),
        StructField("recorded_at", TimestampType()),
    ]
)

# Rank given to rows carried over from a posted ledger: any feed delivery beats them.
CARRIED_OVER = _dt.datetime(1, 1, 1)


def ledger_path(root: str) -> str:
    return os.path.join(root, "ledger")


def to_stored(posted: DataFrame, columns: list[str] = STORED_COLUMNS) -> DataFrame:
    """Posted feed rows in the stored-ledger layout."""
    return posted.withColumnRenamed("received_at", "posted_at").select(*columns)


def carried_over(ledger: DataFrame) -> DataFrame:
    """A posted ledger in the stored layout, without provenance. Exact repeats are
    collapsed by the latest-per-sale step that every write goes through."""
    return (
        ledger.withColumn("posted_at", F.lit(None).cast(TimestampType()))
        .withColumn("is_discrepancy", F.lit(None).cast(BooleanType()))
        .select(*STORED_COLUMNS)
    )


def _step_folder(root: str, part: str, step: str) -> str:
    return os.path.join(root, part, f"step={step}")


def _read_steps(spark: SparkSession, root: str, part: str, schema: StructType) -> DataFrame | None:
    """What the applied steps wrote to ``part``, with their ``step``; none if no step wrote there."""
    path = os.path.join(root, part)
    if not path_exists(spark, path):
        return None
    rows = spark.read.schema(StructType([*schema.fields, StructField("step", StringType())])).parquet(path)
    return rows.where(F.col("step").isin(applied_steps(read_progress(spark, root))))


def _versions(spark: SparkSession, root: str) -> DataFrame:
    """All stored postings, also replaced ones; ``since`` is the step that added one, empty for the first."""
    first, since = spark.createDataFrame([], STORED_LEDGER), [*STORED_COLUMNS, "since"]
    if path_exists(spark, ledger_path(root)):
        first = spark.read.schema(STORED_LEDGER).parquet(ledger_path(root))
    first = first.withColumn("since", F.lit("")).select(*since)
    added = _read_steps(spark, root, "postings", STORED_LEDGER)
    return first if added is None else first.unionByName(added.withColumnRenamed("step", "since").select(*since))


def _that_hold(spark: SparkSession, root: str, versions: DataFrame) -> DataFrame:
    """Stored postings without those that were replaced."""
    replaced = _read_steps(spark, root, "replaced", REPLACED)
    if replaced is None:
        return versions
    return versions.join(broadcast_if_small(replaced.select(*REPLACED.names)), REPLACED.names, "left_anti")


def read_stored(spark: SparkSession, root: str) -> DataFrame:
    """The stored ledger table under ``root`` (empty if none was written yet)."""
    return _that_hold(spark, root, _versions(spark, root)).select(*STORED_COLUMNS)


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The thirteen ledger columns of the stored table under ``root``."""
    return read_stored(spark, root).select(*LEDGER_COLUMNS)


def by_month_files(df: DataFrame) -> DataFrame:
    """Arrange rows for a month-partitioned write: adaptive execution rebalances the
    shuffle so each task writes one month's share of reasonable size, splitting a
    large month over several tasks instead of one task per month or one file per
    task and month."""
    return df.hint("rebalance", "month")


def write_stored(df: DataFrame, root: str) -> None:
    """Replace the whole stored table with ``df``, partitioned by month."""
    (
        by_month_files(df)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("month")
        .parquet(ledger_path(root))
    )


def _together(*writes) -> None:
    """Run independent write jobs at the same time so their stages overlap."""
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for future in [pool.submit(w) for w in writes]:
            future.result()


@dataclass
class BuildResult:
    ledger_path: str
    ledger: DataFrame
    quarantine_path: str
    quarantine: DataFrame
    csv_path: str
    profile: DataFrame


def build_ledger_table(spark: SparkSession, feed: DataFrame, sellers: DataFrame, out_dir: str) -> BuildResult:
    """Post the whole feed: write the ledger partitioned by month (replacing any
    previous one), quarantine invalid deliveries, export the ledger as CSV and
    write its one-row profile. Everything after the first write reads the stored
    table."""
    quarantine_path = os.path.join(out_dir, "quarantine")
    csv_path = os.path.join(out_dir, "ledger_csv")
    profile_path = os.path.join(out_dir, "profile")
    _together(
        lambda: write_stored(to_stored(posted_sales(feed, sellers)), out_dir),
        lambda: quarantine_invalid_sales(feed).write.mode("overwrite").parquet(quarantine_path),
    )
    stored = read_stored(spark, out_dir)
    ledger = stored.select(*LEDGER_COLUMNS)
    _together(
        lambda: export_csv(ledger, csv_path),
        lambda: ledger_profile(stored.withColumnRenamed("posted_at", "received_at"), sellers)
        .write.mode("overwrite")
        .parquet(profile_path),
    )
    profile = spark.read.parquet(profile_path)
    return BuildResult(
        ledger_path=ledger_path(out_dir),
        ledger=ledger,
        quarantine_path=quarantine_path,
        quarantine=spark.read.parquet(quarantine_path),
        csv_path=csv_path,
        profile=profile,
    )


# --- progress log -----------------------------------------------------------------


def _progress_path(root: str) -> str:
    return os.path.join(root, "_progress")


def read_progress(spark: SparkSession, root: str) -> list:
    """The recorded progress rows (one per batch and phase; bounded by the number
    of delivery batches, which are hourly)."""
    if not path_exists(spark, _progress_path(root)):
        return []
    return spark.read.schema(PROGRESS).parquet(_progress_path(root)).collect()


def record_progress(spark: SparkSession, root: str, step: str, phase: str, batch_ids: list, also: list | None = None) -> None:
    """Append progress rows for one step (and, in the same write, ``also``: further
    (step, phase, batch_ids) entries)."""
    now = _dt.datetime.now(_dt.timezone.utc)
    entries = [(step, phase, batch_ids)] + list(also or [])
    rows = [(st, ph, b, now) for st, ph, ids in entries for b in (ids or [None])]
    spark.createDataFrame(rows, PROGRESS).coalesce(1).write.mode("append").parquet(_progress_path(root))


def applied_steps(progress: list) -> list[str]:
    """The steps that were applied and not taken back."""
    steps = lambda phase: {r["step"] for r in progress if r["phase"] == phase}
    return sorted(steps("applied") - steps("taken back"))


# --- upsert steps -----------------------------------------------------------------


def _rank() -> Column:
    """Orders the postings of a sale: the latest delivery last, before all what was carried over."""
    rank = F.coalesce(F.col("posted_at"), F.lit(CARRIED_OVER).cast(TimestampType()))
    return F.struct(rank.alias("_rank"), *[c for c in STORED_COLUMNS if c != "transaction_id"])


def _latest_per_sale(rows: DataFrame) -> DataFrame:
    """Per transaction_id, the row of the latest delivery; carried-over rows lose to
    any delivery. Ties are exact copies."""
    best = rows.groupBy("transaction_id").agg(F.max(_rank()).alias("w"))
    return best.select("transaction_id", "w.*").select(*STORED_COLUMNS)


def store_posted_ledger(spark: SparkSession, ledger: DataFrame, root: str) -> None:
    """Start the stored table under ``root`` as a copy of a posted ledger.

    Repeated sales are found by hashes of their ids, so that the other rows, nearly all, aren't
    shuffled to collapse them. Nor are they to gather months: each task copies a large share of
    the ledger, so its files are large enough.
    """
    rows = carried_over(ledger)
    hashes = rows.groupBy(F.xxhash64("transaction_id").alias("hash")).count().where("count > 1").select("hash")
    repeated = spark.read.parquet(save_table(hashes, os.path.join(root, "_search", "repeated")))
    if fits_broadcast(repeated):
        repeated = F.broadcast(repeated)
        rows = with_hash(rows, repeated, "left_anti").unionByName(_latest_per_sale(with_hash(rows, repeated, "left_semi")))
    else:
        rows = _latest_per_sale(rows)
    save_table(rows, ledger_path(root), "month")
    record_progress(spark, root, "init", "init", [])


def with_hash(rows: DataFrame, hashes: DataFrame, how: str) -> DataFrame:
    """Rows joined to hashes of sale ids."""
    return rows.join(hashes, F.xxhash64("transaction_id") == F.col("hash"), how)


def _of_sales(spark: SparkSession, postings: DataFrame, ids: DataFrame, folder: str) -> DataFrame:
    """The postings of the sales ``ids``.

    If these are too many to broadcast, hashes of the ids on both sides are compared first, so that
    only postings that may match are shuffled. ``folder`` takes the hashes found.
    """
    if fits_broadcast(ids):
        return postings.join(F.broadcast(ids), "transaction_id", "left_semi")
    of_id = F.xxhash64("transaction_id").alias("hash")
    hashes = postings.select(of_id).join(ids.select(of_id), "hash", "left_semi").distinct()
    shared = broadcast_if_small(spark.read.parquet(save_table(hashes, folder)))
    return with_hash(postings, shared, "left_semi").join(with_hash(ids, shared, "left_semi"), "transaction_id", "left_semi")


def _quarantine(deliveries: DataFrame, root: str, step: str, by_batch: bool) -> None:
    """Store invalid deliveries. Each whole batch has a partition of its own, so a
    batch that a resumed merge takes up again is listed once."""
    invalid = quarantine_invalid_sales(deliveries)
    if by_batch:
        writer = invalid.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
        writer.parquet(os.path.join(root, "quarantine", "batches"))
    else:
        invalid.write.mode("overwrite").parquet(os.path.join(root, "quarantine", f"step={step}"))


def apply_step(
    spark: SparkSession,
    root: str,
    step_feed: DataFrame,
    sellers: DataFrame,
    step: str,
    batch_ids: list | None = None,
    inspect: Callable[[DataFrame, DataFrame], None] | None = None,
) -> None:
    """Upsert the feed rows of one step into the stored ledger under ``root``.

    Invalid deliveries of whole batches go to ``quarantine/batches``, others to
    ``quarantine/step=<step>``. Only the step's own postings are written, and which
    stored ones they replace. ``inspect`` gets the stored rows of the step's sales and the
    step's rows before the ledger changes.
    """
    added = _step_folder(root, "postings", step)
    _together(
        lambda: _quarantine(step_feed, root, step, by_batch=bool(batch_ids)),
        lambda: save_table(to_stored(posted_sales(step_feed, sellers), ADDED.names), added),
    )
    new_rows = spark.read.schema(ADDED).parquet(added)
    found = _of_sales(spark, _versions(spark, root), new_rows.select("transaction_id"), _step_folder(root, "_search", step))
    restated = spark.read.parquet(save_table(_that_hold(spark, root, found), _step_folder(root, "restated", step)))
    if inspect:
        inspect(restated.select(*STORED_COLUMNS), new_rows)
    old = broadcast_if_small(restated.select("transaction_id", "since", _rank().alias("old")))
    both = new_rows.select("transaction_id", _rank().alias("new")).join(old, "transaction_id")
    loser = F.when(F.col("new") >= F.col("old"), F.col("since")).otherwise(F.lit(step))
    save_table(both.select("transaction_id", loser.alias("since")), _step_folder(root, "replaced", step))
    record_progress(spark, root, step, "applied", batch_ids or [])


def feed_of(spark: SparkSession, feed: DataFrame, batches: list) -> DataFrame:
    """The feed's rows of some batches."""
    ids = spark.createDataFrame([(b,) for b in batches], "batch_id bigint")
    return feed.join(F.broadcast(ids), on="batch_id", how="left_semi")


def merge_feed_into_ledger(
    spark: SparkSession,
    ledger: DataFrame,
    feed: DataFrame,
    sellers: DataFrame,
    root: str,
    batches_per_step: int | None = None,
    max_steps: int | None = None,
) -> DataFrame:
    """Upsert a posted ledger with the ledger rows built from the feed.

    On first use ``root`` receives a copy of ``ledger`` (repeats collapsed) merged
    with the first step. Feed batches not yet applied are applied in ``batch_id``
    order, ``batches_per_step`` at a time (all at once by default). Each applied batch is
    recorded, so a stopped merge resumes where it stopped and a rerun on the same
    input changes nothing. ``max_steps`` stops after that many steps.

    Returns the thirteen ledger columns of the merged table.
    """
    progress = read_progress(spark, root)
    fresh = not any(r["phase"] == "init" for r in progress)
    applied = {r["batch_id"] for r in progress if r["phase"] == "applied" and r["batch_id"] is not None}
    batches = sorted(r["batch_id"] for r in feed.select("batch_id").distinct().collect())
    pending = [b for b in batches if b not in applied]
    size = batches_per_step or max(len(pending), 1)
    chunks = [pending[i : i + size] for i in range(0, len(pending), size)]
    if max_steps is not None:
        chunks = chunks[:max_steps]

    if fresh:
        # The first step is folded into the initial copy: the table is written
        # once, from the posted ledger and the first chunk of the feed together.
        first = chunks.pop(0) if chunks else []
        rows = carried_over(ledger)
        writes = []
        if first:
            part = feed_of(spark, feed, first)
            writes.append(lambda: _quarantine(part, root, "init", by_batch=True))
            rows = rows.unionByName(to_stored(posted_sales(part, sellers)))
        writes.append(lambda: write_stored(_latest_per_sale(rows), root))
        _together(*writes)
        also = [(f"{first[0]}-{first[-1]}", "applied", first)] if first else []
        record_progress(spark, root, "init", "init", [], also=also)
    for chunk in chunks:
        apply_step(spark, root, feed_of(spark, feed, chunk), sellers, f"{chunk[0]}-{chunk[-1]}", chunk)
    return read_ledger(spark, root)
