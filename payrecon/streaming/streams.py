"""Streaming queries over the ledger and the feed."""

from __future__ import annotations

import json
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from payrecon.functions import count_status, discrepancy_value
from payrecon.operators.alert_log import VERSION, VERSION_COLUMNS, alert_log, entries_of, first_entries, ledger_versions
from payrecon.operators.bank import review_queue_rows
from payrecon.operators.dashboard import overview_from_seller_partials, overview_partials
from payrecon.plans.feed import apply_step, read_ledger, read_progress
from payrecon.operators.joins import broadcast_if_small
from payrecon.operators.ledger import is_valid_delivery, post_deliveries
from payrecon.operators.reports import monthly_summary_from_partials
from payrecon.schemas import LEDGER, SALES_FEED, SELLERS
from payrecon.sources.tables import path_exists, save_table


def stream_source_path(path: str) -> str:
    """A file stream source lists a folder or a glob pattern; a single Parquet file
    is turned into a pattern that matches exactly that file."""
    if path.endswith(".parquet") and not any(ch in path for ch in "*?[{"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a ledger or feed folder with its declared schema."""
    schema = {"payout_ledger": LEDGER, "sales_feed": SALES_FEED}[name]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(path))


def _checkpoint(root: str, name: str) -> str:
    return os.path.join(root, "_checkpoints", name)


def _only_own_output(spark: SparkSession, root: str, name: str, output: str) -> None:
    """Refuses to start a stream whose progress is gone while its output is still there.

    Micro-batches are numbered from 0 again then, so new rows would replace or repeat
    those of the earlier stream.
    """
    if path_exists(spark, os.path.join(root, output)) and not path_exists(spark, _checkpoint(root, name)):
        raise ValueError(f"{root} holds {output} of a stream whose progress in {_checkpoint(root, name)} is missing; start in a new folder")


def _write_updates(root: str, keys: list[str], snapshot_every: int):
    """foreachBatch sink: each micro-batch's updated keys go to a folder of their
    own (a replayed batch overwrites it). Every ``snapshot_every`` batches the
    newest row per key is also written as a snapshot, so reading the result never
    has to scan the whole history of updates."""

    def sink(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(root, "updates", f"epoch={epoch_id}"))
        if snapshot_every and epoch_id > 0 and epoch_id % snapshot_every == 0:
            spark = batch.sparkSession
            _latest_updates(spark, root, keys, upto=epoch_id).write.mode("overwrite").parquet(
                os.path.join(root, "snapshots", f"at={epoch_id}")
            )

    return sink


def _run(writer, available_now: bool, interval: str | None = None) -> StreamingQuery:
    """Drain the input and stop (``available_now``), or keep running with a
    micro-batch every ``interval`` (such as ``"1 minute"``; as fast as possible when
    None). A running query is returned for the caller to monitor and stop."""
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    if interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def _latest_snapshot(spark: SparkSession, root: str, upto: int | None) -> int | None:
    try:
        points = spark.read.parquet(os.path.join(root, "snapshots")).select("at").distinct().collect()
    except AnalysisException:
        return None
    usable = [r["at"] for r in points if upto is None or r["at"] < upto]
    return max(usable) if usable else None


def _latest_updates(spark: SparkSession, root: str, keys: list[str], upto: int | None = None) -> DataFrame:
    """The newest emitted row per key: the latest snapshot (if any) plus the
    micro-batch folders written after it (up to batch ``upto``)."""
    updates = spark.read.parquet(os.path.join(root, "updates")).withColumnRenamed("epoch", "_epoch")
    since = _latest_snapshot(spark, root, upto)
    if since is not None:
        updates = updates.where(F.col("_epoch") > since)
    if upto is not None:
        updates = updates.where(F.col("_epoch") <= upto)
    if since is not None:
        base = spark.read.parquet(os.path.join(root, "snapshots", f"at={since}"))
        updates = base.unionByName(updates)
    values = [c for c in updates.columns if c not in keys and c != "_epoch"]
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values, "_epoch"), "_epoch").alias("v"))
    return latest.select(*keys, "v.*")


# --- monthly summary -------------------------------------------------------------


def monthly_partials(ledger: DataFrame) -> DataFrame:
    """Per (month, seller_id) exact partial totals; works on a stream or a table."""
    return ledger.groupBy("month", "seller_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("gmv").alias("gmv"),
        F.sum("commission_amount").alias("commission"),
        F.sum("refund_amount").alias("refunds"),
        F.sum("net_payout").alias("net"),
        count_status("Discrepancy").alias("discrepancies"),
        discrepancy_value().alias("discrepancy_value"),
    )


MONTHLY_KEYS = ["month", "seller_id"]
SNAPSHOT_EVERY = 50


def start_monthly_summary(
    ledger_stream: DataFrame,
    root: str,
    available_now: bool = True,
    snapshot_every: int = SNAPSHOT_EVERY,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep per (month, seller) totals current as postings stream in."""
    _only_own_output(ledger_stream.sparkSession, root, "monthly_summary", "updates")
    writer = (
        monthly_partials(ledger_stream)
        .writeStream.outputMode("update")
        .foreachBatch(_write_updates(root, MONTHLY_KEYS, snapshot_every))
        .option("checkpointLocation", _checkpoint(root, "monthly_summary"))
    )
    return _run(writer, available_now, interval)


def monthly_summary_result(spark: SparkSession, root: str) -> DataFrame:
    return monthly_summary_from_partials(_latest_updates(spark, root, MONTHLY_KEYS))


# --- overview KPIs ---------------------------------------------------------------


def start_overview_kpis(
    ledger_stream: DataFrame,
    root: str,
    available_now: bool = True,
    snapshot_every: int = SNAPSHOT_EVERY,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep per-seller headline partials current as postings stream in."""
    _only_own_output(ledger_stream.sparkSession, root, "overview_kpis", "updates")
    writer = (
        ledger_stream.groupBy("seller_id")
        .agg(*overview_partials())
        .writeStream.outputMode("update")
        .foreachBatch(_write_updates(root, ["seller_id"], snapshot_every))
        .option("checkpointLocation", _checkpoint(root, "overview_kpis"))
    )
    return _run(writer, available_now, interval)


def overview_kpis_result(spark: SparkSession, root: str, sellers: DataFrame) -> DataFrame:
    return overview_from_seller_partials(_latest_updates(spark, root, ["seller_id"]), sellers)


# --- discrepancy queue -----------------------------------------------------------


def _append_queue_rows(root: str, sellers: DataFrame):
    """foreachBatch sink for the review queue: the register is narrowed to the
    sellers of the micro-batch (their ids counted and broadcast when few) before
    the join, so a large register is scanned but never shuffled per batch. Each
    batch's rows go to a folder of their own, which a replay overwrites."""

    def sink(batch: DataFrame, epoch_id: int) -> None:
        flagged = batch.where(F.col("status") == "Discrepancy").persist()
        try:
            ids = broadcast_if_small(flagged.select("seller_id").where(F.col("seller_id").isNotNull()).distinct())
            wanted = sellers.join(ids, on="seller_id", how="left_semi")
            review_queue_rows(flagged, wanted).write.mode("overwrite").parquet(
                os.path.join(root, "queue", f"epoch={epoch_id}")
            )
        finally:
            flagged.unpersist()

    return sink


def start_discrepancy_queue(
    ledger_stream: DataFrame, sellers: DataFrame, root: str, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Append each Discrepancy posting of a registered seller to the queue table as
    it arrives."""
    _only_own_output(ledger_stream.sparkSession, root, "discrepancy_queue", "queue")
    writer = (
        ledger_stream.where(F.col("status") == "Discrepancy")
        .writeStream.foreachBatch(_append_queue_rows(root, sellers))
        .option("checkpointLocation", _checkpoint(root, "discrepancy_queue"))
    )
    return _run(writer, available_now, interval)


QUEUE_COLUMNS = [
    "transaction_id", "seller_id", "seller_name", "tier", "month", "gmv", "net_payout",
    "discrepancy_amount", "discrepancy_type", "abs_impact",
]


def discrepancy_queue_result(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.parquet(os.path.join(root, "queue")).select(*QUEUE_COLUMNS)
    except AnalysisException:
        return spark.createDataFrame([], review_queue_rows(spark.createDataFrame([], LEDGER), spark.createDataFrame([], SELLERS)).schema)


# --- ledger build ----------------------------------------------------------------


def _upsert_batches(spark: SparkSession, root: str, sellers: DataFrame):
    def sink(batch: DataFrame, epoch_id: int) -> None:
        # A stream with new progress numbers its micro-batches from 0 again: name them
        # by the stream as well, whose id is on the last line of its progress metadata.
        metadata = spark.read.text(os.path.join(_checkpoint(root, "ledger_build"), "metadata")).collect()
        step = f"epoch-{json.loads(metadata[-1]['value'])['id']}-{epoch_id}"
        if any(r["step"] == step and r["phase"] == "applied" for r in read_progress(spark, root)):
            return
        apply_step(spark, root, batch, sellers, step)

    return sink


def start_ledger_build(
    feed_stream: DataFrame, sellers: DataFrame, root: str, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Post feed deliveries as they arrive: each micro-batch is upserted into the
    ledger table under ``root`` (latest delivery per sale wins, however late it
    arrives) and its invalid deliveries are quarantined."""
    writer = (
        feed_stream.writeStream.foreachBatch(_upsert_batches(feed_stream.sparkSession, root, sellers))
        .option("checkpointLocation", _checkpoint(root, "ledger_build"))
    )
    return _run(writer, available_now, interval)


def ledger_build_result(spark: SparkSession, root: str) -> DataFrame:
    return read_ledger(spark, root)


# --- seller alerts ---------------------------------------------------------------


def _enter_changes(ledger: DataFrame, sellers: DataFrame, root: str):
    """foreachBatch sink for the alert log: stores the micro-batch's versions of sales, then
    what they change in the sellers' figures. Earlier versions of these sales come from the
    ledger and from the micro-batches before; both are read for a few columns, without a
    shuffle while the sales are few. A replayed micro-batch overwrites its own folders."""
    versions, changes = os.path.join(root, "versions"), os.path.join(root, "changes")

    def sink(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        posted = post_deliveries(batch.where(is_valid_delivery()), sellers).select(*VERSION_COLUMNS).distinct()
        new = spark.read.schema(VERSION).parquet(save_table(posted, os.path.join(versions, f"epoch={epoch_id}")))
        ids = broadcast_if_small(new.select("transaction_id").distinct())
        earlier = spark.read.schema(f"{VERSION}, epoch long").parquet(versions).where(F.col("epoch") < epoch_id).drop("epoch")
        known = ledger_versions(ledger.join(ids, "transaction_id", "left_semi")).unionByName(earlier.join(ids, "transaction_id", "left_semi"))
        save_table(entries_of(new, known), os.path.join(changes, f"epoch={epoch_id}"))

    return sink


def start_seller_alerts(
    feed_stream: DataFrame, ledger: DataFrame, sellers: DataFrame, root: str, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Keep what each day changed in the sellers' figures current as deliveries stream in.

    ``ledger`` is the ledger posted before the first delivery; a restart needs the same one.
    """
    spark = feed_stream.sparkSession
    _only_own_output(spark, root, "seller_alerts", "versions")
    if not path_exists(spark, _checkpoint(root, "seller_alerts")):
        save_table(first_entries(ledger), os.path.join(root, "changes", "epoch=-1"))
    writer = (
        feed_stream.writeStream.foreachBatch(_enter_changes(ledger, sellers, root))
        .option("checkpointLocation", _checkpoint(root, "seller_alerts"))
    )
    return _run(writer, available_now, interval)


def seller_alerts_result(spark: SparkSession, root: str, sellers: DataFrame) -> DataFrame:
    """When each seller's alerts opened and closed, from the deliveries read so far."""
    return alert_log(spark.read.parquet(os.path.join(root, "changes")), sellers)
