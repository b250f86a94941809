"""Spark session settings the library is tuned for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job of the library relies on or benefits from.
RECOMMENDED_CONF = {
    # Adaptive execution: coalesce small shuffle partitions, split skewed ones (a
    # single seller can hold a large share of all postings), and switch a join to
    # broadcast once the runtime size of one side is known to be small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Coalesce shuffle partitions to the advisory size rather than to the cluster's
    # parallelism, so a large shuffle.partitions setting never yields tiny tasks.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    # Static broadcast only below a measured size; larger seller registers shuffle.
    # Scan sizes are estimated from Parquet file sizes, which understate the
    # decompressed rows; the factor makes the estimate conservative.
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.sources.fileCompressionFactor": "4.0",
    # Month partitions of a ledger table are rewritten one by one, never all at once.
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state (per month and seller partial totals) can outgrow memory;
    # RocksDB keeps it on local disk with incremental changelog checkpoints.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "payrecon", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
