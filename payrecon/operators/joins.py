"""Joins with the seller register.

The register can be as large as a hundredth of the ledger, so it is never broadcast
by hint: Catalyst broadcasts it only when its measured size is under
``spark.sql.autoBroadcastJoinThreshold``, and adaptive execution splits the
partition of a hot seller otherwise. Row-level ledger work is filtered or
aggregated per seller before it meets the register.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Largest key set broadcast after counting it: two million short ids stay well
# under a hundred megabytes on every executor. A session can change it with the
# setting named below (0 turns counted broadcasts off).
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_ROWS_SETTING = "spark.payrecon.broadcastMaxRows"


def attach_sellers(df: DataFrame, sellers: DataFrame, columns: list[str], how: str = "inner") -> DataFrame:
    """Join ``df`` to the named seller attributes on exactly equal ``seller_id``.

    For a left join, rows without a seller_id cannot match. Instead of all hashing
    to one shuffle partition, where a large share of such rows would stall one
    task, each gets its own join key that no seller id can equal (a NUL character
    followed by a hash of the row), which spreads them over the partitions.
    """
    attrs = sellers.select("seller_id", *columns)
    if how != "left":
        return df.join(attrs, on="seller_id", how=how)
    spread = F.concat(F.lit("\u0000"), F.xxhash64(*[F.col(c) for c in df.columns]).cast("string"))
    keyed = df.withColumn("_join_key", F.coalesce(F.col("seller_id"), spread))
    lookup = attrs.withColumnRenamed("seller_id", "_join_key")
    return keyed.join(lookup, on="_join_key", how="left").drop("_join_key")


def fits_broadcast(keys: DataFrame, max_rows: int | None = None) -> bool:
    """Whether a key set has at most ``max_rows`` rows (default: the session setting
    ``spark.payrecon.broadcastMaxRows``, else ``BROADCAST_MAX_ROWS``)."""
    if max_rows is None:
        max_rows = int(keys.sparkSession.conf.get(BROADCAST_MAX_ROWS_SETTING, str(BROADCAST_MAX_ROWS)))
    return max_rows > 0 and keys.count() <= max_rows


def broadcast_if_small(keys: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Broadcast a key set only if :func:`fits_broadcast` says so.

    The set is counted first; a small one is returned with a broadcast hint, a
    larger one as is, to be joined by shuffling both sides. Key sets passed here
    are derived deterministically from stored tables, so counting them and then
    building the broadcast see the same rows. This is the one place an operator
    runs a job before its result is asked for.
    """
    return F.broadcast(keys) if fits_broadcast(keys, max_rows) else keys
