"""Shards along a Hilbert curve, so that files can be skipped by several columns at once.

Each dimension is cut into equally full steps; a row's steps are a cell of a grid, and the
Hilbert curve visits all cells, always going to a neighbour. Rows in curve order are cut
into runs of equal length, one per shard: a shard covers a compact region of the grid, so
the minima and maxima of its files exclude it for most filters on any of the dimensions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from payrecon.llm.shared import saved

BITS = 5
LAW = "rows"


def hilbert_index(steps: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of cells given as rows of ``steps``, one column per dimension (Skilling's method)."""
    x = steps.astype(np.int64).T.copy()
    top = 1 << (bits - 1)
    q = top
    while q > 1:
        low = q - 1
        for i in range(len(x)):
            high = (x[i] & q) > 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(high, x[0] ^ low, x[0] ^ swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    q = top
    while q > 1:
        turn = np.where(x[-1] & q, turn ^ (q - 1), turn)
        q >>= 1
    x ^= turn
    index = np.zeros_like(x[0])
    for bit in reversed(range(bits)):
        for row in x:
            index = (index << 1) | ((row >> bit) & 1)
    return index


def _with_number(rows: DataFrame, name: str) -> DataFrame:
    """Replaces a column by numbers in the same order. Strings are ranked by their whole values. Null comes first."""
    if not isinstance(rows.schema[name].dataType, StringType):
        return rows.withColumn(name, F.coalesce(F.col(name).cast("double"), F.lit(float("-inf"))))
    values = rows.select(name).where(F.col(name).isNotNull()).distinct().repartitionByRange(name).sortWithinPartitions(name)
    values = saved(values.withColumn("number", F.monotonically_increasing_id().cast("double")), "text-ranks")
    return rows.join(values, name, "left").withColumn(name, F.coalesce("number", F.lit(-1.0))).drop("number")


def curve_position(rows: DataFrame, dimensions: list[str], bits: int = BITS) -> Column:
    """The Hilbert index of each row. The limits of the steps are quantiles over all rows."""
    share = [k / 2**bits for k in range(1, 2**bits)]
    found = rows.agg(*[F.percentile_approx(d, share, 10_000).alias(f"d{i}") for i, d in enumerate(dimensions)]).first()
    limits = [np.unique(np.array(q or [], float)) for q in found]

    @F.arrow_udf("long")
    def position(values: pa.Array) -> pa.Array:
        cells = [np.searchsorted(at, values.field(i).to_numpy(zero_copy_only=False), side="right") for i, at in enumerate(limits)]
        return pa.array(hilbert_index(np.stack(cells, 1), bits))

    return position(F.struct(*dimensions))


def assign_shards(docs: DataFrame, shards: int, dimensions: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A shard and a place in it for every row; the rows of shards differ by one at most.

    ``size`` (UTF-8 bytes plus one) can be used as a dimension. Columns: the id, ``size``,
    ``text_crc32``, ``law``, ``shard``, ``slot`` (from 0 without gaps), ``grown_shard`` (always
    null: shards move when their number changes) and ``curve``. A null text is empty, and null
    dimensions come first. Rows that are equal in all of this are interchangeable.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.withColumn("size", (F.octet_length(text) + 1).cast("long"))
    names = [f"d{i}" for i in range(len(dimensions))]
    rows = rows.select(F.col(id_col).alias("id"), "size", F.crc32(text).alias("crc"), *[F.col(d).alias(n) for d, n in zip(dimensions, names, strict=True)])
    for name in names:
        rows = _with_number(rows, name)
    rows = saved(rows, "shard-rows")
    placed = rows.select("id", "size", "crc", curve_position(rows, names).alias("curve"))
    order = ["curve", "id", "size", "crc"]
    # A row's number carries its task in the upper bits; tasks hold consecutive ranges.
    placed = saved(placed.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()), "shard-order")
    counts = placed.groupBy(F.shiftright("at", 33).alias("part")).agg(F.count("*").alias("rows"))
    everything = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = counts.select(  # one row per task
        "part", F.sum("rows").over(everything).alias("total"),
        (F.sum("rows").over(Window.orderBy("part")) - F.col("rows")).alias("before"),
    )
    placed = placed.withColumn("part", F.shiftright("at", 33)).join(F.broadcast(before), "part")
    rank = F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1)
    placed = placed.withColumn("rank", rank).withColumn("shard", F.expr(f"cast(rank * {shards} div total as int)"))
    return placed.select(
        F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), F.lit(LAW).alias("law"), "shard",
        F.expr(f"rank - (shard * total + {shards} - 1) div {shards}").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "curve",
    )


def write_shards(docs: DataFrame, path: str, shards: int, dimensions: list[str], id_col: str = "doc_id", text_col: str = "text") -> None:
    """Writes ``docs`` as one folder per shard, each file sorted along the curve. Ids must be unique."""
    placed = assign_shards(docs, shards, dimensions, id_col, text_col).select(id_col, "shard", "slot")
    docs.join(placed, id_col).repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
