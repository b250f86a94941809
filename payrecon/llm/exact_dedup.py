"""Exact deduplication by naming blocks, after Karp, Miller and Rosenberg.

Each text is cut into blocks of fixed size. The distinct blocks of the corpus are sorted
and numbered, so that a block's name is an integer; then each pair of adjacent names gets a
name in the same way, and again, until one name is left of each text. Two texts have the
same last name exactly if they are equal: no name stands for two things.

Blocks travel with 96 bits of fingerprint. While the distinct blocks are counted, it is
checked that no two of them share a fingerprint, and joins then go by it instead of by the
text. Should two ever share one, the blocks are named by their text.

Only built-in functions are used, names are spread over all tasks, and no step gathers the
copies of a text: they are counted with partial sums and find their name in a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrecon.llm.shared import saved

BLOCK_CHARS = 4096
NONE = -1  # stands beside the last name of an odd number


def one_space(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; null as empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def fingerprint(block: Column) -> Column:
    return F.struct(F.xxhash64(block).alias("a"), F.hash(block).alias("b"))


def _numbered(distinct: DataFrame, keys: list[str]) -> DataFrame:
    """Sorted names for distinct rows. A row's partition follows from its keys, so a lost task makes the same names again."""
    return distinct.sortWithinPartitions(*keys).withColumn("name", F.monotonically_increasing_id())


def _block_names(blocks: DataFrame, key) -> tuple[DataFrame, Column]:
    """Names of the distinct blocks, and the key that stands for a block there."""
    block = F.col("block")
    by_key = blocks.select(key(block).alias("key"), "block").distinct().groupBy("key").agg(F.count("*").alias("texts"))
    names = saved(_numbered(by_key, ["key"]), "block-names")
    if names.where("texts > 1").isEmpty():
        return names.select("key", "name"), key
    return saved(_numbered(blocks.select(block.alias("key")).distinct(), ["key"]), "block-names"), lambda text: text


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_chars: int = BLOCK_CHARS, key=fingerprint) -> DataFrame:
    """One row per row of ``docs``: which row of its group of equal texts stays.

    Texts are equal if they are identical after :func:`one_space`; null is empty text. Of a
    group, the row with the smallest id stays (``keep_id``); a null id comes last, and of
    rows that repeat an id exactly one stays. Columns: the id, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256`` of the normalised text.
    """
    text = one_space(F.col(text_col))
    cut = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    blocks = F.when(F.length(text) > block_chars, cut).otherwise(F.array(text))
    names, key = _block_names(docs.select(F.explode(blocks).alias("block")), key)

    rows = saved(
        docs.select(
            F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
            F.unhex(F.sha2(text.cast("binary"), 256)).alias("sha"), F.transform(blocks, key).alias("keys"),
        ),
        "text-rows",
    )
    # names: one row per block or pair of a text; left: how many of them the text has.
    level, done = 0, []
    longest = rows.agg(F.max(F.size("keys"))).first()[0] or 0
    parts = rows.select("row", F.size("keys").alias("left"), F.posexplode("keys").alias("at", "key"))
    parts = saved(parts.join(names, "key").drop("key"), "text-names")
    while True:
        done.append(parts.where("left = 1").select("row", F.lit(level).alias("level"), "name"))
        if longest <= 1:
            break
        half = F.col("at") % 2 == 0
        pairs = parts.where("left > 1").groupBy("row", F.shiftright("at", 1).alias("at")).agg(
            F.max(F.ceil(F.col("left") / 2)).cast("int").alias("left"),
            F.max(F.when(half, F.col("name"))).alias("first"),
            F.coalesce(F.max(F.when(~half, F.col("name"))), F.lit(NONE)).alias("second"),
        )
        pairs = saved(pairs, "name-pairs")
        keys = ["first", "second"]
        parts = saved(pairs.join(_numbered(pairs.select(*keys).distinct(), keys), keys).drop(*keys), "text-names")
        level, longest = level + 1, (longest + 1) // 2

    named = done[0]
    for more in done[1:]:
        named = named.unionByName(more)
    named = saved(rows.select("row", "id", "sha").join(named, "row"), "named-texts")
    first = F.min(F.struct(F.col("id").isNull().alias("last"), "id", "row"))
    groups = named.groupBy("level", "name").agg(first.alias("keep"), F.count("*").alias("group_size"))
    return named.join(groups, ["level", "name"]).select(
        F.col("id").alias(id_col), F.col("keep.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), F.lower(F.hex("sha")).alias("text_sha256"),
    )
