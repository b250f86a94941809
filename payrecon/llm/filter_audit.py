"""What each quality filter removes, in every order in which the filters can be applied.

With five filters there are 32 sets of filters that a document can be put through. A document
becomes one 32-bit word: each bit says whether it survives one of these sets. How many
documents survive each set is the number of words with that bit, for all sets at once: a
positional popcount. Words are added like digits, three at a time, to a sum and a carry, so
that only a few of them are left to be counted bit by bit.

From the survivors of each set, by part of the corpus and by label, follow the figures of all
orders, without reading a document again. Copies of a text have the same word, all but the
first, and are counted together before they are shuffled.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrecon.llm.shared import saved
from payrecon.llm.url_filter import UPPER

# A document fails a filter if the condition over its measures holds.
FILTERS = {
    "A": "words < 200",
    "B": "100 * distinct_words < 50 * words",
    "C": "100 * capitals > 2 * characters",
    "D": "has_symbol",
}
REPEATED = "E"  # fails if a smaller id has the same text


def measured(text: Column | str) -> Column:
    """The measures of a text that filters can use, as a struct; null counts as empty."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    words = F.array_remove(F.split(F.translate(text, "\t\n\x0b\f\r", "     "), " "), "")
    return F.struct(
        F.size(words).alias("words"), F.size(F.array_distinct(words)).alias("distinct_words"), F.length(text).alias("characters"),
        (F.length(text) - F.length(F.translate(text, UPPER, ""))).alias("capitals"), text.rlike(r"[#$%&*|]").alias("has_symbol"),
    )


def positional_popcount(words: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """For each of 32 bits, how many of the words have it; a word counts as often as it has ``copies``."""
    totals, carried, level = np.zeros(32, np.int64), np.zeros(0, np.uint32), 0
    while len(carried) or (copies >> level).any():
        own, carries = np.concatenate([carried, words[(copies >> level) & 1 == 1]]), [np.zeros(0, np.uint32)]
        while len(own) > 2:
            a, b, c = own[: len(own) // 3 * 3].reshape(3, -1)
            carries.append((a & b) | (c & (a ^ b)))
            own = np.concatenate([a ^ b ^ c, own[len(own) // 3 * 3 :]])
        totals += ((own[:, None] >> np.arange(32, dtype=np.uint32)) & 1).sum(0, dtype=np.int64) << level
        carried, level = np.concatenate(carries), level + 1
    return totals


def _survivors(filters: int):
    sets = np.arange(1 << filters)
    word = np.array([((sets & failed == 0).astype(np.int64) << sets).sum() for failed in sets]).astype(np.uint32)

    def count(batches):
        """For each part and label of a batch, the documents that survive each set of filters."""
        for batch in batches:
            part, label, failed, n = (c.dictionary_encode() if k == 0 else c.to_numpy(zero_copy_only=False) for k, c in enumerate(batch.columns))
            groups, at = np.unique(part.indices.to_numpy() * 4 + label, return_inverse=True)
            order = np.argsort(at, kind="stable")
            cuts = np.searchsorted(at[order], np.arange(len(groups) + 1))
            found = [positional_popcount(word[failed[own]], n[own]) for own in (order[a:b] for a, b in zip(cuts, cuts[1:], strict=False))]
            yield pa.RecordBatch.from_arrays([part.dictionary.take(pa.array(groups // 4)), pa.array(groups % 4, pa.int32()), pa.array(found, pa.list_(pa.int64()))], ["part", "label", "survivors"])

    return count


def _without_later_copies(rows: DataFrame, bit: int) -> DataFrame:
    """Counts rows by part, labels and failed filters; all but the first of equal texts fail ``bit`` too."""
    own = ["part", "label", "failed"]
    equal = rows.groupBy("text", *own).agg(F.min("id").alias("least"), F.count("*").alias("n"))
    # Here a text has one row for each part and label at most, however many copies there are.
    first = F.min("least").over(Window.partitionBy("text"))
    equal = equal.withColumn("stay", F.when(first.isNull(), F.col("n")).otherwise(F.col("least").eqNullSafe(first).cast("long")))
    both = F.array(F.struct("failed", F.col("stay").alias("n")), F.struct(F.col("failed").bitwiseOR(F.lit(bit)).alias("failed"), (F.col("n") - F.col("stay")).alias("n")))
    return equal.select("part", "label", F.inline(both)).where("n > 0")


def audit_filters(
    docs: DataFrame, labels: DataFrame, filters: dict[str, str] = FILTERS, repeated: str = REPEATED,
    id_col: str = "doc_id", text_col: str = "text", part_col: str = "source", good: str = "quality = 1", toxic: str = "toxic = 1",
) -> DataFrame:
    """One row per part, order of the filters and step: what the step keeps and removes.

    ``filters`` has up to four letters with conditions over :func:`measured`; ``repeated`` is one more
    for texts that a smaller id has too. ``labels`` has an id for each labelled document; of labels
    that repeat an id, any counts. Columns: ``part`` (a null one is empty), ``filter_order``, ``step``
    (from 1), ``kept``, ``removed``, ``redundant`` (failing the step's filter, but removed before),
    ``unique_fails`` (failing no other filter), ``good_lost``, ``toxic_lost`` (removed here, by label),
    ``shapley`` (removed by the filter, summed over all orders). Of rows that repeat an id one counts
    as the first. A row without an id is a copy if a row with an id has its text.
    """
    names = "".join(filters) + repeated
    assert len(set(names)) == len(names) <= 5
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(part_col, F.lit("")).alias("part"), F.sha2(F.coalesce(text_col, F.lit("")), 256).alias("text"), measured(text_col).alias("m"))
    failed = sum((F.expr(f"int({condition})") * (1 << k) for k, condition in enumerate(filters.values())), F.lit(0))
    rows = rows.select("id", "part", F.unhex("text").alias("text"), "m.*").select("id", "part", "text", failed.alias("failed"))
    marks = [F.coalesce(F.max(F.expr(f"int({condition})")), F.lit(0)) for condition in (good, toxic)]
    labelled = labels.groupBy(F.col(id_col).alias("id")).agg((marks[0] + 2 * marks[1]).alias("label"))
    counts = _without_later_copies(rows.join(labelled, "id", "left").fillna(0, "label"), 1 << len(filters))
    counts = counts.mapInArrow(_survivors(len(names)), "part string, label int, survivors array<long>")

    # survivors: for each set of filters, written as its letters in order, all documents and those by label.
    sets = ["".join(sorted(c for k, c in enumerate(names) if s >> k & 1)) for s in range(1 << len(names))]
    counts = counts.select("part", "label", F.posexplode("survivors").alias("set", "n")).where(F.col("set") < len(sets))
    sums = [F.sum("n").alias("all"), *(F.sum(F.when(F.col("label").bitwiseAND(F.lit(bit)) > 0, F.col("n")).otherwise(0)).alias(c) for bit, c in ((1, "good"), (2, "toxic")))]
    counts = counts.groupBy("part", F.get(F.lit(sets), F.col("set")).alias("set")).agg(*sums)
    parts = saved(counts.groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("set", F.struct("all", "good", "toxic")))).alias("survivors")), "filter-survivors")

    steps = parts.select("*", F.explode(F.lit(["".join(p) for p in permutations(sorted(names))])).alias("filter_order"))
    steps = steps.select("*", F.explode(F.lit(list(range(1, len(names) + 1)))).alias("step")).withColumn("filter", F.expr("substring(filter_order, step, 1)"))
    in_order = "survivors[array_join(array_sort(split({}, '')), '')]"
    steps = steps.select(
        "part", "filter_order", "step", "filter", F.expr(in_order.format("substring(filter_order, 1, step)")).alias("now"),
        F.expr(in_order.format("substring(filter_order, 1, step - 1)")).alias("before"), F.expr("survivors[''].all - survivors[filter].all").alias("failing"),
        F.expr(in_order.format("replace(filter_order, filter, '')") + ".all - " + in_order.format("filter_order") + ".all").alias("unique_fails"),
    )
    lost = {c: F.col(f"before.{c}") - F.col(f"now.{c}") for c in ("all", "good", "toxic")}
    return steps.select(
        "part", "filter_order", "step", F.col("now.all").alias("kept"), lost["all"].alias("removed"), (F.col("failing") - lost["all"]).alias("redundant"),
        "unique_fails", lost["good"].alias("good_lost"), lost["toxic"].alias("toxic_lost"), F.sum(lost["all"]).over(Window.partitionBy("part", "filter")).alias("shapley"),
    )
