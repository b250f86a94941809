"""Which texts share at least 80 % of their five-word shingles, directly or through others.

1. Texts with equal shingle sets are one node of the graph; only its first is compared.
2. Texts that may link are brought together. Of each set, the shingles with the smallest
   hashes are looked at. Two sets that are 80 % equal share many of these, so they also share
   one of each other's rarest (the prefix filter). Small sets are looked at whole. Of larger
   ones ``POOL`` shingles are, of which a linked pair shares at least ``SHARED`` but for a
   chance below 1 in 10^11, as small as that of two shingles with one hash. Counting how
   often each occurs keeps passages that many texts share from bringing these together.
3. Texts that share such a shingle meet in the group of the smallest id among them. Groups
   are cut into blocks of bounded size, and a block is searched with a signature tree.
   Nodes hold the combined bitmaps of their sets and the range of their sizes. A pair of
   nodes is left as soon as no set of one can share enough with a set of the other, or if
   all of them are connected already. The pairs that remain are compared exactly.
4. In a group of several blocks, texts that are still apart from its first text are then
   compared with the other blocks. A large family of near copies is connected by then, so
   this is little work, and no pair is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrecon.llm.components import smallest_reachable
from payrecon.llm.shared import saved
from payrecon.llm.words import WHITE_SPACE, hash_words, mix, text_slices

WORDS = 5
PERCENT = 80
POOL = 64
SHARED = 24
BLOCK_TEXTS = 1000
BLOCK_SHINGLES = 2_000_000


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    Words are separated by ASCII white space, and A to Z count as lower case. A text of fewer
    than five words has all of them as its one shingle; one without words has none.
    """
    for _, data, offsets in text_slices(texts):
        words, starts = hash_words(data, offsets, WHITE_SPACE)
        rows = np.zeros(len(words), np.uint64)
        for k in range(WORDS):
            rows[: len(words) - k] = mix(rows[: len(words) - k] + words[k:])
        for a, b in zip(starts, starts[1:], strict=False):
            if b - a >= WORDS:
                yield np.unique(rows[a : b - WORDS + 1].view(np.int64))
            elif b > a:
                few = np.uint64([b - a])
                for word in words[a:b]:
                    few = mix(few + word)
                yield few.view(np.int64)
            else:
                yield np.zeros(0, np.int64)


def _describe(batches):
    """Of each text: its set's size, two numbers that stand for the whole set, and its pool."""
    for batch in batches:
        n, keys, pools = [], ([], []), []
        for own in shingle_sets(batch.column(1)):
            n.append(len(own))
            for key, seed in zip(keys, (1, 2), strict=True):
                key.append(int(mix(own.view(np.uint64) + np.uint64(seed)).sum(dtype=np.uint64).view(np.int64)))
            pools.append(own[:POOL])
        ends = np.cumsum([0, *map(len, pools)])
        pool = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(pools) if pools else [], pa.int64()))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), *(pa.array(k, pa.int64()) for k in keys), pool], ["id", "n", "key_a", "key_b", "pool"])


class _Tree:
    """A binary tree over sets; its nodes bound what any of their sets can share with others."""

    def __init__(self, sets: list[np.ndarray], component: list[int]):
        self.sets, self.parent = sets, component
        self.bits = 1 << max(8, (4 * max(map(len, sets)) - 1).bit_length())
        # Neighbours in this order often share their smallest hashes, so their bitmaps overlap.
        self.order = sorted(range(len(sets)), key=lambda i: (*sets[i][:2].tolist(), len(sets[i])))
        self.links: list[tuple[int, int]] = []

    def find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def build(self, begin: int, end: int) -> tuple:
        """(bitmap, smallest size, largest size, most shingles without a bit of their own, component if one, members or children)"""
        if end - begin == 1:
            i = self.order[begin]
            bitmap = np.zeros(self.bits, bool)
            bitmap[self.sets[i] & (self.bits - 1)] = True
            n = len(self.sets[i])
            return int.from_bytes(np.packbits(bitmap).tobytes(), "big"), n, n, n - int(bitmap.sum()), self.find(i), i
        middle = (begin + end) // 2
        a, b = self.build(begin, middle), self.build(middle, end)
        return a[0] | b[0], min(a[1], b[1]), max(a[2], b[2]), max(a[3], b[3]), a[4] if a[4] == b[4] else None, (a, b)

    def visit(self, a: tuple, b: tuple) -> None:
        if a[4] is not None and a[4] == b[4] or 100 * a[2] < PERCENT * b[1] or 100 * b[2] < PERCENT * a[1]:
            return
        most = (a[0] & b[0]).bit_count() + min(a[3], b[3])
        if a is not b and (100 + PERCENT) * most < PERCENT * (a[1] + b[1]):
            return
        inner_a, inner_b = isinstance(a[5], tuple), isinstance(b[5], tuple)
        if a is b:
            if inner_a:
                left, right = a[5]
                self.visit(left, left)
                self.visit(right, right)
                self.visit(left, right)
        elif inner_a and (not inner_b or a[2] - a[1] >= b[2] - b[1]):
            for child in a[5]:
                self.visit(child, b)
        elif inner_b:
            for child in b[5]:
                self.visit(a, child)
        else:
            self.compare(a[5], b[5])

    def compare(self, i: int, j: int) -> None:
        if self.find(i) == self.find(j):
            return
        x, y = self.sets[i], self.sets[j]
        both = len(np.intersect1d(x, y, assume_unique=True))
        if 100 * both >= PERCENT * (len(x) + len(y) - both):
            self.parent[self.find(j)] = self.find(i)
            self.links.append((i, j))


def find_links(sets: list[np.ndarray], component: list[int]) -> list[tuple[int, int]]:
    """Links that, with those known already, connect all sets that links connect.

    ``component`` has for each set the position of one that it is connected with, or its own.
    """
    tree = _Tree(sets, component)
    for i in range(1, len(sets)):  # the group's first text first: it often connects all others
        n, m = sorted((len(sets[0]), len(sets[i])))
        if 100 * n >= PERCENT * m:
            tree.compare(0, i)
    if len({tree.find(i) for i in range(len(sets))}) > 1:
        root = tree.build(0, len(sets))
        tree.visit(root, root)
    return tree.links


def _search_blocks(blocks: DataFrame) -> DataFrame:
    """Links within each block of (group, block, id, component, text)."""
    kind = blocks.schema["id"].dataType.simpleString()

    def search(batches):
        key, ids, components, sets = None, [], [], []

        def found() -> pa.RecordBatch:
            first: dict = {}
            start = [first.setdefault(c if c is not None else ("own", i), i) for i, c in enumerate(components)]
            links = find_links(sets, start) if len(sets) > 1 else []
            own = pa.concat_arrays(ids) if ids else None
            return pa.RecordBatch.from_arrays([own.take(pa.array([p[k] for p in links], pa.int64())) for k in (0, 1)], ["a", "b"])

        for batch in batches:
            groups = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
            for row, (own, component, shingles) in enumerate(zip(groups, batch.column(3).to_pylist(), shingle_sets(batch.column(4)), strict=True)):
                if own != key and ids:
                    yield found()
                    ids, components, sets = [], [], []
                key = own
                ids.append(batch.column(2).slice(row, 1))
                components.append(str(component) if component is not None else None)
                sets.append(shingles)
        if ids:
            yield found()

    rows = blocks.repartition("group", "block").sortWithinPartitions("group", "block", "id")
    return rows.select("group", "block", "id", "component", "text").mapInArrow(search, f"a {kind}, b {kind}")


def _meetings(sets: DataFrame) -> DataFrame:
    """(group, id, n): texts that may link are members of one group at least."""
    tokens = sets.select("id", "n", F.size("pool").alias("pool"), F.explode("pool").alias("token"))
    shared = tokens.groupBy("token").agg(F.count("*").alias("texts")).where("texts > 1")
    own = tokens.join(shared, "token").groupBy("id", "n", "pool").agg(F.sort_array(F.collect_list(F.struct("texts", "token"))).alias("tokens"))
    # Of a small set every partner is looked at whole, so that it must share 80 % of it.
    least = F.when(F.col("n") <= POOL * PERCENT // 100, F.ceil(F.col("n") * PERCENT / 100)).otherwise(SHARED)
    prefix = F.col("pool") - least + 1 - (F.col("pool") - F.size("tokens"))  # shingles of one text alone are the rarest
    chosen = own.select("id", "n", F.explode(F.slice("tokens", 1, F.greatest(prefix, F.lit(0)).cast("int"))).alias("chosen"))
    chosen = saved(chosen.select("id", "n", "chosen.token"), "rare-shingles")
    first = chosen.groupBy("token").agg(F.min("id").alias("group"), F.count("*").alias("texts")).where("texts > 1").drop("texts")
    return chosen.join(first, "token").select("group", "id", "n").distinct()


def connected_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id that links reach from the text, its own included. Texts
    without words link with nothing. Rows with a null id are not compared; they take the
    component of equal texts, or null. Rows that repeat an id must repeat its text.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    sets = saved(docs.mapInArrow(_describe, f"id {kind}, n long, key_a long, key_b long, pool array<long>"), "shingle-sets")
    same = ["n", "key_a", "key_b"]
    firsts = saved(sets.where("n > 0 and id is not null").groupBy(*same).agg(F.min(F.struct("id", "pool")).alias("first")).select(*same, "first.*"), "distinct-sets")

    members = saved(_meetings(firsts), "groups")
    sizes = members.groupBy("group").agg(F.greatest(F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    members = members.join(sizes, "group").withColumn("block", F.expr("pmod(xxhash64(id), blocks)"))
    # A group's first text is in each of its blocks, and connects them.
    first = F.when(F.col("id") == F.col("group"), F.expr("sequence(0L, blocks - 1L)")).otherwise(F.array("block"))
    blocks = saved(members.withColumn("block", F.explode(first)), "blocks")
    # Texts are shuffled to their groups at every size, so that a small run foretells a large one. A merge join can spill.
    own = blocks.select("group", "block", "id").hint("merge")
    links = saved(_search_blocks(docs.join(own, "id").withColumn("component", F.lit(None).cast(kind))), "text-links")
    roots = smallest_reachable(links)

    component = F.coalesce("root", "id")
    large = blocks.where("blocks > 1").select("group", "id", "n").distinct().join(roots.select(F.col("a").alias("id"), F.col("b").alias("root")), "id", "left").withColumn("component", component)
    of_first = large.where(F.col("group") == F.col("id")).select("group", F.col("component").alias("main"))
    large = saved(large.join(of_first, "group").withColumn("apart", F.col("component") != F.col("main")), "large-groups")
    if not large.where("apart").isEmpty():
        parts = large.groupBy("group", "apart").agg(F.greatest(F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("parts"))
        rows = large.join(parts, ["group", "apart"]).withColumn("part", F.struct("apart", F.expr("pmod(xxhash64(id), parts)").alias("number")))
        cut = rows.select("group", "part").distinct()
        pairs = cut.where("part.apart").select("group", F.col("part").alias("one")).join(cut.select("group", F.col("part").alias("other")), "group")
        pairs = pairs.where("not other.apart or one.number <= other.number").select("group", F.struct("one", "other").alias("block"))
        rows = pairs.withColumn("part", F.explode(F.array_distinct(F.array("block.one", "block.other")))).join(rows, ["group", "part"])
        more = _search_blocks(docs.join(rows.select("group", "block", "id", "component"), "id"))
        roots = smallest_reachable(roots.union(saved(more, "text-links")))

    firsts = firsts.select(*same, F.col("id").alias("first")).join(roots.select(F.col("a").alias("first"), "b"), "first", "left")
    found = sets.join(firsts, same, "left")
    return found.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("b", "first", "id").alias("component_id"))
