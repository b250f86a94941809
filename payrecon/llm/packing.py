"""Packing tokenised documents into as few training sequences as possible.

Whether two pieces of text fit into one sequence depends on their lengths alone, and there
are at most ``capacity`` lengths. So the plan is made from the count of pieces per length:
small input for any corpus, and every step of it fixes many equal sequences at once.

1. Dominance reduction after Martello and Toth. For a piece of length j, a small set of
   partners can be provably at least as good as any other filling of its sequence: a
   partner that fills the rest exactly; the longest one that fits if no two fit together;
   a pair if no three fit and no other pair has a longer member in either place. Such
   sequences are fixed for good, and the instance shrinks.
2. Best fit, longest first, packs what remains.

The plan is a list of runs ("pieces 40 to 90 of length 700 go to sequences 12 and on, at
offset 1348"). Each piece has a number among those of its length and looks up its run.
"""

from __future__ import annotations

import string
import zlib
from bisect import bisect_right
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrecon.llm.shared import Memo, merge_word, saved, tokenizer


class Run(NamedTuple):
    """Pieces ``first`` and on of one ``length`` fill sequences ``sequence`` and on, ``each`` per sequence from ``offset``."""

    length: int
    first: int
    sequence: int
    each: int
    offset: int


class _Plan:
    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity, self.left = capacity, {n: c for n, c in counts.items() if c > 0}
        self.used = dict.fromkeys(self.left, 0)
        self.runs: list[Run] = []
        self.sequences = 0

    def place(self, length: int, sequence: int, bins: int, each: int, offset: int) -> None:
        self.runs.append(Run(length, self.used[length], sequence, each, offset))
        self.used[length] += bins * each
        self.left[length] -= bins * each
        if not self.left[length]:
            del self.left[length]

    def fix(self, lengths: list[int]) -> None:
        """Closes as many sequences of just these lengths as there are pieces for."""
        bins = min(self.left[n] // lengths.count(n) for n in set(lengths))
        offset = 0
        for n in dict.fromkeys(lengths):
            self.place(n, self.sequences, bins, lengths.count(n), offset)
            offset += n * lengths.count(n)
        self.sequences += bins

    def dominant(self, j: int) -> list[int] | None:
        """Lengths that, with a piece of length j, fill a sequence at least as well as any others could."""
        rest = self.capacity - j
        others = sorted(n for n in self.left if n <= rest and (n != j or self.left[j] > 1))
        if not others:
            return [j]
        free = lambda n: self.left[n] - (n == j)
        smallest = [n for n in others[:3] for _ in range(min(3, free(n)))][:3]
        longest = others[-1]
        if longest == rest or len(smallest) < 2 or sum(smallest[:2]) > rest:
            return [j, longest]
        if len(smallest) == 3 and sum(smallest) <= rest:
            return None
        # At most two more pieces fit: compare the pairs.
        def partner(a: int) -> int:
            return next((b for b in others[bisect_right(others, rest - a) - 1 :: -1] if b != a or free(a) > 1), 0) if others[0] <= rest - a else 0

        if longest >= max(a + partner(a) if partner(a) else 0 for a in others):
            return [j, longest]
        second = partner(longest)
        longer = [n for n in others if n > second]
        least = [n for n in longer[:2] for _ in range(min(2, free(n)))][:2]
        return [j, longest, second] if second and (len(least) < 2 or sum(least) > rest) else None

    def reduce(self) -> None:
        before = None
        while before != self.used:
            before = dict(self.used)
            for j in sorted(self.left, reverse=True):
                while j in self.left and (found := self.dominant(j)):
                    self.fix(found)

    def best_fit(self) -> None:
        room: dict[int, list[tuple[int, int]]] = {}  # free length: runs of (first sequence, how many)
        for n in sorted(self.left, reverse=True):
            while n in self.left:
                free = min((r for r in room if r >= n), default=self.capacity)
                each = min(free // n, self.left[n])
                bins = self.left[n] // each
                if free in room:
                    start, there = room[free].pop()
                    bins = min(bins, there)
                    if there > bins:
                        room[free].append((start + bins, there - bins))
                    if not room[free]:
                        del room[free]
                else:
                    start, self.sequences = self.sequences, self.sequences + bins
                self.place(n, start, bins, each, self.capacity - free)
                if free > each * n:
                    room.setdefault(free - each * n, []).append((start, bins))


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Run]:
    """Where the pieces of each length go; ``counts`` has the number of pieces per length."""
    plan = _Plan(counts, capacity)
    plan.reduce()
    plan.best_fit()
    return sorted(plan.runs)


@lru_cache(maxsize=2)
def _word_ids(path: str) -> Memo:
    """The token ids, as little-endian bytes, of texts without white space."""
    tok = tokenizer(path)
    merge, normal = merge_word(tok), tok.normalizer.normalize_str

    def ids(memo: Memo, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        letters = text.rstrip(string.punctuation)
        if letters.isalpha() and (plain := normal(letters)).isalpha():  # what follows the letters stands alone
            if plain != text:
                return memo[plain.encode()] + (memo[text[len(letters) :].encode()] if letters != text else b"")
            return b"".join([t.id.to_bytes(4, "little") for t in merge(plain)])
        return np.array(tok.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    return Memo(ids)


def tokenize_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int, id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = False) -> DataFrame:
    """The token pieces of every text, each at most ``capacity`` long.

    The tokenizer must ignore white space but for ending words, and lower-case. ``end_id``
    closes each document. Only documents longer than ``capacity`` are cut. A null text is
    empty: one piece that holds ``end_id`` alone. Columns: the id, ``piece``, ``start``,
    ``length``, ``ids_crc32``, with ``keep_ids`` the little-endian ``ids``, and where the
    piece was made: its task ``part`` and its number ``nth`` among those of its length there.
    """
    id_type = docs.select(id_col).schema[0]
    fields = "piece int, start long, length long, ids_crc32 long, ids binary, part int, nth long"
    end = int(end_id).to_bytes(4, "little")

    def pieces(batches):
        words, part, made = _word_ids(tokenizer_path), TaskContext.get().partitionId(), {}
        for batch in batches:
            rows = []
            for at, text in enumerate(batch.column(1)):
                ids = b"".join(map(words.__getitem__, (text.as_py() or b"").split())) + end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[start : start + 4 * capacity]
                    n = len(own) // 4
                    made[n] = made.get(n, -1) + 1
                    rows.append((at, piece, start // 4, n, zlib.crc32(own), own if keep_ids else None, part, made[n]))
            columns = list(zip(*rows, strict=True)) or [[]] * 8
            types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(columns[0], pa.int32())), *map(pa.array, columns[1:], types)],
                [id_type.name, *(f.split()[0] for f in fields.split(", "))],
            )

    made = docs.select(id_col, F.col(text_col).cast("binary")).mapInArrow(pieces, f"`{id_type.name}` {id_type.dataType.simpleString()}, {fields}")
    return made if keep_ids else made.drop("ids")


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to the pieces that :func:`tokenize_pieces` made.

    Sequences are filled from offset 0 without gaps and hold at most ``capacity`` tokens.
    ``pieces`` must be stored (see :func:`payrecon.llm.shared.saved`), as it is read twice.
    """
    made = pieces.groupBy("part", "length").count()
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = made.select("part", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    counts = {r["length"]: r["n"] for r in made.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    runs = np.array(plan_sequences(counts, capacity), np.int64).reshape(-1, 5)

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        n, nth = lengths.to_numpy(zero_copy_only=False).astype(np.int64), numbers.to_numpy(zero_copy_only=False).astype(np.int64)
        at = np.searchsorted((runs[:, 0] << 44) + runs[:, 1], (n << 44) + nth, side="right") - 1
        _, first, sequence, each, offset = runs[at].T
        return pa.StructArray.from_arrays(
            [pa.array(sequence + (nth - first) // each), pa.array(offset + (nth - first) % each * n)], ["sequence_id", "offset"]
        )

    placed = pieces.join(before, ["part", "length"]).withColumn("place", place("length", F.col("nth") + F.col("before")))
    return placed.select(*[c for c in pieces.columns if c not in ("part", "nth")], "place.*")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = False) -> DataFrame:
    """Tokenises all documents and packs them: one row per piece (see the two steps above)."""
    return pack(saved(tokenize_pieces(docs, tokenizer_path, capacity, end_id, id_col, text_col, keep_ids), "pieces"), capacity)
