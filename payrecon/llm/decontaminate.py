"""Finding benchmark items inside training documents.

The items are a BM25 inverted index; every passage of every document is a query against it. A
passage is twice as long as the longest item and passages overlap by half, so each item that
a document quotes lies wholly in one of them. Scores are divided by the item's score for its
own text: 1 means that every word of the item occurs in the passage.

The index is a table, cut into parts of bounded size. A part's postings are searched by
block-max WAND: sums of the greatest weights of terms, then of blocks of postings, show which
items can't reach the threshold, and these are passed over.

A hit counts if five-word sequences of the item's question and of its answer (its last
sentence) both occur in the passage, 80 % of each at least. So of any fifth of such a
sentence's sequences and one more, a hit has at least one: these are the item's keys, the
rarest ones of question or answer, whichever has rarer keys. A passage is sent to the parts
that have items with a key in it; the others hold no hit. A bit filter of bounded size finds
these passages: when it is full, more of them are joined, but none is missed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from payrecon.llm.shared import saved, unused_name, with_row_key
from payrecon.llm.words import PUNCTUATION, hash_words, mix, text_slices

WORDS = 5
OVERLAP = 0.8
THRESHOLD = 0.7
FILTER_BITS = 1 << 27
PROBES = (0, 18, 36)
BUCKET_BITS = 1 << 15  # of Spark's bitmap functions
BLOCK = 64  # postings
PART_WORDS = 1 << 20
PASSAGES_PER_TASK = 1000
_FIT = ("score", "question_overlap", "answer_overlap")

_LAST_SENTENCE = re.compile(r"[.!?\n]\s+(?=\S[^.!?\n]*[.!?\s]*$)")


def _words(text: str) -> np.ndarray:
    slices = [hash_words(data, offsets, PUNCTUATION)[0] for _, data, offsets in text_slices(pc.utf8_lower(pa.array([text])))]
    return np.concatenate(slices)


def _sequences(words: np.ndarray, n: int) -> np.ndarray:
    out = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for k in range(n):
        out = mix(out + words[k : len(words) - n + 1 + k])
    return out


def _parts(words: np.ndarray, cut: int) -> list[tuple[int, np.ndarray]]:
    """Question and answer, or the one that has words: the length of their sequences, and these."""
    parts = [part for part in (words[:cut], words[cut:]) if len(part)]
    return [(n := min(WORDS, len(part)), np.unique(_sequences(part, n))) for part in parts]


def _read_items(text_col: str) -> Column:
    @F.arrow_udf("struct<words: binary, length: int, cut: int, features: array<bigint>>")
    def read(texts: pa.Array) -> pa.Array:
        """An item's words, where its answer begins, and all words and sequences that are counted."""
        out = []
        for text in texts.to_pylist():
            words, cut = _words(text) if text else np.zeros(0, np.uint64), _LAST_SENTENCE.search(text or "")
            at = len(words) - len(_words(text[cut.end() :])) if cut else 0
            features = np.unique(np.concatenate([words, *(own for _, own in _parts(words, at))]))
            out.append({"words": words.tobytes(), "length": len(words), "cut": at, "features": features.view(np.int64).tolist()})
        return pa.array(out, pa.struct({"words": pa.binary(), "length": pa.int32(), "cut": pa.int32(), "features": pa.list_(pa.int64())}))

    return read(text_col)


def _weigh(items: int, mean_length: float, k1: float = 1.2, b: float = 0.75):
    @F.arrow_udf("struct<terms: binary, weights: binary, size: int, keys: array<bigint>>")
    def weigh(rows: pa.Array) -> pa.Array:
        """An item's words with their BM25 weights, and its keys."""
        out = []
        for r in rows.to_pylist():
            words = np.frombuffer(r["words"], np.uint64)
            count = {c["value"]: c["count"] for c in r["counts"]}
            counts = lambda values: np.array([count[v] for v in values.view(np.int64).tolist()], float)
            terms, tf = np.unique(words, return_counts=True)
            df = counts(terms)
            w = np.log1p((items - df + 0.5) / (df + 0.5)) * tf * (k1 + 1) / (tf + k1 * (1 - b + b * len(words) / mean_length))
            choices = []
            for n, own in _parts(words, r["cut"]):
                often = counts(own)
                rarest = np.argsort(often, kind="stable")[: len(own) - ceil(OVERLAP * len(own) - 1e-9) + 1]
                choices.append((-n, often[rarest].max(), len(rarest), own[rarest].view(np.int64).tolist()))
            size, _, _, keys = min(choices)
            out.append({"terms": terms.tobytes(), "weights": (w / w.sum()).tobytes(), "size": -size, "keys": keys})
        return pa.array(out, pa.struct({"terms": pa.binary(), "weights": pa.binary(), "size": pa.int32(), "keys": pa.list_(pa.int64())}))

    return weigh


def _index(items: DataFrame, id_col: str, text_col: str, part_words: int) -> tuple[DataFrame, int]:
    """A table of the items with their weights and keys, and the length of the longest item."""
    items = items.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull())
    items = items.select(F.monotonically_increasing_id().alias("item"), F.col(id_col).alias("item_id"), _read_items(text_col).alias("read"))
    items = saved(items.select("item", "item_id", "read.*").where("length > 0"), "benchmark-items")
    total = items.agg(F.count("*").alias("items"), F.avg("length").alias("mean"), F.max("length").alias("longest"), F.sum("length").alias("words")).first()
    part = F.pmod(F.xxhash64("item"), F.lit(ceil((total["words"] or 1) / part_words)))
    features = items.select("item", F.explode("features").alias("value"))
    counted = features.join(features.groupBy("value").count(), "value").groupBy("item").agg(F.collect_list(F.struct("value", "count")).alias("counts"))
    weighed = _weigh(total["items"], total["mean"] or 1.0)(F.struct("words", "cut", "counts")).alias("own")
    index = items.join(counted, "item").select("item", "item_id", "words", "cut", weighed).select(part.alias("part"), "item", "item_id", "words", "cut", "own.*")
    return saved(index, "benchmark-index"), total["longest"] or 1


def _filter(keys: DataFrame, most_bits: int) -> np.ndarray:
    """Bits that are set for every key, in bytes; about 64 bits for each key, up to ``most_bits``."""
    bits = max(BUCKET_BITS, min(most_bits, 1 << (64 * keys.count()).bit_length()))
    at = keys.select(F.explode(F.array(*[F.shiftright("key", s).bitwiseAND(F.lit(bits - 1)) + 1 for s in PROBES])).alias("at"))
    found = at.groupBy(F.bitmap_bucket_number("at").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits"))
    out = np.zeros((bits // BUCKET_BITS, BUCKET_BITS // 8), np.uint8)
    for r in found.collect():
        out[r["bucket"] - 1] = np.frombuffer(r["bits"], np.uint8)
    return out.reshape(-1)


def _passages(known: np.ndarray, sizes: list[int], longest: int):
    """For each text, the passages that may have keys: where they begin, their words and these keys."""
    kind = pa.list_(pa.struct({"begin": pa.int64(), "words": pa.binary(), "keys": pa.list_(pa.int64())}))

    @F.arrow_udf("array<struct<begin: bigint, words: binary, keys: array<bigint>>>")
    def passages(texts: pa.Array) -> pa.Array:
        out = []
        for _, data, offsets in text_slices(pc.utf8_lower(texts)):
            words, starts = hash_words(data, offsets, PUNCTUATION)
            found: list[dict[int, set[int]]] = [{} for _ in starts[1:]]
            for n in sizes:
                keys = _sequences(words, n).view(np.int64)
                at = np.arange(len(keys))
                for s in PROBES:
                    bit = (keys[at] >> s) & (len(known) * 8 - 1)
                    at = at[(known[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 > 0]
                text = np.searchsorted(starts, at, side="right") - 1
                for k, t, key in zip(at.tolist(), text.tolist(), keys[at].tolist(), strict=True):
                    k, length = k - int(starts[t]), int(starts[t + 1] - starts[t])
                    last = max(0, -(-(length - longest) // longest) - 1)
                    for p in {min(k // longest, last), k // longest - 1}:
                        if p >= 0 and k + n <= min(length, (p + 2) * longest):
                            found[t].setdefault(p * longest, set()).add(key)
            for t, own in enumerate(found):
                text_words = words[starts[t] : starts[t + 1]]
                out.append([{"begin": p, "words": text_words[p : p + 2 * longest].tobytes(), "keys": sorted(keys)} for p, keys in sorted(own.items())])
        return pa.array(out, kind)

    return passages


class Index:
    """A part of the inverted index: for each term its items in order with their weights, in blocks with their greatest weight.

    An item's weights add up to 1. Items are numbered within the part.
    """

    def __init__(self, items: np.ndarray, terms: np.ndarray, weights: np.ndarray):
        order = np.lexsort((items, terms))
        self.terms, begins = np.unique(terms[order], return_index=True)
        self.begins = np.append(begins, len(terms))
        self.items, self.weights = items[order], weights[order]
        # Blocks begin anew with each term: its postings begin + 0, BLOCK, 2 * BLOCK, ...
        sizes = -(-np.diff(self.begins) // BLOCK)
        self.blocks = np.concatenate([[0], np.cumsum(sizes)])
        first = np.repeat(self.begins[:-1] - self.blocks[:-1] * BLOCK, sizes) + np.arange(sizes.sum()) * BLOCK
        self.greatest = np.maximum.reduceat(self.weights, first) if len(first) else self.weights
        self.most = np.maximum.reduceat(self.greatest, self.blocks[:-1]) if len(first) else self.weights

    def above(self, words: np.ndarray, threshold: float) -> Iterator[tuple[int, float]]:
        """All items that the distinct ``words`` score at least ``threshold`` for, by block-max WAND."""
        at = np.searchsorted(self.terms, words)
        at = at[at < len(self.terms)]
        own = at[np.isin(self.terms[at], words)]
        cursors = [[int(self.items[self.begins[t]]), int(self.begins[t]), t] for t in np.unique(own).tolist()]  # item, posting, term
        while cursors:
            cursors.sort()
            bound = np.cumsum(self.most[[t for _, _, t in cursors]])
            pivot = int(np.searchsorted(bound, threshold))  # no item before this cursor's can reach the threshold
            if pivot == len(cursors):
                return
            item = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
                pivot += 1
            near, until = 0.0, cursors[pivot + 1][0] if pivot + 1 < len(cursors) else 1 << 62
            for _, posting, t in cursors[: pivot + 1]:
                begin, end = int(self.begins[t]), int(self.begins[t + 1])
                posting = posting + int(np.searchsorted(self.items[posting:end], item))
                if posting < end:
                    block = (posting - begin) // BLOCK
                    near += self.greatest[self.blocks[t] + block]
                    last = min(begin + (block + 1) * BLOCK, end) - 1
                    until = min(until, int(self.items[last]) + 1)
            if near >= threshold:
                until = item + 1
                score = 0.0
                for cursor in cursors[: pivot + 1]:
                    posting = self._next(cursor, item)
                    if posting >= 0 and cursor[0] == item:
                        score += self.weights[posting]
                if score >= threshold:
                    yield item, float(score)
            # Otherwise no item of these blocks can reach it: go on behind the first that ends.
            cursors = [c for k, c in enumerate(cursors) if k > pivot or self._next(c, until) >= 0]

    def _next(self, cursor: list[int], item: int) -> int:
        """Moves a cursor to the first posting from ``item`` on; -1 if there is none."""
        end = int(self.begins[cursor[2] + 1])
        cursor[1] += int(np.searchsorted(self.items[cursor[1] : end], item))
        if cursor[1] == end:
            return -1
        cursor[0] = int(self.items[cursor[1]])
        return cursor[1]


def _search(threshold: float):
    def search(batches):
        """The items that passages contain. The rows of each part and copy begin with its items."""
        own, held, index = None, [], None
        for batch in batches:
            hits = []
            rows = zip(*(batch.column(c).to_pylist() for c in ("part", "copy", "begin", "words", "entry")), strict=True)
            for row, (part, copy, begin, words, entry) in enumerate(rows):
                if entry:
                    if own != (part, copy):
                        own, held, index = (part, copy), [], None
                    held.append(entry)
                    continue
                if index is None:
                    terms = [np.frombuffer(e["terms"], np.uint64) for e in held]
                    index = Index(np.repeat(np.arange(len(held)), [len(t) for t in terms]), np.concatenate(terms), np.concatenate([np.frombuffer(e["weights"]) for e in held]))
                words = np.frombuffer(words, np.uint64)
                for nth, score in index.above(np.unique(words), threshold - 1e-9):
                    overlap = [float(np.isin(sequences, _sequences(words, n)).mean()) for n, sequences in _parts(np.frombuffer(held[nth]["words"], np.uint64), held[nth]["cut"])]
                    if min(overlap) >= OVERLAP:
                        hits.append((row, held[nth]["item"], begin, min(1.0, score), overlap[0], overlap[-1]))
            at, *found = zip(*hits, strict=True) if hits else [[]] * 6
            types = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([batch.column("row_key").take(pa.array(at, pa.int64())), *map(pa.array, found, types)], ["row_key", "item", "begin", *_FIT])

    return search


def _leaks(rows: DataFrame, items: DataFrame, item_id: str = "item_id", item_text: str = "text", threshold: float = THRESHOLD, filter_bits: int = FILTER_BITS, part_words: int = PART_WORDS) -> DataFrame:
    """One row per ``row_key`` and item in its ``text``, with the best passage's score and overlaps."""
    index, longest = _index(items, item_id, item_text, part_words)
    keys = index.select("part", F.explode("keys").alias("key")).distinct()
    sizes = sorted(r["size"] for r in index.select("size").distinct().collect())
    find = _passages(_filter(keys, filter_bits), sizes, longest)
    found = rows.select("row_key", F.explode(find("text")).alias("passage")).select("row_key", "passage.*")
    found = found.withColumn("key", F.explode("keys")).join(keys, "key").select("part", "row_key", "begin", "words").distinct()
    found = saved(found, "passages-to-search")
    # A part that many passages may have items of is searched by several tasks.
    copies = found.groupBy("part").agg(F.ceil(F.count("*") / PASSAGES_PER_TASK).alias("copies"))
    found = found.join(copies, "part").withColumn("copy", F.pmod(F.xxhash64("row_key"), "copies")).drop("copies")
    entries = index.select("part", F.struct("item", "words", "cut", "terms", "weights").alias("entry"))
    entries = entries.join(copies, "part").select("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)).alias("copy"), "entry")
    tasks = copies.agg(F.sum("copies")).first()[0] or 1
    both = found.unionByName(entries, allowMissingColumns=True).repartition(int(tasks), "part", "copy").sortWithinPartitions("part", "copy", F.col("entry").isNull(), "entry.item")
    hits = both.mapInArrow(_search(threshold), StructType([found.schema["row_key"]]).add("item", "long").add("begin", "long").add(_FIT[0], "double").add(_FIT[1], "double").add(_FIT[2], "double"))
    best = hits.groupBy("row_key", "item").agg(F.max(F.struct("score", "begin", *_FIT[1:])).alias("best"))
    return best.join(index.select("item", "item_id"), "item").select("row_key", "item_id", *[f"best.{c}" for c in _FIT])


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One row per document and benchmark item that it contains: ids, score and overlaps.

    Clean documents have no row; a null or empty text is clean. Repeated rows repeat theirs.
    Items with a null id or text, or without words, are never found.
    """
    rows = with_row_key(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "id", "row_key")
    found = _leaks(rows, items, **options)
    return found.select(F.col("row_key.id").alias(id_col), "item_id", "score", "question_overlap", "answer_overlap")


def without_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item, unchanged."""
    key = unused_name(docs)
    rows = with_row_key(docs, id_col, key)
    leaked = _leaks(rows.select(F.col(key).alias("row_key"), F.col(text_col).alias("text")), items, **options)
    leaked = saved(leaked.select(F.col("row_key").alias(key)).distinct(), "leaked-rows")
    return rows.join(leaked, key, "left_anti").select(*docs.columns)
