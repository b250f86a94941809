"""Operations on documents against plain versions of the same rules, on made-up texts."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from payrecon.llm import decontaminate, exact_dedup, jaccard, language, packing, sharding, token_counts
from payrecon.llm.shared import tokenizer

SCHEMA = "doc_id long, text string, row_key string, id string, n long"
ODD = [None, "", " ", "\n\t", "a", "a  b", " a\tb ", "A b", "it's <|endoftext|> 12.5%", "É é ñ, ß.", "中文 。", "a\x1cb \u00a0 c", "x" * 9000, "x" * 9001]


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    r = random.Random(3)
    words = [f"w{k}" for k in range(900)]
    base = [r.choice(words) for _ in range(120)]
    out = [*ODD, *ODD]
    for _ in range(60):
        near = list(base)
        for _ in range(r.choice([0, 1, 3, 5, 7])):
            near[r.randrange(120)] = r.choice(words)
        out.append(" ".join(near))
    out += [" ".join(r.choice(words) for _ in range(r.choice([3, 5, 40, 3000]))) for _ in range(30)]
    return list(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "other", "column", 1) for i, t in texts], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("key", [exact_dedup.fingerprint, F.length], ids=["fingerprint", "clashing fingerprint"])
def test_exact_duplicates(docs, texts, nothing, key):
    groups = defaultdict(list)
    for i, t in texts:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    want = [(i, min(g), len(g), i == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g]
    assert rows(exact_dedup.exact_duplicates(docs, block_chars=500, key=key)) == sorted(want, key=repr)
    assert rows(exact_dedup.exact_duplicates(nothing)) == []


def test_one_of_repeated_rows_stays(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    found = exact_dedup.exact_duplicates(df).groupBy("text_sha256").agg(F.sum(F.col("kept").cast("int")), F.min("keep_id"))
    assert {tuple(r)[1:] for r in found.collect()} == {(1, 1), (1, None)}


def components(texts) -> list[tuple]:
    sets = {}
    for i, t in texts:
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    changed = True
    pairs = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in pairs:
            least = min(root[a], root[b])
            changed |= root[a] != root[b]
            root[a] = root[b] = least
    return sorted(((i, len(sets[i]), root[i]) for i in sets), key=repr)


@pytest.mark.parametrize("block", [1000, 20])
def test_connected_texts(docs, texts, nothing, block, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_TEXTS", block)
    assert rows(jaccard.connected_texts(docs)) == components(texts)
    if block == 20:
        assert rows(jaccard.connected_texts(nothing)) == []


def test_token_counts(docs, texts, nothing, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    lengths = [len(e) for e in tokenizer(path).encode_batch([t or "" for _, t in texts], add_special_tokens=False)]
    want = [(i, len((t or "").encode()), n, n > 100) for (i, t), n in zip(texts, lengths, strict=True)]
    assert rows(token_counts.count_tokens(docs, path, 100)) == sorted(want, key=repr)
    assert rows(token_counts.count_tokens(nothing, path, 100)) == []


def test_packing(docs, texts, nothing, tokenizers):
    path, want = os.path.join(tokenizers, "word_bpe_49k.json"), []
    for (i, _), e in zip(texts, tokenizer(path).encode_batch([t or "" for _, t in texts], add_special_tokens=False), strict=True):
        ids = [*e.ids, 0]
        want += [(i, k // 256, k, len(ids[k : k + 256]), zlib.crc32(np.array(ids[k : k + 256], "<u4").tobytes())) for k in range(0, len(ids), 256)]
    found = packing.pack_documents(docs, path, 256).collect()
    assert sorted(tuple(r)[:5] for r in found) == sorted(want)
    sequences = defaultdict(list)
    for r in found:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces in map(sorted, sequences.values()):
        assert [a for a, _ in pieces] == list(itertools.accumulate([0] + [b for _, b in pieces]))[:-1] and sum(b for _, b in pieces) <= 256
    assert rows(packing.pack_documents(nothing, path, 256)) == []


def test_dominance_reduction_loses_no_sequence():
    """Small cases against the best packing of all, found by trying every one."""

    def fewest(pieces: list[int], room: tuple[int, ...]) -> int:
        if not pieces:
            return len(room)
        n, rest = pieces[0], pieces[1:]
        tries = [fewest(rest, tuple(sorted((*room[:k], r - n, *room[k + 1 :])))) for k, r in enumerate(room) if r >= n and r not in room[:k]]
        return min([*tries, fewest(rest, tuple(sorted((*room, 20 - n))))])

    r = random.Random(1)
    for _ in range(150):
        pieces = sorted((r.randint(3, 20) for _ in range(7)), reverse=True)
        plan = packing._Plan(dict(Counter(pieces)), 20)
        plan.reduce()
        left = sorted((n for n, c in plan.left.items() for _ in range(c)), reverse=True)
        assert plan.sequences + fewest(left, ()) == fewest(pieces, ())


def test_language(spark, docs, nothing):
    r = random.Random(2)
    sounds = {"aa": ["ka", "to", "mi"], "ab": ["ka", "to", "mu"], "ba": ["schl", "erg", "ung"], "bb": ["schl", "erg", "ing"]}
    made = [(i, " ".join("".join(r.choices(sounds[k], k=3)) for _ in range(30)), k) for i, k in enumerate(sorted(sounds) * 60)]
    df = spark.createDataFrame(made, "doc_id long, text string, lang string")
    model = language.train(df.where("doc_id % 4 < 3 or doc_id < 100"))
    assert sorted(model.families) == [["aa", "ab"], ["ba", "bb"]]
    found = df.where("doc_id >= 100").select("lang", language.language("text", model).alias("f")).collect()
    assert np.mean([x["lang"] == x["f"]["lang_pred"] for x in found]) > 0.95
    odd = docs.where("doc_id < 4").select(language.language("text", model).alias("f")).collect()
    assert {tuple(x["f"]) for x in odd} == {("und", 0.0)}
    untaught = language.train(nothing.withColumn("lang", F.lit("x")))
    assert {x["f"]["lang_pred"] for x in docs.select(language.language("text", untaught).alias("f")).collect()} == {"und"}


def test_copies_of_a_text_crowd_out_no_language(spark):
    """The texts are made up; the one with many copies has the least hash of 5,000, so it is in every sample."""
    copied = spark.range(5000).select(F.concat(F.lit("viele gleiche texte "), "id").alias("t")).orderBy(F.pmod(F.xxhash64("t"), F.lit(1 << 30))).first()["t"]
    made = [("de", copied)] * 600 + [(lang, f"{lang} {'xyz'[k % 3]} {k}") for lang in ("de", "en", "es", "fr") for k in range(8)]
    model = language.train(spark.createDataFrame(made, "lang string, text string"), per_language=10)
    assert sorted(sum(model.families, [])) == ["de", "en", "es", "fr"]


def test_every_labelled_language_is_learnt(spark):
    r = random.Random(9)
    letters = "abcdefghijklmnopqrstuvwxyz"
    sounds = {f"l{k:03}": ["".join(r.choices(letters, k=3)) for _ in range(4)] for k in range(101)}
    made = [(lang, " ".join("".join(r.choices(own, k=2)) for _ in range(40)), k) for lang, own in sounds.items() for k in range(8)]
    df = spark.createDataFrame(made, "lang string, text string, k int")
    model = language.train(df.where("k < 6"), sample_texts=1000)
    assert sorted(sum(model.families, [])) == sorted(sounds)
    found = df.where("k >= 6").select("lang", language.language("text", model).alias("f")).collect()
    assert np.mean([x["lang"] == x["f"]["lang_pred"] for x in found]) > 0.95


def test_leaks(spark, docs, nothing):
    r = random.Random(4)
    word = lambda: "".join(r.choices("abcdefgh", k=4))
    items = [(k, " ".join(word() for _ in range(30)) + ". " + " ".join(word() for _ in range(6)) + ".") for k in range(40)]
    test = spark.createDataFrame([*items, (98, None), (99, "")], "item_id long, text string")
    filler = " ".join(word() for _ in range(500))
    made = [(k, f"{filler}\n{t.upper()} {filler}") for k, t in items] + [(100 + k, f"{filler} {t.rsplit('. ', 1)[0]}") for k, t in items]
    df = spark.createDataFrame(made, "doc_id long, text string")
    for options in ({}, {"filter_bits": 1}, {"part_words": 200}):
        found = decontaminate.find_leaks(df, test, **options).select("doc_id", "item_id")
        assert rows(found) == sorted(((k, k) for k, _ in items), key=repr)
    assert decontaminate.without_leaks(df, test).count() == len(items)
    assert rows(decontaminate.find_leaks(docs, test)) == rows(decontaminate.find_leaks(nothing, test)) == rows(decontaminate.find_leaks(df, test.limit(0))) == []


def test_benchmark_stays_out_of_the_driver(spark, monkeypatch):
    """The items are made up."""
    items = spark.createDataFrame([(k, f"question {k} of many more words {k}. The answer is {k}.") for k in range(60)], "item_id long, text string")
    seen, collect = [], type(items).collect
    monkeypatch.setattr(type(items), "collect", lambda self: seen.append(collect(self)) or seen[-1])
    found = decontaminate.find_leaks(items.withColumnRenamed("item_id", "doc_id"), items)
    assert sum(map(len, seen)) < 10
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} >= {(k, k) for k in range(60)}


def test_shards(docs, texts, nothing):
    found = sharding.assign_shards(docs, 7, ["row_key", "size"]).collect()
    assert sorted((r["doc_id"], r["size"], r["text_crc32"]) for r in found) == [(i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in texts]
    slots = defaultdict(list)
    for r in found:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(slots) == 7 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert rows(sharding.assign_shards(nothing, 7, ["row_key", "size"])) == []


def test_shards_tell_sources_with_one_beginning_apart(spark):
    df = spark.range(640).selectExpr("id as doc_id", "concat('https://example.com/crawl/', id % 16) as source", "'x' as text").repartition(5)
    found = sharding.assign_shards(df, 16, ["source"]).join(df.select("doc_id", "source"), "doc_id").select("source", "shard", "slot", "curve").collect()
    assert len({(x["source"], x["shard"]) for x in found}) == len({x["source"] for x in found}) == 16
    in_order = sorted(found, key=lambda x: (x["shard"], x["slot"]))
    assert [x["curve"] for x in in_order] == sorted(x["curve"] for x in found)


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3)])
def test_hilbert_curve_visits_neighbours(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    index = sharding.hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(1) == 1).all()


def test_block_max_index_finds_every_item_above_the_threshold():
    r = np.random.default_rng(6)
    sizes = r.integers(1, 30, 700)
    items = np.repeat(np.arange(700), sizes)
    terms = np.concatenate([r.choice(60 if k % 3 else 2000, n, replace=False) for k, n in enumerate(sizes)]).astype(np.uint64)
    weights = r.random(len(items)) ** 3
    weights /= np.bincount(items, weights)[items]
    index = decontaminate.Index(items, terms, weights)
    for n in (0, 1, 20, 60, 300):
        words = np.unique(r.integers(0, 60 if n % 20 == 0 and n < 100 else 2000, n).astype(np.uint64))
        score = np.bincount(items, weights * np.isin(terms, words), 700)
        for threshold in (0.2, 0.7):
            want = np.flatnonzero(score >= threshold)
            found = sorted(index.above(words, threshold))
            assert [i for i, _ in found] == want.tolist() and [s for _, s in found] == pytest.approx(score[want])


def test_leaks_equal_plain_scores(spark, monkeypatch):
    """Texts of one passage each, made up of items with some of their words changed, against BM25 by its formula."""
    r = random.Random(7)
    word = lambda: f"w{int(r.paretovariate(0.6)) % 400}"
    items = {k: ([word() for _ in range(30)], [word() for _ in range(8)]) for k in range(60)}
    docs = {}
    for k in range(300):
        own = [w if r.random() > k % 4 / 25 else word() for w in sum(items[k % 60], [])]
        docs[k] = [word() for _ in range(r.randrange(18))] + own + [word() for _ in range(18)]
    df = Counter(w for q, a in items.values() for w in {*q, *a})
    weight = lambda w, tf: math.log1p((60 - df[w] + 0.5) / (df[w] + 0.5)) * tf * 2.2 / (tf + 1.2)
    grams = lambda words: {tuple(words[k : k + 5]) for k in range(len(words) - 4)}
    want = {}
    for (d, text), (i, (q, a)) in itertools.product(docs.items(), items.items()):
        own = {w: weight(w, tf) for w, tf in Counter(q + a).items()}
        score = sum(v for w, v in own.items() if w in text) / sum(own.values())
        overlap = [len(grams(part) & grams(text)) / len(grams(part)) for part in (q, a)]
        if score >= 0.7 and min(overlap) >= 0.8:
            want[d, i] = pytest.approx((score, *overlap))
    assert 100 < len(want) < 290
    monkeypatch.setattr(decontaminate, "PASSAGES_PER_TASK", 40)
    texts = spark.createDataFrame([(d, " ".join(t)) for d, t in docs.items()], "doc_id long, text string")
    tests = spark.createDataFrame([(i, " ".join(q) + ". " + " ".join(a)) for i, (q, a) in items.items()], "item_id long, text string")
    found = {tuple(x)[:2]: tuple(x)[2:] for x in decontaminate.find_leaks(texts, tests).collect()}
    assert found == want
