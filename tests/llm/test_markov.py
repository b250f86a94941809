"""The hidden Markov language model, on small models and made-up texts."""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from payrecon.llm import markov

SCHEMA = "doc_id long, text string, row string, word string, n long"


@pytest.fixture
def small() -> tuple[markov.Model, np.ndarray, np.ndarray]:
    r = np.random.default_rng(1)
    rows = lambda *shape: (x := r.random(shape)) / x.sum(-1, keepdims=True)
    return markov.Model(rows(3), rows(3, 3), rows(3, 5).T), np.array([0, 3, 4, 1, 1, 2, 4, 4]), np.array([0, 3, 7, 8])


def paths(model: markov.Model, text: np.ndarray):
    """Each way through the states, with its probability."""
    for states in itertools.product(range(3), repeat=len(text)):
        p = model.start[states[0]] * math.prod(model.steps[a, b] for a, b in itertools.pairwise(states))
        yield states, p * math.prod(model.emits[c, s] for c, s in zip(text, states, strict=True))


def test_recursions_equal_the_sum_over_all_paths(small):
    model, classes, starts = small
    scale, _ = model.forward(classes, starts)
    start, steps, emits = np.zeros(3), np.zeros((3, 3)), np.zeros((5, 3))
    for a, b in itertools.pairwise(starts):
        every = list(paths(model, classes[a:b]))
        total = sum(p for _, p in every)
        assert np.prod(scale[a:b]) == pytest.approx(total)
        for states, p in every:
            start[states[0]] += p / total
            for pair in itertools.pairwise(states):
                steps[pair] += p / total
            for pair in zip(classes[a:b], states, strict=True):
                emits[pair] += p / total
    for found, want in zip(model.expected(classes, starts), (start, steps, emits), strict=True):
        assert found == pytest.approx(want, rel=1e-5)


def test_tokens_know_their_endings():
    texts = ["a xyz\tWXYZ", None, "", "xyz", "é z", " b "]
    (_, words, endings, starts), = markov.tokens(pa.array(texts))
    assert starts.tolist() == [0, 3, 3, 3, 4, 6, 7]
    by_text = [list(zip(words[a:b].tolist(), endings[a:b].tolist(), strict=True)) for a, b in itertools.pairwise(starts.tolist())]
    assert by_text[0][1] == by_text[3][0] and by_text[0][1][1] == by_text[0][2][1]
    assert len(set(endings.tolist())) == 5


def test_scores(spark):
    r = random.Random(5)
    made = [[f"{lang}{r.randrange(30)}" for _ in range(r.choice([3, 40]))] for lang in ("Aa", "bb") for _ in range(60)]
    texts = [None, "", " \n", "unseen words", *map(" ".join, made), " ".join(made[0]), "Aa1 " * 5000]
    docs = spark.createDataFrame([(i, t, "other", "column", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    learnt = docs.where("doc_id % 3 > 0 and doc_id < 120")
    tokens = lambda t: [*re.findall(r"[^ \n]+", (t or "").lower()), None]
    count = Counter(w for i, t in enumerate(texts) if i % 3 and i < 120 for w in tokens(t))
    base = lambda w: math.log10((count[w] + 0.5) / (count.total() + 0.5 * (len(count) + 1)))
    for common in (markov.COMMON_WORDS, 10, 0):  # rare words are joined, whatever their number
        found = {r["doc_id"]: r for r in markov.score_texts(docs, markov.train(learnt, states=2, common_words=max(1, common))).collect()}
        assert len(found) == len(texts)
        for i, t in enumerate(texts):
            own = tokens(t)
            assert tuple(found[i])[1:4] == (len(own), sum(count[w] > 0 for w in own), count.total())
            assert found[i]["base_score"] == pytest.approx(sum(map(base, own)))
            assert found[i]["score"] < 0
        if common > 10:
            held = [i for i, t in enumerate(texts) if i % 3 == 0 and 4 <= i < 120]
            assert sum(found[i]["score"] for i in held) > sum(found[i]["base_score"] for i in held) + 100


def test_nothing_to_learn_or_to_score(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    trained = markov.train(nothing)
    assert markov.score_texts(nothing, trained).count() == 0
    (row,) = markov.score_texts(spark.createDataFrame([(None, "a b", "", "", 1)], SCHEMA), trained).collect()
    assert (row["doc_id"], row["n_tokens"], row["n_known"], row["train_tokens"], row["base_score"]) == (None, 3, 0, 0, 0)
