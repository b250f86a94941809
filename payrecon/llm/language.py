"""Language identification in two steps: the family first, then the language within it.

A text's profile counts its three-byte sequences. Languages with similar profiles form a
family. Linear support vector machines tell a family from the others; within a family, one
machine for each pair of languages decides between just these two, so that it weighs what
sets close relatives apart. All machines are trained here, on a bounded sample.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 12
SAMPLE_PER_LANGUAGE = 500
SAMPLE_TEXTS = 10_000  # shared by all languages if they are many; a profile takes 16 KB
UNKNOWN = "und"


def profile(text: str, piece: int = 1 << 20) -> np.ndarray:
    """Square roots of the hashed three-byte counts of a whole text, scaled to length 1."""
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8)
    counts = np.zeros(1 << BITS, np.int64)
    for at in range(0, len(data) - 2, piece):
        b = data[at : at + piece + 2].astype(np.uint32)
        h = (b[:-2] * np.uint32(0x9E3779B1) ^ b[1:-1] * np.uint32(0x85EBCA77) ^ b[2:] * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F)
        counts += np.bincount(h >> np.uint32(32 - BITS), minlength=1 << BITS)
    roots = np.sqrt(counts, dtype=np.float32)
    return roots / max(1e-9, float(np.linalg.norm(roots)))


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def train_machine(x: np.ndarray, positive: np.ndarray, steps: int = 150, decay: float = 1e-4) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, both classes weighing the same."""
    y = np.where(positive, 1, -1).astype(np.float32)
    weight = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32)
    w = v = np.zeros(x.shape[1], np.float32)
    for k in range(steps):
        slack = np.maximum(0, 1 - y * (x @ v))
        new = v - (decay * v - 2 * (x.T @ (weight * y * slack))) / (2 + decay)
        w, v = new, new + k / (k + 3) * (new - w)
    return w


class Model:
    """Families of languages, a machine for each family and one for each pair within it."""

    def __init__(self, x: np.ndarray, languages: list[str]):
        lang = np.array(languages, object)
        self.families = self._families(x, lang)
        of = {name: k for k, names in enumerate(self.families) for name in names}
        family = np.array([of[name] for name in lang], int)
        self.family_w = np.array([train_machine(x, family == k) for k in range(len(self.families))]) if len(self.families) > 1 else None
        self.pair_w = {}
        for names in self.families:
            for a, b in combinations(names, 2):
                own = (lang == a) | (lang == b)
                self.pair_w[a, b] = train_machine(x[own], lang[own] == a)

    @staticmethod
    def _families(x: np.ndarray, lang: np.ndarray) -> list[list[str]]:
        """Joins the most similar groups of languages until about the root of their number is left."""
        groups = [[name] for name in sorted(set(lang))]
        mean = np.array([x[lang == name].mean(0) for (name,) in groups]).reshape(len(groups), x.shape[1])
        mean /= np.maximum(1e-9, np.linalg.norm(mean, axis=1, keepdims=True))
        near = (mean @ mean.T).astype(float)  # sums over all pairs of two groups
        most = max(1, round(len(groups) ** 0.5))
        while len(groups) > most:
            size = np.array([len(g) for g in groups])
            a, b = divmod(int(np.argmax(np.triu(near / np.outer(size, size) + 2, 1))), len(groups))
            near[a] += near[b]
            near[:, a] += near[:, b]
            near = np.delete(np.delete(near, b, 0), b, 1)
            groups[a] = sorted(groups[a] + groups.pop(b))
        return groups

    def predict(self, x: np.ndarray) -> tuple[list[str | None], np.ndarray]:
        """The language of each profile and a score between 0 and 1."""
        sure = lambda margin: 1 / (1 + np.exp(-4 * np.clip(margin, -20, 20)))
        if not self.families:
            return [None] * len(x), np.zeros(len(x))
        by_family = sure(x @ self.family_w.T) if self.family_w is not None else np.ones((len(x), 1))
        best, names, scores = by_family.argmax(1), [None] * len(x), np.zeros(len(x))
        for k, family in enumerate(self.families):
            rows = np.flatnonzero(best == k)
            votes = np.zeros((len(rows), len(family)))
            for a, b in combinations(range(len(family)), 2):
                p = sure(x[rows] @ self.pair_w[family[a], family[b]])
                votes[:, a] += p
                votes[:, b] += 1 - p
            votes = votes / (len(family) - 1) if len(family) > 1 else votes + 1
            for row, vote in zip(rows, votes, strict=True):
                names[row] = family[vote.argmax()]
                scores[row] = vote.max() * by_family[row, k]
        return names, scores


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = SAMPLE_PER_LANGUAGE, sample_texts: int = SAMPLE_TEXTS) -> Model:
    """Learns every labelled language from about ``per_language`` of its texts, or fewer if all of them exceed ``sample_texts``.

    Rows with a null language or a text without letters teach nothing, and copies of a text
    count once. The sample is chosen by a hash of the text, so it is the same for the same rows.
    """
    docs = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang is not null").where(F.col("text").rlike(r"\p{L}"))
    distinct = docs.select("lang", F.xxhash64("text").alias("key")).distinct()
    counts = distinct.groupBy("lang").count().collect()
    if not counts:
        return Model(np.zeros((0, 1 << BITS), np.float32), [])
    most = min(per_language, max(1, sample_texts // len(counts)))
    shares = docs.sparkSession.createDataFrame([(r["lang"], min(1.0, most / r["count"])) for r in counts], "lang string, share double")  # one row per language

    @F.arrow_udf("binary")
    def profiles(texts: pa.Array) -> pa.Array:
        return pa.array([profile(t.as_py()).tobytes() if has_letter(t.as_py()) else None for t in texts], pa.binary())

    # Each language's share of its distinct texts bounds its sample, whatever the others hold.
    chosen = docs.join(F.broadcast(shares), "lang").where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < F.col("share") * (1 << 30)).select("lang", "text").distinct()
    rows = sorted((r["lang"], r["x"]) for r in chosen.select("lang", profiles("text").alias("x")).collect() if r["x"] is not None)
    x = np.frombuffer(b"".join(x for _, x in rows), np.float32).reshape(len(rows), 1 << BITS)
    return Model(x, [lang for lang, _ in rows])


def language(text: str, model: Model) -> Column:
    """A column of ``lang_pred`` and ``score`` for the text column ``text``.

    ``lang_pred`` is ``und`` with score 0 if the text is null or has no letter, or if the
    model has learnt nothing.
    """

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for at in range(0, len(texts), 256):
            own = [t.as_py() for t in texts[at : at + 256]]
            known = [has_letter(t) for t in own]
            found, score = model.predict(np.array([profile(t if k else "") for t, k in zip(own, known, strict=True)]))
            names += [n if k and n is not None else UNKNOWN for n, k in zip(found, known, strict=True)]
            scores += [float(s) if k else 0.0 for s, k in zip(score, known, strict=True)]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return predict(F.col(text))
