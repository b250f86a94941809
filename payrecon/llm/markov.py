"""A hidden Markov language model of whole texts.

A text is a chain of latent states that emit one token each. Common words are emitted as
themselves. All others are emitted by their ending (a hash of the last three bytes), and then
chosen among the words with that ending by their counts, so that any word has a probability.

1. Words are counted over all training texts, in a table. Nothing of it is dropped: rare words
   of the texts to be scored are joined with it.
2. Baum-Welch passes over all training texts: each task runs the forward and the backward
   recursion over its texts and adds up expected counts, which are summed across partitions.
   A pass starts from the model before; the first starts from one that was fitted in the same
   way to a small sample, whose bound is a parameter. Only the common words' and endings'
   parameters are held in memory, and their number is bounded.
3. The scaled forward recursion gives the exact probability of each text under the model.

The same tokens are also scored by a unigram model, as a base line.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrecon.llm.shared import saved
from payrecon.llm.words import WHITE_SPACE, hash_words, text_slices

STATES = 8
COMMON_WORDS = 1 << 16
ENDINGS = 1 << 12
PASSES = 2
SAMPLE_TEXTS = 1000
SAMPLE_WORDS = 1000  # longer texts are not in the sample
SAMPLE_PASSES = 15
PRIOR = 100.0
_SLICE = 4 << 20


def tokens(texts: pa.Array, most_bytes: int = _SLICE) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of whole texts: first row, hashes of the words, their endings, and where each text's words begin."""
    lower = np.arange(256, dtype=np.uint32)
    lower[65:91] += 32
    for row, data, offsets in text_slices(texts, most_bytes):
        words, starts = hash_words(data, offsets, WHITE_SPACE)
        begin, end = int(offsets[0]), int(offsets[-1])
        own = data[begin:end]
        inside = np.zeros(len(own) + 4, bool)  # three places before, one after
        inside[3:-1] = ~WHITE_SPACE[own]
        first = np.zeros(len(own) + 4, bool)  # a text's first byte has none before it
        first[offsets[:-1][offsets[:-1] < end] - begin + 3] = True
        last = np.flatnonzero(inside[3:-1] & (~inside[4:] | first[4:]))
        ending, open_ = np.zeros(len(last), np.uint32), np.ones(len(last), bool)
        for back in range(3):
            open_ = open_ & inside[last + 3 - back]
            ending = ending * np.uint32(0x9E3779B1) + np.where(open_, lower[own[last - back]] + 1, 0).astype(np.uint32)
            open_ = open_ & ~first[last + 3 - back]
        yield row, words.view(np.int64), (ending * np.uint32(0x85EBCA77) >> np.uint32(20)).astype(np.int32), starts


class Vocabulary(NamedTuple):
    """Counts of the training tokens. Classes: common words, then endings, then the end of a text."""

    words: np.ndarray  # hashes of the common words, sorted
    counts: np.ndarray  # by class; of an ending, all tokens of its rare words
    kinds: np.ndarray  # of an ending, how many rare words have it
    distinct: int

    @property
    def total(self) -> int:
        return int(self.counts.sum())

    def classes(self, words: np.ndarray, endings: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The classes of all texts' tokens, an end after each text, and where each text begins."""
        at = np.searchsorted(self.words, words)
        at[at == len(self.words)] = 0
        known = self.words[at] == words if len(self.words) else np.zeros(len(words), bool)
        found = np.where(known, at, len(self.words) + endings)
        return np.insert(found, starts[1:], len(self.counts) - 1), starts + np.arange(len(starts))


class Model(NamedTuple):
    start: np.ndarray
    steps: np.ndarray  # from state to state
    emits: np.ndarray  # class by state

    def in_step(self, starts: np.ndarray) -> Iterator[np.ndarray]:
        """Positions of the first tokens of all texts, of the second ones, and so on; longest texts first."""
        lengths = np.diff(starts)
        order = np.argsort(-lengths, kind="stable")
        first = starts[:-1][order]
        longer = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        return (first[:n] + t for t, n in enumerate(longer.tolist()))

    def forward(self, classes: np.ndarray, starts: np.ndarray, keep: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """The probability of each token after those before it; with ``keep`` also that of each state then."""
        scale, states, now = np.empty(len(classes)), np.empty((len(classes), len(self.start)), np.float32) if keep else None, None
        for at in self.in_step(starts):
            now = (self.start if now is None else now[: len(at)] @ self.steps) * self.emits[classes[at]]
            own = now.sum(1)
            now /= own[:, None]
            scale[at] = own
            if keep:
                states[at] = now
        return scale, states

    def expected(self, classes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Baum-Welch: how often each state is expected at the start, to follow another, and to emit each class."""
        scale, states = self.forward(classes, starts, keep=True)
        after, back = np.zeros_like(states), np.ones_like(states)  # after: what a state explains of the rest of its text
        for t, at in reversed(list(enumerate(self.in_step(starts)))):
            after[at] = own = self.emits[classes[at]] * back[at] / scale[at][:, None]
            if t:
                back[at - 1] = own @ self.steps.T
        follows = np.ones(len(classes), bool)
        follows[starts[:-1]] = False
        follows = np.flatnonzero(follows)
        steps = self.steps * (states[follows - 1].T @ after[follows])
        here = states * back
        emits = np.stack([np.bincount(classes, here[:, k], len(self.emits)) for k in range(len(self.start))], 1)
        return here[starts[:-1]].sum(0, dtype=float), steps.astype(float), emits


def fitted(start: np.ndarray, steps: np.ndarray, emits: np.ndarray, usual: np.ndarray) -> Model:
    """The model with these expected counts. ``usual`` is the share of each class, which every state also emits at times."""
    emits = emits + PRIOR * usual[:, None]
    start, steps = start + 0.1, steps + 0.1
    return Model(start / start.sum(), steps / steps.sum(1, keepdims=True), emits / emits.sum(0))


def _first_guess(texts: list[np.ndarray], classes: int, states: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected counts if each text stayed in one state, with alike texts in the same."""
    profiles = np.sqrt([np.bincount(t % 4096, minlength=4096) for t in texts]).astype(np.float32)
    profiles /= np.linalg.norm(profiles, axis=1, keepdims=True)
    centres = profiles[[int(np.argmax([len(t) for t in texts]))]]
    while len(centres) < states:  # the longest text, then those least like the ones before
        centres = np.vstack([centres, profiles[np.argmin((profiles @ centres.T).max(1) + 1 / np.sqrt([len(t) for t in texts]))]])
    for _ in range(10):
        nearest = (profiles @ centres.T).argmax(1)
        centres = np.stack([profiles[nearest == k].sum(0) if (nearest == k).any() else centres[k] for k in range(states)])
        centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    emits = np.zeros((classes, states))
    for text, k in zip(texts, nearest, strict=True):
        np.add.at(emits[:, k], text, 1)
    sizes = emits.sum(0)
    return np.bincount(nearest, minlength=states).astype(float), np.diag(sizes * 0.9) + sizes[:, None] * 0.1 / states, emits


class Trained(NamedTuple):
    """A model with its vocabulary, and the table of all training words (``word``, ``ending``, ``n``)."""

    vocabulary: Vocabulary
    model: Model
    counts: DataFrame
    least: int  # count of the rarest common word


def _shares(v: Vocabulary) -> np.ndarray:
    """Each class's weight in the unigram model, with half a token more for each word and one unseen word."""
    weights = v.counts + 0.5
    weights[len(v.words) : -1] += 0.5 * v.kinds
    return weights


def _count_words(texts: DataFrame, common: int) -> tuple[Vocabulary, DataFrame, int]:
    def count(batches):
        for batch in batches:
            for _, words, endings, _ in tokens(batch.column(0)):
                word, at, n = np.unique(words, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(endings[at]), pa.array(n)], ["word", "ending", "n"])

    counts = texts.mapInArrow(count, "word long, ending int, n long").groupBy("word").agg(F.max("ending").alias("ending"), F.sum("n").alias("n"))
    counts = saved(counts, "word-counts")
    # As many of the most frequent words as there is room for; words of equal counts go together.
    often = counts.where("n > 1").groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).limit(common).collect()
    fits = [r["n"] for r, words in zip(often, np.cumsum([r["words"] for r in often]), strict=True) if words <= common]
    least = min(fits, default=1 << 62)
    own = counts.where(F.col("n") >= least).select("word", "n").toArrow().sort_by("word")
    rare = counts.where(F.col("n") < least).groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).toArrow()
    by_ending = np.zeros((2, ENDINGS), np.int64)
    by_ending[:, rare["ending"].to_numpy()] = rare["n"].to_numpy(), rare["kinds"].to_numpy()
    number = texts.count()
    found = np.concatenate([own["n"].to_numpy(), by_ending[0], [number]])
    return Vocabulary(own["word"].to_numpy(), found, by_ending[1], len(own) + int(by_ending[1].sum()) + (number > 0)), counts, least


def train(
    docs: DataFrame, text_col: str = "text", states: int = STATES, common_words: int = COMMON_WORDS, passes: int = PASSES,
    sample_texts: int = SAMPLE_TEXTS, sample_words: int = SAMPLE_WORDS,
) -> Trained:
    """Learns from all texts; a null text is empty. Without any, all words are equally likely."""
    texts = docs.select(F.col(text_col).alias("text"))
    vocabulary, counts, least = _count_words(texts, common_words)
    usual = _shares(vocabulary)
    classes, number = len(usual), int(vocabulary.counts[-1])

    def read(batches):
        for batch in batches:
            for _, *found in tokens(batch.column(0)):
                yield vocabulary.classes(*found)

    def short(batches):
        for own, starts in read(batches):
            some = [own[a:b].tolist() for a, b in zip(starts, starts[1:], strict=False) if 1 < b - a <= sample_words]
            yield pa.RecordBatch.from_arrays([pa.array(some, pa.list_(pa.int32()))], ["classes"])

    def expect(batches):
        sums = None
        for own, starts in read(batches):
            start, steps, emits = model.expected(own, starts)
            found = np.vstack([emits, steps, start])
            sums = found if sums is None else sums + found
        if sums is not None:
            rows = np.flatnonzero(sums.any(1))
            yield pa.RecordBatch.from_arrays([pa.array(rows), *map(pa.array, sums[rows].T.copy())], ["row", *names])

    names = [f"s{k}" for k in range(states)]
    model = fitted(np.ones(states), np.ones((states, states)), np.zeros((classes, states)), usual / usual.sum())
    share = F.lit(min(1.0, sample_texts / max(1, number)) * (1 << 30))
    sample = docs.where(F.pmod(F.xxhash64(*docs.columns), F.lit(1 << 30)) < share).select(F.col(text_col).alias("text"))
    sample = [np.array(r["classes"]) for r in sample.mapInArrow(short, "classes array<int>").limit(2 * sample_texts).collect()]
    if sample:
        own, starts = np.concatenate(sample), np.cumsum([0, *map(len, sample)])
        found = _first_guess(sample, classes, states)
        for _ in range(SAMPLE_PASSES):
            model = fitted(*found, usual / usual.sum())
            found = model.expected(own, starts)
        model = fitted(*found, usual / usual.sum())
    for _ in range(passes if number else 0):
        found = texts.mapInArrow(expect, ", ".join(["row long", *(f"{n} double" for n in names)])).groupBy("row").agg(*[F.sum(n).alias(n) for n in names]).toArrow()
        sums = np.zeros((classes + states + 1, states))
        sums[found["row"].to_numpy()] = np.stack([found[n].to_numpy() for n in names], 1)
        model = fitted(sums[-1], sums[classes:-1], sums[:classes], usual / usual.sum())
    return Trained(vocabulary, model, counts, least)


def score_texts(docs: DataFrame, trained: Trained, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the log10 probability of its text under both models.

    Tokens are the words between ASCII white space, A to Z in lower case, and one end. Columns: the
    id, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (unigram)
    and ``score``. A null text is empty: its end is scored. Null and repeated ids keep their rows.
    """
    v, model, counts, least = trained
    within = np.log10(_shares(v))[len(v.words) : -1]
    total = np.log10(v.total + 0.5 * (v.distinct + 1))

    def score(batches):
        for batch in batches:
            for row, words, endings, starts in tokens(batch.column(1)):
                classes, begins = v.classes(words, endings, starts)
                scale, _ = model.forward(classes, begins)
                rare = (classes >= len(v.words)) & (classes < len(v.counts) - 1)
                half, by_text = rare * np.log10(0.5), lambda x: np.add.reduceat(x, begins[:-1])
                own = np.log10(scale) + half
                own[rare] -= within[classes[rare] - len(v.words)]
                unseen = np.delete(rare, begins[1:] - 1)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(unseen)])[starts], pa.int32()), pa.array(words[unseen]))
                n, known = np.diff(begins), by_text((~rare & (v.counts[classes] > 0)).astype(np.int64))
                base = by_text(np.where(rare, half, np.log10(v.counts[classes] + 0.5))) - n * total
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(n)), *map(pa.array, (n, known, base, by_text(own))), lists], ["row", "n_tokens", "n_known", "base_score", "score", "rare"]
                )

    rows = saved(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text")), "texts-to-score")
    scored = saved(rows.select("row", "text").mapInArrow(score, "row long, n_tokens long, n_known long, base_score double, score double, rare array<long>"), "common-word-scores")
    # A rare word counts as unseen so far. Those that were seen are found in the table of counts.
    seen = scored.select("row", F.explode("rare").alias("word")).join(counts.where(F.col("n") < least), "word")
    seen = seen.groupBy("row").agg(F.count("*").alias("seen"), F.sum(F.log10(2 * F.col("n") + 1)).alias("more"))
    found = scored.drop("rare").join(seen, "row", "left").fillna(0, ["seen", "more"]).join(rows.select("row", "id"), "row")
    return found.select(
        F.col("id").alias(id_col), "n_tokens", (F.col("n_known") + F.col("seen")).alias("n_known"), F.lit(v.total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.col("more")).alias("base_score"), (F.col("score") + F.col("more")).alias("score"),
    )
