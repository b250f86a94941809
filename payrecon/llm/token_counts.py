"""Token counts of whole texts for a byte-level BPE tokenizer, mostly without running it.

A byte-level BPE cuts a text into pre-tokens (a word with the space before it, a run of
digits, ...) and merges each on its own. Whole words are often one token. Which vocabulary
strings are one pre-token that encodes alone as one token is proved once, before the job,
by encoding the vocabulary itself. In a text, those count one each; only the rest is
merged by the tokenizer, each distinct pre-token once as long as it is remembered.
"""

from __future__ import annotations

import re
import string
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrecon.llm.shared import Memo, merge_word, tokenizer

# A space between two other characters always begins a pre-token, so a text can be cut there.
_CUT = re.compile(r"(?<=\S) (?=\S)")
_RUN = re.compile(r"\s\s")


def whole_tokens(path: str) -> frozenset[str]:
    """The vocabulary strings that are one pre-token and encode alone as one token."""
    tok = tokenizer(path)
    special = {t.content for t in tok.get_added_tokens_decoder().values()}
    strings = sorted({tok.decode([i]) for i in range(tok.get_vocab_size())} - special - {""})
    strings = [s for s in strings if "�" not in s]
    return frozenset(
        s for s, e in zip(strings, tok.encode_batch(strings, add_special_tokens=False), strict=True)
        if len(e) == 1 and len(tok.pre_tokenizer.pre_tokenize_str(s)) == 1
    )


class _Counter:
    """Counts the tokens of texts; lives as long as its Python worker."""

    def __init__(self, path: str, whole: frozenset[str]):
        self.tok, self.whole = tokenizer(path), whole
        special = sorted((t.content for t in self.tok.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        self.merge = merge_word(self.tok)
        self.pieces = Memo(self._piece)

    def _piece(self, memo: Memo, piece: str) -> int:
        if piece in self.whole:
            return 1
        word = piece.rstrip(string.punctuation)
        if word.removeprefix(" ").isalpha():  # what follows the letters is a pre-token of its own
            return memo[word] + memo[piece[len(word) :]] if word != piece else len(self.merge(piece))
        return len(self.tok.encode(piece, add_special_tokens=False))

    def count(self, text: str) -> int:
        if self.special and self.special.search(text):
            parts = self.special.split(text)
            return len(parts) - 1 + sum(map(self._count, parts))
        return self._count(text)

    def _count(self, text: str) -> int:
        if not text:
            return 0
        first, *rest = _CUT.split(text) if _RUN.search(text) else text.split(" ")
        pieces = self.pieces
        return (pieces[first] if first else 0) + sum(map(pieces.__getitem__, [" " + x for x in rest]))


@lru_cache(maxsize=2)
def _counter(path: str, whole: frozenset[str]) -> _Counter:
    return _Counter(path, whole)


def n_tokens(text: Column | str, tokenizer_path: str) -> Column:
    """The number of tokens of ``text`` without begin, end or added special tokens; null counts as empty."""
    whole = whole_tokens(tokenizer_path)

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        counter = _counter(tokenizer_path, whole)
        return pa.array([counter.count(t.as_py() or "") for t in texts], pa.int64())

    return count(text)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    A null text counts as empty: 0 bytes, 0 tokens. Null and repeated ids keep their rows.
    """
    return docs.select(
        F.col(id_col),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        n_tokens(text_col, tokenizer_path).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
