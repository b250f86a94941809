"""Helpers that several operations use."""

from __future__ import annotations

from functools import lru_cache

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrecon.sources.tables import new_run_folder, work_folder


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared work folder and read back.

    This cuts the lineage: what follows reads committed files, so row numbers and other
    values that depend on how tasks ran stay the same when an executor is lost.
    """
    path = new_run_folder(work_folder(df.sparkSession), name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Memo(dict):
    """Remembers ``compute(key)`` for keys of up to 40 letters or bytes; starts afresh at ``most`` keys, so memory is bounded."""

    def __init__(self, compute, most: int = 1_000_000):
        super().__init__()
        self.compute, self.most = compute, most

    def __missing__(self, key):
        value = self.compute(self, key)
        if len(key) <= 40:
            if len(self) >= self.most:
                self.clear()
            self[key] = value
        return value


@lru_cache(maxsize=4)
def tokenizer(path: str):
    """The tokenizer in a ``tokenizers`` file, loaded once per process.

    Padding and truncation stay off, and special strings inside a text are treated as the
    library does by default.
    """
    from tokenizers import Tokenizer

    loaded = Tokenizer.from_file(path)
    loaded.no_padding()
    loaded.no_truncation()
    return loaded


# Byte-level BPE writes each byte as one character: printable bytes as themselves, the others from 256 on.
_PLAIN = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_CHARS = {b: 256 + n for n, b in enumerate(b for b in range(256) if b not in _PLAIN)}


def merge_word(tok):
    """A function from one normalised pre-token to its tokens, without the cost of a whole encoding."""
    merge = tok.model.tokenize
    return lambda word: merge(word.encode().decode("latin-1").translate(_BYTE_CHARS))


def unused_name(df: DataFrame, name: str = "row_key") -> str:
    """``name``, with as many underscores as make it differ from all columns."""
    while name in map(str.lower, df.columns):
        name += "_"
    return name


def with_row_key(docs: DataFrame, id_col: str, key: str) -> DataFrame:
    """Adds a key that tells all rows apart, also those that repeat an id, and sorts as the id does.

    It consists of the id and the row's place in its file; a table that isn't read from files
    is stored first.
    """
    place = ["_metadata.file_path", "_metadata.row_index"]
    try:
        docs.select(*place)
    except AnalysisException:
        docs = saved(docs, "rows")
    return docs.withColumn(key, F.struct(F.col(id_col).alias("id"), F.xxhash64(place[0]).alias("file"), F.col(place[1]).alias("row")))
