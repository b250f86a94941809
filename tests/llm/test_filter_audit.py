"""The filter audit against filtering in every order, on made-up texts."""

from __future__ import annotations

import re
from itertools import permutations

import numpy as np

from payrecon.llm import filter_audit

SCHEMA = "doc_id long, text string, source string, part string, failed int, label string"


def test_positional_popcount():
    r = np.random.default_rng(2)
    words, copies = r.integers(0, 1 << 32, 500, dtype=np.uint32), r.integers(0, 40, 500)
    want = [(copies * ((words >> np.uint32(k)) & 1)).sum() for k in range(32)]
    assert filter_audit.positional_popcount(words, copies).tolist() == want
    assert filter_audit.positional_popcount(words[:0], copies[:0]).tolist() == [0] * 32


def failed(text: str, seen: set[str]) -> str:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    fails = {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": re.search(r"[#$%&*|]", text), "E": text in seen,
    }
    return "".join(k for k, v in fails.items() if v)


def test_every_order(spark):
    long = " ".join(f"w{k}" for k in range(250))
    texts = [None, "", "", "a", " a\t", long, long, long + " |", long.upper(), "w " * 300, "w " * 300, "É" * 300, "A", long + "\x0b#", long, "A b c"]
    docs = [(i, t, ("x", "y", None)[i % 3], "clash", 7, "clash") for i, t in enumerate(texts)]
    labels = spark.createDataFrame([(i, i % 2, i % 5 == 0 and 1 or None) for i in range(0, 16)] + [(5, 0, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    seen, rows = set(), []
    for i, t, part, *_ in docs:
        rows.append((part or "", failed(t or "", seen), i % 2 == 1, i % 5 == 0))
        seen.add(t or "")
    want, by_filter = {}, {}
    for part in ("x", "y", ""):
        own = [r for r in rows if r[0] == part]
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone, left = [r for r in left if f in r[1]], [r for r in left if f not in r[1]]
                redundant, alone = sum(f in r[1] for r in own) - len(gone), sum(r[1] == f for r in own)
                want[part, "".join(order), step] = (len(left), len(gone), redundant, alone, sum(r[2] for r in gone), sum(r[3] for r in gone))
                by_filter[part, f] = by_filter.get((part, f), 0) + len(gone)
    df = spark.createDataFrame(docs, SCHEMA).repartition(4)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.audit_filters(df, labels).collect()}
    assert found == {k: (*v, by_filter[k[0], k[1][k[2] - 1]]) for k, v in want.items()}
    assert filter_audit.audit_filters(df.limit(0), labels).count() == 0


def test_rows_without_an_id(spark):
    """A text's row with an id comes before those without; among these none is a copy."""
    docs = spark.createDataFrame([(None, "a", "x"), (1, "a", "x"), (None, "b", "x"), (None, "b", "x")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    (first,) = filter_audit.audit_filters(docs, labels, {"A": "false"}).where("filter_order = 'EA' and step = 1").collect()
    assert (first["kept"], first["removed"]) == (3, 1)
