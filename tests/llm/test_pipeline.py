"""The corpus pipeline on a small folder of made-up documents with odd rows."""

from __future__ import annotations

import random

import corpus_pipeline
from payrecon.llm.shared import saved


def test_each_stage_keeps_what_it_should(spark, scratch):
    r = random.Random(8)
    sounds = {"aa": ["ka", "to", "mi", "su"], "bb": ["schl", "erg", "ung", "ein"]}
    text = lambda lang, n=60: " ".join("".join(r.choices(sounds[lang], k=3)) for _ in range(n)) + "."
    clean = [(i, text(lang), lang) for i, lang in enumerate(["aa", "bb"] * 40)]
    question, first = text("aa", 40) + " " + text("aa", 12), clean[0][1]
    near = first.rsplit(" ", 1)[0] + " other."
    odd = [(100, None, "aa"), (101, "", None), (102, " 12 % \n", "bb"), (103, first.replace(" ", "\n"), "aa"), (104, near, "aa"), (105, f"{text('aa')} {question} {text('aa')}", "aa"), (106, text("bb", 5000), None), (106, text("bb", 30), None), (None, text("aa"), None)]
    docs = spark.createDataFrame([(i, t, lang, "s", 1, "mine") for i, t, lang in clean + odd], "doc_id long, text string, lang string, source string, n_chars long, row_key string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, question), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    want = [i for i, _, _ in clean + odd]
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for (name, stage), gone in zip(corpus_pipeline.STAGES, ([100, 101, 102], [103], [104], [105], []), strict=True):
        before, docs = docs, saved(stage(spark, docs, scratch), "stage")
        want = [i for i in want if i not in gone]
        if name != "packing":
            assert docs.columns == before.columns and {x["row_key"] for x in docs.select("row_key").distinct().collect()} == {"mine"}
            assert sorted((x["doc_id"] for x in docs.select("doc_id").collect()), key=str) == sorted(want, key=str)
    whole = docs.where("piece = 0").select("doc_id").collect()
    assert sorted((x["doc_id"] for x in whole), key=str) == sorted(want, key=str)
    assert corpus_pipeline.run(spark, scratch).count() == docs.count()
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, before.limit(0), scratch).count() == 0
