"""The corpus pipeline on made-up rows."""

import numpy as np

import corpus_pipeline as P


def test_stages_keep_columns_and_take_effect(spark):
    text = lambda tag, n=80: " ".join(f"{tag}{i}" for i in range(n))
    line = "this line stands in two documents"
    rows = [(1, f"{text('a')}\n{line}", "en", "s", 9, 1), (2, f"{text('b')}\n{line}", "en", "s", 9, 1),
            (3, f"{text('a')} more", None, "s", None, 1), (4, "spam " * 300, "en", "s", 9, 1),
            (5, None, None, None, None, None), (None, text("c"), "en", "s", 9, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, "
                                       "n_chars long, kept int")
    seen = []
    for _, stage in P.STAGES:
        docs = stage(spark, docs, None)
        seen.append(docs)
    ids = [sorted((r.doc_id or 0) for r in d.collect()) for d in seen]
    assert ids[0] == [0, 1, 2, 3] and ids[1] == ids[0] and ids[2] == [0, 1, 2]
    assert all(d.columns == seen[0].columns for d in seen[:4])
    assert {r.doc_id: r.text.endswith(line) for r in seen[1].collect() if r.doc_id in (1, 2)} == {
        1: True, 2: False}
    assert all(len(np.frombuffer(r.ids, "<u4")) > 80 for r in seen[4].collect())


def test_columns_and_repeated_rows(spark):
    text = " ".join(f"word{i}" for i in range(90))
    docs = spark.createDataFrame(
        [(1, text, "s", "a", 7), (1, text, "s", "b", 7), (2, text + " x", "s", "c", 7),
         (3, text.upper()[::-1], "s", "d", 7), (None, text[::-1], "s", "e", 7)],
        "doc_id long, text string, source string, lines string, mix int")
    stages = dict(P.STAGES)
    assert sorted(r.lines for r in stages["line dedup"](spark, docs, None).collect()) == list("abcde")
    left = stages["near-duplicates"](spark, docs, None)
    assert left.columns == docs.columns and sorted(r.lines for r in left.collect()) == ["a", "d", "e"]
    mixed = stages["source mix"](spark, docs, None)
    assert mixed.columns == docs.columns and {r.mix for r in mixed.collect()} == {7}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in P.STAGES:
        docs = stage(spark, docs, None)
    assert docs.collect() == []
