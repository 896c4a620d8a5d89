"""The toxicity model on held-out documents, its parts against plain calculations, odd rows."""

import os

import numpy as np

from touchline.llm import toxicity as T


def test_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    scores = T.document_toxicity(spark, folder)
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    rows = scores.where("held_out").join(labels, "doc_id").collect()
    toxic = [r.predicted for r in rows if r.toxic]
    assert len(toxic) > 50 and np.mean(toxic) > 0.85
    assert np.mean([r.predicted for r in rows if not r.toxic]) < 0.01


def test_learns_words_that_no_list_has(spark):
    # made-up texts: "grumbl..." stands for an insult that only the labels reveal
    plain = [f"the {a} sees a {b} over there" for a in ("cat", "dog", "bird") for b in range(40)]
    docs = [(i, t) for i, t in enumerate(plain)] + [(200 + i, f"{t} you grumbl{i}") for i, t in
                                                    enumerate(plain)]
    table = spark.createDataFrame(docs, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i >= 200)) for i, _ in docs if i % 2], "doc_id int, toxic int")
    got = {r.doc_id: r.score for r in T.toxicity_scores(table, labels).collect()}
    assert all((got[i] > 0.8) == (i >= 200) for i, _ in docs)


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, None, 1, "x"), (2, "", 1, "x"), (None, "no id", 1, "x"), (3, "you IDIOT!!", 1, "x"),
         (3, "you IDIOT!!", 1, "x"), (4, "calm " * 50_000, 1, "x"), (5, "x" * 300_000, 1, "x")],
        "doc_id bigint, text string, score int, toxic string")
    labels = spark.createDataFrame([(1, 0), (3, 1), (4, 0), (4, None), (9, 1), (None, 0), (3, 7)],
                                   "doc_id bigint, toxic int")
    got = T.toxicity_scores(docs, labels).collect()
    assert sorted(r.doc_id or 0 for r in got) == [0, 1, 2, 3, 3, 4, 5]
    assert all(0 <= r.score <= 1 for r in got)
    assert {r.score for r in T.toxicity_scores(docs, labels.where("false")).collect()} == {0.5}
    assert T.toxicity_scores(docs.where("false"), labels).collect() == []


def test_features_of_one_text():
    text = "You are such an 1d10t said she CALMLY and left me . worthless !!".encode()
    x = T.features([text, b""], T.Facts({}))
    n = len(text.split())
    # made up: one disguised insult and one plain; only the first is within reach of "You"
    assert np.allclose(x[0, :8], np.array([2, 0, 0, 0, 1, 1, 1, 1]) / n)
    assert not x[1].any()
    near = T.features([b"you fool", b"you", b"fool"], T.Facts({}))
    assert near[:, 3].tolist() == [0.5, 0, 0]


def test_isotonic_curve_equals_best_rising_steps():
    rng = np.random.default_rng(3)
    at, y = np.arange(9.0), rng.integers(0, 2, 9).astype(float)
    # min-max formula of isotonic regression
    want = [max(min(y[a:b + 1].mean() for b in range(i, 9)) for a in range(i + 1)) for i in range(9)]
    places, chance = T.isotonic(at, y)
    assert np.allclose(sorted(set(want)), chance) and np.all(np.diff(places) > 0)
