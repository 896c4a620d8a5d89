"""The quality model on held-out documents and on odd rows."""

import os

import numpy as np

from touchline.llm.quality_model import document_quality, fit, quality_scores


def test_held_out_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    scores = document_quality(spark, folder)
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    rows = scores.where("held_out").join(labels, "doc_id").collect()
    right = np.mean([r.predicted == r.quality for r in rows])
    majority = np.mean([r.quality for r in rows])
    assert len(rows) > 50 and right > max(majority, 1 - majority) + 0.05
    assert scores.count() == spark.read.parquet(os.path.join(folder, "documents.parquet")).count()


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, None, 1, "x"), (2, "", 1, "x"), (None, "no id", 1, "x"), (3, "good words here", 1, "x"),
         (3, "good words here", 1, "x"), (4, "BAD!! " * 50_000, 1, "x")],
        "doc_id bigint, text string, score int, quality string")
    labels = spark.createDataFrame([(1, 1), (3, 1), (4, 0), (4, None), (9, 1), (None, 0), (3, 7)],
                                   "doc_id bigint, quality int")
    got = quality_scores(docs, labels).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in got) == [
        (False, 1), (False, 2), (False, 3), (False, 3), (False, 4), (True, 0)]
    assert all(0 <= r.score <= 1 for r in got)
    assert {r.score for r in quality_scores(docs, labels.where("false")).collect()} == {0.5}
    assert quality_scores(docs.where("false"), labels).collect() == []


def test_temperature_calibrates_noisy_labels():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(6000, 5))
    chance = 1 / (1 + np.exp(-2 * x[:, 0]))
    network = fit(x[:3000], (rng.random(3000) < chance[:3000]).astype(float))
    assert np.abs(network.probabilities(x[3000:]) - chance[3000:]).mean() < 0.08
