"""Importance resampling against plain Python, on made-up and given texts."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from touchline.llm import importance_sample as I

SCHEMA = "doc_id bigint, text string, score string, place int"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return len(words), [" ".join(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]


def plain(docs, target, percent=5):
    bucket = lambda run: zlib.crc32(run.encode()) % 10000
    s, t = (Counter(bucket(r) for text in texts for r in runs(text)[1])
            for texts in ([text for _, text in docs], target))
    S, T = sum(s.values()), sum(t.values())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (S + 10000) / ((s[b] + 1) * (T + 10000))))
            for b in range(10000)]
    out = []
    for doc_id, text in docs:
        n, found = runs(text)
        weight = sum(gain[bucket(r)] for r in found)
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append((doc_id, len(found), weight, score, n))
    long = sorted((r for r in out if r[4] >= 20), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: i + 1 for i, r in enumerate(long[:percent * len(long) // 100])}
    return sorted((*r[:4], rank.get(r[0])) for r in out)


@pytest.mark.parametrize("percent,keys", [(5, I.KEYS), (40, 7), (100, 50)])
def test_equals_plain_python(spark, monkeypatch, percent, keys):
    rng = np.random.default_rng(4)
    words = ["Alpha", "beta", "gamma-delta", "É", "x9", "日本", "the", "of", "a_b", "\x00z"]
    docs = [(int(i), " ".join(rng.choice(words, rng.integers(0, 60)))) for i in range(300)]
    docs += [(400, None), (401, ""), (402, "one"), (403, "word " * 30_000), (404, "...\n" * 50)]
    target = ["Alpha beta the", None, "", "x9 日本 of alpha beta"]
    run = I.medians

    def small(pivot):
        def go(batches):
            I.KEYS = keys
            yield from run(pivot)(batches)
        return go

    monkeypatch.setattr(I, "medians", small)
    got = I.resample(spark.createDataFrame([(*d, "x", 1) for d in docs], SCHEMA).repartition(5),
                     spark.createDataFrame([(t,) for t in target], "text string"), percent).collect()
    assert sorted(tuple(r) for r in got) == plain(docs, target, percent)


def test_repeated_rows_and_missing_ids(spark):
    text = "some words that stand here twenty times over " * 4
    docs = spark.createDataFrame([(1, text, "x", 1)] * 10 + [(None, text, "x", 1)], SCHEMA)
    target = spark.createDataFrame([], "text string")
    got = I.resample(docs, target, 50).collect()
    assert len(got) == 11 and sorted(r.rank for r in got if r.rank) == [1, 2, 3, 4, 5]
    assert [r.score for r in got if r.doc_id is None] == [None]
    assert I.resample(docs.where("doc_id > 1"), target).collect() == []


def test_documents_equal_plain_python(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    read = lambda name, *columns: [tuple(r) for r in spark.read.parquet(
        os.path.join(folder, f"{name}.parquet")).select(*columns).collect()]
    want = plain(read("documents", "doc_id", "text"), [t for t, in read("benchmark", "text")])
    assert sorted(tuple(r) for r in I.document_resample(spark, folder).collect()) == want
