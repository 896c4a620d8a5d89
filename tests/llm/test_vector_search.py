"""Nearest vectors against a comparison with every row, on made-up vectors."""

import math

import numpy as np
import pytest

from touchline.llm import vector_search as V

SCHEMA = "vec_id bigint, embedding array<float>, score int, ids string"


def plain(rows, asked, k):
    whole = {}
    for vec_id, vector, *_ in rows:
        if vec_id is not None and vector is not None and all(
                x is not None and math.isfinite(x) for x in vector):
            vector = [float(np.float32(x)) for x in vector]
            whole[vec_id] = min(vector, whole.get(vec_id, vector))
    ints = {i: [math.floor(1024 * x) for x in v] for i, v in whole.items()}
    out = set()
    for q in asked & set(ints):
        scores = sorted((-sum(a * b for a, b in zip(ints[q], v)), i)
                        for i, v in ints.items() if i != q)
        out |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])}
    return out


@pytest.mark.parametrize("shard,leaf,block", [(V.SHARD_ROWS, V.LEAF_ROWS, V.QUERY_BLOCK), (90, 8, 7)])
def test_equals_all_pairs(spark, monkeypatch, shard, leaf, block):
    rng = np.random.default_rng(6)
    rows = [(int(i), rng.normal(size=6).round(1).tolist(), 1, "x") for i in range(700)]
    rows += [rows[3], rows[100], (5, [9.0] * 6, 1, "x"), (800, None, 1, "x"), (None, [1.0] * 6, 1, "x"),
             (900, [1.0, None], 1, "x"), (1000, [1.0, math.nan], 1, "x"), (1100, [math.inf], 1, "x"),
             (1200, [0.5, 0.5], 1, "x"), (1300, [], 1, "x"), (1400, [3e6] * 6, 1, "x")]
    monkeypatch.setattr(V, "QUERY_BLOCK", block)
    vectors = spark.createDataFrame(rows, SCHEMA)
    plant = V.plant_trees

    def small(batches):
        V.SHARD_ROWS, V.LEAF_ROWS = shard, leaf
        yield from plant(batches)

    monkeypatch.setattr(V, "plant_trees", small)
    got = V.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0")).collect()
    want = plain(rows, {i for i in range(0, 1500, 50)}, 10)
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_few_and_no_rows(spark):
    few = spark.createDataFrame([(0, [1.0], 1, "x"), (1, [2.0], 1, "x")], SCHEMA)
    assert [tuple(r) for r in V.nearest_vectors(few, few.where("vec_id = 0")).collect()] == [
        (0, 1, 1, 2 * 1024 * 1024)]
    none = few.where("vec_id > 9")
    assert V.nearest_vectors(none, none).collect() == []


def test_products_that_cancel_out(monkeypatch):
    monkeypatch.setattr(V, "LEAF_ROWS", 1)
    rng = np.random.default_rng(8)
    for _ in range(40):
        rows = np.floor(rng.normal(size=(60, 8)) * 1e5 * 1024)
        query = np.floor(rng.normal(size=8) * 1e5 * 1024)
        rows[:, 0] = np.floor(-(rows[:, 1:] @ query[1:]) / query[0])  # all products are near 0
        best = V.Best(-1, 3, -np.inf)
        V.search(V.grow(np.arange(60), rows), query[None], [best])
        scores = [sum(int(a) * int(b) for a, b in zip(r, query)) for r in rows]
        assert best.ids.tolist() == sorted(range(60), key=lambda i: (-scores[i], i))[:3]
