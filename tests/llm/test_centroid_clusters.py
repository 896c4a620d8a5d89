"""Clusters against a plain search over all centroids, on made-up vectors and the test table."""

import hashlib
import math
import os

import numpy as np

from touchline.llm import centroid_clusters as C

SCHEMA = "vec_id bigint, embedding array<float>, cluster string"


def plain(rows, k=8, rounds=10):
    """{vec_id: (cluster, distance)} and the centroids, with Python's integers only."""
    kept = [(i, [math.floor(1024 * float(np.float32(x))) for x in v]) for i, v, *_ in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    start = sorted(kept, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())[:k]
    centroids = [v for _, v in start]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))
                for _, v in kept]

    for _ in range(rounds):
        found = assign()
        for n in range(len(centroids)):
            own = [v for (_, v), (_, c) in zip(kept, found) if c == n]
            if own:
                centroids[n] = [sum(x) // len(own) for x in zip(*own)]
    return sorted((i, c, d) for (i, _), (d, c) in zip(kept, assign())), centroids


def test_equals_plain_search(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(5, 64))
    rows = [(i, (centres[i % 5] + rng.normal(size=64) * 0.4).tolist(), "x") for i in range(400)]
    rows += [rows[7], rows[7], (900, [0.0] * 64, "x"), (901, [0.0] * 64, "x")]
    odd = [(902, None, "x"), (903, [], "x"), (904, [1.0] * 63, "x"), (905, [1.0] * 63 + [None], "x"),
           (906, [math.nan] * 64, "x"), (907, [math.inf] * 64, "x")]
    want, centroids = plain(rows + odd)
    found, got = C.centroid_clusters(spark.createDataFrame(rows + odd, SCHEMA).repartition(3))
    assert sorted(tuple(r) for r in found.collect()) == want
    assert got.tolist() == centroids


def test_huge_components_stay_exact(spark):
    rows = [(i, [float(x) for x in np.roll([40_000.5] * 3 + [-9.25] * 61, i)], "x") for i in range(30)]
    want, centroids = plain(rows, k=4)
    found, got = C.centroid_clusters(spark.createDataFrame(rows, SCHEMA), k=4)
    assert sorted(tuple(r) for r in found.collect()) == want and got.tolist() == centroids


def test_few_and_no_rows(spark):
    few = spark.createDataFrame([(1, [1.0] * 64, "x"), (None, [2.0] * 64, "x")], SCHEMA)
    found, centroids = C.centroid_clusters(few)
    assert sorted(r.cluster for r in found.collect()) == [0, 1] and len(centroids) == 2
    assert centroids[0].tolist() == [1024] * 64
    found, centroids = C.centroid_clusters(few.where("vec_id > 5"))
    assert found.collect() == [] and len(centroids) == 0


def test_columns_of_the_query(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    rows = [tuple(r) for r in spark.read.parquet(os.path.join(folder, "embeddings.parquet"))
            .select("vec_id", "embedding").collect()]
    want, centroids = plain(rows)
    got = C.embedding_clusters(spark, folder).collect()
    assert sorted((r.vec_id, r.cluster, r.distance) for r in got) == want
    for r in got:
        assert r.inertia == sum(d for _, _, d in want)
        assert r.cluster_inertia == sum(d for _, c, d in want if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(
            ",".join(map(str, centroids[r.cluster])).encode()).hexdigest()
