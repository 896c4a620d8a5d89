"""Clusters of integer vectors around centroids, with a progressive search for the nearest.

Vectors and centroids go through a Walsh-Hadamard transform, which keeps integers exact and
squared distances in proportion. Its coefficients are put in order from coarse to fine, so
the first few hold most of a distance. The search adds up squared coefficient differences
in that order. The centroid that leads after the first ones is finished at once, and any
other whose sum exceeds that distance drops out. Those that remain are finished on all
coefficients, so every distance is exact.

The vectors are transformed and stored once. Each round reads them where they lie and
shuffles only one sum for each task, centroid and component.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.session import staged
from touchline.sources.tables import read_table

WIDTH = 64
SCALE = 1024
CENTROIDS = 8
ROUNDS = 10
SEED = 3
STEPS = (0, 2, 8, 24, WIDTH)  # coefficients after which centroids may drop out
ROWS = 4096  # vectors that are compared at once
# Components below this keep every sum of squared coefficients within a long.
EXACT = 1 << 24

VECTORS = "vec_id bigint, vector binary"
SUMS = "cluster int, n bigint, sums array<decimal(38,0)>"
ASSIGNED = "vec_id bigint, cluster int, distance bigint"


def usable(vector: Column) -> Column:
    """True for vectors of WIDTH components, none of them null, infinite or NaN."""
    return F.coalesce(F.size(vector) == WIDTH, F.lit(False)) & F.forall(
        vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))


def hadamard(vectors: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row, coarse coefficients (few sign changes) first."""
    out, half = vectors.copy(), 1
    while half < WIDTH:
        pairs = out.reshape(len(out), -1, 2, half)
        out = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2) \
            .reshape(len(out), WIDTH)
        half *= 2
    return out[:, COARSE_FIRST]


def sign_changes(row: int) -> int:
    signs = [bin(row & i).count("1") & 1 for i in range(WIDTH)]
    return sum(a != b for a, b in zip(signs, signs[1:]))


COARSE_FIRST = sorted(range(WIDTH), key=sign_changes)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid and the squared distance to it, from transformed rows."""
    n, k = len(vectors), len(centroids)

    def apart(row: np.ndarray, centroid: np.ndarray, first: int, last: int) -> np.ndarray:
        return ((vectors[row, first:last] - centroids[centroid, first:last]) ** 2).sum(axis=1)

    row, centroid = np.repeat(np.arange(n), k), np.tile(np.arange(k), n)
    sums = apart(row, centroid, 0, STEPS[1])
    leader, every = sums.reshape(n, k).argmin(axis=1), np.arange(n)
    most = sums.reshape(n, k)[every, leader] + apart(every, leader, STEPS[1], WIDTH)
    for first, last in zip(STEPS[1:], STEPS[2:]):
        left = sums <= most[row]
        row, centroid = row[left], centroid[left]
        sums = sums[left] + apart(row, centroid, first, last)
    order = np.lexsort((centroid, sums, row))
    best = order[np.searchsorted(row[order], every)]
    return centroid[best], sums[best] // WIDTH


def to_integers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """floor(1024 x) of each component, as long integers."""
    for batch in batches:
        flat = batch.column("embedding").flatten().to_numpy(zero_copy_only=False)
        rows = np.floor(flat.astype(np.float64) * SCALE).astype(np.int64).reshape(-1, WIDTH)
        yield pa.RecordBatch.from_pydict({
            "vec_id": batch.column("vec_id"),
            "vector": pa.array([r.tobytes() for r in rows], pa.binary())})


def assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) \
        -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of the batches with their vectors, nearest centroids and squared distances."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            part = batch.slice(start, ROWS)
            vectors = np.frombuffer(b"".join(part.column("vector").to_pylist()), np.int64) \
                .reshape(-1, WIDTH)
            # beyond the exact range of long integers, Python's own take over
            large = max(np.abs(vectors).max(), np.abs(centroids).max()) >= EXACT
            kind = object if large else np.int64
            yield part, vectors, *nearest(hadamard(vectors.astype(kind)),
                                          hadamard(centroids.astype(kind)))


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the exact floor of each cluster's average."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(centroids), dtype=np.int64)
        sums = np.zeros((len(centroids), WIDTH), dtype=object)
        for _, rows, cluster, _ in assigned(batches, centroids):
            for c in np.unique(cluster):
                own = rows[cluster == c]
                counts[c] += len(own)
                # 2^12 rows at once: halves of 32 bits can't overflow a long
                sums[c] += (own >> 32).sum(axis=0).astype(object) * 2**32 \
                    + (own & 0xFFFFFFFF).sum(axis=0).astype(object)
        full = np.flatnonzero(counts)
        kind = pa.list_(pa.decimal128(38, 0))
        yield pa.RecordBatch.from_pydict({
            "cluster": pa.array(full, pa.int32()), "n": pa.array(counts[full], pa.int64()),
            "sums": pa.array([sums[c].tolist() for c in full], kind)})

    shares = vectors.mapInArrow(add, SUMS)
    totals = shares.select("cluster", "n", F.posexplode("sums").alias("place", "part")) \
        .groupBy("cluster", "place").agg(
            F.sum("n").alias("n"), F.sum("part").cast("decimal(38,0)").alias("total"))
    out = centroids.copy()
    for row in totals.collect():  # one row for each centroid and component
        out[row.cluster, row.place] = int(row.total) // row.n
    return out


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes."""
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(hashed.asc_nulls_last(), "vector").limit(k).collect()
    return np.frombuffer(b"".join(r.vector for r in rows), np.int64).reshape(-1, WIDTH)


def centroid_clusters(vectors: DataFrame, k: int = CENTROIDS, rounds: int = ROUNDS,
                      seed: int = SEED) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, cluster, distance) for the usable rows of ``vectors``, and the final centroids.

    Components count as floor(1024 x). Clusters start at the ``k`` vectors whose ids have the
    smallest hashes (all vectors, if there are fewer). Each round gives every vector to its
    nearest centroid, ties to the smaller number, and moves each centroid to the floor of its
    vectors' average; one without vectors stays. ``distance`` is squared and has to fit into
    a long.

    Rows without an embedding, of another length than 64, or with a null, infinite or NaN
    component take no part. Repeated rows count each; rows without an id are clustered but
    start a cluster only after all others. Other columns are not read; an empty table gives
    an empty result.
    """
    rows = staged(
        vectors.where(usable(F.col("embedding"))).select(
            F.col("vec_id").cast("bigint").alias("vec_id"),
            F.col("embedding").cast("array<double>").alias("embedding"))
        .mapInArrow(to_integers, VECTORS), "integer_vectors")
    centroids = first_centroids(rows, k, seed)
    if not len(centroids):
        return rows.sparkSession.createDataFrame([], ASSIGNED), centroids
    for _ in range(rounds):
        centroids = moved(rows, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, cluster, distance in assigned(batches, centroids):
            yield pa.RecordBatch.from_pydict({
                "vec_id": part.column("vec_id"), "cluster": pa.array(cluster, pa.int32()),
                "distance": pa.array(distance, pa.int64())})

    return rows.mapInArrow(assign, ASSIGNED), centroids


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding, with the inertia and a digest of the final centroid."""
    found, centroids = centroid_clusters(read_table(spark, tables_dir, "embeddings"))
    found = staged(found, "clusters")
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
               for i, c in enumerate(centroids.tolist())]
    totals = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    inertia = {r.cluster: r.cluster_inertia for r in totals}  # one for each centroid
    facts = spark.createDataFrame(
        [(i, inertia.get(i, 0), sum(inertia.values()), digest) for i, digest in digests],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return found.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
