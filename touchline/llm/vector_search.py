"""Exact search for the vectors with the largest inner products, with KD-trees.

Vectors are spread over shards and each shard is split at medians into a KD-tree whose
nodes keep tight bounding boxes. A box and a query bound every inner product inside the
box, so a search opens nodes in the order of their bounds and stops at the first one
below the k-th best score so far. That score passes from tree to tree within a task, and
starts from a search of one tree that all tasks get. Queries come in blocks of fixed size.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.texts import offsets
from touchline.session import fresh_store, staged
from touchline.sources.tables import read_table

K = 10
SCALE = 1024
QUERY_EVERY = 100
SHARD_ROWS = 8192
LEAF_ROWS = 256
QUERY_BLOCK = 4096
EXACT = 2.0 ** 53

TREE = ("ids binary, vectors binary, width int, low binary, high binary, first binary, "
        "last binary, child binary")
FOUND = "query_id bigint, vec_id bigint, score bigint"


def usable(vector: Column) -> Column:
    """True for vectors without null, infinite or NaN components."""
    return vector.isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))


def to_integers(vectors: pa.Array) -> np.ndarray:
    """floor(1024 x) of each component, as exact doubles; short vectors are filled with 0."""
    sizes = np.diff(vectors.offsets.to_numpy())
    flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    table = np.zeros((len(sizes), int(sizes.max(initial=0))))
    table[np.repeat(np.arange(len(sizes)), sizes),
          np.arange(len(flat)) - np.repeat(offsets(sizes)[:-1], sizes)] = flat
    return table


def grow(ids: np.ndarray, vectors: np.ndarray) -> dict:
    """A KD-tree as arrays: node i holds rows first[i]:last[i] and has children child[i], +1."""
    order, spans, child, low, high = np.arange(len(ids)), [(0, len(ids))], [], [], []
    for first, last in spans:  # grows while it runs
        rows = vectors[order[first:last]]
        low.append(rows.min(axis=0))
        high.append(rows.max(axis=0))
        if last - first <= LEAF_ROWS:
            child.append(0)
            continue
        axis, middle = int(np.argmax(high[-1] - low[-1])), (last - first) // 2
        order[first:last] = order[first:last][np.argpartition(rows[:, axis], middle)]
        child.append(len(spans))
        spans += [(first, first + middle), (first + middle, last)]
    first, last = np.array(spans, dtype=np.int64).T
    return {"ids": ids[order], "vectors": vectors[order], "width": vectors.shape[1],
            "low": np.array(low), "high": np.array(high), "first": first, "last": last,
            "child": np.array(child, dtype=np.int64)}


def plant_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, SHARD_ROWS):
            part = batch.slice(start, SHARD_ROWS)
            tree = grow(part.column("vec_id").to_numpy(), to_integers(part.column("embedding")))
            yield pa.RecordBatch.from_pydict({
                k: pa.array([v], pa.int32()) if k == "width" else pa.array([v.tobytes()], pa.binary())
                for k, v in tree.items()})


def read_tree(row: dict) -> dict:
    width = row["width"]
    tree = {k: np.frombuffer(row[k], np.int64) for k in ("ids", "first", "last", "child")}
    shape = {"vectors": len(tree["ids"]), "low": len(tree["first"]), "high": len(tree["first"])}
    return tree | {k: np.frombuffer(row[k]).reshape(n, width) for k, n in shape.items()}


def exact_products(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products as integers; beyond 2^53, where doubles round, by integer arithmetic."""
    scores = rows @ query
    if len(scores) and (np.abs(rows) @ np.abs(query)).max() >= EXACT:
        return rows.astype(np.int64) @ query.astype(np.int64)
    return scores.astype(np.int64)


class Best:
    """The k best (score, id) of one query so far; ties go to the smaller id."""

    def __init__(self, query_id: int, k: int, least: float) -> None:
        self.query_id, self.k, self.least = query_id, k, least
        self.scores, self.ids = np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = (scores >= self.least) & (ids != self.query_id)
        if good.any():
            scores = np.concatenate((self.scores, scores[good]))
            ids = np.concatenate((self.ids, ids[good]))
            best = np.lexsort((ids, -scores))[:self.k]
            self.scores, self.ids = scores[best], ids[best]
            if len(best) == self.k:
                self.least = max(self.least, self.scores[-1])


def search(tree: dict, queries: np.ndarray, best: list[Best]) -> None:
    """Best-first search of one tree for every query."""
    width = max(tree["vectors"].shape[1], queries.shape[1])
    fill = lambda a: np.pad(a, ((0, 0), (0, width - a.shape[1])))
    queries, vectors = fill(queries), fill(tree["vectors"])
    # a box reaches its largest product at its upper side where the query is positive
    bounds = (np.maximum(queries, 0) @ fill(tree["high"]).T
              + np.minimum(queries, 0) @ fill(tree["low"]).T)
    # large products can cancel out, but their rounding beyond 2^53 stays
    bounds += 1e-9 * (np.abs(queries) @ np.maximum(np.abs(fill(tree["high"])),
                                                   np.abs(fill(tree["low"]))).T)
    first, last, child = tree["first"].tolist(), tree["last"].tolist(), tree["child"].tolist()
    for query, bound, own in zip(queries, bounds.tolist(), best, strict=True):
        todo = [(-bound[0], 0)]
        while todo and -todo[0][0] >= own.least:
            node = heapq.heappop(todo)[1]
            if child[node]:
                for k in (child[node], child[node] + 1):
                    heapq.heappush(todo, (-bound[k], k))
            else:
                rows = slice(first[node], last[node])
                own.add(exact_products(vectors[rows], query), tree["ids"][rows])


def searching(block, k: int):
    """Searches a task's trees for a broadcast block of (query ids, vectors, least scores)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries, least = block.value
        best = [Best(i, k, s) for i, s in zip(ids.tolist(), least.tolist(), strict=True)]
        for batch in batches:
            for row in range(batch.num_rows):
                search(read_tree(batch.slice(row, 1).to_pylist()[0]), queries, best)
        yield pa.RecordBatch.from_pydict({
            "query_id": pa.array(np.repeat(ids, [len(b.ids) for b in best]), pa.int64()),
            "vec_id": pa.array(np.concatenate([b.ids for b in best]), pa.int64()),
            "score": pa.array(np.concatenate([b.scores for b in best]), pa.int64())})
    return run


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best rows of ``vectors`` for each query.

    Both tables have vec_id and embedding; components count as floor(1024 x), the score is
    their inner product, and ties go to the smaller vec_id. A query doesn't find its own id.

    Rows without an id take no part, nor do vectors that are null or hold a null, infinite
    or NaN component. Of rows that share an id the smallest vector counts. Short vectors are
    filled up with 0. Scores have to fit into a long. Other columns are not read. With fewer
    than ``k`` others, all are returned; an empty table gives an empty result.
    """
    def distinct(rows: DataFrame) -> DataFrame:
        return rows.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))) \
            .groupBy(F.col("vec_id").cast("bigint").alias("vec_id")) \
            .agg(F.min(F.col("embedding").cast("array<double>")).alias("embedding"))

    spark = vectors.sparkSession
    trees = staged(distinct(vectors).mapInArrow(plant_trees, TREE), "vector_trees")
    asked = staged(distinct(queries), "query_vectors")
    blocks = -(-asked.count() // QUERY_BLOCK)
    results = fresh_store(spark, "nearest_vectors")
    spark.createDataFrame([], FOUND).write.parquet(results)
    for i in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == i).toArrow() \
            .combine_chunks()  # about QUERY_BLOCK rows
        if not own.num_rows:
            continue
        ids = own["vec_id"].to_numpy()
        table = to_integers(own["embedding"].combine_chunks())
        least = np.full(len(ids), -np.inf)
        start = spark.sparkContext.broadcast((ids, table, least))
        first = trees.limit(1).mapInArrow(searching(start, k), FOUND).groupBy("query_id").agg(
            F.min("score").alias("least"), F.count(F.lit(1)).alias("n")).where(F.col("n") == k)
        known = {r.query_id: r.least for r in first.collect()}
        least = np.array([known.get(q, -np.inf) for q in ids.tolist()])
        block = spark.sparkContext.broadcast((ids, table, least))
        trees.mapInArrow(searching(block, k), FOUND).write.mode("append").parquet(results)
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return spark.read.schema(FOUND).parquet(results) \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
