"""Importance resampling: draws the documents that look most like a target collection.

Word runs of both collections are counted in a table of hashed buckets. A bucket's gain is
the log of how much more often the target has it; a document weighs the sum of its gains.
With random noise of the right shape added (Gumbel), the highest scores are a draw without
replacement whose chances follow the weights.

The lowest score drawn is found without sorting all documents. Each task gives the median
of its scores that are still in question and how many there are. The weighted median of
those medians has a guaranteed share of all scores on either side. Counting the scores above
it tells which side to drop, and so on until the exact score. Only the winners are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.texts import BLOCKS, as_bytes, chunks, offsets, summed_table, sums
from touchline.session import staged
from touchline.sources.tables import read_table

BUCKETS = 10_000
LONGEST_RUN = 3
LEAST_WORDS = 20
PERCENT = 5
SEED = 42
KEYS = 1 << 20  # scores behind one median

# Letters and digits stay, capitals become small, all other ASCII separates words.
WORDS = bytes(c if c > 127 or chr(c).isdigit() or chr(c).islower() else
              c + 32 if chr(c).isupper() else 32 for c in range(256))
WEIGHED = "doc_id bigint, n_words bigint, n_features bigint, weight bigint"
MEDIANS = "side int, n bigint, score bigint, doc_id bigint"


def run_buckets(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1, 2 and 3 words: the buckets of all runs, and where each text starts."""
    words = [t.translate(WORDS).split() for t in texts]
    sizes = np.array([len(w) for w in words], dtype=np.int64)
    flat = [w for ws in words for w in ws]
    after = [b" " + w for w in flat]
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(flat))  # words to the text's end
    codes = list(map(crc32, flat))
    for length in range(1, LONGEST_RUN + 1):
        if length > 1:  # a run's checksum goes on from that of the run without its last word
            codes = list(map(crc32, after[length - 1:], codes))
        whole = left[:len(codes)] >= length
        found = np.fromiter(codes, dtype=np.int64, count=len(codes))[whole] % BUCKETS
        yield found, offsets(np.maximum(sizes - length + 1, 0))


def count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, dtype=np.int64)
    for _, texts in chunks(batches):
        for found, _ in run_buckets(texts):
            total += np.bincount(found, minlength=BUCKETS)
    yield pa.RecordBatch.from_pydict({
        "block": pa.array([0], pa.int32()), "sums": pa.array([total.tobytes()], pa.binary())})


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many runs of all texts fall into each bucket."""
    return summed_table(texts.select(as_bytes().alias("text")).mapInArrow(count_runs, BLOCKS),
                        1, BUCKETS)[0]


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, in thousandths: log of its share in the target over that in the source."""
    s, t = source.astype(np.float64), target.astype(np.float64)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS)))) \
        .astype(np.int64)


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / F.lit(4294967296.0)))).cast("bigint")


def above(score: np.ndarray, doc_id: np.ndarray, key: tuple[int, int]) -> np.ndarray:
    """True where a document ranks before the key: a higher score, or an equal one and a smaller id."""
    return (score > key[0]) | ((score == key[0]) & (doc_id < key[1]))


def medians(pivot: tuple[int, int] | None):
    """A function for ``mapInArrow`` that splits (score, doc_id) at the pivot.

    It gives the number of keys on each side (1 before the pivot, -1 after it, 0 equal to
    it) with the median of these keys.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[np.ndarray]] = {1: [], 0: [], -1: []}
        out = []

        def finish(side: int) -> None:
            score, doc_id = np.concatenate(waiting[side], axis=1)
            middle = np.lexsort((doc_id, -score))[len(score) // 2]
            out.append((side, len(score), int(score[middle]), int(doc_id[middle])))
            waiting[side] = []

        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in ("score", "doc_id")])
            side = np.ones(keys.shape[1], dtype=np.int64)
            if pivot:
                side = np.where(above(*keys, pivot), 1, -1)
                side[(keys[0] == pivot[0]) & (keys[1] == pivot[1])] = 0
            for s in np.unique(side).tolist():
                waiting[s].append(keys[:, side == s])
                if sum(k.shape[1] for k in waiting[s]) >= KEYS:
                    finish(s)
        for s in [s for s, keys in waiting.items() if keys]:
            finish(s)
        yield pa.RecordBatch.from_pylist(
            [dict(zip(("side", "n", "score", "doc_id"), o, strict=True)) for o in out],
            pa.schema([("side", pa.int32()), ("n", pa.int64()), ("score", pa.int64()),
                       ("doc_id", pa.int64())]))
    return run


def ranks_before(key: tuple[int, int]) -> Column:
    return (F.col("score") > key[0]) | ((F.col("score") == key[0]) & (F.col("doc_id") < key[1]))


def key_at(keys: DataFrame, rank: int) -> tuple[int, int]:
    """The (score, doc_id) at a rank of ``keys``, counted from 1 by falling score and rising id."""
    pivot, inside, size = None, keys, None
    while True:
        found = inside.mapInArrow(medians(pivot), MEDIANS).collect()  # one or few rows a task
        if pivot:
            first, equal = (sum(r.n for r in found if r.side == s) for s in (1, 0))
            if first < rank <= first + equal:
                return pivot
            side = 1 if rank <= first else -1
            kept = ranks_before(pivot)
            inside = inside.where(kept if side == 1 else
                                  ~kept & ~((F.col("score") == pivot[0]) & (F.col("doc_id") == pivot[1])))
            rank -= 0 if side == 1 else first + equal
            found = [r for r in found if r.side == side]
        left = sum(r.n for r in found)
        if size and left * 16 < size:  # later rounds read what is left only
            inside, size = staged(inside, "scores_left"), left
        size, half = size or left, 0
        for r in sorted(found, key=lambda r: (-r.score, r.doc_id)):
            half += r.n
            if 2 * half >= left:
                pivot = (r.score, r.doc_id)
                break


def ranked(rows: DataFrame) -> DataFrame:
    """``rows`` with their rank by falling score and rising doc_id, sorted in many tasks."""
    place = F.monotonically_increasing_id()  # task number, then place within the task
    rows = staged(rows.orderBy(F.col("score").desc(), "doc_id").withColumn("place", place), "ranked")
    task = F.shiftright("place", 33)
    counts = sorted(rows.groupBy(task.alias("task")).count().collect())  # one row for each task
    starts = offsets([n for _, n in counts]).tolist()
    before = rows.sparkSession.createDataFrame(
        [(t, s) for (t, _), s in zip(counts, starts)], "task bigint, before bigint")
    return rows.withColumn("task", task).join(F.broadcast(before), "task").withColumn(
        "rank", F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1) \
        .drop("task", "before", "place")


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT,
             seed: int = SEED) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) for every row of ``docs`` (doc_id, text).

    ``target`` (text) is what the drawn documents should resemble. Words are runs of ASCII
    letters, digits and all characters beyond ASCII; features are runs of one to three words.
    Of the N documents with at least ``LEAST_WORDS`` words, floor(percent * N / 100) with the
    highest scores are drawn, ties to the smaller doc_id; ``rank`` is null for all others.

    Null and empty texts have no features and weigh 0. Rows without a doc_id have no score and
    aren't drawn. Repeated rows count each and share one score; where the last places go to
    only some of them, which of these equal rows is open. Other columns are not read; an
    empty table gives an empty result, and an empty target makes rare runs weigh more.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), as_bytes().alias("text"))
    table = gains(bucket_counts(rows), bucket_counts(target))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in chunks(batches):
            n, weight = [], np.zeros(len(texts), dtype=np.int64)
            for found, starts in run_buckets(texts):
                n.append(np.diff(starts))
                weight += sums(table[found], starts)
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"), "n_words": pa.array(n[0], pa.int64()),
                "n_features": pa.array(sum(n), pa.int64()), "weight": pa.array(weight, pa.int64())})

    scored = staged(rows.mapInArrow(weigh, WEIGHED).withColumn(
        "score", F.col("weight") + noise(F.col("doc_id"), seed)), "scores")
    columns = ["doc_id", "n_features", "weight", "score"]
    eligible = (F.col("n_words") >= LEAST_WORDS) & F.col("doc_id").isNotNull()
    drawn = scored.where(eligible).count() * percent // 100
    none = F.lit(None).cast("bigint").alias("rank")
    if not drawn:
        return scored.select(*columns, none)
    last = key_at(scored.where(eligible).select("score", "doc_id"), drawn)
    wins = eligible & (ranks_before(last)
                       | ((F.col("score") == last[0]) & (F.col("doc_id") == last[1])))
    winners = ranked(scored.where(wins).select(*columns)).withColumn(
        "rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return winners.unionByName(scored.where(~wins).select(*columns, none))


def document_resample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents drawn to resemble the benchmark texts, ranked, and all others."""
    return resample(read_table(spark, tables_dir, "documents"),
                    read_table(spark, tables_dir, "benchmark"))
