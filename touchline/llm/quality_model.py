"""A quality score for texts from random-indexing word vectors and a small neural network.

Every word, and every word *form* (its letter case, digits and punctuation), has a
vector: the sum of fixed random index vectors of the words and forms around its places in
the corpus. Words share a table of fixed size by hash. A text is the average of its words'
and forms' vectors. A two-layer network learns the labels from such averages, and one
temperature, fitted on labelled rows that the network didn't see, makes its scores honest
probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.texts import BLOCKS, as_bytes, chunks, labelled_sample, offsets, summed_table
from touchline.sources.tables import read_table

WIDTH = 32
ROWS = 1 << 14  # table rows for words, and as many for forms: 4 MB in all
BLOCK = 1 << 10  # table rows that travel together
REACH = 2
MOST_UNITS = 1_000_000  # words whose codes a task remembers

# Most labelled rows that the network is fitted on; others stay unused.
TRAINING_ROWS = 20_000
HIDDEN, EPOCHS, BATCH, RATE, DECAY = 32, 40, 128, 3e-3, 1e-4

LOWER, UPPER, DIGITS = re.compile(rb"[a-z\x80-\xff]+"), re.compile(rb"[A-Z]+"), re.compile(rb"[0-9]+")


class Codes(dict):
    """Word to its hash (low 32 bits) and the hash of its form (high 32 bits), filled on demand."""

    def __missing__(self, word: bytes) -> int:
        form = DIGITS.sub(b"0", UPPER.sub(b"X", LOWER.sub(b"x", word)))
        code = xxhash.xxh32_intdigest(word) | xxhash.xxh32_intdigest(form) << 32
        if len(self) >= MOST_UNITS:
            self.clear()
        self[word] = code
        return code


def units(texts: list[bytes], codes: Codes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, of their forms, and where each text starts."""
    words = [t.split() for t in texts]
    starts = offsets([len(w) for w in words])
    both = np.fromiter((codes[w] for ws in words for w in ws), dtype=np.uint64,
                       count=int(starts[-1]))
    return (both & np.uint64(0xFFFFFFFF)).astype(np.int64), (both >> np.uint64(32)).astype(
        np.int64), starts


def table_rows(words: np.ndarray, forms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return words % ROWS, ROWS + forms % ROWS


def count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """This task's share of the vector table, in blocks of rows.

    The index vector of a word, or form, has a single entry, +1 or -1, at a place that its
    hash chooses. A neighbour that equals the word itself counts at a place of its own.
    """
    total, codes = np.zeros(2 * ROWS * WIDTH), Codes()
    for _, texts in chunks(batches):
        words, forms, starts = units(texts, codes)
        owner = np.repeat(np.arange(len(texts)), np.diff(starts))
        rows = table_rows(words, forms)
        for step in range(1, REACH + 1):
            near = np.flatnonzero(owner[step:] == owner[:-step])
            for centre, other in ((near, near + step), (near + step, near)):
                same = words[centre] == words[other]
                index = np.stack((np.where(same, 0, words[other] >> 14), forms[other] >> 14))
                place, sign = (index >> 1) % WIDTH, 1.0 - 2.0 * (index & 1)
                at = np.stack([row[centre] * WIDTH + place for row in rows])
                total += np.bincount(at.ravel(), np.stack((sign, sign)).ravel(), len(total))
    blocks = total.astype(np.int64).reshape(-1, BLOCK * WIDTH)
    yield pa.RecordBatch.from_pydict({
        "block": pa.array(range(len(blocks)), pa.int32()),
        "sums": pa.array([b.tobytes() for b in blocks], pa.binary())})


def word_vectors(docs: DataFrame) -> np.ndarray:
    """The vector table over all texts, each row of length 1 (or 0, for unused rows)."""
    shares = docs.select(as_bytes().alias("text")).mapInArrow(count_contexts, BLOCKS)
    table = summed_table(shares, 2 * ROWS // BLOCK, BLOCK * WIDTH).reshape(-1, WIDTH)
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(texts: list[bytes], table: np.ndarray, codes: Codes) -> np.ndarray:
    """The average word vector and the average form vector of each text (0 without words)."""
    words, forms, starts = units(texts, codes)
    out = np.zeros((len(texts), 2 * WIDTH), dtype=np.float32)
    full = np.flatnonzero(np.diff(starts))
    if len(full):
        sizes = np.diff(starts)[full, None]
        for i, rows in enumerate(table_rows(words, forms)):
            out[full, i * WIDTH:(i + 1) * WIDTH] = np.add.reduceat(table[rows], starts[full]) / sizes
    return out


class Network(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: float
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        hidden = np.maximum((x - self.mean) / self.scale @ self.w1 + self.b1, 0)
        return hidden @ self.w2 + self.b2

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -50, 50)))


def fit(x: np.ndarray, y: np.ndarray, seed: int = 0) -> Network:
    """Trains on four fifths of the rows with Adam and sets the temperature on the rest.

    Without labels, or with one kind only, every score is that label's smoothed share.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    width, rng = x.shape[1], np.random.default_rng(seed)
    flat = Network(np.zeros(width), np.ones(width), np.zeros((width, HIDDEN)), np.zeros(HIDDEN),
                   np.zeros(HIDDEN), float(np.log(share / (1 - share))))
    if len(np.unique(y)) < 2:
        return flat
    order = rng.permutation(len(y))
    held, train = order[::5], np.delete(order, np.s_[::5])
    mean, scale = x[train].mean(axis=0), x[train].std(axis=0) + 1e-3
    weights = [rng.normal(0, np.sqrt(2 / width), (width, HIDDEN)), np.zeros(HIDDEN),
               rng.normal(0, np.sqrt(1 / HIDDEN), HIDDEN), np.zeros(1)]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    scaled = (x - mean) / scale
    for _ in range(EPOCHS):
        for rows in np.array_split(rng.permutation(train), max(1, len(train) // BATCH)):
            a, step = scaled[rows], step + 1
            hidden = np.maximum(a @ weights[0] + weights[1], 0)
            error = (1 / (1 + np.exp(-np.clip(hidden @ weights[2] + weights[3], -50, 50)))
                     - y[rows]) / max(1, len(rows))
            back = np.outer(error, weights[2]) * (hidden > 0)
            slopes = [a.T @ back, back.sum(axis=0), hidden.T @ error, error.sum(keepdims=True)]
            for i, slope in enumerate(slopes):
                slope = slope + DECAY * weights[i]
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope**2
                weights[i] -= RATE * (first[i] / (1 - 0.9**step)) / (
                    np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    network = Network(mean, scale, *weights[:3], float(weights[3][0]))
    logits, labels = network.logits(x[held]), y[held]

    def loss(temperature: float) -> float:
        return float(np.logaddexp(0, np.where(labels == 1, -logits, logits) / temperature).mean())

    return network._replace(temperature=min(np.geomspace(0.25, 8, 61), key=loss))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score) for every row of ``docs`` (doc_id, text); ``score`` is P(quality = 1).

    ``labels`` (doc_id, quality) are the rows to learn from; the ``TRAINING_ROWS`` of them
    with the lowest hash of their id are used. The vectors come from all texts. A null or
    empty text has the vector 0 and a score like any other; labels other than 0 and 1, and
    those without a text, are left out; an id whose labels differ counts with each. A null
    doc_id stays null. Other columns are not read; an empty table gives an empty result.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), as_bytes().alias("text"))
    table = docs.sparkSession.sparkContext.broadcast(word_vectors(rows))

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = Codes()
        for part, texts in chunks(batches):
            yield pa.RecordBatch.from_pydict({
                "label": part.column("label"),
                "x": pa.array([r.tobytes() for r in pooled(texts, table.value, codes)], pa.binary())})

    sample = labelled_sample(rows, labels, "quality", TRAINING_ROWS).mapInArrow(
        pool, "label int, x binary").toArrow()
    # in an order of its own, so that the fit doesn't depend on which task was first
    known = sorted(zip(sample["x"].to_pylist(), sample["label"].to_pylist(), strict=True))
    x = np.frombuffer(b"".join(x for x, _ in known), np.float32).reshape(-1, 2 * WIDTH)
    network = fit(x.astype(np.float64), np.array([y for _, y in known], dtype=np.float64))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = Codes()
        for part, texts in chunks(batches):
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"),
                "score": network.probabilities(pooled(texts, table.value, codes))})

    return rows.mapInArrow(score, "doc_id bigint, score double")


def is_held_out(doc_id: Column) -> Column:
    """A third of all ids, which the model never learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learnt from the labels outside the held-out third."""
    labels = read_table(spark, tables_dir, "labels").where(~is_held_out(F.col("doc_id")))
    scores = quality_scores(read_table(spark, tables_dir, "documents"), labels)
    return scores.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
