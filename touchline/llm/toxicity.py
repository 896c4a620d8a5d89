"""A toxicity score for texts from boosted trees over a few dense features.

A text is described by how dense it is in insults, how close they stand to words that
address the reader, and by its capitals, punctuation and disguised words. Insults come from
two lexicons: a short list of common ones, and word beginnings that the labelled texts show
to be toxic, which also finds words that no list has. Gradient-boosted trees learn the
labels from these features. An isotonic curve, fitted on scores of trees that didn't see the
row, turns their sums into honest probabilities.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.texts import as_bytes, chunks, labelled_sample, offsets
from touchline.sources.tables import read_table

# Common insults in English, German, French and Spanish.
INSULTS = frozenset("""
    clown coward creep disgusting dumb fool freak garbage idiot imbecile jerk liar loser moron
    pathetic pig scum stupid trash ugly vermin worthless
    abschaum blöd dumm dummkopf ekelhaft feigling lügner trottel versager wertlos widerlich
    abruti crétin débile dégoûtant imbécile lâche menteur minable ordure stupide
    asqueroso basura cobarde estúpido idiota imbécil inútil mentiroso patético payaso tonto
""".split())
# Words that address the reader in the same languages.
SECOND_PERSON = frozenset("""
    you your yours yourself u ur du dich dir dein deine euch ihr tu te toi ton ta tes vous votre
    tú ti tus usted ustedes vosotros
""".split())
# Digits and signs that stand for letters in disguised words.
DISGUISES = str.maketrans("0134578@$!", "oieastbasi")

# Most labelled rows that the lexicon and the trees are fitted on; others stay unused.
TRAINING_ROWS = 20_000
LEXICON_ENTRIES = 4096
# Least evidence for an entry (log-likelihood ratio): one in 100,000 reaches it by chance.
LEAST_EVIDENCE = 20.0
BEGINNINGS = (4, 5, 6)
REACH = 3  # words between an insult and the word that addresses the reader
MOST_WORDS = 300_000  # words whose facts a task remembers

TREES, DEPTH, BINS, RATE, SHRINK, LEAST_WEIGHT, FOLDS = 60, 3, 64, 0.2, 1.0, 0.5, 3

LETTERS = re.compile(r"[^\W\d_]+")
DISGUISED = re.compile(r"[^\W\d_][^\w\s'’-]*[\d_@$!*#%&.]+[^\w\s]*[^\W\d_]")
COUNTS = "entry string, texts bigint, toxic bigint"


def entries(word: str) -> list[str]:
    """What the lexicon can hold of a lower-case word: its beginnings and, with a blank, itself."""
    return [word + " ", *(word[:n] for n in BEGINNINGS if len(word) >= n)]


def count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts, toxic = Counter(), Counter()
    for part, found in chunks(batches):
        for text, label in zip(found, part.column("label").to_pylist(), strict=True):
            words = set(LETTERS.findall(text.decode().lower()))
            own = {e for w in words for e in entries(w)}
            texts.update(own)
            if label:
                toxic.update(own)
    yield pa.RecordBatch.from_pydict({
        "entry": pa.array(list(texts), pa.string()),
        "texts": pa.array(list(texts.values()), pa.int64()),
        "toxic": pa.array([toxic[e] for e in texts], pa.int64())})


def learnt_lexicon(sample: DataFrame) -> dict[str, float]:
    """Entries that toxic texts have more often than chance allows, with their log odds."""
    totals = sample.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("t")).first()
    if not totals.t or totals.t == totals.n:
        return {}
    n, t = F.lit(float(totals.n)), F.lit(float(totals.t))
    texts, toxic = F.col("texts"), F.col("toxic")

    def part(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    evidence = 2 * (part(toxic, texts * t / n) + part(texts - toxic, texts * (n - t) / n)
                    + part(t - toxic, (n - texts) * t / n)
                    + part(n - texts - t + toxic, (n - texts) * (n - t) / n))
    odds = F.log((toxic + 0.5) / (texts - toxic + 0.5) * (n - t + 1) / (t + 1))
    found = sample.mapInArrow(count_entries, COUNTS).groupBy("entry").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")) \
        .where((toxic > 2) & (odds > 0)).select("entry", odds.alias("odds"), evidence.alias("evidence")) \
        .where(F.col("evidence") >= LEAST_EVIDENCE) \
        .orderBy(F.col("evidence").desc(), "entry").limit(LEXICON_ENTRIES)
    return {r.entry: r.odds for r in found.collect()}


class Facts(dict):
    """Word to its row in a table of facts, filled on demand."""

    COLUMNS = ("insult", "odds", "second_person", "letters", "capitals", "shouted", "marks",
               "disguised")

    def __init__(self, lexicon: dict[str, float]) -> None:
        super().__init__()
        self.lexicon, self.rows = lexicon, array("f")

    def __missing__(self, word: bytes) -> int:
        text = word.decode()
        lower = text.lower()
        parts = LETTERS.findall(lower)
        disguised = DISGUISED.search(text) is not None
        if disguised:
            parts.append("".join(LETTERS.findall(lower.translate(DISGUISES))))
        odds = max((self.lexicon.get(e, 0.0) for p in parts for e in entries(p)), default=0.0)
        letters = sum(map(len, LETTERS.findall(text)))
        capitals = sum(map(str.isupper, text))
        self.rows.extend((
            any(p in INSULTS for p in parts), odds, any(p in SECOND_PERSON for p in parts), letters,
            capitals, letters > 2 and capitals == letters, len(text) - letters, disguised))
        self[word] = len(self)
        return self[word]

    def of(self, words: list[bytes]) -> np.ndarray:
        at = np.fromiter(map(self.__getitem__, words), dtype=np.int64, count=len(words))
        return np.frombuffer(self.rows, np.float32).reshape(-1, len(self.COLUMNS))[at]


def features(texts: list[bytes], facts: Facts) -> np.ndarray:
    """One row of dense features for each text (all 0 without words)."""
    words = [t.split() for t in texts]
    starts = offsets([len(w) for w in words])
    out = np.zeros((len(texts), 13), dtype=np.float32)
    full = np.flatnonzero(np.diff(starts))
    if not len(full):
        return out
    known = facts.of([w for ws in words for w in ws]).astype(np.float64)
    insult, odds, you, letters, capitals, shouted, marks, disguised = known.T
    hit = (insult > 0) | (odds > 0)
    # hits with a word that addresses the reader at most REACH words away in the same text
    owner = np.repeat(np.arange(len(texts)), np.diff(starts))
    near = np.zeros(len(hit), dtype=bool)
    for step in range(1, REACH + 1):
        same = owner[step:] == owner[:-step]
        near[step:] |= same & (you[:-step] > 0)
        near[:-step] |= same & (you[step:] > 0)
    columns = np.stack((insult, odds > 0, odds, hit & near, hit & (disguised > 0), you, shouted,
                        disguised, capitals, marks, letters, hit), axis=1)
    total = np.add.reduceat(columns, starts[full])
    sizes = np.diff(starts)[full]
    out[full, :8] = total[:, :8] / sizes[:, None]
    out[full, 8] = total[:, 8] / np.maximum(total[:, 10], 1)
    out[full, 9] = total[:, 9] / np.maximum(total[:, 9] + total[:, 10], 1)
    out[full, 10] = np.maximum.reduceat(odds, starts[full])
    out[full, 11] = np.log1p(total[:, 11])
    out[full, 12] = np.log1p(sizes)
    return out


class Trees(NamedTuple):
    """Boosted trees of one depth: per tree and inner node a feature and its last bin to the left."""

    edges: list[np.ndarray]
    start: float
    feature: np.ndarray
    cut: np.ndarray
    leaves: np.ndarray

    def sums(self, x: np.ndarray) -> np.ndarray:
        bins, rows = binned(x, self.edges), np.arange(len(x))
        total = np.full(len(x), self.start)
        for feature, cut, leaves in zip(self.feature, self.cut, self.leaves, strict=True):
            node = np.ones(len(x), dtype=np.int64)
            for _ in range(DEPTH):
                node = 2 * node + (bins[rows, feature[node]] > cut[node])
            total += leaves[node - (1 << DEPTH)]
        return total


def binned(x: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(e, c) for e, c in zip(edges, x.T, strict=True)], axis=1)


def boost(x: np.ndarray, y: np.ndarray) -> Trees:
    """Fits trees to the labels by second-order boosting of the logistic loss."""
    edges = [np.quantile(np.unique(c), np.arange(1, BINS) / BINS) for c in x.T]
    bins, width = binned(x, edges), x.shape[1]
    share = (y.sum() + 1) / (len(y) + 2)
    start = float(np.log(share / (1 - share)))
    total, rows = np.full(len(y), start), np.arange(len(y))
    features_, cuts, leaves = [], [], []
    for _ in range(TREES):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = chance - y, chance * (1 - chance)
        node = np.ones(len(y), dtype=np.int64)
        feature, cut = np.zeros(1 << DEPTH, np.int64), np.zeros(1 << DEPTH, np.int64)
        for depth in range(DEPTH):
            first = 1 << depth
            at = (((node - first)[:, None] * width + np.arange(width)) * BINS + bins).ravel()
            g, h = (np.bincount(at, np.repeat(v, width), first * width * BINS)
                    .reshape(first, width, BINS).cumsum(axis=2) for v in (slope, curve))
            rest_g, rest_h = g[:, :, -1:] - g, h[:, :, -1:] - h
            gain = g**2 / (h + SHRINK) + rest_g**2 / (rest_h + SHRINK)
            gain[(h < LEAST_WEIGHT) | (rest_h < LEAST_WEIGHT)] = 0
            best = gain.reshape(first, -1).argmax(axis=1)
            feature[first:2 * first], cut[first:2 * first] = best // BINS, best % BINS
            node = 2 * node + (bins[rows, feature[node]] > cut[node])
        node -= 1 << DEPTH
        g, h = (np.bincount(node, v, 1 << DEPTH) for v in (slope, curve))
        leaves.append(-RATE * g / (h + SHRINK))
        total += leaves[-1][node]
        features_.append(feature)
        cuts.append(cut)
    return Trees(edges, start, np.array(features_), np.array(cuts), np.array(leaves))


def isotonic(sums: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising curve closest to the labels, as points (sum of trees, probability)."""
    blocks: list[list[float]] = []  # rows, labels of 1, sum of positions
    for s, label in sorted(zip(sums.tolist(), y.tolist(), strict=True)):
        blocks.append([1, label, s])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][0] >= blocks[-1][1] * blocks[-2][0]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    n, ones, places = np.array(blocks).T
    return places / n, ones / n


class Model(NamedTuple):
    trees: Trees
    at: np.ndarray
    chance: np.ndarray

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.trees.sums(x), self.at, self.chance)


def fit(x: np.ndarray, y: np.ndarray, seed: int = 0) -> Model:
    """Trees over all rows, calibrated with sums that each row gets from trees without it."""
    fold = np.random.default_rng(seed).permutation(len(y)) % FOLDS
    sums = np.zeros(len(y))
    for k in range(FOLDS):
        if (fold == k).any():
            sums[fold == k] = boost(x[fold != k], y[fold != k]).sums(x[fold == k])
    return Model(boost(x, y), *isotonic(sums, y))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score) for every row of ``docs`` (doc_id, text); ``score`` is P(toxic = 1).

    ``labels`` (doc_id, toxic) are the rows to learn from; the ``TRAINING_ROWS`` of them with
    the lowest hash of their id are used. A null or empty text has features of 0 and a score
    like any other. Labels other than 0 and 1, and those without a text, are left out; an id
    whose labels differ counts with each; with fewer than ``FOLDS`` usable labels every score
    is 0.5. A null doc_id stays null, repeated rows are scored alike, other columns are not
    read, and an empty table gives an empty result.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), as_bytes().alias("text"))
    sample = labelled_sample(rows, labels, "toxic", TRAINING_ROWS)
    lexicon = docs.sparkSession.sparkContext.broadcast(learnt_lexicon(sample))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        facts = Facts(lexicon.value)
        for part, texts in chunks(batches):
            if len(facts) > MOST_WORDS:
                facts = Facts(lexicon.value)
            yield part, features(texts, facts)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in described(batches):
            yield pa.RecordBatch.from_pydict({
                "label": part.column("label"), "x": pa.array([r.tobytes() for r in x], pa.binary())})

    found = sample.mapInArrow(describe, "label int, x binary").toArrow()
    # in an order of its own, so that the fit doesn't depend on which task was first
    known = sorted(zip(found["x"].to_pylist(), found["label"].to_pylist(), strict=True))
    if len(known) < FOLDS:
        return rows.select("doc_id", F.lit(0.5).alias("score"))
    x = np.frombuffer(b"".join(x for x, _ in known), np.float32).reshape(len(known), -1)
    model = fit(x, np.array([y for _, y in known], dtype=np.float64))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in described(batches):
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"), "score": model.probabilities(x)})

    return rows.mapInArrow(score, "doc_id bigint, score double")


def is_held_out(doc_id: Column) -> Column:
    """A fifth of all ids, which the model never learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt from the labels outside the held-out fifth."""
    labels = read_table(spark, tables_dir, "labels").where(~is_held_out(F.col("doc_id")))
    scores = toxicity_scores(read_table(spark, tables_dir, "documents"), labels)
    return scores.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
