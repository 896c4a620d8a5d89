"""Quality rules on how much a text repeats itself.

A suffix array over the words of a text puts equal passages side by side, and
the longest common prefix (LCP) of neighbours gives every maximal repeated
passage. The rules limit two figures: the share of words that lie in repeated
passages, and the length of the longest one. Texts are independent, so the work
is one pass without a shuffle, whatever the source or number of copies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.llm.texts import chunks, offsets, sums
from touchline.sources.tables import read_table

MIN_WORDS = 50
WINDOW = 3
MAX_WINDOW_SHARE = 0.5
# A passage counts as repeated from this many words on; shorter ones recur by chance.
MIN_REPEAT = 10
MAX_COVERED = 0.3
MAX_REPEAT = 100

POSITION = np.int32  # a string column's text is shorter than 2 GB
COMPARED = 1 << 16  # words compared at once

SYMBOLS = b"#*$%&|<>"
BLANKS_AND_CONTINUATIONS = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))

FIGURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "covered_words",
           "longest_repeat")
VERDICTS = ("base_failed", "kept")
VERDICT = T.StructType([T.StructField(k, T.LongType()) for k in FIGURES]
                       + [T.StructField(k, T.BooleanType()) for k in VERDICTS])


def suffix_order(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Suffix array of many texts laid end to end, by prefix doubling.

    ``codes`` are word codes that no two texts share; ``ends[i]`` is where the
    text holding position i ends. Only suffixes that are still tied are sorted again.
    """
    n = len(codes)
    order = np.argsort(codes, kind="stable").astype(POSITION)
    ranks, keys, placed = np.empty(n, dtype=POSITION), codes[order], order.copy()
    slots, length = np.arange(n, dtype=POSITION), 1
    while True:
        opens = np.concatenate(([True], keys[1:] != keys[:-1]))
        first = np.flatnonzero(opens)
        ranks[placed] = np.repeat(slots[first], np.diff(first, append=len(keys)))
        again = ~(opens & np.append(opens[1:], True))
        tied, slots = placed[again], slots[again]
        if not len(tied):
            return order
        keys = ranks[tied].astype(np.int64) * (n + 1)
        inside = np.flatnonzero(tied + length < ends[tied])
        keys[inside] += ranks[tied[inside] + length] + 1
        by = np.argsort(keys, kind="stable")
        placed, keys = tied[by], keys[by]
        order[slots] = placed
        length *= 2


def common_words(codes: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many words from ``left[i]`` on equal those from ``right[i]`` on."""
    codes = np.append(codes, ~codes[-1])  # what follows the last text equals no word
    common, active = np.zeros(len(left), dtype=POSITION), np.arange(len(left))
    while len(active):
        steps = np.arange(max(4, COMPARED // len(active)))
        going = []
        for start in range(0, len(active), COMPARED):
            part = active[start:start + COMPARED]
            at = common[part][:, None] + steps
            differ = (codes[np.minimum(left[part][:, None] + at, len(codes) - 1)]
                      != codes[np.minimum(right[part][:, None] + at, len(codes) - 1)])
            ended = differ.any(axis=1)
            common[part] += np.where(ended, differ.argmax(axis=1), len(steps)).astype(POSITION)
            going.append(part[~ended])
        active = np.concatenate(going)
    return common


def repeat_lengths(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Words in the longest passage that starts at each position and occurs again.

    Where a suffix and its neighbour in the suffix array follow the same word, their common
    prefix is one word shorter than that of the suffixes before them. Only the others are
    compared word by word, so memory doesn't grow with the length of a repeat.
    """
    n = len(codes)
    if n < 2:
        return np.zeros(n, dtype=POSITION)
    order = suffix_order(codes, ends)
    before = np.full(n, -1, dtype=POSITION)  # the neighbour of each suffix; -1: nothing in common
    same = codes[order[1:]] == codes[order[:-1]]
    before[order[1:][same]] = order[:-1][same]
    follows = np.zeros(n, dtype=bool)
    follows[1:] = (before[1:] > 0) & (codes[:-1] == codes[before[1:] - 1])
    heads = np.flatnonzero(~follows)
    lengths, paired = np.zeros(len(heads), dtype=POSITION), np.flatnonzero(before[heads] >= 0)
    lengths[paired] = common_words(codes, heads[paired], before[heads[paired]])
    # a stretch of followers counts down from its head
    longest = np.repeat(lengths + heads.astype(POSITION), np.diff(heads, append=n)) \
        - np.arange(n, dtype=POSITION)
    common = longest[order]
    longest[order[:-1]] = np.maximum(common[:-1], common[1:])
    return longest


def _covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Whether each of n positions lies in one of the spans."""
    edges = np.bincount(starts, minlength=n + 1) - np.bincount(starts + lengths, minlength=n + 1)
    return np.cumsum(edges)[:n] > 0


def measure(texts: list[bytes], min_repeat: int = MIN_REPEAT) -> dict[str, np.ndarray]:
    """The figures of every text, each an array with one value per text."""
    words = [t.split() for t in texts]
    starts = offsets([len(w) for w in words])
    n = int(starts[-1])
    owner = np.repeat(np.arange(len(texts)), np.diff(starts))
    codes = np.fromiter((hash(w) for ws in words for w in ws), dtype=np.int64, count=n)
    codes = codes ^ (owner * 0x9E3779B97F4A7C1 + 1)
    longest = repeat_lengths(codes, starts[owner + 1])
    windows = np.flatnonzero(longest >= WINDOW)
    passages = np.flatnonzero(longest >= min_repeat)
    top = np.zeros(len(texts), dtype=np.int64)
    np.maximum.at(top, owner[passages], longest[passages])
    lines = [[x for x in t.split(b"\n") if x.strip()] if b"\n" in t else () for t in texts]
    return {
        "n_words": np.diff(starts),
        "word_chars": np.array([len(t.translate(None, BLANKS_AND_CONTINUATIONS)) for t in texts]),
        "n_symbols": np.array([len(t) - len(t.translate(None, SYMBOLS)) for t in texts]),
        "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines]),
        "n_repeat_words": sums(_covered(windows, np.full(len(windows), WINDOW), n), starts),
        "covered_words": sums(_covered(passages, longest[passages], n), starts),
        "longest_repeat": top,
    }


def repetition(text: Column, max_covered: float = MAX_COVERED, max_repeat: int = MAX_REPEAT,
               min_repeat: int = MIN_REPEAT) -> Column:
    """The repetition figures and verdicts of a text column, as a struct.

    A text fails the base rules (``base_failed``) with fewer than 50 words, or when over half
    of its words lie in three-word windows that occur again. Of the others, those are
    ``kept`` whose repeated passages (``min_repeat`` words or more) cover at most
    ``max_covered`` of the words and are at most ``max_repeat`` words long. A null or empty
    text has no words and fails.
    """
    @F.arrow_udf(VERDICT)
    def judge(texts: pa.Array) -> pa.Array:
        parts = [measure(part, min_repeat) for _, part in chunks(
            [pa.RecordBatch.from_arrays([texts], ["text"])])]
        m = {k: np.concatenate([p[k] for p in parts]).astype(np.int64) for k in FIGURES}
        failed = (m["n_words"] < MIN_WORDS) | (m["n_repeat_words"] > MAX_WINDOW_SHARE * m["n_words"])
        kept = (~failed & (m["covered_words"] <= max_covered * m["n_words"])
                & (m["longest_repeat"] <= max_repeat))
        return pa.StructArray.from_arrays(
            [*map(pa.array, m.values()), pa.array(failed), pa.array(kept)], [*FIGURES, *VERDICTS])

    return judge(F.coalesce(text.cast("string").cast("binary"), F.lit(b"")))


def document_repetition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The repetition figures and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", repetition(F.col("text")).alias("r")).select(
        "doc_id", "r.n_words", "r.word_chars", "r.n_symbols", "r.n_dup_lines", "r.n_repeat_words",
        "r.base_failed", "r.kept", "r.covered_words", "r.longest_repeat")
