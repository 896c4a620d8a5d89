"""Small helpers for functions that read texts as UTF-8 bytes inside Spark tasks.

A *word* is a run of characters other than ASCII white space; ``bytes.split()``
splits at exactly those characters, so words never need decoding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 2_000_000
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BLOCKS = "block int, sums binary"


def as_bytes(column: str = "text") -> Column:
    """A text column as UTF-8 bytes; null becomes the empty text."""
    return F.coalesce(F.col(column).cast("string").cast("binary"), F.lit(b""))


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
           most: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the batches whose texts hold about ``most`` bytes, with those texts.

    One text longer than that makes a slice of its own, so memory follows the
    longest text and not the number of rows in a batch.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(column)
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            part = batch.slice(start, stop - start)
            yield part, part.column(column).to_pylist()
            start = stop


def offsets(sizes: list[int]) -> np.ndarray:
    """Start of each item when items of these sizes lie end to end, and the total at the end."""
    return np.concatenate(([0], np.cumsum(np.asarray(sizes, dtype=np.int64))))


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each stretch ``starts[i]:starts[i + 1]`` (empty: 0)."""
    total = np.concatenate(([0], np.cumsum(values)))
    return total[starts[1:]] - total[starts[:-1]]


def add_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up (block, sums) rows of one task, ``sums`` being long integers as bytes."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, part in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            totals[block] = totals.get(block, 0) + np.frombuffer(part, np.int64)
    yield pa.RecordBatch.from_pydict({
        "block": pa.array(list(totals), pa.int32()),
        "sums": pa.array([t.tobytes() for t in totals.values()], pa.binary())})


def summed_table(shares: DataFrame, rows: int, width: int) -> np.ndarray:
    """The sum of all tasks' shares of a table of fixed size, which come in blocks of rows."""
    table = np.zeros((rows, width), dtype=np.int64)
    for block, part in shares.repartition("block").mapInArrow(add_blocks, BLOCKS).collect():
        table[block] = np.frombuffer(part, np.int64)
    return table


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """(text, label) of the ``most`` labelled rows with the lowest hash of their id.

    Labels other than 0 and 1, and those without a text, are left out; an id whose labels
    differ counts with each.
    """
    chosen = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col(label).cast("int").alias("label")) \
        .distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most)
    return docs.join(F.broadcast(chosen), "doc_id").select("text", "label")
