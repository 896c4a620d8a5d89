"""Removal of lines that many documents share.

Two Bloom filters find the lines worth a closer look. The *once* filter holds every line
digest seen so far; a digest that is already there goes into the *twice* filter. Both are
split by digest into shards of bounded size, whose number follows the number of lines, so
they work alike on small and large tables and no task holds all of them. The digests then
meet the twice filter of their shard. For those that it knows, exact keys are grouped: a key
of one document was a false alarm, others stay only in the document with the smallest id.

A line that several documents of one task hold is known to be shared and skips the filter,
so a line that most documents have doesn't pile up in its shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions.filters import mark_likely
from touchline.llm.texts import as_bytes, chunks
from touchline.session import staged
from touchline.sources.tables import read_table

MIN_CODE_POINTS = 10
# Bits of a filter for each line of the corpus; with 16 about 1 in 200 unique lines is suspected.
BITS_PER_LINE = 16
# Lines of a shard; its filters take 2 MB each.
SHARD_LINES = 1 << 20
MIN_SHARDS = 64
SHARED = -1  # stands for the shard of lines that need no filter
ENTRIES = "shard int, digests binary, docs array<bigint>"
PROBES = 3
CONTINUATIONS = bytes(range(0x80, 0xC0))
FLUSH = 1_000_000
CUT = (T.StructType().add("text", T.StringType()).add("n_lines", T.LongType())
       .add("n_dropped", T.LongType()))


def line_key(line: bytes) -> bytes | None:
    """The line without outer white space, A-Z lower-cased; None if under 10 code points."""
    key = line.strip().lower()
    if len(key) < MIN_CODE_POINTS or (len(key) < 4 * MIN_CODE_POINTS and len(
            key.translate(None, CONTINUATIONS)) < MIN_CODE_POINTS):
        return None
    return key


def keys_of(text: bytes) -> set[bytes]:
    return {k for k in map(line_key, text.split(b"\n")) if k is not None}


def probes(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Bit positions of each hash in a filter, one column per probe."""
    low, high = hashes & np.uint64(0xFFFFFFFF), hashes >> np.uint64(32)
    steps = np.arange(PROBES, dtype=np.uint64)
    return ((low[:, None] + steps * (high[:, None] | np.uint64(1))) % np.uint64(bits)).astype(
        np.int64)


def has_bits(packed: np.ndarray, at: np.ndarray) -> np.ndarray:
    return ((packed[at >> 3] >> (at & 7).astype(np.uint8)) & 1).all(axis=1)


def set_bits(packed: np.ndarray, at: np.ndarray) -> None:
    at = at.ravel()
    np.bitwise_or.at(packed, at >> 3, np.left_shift(1, at & 7).astype(np.uint8))


def _table(digests: list[bytes]) -> np.ndarray:
    """128-bit digests as two columns: the first chooses the shard, the second the bits."""
    return np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)


def _by_shard(table: np.ndarray, shard: np.ndarray, docs: pa.Array | None) -> pa.RecordBatch:
    """One row per shard with its digests and the documents that hold them, if given."""
    order = np.argsort(shard, kind="stable")
    table, shard = table[order], shard[order]
    starts = np.flatnonzero(np.diff(shard, prepend=SHARED - 1))
    ends = np.append(starts, len(shard))
    return pa.RecordBatch.from_pydict({
        "shard": pa.array(shard[starts], pa.int32()),
        "digests": pa.array([table[a:b].tobytes() for a, b in pairwise(ends)], pa.binary()),
        "docs": pa.nulls(len(starts), pa.list_(pa.int64())) if docs is None else
        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), docs.take(pa.array(order)))})


def _line_entries(shards: int):
    """Digests of all lines by shard.

    Digests that several documents of a task hold come once without documents, for the
    filters, and with all their documents as ``SHARED``.
    """
    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests, docs = [], []

        def flush():
            table, owners = _table(digests), pa.concat_arrays(docs)
            shard = (table[:, 0] % np.uint64(shards)).astype(np.int64)
            _, first, group, counts = np.unique(table[:, 1], return_index=True, return_inverse=True,
                                                return_counts=True)
            known = first[counts > 1]
            yield _by_shard(table, np.where(counts[group] > 1, SHARED, shard), owners)
            yield _by_shard(table[known], shard[known], None)

        for part, texts in chunks(batches):
            keys = [keys_of(t) for t in texts]
            owner = np.repeat(np.arange(len(texts)), [len(ks) for ks in keys])
            digests += [xxhash.xxh3_128_digest(k) for ks in keys for k in ks]
            docs.append(part.column("doc_id").take(pa.array(owner)))
            if len(digests) >= FLUSH:
                yield from flush()
                digests, docs = [], []
        if digests:
            yield from flush()
    return entries


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Stretches of rows of one shard, from rows sorted by shard."""
    for batch in batches:
        shards = batch.column("shard").to_numpy()
        for a, b in pairwise([*np.flatnonzero(np.diff(shards, prepend=SHARED - 1)), len(shards)]):
            yield int(shards[a]), batch.slice(a, b - a)


def _twice_filters(bits: int):
    """The twice filter of each shard; a task holds the filters of one shard at a time."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done():
            return pa.RecordBatch.from_pydict({"shard": pa.array([current], pa.int32()),
                                               "twice": pa.array([twice.tobytes()], pa.binary())})

        current = None
        for shard, rows in _runs(batches):
            if shard != current:
                if current is not None:
                    yield done()
                current = shard
                once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
            digests = rows.column("digests").to_pylist()
            known = [d for d, k in zip(digests, rows.column("known").to_pylist(), strict=True) if k]
            found, counts = np.unique(_table(digests + known)[:, 1], return_counts=True)
            at = probes(found, bits)
            set_bits(twice, at[has_bits(once, at) | (counts > 1)])
            set_bits(once, at)
        if current is not None:
            yield done()
    return build


def _suspects(bits: int):
    """(doc_id, key) of the entries that their shard's twice filter, which comes first, knows."""
    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        twice = None
        for _, rows in _runs(batches):
            if rows.column("twice")[0].is_valid:
                twice = np.frombuffer(rows.column("twice")[0].as_py(), np.uint8)
                rows = rows.slice(1)
            table = _table(rows.column("digests").to_pylist())
            hit = np.flatnonzero(has_bits(twice, probes(table[:, 1], bits)))
            yield _pairs(table[hit], rows.column("docs").flatten().take(pa.array(hit)))
    return suspects


def _pairs(table: np.ndarray, docs: pa.Array) -> pa.RecordBatch:
    keys = pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(16), len(table), [None, pa.py_buffer(np.ascontiguousarray(table))])
    return pa.RecordBatch.from_pydict({"doc_id": docs, "key": keys.cast(pa.binary())})


def _shared_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _pairs(_table(batch.column("digests").to_pylist()), batch.column("docs").flatten())


def suspected_lines(rows: DataFrame, bits_per_line: float = BITS_PER_LINE) -> DataFrame:
    """(doc_id, key) of lines that may be in several documents; ``key`` is a 128-bit digest."""
    text = F.col("text").cast("string")
    breaks = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"), F.lit("")))
    lines = rows.agg(F.coalesce(F.sum(breaks + 1), F.lit(0))).first()[0]
    shards = max(MIN_SHARDS, -(-lines // SHARD_LINES))
    bits = max(64, int(lines * bits_per_line / shards) // 8 * 8)
    entries = staged(rows.select("doc_id", "text").mapInArrow(_line_entries(shards), ENTRIES),
                     "line_digests")
    sharded = entries.where(F.col("shard") != SHARED)
    filters = sharded.select("shard", "digests", F.col("docs").isNull().alias("known")) \
        .repartition("shard").sortWithinPartitions("shard") \
        .mapInArrow(_twice_filters(bits), "shard int, twice binary")
    asked = sharded.where(F.col("docs").isNotNull()).unionByName(filters, allowMissingColumns=True) \
        .repartition("shard").sortWithinPartitions("shard", F.col("twice").isNull())
    pairs = "doc_id bigint, key binary"
    return asked.mapInArrow(_suspects(bits), pairs).unionByName(
        entries.where(F.col("shard") == SHARED).select("digests", "docs")
        .mapInArrow(_shared_pairs, pairs))


def lines_to_drop(rows: DataFrame, bits_per_line: float = BITS_PER_LINE) -> DataFrame:
    """(doc_id, keys): the keys whose lines a document loses to one with a smaller id."""
    suspects = staged(suspected_lines(rows, bits_per_line), "suspected_lines")
    shared = staged(
        suspects.groupBy("key").agg(F.min("doc_id").alias("keeper"),
                                    F.max("doc_id").alias("last"),
                                    F.bool_or(F.col("doc_id").isNull()).alias("unnamed"))
        .where((F.col("keeper") != F.col("last")) | (F.col("unnamed") & F.col("keeper").isNotNull()))
        .select("key", "keeper"), "shared_lines")
    return suspects.join(shared, "key").where(~F.col("doc_id").eqNullSafe(F.col("keeper"))) \
        .groupBy("doc_id").agg(F.collect_set("key").alias("keys"))


@F.arrow_udf(CUT)
def without_lines(texts: pa.Array, keys: pa.Array) -> pa.Array:
    kept, n_lines, n_dropped = [], [], []
    for text, drop in zip(texts.to_pylist(), keys.to_pylist(), strict=True):
        lines = text.split(b"\n")
        n_lines.append(len(lines))
        if drop:
            drop = set(drop)
            lines = [x for x in lines if (k := line_key(x)) is None
                     or xxhash.xxh3_128_digest(k) not in drop]
            text = b"\n".join(lines)
        n_dropped.append(n_lines[-1] - len(lines))
        kept.append(text)
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(n_lines, pa.int64()),
         pa.array(n_dropped, pa.int64())], ["text", "n_lines", "n_dropped"])


def drop_shared_lines(docs: DataFrame, bits_per_line: float = BITS_PER_LINE) -> DataFrame:
    """``docs`` with each text cut to the lines it keeps, and a struct column ``lines``.

    A line's key is the line without outer white space, lower-cased (A-Z). A key of 10
    code points or more that two documents hold loses its lines in all but the one with
    the smallest doc_id, where every copy stays. ``lines`` has ``n_lines`` (before) and
    ``n_dropped``; it replaces a column of that name, others pass through.

    A null or empty text is one empty line and stays empty. Rows that share a doc_id
    count as one document; rows without one do too, and come last. An empty table gives
    an empty result.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), as_bytes().alias("text"))
    drops = lines_to_drop(rows, bits_per_line)
    packed = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), as_bytes().alias("text"),
                         F.struct(*[c for c in docs.columns if c not in ("text", "lines")])
                         .alias("row"))
    drops = staged(drops.withColumnRenamed("doc_id", "id"), "lines_to_drop")
    # texts that lose no line stay where they are
    marked = mark_likely(packed, drops.select(F.col("id").alias("doc_id")), ["doc_id"], "loses")
    joined = marked.where("loses").join(drops, F.col("doc_id").eqNullSafe(F.col("id")), "left") \
        .select("row", "text", "keys") \
        .unionByName(marked.where("not loses").select(
            "row", "text", F.lit(None).cast("array<binary>").alias("keys")))
    cut = joined.select("row", without_lines("text", "keys").alias("cut"))
    return cut.select(*[F.col("cut.text") if c == "text" else F.col("row")[c].alias(c)
                        for c in docs.columns if c != "lines"],
                      F.struct("cut.n_lines", "cut.n_dropped").alias("lines"))


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, dropped lines and the digest of the remaining text of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select(
        "doc_id", "lines.n_lines", "lines.n_dropped", F.sha2("text", 256).alias("kept_sha256"))
