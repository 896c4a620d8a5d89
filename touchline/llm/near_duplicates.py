"""Near-duplicate documents: SuperMinHash banding, exact checks and union-find grouping.

1. Each text becomes a set of five-word shingles, a signature and 31 band keys. Texts
   with equal sets are one class, known by the digest of its set. Links and groups name it
   by its smallest doc_id, so all texts of one document are in one group.
2. Classes that share a band key form a bucket. Each member is compared with the smallest
   member of its bucket on the full sets; links found so join classes into groups.
3. Where a bucket still holds several groups, its other members are compared with each
   other, again on the full sets. A large bucket is cut into blocks of bounded size and
   each task compares two blocks, so no task ever holds a whole bucket and no pair of
   documents becomes a row unless it joins two groups.

Two documents are linked when their sets share at least 75 % of their union. The chance
that a pair just at that limit shares no band is below 1 in 100,000.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.filters import likely_rows
from touchline.llm.superminhash import band_keys, shingle_sets, signatures
from touchline.llm.texts import as_bytes, chunks, offsets
from touchline.operators.components import connected_components
from touchline.session import staged
from touchline.sources.tables import read_table

PERCENT = 75
# Shingles of a bucket that one block holds: 1.6 MB.
BLOCK_SHINGLES = 200_000


def digests(sets: list[np.ndarray]) -> pa.Array:
    return pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary())


def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, texts in chunks(batches):
        sets = shingle_sets(texts)
        keys = band_keys(signatures(sets))
        yield pa.RecordBatch.from_pydict({
            "doc_id": part.column("doc_id"),
            "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "digest": digests(sets),
            "bands": pa.array(list(keys), pa.list_(pa.int64()))})


def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, texts in chunks(batches):
        sets = shingle_sets(texts)
        yield pa.RecordBatch.from_pydict({
            "digest": digests(sets),
            "shingles": pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))})


def alike(shared: Column, a: Column, b: Column) -> Column:
    return shared * 100 >= (a + b - shared) * PERCENT


def could_be_alike(a: Column, b: Column) -> Column:
    """False where the sizes alone rule a link out."""
    return F.least(a, b) * 100 >= F.greatest(a, b) * PERCENT


class UnionFind(dict):
    """Groups of hashable items; an item not seen yet is a group of its own."""

    def find(self, item):
        root = item
        while (up := self.get(root, root)) != root:
            root = up
        while item != root:
            self[item], item = root, self.get(item, item)
        return root

    def join(self, a, b) -> bool:
        """Merges two groups under the smaller root; False if they were one already."""
        a, b = self.find(a), self.find(b)
        if a != b:
            self[max(a, b)] = min(a, b)
        return a != b


def joining_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of a task's links, those that join two of its groups."""
    groups = UnionFind()
    for batch in batches:
        a, b = (c.to_pylist() for c in batch.columns)
        yield batch.filter(pa.array([groups.join(x, y) for x, y in zip(a, b, strict=True)],
                                    pa.bool_()))


def compare_blocks(table: pa.Table) -> pa.Table:
    """Links between the members of one block, or of two, that join different groups."""
    ids, labels = table["id"].to_pylist(), table["label"].to_pylist()
    left = table["left"].to_numpy()
    bands = np.array(table["bands"].to_pylist(), dtype=np.int64)
    band = np.flatnonzero((bands == table["bucket"][0].as_py()).all(axis=0))[0]
    sizes = table["n_shingles"].to_numpy()
    starts = offsets(sizes)
    shingles = table["shingles"].combine_chunks().flatten().to_numpy()
    distinct, codes = np.unique(shingles, return_inverse=True)
    one_block = left.all()
    groups, a, b = UnionFind(), [], []
    mark = np.zeros(len(distinct), dtype=np.int64)
    for i in np.flatnonzero(left):
        rest = ~left if not one_block else np.arange(len(ids)) > i
        near = (np.minimum(sizes, sizes[i]) * 100 >= np.maximum(sizes, sizes[i]) * PERCENT) & rest
        near = np.flatnonzero(near)
        # a pair is compared in the first bucket that it shares
        near = near[~(bands[near, :band] == bands[i, :band]).any(axis=1)]
        root = groups.find(labels[i])
        near = [k for k in near if groups.find(labels[k]) != root]
        if not near:
            continue
        mark[codes[starts[i]:starts[i + 1]]] = 1
        for k in near:
            shared = int(mark[codes[starts[k]:starts[k + 1]]].sum())
            if shared * 100 >= (sizes[i] + sizes[k] - shared) * PERCENT \
                    and groups.join(labels[i], labels[k]):
                a.append(ids[i])
                b.append(ids[k])
        mark[codes[starts[i]:starts[i + 1]]] = 0
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def links_to_first(members: DataFrame, buckets: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) between each member of a bucket and the bucket's first."""
    pairs = members.join(buckets, "bucket").where(
        (F.col("id") != F.col("first"))
        & could_be_alike(F.col("n_shingles"), F.col("first_shingles"))) \
        .select("id", "digest", "first", "first_digest").distinct()
    pairs = staged(pairs, "candidate_pairs")
    firsts = sets.select(F.col("digest").alias("first_digest"), F.col("shingles").alias("others"))
    both = pairs.join(sets, "digest").join(firsts, "first_digest")
    shared = F.size(F.array_intersect("shingles", "others"))
    return both.where(alike(shared, F.size("shingles"), F.size("others"))) \
        .select(F.col("first").alias("a"), F.col("id").alias("b"))


def links_among_rest(members: DataFrame, buckets: DataFrame, groups: DataFrame,
                     classes: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between members of buckets that hold several groups besides their first."""
    labelled = staged(
        members.join(buckets.select("bucket", "first_digest"), "bucket")
        .where(F.col("digest") != F.col("first_digest"))
        .join(groups, F.col("id") == F.col("node"), "left")
        .select("bucket", "id", "digest", "n_shingles",
                F.coalesce("component", "id").alias("label")),
        "labelled_members")
    mixed = staged(
        labelled.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high"),
                                       F.sum("n_shingles").alias("total"))
        .where(F.col("low") != F.col("high"))
        .select("bucket", F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int").alias("blocks")),
        "mixed_buckets")
    own, other = F.col("own"), F.col("other")
    rows = labelled.join(mixed, "bucket") \
        .withColumn("own", F.pmod(F.xxhash64("digest"), F.col("blocks")).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select("bucket", "id", "digest", "label", F.least(own, other).alias("i"),
                F.greatest(own, other).alias("j"), (own <= other).alias("left"))
    bands = classes.select("digest", "n_shingles", "bands")
    return rows.join(bands, "digest").join(sets, "digest").drop("digest") \
        .groupBy("bucket", "i", "j") \
        .applyInArrow(compare_blocks, "a bigint, b bigint")


def links_of_repeated(named: DataFrame, repeated: DataFrame, classes: DataFrame) -> DataFrame:
    """Links (a, b) between documents of several rows and the classes of their texts."""
    return named.join(repeated, "doc_id").select("doc_id", "digest").distinct() \
        .join(classes, "digest").select(F.col("doc_id").alias("a"), F.col("id").alias("b"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that links reach, the document's own included,
    and ``kept`` marks the document that bears it. A text without words, or null, has no
    shingles, links with nothing and is kept. Rows without a doc_id have no component and
    are kept. Rows that share a doc_id count as one document, linked if one of their texts
    is. Other columns are not read; an empty table gives an empty result.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), as_bytes().alias("text"))
    sketches = staged(rows.mapInArrow(
        sketch, "doc_id bigint, n_shingles bigint, digest binary, bands array<bigint>"),
        "sketches")
    named = sketches.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    classes = staged(
        named.groupBy("digest").agg(F.min(F.struct("doc_id", "n_shingles", "bands")).alias("c"))
        .select("digest", F.col("c.doc_id").alias("id"), "c.n_shingles", "c.bands"), "classes")
    repeated = staged(sketches.where(F.col("doc_id").isNotNull()).groupBy("doc_id").count()
                      .where("count > 1").select("doc_id"), "repeated_ids")
    members = classes.select("id", "digest", "n_shingles", F.explode("bands").alias("bucket"))
    # most band keys have one class: only ids move until those are left out
    shared = staged(
        members.groupBy("bucket").agg(F.min("id").alias("low"), F.max("id").alias("high"))
        .where(F.col("low") != F.col("high")).select("bucket"), "shared_bands")
    members = staged(likely_rows(members, shared, ["bucket"]).join(shared, "bucket"), "members")
    buckets = staged(
        members.groupBy("bucket").agg(F.min(F.struct("id", "digest", "n_shingles")).alias("first"))
        .select("bucket", F.col("first.id").alias("first"),
                F.col("first.digest").alias("first_digest"),
                F.col("first.n_shingles").alias("first_shingles")), "buckets")
    wanted = members.select(F.col("id").alias("doc_id")).distinct()
    sets = staged(likely_rows(rows, wanted, ["doc_id"]).join(wanted, "doc_id", "left_semi")
                  .mapInArrow(sets_of, "digest binary, shingles array<bigint>"), "shingle_sets")
    links = staged(links_to_first(members, buckets, sets)
                   .unionByName(links_of_repeated(named, repeated, classes))
                   .mapInArrow(joining_links, "a bigint, b bigint"), "links")
    groups = staged(connected_components(links), "groups")
    more = links_among_rest(members, buckets, groups, classes, sets)
    known = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
    groups = staged(connected_components(known.unionByName(more)), "groups")
    labels = staged(
        classes.join(groups, F.col("id") == F.col("node"), "left")
        .select("digest", F.coalesce("component", "id").alias("component_id")), "class_groups")
    # a text without words has no class, but its document may have other texts
    documents = repeated.join(groups, F.col("doc_id") == F.col("node")).select(
        "doc_id", F.col("component").alias("of_document"))
    return sketches.join(labels, "digest", "left").join(documents, "doc_id", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "of_document", "doc_id"))
        .alias("component_id")) \
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
