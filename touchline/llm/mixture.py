"""A corpus mixed from its sources by weight, with balanced (cube method) sampling.

A source's target is a number of words. Where the target is r times the source's size,
each of its documents comes floor(r) times, and once more with the remaining probability.
The cube method makes those extra draws: starting from equal probabilities, it moves three
documents at a time along the one direction that changes neither the expected number of
documents nor the expected number of words, until one of them is certainly in or out.

Every source is cut into blocks by a hash of its documents. A task streams through its
blocks and holds three documents at a time; each block leaves at most two undecided. A
second flight over those of all blocks leaves two per source, which are then rounded.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.texts import WORD_PATTERN
from touchline.session import staged
from touchline.sources.tables import read_table

MOST_REPEATS = 3
WEIGHTS = (1, 2, 3)
BLOCK_ROWS = 10_000
CERTAIN = 1e-9


def n_words(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   most_repeats: int = MOST_REPEATS) -> DataFrame:
    """(source, number, source_size, target, blocks) for sized rows (source, size).

    Sources in code point order, null last, weigh ``weights`` in turn. All targets add up
    to the size of the corpus, and none is above ``most_repeats`` times its source. If the
    sources with the lowest size per weight are capped first, the words per unit of weight
    left for the others first rise and then fall; the highest level is the one at which
    exactly the sources above it are capped.
    """
    every = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"),
                                          F.count(F.lit(1)).alias("n")) \
        .withColumn("number", F.row_number().over(by_name) - 1) \
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                           F.col("number") % len(weights) + 1)) \
        .withColumn("most", F.col("source_size") * most_repeats)
    below = Window.orderBy(F.col("most") / F.col("weight"), "number").rowsBetween(
        Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(below), F.lit(0))
    shares = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(below), F.lit(0))
    level = F.max("level").over(every)
    return sources.withColumn("level", left / shares).select(
        "source", "number", "source_size",
        F.least(F.col("most").cast("double"), level * F.col("weight")).alias("target"),
        F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks"))


def fly(chances: list[float], sizes: list[int], draw) -> list[int]:
    """Moves the chances of a few documents until at most two are left undecided.

    Each step takes three of them and keeps the sum of their chances, and that of
    chance times size. Chances change in place; returns the undecided positions.
    """
    undecided: list[int] = []
    for i, chance in enumerate(chances):
        if not CERTAIN < chance < 1 - CERTAIN:
            chances[i] = float(round(chance))
            continue
        undecided.append(i)
        while len(undecided) > 2:
            a, b, c = undecided
            way = (sizes[c] - sizes[b], sizes[a] - sizes[c], sizes[b] - sizes[a])
            if not any(way):
                way = (1, -1, 0)
            up = down = float("inf")
            for k, w in zip(undecided, way, strict=True):
                if w:
                    more, less = (1 - chances[k]) / abs(w), chances[k] / abs(w)
                    up, down = (min(up, more if w > 0 else less), min(down, less if w > 0 else more))
            step = up if draw() * (up + down) < down else -down
            for k, w in zip(undecided, way, strict=True):
                chances[k] += step * w
                if not CERTAIN < chances[k] < 1 - CERTAIN:
                    chances[k] = float(round(chances[k]))
            undecided = [k for k in undecided if 0 < chances[k] < 1]
    return undecided


def land(chances: list[float], sizes: list[int], undecided: list[int]) -> None:
    """Rounds the last one or two documents so that the words stay nearest to their target."""
    goal = sum(chances[k] * sizes[k] for k in undecided)
    options = [[]]
    for _ in undecided:
        options = [[*o, x] for o in options for x in (0.0, 1.0)]
    near = lambda o: abs(sum(x * sizes[k] for x, k in zip(o, undecided, strict=True)) - goal)
    for k, x in zip(undecided, min(options, key=near), strict=True):
        chances[k] = x


def flight(last: bool):
    """Flies through sorted rows (number, block, size, chance, ...); ``last`` also lands."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, stratum, draw = None, None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            if waiting is not None:
                table = pa.concat_tables([waiting, table])
            table = table.combine_chunks()
            keys = np.stack([table["number"].to_numpy(), table["block"].to_numpy()])
            edges = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1),
                     table.num_rows]
            chances, sizes = table["chance"].to_pylist(), table["size"].to_pylist()
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                if stratum != (key := tuple(keys[:, a].tolist())):
                    stratum, draw = key, random.Random(f"{key} {last}").random
                part, own = chances[a:b], sizes[a:b]
                undecided = fly(part, own, draw)
                if b == table.num_rows:
                    open_ = [a + k for k in undecided]
                elif last:
                    land(part, own, undecided)
                chances[a:b] = part
            table = table.set_column(table.schema.get_field_index("chance"), "chance",
                                     pa.array(chances, pa.float64()))
            waiting = table.take(pa.array(open_, pa.int64()))
            done = np.ones(table.num_rows, dtype=bool)
            done[open_] = False
            yield from table.filter(pa.array(done)).to_batches()
        if waiting is not None and waiting.num_rows:
            if last:
                chances, sizes = waiting["chance"].to_pylist(), waiting["size"].to_pylist()
                land(chances, sizes, list(range(len(chances))))
                waiting = waiting.set_column(waiting.schema.get_field_index("chance"), "chance",
                                             pa.array(chances, pa.float64()))
            yield from waiting.to_batches()
    return run


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                most_repeats: int = MOST_REPEATS, size: Column | None = None) -> DataFrame:
    """``docs`` (doc_id, source, text) with a struct column ``mix``, one row per row.

    ``mix`` has ``size`` (words of the text), ``source_size``, ``target`` (words the mix
    wants of the source) and ``copies``, how often the mix takes the document: up to
    ``most_repeats`` times. It replaces a column of that name; others pass through. The
    draws depend on the rows alone, so a rerun takes the same documents. With ``size``,
    an expression for the words of a row, ``docs`` needs no text.

    A null or empty text has size 0 and no copies; documents without a source form a
    source; repeated rows are drawn one by one; a source without words has target 0. An
    empty table gives an empty result.
    """
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "mix"]).alias("row"),
                       (n_words() if size is None else size).alias("size"),
                       F.col("source").alias("own_source"))
    targets = staged(source_targets(rows.select(F.col("own_source").alias("source"), "size"),
                                    weights, most_repeats), "source_targets")
    ratio = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    order = F.xxhash64("row.doc_id", "size")
    planned = rows.join(targets, F.col("own_source").eqNullSafe(F.col("source"))).select(
        "row", "size", "source_size", "target", "number", order.alias("order"),
        F.pmod(order, F.col("blocks")).cast("int").alias("block"),
        F.floor(ratio).cast("int").alias("sure"), (ratio - F.floor(ratio)).alias("chance"))
    key = ["number", "block", "order", "row.doc_id", "size"]
    flown = staged(planned.repartition("number", "block").sortWithinPartitions(*key)
                   .mapInArrow(flight(False), planned.schema), "first_flight")
    undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
    landed = flown.where(undecided).withColumn("block", F.lit(0)) \
        .repartition("number").sortWithinPartitions(*key).mapInArrow(flight(True), flown.schema)
    copies = (F.col("sure") + F.col("chance")).cast("int").alias("copies")
    return flown.where(~undecided).unionByName(landed).select(
        "row.*", F.struct("size", "source_size", "target", copies).alias("mix"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix by source weight takes."""
    docs = read_table(spark, tables_dir, "documents")
    sized = staged(docs.select("doc_id", "source", n_words().alias("n_words")), "document_sizes")
    return mix_sources(sized, size=F.col("n_words")).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target",
        (F.col("mix.size") * F.col("mix.copies")).alias("taken"))
