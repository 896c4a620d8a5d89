"""From raw documents to token ids: rules, deduplication, mixing and encoding in five stages.

Each stage takes (spark, docs, sf_dir) and returns the documents it leaves, with the columns
of the ``documents`` table; the last one returns ids. ``run`` writes what a stage returns to
the session's shared store and hands the written table to the next.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.line_dedup import drop_shared_lines
from touchline.llm.mixture import mix_sources
from touchline.llm.near_duplicates import near_duplicate_groups
from touchline.llm.repetition import repetition
from touchline.llm.word_bpe import encode_texts
from touchline.session import staged
from touchline.sources.tables import read_table


def beside(operator: Callable[[DataFrame], DataFrame], docs: DataFrame, column: str) -> DataFrame:
    """``operator(docs)``, which adds ``column``, with a column of that name in ``docs`` set aside."""
    return operator(docs.withColumnRenamed(column, f"documents_{column}"))


def with_own_columns(rows: DataFrame, docs: DataFrame, column: str) -> DataFrame:
    """``rows`` with the columns of ``docs`` only, the one that was set aside under its own name."""
    return rows.drop(column).withColumnRenamed(f"documents_{column}", column).select(docs.columns)


def drop_repetitive_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the repetition rules, each row judged by itself.

    A null, empty or very short text doesn't pass; repeated rows share their fate.
    """
    return docs.where(repetition(F.col("text"))["kept"])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document has; ``n_chars`` follows the text.

    A line stays in the document with the smallest doc_id. Rows that share a doc_id, or have
    none, count as one document and keep a line together. A null text becomes an empty one.
    """
    cut = with_own_columns(beside(drop_shared_lines, docs, "lines"), docs, "lines")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cut


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, and one row of each document.

    Of a group the smallest doc_id stays. Of rows that share a doc_id the first in the order
    of their columns stays. Rows without a doc_id, and texts without words, are nobody's
    duplicates.
    """
    copies = near_duplicate_groups(docs).where(~F.col("kept")).select("doc_id").distinct()
    left = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    repeated = staged(docs.where(F.col("doc_id").isNotNull()).groupBy("doc_id").count()
                      .where("count > 1").select("doc_id"), "repeated_ids")
    if repeated.isEmpty():
        return left
    first = left.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(
        F.min(F.struct(*docs.columns)).alias("row")).select("row.*")
    return left.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(first)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as the mix of sources takes it.

    Texts without words are never taken; documents without a source form a source; repeated
    rows are drawn one by one.
    """
    mixed = beside(mix_sources, docs, "mix").where(F.col("mix.copies") > 0)
    return with_own_columns(
        mixed.withColumn("mix", F.explode(F.sequence(F.lit(1), F.col("mix.copies")))), docs, "mix")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, ids): the token ids of every document of the mix, one row for each of its rows.

    A null or empty text has no ids; a null doc_id stays null.
    """
    return encode_texts(docs)


STAGES = [
    ("quality rules", drop_repetitive_texts),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_by_source),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
