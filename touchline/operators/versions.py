"""What was on record for a match at any time, from all fetches of its page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline import schemas
from touchline.operators import pages as P

GOALS = ["h_total_goals", "v_total_goals"]


def card_list(side: str) -> Column:
    """The names of a side's cards by code point, each as often as its counter says."""
    return F.flatten(F.array(*[F.array_repeat(F.lit(c), F.col(f"{side}_{c}").cast("int"))
                               for c in sorted(schemas.STORED_COUNTERS)]))


def result_versions(pages: DataFrame, corrected: DataFrame) -> DataFrame:
    """The versions of every match's result, each with the time from and until which it held.

    A page that states other goals or cards than the page before it opens a version, also
    when an earlier result returns. Pages fetched at one time count in the order original,
    corrected, page_id. ``valid_to`` is null for the version that still holds.
    """
    def stated(rows: DataFrame, source: int) -> DataFrame:
        return P.valid_pages_with_keys(rows, P.FULL_CONTEXT).select(
            *schemas.MATCH_KEY, "fetched_at", F.lit(source).alias("source"), "page_id",
            P.goals_of("h").alias(GOALS[0]), P.goals_of("v").alias(GOALS[1]),
            *P.bonus_counter_columns())

    fetches = Window.partitionBy(*schemas.MATCH_KEY).orderBy("fetched_at", "source", "page_id")
    facts = F.struct(*GOALS, *schemas.BONUS_COLUMNS)
    opened = stated(pages, 0).unionByName(stated(corrected, 1)) \
        .withColumn("before", F.lag(facts).over(fetches)) \
        .where(F.col("before").isNull() | (F.col("before") != facts))
    return opened.select(
        *schemas.MATCH_KEY, F.row_number().over(fetches).alias("version"),
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(fetches).alias("valid_to"), *GOALS,
        card_list("h").alias("h_cards"), card_list("v").alias("v_cards"))


def results_at(versions: DataFrame, asked: DataFrame) -> DataFrame:
    """``asked`` (match key, asked_at, ...) with what was on record then; null before the first fetch."""
    v, a = versions.alias("v"), asked.alias("a")
    same = [F.col(f"a.{k}") == F.col(f"v.{k}") for k in schemas.MATCH_KEY]
    held = (F.col("valid_from") <= F.col("asked_at")) & (
        F.col("valid_to").isNull() | (F.col("asked_at") < F.col("valid_to")))
    return a.join(v, [*same, held], "left").select(
        "a.*", *[f"v.{c}" for c in versions.columns if c not in schemas.MATCH_KEY])
