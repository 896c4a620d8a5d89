"""What different records say about the same match, side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline import schemas
from touchline.operators import pages as P

GOALS = ["h_total_goals", "v_total_goals"]


def page_results(pages: DataFrame, source: str, preferred: int) -> DataFrame:
    """The result on every ingestible page; the latest fetch is the one to trust.

    Of pages fetched at one time that of the source with the higher ``preferred`` counts,
    then that with the larger page_id.
    """
    return P.valid_pages_with_keys(pages, P.FULL_CONTEXT).select(
        *schemas.MATCH_KEY, P.goals_of("h").alias(GOALS[0]), P.goals_of("v").alias(GOALS[1]),
        F.lit(source).alias("source"), _trust(0, F.unix_micros("fetched_at"), preferred, "page_id"))


def stored_results(games: DataFrame, source: str, place: int) -> DataFrame:
    """The result in every stored row; it counts where no page and no lower ``place`` has one."""
    return games.select(*schemas.MATCH_KEY, *GOALS, F.lit(source).alias("source"), _trust(place))


def _trust(place: int, fetched=None, preferred: int = 0, page_id: str | None = None):
    """Sorts first what to trust most."""
    page = F.col(page_id) if page_id else F.lit(0)
    at = fetched if fetched is not None else F.lit(0)
    return F.struct(
        F.lit(place).alias("place"), F.coalesce(-at, F.lit(2 ** 62)).cast("bigint").alias("age"),
        F.lit(-preferred).alias("source_order"), (-page).cast("bigint").alias("page")).alias("trust")


def reconcile(results: DataFrame) -> DataFrame:
    """One row per match key: who has it, every result stated for it, and the one to trust.

    ``results`` is a union of ``page_results`` and ``stored_results``. Keys compare exactly, a
    null one equals another. Equally good rows give the smallest (home, visitor) goals. Few
    distinct sources and results exist per match, so a match with many copies is small once
    each task has added up its own rows.
    """
    best = F.min(F.struct("trust", *GOALS))
    stated = F.concat_ws("-", *[F.col(g).cast("string") for g in GOALS])
    known = F.when(F.col(GOALS[0]).isNotNull() & F.col(GOALS[1]).isNotNull(), stated)
    return results.groupBy(*schemas.MATCH_KEY).agg(
        F.array_sort(F.collect_set("source")).alias("sources"),
        F.array_sort(F.collect_set(known)).alias("results"), best.alias("best")).select(
        *schemas.MATCH_KEY, "sources", "results", (F.size("results") > 1).alias("disagree"),
        *[F.col(f"best.{g}").alias(g) for g in GOALS])
