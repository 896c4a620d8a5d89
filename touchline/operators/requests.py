"""Managers' questions about a team, answered with what was known when they asked."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline import schemas
from touchline.functions.columns import underscored
from touchline.operators.seasons import cards_left, cards_of_history, cards_of_pages, stock_by_size
from touchline.session import staged

COUNTS = [*schemas.QUERIED_BONUSES, "unknown"]
ALWAYS = "timestamp '0001-01-01 00:00:00'"


def card_timeline(pages: DataFrame, history: DataFrame) -> DataFrame:
    """(team_id, since, until) and the cards the team was known to have played in that time.

    ``pages`` comes from ``cards_of_pages`` and ``history`` from ``cards_of_history``, whose
    matches are known from the start. A page replaces what was known of its match before, so
    each one changes its teams' sums by a difference; no page is compared with all requests.
    """
    known = pages.unionByName(history.withColumn("fetched_at", F.expr(ALWAYS)),
                              allowMissingColumns=True)
    sides = known.select(*schemas.MATCH_KEY, "page_id", F.col("fetched_at").alias("since"),
                         F.inline(F.array(*[F.struct(
                             F.lit(side).alias("side"),
                             underscored(f"{side}_teamid").alias("team_id"),
                             *[F.col(f"{side}_{b}").alias(b) for b in schemas.QUERIED_BONUSES],
                             F.col("unknown").cast("bigint").alias("unknown"))
                             for side in ("h", "v")])))
    versions = Window.partitionBy(*schemas.MATCH_KEY, "side").orderBy("since", "page_id")
    changes = sides.select("team_id", "since", *[
        (F.col(c) - F.coalesce(F.lag(c).over(versions), F.lit(0))).alias(c) for c in COUNTS]) \
        .groupBy("team_id", "since").agg(*[F.sum(c).alias(c) for c in COUNTS])
    times = Window.partitionBy("team_id").orderBy("since")
    return changes.select("team_id", "since", F.lead("since").over(times).alias("until"),
                          *[F.sum(c).over(times).alias(c) for c in COUNTS])


def answer_team_requests(requests: DataFrame, matched: DataFrame, teams: DataFrame,
                         pages: DataFrame, games: DataFrame, bonus: DataFrame,
                         allowances: DataFrame) -> DataFrame:
    """The cards that the team of each request still held when the request was made.

    ``matched`` says which team a request means (see ``match_names_to_teams``). A team without
    exactly one valid league size has no stock: status no_size. ``unknown`` counts the
    team's matches whose cards nobody knows. Pages fetched later never change an answer.
    """
    sizes = teams.where(F.col("nb_players").isin(schemas.VALID_SIZES)) \
        .groupBy(underscored("team_id").alias("team_id")) \
        .agg(F.min("nb_players").alias("nb_players"), F.max("nb_players").alias("most")) \
        .where(F.col("nb_players") == F.col("most")).drop("most")
    # four rows, one per valid league size
    stock = F.broadcast(stock_by_size(allowances))
    asked = staged(
        requests.select("request_id", "asked_at").join(matched, "request_id").select(
            "request_id", "asked_at", "status",
            F.when(F.col("status") == "found", F.get("team_ids", 0)).alias("team_id"))
        .join(sizes, "team_id", "left"), "requests")
    timeline = staged(card_timeline(cards_of_pages(pages), cards_of_history(games, bonus)),
                      "card_timeline").withColumnRenamed("team_id", "team")
    sized = asked.where(F.col("nb_players").isNotNull())
    then = (F.col("team_id") == F.col("team")) & (F.col("since") <= F.col("asked_at")) \
        & (F.col("until").isNull() | (F.col("asked_at") < F.col("until")))
    answers = sized.join(timeline, then, "left").join(stock, "nb_players").select(
        "request_id", "status", "team_id", cards_left().alias("cards_left"),
        F.coalesce("unknown", F.lit(0)).cast("bigint").alias("unknown"))
    others = asked.where(F.col("nb_players").isNull()).select(
        "request_id", F.when(F.col("status") == "found", "no_size").otherwise(F.col("status"))
        .alias("status"))
    return answers.unionByName(others, allowMissingColumns=True)
