"""The orders in which teams play their cards, found level by level.

A team follows a sequence if there are strictly later and later weeks in which it played the
first card, the second and so on. The earliest such weeks leave most room for what comes next,
so each team needs one position per sequence. A sequence is only grown while enough teams
follow it. Teams that played the same cards in the same order are counted together first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline import schemas
from touchline.session import staged

TEAM = [*schemas.DIVISION_KEY, "team_id"]


def card_orders(cards: DataFrame) -> DataFrame:
    """(played, teams): the card sets of successive weeks, and the number of teams with them.

    ``cards`` comes from ``known_cards`` with every stored bonus. Weeks without a card and
    matches without a week are left out; a team that has only such matches counts with an
    empty list.
    """
    sides = cards.select(*schemas.DIVISION_KEY, "game_season_nb", F.inline(F.array(*[
        F.struct(F.col(f"{side}_teamid").alias("team_id"), F.array_compact(F.array(*[
            F.when(F.col(f"{side}_{c}") > 0, F.lit(c)) for c in sorted(schemas.STORED_COUNTERS)]))
            .alias("played")) for side in ("h", "v")])))
    weeks = sides.groupBy(*TEAM, "game_season_nb").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("played")))).alias("played"))
    with_cards = F.col("game_season_nb").isNotNull() & (F.size("played") > 0)
    teams = weeks.groupBy(*TEAM).agg(F.array_sort(F.collect_list(
        F.when(with_cards, F.struct("game_season_nb", "played")))).alias("weeks"))
    return teams.groupBy(F.col("weeks.played").alias("played")).agg(F.count(F.lit(1)).alias("teams"))


def _weeks_until(weeks: Column, card: str) -> Column:
    """Position of the first week with the card, from 1; 0 without one."""
    return F.array_position(F.transform(weeks, lambda week: F.array_contains(week, card)), True)


def _grown(rows: DataFrame) -> DataFrame:
    """Every sequence longer by one card, with the first week in which it can end."""
    later = F.slice("played", F.col("at") + 1, F.size("played"))
    steps = F.array(*[F.struct(F.lit(c).alias("card"), _weeks_until(later, c).alias("step"))
                      for c in schemas.STORED_COUNTERS])
    return rows.select("played", "teams", "sequence", "at", F.inline(steps)).where("step > 0").select(
        "played", "teams", F.concat_ws(">", "sequence", "card").alias("sequence"),
        (F.col("at") + F.col("step")).cast("int").alias("at"))


def card_sequences(cards: DataFrame, min_share: float = 0.02, min_teams: int = 3) -> DataFrame:
    """Sequences of two or more cards that ``min_teams`` teams and ``min_share`` of all follow.

    A card may recur and others may come between. Cards of one week have no order. There are
    as many passes as the longest such sequence has cards, each over the teams that still
    follow one. Without matches the result is empty.
    """
    orders = staged(card_orders(cards), "card_orders")
    total = orders.agg(F.coalesce(F.sum("teams"), F.lit(0))).first()[0]
    share = F.col("followers") / F.lit(total)
    rows = orders.withColumns({"sequence": F.lit(None).cast("string"), "at": F.lit(0)})
    found = cards.sparkSession.createDataFrame([], "sequence string, followers bigint")
    while True:
        grown = staged(_grown(rows), "grown_sequences")
        level = staged(grown.groupBy("sequence").agg(F.sum("teams").alias("followers"))
                       .where((F.col("followers") >= min_teams) & (share >= min_share)),
                       "common_sequences")
        if level.isEmpty():
            break
        found = found.unionByName(level)
        rows = grown.join(level, "sequence", "left_semi")
    return found.where(F.contains("sequence", F.lit(">"))).select(
        "sequence", F.col("followers").alias("teams"), share.alias("share"))
