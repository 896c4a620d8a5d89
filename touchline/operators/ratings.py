"""Team strength ratings and franchise grouping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline import schemas
from touchline.functions import ratings as R
from touchline.operators.components import connected_components
from touchline.operators.history import one_copy_per_match
from touchline.session import staged

RATING_SCHEMA = ("league_id string, season_nb bigint, division bigint, team_id string, "
                 "rating double, matches bigint")
MATCH_COLS = [*schemas.DIVISION_KEY, "game_season_nb", "h_teamid", "v_teamid", "h_total_goals",
              "v_total_goals"]


def team_elo_ratings(games: DataFrame) -> DataFrame:
    """Elo rating of every team per division, updated week by week (K = 20, start 1500)."""
    matches = one_copy_per_match(games).select(*MATCH_COLS)
    return matches.groupBy(*schemas.DIVISION_KEY).applyInPandas(R.elo_division, RATING_SCHEMA)


def massey_ratings(games: DataFrame) -> DataFrame:
    """Least-squares ratings per division explaining goal differences."""
    matches = one_copy_per_match(games).select(*MATCH_COLS)
    return matches.groupBy(*schemas.DIVISION_KEY).applyInPandas(R.massey_division, RATING_SCHEMA)


def franchise_links(directory: DataFrame) -> DataFrame:
    """Team ids grouped into franchises by shared manager names.

    Every team of a manager is linked to that manager's first team, which gives the
    same groups as linking all pairs, however common the name is.
    """
    managed = staged(directory.select("team_id", F.explode("managers").alias("manager"))
                     .distinct(), "managed_teams")
    first = staged(managed.groupBy("manager").agg(F.min("team_id").alias("first")),
                   "first_teams")
    links = managed.join(first, "manager").select(F.col("team_id").alias("a"),
                                                  F.col("first").alias("b"))
    groups = connected_components(links)
    teams = directory.select("team_id").distinct()
    labels = staged(
        teams.join(groups, teams["team_id"] == groups["node"], "left")
        .select("team_id", F.coalesce("component", "team_id").alias("franchise")), "franchises")
    sizes = staged(labels.groupBy("franchise").agg(F.count(F.lit(1)).alias("size")),
                   "franchise_sizes")
    return labels.join(sizes, "franchise").select("team_id", "franchise", "size")
