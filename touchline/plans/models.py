"""Ratings, franchise grouping and learned forecasts. Each takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import extract as X
from touchline.operators import learn as ML
from touchline.operators import ratings as R
from touchline.sources import tables as S


def team_elo_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elo rating of every team in its division after the stored matches."""
    return R.team_elo_ratings(S.games_history(spark, tables_dir))


def massey_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares goal-difference ratings of every team in its division."""
    return R.massey_ratings(S.games_history(spark, tables_dir))


def franchise_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team ids of the same manager across seasons and leagues, grouped into franchises."""
    return R.franchise_links(X.team_directory(S.match_pages(spark, tables_dir)))


def predict_match_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home win / draw / away win forecasts for every fixture still to come."""
    return ML.predict_match_outcome(S.games_history(spark, tables_dir),
                                    S.bonus_history(spark, tables_dir))


def forecast_bonus_play(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that each team plays each bonus in its next matchweek."""
    return ML.forecast_bonus_play(S.games_history(spark, tables_dir),
                                  S.bonus_history(spark, tables_dir),
                                  S.teams(spark, tables_dir), S.allowances(spark, tables_dir))
