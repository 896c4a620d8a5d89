"""The remaining-bonus report and the jobs built on stock and bonuses played."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import schemas
from touchline.functions import columns as C
from touchline.operators import bonuses as B
from touchline.operators import history as H
from touchline.operators import pages as P
from touchline.session import fresh_store
from touchline.sources import tables as S

REPORT_COLUMNS = ["team_id", "bonus", "allowance", "played", "remaining"]


def page_counter_rows(pages: DataFrame) -> DataFrame:
    """Match key and stored counters of every ingestible page (games + bonus values)."""
    valid = P.valid_pages_with_keys(pages)
    return valid.select(*schemas.MATCH_KEY, "page_id", "match_id", *P.bonus_counter_columns())


def report_from_pages(pages: DataFrame, teams: DataFrame, allowances: DataFrame):
    """(report, rejected team rows) with games and bonus rows joined on the match key."""
    good, rejected = B.priced_teams(teams)
    grid = B.allowance_grid(allowances)
    played_wide = B.page_played_wide(page_counter_rows(pages))
    return B.remaining(good, played_wide, grid), rejected


def remaining_bonus_report(spark: SparkSession, tables_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """For every team: stock of each bonus at season start, played so far, and left.

    Team rows that cannot be priced (no size, an invalid size, or one id with two
    sizes) go to ``<out_dir>/rejected_teams``; the report is written as a table
    to ``<out_dir>/report`` and returned as read back.
    """
    out_dir = out_dir or fresh_store(spark, "remaining_bonus_report")
    report, rejected = report_from_pages(S.match_pages(spark, tables_dir),
                                         S.teams(spark, tables_dir),
                                         S.allowances(spark, tables_dir))
    rejected.write.mode("errorifexists").parquet(os.path.join(out_dir, "rejected_teams"))
    report.write.mode("errorifexists").parquet(os.path.join(out_dir, "report"))
    return spark.read.parquet(os.path.join(out_dir, "report")).select(*REPORT_COLUMNS)


def remaining_bonus_from_history(spark, tables_dir):
    """The report over the stored history, games joined to bonus rows on match_id alone."""
    return H.remaining_bonus_from_history(
        S.games_history(spark, tables_dir), S.bonus_history(spark, tables_dir),
        S.teams(spark, tables_dir), S.allowances(spark, tables_dir))


def remaining_bonus_for_team(spark, tables_dir, league_id: str | None = None,
                             season_nb: int | None = None, team_name: str | None = None,
                             nb_players: int | None = None):
    """One team's remaining stock, the team given as displayed in the game.

    Without arguments it reports on the first roster team with a valid size.
    Fails with ``ValueError`` when the league size is not one the game allows.
    """
    if team_name is None:
        league_id, season_nb, team_name, nb_players = _first_roster_team(spark, tables_dir)
    if nb_players not in schemas.VALID_SIZES:
        raise ValueError(f"league size must be one of {schemas.VALID_SIZES}, not {nb_players}")
    games = S.games_history(spark, tables_dir)
    bonus = S.bonus_history(spark, tables_dir)
    team = spark.createDataFrame([(league_id, int(season_nb), team_name, int(nb_players))],
                                 "league_id string, season_nb long, name string, nb_players int")
    team = team.select(C.team_id_from_display("league_id", "season_nb", "name").alias("team_id"),
                       "nb_players")
    tid = f"{league_id}_{int(season_nb)}_{team_name.replace(' ', '_')}"
    mine = games.where((F.col("h_teamid") == tid) | (F.col("v_teamid") == tid))
    # only the bonus rows of the team's match ids are aggregated
    theirs = bonus.join(mine.select("match_id").distinct(), "match_id", "left_semi")
    report = B.remaining_report(mine, theirs, team, S.allowances(spark, tables_dir),
                                on=["match_id"])
    return report.select(*REPORT_COLUMNS)


def _first_roster_team(spark, tables_dir):
    """(league, season, displayed name, size) of the smallest well-formed roster id."""
    roster = B.distinct_sized_teams(S.teams(spark, tables_dir)).where(
        F.col("team_id").rlike(r"^[^_]+_[0-9]+_[^ ]+$"))
    row = roster.orderBy("team_id", "nb_players").first()
    if row is None:
        raise ValueError("no roster team with a valid league size")
    league, season, name = row["team_id"].split("_", 2)
    return league, int(season), name.replace("_", " "), int(row["nb_players"])


def starting_stock_per_team(spark, tables_dir):
    """Each team's stock of every tracked bonus at season start."""
    grid = B.allowance_grid(S.allowances(spark, tables_dir))
    return B.starting_stock(S.teams(spark, tables_dir), grid)


def load_allowance_grid(spark, tables_dir):
    """Stock of every tracked bonus for every valid league size, 0 where absent."""
    return B.allowance_grid(S.allowances(spark, tables_dir))


def games_with_bonuses(spark, tables_dir):
    """Stored games rows paired with bonus rows on match_id, repeats multiplied."""
    return H.games_with_bonuses(S.games_history(spark, tables_dir),
                                S.bonus_history(spark, tables_dir))


def bonuses_played_by_side(spark, tables_dir):
    """Bonuses each team played at home and away, stored rows paired on match_id."""
    return H.bonuses_played_by_side(S.games_history(spark, tables_dir),
                                    S.bonus_history(spark, tables_dir))


def bonuses_played(spark, tables_dir):
    """Bonuses each team played, home plus away, stored rows paired on match_id."""
    return H.bonuses_played(S.games_history(spark, tables_dir),
                            S.bonus_history(spark, tables_dir))


def bonus_usage_by_league_size(spark, tables_dir):
    """Share of the season stock of each bonus used, by league size."""
    return H.bonus_usage_by_league_size(remaining_bonus_from_history(spark, tables_dir))


def card_spend_pace(spark, tables_dir):
    """How fast teams of each league size spend their season's stock, week by week."""
    return H.card_spend_pace(S.games_history(spark, tables_dir),
                             S.bonus_history(spark, tables_dir), S.teams(spark, tables_dir),
                             S.allowances(spark, tables_dir))


def bonus_stock_alerts(spark, tables_dir):
    """Teams holding their last card of a kind with over a third of the season to play."""
    return H.bonus_stock_alerts(S.games_history(spark, tables_dir),
                                S.bonus_history(spark, tables_dir), S.teams(spark, tables_dir),
                                S.allowances(spark, tables_dir))


def teams_out_of_stock(spark, tables_dir):
    """Bonuses each team has used up or overspent."""
    return H.teams_out_of_stock(remaining_bonus_from_history(spark, tables_dir))


def bonus_first_played_week(spark, tables_dir):
    """First matchweek each team played each stored bonus, and how often."""
    return H.bonus_first_played_week(S.games_history(spark, tables_dir),
                                     S.bonus_history(spark, tables_dir))


def cumulative_bonuses_by_week(spark, tables_dir):
    """Running total of tracked bonuses each team played, week by week."""
    return H.cumulative_bonuses_by_week(S.games_history(spark, tables_dir),
                                        S.bonus_history(spark, tables_dir))


def remaining_bonus_as_of_week(spark, tables_dir):
    """Each team's remaining stock of every bonus before each matchweek."""
    return H.remaining_bonus_as_of_week(
        S.games_history(spark, tables_dir), S.bonus_history(spark, tables_dir),
        S.teams(spark, tables_dir), S.allowances(spark, tables_dir))


def approx_busiest_card_players(spark, tables_dir, top: int = 100):
    """The teams that played the most cards (exact totals, bounded top-k)."""
    return H.busiest_card_players(S.games_history(spark, tables_dir),
                                  S.bonus_history(spark, tables_dir), top)


def export_report_by_league(spark, tables_dir, out_dir: str | None = None):
    """Publish the report as one folder per league, replacing only this run's leagues.

    league_id is kept as a string column inside the files and the folder is read
    back with an explicit schema, so ids like '00123456' keep their zeros.
    """
    out_dir = out_dir or fresh_store(spark, "report_by_league")
    report, _ = report_from_pages(S.match_pages(spark, tables_dir), S.teams(spark, tables_dir),
                                  S.allowances(spark, tables_dir))
    out = report.withColumn("league_id", F.substring_index("team_id", "_", 1))
    # only the league folders present in this run are replaced; rebalancing lets
    # AQE split a large league over several files and merge small ones
    (out.withColumn("league", F.col("league_id")).hint("rebalance", "league")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("league").parquet(out_dir))
    schema = "league_id string, team_id string, bonus string, allowance bigint, " \
             "played bigint, remaining bigint, league string"
    return spark.read.schema(schema).parquet(out_dir).select(
        "league_id", "team_id", "bonus", "allowance", "played", "remaining")
