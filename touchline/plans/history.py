"""Jobs over the stored games and bonus history and the league configurations."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import schemas
from touchline.operators import history as H
from touchline.operators import leagues as L
from touchline.operators import names as N
from touchline.operators import pages as P
from touchline.operators import requests as Q
from touchline.session import fresh_store
from touchline.sources import tables as S
from touchline.sources import store


def _gb(spark, tables_dir):
    return S.games_history(spark, tables_dir), S.bonus_history(spark, tables_dir)


def read_stored_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored games rows, typed, with how many games and bonus rows share their match_id."""
    return H.read_stored_history(*_gb(spark, tables_dir))


def ingested_matchweeks(spark, tables_dir):
    """Matchweeks with stored games, per league division, with match and row counts."""
    return H.ingested_matchweeks(S.games_history(spark, tables_dir))


def _default_team_id(spark, tables_dir) -> str:
    """A roster team to report on when none is named: the smallest stored team id."""
    ids = H.stored_team_ids(S.games_history(spark, tables_dir))
    row = ids.agg(F.min("team_id").alias("t")).first()
    return row["t"] if row else ""


def matches_of_team(spark, tables_dir, team_id: str | None = None):
    """Every stored match one team played, from its side's point of view."""
    team_id = team_id if team_id is not None else _default_team_id(spark, tables_dir)
    return H.matches_of_team(S.games_history(spark, tables_dir), team_id)


def audit_match_id_collisions(spark, tables_dir):
    """Stored match ids that stand for more than one distinct match."""
    return H.audit_match_id_collisions(S.games_history(spark, tables_dir))


def audit_orphan_games(spark, tables_dir):
    """Match ids whose games rows outnumber their bonus rows (or bonus rows without games)."""
    return H.audit_orphan_games(*_gb(spark, tables_dir))


def audit_duplicate_scrapes(spark, tables_dir):
    """Matches stored more than once, and how often the report counts their cards."""
    return H.audit_duplicate_scrapes(*_gb(spark, tables_dir))


def dedupe_stored_history(spark, tables_dir, store_dir: str | None = None):
    """Rewrite the stored games with one row per match key, in one step.

    A new store starts from the history files. The new tables are written beside the old
    ones and become the current state by one rename, so a reader sees either all old rows
    or all new ones; the old ones stay on disk. Page ids and bonus rows are kept.
    """
    store_dir = store_dir or fresh_store(spark, "dedupe_history")
    if not store.list_dirs(spark, os.path.join(store_dir, store.COMMITS)):
        store.import_history(spark, store_dir, S.games_history(spark, tables_dir),
                             S.bonus_history(spark, tables_dir))
    games = H.dedupe_stored_history(store.read_games(spark, store_dir))
    store.commit(spark, store_dir, f"deduped-{uuid.uuid4().hex[:12]}", rewrite=True, games=games,
                 bonus=store.read_bonus(spark, store_dir),
                 quarantine=store.read_quarantine(spark, store_dir))
    return store.read_games(spark, store_dir).select(
        "match_id", "league_id", "division", "season_nb", "h_teamid", "v_teamid",
        "h_total_goals", "v_total_goals", "game_season_nb")


def audit_team_size_conflicts(spark, tables_dir):
    """Team ids entered with more than one league size."""
    return H.audit_team_size_conflicts(S.teams(spark, tables_dir))


def audit_unmatched_team_ids(spark, tables_dir):
    """Roster ids that match no stored team id, with a suggested spelling."""
    return H.audit_unmatched_team_ids(S.teams(spark, tables_dir),
                                      S.games_history(spark, tables_dir))


def league_standings(spark, tables_dir):
    """League table of every division: points, results, goals and rank."""
    return H.league_standings(S.games_history(spark, tables_dir))


def head_to_head(spark, tables_dir):
    """Record between every pair of teams that met."""
    return H.head_to_head(S.games_history(spark, tables_dir))


def home_advantage_by_league_size(spark, tables_dir):
    """Home win, draw and away win counts and rates by league size."""
    return H.home_advantage_by_league_size(S.games_history(spark, tables_dir),
                                           S.leagues(spark, tables_dir))


def team_form_last5(spark, tables_dir):
    """Each team's last five results before every match it played."""
    return H.team_form_last5(S.games_history(spark, tables_dir))


def approx_goal_quantiles(spark, tables_dir):
    """Approximate median and upper quantiles of goals per match by league size."""
    return H.approx_goal_quantiles(S.games_history(spark, tables_dir),
                                   S.leagues(spark, tables_dir))


# -- league configurations ----------------------------------------------------

def validate_league_configs(spark, tables_dir, quarantine_dir: str | None = None):
    """Checked and normalised configuration rows; invalid sizes are quarantined."""
    checked = L.validate_league_configs(S.leagues(spark, tables_dir))
    target = quarantine_dir or fresh_store(spark, "league_quarantine")
    checked.where(~F.col("valid")).write.mode("append").parquet(target)
    return checked


def expected_fixture_slots(spark, tables_dir):
    """The match slots every valid configuration expects for its matchweeks."""
    return L.expected_fixture_slots(S.leagues(spark, tables_dir))


def select_pages_for_matchweeks(spark, tables_dir):
    """Saved match pages that some configuration asks for (html left out)."""
    pages = S.match_pages(spark, tables_dir).drop("html")
    return L.select_pages(pages, S.leagues(spark, tables_dir))


def audit_missing_matches(spark, tables_dir):
    """Expected match slots against ingested matches, per division and matchweek."""
    expected = L.expected_fixture_slots(S.leagues(spark, tables_dir))
    valid = P.valid_pages_with_keys(S.match_pages(spark, tables_dir))
    return L.audit_missing_matches(expected, valid)


def matchweek_progress(spark, tables_dir):
    """How far each configured division has been saved and stored."""
    valid = P.valid_pages_with_keys(S.match_pages(spark, tables_dir))
    return L.matchweek_progress(S.leagues(spark, tables_dir), valid,
                                S.games_history(spark, tables_dir))


def match_names_to_teams(spark: SparkSession, tables_dir: str, max_edits: int = 2) -> DataFrame:
    """The team that each manager's request means, names being typed from memory."""
    return N.match_names_to_teams(S.read_table(spark, tables_dir, "team_requests"),
                                  S.teams(spark, tables_dir), max_edits)


def answer_team_requests(spark: SparkSession, tables_dir: str, max_edits: int = 2) -> DataFrame:
    """The cards that the team of each request still held, as far as was known at that time."""
    requests = S.read_table(spark, tables_dir, "team_requests")
    teams = S.teams(spark, tables_dir)
    return Q.answer_team_requests(
        requests, N.match_names_to_teams(requests, teams, max_edits), teams,
        S.match_pages(spark, tables_dir), *_gb(spark, tables_dir), S.allowances(spark, tables_dir))
