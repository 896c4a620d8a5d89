"""Each query with reference SQL equals it (DuckDB over the same tables) at sf0.01."""

import math
import os

import duckdb
import pytest

from touchline.operators import bonuses as B
from touchline.operators import extract as X
from touchline.operators import history as H
from touchline.operators import leagues as L
from touchline.plans import history, pages, report

CASES = {
    "read_saved_pages": (pages.read_saved_pages, X.READ_SAVED_PAGES_SQL),
    "load_allowance_grid": (report.load_allowance_grid, B.LOAD_ALLOWANCE_GRID_SQL),
    "starting_stock_per_team": (report.starting_stock_per_team, B.STARTING_STOCK_PER_TEAM_SQL),
    "remaining_bonus_from_history": (report.remaining_bonus_from_history,
                                     H.REMAINING_BONUS_FROM_HISTORY_SQL),
    "teams_out_of_stock": (report.teams_out_of_stock, H.TEAMS_OUT_OF_STOCK_SQL),
    "bonus_usage_by_league_size": (report.bonus_usage_by_league_size,
                                   H.BONUS_USAGE_BY_LEAGUE_SIZE_SQL),
    "games_with_bonuses": (report.games_with_bonuses, H.GAMES_WITH_BONUSES_SQL),
    "bonuses_played_by_side": (report.bonuses_played_by_side, H.BONUSES_PLAYED_BY_SIDE_SQL),
    "bonuses_played": (report.bonuses_played, H.BONUSES_PLAYED_SQL),
    "bonus_first_played_week": (report.bonus_first_played_week, H.BONUS_FIRST_PLAYED_WEEK_SQL),
    "cumulative_bonuses_by_week": (report.cumulative_bonuses_by_week,
                                   H.CUMULATIVE_BONUSES_BY_WEEK_SQL),
    "remaining_bonus_as_of_week": (report.remaining_bonus_as_of_week,
                                   H.REMAINING_BONUS_AS_OF_WEEK_SQL),
    "read_stored_history": (history.read_stored_history, H.READ_STORED_HISTORY_SQL),
    "ingested_matchweeks": (history.ingested_matchweeks, H.INGESTED_MATCHWEEKS_SQL),
    "audit_match_id_collisions": (history.audit_match_id_collisions,
                                  H.AUDIT_MATCH_ID_COLLISIONS_SQL),
    "audit_orphan_games": (history.audit_orphan_games, H.AUDIT_ORPHAN_GAMES_SQL),
    "audit_duplicate_scrapes": (history.audit_duplicate_scrapes, H.AUDIT_DUPLICATE_SCRAPES_SQL),
    "dedupe_stored_history": (history.dedupe_stored_history, H.DEDUPE_STORED_HISTORY_SQL),
    "audit_team_size_conflicts": (history.audit_team_size_conflicts,
                                  H.AUDIT_TEAM_SIZE_CONFLICTS_SQL),
    "audit_unmatched_team_ids": (history.audit_unmatched_team_ids,
                                 H.AUDIT_UNMATCHED_TEAM_IDS_SQL),
    "league_standings": (history.league_standings, H.LEAGUE_STANDINGS_SQL),
    "head_to_head": (history.head_to_head, H.HEAD_TO_HEAD_SQL),
    "home_advantage_by_league_size": (history.home_advantage_by_league_size,
                                      H.HOME_ADVANTAGE_BY_LEAGUE_SIZE_SQL),
    "team_form_last5": (history.team_form_last5, H.TEAM_FORM_LAST5_SQL),
    "validate_league_configs": (history.validate_league_configs,
                                L.VALIDATE_LEAGUE_CONFIGS_SQL),
    "expected_fixture_slots": (history.expected_fixture_slots, L.EXPECTED_FIXTURE_SLOTS_SQL),
    "select_pages_for_matchweeks": (history.select_pages_for_matchweeks,
                                    L.SELECT_PAGES_FOR_MATCHWEEKS_SQL),
}
TABLES = ["match_pages", "results_pages", "leagues", "teams", "allowances", "games_history",
          "bonus_history", "pages"]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_dir.rstrip("/")), request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return folder, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_equals_reference_sql(spark, tables, name):
    folder, con = tables
    fn, sql = CASES[name]
    df = fn(spark, folder)
    cur = con.execute(sql)
    assert [d[0] for d in cur.description] == df.columns
    mine = sorted((_norm(tuple(r)) for r in df.collect()), key=repr)
    theirs = sorted((_norm(tuple(r)) for r in cur.fetchall()), key=repr)
    assert mine == theirs
    assert not any(isinstance(x, float) and math.isnan(x) for r in mine for x in r)
