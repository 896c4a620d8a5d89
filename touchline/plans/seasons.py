"""Jobs over whole seasons, history and saved pages together. Each takes (spark, tables_dir)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import schemas
from touchline.operators import extract as X
from touchline.operators import ratings as R
from touchline.operators import reconcile as C
from touchline.operators import seasons as N
from touchline.operators import sequences as Q
from touchline.plans.ingest import stage_parsed
from touchline.session import fresh_store, staged
from touchline.sources import store
from touchline.sources import tables as S


def _known_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.known_matches(S.match_pages(spark, tables_dir), S.games_history(spark, tables_dir))


def season_luck(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each team's points against what its goals would have earned from every other side."""
    return N.season_luck(_known_matches(spark, tables_dir))


def title_odds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each team's expected final points and its chance to win its division."""
    return N.title_odds(_known_matches(spark, tables_dir))


def scout_coming_fixtures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bonus cards that both sides of every coming fixture still hold."""
    cards = staged(N.known_cards(S.match_pages(spark, tables_dir), S.games_history(spark, tables_dir),
                                 S.bonus_history(spark, tables_dir)), "known_cards")
    return N.scout_coming_fixtures(cards, S.leagues(spark, tables_dir),
                                   S.allowances(spark, tables_dir))


def manager_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each manager's results across every team and season they ran."""
    pages = stage_parsed(spark, tables_dir)
    directory = X.team_directory(pages)
    matches = N.known_matches(pages, S.games_history(spark, tables_dir))
    return N.manager_records(matches, directory, R.franchise_links(directory))


def card_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance that a card is still unplayed after each week, by league size."""
    cards = staged(N.known_cards(S.match_pages(spark, tables_dir), S.games_history(spark, tables_dir),
                                 S.bonus_history(spark, tables_dir)), "known_cards")
    return N.card_survival(cards, S.leagues(spark, tables_dir), S.allowances(spark, tables_dir))


def weeks_from_fixtures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The matchweek of pages that lost it, from the weeks in which their teams have no match."""
    matches = staged(_known_matches(spark, tables_dir), "known_matches")
    return N.weeks_from_fixtures(S.match_pages(spark, tables_dir), matches)


def card_sequences(spark: SparkSession, tables_dir: str, min_share: float = 0.02,
                   min_teams: int = 3) -> DataFrame:
    """The orders in which teams tend to play their cards, with the share that follows each."""
    cards = N.known_cards(S.match_pages(spark, tables_dir), S.games_history(spark, tables_dir),
                          S.bonus_history(spark, tables_dir), schemas.STORED_BONUSES)
    return Q.card_sequences(cards, min_share, min_teams)


def reconcile_match_sources(spark: SparkSession, tables_dir: str,
                            store_dir: str | None = None) -> DataFrame:
    """What pages, corrections, history and exports say about each match.

    Matches with several results are also added to the store's table ``disagreements``, for
    review, with the time of the check.
    """
    store_dir = store_dir or fresh_store(spark, "reconcile")
    export = S.renamed(spark, tables_dir, "games_export", schemas.GAMES_HISTORY)
    results = C.page_results(S.match_pages(spark, tables_dir), "match_pages", 0) \
        .unionByName(C.page_results(S.read_table(spark, tables_dir, "corrected_pages"),
                                    "corrected_pages", 1)) \
        .unionByName(C.stored_results(S.games_history(spark, tables_dir), "games_history", 1)) \
        .unionByName(C.stored_results(export, "games_export", 2))
    matches = staged(C.reconcile(results), "reconciled")
    store.commit(spark, store_dir, f"reconcile-{uuid.uuid4().hex[:12]}",
                 disagreements=matches.where("disagree").withColumn("checked_at",
                                                                    F.current_timestamp()))
    return matches
