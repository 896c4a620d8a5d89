"""Seasons as a whole: stored history and saved pages together, one row per match.

A fixture is one team hosting another of its division; every ordered pair of teams meets
once a season. A division has few teams, so its fixture list is short.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline import schemas
from touchline.functions import ratings as R
from touchline.operators import bonuses as B
from touchline.operators import pages as P
from touchline.operators.history import (dedupe_stored_history, division_sizes,
                                         matches_with_cards, team_sides)

TITLE_SCHEMA = ("league_id string, season_nb bigint, division bigint, team_id string, "
                "points bigint, to_play bigint, expected_points double, title_odds double")


def _pages_over_history(pages: DataFrame, history: DataFrame) -> DataFrame:
    """One row per match key: its latest page, else its history row."""
    return P.latest_per_match_key(pages.unionByName(history.select(
        "*", F.lit(None).cast("bigint").alias("page_id"),
        F.lit(None).cast("timestamp").alias("fetched_at")))).drop("page_id", "fetched_at")


def known_matches(pages: DataFrame, games: DataFrame) -> DataFrame:
    """Match key and goals of every match that has an ingestible page or a history row."""
    goals = ["h_total_goals", "v_total_goals"]
    saved = P.valid_pages_with_keys(pages, P.FULL_CONTEXT).select(
        *schemas.MATCH_KEY, "page_id", "fetched_at", P.goals_of("h").alias(goals[0]),
        P.goals_of("v").alias(goals[1]))
    return _pages_over_history(saved, dedupe_stored_history(games).select(*schemas.MATCH_KEY, *goals))


def cards_of_pages(pages: DataFrame, bonuses=schemas.QUERIED_BONUSES) -> DataFrame:
    """Match key, page and card counters of every ingestible page; none is ``unknown``."""
    return P.valid_pages_with_keys(pages, P.FULL_CONTEXT).select(
        *schemas.MATCH_KEY, "page_id", "fetched_at", F.lit(False).alias("unknown"),
        *P.bonus_counter_columns(bonuses))


def cards_of_history(games: DataFrame, bonus: DataFrame,
                     bonuses=schemas.QUERIED_BONUSES) -> DataFrame:
    """Match key and card counters of every match of the history.

    A match without a bonus row that is certainly its own is ``unknown`` and counts no cards.
    """
    counters = [f"{side}_{schemas.COUNTER_SUFFIX[b]}" for side in ("h", "v") for b in bonuses]
    return matches_with_cards(games, bonus).select(
        *schemas.MATCH_KEY, (F.col("cards") != "ok").alias("unknown"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in counters])


def known_cards(pages: DataFrame, games: DataFrame, bonus: DataFrame,
                bonuses=schemas.QUERIED_BONUSES) -> DataFrame:
    """Match key and card counters (by default the tracked ones) of every known match.

    ``unknown`` marks history matches without a bonus row that is certainly theirs; they
    count no cards.
    """
    return _pages_over_history(cards_of_pages(pages, bonuses),
                               cards_of_history(games, bonus, bonuses))


def stock_by_size(allowances: DataFrame) -> DataFrame:
    """(nb_players, stock): the season's cards as a map, one row per valid league size."""
    return B.allowance_grid(allowances).groupBy("nb_players").agg(
        F.map_from_entries(F.collect_list(F.struct("bonus", "allowance"))).alias("stock"))


def cards_left() -> Column:
    """What ``stock`` has beyond the cards played, which are in one column per bonus.

    A card left twice is listed twice; overspent ones are left out.
    """
    return F.flatten(F.array(*[
        F.array_repeat(F.lit(b), F.greatest(F.col("stock")[b] - F.coalesce(b, F.lit(0)), F.lit(0))
                       .cast("int")) for b in sorted(schemas.QUERIED_BONUSES)]))


def fixtures_to_come(matches: DataFrame) -> DataFrame:
    """Division, home team and visitor of every fixture that no match has settled."""
    fixture = [*schemas.DIVISION_KEY, "h_teamid", "v_teamid"]
    teams = matches.select(*schemas.DIVISION_KEY, F.explode(F.array("h_teamid", "v_teamid"))
                           .alias("h_teamid")).distinct()
    pairs = teams.join(teams.withColumnRenamed("h_teamid", "v_teamid"), schemas.DIVISION_KEY)
    return pairs.where(F.col("h_teamid") != F.col("v_teamid")).select(*fixture) \
        .join(matches.select(*fixture), fixture, "left_anti")


def scout_coming_fixtures(cards: DataFrame, leagues: DataFrame, allowances: DataFrame) -> DataFrame:
    """The cards that both sides of every coming fixture still hold.

    ``cards`` comes from ``known_cards``. Only divisions with one valid league size have a
    stock. A card that a side holds twice is listed twice; overspent ones are left out.
    """
    sides = cards.select(*schemas.DIVISION_KEY, F.inline(F.array(*[
        F.struct(F.col(f"{side}_teamid").alias("team_id"), "unknown",
                 *[F.col(f"{side}_{b}").alias(b) for b in schemas.QUERIED_BONUSES])
        for side in ("h", "v")])))
    spent = sides.groupBy(*schemas.DIVISION_KEY, "team_id").agg(
        F.count_if("unknown").alias("unknown"), *[F.sum(b).alias(b) for b in schemas.QUERIED_BONUSES])
    held = spent.join(division_sizes(leagues), schemas.DIVISION_KEY) \
        .join(F.broadcast(stock_by_size(allowances)), "nb_players") \
        .select(*schemas.DIVISION_KEY, "team_id", cards_left().alias("cards"), "unknown")
    out = fixtures_to_come(cards)
    for side in ("h", "v"):
        out = out.join(held.withColumnsRenamed(
            {"team_id": f"{side}_teamid", "cards": f"{side}_cards", "unknown": f"{side}_unknown"}),
            [*schemas.DIVISION_KEY, f"{side}_teamid"])
    return out.select(*schemas.DIVISION_KEY, "h_teamid", "v_teamid", "h_cards", "h_unknown",
                      "v_cards", "v_unknown")


def card_survival(cards: DataFrame, leagues: DataFrame, allowances: DataFrame) -> DataFrame:
    """Per league size, card and week: the chance that a team hasn't played the card yet.

    ``cards`` comes from ``known_cards``. A team is followed from week 1 until just before the
    first week without a match or with unknown cards, so a season that is still running counts
    as far as it is known (the Kaplan-Meier estimate). All steps after the first two run on a
    few hundred rows.
    """
    team = [*schemas.DIVISION_KEY, "team_id"]
    weeks = cards.select(*schemas.DIVISION_KEY, "game_season_nb", "unknown", F.inline(F.array(*[
        F.struct(F.col(f"{side}_teamid").alias("team_id"),
                 *[F.col(f"{side}_{b}").alias(b) for b in schemas.QUERIED_BONUSES])
        for side in ("h", "v")]))).groupBy(*team, "game_season_nb").agg(
            F.max("unknown").alias("unknown"), *[F.sum(b).alias(b) for b in schemas.QUERIED_BONUSES])
    so_far = Window.partitionBy(*team).orderBy("game_season_nb")
    gap = F.col("unknown") | (F.col("game_season_nb") != F.row_number().over(so_far))
    followed = weeks.where(F.col("game_season_nb") >= 1).withColumn("gap", gap) \
        .withColumn("gap", F.max("gap").over(so_far)).where(~F.col("gap"))
    teams = followed.groupBy(*team).agg(F.max("game_season_nb").alias("last"), *[
        F.min(F.when(F.col(b) > 0, F.col("game_season_nb"))).alias(b) for b in schemas.QUERIED_BONUSES])
    # a team is at risk until it plays the card or isn't followed any more
    ends = teams.join(division_sizes(leagues), schemas.DIVISION_KEY).select(
        "nb_players", "last", F.inline(F.array(*[
            F.struct(F.lit(b).alias("bonus"), F.col(b).alias("played")) for b in schemas.QUERIED_BONUSES]))) \
        .groupBy("nb_players", "bonus", F.coalesce("played", "last").alias("end")).agg(
            F.count(F.lit(1)).alias("teams"), F.count("played").alias("first_played"),
            F.max("last").alias("last"))
    last = ends.groupBy("nb_players").agg(F.max("last").alias("last"))
    grid = allowances.select("nb_players", "bonus").distinct().join(last, "nb_players").select(
        "nb_players", "bonus", F.explode(F.sequence(F.lit(1).cast("bigint"), "last")).alias("week"))
    card = Window.partitionBy("nb_players", "bonus")
    later = card.orderBy(F.desc("week"))
    counts = grid.join(ends.drop("last").withColumnRenamed("end", "week"),
                       ["nb_players", "bonus", "week"], "left") \
        .withColumn("at_risk", F.sum(F.coalesce("teams", F.lit(0))).over(later)) \
        .withColumn("first_played", F.coalesce("first_played", F.lit(0)))
    kept = F.when(F.col("at_risk") > 0, 1 - F.col("first_played") / F.col("at_risk")).otherwise(1.0)
    held = F.aggregate(F.collect_list(kept).over(card.orderBy("week")), F.lit(1.0), lambda a, x: a * x)
    return counts.select("nb_players", "bonus", "week", "at_risk", "first_played",
                         held.alias("still_held"))


def weeks_from_fixtures(pages: DataFrame, matches: DataFrame) -> DataFrame:
    """The matchweek of pages that lost it, from the rule that a team plays once a week.

    ``matches`` comes from ``known_matches``. A fixture that is known has its known weeks. Any
    other can only lie in weeks of its division in which neither team has a match; fixtures
    with one such week then take it from others of their teams, until nothing changes.
    """
    fixture = [*schemas.DIVISION_KEY, "h_teamid", "v_teamid"]
    lost = P.with_keys(P.with_validation(
        P.page_rows(pages.where(F.col("game_season_nb").isNull()), P.FULL_CONTEXT), False)
        .where(F.col("reason").isNull())).select("page_id", *fixture)
    fixtures = lost.select(*fixture).distinct()
    near = matches.join(fixtures.select(*schemas.DIVISION_KEY).distinct(), schemas.DIVISION_KEY,
                        "left_semi")
    known = near.groupBy(*fixture).agg(
        F.array_sort(F.collect_set("game_season_nb")).alias("known"))
    busy = near.select(*schemas.DIVISION_KEY, "game_season_nb", F.explode(
        F.array("h_teamid", "v_teamid")).alias("team")) \
        .groupBy(*schemas.DIVISION_KEY, "team").agg(F.collect_set("game_season_nb").alias("busy"))
    every = near.groupBy(*schemas.DIVISION_KEY).agg(F.collect_set("game_season_nb").alias("every"))
    none = F.array().cast("array<bigint>")
    open_ = fixtures.join(known, fixture, "left").join(every, schemas.DIVISION_KEY, "left")
    for side in ("h", "v"):
        open_ = open_.join(busy.withColumnsRenamed({"team": f"{side}_teamid", "busy": f"{side}_busy"}),
                           [*schemas.DIVISION_KEY, f"{side}_teamid"], "left")
    free = F.array_except(F.coalesce("every", none), F.concat(F.coalesce("h_busy", none),
                                                              F.coalesce("v_busy", none)))
    weeks = open_.select(*fixture, F.col("known").isNull().alias("open"),
                         F.coalesce("known", F.array_sort(free)).alias("weeks"))
    # a division's fixtures are few by the rules of the game
    settled = weeks.groupBy(*schemas.DIVISION_KEY).applyInPandas(R.settle_weeks, weeks.schema)
    week = F.when(F.size("weeks") == 1, F.get("weeks", 0))
    return lost.join(settled, fixture).select("page_id", *fixture, "weeks", week.alias("matchweek"))


def _points(goals_for, goals_against):
    return F.when(goals_for > goals_against, 3).when(goals_for == goals_against, 1).otherwise(0)


def season_luck(matches: DataFrame) -> DataFrame:
    """Points won against those that the same goals earn on average in the same week.

    A side's fair points are the mean over all other sides of its division's matchweek:
    3 for each that scored less and 1 for each that scored the same.
    """
    week = Window.partitionBy(*schemas.DIVISION_KEY, "game_season_nb")
    fewer = F.rank().over(week.orderBy("goals_for")) - 1
    same = F.count(F.lit(1)).over(
        Window.partitionBy(*schemas.DIVISION_KEY, "game_season_nb", "goals_for")) - 1
    others = F.count(F.lit(1)).over(week) - 1
    sides = team_sides(matches).withColumn("fair", (3 * fewer + same) / others)
    teams = sides.groupBy(*schemas.DIVISION_KEY, "team_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum(_points(F.col("goals_for"), F.col("goals_against"))).alias("points"),
        F.round(F.sum("fair"), 6).alias("fair_points"))
    luck = teams.withColumn("luck", F.round(F.col("points") - F.col("fair_points"), 6))
    return luck.withColumn("luck_rank", F.rank().over(
        Window.partitionBy(*schemas.DIVISION_KEY).orderBy(F.desc("luck"))).cast("int"))


def title_odds(matches: DataFrame) -> DataFrame:
    """Expected final points and title chance of every team, playing out what is to come.

    A division is little data but long work, so its tasks keep the configured number;
    adaptive execution would merge them by size.
    """
    tasks = int(matches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return matches.repartition(tasks, *schemas.DIVISION_KEY).groupBy(*schemas.DIVISION_KEY).applyInPandas(R.title_odds_division, TITLE_SCHEMA)


def manager_records(matches: DataFrame, directory: DataFrame, franchises: DataFrame) -> DataFrame:
    """Results of every franchise over all its teams and seasons.

    Sides are summed per team season before they meet the franchises.
    """
    gf, ga = F.col("goals_for"), F.col("goals_against")
    seasons = team_sides(matches).groupBy("team_id", "league_id", "season_nb").agg(
        F.count(F.lit(1)).alias("played"), F.count_if(gf > ga).alias("won"),
        F.count_if(gf == ga).alias("drawn"), F.count_if(gf < ga).alias("lost"),
        F.sum(gf).alias("goals_for"), F.sum(ga).alias("goals_against"))
    sums = ["played", "won", "drawn", "lost", "goals_for", "goals_against"]
    records = seasons.join(franchises, "team_id").groupBy("franchise").agg(
        F.first("size").alias("teams"), F.count_distinct("league_id", "season_nb").alias("seasons"),
        *[F.sum(c).alias(c) for c in sums])
    names = directory.select("team_id", F.explode("managers").alias("manager")) \
        .join(franchises, "team_id").groupBy("franchise").agg(
            F.array_sort(F.collect_set("manager")).alias("managers"))
    return records.join(names, "franchise").select(
        "franchise", "managers", "teams", "seasons", *sums,
        ((3 * F.col("won") + F.col("drawn")) / F.col("played")).alias("points_per_match"))
