"""League configurations: validation, expected fixtures, page selection, progress."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline import schemas
from touchline.functions.filters import mark_likely
from touchline.operators import bonuses as B
from touchline.operators.history import division_sizes

CONFIG_COLS = ["league_id", "season_nb", "division", "nb_players", "matchweeks"]


def season_weeks(nb_players="nb_players"):
    return (2 * (F.col(nb_players) - 1)).cast("bigint")


def validate_league_configs(leagues: DataFrame) -> DataFrame:
    rows = leagues.select(*CONFIG_COLS).distinct()
    conflicts = rows.groupBy(*schemas.DIVISION_KEY).agg(F.count(F.lit(1)).alias("_variants"))
    valid = F.coalesce(B.size_ok(), F.lit(False))
    weeks = F.array_sort(F.array_distinct("matchweeks"))
    sw = F.when(valid, season_weeks())
    listed = F.coalesce(F.array_distinct("matchweeks"), F.array().cast("array<bigint>"))
    out_of_range = F.when(
        valid, F.size(F.filter(listed, lambda w: (w < 1) | (w > season_weeks())))
    ).otherwise(F.size(listed)).cast("bigint")
    return rows.join(conflicts, schemas.DIVISION_KEY).select(
        *schemas.DIVISION_KEY, "nb_players", valid.alias("valid"), sw.alias("season_weeks"),
        weeks.alias("weeks"), out_of_range.alias("out_of_range"),
        (F.col("_variants") > 1).alias("conflict"))


def require_valid_sizes(leagues: DataFrame) -> None:
    """Fail with ``ValueError`` when any configuration row has a size the game does not allow."""
    bad = leagues.where(~F.coalesce(B.size_ok(), F.lit(False))).select(
        *schemas.DIVISION_KEY, "nb_players").limit(5).collect()
    if bad:
        listed = ", ".join(f"{r.league_id}/{r.season_nb}/{r.division}: {r.nb_players}"
                           for r in bad)
        raise ValueError(f"league size must be one of {schemas.VALID_SIZES} ({listed})")


def config_weeks(leagues: DataFrame, check_size: bool) -> DataFrame:
    """(division key, week) chosen by configurations; week null means every week."""
    rows = leagues
    if check_size:
        rows = rows.where(B.size_ok())
    rows = rows.select(*schemas.DIVISION_KEY, "matchweeks").distinct()
    every = rows.where(F.col("matchweeks").isNull()).select(
        *schemas.DIVISION_KEY, F.lit(None).cast("bigint").alias("week"))
    listed = rows.where(F.col("matchweeks").isNotNull()).select(
        *schemas.DIVISION_KEY, F.explode("matchweeks").alias("week"))
    return every.unionByName(listed).distinct()


def select_pages(pages: DataFrame, leagues: DataFrame, check_size: bool = False) -> DataFrame:
    """Pages of the division-weeks some configuration asks for (each page once)."""
    cw = config_weeks(leagues, check_size).alias("c")
    p = pages.alias("p")
    cond = [F.col(f"p.{k}") == F.col(f"c.{k}") for k in schemas.DIVISION_KEY]
    cond.append(F.col("c.week").isNull() | (F.col("c.week") == F.col("p.game_season_nb")))
    return p.join(cw, cond, "left_semi")


def likely_pages(pages: DataFrame, leagues: DataFrame) -> DataFrame:
    """The pages of chosen weeks and few others, found before any page is parsed or moved."""
    asked = config_weeks(leagues, check_size=True).withColumnRenamed("week", "game_season_nb")
    every = asked.where(F.col("game_season_nb").isNull())
    marked = mark_likely(pages, asked, [*schemas.DIVISION_KEY, "game_season_nb"], "week_asked")
    marked = mark_likely(marked, every, schemas.DIVISION_KEY, "season_asked")
    return marked.where(F.col("week_asked") | F.col("season_asked")).select(pages.columns)


def expected_fixture_slots(leagues: DataFrame) -> DataFrame:
    rows = leagues.where(B.size_ok()).select(*CONFIG_COLS).distinct()
    weeks = F.coalesce(F.array_distinct("matchweeks"),
                       F.sequence(F.lit(1).cast("bigint"), season_weeks()))
    per_week = rows.select(*schemas.DIVISION_KEY, "nb_players",
                           F.explode(weeks).alias("matchweek"))
    slots = per_week.select(*schemas.DIVISION_KEY, "matchweek", F.explode(
        F.sequence(F.lit(0), (F.col("nb_players") / 2).cast("int") - 1)).alias("slot"))
    return slots.distinct()


def audit_missing_matches(expected: DataFrame, valid_pages: DataFrame) -> DataFrame:
    exp = expected.groupBy(*schemas.DIVISION_KEY, "matchweek").agg(
        F.count(F.lit(1)).alias("expected"))
    found = (valid_pages.select(*schemas.DIVISION_KEY,
                                F.col("game_season_nb").alias("matchweek"),
                                "h_teamid", "v_teamid")
             .groupBy(*schemas.DIVISION_KEY, "matchweek")
             .agg(F.count_distinct("h_teamid", "v_teamid").alias("found")))
    both = exp.join(found, [*schemas.DIVISION_KEY, "matchweek"], "full_outer").select(
        *schemas.DIVISION_KEY, "matchweek",
        F.coalesce("expected", F.lit(0)).cast("bigint").alias("expected"),
        F.coalesce("found", F.lit(0)).cast("bigint").alias("found"))
    status = (F.when(F.col("found") < F.col("expected"), "missing")
              .when(F.col("found") > F.col("expected"), "extra").otherwise("complete"))
    return both.withColumn("status", status)


def matchweek_progress(leagues: DataFrame, valid_pages: DataFrame,
                       games: DataFrame) -> DataFrame:
    sizes = division_sizes(leagues)
    stored = games.select(*schemas.DIVISION_KEY, "game_season_nb", "h_teamid", "v_teamid",
                          F.lit(True).alias("stored"))
    saved = valid_pages.select(*schemas.DIVISION_KEY, "game_season_nb", "h_teamid", "v_teamid",
                               F.lit(False).alias("stored"))
    both = stored.unionByName(saved).join(sizes.select(*schemas.DIVISION_KEY),
                                          schemas.DIVISION_KEY, "left_semi")
    agg = both.groupBy(*schemas.DIVISION_KEY).agg(
        F.max(F.when(F.col("stored"), F.col("game_season_nb"))).alias("stored_through"),
        F.max(F.when(~F.col("stored"), F.col("game_season_nb"))).alias("saved_through"),
        F.count_distinct("game_season_nb", "h_teamid", "v_teamid").alias("matches_known"))
    out = sizes.join(agg, schemas.DIVISION_KEY, "left")
    sw = season_weeks()
    return out.select(
        *schemas.DIVISION_KEY, sw.alias("season_weeks"), "stored_through", "saved_through",
        F.coalesce("matches_known", F.lit(0)).cast("bigint").alias("matches_known"),
        (F.coalesce("matches_known", F.lit(0)).cast("double")
         / (sw * F.col("nb_players") / 2).cast("double")).alias("share"))


# -- reference SQL (DuckDB, tables registered as views under their names) -------

VALIDATE_LEAGUE_CONFIGS_SQL = """
WITH rows AS (SELECT DISTINCT league_id, season_nb, division, nb_players, matchweeks FROM leagues),
checked AS (
    SELECT *, coalesce(nb_players IN (4, 6, 8, 10), false) AS valid,
           count(*) OVER (PARTITION BY league_id, season_nb, division) AS variants
    FROM rows)
SELECT league_id, season_nb, division, nb_players, valid,
       CASE WHEN valid THEN CAST(2 * (nb_players - 1) AS BIGINT) END AS season_weeks,
       list_sort(list_distinct(matchweeks)) AS weeks,
       CAST(CASE WHEN valid THEN len(list_filter(coalesce(list_distinct(matchweeks), []),
                                                 lambda w: w < 1 OR w > 2 * (nb_players - 1)))
                 ELSE len(coalesce(list_distinct(matchweeks), [])) END AS BIGINT) AS out_of_range,
       variants > 1 AS conflict
FROM checked
"""

EXPECTED_FIXTURE_SLOTS_SQL = """
WITH rows AS (
    SELECT DISTINCT league_id, season_nb, division, nb_players, matchweeks FROM leagues
    WHERE nb_players IN (4, 6, 8, 10)),
weeks AS (
    SELECT league_id, season_nb, division, nb_players,
           unnest(coalesce(list_distinct(matchweeks),
                           range(1, 2 * (nb_players - 1) + 1))) AS matchweek
    FROM rows)
SELECT DISTINCT league_id, season_nb, division, CAST(matchweek AS BIGINT) AS matchweek,
       CAST(unnest(range(0, nb_players // 2)) AS INTEGER) AS slot
FROM weeks
"""

SELECT_PAGES_FOR_MATCHWEEKS_SQL = """
SELECT p.page_id, p.url, p.league_id, p.season_nb, p.division, p.game_season_nb, p.fetched_at
FROM match_pages p
WHERE EXISTS (
    SELECT 1 FROM leagues c
    WHERE c.league_id = p.league_id AND c.season_nb = p.season_nb AND c.division = p.division
      AND (c.matchweeks IS NULL OR list_contains(c.matchweeks, p.game_season_nb)))
"""
