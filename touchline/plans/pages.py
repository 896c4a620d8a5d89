"""Jobs over the saved page tables. Each takes (spark, tables_dir)."""

from __future__ import annotations

import os
import uuid
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline import schemas
from touchline.functions import columns as C
from touchline.functions.filters import likely_rows
from touchline.operators import extract as X
from touchline.operators import pages as P
from touchline.operators import reach as R
from touchline.operators import versions as V
from touchline.session import fresh_store
from touchline.sources import store
from touchline.sources import tables as S


def read_saved_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved match pages with their context and an ingest status; nothing parsed."""
    return X.read_saved_pages(S.match_pages(spark, tables_dir))


def extract_match_header(spark, tables_dir):
    """Both team names and both manager names shown on each match page."""
    return X.extract_match_header(S.match_pages(spark, tables_dir))


def extract_score(spark, tables_dir):
    """The displayed score of each match page, as two integers."""
    return X.extract_score(S.match_pages(spark, tables_dir))


def extract_scorers(spark, tables_dir):
    """Every scorer on each match page with side and goal-icon count."""
    return X.extract_scorers(S.match_pages(spark, tables_dir))


def extract_bonus_labels(spark, tables_dir):
    """Every bonus card on each match page with raw label and bonus name."""
    return X.extract_bonus_labels(S.match_pages(spark, tables_dir))


def normalize_bonus_labels(spark, tables_dir):
    """Distinct raw card labels with their bonus name and how often they appear."""
    return X.normalize_bonus_labels(S.match_pages(spark, tables_dir))


def extract_matchweek(spark, tables_dir):
    """The matchweek each saved results page shows."""
    return X.extract_matchweek(S.results_pages(spark, tables_dir))


def extract_results_links(spark, tables_dir):
    """The match links (one per match slot) each saved results page shows."""
    return X.extract_results_links(S.results_pages(spark, tables_dir))


def quarantine_bad_pages(spark, tables_dir, quarantine_dir: str | None = None):
    """Pages that cannot be ingested, with the first failing check.

    The rejects are also written under ``quarantine_dir`` (a fresh folder in
    the store when not given), one ``run=<id>`` folder per run, so they can be
    inspected and re-fed; the rows of this run are returned.
    """
    rejects = X.quarantine_bad_pages(S.match_pages(spark, tables_dir))
    target = os.path.join(quarantine_dir or fresh_store(spark, "quarantine"),
                          f"run={uuid.uuid4().hex[:12]}")
    rejects.write.parquet(target)
    return spark.read.parquet(target).select("page_id", "url", "reason", "detail")


def reject_foreign_pages(spark, tables_dir):
    """Match-page validation run over unrelated crawled pages."""
    return X.reject_foreign_pages(S.crawled_pages(spark, tables_dir))


def match_keys(spark, tables_dir):
    """Team ids, stored match id and collision-free match key of each ingestible page."""
    return X.match_keys(S.match_pages(spark, tables_dir))


def team_directory(spark, tables_dir):
    """Every team seen on ingestible pages with its division and managers."""
    return X.team_directory(S.match_pages(spark, tables_dir))


def match_goal_totals(spark, tables_dir):
    """Goal icons per ingestible page and side, zeros included."""
    return X.match_goal_totals(S.match_pages(spark, tables_dir))


def bonus_counts_per_match(spark, tables_dir):
    """Count of every recognised card per page and side (22 rows per page)."""
    return X.bonus_counts_per_match(S.match_pages(spark, tables_dir))


def build_bonuses(spark, tables_dir):
    """The stored bonus row of each ingestible page, with its full match key."""
    return X.build_bonuses(S.match_pages(spark, tables_dir))


def score_icon_mismatch(spark, tables_dir):
    """Pages whose displayed score disagrees with their goal icons."""
    return X.score_icon_mismatch(S.match_pages(spark, tables_dir))


def goal_kinds_by_colour(spark, tables_dir):
    """Goal icons per page and side split by colour into real, awarded and saved."""
    return X.goal_kinds_by_colour(S.match_pages(spark, tables_dir))


def _latest_scorer_rows(pages: DataFrame) -> DataFrame:
    """Scorer rows of the latest ingestible page of every match key."""
    valid = P.valid_pages_with_keys(pages, P.FULL_CONTEXT)
    latest = P.latest_per_match_key(valid.select(
        *schemas.MATCH_KEY, "page_id", "fetched_at", F.col("page.scorers").alias("scorers")))
    rows = latest.select(*schemas.MATCH_KEY, F.inline("scorers"))
    return rows.withColumn("team_id", F.when(F.col("side") == "h", F.col("h_teamid"))
                           .otherwise(F.col("v_teamid")))


def top_scorers(spark, tables_dir, top: int = 10):
    """The players with the most goal icons in each league season (ties share a rank).

    A player's rank is one plus the number of players of the league season
    with more goals, so it follows from a histogram of goal totals per league
    season (as many rows as distinct totals) rather than from sorting every
    player of a league season in one task; the qualifying totals are then
    joined back to the players.
    """
    rows = _latest_scorer_rows(S.match_pages(spark, tables_dir))
    goals = rows.groupBy("league_id", "season_nb", "team_id", "name").agg(
        F.sum("real_goals").cast("bigint").alias("goals"))
    hist = goals.groupBy("league_id", "season_nb", "goals").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("league_id", "season_nb").orderBy(F.desc("goals")) \
        .rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select("league_id", "season_nb", "goals",
                        (F.coalesce(F.sum("n").over(w), F.lit(0)) + 1).cast("int").alias("rank"))
    qualifying = ranks.where(F.col("rank") <= top)
    return goals.join(qualifying, ["league_id", "season_nb", "goals"]).select(
        "league_id", "season_nb", "team_id", "name", "goals", "rank")


def scorer_season_totals(spark, tables_dir):
    """Goal icons, matches scored in and first and last week of every player."""
    rows = _latest_scorer_rows(S.match_pages(spark, tables_dir)).where(F.col("name").isNotNull())
    return rows.groupBy("team_id", "name").agg(
        F.sum("real_goals").cast("bigint").alias("goals"),
        F.count_distinct(*schemas.MATCH_KEY).alias("matches"),
        F.min("game_season_nb").alias("first_week"), F.max("game_season_nb").alias("last_week"))


def scorer_streaks(spark, tables_dir):
    """Longest run of consecutive matchweeks in which each player scored, per team season.

    Gaps and islands: within a player's distinct scoring weeks, week minus its
    position is constant along a run of consecutive weeks.
    """
    rows = _latest_scorer_rows(S.match_pages(spark, tables_dir)).where(
        F.col("name").isNotNull() & (F.col("real_goals") > 0))
    weeks = rows.select("team_id", "name", "game_season_nb").distinct()
    w = Window.partitionBy("team_id", "name").orderBy("game_season_nb")
    runs = weeks.withColumn("run", F.col("game_season_nb") - F.row_number().over(w))
    lengths = runs.groupBy("team_id", "name", "run").agg(
        F.count(F.lit(1)).alias("length"), F.min("game_season_nb").alias("from_week"))
    # the longest run; among equally long runs the earliest
    best = lengths.groupBy("team_id", "name").agg(
        F.max(F.struct(F.col("length"), (-F.col("from_week")).alias("earlier"))).alias("b"),
        F.count(F.lit(1)).alias("runs"))
    return best.select("team_id", "name", F.col("b.length").alias("longest_streak"),
                       (-F.col("b.earlier")).alias("streak_from_week"), "runs")


def approx_distinct_scorers(spark, tables_dir, rsd: float = 0.01):
    """Estimated distinct (team, scorer) pairs per league season (HyperLogLog++)."""
    valid = P.valid_pages_with_keys(S.match_pages(spark, tables_dir))
    rows = valid.select("league_id", "season_nb", "h_teamid", "v_teamid",
                        F.inline("page.scorers")).where(F.col("name").isNotNull())
    team = F.when(F.col("side") == "h", F.col("h_teamid")).otherwise(F.col("v_teamid"))
    return rows.groupBy("league_id", "season_nb").agg(
        F.approx_count_distinct(F.concat_ws("\u0000", team, F.col("name")), rsd)
        .alias("est_scorers"))


def approx_distinct_managers(spark, tables_dir, rsd: float = 0.01):
    """Estimated distinct manager names per league (HyperLogLog++)."""
    valid = P.ingestible(P.page_rows(S.match_pages(spark, tables_dir)))
    managers = valid.select("league_id", F.explode(F.array(
        C.underscored(F.get(F.col("page.managers"), 0)),
        C.underscored(F.get(F.col("page.managers"), 3)))).alias("manager"))
    return managers.groupBy("league_id").agg(
        F.approx_count_distinct("manager", rsd).alias("est_managers"))


def sample_pages_for_review(spark, tables_dir, fraction: float = 0.01, seed: int = 7):
    """A reproducible sample: each page kept with probability ``fraction`` decided by
    a hash of (seed, page_id), plus the first page of every league."""
    pages = S.match_pages(spark, tables_dir)
    # 53 random bits of the hash as a uniform number in [0, 1)
    u = (F.xxhash64(F.lit(seed), F.col("page_id")).bitwiseAND(F.lit((1 << 53) - 1))
         .cast("double") / float(1 << 53))
    chosen = pages.where(u < F.lit(fraction))
    # each task passes on one page per league, so no other html is shuffled
    first_pages = pages.groupBy("league_id").agg(
        F.min(F.struct("page_id", "url", "html")).alias("p")).select("league_id", "p.*")
    cols = ["page_id", "league_id", "url", "html"]
    return chosen.select(*cols).unionByName(first_pages.select(*cols)).dropDuplicates(["page_id"])


def _pages_of_repeated_urls(pages: DataFrame, filter_buckets: int) -> DataFrame:
    """The pages whose url comes several times, and a few others."""
    repeated = pages.groupBy("url").count().where("count > 1")
    return likely_rows(pages, repeated, ["url"], filter_buckets)


def page_refetch_changes(spark, tables_dir, filter_buckets: int = 4096):
    """For urls fetched more than once: did a later fetch change the stored values?"""
    pages = _pages_of_repeated_urls(S.match_pages(spark, tables_dir), filter_buckets)
    parsed = P.with_keys(P.with_validation(P.page_rows(pages, P.FULL_CONTEXT)))
    stored_values = F.when(F.col("reason").isNull(), F.struct(
        *[c for c in P.games_columns()], *P.bonus_counter_columns()))
    per_url = parsed.select("url", "fetched_at", stored_values.alias("v")).groupBy("url").agg(
        F.count(F.lit(1)).alias("fetches"), F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"), F.count("v").alias("_ok"),
        F.count_distinct(F.to_json("v")).alias("_variants"))
    return per_url.where(F.col("fetches") > 1).select(
        "url", "fetches", "first_at", "last_at",
        F.when(F.col("_ok") >= 2, F.col("_variants") > 1).alias("changed"))


def bonus_usage_by_matchweek(spark, tables_dir):
    """Cards of each stored kind played per league division and matchweek."""
    valid = P.valid_pages_with_keys(S.match_pages(spark, tables_dir), P.FULL_CONTEXT)
    rows = P.latest_per_match_key(valid.select(
        *schemas.MATCH_KEY, "page_id", "fetched_at", *P.bonus_counter_columns()))
    cells = rows.select(*schemas.DIVISION_KEY, "game_season_nb", F.inline(F.array(*[
        F.struct(F.lit(b).alias("bonus"),
                 (F.col(f"h_{schemas.COUNTER_SUFFIX[b]}") + F.col(f"v_{schemas.COUNTER_SUFFIX[b]}"))
                 .alias("cards")) for b in schemas.STORED_BONUSES])))
    agg = cells.groupBy(*schemas.DIVISION_KEY, "game_season_nb", "bonus").agg(
        F.sum("cards").cast("bigint").alias("cards"))
    return agg.where(F.col("cards") > 0)


def card_usage_all_levels(spark, tables_dir):
    """Cards played by league, season, division and week, with the totals of every subset of them."""
    valid = P.valid_pages_with_keys(S.match_pages(spark, tables_dir), P.FULL_CONTEXT)
    rows = P.latest_per_match_key(valid.select(
        *schemas.MATCH_KEY, "page_id", "fetched_at", *P.bonus_counter_columns()))
    cards = rows.select(*schemas.MATCH_KEY, F.inline(F.array(*[
        F.struct(F.lit(c).alias("bonus"), F.col(f"h_{c}").alias("h"), F.col(f"v_{c}").alias("v"))
        for c in schemas.STORED_COUNTERS]))).where(F.col("h") + F.col("v") > 0)
    # one row for each side that played the card; the first of a match's rows counts the match
    sides = cards.select("*", F.inline(F.array(*[
        F.struct(F.col(f"{side}_teamid").alias("team_id"), F.col(side).alias("cards"),
                 first.cast("int").alias("match"))
        for side, first in (("h", F.col("h") > 0), ("v", F.col("h") == 0))]))).where(F.col("cards") > 0)
    keys = [*schemas.DIVISION_KEY, "game_season_nb"]
    levels = [[*level, "bonus"] for n in range(5) for level in combinations(keys, n)]
    return sides.groupingSets(levels, *keys, "bonus").agg(
        F.sum("cards").alias("cards"), F.sum("match").alias("matches"),
        F.count_distinct("team_id").alias("teams"))


def result_versions(spark, tables_dir):
    """Every version of every match's result, with the time during which it was on record."""
    return V.result_versions(S.match_pages(spark, tables_dir),
                             S.read_table(spark, tables_dir, "corrected_pages"))


def reach_by_period(spark, tables_dir, store_dir: str | None = None):
    """Distinct managers and scorers of every period of months, from a stored summary a month.

    Only pages of months without a summary are read, so leave out a month that isn't over.
    """
    store_dir = store_dir or fresh_store(spark, "reach")
    schema = spark.createDataFrame([], R.SUMMARIES).schema
    known = [r.month for r in store.read_committed(spark, store_dir, "months", schema)
             .select("month").collect()]  # one row a month
    pages = S.match_pages(spark, tables_dir).where(~R.month_of().isin(known))
    store.commit(spark, store_dir, f"months-{uuid.uuid4().hex[:12]}", months=R.month_summaries(pages))
    return R.reach_by_period(store.read_committed(spark, store_dir, "months", schema))


def bonus_result_effect(spark, tables_dir):
    """Win, draw and loss rates of sides that played each card, and of sides that played none."""
    valid = P.valid_pages_with_keys(S.match_pages(spark, tables_dir), P.FULL_CONTEXT)
    rows = P.latest_per_match_key(valid.select(
        *schemas.MATCH_KEY, "page_id", "fetched_at",
        P.goals_of("h").alias("hg"), P.goals_of("v").alias("vg"), *P.bonus_counter_columns()))

    def side(s, gf, ga):
        res = F.when(F.col(gf) > F.col(ga), "W").when(F.col(gf) == F.col(ga), "D").otherwise("L")
        cards = [F.col(f"{s}_{schemas.COUNTER_SUFFIX[b]}") for b in schemas.STORED_BONUSES]
        played = F.array(*[F.when(c > 0, F.lit(b)) for c, b in zip(cards, schemas.STORED_BONUSES)])
        names = F.filter(played, lambda x: x.isNotNull())
        return F.struct(res.alias("result"),
                        F.when(F.size(names) == 0, F.array(F.lit("none"))).otherwise(names)
                        .alias("bonuses"))
    sides = rows.select(F.inline(F.array(side("h", "hg", "vg"), side("v", "vg", "hg"))))
    per = sides.select("result", F.explode("bonuses").alias("bonus"))
    agg = per.groupBy("bonus").agg(
        F.count(F.lit(1)).alias("sides"), F.count_if(F.col("result") == "W").alias("w"),
        F.count_if(F.col("result") == "D").alias("d"),
        F.count_if(F.col("result") == "L").alias("l"))
    return agg.select("bonus", "sides", *[(F.col(x) / F.col("sides")).alias(n) for x, n in
                                          [("w", "win_rate"), ("d", "draw_rate"),
                                           ("l", "loss_rate")]])


def audit_results_coverage(spark, tables_dir):
    """Every match linked from a results page, with how often it was saved and ingestible."""
    links = X.extract_results_links(S.results_pages(spark, tables_dir)) \
        .where(F.col("match_url").isNotNull())
    first_link = links.groupBy("match_url").agg(F.min_by(
        F.struct("league_id", "season_nb", "division", "matchweek"), F.col("page_id")).alias("c"))
    parsed = P.with_validation(P.page_rows(S.match_pages(spark, tables_dir),
                                           P.KEY_CONTEXT + ["url"]))
    saved = parsed.groupBy(F.col("url").alias("match_url")).agg(
        F.count(F.lit(1)).alias("saved"), F.count_if(F.col("reason").isNull()).alias("ingestible"))
    return first_link.join(saved, "match_url", "left").select(
        "match_url", "c.league_id", "c.season_nb", "c.division", "c.matchweek",
        F.coalesce("saved", F.lit(0)).cast("bigint").alias("saved"),
        F.coalesce("ingestible", F.lit(0)).cast("bigint").alias("ingestible"))
