"""Reports and audits over the stored games and bonus history.

The stored tables have no key: a match scraped k times has k rows, and
``match_id`` collides between distinct matches. Jobs that answer the match_id
report keep those semantics on purpose (joined on ``match_id``, repeats
multiplying); jobs that describe football keep one copy per match key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline import schemas
from touchline.operators import bonuses as B
from touchline.session import staged


def read_stored_history(games: DataFrame, bonus: DataFrame) -> DataFrame:
    """Games rows with the number of games and bonus rows sharing their match_id.

    The counts are a table of their own, so adaptive execution can split the join on a
    match_id that very many rows share.
    """
    g_counts = games.groupBy("match_id").agg(F.count(F.lit(1)).alias("games_rows"))
    b_counts = bonus.groupBy("match_id").agg(F.count(F.lit(1)).alias("bonus_rows"))
    counts = staged(g_counts.join(b_counts, "match_id", "left"), "match_id_counts")
    return (games.join(counts, "match_id", "left")
            .select("match_id", "league_id", "division", "season_nb", "h_teamid", "v_teamid",
                    "h_total_goals", "h_awarded_goals", "v_total_goals", "v_awarded_goals",
                    "game_season_nb", "games_rows",
                    F.coalesce(F.col("bonus_rows"), F.lit(0)).cast("bigint").alias("bonus_rows")))


def matches_with_cards(games: DataFrame, bonus: DataFrame) -> DataFrame:
    """One games row per match key, with the cards of its match_id where they are certain.

    ``cards`` is ok if exactly one distinct bonus row has the match_id and no other match
    does, missing without a bonus row, else ambiguous; only ok rows have counters.
    """
    order = ["match_id", "h_total_goals", "v_total_goals", "h_awarded_goals", "v_awarded_goals"]
    rest = [c for c in schemas.GAMES_COLUMNS if c not in schemas.MATCH_KEY and c not in order]
    first = games.groupBy(*schemas.MATCH_KEY).agg(F.min(F.struct(*order, *rest)).alias("g")) \
        .select(*schemas.MATCH_KEY, "g.*")
    sharing = games.select("match_id", *schemas.MATCH_KEY).distinct() \
        .groupBy("match_id").agg(F.count(F.lit(1)).alias("matches"))
    cards = bonus.distinct().groupBy("match_id").agg(
        F.count(F.lit(1)).alias("bonus_rows"), F.first(F.struct(*schemas.BONUS_COLUMNS)).alias("b"))
    joined = first.join(sharing, "match_id").join(cards, "match_id", "left")
    state = (F.when(F.col("bonus_rows").isNull(), "missing")
             .when((F.col("bonus_rows") == 1) & (F.col("matches") == 1), "ok")
             .otherwise("ambiguous"))
    return joined.withColumn("cards", state).select(
        *schemas.GAMES_COLUMNS, "cards",
        *[F.when(F.col("cards") == "ok", F.col("b")[c]).alias(c) for c in schemas.BONUS_COLUMNS])


def matches_of_export(games: DataFrame, bonus: DataFrame, history: DataFrame) -> DataFrame:
    """The exported matches that ``history`` lacks, as ``matches_with_cards`` gives them."""
    return matches_with_cards(games, bonus).join(history, schemas.MATCH_KEY, "left_anti")


def games_with_bonuses(games: DataFrame, bonus: DataFrame) -> DataFrame:
    """Every (games row, bonus row) pair of equal match_id, as the match_id report pairs them."""
    g = games.select("match_id", "h_teamid", "v_teamid", "game_season_nb")
    b = bonus.select("match_id", "h_valise", "h_ubereats", "v_valise", "v_ubereats")
    return g.join(b, "match_id", "inner").select(
        "match_id", "h_teamid", "v_teamid", "game_season_nb", "h_valise", "h_ubereats",
        "v_valise", "v_ubereats")


def bonuses_played_by_side(games, bonus):
    return B.played_by_side(games, bonus, ["match_id"])


def bonuses_played(games, bonus):
    return B.played(games, bonus, ["match_id"])


def remaining_bonus_from_history(games, bonus, teams, allowances):
    return B.remaining_report(games, bonus, teams, allowances, on=["match_id"], keep_size=True)


def _pair_sides(games: DataFrame, bonus: DataFrame, bonuses, positive_counts: bool = False):
    """Side rows of the match_id join, pre-aggregated: one row per
    (match_id, week, home, visitor) and side, with ``rows`` games copies and the
    summed counters of the bonus rows (or, with ``positive_counts``, the number
    of bonus rows whose counter is > 0)."""
    counters = [B._counter(s, b) for s in ("h", "v") for b in bonuses]
    if positive_counts:
        aggs = [F.count_if(F.col(c) > 0).alias(c) for c in counters]
    else:
        aggs = [F.sum(c).alias(c) for c in counters]
    b = bonus.groupBy("match_id").agg(*aggs)
    g = games.groupBy("match_id", "game_season_nb", "h_teamid", "v_teamid") \
        .agg(F.count(F.lit(1)).alias("rows"))
    # stored counters take far less space than their rows: Spark would broadcast them
    joined = g.join(b.hint("merge"), "match_id", "inner")
    return joined.select("game_season_nb", "rows", F.inline(F.array(*[
        F.struct(F.col(f"{s}_teamid").alias("team_id"),
                 *[F.col(B._counter(s, x)).alias(x) for x in bonuses])
        for s in ("h", "v")])))


def bonus_first_played_week(games: DataFrame, bonus: DataFrame) -> DataFrame:
    sides = _pair_sides(games, bonus, schemas.STORED_BONUSES, positive_counts=True)
    cells = sides.select("team_id", "game_season_nb", "rows", F.inline(F.array(*[
        F.struct(F.lit(x).alias("bonus"), F.col(x).alias("hits"))
        for x in schemas.STORED_BONUSES])))
    hit = cells.where(F.col("hits") > 0)
    return hit.groupBy("team_id", "bonus").agg(
        F.min("game_season_nb").alias("first_week"),
        F.sum(F.col("rows") * F.col("hits")).cast("bigint").alias("times"))


def cumulative_bonuses_by_week(games: DataFrame, bonus: DataFrame) -> DataFrame:
    sides = _pair_sides(games, bonus, schemas.QUERIED_BONUSES)
    cards = sum(F.col(b) for b in schemas.QUERIED_BONUSES)
    week = sides.groupBy("team_id", "game_season_nb").agg(
        F.sum(F.col("rows") * cards).cast("bigint").alias("week_cards"))
    w = Window.partitionBy("team_id").orderBy("game_season_nb") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return week.select("team_id", "game_season_nb", "week_cards",
                       F.sum("week_cards").over(w).cast("bigint").alias("cumulative_cards"))


def remaining_bonus_as_of_week(games, bonus, teams, allowances) -> DataFrame:
    """Remaining stock before each matchweek of the season, per team and bonus."""
    grid = B.allowance_grid(allowances)
    stock = B.starting_stock(teams, grid)
    sides = _pair_sides(games, bonus, schemas.QUERIED_BONUSES)
    # weeks before the first count for every week; later weeks never count
    cells = sides.select("team_id", F.greatest(F.col("game_season_nb"), F.lit(0)).alias("week"),
                         F.inline(F.array(*[
                             F.struct(F.lit(x).alias("bonus"),
                                      (F.col("rows") * F.col(x)).alias("played"))
                             for x in schemas.QUERIED_BONUSES])))
    played = cells.groupBy("team_id", "bonus", "week").agg(F.sum("played").alias("played"))
    weeks = stock.select("team_id", "nb_players", "bonus", "allowance", F.explode(
        F.sequence(F.lit(0).cast("bigint"), (2 * (F.col("nb_players") - 1)).cast("bigint")))
        .alias("week"))
    filled = weeks.join(played, ["team_id", "bonus", "week"], "left").fillna(0, ["played"])
    w = Window.partitionBy("team_id", "nb_players", "bonus").orderBy("week") \
        .rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("played").over(w), F.lit(0))
    return (filled.select("team_id", "nb_players", "bonus", "week",
                          (F.col("allowance") - before).cast("bigint").alias("remaining"))
            .where(F.col("week") >= 1))


def card_spend_pace(games: DataFrame, bonus: DataFrame, teams: DataFrame,
                    allowances: DataFrame) -> DataFrame:
    """Share of the season's stock teams of each league size had played by each week.

    Played counts pair games and bonus rows on match_id as the report does;
    stock is summed over the distinct priced teams of each size. One row per
    (nb_players, week) for weeks 1 to 2 x (nb_players - 1).
    """
    sized = B.distinct_sized_teams(teams)
    grid = B.allowance_grid(allowances)
    stock = sized.join(F.broadcast(grid), "nb_players").groupBy("nb_players").agg(
        F.sum("allowance").alias("stock"))
    sides = _pair_sides(games, bonus, schemas.QUERIED_BONUSES)
    cards = sum(F.col(b) for b in schemas.QUERIED_BONUSES)
    per_team = sides.groupBy("team_id", "game_season_nb").agg(
        F.sum(F.col("rows") * cards).alias("cards"))
    by_size = per_team.join(sized, "team_id").groupBy("nb_players", "game_season_nb").agg(
        F.sum("cards").alias("cards"))
    weeks = stock.select("nb_players", "stock", F.explode(F.sequence(
        F.lit(1).cast("bigint"), (2 * (F.col("nb_players") - 1)).cast("bigint"))).alias("week"))
    # cards of weeks before the first count from week 1 on
    by_size = by_size.select("nb_players", F.greatest(F.col("game_season_nb"), F.lit(1))
                             .alias("week"), "cards").groupBy("nb_players", "week").agg(
        F.sum("cards").alias("cards"))
    filled = weeks.join(by_size, ["nb_players", "week"], "left").fillna(0, ["cards"])
    w = Window.partitionBy("nb_players").orderBy("week").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    played = F.sum("cards").over(w).cast("bigint")
    return filled.select("nb_players", "week", F.col("stock").cast("bigint").alias("stock"),
                         played.alias("played_to_date"),
                         (played / F.col("stock")).alias("share_played"))


def bonus_stock_alerts(games: DataFrame, bonus: DataFrame, teams: DataFrame,
                       allowances: DataFrame) -> DataFrame:
    """Teams down to their last card of a kind with more than a third of the season left.

    Remaining stock is the match_id report's; the season position is the last
    matchweek the team has a stored match in.
    """
    report = remaining_bonus_from_history(games, bonus, teams, allowances)
    last = games.select(F.explode(F.array("h_teamid", "v_teamid")).alias("team_id"),
                        "game_season_nb").groupBy("team_id").agg(
        F.max("game_season_nb").alias("last_week"))
    season = (2 * (F.col("nb_players") - 1)).cast("bigint")
    out = report.where(F.col("remaining") == 1).join(last, "team_id").withColumn(
        "weeks_left", season - F.col("last_week"))
    return out.where(F.col("weeks_left") * 3 > season).select(
        "team_id", "nb_players", "bonus", "remaining", "last_week", "weeks_left")


def bonus_usage_by_league_size(report: DataFrame) -> DataFrame:
    agg = report.groupBy("nb_players", "bonus").agg(
        F.count_distinct("team_id").alias("teams"),
        F.sum("allowance").cast("bigint").alias("allowance"),
        F.sum("played").cast("bigint").alias("played"))
    return agg.where(F.col("allowance") > 0).withColumn(
        "used_share", F.col("played").cast("double") / F.col("allowance").cast("double"))


def teams_out_of_stock(report: DataFrame) -> DataFrame:
    return (report.where((F.col("allowance") > 0) & (F.col("remaining") <= 0))
            .withColumn("overspent", F.col("remaining") < 0))


def ingested_matchweeks(games: DataFrame) -> DataFrame:
    return games.groupBy(*schemas.DIVISION_KEY).agg(
        F.array_sort(F.collect_set("game_season_nb")).alias("weeks"),
        F.count_distinct("game_season_nb", "h_teamid", "v_teamid").alias("matches"),
        F.count(F.lit(1)).alias("rows"))


def matches_of_team(games: DataFrame, team_id: str) -> DataFrame:
    """All stored rows where the team plays, from its own side's point of view."""
    mine = games.where((F.col("h_teamid") == team_id) | (F.col("v_teamid") == team_id))
    rows = mine.select("match_id", "game_season_nb", F.inline(F.array(
        F.struct(F.lit("h").alias("side"), F.col("h_teamid").alias("me"),
                 F.col("v_teamid").alias("opponent"), F.col("h_total_goals").alias("goals_for"),
                 F.col("v_total_goals").alias("goals_against")),
        F.struct(F.lit("v").alias("side"), F.col("v_teamid").alias("me"),
                 F.col("h_teamid").alias("opponent"), F.col("v_total_goals").alias("goals_for"),
                 F.col("h_total_goals").alias("goals_against")))))
    return rows.where(F.col("me") == team_id).select(
        "match_id", "game_season_nb", "side", "opponent", "goals_for", "goals_against")


# -- audits -----------------------------------------------------------------

def audit_match_id_collisions(games: DataFrame) -> DataFrame:
    agg = games.groupBy("match_id").agg(
        F.count_distinct("game_season_nb", "h_teamid", "v_teamid").alias("matches"),
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.array_union(F.collect_set("h_teamid"), F.collect_set("v_teamid")))
        .alias("teams"))
    return agg.where(F.col("matches") > 1)


def audit_orphan_games(games: DataFrame, bonus: DataFrame) -> DataFrame:
    g = games.groupBy("match_id").agg(F.count(F.lit(1)).alias("games_rows"))
    b = bonus.groupBy("match_id").agg(F.count(F.lit(1)).alias("bonus_rows"))
    both = g.join(b, "match_id", "full_outer").select(
        "match_id", F.coalesce("games_rows", F.lit(0)).alias("games_rows"),
        F.coalesce("bonus_rows", F.lit(0)).alias("bonus_rows"))
    return (both.where(F.col("games_rows") != F.col("bonus_rows"))
            .where((F.col("games_rows") > F.col("bonus_rows")) | (F.col("games_rows") == 0))
            .withColumn("missing", F.col("games_rows") - F.col("bonus_rows")))


def audit_duplicate_scrapes(games: DataFrame, bonus: DataFrame) -> DataFrame:
    copies = games.groupBy(*schemas.MATCH_KEY).agg(
        F.count(F.lit(1)).alias("copies"), F.min("match_id").alias("match_id"))
    dup = copies.where(F.col("copies") > 1)
    b = bonus.groupBy("match_id").agg(F.count(F.lit(1)).alias("bonus_copies"))
    return (dup.join(b, "match_id", "left")
            .withColumn("bonus_copies", F.coalesce("bonus_copies", F.lit(0)).cast("bigint"))
            .select(*schemas.MATCH_KEY, "copies", "bonus_copies",
                    (F.col("copies") * F.col("bonus_copies")).alias("joined_rows")))


def dedupe_stored_history(games: DataFrame) -> DataFrame:
    """One row per match key in the stored layout, keeping the most complete copy."""
    others = [c for c in games.columns if c not in schemas.MATCH_KEY]
    nulls = sum(F.col(c).isNull().cast("int") for c in games.columns)
    first = ["h_total_goals", "v_total_goals", "match_id"]
    order = F.struct(nulls.alias("_nulls"), *[F.col(c) for c in first],
                     *[F.col(c) for c in others if c not in first])
    best = games.groupBy(*schemas.MATCH_KEY).agg(F.min(order).alias("_best"))
    return best.select(*[F.col(f"_best.{c}").alias(c) if c in others else F.col(c)
                         for c in games.columns])


def audit_team_size_conflicts(teams: DataFrame) -> DataFrame:
    agg = teams.groupBy("team_id").agg(
        F.array_sort(F.collect_set("nb_players")).alias("sizes"),
        F.max(F.col("nb_players").isNull()).alias("has_null"),
        F.count(F.lit(1)).alias("rows"))
    return agg.where((F.size("sizes") > 1) | ((F.size("sizes") >= 1) & F.col("has_null")))


def stored_team_ids(games: DataFrame) -> DataFrame:
    return games.select(F.explode(F.array("h_teamid", "v_teamid")).alias("team_id")).distinct()


def audit_unmatched_team_ids(teams: DataFrame, games: DataFrame) -> DataFrame:
    known = stored_team_ids(games)
    roster = teams.select("team_id").distinct()
    unmatched = roster.join(known, "team_id", "left_anti")
    cand = unmatched.withColumn("_cand", F.replace(F.col("team_id"), F.lit(" "), F.lit("_")))
    hits = known.select(F.col("team_id").alias("_cand"), F.lit(True).alias("_hit"))
    return (cand.join(hits, "_cand", "left")
            .select("team_id", F.col("team_id").contains(" ").alias("has_space"),
                    F.when(F.col("_hit"), F.col("_cand")).alias("suggestion")))


# -- football tables (one copy per match key) --------------------------------

def one_copy_per_match(games: DataFrame) -> DataFrame:
    """One row per match key, the copy with the smallest (home, visitor) goals."""
    best = games.groupBy(*schemas.MATCH_KEY).agg(
        F.min(F.struct("h_total_goals", "v_total_goals")).alias("_g"))
    return best.select(*schemas.MATCH_KEY, F.col("_g.h_total_goals").alias("h_total_goals"),
                       F.col("_g.v_total_goals").alias("v_total_goals"))


def _result(gf, ga):
    return F.when(gf > ga, "W").when(gf == ga, "D").otherwise("L")


def team_sides(matches: DataFrame) -> DataFrame:
    """Each match as two rows, one per team, with goals for and against."""
    return matches.select(*schemas.DIVISION_KEY, "game_season_nb", F.inline(F.array(
        F.struct(F.col("h_teamid").alias("team_id"), F.col("v_teamid").alias("opponent"),
                 F.lit("h").alias("side"), F.col("h_total_goals").alias("goals_for"),
                 F.col("v_total_goals").alias("goals_against")),
        F.struct(F.col("v_teamid").alias("team_id"), F.col("h_teamid").alias("opponent"),
                 F.lit("v").alias("side"), F.col("v_total_goals").alias("goals_for"),
                 F.col("h_total_goals").alias("goals_against")))))


def league_standings(games: DataFrame) -> DataFrame:
    sides = team_sides(one_copy_per_match(games))
    res = _result(F.col("goals_for"), F.col("goals_against"))
    table = sides.groupBy(*schemas.DIVISION_KEY, "team_id").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(res == "W").alias("won"), F.count_if(res == "D").alias("drawn"),
        F.count_if(res == "L").alias("lost"),
        F.sum("goals_for").cast("bigint").alias("goals_for"),
        F.sum("goals_against").cast("bigint").alias("goals_against"))
    table = table.withColumn("points", (3 * F.col("won") + F.col("drawn")).cast("bigint"))
    w = Window.partitionBy(*schemas.DIVISION_KEY).orderBy(
        F.desc("points"), F.desc(F.col("goals_for") - F.col("goals_against")),
        F.desc("goals_for"))
    return table.withColumn("rank", F.rank().over(w).cast("int"))


def head_to_head(games: DataFrame) -> DataFrame:
    m = one_copy_per_match(games)
    a_home = F.col("h_teamid") < F.col("v_teamid")
    a_goals = F.when(a_home, F.col("h_total_goals")).otherwise(F.col("v_total_goals"))
    b_goals = F.when(a_home, F.col("v_total_goals")).otherwise(F.col("h_total_goals"))
    pairs = m.select(F.least("h_teamid", "v_teamid").alias("team_a"),
                     F.greatest("h_teamid", "v_teamid").alias("team_b"),
                     a_goals.alias("ag"), b_goals.alias("bg"))
    return pairs.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("meetings"),
        F.count_if(F.col("ag") > F.col("bg")).alias("a_wins"),
        F.count_if(F.col("ag") < F.col("bg")).alias("b_wins"),
        F.count_if(F.col("ag") == F.col("bg")).alias("draws"),
        F.sum("ag").cast("bigint").alias("a_goals"), F.sum("bg").cast("bigint").alias("b_goals"))


def division_sizes(leagues: DataFrame) -> DataFrame:
    """Divisions with exactly one valid league size configured."""
    valid = leagues.where(B.size_ok()).select(*schemas.DIVISION_KEY, "nb_players").distinct()
    return valid.groupBy(*schemas.DIVISION_KEY).agg(
        F.count(F.lit(1)).alias("_n"), F.first("nb_players").alias("nb_players")) \
        .where(F.col("_n") == 1).drop("_n")


def home_advantage_by_league_size(games: DataFrame, leagues: DataFrame) -> DataFrame:
    m = one_copy_per_match(games).join(division_sizes(leagues), schemas.DIVISION_KEY)
    h, v = F.col("h_total_goals"), F.col("v_total_goals")
    return m.groupBy("nb_players").agg(
        F.count(F.lit(1)).alias("matches"), F.count_if(h > v).alias("home_wins"),
        F.count_if(h == v).alias("draws"), F.count_if(h < v).alias("away_wins"),
        F.avg((h + v).cast("double")).alias("avg_goals")
    ).select("nb_players", "matches", "home_wins", "draws", "away_wins",
             (F.col("home_wins") / F.col("matches")).alias("home_win_rate"), "avg_goals")


def team_form_last5(games: DataFrame) -> DataFrame:
    sides = team_sides(one_copy_per_match(games))
    res = _result(F.col("goals_for"), F.col("goals_against"))
    rows = sides.select("team_id", "division", "game_season_nb", "opponent",
                        res.alias("result"))
    w = Window.partitionBy("team_id", "division").orderBy("game_season_nb", "opponent") \
        .rowsBetween(-5, -1)
    prev = F.collect_list("result").over(w)
    pts = F.aggregate(prev, F.lit(0).cast("bigint"), lambda acc, r: acc + F.when(
        r == "W", 3).when(r == "D", 1).otherwise(0))
    return rows.select("team_id", "division", "game_season_nb",
                       F.array_join(prev, "").alias("form"), pts.alias("points_last5"))


def approx_goal_quantiles(games: DataFrame, leagues: DataFrame, accuracy: int = 10000):
    m = one_copy_per_match(games).join(division_sizes(leagues), schemas.DIVISION_KEY)
    goals = F.col("h_total_goals") + F.col("v_total_goals")
    q = F.percentile_approx(goals, [0.5, 0.9, 0.99], accuracy)
    return m.groupBy("nb_players").agg(F.count(F.lit(1)).alias("matches"), q.alias("_q")) \
        .select("nb_players", "matches", *[F.col("_q")[i].cast("bigint").alias(n)
                                           for i, n in enumerate(["q50", "q90", "q99"])])


def busiest_card_players(games: DataFrame, bonus: DataFrame, top: int = 100) -> DataFrame:
    """Teams with the most cards played (exact totals; top-k keeps k rows per task)."""
    totals = bonuses_played(games, bonus).groupBy("team_id").agg(
        F.sum("played").cast("bigint").alias("est_cards"))
    return totals.orderBy(F.desc("est_cards"), F.asc("team_id")).limit(top)


# -- reference SQL (DuckDB, tables registered as views under their names) -------

_Q8 = ["valise", "ubereats", "suarez", "zahia", "miroir", "chapron", "tonton", "decat"]
_S10 = _Q8 + ["defenseurs5", "defenseurs4"]


def _side_cells(side: str, names: list, team_alias: str = "team_id") -> str:
    labels = ", ".join(f"'{schemas.STORED_BONUSES[schemas.STORED_COUNTERS.index(n)]}'"
                       for n in names)
    values = ", ".join(f"{side}_{n}" for n in names)
    return (f"SELECT {side}_teamid AS {team_alias}, '{side}' AS side, game_season_nb, "
            f"unnest([{labels}]) AS bonus, unnest([{values}]) AS n FROM joined")


def _joined_cells(names: list) -> str:
    return f"""
joined AS (SELECT g.h_teamid, g.v_teamid, g.game_season_nb, b.*
           FROM games_history g JOIN bonus_history b ON g.match_id = b.match_id),
cells AS ({_side_cells('h', names)} UNION ALL {_side_cells('v', names)})
"""


_GRID = """
sizes AS (SELECT CAST(s AS INTEGER) AS nb_players FROM (VALUES (4), (6), (8), (10)) v(s)),
tracked AS (SELECT b AS bonus FROM (VALUES ('valise'), ('ubereats'), ('suarez'), ('zahia'),
    ('miroir'), ('chapron'), ('tonton'), ('decat')) v(b)),
stock AS (SELECT nb_players, bonus, max(allowance) AS allowance FROM allowances GROUP BY ALL),
grid AS (
    SELECT s.nb_players, t.bonus, CAST(coalesce(st.allowance, 0) AS BIGINT) AS allowance
    FROM sizes s CROSS JOIN tracked t
    LEFT JOIN stock st ON st.nb_players = s.nb_players AND st.bonus = t.bonus),
sized AS (SELECT DISTINCT team_id, nb_players FROM teams WHERE nb_players IN (4, 6, 8, 10))
"""

_REPORT = "WITH " + _GRID + "," + _joined_cells(_Q8) + """,
played AS (SELECT team_id, bonus, sum(n) AS played FROM cells GROUP BY ALL),
report AS (
    SELECT t.team_id, t.nb_players, g.bonus, g.allowance,
           CAST(coalesce(p.played, 0) AS BIGINT) AS played,
           CAST(g.allowance - coalesce(p.played, 0) AS BIGINT) AS remaining
    FROM sized t JOIN grid g USING (nb_players)
    LEFT JOIN played p ON p.team_id = t.team_id AND p.bonus = g.bonus)
"""

REMAINING_BONUS_FROM_HISTORY_SQL = _REPORT + "SELECT * FROM report"

TEAMS_OUT_OF_STOCK_SQL = _REPORT + """
SELECT *, remaining < 0 AS overspent FROM report WHERE allowance > 0 AND remaining <= 0
"""

BONUS_USAGE_BY_LEAGUE_SIZE_SQL = _REPORT + """
SELECT nb_players, bonus, count(DISTINCT team_id) AS teams,
       CAST(sum(allowance) AS BIGINT) AS allowance, CAST(sum(played) AS BIGINT) AS played,
       CAST(sum(played) AS DOUBLE) / CAST(sum(allowance) AS DOUBLE) AS used_share
FROM report GROUP BY nb_players, bonus HAVING sum(allowance) > 0
"""

GAMES_WITH_BONUSES_SQL = """
SELECT g.match_id, g.h_teamid, g.v_teamid, g.game_season_nb,
       b.h_valise, b.h_ubereats, b.v_valise, b.v_ubereats
FROM games_history g JOIN bonus_history b ON g.match_id = b.match_id
"""

BONUSES_PLAYED_BY_SIDE_SQL = "WITH " + _joined_cells(_Q8).strip() + """
SELECT team_id, side, bonus, CAST(sum(n) AS BIGINT) AS played FROM cells GROUP BY ALL
"""

BONUSES_PLAYED_SQL = "WITH " + _joined_cells(_Q8).strip() + """
SELECT team_id, bonus, CAST(sum(n) AS BIGINT) AS played FROM cells GROUP BY ALL
"""

BONUS_FIRST_PLAYED_WEEK_SQL = "WITH " + _joined_cells(_S10).strip() + """
SELECT team_id, bonus, min(game_season_nb) AS first_week, count(*) AS times
FROM cells WHERE n > 0 GROUP BY ALL
"""

CUMULATIVE_BONUSES_BY_WEEK_SQL = "WITH " + _joined_cells(_Q8).strip() + """,
weekly AS (SELECT team_id, game_season_nb, CAST(sum(n) AS BIGINT) AS week_cards
           FROM cells GROUP BY ALL)
SELECT team_id, game_season_nb, week_cards,
       CAST(sum(week_cards) OVER (PARTITION BY team_id ORDER BY game_season_nb) AS BIGINT)
           AS cumulative_cards
FROM weekly
"""

REMAINING_BONUS_AS_OF_WEEK_SQL = "WITH " + _GRID + "," + _joined_cells(_Q8) + """,
weekly AS (SELECT team_id, bonus, game_season_nb, sum(n) AS n FROM cells GROUP BY ALL),
weeks AS (
    SELECT t.team_id, t.nb_players, g.bonus, g.allowance,
           CAST(unnest(range(1, 2 * (t.nb_players - 1) + 1)) AS BIGINT) AS week
    FROM sized t JOIN grid g USING (nb_players))
SELECT w.team_id, w.nb_players, w.bonus, w.week,
       CAST(w.allowance - coalesce(sum(p.n), 0) AS BIGINT) AS remaining
FROM weeks w LEFT JOIN weekly p
  ON p.team_id = w.team_id AND p.bonus = w.bonus AND p.game_season_nb < w.week
GROUP BY w.team_id, w.nb_players, w.bonus, w.week, w.allowance
"""

READ_STORED_HISTORY_SQL = """
WITH gc AS (SELECT match_id, count(*) AS games_rows FROM games_history GROUP BY ALL),
bc AS (SELECT match_id, count(*) AS bonus_rows FROM bonus_history GROUP BY ALL)
SELECT g.match_id, g.league_id, g.division, g.season_nb, g.h_teamid, g.v_teamid,
       g.h_total_goals, g.h_awarded_goals, g.v_total_goals, g.v_awarded_goals, g.game_season_nb,
       gc.games_rows, CAST(coalesce(bc.bonus_rows, 0) AS BIGINT) AS bonus_rows
FROM games_history g JOIN gc USING (match_id) LEFT JOIN bc USING (match_id)
"""

INGESTED_MATCHWEEKS_SQL = """
SELECT league_id, season_nb, division, list_sort(list_distinct(list(game_season_nb))) AS weeks,
       count(DISTINCT (game_season_nb, h_teamid, v_teamid)) AS matches, count(*) AS rows
FROM games_history GROUP BY league_id, season_nb, division
"""

AUDIT_MATCH_ID_COLLISIONS_SQL = """
SELECT match_id, count(DISTINCT (game_season_nb, h_teamid, v_teamid)) AS matches,
       count(*) AS rows, list_sort(list_distinct(flatten([list(h_teamid), list(v_teamid)])))
           AS teams
FROM games_history GROUP BY match_id
HAVING count(DISTINCT (game_season_nb, h_teamid, v_teamid)) > 1
"""

AUDIT_ORPHAN_GAMES_SQL = """
WITH gc AS (SELECT match_id, count(*) AS games_rows FROM games_history GROUP BY ALL),
bc AS (SELECT match_id, count(*) AS bonus_rows FROM bonus_history GROUP BY ALL),
both_ AS (SELECT coalesce(gc.match_id, bc.match_id) AS match_id,
                 coalesce(games_rows, 0) AS games_rows, coalesce(bonus_rows, 0) AS bonus_rows
          FROM gc FULL OUTER JOIN bc ON gc.match_id = bc.match_id)
SELECT match_id, games_rows, bonus_rows, games_rows - bonus_rows AS missing FROM both_
WHERE games_rows > bonus_rows OR games_rows = 0
"""

AUDIT_DUPLICATE_SCRAPES_SQL = """
WITH k AS (SELECT league_id, season_nb, division, game_season_nb, h_teamid, v_teamid,
                  count(*) AS copies, min(match_id) AS match_id
           FROM games_history GROUP BY league_id, season_nb, division, game_season_nb,
                                       h_teamid, v_teamid HAVING count(*) > 1),
bc AS (SELECT match_id, count(*) AS bonus_copies FROM bonus_history GROUP BY ALL)
SELECT league_id, season_nb, division, game_season_nb, h_teamid, v_teamid, copies,
       CAST(coalesce(bonus_copies, 0) AS BIGINT) AS bonus_copies,
       CAST(copies * coalesce(bonus_copies, 0) AS BIGINT) AS joined_rows
FROM k LEFT JOIN bc USING (match_id)
"""

DEDUPE_STORED_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT * FROM games_history),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY league_id, season_nb, division, game_season_nb, h_teamid, v_teamid
        ORDER BY (CAST(h_awarded_goals IS NULL AS INT) + CAST(v_awarded_goals IS NULL AS INT)
                  + CAST(h_total_goals IS NULL AS INT) + CAST(v_total_goals IS NULL AS INT)
                  + CAST(h_real_goals IS NULL AS INT) + CAST(v_real_goals IS NULL AS INT)),
                 h_total_goals, v_total_goals, match_id) AS rn
    FROM d)
SELECT match_id, league_id, division, season_nb, h_teamid, v_teamid, h_total_goals,
       v_total_goals, game_season_nb
FROM ranked WHERE rn = 1
"""

AUDIT_TEAM_SIZE_CONFLICTS_SQL = """
SELECT team_id, list_sort(list_distinct(list(nb_players))) AS sizes,
       bool_or(nb_players IS NULL) AS has_null, count(*) AS rows
FROM teams GROUP BY team_id
HAVING count(DISTINCT nb_players) > 1
    OR (count(DISTINCT nb_players) >= 1 AND bool_or(nb_players IS NULL))
"""

AUDIT_UNMATCHED_TEAM_IDS_SQL = """
WITH known AS (SELECT h_teamid AS team_id FROM games_history
               UNION SELECT v_teamid FROM games_history),
roster AS (SELECT DISTINCT team_id FROM teams)
SELECT r.team_id, contains(r.team_id, ' ') AS has_space,
       CASE WHEN replace(r.team_id, ' ', '_') IN (SELECT team_id FROM known)
            THEN replace(r.team_id, ' ', '_') END AS suggestion
FROM roster r WHERE r.team_id NOT IN (SELECT team_id FROM known)
"""

_ONE_COPY = """
one AS (
    SELECT league_id, season_nb, division, game_season_nb, h_teamid, v_teamid,
           h_total_goals, v_total_goals
    FROM games_history
    QUALIFY row_number() OVER (
        PARTITION BY league_id, season_nb, division, game_season_nb, h_teamid, v_teamid
        ORDER BY h_total_goals, v_total_goals) = 1),
sides AS (
    SELECT league_id, season_nb, division, game_season_nb, h_teamid AS team_id,
           v_teamid AS opponent, h_total_goals AS gf, v_total_goals AS ga FROM one
    UNION ALL
    SELECT league_id, season_nb, division, game_season_nb, v_teamid, h_teamid,
           v_total_goals, h_total_goals FROM one)
"""

LEAGUE_STANDINGS_SQL = "WITH " + _ONE_COPY + """,
tab AS (
    SELECT league_id, season_nb, division, team_id, count(*) AS played,
           count(*) FILTER (WHERE gf > ga) AS won, count(*) FILTER (WHERE gf = ga) AS drawn,
           count(*) FILTER (WHERE gf < ga) AS lost,
           CAST(sum(gf) AS BIGINT) AS goals_for, CAST(sum(ga) AS BIGINT) AS goals_against
    FROM sides GROUP BY ALL)
SELECT *, CAST(3 * won + drawn AS BIGINT) AS points,
       CAST(rank() OVER (PARTITION BY league_id, season_nb, division
                         ORDER BY 3 * won + drawn DESC, goals_for - goals_against DESC,
                                  goals_for DESC) AS INTEGER) AS rank
FROM tab
"""

HEAD_TO_HEAD_SQL = "WITH " + _ONE_COPY + """
SELECT least(h_teamid, v_teamid) AS team_a, greatest(h_teamid, v_teamid) AS team_b,
       count(*) AS meetings,
       count(*) FILTER (WHERE (CASE WHEN h_teamid < v_teamid THEN h_total_goals - v_total_goals
                                    ELSE v_total_goals - h_total_goals END) > 0) AS a_wins,
       count(*) FILTER (WHERE (CASE WHEN h_teamid < v_teamid THEN h_total_goals - v_total_goals
                                    ELSE v_total_goals - h_total_goals END) < 0) AS b_wins,
       count(*) FILTER (WHERE h_total_goals = v_total_goals) AS draws,
       CAST(sum(CASE WHEN h_teamid < v_teamid THEN h_total_goals ELSE v_total_goals END)
            AS BIGINT) AS a_goals,
       CAST(sum(CASE WHEN h_teamid < v_teamid THEN v_total_goals ELSE h_total_goals END)
            AS BIGINT) AS b_goals
FROM one GROUP BY ALL
"""

_SIZES = """
sizes AS (
    SELECT league_id, season_nb, division, min(nb_players) AS nb_players
    FROM (SELECT DISTINCT league_id, season_nb, division, nb_players FROM leagues
          WHERE nb_players IN (4, 6, 8, 10))
    GROUP BY ALL HAVING count(*) = 1)
"""

HOME_ADVANTAGE_BY_LEAGUE_SIZE_SQL = "WITH " + _ONE_COPY + "," + _SIZES + """
SELECT nb_players, count(*) AS matches,
       count(*) FILTER (WHERE h_total_goals > v_total_goals) AS home_wins,
       count(*) FILTER (WHERE h_total_goals = v_total_goals) AS draws,
       count(*) FILTER (WHERE h_total_goals < v_total_goals) AS away_wins,
       count(*) FILTER (WHERE h_total_goals > v_total_goals) / count(*) AS home_win_rate,
       avg(CAST(h_total_goals + v_total_goals AS DOUBLE)) AS avg_goals
FROM one JOIN sizes USING (league_id, season_nb, division) GROUP BY nb_players
"""

TEAM_FORM_LAST5_SQL = "WITH " + _ONE_COPY + """,
res AS (SELECT team_id, division, game_season_nb, opponent,
               CASE WHEN gf > ga THEN 'W' WHEN gf = ga THEN 'D' ELSE 'L' END AS r FROM sides),
prev AS (SELECT team_id, division, game_season_nb,
                list(r) OVER (PARTITION BY team_id, division ORDER BY game_season_nb, opponent
                              ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS l
         FROM res)
SELECT team_id, division, game_season_nb, coalesce(array_to_string(l, ''), '') AS form,
       CAST(coalesce(list_sum(list_transform(l, lambda x: CASE x WHEN 'W' THEN 3 WHEN 'D' THEN 1
                                                              ELSE 0 END)), 0) AS BIGINT)
           AS points_last5
FROM prev
"""
