"""Learned forecasts: match outcomes and the next bonus a team plays.

Both are fitted and scored with Spark (features by window functions, model
by Spark ML), and both report on a held-out matchweek -- the last stored week
of every division -- so their accuracy can be checked against what happened.

Tables that grow with the history are joined with the hint ``merge``: their files are so much
smaller than their rows that Spark would otherwise broadcast them through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline import schemas
from touchline.operators import bonuses as B
from touchline.operators.history import one_copy_per_match
from touchline.session import staged

OUTCOMES = ["H", "D", "A"]


FORM = ["points", "goal_difference", "cards"]
FEATURES = [f"{side}_{f}" for side in ("h", "v") for f in FORM]


def _team_weeks(games: DataFrame, bonus: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored matches, and each team's matches, points, goals and cards per week."""
    ids = games.groupBy(*schemas.MATCH_KEY).agg(F.min("match_id").alias("match_id"))
    cards = bonus.groupBy("match_id").agg(*[
        F.avg(sum(F.col(f"{s}_{b}") for b in schemas.QUERIED_BONUSES)).alias(f"{s}_cards")
        for s in ("h", "v")])
    matches = one_copy_per_match(games)
    played = matches.join(ids.hint("merge"), schemas.MATCH_KEY) \
        .join(cards.hint("merge"), "match_id", "left")

    def side(own: str, other: str):
        lead = F.col(f"{own}_total_goals") - F.col(f"{other}_total_goals")
        return F.struct(F.col(f"{own}_teamid").alias("team_id"), lead.alias("goal_difference"),
                        F.when(lead > 0, 3).when(lead == 0, 1).otherwise(0).alias("points"),
                        F.coalesce(f"{own}_cards", F.lit(0.0)).alias("cards"))

    sides = played.select(*schemas.DIVISION_KEY, "game_season_nb",
                          F.inline(F.array(side("h", "v"), side("v", "h"))))
    weeks = sides.groupBy(*schemas.DIVISION_KEY, "team_id", "game_season_nb").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(f).alias(f) for f in FORM])
    return matches, weeks


def _with_form(matches: DataFrame, form: DataFrame, key: list) -> DataFrame:
    """Both teams' averages per match, from sums that ``form`` holds under ``key``."""
    for side in ("h", "v"):
        averages = form.select(*key, F.col("team_id").alias(f"{side}_teamid"), *[
            (F.coalesce(f, F.lit(0)) / F.greatest("n", F.lit(1))).cast("double")
            .alias(f"{side}_{f}") for f in FORM])
        matches = matches.join(averages.hint("merge"), [*key, f"{side}_teamid"])
    return matches


def match_features(matches: DataFrame, weeks: DataFrame) -> DataFrame:
    """Stored matches with both teams' form in the weeks before, and the result as label."""
    before = Window.partitionBy(*schemas.DIVISION_KEY, "team_id").orderBy("game_season_nb") \
        .rowsBetween(Window.unboundedPreceding, -1)
    key = [*schemas.DIVISION_KEY, "game_season_nb"]
    form = weeks.select(*key, "team_id", *[F.sum(f).over(before).alias(f) for f in ("n", *FORM)])
    lead = F.col("h_total_goals") - F.col("v_total_goals")
    return _with_form(matches, form, key).withColumn(
        "label", F.when(lead > 0, 0.0).when(lead == 0, 1.0).otherwise(2.0))


def coming_fixtures(matches: DataFrame, weeks: DataFrame) -> DataFrame:
    """Every home and away pairing of a division without a stored result, with present form."""
    form = weeks.groupBy(*schemas.DIVISION_KEY, "team_id").agg(
        *[F.sum(f).alias(f) for f in ("n", *FORM)])
    teams = form.select(*schemas.DIVISION_KEY, "team_id")  # a division has at most ten
    pairs = teams.withColumnRenamed("team_id", "h_teamid").join(
        teams.withColumnRenamed("team_id", "v_teamid").hint("merge"), schemas.DIVISION_KEY) \
        .where(F.col("h_teamid") != F.col("v_teamid"))
    open_ = pairs.join(matches.hint("merge"), [*schemas.DIVISION_KEY, "h_teamid", "v_teamid"], "left_anti")
    return _with_form(open_, form, schemas.DIVISION_KEY)


def _outcome_model(train: DataFrame):
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(family="multinomial", maxIter=50, regParam=0.1),
    ]).fit(train)


def _outcomes(scored: DataFrame, *more) -> DataFrame:
    from pyspark.ml.functions import vector_to_array
    prob, names = vector_to_array("probability"), F.array(*[F.lit(o) for o in OUTCOMES])
    return scored.select(
        *schemas.DIVISION_KEY, "h_teamid", "v_teamid",
        F.get(names, F.col("prediction").cast("int")).alias("predicted"),
        prob[0].alias("p_home"), prob[1].alias("p_draw"), prob[2].alias("p_away"),
        *[F.get(names, F.col(c).cast("int")).alias("actual") for c in more])


def predict_match_outcome(games: DataFrame, bonus: DataFrame) -> DataFrame:
    """Chances of a home win, draw and away win for every fixture still to come.

    A multinomial logistic regression learns from all stored matches, each described by
    what was known before its week: points, goal difference and cards per match so far.
    """
    matches, weeks = _team_weeks(games, bonus)
    model = _outcome_model(match_features(matches, weeks))
    return _outcomes(model.transform(coming_fixtures(matches, weeks)))


def backtest_match_outcome(games: DataFrame, bonus: DataFrame) -> DataFrame:
    """The same model learnt without each division's last week, and that week's results."""
    data = match_features(*_team_weeks(games, bonus))
    last = data.groupBy(*schemas.DIVISION_KEY).agg(F.max("game_season_nb").alias("_last"))
    data = data.join(last.hint("merge"), schemas.DIVISION_KEY)
    held_out = F.col("game_season_nb") == F.col("_last")
    return _outcomes(_outcome_model(data.where(~held_out)).transform(data.where(held_out)), "label")


def _card_weeks(games: DataFrame, bonus: DataFrame, teams: DataFrame) -> DataFrame:
    """One row per team, league size and week the team played, with a column per bonus: how
    many it played that week, and (``before_<bonus>``) in the weeks before."""
    from touchline.operators.history import _pair_sides

    cards = schemas.QUERIED_BONUSES
    weekly = _pair_sides(games, bonus, cards).groupBy("team_id", "game_season_nb").agg(
        *[F.sum(F.col("rows") * F.col(b)).alias(b) for b in cards])
    weeks = games.select(F.explode(F.array("h_teamid", "v_teamid")).alias("team_id"),
                         "game_season_nb").distinct()
    rows = weeks.join(weekly.hint("merge"), ["team_id", "game_season_nb"], "left").fillna(0, cards) \
        .join(B.distinct_sized_teams(teams).hint("merge"), "team_id")
    before = Window.partitionBy("team_id", "nb_players").orderBy("game_season_nb") \
        .rowsBetween(Window.unboundedPreceding, -1)
    return rows.select("team_id", "nb_players", "game_season_nb", *cards, *[
        F.coalesce(F.sum(b).over(before), F.lit(0)).alias(f"before_{b}") for b in cards])


def _examples(weeks: DataFrame, allowances: DataFrame) -> DataFrame:
    """One row per bonus of each row of ``_card_weeks``: stock left before the week, season
    progress, the team's card rate so far, and whether it played the card."""
    cards = schemas.QUERIED_BONUSES
    cells = weeks.select(
        "team_id", "nb_players", "game_season_nb",
        (sum(F.col(f"before_{b}") for b in cards) / F.lit(len(cards))).alias("team_before"),
        F.inline(F.array(*[F.struct(F.lit(b).alias("bonus"), F.col(b).alias("n"),
                                    F.col(f"before_{b}").alias("before")) for b in cards])))
    rows = cells.join(F.broadcast(B.allowance_grid(allowances)), ["nb_players", "bonus"])
    season = (2 * (F.col("nb_players") - 1)).cast("double")
    return rows.select(
        "team_id", "nb_players", "bonus", "allowance", "game_season_nb",
        (F.col("allowance") - F.col("before")).alias("remaining"),
        ((F.col("game_season_nb") - 1) / season).alias("progress"),
        (F.col("team_before") / F.greatest(F.col("game_season_nb") - 1, F.lit(1))).alias("team_rate"),
        F.col("n"), (F.col("n") > 0).cast("double").alias("label"))


def _bonus_examples(games: DataFrame, bonus: DataFrame, teams: DataFrame,
                    allowances: DataFrame) -> DataFrame:
    """What the card forecast learns from: one row per (team, bonus, week the team played)."""
    return _examples(_card_weeks(games, bonus, teams), allowances)


def _bonus_features(df: DataFrame) -> DataFrame:
    left = F.greatest(F.col("remaining"), F.lit(0)).cast("double")
    weeks_left = F.greatest((1 - F.col("progress")) * 2 * (F.col("nb_players") - 1), F.lit(1.0))
    return df.select("*", *[(F.col("bonus") == b).cast("double").alias(f"is_{b}")
                            for b in schemas.QUERIED_BONUSES],
                     left.alias("left"), (left > 0).cast("double").alias("has_left"),
                     (left / weeks_left).alias("pressure"),
                     (left * F.col("progress")).alias("left_late"),
                     F.col("nb_players").cast("double").alias("size"))


BONUS_FEATURES = (["left", "has_left", "pressure", "left_late", "progress", "team_rate", "size"]
                  + [f"is_{b}" for b in schemas.QUERIED_BONUSES])


def forecast_bonus_play(games: DataFrame, bonus: DataFrame, teams: DataFrame,
                        allowances: DataFrame) -> DataFrame:
    """Chance each team plays each bonus in its next matchweek.

    A logistic regression learns, from every (team, bonus, week) of the stored
    history, how the chance of playing a card depends on the stock left, how
    far the season is, the team's card rate so far and the card itself; it then
    scores each team's next week from its whole history. Stored history shows
    cards played beyond the stock (repeated scrapes, colliding ids), so an
    empty stock lowers the chance rather than zeroing it.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    weeks = staged(_card_weeks(games, bonus, teams), "card_weeks")
    model = Pipeline(stages=[
        VectorAssembler(inputCols=BONUS_FEATURES, outputCol="features"),
        LogisticRegression(maxIter=50, regParam=0.001),
    ]).fit(_bonus_features(_examples(weeks, allowances)))
    last = weeks.groupBy("team_id", "nb_players").agg(
        F.max_by(F.struct(*weeks.columns[2:]), "game_season_nb").alias("l"))
    nxt = _examples(last.select("team_id", "nb_players", "l.*"), allowances).select(
        "team_id", "nb_players", "bonus", "allowance",
        (F.col("game_season_nb") + 1).alias("game_season_nb"),
        (F.col("remaining") - F.col("n")).alias("remaining"),
        (F.col("game_season_nb") / (2 * (F.col("nb_players") - 1))).alias("progress"),
        "team_rate")
    scored = model.transform(_bonus_features(nxt))
    p = vector_to_array("probability")[1]
    return scored.select("team_id", "nb_players", "bonus",
                         F.col("game_season_nb").alias("next_week"),
                         F.col("remaining").cast("bigint").alias("remaining"),
                         p.alias("p_play"))
