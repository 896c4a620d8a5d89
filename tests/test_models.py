"""Ratings, franchises, approximate queries and samples against exact brute force."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from touchline import schemas
from touchline.operators import history as H
from touchline.operators import ratings as R
from touchline.plans import history, models, pages, report
from touchline.sources import tables as S


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _matches(spark, folder):
    return H.one_copy_per_match(S.games_history(spark, folder)).toPandas()


def test_elo_against_brute_force(spark, sf):
    got = {(r.league_id, r.season_nb, r.division, r.team_id): r.rating
           for r in models.team_elo_ratings(spark, sf).collect()}
    m = _matches(spark, sf)
    for key, div in m.groupby(["league_id", "season_nb", "division"]):
        ratings = {t: 1500.0 for t in pd.concat([div.h_teamid, div.v_teamid])}
        for _, week in sorted(div.groupby("game_season_nb"), key=lambda x: x[0]):
            before = dict(ratings)
            for r in week.itertuples():
                e = 1 / (1 + 10 ** ((before[r.v_teamid] - before[r.h_teamid]) / 400))
                s = 1.0 if r.h_total_goals > r.v_total_goals else (
                    0.5 if r.h_total_goals == r.v_total_goals else 0.0)
                ratings[r.h_teamid] += 20 * (s - e)
                ratings[r.v_teamid] -= 20 * (s - e)
        for t, v in ratings.items():
            assert got[(*key, t)] == pytest.approx(v)


def test_massey_sums_to_zero_and_fits(spark, sf):
    out = models.massey_ratings(spark, sf).toPandas()
    m = _matches(spark, sf)
    for key, div in out.groupby(["league_id", "season_nb", "division"]):
        assert abs(div.rating.sum()) < 1e-6
        r = dict(zip(div.team_id, div.rating))
        games = m[(m.league_id == key[0]) & (m.season_nb == key[1]) & (m.division == key[2])]
        resid = [(r[g.h_teamid] - r[g.v_teamid]) - (g.h_total_goals - g.v_total_goals)
                 for g in games.itertuples()]
        # the normal equations hold: residuals sum to zero for every team
        for t in r:
            s = sum(x if g.h_teamid == t else -x for x, g in zip(resid, games.itertuples())
                    if t in (g.h_teamid, g.v_teamid))
            assert abs(s) < 1e-6


def test_franchises_against_union_find(spark, sf):
    out = {r.team_id: (r.franchise, r.size) for r in models.franchise_links(spark, sf).collect()}
    directory = pages.team_directory(spark, sf).toPandas()
    parent = {t: t for t in directory.team_id}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    owner = {}
    for t, managers in zip(directory.team_id, directory.managers):
        for m in managers:
            if m in owner:
                a, b = find(owner[m]), find(t)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[m] = t
    groups = {}
    for t in parent:
        groups.setdefault(find(t), []).append(t)
    for members in groups.values():
        for t in members:
            assert out[t] == (min(members), len(members))


def test_franchises_on_odd_shapes(spark):
    """A chain of 150 teams, one manager name shared by 200 teams, and teams without managers."""
    rows = [(f"chain{i:03d}", [f"m{i}", f"m{i + 1}"]) for i in range(150)]
    rows += [(f"pool{i:03d}", ["Alex", None]) for i in range(200)]
    rows += [("alone", ["Sam"]), ("empty", []), ("none", None), ("alone", ["Sam"])]
    directory = spark.createDataFrame(rows, "team_id string, managers array<string>")
    got = {r.team_id: (r.franchise, r.size) for r in R.franchise_links(directory).collect()}
    assert {got[f"chain{i:03d}"] for i in range(150)} == {("chain000", 150)}
    assert {got[f"pool{i:03d}"] for i in range(200)} == {("pool000", 200)}
    assert {k: got[k] for k in ("alone", "empty", "none")} == {
        k: (k, 1) for k in ("alone", "empty", "none")}
    assert len(got) == 353


def test_approx_distinct_within_five_percent(spark, sf):
    est = {r.league_id: r.est_managers for r in pages.approx_distinct_managers(spark, sf).collect()}
    header = pages.extract_match_header(spark, sf)
    valid = pages.match_keys(spark, sf).select("page_id")
    exact = header.join(valid, "page_id").join(
        S.match_pages(spark, sf).select("page_id", "league_id"), "page_id").select(
        "league_id", F.explode(F.array("h_player", "v_player")).alias("m")).groupBy(
        "league_id").agg(F.count_distinct("m").alias("n"))
    for r in exact.collect():
        assert abs(est[r.league_id] - r.n) <= 0.05 * r.n


def test_goal_quantiles_ranks(spark, sf):
    out = {r.nb_players: r for r in history.approx_goal_quantiles(spark, sf).collect()}
    m = H.one_copy_per_match(S.games_history(spark, sf)).join(
        H.division_sizes(S.leagues(spark, sf)), schemas.DIVISION_KEY).toPandas()
    for n, g in m.groupby("nb_players"):
        goals = np.sort((g.h_total_goals + g.v_total_goals).to_numpy())
        for q, col in ((0.5, "q50"), (0.9, "q90"), (0.99, "q99")):
            v = getattr(out[n], col)
            lo, hi = np.searchsorted(goals, v, "left"), np.searchsorted(goals, v, "right")
            target = q * len(goals)
            assert lo - 0.01 * len(goals) - 1 <= target <= hi + 0.01 * len(goals) + 1


def test_busiest_card_players_are_the_exact_top(spark, sf):
    out = report.approx_busiest_card_players(spark, sf).collect()
    totals = report.bonuses_played(spark, sf).groupBy("team_id").agg(
        F.sum("played").alias("t")).toPandas().sort_values("t", ascending=False)
    assert len(out) == min(100, len(totals))
    exact = dict(zip(totals.team_id, totals.t))
    cutoff = totals.t.iloc[min(99, len(totals) - 1)]
    for r in out:
        assert r.est_cards == exact[r.team_id] and r.est_cards >= cutoff


def test_sample_is_reproducible_and_stratified(spark, sf):
    a = {r.page_id for r in pages.sample_pages_for_review(spark, sf, 0.1, 3).collect()}
    b = {r.page_id for r in pages.sample_pages_for_review(spark, sf, 0.1, 3).collect()}
    assert a == b
    p = S.match_pages(spark, sf).select("page_id", "league_id").toPandas()
    firsts = set(p.groupby("league_id").page_id.min())
    assert firsts <= a
    # each page is drawn independently, so the per-league bound holds in probability:
    # across several seeds, (league, seed) pairs outside it must stay rare
    outside = total = 0
    for seed in range(6):
        chosen_ids = {r.page_id for r in
                      pages.sample_pages_for_review(spark, sf, 0.1, seed).collect()}
        for _, g in p.groupby("league_id"):
            n = len(g)
            chosen = len(set(g.page_id) & chosen_ids)
            total += 1
            outside += abs(chosen - 0.1 * n) > 3 * np.sqrt(n * 0.1 * 0.9) + 1
    assert outside <= 0.03 * total


def test_outcome_model_beats_majority_class_on_held_out_week(spark, data_dir):
    from touchline.operators import learn as ML

    folder = os.path.join(data_dir, "sf0.1")
    out = ML.backtest_match_outcome(S.games_history(spark, folder),
                                    S.bonus_history(spark, folder)).toPandas()
    assert len(out) > 100
    assert np.allclose(out[["p_home", "p_draw", "p_away"]].sum(axis=1), 1.0)
    assert set(out.predicted) <= {"H", "D", "A"}
    accuracy = (out.predicted == out.actual).mean()
    assert accuracy > out.actual.value_counts(normalize=True).max()


def test_forecasts_are_for_coming_fixtures_and_use_no_later_cards(spark, sf):
    from touchline.operators import learn as ML

    g, b = S.games_history(spark, sf), S.bonus_history(spark, sf)
    key = ["league_id", "season_nb", "division", "h_teamid", "v_teamid"]
    out = models.predict_match_outcome(spark, sf)
    assert out.count() > 0 and out.join(g, key, "left_semi").count() == 0
    assert out.select(*key).distinct().count() == out.count()
    # doubling the cards of a division's last week changes no features of that week
    last = g.groupBy(*key[:3]).agg(F.max("game_season_nb").alias("game_season_nb"))
    late = g.join(last, [*key[:3], "game_season_nb"], "left_semi").select("match_id")
    early = g.join(last, [*key[:3], "game_season_nb"], "left_anti").select("match_id")
    only_late = late.join(early, "match_id", "left_anti").distinct().withColumn("late", F.lit(2))
    more = b.join(only_late, "match_id", "left").withColumns(
        {c: F.col(c) * F.coalesce("late", F.lit(1)) for c in ("h_valise", "v_valise")}).drop("late")
    features = lambda cards: sorted(map(repr, ML.match_features(*ML._team_weeks(g, cards)).join(
        last, [*key[:3], "game_season_nb"], "left_semi").collect()))
    assert features(b) == features(more)


def test_bonus_forecast_beats_constant_rate_on_held_out_week(spark, sf):
    from touchline.operators import learn as ML

    g, b = S.games_history(spark, sf), S.bonus_history(spark, sf)
    t, a = S.teams(spark, sf), S.allowances(spark, sf)
    last = g.groupBy(*schemas.DIVISION_KEY).agg(F.max("game_season_nb").alias("last"))
    g = g.join(last, schemas.DIVISION_KEY)
    train = g.where(F.col("game_season_nb") < F.col("last")).drop("last")
    test = g.where(F.col("game_season_nb") == F.col("last")).drop("last")
    forecast = ML.forecast_bonus_play(train, b, t, a)
    assert forecast.where((F.col("p_play") < 0) | (F.col("p_play") > 1)).count() == 0
    actual = ML._bonus_examples(test.unionByName(train), b, t, a).join(
        test.select(F.explode(F.array("h_teamid", "v_teamid")).alias("team_id"),
                    "game_season_nb").distinct(), ["team_id", "game_season_nb"])
    joined = forecast.join(actual.select("team_id", "bonus", "label"), ["team_id", "bonus"])
    rate = ML._bonus_examples(train, b, t, a).agg(F.avg("label")).first()[0]
    scores = joined.agg(F.avg((F.col("p_play") - F.col("label")) ** 2).alias("model"),
                        F.avg((F.lit(rate) - F.col("label")) ** 2).alias("constant")).first()
    assert scores.model <= scores.constant


def _joins_by_broadcast(df, key):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "BroadcastHashJoin" in line and key in line]


def test_card_forecast_broadcasts_no_team_or_match(spark, sf):
    from touchline.operators import learn as ML

    examples = ML._bonus_examples(S.games_history(spark, sf), S.bonus_history(spark, sf),
                                  S.teams(spark, sf), S.allowances(spark, sf))
    assert _joins_by_broadcast(examples, "nb_players")  # the grid of league sizes
    assert not _joins_by_broadcast(examples, "team_id") + _joins_by_broadcast(examples, "match_id")


def test_outcome_forecast_broadcasts_no_match(spark, sf):
    from touchline.operators import learn as ML

    matches, weeks = ML._team_weeks(S.games_history(spark, sf), S.bonus_history(spark, sf))
    for rows in (weeks, ML.match_features(matches, weeks), ML.coming_fixtures(matches, weeks)):
        assert not _joins_by_broadcast(rows, "")


def test_top_scorers_against_pandas_rank(spark, sf):
    got = sorted(tuple(r) for r in pages.top_scorers(spark, sf).collect())
    from touchline.plans.pages import _latest_scorer_rows
    rows = _latest_scorer_rows(S.match_pages(spark, sf)).toPandas()
    g = rows.groupby(["league_id", "season_nb", "team_id", "name"], dropna=False).real_goals.sum()
    g = g.reset_index().rename(columns={"real_goals": "goals"})
    g["rank"] = g.groupby(["league_id", "season_nb"]).goals.rank(method="min", ascending=False)
    want = sorted((r.league_id, r.season_nb, r.team_id, r.name, r.goals, int(r.rank))
                  for r in g[g["rank"] <= 10].itertuples())
    assert got == want


def test_scorer_streaks_against_python(spark, sf):
    from touchline.plans.pages import _latest_scorer_rows
    got = {(r.team_id, r.name): (r.longest_streak, r.streak_from_week, r.runs)
           for r in pages.scorer_streaks(spark, sf).collect()}
    rows = _latest_scorer_rows(S.match_pages(spark, sf)).toPandas()
    rows = rows[rows.name.notna() & (rows.real_goals > 0)]
    want = {}
    for key, g in rows.groupby(["team_id", "name"]):
        weeks = sorted(set(g.game_season_nb))
        runs, start, best = [], weeks[0], None
        for a, b in zip(weeks, weeks[1:] + [None]):
            if b != a + 1:
                runs.append((a - start + 1, start))
                start = b
        length = max(r[0] for r in runs)
        first = min(r[1] for r in runs if r[0] == length)
        want[key] = (length, first, len(runs))
    assert got == want


def test_card_spend_pace_is_cumulative_and_ends_at_total(spark, sf):
    out = report.card_spend_pace(spark, sf).toPandas()
    rep = report.remaining_bonus_from_history(spark, sf).toPandas()
    for n, g in out.groupby("nb_players"):
        g = g.sort_values("week")
        assert list(g.week) == list(range(1, 2 * (n - 1) + 1))
        assert (g.played_to_date.diff().dropna() >= 0).all()
        sized = rep[rep.nb_players == n]
        assert g.stock.iloc[0] == sized.allowance.sum()


def test_approx_distinct_scorers_within_five_percent(spark, sf):
    from touchline.operators import pages as P

    est = {(r.league_id, r.season_nb): r.est_scorers
           for r in pages.approx_distinct_scorers(spark, sf).collect()}
    valid = P.valid_pages_with_keys(S.match_pages(spark, sf))
    rows = valid.select("league_id", "season_nb", "h_teamid", "v_teamid",
                        F.inline("page.scorers")).where(F.col("name").isNotNull())
    team = F.when(F.col("side") == "h", F.col("h_teamid")).otherwise(F.col("v_teamid"))
    exact = rows.groupBy("league_id", "season_nb").agg(
        F.count_distinct(team, F.col("name")).alias("n")).collect()
    assert len(exact) == len(est)
    for r in exact:
        assert abs(est[(r.league_id, r.season_nb)] - r.n) <= 0.05 * r.n


def test_bonus_stock_alerts_against_pandas(spark, sf):
    got = sorted(tuple(r) for r in report.bonus_stock_alerts(spark, sf).collect())
    rep = report.remaining_bonus_from_history(spark, sf).toPandas()
    g = S.games_history(spark, sf).toPandas()
    last = pd.concat([g[["h_teamid", "game_season_nb"]].rename(columns={"h_teamid": "team_id"}),
                      g[["v_teamid", "game_season_nb"]].rename(columns={"v_teamid": "team_id"})]
                     ).groupby("team_id").game_season_nb.max()
    want = []
    for r in rep[rep.remaining == 1].itertuples():
        if r.team_id not in last.index:
            continue
        season = 2 * (r.nb_players - 1)
        left = season - last[r.team_id]
        if 3 * left > season:
            want.append((r.team_id, r.nb_players, r.bonus, 1, int(last[r.team_id]), int(left)))
    assert got == sorted(want)
