"""Plan shape (pushdown, pruning, one parse) and algebraic properties of the report."""

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from touchline import schemas
from touchline.operators import bonuses as B
from touchline.operators import history as H
from touchline.plans import report
from touchline.plans.report import report_from_pages
from touchline.sources import tables as S


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_team_filter_reaches_the_scan(spark, data_dir):
    df = report.remaining_bonus_for_team(spark, os.path.join(data_dir, "sf0.01"))
    plan = _plan(df)
    assert "PushedFilters: [Or(EqualTo(h_teamid," in plan


def test_history_report_has_no_python_step(spark, data_dir):
    df = report.remaining_bonus_from_history(spark, os.path.join(data_dir, "sf0.01"))
    plan = _plan(df)
    assert "Python" not in plan and "ArrowEval" not in plan


def test_flagship_parses_each_page_once_and_prunes_columns(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rep, _ = report_from_pages(S.match_pages(spark, folder), S.teams(spark, folder),
                               S.allowances(spark, folder))
    plan = _plan(rep)
    assert plan.count("MapInArrow") == 1
    scan = [line for line in plan.splitlines() if "match_pages" in line and "ReadSchema" in line]
    assert scan and "url" not in scan[0] and "fetched_at" not in scan[0]


def test_history_scan_reads_only_needed_columns(spark, data_dir):
    df = report.bonuses_played(spark, os.path.join(data_dir, "sf0.01"))
    plan = _plan(df)
    games_scan = [line for line in plan.splitlines() if "games_history" in line][0]
    assert "h_total_goals" not in games_scan and "league_id" not in games_scan


counters = st.integers(min_value=0, max_value=2)
game_rows = st.lists(st.tuples(st.sampled_from(["m1", "m2", "m3"]),
                               st.sampled_from(["A", "B", "C"]), st.sampled_from(["A", "B", "D"]),
                               st.integers(min_value=1, max_value=3)), min_size=0, max_size=8)
bonus_rows = st.lists(st.tuples(st.sampled_from(["m1", "m2", "m4"]),
                                st.lists(counters, min_size=20, max_size=20)),
                      min_size=0, max_size=6)


def _frames(spark, games, bonus):
    g = spark.createDataFrame(
        [(m, "L", 1, 1, h, v, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, w) for m, h, v, w in games],
        schemas.GAMES_HISTORY)
    b = spark.createDataFrame([(m, *c) for m, c in bonus], schemas.BONUS_HISTORY)
    return g, b


def _swap(df):
    cols = {c: (("v_" + c[2:]) if c.startswith("h_") else ("h_" + c[2:])) for c in df.columns
            if c.startswith(("h_", "v_"))}
    return df.select(*[F.col(c).alias(cols.get(c, c)) for c in df.columns])


def _pairs_brute_force(games, bonus):
    out = {}
    for m, h, v, _ in games:
        for mb, c in bonus:
            if mb != m:
                continue
            for i, b in enumerate(schemas.QUERIED_BONUSES):
                out[(h, b)] = out.get((h, b), 0) + c[i]
                out[(v, b)] = out.get((v, b), 0) + c[10 + i]
    return {k: v for k, v in out.items()}


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(game_rows, bonus_rows)
def test_played_equals_pairwise_join_and_is_side_symmetric(spark, games, bonus):
    g, b = _frames(spark, games, bonus)
    got = {(r.team_id, r.bonus): r.played for r in H.bonuses_played(g, b).collect()}
    want = _pairs_brute_force(games, bonus)
    assert {k: v for k, v in got.items() if v} == {k: v for k, v in want.items() if v}
    swapped = {(r.team_id, r.bonus): r.played
               for r in H.bonuses_played(_swap(g), _swap(b)).collect()}
    assert swapped == got
    spread = {(r.team_id, r.bonus): r.played
              for r in H.bonuses_played(g.repartition(3), b.repartition(2)).collect()}
    assert spread == got


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(game_rows, bonus_rows, st.lists(st.sampled_from([4, 6, 8, 10]), min_size=4, max_size=4))
def test_remaining_plus_played_is_stock(spark, games, bonus, sizes):
    g, b = _frames(spark, games, bonus)
    teams = spark.createDataFrame(list(zip(["L_1_A", "A", "B", "C"], sizes)), schemas.TEAMS)
    rep = H.remaining_bonus_from_history(g, b, teams, B.allowances_from_mapping(spark)).collect()
    assert len(rep) == 8 * 4
    for r in rep:
        assert r.remaining + r.played == r.allowance


def test_single_team_report_equals_the_all_team_report(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    one = report.remaining_bonus_for_team(spark, folder).collect()
    team = one[0].team_id
    allr = report.remaining_bonus_from_history(spark, folder).where(F.col("team_id") == team)
    sizes = {r.nb_players for r in allr.collect()}
    assert len(sizes) == 1
    assert sorted(tuple(r) for r in one) == sorted(
        tuple(r) for r in allr.drop("nb_players").collect())
