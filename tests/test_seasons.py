"""Season jobs: made-up seasons worked out by hand, and plain Python over the tables."""

import datetime as dt
import os
from collections import defaultdict

import pytest
from pagekit import match_page, page_row, pages_df

from touchline import schemas
from touchline.operators import seasons as N
from touchline.operators.bonuses import allowances_from_mapping
from touchline.plans import ingest
from touchline.plans import models
from touchline.plans import pages as page_jobs
from touchline.plans import seasons as jobs
from touchline.sources import store

MATCHES = ("league_id string, season_nb long, division long, game_season_nb long, h_teamid string, "
           "v_teamid string, h_total_goals long, v_total_goals long")


def season(spark, *rows):
    return spark.createDataFrame([("L", 1, 1, *r) for r in rows], MATCHES)


def test_luck_by_hand(spark):
    """Week 1: goals 2, 1, 1, 0. Week 2 has one match, so nobody is lucky."""
    out = N.season_luck(season(spark, (1, "Red", "Blue", 2, 1), (1, "Gold", "Grey", 1, 0),
                               (2, "Blue", "Red", 3, 0)))
    got = {r.team_id: (r.matches, r.points, r.fair_points, r.luck, r.luck_rank)
           for r in out.collect()}
    assert got == {"Gold": (1, 3, 1.333333, 1.666667, 1), "Red": (2, 3, 3.0, 0.0, 2),
                   "Grey": (1, 0, 0.0, 0.0, 2), "Blue": (2, 3, 4.333333, -1.333333, 4)}


def test_title_by_hand(spark):
    """Nobody has scored, so the last fixtures end 0 - 0 and the tie is shared."""
    out = N.title_odds(season(spark, (1, "Red", "Blue", 0, 0)))
    assert sorted(tuple(r)[3:] for r in out.collect()) == [
        ("Blue", 1, 1, 2.0, 0.5), ("Red", 1, 1, 2.0, 0.5)]
    done = N.title_odds(season(spark, (1, "Red", "Blue", 2, 0), (2, "Blue", "Red", 1, 0)))
    assert sorted(tuple(r)[3:] for r in done.collect()) == [
        ("Blue", 3, 0, 3.0, 0.0), ("Red", 3, 0, 3.0, 1.0)]


def test_title_odds_of_one_last_fixture(spark):
    """Red won at Blue's and hosts Blue last; the exact odds are summed over all scores."""
    from math import exp, factorial

    out = {r.team_id: r for r in N.title_odds(
        season(spark, (1, "Blue", "Red", 1, 2))).collect()}
    usual = 1.5
    red = (2 + usual) / 2 * (2 + usual) / 2 / usual
    blue = (1 + usual) / 2 * (1 + usual) / 2 / usual
    chance = {(a, b): exp(-red - blue) * red ** a / factorial(a) * blue ** b / factorial(b)
              for a in range(40) for b in range(40)}
    points = 3 + sum(p * (3 if a > b else a == b) for (a, b), p in chance.items())
    # winning by two goals puts Blue ahead; winning by one leaves both level on everything
    ahead = sum(p for (a, b), p in chance.items() if b - a > 1)
    level = sum(p for (a, b), p in chance.items() if b - a == 1)
    assert out["Red"].expected_points == pytest.approx(points, abs=1e-9)
    assert out["Blue"].title_odds == pytest.approx(ahead + level / 2, abs=0.02)
    assert out["Red"].title_odds + out["Blue"].title_odds == pytest.approx(1)


def test_cards_for_coming_fixtures(spark):
    """Red's cards of week 1 come from its page; those of week 2 are unknown."""
    page = match_page("Red", "Blue", "0 - 0", h_cards=["Uber Eats", "Miroir", "Miroir"],
                      v_cards=["La valise à Nanard"])
    pages = pages_df(spark, [page_row(1, page, 1, league="L")])
    games = spark.createDataFrame([{
        **{f.name: 0 for f in schemas.GAMES_HISTORY}, "match_id": "m", "league_id": "L",
        "season_nb": 1, "division": 1, "game_season_nb": 2, "h_teamid": "L_1_Red",
        "v_teamid": "L_1_Gold"}], schemas.GAMES_HISTORY)
    leagues = spark.createDataFrame([("L", "x", 1, 1, 6, None), ("M", "x", 1, 1, 6, None)],
                                    schemas.LEAGUES)
    out = N.scout_coming_fixtures(
        N.known_cards(pages, games, spark.createDataFrame([], schemas.BONUS_HISTORY)), leagues,
        allowances_from_mapping(spark, {6: {"valise": 1, "ubereats": 2, "miroir": 1}}))
    got = {(r.h_teamid[4:], r.v_teamid[4:]): (r.h_cards, r.h_unknown, r.v_cards, r.v_unknown)
           for r in out.collect()}
    red, blue = (["ubereats", "valise"], 1), (["miroir", "ubereats", "ubereats"], 0)
    gold = (["miroir", "ubereats", "ubereats", "valise"], 1)
    assert got == {("Blue", "Red"): blue + red, ("Gold", "Red"): gold + red,
                   ("Blue", "Gold"): blue + gold, ("Gold", "Blue"): gold + blue}


def results_page(label, *links):
    items = "".join(f'<div class="sc-bcXHqe sc-gswNZR kondVZ cjNVfZ"><a href="{x}">m</a></div>'
                    for x in links)
    return f'<html><p class="sc-dkrFOg iKscri">{label}</p>{items}</html>'


def test_pages_get_their_week_back(spark, scratch):
    good = match_page("Red", "Blue", "1 - 0", h_scorers=[("Ann", 1)])
    rows = [page_row(1, good, None, url="one"), page_row(2, good, None, url="one"),
            page_row(3, good, None, url="two"), page_row(4, good, None, url="none"),
            page_row(5, "<p>cut off", None, url="one"), page_row(6, good, 3, url="one")]
    links = [(1, results_page("Résultat J.4 /14", "one", "two")),
             (2, results_page("Résultat J.4 /14", "one")),
             (3, results_page("Résultat J.5 /14", "two")), (4, results_page("no week", "none"))]
    pages_df(spark, rows).write.parquet(os.path.join(scratch, "match_pages.parquet"))
    at = dt.datetime(2024, 1, 1)
    spark.createDataFrame([(i, "r", "LG", 1, 1, at, html) for i, html in links],
                          schemas.RESULTS_PAGES).write.parquet(
        os.path.join(scratch, "results_pages.parquet"))
    stored = os.path.join(scratch, "store")
    ingest.ingest_match_pages(spark, scratch, stored)  # rejects the pages without a week
    for _ in range(2):
        out = ingest.recover_pages_without_week(spark, scratch, stored)
        ok = ("recovered", 4, "LG_1_1_Red_Blue", "LG_1_Red", "LG_1_Blue", 1, 0)
        empty = (None,) * 5
        assert {r.page_id: tuple(r)[2:] for r in out.collect()} == {
            1: ok, 2: ok, 3: ("conflict", None) + empty, 4: ("no_link", None) + empty,
            5: ("no_panel", 4) + empty}
        for table in (store.read_games, store.read_bonus):
            assert sorted((r.page_id, r.game_season_nb) for r in table(spark, stored).collect()) == [
                (1, 4), (2, 4), (6, 3)]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def matches(spark, tables):
    return ingest.upsert_games_by_match_key(spark, tables).collect()


def test_luck_over_the_tables(spark, tables, matches):
    weeks, want = defaultdict(list), defaultdict(lambda: [0, 0, 0.0])
    for m in matches:
        for team, own, other in ((m.h_teamid, m.h_total_goals, m.v_total_goals),
                                 (m.v_teamid, m.v_total_goals, m.h_total_goals)):
            weeks[m[:4]].append((team, own, 3 * (own > other) + (own == other)))
    for week, sides in weeks.items():
        for i, (team, own, points) in enumerate(sides):
            rest = [g for j, (_, g, _) in enumerate(sides) if j != i]
            row = want[(*week[:3], team)]
            row[0] += 1
            row[1] += points
            row[2] += sum(3 * (own > g) + (own == g) for g in rest) / len(rest)
    got = {tuple(r)[:4]: tuple(r)[4:7] for r in jobs.season_luck(spark, tables).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], abs=1e-6) for k in want)


def test_managers_over_the_tables(spark, tables, matches):
    franchise = {r.team_id: r.franchise for r in models.franchise_links(spark, tables).collect()}
    names, want = defaultdict(set), defaultdict(lambda: [set(), 0, 0, 0, 0, 0, 0])
    for r in page_jobs.team_directory(spark, tables).collect():
        names[franchise[r.team_id]].update(r.managers)
    for m in matches:
        for team, own, other in ((m.h_teamid, m.h_total_goals, m.v_total_goals),
                                 (m.v_teamid, m.v_total_goals, m.h_total_goals)):
            if team in franchise:
                row = want[franchise[team]]
                row[0].add((m.league_id, m.season_nb))
                for i, x in enumerate((1, own > other, own == other, own < other, own, other), 1):
                    row[i] += x
    got = {r.franchise: tuple(r)[1:] for r in jobs.manager_records(spark, tables).collect()}
    teams = list(franchise.values())
    assert got == {f: (sorted(names[f]), teams.count(f), len(r[0]), *r[1:],
                       (3 * r[2] + r[3]) / r[1]) for f, r in want.items()}


def test_title_odds_over_the_tables(spark, tables, matches):
    out = jobs.title_odds(spark, tables).toPandas()
    assert out.groupby(schemas.DIVISION_KEY).title_odds.sum().to_numpy() == pytest.approx(1)
    hosts = defaultdict(set)
    for m in matches:
        hosts[m[:3]].add((m.h_teamid, m.v_teamid))
    for r in out.itertuples():
        played = hosts[(r.league_id, r.season_nb, r.division)]
        others = {t for pair in played for t in pair} - {r.team_id}
        assert r.to_play == sum(((r.team_id, o) not in played) + ((o, r.team_id) not in played)
                                for o in others)
        assert r.points <= r.expected_points <= r.points + 3 * r.to_play
