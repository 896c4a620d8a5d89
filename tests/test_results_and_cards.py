"""Result versions, card usage and survival, lost weeks and reach against plain Python."""

import os
from collections import defaultdict
from datetime import datetime
from itertools import combinations

import pytest

from touchline import schemas
from touchline.functions.ratings import settle_weeks
from touchline.operators import pages as P
from touchline.operators import seasons as N
from touchline.operators import versions as V
from touchline.plans import pages, seasons
from touchline.sources import store
from touchline.sources import tables as S


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def _stated(spark, folder, table):
    """(match key, fetched_at, page_id, goals, counters) of every ingestible page of a table."""
    rows = P.valid_pages_with_keys(S.read_table(spark, folder, table), P.FULL_CONTEXT)
    return [(tuple(r[:6]), r.fetched_at, r.page_id, (r.h, r.v), tuple(r[10:])) for r in rows.select(
        *schemas.MATCH_KEY, "fetched_at", "page_id", P.goals_of("h").alias("h"),
        P.goals_of("v").alias("v"), *P.bonus_counter_columns()).collect()]


def test_result_versions(spark, folder):
    fetches = defaultdict(list)
    for source, table in enumerate(("match_pages", "corrected_pages")):
        for key, at, page, goals, cards in _stated(spark, folder, table):
            fetches[key].append((at, source, page, goals, cards))
    want, names = [], schemas.STORED_COUNTERS
    for key, rows in fetches.items():
        rows.sort()
        opened = [r for i, r in enumerate(rows) if i == 0 or r[3:] != rows[i - 1][3:]]
        for i, (at, _, _, goals, cards) in enumerate(opened):
            sides = [sorted(n for n, c in zip(names, part) for _ in range(c))
                     for part in (cards[:10], cards[10:])]
            until = opened[i + 1][0] if i + 1 < len(opened) else None
            want.append((*key, i + 1, at, until, *goals, *sides))
    found = pages.result_versions(spark, folder)
    got = found.collect()
    assert sorted(map(repr, (tuple(r) for r in got))) == sorted(map(repr, want))
    assert any(r.version > 1 for r in got)


def test_results_at_a_time(spark):
    key = ("L", 1, 1, 1, "a", "b")
    day = lambda d: datetime(2024, 1, d)
    schema = ("league_id string, season_nb long, division long, game_season_nb long, "
              "h_teamid string, v_teamid string, ")
    versions = spark.createDataFrame(
        [(*key, 1, day(2), day(4)), (*key, 2, day(4), day(4)), (*key, 3, day(4), None)],
        schema + "version int, valid_from timestamp, valid_to timestamp")
    asked = spark.createDataFrame([(*key, day(d)) for d in range(1, 6)], schema + "asked_at timestamp")
    got = {r.asked_at.day: r.version for r in V.results_at(versions, asked).collect()}
    assert got == {1: None, 2: 1, 3: 1, 4: 3, 5: 3}


def test_card_usage_all_levels(spark, folder):
    latest = {}
    for key, at, page, _, cards in _stated(spark, folder, "match_pages"):
        latest[key] = max(latest.get(key, (at, page, cards)), (at, page, cards))
    cells = defaultdict(lambda: [0, 0, set()])
    for key, (_, _, cards) in latest.items():
        for i, name in enumerate(schemas.STORED_COUNTERS):
            h, v = cards[i], cards[10 + i]
            if h + v:
                for level in (c for n in range(5) for c in combinations(range(4), n)):
                    cell = cells[(*[key[k] if k in level else None for k in range(4)], name)]
                    cell[0] += h + v
                    cell[1] += 1
                    cell[2] |= {t for t, n in ((key[4], h), (key[5], v)) if n}
    want = {k: (cards, matches, len(teams)) for k, (cards, matches, teams) in cells.items()}
    got = pages.card_usage_all_levels(spark, folder).collect()
    assert {tuple(r[:5]): tuple(r[5:]) for r in got} == want and len(got) == len(want)


def test_card_survival(spark, folder):
    cards = N.known_cards(*(f(spark, folder) for f in (S.match_pages, S.games_history, S.bonus_history)))
    sizes = {tuple(r[:3]): r.nb_players for r in N.division_sizes(S.leagues(spark, folder)).collect()}
    seen = defaultdict(dict)  # team of a division -> week -> cards played, None if unknown
    for r in cards.collect():
        for side in ("h", "v"):
            weeks = seen[(r.league_id, r.season_nb, r.division), r[f"{side}_teamid"]]
            played = {b for b in schemas.QUERIED_BONUSES if r[f"{side}_{b}"]}
            before = weeks.get(r.game_season_nb, set())
            weeks[r.game_season_nb] = None if r.unknown or before is None else before | played
    teams = defaultdict(list)
    for (division, _), weeks in seen.items():
        followed = []
        while weeks.get(len(followed) + 1) is not None:
            followed.append(weeks[len(followed) + 1])
        if followed and division in sizes:
            teams[sizes[division]].append(followed)
    want = {}
    for size, bonus in {(r.nb_players, r.bonus) for r in S.allowances(spark, folder).collect()}:
        held = 1.0
        for week in range(1, max(map(len, teams[size]), default=0) + 1):
            risk = [t for t in teams[size] if len(t) >= week and not any(bonus in w for w in t[:week - 1])]
            first = sum(bonus in t[week - 1] for t in risk)
            held *= 1 - first / len(risk) if risk else 1
            want[size, bonus, week] = (len(risk), first, pytest.approx(held))
    got = seasons.card_survival(spark, folder).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == want and len(got) == len(want)


def test_weeks_from_fixtures(spark, folder):
    got = seasons.weeks_from_fixtures(spark, folder).collect()
    lost = P.with_keys(P.with_validation(P.page_rows(
        S.match_pages(spark, folder).where("game_season_nb is null"), P.FULL_CONTEXT), False)
        .where("reason is null")).collect()
    assert sorted(r.page_id for r in got) == sorted(r.page_id for r in lost)
    matches = N.known_matches(S.match_pages(spark, folder), S.games_history(spark, folder)).collect()
    for r in got:
        near = [m for m in matches if m[:3] == (r.league_id, r.season_nb, r.division)]
        same = {m.game_season_nb for m in near if (m.h_teamid, m.v_teamid) == (r.h_teamid, r.v_teamid)}
        free = {m.game_season_nb for m in near} - {
            m.game_season_nb for m in near if {m.h_teamid, m.v_teamid} & {r.h_teamid, r.v_teamid}}
        assert r.weeks == sorted(same) if same else set(r.weeks) <= free
        assert r.matchweek == (r.weeks[0] if len(r.weeks) == 1 else None)


def test_fixtures_settle_each_other():
    import pandas as pd
    rows = [("a", "b", True, [3]), ("a", "c", True, [3, 4]), ("c", "d", True, [4, 5]), ("e", "f", True, [3, 4]),
            ("b", "a", False, [4, 5]), ("g", "h", True, [6]), ("h", "g", True, [6])]
    got = settle_weeks(pd.DataFrame(rows, columns=["h_teamid", "v_teamid", "open", "weeks"]))
    # the last two claim one week from each other, so neither keeps it
    assert got["weeks"].tolist() == [[3], [4], [5], [3, 4], [4, 5], [], []]


def test_reach_by_period(spark, folder, scratch):
    rows = P.ingestible(P.page_rows(S.match_pages(spark, folder), P.FULL_CONTEXT)).select(
        "fetched_at", "page.managers", "page.scorers").collect()
    months = defaultdict(lambda: [0, set(), set()])
    for r in rows:
        month = months[r.fetched_at.date().replace(day=1)]
        month[0] += 1
        month[1] |= {r.managers[0], r.managers[3]}
        month[2] |= {s["name"] for s in r.scorers if s["name"] is not None}
    got = {tuple(r[:2]): tuple(r[2:]) for r in pages.reach_by_period(spark, folder, scratch).collect()}
    assert set(got) == {(a, b) for a in months for b in months if a <= b}
    for (a, b), (n, managers, scorers) in got.items():
        inside = [m for day, m in months.items() if a <= day <= b]
        assert n == sum(m[0] for m in inside)
        for estimate, k in ((managers, 1), (scorers, 2)):
            exact = len(set().union(*(m[k] for m in inside)))
            assert abs(estimate - exact) <= max(2, 0.05 * exact)
    # a second run reads no page again and answers the same from the stored summaries
    before = len(store.list_dirs(spark, os.path.join(scratch, "commits")))
    again = {tuple(r[:2]): tuple(r[2:]) for r in pages.reach_by_period(spark, folder, scratch).collect()}
    assert again == got and before == 1
