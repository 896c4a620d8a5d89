"""Mistyped team names against a comparison with every team."""

import os
import re
import unicodedata

import pytest

from touchline.operators.names import match_names_to_teams
from touchline.plans import history
from touchline.sources import tables as S


def plain(name):
    return re.sub(r"[\s_]+", "_", unicodedata.normalize("NFC", name).lower()).strip("_")


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def answers(requests, team_ids, most):
    ids = sorted({t.replace(" ", "_") for t in team_ids})
    out = []
    for request_id, league, season, name in requests:
        start, best = f"{league}_{season}_", {}
        if name is not None and plain(name):
            for t in ids:
                if t.startswith(start) and (d := edits(plain(name), plain(t[len(start):]))) <= most:
                    best.setdefault(d, []).append(t)
        near = min(best, default=None)
        found = best.get(near, [])
        out.append((request_id, ["unknown", "found", "ambiguous"][min(len(found), 2)], near, found))
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_comparison_with_every_team(spark, data_dir, folder):
    folder = os.path.join(data_dir, folder)
    requests = [tuple(r) for r in S.read_table(spark, folder, "team_requests").select(
        "request_id", "league_id", "season_nb", "team_name").collect()]
    teams = [r.team_id for r in S.teams(spark, folder).collect()]
    got = sorted((r.request_id, r.status, r.distance, r.team_ids)
                 for r in history.match_names_to_teams(spark, folder).collect())
    assert got == answers(requests, teams, 2)
    assert {r[1] for r in got} >= {"found", "unknown"}


@pytest.mark.parametrize("most", [0, 1, 3])
def test_short_names_ties_and_odd_spellings(spark, most):
    teams = ["L_1_ab", "L_1_ac", "L 1 Été FC", "L_1_Été_FC", "L_2_ab", "L_1_x", "L_1_", "L_1_a_b_c",
             "M_1_ab", "no id", "L_1_Real Madrid", "L_1_Real_Madrid"]
    names = ["AB", "ad", "b", "", None, "_", "é", "ÉTÉ  fc", "ete fc", "real  madird", "ReaMadrid", "abc",
             "zzzzzzzzzz"]
    requests = [(i, "L", 1, n) for i, n in enumerate(names)] + [(50, "L", 3, "ab"), (51, "L", 2, "ba")]
    got = match_names_to_teams(
        spark.createDataFrame(requests, "request_id long, league_id string, season_nb long, team_name string"),
        spark.createDataFrame([(t,) for t in teams], "team_id string"), most).collect()
    assert sorted(tuple(r) for r in got) == answers(requests, teams, most)
