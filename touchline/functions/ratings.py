"""Per-division rating kernels run inside ``applyInPandas``.

A division holds at most a few dozen matches (a double round robin of at most
ten teams), so each group is small and bounded by the game's rules; the
sequential, week-by-week Elo update and the small least-squares solve run on
one task per division. Only pandas and numpy are imported, so Spark can ship
these functions to workers by value.
"""

from __future__ import annotations

import sys
import zlib

import numpy as np
import pandas as pd

try:  # ship this module's code with the task instead of requiring it on workers
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except Exception:  # pyspark absent
    pass

KEY = ["league_id", "season_nb", "division"]
OUT_COLUMNS = KEY + ["team_id", "rating", "matches"]


def _empty():
    return pd.DataFrame({c: [] for c in OUT_COLUMNS})


ELO_START = 1500.0
ELO_K = 20.0


def elo_division(matches: pd.DataFrame) -> pd.DataFrame:
    """Elo ratings after every week; a week's matches all use the ratings before it."""
    start, k = ELO_START, ELO_K
    if matches.empty:
        return _empty()
    ratings: dict = {}
    played: dict = {}
    for team in pd.concat([matches["h_teamid"], matches["v_teamid"]]):
        ratings.setdefault(team, start)
        played[team] = played.get(team, 0) + 1
    for _, week in matches.sort_values("game_season_nb").groupby("game_season_nb", sort=True):
        before = dict(ratings)
        for h, v, hg, vg in zip(week["h_teamid"], week["v_teamid"], week["h_total_goals"],
                                week["v_total_goals"]):
            expected = 1.0 / (1.0 + 10.0 ** ((before[v] - before[h]) / 400.0))
            score = 1.0 if hg > vg else (0.5 if hg == vg else 0.0)
            delta = k * (score - expected)
            ratings[h] += delta
            ratings[v] -= delta
    first = matches.iloc[0]
    teams = sorted(ratings)
    return pd.DataFrame({
        "league_id": first["league_id"], "season_nb": first["season_nb"],
        "division": first["division"], "team_id": teams,
        "rating": [float(ratings[t]) for t in teams],
        "matches": [int(played[t]) for t in teams]})


def massey_division(matches: pd.DataFrame) -> pd.DataFrame:
    """Least-squares ratings explaining goal differences.

    The minimum-norm solution is orthogonal to the constant vector of every
    connected group of teams, so ratings sum to 0 within each group.
    """
    if matches.empty:
        return _empty()
    teams = sorted(set(matches["h_teamid"]) | set(matches["v_teamid"]))
    index = {t: i for i, t in enumerate(teams)}
    a = np.zeros((len(matches), len(teams)))
    rows = np.arange(len(matches))
    a[rows, [index[t] for t in matches["h_teamid"]]] += 1.0
    a[rows, [index[t] for t in matches["v_teamid"]]] -= 1.0
    d = (matches["h_total_goals"].to_numpy(dtype=float)
         - matches["v_total_goals"].to_numpy(dtype=float))
    r, *_ = np.linalg.lstsq(a, d, rcond=None)
    counts = pd.concat([matches["h_teamid"], matches["v_teamid"]]).value_counts()
    first = matches.iloc[0]
    return pd.DataFrame({
        "league_id": first["league_id"], "season_nb": first["season_nb"],
        "division": first["division"], "team_id": teams,
        "rating": [float(x) for x in r], "matches": [int(counts[t]) for t in teams]})


SIMULATED_SEASONS = 10_000  # the standard error of a chance is then at most 0.005


def poisson_chances(mean: float, upto: int) -> np.ndarray:
    """Chances of 0, 1, ... ``upto`` goals."""
    if mean <= 0:
        return np.eye(1, upto + 1)[0]
    goals = np.arange(upto + 1)
    log_factorial = np.concatenate([[0.0], np.cumsum(np.log(goals[1:]))])
    return np.exp(goals * np.log(mean) - mean - log_factorial)


def title_odds_division(matches: pd.DataFrame) -> pd.DataFrame:
    """Expected final points and title chance of every team, from the matches so far.

    Both sides of a fixture score independent Poisson counts, whose means follow from the
    goals that the teams scored and conceded. Points are exact expectations. The title needs
    the whole table at once, so it is counted over simulated seasons; their random numbers
    depend on the division alone, so a rerun gives the same odds.
    """
    teams = sorted(set(matches["h_teamid"]) | set(matches["v_teamid"]))
    n, at = len(teams), {t: i for i, t in enumerate(teams)}
    h, v = (matches[c].map(at).to_numpy() for c in ("h_teamid", "v_teamid"))
    hg, vg = (matches[c].to_numpy(dtype=float) for c in ("h_total_goals", "v_total_goals"))

    def per_team(home, away):
        return np.bincount(h, home, n) + np.bincount(v, away, n)

    scored, conceded = per_team(hg, vg), per_team(vg, hg)
    played = per_team(np.ones(len(h)), np.ones(len(v)))
    points = per_team(3 * (hg > vg) + (hg == vg), 3 * (vg > hg) + (hg == vg))
    usual = (hg.sum() + vg.sum()) / (2 * len(matches))
    attack, defence = (scored + usual) / (played + 1), (conceded + usual) / (played + 1)
    means = np.maximum(np.outer(attack, defence) / usual, 0) if usual > 0 else np.zeros((n, n))

    expected, to_play = points.copy(), np.zeros(n, dtype=int)
    table = {c: np.repeat(x[:, None], SIMULATED_SEASONS, axis=1) for c, x in
             (("points", points), ("difference", scored - conceded), ("scored", scored))}
    first = matches.iloc[0]
    rng = np.random.default_rng(zlib.crc32("/".join(str(first[c]) for c in KEY).encode()))
    past = set(zip(h, v))
    for a, b in ((a, b) for a in range(n) for b in range(n) if a != b and (a, b) not in past):
        high = max(means[a, b], means[b, a])
        upto = int(high + 12 * high ** 0.5 + 30)
        pa, pb = poisson_chances(means[a, b], upto), poisson_chances(means[b, a], upto)
        draw, a_wins = pa @ pb, pa[1:] @ np.cumsum(pb)[:-1]
        expected[a] += 3 * a_wins + draw
        expected[b] += 3 * (1 - a_wins - draw) + draw
        ag = rng.poisson(means[a, b], SIMULATED_SEASONS)
        bg = rng.poisson(means[b, a], SIMULATED_SEASONS)
        for team, own, other in ((a, ag, bg), (b, bg, ag)):
            to_play[team] += 1
            table["points"][team] += 3 * (own > other) + (own == other)
            table["difference"][team] += own - other
            table["scored"][team] += own
    leads = np.ones((n, SIMULATED_SEASONS), dtype=bool)
    for column in table.values():
        among = np.where(leads, column, -np.inf)
        leads &= among == among.max(axis=0)
    return pd.DataFrame({
        **{c: first[c] for c in KEY}, "team_id": teams, "points": points.astype(int),
        "to_play": to_play, "expected_points": expected,
        "title_odds": (leads / leads.sum(axis=0)).mean(axis=1)})


def settle_weeks(fixtures: pd.DataFrame) -> pd.DataFrame:
    """One division's lost fixtures, each with the weeks left to it (``weeks``).

    In each round every open fixture with one week takes that week from all other open
    fixtures that share a team with it.
    """
    weeks = [set(map(int, w)) for w in fixtures["weeks"]]
    teams = [{h, v} for h, v in zip(fixtures["h_teamid"], fixtures["v_teamid"], strict=True)]
    still = [i for i, is_open in enumerate(fixtures["open"]) if is_open]
    changed = True
    while changed:
        single = [(i, next(iter(weeks[i]))) for i in still if len(weeks[i]) == 1]
        taken = [(j, week) for i, week in single for j in still
                 if i != j and week in weeks[j] and teams[i] & teams[j]]
        for j, week in taken:
            weeks[j].discard(week)
        changed = bool(taken)
    return fixtures.assign(weeks=[sorted(w) for w in weeks])
