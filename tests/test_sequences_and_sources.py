"""Card sequences, reconciled sources, capture sessions and page folders against plain Python."""

import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations, product

import pandas as pd
import pytest
from pagekit import page_row, pages_df

from touchline import schemas
from touchline.functions import running
from touchline.operators import pages as P
from touchline.operators import reconcile as C
from touchline.operators import seasons as N
from touchline.operators import sequences as Q
from touchline.plans import seasons
from touchline.sources import store
from touchline.sources import tables as S
from touchline.sources.folders import page_folder

CARDS = sorted(schemas.STORED_COUNTERS)


def _sequences(weeks):
    """Every sequence of two or more cards from strictly later and later weeks."""
    sets = [weeks[w] for w in sorted(weeks) if weeks[w]]
    return {">".join(s) for n in range(2, len(sets) + 1) for some in combinations(sets, n)
            for s in product(*some)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_card_sequences_equal_all_subsequences(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    cards = N.known_cards(S.match_pages(spark, path), S.games_history(spark, path),
                          S.bonus_history(spark, path), schemas.STORED_BONUSES)
    teams = defaultdict(lambda: defaultdict(set))
    for r in cards.collect():
        for side in "hv":
            played = teams[r.league_id, r.season_nb, r.division, r[f"{side}_teamid"]]
            played[r.game_season_nb] |= {c for c in CARDS if r[f"{side}_{c}"]}
    counts = Counter(s for weeks in teams.values() for s in _sequences(weeks))
    want = {(s, n, n / len(teams)) for s, n in counts.items() if n >= 3 and n / len(teams) >= 0.02}
    got = seasons.card_sequences(spark, path).collect()
    assert want and sorted(map(tuple, got)) == sorted(want)


def test_card_sequences_by_hand(spark):
    """Cards of one week have no order, a card may recur, and a team counts once."""
    def match(week, home, visitor, *played):
        return {"league_id": "L", "season_nb": 1, "division": 1, "game_season_nb": week,
                "h_teamid": home, "v_teamid": visitor, "unknown": False,
                **{f"{s}_{c}": int(s == "h" and c in played) for s in "hv" for c in CARDS}}

    rows = [match(1, "A", "B", "miroir", "valise"), match(2, "A", "C", "miroir"),
            match(4, "A", "D", "miroir"), match(1, "C", "D", "miroir"), match(3, "C", "B", "miroir"),
            match(None, "B", "A", "zahia"), match(2, "B", "D", "valise")]
    cards = spark.createDataFrame(pd.DataFrame(rows).astype({"game_season_nb": "Int64"}))
    got = {tuple(r) for r in Q.card_sequences(cards, min_share=0.5, min_teams=2).collect()}
    assert got == {("miroir>miroir", 2, 0.5)}
    assert Q.card_sequences(cards.limit(0)).count() == 0


def test_reconciled_sources(spark, data_dir, scratch):
    path = os.path.join(data_dir, "odd")
    said, trust = defaultdict(set), defaultdict(list)
    for late, table in enumerate(("match_pages", "corrected_pages")):
        for r in P.valid_pages_with_keys(S.read_table(spark, path, table), P.FULL_CONTEXT).select(
                *schemas.MATCH_KEY, "fetched_at", "page_id", P.goals_of("h").alias("h"),
                P.goals_of("v").alias("v")).collect():
            said[tuple(r[:6])].add((table, f"{r.h}-{r.v}"))
            trust[tuple(r[:6])].append((0, -r.fetched_at.timestamp(), -late, -r.page_id, r.h, r.v))
    export = S.renamed(spark, path, "games_export", schemas.GAMES_HISTORY)
    for place, (table, rows) in enumerate((("games_history", S.games_history(spark, path)),
                                           ("games_export", export)), 1):
        for r in rows.select(*schemas.MATCH_KEY, *C.GOALS).collect():
            said[tuple(r[:6])].add((table, f"{r[6]}-{r[7]}"))
            trust[tuple(r[:6])].append((place, 0, 0, 0, r[6], r[7]))
    got = seasons.reconcile_match_sources(spark, path, scratch).collect()
    assert len(got) == len(said)
    for r in got:
        key = tuple(r[:6])
        assert r.sources == sorted({t for t, _ in said[key]})
        assert r.results == sorted({x for _, x in said[key]})
        assert (r.h_total_goals, r.v_total_goals) == min(trust[key])[4:]
    review = store.read_committed(spark, scratch, "disagreements", C.reconcile(
        C.stored_results(S.games_history(spark, path), "games_history", 1)).schema)
    assert review.count() == sum(r.disagree for r in got) > 0


def _fetches(spark, folder, name, *fetches):
    """Pages without html, which is all that sessions need: (division, hours after the start, week)."""
    start = datetime(2024, 1, 1)
    rows = [page_row(i, None, week, division=division, fetched=start + timedelta(hours=h),
                     url=f"https://example.test/{division}/{h}")
            for i, (division, h, week) in enumerate(fetches)]
    pages_df(spark, rows).coalesce(1).write.parquet(os.path.join(folder, f"match_pages-{name}.parquet"))


class _State:
    """Holds a group's state as Spark does between calls."""

    exists, get = False, None

    def update(self, value):
        self.exists, self.get = True, value


def test_late_page_state_does_not_grow_with_refetches():
    state = _State()
    for fetch in range(10):
        rows = pd.DataFrame({"fetched_us": [fetch * 100 + w for w in range(1, 7)],
                             "page_id": range(1, 7), "game_season_nb": range(1, 7)})
        list(running.division_peaks(("L", 1, 1), iter([rows]), state))
        assert state.get == ([1, 2, 3, 4, 5, 6],) * 3


def test_small_page_files_share_tasks(spark, scratch):
    folder = os.path.join(scratch, "many +é%20")
    os.makedirs(folder)
    for i in range(600):
        with open(os.path.join(folder, f"a+b %é {i}.html"), "w") as out:
            out.write("x" * (i % 3))
    pages = page_folder(spark, folder)
    assert sorted(map(tuple, pages.collect())) == [(i, "x" * (i % 3), i % 3) for i in range(600)]
    assert pages.where("bytes > 0").rdd.getNumPartitions() <= 2 * spark.sparkContext.defaultParallelism
