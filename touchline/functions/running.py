"""Streaming state kept per division: the live report's match keys, late pages.

Bonuses played pair every games row with every bonus row of a match key, so a
key contributes (pages with the key) x (summed counters of those pages): not
additive page by page. A division's state keeps both parts for each of its
match keys; when new pages arrive, the function emits, for each team involved,
the change of its contribution. Summing the emitted changes per team gives
bonuses played.

Only pandas and numpy are imported, so Spark ships this module by value.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd

try:  # ship this module's code with the task instead of requiring it on workers
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except Exception:  # pyspark absent
    pass

# Cards whose counters the live report tracks, in order.
TRACKED = ["valise", "ubereats", "suarez", "zahia", "miroir", "chapron", "tonton", "decat"]

STATE_DDL = ("weeks array<bigint>, homes array<string>, visitors array<string>, "
             "pages array<bigint>, sums array<array<bigint>>")
DELTA_DDL = "team_id string, " + ", ".join(f"{b} bigint" for b in TRACKED)


def division_deltas(key, batches, state):
    """Update a division's per-match-key (pages, sums) state; emit per-team changes.

    The state holds one entry per match key of the division (a set bounded by
    its fixture list), so one call handles every match key a micro-batch
    brings for the division.
    """
    n = len(TRACKED)
    cols = [f"h_{b}" for b in TRACKED] + [f"v_{b}" for b in TRACKED]
    if state.exists:
        weeks, homes, visitors, pages, sums = (list(x) for x in state.get)
        sums = [list(x) for x in sums]
    else:
        weeks, homes, visitors, pages, sums = [], [], [], [], []
    index = {(int(w), h, v): i for i, (w, h, v) in enumerate(zip(weeks, homes, visitors))}
    changes: dict = {}
    for pdf in batches:
        keys = zip(pdf["game_season_nb"].tolist(), pdf["h_teamid"].tolist(), pdf["v_teamid"].tolist())
        totals: dict = {}
        for k, counters in zip(keys, pdf[cols].to_numpy(dtype=np.int64)):
            count, total = totals.get(k, (0, 0))
            totals[k] = count + 1, total + counters
        for k, (count, total) in totals.items():
            i = index.get(k)
            if i is None:
                i = len(weeks)
                index[k] = i
                weeks.append(k[0])
                homes.append(k[1])
                visitors.append(k[2])
                pages.append(0)
                sums.append([0] * (2 * n))
            old_pages, old = int(pages[i]), np.array(sums[i], dtype=np.int64)
            new = old + total
            pages[i] = old_pages + count
            sums[i] = new.tolist()
            for team, lo in ((k[1], 0), (k[2], n)):
                delta = pages[i] * new[lo:lo + n] - old_pages * old[lo:lo + n]
                changes[team] = changes.get(team, 0) + delta
    state.update((weeks, homes, visitors, [int(p) for p in pages], sums))
    rows = [[team, *[int(x) for x in delta]] for team, delta in changes.items()]
    yield pd.DataFrame(rows, columns=["team_id", *TRACKED])


DIVISION = ["league_id", "season_nb", "division"]
PEAKS_DDL = "fetched_us array<bigint>, page_ids array<bigint>, weeks array<bigint>"
SEEN_DDL = ("league_id string, season_nb bigint, division bigint, page_id bigint, "
            "game_season_nb bigint, fetched_us bigint, "
            "peaks array<struct<fetched_us:bigint,page_id:bigint,game_season_nb:bigint>>")


def division_peaks(key, batches, state):
    """Pass a division's new pages on and keep the pages that raised its week.

    In order of fetch time, then page id, a page is late when a page before it has a larger
    week. The pages that set a new largest week are enough to tell, whatever arrives later,
    and there are at most as many as matchweeks. They come out in one row without a page_id.
    """
    known = list(zip(*state.get)) if state.exists else []
    league, season, division = key
    out = []
    for pdf in batches:
        new = [tuple(map(int, r)) for r in zip(pdf["fetched_us"], pdf["page_id"],
                                                pdf["game_season_nb"])]
        out += [[league, season, division, page, week, at, None] for at, page, week in new]
        peaks = []
        for row in sorted(known + new):
            if not peaks or row[2] > peaks[-1][2]:
                peaks.append(row)
        known = peaks
    state.update(tuple([int(r[i]) for r in known] for i in range(3)))
    out.append([league, season, division, None, None, None,
                [dict(zip(("fetched_us", "page_id", "game_season_nb"), map(int, r))) for r in known]])
    columns = ["league_id", "season_nb", "division", "page_id", "game_season_nb", "fetched_us", "peaks"]
    yield pd.DataFrame(out, columns=columns).astype(
        {c: "Int64" for c in ("page_id", "game_season_nb", "fetched_us")})
