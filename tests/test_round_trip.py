"""Round trip: match facts -> rendered pages -> Spark jobs -> the same facts.

Team names, managers, scorers and cards are generated for the test.
"""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from touchline import schemas
from touchline.functions.pages import read_match_page
from touchline.operators import extract as X

from pagekit import match_page, page_row, pages_df

LABELS = {"valise": "La valise à Nanard", "ubereats": "Uber Eats", "suarez": "Suarez",
          "zahia": "Zahia", "miroir": "Miroir", "chapron": "Chapron rouge", "tonton": "Tonton",
          "decat": "Decat", "5défenseurs": "5 défenseurs", "4défenseurs": "4 défenseurs",
          "capitaine": "Capitaine"}

word = st.text(alphabet="abcdeéèàôçAÉZ'&<>-", min_size=1, max_size=6).filter(
    lambda w: w.strip() == w)
name = st.lists(word, min_size=1, max_size=3).map(" ".join)
scorers = st.lists(st.tuples(name, st.integers(min_value=1, max_value=3)), max_size=3)
cards = st.lists(st.sampled_from(sorted(LABELS)), max_size=3)
variant = st.sampled_from([str, str.upper, lambda s: s.replace(" ", "  "),
                           lambda s: s.replace(" ", " ")])
match = st.tuples(name, name, scorers, scorers, cards, cards, variant)


def _render(home, visitor, hs, vs, hc, vc, shape):
    score = f"{sum(k for _, k in hs)} - {sum(k for _, k in vs)}"
    return match_page(home, visitor, score, hs, vs, [shape(LABELS[c]) for c in hc],
                      [shape(LABELS[c]) for c in vc])


@settings(max_examples=60, deadline=None)
@given(match)
def test_reader_recovers_the_facts(m):
    home, visitor, hs, vs, hc, vc, shape = m
    page = read_match_page(_render(*m))
    assert page["teams"] == [home, visitor]
    assert [(s["name"], s["real_goals"]) for s in page["scorers"] if s["side"] == "h"] == hs
    assert [(s["name"], s["real_goals"]) for s in page["scorers"] if s["side"] == "v"] == vs
    assert len(page["cards"]) == len(hc) + len(vc)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(match, min_size=1, max_size=6))
def test_jobs_recover_games_and_bonus_rows(spark, matches):
    rows = [page_row(i + 1, _render(*m), 1) for i, m in enumerate(matches)]
    pages = pages_df(spark, rows)
    games = {r.page_id: r for r in X.ingest_rows(pages).collect()}
    bonus = {r.page_id: r.asDict() for r in X.build_bonuses(pages).collect()}
    assert len(games) == len(matches)
    for i, (home, visitor, hs, vs, hc, vc, _) in enumerate(matches, start=1):
        g = games[i]
        h, v = home.replace(" ", "_"), visitor.replace(" ", "_")
        assert (g.h_teamid, g.v_teamid) == (f"LG_1_{h}", f"LG_1_{v}")
        assert g.match_id == f"LG_1_1_{h[:4]}_{v[:4]}"
        assert (g.h_total_goals, g.v_total_goals) == (sum(k for _, k in hs),
                                                      sum(k for _, k in vs))
        for side, played in (("h", hc), ("v", vc)):
            for b in schemas.STORED_BONUSES:
                col = f"{side}_{schemas.COUNTER_SUFFIX[b]}"
                assert bonus[i][col] == played.count(b)
