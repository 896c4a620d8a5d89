"""Builds small saved match pages for tests, following the page layout the parser reads.

All teams, managers, scorers and pages here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import html as htmlmod

PANEL = "sc-bcXHqe sc-dmctIk gmwvWu jMJMOc"
TEAM = "sc-dkrFOg sc-hbqYmb gappF ePpVLH"
MANAGER = "sc-dkrFOg dciwac"
SCORE = "sc-dkrFOg sc-jTjUTQ dfVVDa ibfwxi"
BLOCK = "sc-bcXHqe drrRfn"
H_GOALS, H_SCORER = "sc-bcXHqe fNHVxg", "sc-bcXHqe gnMozL"
V_GOALS, V_SCORER = "sc-bcXHqe gFNZhX", "sc-bcXHqe bIJtk"
H_CARD, V_CARD = "sc-bcXHqe fhMvyb", "sc-bcXHqe jSNkIw"


def _scorer(cls, name, icons, fill="#696773"):
    svgs = "".join(f'<svg fill="{fill}"></svg>' for _ in range(icons))
    return f'<div class="{cls}"><p></p><p>{htmlmod.escape(name)}</p>{svgs}</div>'


def match_page(home, visitor, score, h_scorers=(), v_scorers=(), h_cards=(), v_cards=(),
               h_manager="Manager A", v_manager="Manager B", extra=""):
    hs = "".join(_scorer(H_SCORER, n, k) for n, k in h_scorers)
    vs = "".join(_scorer(V_SCORER, n, k) for n, k in v_scorers)
    cards = "".join(f'<div class="{H_CARD}"><p>{htmlmod.escape(c)}</p></div>' for c in h_cards)
    cards += "".join(f'<div class="{V_CARD}"><p>{htmlmod.escape(c)}</p></div>' for c in v_cards)
    return (
        f'<html><body><div class="{PANEL}">'
        f'<p class="{TEAM}">{htmlmod.escape(home)}</p>'
        f'<p class="{MANAGER}">{htmlmod.escape(h_manager)}</p><p class="{MANAGER}">12 pts</p>'
        f'<p class="{SCORE}">{score}</p>'
        f'<p class="{TEAM}">{htmlmod.escape(visitor)}</p>'
        f'<p class="{MANAGER}">8 pts</p><p class="{MANAGER}">{htmlmod.escape(v_manager)}</p>'
        f'<div class="{BLOCK}"><div class="{H_GOALS}">{hs}</div>'
        f'<div class="{V_GOALS}">{vs}</div></div></div>{cards}{extra}</body></html>')


def page_row(page_id, html, week, league="LG", season=1, division=1, url=None, fetched=None):
    return (page_id, url or f"https://example.test/{league}/{page_id}", league, season, division,
            week, fetched or dt.datetime(2024, 1, 1) + dt.timedelta(hours=page_id), html)


def golden_pages():
    """The four hand-worked matches of league LG (6 teams)."""
    return [
        page_row(1, match_page("Alpha FC", "Bravo United", "2 - 1", [("Dupont", 2)],
                               [("Martin", 1)], ["La valise à Nanard", "Capitaine"],
                               ["Uber Eats", "4 défenseurs"]), 1),
        page_row(2, match_page("Côte Sud", "Delta", "0 - 0"), 1),
        page_row(3, match_page("Delta", "Alpha FC", "1 - 3", [("Petit", 1)],
                               [("Dupont", 1), ("Leroy", 2)], ["Chapron rouge"],
                               ["Uber Eats", "5 défenseurs"]), 2),
        page_row(4, match_page("Bravo United", "Alpha FC", "1 - 0", [("Martin", 2)], [],
                               ["Miroir"], ["Uber Eats"]), 6),
    ]


def pages_df(spark, rows):
    from touchline import schemas
    return spark.createDataFrame(rows, schemas.MATCH_PAGES)


GOLDEN_TEAMS = [("LG_1_Alpha_FC", 6), ("LG_1_Bravo_United", 6), ("LG_1_Côte_Sud", 6),
                ("LG_1_Delta", 6), ("LG_1_Nobody", 6)]
