"""The four hand-worked matches, end to end, and the edge cases around them."""

import pytest
from pyspark.sql import functions as F

from touchline import schemas
from touchline.operators import bonuses as B
from touchline.operators import extract as X
from touchline.operators import leagues as L
from touchline.plans.report import report_from_pages

from pagekit import GOLDEN_TEAMS, golden_pages, match_page, page_row, pages_df

EXPECTED_REMAINING = {
    "LG_1_Alpha_FC": [0, 0, 1, 1, 1, 0, 0, 1],
    "LG_1_Bravo_United": [1, 1, 1, 1, 0, 0, 0, 1],
    "LG_1_Côte_Sud": [1, 2, 1, 1, 1, 0, 0, 1],
    "LG_1_Delta": [1, 2, 1, 1, 1, -1, 0, 1],
    "LG_1_Nobody": [1, 2, 1, 1, 1, 0, 0, 1],
}


@pytest.fixture(scope="module")
def golden(spark):
    return pages_df(spark, golden_pages())


def _report(spark, pages, teams=GOLDEN_TEAMS):
    teams_df = spark.createDataFrame(teams, schemas.TEAMS)
    report, _ = report_from_pages(pages, teams_df, B.allowances_from_mapping(spark))
    return {(r.team_id, r.bonus): r for r in report.collect()}


def test_games_rows(golden):
    rows = {r.match_id: r for r in X.ingest_rows(golden).collect()}
    assert set(rows) == {"LG_1_1_Alph_Brav", "LG_1_1_Côte_Delt", "LG_1_1_Delt_Alph",
                         "LG_1_1_Brav_Alph"}
    def goals(match_id):
        return rows[match_id].h_total_goals, rows[match_id].v_total_goals

    assert goals("LG_1_1_Alph_Brav") == (2, 1)
    assert goals("LG_1_1_Côte_Delt") == (0, 0)
    # icons, not the displayed score
    assert rows["LG_1_1_Brav_Alph"].h_total_goals == 2
    for r in rows.values():
        assert r.h_total_goals == r.h_real_goals and r.h_awarded_goals == 0
        assert r.h_own_goals == r.h_red_cards == r.v_own_goals == r.v_red_cards == 0


def test_bonus_rows(golden):
    rows = {r.match_id: r.asDict() for r in X.build_bonuses(golden).collect()}
    ones = {m: sorted(c for c in schemas.BONUS_COLUMNS if r[c]) for m, r in rows.items()}
    assert ones == {
        "LG_1_1_Alph_Brav": ["h_valise", "v_defenseurs4", "v_ubereats"],
        "LG_1_1_Côte_Delt": [],
        "LG_1_1_Delt_Alph": ["h_chapron", "v_defenseurs5", "v_ubereats"],
        "LG_1_1_Brav_Alph": ["h_miroir", "v_ubereats"],
    }
    assert all(rows[m][c] in (0, 1) for m in rows for c in schemas.BONUS_COLUMNS)


def test_remaining_report(spark, golden):
    report = _report(spark, golden)
    assert len(report) == 5 * 8
    for team, values in EXPECTED_REMAINING.items():
        got = [report[(team, b)].remaining for b in schemas.QUERIED_BONUSES]
        assert got == values, team
    for r in report.values():
        assert r.remaining + r.played == r.allowance


def test_page_fetched_twice_counts_four_times(spark):
    rows = golden_pages()
    rows.append(page_row(9, rows[0][7], 1))
    report = _report(spark, pages_df(spark, rows))
    assert report[("LG_1_Alpha_FC", "valise")].remaining == -3
    assert report[("LG_1_Bravo_United", "ubereats")].remaining == -2


def test_colliding_match_ids_are_kept_apart_by_the_match_key(spark):
    rows = [page_row(1, match_page("Real Nord", "Delta", "0 - 0", h_cards=["Zahia"]), 1),
            page_row(2, match_page("Real Sud", "Delta", "0 - 0"), 2)]
    pages = pages_df(spark, rows)
    ids = {r.match_id for r in X.ingest_rows(pages).collect()}
    assert ids == {"LG_1_1_Real_Delt"}
    teams = [("LG_1_Real_Nord", 10), ("LG_1_Real_Sud", 10), ("LG_1_Delta", 10)]
    report = _report(spark, pages, teams)
    assert report[("LG_1_Real_Nord", "zahia")].played == 1
    assert report[("LG_1_Real_Sud", "zahia")].played == 0
    # joined on match_id alone, as the match_id report does, both are charged
    games = X.ingest_rows(pages)
    bonus = X.build_bonuses(pages)
    played = {(r.team_id, r.bonus): r.played
              for r in B.played(games, bonus, ["match_id"]).collect()}
    assert played[("LG_1_Real_Nord", "zahia")] == 1 and played[("LG_1_Real_Sud", "zahia")] == 1


def test_league_sizes_and_stock_totals(spark):
    grid = B.allowance_grid(B.allowances_from_mapping(spark))
    totals = {r.nb_players: r.t for r in grid.groupBy("nb_players").agg(
        F.sum("allowance").alias("t")).collect()}
    assert totals == {4: 2, 6: 7, 8: 10, 10: 11}
    teams = spark.createDataFrame([("T", 5), ("U", 6), ("U", 8), ("V", None),
                                   ("W", 6), ("W", None)], schemas.TEAMS)
    good, rejected = B.priced_teams(teams)
    assert [tuple(r) for r in good.collect()] == [("W", 6)]
    assert {tuple(r) for r in rejected.collect()} == {
        ("T", 5, "invalid_size"), ("U", 6, "several_sizes"), ("U", 8, "several_sizes"),
        ("V", None, "no_size"), ("W", None, "no_size")}


def test_unknown_label_rejects_the_page(spark):
    rows = [page_row(1, match_page("A", "B", "0 - 0", h_cards=["Joker"]), 1),
            page_row(2, match_page("A", "C", "0 - 0",
                                   v_cards=["ZAHIA", "La  valise à Nanard"]), 1)]
    pages = pages_df(spark, rows)
    rejects = {r.page_id: (r.reason, r.detail) for r in X.quarantine_bad_pages(pages).collect()}
    assert rejects == {1: ("unknown_bonus", "joker")}
    assert [r.page_id for r in X.ingest_rows(pages).collect()] == [2]


def test_decomposed_accent_is_unknown(spark):
    decomposed = "4 défenseurs"
    rows = [page_row(1, match_page("A", "B", "0 - 0", h_cards=[decomposed]), 1)]
    labels = X.extract_bonus_labels(pages_df(spark, rows)).collect()
    assert labels[0].known is False


@pytest.mark.parametrize("score,expected", [("10 - 0", (10, 0)), ("3-1", (None, None)),
                                            ("", (None, None)), ("+2 - -1", (2, -1))])
def test_scores(spark, score, expected):
    rows = [page_row(1, match_page("A", "B", score), 1)]
    got = X.extract_score(pages_df(spark, rows)).collect()[0]
    assert (got.h_score, got.v_score) == expected


def test_rejection_reasons_in_order(spark):
    base = match_page("A", "B", "1 - 0")
    rows = [page_row(1, None, 1), page_row(2, base, None),
            page_row(3, "<html><body>nothing</body></html>", 1),
            page_row(4, base.replace("gappF ePpVLH\">B<", "gappF\">B<"), 1),
            page_row(5, base.replace("dciwac\">Manager B", "x\">Manager B"), 1),
            page_row(6, match_page("A", "B", "1-0"), 1),
            page_row(7, base, 1)]
    pages = pages_df(spark, rows)
    got = {r.page_id: r.reason for r in X.quarantine_bad_pages(pages).collect()}
    assert got == {1: "no_html", 2: "no_matchweek", 3: "no_panel", 4: "teams", 5: "managers",
                   6: "score"}


def test_apostrophes_and_accents_are_ordinary(spark):
    rows = [page_row(1, match_page("L'Étoile Brume", "Côte Sud", "1 - 0", [("O'Neil", 1)]), 1)]
    r = X.ingest_rows(pages_df(spark, rows)).collect()[0]
    assert (r.h_teamid, r.match_id) == ("LG_1_L'Étoile_Brume", "LG_1_1_L'Ét_Côte")


@pytest.mark.parametrize("weeks,expected", [(None, 4), ([], 0), ([1, 1], 2)])
def test_matchweek_choice(spark, golden, weeks, expected):
    leagues = spark.createDataFrame([("LG", "link", 1, 1, 6, weeks)], schemas.LEAGUES)
    assert L.select_pages(golden, leagues, check_size=True).count() == expected


def test_zero_zero_page_gives_a_full_row_of_zeros(spark, golden):
    totals = {r.page_id: r for r in X.match_goal_totals(golden).collect()}
    assert totals[2].asDict() == {"page_id": 2, **{f"{s}_{k}_goals": 0 for s in "hv" for k in
                                                     ("real", "awarded", "own", "total")}}


@pytest.mark.parametrize("label,week", [
    ("Résultat J.5 /14", 5), ("Résultat J. 5 / 14", 5), ("Résultat J.5/14", 5),
    ("Résultat J.12 /18", 12), ("Résultat J5 /14", None), ("Résultat J.5", None),
    ("Résultat J.x /14", None), ("Résultat J.5.1 /14", None), (None, None)])
def test_matchweek_label_variants(spark, label, week):
    from touchline.functions import columns as C
    df = spark.createDataFrame([(label,)], "label string")
    assert df.select(C.matchweek_of_label("label").alias("w")).first().w == week
