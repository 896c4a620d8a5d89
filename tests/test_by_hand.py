"""Queries over a handful of made-up rows, with results worked out by hand."""

from pagekit import match_page

from touchline.operators import extract as X
from touchline.operators import history as H

GAMES = ("match_id string, league_id string, season_nb long, division long, game_season_nb long, "
         "h_teamid string, v_teamid string, h_total_goals long, v_total_goals long")


def games(spark, *rows):
    return spark.createDataFrame([(f"{h}{v}", "L", 1, 1, week, h, v, a, b)
                                  for week, h, v, a, b in rows], GAMES)


def test_standings(spark):
    """Red and Blue are level on points; Red leads on goal difference. One match is stored twice."""
    out = H.league_standings(games(
        spark, (1, "Red", "Blue", 4, 1), (1, "Red", "Blue", 4, 1), (2, "Blue", "Red", 2, 1),
        (1, "Gold", "Grey", 0, 0), (2, "Grey", "Gold", 1, 1)))
    got = {r.team_id: (r["rank"], r.points, r.played, r.won, r.drawn, r.lost, r.goals_for,
                       r.goals_against) for r in out.collect()}
    assert got == {"Red": (1, 3, 2, 1, 0, 1, 5, 3), "Blue": (2, 3, 2, 1, 0, 1, 3, 5),
                   "Gold": (3, 2, 2, 0, 2, 0, 1, 1), "Grey": (3, 2, 2, 0, 2, 0, 1, 1)}


def test_form_counts_the_five_matches_before(spark):
    results = [(1, 3, 0), (2, 1, 1), (3, 0, 2), (4, 2, 0), (5, 2, 1), (6, 0, 0), (7, 0, 1)]
    out = H.team_form_last5(games(spark, *[(w, "Red", "Blue", a, b) for w, a, b in results]))
    form = {r.game_season_nb: (r.form, r.points_last5) for r in out.collect() if r.team_id == "Red"}
    assert form == {1: ("", 0), 2: ("W", 3), 3: ("WD", 4), 4: ("WDL", 4), 5: ("WDLW", 7),
                    6: ("WDLWW", 10), 7: ("DLWWD", 8)}


def test_matches_of_a_team_from_its_own_side(spark):
    stored = games(spark, (1, "Red", "Blue", 4, 1), (2, "Gold", "Red", 2, 0), (2, "Blue", "Grey", 1, 1))
    assert sorted(map(tuple, H.matches_of_team(stored, "Red").collect())) == [
        ("GoldRed", 2, "v", "Gold", 0, 2), ("RedBlue", 1, "h", "Blue", 4, 1)]


def results_page(label, *links):
    items = "".join(f'<div class="sc-bcXHqe sc-gswNZR kondVZ cjNVfZ"><a href="{x}">m</a></div>'
                    for x in links)
    return f'<html><p class="sc-dkrFOg iKscri">{label}</p>{items}</html>'


def test_results_pages(spark):
    pages = spark.createDataFrame(
        [(1, "L", 1, 1, results_page("Résultat J.5 /14", "https://m/1", "https://m/2")),
         (2, "L", 1, 1, results_page("Résultat J. 12 / 14")), (3, "L", 1, 1, "<html></html>")],
        "page_id long, league_id string, season_nb long, division long, html string")
    assert {r.page_id: r.matchweek for r in X.extract_matchweek(pages).collect()} == {
        1: 5, 2: 12, 3: None}
    links = X.extract_results_links(pages).orderBy("slot").collect()
    assert [(r.page_id, r.matchweek, r.match_url) for r in links] == [
        (1, 5, "https://m/1"), (1, 5, "https://m/2")]


def test_foreign_pages(spark):
    pages = spark.createDataFrame(
        [(1, "u", match_page("Red", "Blue", "1 - 0", h_scorers=[("Ann", 1)])), (2, "u", None),
         (3, "u", "<html><p>a shop</p></html>"), (4, "u", match_page("Red", "Blue", "one nil"))],
        "page_id long, url string, html string")
    assert {r.page_id: r.reason for r in X.reject_foreign_pages(pages).collect()} == {
        1: None, 2: "no_html", 3: "no_panel", 4: "score"}


def test_pages_spread_before_the_parse(spark):
    html = match_page("Red", "Blue", "1 - 0", h_scorers=[("Ann", 1)])
    pages = spark.createDataFrame([(i, html) for i in range(20)], "page_id long, html string") \
        .coalesce(1)
    before = sorted(X.extract_scorers(pages).collect())
    spark.conf.set("touchline.parse.tasks", "5")
    try:
        spread = X.extract_scorers(pages)
        assert spread.rdd.getNumPartitions() == 5
        assert sorted(spread.collect()) == before and len(before) == 20
    finally:
        spark.conf.unset("touchline.parse.tasks")
