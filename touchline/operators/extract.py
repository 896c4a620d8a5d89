"""Page-level reports: what each saved page shows, and why a page is rejected.

Each function takes the raw page table (as read by :mod:`touchline.sources`)
and returns a DataFrame; the only Python step is the shared parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline import schemas
from touchline.functions import columns as C
from touchline.operators import pages as P


def read_saved_pages(pages: DataFrame) -> DataFrame:
    """Context columns and an ingest status, before any parsing."""
    html = F.col("html")
    status = (F.when(html.isNull() | (F.length(F.trim(html)) == 0), "no_html")
              .when(F.col("game_season_nb").isNull(), "no_matchweek")
              .when(F.length(F.trim(F.col("league_id"))) == 0, "no_league")
              .otherwise("ok"))
    return pages.select(
        "page_id", "url", "league_id", "season_nb", "division", "game_season_nb", "fetched_at",
        F.coalesce(F.length(html), F.lit(0)).cast("bigint").alias("html_chars"),
        status.alias("status"))


def _parsed(pages: DataFrame) -> DataFrame:
    return P.page_rows(pages, ["page_id"])


def _structurally_present(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("page.has_panel"))


def extract_match_header(pages: DataFrame) -> DataFrame:
    parsed = _structurally_present(_parsed(pages)).where(
        (F.size("page.teams") >= 2) & (F.size("page.managers") >= 4))
    return parsed.select(
        "page_id",
        P.h_team().alias("h_team"), P.v_team().alias("v_team"),
        C.underscored(F.get(F.col("page.managers"), 0)).alias("h_player"),
        C.underscored(F.get(F.col("page.managers"), 3)).alias("v_player"))


def extract_score(pages: DataFrame) -> DataFrame:
    parsed = _structurally_present(_parsed(pages)).where(F.col("page.score_text").isNotNull())
    s = P.score_columns()
    return parsed.select("page_id", s["score_text"].alias("score_text"),
                         s["h_score"].alias("h_score"), s["v_score"].alias("v_score"))


def extract_scorers(pages: DataFrame) -> DataFrame:
    rows = _parsed(pages).select("page_id", F.inline("page.scorers"))
    zero = F.lit(0).cast("bigint")
    return rows.select("page_id", "side", "position", "name", "real_goals",
                       zero.alias("awarded_goals"), zero.alias("own_goals"))


def extract_bonus_labels(pages: DataFrame) -> DataFrame:
    rows = _parsed(pages).select("page_id", F.inline(P.cards_with_bonus()))
    return rows.select("page_id", "side", "position", "label", "bonus", "known")


def normalize_bonus_labels(pages: DataFrame) -> DataFrame:
    cards = extract_bonus_labels(pages)
    return (cards.groupBy("label")
            .agg(F.count(F.lit(1)).alias("cards"), F.count_distinct("page_id").alias("pages"))
            .select("label", C.normalize_label("label").alias("bonus"),
                    C.is_known_bonus(C.normalize_label("label")).alias("known"),
                    "cards", "pages"))


def extract_matchweek(results: DataFrame) -> DataFrame:
    parsed = P.parse_results_pages(
        results.select("page_id", "league_id", "season_nb", "division", "html"))
    return parsed.select("page_id", "league_id", "season_nb", "division",
                         F.col("page.label").alias("label"),
                         C.matchweek_of_label("page.label").alias("matchweek"))


def extract_results_links(results: DataFrame) -> DataFrame:
    parsed = P.parse_results_pages(
        results.select("page_id", "league_id", "season_nb", "division", "html"))
    return parsed.select(
        "page_id", "league_id", "season_nb", "division",
        C.matchweek_of_label("page.label").alias("matchweek"),
        F.posexplode("page.links").alias("slot", "match_url"))


def quarantine_bad_pages(pages: DataFrame) -> DataFrame:
    """One row per page that cannot be ingested, with the first failing check."""
    parsed = P.page_rows(pages, P.KEY_CONTEXT + ["url"])
    return (P.with_validation(parsed)
            .where(F.col("reason").isNotNull())
            .select("page_id", "url", "reason",
                    F.when(F.col("reason") == "unknown_bonus", P.reject_detail())
                    .alias("detail")))


def reject_foreign_pages(crawled: DataFrame) -> DataFrame:
    """Validation of unrelated pages as if they were match pages (no matchweek check)."""
    parsed = P.parse_match_pages(crawled.select("page_id", "url", "html"))
    return parsed.select("page_id", "url", P.reject_reason(check_matchweek=False).alias("reason"))


def match_keys(pages: DataFrame) -> DataFrame:
    valid = P.valid_pages_with_keys(pages)
    key = F.concat_ws("_", F.col("match_id"), F.col("game_season_nb").cast("string"),
                      F.col("h_teamid"), F.col("v_teamid"))
    return valid.select("page_id", "h_teamid", "v_teamid", "match_id", key.alias("match_key"))


def team_directory(pages: DataFrame) -> DataFrame:
    valid = P.valid_pages_with_keys(pages)
    sides = valid.select(
        "page_id", "league_id", "season_nb", "division",
        F.inline(F.array(
            F.struct(F.col("h_teamid").alias("team_id"),
                     C.underscored(F.get(F.col("page.managers"), 0)).alias("manager")),
            F.struct(F.col("v_teamid").alias("team_id"),
                     C.underscored(F.get(F.col("page.managers"), 3)).alias("manager")))))
    return (sides.groupBy("team_id", "division")
            .agg(F.first("league_id").alias("league_id"), F.first("season_nb").alias("season_nb"),
                 F.array_sort(F.collect_set("manager")).alias("managers"),
                 F.count_distinct("page_id").alias("matches")))


def match_goal_totals(pages: DataFrame) -> DataFrame:
    valid = P.ingestible(P.page_rows(pages))
    zero = F.lit(0).cast("bigint")
    out = [F.col("page_id")]
    for side in ("h", "v"):
        real = P.goals_of(side)
        out += [real.alias(f"{side}_real_goals"), zero.alias(f"{side}_awarded_goals"),
                zero.alias(f"{side}_own_goals"), (zero + real).alias(f"{side}_total_goals")]
    return valid.select(*out)


def bonus_counts_per_match(pages: DataFrame) -> DataFrame:
    valid = P.ingestible(P.page_rows(pages))
    cells = F.array(*[F.struct(F.lit(side).alias("side"), F.lit(b).alias("bonus"),
                               P.card_count(side, b).alias("cards"))
                      for side in ("h", "v") for b in schemas.KNOWN_BONUSES])
    return valid.select("page_id", F.inline(cells))


def build_bonuses(pages: DataFrame) -> DataFrame:
    return P.bonus_rows(P.valid_pages_with_keys(pages))


def ingest_rows(pages: DataFrame) -> DataFrame:
    """Games rows (with page_id) of every ingestible page."""
    return P.games_rows(P.valid_pages_with_keys(pages))


def score_icon_mismatch(pages: DataFrame) -> DataFrame:
    valid = P.ingestible(P.page_rows(pages))
    s = P.score_columns()
    out = valid.select("page_id", s["h_score"].alias("h_score"), s["v_score"].alias("v_score"),
                       P.goals_of("h").alias("h_icons"), P.goals_of("v").alias("v_icons"))
    return out.where((F.col("h_score") != F.col("h_icons"))
                     | (F.col("v_score") != F.col("v_icons")))


def goal_kinds_by_colour(pages: DataFrame) -> DataFrame:
    valid = P.ingestible(P.page_rows(pages))
    fills_of = {side: F.flatten(F.transform(
        F.filter(F.col("page.scorers"), lambda s: s["side"] == side), lambda s: s["fills"]))
        for side in ("h", "v")}

    def kind_count(arr, colour):
        return F.size(F.filter(arr, lambda f: F.lower(F.regexp_replace(f, r"^\s+|\s+$", ""))
                               == F.lit(colour))).cast("bigint")

    def side_struct(side):
        arr = fills_of[side]
        known = [kind_count(arr, c) for c in schemas.ICON_COLOURS]
        total = F.size(arr).cast("bigint")
        return F.struct(F.lit(side).alias("side"), known[0].alias("real"),
                        known[1].alias("awarded"), known[2].alias("saved"),
                        (total - known[0] - known[1] - known[2]).alias("unknown"))
    return valid.select("page_id", F.inline(F.array(side_struct("h"), side_struct("v"))))


# -- reference SQL (DuckDB, tables registered as views under their names) -------

READ_SAVED_PAGES_SQL = """
SELECT page_id, url, league_id, season_nb, division, game_season_nb, fetched_at,
       CAST(coalesce(length(html), 0) AS BIGINT) AS html_chars,
       CASE WHEN html IS NULL OR length(trim(html, ' ')) = 0 THEN 'no_html'
            WHEN game_season_nb IS NULL THEN 'no_matchweek'
            WHEN length(trim(league_id, ' ')) = 0 THEN 'no_league'
            ELSE 'ok' END AS status
FROM match_pages
"""
