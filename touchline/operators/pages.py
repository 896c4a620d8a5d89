"""Operators over saved match and results pages.

``parse_match_pages`` runs the single Python pass (Arrow batches, one task per
input split, no shuffle). Everything else here is a per-row native expression
over the parsed struct: header, score, scorers, cards, validation, and the
stored ``games`` and ``bonus`` rows of each page. A page table therefore flows
scan -> parse -> project with no exchange until a job groups it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from touchline import schemas
from touchline.functions import columns as C
from touchline.functions import pages as P
from touchline.session import PARSE_TASKS_CONF

PAGE = "page"


def _parsed_schema(df: DataFrame, html_col: str, out_col: str, ddl: str) -> StructType:
    fields = [f for f in df.schema.fields if f.name != html_col]
    return StructType(fields + [StructField(out_col, DataType.fromDDL(ddl))])


def _spread(pages: DataFrame) -> DataFrame:
    tasks = pages.sparkSession.conf.get(PARSE_TASKS_CONF, None)
    return pages.repartition(int(tasks)) if tasks else pages


def parse_match_pages(pages: DataFrame, html_col: str = "html", out_col: str = PAGE,
                      selectors_col: str | None = None) -> DataFrame:
    """Replace the html column with the parsed page struct; keep every other column.

    Also adds ``html_blank`` (html null or empty after trimming), which the
    validation needs once the html is gone. Select only the columns a job needs
    before calling: the parse is opaque to column pruning. Pages are parsed where they are
    read, unless the session sets ``touchline.parse.tasks``. ``selectors_col`` names a map
    column with the class names of each page, for pages of another layout.
    """
    pages = pages.withColumn(
        "html_blank", F.col(html_col).isNull() | (F.length(F.trim(F.col(html_col))) == 0))
    schema = _parsed_schema(pages, html_col, out_col, P.MATCH_PAGE_DDL)
    return _spread(pages).mapInArrow(
        lambda it: P.parse_batches(it, html_col, out_col, "match", selectors_col), schema)


def parse_results_pages(pages: DataFrame, html_col: str = "html",
                        out_col: str = PAGE) -> DataFrame:
    """Replace the html column of results pages with their label and match links."""
    schema = _parsed_schema(pages, html_col, out_col, P.RESULTS_PAGE_DDL)
    return _spread(pages).mapInArrow(
        lambda it: P.parse_batches(it, html_col, out_col, "results"), schema)


# -- per-page expressions over the parsed struct -----------------------------

def _p(field: str) -> Column:
    return F.col(f"{PAGE}.{field}")


def h_team() -> Column:
    return C.underscored(F.get(_p("teams"), 0))


def v_team() -> Column:
    return C.underscored(F.get(_p("teams"), 1))


def score_columns() -> dict:
    return {"score_text": _p("score_text"),
            "h_score": C.integer_token(_p("score_text"), 1),
            "v_score": C.integer_token(_p("score_text"), 3)}


def cards_with_bonus() -> Column:
    """The page's cards (home first, then visitor, in page order) with bonus name."""
    return F.transform(_p("cards"), lambda c: F.struct(
        c["side"].alias("side"), c["position"].alias("position"), c["label"].alias("label"),
        C.normalize_label(c["label"]).alias("bonus"),
        C.is_known_bonus(C.normalize_label(c["label"])).alias("known")))


def reject_reason(check_matchweek: bool = True) -> Column:
    """First failing validation check of a parsed page, null when it can be ingested."""
    score = score_columns()
    cards = cards_with_bonus()
    expr = F.when(F.col("html_blank"), F.lit("no_html"))
    if check_matchweek:
        expr = expr.when(F.col("game_season_nb").isNull(), F.lit("no_matchweek"))
    return (expr
            .when(~_p("has_panel"), F.lit("no_panel"))
            .when(F.size(_p("teams")) < 2, F.lit("teams"))
            .when(F.size(_p("managers")) < 4, F.lit("managers"))
            .when(score["h_score"].isNull() | score["v_score"].isNull(), F.lit("score"))
            .when(F.exists(_p("scorers"), lambda s: s["n_p"] < 2), F.lit("scorer"))
            .when(F.exists(cards, lambda c: ~c["known"]), F.lit("unknown_bonus")))


def reject_detail() -> Column:
    """The offending bonus name of an 'unknown_bonus' rejection."""
    unknown = F.filter(cards_with_bonus(), lambda c: ~c["known"])
    return F.get(unknown, 0)["bonus"]


def with_validation(parsed: DataFrame, check_matchweek: bool = True) -> DataFrame:
    return parsed.withColumn("reason", reject_reason(check_matchweek))


def ingestible(parsed: DataFrame) -> DataFrame:
    """Parsed pages that pass every check."""
    return with_validation(parsed).where(F.col("reason").isNull()).drop("reason")


def split_valid(parsed: DataFrame, on_error: str = "reject") -> tuple[DataFrame, DataFrame]:
    """(ingestible pages, rejected pages with reason) of a parsed page table.

    ``on_error="raise"`` instead fails with ``ValueError`` naming the first
    rejected pages, before anything downstream is written; this runs one job
    over the validated table, so persist or stage ``parsed`` first.
    """
    checked = with_validation(parsed)
    rejects = checked.where(F.col("reason").isNotNull())
    if on_error == "raise":
        bad = rejects.select("page_id", "reason").limit(5).collect()
        if bad:
            listed = ", ".join(f"{r.page_id}: {r.reason}" for r in bad)
            raise ValueError(f"pages cannot be ingested ({listed})")
    elif on_error != "reject":
        raise ValueError("on_error must be 'reject' or 'raise'")
    return checked.where(F.col("reason").isNull()).drop("reason"), rejects


def goals_of(side: str) -> Column:
    """Sum of goal icons of one side's scorers (0 when none)."""
    return F.aggregate(F.filter(_p("scorers"), lambda s: s["side"] == side),
                       F.lit(0).cast("bigint"), lambda acc, s: acc + s["real_goals"])


def with_keys(parsed: DataFrame) -> DataFrame:
    """Adds team names, team ids and the stored match id."""
    return (parsed
            .withColumn("h_team", h_team())
            .withColumn("v_team", v_team())
            .withColumn("h_teamid", C.team_id("league_id", "season_nb", "h_team"))
            .withColumn("v_teamid", C.team_id("league_id", "season_nb", "v_team"))
            .withColumn("match_id", C.match_id("league_id", "season_nb", "division",
                                               "h_team", "v_team")))


def games_columns() -> list:
    """The stored games layout (after ``with_keys``) computed from a parsed page."""
    zero = F.lit(0).cast("bigint")
    out = [F.col(c) for c in ["match_id", "league_id", "division", "season_nb", "h_teamid",
                              "v_teamid"]]
    for side in ("h", "v"):
        real = goals_of(side)
        out += [(zero + real).alias(f"{side}_total_goals"), zero.alias(f"{side}_awarded_goals"),
                real.alias(f"{side}_real_goals"), zero.alias(f"{side}_own_goals"),
                zero.alias(f"{side}_red_cards")]
    out.append(F.col("game_season_nb"))
    return out


def card_count(side: str, bonus: str) -> Column:
    return F.size(F.filter(_p("cards"), lambda c: (c["side"] == side)
                           & (C.normalize_label(c["label"]) == F.lit(bonus)))).cast("bigint")


def bonus_counter_columns(bonuses=None) -> list:
    """Stored bonus counters h_X / v_X of a parsed page (formation cards renamed)."""
    bonuses = bonuses or schemas.STORED_BONUSES
    return [card_count(side, b).alias(f"{side}_{schemas.COUNTER_SUFFIX.get(b, b)}")
            for side in ("h", "v") for b in bonuses]


def games_rows(valid: DataFrame) -> DataFrame:
    """page_id plus the stored games layout, from validated parsed pages with keys."""
    return valid.select(F.col("page_id"), *games_columns())


BONUS_ROW_TAIL = ["league_id", "season_nb", "division", "game_season_nb", "h_teamid", "v_teamid"]


def bonus_rows(valid: DataFrame) -> DataFrame:
    """page_id, match_id, the twenty counters and the full match key."""
    return valid.select(F.col("page_id"), F.col("match_id"), *bonus_counter_columns(),
                        *[F.col(c) for c in BONUS_ROW_TAIL])


KEY_CONTEXT = ["page_id", "league_id", "season_nb", "division", "game_season_nb"]
FULL_CONTEXT = KEY_CONTEXT + ["url", "fetched_at"]


def page_rows(pages: DataFrame, context=None) -> DataFrame:
    """Parse a match-page table keeping only the ``context`` columns.

    The parse is opaque to column pruning, so each job names the columns it
    needs and the scan reads only those. A table parsed once and stored (with
    its ``page`` struct instead of html) is used as it is.
    """
    context = list(dict.fromkeys(context or KEY_CONTEXT))
    if PAGE in pages.columns:  # already parsed (see ``touchline.plans.ingest.stage_parsed``)
        return pages.select(*context, "html_blank", PAGE)
    return parse_match_pages(pages.select(*context, "html"))


def valid_pages_with_keys(pages: DataFrame, context=None) -> DataFrame:
    """Ingestible parsed pages with team ids and match id."""
    return with_keys(ingestible(page_rows(pages, context)))


def latest_per_match_key(df: DataFrame) -> DataFrame:
    """One row per match key: latest fetched_at, ties broken by the larger page_id.

    An aggregation (partial per task, then final), so a key fetched many times
    costs one small record per task rather than a sorted window partition.
    """
    others = [c for c in df.columns if c not in schemas.MATCH_KEY]
    order = F.struct(F.col("fetched_at"), F.col("page_id"))
    picked = df.groupBy(*schemas.MATCH_KEY).agg(
        F.max_by(F.struct(*[F.col(c) for c in others]), order).alias("_row"))
    return picked.select(*schemas.MATCH_KEY, *[F.col(f"_row.{c}").alias(c) for c in others])
