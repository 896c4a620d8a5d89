"""Column expressions shared by the jobs (all JVM-side, no Python UDF)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline import schemas


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def underscored(name) -> Column:
    """Displayed team or manager name with every space turned into '_'."""
    return F.replace(col(name), F.lit(" "), F.lit("_"))


def team_id(league_id, season_nb, team) -> Column:
    """league_id '_' season_nb '_' team name (spaces already '_')."""
    return F.concat(col(league_id), F.lit("_"), col(season_nb).cast("string"), F.lit("_"),
                    col(team))


def team_id_from_display(league_id, season_nb, display_name) -> Column:
    """Team id from the name as displayed, so displayed and stored ids agree."""
    return team_id(league_id, season_nb, underscored(display_name))


def match_id(league_id, season_nb, division, h_team, v_team) -> Column:
    """The stored match id: context and the first 4 code points of each team name."""
    return F.concat(
        col(league_id), F.lit("_"), col(season_nb).cast("string"), F.lit("_"),
        col(division).cast("string"), F.lit("_"),
        F.trim(F.substring(col(h_team), 1, 4)), F.lit("_"),
        F.trim(F.substring(col(v_team), 1, 4)))


def integer_token(text, position: int) -> Column:
    """Token ``position`` (1-based) of ``text`` split on single spaces, as a bigint.

    Null unless the token is an optional sign followed by digits.
    """
    token = F.split_part(col(text), F.lit(" "), F.lit(position))
    return F.when(token.rlike(r"^[+-]?[0-9]+$"), token.try_cast("bigint"))


def normalize_label(label) -> Column:
    """Card label to bonus name: lower-case, white space removed, known rewrites."""
    out = F.regexp_replace(F.lower(col(label)), r"\s", "")
    for old, new in schemas.LABEL_REWRITES:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def is_known_bonus(bonus) -> Column:
    return F.coalesce(col(bonus).isin(schemas.KNOWN_BONUSES), F.lit(False))


def matchweek_of_label(label) -> Column:
    """Integer between the first '.' and the next '/' of a matchweek label.

    'Résultat J.5 /14', 'Résultat J. 5 / 14' and 'Résultat J.5/14' all give 5.
    """
    c = col(label)
    pattern = r"^[^.]*\.([^/]*)/"
    part = F.trim(F.regexp_extract(c, pattern, 1))
    return F.when(c.rlike(pattern) & part.rlike(r"^[0-9]+$"), part.try_cast("bigint"))
