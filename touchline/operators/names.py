"""Which team a mistyped name means: a similarity join on edit distance.

A name cut into ``max_edits + 1`` pieces keeps at least one of them whole when somebody
makes ``max_edits`` slips, at most that many places away from where it was. So only names
that share such a piece are compared, and no request meets all teams of a large league.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import underscored
from touchline.functions.names import plain_names

LEAGUE = ["league_id", "season_nb"]


def _pieces(length: Column, max_edits: int) -> Column:
    """Number, start (from 1) and size of the pieces of a name of this length."""
    size, longer = F.floor(length / (max_edits + 1)), length % (max_edits + 1)
    return F.transform(F.sequence(F.lit(0), F.lit(max_edits)), lambda i: F.struct(
        i.alias("piece"),
        (i * size + F.greatest(i - (max_edits + 1 - longer), F.lit(0)) + 1).cast("int").alias("start"),
        (size + (i >= max_edits + 1 - longer).cast("int")).cast("int").alias("size")))


def _team_pieces(teams: DataFrame, max_edits: int) -> DataFrame:
    length = F.char_length("team_name")
    return teams.select("*", length.alias("length"), F.inline(_pieces(length, max_edits))).select(
        *LEAGUE, "team_id", "team_name", "length", "piece",
        F.substring("team_name", F.col("start"), F.col("size")).alias("letters"))


def _typed_pieces(typed: DataFrame, max_edits: int) -> DataFrame:
    """Every piece that a team's name can share with a typed one, for each length it can have."""
    length = F.char_length("typed")
    lengths = F.sequence(F.greatest(length - max_edits, F.lit(0)), length + max_edits)
    pieces = typed.withColumn("length", F.explode(lengths)) \
        .select(*LEAGUE, "typed", "length", F.inline(_pieces(F.col("length"), max_edits)))
    starts = F.sequence(F.greatest(F.col("start") - max_edits, F.lit(1)), F.col("start") + max_edits)
    return pieces.withColumn("at", F.explode(starts)).select(
        *LEAGUE, "typed", "length", "piece",
        F.substring("typed", F.col("at"), F.col("size")).alias("letters")).distinct()


def match_names_to_teams(requests: DataFrame, teams: DataFrame, max_edits: int = 2) -> DataFrame:
    """The teams of a request's league season whose names are closest to the one it gives.

    Names are compared in plain form and at most ``max_edits`` letters apart. ``status`` is
    found for one closest team, ambiguous for several and unknown for none. Each name is
    looked up once for a league season, however often it is asked.
    """
    parts = r"(?s)^([^_]*)_(-?[0-9]+)_(.*)$"
    ids = teams.select(underscored("team_id").alias("team_id")).distinct()
    named = ids.where(F.col("team_id").rlike(parts)).select(
        "team_id", F.regexp_extract("team_id", parts, 1).alias("league_id"),
        F.regexp_extract("team_id", parts, 2).cast("bigint").alias("season_nb"),
        plain_names(F.regexp_extract("team_id", parts, 3)).alias("team_name"))
    asked = requests.select("request_id", underscored("league_id").alias("league_id"), "season_nb",
                            plain_names("team_name").alias("typed"))
    typed = asked.where(F.col("typed") != "").select(*LEAGUE, "typed").distinct()
    close = _typed_pieces(typed, max_edits).join(
        _team_pieces(named, max_edits), [*LEAGUE, "length", "piece", "letters"]) \
        .select(*LEAGUE, "typed", "team_id", "team_name").distinct() \
        .withColumn("distance", F.levenshtein("typed", "team_name", max_edits)) \
        .where(F.col("distance") >= 0)
    found = close.groupBy(*LEAGUE, "typed", "distance").agg(F.collect_set("team_id").alias("ids")) \
        .groupBy(*LEAGUE, "typed").agg(F.min(F.struct("distance", F.array_sort("ids").alias("ids")))
                                       .alias("best"))
    ids = F.coalesce("best.ids", F.array().cast("array<string>"))
    status = F.when(F.size(ids) == 0, "unknown").when(F.size(ids) == 1, "found").otherwise("ambiguous")
    return asked.join(found, [*LEAGUE, "typed"], "left").select(
        "request_id", status.alias("status"), F.col("best.distance").alias("distance"),
        ids.alias("team_ids"))
