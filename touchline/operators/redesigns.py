"""Match pages of site builds that name their classes anew.

A build renames every class but keeps the structure of the page. So a page of a match that
was also saved in the known layout lists the same elements in the same order, and element by
element tells which new name stands for which known one. Many pages vote; a page that was
corrected in between only loses the part after the first difference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions import pages as R
from touchline.operators import pages as P

ELEMENTS = "build string, url string, tags array<string>, classes array<string>"


def _elements(pages: DataFrame) -> DataFrame:
    return pages.select("build", "url", "html").where(F.col("html").isNotNull()) \
        .mapInArrow(R.list_elements, ELEMENTS)


def build_class_names(redesigned: DataFrame, pages: DataFrame) -> DataFrame:
    """(build, role, class_name, votes): what each build calls the elements that are read.

    A name counts only if each of the two, new and known, is the other's most frequent partner.
    """
    new = _elements(redesigned)
    known = _elements(pages.join(redesigned.select("url").distinct(), "url", "left_semi")
                      .withColumn("build", F.lit(None).cast("string"))).select(
        "url", F.col("tags").alias("known_tags"), F.col("classes").alias("known_classes")).distinct()
    differs = F.array_position(F.zip_with("tags", "known_tags", lambda a, b: a.eqNullSafe(b)), False)
    alike = F.when(differs == 0, F.size("tags")).otherwise(differs - 1).cast("int")
    votes = new.join(known, "url").select("build", F.inline(F.slice(
        F.arrays_zip(F.col("classes").alias("new"), F.col("known_classes").alias("old")),
        F.lit(1), alike)).alias("class_name", "known")) \
        .where(F.col("class_name").isNotNull() & F.col("known").isNotNull()) \
        .groupBy("build", "class_name", "known").agg(F.count(F.lit(1)).alias("votes"))
    # a build has few class names, so few rows are left from here on
    best = votes.groupBy("build", "known").agg(F.max(F.struct("votes", "class_name")).alias("best")) \
        .select("build", "known", "best.*")
    back = votes.groupBy("build", "class_name").agg(F.max(F.struct("votes", "known")).alias("best")) \
        .select("build", "class_name", "best.known")
    roles = F.create_map(*[F.lit(x) for role, known in R.MATCH_SELECTORS.items() for x in (known, role)])
    return best.join(back, ["build", "class_name", "known"]).select(
        "build", roles[F.col("known")].alias("role"), "class_name", "votes") \
        .where(F.col("role").isNotNull())


def usable_builds(names: DataFrame) -> DataFrame:
    """(build, selectors) of the builds whose names for all roles are known."""
    return names.groupBy("build").agg(F.map_from_entries(F.collect_list(
        F.struct("role", "class_name"))).alias("selectors")) \
        .where(F.size("selectors") == len(R.MATCH_SELECTORS))


def read_redesigned_pages(redesigned: DataFrame, builds: DataFrame) -> DataFrame:
    """Pages of the usable builds, parsed with their build's names, with a reject reason."""
    rows = redesigned.select(*P.KEY_CONTEXT, "url", "build", "html").join(builds, "build")
    return P.with_validation(P.parse_match_pages(rows, selectors_col="selectors"))


def _cards_of(side: str) -> Column:
    played = F.filter(P.cards_with_bonus(), lambda c: c["side"] == side)
    return F.array_sort(F.transform(played, lambda c: c["bonus"]))


def redesigned_matches(checked: DataFrame) -> DataFrame:
    """Match, goals and cards of every page without a reject reason."""
    return P.with_keys(checked.where(F.col("reason").isNull())).select(
        "page_id", "build", "match_id", "h_teamid", "v_teamid",
        P.goals_of("h").alias("h_total_goals"), P.goals_of("v").alias("v_total_goals"),
        _cards_of("h").alias("h_cards"), _cards_of("v").alias("v_cards"))
