"""How many people any period of months saw, from one small stored summary for each month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators import pages as P

# Sketches of 2^14 counters: a standard error below 1 %, 16 kB a month at most.
PRECISION = 14
SUMMARIES = "month date, pages bigint, managers binary, scorers binary"


def month_of(fetched_at="fetched_at"):
    return F.trunc(fetched_at, "month")


def month_summaries(pages: DataFrame) -> DataFrame:
    """Per month: ingestible pages, and sketches of the names of managers and scorers on them."""
    valid = P.ingestible(P.page_rows(pages, P.FULL_CONTEXT)).select(
        month_of().alias("month"),
        F.array(F.get(f"{P.PAGE}.managers", 0), F.get(f"{P.PAGE}.managers", 3)).alias("managers"),
        F.transform(f"{P.PAGE}.scorers", lambda s: s["name"]).alias("scorers"))
    none = F.lit(None).cast("string")

    def row(page: int, manager: Column, scorer: Column) -> Column:
        return F.struct(F.lit(page).alias("page"), manager.alias("manager"), scorer.alias("scorer"))

    # one row for each name, and one without a name that counts the page
    rows = valid.select("month", F.inline(F.concat(
        F.array(row(1, none, none)), F.transform("managers", lambda m: row(0, m, none)),
        F.transform("scorers", lambda s: row(0, none, s)))))
    return rows.groupBy("month").agg(
        F.sum("page").cast("bigint").alias("pages"),
        F.hll_sketch_agg("manager", PRECISION).alias("managers"),
        F.hll_sketch_agg("scorer", PRECISION).alias("scorers"))


def reach_by_period(summaries: DataFrame) -> DataFrame:
    """Pages, managers and scorers of every period from one month to the same or a later one."""
    months = summaries.select(F.col("month").alias("first_month")).distinct()
    last = months.withColumnRenamed("first_month", "last_month")
    # months are few: the longest archive has some hundreds
    periods = months.join(last, F.col("first_month") <= F.col("last_month"))
    inside = periods.join(summaries, F.col("month").between(F.col("first_month"), F.col("last_month")))
    return inside.groupBy("first_month", "last_month").agg(
        F.sum("pages").alias("pages"),
        F.hll_sketch_estimate(F.hll_union_agg("managers")).alias("managers"),
        F.hll_sketch_estimate(F.hll_union_agg("scorers")).alias("scorers"))
