"""Bonus stock, bonuses played and the remaining-bonus report.

The report pairs every games row with every bonus row of the same key (an
inner join where repeats multiply). Rather than materialise those pairs --
k copies on each side would give k^2 rows, and one hot key could hold a third
of the table -- both sides are first aggregated on the join key: the games
side to a row count per (key, home team, visitor team), the bonus side to the
sum of its counters. ``count x sums`` per key is exactly what summing over the
pairs gives, with one small record per key entering the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline import schemas


def size_ok(column: str = "nb_players"):
    """True for a league size the game allows."""
    return F.col(column).isin(schemas.VALID_SIZES)


def _counter(side: str, bonus: str) -> str:
    return f"{side}_{schemas.COUNTER_SUFFIX.get(bonus, bonus)}"


def allowance_grid(allowances: DataFrame, bonuses=None) -> DataFrame:
    """Every valid league size x bonus, with the table's stock or 0 (32 rows)."""
    bonuses = bonuses or schemas.QUERIED_BONUSES
    spark = allowances.sparkSession
    grid = spark.createDataFrame(
        [(n, b) for n in schemas.VALID_SIZES for b in bonuses],
        T.StructType([T.StructField("nb_players", T.IntegerType()),
                      T.StructField("bonus", T.StringType())]))
    stock = allowances.groupBy("nb_players", "bonus").agg(F.max("allowance").alias("allowance"))
    return (grid.join(stock, ["nb_players", "bonus"], "left")
            .select("nb_players", "bonus",
                    F.coalesce(F.col("allowance"), F.lit(0)).cast("bigint").alias("allowance")))


def allowances_from_mapping(spark: SparkSession, mapping=None) -> DataFrame:
    """An allowances table from a size -> bonus -> stock mapping."""
    mapping = mapping or schemas.DEFAULT_ALLOWANCES
    rows = [(int(n), b, int(a)) for n, stock in mapping.items() for b, a in stock.items()]
    return spark.createDataFrame(rows, "nb_players int, bonus string, allowance bigint")


def distinct_sized_teams(teams: DataFrame) -> DataFrame:
    """Distinct (team_id, nb_players) rows with a valid league size."""
    return teams.where(size_ok()).select("team_id", "nb_players").distinct()


def priced_teams(teams: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the roster into priceable ids (one valid size) and rejected rows with a reason.

    Returns ``(team_id, nb_players)`` with one row per priced id, and ``(team_id,
    nb_players, reason)`` with every roster row that has no size, an invalid size, or an id
    entered with several sizes. A row without a size is rejected even if another row
    gives its id one.
    """
    per_id = teams.groupBy("team_id").agg(F.min("nb_players").alias("low"),
                                          F.max("nb_players").alias("high"))
    good = per_id.where((F.col("low") == F.col("high")) & F.col("low").isin(schemas.VALID_SIZES)) \
        .select("team_id", F.col("low").alias("nb_players"))
    several = per_id.where(F.col("low") != F.col("high")).select("team_id", F.lit(True).alias("many"))
    reason = (F.when(F.col("nb_players").isNull(), "no_size").when(F.col("many"), "several_sizes")
              .when(~F.col("nb_players").isin(schemas.VALID_SIZES), "invalid_size"))
    rejected = teams.join(several, "team_id", "left").select("team_id", "nb_players",
                                                             reason.alias("reason"))
    return good, rejected.where(F.col("reason").isNotNull())


def starting_stock(teams: DataFrame, grid: DataFrame) -> DataFrame:
    """(team_id, nb_players, bonus, allowance) for each team and tracked bonus."""
    # the grid has one row per valid size and bonus: a fixed, tiny table
    return distinct_sized_teams(teams).join(F.broadcast(grid), "nb_players") \
        .select("team_id", "nb_players", "bonus", "allowance")


def _side_sums(games: DataFrame, bonus: DataFrame, on: list, bonuses) -> DataFrame:
    """Per joined (games row, bonus row) pairs, summed per team and side, wide.

    Both sides are first aggregated on the join key, so the join sees one
    record per key and side instead of every pair.
    """
    counters = [_counter(s, b) for s in ("h", "v") for b in bonuses]
    bonus_sums = bonus.groupBy(*on).agg(*[F.sum(c).alias(c) for c in counters])
    team_cols = [c for c in ("h_teamid", "v_teamid") if c not in on]
    game_counts = games.groupBy(*on, *team_cols).agg(F.count(F.lit(1)).alias("_rows"))
    joined = game_counts.join(bonus_sums, on, "inner")
    sides = joined.select(F.inline(F.array(*[
        F.struct(F.col(f"{s}_teamid").alias("team_id"), F.lit(s).alias("side"),
                 *[(F.col("_rows") * F.col(_counter(s, b))).alias(b) for b in bonuses])
        for s in ("h", "v")])))
    return sides.groupBy("team_id", "side").agg(*[F.sum(b).alias(b) for b in bonuses])


def _played_wide(games: DataFrame, bonus: DataFrame, on: list, bonuses) -> DataFrame:
    """Per team: home plus away sums over the joined pairs, one column per bonus."""
    return _side_sums(games, bonus, on, bonuses).groupBy("team_id").agg(
        *[F.sum(b).alias(b) for b in bonuses])


def played_by_side(games: DataFrame, bonus: DataFrame, on: list, bonuses=None) -> DataFrame:
    """(team_id, side, bonus, played) for every team and side with a joined row."""
    bonuses = bonuses or schemas.QUERIED_BONUSES
    return _long(_side_sums(games, bonus, on, bonuses), ["team_id", "side"], bonuses, "played")


def _long(wide: DataFrame, ids: list, bonuses, value: str) -> DataFrame:
    return wide.select(*ids, F.inline(F.array(*[
        F.struct(F.lit(b).alias("bonus"), F.coalesce(F.col(b), F.lit(0)).cast("bigint")
                 .alias(value)) for b in bonuses])))


def played(games: DataFrame, bonus: DataFrame, on: list, bonuses=None) -> DataFrame:
    """(team_id, bonus, played): home plus away sums over the joined rows."""
    bonuses = bonuses or schemas.QUERIED_BONUSES
    return _long(_played_wide(games, bonus, on, bonuses), ["team_id"], bonuses, "played")


def remaining(sized_teams: DataFrame, played_wide: DataFrame, grid: DataFrame, bonuses=None,
              keep_size: bool = False) -> DataFrame:
    """Stock minus played, unclamped; a team that never played keeps its full stock.

    ``sized_teams`` holds distinct (team_id, nb_players) rows and ``played_wide``
    one row per team with a column per bonus: they join on team_id (both sides
    one row per team), and only then expand to one row per bonus, picking the
    stock from the fixed 32-row grid.
    """
    bonuses = bonuses or schemas.QUERIED_BONUSES
    joined = sized_teams.join(played_wide, "team_id", "left")
    cells = joined.select("team_id", "nb_players", F.inline(F.array(*[
        F.struct(F.lit(b).alias("bonus"),
                 F.coalesce(F.col(b), F.lit(0)).cast("bigint").alias("played"))
        for b in bonuses])))
    out = cells.join(F.broadcast(grid), ["nb_players", "bonus"]).withColumn(
        "remaining", (F.col("allowance") - F.col("played")).cast("bigint"))
    cols = ["team_id"] + (["nb_players"] if keep_size else []) + \
        ["bonus", "allowance", "played", "remaining"]
    return out.select(*cols)


def remaining_report(games: DataFrame, bonus: DataFrame, teams: DataFrame, allowances: DataFrame,
                     on=None, keep_size: bool = False) -> DataFrame:
    """Remaining stock of every queried bonus for every (team_id, nb_players) of ``teams``.

    ``on`` is the join key of games and bonus rows: the full match key by
    default, or ``["match_id"]`` to pair stored history as it has always been read.
    """
    on = on or schemas.MATCH_KEY
    grid = allowance_grid(allowances)
    wide = _played_wide(games, bonus, on, schemas.QUERIED_BONUSES)
    return remaining(distinct_sized_teams(teams), wide, grid, keep_size=keep_size)


def page_played_wide(rows: DataFrame, bonuses=None) -> DataFrame:
    """Bonuses played per team from rows carrying both games and bonus values.

    ``rows`` holds, per ingestible page, its match key and counters. Pairing
    every games row with every bonus row of the same match key gives, per key,
    (pages with the key) x (sum of their counters); one aggregation computes it.
    """
    bonuses = bonuses or schemas.QUERIED_BONUSES
    counters = [_counter(s, b) for s in ("h", "v") for b in bonuses]
    per_key = rows.groupBy(*schemas.MATCH_KEY).agg(
        F.count(F.lit(1)).alias("pages"), *[F.sum(c).alias(c) for c in counters])
    return played_wide_from_key_sums(per_key, bonuses)


def played_wide_from_key_sums(per_key: DataFrame, bonuses=None) -> DataFrame:
    """Per team played counts from per-match-key (pages, summed counters) rows."""
    bonuses = bonuses or schemas.QUERIED_BONUSES
    sides = per_key.select(F.inline(F.array(*[
        F.struct(F.col(f"{s}_teamid").alias("team_id"),
                 *[(F.col("pages") * F.col(_counter(s, b))).alias(b) for b in bonuses])
        for s in ("h", "v")])))
    return sides.groupBy("team_id").agg(*[F.sum(b).alias(b) for b in bonuses])


# -- reference SQL (DuckDB, tables registered as views under their names) -------

ALLOWANCE_GRID_CTE = """
sizes AS (SELECT CAST(s AS INTEGER) AS nb_players FROM (VALUES (4), (6), (8), (10)) v(s)),
tracked AS (SELECT b AS bonus FROM (VALUES ('valise'), ('ubereats'), ('suarez'), ('zahia'),
    ('miroir'), ('chapron'), ('tonton'), ('decat')) v(b)),
stock AS (SELECT nb_players, bonus, max(allowance) AS allowance FROM allowances GROUP BY ALL),
grid AS (
    SELECT s.nb_players, t.bonus, CAST(coalesce(st.allowance, 0) AS BIGINT) AS allowance
    FROM sizes s CROSS JOIN tracked t
    LEFT JOIN stock st ON st.nb_players = s.nb_players AND st.bonus = t.bonus)
"""

LOAD_ALLOWANCE_GRID_SQL = "WITH " + ALLOWANCE_GRID_CTE + "SELECT * FROM grid"

STARTING_STOCK_PER_TEAM_SQL = "WITH " + ALLOWANCE_GRID_CTE + """,
sized AS (SELECT DISTINCT team_id, nb_players FROM teams WHERE nb_players IN (4, 6, 8, 10))
SELECT t.team_id, t.nb_players, g.bonus, g.allowance FROM sized t JOIN grid g USING (nb_players)
"""
