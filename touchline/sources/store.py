"""The stored games and bonus tables, and the file operations that keep them whole.

Every run writes all its tables into one folder, which a single rename makes visible::

    commits/run=g000000-<run>/table=games/season_nb=<n>/...   games rows (+ page_id)
    commits/run=g000000-<run>/table=bonus/season_nb=<n>/...   bonus rows (+ page_id, match key)
    commits/run=g000000-<run>/table=quarantine/               rejected pages with their reason
    batches/<run>/                                            parsed rows of one ingest run

A run that stops before its rename leaves nothing that a reader sees. A job that rewrites
the whole store commits under the next number after the ``g``; readers take the folders
with the highest one, so they see either all old tables or all new ones. Folder moves go
through the Hadoop FileSystem API, so a commit is one rename on HDFS-like stores.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import schemas

GAMES = "games"
BONUS = "bonus"
QUARANTINE = "quarantine"
BATCHES = "batches"
COMMITS = "commits"

GAMES_STORED = ["page_id"] + schemas.GAMES_COLUMNS
BONUS_KEY_TAIL = ["league_id", "season_nb", "division", "game_season_nb", "h_teamid", "v_teamid"]
BONUS_STORED = ["page_id", "match_id"] + schemas.BONUS_COLUMNS + BONUS_KEY_TAIL


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def list_dirs(spark: SparkSession, path: str) -> list:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def generation(spark: SparkSession, store_dir: str) -> int:
    """The number that the folders of the store's current state share."""
    names = list_dirs(spark, os.path.join(store_dir, COMMITS))
    return max((int(n[5:11]) for n in names), default=0)


def committed(spark: SparkSession, store_dir: str, run: str) -> bool:
    return any(n[12:] == run for n in list_dirs(spark, os.path.join(store_dir, COMMITS)))


def commit(spark: SparkSession, store_dir: str, run: str, rewrite: bool = False,
           **tables: DataFrame) -> None:
    """Write ``tables`` together and make them visible in one step.

    With ``rewrite`` they replace everything stored so far, or for ``read_seasons`` the
    seasons that they hold. What they replace stays on disk. A rewrite fails if another run
    commits while it is written, as it doesn't have that run's rows. A run that is committed
    already is left as it is.
    """
    if committed(spark, store_dir, run):
        return
    before = list_dirs(spark, os.path.join(store_dir, COMMITS))
    number = generation(spark, store_dir) + int(rewrite)
    incoming = os.path.join(store_dir, "_incoming", f"{run}-{uuid.uuid4().hex[:8]}")
    for table, rows in tables.items():
        append(rows, os.path.join(incoming, f"table={table}"),
               ("season_nb",) if "season_nb" in rows.columns else ())
    if rewrite and list_dirs(spark, os.path.join(store_dir, COMMITS)) != before:
        raise RuntimeError(f"{store_dir} changed during the rewrite; run it again")
    rename(spark, incoming, os.path.join(store_dir, COMMITS, f"run=g{number:06d}-{run}"))


def read_committed(spark: SparkSession, store_dir: str, table: str, schema) -> DataFrame:
    """All committed rows of a table; empty when no run has written it."""
    base = os.path.join(store_dir, COMMITS)
    pattern = os.path.join(base, f"run=g{generation(spark, store_dir):06d}-*", f"table={table}")
    fs, p = _fs(spark, pattern)
    if not fs.globStatus(p):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", base).parquet(pattern).select(
        *schema.fieldNames())


def read_seasons(spark: SparkSession, store_dir: str, table: str, schema) -> DataFrame:
    """A table stored season by season: of each season the rows of its last commit."""
    base, latest = os.path.join(store_dir, COMMITS), {}
    for run in sorted(list_dirs(spark, base)):
        folder = os.path.join(base, run, f"table={table}")
        latest |= {season: os.path.join(folder, season) for season in list_dirs(spark, folder)}
    if not latest:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", base).parquet(*latest.values()).select(
        *schema.fieldNames())


def compact(spark: SparkSession, store_dir: str) -> None:
    """Fold the files of all commits into one commit; readers keep working all the while."""
    base = os.path.join(store_dir, COMMITS)
    runs = [n for n in list_dirs(spark, base) if int(n[5:11]) == generation(spark, store_dir)]
    tables = {t[6:] for run in runs for t in list_dirs(spark, os.path.join(base, run))}
    commit(spark, store_dir, f"compact-{uuid.uuid4().hex[:12]}", rewrite=True, **{
        t: spark.read.option("basePath", base).option("mergeSchema", "true").parquet(
            *[os.path.join(base, run, f"table={t}") for run in runs
              if exists(spark, os.path.join(base, run, f"table={t}"))]).drop("run", "table")
        for t in sorted(tables)})


def append(df: DataFrame, path: str, partition_by=("season_nb",)) -> None:
    """Add files to a table folder; existing files are never touched.

    Rows are sorted by league and division inside each task, so Parquet
    row-group statistics let league and team filters skip data (team ids
    start with their league id).
    """
    order = [c for c in ("league_id", "division", "h_teamid") if c in df.columns]
    if partition_by:  # few files per season, and several tasks for a large one
        df = df.hint("rebalance", *partition_by)
    if order:
        df = df.sortWithinPartitions(*(list(partition_by or []) + order))
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def import_history(spark: SparkSession, store_dir: str, games: DataFrame,
                   bonus: DataFrame) -> None:
    """Start a store from history files in the old layout (once per store).

    Bonus rows of the old layout carry only ``match_id``; their match-key
    columns stay null. ``season_nb`` for partitioning is taken from the games
    rows of the same match_id when it is unique, else left null.
    """
    if committed(spark, store_dir, "history"):
        return
    g = games.select(F.lit(None).cast("bigint").alias("page_id"), *schemas.GAMES_COLUMNS)
    seasons = games.groupBy("match_id").agg(F.min("season_nb").alias("_s"),
                                            F.max("season_nb").alias("_t"))
    b = bonus.join(seasons, "match_id", "left").select(
        F.lit(None).cast("bigint").alias("page_id"), "match_id", *schemas.BONUS_COLUMNS,
        *[F.lit(None).cast("string" if c.endswith("teamid") or c == "league_id" else "bigint")
          .alias(c) if c != "season_nb" else
          F.when(F.col("_s") == F.col("_t"), F.col("_s")).alias("season_nb")
          for c in BONUS_KEY_TAIL])
    commit(spark, store_dir, "history", games=g, bonus=b)


def games_schema():
    from pyspark.sql.types import LongType, StructField, StructType
    return StructType([StructField("page_id", LongType())] + schemas.GAMES_HISTORY.fields)


def read_games(spark: SparkSession, store_dir: str) -> DataFrame:
    return read_committed(spark, store_dir, GAMES, games_schema()).select(*GAMES_STORED)


def bonus_schema():
    from pyspark.sql.types import LongType, StringType, StructField, StructType
    tail = [StructField(c, StringType() if c in ("league_id", "h_teamid", "v_teamid")
                        else LongType()) for c in BONUS_KEY_TAIL]
    return StructType([StructField("page_id", LongType())] + schemas.BONUS_HISTORY.fields + tail)


def read_bonus(spark: SparkSession, store_dir: str) -> DataFrame:
    return read_committed(spark, store_dir, BONUS, bonus_schema()).select(*BONUS_STORED)


def read_quarantine(spark: SparkSession, store_dir: str) -> DataFrame:
    from pyspark.sql.types import LongType, StringType, StructField, StructType
    schema = StructType([StructField("page_id", LongType())] + [
        StructField(c, StringType()) for c in ("url", "reason", "detail")])
    return read_committed(spark, store_dir, QUARANTINE, schema)


def committed_pages(spark: SparkSession, store_dir: str, batch: DataFrame) -> DataFrame:
    """page_id of the pages that an earlier run stored or rejected, as far as ``batch`` needs them.

    Only ids between the batch's smallest and largest are read. Ids rise with time, so most
    files of a large store are skipped by their statistics.
    """
    low, high = batch.agg(F.min("page_id"), F.max("page_id")).first()
    return read_games(spark, store_dir).select("page_id").unionByName(
        read_quarantine(spark, store_dir).select("page_id")) \
        .where(F.col("page_id").between(low, high))
