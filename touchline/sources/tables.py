"""Input tables read with declared schemas.

Every reader takes the folder holding the tables and returns a DataFrame with
the layout of :mod:`touchline.schemas`; Spark prunes the columns a job does not
select and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import schemas


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (by column name)."""
    schema = schemas.TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def match_pages(spark, tables_dir):
    return read_table(spark, tables_dir, "match_pages")


def results_pages(spark, tables_dir):
    return read_table(spark, tables_dir, "results_pages")


def leagues(spark, tables_dir):
    return read_table(spark, tables_dir, "leagues")


def teams(spark, tables_dir):
    return read_table(spark, tables_dir, "teams")


def allowances(spark, tables_dir):
    return read_table(spark, tables_dir, "allowances")


def crawled_pages(spark, tables_dir):
    return read_table(spark, tables_dir, "pages")


def _read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """A stored table in its own layout, or an empty one when nothing is stored yet."""
    try:
        raw = spark.read.parquet(path)
    except Exception as exc:  # missing store: no history yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) \
                or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise
    cols = []
    for field in schema.fields:
        if field.name in raw.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def games_history(spark, tables_dir):
    """Stored games rows in the old layout, counters cast to bigint."""
    return _read_or_empty(spark, table_path(tables_dir, "games_history"), schemas.GAMES_HISTORY)


def bonus_history(spark, tables_dir):
    """Stored bonus rows in the old layout, counters cast to bigint."""
    return _read_or_empty(spark, table_path(tables_dir, "bonus_history"), schemas.BONUS_HISTORY)


def renamed(spark: SparkSession, tables_dir: str, name: str, schema,
            names: dict[str, str] = schemas.EXPORT_NAMES) -> DataFrame:
    """A table with column names of its own, in the layout ``schema``.

    ``names`` maps its names to those of the layout. A column of the layout that the table
    lacks and no mapping explains is an error, so no counter is lost in silence.
    """
    raw = spark.read.parquet(table_path(tables_dir, name))
    raw = raw.withColumnsRenamed({old: new for old, new in names.items() if old in raw.columns})
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"{name} has no column {', '.join(missing)}; name the columns that "
                         "hold them")
    return raw.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def read_stored(spark: SparkSession, path: str, schema) -> DataFrame:
    """Any stored table folder in a known layout; empty when absent."""
    return _read_or_empty(spark, path, schema)


def load_allowances_json(spark: SparkSession, path: str) -> DataFrame:
    """Allowances from the game's nested JSON (``{"6_players": {"valise": 1, ...}, ...}``).

    The file is read whole, parsed with ``from_json`` into a map of maps and
    exploded twice into the allowances layout.
    """
    raw = spark.read.text(path, wholetext=True)
    nested = raw.select(F.from_json("value", "map<string, map<string, bigint>>").alias("m"))
    sizes = nested.select(F.explode("m").alias("size_key", "stock"))
    return sizes.select(
        F.regexp_extract("size_key", r"^([0-9]+)_players$", 1).cast("int").alias("nb_players"),
        F.explode("stock").alias("bonus", "allowance"))


def match_pages_from_files(spark: SparkSession, html_glob: str, manifest: DataFrame) -> DataFrame:
    """Match pages saved as one HTML file each, in the ``match_pages`` layout.

    ``manifest`` gives each file's context: ``file_name`` (the base name of the
    file) plus the match_pages columns other than html. Files are read whole
    (one row per file) and joined to the manifest on their name; a manifest
    row whose file is missing keeps a null html, which validation rejects.
    """
    files = spark.read.text(html_glob, wholetext=True).select(
        F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)$", 1).alias("file_name"),
        F.col("value").alias("html"))
    joined = manifest.join(files, "file_name", "left")
    return joined.select(*[F.col(f.name).cast(f.dataType) for f in schemas.MATCH_PAGES.fields])
