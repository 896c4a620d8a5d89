"""Folders of match pages saved as one HTML file each, named by page_id."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Fields of Spark's binaryFile source, which a stream has to state.
FILES = "path string, modificationTime timestamp, length long, content binary"
FILES_PER_TASK = 1000


def _pages(files: DataFrame) -> DataFrame:
    return files.select(
        F.regexp_extract("path", r"([0-9]+)\.html$", 1).try_cast("bigint").alias("page_id"),
        F.col("content").cast("string").alias("html"), F.col("length").alias("bytes"))


def _files(spark: SparkSession, folder: str) -> tuple[DataFrame, list[str]]:
    """The files with content, and the paths of all files. Spark alone would read 32 files a task."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.html").load(folder)
    joined = spark.sparkContext._jvm.org.apache.hadoop.util.StringUtils.join(  # one call, not one a file
        "\n", files._jdf.inputFiles())
    paths = joined.split("\n") if joined else []
    return files.coalesce(max(len(paths) // FILES_PER_TASK, spark.sparkContext.defaultParallelism)), paths


def _empty(files: DataFrame, paths: list[str]) -> DataFrame:
    names = [(unquote(f.rsplit("/", 1)[1]),) for f in paths]
    read = files.select(F.regexp_extract("path", "([^/]+)$", 1).alias("path"))
    empty = files.sparkSession.createDataFrame(names, "path string").join(read, "path", "left_anti")
    return _pages(empty.select("path", F.lit(b"").alias("content"), F.lit(0).cast("long").alias("length")))


def empty_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the folder's empty files, which Spark's file sources leave out.

    They are the listed names without a row. Only names and sizes are compared; no text is read.
    """
    return _empty(*_files(spark, folder))


def page_folder(spark: SparkSession, folder: str) -> DataFrame:
    """page_id, html and size of every ``.html`` file of a folder, read as UTF-8.

    The text is the file's whole content, unchanged; an empty file gives the empty text. A
    name that doesn't end in a number gives a null page_id. Other files are ignored.
    """
    files, paths = _files(spark, folder)
    return _pages(files).unionByName(_empty(files, paths))


def page_folder_stream(spark: SparkSession, folder: str, files_per_batch: int = 100_000) -> DataFrame:
    """The rows of all files but empty ones as a stream, which picks up files as they are added."""
    return _pages(spark.readStream.format("binaryFile").schema(FILES)
                  .option("pathGlobFilter", "*.html").option("maxFilesPerTrigger", files_per_batch)
                  .load(folder))
