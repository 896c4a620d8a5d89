"""Session settings and the shared folder where jobs keep written tables.

Jobs that write (ingest, upsert, export, streaming sinks) keep their files under
one *store* folder. It comes from the session: ``touchline.store.dir`` when set,
else a ``touchline`` folder inside ``spark.checkpoint.dir``, the folder a cluster
shares between all executors. A session with neither is refused: a folder of one
machine would be invisible to the others.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

STORE_CONF = "touchline.store.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"
# Tasks that pages are spread over before they are parsed. For tables in fewer Parquet row
# groups than there are cores; unset, pages are parsed where they are read.
PARSE_TASKS_CONF = "touchline.parse.tasks"

# Settings that matter at any scale: adaptive re-planning (skew splits, partition
# coalescing, runtime broadcast of small sides), a UTC clock for calendar days.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # saved pages run up to ~160 kB: keep Arrow batches to the Python parse small
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.ui.enabled": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with the settings the jobs assume (for tests and trials).

    ``checkpoint_dir`` is taken only where ``spark.checkpoint.dir`` is unset.
    """
    builder = SparkSession.builder.master(f"local[{cores}]").appName("touchline")
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.conf.get(CHECKPOINT_CONF, None):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder that the session shares between all executors."""
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise ValueError(f"Set {CHECKPOINT_CONF} (or {STORE_CONF}) to a folder that all "
                         "executors can reach when you build the Spark session.")
    return path


def store_root(spark: SparkSession) -> str:
    path = spark.conf.get(STORE_CONF, None)
    if path:
        return path
    return os.path.join(shared_dir(spark), "touchline")


def fresh_store(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of a writing job."""
    return os.path.join(store_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder of the store and read back.

    Cuts the lineage, so a lost executor costs no more than its running tasks, and
    lets adaptive execution split a hot key in joins with the result.
    """
    path = fresh_store(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
