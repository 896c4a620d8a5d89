"""A filter of fixed size that lets rows with wanted keys through before a join moves them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITMAP_BITS = 32768  # of one bitmap that Spark's bitmap functions build


def mark_likely(rows: DataFrame, keys: DataFrame, columns: list[str], mark: str,
                bitmaps: int = 4096) -> DataFrame:
    """``rows`` with a column ``mark``: true where ``keys`` may have the value of ``columns``.

    False is certain. The keys set bits in ``bitmaps`` bitmaps of 4 kB, which all tasks get,
    so no row moves. Their size doesn't depend on the data: with more keys than bits most
    rows are marked. Follow with a join for an exact answer.
    """
    bit = F.pmod(F.xxhash64(*columns), F.lit(bitmaps * BITMAP_BITS))
    found = keys.select(bit.alias("bit")) \
        .groupBy(F.bitmap_bucket_number(F.col("bit")).alias("_bitmap")) \
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(F.col("bit"))).alias("bitmap"))
    position = F.bitmap_bit_position(bit).cast("int")
    byte = F.conv(F.hex(F.substr("bitmap", F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10)
    is_set = F.getbit(byte.cast("int"), position % 8) == 1
    return rows.withColumn("_bitmap", F.bitmap_bucket_number(bit)) \
        .join(F.broadcast(found), "_bitmap", "left") \
        .select(*rows.columns, F.coalesce(is_set, F.lit(False)).alias(mark))


def likely_rows(rows: DataFrame, keys: DataFrame, columns: list[str],
                bitmaps: int = 4096) -> DataFrame:
    """The rows whose ``columns`` have a value that ``keys`` has, and a few others."""
    return mark_likely(rows, keys, columns, "likely", bitmaps).where("likely").drop("likely")
