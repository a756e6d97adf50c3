"""Which lines of each device were handled before, with one bit for each seq.

A row of a log (``sources.batch_log``) covers 32,768 seqs of a device in 4 kB, where a list of keys
would take as much for a few hundred. A busy device has as many rows as it has such ranges.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.sources import batch_log

SCHEMA = "device_id string, range bigint, bits binary"


def seen_bits(rows: DataFrame) -> DataFrame:
    """The bits of all (device_id, seq) in ``rows``."""
    return rows.groupBy("device_id", F.bitmap_bucket_number("seq").alias("range")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("seq")).alias("bits"))


def joined_bits(bits: DataFrame) -> DataFrame:
    """One row for each device and range, with the bits of all its rows."""
    return bits.groupBy("device_id", "range").agg(F.bitmap_or_agg("bits").alias("bits"))


def bits_of(spark: SparkSession, log: str, batches: Iterable[tuple[int, str]], device: Column) -> DataFrame:
    """The bits of all written ``batches`` (number, path of a table with ``device`` and seq).

    They are kept in ``log``, so each table is read once. Numbers rise.
    """
    known = batch_log.tables(spark, log)
    for number, path in batches:
        if not known or number > known[-1].last:
            batch_log.add_batch(seen_bits(spark.read.parquet(path).select(device.alias("device_id"), "seq")), log, number, joined_bits)
    return batch_log.read_batches(spark, log, SCHEMA)


def unseen(rows: DataFrame, bits: DataFrame) -> DataFrame:
    """The rows whose (device_id, seq) has no bit yet; a null device is one of its own."""
    known = joined_bits(bits).toDF("_device", "_range", "_bits")
    same = F.col("device_id").eqNullSafe(F.col("_device")) & (F.bitmap_bucket_number("seq") == F.col("_range"))
    marked = rows.join(known, same, "left").withColumn("_place", F.bitmap_bit_position("seq").cast("int"))
    byte = "cast(conv(hex(substring(_bits, cast(_place div 8 as int) + 1, 1)), 16, 10) as int)"
    return marked.where(f"_bits is null or shiftright({byte}, _place % 8) & 1 = 0").select(rows.columns)
