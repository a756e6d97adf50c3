"""Broker topics: Kafka when a broker is named, else a file-backed topic.

A file-backed topic is a Parquet table with the Kafka record schema (key, value, topic,
partition, offset, timestamp, timestampType), so every job downstream is the same for
both. The Kafka paths need the Kafka connector on the classpath.
"""

from __future__ import annotations

import datetime as dt
import functools
import operator
import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetlens import schemas
from fleetlens.sources import seen
from fleetlens.sources.marts import finished_folders
from fleetlens.sources.tables import read_table, stream_table

# A message's offset: number of its batch, task that wrote it, place within the task.
TASK_BITS, PLACE_BITS = 11, 28
TOPIC_PARTITIONS = 8


Offsets = Mapping[tuple[str, int], int]


def from_offsets(records: DataFrame, start: Offsets, others: bool = True) -> DataFrame:
    """Records at or above the start offset of their (topic, partition).

    Partitions that ``start`` doesn't name are read from their first record, or not at all unless
    ``others``. The conditions reach the scan, which passes over files of earlier offsets.
    """
    def at(topic: str, partition: int) -> Column:
        return (F.col("topic") == topic) & (F.col("partition") == partition)

    if not start and others:
        return records
    named = functools.reduce(operator.or_, (at(*p) & (F.col("offset") >= first) for p, first in start.items()), F.lit(False))
    return records.where(named | ~functools.reduce(operator.or_, (at(*p) for p in start), F.lit(False)) if others else named)


def offsets_since(records: DataFrame, moment: dt.datetime) -> Offsets:
    """The smallest offset of each (topic, partition) whose record has a timestamp at or after ``moment``."""
    found = (records.where(F.col("timestamp") >= F.lit(moment).cast("timestamp"))
             .groupBy("topic", "partition").agg(F.min("offset").alias("first")).collect())
    return {(r["topic"], r["partition"]): r["first"] for r in found}


def read_topic(spark: SparkSession, topic: str | None, root: str | None = None,
               kafka: Mapping[str, str] | None = None, streaming: bool = True,
               starting_offsets: str | Offsets = "earliest",
               max_records_per_trigger: int | None = None) -> DataFrame:
    """Records of ``topic`` (all topics when None) as a stream or a batch.

    ``kafka`` holds connector options (at least ``kafka.bootstrap.servers``); without it
    the records come from ``<root>/topic_messages.parquet``. ``starting_offsets`` may give a first
    offset for any (topic, partition); others start at their earliest record.
    """
    chosen = {} if isinstance(starting_offsets, str) else starting_offsets
    if kafka is not None:
        reader = spark.readStream if streaming else spark.read
        reader = reader.format("kafka").options(**kafka)
        if topic is not None:
            reader = reader.option("subscribe", topic)
        reader = reader.option("startingOffsets", "earliest" if chosen else starting_offsets)
        if streaming and max_records_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_records_per_trigger)
        return from_offsets(reader.load(), chosen)
    if root is None:
        raise ValueError("name a Kafka broker or a folder holding topic_messages")
    df = stream_table(spark, root, "topic_messages") if streaming else \
        read_table(spark, root, "topic_messages")
    return from_offsets(df if topic is None else df.where(F.col("topic") == topic), chosen)


def read_appended(spark: SparkSession, path: str) -> DataFrame:
    """Records that ``append_new`` wrote: the record schema and ``seq``, the device's seq."""
    schema = T.StructType([*schemas.TOPIC_MESSAGES.fields, T.StructField("seq", T.LongType())])
    found = finished_folders(spark, path)
    return spark.read.schema(schema).parquet(*found) if found else spark.createDataFrame([], schema)


def append_new(payloads: DataFrame, topic: str, path: str) -> None:
    """Append the messages ``(device_id, seq, payload)`` that the file-backed topic lacks.

    A message is known by its device and seq, so a repeated batch or a rerun appends nothing,
    and a batch that broke off leaves nothing behind that readers see. What was sent is kept as
    one bit a message, so the topic itself isn't read again. A device keeps one partition. Offsets
    are unique there, with gaps, and rise with the device's seq within a batch and from batch to
    batch. One writer at a time.
    """
    spark = payloads.sparkSession
    written = sorted(finished_folders(spark, path))
    number = len(written)
    if number >= 1 << (63 - TASK_BITS - PLACE_BITS):
        raise ValueError(f"no offsets left in {path}")
    new = payloads.dropDuplicates(["device_id", "seq"])
    if number:
        new = seen.unseen(new, seen.bits_of(spark, f"{path}-seen", enumerate(written), F.col("key").cast("string")))
    tasks = min(1 << TASK_BITS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    order = ["partition", "key", "seq"]
    new = new.select(F.col("device_id").cast("binary").alias("key"), F.col("payload").cast("binary").alias("value"),
                     F.lit(topic).alias("topic"), "seq",
                     F.pmod(F.hash("device_id"), F.lit(TOPIC_PARTITIONS)).cast("int").alias("partition"))
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    place = F.when(place < 1 << PLACE_BITS, place).otherwise(
        F.raise_error(F.lit("too many messages in one task; raise spark.sql.shuffle.partitions")).cast("long"))
    first = F.shiftleft(F.lit(number).cast("long") * (1 << TASK_BITS) + F.spark_partition_id(), PLACE_BITS)
    (new.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
     .select("key", "value", "topic", "partition", (first + place).alias("offset"),
             F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"), "seq")
     .write.parquet(f"{path}/{number:08d}-{uuid.uuid4().hex}"))


def forward_topic(spark: SparkSession, path: str, checkpoint: str, options: Mapping[str, str],
                  sink: str = "kafka", available_now: bool = True) -> StreamingQuery:
    """Send what ``append_new`` adds to the topic at ``path`` on to a broker, each message once read.

    ``options`` are those of the sink, for Kafka ``kafka.bootstrap.servers`` at least. Keys keep a
    device's messages in one partition.
    """
    records = (spark.readStream.schema(schemas.TOPIC_MESSAGES).parquet(f"{path}/*").select("key", "value", "topic"))
    writer = records.writeStream.format(sink).options(**options).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
