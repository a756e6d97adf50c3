"""Streams into and out of the marts.

- ``resource_topic_to_mart``: resource records -> resource mart (append).
- ``error_topic_to_mart``: error-log records -> error mart (append), optionally decoded.
- ``capture_ingest``: capture lines -> channel-partitioned table plus quarantine.
- ``mart_change_tail``: change feed -> insert events after a moment (append).
- ``live_status``: change feed -> one status row per device (update mode).
- ``live_feed``: documents that the marts receive -> one tagged feed (append).
- ``replay_topic``: a topic's backlog up to now, resuming from committed offsets.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fleetlens import schemas
from fleetlens.functions import codecs
from fleetlens.operators import feeds as FD
from fleetlens.operators import lines as L
from fleetlens.operators import messages as M
from fleetlens.sources import batch_log, marts, seen
from fleetlens.streaming import results


def resource_topic_to_mart(records: DataFrame, mart: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Append one stored document per resource record to the resource mart."""
    docs = M.resource_documents(
        M.decode_payloads(records, schemas.RESOURCE_TOPIC).drop("topic"))
    return marts.append_stream(docs, mart, checkpoint, available_now=available_now)


def error_topic_to_mart(records: DataFrame, mart: str, checkpoint: str, decode: bool = False,
                        available_now: bool = True) -> StreamingQuery:
    """Append one split error record per error-log record to the error mart."""
    recs = M.error_records(M.decode_payloads(records, schemas.ERROR_TOPIC).drop("topic"),
                           decode=decode)
    return marts.append_stream(recs, mart, checkpoint, available_now=available_now)


def capture_validity(lines: DataFrame) -> DataFrame:
    """Add ``reason``: why a capture row cannot be ingested, or NULL when it can."""
    return lines.withColumn(
        "reason",
        F.when(F.col("device_id").isNull(), "null_device_id")
        .when(F.col("seq").isNull(), "null_seq")
        .when(F.col("captured_at").isNull(), "null_captured_at")
        .when(F.col("channel").isNull() | ~F.col("channel").isin(*schemas.CHANNELS),
              "bad_channel")
        .when(F.col("line").isNull(), "null_line"))


def capture_ingest(lines: DataFrame, table: str, quarantine: str, checkpoint: str,
                   available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Ingest capture lines: valid rows once each, partitioned by channel; others quarantined.

    A line counts once however late its copies come. What was ingested is kept as one bit a line
    (``sources.seen``), not as state of the stream. Both tables are read with ``batch_log.read_batches``
    or, for the quarantine, as plain Parquet.
    """
    def write(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        before = [(t.first, t.path) for t in batch_log.tables(spark, table) if t.first < number]
        new = batch.dropDuplicates(["device_id", "seq"])
        if before:
            new = seen.unseen(new, seen.bits_of(spark, f"{table}-seen", before, F.col("device_id")))
        batch_log.add_batch(new, table, number, partition_by=["channel"])

    checked = capture_validity(lines)
    q1 = marts.append_to_mart(checked.where(F.col("reason").isNull()).drop("reason"), table, f"{checkpoint}/table", write,
                              available_now=available_now)
    q2 = marts.append_stream(checked.where(F.col("reason").isNotNull()), quarantine, f"{checkpoint}/quarantine",
                             available_now=available_now)
    return q1, q2


def mart_change_tail(changes: DataFrame, since: dt.datetime, out: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Append every insert event made after ``since``, each redelivered token once."""
    tail = (changes.where((F.col("operationType") == "insert")
                          & (F.col("wallTime") > F.lit(since).cast("timestamp")))
            .dropDuplicates(["_id"])
            .select(F.col("_id").alias("token"), F.col("clusterTime").alias("cluster_t"),
                    F.col("clusterInc").alias("cluster_i"),
                    F.col("documentKey").alias("document_id"), "coll", "db",
                    F.col("wallTime").alias("wall_time"),
                    F.col("fullDocument").alias("full_document")))
    return marts.append_stream(tail, out, checkpoint, available_now=available_now)


def live_feed(spark: SparkSession, mart_tables: dict[str, tuple[str, StructType]], feed: str, checkpoint: str,
              since: dt.datetime | None = None, available_now: bool = True) -> StreamingQuery:
    """Watch the marts and append each document stored in them to one tagged feed.

    ``mart_tables`` maps a collection to the path and schema of its mart. The checkpoint keeps
    the place in every mart, so a restart neither skips nor repeats a document.
    """
    events = [FD.live_feed(marts.tail_mart(spark, path, schema, since), coll)
              for coll, (path, schema) in mart_tables.items()]
    return marts.append_stream(functools.reduce(DataFrame.union, events), feed, checkpoint, available_now=available_now)


def live_status(changes: DataFrame, out: str, checkpoint: str,
                available_now: bool = True) -> StreamingQuery:
    """Keep one status row per device: its newest arrived resource document.

    The per-device ``max_by`` keeps one row of state per device and emits changed
    devices in update mode. Redelivered events carry the same token and document, so
    they cannot change the maximum and need no de-duplication state.
    """
    doc = codecs.parse_document(F.col("fullDocument"))
    cands = (changes.where((F.col("coll") == schemas.RESOURCE_COLLECTION)
                           & F.col("operationType").isin("insert", "replace"))
             .select("_id", "wallTime", doc["device_id"].alias("device_id"),
                     *[doc[f].alias(f) for f in FD.DOCUMENT_FIELDS])
             .where(F.col("device_id").isNotNull()))
    status = FD.format_status(FD.latest_resource(cands))
    return results.update_stream(status, ["device_id"], out, checkpoint, available_now)


def replay_topic(records: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Read a topic's backlog up to now, decode each record, and stop.

    The checkpoint commits the read position, so the next run with the same checkpoint
    starts where this one stopped: no gaps, no repeats.
    """
    decoded = records.select(
        M.device_of().alias("device_id"), "partition", F.col("offset").alias("seq"),
        F.col("timestamp").alias("ingested_at"),
        codecs.decode_json_string(F.col("value").cast("string")).alias("line"))
    return marts.append_to_mart(decoded, out, checkpoint, lambda batch, number: batch_log.add_batch(batch, out, number))


def error_payloads(captures: DataFrame, packages: DataFrame) -> DataFrame:
    """Messages ``(device_id, seq, payload)`` of the E and F lines that name a package of their device."""
    errors = (captures.where(F.col("channel") == "logcat").select("device_id", "seq", "line")
              .transform(L.with_priority).where(F.col("priority").isin("E", "F")))
    return L.match_packages(errors, packages, "left_semi").select(
        "device_id", "seq",
        codecs.encode_json_string(F.concat(F.col("line"), F.lit("\n"))).alias("payload"))
