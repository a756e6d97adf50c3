"""Jobs over broker topic records (``topic_messages``), batch and streaming."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.operators import messages as M
from fleetlens.operators import rollups as RU
from fleetlens.session import job_folder, prepare, table_path
from fleetlens.sources import batch_log, document_store, marts
from fleetlens.sources.tables import read_table
from fleetlens.sources.topics import Offsets, from_offsets, offsets_since, read_topic
from fleetlens.streaming import ingest


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(prepare(spark), root, "topic_messages")


def _source(root: str) -> str:
    return table_path(root, "topic_messages")


def message_payloads(spark: SparkSession, root: str, topic: str | None = None) -> DataFrame:
    """Topic records decoded to text payloads with device, order and ingest time."""
    return M.decode_payloads(_messages(spark, root), topic)


def topic_partition_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: counts, offset range, unkeyed and NULL records, time span."""
    return RU.topic_partition_summary(_messages(spark, root))


def message_dedup(spark: SparkSession, root: str, window_seconds: float = 10) -> DataFrame:
    """Topic records with producer resends removed, and resend counts."""
    return M.message_dedup(_messages(spark, root), window_seconds)


def stale_devices(spark: SparkSession, root: str,
                  gap: dt.timedelta = dt.timedelta(hours=6)) -> DataFrame:
    """Devices whose newest resource record lags the fleet's newest by more than ``gap``."""
    return RU.stale_devices(spark, _messages(spark, root), gap)


def hourly_resource_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per device and hour: resource sample counts and statistics."""
    return RU.hourly_resource_rollup(_messages(spark, root))


def daily_fleet_memory(spark: SparkSession, root: str) -> DataFrame:
    """Per day: fleet memory use and devices above 90 percent."""
    return RU.daily_fleet_memory(_messages(spark, root))


def error_counts_by_tag_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day and log type: error-topic records and devices."""
    return RU.error_counts_by_tag_daily(_messages(spark, root))


def malformed_resource_messages(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine resource records that are not well-formed documents.

    Failing records are written to a quarantine table with their reason; valid records
    are written to the resource mart. Returns the quarantine rows.
    """
    folder = job_folder(spark, "malformed_resource_messages", _source(root))
    # both tables are written from one pass of validation
    checked = M.validate_resource(M.decode_payloads(_messages(spark, root),
                                                    schemas.RESOURCE_TOPIC).drop("topic")).persist(StorageLevel.DISK_ONLY)
    try:
        quarantine = checked.where(F.col("reason").isNotNull()).select(
            "partition", "seq", "device_id", "reason", "payload")
        valid = M.resource_documents(checked.where(F.col("reason").isNull()))
        marts.write_snapshot(spark, f"{folder}/resource_mart", valid)
        return marts.write_snapshot(spark, f"{folder}/quarantine", quarantine)
    finally:
        checked.unpersist()


def resource_mart_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Backfill the resource mart from the topic, merging by ``(partition, seq)``.

    Rerunning, or merging overlapping offset ranges, leaves the same table.
    """
    folder = job_folder(spark, "resource_mart_upsert", _source(root))
    batch = (M.resource_documents(M.decode_payloads(_messages(spark, root),
                                                    schemas.RESOURCE_TOPIC).drop("topic"))
             .dropDuplicates(["partition", "seq"]))
    return marts.merge_into(spark, f"{folder}/mart", batch, ["partition", "seq"])


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def resource_topic_to_mart(spark: SparkSession, root: str) -> DataFrame:
    """Stream resource records into the append-only resource mart; return the mart."""
    folder = job_folder(prepare(spark), "resource_topic_to_mart", _source(root))
    _run(ingest.resource_topic_to_mart(read_topic(spark, None, root), f"{folder}/mart",
                                       f"{folder}/checkpoint"))
    return spark.read.parquet(f"{folder}/mart")


def error_topic_to_mart(spark: SparkSession, root: str) -> DataFrame:
    """Stream error-log records into the error mart, JSON text kept; return the mart."""
    folder = job_folder(prepare(spark), "error_topic_to_mart", _source(root))
    _run(ingest.error_topic_to_mart(read_topic(spark, None, root), f"{folder}/mart",
                                    f"{folder}/checkpoint"))
    return spark.read.parquet(f"{folder}/mart")


def error_topic_to_mart_decoded(spark: SparkSession, root: str) -> DataFrame:
    """Stream error-log records into the error mart, decoded and in both layouts."""
    folder = job_folder(prepare(spark), "error_topic_to_mart_decoded", _source(root))
    _run(ingest.error_topic_to_mart(read_topic(spark, None, root), f"{folder}/mart",
                                    f"{folder}/checkpoint", decode=True))
    return spark.read.parquet(f"{folder}/mart")


def marts_to_live_feed(spark: SparkSession, root: str, since: dt.datetime | None = None) -> DataFrame:
    """Store both topics in the marts, watch the marts, and return the live feed of their documents.

    With ``since``, the feed has only the documents ingested after that moment.
    """
    folder = job_folder(prepare(spark), "marts_to_live_feed", _source(root))
    records = read_topic(spark, None, root)
    tables = {}
    for coll, store in ((schemas.RESOURCE_COLLECTION, ingest.resource_topic_to_mart),
                        (schemas.ERROR_COLLECTION, ingest.error_topic_to_mart)):
        _run(store(records, f"{folder}/{coll}", f"{folder}/{coll}-checkpoint"))
        tables[coll] = (f"{folder}/{coll}", schemas.MART_ROWS[coll])
    feed = f"{folder}/feed-{since.isoformat() if since else 'all'}".replace(":", "")
    _run(ingest.live_feed(spark, tables, feed, f"{feed}-checkpoint", since))
    return spark.read.schema(schemas.LIVE_FEED).parquet(feed)


def topics_to_document_store(spark: SparkSession, root: str) -> DataFrame:
    """Deliver both topics to a document store, batch by batch, and return its documents."""
    folder = job_folder(prepare(spark), "topics_to_document_store", _source(root))
    documents = M.store_documents(read_topic(spark, None, root))
    _run(marts.append_to_mart(documents, f"{folder}/store", f"{folder}/checkpoint",
                              writer=document_store.table_store(f"{folder}/store")))
    return document_store.read_store(spark, f"{folder}/store", documents.schema).drop("_id", "device_id", "ingested_at")


REPLAY_SCHEMA = ("device_id string, partition int, seq bigint, ingested_at timestamp, "
                 "line string")


def topic_backlog_replay(spark: SparkSession, root: str, topic: str = schemas.ERROR_TOPIC,
                         checkpoint: str | None = None) -> DataFrame:
    """Read a topic's backlog from the earliest offset (or from ``checkpoint``'s position).

    Each record's value is decoded as a JSON string. Returns the records read by this
    run: a run resuming from a checkpoint with nothing new returns no rows. Without a
    checkpoint a new position is started, as a new consumer group would.
    """
    prepare(spark)
    if checkpoint is None:
        checkpoint = (f"{job_folder(spark, 'topic_backlog_replay', _source(root), topic)}"
                      f"/{uuid.uuid4().hex}")
    out = f"{checkpoint}/records"
    done = _committed(spark, f"{checkpoint}/offsets")
    _run(ingest.replay_topic(read_topic(spark, topic, root), out, f"{checkpoint}/offsets"))
    return batch_log.read_batches(spark, out, REPLAY_SCHEMA, after=done)


def _committed(spark: SparkSession, checkpoint: str) -> int:
    """The last batch whose offsets a stream has committed, -1 for none.

    A batch that was written but not committed before a stop counts as unread.
    """
    fs, folder = marts._fs(spark, f"{checkpoint}/commits")
    if not fs.exists(folder):
        return -1
    names = [s.getPath().getName() for s in fs.listStatus(folder)]
    return max((int(n) for n in names if n.isdigit()), default=-1)


REPLAY_START = dt.datetime(2026, 3, 8, tzinfo=dt.timezone.utc)


def replay_from_offsets(spark: SparkSession, root: str, start: Offsets | dt.datetime = REPLAY_START,
                        position: str | None = None) -> DataFrame:
    """Replay all topics from a chosen start in each partition up to their ends now.

    ``start`` gives a first offset for any (topic, partition), the others then start at their
    earliest record; or it is a moment, and each partition starts at its first record from then on.
    With ``position``, a folder for the place reached, the next run goes on from there.
    """
    records = read_topic(prepare(spark), None, root, streaming=False)
    reached = marts.read_current(spark, position) if position else None
    if reached is not None:
        found = from_offsets(records, {(r["topic"], r["partition"]): r["next"] for r in reached.collect()})
    elif isinstance(start, dt.datetime):
        found = from_offsets(records, offsets_since(records, start), others=False)
    else:
        found = from_offsets(records, start)
    ends = found.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next"))
    if position:
        ends = spark.createDataFrame(ends.collect(), ends.schema)  # one row a partition
        # a record that arrives from here on is left to the next run
        last = F.col("next").alias("_next")
        found = found.join(F.broadcast(ends.select("topic", "partition", last)), ["topic", "partition"]).where("offset < _next")
        marts.merge_into(spark, position, ends, ["topic", "partition"])
    return M.decode_payloads(found).select("topic", "partition", "seq", "device_id", "ingested_at", "payload")
