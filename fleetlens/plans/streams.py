"""Streaming jobs over the tables read as streams.

Each job runs its stream over the files present (``availableNow``), checkpointed under
the session's ``spark.checkpoint.dir``, and returns the final content of its sink. A
rerun resumes from the checkpoint: nothing is counted twice and the sink is unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens import schemas
from fleetlens.functions import codecs, text
from fleetlens.operators import episodes, messages, resources
from fleetlens.operators import lines as L
from fleetlens.session import job_folder, prepare, table_path
from fleetlens.sources import marts, topics
from fleetlens.sources.batch_log import Settle
from fleetlens.sources.tables import read_table, stream_table
from fleetlens.streaming import ingest, results, windows


def _folder(spark: SparkSession, job: str, root: str, table: str) -> str:
    return job_folder(prepare(spark), job, table_path(root, table))


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _updated(spark: SparkSession, stream: DataFrame, folder: str, keys: list[str]) -> DataFrame:
    _finish(results.update_stream(stream, keys, f"{folder}/table", f"{folder}/checkpoint"))
    return results.read_updated(spark, f"{folder}/table", keys, stream.schema)


def _settled(spark: SparkSession, stream: DataFrame, folder: str, settle: Settle) -> DataFrame:
    _finish(results.settled_stream(stream, settle, f"{folder}/table", f"{folder}/checkpoint"))
    return results.read_settled(spark, f"{folder}/table", settle, stream.schema)


def _polls(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Polls assembled from the capture stream; the lines of each device's open poll stay at hand."""
    keys, lines = ["device_id", "seq"], stream_table(spark, root, "device_lines")
    _finish(results.continued_stream(lines, resources.poll_summary, resources.open_poll_lines, F.min, keys,
                                     f"{folder}/table", f"{folder}/checkpoint"))
    return results.read_updated(spark, f"{folder}/table", keys, schemas.POLLS)


def streaming_hourly_resource_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Hourly per-device resource statistics maintained from the resource topic stream.

    Each micro-batch adds its distinct records to a table. The earliest copy of a record
    decides its hour, however far apart and in whatever order its copies arrive.
    """
    folder = _folder(spark, "streaming_hourly_resource_rollup", root, "topic_messages")
    readings = windows.resource_readings(stream_table(spark, root, "topic_messages"))
    return windows.hourly_resource_stats(_settled(spark, readings, folder, windows.first_readings))


def streaming_package_error_counts(spark: SparkSession, root: str) -> DataFrame:
    """Error lines per installed package in ten-minute windows, from the capture stream."""
    folder = _folder(spark, "streaming_package_error_counts", root, "device_lines")
    packages = L.device_packages(read_table(spark, root, "device_lines"))
    stream = windows.package_error_counts(stream_table(spark, root, "device_lines"), packages)
    counts = _updated(spark, stream, folder, ["window_start", "package", "device_id"])
    return (counts.groupBy("window_start", "package")
            .agg(F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("devices")))


def streaming_error_burst_alerts(spark: SparkSession, root: str,
                                 threshold: int = 20) -> DataFrame:
    """Devices logging at least ``threshold`` error lines in a ten-minute window."""
    folder = _folder(spark, "streaming_error_burst_alerts", root, "device_lines")
    stream = windows.error_bursts(stream_table(spark, root, "device_lines"), threshold)
    return _updated(spark, stream, folder, ["device_id", "window_start"])


def streaming_topic_status(spark: SparkSession, root: str) -> DataFrame:
    """Each device's latest resource reading, kept directly from the topic stream."""
    folder = _folder(spark, "streaming_topic_status", root, "topic_messages")
    stream = windows.latest_topic_reading(stream_table(spark, root, "topic_messages"))
    return _updated(spark, stream, folder, ["device_id"])


def streaming_resource_samples(spark: SparkSession, root: str) -> DataFrame:
    """Resource samples assembled from the capture stream, one open poll per device."""
    polls = _polls(spark, root, _folder(spark, "streaming_resource_samples", root, "device_lines"))
    return polls.select(
        "device_id", "seq", *[text.extract_long("trigger_line", text.TOTAL_USED_PATTERN, i).alias(name)
                              for i, name in ((1, "total_kb"), (2, "used_kb"))],
        text.cpu_text("cpu_line").alias("cpu_usage"), text.battery_text("battery_line").alias("battery_level"))


def streaming_low_battery_alerts(spark: SparkSession, root: str,
                                 threshold: int = episodes.LOW_BATTERY) -> DataFrame:
    """Low-battery alerts opened and closed as battery readings stream in."""
    folder = _folder(spark, "streaming_low_battery_alerts", root, "device_lines")
    readings = resources.battery_levels(stream_table(spark, root, "device_lines"), distinct=False)
    keys = ["device_id", "start_seq"]
    _finish(results.continued_stream(
        readings, lambda rows: episodes.battery_alerts(rows, threshold), lambda rows: episodes.open_readings(rows, threshold),
        F.max, keys, f"{folder}/table", f"{folder}/checkpoint"))
    return results.read_updated(spark, f"{folder}/table", keys, schemas.ALERTS).select(*keys, "start_at", "end_seq")


def streaming_crash_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Crash sessions of error lines, merged as late lines arrive on the stream."""
    folder = _folder(spark, "streaming_crash_sessions", root, "device_lines")
    moments = episodes.error_moments(stream_table(spark, root, "device_lines"))
    return _settled(spark, moments, folder, episodes.joined_sessions).select(
        "device_id", F.col("first_at").alias("start_at"), F.col("last_at").alias("end_at"), "lines", "fatal")


def streaming_message_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Topic records with producer resends dropped on the stream."""
    folder = _folder(spark, "streaming_message_dedup", root, "topic_messages")
    records = messages.sent_records(stream_table(spark, root, "topic_messages"))
    return _settled(spark, records, folder, messages.without_resends).select(
        "topic", "sent.partition", "sent.offset", "sent.timestamp", F.col("value").cast("string").alias("value"))


def collect_resources(spark: SparkSession, root: str, ended: bool = True) -> DataFrame:
    """Resource messages published from the capture stream, read back from their topic.

    The stream keeps every poll in its latest form in a table; those not yet published are
    appended to the topic. A device's last poll stays open, since later lines may add readings to
    it: it is published when the next one starts, or now if the input has ``ended``.
    """
    folder = _folder(spark, "collect_resources", root, "device_lines")
    polls = _polls(spark, root, folder)
    if not ended:
        last = polls.groupBy("device_id").agg(F.max("seq").alias("last"))
        polls = polls.join(last, "device_id").where("seq < last").drop("last")
    topics.append_new(resources.resource_payloads(resources.samples_of(polls)), schemas.RESOURCE_TOPIC, f"{folder}/topic")
    message = codecs.parse_resource(F.col("value").cast("string"), schemas.RESOURCE_MESSAGE_DOUBLE)
    return (topics.read_appended(spark, f"{folder}/topic").withColumn("message", message)
            .select(F.col("key").cast("string").alias("device_id"), "partition", "offset", "message.created_at",
                    F.col("message.memory_info.Total").alias("total_gb"),
                    F.col("message.memory_info.Used").alias("used_gb"),
                    F.col("message.memory_info.Free").alias("free_gb"),
                    "message.cpu_usage", "message.battery_level"))


def collect_errors(spark: SparkSession, root: str) -> DataFrame:
    """Error lines naming an installed package, published from the capture stream and read back.

    Each micro-batch appends the messages that the topic lacks, so copies of a line count
    once however far apart they arrive.
    """
    folder = _folder(spark, "collect_errors", root, "device_lines")
    packages = L.device_packages(read_table(spark, root, "device_lines"))

    def publish(batch: DataFrame, _: int) -> None:
        topics.append_new(ingest.error_payloads(batch, packages), schemas.ERROR_TOPIC, f"{folder}/topic")

    _finish(marts.append_to_mart(stream_table(spark, root, "device_lines"), f"{folder}/topic",
                                 f"{folder}/checkpoint", writer=publish))
    return topics.read_appended(spark, f"{folder}/topic").select(
        F.col("key").cast("string").alias("device_id"), "partition", "offset",
        codecs.decode_json_string(F.col("value").cast("string")).alias("line"))
