"""Jobs over raw capture lines (``device_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.operators import lines as L
from fleetlens.operators import resources as R
from fleetlens.session import job_folder, prepare
from fleetlens.sources import batch_log, marts
from fleetlens.sources.tables import read_table


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(prepare(spark), root, "device_lines")


def sample_trigger_lines(spark: SparkSession, root: str) -> DataFrame:
    """`top` lines that open a resource sample (stripped text containing 'Mem')."""
    return L.sample_trigger_lines(_lines(spark, root))


def probe_lines(spark: SparkSession, root: str) -> DataFrame:
    """CPU probe lines with 'TOTAL' and battery probe lines with 'level'."""
    return L.probe_lines(_lines(spark, root))


def poll_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Every capture line tied to the memory trigger that opened its poll."""
    return L.poll_assignment(_lines(spark, root))


def memory_readings(spark: SparkSession, root: str) -> DataFrame:
    """Kilobyte memory readings of trigger lines, and gigabytes rounded half-even."""
    return R.memory_readings(_lines(spark, root))


def cpu_readings(spark: SparkSession, root: str) -> DataFrame:
    """CPU totals (text and number) of CPU probe lines."""
    return R.cpu_readings(_lines(spark, root))


def battery_readings(spark: SparkSession, root: str) -> DataFrame:
    """Battery levels (text and integer) of battery probe lines."""
    return R.battery_readings(_lines(spark, root))


def task_counts(spark: SparkSession, root: str) -> DataFrame:
    """Task summary counts of `top` lines."""
    return R.task_counts(_lines(spark, root))


def resource_samples(spark: SparkSession, root: str) -> DataFrame:
    """One resource sample per memory trigger."""
    return R.resource_samples(_lines(spark, root))


def resource_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Resource samples as the JSON messages the collector publishes."""
    return R.resource_payloads(R.resource_samples(_lines(spark, root)))


def sample_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per device, how many samples carry memory, CPU and battery readings."""
    return R.sample_completeness(_lines(spark, root))


def installed_packages(spark: SparkSession, root: str) -> DataFrame:
    """Each device's package listings, one row per listed name."""
    return L.installed_packages(_lines(spark, root))


def error_priority_lines(spark: SparkSession, root: str, level: str = "E") -> DataFrame:
    """Log lines of priority ``level`` or higher, in either layout."""
    return L.error_priority_lines(_lines(spark, root), level)


def package_error_lines(spark: SparkSession, root: str) -> DataFrame:
    """Error lines that name one of their device's installed packages."""
    return L.package_error_lines(_lines(spark, root))


def logcat_records(spark: SparkSession, root: str) -> DataFrame:
    """Every log line split into its fields."""
    return L.logcat_records(_lines(spark, root))


def error_log_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Log lines encoded as JSON strings, with a decoding check."""
    return L.error_log_payloads(_lines(spark, root))


def _folder(spark: SparkSession, job: str, root: str) -> str:
    from fleetlens.session import job_folder, table_path

    return job_folder(spark, job, table_path(root, "device_lines"))


def _publish(spark: SparkSession, payloads: DataFrame, topic: str, path: str) -> DataFrame:
    """Append the payloads that the topic at ``path`` lacks; return all of its messages."""
    from fleetlens.sources import topics

    topics.append_new(payloads, topic, path)
    return topics.read_appended(spark, path).select(
        F.col("key").cast("string").alias("device_id"), "seq", F.col("value").cast("string").alias("payload"))


def captures_to_resource_topic(spark: SparkSession, root: str) -> DataFrame:
    """Turn capture lines into resource messages and publish them keyed by device.

    Returns the published messages as ``(device_id, seq, payload)``.
    """
    payloads = R.resource_payloads(R.resource_samples(_lines(spark, root)))
    return _publish(spark, payloads, schemas.RESOURCE_TOPIC,
                    f"{_folder(spark, 'captures_to_resource_topic', root)}/topic")


def captures_to_error_topic(spark: SparkSession, root: str) -> DataFrame:
    """Publish error lines naming an installed package, JSON-encoded with their newline."""
    from fleetlens.functions import codecs

    payloads = L.package_error_lines(_lines(spark, root)).select(
        "device_id", "seq",
        codecs.encode_json_string(F.concat(F.col("line"), F.lit("\n"))).alias("payload"))
    return _publish(spark, payloads, schemas.ERROR_TOPIC,
                    f"{_folder(spark, 'captures_to_error_topic', root)}/topic")


def captures_to_live_status(spark: SparkSession, root: str) -> DataFrame:
    """End to end in batch: capture lines -> resource messages -> mart -> live status.

    The newest sample of each device is serialised as the collector's message, parsed
    as the mart job does (memory through 32-bit floats) and formatted as the dashboard
    prints it. Newest means largest seq, which the message round trip carries unchanged,
    so only each device's last poll is assembled.
    """
    from fleetlens.functions import codecs
    from fleetlens.operators import feeds as FD

    newest = R.samples_of(R.latest_polls(_lines(spark, root)))
    parsed = codecs.parse_resource(F.col("payload"))
    latest = R.resource_payloads(newest).select(
        "device_id", "seq", parsed["created_at"].alias("created_at"),
        codecs.memory_array(parsed["memory_info"]).alias("memory_info"),
        parsed["cpu_usage"].alias("cpu_usage"), parsed["battery_level"].alias("battery_level"))
    return FD.format_status(latest)


def capture_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest capture lines into a channel-partitioned table, quarantining invalid rows.

    Runs as a checkpointed stream over the capture files, so a restart ingests each
    file once. Returns the valid table.
    """
    from fleetlens.sources.tables import stream_table
    from fleetlens.streaming import ingest

    prepare(spark)
    folder = _folder(spark, "capture_ingest", root)
    for q in ingest.capture_ingest(stream_table(spark, root, "device_lines"),
                                   f"{folder}/table", f"{folder}/quarantine",
                                   f"{folder}/checkpoint"):
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return batch_log.read_batches(spark, f"{folder}/table", schemas.DEVICE_LINES).select(schemas.DEVICE_LINES.names)


def import_capture_files(spark: SparkSession, files: str) -> DataFrame:
    """Import the capture files of JSON lines in the folder ``files``, each file once.

    Intact lines go to the capture table, broken ones with their raw text to the quarantine table.
    Returns both, equal rows once.
    """
    from fleetlens.sources.captures import read_capture_text

    folder = job_folder(prepare(spark), "import_capture_files", files)
    rows = read_capture_text(spark, files)
    table = F.when(F.col("raw").isNull(), "captures").otherwise("quarantine")
    query = marts.append_stream(rows.withColumn("table", table), f"{folder}/tables", f"{folder}/checkpoint", ["table"])
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.schema(rows.schema).parquet(f"{folder}/tables").select(rows.columns).distinct()
