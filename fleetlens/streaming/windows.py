"""Event-time windows and keyed aggregates over streams.

Counts and latest readings are streaming DataFrames in update mode; a sink keyed by the group
columns (``streaming.results.update_stream``) holds the final result. First
copies, like resends and sessions (``operators.ordered.joined_runs``), are settled in each
micro-batch, kept in a table, and settled once more by the same function when the table is read,
so the stream itself remembers none of them.
There is no watermark: a single device with a wrong clock would move it for the whole fleet
and rows of the others would be dropped. Every late row updates its window, so the final
table equals the batch result over the same rows; state holds the keys and counts seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.functions import codecs, text
from fleetlens.operators import lines as L
from fleetlens.operators.messages import resend_group


def resource_readings(messages: DataFrame) -> DataFrame:
    """Keyed resource records: the record's identity, device, time and numeric readings."""
    parsed = codecs.parse_resource(F.col("value").cast("string"), schemas.RESOURCE_MESSAGE_DOUBLE)
    return (messages.where((F.col("topic") == schemas.RESOURCE_TOPIC) & F.col("key").isNotNull())
            .select(resend_group().alias("record"), F.col("key").cast("string").alias("device_id"),
                    "timestamp", parsed["memory_info"]["Used"].alias("used"),
                    parsed["memory_info"]["Total"].alias("total"),
                    text.decimal_or_null(parsed["cpu_usage"]).alias("cpu")))


def first_readings(readings: DataFrame) -> DataFrame:
    """Each record once, at the time of its earliest copy."""
    return readings.groupBy("record").agg(
        F.min("timestamp").alias("timestamp"),
        *[F.first(c).alias(c) for c in ("device_id", "used", "total", "cpu")])


def hourly_resource_stats(readings: DataFrame) -> DataFrame:
    """Per device and UTC hour: samples, mean used-memory share and mean CPU."""
    has_mem = F.col("used").isNotNull() & (F.col("total") > 0)
    return (readings.groupBy("device_id", F.window("timestamp", "1 hour"))
            .agg(F.count(F.lit(1)).alias("samples"),
                 F.avg(F.when(has_mem, F.col("used") / F.col("total"))).alias("avg_used_ratio"),
                 F.avg("cpu").alias("avg_cpu"))
            .select("device_id", F.col("window.start").alias("window_start"), "samples",
                    "avg_used_ratio", "avg_cpu"))


def _error_lines(lines: DataFrame) -> DataFrame:
    return (lines.where((F.col("channel") == "logcat") & F.col("captured_at").isNotNull())
            .select("device_id", "seq", "captured_at", "line")
            .transform(L.with_priority)
            .where(F.col("priority").isin("E", "F"))
            .dropDuplicates(["device_id", "seq"]))


def package_error_counts(lines: DataFrame, packages: DataFrame, minutes: int = 10) -> DataFrame:
    """Per window, package and device: error lines naming the package.

    ``packages`` is the static ``(device_id, package)`` list, joined to the stream. The
    per-device counts are additive, so the per-package totals and distinct devices are
    one grouping of the final table.
    """
    hits = L.match_packages(_error_lines(lines), packages, "inner")
    return (hits.groupBy(F.window("captured_at", f"{minutes} minutes"), "package", "device_id")
            .agg(F.count(F.lit(1)).alias("lines"))
            .select(F.col("window.start").alias("window_start"), "package", "device_id",
                    "lines"))


def error_bursts(lines: DataFrame, threshold: int = 20, minutes: int = 10) -> DataFrame:
    """Devices with at least ``threshold`` error lines in one tumbling window."""
    return (_error_lines(lines)
            .groupBy("device_id", F.window("captured_at", f"{minutes} minutes"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("priority") == "F").alias("fatal"))
            .where(F.col("lines") >= threshold)
            .select("device_id", F.col("window.start").alias("window_start"), "lines", "fatal"))


def latest_topic_reading(messages: DataFrame) -> DataFrame:
    """Per device, its latest resource record (timestamp, then offset, then partition)."""
    parsed = codecs.parse_resource(F.col("value").cast("string"))
    recs = (messages.where((F.col("topic") == schemas.RESOURCE_TOPIC) & F.col("key").isNotNull())
            .select(F.col("key").cast("string").alias("device_id"), "timestamp", "partition",
                    "offset", parsed.alias("p")))
    best = F.max_by(F.struct("partition", "offset", "p"),
                    F.struct("timestamp", "offset", "partition"))
    return (recs.groupBy("device_id").agg(best.alias("b"))
            .select("device_id", "b.partition", "b.offset",
                    F.col("b.p.created_at").alias("created_at"),
                    F.col("b.p.cpu_usage").alias("cpu_usage"),
                    F.col("b.p.battery_level").alias("battery_level"),
                    F.col("b.p.memory_info.Total").cast("double").alias("total_gb"),
                    F.col("b.p.memory_info.Used").cast("double").alias("used_gb"),
                    F.col("b.p.memory_info.Free").cast("double").alias("free_gb")))
