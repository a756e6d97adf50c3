"""Health of devices and of device models, summarised from capture lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import text
from fleetlens.operators import episodes as E
from fleetlens.operators import lines as L
from fleetlens.operators import resources as R

COUNTS = ["samples", "complete_samples", "error_lines", "fatal_lines", "crash_sessions",
          "pressure_episodes", "low_battery_alerts"]


def device_health_summary(lines: DataFrame) -> DataFrame:
    """Every device seen in the capture lines, with its first and last capture time, its
    resource samples (and those with memory, CPU and battery), distinct error and fatal
    lines, crash sessions, memory-pressure episodes and low-battery alerts.

    Each part is an aggregate keyed by device, partially aggregated before its shuffle,
    so the joins move one row per device and part; a device missing from a part counts
    zero there.
    """
    devices = (lines.where(F.col("device_id").isNotNull())
               .groupBy("device_id")
               .agg(F.min("captured_at").alias("first_seen"),
                    F.max("captured_at").alias("last_seen")))
    one = F.count(F.lit(1))
    parts = [
        R.sample_completeness(lines).select(
            "device_id", "samples", F.col("complete").alias("complete_samples")),
        E.joined_sessions(E.error_moments(lines)).groupBy("device_id").agg(
            F.sum("lines").alias("error_lines"), F.sum("fatal").alias("fatal_lines"), one.alias("crash_sessions")),
        E.memory_pressure_episodes(lines).groupBy("device_id").agg(
            one.alias("pressure_episodes")),
        E.low_battery_alerts(lines).groupBy("device_id").agg(one.alias("low_battery_alerts")),
    ]
    summary = devices
    for part in parts:
        summary = summary.join(part, "device_id", "left")
    return summary.select("device_id", "first_seen", "last_seen",
                          *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                            for c in COUNTS])


def model_health_report(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Per device model: devices, mean used memory share, mean battery drop per hour, crash sessions.

    The memory share is a mean over devices of each device's own mean; the drop is a mean
    over days of devices. Devices without a model or registry entry share the null model.
    The parts have one row per device before they meet the registry.
    """
    kb = text.memory_kb("line")
    memory = (L.distinct_lines(lines.where(F.col("channel") == "top").select("device_id", "seq", "line"))
              .select("device_id", kb[0].alias("total"), kb[1].alias("used")).where("total > 0")
              .groupBy("device_id").agg(F.avg(F.col("used") / F.col("total")).alias("used_ratio")))
    drain = E.battery_drain_rates(lines).groupBy("device_id").agg(
        F.sum("drop_per_hour").alias("drops"), F.count(F.lit(1)).alias("days"))
    crashes = E.joined_sessions(E.error_moments(lines)).groupBy("device_id").agg(F.count(F.lit(1)).alias("sessions"))
    devices = lines.where(F.col("device_id").isNotNull()).select("device_id").distinct()
    for part in (registry.select("device_id", "model").dropDuplicates(["device_id"]), memory, drain, crashes):
        devices = devices.join(part, "device_id", "left")
    return devices.groupBy("model").agg(
        F.count(F.lit(1)).alias("devices"), F.avg("used_ratio").alias("avg_used_ratio"),
        F.try_divide(F.sum("drops"), F.sum("days")).alias("avg_drop_per_hour"),
        F.coalesce(F.sum("sessions"), F.lit(0)).alias("crash_sessions"))
