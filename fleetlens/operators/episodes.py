"""Per-device episodes found in order: alerts, pressure runs, crash sessions, lateness.

All ordered work uses the bucketed scans of ``operators.ordered``, so a device with a huge
share of rows is still spread across tasks; the final per-episode grouping is partially
aggregated before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import text
from fleetlens.operators import lines as L
from fleetlens.operators import ordered
from fleetlens.operators import resources as R

LOW_BATTERY = 15
PRESSURE_SHARE = 0.9
MIN_PRESSURE_SAMPLES = 3
SESSION_GAP_SECONDS = 300
POLL_GAP_FACTOR = 3.0
MEDIAN_ACCURACY = 10_000


def low_battery_alerts(lines: DataFrame, threshold: int = LOW_BATTERY,
                       width: int = ordered.SEQ_BUCKET_WIDTH) -> DataFrame:
    """One alert per fall of a device's battery to ``threshold`` or below (see ``battery_alerts``)."""
    return battery_alerts(R.battery_levels(lines, distinct=False), threshold, width)


def battery_alerts(readings: DataFrame, threshold: int = LOW_BATTERY,
                   width: int = ordered.SEQ_BUCKET_WIDTH) -> DataFrame:
    """Alerts in battery readings (device_id, seq, captured_at, level).

    Per device in seq order, an alert starts at a reading at or below the threshold whose
    previous reading was above it (or absent) and ends at the next reading above it
    (``end_seq`` NULL while open). ``min_level`` is the lowest level during the alert.
    The readings that follow one above the threshold, up to and with the next such one, form a
    group: its low readings are one alert, and the other one, if it has come, ends it.
    """
    low = F.col("level") <= threshold
    grouped = ordered.ordered_scan(
        readings.withColumn("_bucket", ordered.seq_bucket("seq", width)), ["device_id"], "_bucket", ["seq"],
        distinct_on=["seq"], running_max_before={"above": F.when(~low, F.col("seq"))})
    return (grouped.groupBy("device_id", "above")
            .agg(F.min(F.when(low, F.struct("seq", "captured_at"))).alias("start"),
                 F.min(F.when(low, F.col("level"))).alias("min_level"),
                 F.min(F.when(~low, F.col("seq"))).alias("end_seq"))
            .where("start is not null")
            .select("device_id", F.col("start.seq").alias("start_seq"), F.col("start.captured_at").alias("start_at"),
                    "min_level", "end_seq"))


def open_readings(readings: DataFrame, threshold: int = LOW_BATTERY) -> DataFrame:
    """The readings that decide how each device goes on: its last one, and the start of an open alert."""
    last = readings.groupBy("device_id").agg(F.max_by(F.struct("seq", "captured_at", "level"), "seq").alias("r"))
    started = battery_alerts(readings, threshold).where("end_seq is null")
    return last.select("device_id", "r.*").union(started.select("device_id", "start_seq", "start_at", "min_level")
                                                 ).dropDuplicates(["device_id", "seq"])


def memory_pressure_episodes(lines: DataFrame, share: float = PRESSURE_SHARE,
                             min_samples: int = MIN_PRESSURE_SAMPLES,
                             width: int = ordered.SEQ_BUCKET_WIDTH) -> DataFrame:
    """Runs of at least ``min_samples`` consecutive memory samples above ``share`` use.

    Samples are trigger lines with a kilobyte reading; triggers without one are skipped
    and do not break a run. Each sample is tagged with the seq of the latest sample at
    or below the share before it, so the hot samples of one run share a tag.
    """
    kb = text.memory_kb("line")
    samples = (lines.where(L.is_trigger())
               .select("device_id", "seq", kb[0].alias("total"), kb[1].alias("used"))
               .where(F.col("total").isNotNull())
               .withColumn("hot", F.col("used") > F.lit(share) * F.col("total"))
               .withColumn("_bucket", ordered.seq_bucket("seq", width)))
    runs = ordered.ordered_scan(samples, ["device_id"], "_bucket", ["seq"],
                                distinct_on=["seq"],
                                running_max={"run": F.when(~F.col("hot"), F.col("seq"))})
    return (runs.where("hot")
            .groupBy("device_id", "run")
            .agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
                 F.count(F.lit(1)).alias("samples"),
                 F.max(F.try_divide("used", "total")).alias("peak_ratio"))
            .where(F.col("samples") >= min_samples)
            .drop("run"))


def error_lines(lines: DataFrame, distinct: bool = True) -> DataFrame:
    """E and F log lines with a capture time, with their priority.

    With ``distinct=False`` repeated copies stay, for callers that drop them in a later
    ordered scan.
    """
    rows = (lines.where((F.col("channel") == "logcat") & F.col("captured_at").isNotNull())
            .select("device_id", "seq", "captured_at", "line")
            .transform(L.with_priority)
            .where(F.col("priority").isin("E", "F")))
    return rows.transform(L.distinct_lines) if distinct else rows


def error_moments(lines: DataFrame) -> DataFrame:
    """Each E or F line once, as a session of one line, for ``joined_sessions``."""
    errors = (error_lines(lines, distinct=False)
              .select("device_id", "seq", "captured_at", (F.col("priority") == "F").cast("bigint").alias("fatal"))
              .transform(L.distinct_lines))
    return errors.select("device_id", F.col("captured_at").alias("first_at"), F.col("captured_at").alias("last_at"),
                         F.lit(1).cast("bigint").alias("lines"), "fatal")


def joined_sessions(moments: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions of each device's error lines, ``gap_seconds`` or more of quiet between them."""
    return ordered.joined_runs(moments, "device_id", gap_seconds * 1_000_000 - 1,
                               {"lines": F.sum, "fatal": F.sum})


def _all_tags(column: str) -> Column:
    """Distinct tags of many lists; equal lists are merged before the shuffle."""
    return F.array_distinct(F.flatten(F.collect_set(column)))


def crash_sessions(lines: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions of each device's error lines separated by at least ``gap_seconds`` of quiet, in one scan."""
    errors = (error_lines(lines, distinct=False)
              .select("device_id", "seq", F.col("captured_at").alias("first_at"), F.col("captured_at").alias("last_at"),
                      F.lit(1).cast("bigint").alias("lines"), (F.col("priority") == "F").cast("bigint").alias("fatal"),
                      F.array_compact(F.array(text.error_tag("line"))).alias("tags"))
              .transform(L.distinct_lines).drop("seq"))
    sessions = ordered.joined_runs(errors, "device_id", gap_seconds * 1_000_000 - 1,
                                   {"lines": F.sum, "fatal": F.sum, "tags": _all_tags})
    return sessions.select("device_id", F.col("first_at").alias("start_at"), F.col("last_at").alias("end_at"), "lines",
                           "fatal", F.size("tags").cast("bigint").alias("distinct_tags"))


def late_line_report(lines: DataFrame, threshold_seconds: float = 60.0,
                     width: int = ordered.SEQ_BUCKET_WIDTH) -> DataFrame:
    """Lines captured more than ``threshold_seconds`` before an earlier-arrived line.

    ``high_water`` is the latest capture time among the device's lines of smaller seq.
    """
    rows = (lines.where(F.col("captured_at").isNotNull())
            .select("device_id", "seq", "channel", "captured_at")
            .withColumn("_bucket", ordered.seq_bucket("seq", width)))
    marked = ordered.running_max(rows, ["device_id"], "_bucket", ["seq"], "captured_at",
                                 "high_water", include_current=False, distinct_on=["seq"])
    lateness = (F.unix_micros("high_water") - F.unix_micros("captured_at")) / F.lit(1e6)
    return (marked.withColumn("lateness_seconds", lateness)
            .where(F.col("lateness_seconds") > threshold_seconds)
            .select("device_id", "seq", "channel", "captured_at", "high_water",
                    "lateness_seconds"))


def battery_drain_rates(lines: DataFrame) -> DataFrame:
    """Per device and UTC day: net battery drop per hour between first and last reading.

    Days need two readings at distinct times. First and last are by capture time, ties by
    seq. A single partially aggregated grouping, so busy devices cost nothing extra.
    """
    order = F.struct("captured_at", "seq")
    readings = R.battery_levels(lines).where(F.col("captured_at").isNotNull())
    return (readings.groupBy("device_id", F.to_date("captured_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.min_by(F.struct("captured_at", "level"), order).alias("first"),
                 F.max_by(F.struct("captured_at", "level"), order).alias("last"))
            .where(F.col("first.captured_at") < F.col("last.captured_at"))
            .select("device_id", "day", "readings",
                    F.col("first.level").alias("first_level"),
                    F.col("last.level").alias("last_level"),
                    ((F.col("first.level") - F.col("last.level"))
                     / ((F.unix_micros("last.captured_at") - F.unix_micros("first.captured_at"))
                        / F.lit(3.6e9))).alias("drop_per_hour")))


def resource_poll_gaps(lines: DataFrame, factor: float = POLL_GAP_FACTOR,
                       bucket_seconds: int = ordered.TIME_BUCKET_SECONDS,
                       accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Gaps between a device's consecutive resource samples longer than ``factor`` times
    its median sample interval: collectors that stalled or devices that went quiet.

    Samples are trigger lines with a capture time, ordered by capture time, then seq;
    copies of a line count once. Intervals come from the bucketed previous-row scan. The
    median interval of a device is a quantile sketch (rank error at most ``1/accuracy`` of
    its intervals, exact while it has fewer than ``accuracy``) that is combined map-side,
    so a device holding a large share of the rows never gathers its intervals in one task.
    ``ratio`` is NULL when the median is zero.
    """
    samples = (lines.where(L.is_trigger() & F.col("captured_at").isNotNull())
               .select("device_id", "seq", "captured_at")
               .withColumn("_bucket", ordered.time_bucket("captured_at", bucket_seconds)))
    order = ["captured_at", "seq"]
    gaps = (ordered.previous_row(samples, ["device_id"], "_bucket", order,
                                 ["seq", "captured_at"], distinct_on=["seq"])
            .where(F.col("prev_seq").isNotNull())
            .select("device_id", "prev_seq", "seq",
                    F.col("prev_captured_at").alias("gap_start"),
                    F.col("captured_at").alias("gap_end"),
                    ((F.unix_micros("captured_at") - F.unix_micros("prev_captured_at"))
                     / F.lit(1_000_000.0)).alias("gap_seconds")))
    medians = (gaps.groupBy("device_id")
               .agg(F.percentile_approx("gap_seconds", 0.5, accuracy).alias("median_seconds")))
    return (gaps.join(medians, "device_id")
            .where(F.col("gap_seconds") > F.lit(factor) * F.col("median_seconds"))
            .withColumn("ratio", F.try_divide("gap_seconds", "median_seconds")))
