"""Resource readings parsed from capture lines, and samples assembled from polls.

A poll starts at a `top` line containing 'Mem' (the trigger) and runs to the next trigger
of the same device, in seq order. A sample bundles the trigger's memory reading with the
first CPU and battery probe lines of its poll and the trigger's capture time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import codecs, text
from fleetlens.operators import lines as L
from fleetlens.operators import ordered

STAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def memory_readings(lines: DataFrame) -> DataFrame:
    """Kilobyte memory readings of trigger lines and their value in GB (half-even, 2 places)."""
    kb = text.memory_kb("line")
    return (lines.where(L.is_trigger())
            .select("device_id", "seq", "line")
            .transform(L.distinct_lines)
            .select("device_id", "seq", kb[0].alias("total_kb"), kb[1].alias("used_kb"),
                    kb[2].alias("free_kb"))
            .select("device_id", "seq", "total_kb", "used_kb", "free_kb",
                    text.kb_to_gb(F.col("total_kb")).alias("total_gb"),
                    text.kb_to_gb(F.col("used_kb")).alias("used_gb"),
                    text.kb_to_gb(F.col("free_kb")).alias("free_gb")))


def cpu_readings(lines: DataFrame) -> DataFrame:
    """CPU total text of every CPU probe line, and its numeric value when it is one."""
    return (lines.where(L.is_cpu_probe())
            .select("device_id", "seq", "line")
            .transform(L.distinct_lines)
            .withColumn("cpu_usage", text.cpu_text("line"))
            .select("device_id", "seq", "cpu_usage",
                    text.decimal_or_null(F.col("cpu_usage")).alias("cpu_pct")))


def battery_readings(lines: DataFrame) -> DataFrame:
    """Battery level text of every battery probe line, and its integer value when digits."""
    return (lines.where(L.is_battery_probe())
            .select("device_id", "seq", "line")
            .transform(L.distinct_lines)
            .withColumn("battery_level", text.battery_text("line"))
            .select("device_id", "seq", "battery_level",
                    text.digits_or_null(F.col("battery_level")).alias("level_pct")))


def battery_levels(lines: DataFrame, distinct: bool = True) -> DataFrame:
    """Numeric battery readings ``(device_id, seq, captured_at, level)`` (digits only).

    With ``distinct=False`` repeated copies stay, for callers that drop them in a later
    ordered scan.
    """
    rows = (lines.where(L.is_battery_probe())
            .select("device_id", "seq", "captured_at", "line"))
    if distinct:
        rows = rows.transform(L.distinct_lines)
    return (rows
            .select("device_id", "seq", "captured_at",
                    text.digits_or_null(text.battery_text("line")).alias("level"))
            .where(F.col("level").isNotNull()))


def task_counts(lines: DataFrame) -> DataFrame:
    """Task summary counts of `top` lines; each count found on its own, NULL on a miss."""
    return (lines.where((F.col("channel") == "top") & F.col("line").contains("Tasks:"))
            .select("device_id", "seq", "line")
            .transform(L.distinct_lines)
            .select("device_id", "seq",
                    text.extract_long("line", text.TASKS_TOTAL_PATTERN).alias("Tasks"),
                    text.extract_long("line", text.TASKS_RUNNING_PATTERN).alias("Running"),
                    text.extract_long("line", text.TASKS_SLEEPING_PATTERN).alias("Sleeping"),
                    text.extract_long("line", text.TASKS_STOPPED_PATTERN).alias("Stopped"),
                    text.extract_long("line", text.TASKS_ZOMBIE_PATTERN).alias("Zombie")))


def poll_lines(lines: DataFrame, width: int = ordered.SEQ_BUCKET_WIDTH) -> DataFrame:
    """Triggers and probe lines with their poll id; other channels never affect a sample.

    Filtering before the de-duplication and the ordered scan keeps those shuffles to the
    few lines a sample can use.
    """
    kind = (F.when(L.is_trigger(), "trigger").when(L.is_cpu_probe(), "cpu")
            .when(L.is_battery_probe(), "battery"))
    return (lines.select("device_id", "seq", "captured_at", "channel", "line")
            .where(F.col("channel").isin("top", "cpuinfo", "battery")
                   & (L.is_trigger() | L.is_cpu_probe() | L.is_battery_probe()))
            .withColumn("kind", kind)
            .transform(lambda df: L.assign_polls(df, width))
            .where(F.col("poll_id").isNotNull()))


def _polls(lines: DataFrame, width: int) -> DataFrame:
    """One row per poll with the lines a sample uses: trigger, first CPU and first battery probe line.

    The grouping is partially aggregated before its shuffle, so a busy device costs no
    more per task than a quiet one.
    """
    row = F.struct("seq", "captured_at", "channel", "line")
    return poll_lines(lines, width).groupBy("device_id", "poll_id").agg(*[
        F.min_by(row, F.when(F.col("kind") == kind, F.col("seq"))).alias(kind) for kind in ("trigger", "cpu", "battery")])


def poll_summary(lines: DataFrame, width: int = ordered.SEQ_BUCKET_WIDTH) -> DataFrame:
    """One row per poll: trigger line and time, first CPU and first battery probe line."""
    return _polls(lines, width).select(
        "device_id", F.col("poll_id").alias("seq"), F.col("trigger.line").alias("trigger_line"),
        F.col("trigger.captured_at").alias("trigger_at"), F.col("cpu.line").alias("cpu_line"),
        F.col("battery.line").alias("battery_line"))


def latest_polls(lines: DataFrame) -> DataFrame:
    """The last poll of each device, as ``poll_summary`` gives it.

    Finds each device's last trigger first, one row a device, and reads only the lines from there on.
    """
    rows = lines.select("device_id", "seq", "captured_at", "channel", "line")
    last = rows.where(L.is_trigger()).groupBy("device_id").agg(F.max("seq").alias("last"))
    used = (rows.where(F.col("channel").isin("top", "cpuinfo", "battery")).join(last, "device_id")
            .where((F.col("seq") == F.col("last")) | (F.col("seq") > F.col("last")) & (L.is_cpu_probe() | L.is_battery_probe())))

    def first_of(kind: Column, column: str) -> Column:
        return F.min_by(column, F.when(kind, F.col("seq")))
    opening = F.col("seq") == F.col("last")
    return used.groupBy("device_id", F.col("last").alias("seq")).agg(
        first_of(opening, "line").alias("trigger_line"), first_of(opening, "captured_at").alias("trigger_at"),
        first_of(L.is_cpu_probe(), "line").alias("cpu_line"), first_of(L.is_battery_probe(), "line").alias("battery_line"))


def open_poll_lines(lines: DataFrame, width: int = ordered.SEQ_BUCKET_WIDTH) -> DataFrame:
    """The lines that make up each device's latest poll, three at most: later lines may add to it."""
    latest = _polls(lines, width).groupBy("device_id").agg(
        F.max_by(F.array("trigger", "cpu", "battery"), "poll_id").alias("rows"))
    return latest.select("device_id", F.inline(F.filter("rows", lambda r: r.isNotNull())))


def resource_samples(lines: DataFrame, width: int = ordered.SEQ_BUCKET_WIDTH) -> DataFrame:
    """One resource sample per trigger: memory in GB, CPU and battery text, capture stamp."""
    return samples_of(poll_summary(lines, width))


def samples_of(polls: DataFrame) -> DataFrame:
    """The resource samples of assembled polls."""
    kb = text.memory_kb("trigger_line")
    return (polls
            .select("device_id", "seq",
                    F.date_format("trigger_at", STAMP_FORMAT).alias("created_at"),
                    text.kb_to_gb(kb[0]).alias("total_gb"),
                    text.kb_to_gb(kb[1]).alias("used_gb"),
                    text.kb_to_gb(kb[2]).alias("free_gb"),
                    text.cpu_text("cpu_line").alias("cpu_usage"),
                    text.battery_text("battery_line").alias("battery_level")))


def resource_payloads(samples: DataFrame) -> DataFrame:
    """Each sample as the JSON message the collector publishes (NULL fields kept)."""
    return samples.select(
        "device_id", "seq",
        codecs.resource_payload(F.col("created_at"), F.col("total_gb"), F.col("used_gb"),
                                F.col("free_gb"), F.col("cpu_usage"),
                                F.col("battery_level")).alias("payload"))


def sample_completeness(lines: DataFrame, width: int = ordered.SEQ_BUCKET_WIDTH) -> DataFrame:
    """Per device: samples, and how many have memory, CPU, battery, and all three."""
    kb = text.memory_kb("trigger_line")
    polls = poll_summary(lines, width).select(
        "device_id",
        kb[0].isNotNull().alias("m"), F.col("cpu_line").isNotNull().alias("c"),
        F.col("battery_line").isNotNull().alias("b"))
    return polls.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_if("m").alias("with_memory"),
        F.count_if("c").alias("with_cpu"),
        F.count_if("b").alias("with_battery"),
        F.count_if(F.col("m") & F.col("c") & F.col("b")).alias("complete"))
