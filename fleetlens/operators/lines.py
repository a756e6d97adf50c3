"""Operators over raw capture lines (``device_lines``).

Every operator takes capture rows ``(device_id, seq, captured_at, channel, line)`` and
returns a DataFrame, so they compose with ``df.transform``. Rows repeating
``(device_id, seq)`` are exact copies; ``distinct_lines`` keeps one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import codecs, text
from fleetlens.operators import ordered


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(device_id, seq)``: repeated captures are identical copies.

    Rows equal in ``(device_id, seq)`` are equal in every column, so a plain ``distinct``
    over the projected columns is the same and runs as a hash aggregate with map-side
    de-duplication. The shuffle hashes whole rows, so even a device holding a large share
    of all rows spreads over every partition.
    """
    return lines.distinct()


def is_trigger(channel: Column | str = "channel", line: Column | str = "line") -> Column:
    """A `top` line containing 'Mem' (case-sensitive) opens a resource poll.

    NULL for a NULL line, which filters and CASE branches treat as false; written as a
    plain conjunction so the channel test reaches the Parquet scan.
    """
    channel, line = F.col(channel) if isinstance(channel, str) else channel, \
        F.col(line) if isinstance(line, str) else line
    return (channel == "top") & line.contains("Mem")


def is_cpu_probe(channel: Column | str = "channel", line: Column | str = "line") -> Column:
    """A CPU probe line: channel `cpuinfo` and the text 'TOTAL'."""
    channel, line = F.col(channel) if isinstance(channel, str) else channel, \
        F.col(line) if isinstance(line, str) else line
    return (channel == "cpuinfo") & line.contains("TOTAL")


def is_battery_probe(channel: Column | str = "channel", line: Column | str = "line") -> Column:
    """A battery probe line: channel `battery` and the text 'level'."""
    channel, line = F.col(channel) if isinstance(channel, str) else channel, \
        F.col(line) if isinstance(line, str) else line
    return (channel == "battery") & line.contains("level")


def sample_trigger_lines(lines: DataFrame) -> DataFrame:
    """`top` lines that open a resource sample, with their text stripped."""
    return (lines.where(is_trigger())
            .select("device_id", "seq", "captured_at", text.strip("line").alias("line"))
            .transform(distinct_lines))


def probe_lines(lines: DataFrame) -> DataFrame:
    """CPU probe lines containing 'TOTAL' and battery probe lines containing 'level'."""
    return (lines.where(is_cpu_probe() | is_battery_probe())
            .select("device_id", "seq", "captured_at", "channel", "line")
            .transform(distinct_lines))


def assign_polls(lines: DataFrame, width: int = ordered.SEQ_BUCKET_WIDTH) -> DataFrame:
    """Add ``poll_id``: the seq of the latest trigger at or before each line of its device.

    Lines before a device's first trigger get NULL; repeated copies of a line are kept
    once. The scan runs per seq bucket (see ``operators.ordered``), so a busy device is
    spread over many tasks, and the copies are dropped in the same shuffle.
    """
    return (lines.withColumn("_bucket", ordered.seq_bucket("seq", width))
            .withColumn("_trigger_seq", F.when(is_trigger(), F.col("seq")))
            .transform(lambda df: ordered.ordered_scan(
                df, ["device_id"], "_bucket", ["seq"], distinct_on=["seq"],
                running_max={"poll_id": "_trigger_seq"}))
            .drop("_bucket", "_trigger_seq"))


def poll_assignment(lines: DataFrame, width: int = ordered.SEQ_BUCKET_WIDTH) -> DataFrame:
    """Every distinct capture line with the poll it belongs to."""
    return (lines.select("device_id", "seq", "channel", "line")
            .transform(lambda df: assign_polls(df, width))
            .select("device_id", "seq", "channel", "poll_id"))


def with_priority(lines: DataFrame) -> DataFrame:
    """Add ``priority``: the logcat priority letter in either layout, or NULL."""
    return lines.withColumn("priority", text.log_priority("line"))


def error_priority_lines(lines: DataFrame, level: str = "E") -> DataFrame:
    """Logcat lines whose priority is ``level`` or higher (V < D < I < W < E < F)."""
    return (lines.where(F.col("channel") == "logcat")
            .select("device_id", "seq", "captured_at", "line")
            .transform(with_priority)
            .where(text.priority_at_least(F.col("priority"), level))
            .transform(distinct_lines)
            .select("device_id", "seq", "captured_at", "priority", "line"))


def installed_packages(lines: DataFrame) -> DataFrame:
    """One row per package name listed on a `packages` line, numbered within the line."""
    return (lines.where(F.col("channel") == "packages")
            .select("device_id", "seq", "line")
            .transform(distinct_lines)
            .select("device_id", "seq",
                    F.posexplode(text.package_names("line")).alias("_pos", "package"))
            .select("device_id", "seq", (F.col("_pos") + 1).cast("int").alias("occurrence"),
                    "package"))


def device_packages(lines: DataFrame) -> DataFrame:
    """Distinct ``(device_id, package)`` pairs: what each device has installed."""
    return (lines.where(F.col("channel") == "packages")
            .select("device_id", F.explode(text.package_names("line")).alias("package"))
            .distinct())


def match_packages(lines: DataFrame, packages: DataFrame, how: str = "left_semi") -> DataFrame:
    """Join lines to the packages of their own device whose name occurs in the line.

    The match is a literal, case-sensitive substring test ('app1' matches inside 'app12').
    ``how="left_semi"`` keeps each line once; ``how="inner"`` yields one row per line and
    matching package (``packages`` must be distinct per device).

    The equi-key is ``device_id``. Adaptive execution broadcasts the package side when its
    measured size is small, and otherwise splits the partitions of very busy devices
    across tasks (skew join), so no device's lines end up in a single task.
    """
    pk = packages.select(F.col("device_id").alias("_pk_device"), F.col("package"))
    cond = (F.col("device_id") == F.col("_pk_device")) & F.col("line").contains(F.col("package"))
    joined = lines.join(pk, cond, how)
    return joined if how in ("left_semi", "left_anti") else joined.drop("_pk_device")


def package_error_lines(lines: DataFrame) -> DataFrame:
    """Error and fatal log lines that name one of the device's installed packages."""
    errors = error_priority_lines(lines, "E").select("device_id", "seq", "captured_at", "line")
    return match_packages(errors, device_packages(lines), "left_semi")


def logcat_records(lines: DataFrame) -> DataFrame:
    """Every logcat line split into layout, date, time, pid, tid, priority, tag, message.

    Lines that do not start with a stamp and a priority (banners, empty lines) get layout
    'none' and NULL fields. The whole line is matched once, for its short header; the fields
    come from the header and the message from its length.
    """
    header = F.regexp_extract("line", text.LOGCAT_HEADER_PATTERN, 0)
    found = F.col("header") != ""

    def group(i: int) -> Column:
        return F.when(found, F.regexp_extract("header", text.LOGCAT_HEADER_PATTERN, i))
    return (lines.where(F.col("channel") == "logcat")
            .select("device_id", "seq", "line")
            .transform(distinct_lines)
            .withColumn("header", header)
            .withColumn("pid", group(3))
            .select("device_id", "seq",
                    F.when(F.col("pid") != "", "wide").when(found, "compact").otherwise("none").alias("layout"),
                    group(1).alias("date"), group(2).alias("time"), F.col("pid").try_cast("bigint").alias("pid"),
                    group(4).try_cast("bigint").alias("tid"), group(5).alias("priority"), group(6).alias("tag"),
                    F.when(found, F.substring("line", F.length("header") + 1, F.length("line"))).alias("message")))


def error_log_payloads(lines: DataFrame) -> DataFrame:
    """Logcat lines encoded as JSON strings with their newline, and decoded back.

    ``round_trip`` confirms that decoding restores the line and its newline exactly.
    """
    with_newline = F.concat(F.col("line"), F.lit("\n"))
    return (lines.where((F.col("channel") == "logcat") & F.col("line").isNotNull())
            .select("device_id", "seq", "line")
            .transform(distinct_lines)
            .withColumn("payload", codecs.encode_json_string(with_newline))
            .withColumn("decoded", codecs.decode_json_string(F.col("payload")))
            .select("device_id", "seq", "payload", "decoded",
                    F.coalesce(F.col("decoded") == with_newline, F.lit(False))
                    .alias("round_trip")))
