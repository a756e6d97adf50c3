"""What a device was doing around its errors: its readings before a line, errors before a crash, apps in memory.

Each of these looks up the latest earlier (or next later) event of the same device. They are
ordered scans in pieces of bounded size (``operators.ordered``), not joins of pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import text
from fleetlens.operators import episodes as E
from fleetlens.operators import lines as L
from fleetlens.operators import ordered

PRECURSOR_SECONDS = 300


def error_resource_context(lines: DataFrame, width: int = ordered.SEQ_BUCKET_WIDTH) -> DataFrame:
    """Each error or fatal line with the device's memory, CPU and battery state just before it.

    A state is the latest usable reading of smaller seq, however far back; NULL if there is none.
    """
    total, used, _ = text.memory_kb("line")
    cpu, battery = text.cpu_text("line"), text.digits_or_null(text.battery_text("line"))
    kind = {
        "priority": F.when(F.col("channel") == "logcat", text.log_priority("line")),
        "used_ratio": F.when((F.col("channel") == "top") & (total > 0), used / total),
        "cpu_pct": F.when(L.is_cpu_probe() & cpu.rlike(r"^[0-9]+(\.[0-9]+)?$"), cpu.try_cast("double")),
        "battery_pct": F.when(L.is_battery_probe(), battery),
    }
    readings = ["used_ratio", "cpu_pct", "battery_pct"]
    rows = (lines.where(F.col("channel").isin("logcat", "top", "cpuinfo", "battery"))
            .select("device_id", "seq", *[value.alias(name) for name, value in kind.items()])
            .where(F.col("priority").isin("E", "F") | F.coalesce(*[F.col(c).cast("double") for c in readings]).isNotNull())
            .withColumn("_bucket", ordered.seq_bucket("seq", width)))
    latest = {f"last_{c}": F.when(F.col(c).isNotNull(), F.struct("seq", c)) for c in readings}
    return (ordered.ordered_scan(rows, ["device_id"], "_bucket", ["seq"], distinct_on=["seq"], running_max=latest)
            .where(F.col("priority").isin("E", "F"))
            .select("device_id", "seq", "priority", *[F.col(f"last_{c}.{c}").alias(c) for c in readings]))


def _counted(points: DataFrame, fatals: DataFrame) -> DataFrame:
    """``points`` (device_id, at, ...) with ``before``: fatal lines of the device up to that moment.

    Fatal lines are counted within slices of time first; a busy device is spread over its slices.
    """
    both = (points.withColumn("_fatal", F.lit(0)).unionByName(fatals.select("device_id", "at", F.lit(1).alias("_fatal")),
                                                             allowMissingColumns=True)
            .withColumn("_bucket", ordered.time_bucket("at")))
    return ordered.running_sum(both, ["device_id"], "_bucket", [F.col("at"), F.col("_fatal").desc()], "_fatal", "before").where(
        "_fatal = 0").drop("_fatal", "_bucket")


def fatal_error_precursors(lines: DataFrame, window_seconds: float = PRECURSOR_SECONDS) -> DataFrame:
    """Per tag of error lines, how often a fatal line of the same device follows within the window.

    ``errors`` counts the tag's lines, ``preceding`` those that a fatal line follows, ``fatals`` the fatal
    lines that it comes before, each once. ``lift`` compares its share of preceding lines with that of all
    tags. The windows after a tag's lines are joined where they overlap, and the fatal lines in each
    are the difference of two running counts, so no pairs of lines are formed.
    """
    span = int(window_seconds * 1_000_000)
    found = (E.error_lines(lines, distinct=False)
             .select("device_id", "seq", F.col("captured_at").alias("at"), "priority",
                     F.when(F.col("priority") == "E", text.error_tag("line")).alias("tag"))
             .transform(L.distinct_lines))
    fatals, errors = found.where("priority = 'F'"), found.where("priority = 'E' and tag is not null")

    # from the latest line to the earliest, so that the fatal line seen last is the next one
    back = -F.unix_micros("at")
    scanned = ordered.ordered_scan(
        errors.unionByName(fatals).withColumn("_back", back)
        .withColumn("_bucket", F.floor(F.col("_back") / F.lit(ordered.TIME_BUCKET_SECONDS * 1_000_000)))
        .withColumn("_fatal", (F.col("priority") == "F").cast("int")),
        ["device_id"], "_bucket", ["_back", "_fatal", "seq"], running_max={"_next": F.when(F.col("_fatal") == 1, F.col("_back"))})
    tags = (scanned.where("_fatal = 0").groupBy("tag")
            .agg(F.count("*").alias("errors"), F.count_if(F.col("_back") - F.col("_next") <= span).alias("preceding")))

    runs = ordered.joined_runs(errors.select(F.struct("device_id", "tag").alias("key"), F.col("at").alias("first_at"),
                                             F.col("at").alias("last_at")), "key", span, {})
    end = F.timestamp_micros(F.unix_micros("last_at") + span)
    points = runs.select("key.*", F.explode(F.array(F.struct(F.col("first_at").alias("at"), F.lit(-1).alias("sign")),
                                                    F.struct(end.alias("at"), F.lit(1).alias("sign")))).alias("p")).select("device_id", "tag", "p.*")
    counts = _counted(points, fatals).groupBy("tag").agg(F.sum(F.col("sign") * F.col("before")).alias("fatals"))
    share = F.try_divide("preceding", "errors")
    overall = tags.agg(F.try_divide(F.sum("preceding"), F.sum("errors")).alias("all_share"))
    return (tags.join(counts, "tag").crossJoin(F.broadcast(overall))
            .select("tag", "errors", "preceding", "fatals", F.try_divide(share, F.col("all_share")).alias("lift")))


def _app(name: Column) -> Column:
    return F.substring_index(name, " ", 1)


def memory_pressure_culprits(lines: DataFrame, processes: DataFrame, share: tuple[int, int] = (9, 10)) -> DataFrame:
    """Per app, its mean memory share in process snapshots taken under memory pressure and in others.

    A snapshot is under pressure if the device's latest memory reading up to then has more than
    ``share`` (numerator, denominator) in use. Snapshots before the first reading are left out.
    """
    total, used, _ = text.memory_kb("line")
    readings = (lines.where((F.col("channel") == "top") & F.col("captured_at").isNotNull())
                .select("device_id", F.col("captured_at").alias("at"), "seq", total.alias("total"), used.alias("used"))
                .where("total > 0")
                .select("device_id", "at", "seq", (F.col("used") * share[1] > F.col("total") * share[0]).alias("pressed")))
    rows = processes.select("device_id", "snapshot_id", "captured_at", "pid", "mem_pct", "name").distinct()
    snapshots = rows.groupBy("device_id", "snapshot_id").agg(F.min("captured_at").alias("at"))
    both = (readings.unionByName(snapshots, allowMissingColumns=True)
            .withColumn("_snapshot", F.col("snapshot_id").isNotNull()).withColumn("_bucket", ordered.time_bucket("at")))
    judged = ordered.ordered_scan(
        both, ["device_id"], "_bucket", ["at", "_snapshot"],
        running_max={"reading": F.when(~F.col("_snapshot"), F.struct("at", "seq", "pressed"))}
    ).where("_snapshot and reading is not null").select("device_id", "snapshot_id", "reading.pressed")
    shares = (rows.where("name is not null and mem_pct is not null and not isnan(mem_pct) and abs(mem_pct) < double('infinity')")
              .groupBy("device_id", "snapshot_id", _app(F.col("name")).alias("app")).agg(F.sum("mem_pct").alias("mem_pct")))
    pressed = F.col("pressed")
    return shares.join(judged, ["device_id", "snapshot_id"]).groupBy("app").agg(
        F.count_if(pressed).alias("pressed_snapshots"), F.count_if(~pressed).alias("other_snapshots"),
        F.avg(F.when(pressed, F.col("mem_pct"))).alias("pressed_mem_pct"),
        F.avg(F.when(~pressed, F.col("mem_pct"))).alias("other_mem_pct"))
