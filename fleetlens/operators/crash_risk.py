"""How likely each device is to log a fatal error on its next day, learnt from earlier days of all devices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import text
from fleetlens.operators import lines as L
from fleetlens.session import cut_lineage

TRAINING_SHARE = 0.7  # of the days; the later ones are forecast
_RATIOS = ["used_ratio", "cpu", "battery"]
FEATURES = ["own_rate", "log_lines", "log_errors", "log_fatals", "log_fatals_today",
            *_RATIOS, *[f"has_{c}" for c in _RATIOS]]


def device_days(lines: DataFrame) -> DataFrame:
    """Per device and UTC day with lines: log lines, errors, fatal errors, and mean readings.

    One partially aggregated grouping, so a busy device costs no task more than a quiet one.
    """
    total, used, _ = text.memory_kb("line")
    priority = F.when(F.col("channel") == "logcat", text.log_priority("line"))
    rows = (lines.where(F.col("captured_at").isNotNull() & (F.col("channel") != "packages")).transform(L.distinct_lines)
            .select("device_id", F.to_date("captured_at").alias("day"), (F.col("channel") == "logcat").alias("log"),
                    priority.alias("priority"),
                    F.when((F.col("channel") == "top") & (total > 0), used / total).alias("used_ratio"),
                    F.when(L.is_cpu_probe(), text.decimal_or_null(text.cpu_text("line"))).alias("cpu"),
                    F.when(L.is_battery_probe(), text.digits_or_null(text.battery_text("line"))).alias("battery")))
    return rows.groupBy("device_id", "day").agg(
        F.count_if("log").alias("lines"), F.count_if(F.col("priority") == "E").alias("errors"),
        F.count_if(F.col("priority") == "F").alias("fatals"), *[F.avg(c).alias(c) for c in _RATIOS])


def risk_features(days: DataFrame) -> DataFrame:
    """What is known of a device at the end of each of its days, and ``fatal``: whether the next day has a fatal error.

    ``fatal`` is NULL after the last day of the fleet; a next day without lines of the device has none.
    ``own_rate`` is the share of the device's days so far that had a fatal error, the plain forecast
    that the model has to beat. The windows run over one row a day.
    """
    so_far = Window.partitionBy("device_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    later = Window.partitionBy("device_id").orderBy("day")

    def log_mean(c: str) -> Column:
        return F.log1p(F.avg(c).over(so_far))
    last = days.agg(F.max("day").alias("last_day"))
    next_day = F.struct(F.lead("day").over(later).alias("day"), F.lead("fatals").over(later).alias("fatals"))
    return (days.withColumn("next", next_day).crossJoin(F.broadcast(last))
            .select("device_id", F.date_add("day", 1).alias("day"),
                    F.when(F.col("day") < F.col("last_day"), F.coalesce(
                        (F.col("next.day") == F.date_add("day", 1)) & (F.col("next.fatals") > 0), F.lit(False))).alias("fatal"),
                    F.avg((F.col("fatals") > 0).cast("double")).over(so_far).alias("own_rate"),
                    log_mean("lines").alias("log_lines"), log_mean("errors").alias("log_errors"),
                    log_mean("fatals").alias("log_fatals"), F.log1p("fatals").alias("log_fatals_today"),
                    *[F.coalesce(c, F.lit(0)).cast("double").alias(c) for c in _RATIOS],
                    *[F.col(c).isNotNull().cast("double").alias(f"has_{c}") for c in _RATIOS]))


def crash_risk_forecast(lines: DataFrame, training_share: float = TRAINING_SHARE) -> DataFrame:
    """The risk of a fatal error for each device and day of the later part of the days, and the day after the last.

    A logistic regression learns from the earlier days of all devices. Returns device_id, day, risk (0
    to 1), own_rate (see ``risk_features``) and fatal, what happened. Without earlier days there is no forecast.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    rows = cut_lineage(risk_features(device_days(lines)))
    first, last = rows.agg(F.min("day"), F.max("day")).first()
    training = None if first is None else first + dt.timedelta(days=int(training_share * (last - first).days))
    earlier = rows.where(F.col("fatal").isNotNull() & (F.col("day") < F.lit(training))) if training else None
    if earlier is None or earlier.isEmpty():
        return rows.select("device_id", "day", F.lit(None).cast("double").alias("risk"), "own_rate", "fatal").limit(0)
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="_features")
    model = LogisticRegression(featuresCol="_features", labelCol="_label", regParam=0.01).fit(
        vectors.transform(earlier).withColumn("_label", F.col("fatal").cast("double")))
    return (model.transform(vectors.transform(rows.where(F.col("day") >= F.lit(training))))
            .select("device_id", "day", vector_to_array("probability")[1].alias("risk"), "own_rate", "fatal"))
