"""Per-device models: battery trends, CPU baselines and usage profiles.

Model fitting is expressed as aggregates (least squares through ``regr_*``, mean and
deviation through ``avg``/``stddev_pop``) or as Spark ML estimators, so it runs as
distributed jobs whatever the fleet size. Per-device statistics are joined back to the
rows; adaptive execution broadcasts them when small and splits busy devices otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators import episodes as E
from fleetlens.operators import messages as M
from fleetlens.operators import resources as R
from fleetlens.session import cut_lineage

TRAINING_END = dt.datetime(2026, 3, 8, tzinfo=dt.timezone.utc)


def battery_runout_forecast(lines: DataFrame, window_hours: float = 24.0,
                            min_readings: int = 3) -> DataFrame:
    """Fit each device's battery level over its last ``window_hours`` and forecast zero.

    ``level = a + b * hours``, with hours measured from the device's latest reading, by
    ordinary least squares. ``runout_at`` is the latest reading plus ``-a/b`` hours when
    the level falls (b < 0) from above zero (a > 0).
    """
    readings = R.battery_levels(lines).where(F.col("captured_at").isNotNull())
    latest = readings.groupBy("device_id").agg(F.max("captured_at").alias("latest"))
    hours = (F.unix_micros("captured_at") - F.unix_micros("latest")) / F.lit(3.6e9)
    window_us = int(window_hours * 3600 * 1_000_000)
    recent = (readings.join(latest, "device_id")
              .where(F.unix_micros("captured_at") >= F.unix_micros("latest") - F.lit(window_us))
              .select("device_id", "latest", "captured_at",
                      F.col("level").cast("double").alias("y"), hours.alias("x")))
    fit = (recent.groupBy("device_id", "latest")
           .agg(F.count(F.lit(1)).alias("readings"),
                F.count_distinct("captured_at").alias("times"),
                F.regr_slope("y", "x").alias("b"), F.regr_intercept("y", "x").alias("a"))
           .where((F.col("readings") >= min_readings) & (F.col("times") >= 2)))
    # an almost level line meets zero beyond what a timestamp can hold: no forecast then
    wait_us = F.round(F.try_divide(-F.col("a"), F.col("b")) * F.lit(3.6e9))
    runout_us = F.unix_micros("latest") + F.when(wait_us < LONGEST_WAIT_US, wait_us).cast("bigint")
    return fit.select(
        "device_id", "readings", F.col("b").alias("slope_per_hour"),
        F.col("a").alias("level_now"),
        F.when((F.col("b") < 0) & (F.col("a") > 0), F.timestamp_micros(runout_us))
        .alias("runout_at"))


def cpu_anomaly_scores(messages: DataFrame, training_end: dt.datetime = TRAINING_END,
                       min_training: int = 10, threshold: float = 3.0) -> DataFrame:
    """Score each device's CPU samples against its baseline learnt before ``training_end``.

    Baseline: mean and population standard deviation of the device's earlier samples,
    for devices with at least ``min_training`` of them and a non-zero deviation. Score:
    ``(cpu - mean) / deviation``; anomalous above ``threshold``.
    """
    recs = M.parsed_resources(messages).where(F.col("cpu").isNotNull())
    cutoff = F.lit(training_end).cast("timestamp")
    baseline = (recs.where(F.col("timestamp") < cutoff)
                .groupBy("device_id")
                .agg(F.count(F.lit(1)).alias("n"), F.avg("cpu").alias("m"),
                     F.stddev_pop("cpu").alias("s"))
                .where((F.col("n") >= min_training) & (F.col("s") > 0)))
    score = (F.col("cpu") - F.col("m")) / F.col("s")
    return (recs.where(F.col("timestamp") >= cutoff).join(baseline, "device_id")
            .select("device_id", "partition", "offset", "cpu", score.alias("score"))
            .withColumn("anomalous", F.col("score") > threshold))


LONGEST_WAIT_US = 7000 * 365.25 * 86_400e6


def device_features(messages: DataFrame, lines: DataFrame) -> DataFrame:
    """One row of usage features per device: memory share, CPU, battery, error rate."""
    res = (M.parsed_resources(messages)
           .groupBy("device_id")
           .agg(F.count(F.lit(1)).alias("samples"),
                F.avg(F.when(F.col("total_gb") > 0, F.col("used_gb") / F.col("total_gb")))
                .alias("avg_used_ratio"),
                F.avg("cpu").alias("avg_cpu"), F.avg("battery").alias("avg_battery")))
    errs = E.error_lines(lines).groupBy("device_id").agg(
        F.count(F.lit(1)).alias("error_lines"))
    seen = lines.where(F.col("device_id").isNotNull()).select("device_id").distinct()
    return (res.join(seen.join(errs, "device_id", "left"), "device_id", "full")
            .fillna(0, subset=["samples", "error_lines"])
            .withColumn("errors_per_sample",
                        F.col("error_lines") / F.greatest(F.col("samples"), F.lit(1))))


FEATURES = ["avg_used_ratio", "avg_cpu", "avg_battery", "errors_per_sample"]


def device_profile_clusters(messages: DataFrame, lines: DataFrame, k: int = 4,
                            seed: int = 7) -> DataFrame:
    """Group devices into ``k`` usage profiles by k-means over standardised features.

    Missing features take the fleet mean, so a device without samples of one kind is
    placed by the others. Profiles are numbered by their mean memory share, so the
    numbering is stable across runs.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler

    # One row per device, read by every fitting pass and by the final assignment.
    feats = cut_lineage(device_features(messages, lines))
    imputed = [f"_{c}" for c in FEATURES]
    model = Pipeline(stages=[
        Imputer(inputCols=FEATURES, outputCols=imputed, strategy="mean"),
        VectorAssembler(inputCols=imputed, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="_cluster", k=k, seed=seed),
    ]).fit(feats)
    assigned = model.transform(feats)
    centers = model.stages[-1].clusterCenters()
    # Profile number: rank of the cluster centre's standardised memory share.
    order = sorted(range(len(centers)), key=lambda i: (float(centers[i][0]), i))
    relabel = F.create_map(*[x for new, old in enumerate(order)
                             for x in (F.lit(old), F.lit(new))])
    return assigned.select("device_id", relabel[F.col("_cluster")].cast("int").alias("profile"),
                           "samples", *FEATURES, "error_lines")
