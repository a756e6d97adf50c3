"""Operators over process rows of `top` snapshots (``process_samples``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SNAPSHOT_KEYS = ["device_id", "snapshot_id", "pid"]


def distinct_processes(processes: DataFrame) -> DataFrame:
    """One row per ``(device_id, snapshot_id, pid)``; repeats are identical copies, so a
    hash ``distinct`` over the row is the same."""
    return processes.distinct()


def top_processes(processes: DataFrame, k: int = 20) -> DataFrame:
    """Each snapshot limited to its ``k`` busiest processes by CPU share.

    Ranked by cpu_pct descending (NULL last), ties by pid. Snapshots are small groups and
    the rank filter runs as a window group limit before the shuffle.
    """
    w = (Window.partitionBy("device_id", "snapshot_id")
         .orderBy(F.col("cpu_pct").desc_nulls_last(), F.col("pid")))
    return (distinct_processes(processes)
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("device_id", "snapshot_id", "pid", F.col("rank").cast("int"), "cpu_pct",
                    "mem_pct", "name"))


def _share_leaders(processes: DataFrame, share: str, label: str, k: int) -> DataFrame:
    """Process names ranked fleet-wide by mean ``share`` (a one-decimal percentage).

    The per-name grouping is partially aggregated; the top ``k`` is taken with a bounded
    sort (``TakeOrderedAndProject``), and only those ``k`` rows are numbered. Shares
    carry one decimal, so the mean is summed in decimal: the ranking is exact and does not
    depend on the order in which partial sums meet.
    """
    stats = (distinct_processes(processes)
             .where(F.col("name").isNotNull() & F.col(share).isNotNull())
             .groupBy("name")
             .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("device_id").alias("devices"),
                  F.sum(F.col(share).cast("decimal(20,1)")).alias("total"),
                  F.avg(share).alias(f"avg_{label}"), F.max(share).alias(f"max_{label}")))
    # tenths over rows as a whole number of 10^-14: means that differ at all rank apart
    stats = stats.withColumn("mean", F.expr(
        "cast(total * 10 as decimal(24,0)) * cast(10000000000000 as decimal(14,0)) div rows"))
    top = stats.orderBy(F.col("mean").desc(), F.col("name")).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("mean").desc(), F.col("name"))))
    return ranked.select(F.col("rank").cast("int"), "name", "rows", "devices",
                         f"avg_{label}", f"max_{label}")


def process_cpu_leaders(processes: DataFrame, k: int = 50) -> DataFrame:
    """Process names ranked fleet-wide by mean CPU share; the top ``k``."""
    return _share_leaders(processes, "cpu_pct", "cpu", k)


def process_memory_leaders(processes: DataFrame, k: int = 50) -> DataFrame:
    """Process names ranked fleet-wide by mean memory share; the top ``k``."""
    return _share_leaders(processes, "mem_pct", "mem", k)
