"""Jobs over process snapshots (``process_samples``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import processes as P
from fleetlens.session import prepare
from fleetlens.sources.tables import read_table


def top_processes(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Each snapshot's ``k`` busiest processes."""
    return P.top_processes(read_table(prepare(spark), root, "process_samples"), k)


def process_cpu_leaders(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """Process names ranked by mean CPU share across the fleet."""
    return P.process_cpu_leaders(read_table(prepare(spark), root, "process_samples"), k)


def process_memory_leaders(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """Process names ranked fleet-wide by mean memory share."""
    return P.process_memory_leaders(read_table(prepare(spark), root, "process_samples"), k)
