"""Session settings and the shared work folder.

Jobs that write tables (marts, sinks, checkpoints) put them under the folder that the
cluster names in ``spark.checkpoint.dir``, so that every executor and a restarted driver
see the same files. The folder is read from the session, never invented here.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings a job relies on for correct results: UTC for every date, hour and format
# expression, and ANSI-safe parsing is done with try_cast in the expressions themselves.
_REQUIRED_SQL_CONF = {
    "spark.sql.session.timeZone": "UTC",
}

# Settings that keep large inputs healthy: adaptive execution re-plans joins at run time
# (broadcast only when the measured side is small), splits skewed join partitions and
# coalesces small shuffle partitions.
_SCALE_SQL_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session settings the jobs depend on and return the session."""
    for key, value in {**_SCALE_SQL_CONF, **_REQUIRED_SQL_CONF}.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def local_session(app_name: str = "fleetlens", cores: int | str = "*",
                  shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development and tests (UI off, UTC, AQE on)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return prepare(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session (``local[...]`` master, one machine, as in development and tests)
    that names none gets a fresh folder of its own. Any other session must name one: a
    job that must survive executor loss cannot pick a machine-local folder on its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fleetlens-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by the cluster"
        )
    return root.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` written once under the shared checkpoint folder, with its lineage cut.

    For small results that a job reads several times (model fitting passes over a
    per-device table): later reads scan the written files instead of recomputing the
    aggregates over the whole input, and a lost executor does not force recomputation.
    """
    spark = df.sparkSession
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint(eager=True)


# Layout of the jobs' checkpoints and tables. A checkpoint only fits the query shape that
# wrote it, so this number changes whenever a stateful job's plan changes; older folders
# are then left alone and new ones started.
STATE_LAYOUT = 10


def job_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job over one set of inputs.

    The same job over the same inputs always maps to the same folder, so a rerun
    resumes from its checkpoint instead of starting over.
    """
    digest = hashlib.sha1("\x00".join(inputs).encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/fleetlens/layout-{STATE_LAYOUT}/{job}/{digest}"


def table_path(root: str, name: str) -> str:
    """Location of a table inside a folder of tables (``<root>/<name>.parquet``)."""
    return os.path.join(root, f"{name}.parquet")
