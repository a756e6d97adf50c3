"""Named tables of a folder: ``<root>/<name>.parquet``, read with their fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens import schemas
from fleetlens.session import table_path

SCHEMAS = {
    "device_lines": schemas.DEVICE_LINES,
    "topic_messages": schemas.TOPIC_MESSAGES,
    "process_samples": schemas.PROCESS_SAMPLES,
    "mart_changes": schemas.MART_CHANGES,
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one table. Filters and projections applied later reach the scan."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table as an unbounded file stream.

    A file stream watches a folder. ``<root>/<name>.parquet`` may be a single file, so the
    stream watches ``root`` and admits only files of that name; a folder of that name
    (a table written in parts) is watched directly.
    """
    path = table_path(root, name)
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(location):
        raise FileNotFoundError(path)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if files.getFileStatus(location).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
