"""Capture files written by device collectors: one record per line read from a device.

Collectors write JSON lines (or Parquet) with the fixed capture schema; readers never
infer a schema, so a malformed file yields NULL fields rather than a changed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.functions import codecs


def read_captures(spark: SparkSession, path: str, streaming: bool = False,
                  fmt: str = "json", max_files_per_trigger: int | None = None) -> DataFrame:
    """Capture records ``(device_id, seq, captured_at, channel, line)`` under ``path``.

    A folder partitioned by ``channel`` prunes channels that a job does not read.
    """
    reader = (spark.readStream if streaming else spark.read).schema(schemas.DEVICE_LINES)
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "json":
        reader = reader.option("mode", "PERMISSIVE")
    return reader.format(fmt).load(path)


def read_capture_text(spark: SparkSession, path: str) -> DataFrame:
    """Capture files of JSON lines under ``path`` as a stream that keeps broken lines.

    A text line that is exactly one JSON object gives its five fields, and a null ``raw``. Any other,
    such as the last line of a writer that was interrupted, gives only ``raw``, its unchanged text.
    """
    fields = "device_id string, seq bigint, captured_at string, channel string, line string"
    lines = spark.readStream.option("lineSep", "\n").text(path).withColumn("whole", codecs.is_object(F.col("value")))
    rows = lines.withColumn("row", codecs.parse_object(F.col("value"), fields, whole=F.col("whole")))
    return rows.select("row.device_id", "row.seq", F.col("row.captured_at").try_cast("timestamp").alias("captured_at"),
                       "row.channel", "row.line", F.when(~F.col("whole"), F.col("value")).alias("raw"))
