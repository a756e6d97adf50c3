"""Mart tables: append-only tables and merge-by-key tables.

All writes are plain Parquet under a folder the caller names (normally inside the
session's ``spark.checkpoint.dir``). No external table format is needed:

- ``append_stream`` appends each micro-batch through Spark's file sink, whose commit log
  makes a restart from the same checkpoint lose and repeat nothing.
- ``merge_into`` merges a batch by key into a new snapshot of the table
  (copy-on-write). Readers always see a complete snapshot; rerunning a merge with the
  same batch leaves the same content.
- ``append_to_mart`` hands each micro-batch to a writer, for example to a log of batches
  (``sources.batch_log``) or to a document store (``sources.document_store``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

SNAPSHOT_PREFIX = "snapshot="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def finished_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders in ``path`` that a finished write left there."""
    fs, hpath = _fs(spark, path)
    found = fs.listStatus(hpath) if fs.exists(hpath) else []
    return [str(f.getPath()) for f in found if f.isDirectory() and fs.exists(f.getPath().suffix("/_SUCCESS"))]


def _snapshots(spark: SparkSession, path: str, complete: bool = True) -> list[int]:
    """Snapshot numbers of a merge table; with ``complete`` only finished ones."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(SNAPSHOT_PREFIX):
            if not complete or fs.exists(status.getPath().suffix("/_SUCCESS")):
                found.append(int(name[len(SNAPSHOT_PREFIX):]))
    return sorted(found)


def _complete_snapshots(spark: SparkSession, path: str) -> list[int]:
    return _snapshots(spark, path, complete=True)


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete snapshot of a merge table, or None if it has none."""
    snaps = _complete_snapshots(spark, path)
    if not snaps:
        return None
    return spark.read.parquet(f"{path}/{SNAPSHOT_PREFIX}{snaps[-1]}")


def merge_into(spark: SparkSession, path: str, batch: DataFrame, keys: Sequence[str],
               newer: Callable[[DataFrame], Column] | None = None) -> DataFrame:
    """Merge ``batch`` into the table at ``path`` by ``keys`` and return the new content.

    A batch row replaces the table row with the same key; absent keys are inserted. With
    ``newer`` given (a column expression to maximise), the row with the larger value wins
    instead, so any order or grouping of batches gives the same table. ``batch`` must be
    unique on ``keys``. The new snapshot is written beside the old one, so a failed merge
    leaves the previous snapshot current.
    """
    current = read_current(spark, path)
    if current is None:
        merged = batch
    elif newer is None:
        cond = [current[k].eqNullSafe(batch[k]) for k in keys]
        merged = current.join(batch, cond, "left_anti").unionByName(batch)
    else:
        both = current.unionByName(batch)
        rank = newer(both)
        best = F.max_by(F.struct(*[F.col(c) for c in both.columns if c not in keys]), rank)
        merged = (both.groupBy(*keys).agg(best.alias("_row"))
                  .select(*keys, "_row.*").select(*batch.columns))
    return write_snapshot(spark, path, merged)


def write_snapshot(spark: SparkSession, path: str, df: DataFrame,
                   partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as the next snapshot of the table at ``path`` and return it.

    Snapshots are numbered past every existing one, finished or not, so nothing already
    written is ever replaced.
    """
    existing = _snapshots(spark, path, complete=False)
    target = f"{path}/{SNAPSHOT_PREFIX}{(existing[-1] + 1) if existing else 0}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return spark.read.parquet(target)


def append_stream(df: DataFrame, path: str, checkpoint: str,
                  partition_by: Sequence[str] = (), available_now: bool = True,
                  query_name: str | None = None) -> StreamingQuery:
    """Append every micro-batch of ``df`` to the Parquet table at ``path``.

    The file sink and the checkpoint together make the table exactly-once across
    restarts. ``available_now`` processes what is there and stops; otherwise the query
    keeps running.
    """
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def append_to_mart(df: DataFrame, table: str, checkpoint: str,
                   writer: Callable[[DataFrame, int], None] | None = None,
                   partition_by: Sequence[str] = (),
                   available_now: bool = True, output_mode: str = "append") -> StreamingQuery:
    """Append every micro-batch of a stream to a mart.

    By default the mart is the Parquet table at ``table`` (exactly-once with the
    checkpoint). ``writer(batch, batch_id)`` sends batches elsewhere instead, for example
    to a document store; it should use ``batch_id`` to make a retried batch idempotent.
    """
    if writer is None:
        return append_stream(df, table, checkpoint, partition_by, available_now)
    w = (df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
         .foreachBatch(writer))
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def tail_mart(spark: SparkSession, table: str, schema, since=None,
              time_column: str = "ingested_at") -> DataFrame:
    """Stream the rows that ``append_stream`` adds to a mart, also while it keeps adding.

    Only rows of committed batches are read. With ``since`` rows whose ``time_column`` is not
    later are left out. There is no watermark: a document counts however late it is stored.
    """
    fs, folder = _fs(spark, table)
    fs.mkdirs(folder)  # a mart without documents yet
    rows = spark.readStream.schema(schema).parquet(table)
    return rows if since is None else rows.where(F.col(time_column) > F.lit(since).cast("timestamp"))
