"""Streams whose results change as more rows arrive, kept in a log of micro-batches.

- ``update_stream``: the newest row for each key, of a query in update mode.
- ``settled_stream``: each micro-batch reduced by a function that also joins the reduced batches.
- ``continued_stream``: results that span micro-batches, such as an open poll. The few rows that
  can still matter are carried into the next batch, which an ordinary batch function then reads.

All of it is built-in SQL functions, so a busy device is spread over tasks as in batch jobs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.sources import batch_log
from fleetlens.sources.batch_log import BATCH_COLUMN, Settle
from fleetlens.sources.marts import append_to_mart


def update_stream(df: DataFrame, keys: Sequence[str], path: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Keep the newest row for each key of a query in update mode; ``read_updated`` gives them."""
    def write(batch: DataFrame, number: int) -> None:
        batch_log.add_batch(batch.withColumn(BATCH_COLUMN, F.lit(number).cast("bigint")), path, number, batch_log.newest(keys))
    return append_to_mart(df, path, checkpoint, write, available_now=available_now, output_mode="update")


def read_updated(spark: SparkSession, path: str, keys: Sequence[str], schema) -> DataFrame:
    """The newest row for each key; ``schema`` is that of the stream, for one without input yet."""
    if not batch_log.tables(spark, path):
        return spark.createDataFrame([], schema)
    return batch_log.newest(keys)(batch_log.read_batches(spark, path, schema)).drop(BATCH_COLUMN)


def settled_stream(df: DataFrame, settle: Settle, path: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Keep each micro-batch as ``settle`` reduces it; ``read_settled`` gives the whole.

    ``settle`` must give the same from its own results as from the rows behind them.
    """
    return append_to_mart(df, path, checkpoint, lambda batch, n: batch_log.add_batch(settle(batch), path, n, settle),
                          available_now=available_now)


def read_settled(spark: SparkSession, path: str, settle: Settle, schema) -> DataFrame:
    """The result of ``settle`` over all micro-batches, from what it made of each."""
    return settle(batch_log.read_batches(spark, path, schema))


def continued_stream(df: DataFrame, result: Settle, open_rows: Settle, from_seq: Callable[[str], Column],
                     keys: Sequence[str], path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``result`` of the rows (device_id, seq, ...) of a stream, although it spans micro-batches.

    ``open_rows`` picks the rows of each device that later ones may still add to, a few at most. They
    join the next batch; its rows of a device at or before ``from_seq`` of its open rows are copies
    that came again. The stream must deliver each device's rows in seq order. A key's later result
    replaces the earlier one (``read_updated``).
    """
    carried = f"{path}-open"

    def write(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        before = [t for t in batch_log.tables(spark, carried) if t.last < number]
        rows = batch
        if before:
            kept = batch_log.read_tables(spark, carried, before[-1:]).select(batch.columns)
            known = kept.groupBy(F.col("device_id").alias("_device")).agg(from_seq("seq").alias("_from"))
            fresh = batch.join(known, F.col("device_id") == F.col("_device"), "left").where("_from is null or seq > _from")
            rows = fresh.select(batch.columns).unionByName(kept)
        batch_log.add_batch(open_rows(rows), carried, number)
        batch_log.add_batch(result(rows).withColumn(BATCH_COLUMN, F.lit(number).cast("bigint")), path, number,
                            batch_log.newest(keys))
    return append_to_mart(df, path, checkpoint, write, available_now=available_now)
