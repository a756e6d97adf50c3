"""Results of a stream's micro-batches, each kept once, and merged as they grow in number.

A log is a folder of Parquet tables. Each holds the results of one micro-batch or, merged, of
many in a row. A stream hands over a batch again when it stopped before it could commit it; a
batch that the log has is left as it is. Every table is written to a folder of its own and
counts once it is complete, so a write that broke off leaves nothing that readers see.

When ``MERGED`` tables of one level follow each other, they are merged into one of the next level.
So a reader opens few tables however long the stream has run, and a result is rewritten only
as often as the log has levels. Merged tables stay on disk for readers that still use them.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.sources.marts import finished_folders

MERGED = 16
BATCH_COLUMN = "_batch"
Settle = Callable[[DataFrame], DataFrame]

_NAME = re.compile(r"batches=(\d+)-(\d+)-level(\d+)-[0-9a-f]+$")


class Table(NamedTuple):
    """Results of the micro-batches ``first`` to ``last``."""

    first: int
    last: int
    level: int
    path: str


def tables(spark: SparkSession, path: str) -> list[Table]:
    """The tables that make up the log, in order of their batches, without those merged into others."""
    found = [Table(*map(int, m.groups()), folder) for folder in finished_folders(spark, path) if (m := _NAME.search(folder))]
    kept: list[Table] = []
    for table in sorted(found, key=lambda t: (t.first, -t.last, t.path)):
        if not kept or table.first > kept[-1].last:
            kept.append(table)
    return kept


def _write(results: DataFrame, path: str, first: int, last: int, level: int, partition_by: Sequence[str] = ()) -> None:
    results.write.partitionBy(*partition_by).parquet(f"{path}/batches={first}-{last}-level{level}-{uuid.uuid4().hex}")


def add_batch(results: DataFrame, path: str, batch_id: int, settle: Settle | None = None,
              partition_by: Sequence[str] = ()) -> None:
    """Keep the results of one micro-batch, unless the log has them.

    With ``settle`` tables are merged: it must give the same from its own results as from the
    rows behind them. Without it tables may be partitioned.
    """
    spark = results.sparkSession
    if any(t.first <= batch_id <= t.last for t in tables(spark, path)):
        return
    _write(results, path, batch_id, batch_id, 0, partition_by)
    while settle and len(ends := tables(spark, path)[-MERGED:]) == MERGED and len({t.level for t in ends}) == 1:
        _write(settle(read_tables(spark, path, ends)), path, ends[0].first, ends[-1].last, ends[0].level + 1)


def read_tables(spark: SparkSession, path: str, found: Sequence[Table]) -> DataFrame:
    """The results in some tables of the log."""
    return spark.read.option("basePath", path).parquet(*[t.path for t in found]).drop("batches")


def read_batches(spark: SparkSession, path: str, schema, after: int = -1) -> DataFrame:
    """The results of all micro-batches, or of those ``after`` a batch; ``schema`` is for a log without any."""
    found = [t for t in tables(spark, path) if t.first > after]
    return read_tables(spark, path, found) if found else spark.createDataFrame([], schema)


def newest(keys: Sequence[str]) -> Settle:
    """For results that replace those of earlier batches: the row of the latest batch for each key."""
    def settle(results: DataFrame) -> DataFrame:
        others = [c for c in results.columns if c not in keys]
        return (results.groupBy(*keys).agg(F.max_by(F.struct(*others), BATCH_COLUMN).alias("_row"))
                .select(*keys, "_row.*"))
    return settle
