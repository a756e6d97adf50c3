"""Writers that deliver micro-batches of documents to a document store.

A writer is any function of ``(documents, batch_id)``. A stream hands over a batch again, under the
same number, when it stopped before it could commit it; a writer must then store nothing twice.
Documents have an ``_id`` that is the same on every delivery.

- ``table_store`` keeps the collections as Parquet tables.
- ``sent_by`` sends documents to another store straight from the executors.
"""

from __future__ import annotations

import itertools
import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlens.functions import codecs
from fleetlens.sources.marts import finished_folders

Writer = Callable[[DataFrame, int], None]


def table_store(path: str) -> Writer:
    """A store of Parquet files: a batch that is there already is left as it is.

    Every attempt has a folder of its own, which counts once it is complete.
    """
    def write(documents: DataFrame, batch_id: int) -> None:
        if batch_id not in _batches(documents.sparkSession, path):
            documents.write.parquet(f"{path}/{batch_id}-{uuid.uuid4().hex}")
    return write


def _batches(spark: SparkSession, path: str) -> dict[int, str]:
    """The first finished attempt of each batch."""
    found = {}
    for folder in sorted(finished_folders(spark, path)):
        found.setdefault(int(folder.rpartition("/")[2].partition("-")[0]), folder)
    return found


def read_store(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All documents that ``table_store`` keeps at ``path``."""
    folders = list(_batches(spark, path).values())
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def sent_by(insert: Callable[[str, list[dict]], None], size: int = 1000) -> Writer:
    """A writer that calls ``insert(collection, documents)`` on the executors, ``size`` documents at a time.

    ``insert`` opens its own connection and must pass over documents whose ``_id`` the store has, as an
    unordered insert into a collection with unique ids does. Fields that are null are left out.
    """
    def send(rows: Iterable) -> None:
        rows = iter(rows)
        while chunk := list(itertools.islice(rows, size)):
            for collection in sorted({r["collection"] for r in chunk}):
                insert(collection, [json.loads(r["document"]) for r in chunk if r["collection"] == collection])

    def write(documents: DataFrame, batch_id: int) -> None:
        fields = F.struct(*[c for c in documents.columns if c != "collection"])
        document = F.to_json(fields, {"timestampFormat": codecs.JSON_TIMESTAMP_FORMAT})
        documents.select("collection", document.alias("document")).foreachPartition(send)
    return write
