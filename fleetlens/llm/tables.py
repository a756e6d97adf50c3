"""Intermediate and written tables of the corpus jobs, in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from fleetlens.session import checkpoint_root, table_path


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a folder of tables."""
    return spark.read.parquet(table_path(root, name))


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh path for a table under the shared checkpoint folder; every call gives another."""
    return f"{checkpoint_root(spark)}/fleetlens/corpus/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    For results that are read more than once: later reads scan the files, and the loss of an
    executor costs no recomputation.
    """
    folder = new_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
