"""The corpus pipeline: raw documents to the token ids of a clean, mixed training set.

Each stage takes (spark, docs, root) and returns a DataFrame, which is written as Parquet and
read again as the next stage's documents. ``root`` is the folder of tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.jobs import tokenizer_path
from fleetlens.llm.latent_search import leaked_items
from fleetlens.llm.line_quality import score_quality, train_quality
from fleetlens.llm.mixture import mixed
from fleetlens.llm.partenum import near_duplicate_groups
from fleetlens.llm.repair_tokens import token_table
from fleetlens.llm.tables import corpus_table, stored


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the line model, trained on all labels, takes for good ones.

    Null and empty texts are judged as any other; repeated rows stay. Columns named like those of the
    score keep their own values.
    """
    model = train_quality(docs, corpus_table(spark, root, "labels"))
    own = {c: f"_own_{c}" for c in ("score", "predicted") if c in docs.columns}
    kept = score_quality(docs.withColumnsRenamed(own), model).where("predicted = 1")
    return kept.select([own.get(c, c) for c in docs.columns]).toDF(*docs.columns)


def row_key() -> Column:
    """A number for each distinct (doc_id, text), so that null and repeated ids stay apart."""
    return F.xxhash64("doc_id", "text")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates, and one of rows that repeat id and text."""
    groups = near_duplicate_groups(docs.select(row_key().alias("doc_id"), "text"))
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_row_key")).distinct()
    return (docs.withColumn("_row_key", row_key()).join(kept, "_row_key", "left_semi")
            .dropDuplicates(["_row_key", "doc_id"]).select(docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in which no benchmark item was found."""
    leaks = leaked_items(docs.select(row_key().alias("doc_id"), "text"), corpus_table(spark, root, "benchmark"))
    leaks = leaks.select(F.col("doc_id").alias("_row_key")).distinct()
    return docs.withColumn("_row_key", row_key()).join(leaks, "_row_key", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document as often as the mix of sources takes it, up to three times."""
    taken = (mixed(docs.select(row_key().alias("doc_id"), "text", "source")).where("taken > 0")
             .select(F.col("doc_id").alias("_row_key"), F.expr("int(taken div size)").alias("_times"))
             .groupBy("_row_key").agg(F.max("_times").alias("_times")))
    return (docs.withColumn("_row_key", row_key()).join(taken, "_row_key")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times"))).select(docs.columns))


def write_token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token table of the documents, with the place and checksum of each.

    A null text is an empty one; repeated rows and ids each have a place of their own.
    """
    return token_table(docs, tokenizer_path())


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mixture", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages, from the ``documents`` table on."""
    docs = corpus_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs
