"""Named corpus jobs: ``job(spark, root)`` over a folder of tables."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.centroids import cluster_vectors
from fleetlens.llm.latent_search import leaked_items
from fleetlens.llm.line_quality import score_quality, train_quality
from fleetlens.llm.link_trust import Rule, judge_urls
from fleetlens.llm.mixture import mixed
from fleetlens.llm.order_minhash import edited_fingerprints
from fleetlens.llm.page_text import extract_text, train_extractor
from fleetlens.llm.partenum import near_duplicate_groups
from fleetlens.llm.repair_tokens import token_table
from fleetlens.llm.secrets import find_secrets
from fleetlens.llm.surrogates import replace_personal_data
from fleetlens.llm.tables import corpus_table
from fleetlens.llm.token_alignment import alignment_report

#: Web pages that are always or never taken, by host and start of the path.
URL_RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Each document's number of word shingles and its group of near duplicates."""
    return near_duplicate_groups(corpus_table(spark, root, "documents"))


def line_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of each document; a fifth of the labels is held out from training."""
    docs = corpus_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_quality(docs, corpus_table(spark, root, "labels").where(~held_out))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of the sources by weight takes of each document."""
    return mixed(corpus_table(spark, root, "documents"))


def token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Place, length and checksum of each document's token ids in the compressed token table."""
    return token_table(corpus_table(spark, root, "documents"), tokenizer_path())


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in documents."""
    return leaked_items(corpus_table(spark, root, "documents"), corpus_table(spark, root, "benchmark"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of each web page."""
    pages = corpus_table(spark, root, "pages")
    return extract_text(pages, train_extractor(pages))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in each document."""
    return find_secrets(corpus_table(spark, root, "documents"), tokenizer_path("byte_bpe_50k.tiktoken"))


def order_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of each document and of an edited version, and how alike they are."""
    return edited_fingerprints(corpus_table(spark, root, "documents"))


def surrogate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents with personal data replaced.

    The setting spark.fleetlens.surrogate.key gives the same surrogates in every run. Without it, each
    run has a random key of its own, so nobody can test guesses against the surrogates.
    """
    key = spark.conf.get("spark.fleetlens.surrogate.key", None) or secrets.token_hex(32)
    return replace_personal_data(corpus_table(spark, root, "documents"), key)


def aligned_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece tokenizer line up in each document."""
    return alignment_report(corpus_table(spark, root, "documents"), tokenizer_path(), tokenizer_path("piece_bpe_32k.model"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to take each web page, by rules and by the trust of its host."""
    return judge_urls(corpus_table(spark, root, "pages"), URL_RULES)


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of each document vector."""
    return cluster_vectors(corpus_table(spark, root, "embeddings"))
