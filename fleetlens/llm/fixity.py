"""Fixity audit of archive replicas by Merkle trees over offset ranges.

A record's digest covers its offset and bytes. Records that start in the same 64 KiB of a file
make a leaf, 16 neighbouring ranges a node, up to one root a file. Replicas with equal roots
are equal; otherwise only the branches that differ are followed down to the records. Ranges
go by offset, not by count, so a lost record spoils only its own branch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.tables import stored

LEAF_BITS, FANOUT_BITS = 16, 4


def record_digests(records: DataFrame) -> DataFrame:
    """(file, offset, digest) of records (file, offset, payload); a null payload has no bytes."""
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    return records.select(F.coalesce("file", F.lit("")).alias("file"), "offset", F.sha2(F.concat(
        F.col("offset").cast("string").cast("binary"), F.lit(b":"), payload), 256).alias("digest"))


def _nodes(rows: DataFrame, slot: str) -> DataFrame:
    """One node for each (file, slot): the digest of its children in order.

    A node has at most 16 children, a leaf no more records than bytes.
    """
    return rows.groupBy("file", F.expr(slot).alias("slot")).agg(F.sha2(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("place", "digest"))), lambda x: x["digest"]), ""), 256).alias("digest"))


def merkle_levels(digests: DataFrame, height: int) -> list[DataFrame]:
    """Levels of the trees, leaves first; the last has the roots."""
    levels = [stored(_nodes(digests.withColumnRenamed("offset", "place"), f"shiftright(place, {LEAF_BITS})"), "leaves")]
    for _ in range(height):
        levels.append(_nodes(levels[-1].withColumnRenamed("slot", "place"), f"shiftright(place, {FANOUT_BITS})"))
    return levels


def _differing(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    return (a.withColumnRenamed("digest", "digest_a").join(b.withColumnRenamed("digest", "digest_b"), keys, "full")
            .where("not (digest_a <=> digest_b)"))


def audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """(file, offset, state, digest, replica_digest) of each record that the replicas don't share.

    Both tables have file, offset and payload. ``state`` is ``changed``, ``missing`` (not in the
    replica) or ``extra``. Repeated rows count as one; a null file has the name "". A null
    offset can't be placed and is left out.
    """
    both = [stored(record_digests(x).where("offset is not null").distinct(), "record-digests")
            for x in (original, replica)]
    top = max((x.agg(F.max("offset")).first()[0] or 0) for x in both) >> LEAF_BITS
    height = -(-top.bit_length() // FANOUT_BITS)
    trees = [merkle_levels(x, height) for x in both]
    open_nodes = _differing(trees[0][-1], trees[1][-1], ["file", "slot"]).select("file", "slot")
    for level in range(height - 1, -1, -1):
        parents = open_nodes.withColumnRenamed("slot", "parent")
        below = [t[level].withColumn("parent", F.shiftright("slot", FANOUT_BITS)).join(
            parents, ["file", "parent"], "left_semi").drop("parent") for t in trees]
        open_nodes = stored(_differing(*below, ["file", "slot"]).select("file", "slot"), "open-nodes")
    suspects = [x.withColumn("slot", F.shiftright("offset", LEAF_BITS)).join(
        open_nodes, ["file", "slot"], "left_semi").drop("slot") for x in both]
    return _differing(*suspects, ["file", "offset"]).select(
        "file", "offset", F.expr("case when digest_b is null then 'missing' when digest_a is null then 'extra' "
                                 "else 'changed' end").alias("state"),
        F.col("digest_a").alias("digest"), F.col("digest_b").alias("replica_digest"))
