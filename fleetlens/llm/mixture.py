"""Mixing sources to target sizes by hash thresholds, without sorting.

Each document has a fixed place on the hash line. A source's budget is the part of the line
below a threshold. Sums by source and bucket of the line tell in which bucket the threshold
lies, and only that bucket is cut finer, down to single documents. A greater budget has a
greater threshold, so its selection contains the smaller one's.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.tables import stored
from fleetlens.llm.words import word_counts

WEIGHTS = (5, 2, 1)
MOST_PASSES = 3
LINE_BITS, STEP_BITS = 63, 9


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), batch.column(2), pa.array(word_counts(batch.column(3)), pa.int64())],
            ["doc_id", "source", "place", "size"])


def sized_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, source, place, size): words of each document and its place on the hash line."""
    place = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1)
    return docs.select("doc_id", F.col("source").cast("string").alias("source"), place.alias("place"), "text").mapInArrow(
        _counted, T.StructType([docs.schema["doc_id"], T.StructField("source", T.StringType()),
                                T.StructField("place", T.LongType()), T.StructField("size", T.LongType())]))


def targets(sizes: dict[str | None, int], weights: Sequence[float] = WEIGHTS,
            most: int = MOST_PASSES) -> dict[str | None, float]:
    """Each source's share of the total size by weight, at most ``most`` times its own size.

    Sources take the weights in turn, in code-point order with null last. What a source can't
    take goes to the others by weight.
    """
    order = sorted(sizes, key=lambda x: (x is None, x or ""))
    weight = {source: weights[i % len(weights)] for i, source in enumerate(order)}
    found, left, total = {}, set(order), float(sum(sizes.values()))
    while left:
        unit = max(0.0, total - sum(found.values())) / sum(weight[x] for x in left)
        full = {x for x in left if weight[x] * unit > most * sizes[x]}
        found |= {x: float(most * sizes[x]) if x in full else weight[x] * unit for x in (full or left)}
        left = left - full if full else set()
    return found


def hash_thresholds(sized: DataFrame, budgets: dict[str | None, Sequence[float]]) -> dict[str | None, list[int]]:
    """For each source the thresholds whose documents below them come nearest to its budgets.

    The driver sees sums by source and bucket only: 512 numbers for each open budget a step.
    """
    found = {source: [0] * len(wanted) for source, wanted in budgets.items()}
    spark = sized.sparkSession
    # a threshold lies in the stretch of the line that starts at `low`; `rest` is what it still takes there
    live = [(source, i, 0, float(wanted)) for source, many in budgets.items() for i, wanted in enumerate(many)]
    shift = LINE_BITS
    while live and shift:
        step = min(STEP_BITS, shift)
        spots = spark.createDataFrame(sorted({(s, low) for s, _, low, _ in live}, key=str), "name string, low long")
        held = sized.where("size > 0").join(F.broadcast(spots), F.col("source").eqNullSafe(F.col("name")) & (
            F.shiftright("place", shift) == F.shiftright("low", shift) if shift < LINE_BITS else F.lit(True)))
        shift -= step
        sums: dict = {}
        for r in (held.groupBy("name", "low", F.shiftright("place", shift).alias("bucket"))
                  .agg(F.sum("size").alias("size"), F.min("place").alias("x"), F.max("place").alias("y")).collect()):
            sums.setdefault((r["name"], r["low"]), []).append((r["bucket"], r["size"], r["x"] == r["y"]))
        again = []
        for source, i, low, rest in live:
            found[source][i] = low
            for bucket, size, single in sorted(sums.get((source, low), [])):
                if size <= rest:
                    rest -= size
                    found[source][i] = (bucket + 1) << shift
                elif single or not shift:
                    if 2 * rest > size:
                        found[source][i] = (bucket + 1) << shift
                    break
                else:
                    again.append((source, i, bucket << shift, rest))
                    break
        live = again
    return found


def mixed(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_PASSES) -> DataFrame:
    """(doc_id, size, source_size, target, taken) of every row: the words the mix takes of it.

    A document is taken whole, as often as its source's target holds the whole source, and
    once more if it lies below the threshold for the rest. A null text has size 0, a null
    source is a source of its own. One number for each source reaches the driver.
    """
    sized = stored(sized_documents(docs), "sizes")
    sizes = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    if not sizes:
        return sized.selectExpr("doc_id", "size", "size source_size", "cast(0 as double) target", "size taken")
    wanted = targets(sizes, weights, most)
    passes = {x: min(most, int(wanted[x] // sizes[x])) if sizes[x] else 0 for x in sizes}
    limits = hash_thresholds(sized, {x: [wanted[x] - passes[x] * sizes[x]] for x in sizes})
    plan = sized.sparkSession.createDataFrame(
        [(x, sizes[x], wanted[x], passes[x], limits[x][0] - 1 if passes[x] < most else -1) for x in sizes],
        "name string, source_size long, target double, passes long, last_place long")
    return sized.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("name"))).select(  # a row for each source
        "doc_id", "size", "source_size", "target",
        (F.col("size") * (F.col("passes") + (F.col("place") <= F.col("last_place")).cast("long"))).alias("taken"))
