"""Vectors clustered around centroids with exact integer arithmetic, inside Spark's JVM.

Components become integers, so distances and sums are exact and a rerun gives the same clusters
in whatever order tasks finish. Each round compares every vector with literal arrays of centroid
components and sums the vectors of a cluster column by column; only these sums, one row a
cluster, go to the driver.

|x - c|² = |x|² - 2 x·c + |c|², so the dot products decide. A dot product needs few bits, so one
literal array holds several centroids side by side, each in bits of its own: one pass over a
vector gives the dot products with all of them.
"""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.tables import stored

WORD_BITS = 62  # of a long, without its sign and one bit to spare


def integer_vectors(vectors: DataFrame, dims: int, scale: int) -> DataFrame:
    """(vec_id, v, norm): floor(scale * x) of each component, and their squared length.

    Only vectors with ``dims`` components, none null, infinite or NaN, are kept. Components that
    are too large for an exact squared length end the job with an overflow error.
    """
    whole = (F.size("embedding") == dims) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (vectors.where(F.col("embedding").isNotNull() & whole)
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v"))
            .withColumn("norm", F.aggregate("v", F.lit(0).cast("long"), lambda a, x: a + x * x)))


def _longs(values: list[int]) -> str:
    return f"array({', '.join(f'{x}L' for x in values)})"


def nearest(centroids: list[list[int]], largest_norm: int) -> str:
    """SQL for struct(d, cluster): the least |c|² - 2 v·c, and the first centroid that has it.

    ``largest_norm`` is the largest squared length of the vectors.
    """
    norms = [sum(x * x for x in c) for c in centroids]
    bits = 1 + ((math.isqrt(largest_norm) + 1) * (math.isqrt(max(norms)) + 1)).bit_length()
    lanes = max(1, WORD_BITS // bits)
    if lanes == 1:
        bits = 0
    # half a lane is added to each dot product, so that none is negative
    half = 1 << (bits - 1) if bits else 0
    start = sum(half << (bits * i) for i in range(lanes))
    dots = []
    for first in range(0, len(centroids), lanes):
        together = centroids[first:first + lanes]
        packed = [sum(x << (bits * i) for i, x in enumerate(column)) for column in zip(*together)]
        dots.append(f"aggregate(zip_with(v, {_longs(packed)}, (x, c) -> x * c), {start}L, (a, p) -> a + p)")
    if bits:
        dots = (f"flatten(transform(array({', '.join(dots)}), a -> transform(sequence(0, {lanes - 1}), "
                f"i -> (shiftright(a, {bits} * i) & {(1 << bits) - 1}L) - {half}L)))")
    else:
        dots = f"array({', '.join(dots)})"
    return (f"array_min(transform(zip_with(slice({dots}, 1, {len(centroids)}), {_longs(norms)}, (p, n) -> n - 2 * p), "
            f"(d, i) -> struct(d, i as cluster)))")


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, dims: int = 64, scale: int = 256,
                    seed: str = "2") -> DataFrame:
    """The cluster of each vector (vec_id, embedding) after ``rounds`` of moving the centroids.

    The first centroids are the vectors whose ids have the smallest hash with ``seed``. Each round
    assigns every vector to its nearest centroid, the first of equally near ones, and moves each
    centroid to the floor of its vectors' mean; one without vectors stays.

    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia (distance summed over
    the cluster and over all vectors) and centroid_sha256. Vectors that ``integer_vectors`` drops
    have no row. Repeated rows count and return each time. With fewer vectors than ``clusters``, each
    starts a cluster; without any, the result is empty.
    """
    spark = vectors.sparkSession
    rows = stored(integer_vectors(vectors, dims, scale), "integer-vectors")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    centroids = [list(r["v"]) for r in rows.orderBy(digest, "v").select("v").limit(clusters).collect()]
    result = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not centroids:
        return spark.createDataFrame([], result)
    largest = rows.agg(F.max("norm")).first()[0]
    for _ in range(rounds):
        sums = (rows.select(F.expr(nearest(centroids, largest))["cluster"].alias("cluster"), "v").groupBy("cluster")
                .agg(F.count("*").alias("n"), *[F.sum(F.get("v", F.lit(i))).alias(f"v{i}") for i in range(dims)]))
        for moved in sums.collect():
            centroids[moved["cluster"]] = [moved[f"v{i}"] // moved["n"] for i in range(dims)]
    near = F.expr(nearest(centroids, largest))
    last = stored(rows.select("vec_id", near.alias("near"), "norm").select(
        "vec_id", F.col("near.cluster").alias("cluster"), (F.col("norm") + F.col("near.d")).alias("distance")), "clusters")
    inertia = {r["cluster"]: r["inertia"] for r in last.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    about = spark.createDataFrame(
        [(c, i, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
         for c, i in inertia.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return last.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
