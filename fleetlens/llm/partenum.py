"""Groups of near-duplicate texts: a Jaccard join of word-shingle sets by PartEnum signatures.

Two sets of sizes a <= b with Jaccard similarity t or more differ in at most a(1-t)/t
elements. The hash range of the shingles is cut into more parts than that, so two such
sets hold the same elements in at least one part. Each part's elements make one signature,
and only sets that share a signature are compared, exactly. Sizes fall into bands, since
the number of parts depends on the size; a set near the lower edge of its band also signs
for the band below.

Parts that are empty in both sets agree without saying anything, so a set with too few
filled parts also signs a finer cut, in the last resort every element. At least one of the
cuts then has an agreeing filled part: no pair at or above the threshold is lost.

A set with f filled parts agrees with every similar set in at least f minus the greatest
number of differing parts. So it can spare all but one of that many signatures, and spares
the most common ones: lines and passages that many texts share then bring few texts together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.components import connected_components
from fleetlens.llm.tables import stored
from fleetlens.llm.words import mix, shingle_sets

BAND_RATIO = 1.5
FILTER_BITS = 1 << 25  # of the sent filter of candidate sets: 4 MB whatever the input


def _bands(limit: int = 1 << 31) -> list[int]:
    edges = [1]
    while edges[-1] < limit:
        edges.append(max(edges[-1] + 1, int(edges[-1] * BAND_RATIO)))
    return edges


EDGES = np.array(_bands())


def set_identity(elements: np.ndarray) -> int:
    """One 64-bit identity for a whole set; equal sets have equal identities."""
    total = np.sum(mix(elements ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64, keepdims=True)
    return int(mix(total + np.uint64(len(elements))).view(np.int64)[0])


def signatures(elements: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """PartEnum signatures of a set of sorted hashes for a threshold of ``percent`` / 100.

    The second array tells, for each signature, its cut and how many of the signatures of
    that cut the set can spare (``cut * 2**20 + spare``).
    """
    size = len(elements)
    own = int(np.searchsorted(EDGES, size, "right")) - 1
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(mix(elements + np.uint64(0x2545F4914F6CDD1D)), out=sums[1:])
    found, notes = [], []
    for band in (own, own - 1):
        largest = int(EDGES[band + 1]) - 1 if band >= 0 else 0  # of the smaller set of a pair
        if band < 0 or 100 * largest < percent * size:
            continue
        differing = largest * (100 - percent) // percent
        for level, parts in enumerate((differing + differing // 4 + 7, 4 * differing + 8, 0)):
            if parts:
                part = ((elements >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
                start = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
            else:
                start = np.arange(size)
            end = np.append(start[1:], size)
            found.append(mix(sums[end] - sums[start] + np.uint64(4 * band + level + 1)))
            spare = min(max(0, len(start) - differing - 1), (1 << 20) - 1)
            notes.append(np.full(len(start), (4 * band + level << 20) + spare, np.int32))
            if len(start) > differing:
                break
    return np.concatenate(found), np.concatenate(notes)


SKETCH = [f"s{i}" for i in range(16)]


def parity_sketch(elements: np.ndarray) -> np.ndarray:
    """1,024 bits, each the parity of the elements that hash to it.

    Two sets differ in at least as many elements as their sketches in bits.
    """
    slots = mix(elements ^ np.uint64(0x9FB21C651E98DF25)) & np.uint64(1023)
    return np.packbits(np.bincount(slots.astype(np.int64), minlength=1024) & 1).view(np.int64)


def _plausible(pairs: DataFrame, percent: int) -> DataFrame:
    """Pairs with sizes and sketches (a_size, b_size, a_s0, ...) that may reach the threshold."""
    differing = " + ".join(f"bit_count(a_{c} ^ b_{c})" for c in SKETCH)
    return pairs.where(f"({differing}) * (100 + {percent}) <= (100 - {percent}) * (a_size + b_size)")


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, identities, sketches = [], [], []
        for elements in shingle_sets(batch.column(1)):
            sizes.append(len(elements))
            identities.append(set_identity(elements) if len(elements) else None)
            sketches.append(parity_sketch(elements))
        bits = np.array(sketches, np.int64).reshape(len(sizes), len(SKETCH))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(identities, pa.int64()),
             *(pa.array(np.ascontiguousarray(c)) for c in bits.T)],
            ["doc_id", "n_shingles", "set_id", *SKETCH])


def _signed(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done, ids, signs, cuts, held = set(), [], [], [], 0
            for elements in shingle_sets(batch.column(0)):
                if not len(elements) or (name := set_identity(elements)) in done:
                    continue
                done.add(name)
                for column, values in zip((signs, cuts), signatures(elements, percent)):
                    column.append(values)
                ids.append(np.full(len(signs[-1]), name, np.int64))
                held += len(signs[-1])
                if held > 200_000:
                    yield _signature_batch(ids, signs, cuts)
                    ids, signs, cuts, held = [], [], [], 0
            if ids:
                yield _signature_batch(ids, signs, cuts)
    return run


def _signature_batch(ids: list, signs: list, cuts: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate(signs).view(np.int64)), pa.array(np.concatenate(ids)),
         pa.array(np.concatenate(cuts))], ["signature", "set_id", "cut"])


def _of_several_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows in order of (signature, set_id), once each those whose signature another set has.

    The last row of a batch waits for the next one, so memory holds one batch.
    """
    last, last_shared = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch] if last is None else [last, batch]).combine_chunks()
        signs, ids = (table.column(i).to_numpy() for i in (0, 1))
        new = np.ones(len(ids), bool)
        new[1:] = (signs[1:] != signs[:-1]) | (ids[1:] != ids[:-1])
        at = np.flatnonzero(new)
        same = signs[at][1:] == signs[at][:-1]
        shared = np.concatenate(([last_shared], same)) | np.append(same, False)
        rows = table.take(pa.array(at)).combine_chunks().to_batches()[0]
        yield rows.slice(0, len(at) - 1).filter(pa.array(shared[:-1]))
        last, last_shared = rows.slice(len(at) - 1), bool(shared[-1])
    if last_shared:
        yield last


def _groups(signed: DataFrame) -> DataFrame:
    """(signature, set_id, hub): the sets that share a signature, without spared signatures.

    The hub is the member with most company over all its signatures, which tends to be the
    text that the others were made from.
    """
    by_signature = Window.partitionBy("signature")
    shared = (signed.repartition("signature").sortWithinPartitions("signature", "set_id")
              .mapInArrow(_of_several_sets, signed.schema)
              .withColumn("sets", F.count("*").over(by_signature)))
    common_first = Window.partitionBy("set_id", "cut").orderBy(F.desc("sets"), "signature")
    kept = (stored(shared, "shared-signatures").repartition("set_id")
            .withColumn("place", F.row_number().over(common_first))
            .where("place > cut & 1048575")
            .withColumn("company", F.sum("sets").over(Window.partitionBy("set_id"))))
    return (kept.repartition("signature")
            .withColumn("hub", F.max(F.struct("company", "set_id")).over(by_signature)["set_id"])
            .withColumn("sets", F.count("*").over(by_signature)).where("sets > 1")
            .select("signature", "set_id", "hub"))


def _candidate_sets(bits):
    """Sets whose identity passes the sent filter, each once per batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, sets, done, held = [], [], set(), 0
            for elements in shingle_sets(batch.column(0)):
                if not len(elements) or (name := set_identity(elements)) in done:
                    continue
                slot = name % FILTER_BITS
                if int(bits.value[slot >> 6]) >> (slot & 63) & 1:
                    done.add(name)
                    names.append(name)
                    sets.append(elements.tobytes())
                    held += 8 * len(elements)
                if held > 8 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(sets, pa.binary())],
                                                     ["set_id", "elements"])
                    names, sets, held = [], [], 0
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(sets, pa.binary())],
                                             ["set_id", "elements"])
    return run


def _linked(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("left_set"), batch.column("right_set")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                small, large = (x, y) if len(x) < len(y) else (y, x)
                at = np.minimum(np.searchsorted(large, small), len(large) - 1)
                shared = int(np.count_nonzero(large[at] == small))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _verified(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of set identities whose sets are similar enough, compared in full."""
    spark = pairs.sparkSession
    words = (pairs.select(F.explode(F.array("a", "b")).alias("set_id"))
             .select(F.pmod("set_id", F.lit(FILTER_BITS)).alias("slot"))
             .groupBy(F.shiftright("slot", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")).toPandas())
    bits = np.zeros(FILTER_BITS // 64, np.uint64)
    bits[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)
    sets = (texts.mapInArrow(_candidate_sets(spark.sparkContext.broadcast(bits)),
                             "set_id long, elements binary")
            .groupBy("set_id").agg(F.first("elements").alias("elements")))
    return (pairs.join(sets.toDF("b", "right_set"), "b").join(sets.toDF("a", "left_set"), "a")
            .select("a", "b", "left_set", "right_set")
            .mapInArrow(_linked(percent), "a long, b long"))


def near_duplicate_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text, ...).

    Documents link when ``100 * shared >= percent * union`` of their sets of five-word
    shingles; ``component_id`` is the smallest doc_id reachable over links. A null or empty
    text, or one without words, has no shingles and forms its own component. Repeated rows
    stay repeated. Other columns are ignored; an empty table gives an empty result.

    Equal sets are handled as one, so copies never meet as pairs. Within the sets that share
    a signature, each is first compared with one of them; only sets which that leaves in
    different components are then compared with each other. So no link that would join two
    components is missed, and large groups cost one comparison a member.
    """
    texts = docs.select("text")
    described = stored(docs.select("doc_id", "text").mapInArrow(
        _described, "doc_id long, n_shingles long, set_id long, " + ", ".join(f"{c} long" for c in SKETCH)),
        "shingle-counts")
    sketches = (described.where("set_id is not null").groupBy("set_id")
                .agg(F.first("n_shingles").alias("size"), *(F.first(c).alias(c) for c in SKETCH)))
    left, right = (sketches.toDF(x, *(f"{x}_{c}" for c in ("size", *SKETCH))) for x in "ab")
    signed = texts.mapInArrow(_signed(percent), "signature long, set_id long, cut int")
    groups = stored(_groups(signed), "groups")
    first = (groups.where("set_id <> hub")
             .select(F.least("hub", "set_id").alias("a"), F.greatest("hub", "set_id").alias("b")).distinct())
    first = stored(_plausible(first.join(left, "a").join(right, "b"), percent).select("a", "b"), "candidates")
    links = stored(_verified(first, texts, percent), "links")
    components = connected_components(links)

    part = F.coalesce("component", "set_id")
    labelled = (groups.join(components, groups["set_id"] == components["node"], "left")
                .select("signature", "set_id", part.alias("component")))
    split = (labelled.groupBy("signature").agg(F.min("component").alias("x"), F.max("component").alias("y"))
             .where("x <> y").select("signature"))
    open_sets = stored(labelled.join(split, "signature").join(sketches, "set_id"), "open-groups")
    left, right = (open_sets.select("signature", F.col("set_id").alias(x), F.col("component").alias(f"{x}_part"),
                                    *(F.col(c).alias(f"{x}_{c}") for c in ("size", *SKETCH))) for x in "ab")
    rest = _plausible(left.join(right, "signature").where("a < b and a_part <> b_part"), percent)
    rest = rest.select("a", "b").distinct().join(first, ["a", "b"], "left_anti")
    rest = stored(rest, "candidates")
    if not rest.isEmpty():
        more = stored(_verified(rest, texts, percent), "links")
        if not more.isEmpty():
            components = connected_components(links.union(more))

    classes = (described.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("least"))
               .join(components, F.col("set_id") == F.col("node"), "left")
               .select("set_id", "least", part.alias("component")))
    smallest = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    names = classes.join(smallest, "component").select("set_id", "component_id")
    return described.join(names, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
