"""Document quality from a conditional random field over the lines of a text.

Each line is good or bad. Its evidence is its own make-up (letters, capitals, digits, signs,
repeated words, whether the line came before) and that of the lines around it; the chain
favours runs. Line probabilities, weighed by length, give the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.crf import Chain, fit, marginals
from fleetlens.llm.words import text_bytes, word_chunks

SAMPLE_DOCUMENTS = 5000
SAMPLE_CHARS = 20_000  # a longer document does not serve for training
KINDS = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b".,;:?'\"()-",
         b"!", b"|", b"#$%&*+/<=>@[\\]^_`{}~")
_KIND = np.full(256, len(KINDS))
for _i, _signs in enumerate(KINDS):
    _KIND[list(_signs)] = _i
_KIND = _KIND.astype(np.uint8)


def line_features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(features of lines, bytes of lines, first line of each row and the end), in chunks of rows.

    Every row has at least one line; that of an empty or null text is empty.
    """
    data, offsets = text_bytes(column)
    for row, words, first_word, word_start in word_chunks(column):
        edges = offsets[row:row + len(first_word)]
        raw = data[edges[0]:edges[-1]]
        edges = edges - edges[0]
        breaks = np.flatnonzero(raw == 10) + 1
        breaks = breaks[~np.isin(breaks, edges)]
        start = np.sort(np.concatenate([edges[:-1], breaks]))
        first = np.arange(len(edges)) + np.searchsorted(breaks, edges)
        size = np.diff(np.append(start, len(raw)))
        kinds, counts = _KIND[raw], []
        for kind in range(len(KINDS) + 1):
            total = np.zeros(len(raw) + 1, np.int32)
            np.cumsum(kinds == kind, dtype=np.int32, out=total[1:])
            counts.append(total[start + size] - total[start])
        opening, ending = np.searchsorted(word_start, start), np.searchsorted(word_start, start + size)
        n_words = ending - opening
        again = np.zeros(len(words) + 1)
        again[2:] = np.cumsum(words[1:] == words[:-1])
        repeats = np.maximum(again[ending] - again[np.minimum(opening + 1, ending)], 0)
        sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words, out=sums[1:])
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        content = (sums[ending] - sums[opening]) * np.uint64(2 * len(first) + 1) + text.astype(np.uint64)
        seen = np.ones(len(start))
        seen[np.unique(content, return_index=True)[1]] = 0
        own = np.column_stack([
            np.array(counts, float).T / np.maximum(size, 1)[:, None], np.log1p(size), np.log1p(n_words),
            size / np.maximum(n_words, 1) / 10, repeats / np.maximum(n_words, 1), seen * (size > 0)])
        before, after = np.roll(own, 1, 0), np.roll(own, -1, 0)
        before[first[:-1]] = own[first[:-1]]
        after[first[1:] - 1] = own[first[1:] - 1]
        yield np.column_stack([own, before, after]), size, first


@dataclass
class QualityModel:
    """The chain, the scale of its inputs, and the curve from line shares to a document score."""

    chain: Chain
    centre: np.ndarray
    spread: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def documents(self, features: np.ndarray, size: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Mean log-odds of a good line over each document's lines, weighed by length."""
        odds, _ = marginals(self.chain.scores((features - self.centre) / self.spread), first, self.chain.stay)
        weight = size + 1.0
        return np.add.reduceat(np.clip(odds, -20, 20) * weight, first[:-1]) / np.add.reduceat(weight, first[:-1])

    def scores(self, column: pa.Array) -> np.ndarray:
        found = [self.documents(*chunk) for chunk in line_features(column)]
        odds = self.slope * np.concatenate(found) + self.offset if found else np.empty(0)
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels, row = batch.column(1).to_pylist(), 0
        for features, size, first in line_features(batch.column(0)):
            lines = [[x.astype(np.float32).tobytes() for x in (features[a:b], size[a:b])]
                     for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x for x, _ in lines], pa.binary()), pa.array([x for _, x in lines], pa.binary()),
                 pa.array(labels[row:row + len(lines)], pa.int32())], ["features", "size", "label"])
            row += len(lines)


def train_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> QualityModel:
    """A model from ``labels`` (doc_id, quality 0 or 1) of ``docs`` (doc_id, text).

    At most ``sample`` labelled documents, chosen by a hash of doc_id, of at most 20,000
    characters each, reach the driver, as numbers. Lines start with their document's label;
    a second fit lets the lines of bad documents that look good keep out of it. Labels other
    than 0 and 1 and documents without text are left out. Without labels of both kinds every
    document scores alike.
    """
    chosen = (labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id")
              .agg(F.min("quality").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = (docs.select("doc_id", "text").where(f"length(text) between 1 and {SAMPLE_CHARS}")
            .join(F.broadcast(chosen), "doc_id").select("text", "label")  # at most `sample` rows
            .mapInArrow(_sampled, "features binary, size binary, label int").toPandas())
    width = 3 * (len(KINDS) + 6)
    if rows["label"].nunique() < 2:
        return QualityModel(Chain(np.zeros(width + 1), 0.0), np.zeros(width), np.ones(width))
    rows = rows.sort_values(["features", "label"])  # the order of the tasks doesn't matter
    features = np.concatenate([np.frombuffer(x, np.float32).reshape(-1, width) for x in rows["features"]]).astype(float)
    size = np.concatenate([np.frombuffer(x, np.float32) for x in rows["size"]]).astype(float)
    lines = np.array([len(x) // 4 for x in rows["size"]])
    first, truth = np.concatenate([[0], np.cumsum(lines)]), rows["label"].to_numpy(float)
    centre, spread = features.mean(0), features.std(0) + 1e-3
    inputs, goal = (features - centre) / spread, np.repeat(truth, lines)
    balance = np.where(goal == 1, 0.5 / max(goal.mean(), 1e-9), 0.5 / max(1 - goal.mean(), 1e-9))
    weight = balance * np.repeat(1 / np.sqrt(lines), lines)
    chain = fit(inputs, first, goal, weight)
    odds, _ = marginals(chain.scores(inputs), first, chain.stay)
    doubtful = (np.repeat(truth, lines) == 0) & (odds > 2)
    chain = fit(inputs, first, goal, np.where(doubtful, 0.0, weight))
    model = QualityModel(chain, centre, spread)
    odds = model.documents(features, size, first)
    curve = fit(odds[:, None], np.arange(len(odds) + 1), truth, np.ones(len(odds)), rate=0.1, decay=0)
    model.slope, model.offset = max(float(curve.weights[0]), 1e-3), float(curve.weights[1])
    return model


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher: better) and ``predicted`` (score >= threshold).

    Only ``text`` counts. A null or empty text counts as one empty line. Columns of those
    names in ``docs`` are replaced.
    """
    docs = docs.drop("score", "predicted")
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.scores(batch.column(at)))],
                                             [*batch.schema.names, "score"])

    schema = T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())])
    return docs.mapInArrow(run, schema).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
