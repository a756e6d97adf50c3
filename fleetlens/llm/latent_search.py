"""Benchmark items that leaked into documents, found by latent semantic search.

Passages are bags of hashed words with TF-IDF weights. A randomised singular value
decomposition of the passages of all documents gives a latent space of few dimensions. Windows
of each document whose latent vectors point the same way as an item, and which have enough of
its weighty words, are compared with it word by word: the longest common subsequence bears inserted, dropped and replaced words, and a
looser match counts if the item's answer is there too.

An item hardly turns the vector of a window that is much longer. So the rarest words of each item are
also looked up as they are, and what stands around them is compared in the same way: every
item that a document has word for word is found, and every one that keeps any of these words.

Three passes read the documents: word counts, the sketch of the decomposition, the search.
What the driver holds (2**15 hashed words by 64 dimensions, and the items) does not grow with
the documents.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from fleetlens.llm.words import word_chunks

FEATURES, RANK = 1 << 15, 64
BLOCK = 512  # rows of a matrix that travel together
CELL, PASSAGE = 8, 32  # words
WINDOWS = (24, 40, 64)  # words; an item is sought in the smallest that holds it
LEAST_COSINE = 0.45
LEAST_SHARE = 0.35  # of an item's weight in words that the window has
SHARE_UNITS = 50_000
SEARCH_ROWS = 1 << 12  # windows looked up together, few enough for the processor's cache
WHOLE, PARTIAL = 0.8, 0.5  # shares of an item's words, in order; the lesser needs the answer
ANSWER_WORDS = 5
RARE_WORDS = 4  # of an item, besides the rarest of its answer, by which it is looked up
SLOTS = 1 << 10  # of an item's table of word weights; words that share a slot only add candidates
ITEMS_A_PASS = 10_000  # about 40 MB on each executor; more items take further passes over the documents


def _features(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(49)).astype(np.int64)


def _cells(words: np.ndarray, first: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words, each row filled up to whole cells of ``step`` words, and the rows' first cells."""
    length = np.diff(first)
    cells = np.concatenate(([0], np.cumsum(-(-length // step))))
    filled = np.full(cells[-1] * step, FEATURES)
    filled[np.arange(len(words)) + np.repeat(cells[:-1] * step - first[:-1], length)] = _features(words)
    return filled, cells


def _sum_over_texts(texts: DataFrame, width: int, add: Callable[[np.ndarray, np.ndarray, np.ndarray], None]) -> np.ndarray:
    """A (FEATURES, width) matrix that ``add(matrix, words, first)`` fills from all chunks of text."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES, width), np.float32)
        for batch in batches:
            for _, words, first, _ in word_chunks(batch.column(0)):
                if len(words):
                    add(total, words, first)
        yield _blocks(dict(enumerate(total.reshape(-1, BLOCK * width))))

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, part in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[block] = sums.get(block, 0) + np.frombuffer(part.as_buffer(), np.float32).astype(float)
        yield _blocks({k: v.astype(np.float32) for k, v in sums.items()})

    schema = "block int, part binary"
    rows = texts.mapInArrow(partial, schema).repartition("block").mapInArrow(merged, schema).collect()
    found = np.zeros((FEATURES // BLOCK, BLOCK * width))
    for row in rows:
        found[row["block"]] = np.frombuffer(row["part"], np.float32)
    return found.reshape(FEATURES, width)


def _blocks(parts: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(parts), pa.int32()),
                                       pa.array([x.tobytes() for x in parts.values()], pa.binary())], ["block", "part"])


def latent_space(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """For each hashed word its latent vector, with its weight in, and its weight.

    One more row of zeros stands for no word.
    """
    texts = docs.select("text")

    def count(total: np.ndarray, words: np.ndarray, first: np.ndarray) -> None:
        total[:, 0] += np.bincount(_features(words), minlength=FEATURES)

    counts = _sum_over_texts(texts, 1, count)[:, 0]
    weight = np.log1p(counts.sum() / PASSAGE / (1 + counts)).astype(np.float32)
    start = np.vstack([np.random.default_rng(7).standard_normal((FEATURES, RANK)), np.zeros((1, RANK))])
    start = (start * np.append(weight, 0)[:, None]).astype(np.float32)

    def multiply(total: np.ndarray, words: np.ndarray, first: np.ndarray) -> None:
        """Add A'(A S) for the chunk's passages A and the random start S."""
        filled, _ = _cells(words, first, PASSAGE)
        passages = np.zeros((len(filled) // PASSAGE, RANK), np.float32)
        for place in range(PASSAGE):
            passages += start[filled[place::PASSAGE]]
        place = np.flatnonzero(filled < FEATURES)
        word, passage = filled[place], place // PASSAGE
        for i, column in enumerate(np.ascontiguousarray(passages.T)):
            total[:, i] += np.bincount(word, column[passage], FEATURES)

    image = _sum_over_texts(texts, RANK, multiply) * weight[:, None]
    # a positive semidefinite matrix from its image of a random start (Nystroem's formula)
    bare = start[:-1] / np.maximum(weight, 1e-9)[:, None]
    core = bare.T.astype(float) @ image
    value, vector = np.linalg.eigh((core + core.T) / 2)
    keep = value > max(value.max(), 0) * 1e-9
    if not keep.any():
        return np.zeros((FEATURES + 1, RANK), np.float32), np.append(weight, 0)
    left, size, _ = np.linalg.svd(image @ (vector[:, keep] / np.sqrt(value[keep])), full_matrices=False)
    left, size = left[:, 1:], size[1:]  # the first direction is what all passages have in common
    space = np.zeros((FEATURES + 1, RANK), np.float32)
    space[:-1, :left.shape[1]] = left / np.maximum(size, size.max(initial=0) * 1e-6 + 1e-30) * weight[:, None]
    return space / max(float(np.abs(space).max()), 1e-30), np.append(weight, 0)


def common_words(item: dict[int, int], length: int, words: list[int]) -> int:
    """Length of the longest common subsequence; ``item`` has the places of each word as bits."""
    row = (1 << length) - 1
    full = row
    for word in words:
        hit = row & item.get(word, 0)
        row = (row + hit | row - hit) & full
    return length - row.bit_count()


@dataclass
class Item:
    """A benchmark item: its row, word hashes, their places as bits, and its answer's words."""

    row: int
    words: list[int]
    places: dict[int, int]
    answer: list[int]


def _items(texts: list, answers: list) -> list[Item]:
    found = []
    for row, pair in enumerate(zip(texts, answers)):
        words, answer = (words[a:b].tolist() for _, words, first, _ in word_chunks(pa.array(pair, pa.string()))
                         for a, b in zip(first[:-1], first[1:]))
        places: dict[int, int] = {}
        for place, word in enumerate(words):
            places[word] = places.get(word, 0) | 1 << place
        if words:
            found.append(Item(row, words, places, answer or words[-ANSWER_WORDS:]))
    return found


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.sqrt(np.einsum("ij,ij->i", x, x)), 1e-12)[:, None]


def _contains(words: list[int], part: list[int]) -> bool:
    return any(words[i:i + len(part)] == part for i in range(len(words) - len(part) + 1) if words[i] == part[0])


def _match(item: Item, near: list[int]) -> tuple[float, bool] | None:
    """Share of the item's words that ``near`` has in order, and whether it has the answer; None if that is too little."""
    length = len(item.words)
    if sum(map(item.places.__contains__, near)) < PARTIAL * length:
        return None
    common = common_words(item.places, length, near) / length
    if common < PARTIAL:
        return None
    answered = _contains(near, item.answer)
    return (common, answered) if answered + common >= WHOLE else None


def _rare_words(items: list[Item], weight: np.ndarray) -> np.ndarray:
    """(word, number of the item, place in it), ordered by word: the rarest words of each item and of its answer."""
    found = []
    for number, item in enumerate(items):
        rarest = sorted(item.places, key=lambda w: (-weight[w >> 49], w))
        chosen = {*rarest[:RARE_WORDS], *[w for w in rarest if w in item.answer][:1]}
        found += [(word, number, item.words.index(word)) for word in chosen]
    return np.array(sorted(found), np.uint64).reshape(-1, 3)


def leaked_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, cosine, common, answered), a row for each item found in a document.

    ``benchmark`` has item_id of any type, text and optionally answer (without it, an item's last
    five words are its answer). Its words reach the driver; ``ITEMS_A_PASS`` items at a time are sent
    to the executors. ``common`` is the share of the item's words that the document has in the same
    order. Texts and items that are null or have no words match nothing. Repeated rows give repeated
    results.
    """
    rows = benchmark.select("item_id", "text", *[c for c in benchmark.columns if c == "answer"]).toArrow()
    texts = rows["text"].to_pylist()
    items = _items(texts, rows["answer"].to_pylist() if "answer" in rows.column_names else [None] * len(texts))
    space, weight = latent_space(docs) if items else (np.zeros((FEATURES + 1, RANK), np.float32), np.zeros(FEATURES + 1))
    schema = StructType([StructField("doc_id", LongType()), StructField("item_id", benchmark.schema["item_id"].dataType),
                         StructField("cosine", DoubleType()), StructField("common", DoubleType()),
                         StructField("answered", BooleanType())])
    ids = rows["item_id"].combine_chunks()
    passes = [_found(docs, items[i:i + ITEMS_A_PASS], ids, space, weight, schema)
              for i in range(0, max(1, len(items)), ITEMS_A_PASS)]
    return functools.reduce(DataFrame.union, passes)


def _found(docs: DataFrame, items: list[Item], ids: pa.Array, space: np.ndarray, weight: np.ndarray,
           schema: StructType) -> DataFrame:
    """Which of ``items`` each document has; ``ids`` are those of all rows of the benchmark."""
    probes: dict[int, list[tuple[int, np.ndarray]]] = {w: [] for w in WINDOWS}
    for i, item in enumerate(items):
        for a in range(0, len(item.words), WINDOWS[-1]):
            piece = _features(np.array(item.words[a:a + WINDOWS[-1]], np.uint64))
            window = next(w for w in WINDOWS if w >= len(piece))
            shares = np.bincount(piece % SLOTS, weight[piece], SLOTS + 1)  # the last one is for no word
            shares = (shares * SHARE_UNITS / max(shares.sum(), 1e-9)).astype(np.uint16)
            probes[window].append((i, space[piece].sum(0), shares))
    sought = {w: (np.array([i for i, _, _ in some]), _unit(np.array([x for _, x, _ in some])).T.astype(np.float32),
                  np.array([x for _, _, x in some])) for w, some in probes.items() if some}
    rare = _rare_words(items, weight)
    ids = ids.take(pa.array([item.row for item in items], pa.int64()))
    sent = docs.sparkSession.sparkContext.broadcast((items, space, sought, rare))

    def candidates(filled: np.ndarray, cells: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
        """(row, item, first cell of the best window, cosine)."""
        _, space, sought, _ = sent.value
        total = np.zeros((cells[-1] + 1, RANK), np.float32)
        for place in range(CELL):
            total[1:] += space[filled[place::CELL]]
        total = np.cumsum(total, 0, dtype=np.float64).astype(np.float32)
        row = np.repeat(np.arange(len(cells) - 1), np.diff(cells))
        slots = np.where(filled < FEATURES, filled % SLOTS, SLOTS)
        for window, (numbers, vectors, shares) in sought.items():
            end = np.minimum(np.arange(cells[-1]) + window // CELL, cells[1:][row])
            cosine = _unit(total[end] - total[:-1]) @ vectors
            cells_found, probes_found = np.nonzero(cosine > LEAST_COSINE)
            words_from = sliding_window_view(np.append(slots, np.full(window, SLOTS)), window)[::CELL]
            flat, place = shares.reshape(-1), np.arange(window)
            for a in range(0, len(cells_found), SEARCH_ROWS):
                cell, probe = cells_found[a:a + SEARCH_ROWS], probes_found[a:a + SEARCH_ROWS]
                inside, length = words_from[cell], (end[cell] - cell) * CELL
                cut = np.flatnonzero(length < window)  # the text ends within the window
                inside[cut] = np.where(place < length[cut, None], inside[cut], SLOTS)
                inside += probe[:, None] * shares.shape[1]
                shared = flat.take(inside).sum(1, dtype=np.int64) >= LEAST_SHARE * SHARE_UNITS
                for c, p in zip(cell[shared].tolist(), probe[shared].tolist()):
                    yield int(row[c]), int(numbers[p]), int(c - cells[row[c]]), float(cosine[c, p])

    def around_rare_words(words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(row, item, word at which the item would start, maybe before the row)."""
        rare = sent.value[3]
        is_rare = np.zeros(FEATURES, bool)
        is_rare[_features(rare[:, 0])] = True
        at = np.flatnonzero(is_rare[_features(words)])
        low, high = (np.searchsorted(rare[:, 0], words[at], side) for side in ("left", "right"))
        times = high - low
        spot = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
        at = np.repeat(at, times)
        rows = np.searchsorted(first, at, "right") - 1
        yield from zip(rows.tolist(), rare[spot, 1].tolist(), (at - rare[spot, 2].astype(np.int64)).tolist())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, space = sent.value[:2]
        for batch in batches:
            found: dict[tuple[int, int], tuple[float, float, bool]] = {}
            for start, words, first, _ in word_chunks(batch.column(1)):
                if not len(words) or not items:
                    continue
                for row, number, cell, cosine in candidates(*_cells(words, first, CELL)):
                    item, key = items[number], (start + row, number)
                    if found.get(key, (0, 0, False))[1] >= 1:
                        continue
                    length = len(item.words)
                    near = words[max(first[row], first[row] + CELL * cell - length // 4):
                                 min(first[row + 1], first[row] + CELL * cell + length + length // 2 + CELL)].tolist()
                    if match := _match(item, near):
                        found[key] = max(found.get(key, (0, 0, False)), (cosine, *match), key=lambda x: x[1])
                for row, number, begin in around_rare_words(words, first):
                    item, key = items[number], (start + row, number)
                    best = found.get(key, (0, 0, False))[1]
                    if best >= 1:
                        continue
                    length = len(item.words)
                    near = words[max(first[row], begin - length // 4):min(first[row + 1], begin + length + length // 2)]
                    match = _match(item, near.tolist())
                    if match and match[0] > best:
                        passage = words[max(first[row], begin):min(first[row + 1], begin + length)]
                        pair = np.array([space[_features(x)].sum(0) for x in (passage, np.array(item.words, np.uint64))])
                        found[key] = (float(np.prod(_unit(pair), 0).sum()), *match)
            rows = sorted(found)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array([r for r, _ in rows], pa.int64())),
                 ids.take(pa.array([i for _, i in rows], pa.int64())),
                 *(pa.array([found[k][j] for k in rows], kind) for j, kind in
                   enumerate((pa.float64(), pa.float64(), pa.bool_())))],
                ["doc_id", "item_id", "cosine", "common", "answered"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        search, schema)
