"""Token ids in grammar-compressed blocks, readable from any document onwards.

Texts become token ids with an end id after each document. A block holds the ids of some
documents in order, compressed by Re-Pair: frequent pairs of neighbouring symbols are
replaced by a new symbol, again and again. Pairs never span two documents, so each document
is a run of symbols of its own, and the stored lengths of the symbols' expansions lead to any
id in it without decoding what comes before.

A table folder has two tables. ``blocks``: part, block, doc_id and n_tokens (arrays, one entry
a document), symbols (first symbol of each document and the end), sequence (symbols, unsigned
32-bit little-endian), rules (two symbols each, for the symbols from ``base`` on) and lengths (ids
that each rule stands for). ``index``: part, block and start, the number of ids before it.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.tables import new_folder

BLOCK_IDS = 1 << 20
ROUNDS, RULES_A_ROUND, LEAST_USES = 5, 3000, 8
KNOWN_WORDS, KNOWN_CHARS = 800_000, 1 << 24  # kept by a Python worker, about 200 MB
WORDS_TOGETHER = 200  # new words that are encoded as one text
PORTION_CHARS = 1 << 21  # texts that are split into words together
END_ID = 0
#: A space that other white space follows: the tokenizer may then join the two.
_JOINED_SPACE = re.compile("[ ][\\s\x85\xa0 ᠎ -‏ -  -⁤　﻿]")


class Encoder:
    """Ids of whole texts, with the ids of words seen before kept at hand.

    A byte-level tokenizer always starts a new piece at a single space before a word. So a
    text's ids are those of its words with their spaces, one after the other. A text where that
    doesn't hold (runs of white space, a special token) is encoded whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        # Spark runs a task on each core already
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.starts_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.starts_word[[i for token, i in self.tokenizer.get_vocab().items() if token.startswith("Ġ")]] = True
        self._forget()

    def _forget(self) -> None:
        """Start anew: word -> number; the ids of all words in a row, where those of each begin, and later uses."""
        self.known: dict[str, int] = {}
        self.flat, self.begin, self.chars = np.empty(0, np.uint32), np.zeros(1, np.int64), 0
        self.uses = np.zeros(0, np.int32)

    def _make_room(self) -> None:
        """Keep the more used half of the known words, or none if these are too long."""
        keep = np.sort(np.argsort(-self.uses, kind="stable")[:KNOWN_WORDS // 2])
        words = list(self.known)
        words = [words[i] for i in keep.tolist()]
        if (chars := sum(map(len, words))) > KNOWN_CHARS // 2:
            return self._forget()
        self.flat, self.begin = self._gather(keep)
        self.known, self.chars, self.uses = dict(zip(words, range(len(words)))), chars, np.zeros(len(words), np.int32)

    def _gather(self, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of known words in a row, and where those of each begin."""
        count = np.diff(self.begin)[number]
        after = np.concatenate(([0], np.cumsum(count)))
        return self.flat[np.repeat(self.begin[number] - after[:-1], count) + np.arange(after[-1])], after

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Encode new words, many as one text, and cut its ids where a token starts with a space."""
        groups = [words[i:i + WORDS_TOGETHER] for i in range(0, len(words), WORDS_TOGETHER)]
        found = [self.flat]
        begin = [self.begin]
        for group, ids in zip(groups, self._encode([" " + " ".join(g) for g in groups])):
            first = np.flatnonzero(self.starts_word[ids])
            if len(first) != len(group):
                each = self._encode([" " + w for w in group])
                ids, first = np.concatenate(each), np.cumsum([0, *map(len, each[:-1])])
            begin.append(begin[-1][-1] + np.append(first[1:], len(ids)))
            found.append(ids)
        self.flat, self.begin = np.concatenate(found), np.concatenate(begin)
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.chars += sum(map(len, words))
        self.uses = np.append(self.uses, np.zeros(len(words), np.int32))

    def ids(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        cut = [(t, "", "") if _JOINED_SPACE.search(t) or any(s in t for s in self.special) else t.partition(" ")
               for t in texts]
        firsts = self._encode([first for first, _, _ in cut])
        if len(self.known) > KNOWN_WORDS or self.chars > KNOWN_CHARS:
            self._make_room()
        rest = pc.split_pattern(pa.array([words if space else None for _, space, words in cut], pa.string()), " ")
        places = rest.flatten().dictionary_encode()
        words = places.dictionary.to_numpy(zero_copy_only=False).tolist()
        number = np.fromiter(map(self.known.get, words, itertools.repeat(-1)), np.int64, len(words))
        new = np.flatnonzero(number < 0)
        self.uses[number[number >= 0]] += 1
        number[new] = len(self.known) + np.arange(len(new))
        if len(new):
            self._learn([words[i] for i in new.tolist()])
        ids, after = self._gather(number[places.indices.to_numpy()])
        edges = after[np.cumsum([0, *rest.value_lengths().fill_null(0).to_pylist()])].tolist()
        return [first.tobytes() + ids[a:b].tobytes() for first, a, b in zip(firsts, edges, edges[1:])]


@functools.lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The encoder of this Python process, which keeps its known words from task to task."""
    return Encoder(path)


def compress(ids: np.ndarray, first: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(sequence, first symbol of each document and the end, rules, expansion lengths).

    Each round takes the most frequent pairs at once and replaces them from left to right.
    Symbols below ``base`` are ids.
    """
    # two symbols fit one sortable number, of 32 bits where the vocabulary leaves room for rules
    kind, half = (np.uint32, 16) if base + ROUNDS * RULES_A_ROUND < 1 << 16 else (np.uint64, 32)
    symbols, none = ids.astype(kind), np.iinfo(kind).max
    last = np.zeros(len(symbols), bool)
    last[first[1:][np.diff(first) > 0] - 1] = True
    rules = [np.empty((0, 2), np.int64)]
    size, place = base, np.empty(1 << 16, np.int16)
    for _ in range(ROUNDS):
        keys = symbols[:-1] << kind(half) | symbols[1:]
        keys[last[:-1]] = none
        ordered = np.sort(keys)
        start = np.flatnonzero(np.concatenate((ordered[:1] == ordered[:1], ordered[1:] != ordered[:-1])))
        uses = np.diff(np.append(start, len(ordered)))
        best = np.flatnonzero(uses >= LEAST_USES)
        best = best[ordered[start[best]] != none]
        if len(best) > RULES_A_ROUND:
            best = best[np.argsort(-uses[best], kind="stable")[:RULES_A_ROUND]]
        if not len(best):
            break
        pairs = np.sort(ordered[start[best]])
        spot = [(x * kind(0x9E3779B1)) >> kind(2 * half - 16) for x in (pairs, keys)]
        place[:] = -1
        place[spot[0]] = np.arange(len(pairs))
        rule = place[spot[1]]
        at = np.flatnonzero(rule >= 0)
        rule, found = rule[at].astype(np.int64), keys[at]
        # pairs that share a place with another one
        other = np.flatnonzero(pairs[rule] != found)
        rule[other] = np.minimum(np.searchsorted(pairs, found[other]), len(pairs) - 1)
        real = pairs[rule] == found
        at, rule = at[real], rule[real]
        # of neighbouring places every second one, from the left
        run = np.concatenate(([True], np.diff(at) > 1))
        begin = np.maximum.accumulate(np.where(run, np.arange(len(at)), 0))
        take = (np.arange(len(at)) - begin) % 2 == 0
        at, rule = at[take], rule[take]
        symbols[at] = size + rule
        last[at] = last[at + 1]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols, last = symbols[keep], last[keep]
        rules.append(np.column_stack([pairs >> kind(half), pairs & kind((1 << half) - 1)]).astype(np.int64))
        size += len(pairs)
    pairs = np.concatenate(rules)
    lengths = np.ones(size, np.int64)
    done = base
    for some in rules:
        lengths[done:done + len(some)] = lengths[some[:, 0]] + lengths[some[:, 1]]
        done += len(some)
    ends = np.zeros(len(first), np.int64)
    ends[1:] = np.cumsum(np.diff(first) > 0)
    return symbols, np.concatenate(([0], np.flatnonzero(last) + 1))[ends], pairs, lengths[base:]


def expand(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, base: int) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    size = np.concatenate((np.ones(base, np.int64), lengths))
    where = np.concatenate(([0], np.cumsum(size)))
    flat = np.empty(where[-1], np.int64)
    flat[:base] = np.arange(base)
    for i, (a, b) in enumerate(rules.tolist(), base):
        middle = where[i] + size[a]
        flat[where[i]:middle] = flat[where[a]:where[a + 1]]
        flat[middle:where[i + 1]] = flat[where[b]:where[b + 1]]
    count = size[symbols]
    before = np.cumsum(count) - count
    return flat[np.repeat(where[symbols] - before, count) + np.arange(count.sum())]


_BLOCKS = ("part int, block int, base int, doc_id array<long>, n_tokens array<long>, symbols array<long>, "
           "sequence binary, rules binary, lengths binary")


def portions(batches: Iterator[pa.RecordBatch], chars: int = PORTION_CHARS) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts (null: empty) of documents, some millions of characters at a time."""
    docs, texts, held = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            docs.append(doc_id.as_py())
            texts.append(text.as_py() or "")
            held += len(texts[-1])
            if held >= chars:
                yield docs, texts
                docs, texts, held = [], [], 0
    if docs:
        yield docs, texts


def _written(path: str):
    def block(number: int, docs: list, ids: list[bytes], base: int) -> pa.RecordBatch:
        counts = np.array([len(x) // 4 for x in ids])
        first = np.concatenate(([0], np.cumsum(counts)))
        sequence, symbols, rules, lengths = compress(np.frombuffer(b"".join(ids), "<u4"), first, base)
        row = {"part": TaskContext.get().partitionId(), "block": number, "base": base, "doc_id": docs,
               "n_tokens": counts.tolist(), "symbols": symbols.tolist(), "sequence": sequence.astype("<u4").tobytes(),
               "rules": rules.astype("<u4").tobytes(), "lengths": lengths.astype("<u4").tobytes()}
        return pa.RecordBatch.from_pylist([row], schema=pa.schema(
            [(n, pa.int32()) for n in ("part", "block", "base")]
            + [(n, pa.list_(pa.int64())) for n in ("doc_id", "n_tokens", "symbols")]
            + [(n, pa.binary()) for n in ("sequence", "rules", "lengths")]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = encoder(path), np.array([END_ID], "<u4").tobytes()
        base = words.tokenizer.get_vocab_size()
        number, docs, ids, held = 0, [], [], 0
        for some, texts in portions(batches, 2 * PORTION_CHARS):
            for doc_id, text_ids in zip(some, words.ids(texts)):
                docs.append(doc_id)
                ids.append(text_ids + end)
                held += len(ids[-1])
                if held >= 4 * BLOCK_IDS:
                    yield block(number, docs, ids, base)
                    number, docs, ids, held = number + 1, [], [], 0
        if docs:
            yield block(number, docs, ids, base)
    return run


def write_tokens(docs: DataFrame, tokenizer: str, folder: str) -> None:
    """Write the ids of ``docs`` (doc_id, text) to ``folder``, in ascending doc_id order.

    A null text is empty and has the end id only. Rows with the same doc_id stay, in the order
    of a hash of their texts; a null doc_id comes first. ``tokenizer`` is the path of a
    byte-level tokenizer file, which every executor can read.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["doc_id", "tie"]
    (docs.select("doc_id", "text", F.xxhash64("text").alias("tie"))
     .repartitionByRange(parts, *order).sortWithinPartitions(*order).select("doc_id", "text")
     .mapInArrow(_written(tokenizer), _BLOCKS).write.parquet(f"{folder}/blocks"))
    blocks = spark.read.schema(_BLOCKS).parquet(f"{folder}/blocks").select(
        "part", "block", F.expr("aggregate(n_tokens, 0L, (a, b) -> a + b)").alias("ids"))
    # one row a part is summed in one task, the blocks of a part in another
    parts_before = blocks.groupBy("part").agg(F.sum("ids").alias("all_ids")).withColumn(
        "before", F.sum("all_ids").over(Window.orderBy("part")) - F.col("all_ids"))
    within = F.sum("ids").over(Window.partitionBy("part").orderBy("block")) - F.col("ids")
    (blocks.withColumn("within", within).join(parts_before, "part")
     .select("part", "block", (F.col("before") + F.col("within")).alias("start")).write.parquet(f"{folder}/index"))


def decode(block: dict, document: int, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``stop`` of one document of a block, expanding only the symbols they lie in."""
    base = block["base"]
    a, b = block["symbols"][document:document + 2]
    symbols = np.frombuffer(block["sequence"], "<u4")[a:b].astype(np.int64)
    rules = np.frombuffer(block["rules"], "<u4").astype(np.int64).reshape(-1, 2)
    lengths = np.frombuffer(block["lengths"], "<u4").astype(np.int64)
    end = np.cumsum(np.concatenate((np.ones(base, np.int64), lengths))[symbols])
    stop = int(end[-1]) if stop is None else min(stop, int(end[-1]))
    if start >= stop:
        return np.empty(0, np.int64)
    i, j = np.searchsorted(end, start, "right"), np.searchsorted(end, stop, "left") + 1
    skipped = int(end[i - 1]) if i else 0
    return expand(symbols[i:j], rules, lengths, base)[start - skipped:stop - skipped]


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            sequence, rules, lengths = (np.frombuffer(row[x], "<u4").astype(np.int64)
                                        for x in ("sequence", "rules", "lengths"))
            ids = expand(sequence, rules.reshape(-1, 2), lengths, row["base"]).astype("<u4")
            counts = np.array(row["n_tokens"])
            end = np.cumsum(counts)
            crc = [zlib.crc32(ids[b - n:b]) for n, b in zip(counts, end)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, y) for x, y in (
                    (row["doc_id"], pa.int64()), ([row["part"]] * len(end), pa.int32()),
                    ([row["block"]] * len(end), pa.int32()), (end - counts, pa.int64()), (counts, pa.int64()),
                    (crc, pa.int64()))],
                ["doc_id", "part", "block", "offset", "n_tokens", "ids_crc32"])


def read_token_sums(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document of a written table, from its ids."""
    rows = spark.read.schema(_BLOCKS).parquet(f"{folder}/blocks").mapInArrow(
        _summed, "doc_id long, part int, block int, offset long, n_tokens long, ids_crc32 long")
    index = spark.read.schema("part int, block int, start long").parquet(f"{folder}/index")
    return rows.join(index, ["part", "block"]).select(
        "doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def token_table(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write ``docs`` to a new folder of the shared checkpoint folder and sum up what it reads back."""
    folder = new_folder(docs.sparkSession, "tokens")
    write_tokens(docs, tokenizer, folder)
    return read_token_sums(docs.sparkSession, folder)
