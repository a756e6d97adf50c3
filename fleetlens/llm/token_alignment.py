"""Tokens of two tokenizers aligned by the byte offsets at which both end a token.

A text's tokens of either kind are laid out in bytes. The offsets where tokens of both kinds
end cut the two id lists into groups that cover the same bytes, and link the last token of one
list to that of the other. Counted over a corpus, the links tell which token of one vocabulary
stands for which of the other, for example to carry embeddings over to a new tokenizer.

Of two linked tokens the bytes of the shorter one end the longer one. So the vocabularies alone
say which pairs can be linked at all. A pair is stored as its place in that list, and the
table of counts has a size that no corpus can exceed.
"""

from __future__ import annotations

import functools
import itertools
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.repair_tokens import portions
from fleetlens.llm.tables import stored

#: How a byte-level vocabulary splits text into pieces before it merges bytes.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BATCH_BYTES = 1 << 23  # of group texts in one Arrow batch
KNOWN_WORDS, WORD_CHARS = 350_000, 40  # twice as many are remembered by a Python worker, about 200 MB
_WORD_START = re.compile(r"(?<=\S) (?=\S)")

_ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups string, links binary"


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary file stands for.

    Printable characters of Latin-1 stand for themselves, the other bytes follow from U+0100 on.
    """
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Tokenizers:
    """A byte-level BPE (A, given a space before the text) and a sentence-piece model (B, which adds one)."""

    def __init__(self, byte_level: str, pieces: str):
        import sentencepiece
        import tiktoken

        with open(byte_level, encoding="utf-8") as file:
            entries = json.load(file)
        letters = byte_letters()
        special = {t["content"] for t in entries["added_tokens"]}
        # merges have the order of their ids, so the vocabulary alone defines the encoding
        ranks = {bytes(map(letters.__getitem__, token)): i
                 for token, i in entries["model"]["vocab"].items() if token not in special}
        self.a = tiktoken.Encoding("byte-level", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_a[i] = token
        self.bytes_b = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]

    @functools.cached_property
    def pairs(self) -> np.ndarray:
        """Every pair that can be linked, as id of A times the size of B plus id of B, sorted."""
        known_a, known_b = {}, {}
        for ids, tokens in ((known_a, self.bytes_a), (known_b, self.bytes_b)):
            for i, token in enumerate(tokens):
                ids.setdefault(token, []).append(i)
        found = set()
        for one, other, turned in ((known_a, known_b, False), (known_b, known_a, True)):
            for token, ids in one.items():
                for end in (token[k:] for k in range(len(token))):
                    found.update((j, i) if turned else (i, j) for i in ids for j in other.get(end, ()))
        return np.sort(np.array([a * len(self.bytes_b) + b for a, b in found], np.int64))

    @functools.cached_property
    def lengths(self) -> tuple[list[int], list[int]]:
        """Bytes of each token of either kind."""
        return list(map(len, self.bytes_a)), list(map(len, self.bytes_b))


@functools.lru_cache(maxsize=1)
def tokenizers(byte_level: str, pieces: str) -> Tokenizers:
    """The tokenizers of this Python process, loaded once."""
    return Tokenizers(byte_level, pieces)


def shared_ends(a: list[int], b: list[int], lengths_a: list[int], lengths_b: list[int]) -> list[tuple[int, int, int]]:
    """Each byte offset at which tokens of both lists end, with the places after these tokens."""
    ends_a = dict(zip(itertools.accumulate(map(lengths_a.__getitem__, a)), itertools.count(1)))
    ends_b = dict(zip(itertools.accumulate(map(lengths_b.__getitem__, b)), itertools.count(1)))
    return [(end, ends_a[end], ends_b[end]) for end in sorted(ends_a.keys() & ends_b.keys())]


#: An aligned part of a text: tokens of either kind, groups and linked pairs; no tokens if its bytes change. A
#: plain tuple, since the garbage collector would visit millions of other objects again and again.
Part = tuple[int, int, str, bytes]
NO_TOKENS: Part = (0, 0, "", b"")


class Aligner:
    """Aligns texts word by word and remembers the words.

    Neither tokenizer has a token that goes on past a single space between two words: both start
    a new one there. So a text's tokens are those of its words, each with the space before it,
    and new words of many texts can be encoded as one text and cut apart again.
    """

    def __init__(self, both: Tokenizers):
        self.both = both
        self.names = np.array([str(i) for i in range(max(len(both.bytes_a), len(both.bytes_b)))], object)
        self.words: dict[str, Part] = {}
        self.older: dict[str, Part] = {}

    def parts(self, words: list[str]) -> list[Part]:
        """The alignment of each word, from one encoding of all of them."""
        both, text = self.both, " ".join(words)
        ids = [both.a.encode_ordinary(" " + text), both.b.encode(text)]
        whole = (" " + text).encode()
        if any(b"".join(map(tokens.__getitem__, x)) != whole for x, tokens in zip(ids, (both.bytes_a, both.bytes_b))):
            return [part for w in words for part in self.parts([w])] if len(words) > 1 else [NO_TOKENS]
        end, *cuts = np.array(shared_ends(*ids, *both.lengths)).T
        last = np.searchsorted(end, np.cumsum([1 + len(w.encode()) for w in words]))  # shared end of each word
        a, b = (np.array(x) for x in ids)
        links = np.searchsorted(both.pairs, a[cuts[0] - 1] * len(both.bytes_b) + b[cuts[1] - 1]).astype("<u4").tobytes()
        # names and the marks after them, in the order of their groups, A before B
        marks = [np.full(len(x), ",", object) for x in ids]
        marks[0][cuts[0] - 1], marks[1][cuts[1] - 1] = "|", ";"
        marks[1][cuts[1][last] - 1] = "\n"
        group = [np.searchsorted(cut, np.arange(len(x)), "right") for cut, x in zip(cuts, ids)]
        order = np.argsort(np.concatenate((2 * group[0], 2 * group[1] + 1)), kind="stable")
        pieces = np.stack([self.names[np.concatenate((a, b))][order], np.concatenate(marks)[order]], 1)
        groups = "".join(pieces.ravel().tolist()).split("\n")
        counts = [np.diff(cut[last], prepend=0).tolist() for cut in cuts]
        stops = (4 * (last + 1)).tolist()
        return list(zip(*counts, groups, [links[i:k] for i, k in zip([0, *stops], stops)]))

    def align(self, texts: list[str]) -> Iterator[Part]:
        """The alignment of each text; an empty one has no tokens."""
        split = [_WORD_START.split(text) if text else [] for text in texts]
        known, older = self.words, self.older
        fresh, new = {}, []
        for word in set(itertools.chain.from_iterable(split)).difference(known):
            if word in older:
                fresh[word] = older[word]
            else:
                new.append(word)
        # white space at the edge of a word would join the space of the next one
        plain = [w for w in new if w and w == w.strip()]
        fresh |= zip(plain, self.parts(plain) if plain else ())
        fresh |= {w: self.parts([w])[0] for w in new if w not in fresh}
        if len(known) + len(fresh) > KNOWN_WORDS:  # words that aren't used again are forgotten
            self.words, self.older = {}, known
        self.words.update((w, part) for w, part in fresh.items() if len(w) <= WORD_CHARS)
        for words in split:
            n_a, n_b, groups, links = zip(*[known.get(w) or fresh[w] for w in words]) if words else ((0,), (), (), ())
            yield (sum(n_a), sum(n_b), ";".join(groups), b"".join(links)) if all(n_a) else NO_TOKENS


@functools.lru_cache(maxsize=1)
def aligner(byte_level: str, pieces: str) -> Aligner:
    """The aligner of this Python process, which keeps its words from task to task."""
    return Aligner(tokenizers(byte_level, pieces))


def _aligned(byte_level: str, pieces: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = aligner(byte_level, pieces)
        for docs, texts in portions(batches):
            rows, held = [], 0
            for doc_id, (n_a, n_b, groups, links) in zip(docs, words.align(texts)):
                rows.append((doc_id, n_a, n_b, len(links) // 4, groups, links))
                held += len(groups) + len(links)
                if held >= BATCH_BYTES:
                    yield _batch(rows)
                    rows, held = [], 0
            yield _batch(rows)
    return run


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"]
    types = [*[pa.int64()] * 4, pa.string(), pa.binary()]
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def aligned_tokens(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, groups, links) for each row of ``docs`` (doc_id, text).

    ``groups`` lists the ids of both kinds, as in ``a1,a2|b1;a3|b2,b3``. ``links`` holds the
    linked pairs in text order, as unsigned 32-bit places in ``Tokenizers.pairs``. A text that is
    null or empty, or whose bytes a tokenizer changes, has no tokens. Repeated rows and null ids
    stay as they are. Every executor must be able to read the two tokenizer files.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_aligned(byte_level, pieces), _ALIGNED)


def _counted(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            counts += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u4"), minlength=size)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["pair", "count"])
    return run


def link_counts(aligned: DataFrame, size: int) -> np.ndarray:
    """How many links of ``aligned`` hold each of the ``size`` pairs; each task sends one row a pair."""
    found = (aligned.select("links").mapInArrow(_counted(size), "pair long, count long")
             .groupBy("pair").agg(F.sum("count").alias("count")).toArrow())
    counts = np.zeros(size, np.int64)
    counts[found["pair"].to_numpy()] = found["count"].to_numpy()
    return counts


def _scored(table):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, best = table.value
        for batch in batches:
            links = [np.frombuffer(x, "<u4") for x in batch.column("links").to_pylist()]
            scores = [pa.array([int(values[x].sum()) for x in links], pa.int64()) for values in (best, counts)]
            kept = batch.drop_columns(["links"])
            yield pa.RecordBatch.from_arrays([*kept.columns, *scores], [*kept.schema.names, "n_best", "count_sum"])
    return run


def alignment_report(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """How well the two tokenizers agree on each document, and how usual its links are.

    Returns doc_id, n_a, n_b and n_groups, the tokens of either kind and their groups; n_links;
    n_best, the links that hold the most frequent partner of their B token in all documents, ties
    included; count_sum, how often its links occur in all documents; and groups_sha256, a digest of
    the groups, empty for a text without tokens. Null and repeated rows: see ``aligned_tokens``.
    """
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = stored(aligned_tokens(docs, byte_level, pieces).select(
        "doc_id", "n_a", "n_b", "n_groups", digest.alias("groups_sha256"), "links"), "aligned")
    both = tokenizers(byte_level, pieces)
    counts = link_counts(aligned, len(both.pairs))
    partner = both.pairs % len(both.bytes_b)
    highest = np.zeros(len(both.bytes_b), np.int64)
    np.maximum.at(highest, partner, counts)
    table = docs.sparkSession.sparkContext.broadcast((counts, counts == highest[partner]))
    fields = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, n_best long, count_sum long"
    return (aligned.mapInArrow(_scored(table), fields)
            .select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum",
                    "groups_sha256"))
