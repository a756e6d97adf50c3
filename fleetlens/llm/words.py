"""Words and word shingles of Arrow text columns as 64-bit hashes, without Python strings.

A word is a maximal run of bytes outside space and ``\\t \\n \\v \\f \\r``; A-Z count as a-z.
Hashing works on the UTF-8 bytes of about a megabyte of texts at a time, so its memory
does not grow with the batch. A longer text makes a chunk of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
CHUNK_BYTES = 1 << 20

_random = np.random.default_rng(20260301)
_IS_WORD = np.ones(256, bool)
_IS_WORD[[32, *range(9, 14)]] = False
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_PLACE = _random.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, for ``length`` places."""
    if len(_powers["up"]) < length:
        size = 1 << (length - 1).bit_length()
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[name] = np.cumprod(factors, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows (null: empty text)."""
    column = column.fill_null("") if column.null_count else column
    _, offsets, data = column.buffers()
    rows = np.frombuffer(offsets, np.int32, len(column) + 1, 4 * column.offset).astype(np.int64)
    return (np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)), rows


def _raw_chunks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, bytes, edges of the rows, starts of the words, ends of the words)."""
    data, offsets = text_bytes(column) if len(column) else (None, [0])
    row = 0
    while row < len(offsets) - 1:
        stop = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1
        stop = min(max(stop, row + 1), len(offsets) - 1)
        raw = data[offsets[row]:offsets[stop]]
        edges = offsets[row:stop + 1] - offsets[row]
        inside = _IS_WORD[raw]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        cut = edges[(edges > 0) & (edges < len(raw))]
        opens[cut] = inside[cut]
        closes[cut - 1] = inside[cut - 1]
        yield row, raw, edges, np.flatnonzero(opens), np.flatnonzero(closes) + 1
        row = stop


def word_counts(column: pa.Array) -> np.ndarray:
    """Number of words of each row."""
    counts = [np.diff(np.searchsorted(start, edges)) for _, _, edges, start, _ in _raw_chunks(column)]
    return np.concatenate(counts) if counts else np.empty(0, np.int64)


def word_chunks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, word hashes, first word of each row and the end, first byte of each word)."""
    for row, raw, edges, start, end in _raw_chunks(column):
        up, down = _power_tables(len(raw) + 1)
        total = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_BYTE[raw] * up[:len(raw)], out=total[1:])
        yield row, mix((total[end] - total[start]) * down[start]), np.searchsorted(start, edges), start


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Each row's distinct shingles of five words, as sorted hashes.

    A text of one to four words has one shingle, its whole sequence; a text without words
    (or null) has none.
    """
    for _, words, first, _ in word_chunks(column):
        runs = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), np.uint64)
        for i, place in enumerate(_PLACE):
            runs += words[i:i + len(runs)] * place
        runs = mix(runs)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= SHINGLE_WORDS:
                found = np.sort(runs[a:b - SHINGLE_WORDS + 1])
                keep = np.ones(len(found), bool)
                keep[1:] = found[1:] != found[:-1]
                yield found[keep]
            elif b > a:
                yield mix(np.sum(words[a:b] * _PLACE[:b - a], dtype=np.uint64, keepdims=True))
            else:
                yield words[:0]
