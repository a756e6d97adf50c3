"""Secrets in texts: known forms, and random strings that a tokenizer packs badly.

Ordinary words make few tokens for their length. A random string makes one token for every
character or two, so a low number of characters a token gives it away. Digests in a place
that calls them so, and identifiers such as UUIDs, are random too but no secrets.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Kinds in order of rank, with pattern, group and least length.
FORMS = (
    ("assign", re.compile(r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
                          re.I | re.A), 1, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 24),
)
#: Finds quickly whether a text can hold one of the forms.
_HEX_RUN = re.compile(r"[0-9a-f]{24}")
_NAMES = re.compile(r"passw(?:or)?d|secret|token|api_?key", re.I | re.A)
_STRING = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
_UUID = re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
_DIGEST = re.compile(r"(?:sha-?(?:1|224|256|384|512)|md5|digest|checksum|commit|integrity|etag)[\"']?\W{0,4}\Z", re.I)
CHARS_A_TOKEN = 2.2
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.lru_cache(maxsize=1)
def vocabulary(path: str):
    """The tiktoken encoding of a rank file."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def form_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, rank of the kind, end) of the known forms in order."""
    found = []
    for rank, (_, pattern, group, least) in enumerate(FORMS):
        if (_NAMES.search(text), "AKIA" in text, _HEX_RUN.search(text))[rank]:
            found += [(m.start(group), rank, m.end(group)) for m in pattern.finditer(text)
                      if m.end(group) - m.start(group) >= least]
    return sorted(found)


def random_spans(text: str, encoding, limit: float = CHARS_A_TOKEN) -> list[tuple[int, int]]:
    """Strings of 16 characters or more with letters and digits that make many tokens for their length."""
    found = []
    for m in _STRING.finditer(text):
        string = m[0]
        if (re.search("[0-9]", string) and re.search("[A-Za-z]", string) and not _UUID.fullmatch(string)
                and len(string) < limit * len(encoding.encode_ordinary(string))
                and not _DIGEST.search(text, max(0, m.start() - 24), m.start())):
            found.append((m.start(), m.end()))
    return found


def find_secrets(docs: DataFrame, ranks: str) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, base_sha256, spans) of every row of ``docs`` (doc_id, text).

    ``spans`` lists kind:start:end in code points, by start and then kind; kind ``random`` is
    for strings that only their tokens give away. ``base_sha256`` is the digest of that list
    without those. A null text counts as empty. ``ranks`` is a rank file that executors can read.
    """
    names = [name for name, *_ in FORMS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = vocabulary(ranks)
        for batch in batches:
            rows = []
            for value in batch.column(1):
                text = value.as_py() or ""
                known = form_spans(text)
                more = [(a, len(names), b) for a, b in random_spans(text, encoding)
                        if not any(x < b and a < y for x, _, y in known)]
                listed = [",".join(f"{(*names, 'random')[k]}:{a}:{b}" for a, k, b in spans)
                          for spans in (known, sorted(known + more))]
                rows.append((*(sum(k == i for _, k, _ in known) for i in range(len(names))),
                             hashlib.sha256(listed[0].encode()).hexdigest(), listed[1]))
            columns = list(zip(*rows)) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in columns[:3]),
                 *(pa.array(c, pa.string()) for c in columns[3:])],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {dict(docs.dtypes)['doc_id']}, n_assign long, n_access long, n_hex long, "
             "base_sha256 string, spans string")
