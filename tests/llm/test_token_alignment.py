"""Token alignment against a plain loop over all pairs of tokens."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

from fleetlens.llm.jobs import tokenizer_path
from fleetlens.llm.token_alignment import Tokenizers, alignment_report

# made-up texts with odd rows: null, empty, only spaces, a special token, broken characters, a long word
TEXTS = [None, "", " ", "  two  spaces\n\n", "The cat sat on the mat. The cat!", "Bäume und 🌲, 中文字 é",
         "say <|endoftext|> or </s> or <0x41>", "already ▁ marked", "\x00\x07 zero", "x" * 5000, "The cat sat on the mat. The cat!"]


def plain_report(both: Tokenizers, a_ids: list[int], b_ids: list[int]) -> tuple[list, str]:
    """Links and groups of two id lists, comparing every A token with every B token."""
    ends = []
    for ids, tokens in ((a_ids, both.bytes_a), (b_ids, both.bytes_b)):
        ends.append([sum(len(tokens[i]) for i in ids[:k + 1]) for k in range(len(ids))])
    places = [(i, j) for i, x in enumerate(ends[0]) for j, y in enumerate(ends[1]) if x == y]
    groups, before = [], (0, 0)
    for i, j in places:
        groups.append(",".join(map(str, a_ids[before[0]:i + 1])) + "|" + ",".join(map(str, b_ids[before[1]:j + 1])))
        before = (i + 1, j + 1)
    return [(a_ids[i], b_ids[j]) for i, j in places], ";".join(groups)


def test_report_equals_plain_loop(spark):
    files = tokenizer_path(), tokenizer_path("piece_bpe_32k.model")
    both, byte_level = Tokenizers(*files), Tokenizer.from_file(files[0])
    byte_level.encode_special_tokens = True
    expected = []
    for text in TEXTS:
        a = byte_level.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = both.b.encode(text) if text else []
        whole = (" " + (text or "")).encode()
        if any(b"".join(tokens[i] for i in ids) != whole for ids, tokens in ((a, both.bytes_a), (b, both.bytes_b))):
            a, b = [], []
        expected.append((len(a), len(b), *plain_report(both, a, b)))
    counts = Counter(link for *_, links, _ in expected for link in links)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a int").repartition(3)
    found = {r["doc_id"]: r for r in alignment_report(docs, *files).collect()}
    assert len(found) == len(TEXTS)
    for i, (n_a, n_b, links, groups) in enumerate(expected):
        assert found[i][1:] == (
            n_a, n_b, len(links), len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links),
            hashlib.sha256(groups.encode()).hexdigest() if groups else ""), TEXTS[i]
    assert found[4]["n_a"] > 0 and found[6]["n_a"] > 0 and found[7]["n_a"] == 0


@pytest.mark.parametrize("rows", [[], [(None, None), (None, "a b"), (1, "a b"), (1, "a b")]])
def test_empty_tables_and_repeated_rows(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    report = alignment_report(docs, tokenizer_path(), tokenizer_path("piece_bpe_32k.model"))
    assert sorted(r["n_links"] for r in report.collect()) == ([0, 2, 2, 2] if rows else [])
