"""Logs of micro-batches stay short, whatever is delivered again or broke off; bits tell handled lines."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from fleetlens.sources import batch_log, seen


def test_many_batches_merge_into_few_tables(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_log, "MERGED", 3)
    path, newest = str(tmp_path / "log"), batch_log.newest(["key"])
    os.makedirs(f"{path}/batches=0-0-level0-ab")  # a write that broke off
    for n in range(11):
        rows = spark.createDataFrame([(n % 4, n, n), (9, n, n)], "key long, value long, _batch long")
        for _ in range(2):
            batch_log.add_batch(rows, path, n, newest)
    assert [(t.first, t.last, t.level) for t in batch_log.tables(spark, path)] == [(0, 8, 2), (9, 9, 0), (10, 10, 0)]
    found = newest(batch_log.read_batches(spark, path, "key long, value long, _batch long"))
    assert {(r.key, r.value) for r in found.collect()} == {(0, 8), (1, 9), (2, 10), (3, 7), (9, 10)}


def test_bits_tell_seen_lines(spark):
    old = [("a", s) for s in (0, 1, 7, 8, 32_767, 32_768, 32_769, 1 << 40, -5)] + [(None, 3), ("b", 2)]
    new = [("a", s) for s in (0, 2, 8, 9, 32_768, 65_536, 1 << 40, (1 << 40) + 1, -5, -6)] + [(None, 3), (None, 4), ("b", 1), ("c", 2)]
    fields = "device_id string, seq long"
    halves = [seen.seen_bits(spark.createDataFrame(part, fields)) for part in (old[::2], old[1::2])]
    found = seen.unseen(spark.createDataFrame(new, fields).withColumn("x", F.lit(1)), halves[0].union(halves[1]))
    assert {(r.device_id, r.seq) for r in found.collect()} == set(new) - set(old)
