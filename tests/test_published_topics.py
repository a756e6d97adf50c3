"""Messages appended to file-backed topics: unique offsets, no repeats, nothing lost."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from fleetlens.operators import lines as L
from fleetlens.operators import resources as R
from fleetlens.plans import streams
from fleetlens.sources import topics
from fleetlens.sources.tables import read_table
from tests.conftest import data_dir


def same(got, expected) -> None:
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, expected.collect()))


def test_append_new_numbers_messages_once(spark, tmp_path):
    path = str(tmp_path / "topic")
    rows = [(f"d{i % 30}", i // 30, f"m{i}") for i in range(600)] + [(None, 1, "no device"), ("d1", 1, "m31")]
    schema = "device_id string, seq long, payload string"
    topics.append_new(spark.createDataFrame(rows[:300], schema), "t", path)
    for _ in range(2):
        topics.append_new(spark.createDataFrame(rows, schema), "t", path)
    os.makedirs(f"{path}/broken-off")
    got = topics.read_appended(spark, path).collect()
    assert len(got) == 601 == len({(r.partition, r.offset) for r in got})
    for device in {r.key for r in got}:
        own = sorted((r.seq, r.offset, r.partition) for r in got if r.key == device)
        assert [o for _, o, _ in own] == sorted(o for _, o, _ in own) and len({p for *_, p in own}) == 1


def test_collectors_publish_every_message_once(spark):
    root = data_dir("sf0.001")
    lines = read_table(spark, root, "device_lines")
    for _ in range(2):
        got = streams.collect_resources(spark, root)
        columns = ["device_id", "created_at", "cpu_usage", "battery_level"]
        same(got.select(columns), R.resource_samples(lines).select(columns))
        errors = streams.collect_errors(spark, root)
        same(errors.select("device_id", "line"),
             L.package_error_lines(lines).select("device_id", F.concat("line", F.lit("\n")).alias("line")))
        assert errors.select("partition", "offset").distinct().count() == errors.count()
