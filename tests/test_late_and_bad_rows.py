"""Late rows, wrong clocks, reruns after changes and malformed rows, on small made-up tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.functions import codecs
from fleetlens.operators import  processes
from fleetlens.plans import streams
from fleetlens.sources.tables import stream_table
from fleetlens.streaming import ingest

DAY = dt.datetime(2026, 3, 10, 12)


def lines(spark, rows):
    return spark.createDataFrame(rows, schemas.DEVICE_LINES)


def error(device, seq, at):
    return device, seq, at, "logcat", "03-10 12:00:00.000 E Tag: org.app failed"


def test_rows_behind_a_wrong_clock_are_kept(spark, tmp_path):
    folder, root = tmp_path / "device_lines.parquet", f"file://{tmp_path}"
    package = ("a", 0, DAY, "packages", "package:org.app")
    parts = [[package, error("z", 1, dt.datetime(2031, 1, 1))],
             [error("a", i, DAY - dt.timedelta(days=i)) for i in (5, 4, 3, 3)]]
    for i, part in enumerate(parts):
        lines(spark, part).coalesce(1).write.mode("append").parquet(str(folder))
        queries = ingest.capture_ingest(stream_table(spark, root, "device_lines"), str(tmp_path / "t"),
                                        str(tmp_path / "q"), str(tmp_path / "c"))
        for q in queries:
            q.awaitTermination()
        counts = streams.streaming_package_error_counts(spark, root)
        bursts = streams.streaming_error_burst_alerts(spark, root, threshold=1)
        assert counts.agg(F.sum("lines")).first()[0] == (3 if i else None)
        assert bursts.count() == (4 if i else 1)
    assert spark.read.parquet(str(tmp_path / "t")).count() == 5


def test_missing_stream_table_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stream_table(spark, f"file://{tmp_path}", "device_lines")


def test_json_is_read_strictly(spark):
    rows = spark.createDataFrame([('"a line"',), ('"a line" junk',), ('"a", "b"',), ("7",), (None,)], "v string")
    assert [r[0] for r in rows.select(codecs.decode_json_string(F.col("v"))).collect()] == ["a line", None, None, None, None]
    good = '{"created_at": "x", "cpu_usage": "7"}'
    rows = spark.createDataFrame([(good,), (good + " junk",), (good.replace('"', "'"),)], "v string")
    assert [r[0] for r in rows.select(codecs.parse_resource(F.col("v"))["cpu_usage"]).collect()] == ["7", None, None]


def test_process_leaders_tell_close_means_apart(spark):
    rows = [("d", i, DAY, 1, "u", "S", 0.1 if i == 1 else 0.0, 0.0, "b") for i in range(400_000)]
    rows = spark.createDataFrame(rows[:2], schemas.PROCESS_SAMPLES).where("snapshot_id = 1").union(
        spark.range(2, 400_000).selectExpr("'d'", "id", "timestamp'2026-03-10'", "1L", "'u'", "'S'", "0D", "0D", "'b'")).union(
        spark.createDataFrame([("d", -1, DAY, 2, "u", "S", 0.0, 0.0, "a")], schemas.PROCESS_SAMPLES))
    assert [r.name for r in processes.process_cpu_leaders(rows).orderBy("rank").collect()] == ["b", "a"]
