"""Streams equal their batch results over several micro-batches, and a restart from the
checkpoint after new input loses and repeats nothing."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import episodes as E
from fleetlens.operators import messages as M
from fleetlens.operators import resources as R
from fleetlens.plans import streams
from fleetlens.sources.tables import read_table, stream_table
from fleetlens.streaming import ingest, results, windows
from tests.compare import spark_rows
from tests.conftest import data_dir


def split_table(spark, root: str, name: str, order: str, parts: int, out: str) -> None:
    """Write ``name`` as ``parts`` files cut at global ``order`` quantiles, so each
    device's rows arrive in order across files."""
    df = read_table(spark, root, name)
    if order == "timestamp":
        df = df.withColumn("_order", F.unix_micros(order))
        order = "_order"
    elif order == "high_water":
        # The device's latest capture time so far in seq order: it never decreases along
        # a device's seq, so each device's lines stay in order across files, and the
        # files are aligned in time across devices, as collectors deliver them.
        from pyspark.sql import Window
        w = Window.partitionBy("device_id").orderBy("seq")
        df = df.withColumn("_order", F.coalesce(
            F.max(F.unix_micros("captured_at")).over(w), F.lit(0)))
        order = "_order"
    cuts = df.approxQuantile(order, [i / parts for i in range(1, parts)], 0.0)
    bounds = [None, *cuts, None]
    folder = os.path.join(out, f"{name}.parquet")
    os.makedirs(folder)
    for i in range(parts):
        part = df
        if bounds[i] is not None:
            part = part.where(F.col(order) >= bounds[i])
        if bounds[i + 1] is not None:
            part = part.where(F.col(order) < bounds[i + 1])
        scratch = os.path.join(out, f"_{name}_{i}")
        part.drop("_order").coalesce(1).write.parquet(scratch)
        (written,) = [f for f in os.listdir(scratch) if f.endswith(".parquet")]
        os.link(os.path.join(scratch, written), os.path.join(folder, f"part-{i}.parquet"))


@pytest.fixture(scope="module")
def parts(spark):
    out = tempfile.mkdtemp(prefix="fleetlens-parts-")
    split_table(spark, data_dir("odd"), "device_lines", "high_water", 3, out)
    split_table(spark, data_dir("odd"), "topic_messages", "timestamp", 3, out)
    split_table(spark, data_dir("odd"), "mart_changes", "clusterTime", 3, out)
    return out


def finished(query):
    query.awaitTermination()
    assert query.exception() is None


def same(a, b):
    assert sorted(spark_rows(a), key=str) == sorted(spark_rows(b), key=str)


@pytest.mark.parametrize("result, open_rows, from_seq, keys, rows", [
    (R.poll_summary, R.open_poll_lines, F.min, ["device_id", "seq"], lambda lines: lines),
    (E.battery_alerts, E.open_readings, F.max, ["device_id", "start_seq"], lambda lines: R.battery_levels(lines, distinct=False)),
])
def test_results_across_micro_batches_equal_batch(spark, parts, tmp_path, result, open_rows, from_seq, keys, rows):
    """Polls and alerts go on in later files; copies of old lines come again with the last one."""
    folder = tmp_path / "device_lines.parquet"
    folder.mkdir()
    for name in sorted(os.listdir(os.path.join(parts, folder.name))):
        os.link(os.path.join(parts, folder.name, name), folder / name)
        if name == "part-2.parquet":
            read_table(spark, parts, "device_lines").sample(0.1, 3).coalesce(1).write.parquet(str(tmp_path / "copies"))
            (again,) = (tmp_path / "copies").glob("*.parquet")
            os.link(again, folder / "part-3.parquet")
        stream = rows(stream_table(spark, str(tmp_path), "device_lines", 1))
        finished(results.continued_stream(stream, result, open_rows, from_seq, keys, f"{tmp_path}/t", f"{tmp_path}/c"))
    expected = result(rows(read_table(spark, parts, "device_lines")))
    same(results.read_updated(spark, f"{tmp_path}/t", keys, expected.schema).select(expected.columns), expected)


@pytest.mark.parametrize("job, table, batch", [
    (streams.streaming_crash_sessions, "device_lines", E.crash_sessions),
    (streams.streaming_message_dedup, "topic_messages", M.message_dedup),
])
def test_newest_file_first_equals_batch(spark, parts, tmp_path, job, table, batch):
    """Files arrive newest first, one a run: all rows but those of the first file are late."""
    folder = tmp_path / f"{table}.parquet"
    folder.mkdir()
    for name in sorted(os.listdir(os.path.join(parts, folder.name)), reverse=True):
        os.link(os.path.join(parts, folder.name, name), folder / name)
        got = job(spark, str(tmp_path))
        same(got, batch(read_table(spark, str(tmp_path), table)).select(*got.columns))


def test_stream_topic_status_equal_batch(spark, parts, tmp_path):
    stream = windows.latest_topic_reading(stream_table(spark, parts, "topic_messages", 1))
    finished(results.update_stream(stream, ["device_id"], f"{tmp_path}/t", f"{tmp_path}/c"))
    same(results.read_updated(spark, f"{tmp_path}/t", ["device_id"], stream.schema),
         windows.latest_topic_reading(read_table(spark, parts, "topic_messages")))


def test_resource_mart_restart_loses_and_repeats_nothing(spark, parts):
    """Run on two files, add the third, resume from the same checkpoint."""
    src = tempfile.mkdtemp(prefix="fleetlens-restart-")
    folder = os.path.join(src, "topic_messages.parquet")
    os.makedirs(folder)
    files = sorted(os.listdir(os.path.join(parts, "topic_messages.parquet")))
    out = tempfile.mkdtemp(prefix="fleetlens-mart-")

    def run():
        q = ingest.resource_topic_to_mart(stream_table(spark, src, "topic_messages"),
                                          f"{out}/mart", f"{out}/ckpt")
        q.awaitTermination()

    for name in files[:2]:
        os.link(os.path.join(parts, "topic_messages.parquet", name), os.path.join(folder, name))
    run()
    run()  # nothing new: nothing added
    os.link(os.path.join(parts, "topic_messages.parquet", files[2]),
            os.path.join(folder, files[2]))
    run()
    got = spark.read.parquet(f"{out}/mart")
    expected = M.resource_documents(M.decode_payloads(
        read_table(spark, parts, "topic_messages"), "Android_System_Resource").drop("topic"))
    assert got.count() == expected.count()
    same(got, expected)


def test_capture_files_round_trip(spark):
    from fleetlens.sources.captures import read_captures
    out = tempfile.mkdtemp(prefix="fleetlens-json-")
    lines = read_table(spark, data_dir("odd"), "device_lines")
    lines.write.partitionBy("channel").json(f"{out}/captures")
    back = read_captures(spark, f"{out}/captures")
    same(back.select(*lines.columns), lines)
