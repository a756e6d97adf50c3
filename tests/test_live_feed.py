"""Topics into the marts and on into the live feed or a document store: nothing lost, nothing twice."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetlens.operators import messages as M
from fleetlens.plans import topics
from fleetlens.sources import document_store
from fleetlens.sources.tables import read_table
from tests.conftest import data_dir


@pytest.fixture
def split(spark, tmp_path):
    """Adds one part of the topic records at a time: the newest, the oldest, then those between."""
    rows = read_table(spark, data_dir("odd"), "topic_messages").withColumn("part", F.ntile(3).over(
        Window.orderBy("timestamp")))
    folder = tmp_path / "in" / "topic_messages.parquet"
    folder.mkdir(parents=True)

    def add(part: int) -> str:
        rows.where(F.col("part") == part).drop("part").coalesce(1).write.parquet(str(tmp_path / f"part{part}"))
        (file,) = (tmp_path / f"part{part}").glob("*.parquet")
        os.link(file, folder / f"{part}.parquet")
        return str(folder.parent)
    return add


def keys(df):
    return Counter((r.partition, r.seq) for r in df.select("partition", "seq").collect())


def expected_keys(spark, root, topic, since=None):
    rows = read_table(spark, root, "topic_messages").where(F.col("topic") == topic).withColumnRenamed("offset", "seq")
    return keys(rows if since is None else rows.where(F.col("timestamp") > F.lit(since).cast("timestamp")))


def test_late_documents_reach_the_feed_once(spark, split):
    seen = {}
    for part in (3, 1, 2):
        root = split(part)
        for _ in range(2):  # the second run finds nothing new
            feed = topics.marts_to_live_feed(spark, root).cache()
            for tag, topic in (("resource_info", "Android_System_Resource"), ("memory_info", "Android_Error_Log")):
                assert keys(feed.where(F.col("feed") == tag)) == expected_keys(spark, root, topic)
        ids = {(r.coll, r.partition, r.seq): json.loads(r.payload)[r.feed]["_id"] for r in feed.collect()}
        assert len(set(ids.values())) == len(ids) and seen.items() <= ids.items()
        seen = ids


def test_feed_events_carry_the_message(spark):
    since = dt.datetime(2026, 3, 8, tzinfo=dt.timezone.utc)
    root = data_dir("sf0.001")
    feed = topics.marts_to_live_feed(spark, root, since)
    assert keys(feed.where("feed = 'memory_info'")) == expected_keys(spark, root, "Android_Error_Log", since)
    values = {(r.topic, r.partition, r.offset): r.value for r in read_table(spark, root, "topic_messages").collect()}
    checked = 0
    for r in feed.collect():
        payload = json.loads(r.payload)
        event = payload[r.feed]
        assert list(payload) == [r.feed] and event["operationType"] == "insert"
        assert event["ns"] == {"coll": r.coll, "db": "AndroidLogDataMart"}
        topic = "Android_Error_Log" if r.feed == "memory_info" else "Android_System_Resource"
        value, document = values[topic, r.partition, r.seq], event["fullDocument"]
        if topic == "Android_Error_Log":
            assert document["raw_log"] == (None if value is None else value.decode())
            continue
        try:
            message = json.loads(value)
            memory = message["memory_info"]
            expected = [message["created_at"], memory and [memory["Total"], memory["Used"], memory["Free"]]]
        except (TypeError, ValueError, KeyError):
            continue
        assert [document["created_at"], document["memory_info"]] == expected
        checked += 1
    assert checked > 100


def test_a_repeated_batch_stores_no_document_twice(spark, tmp_path):
    rows = read_table(spark, data_dir("odd"), "topic_messages")
    documents = M.store_documents(rows)
    path = str(tmp_path / "store")
    write = document_store.table_store(path)
    os.makedirs(f"{path}/0-broken-off")
    for number in (0, 0, 1, 1):
        write(documents.where(F.col("seq") % 2 == number), number)
    stored = document_store.read_store(spark, path, documents.schema)
    assert stored.count() == stored.select("_id").distinct().count() == rows.where(F.col("topic").isin(*M.COLLECTIONS)).count()


def test_store_keeps_every_record_over_restarts(spark, split):
    for part in (3, 1, 2):
        root = split(part)
        for _ in range(2):
            stored = topics.topics_to_document_store(spark, root)
            assert keys(stored.where("collection = 'AndroidResourceMonitoring'")) == expected_keys(
                spark, root, "Android_System_Resource")


def test_documents_are_sent_from_the_executors(spark, tmp_path):
    """A stand-in for another store: one file for each document, which a repeated insert leaves as it is."""
    folder = str(tmp_path)

    def insert(collection: str, documents: list[dict]) -> None:
        assert len(documents) <= 50
        for document in documents:
            name = f"{collection}-{document['_id'].replace('/', '-')}"
            with open(os.path.join(folder, name), "w", encoding="utf-8") as file:
                json.dump(document, file)
    documents = M.store_documents(read_table(spark, data_dir("sf0.001"), "topic_messages").limit(300))
    for _ in range(2):
        document_store.sent_by(insert, 50)(documents, 0)
    assert len(os.listdir(folder)) == documents.count()
