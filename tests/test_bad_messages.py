"""Resource messages that are not exactly one JSON object count as malformed in every job that reads them.

All messages here are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.functions import codecs
from fleetlens.operators import messages as M
from fleetlens.plans import topics
from fleetlens.sources import marts
from fleetlens.streaming import windows

GOOD = '{"created_at": "2026-03-02 10:00:00", "memory_info": {"Total": 4, "Used": 1, "Free": 3}, "cpu_usage": "7.5", "battery_level": "80"}'
BAD = [GOOD.replace('"Used": 1', '"Used": NaN'), GOOD.replace('"', "'"), GOOD + "]", GOOD + "}", GOOD + ' {"a": 1}', GOOD + ', "w": 1',
       GOOD + "] junk", f"[{GOOD}]", GOOD[:-1], "7", ""]


def records(spark, values):
    at = dt.datetime(2026, 3, 2, 10, tzinfo=dt.timezone.utc)
    rows = [(b"d1", v.encode(), schemas.RESOURCE_TOPIC, 0, i, at, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.TOPIC_MESSAGES)


@pytest.mark.parametrize("bad", BAD)
def test_bad_messages_are_stored_without_fields_and_quarantined(spark, bad):
    rows = records(spark, [bad])
    payloads = M.decode_payloads(rows)
    assert M.resource_documents(payloads).first()[4:] == (None,) * 4
    assert M.validate_resource(payloads).first().reason == "bad_json"
    latest = windows.latest_topic_reading(rows).first()
    assert latest.offset == 0 and latest.created_at is None and latest.used_gb is None


def test_log_lines_with_more_text_after_them_do_not_decode(spark):
    texts = ['"a line"] junk', '"a line"', '"a": 1', '"a" "b"', '"a\\n"', '"a"}', '"a", "w": "b"', '"a", "b"']
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(codecs.decode_json_string(F.col("t")))
    assert [r[0] for r in rows.collect()] == [None, "a line", None, None, "a\n", None, None, None]


def test_numbers_keep_their_text(spark):
    numbers = ["7.50", "1e2", "-0", "7", "123456789012345678901234567890"]
    rows = records(spark, [GOOD.replace('"7.5"', n).replace('"80"', f'"{n}"') for n in numbers])
    found = M.resource_documents(M.decode_payloads(rows)).orderBy("seq").select("cpu_usage", "battery_level").collect()
    assert [tuple(r) for r in found] == [(n, n) for n in numbers]


def test_messages_are_parsed_once_to_be_validated(spark, tmp_path, monkeypatch):
    null, cut = records(spark, [""]).withColumn("value", F.lit(None).cast("binary")), records(spark, [GOOD, GOOD, GOOD[:-1]])
    null.union(cut).write.parquet(str(tmp_path / "topic_messages.parquet"))
    plans, write = [], marts.write_snapshot

    def written(spark, path, df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return write(spark, path, df)

    monkeypatch.setattr(marts, "write_snapshot", written)
    quarantine = topics.malformed_resource_messages(spark, str(tmp_path))
    assert sorted(r.reason for r in quarantine.collect()) == ["bad_json", "null_value"]
    filters = [line for plan in plans for line in plan.splitlines() if "Filter" in line]
    assert len(plans) == 2 and filters and not any("parseJson" in line for line in filters)
    assert all("InMemoryRelation" in plan for plan in plans)
