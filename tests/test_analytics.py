"""Jobs without an exact statement: approximations are checked against brute-force exact
answers within their error bounds, JSON feeds by parsed value, models by properties."""

from __future__ import annotations

import json
import math
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetlens.plans import analytics, streams, topics
from tests.conftest import data_dir, duck

SCALES = ["sf0.01", "odd"]

ERROR_LINES = r"""
    SELECT DISTINCT device_id, seq, captured_at, line FROM device_lines
    WHERE channel = 'logcat' AND captured_at IS NOT NULL
      AND regexp_extract(line, '^\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}\s+(?:\d+\s+\d+\s+)?([VDIWEF]) ', 1)
          IN ('E', 'F')
"""
TAG_MSG = r"(?s)^\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}\s+(?:\d+\s+\d+\s+)?[VDIWEF] (.*?): (.*)$"


@pytest.mark.parametrize("scale", SCALES)
def test_active_devices_within_three_percent(spark, scale):
    root = data_dir(scale)
    exact = dict(duck(root).execute(
        "SELECT epoch_us(date_trunc('hour', timezone('UTC', captured_at))), "
        "count(DISTINCT device_id) FROM device_lines WHERE captured_at IS NOT NULL "
        "GROUP BY 1").fetchall())
    lines = dict(duck(root).execute(
        "SELECT epoch_us(date_trunc('hour', timezone('UTC', captured_at))), count(*) "
        "FROM device_lines WHERE captured_at IS NOT NULL GROUP BY 1").fetchall())
    got = analytics.approx_active_devices_hourly(spark, root).selectExpr(
        "unix_micros(hour)", "lines", "devices").collect()
    assert len(got) == len(exact)
    for hour, n, devices in got:
        assert n == lines[hour]
        assert abs(devices - exact[hour]) <= 0.03 * exact[hour]


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_messages_within_five_percent(spark, scale):
    root = data_dir(scale)
    sql = f"""
    WITH pk AS (SELECT DISTINCT device_id,
                       unnest(regexp_extract_all(line, 'package:([A-Za-z0-9_.\\-]+)', 1)) AS package
                FROM device_lines WHERE channel = 'packages'),
         e AS ({ERROR_LINES})
    SELECT CAST(CAST(timezone('UTC', e.captured_at) AS DATE) AS VARCHAR), pk.package, count(*),
           count(DISTINCT CASE WHEN regexp_matches(e.line, '{TAG_MSG}')
                               THEN regexp_extract(e.line, '{TAG_MSG}', 2) END)
    FROM e JOIN pk ON pk.device_id = e.device_id AND contains(e.line, pk.package)
    GROUP BY 1, 2"""
    exact = {(d, p): (n, m) for d, p, n, m in duck(root).execute(sql).fetchall()}
    got = analytics.approx_distinct_error_messages(spark, root).collect()
    assert len(got) == len(exact)
    for r in got:
        n, m = exact[(r.day.isoformat(), r.package)]
        assert r.lines == n
        assert abs(r.distinct_messages - m) <= 0.05 * m


@pytest.mark.parametrize("scale", SCALES)
def test_memory_quantiles_within_one_percent_of_rank(spark, scale):
    root = data_dir(scale)
    sql = """
    WITH r AS (SELECT key, value, min(("timestamp", "partition", "offset")) AS f FROM topic_messages
               WHERE topic = 'Android_System_Resource' GROUP BY key, value),
         p AS (SELECT CAST(CAST(timezone('UTC', f[1]) AS DATE) AS VARCHAR) AS day,
                      CASE WHEN json_valid(decode(value)) THEN decode(value) END AS v FROM r),
         x AS (SELECT day,
                      CASE WHEN json_type(v, '$.memory_info.Used') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                           THEN CAST(json_extract(v, '$.memory_info.Used') AS DOUBLE) END AS u,
                      CASE WHEN json_type(v, '$.memory_info.Total') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                           THEN CAST(json_extract(v, '$.memory_info.Total') AS DOUBLE) END AS t FROM p)
    SELECT day, list(u / t ORDER BY u / t) FROM x WHERE u IS NOT NULL AND t > 0 GROUP BY day"""
    exact = dict(duck(root).execute(sql).fetchall())
    got = analytics.approx_memory_quantiles_daily(spark, root).collect()
    assert len(got) == len(exact)
    for r in got:
        values = exact[r.day.isoformat()]
        n = len(values)
        assert r.samples == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert any(math.isclose(v, x, rel_tol=1e-12) for x in values)
            lo = sum(1 for x in values if x < v - 1e-15)
            hi = sum(1 for x in values if x <= v + 1e-15)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


@pytest.mark.parametrize("scale", SCALES)
def test_top_error_tags_cover_the_heavy_tags(spark, scale):
    root = data_dir(scale)
    sql = f"""
    WITH e AS ({ERROR_LINES})
    SELECT regexp_extract(line, '{TAG_MSG}', 1) AS tag, count(*) FROM e
    WHERE regexp_matches(line, '{TAG_MSG}') GROUP BY 1"""
    exact = dict(duck(root).execute(sql).fetchall())
    total = duck(root).execute(f"SELECT count(*) FROM ({ERROR_LINES})").fetchall()[0][0]
    got = analytics.approx_top_error_tags(spark, root).orderBy("rank").collect()
    assert len(got) == min(20, len(exact))
    returned = {r.tag for r in got}
    ranked = sorted(exact.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    for tag, n in ranked:
        if n > 0.01 * total:
            assert tag in returned
    for r in got:
        assert abs(r.lines - exact[r.tag]) <= 0.01 * total
    assert [r.rank for r in got] == list(range(1, len(got) + 1))


def test_templates_account_for_every_message(spark):
    root = data_dir("sf0.01")
    device = duck(root).execute(
        f"SELECT count(*) FROM ({ERROR_LINES}) WHERE regexp_matches(line, '{TAG_MSG}')"
    ).fetchall()[0][0]
    t = analytics.log_message_templates(spark, root)
    totals = t.selectExpr("sum(device_lines)", "sum(lines)", "count(*)").first()
    assert totals[0] == device
    assert totals[1] >= device and totals[2] < totals[1]
    assert t.where("template rlike '[0-9]'").count() == 0


def test_profiles_cover_every_device(spark):
    root = data_dir("sf0.01")
    profiles = analytics.device_profile_clusters(spark, root).collect()
    devices = {r[0] for r in duck(root).execute(
        "SELECT DISTINCT decode(key) FROM topic_messages WHERE topic = 'Android_System_Resource' "
        "AND key IS NOT NULL UNION SELECT DISTINCT device_id FROM device_lines").fetchall()}
    assert {r.device_id for r in profiles} == devices - {None}
    assert len({r.profile for r in profiles}) <= 4
    assert len(profiles) == len({r.device_id for r in profiles})


def windows_in_one_task(plan: str) -> bool:
    """Whether a window has no partition key, so that all rows go to a single task."""
    return bool(re.search(r"Window \[.*\n.*Sort .*\n.*Exchange SinglePartition", plan))


def test_a_window_in_one_task_is_found(spark):
    for keys, found in ((["id"], False), ([], True)):
        rows = spark.range(9).withColumn("n", F.row_number().over(Window.partitionBy(*keys).orderBy("id")))
        assert windows_in_one_task(rows._jdf.queryExecution().executedPlan().toString()) == found


@pytest.mark.parametrize("job, most", [(analytics.device_health_summary, 10), (topics.message_dedup, 1)])
def test_jobs_read_their_table_few_times(spark, job, most):
    plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.count("FileScan parquet") <= most


def test_rerun_of_a_stream_keeps_its_result(spark):
    first, again = (sorted(map(str, streams.streaming_resource_samples(spark, data_dir("sf0.001")).collect()))
                    for _ in range(2))
    assert first and first == again
