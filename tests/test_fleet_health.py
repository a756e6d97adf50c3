"""Literal inputs for the fleet-health jobs: poll gaps and per-install error rates.

All device lines below are made up for these tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from fleetlens.operators import episodes as E
from fleetlens.plans import analytics, sql
from tests.compare import assert_same
from tests.conftest import data_dir, duck

T0 = dt.datetime(2026, 3, 14, 9, 0, 0)
SCHEMA = "device_id string, seq bigint, captured_at timestamp, channel string, line string"
MEM = "Mem: 8388608K total, 131072K used, 393216K free"


def at(seconds):
    return None if seconds is None else T0 + dt.timedelta(seconds=seconds)


def gaps(spark, rows, **kw):
    """rows: (device, seq, seconds after T0 or None, channel, line)."""
    df = spark.createDataFrame([(d, s, at(t), c, l) for d, s, t, c, l in rows], SCHEMA)
    out = E.resource_poll_gaps(df, **kw).collect()
    return sorted((r.device_id, r.prev_seq, r.seq, r.gap_seconds, r.median_seconds) for r in out)


ROWS = [
    # Device a: a one-minute poll with one seven-minute stall.
    *[("a", i, t, "top", MEM) for i, t in enumerate([0, 60, 120, 180, 600, 660])],
    ("a", 100, 630, "cpu", "12% TOTAL"),            # not a sample
    ("a", 101, 640, "top", "Tasks: 5 total"),       # top line without a memory summary
    ("a", 102, None, "top", MEM),                   # no capture time: not placed in time
    # Device b: a resent copy repeated three times; counted once, the median stays 10 s.
    ("b", 0, 0, "top", MEM), ("b", 1, 10, "top", MEM),
    ("b", 1, 10, "top", MEM), ("b", 1, 10, "top", MEM), ("b", 1, 10, "top", MEM),
    ("b", 2, 100, "top", MEM),
    # Device c: a single sample has no interval.
    ("c", 0, 0, "top", MEM),
    # Device d: arrival order differs from capture order; intervals follow capture time.
    ("d", 0, 0, "top", MEM), ("d", 1, 20, "top", MEM), ("d", 2, 10, "top", MEM),
    ("d", 3, 30, "top", MEM), ("d", 4, 200, "top", MEM),
]

EXPECTED = [
    ("a", 3, 4, 420.0, 60.0),
    ("b", 1, 2, 90.0, 10.0),
    ("d", 3, 4, 170.0, 10.0),
]


@pytest.mark.parametrize("bucket_seconds", [7, 45, 86_400])
def test_poll_gaps_follow_capture_time_and_ignore_copies(spark, bucket_seconds):
    # Small buckets split each device's samples across many scan tasks.
    assert gaps(spark, ROWS, bucket_seconds=bucket_seconds) == EXPECTED


def test_poll_gaps_factor_is_strict(spark):
    rows = [("a", i, t, "top", MEM) for i, t in enumerate([0, 10, 20, 30, 60])]
    assert gaps(spark, rows, factor=3.0) == []
    assert gaps(spark, rows, factor=2.0) == [("a", 3, 4, 30.0, 10.0)]


def test_poll_gaps_zero_median_has_no_ratio(spark):
    rows = [("a", i, t, "top", MEM) for i, t in enumerate([0, 0, 0, 5])]
    df = spark.createDataFrame([(d, s, at(t), c, l) for d, s, t, c, l in rows], SCHEMA)
    out = E.resource_poll_gaps(df).collect()
    assert [(r.seq, r.gap_seconds, r.median_seconds, r.ratio) for r in out] == [(3, 5.0, 0.0, None)]


def health_statement() -> str:
    """The health summary in SQL, composed of the reference SQL of its parts."""
    part = {n: sql.statement(n) for n in (
        "sample_completeness", "crash_sessions", "memory_pressure_episodes",
        "low_battery_alerts")}
    return f"""
WITH dev AS (
    SELECT device_id, min(captured_at) AS first_seen, max(captured_at) AS last_seen
    FROM device_lines WHERE device_id IS NOT NULL GROUP BY device_id),
sc AS ({part["sample_completeness"]}
),
cs AS (SELECT device_id, count(*) AS n FROM ({part["crash_sessions"]}
) GROUP BY device_id),
pe AS (SELECT device_id, count(*) AS n FROM ({part["memory_pressure_episodes"]}
) GROUP BY device_id),
lb AS (SELECT device_id, count(*) AS n FROM ({part["low_battery_alerts"]}
) GROUP BY device_id),
er AS (
    SELECT device_id, count(*) AS n, count(*) FILTER (WHERE priority = 'F') AS f
    FROM (SELECT DISTINCT device_id, seq, captured_at, line,
                 regexp_extract(line, '^\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}\\.\\d{{3}}\\s+(?:\\d+\\s+\\d+\\s+)?([VDIWEF]) ', 1)
                 AS priority
          FROM device_lines WHERE channel = 'logcat' AND captured_at IS NOT NULL)
    WHERE priority IN ('E', 'F') GROUP BY device_id)
SELECT dev.device_id, dev.first_seen, dev.last_seen,
       CAST(coalesce(sc.samples, 0) AS BIGINT) AS samples,
       CAST(coalesce(sc.complete, 0) AS BIGINT) AS complete_samples,
       CAST(coalesce(er.n, 0) AS BIGINT) AS error_lines,
       CAST(coalesce(er.f, 0) AS BIGINT) AS fatal_lines,
       CAST(coalesce(cs.n, 0) AS BIGINT) AS crash_sessions,
       CAST(coalesce(pe.n, 0) AS BIGINT) AS pressure_episodes,
       CAST(coalesce(lb.n, 0) AS BIGINT) AS low_battery_alerts
FROM dev
LEFT JOIN sc ON sc.device_id = dev.device_id
LEFT JOIN er ON er.device_id = dev.device_id
LEFT JOIN cs ON cs.device_id = dev.device_id
LEFT JOIN pe ON pe.device_id = dev.device_id
LEFT JOIN lb ON lb.device_id = dev.device_id
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_health_summary_matches_its_parts_in_sql(spark, scale):
    root = data_dir(scale)
    assert_same(analytics.device_health_summary(spark, root), duck(root), health_statement())
