"""Literal inputs for the tricky parts of the extraction and assembly rules.

All device lines, log lines and payloads below are made up for these tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlens.functions import codecs, formats, text
from fleetlens.operators import lines as L
from fleetlens.operators import messages as M
from fleetlens.operators import resources as R

T0 = dt.datetime(2026, 3, 14, 9, 0, 0)


def lines_df(spark, rows):
    """Capture rows from (device, seq, channel, line) tuples, one second apart."""
    data = [(d, s, T0 + dt.timedelta(seconds=s), c, l) for d, s, c, l in rows]
    return spark.createDataFrame(data, "device_id string, seq bigint, captured_at timestamp, "
                                       "channel string, line string")


def one(df, col):
    if not isinstance(col, str):
        return [r[col] for r in df.collect()]
    return [r[0] for r in df.select(col).collect()]


@pytest.mark.parametrize("line, expected", [
    ("Tasks: 612 total, 2 running, 609 sleeping, 0 stopped, 1 zombie", (612, 2, 609, 0, 1)),
    ("Tasks:9total,3running", (9, 3, None, None, None)),
    ("Tasks: 5 total, 1 running, 4 sleeping, 0 stopped", (5, 1, 4, 0, None)),
])
def test_task_counts(spark, line, expected):
    df = R.task_counts(lines_df(spark, [("d", 1, "top", line)]))
    assert tuple(df.first()[2:]) == expected


@pytest.mark.parametrize("line, expected", [
    ("Mem: 8388608K total, 131072K used, 393216K free", (8.0, 0.12, 0.38)),
    ("Mem:   8388608K total,   6706254K used,   1493039K free, 189315K buffers", (8.0, 6.4, 1.42)),
    ("Mem: 7625M total, 7000M used, 625M free", (None, None, None)),
    ("Mem:8388608K total, 131072K used, 393216K free", (None, None, None)),
    ("Mem: 100k total, 50k used, 50k free", (None, None, None)),
    ("Mem: 1048576K total, 524288K used, 524288K free Mem: 2097152K total, 1K used, 1K free",
     (1.0, 0.5, 0.5)),
])
def test_memory_readings(spark, line, expected):
    df = R.memory_readings(lines_df(spark, [("d", 1, "top", line)]))
    assert tuple(df.first()[5:]) == expected


def test_half_even_rounding_of_ties(spark):
    # 131072K is exactly 0.125 GB: half-even gives 0.12; 393216K is 0.375 -> 0.38.
    df = spark.createDataFrame([(131072,), (393216,), (655360,)], "kb bigint")
    assert one(df.select(text.kb_to_gb(F.col("kb"))), 0) == [0.12, 0.38, 0.62]


@pytest.mark.parametrize("line, expected", [
    ("7.5% TOTAL: 4% user", "7.5"),
    (" 12.3% TOTAL: 1% user + 1% kernel", "12.3"),
    ("TOTAL unavailable", "TOTAL unavailable"),
    ("9.9%TOTAL", "9.9"),
])
def test_cpu_text(spark, line, expected):
    df = R.cpu_readings(lines_df(spark, [("d", 1, "cpuinfo", line)]))
    assert df.first()["cpu_usage"] == expected


@pytest.mark.parametrize("line, text_value, number", [
    ("  level: 85", "85", 85),
    ("  level:", "", None),
    ("  level", None, None),
    ("  level: 12:34", "12", 12),
    ("  mod level: -1", "-1", None),
])
def test_battery_text(spark, line, text_value, number):
    row = R.battery_readings(lines_df(spark, [("d", 1, "battery", line)])).first()
    assert (row["battery_level"], row["level_pct"]) == (text_value, number)


def test_package_listing(spark):
    df = L.installed_packages(lines_df(spark, [
        ("d", 1, "packages", "package:a.b-c package:d_e"),
        ("d", 2, "packages", "Package:x.y"),
        ("d", 3, "packages", "package:/data/app/base.apk=com.z"),
        ("d", 4, "packages", "package:com.q\r"),
    ]))
    assert sorted((r.seq, r.occurrence, r.package) for r in df.collect()) == [
        (1, 1, "a.b-c"), (1, 2, "d_e"), (4, 1, "com.q")]


def test_package_semi_join_is_literal_and_per_device(spark):
    df = lines_df(spark, [
        ("d1", 1, "packages", "package:com.x.app1"),
        ("d1", 2, "packages", "package:com.x.app12"),
        ("d1", 3, "logcat", "03-14 09:26:53.589 E Net: crash in com.x.app12"),
        ("d1", 4, "logcat", "03-14 09:26:53.589 E Net: crash in comXx.app1"),
        ("d1", 5, "logcat", "03-14 09:26:53.589 W Net: crash in com.x.app1"),
        ("d2", 6, "logcat", "03-14 09:26:53.589 E Net: crash in com.x.app1"),
        ("d1", 3, "logcat", "03-14 09:26:53.589 E Net: crash in com.x.app12"),
    ])
    assert one(L.package_error_lines(df), "seq") == [3]


@pytest.mark.parametrize("line, expected", [
    ("03-14 09:26:53.589 E Net: failed: timeout", ("compact", "03-14", "09:26:53.589", None,
                                                   None, "E", "Net", "failed: timeout")),
    ("03-14 09:26:53.589  1234  5678 F net.io: boom", ("wide", "03-14", "09:26:53.589", 1234,
                                                      5678, "F", "net.io", "boom")),
    ("--------- beginning of crash", ("none", None, None, None, None, None, None, None)),
    ("", ("none", None, None, None, None, None, None, None)),
    ("03-14 09:26:53.589 I Tag: ", ("compact", "03-14", "09:26:53.589", None, None, "I", "Tag",
                                    "")),
])
def test_logcat_records(spark, line, expected):
    df = L.logcat_records(lines_df(spark, [("d", 1, "logcat", line)]))
    assert tuple(df.first()[2:]) == expected


def test_priority_filter_levels(spark):
    df = lines_df(spark, [
        ("d", i, "logcat", f"03-14 09:26:53.589 {p} T: m") for i, p in enumerate("VDIWEF")])
    assert sorted(one(L.error_priority_lines(df, "W"), "priority")) == ["E", "F", "W"]
    assert one(L.error_priority_lines(df, "F"), "priority") == ["F"]


def test_error_record_keeps_json_text(spark):
    # A JSON-encoded line: the mart keeps quotes and escapes, so the message ends in \n".
    payload = '"03-14 09:26:53.589 E Net: failed: timeout\\n"'
    df = spark.createDataFrame([("d", 0, 1, T0, payload)],
                               "device_id string, partition int, seq bigint, "
                               "ingested_at timestamp, payload string")
    row = M.error_records(df).first()
    assert (row.Date, row.Time, row.LogType) == ("03-14", "09:26:53.589", "E Net")
    assert row.ErrorMessage == 'failed: timeout\\n"'
    decoded = M.error_records(df, decode=True).first()
    assert decoded.raw_log == "03-14 09:26:53.589 E Net: failed: timeout\n"
    assert decoded.ErrorMessage == "failed: timeout"


def test_wide_layout_only_parses_when_decoded(spark):
    payload = '"03-14 09:26:53.589  1234  5678 E Net: failed\\n"'
    df = spark.createDataFrame([("d", 0, 1, T0, payload), ("d", 0, 2, T0, None),
                                ("d", 0, 3, T0, "not json")],
                               "device_id string, partition int, seq bigint, "
                               "ingested_at timestamp, payload string")
    compact = {r.seq: r for r in M.error_records(df).collect()}
    assert (compact[1].Date, compact[1].LogType) == ("", "")
    assert compact[2].Date is None
    wide = {r.seq: r for r in M.error_records(df, decode=True).collect()}
    assert (wide[1].Date, wide[1].LogType, wide[1].ErrorMessage) == ("03-14", "E Net", "failed")
    assert wide[3].raw_log is None and wide[3].Date is None


def test_samples_pair_first_readings_of_each_poll(spark):
    df = lines_df(spark, [
        ("d", 1, "cpuinfo", "1% TOTAL"),
        ("d", 2, "top", "Mem: 1048576K total, 524288K used, 524288K free"),
        ("d", 3, "cpuinfo", "2% TOTAL"),
        ("d", 4, "cpuinfo", "3% TOTAL"),
        ("d", 5, "top", "Mem: 7625M total, 7000M used, 625M free"),
        ("d", 6, "battery", "  level: 9"),
        ("d", 6, "battery", "  level: 9"),
    ])
    got = [(r.seq, r.total_gb, r.cpu_usage, r.battery_level)
           for r in R.resource_samples(df).orderBy("seq").collect()]
    assert got == [(2, 1.0, "2", None), (5, None, None, "9")]


def test_polls_carry_across_seq_buckets(spark):
    df = lines_df(spark, [("d", s, "top" if s % 7 == 0 else "logcat",
                           "Mem: x" if s % 7 == 0 else "y") for s in range(1, 60)])
    small = L.poll_assignment(df, width=4).orderBy("seq")
    plain = [(s, (s // 7) * 7 or None) for s in range(1, 60)]
    assert [(r.seq, r.poll_id) for r in small.collect()] == plain


def test_memory_display_goes_through_float(spark):
    df = spark.createDataFrame([(8.0,), (5.599999904632568,), (0.38,), (None,)], "v double")
    assert one(df.select(formats.gigabytes(F.col("v"))), 0) == ["8 GB", "5.5 GB", "0.3 GB", None]


def test_resource_payload_parses_as_the_mart_does(spark):
    df = spark.createDataFrame([("not json",), ('{"cpu_usage": 7}',), (None,)], "payload string")
    parsed = df.select(codecs.parse_resource(F.col("payload")).alias("p")).collect()
    assert parsed[0].p.asDict() == {"created_at": None, "memory_info": None,
                                    "cpu_usage": None, "battery_level": None}
    assert parsed[1].p.cpu_usage == "7"


def test_validation_reasons(spark):
    payloads = [None, "not json", '[1]', '{"created_at": "x", "memory_info": null, "cpu_usage": "1"}',
                '{"created_at": "x", "memory_info": {"Total": "8"}, "cpu_usage": "1", "battery_level": "2"}',
                '{"created_at": "x", "memory_info": null, "cpu_usage": "abc", "battery_level": 2}',
                '{"created_at": "x", "memory_info": {"Total": 8, "Used": 1.5, "Free": 6.5}, '
                '"cpu_usage": 7, "battery_level": "2"}']
    df = spark.createDataFrame([(p,) for p in payloads], "payload string")
    assert one(M.validate_resource(df), "reason") == [
        "null_value", "bad_json", "bad_json", "missing_field", "bad_memory", "bad_number", None]


def test_json_string_round_trip(spark):
    # Lines with quotes, backslashes, tabs, Korean text and an emoji, made up for the test.
    samples = ['plain', 'quote " and \\ backslash', 'tab\there', '네트워크 ⚠ 😀', '']
    df = spark.createDataFrame([(s,) for s in samples], "line string")
    enc = df.select("line", codecs.encode_json_string(F.concat("line", F.lit("\n"))).alias("p"))
    dec = enc.select("line", codecs.decode_json_string(F.col("p")).alias("d")).collect()
    assert all(r.d == r.line + "\n" for r in dec)
