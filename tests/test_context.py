"""Events related to what their device did around them, and the forecast of fatal errors."""

from __future__ import annotations

import datetime as dt
import math
import random

from fleetlens.operators import context, crash_risk
from fleetlens.sources.tables import read_table
from tests.conftest import data_dir

LINES = "device_id string, seq long, captured_at timestamp, channel string, line string"
START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def made_up_lines(n: int) -> list[tuple]:
    """Lines of one busy device and some others, most readings unusable."""
    draw = random.Random(3)
    kinds = [("logcat", "03-02 10:00:00.000 E Tag: x"), ("logcat", "03-02 10:00:00.000  12  13 F Tag: x"), ("logcat", "03-02 banner"),
             ("top", "Mem: 100K total, {}K used, 5K free"), ("top", "Mem: 0K total, 0K used, 0K free"), ("top", "Memory"),
             ("cpuinfo", " {}.5% TOTAL: x"), ("cpuinfo", "TOTAL unavailable"), ("cpuinfo", "-3% TOTAL"),
             ("battery", "  level: {}"), ("battery", "mod level: -1"), ("battery", "level")]
    rows = []
    for seq in range(n):
        channel, line = draw.choices(kinds, [20, 2, 5, 1, 3, 3, 1, 3, 3, 1, 3, 3])[0]
        device = "busy" if draw.random() < 0.8 else f"d{draw.randrange(5)}"
        rows.append((device, seq, START + dt.timedelta(seconds=draw.randrange(20_000)), channel, line.format(seq % 90 + 1)))
    return rows + draw.sample(rows, n // 10) + [("d1", n, None, "top", None)]


def plain_context(rows: list[tuple]) -> list[tuple]:
    state, found = {}, []
    for device, _, _, channel, line in sorted(set(rows), key=lambda r: r[1]):
        now = state.setdefault(device, [None, None, None])
        if channel == "top" and line and " 100K total" in line:
            now[0] = int(line.split()[3].rstrip("K")) / 100
        elif channel == "cpuinfo" and ".5%" in line:
            now[1] = float(line.split("%")[0])
        elif channel == "battery" and line.split(":")[-1].strip().isdigit():
            now[2] = int(line.split(":")[1])
        elif channel == "logcat" and "Tag" in line:
            found.append((device, "F" if " F " in line else "E", *now))
    return found


def test_error_context_equals_plain_loop_for_every_piece_size(spark):
    rows = made_up_lines(3000)
    lines = spark.createDataFrame(rows, LINES).repartition(5)
    for width in (7, 1000, 1 << 16):
        got = context.error_resource_context(lines, width).orderBy("seq").drop("seq").collect()
        assert list(map(tuple, got)) == plain_context(rows)


def test_precursors_form_no_pairs(spark):
    """A thousand errors and as many fatal errors within one window: each is counted, none is joined to all others."""
    at = [START + dt.timedelta(milliseconds=i) for i in range(2000)]
    rows = [("d", i, t, "logcat", f"03-02 10:00:00.000 {'EF'[i >= 1000]} {'AB'[i % 2]}: x") for i, t in enumerate(at)]
    rows += [("d", 5000, START + dt.timedelta(hours=1), "logcat", "03-02 10:00:00.000 E A: late"), ("e", 1, START, "logcat", rows[0][4])]
    got = {r.tag: tuple(r)[1:] for r in context.fatal_error_precursors(spark.createDataFrame(rows, LINES)).collect()}
    assert got["B"][:3] == (500, 500, 1000) and got["A"][:3] == (502, 500, 1000)
    assert math.isclose(got["A"][3], (500 / 502) / (1000 / 1002))


def test_crash_risk_beats_the_own_rate_on_later_days(spark):
    """Log loss over all devices and days that the model has not seen."""
    rows = crash_risk.crash_risk_forecast(read_table(spark, data_dir("sf0.1"), "device_lines")).collect()
    known = [r for r in rows if r.fatal is not None]
    assert len(known) > 400 and len(rows) > len(known) and all(0 <= r.risk <= 1 for r in rows)

    def loss(column: str) -> float:
        return -sum(math.log(min(max(r[column] if r.fatal else 1 - r[column], 0.02), 1)) for r in known) / len(known)
    assert loss("risk") < 0.97 * loss("own_rate")


def test_crash_risk_without_earlier_days(spark):
    one_day = spark.createDataFrame([("d", 1, START, "logcat", "03-02 10:00:00.000 F A: x")], LINES)
    assert crash_risk.crash_risk_forecast(one_day).collect() == []
    assert crash_risk.crash_risk_forecast(one_day.limit(0)).collect() == []
