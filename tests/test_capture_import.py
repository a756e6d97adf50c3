"""Import of capture files: intact lines give fields, broken ones their text. All lines are made up for the test."""

from __future__ import annotations

import datetime as dt

from fleetlens.plans.captures import import_capture_files
from fleetlens.sources.captures import read_capture_text

GOOD = '{"device_id":"d1","seq":7,"captured_at":"2026-03-02T10:00:00.123456Z","channel":"top","line":"a ] \\" \\\\ b"}'
BROKEN = ['{"device_id":"d1","seq":97', GOOD + "]", GOOD + " " + GOOD, GOOD + ', "w": 1', "7", "", "[1]", "{'seq': 1}"]


def test_lines_are_imported_once_and_broken_ones_keep_their_text(spark, tmp_path):
    (tmp_path / "lines.txt").write_text("\n".join([GOOD, GOOD, "{}", '{"seq": null, "line": ""}', *BROKEN, BROKEN[0]]) + "\n")
    rows = [tuple(r) for r in import_capture_files(spark, str(tmp_path)).collect()]
    at = dt.datetime(2026, 3, 2, 10, 0, 0, 123456, tzinfo=dt.timezone.utc).astimezone().replace(tzinfo=None)
    whole = [("d1", 7, at, "top", 'a ] " \\ b', None), (None,) * 6, (None, None, None, None, "", None)]
    assert sorted(rows, key=str) == sorted(whole + [(None,) * 5 + (text,) for text in BROKEN], key=str)


def test_each_line_is_checked_once(spark, tmp_path, capsys):
    (tmp_path / "lines.txt").write_text(GOOD + "\n")
    read_capture_text(spark, str(tmp_path)).explain()
    checks = [line for line in capsys.readouterr().out.splitlines() if "parseJson" in line]
    assert len(checks) == 1 and "from_json" not in checks[0]
    assert "Contains(value#" in checks[0]  # only text with a ']' is read a second way
