"""Text extraction from device capture lines and log lines.

Every function takes and returns a Column. Patterns are literals, so each compiles once
per task. Digits and whitespace are ASCII classes (Java regex defaults).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Memory reading of `top`: kilobyte totals in the fixed order total, used, free.
MEMORY_PATTERN = r"Mem:\s+(\d+)K total,\s+(\d+)K used,\s+(\d+)K free"

# Its first two counts, for lines that were cut short after them.
TOTAL_USED_PATTERN = r"Mem:\s+(\d+)K total,\s+(\d+)K used,"

# Task summary of `top`: each count is searched for on its own.
TASKS_TOTAL_PATTERN = r"Tasks:\s*(\d+)\s*total"
TASKS_RUNNING_PATTERN = r"(\d+)\s*running"
TASKS_SLEEPING_PATTERN = r"(\d+)\s*sleeping"
TASKS_STOPPED_PATTERN = r"(\d+)\s*stopped"
TASKS_ZOMBIE_PATTERN = r"(\d+)\s*zombie"

# Package listing: the name that follows `package:` (letters, digits, '_', '.', '-').
PACKAGE_PATTERN = r"package:([A-Za-z0-9_.\-]+)"

# Log stamp `MM-DD HH:MM:SS.mmm` at the start of a logcat line, then the priority letter
# either right after whitespace (compact layout) or after a pid and a tid (wide layout).
PRIORITY_PATTERN = r"^\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}\s+(?:\d+\s+\d+\s+)?([VDIWEF]) "

# What stands before the message of a logcat line: date, time, pid, tid, priority, tag.
# The tag holds no ':' and ends at the first ': '; the message is the rest of the line.
LOGCAT_HEADER_PATTERN = (
    r"^(\d{2}-\d{2}) (\d{2}:\d{2}:\d{2}\.\d{3})(?:\s+(\d+)\s+(\d+)\s+|\s+)"
    r"([VDIWEF]) ([^:]*): "
)

# Tag and message of an error line for the analytics jobs: the tag is the text after the
# priority letter and a space, up to the first ': '; the message is what follows.
TAG_MESSAGE_PATTERN = (
    r"(?s)^\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}\s+(?:\d+\s+\d+\s+)?[VDIWEF] (.*?): (.*)$"
)

# The error mart's split of a published log record (searched anywhere in the text):
# date, time, "<priority> <tag>" as two ASCII words, and the rest up to a line break.
ERROR_RECORD_PATTERN = r"(\d{2}-\d{2}) (\d{2}:\d{2}:\d{2}\.\d{3}) (\w+ \w+): (.+)"

# The decoded variant also accepts a pid and a tid between the time and the priority.
ERROR_RECORD_WIDE_PATTERN = (
    r"(\d{2}-\d{2}) (\d{2}:\d{2}:\d{2}\.\d{3})(?:\s+(\d+)\s+(\d+))?\s+(\w+) (\w+): (.+)"
)

# A plain decimal number, as CPU and battery readings are written.
DECIMAL_PATTERN = r"^-?\d+(\.\d+)?$"
DIGITS_PATTERN = r"^\d+$"

# Priority letters of logcat from lowest to highest.
PRIORITY_ORDER = ("V", "D", "I", "W", "E", "F")


def strip(c: Column | str) -> Column:
    """Remove leading and trailing whitespace (space, tab, CR, LF, VT, FF)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def extract_long(c: Column | str, pattern: str, group: int = 1) -> Column:
    """First match of ``pattern`` as a bigint; NULL on a miss or an overflow."""
    return F.regexp_extract(c, pattern, group).try_cast("bigint")


def memory_kb(c: Column | str) -> tuple[Column, Column, Column]:
    """Total, used and free kilobytes of the first memory reading; all NULL unless all match."""
    return tuple(extract_long(c, MEMORY_PATTERN, i) for i in (1, 2, 3))


def kb_to_gb(kb: Column) -> Column:
    """Kilobytes to gigabytes, rounded half-even to two places (131072K -> 0.12).

    Division by 2**20 is exact in binary floating point, so rounding the double gives the
    same digits as decimal arithmetic for every integer count below 2**53.
    """
    return F.bround(kb / F.lit(1048576.0), 2)


def cpu_text(line: Column | str) -> Column:
    """CPU total of a probe line: text before the first '%', stripped (whole line if none)."""
    return strip(F.substring_index(line, "%", 1))


def battery_text(line: Column | str) -> Column:
    """Battery level of a probe line: second ':'-separated field, stripped; NULL if none."""
    return strip(F.get(F.split(line, ":"), 1))


def decimal_or_null(text: Column) -> Column:
    """The text as a double when it is a plain decimal number, else NULL."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def digits_or_null(text: Column) -> Column:
    """The text as a bigint when it is only digits, else NULL."""
    return F.when(text.rlike(DIGITS_PATTERN), text.try_cast("bigint"))


def log_priority(line: Column | str) -> Column:
    """Priority letter of a logcat line in either layout; NULL when the line has none."""
    letter = F.regexp_extract(line, PRIORITY_PATTERN, 1)
    return F.when(letter != "", letter)


def priority_at_least(priority: Column, level: str = "E") -> Column:
    """True when ``priority`` is ``level`` or higher in V < D < I < W < E < F."""
    if level not in PRIORITY_ORDER:
        raise ValueError(f"unknown log priority {level!r}")
    return priority.isin(*PRIORITY_ORDER[PRIORITY_ORDER.index(level):])


def error_tag(line: Column | str) -> Column:
    """Tag of a logcat line: text after the priority up to the first ': '; NULL if none."""
    return F.when(F.regexp_like(line, F.lit(TAG_MESSAGE_PATTERN)),
                  F.regexp_extract(line, TAG_MESSAGE_PATTERN, 1))


def error_message(line: Column | str) -> Column:
    """Message of a logcat line: the text after the tag's ': '; NULL if the line has none."""
    return F.when(F.regexp_like(line, F.lit(TAG_MESSAGE_PATTERN)),
                  F.regexp_extract(line, TAG_MESSAGE_PATTERN, 2))


def mask_digits(text: Column) -> Column:
    """Replace every run of digits with '#', so messages differing in numbers group together."""
    return F.regexp_replace(text, r"[0-9]+", "#")


def package_names(line: Column | str) -> Column:
    """Array of every package name listed on a line, in order, duplicates kept."""
    return F.regexp_extract_all(line, F.lit(PACKAGE_PATTERN), 1)
