"""Display formatting of the live status, as the dashboard shows it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_tenth(value: Column) -> Column:
    """Narrow to a 32-bit float, widen back, and floor to one decimal place.

    The double arithmetic after widening matters: 5.6 stored as a float is 5.5999999,
    which floors to 5.5 (float arithmetic would give 5.6).
    """
    widened = value.cast("float").cast("double")
    return F.floor(widened * F.lit(10.0)) / F.lit(10.0)


def plain_number(value: Column) -> Column:
    """A number as text with no trailing '.0' (8.0 -> '8', 5.5 -> '5.5')."""
    return F.when(value == F.floor(value), F.floor(value).cast("string")).otherwise(
        value.cast("string"))


def gigabytes(value: Column) -> Column:
    """Floored memory value printed with ' GB'; NULL stays NULL."""
    return F.concat(plain_number(floor_tenth(value)), F.lit(" GB"))


def percent(text: Column) -> Column:
    """A reading with '%' appended; NULL stays NULL."""
    return F.concat(text, F.lit("%"))
