"""Strict timestamp parsing and calendar parts.

Everything is zone-less (``timestamp_ntz``), so results never depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'yyyy-MM-dd HH:mm:ss' with an optional fraction of 1 to 6 digits.
DELIVERY_TS_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?$"
WHOLE_SECOND_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"

OPEN_END = "2099-12-31 00:00:00"


def parse_timestamp(text: Column, allow_fraction: bool = True) -> Column:
    """Parse text that matches the pattern exactly; anything else gives NULL.

    A fraction is padded on the right ('.5' is 500,000 microseconds). An
    impossible calendar date or time gives NULL rather than an error.
    """
    pattern = DELIVERY_TS_PATTERN if allow_fraction else WHOLE_SECOND_PATTERN

    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).try_cast("int")

    # Text that matches has every part in its place, so only the fraction needs another search.
    frac = F.regexp_extract(text, pattern, 7) if allow_fraction else F.lit("")
    seconds = F.concat(F.substring(text, 18, 2), frac).try_cast("decimal(8,6)")
    ts = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), seconds)
    return F.when(text.rlike(pattern), ts)


def truncate_seconds(ts: Column) -> Column:
    """Drop the fraction of a second (never rounds)."""
    return F.date_trunc("second", ts).cast("timestamp_ntz")


def format_seconds(ts: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text of a timestamp, fraction truncated."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def open_end() -> Column:
    """The open end of a validity interval."""
    return F.lit(OPEN_END).cast("timestamp_ntz")


def calendar_parts(ts: Column) -> dict[str, Column]:
    """Year, month, day (smallint), calendar date and 'HH:mm:ss' time of day."""
    return {
        "year": F.year(ts).cast("smallint"),
        "month": F.month(ts).cast("smallint"),
        "day": F.dayofmonth(ts).cast("smallint"),
        "time": F.date_format(ts, "HH:mm:ss"),
        "date": F.to_date(ts),
    }
