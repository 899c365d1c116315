"""Times stored as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# a lap time as m:ss.mmm, e.g. 1:27.452
LAP_TIME_PATTERN = r"^(\d+):(\d{2})\.(\d{3})\z"
# a start time as HH:MM:SS, hours 00-23, minutes and seconds 00-59
START_TIME_PATTERN = r"^([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def lap_time_ms(col: str | Column) -> Column:
    """Milliseconds of an m:ss.mmm lap time; NULL when the text has another shape."""
    c = F.col(col) if isinstance(col, str) else col
    ok = c.rlike(LAP_TIME_PATTERN)
    m = F.regexp_extract(c, LAP_TIME_PATTERN, 1).cast("long")
    s = F.regexp_extract(c, LAP_TIME_PATTERN, 2).cast("long")
    ms = F.regexp_extract(c, LAP_TIME_PATTERN, 3).cast("long")
    return F.when(ok, m * 60000 + s * 1000 + ms)


def is_valid_start_time(col: str | Column) -> Column:
    """True for NULL, the text \\N, or a well-formed HH:MM:SS start time."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (c == F.lit("\\N")) | c.rlike(START_TIME_PATTERN)


# one- and two-digit fields up to 59, and hours of a day
_SHORT, _LONG, _HOUR = r"([0-5]?\d)", r"([0-5]\d)", r"([01]?\d|2[0-3])"
_HOUR_MS, _MINUTE_MS, _SECOND_MS = 3_600_000, 60_000, 1000


def _sum_of_fields(text: Column, pattern: str, units: list[int]) -> Column:
    """The pattern's groups, each times its unit, added up; NULL when the text has another shape."""
    parts = [F.coalesce(F.regexp_extract(text, pattern, i).try_cast("bigint"), F.lit(0)) * u for i, u in enumerate(units, 1)]
    return F.when(text.rlike(pattern), sum(parts[1:], parts[0]))


def race_time_ms(text: Column) -> Column:
    """Milliseconds of a race time written h:mm:ss.mmm."""
    return _sum_of_fields(text, rf"\A{_HOUR}:{_LONG}:{_LONG}\.(\d{{3}})\z", [_HOUR_MS, _MINUTE_MS, _SECOND_MS, 1])


def gap_ms(text: Column) -> Column:
    """Milliseconds of a gap to the winner written +s.mmm or +m:ss.mmm."""
    pattern = rf"\A\+(?:{_SHORT}:{_LONG}|{_SHORT})\.(\d{{3}})\z"
    return _sum_of_fields(text, pattern, [_MINUTE_MS, _SECOND_MS, _SECOND_MS, 1])


def short_lap_ms(text: Column) -> Column:
    """Milliseconds of a lap time written m:ss.mmm, of less than an hour."""
    return _sum_of_fields(text, rf"\A{_SHORT}:{_LONG}\.(\d{{3}})\z", [_MINUTE_MS, _SECOND_MS, 1])


def start_seconds(text: Column) -> Column:
    """Seconds since midnight of a time written HH:MM:SS, HH:MM or h:MM AM/PM, in any case."""
    day = _sum_of_fields(text, rf"\A([01]\d|2[0-3]):{_LONG}(?::{_LONG})?\z", [3600, 60, 1])
    half = r"\A(0?[1-9]|1[0-2]):([0-5]\d) ([AaPp])[Mm]\z"
    hour = F.regexp_extract(text, half, 1).try_cast("bigint") % 12 + F.when(F.upper(F.regexp_extract(text, half, 3)) == "P", 12).otherwise(0)
    return F.coalesce(day, F.when(text.rlike(half), hour * 3600 + F.regexp_extract(text, half, 2).try_cast("bigint") * 60))
