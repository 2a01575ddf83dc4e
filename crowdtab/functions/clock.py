"""UTC date arithmetic independent of the session time zone, and parsing of client-reported times."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_DEVICE_TIME_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{3})?(Z|[+-]\d\d:\d\d)\z"
_UTC_OFFSET_PATTERN = r"\A-?\d{1,5}\z"
_UTC_OFFSET_RANGE = (-12 * 3600, 14 * 3600)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Floor-divide ``dividend`` by ``divisor``. Unlike ``/``, this is exact for all 64-bit integers."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def period_index(timestamp: Column | str, length: timedelta) -> Column:
    """Return the index of the period of size ``length`` containing ``timestamp``, counted from the Unix epoch."""
    return floor_div(F.unix_micros(timestamp), to_micros(length))


def period_start(timestamp: Column | str, length: timedelta) -> Column:
    """Round ``timestamp`` down to a multiple of ``length``."""
    return F.timestamp_micros(period_index(timestamp, length) * to_micros(length))


def utc_day(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period_index(timestamp, timedelta(days=1)).cast("int"))


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of the UTC week containing ``timestamp``."""
    return F.trunc(utc_day(timestamp), "week")


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the UTC month containing ``timestamp``."""
    return F.trunc(utc_day(timestamp), "month")


def _parse_device_millis(col_name: str) -> Column:
    return F.when(
        F.col(col_name).rlike(_DEVICE_TIME_PATTERN),
        F.unix_millis(F.col(col_name).try_cast("timestamp")),
    )


def duration_millis() -> Column:
    """Return milliseconds from a metadata row's ``started_at`` to ``finished_at``; null if unparseable or negative."""
    elapsed = _parse_device_millis("finished_at") - _parse_device_millis("started_at")
    return F.when(elapsed >= 0, elapsed)


def duration_seconds() -> Column:
    return duration_millis() / 1000


def utc_offset_seconds() -> Column:
    """Parse a metadata row's ``utc_offset``; null unless it is an integer within the range of real UTC offsets."""
    seconds = F.when(
        F.col("utc_offset").rlike(_UTC_OFFSET_PATTERN),
        F.col("utc_offset").try_cast("int"),
    )
    return F.when(seconds.between(*_UTC_OFFSET_RANGE), seconds)
