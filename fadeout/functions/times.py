"""Date, timestamp and duration expressions over epoch milliseconds.

Days, hours and months use UTC regardless of the session time zone, so events are bucketed
consistently across clusters. Values outside the timestamp range return null instead of raising.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_format,
    date_from_unix_date,
    lit,
    timestamp_millis,
    timestamp_seconds,
    trunc,
    try_subtract,
    when,
)

from fadeout.functions import ColumnOrName, as_column

SECOND_MS = 1_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000

# Spark stores timestamps as 64-bit microseconds, which overflow just above this limit.
_CALENDAR_LIMIT_MS = 9 * 10**15

# A timestamp mistakenly sent in seconds parses as early 1970, well below this 1973 threshold.
_EARLIEST_PLAUSIBLE_MS = 10**11


def _truncating_div(value: Column, divisor: int) -> Column:
    return call_function("div", value, lit(divisor))


def _floor_div(value: Column, divisor: int) -> Column:
    return _truncating_div(value, divisor) - (value % divisor < 0).cast("long")


def _when_in_calendar_range(ts: ColumnOrName, value: Column) -> Column:
    return when(as_column(ts).between(-_CALENDAR_LIMIT_MS, _CALENDAR_LIMIT_MS), value)


def epoch_millis(dt: datetime) -> Column:
    """Convert a timezone-aware datetime to an epoch millisecond literal, comparable with ``ts``."""
    if dt.tzinfo is None:
        raise ValueError(f"{dt} needs a time zone")
    return lit(round(dt.timestamp() * SECOND_MS))


def plausible_ts_or_null(ts: ColumnOrName) -> Column:
    """Return ``ts``, or null if it is too small to plausibly be in epoch milliseconds."""
    return when(as_column(ts) >= _EARLIEST_PLAUSIBLE_MS, as_column(ts))


def epoch_day(ts: ColumnOrName) -> Column:
    """Return the number of UTC days since the epoch, the cheapest key for grouping by day."""
    return _floor_div(as_column(ts), DAY_MS)


def event_date(ts: ColumnOrName) -> Column:
    """Return the UTC date."""
    return date_from_unix_date(_when_in_calendar_range(ts, epoch_day(ts)).cast("int"))


def event_time(ts: ColumnOrName) -> Column:
    """Return the timestamp, rounded down to the second."""
    return timestamp_seconds(
        _when_in_calendar_range(ts, _floor_div(as_column(ts), SECOND_MS))
    )


def hour_start(ts: ColumnOrName) -> Column:
    """Return the timestamp, rounded down to the UTC hour."""
    return timestamp_millis(
        _when_in_calendar_range(ts, _floor_div(as_column(ts), HOUR_MS)) * HOUR_MS
    )


def month_start(ts: ColumnOrName) -> Column:
    """Return the first day of the UTC month."""
    return trunc(event_date(ts), "month")


def partition_date(ts: ColumnOrName) -> Column:
    """Return the event table's partition key: the UTC date formatted as ``yyyyMMdd``."""
    return date_format(event_date(ts), "yyyyMMdd")


def elapsed(start: ColumnOrName, end: ColumnOrName, unit: str) -> Column:
    """Return ``end - start`` in ``days`` (truncated toward zero) or fractional ``seconds``."""
    duration_ms = try_subtract(end, start)
    if unit == "days":
        return _truncating_div(duration_ms, DAY_MS).try_cast("int")
    if unit == "seconds":
        return duration_ms / SECOND_MS
    raise ValueError(f"unit must be 'days' or 'seconds', not {unit!r}")
