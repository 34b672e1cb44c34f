"""Date and time arithmetic. Day, hour and week boundaries use the session time zone, which is UTC."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

# Durations in microseconds, the resolution of Spark timestamps.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def utc_midnight(day: date) -> datetime:
    """Return the start of the given day in UTC."""
    return datetime.combine(day, time.min, UTC)


def add_days_clamped(day: date, days: int) -> date:
    """Add or subtract days, clamping to `date.min` and `date.max`, which are common sentinels for unknown dates."""
    return date.fromordinal(
        min(max(day.toordinal() + days, date.min.toordinal()), date.max.toordinal())
    )


def slot_start(epoch_micros: Column, interval_micros: Column | int) -> Column:
    """Round epoch microseconds down to a multiple of `interval_micros`. Also handles times before 1970."""
    return epoch_micros - F.pmod(epoch_micros, F.lit(interval_micros))


def window_start(timestamp: Column | str, minutes: Column | int) -> Column:
    """Return the inclusive start of the epoch-aligned tumbling window containing a timestamp."""
    return F.timestamp_micros(
        slot_start(F.unix_micros(timestamp), F.lit(minutes).cast("bigint") * MINUTE)
    )


def week_start(date_col: Column | str) -> Column:
    """Truncate a date or timestamp to the Monday of its week."""
    return F.trunc(F.to_date(date_col), "week")


def is_weekend(date_col: Column | str) -> Column:
    return F.weekday(date_col) >= 5


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds."""
    return micros_between(start, end) / SECOND


def preceding_days_window(
    partition_keys: list[str], date_col: str, lookback_days: int | None = None
) -> WindowSpec:
    """Return a per-key window over the previous `lookback_days` calendar days (all if None), excluding the current day.

    Use it on rows already aggregated by day, so that each window partition is bounded by the number of days.
    """
    frame_start = Window.unboundedPreceding if lookback_days is None else -lookback_days
    return (
        Window.partitionBy(*partition_keys)
        .orderBy(F.unix_date(date_col))
        .rangeBetween(frame_start, -1)
    )
