"""UTC date and duration arithmetic, computed on epoch values to be independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    date_from_unix_date,
    floor,
    inline,
    lit,
    pmod,
    struct,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_millis,
    unix_seconds,
)

GRAINS = ("day", "week", "month")
_SECONDS_PER_DAY = 86_400


def to_millis(duration: timedelta) -> int:
    return duration // timedelta(milliseconds=1)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def utc_day(instant: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: Column | str) -> Column:
    return timestamp_seconds(unix_date(day).cast("long") * _SECONDS_PER_DAY)


def is_within_days(
    instant: Column | str, start_date: date | None, end_date: date | None
) -> Column:
    """Check whether `instant` is in an inclusive UTC date range, using comparisons that allow predicate pushdown."""
    instant = col(instant) if isinstance(instant, str) else instant
    start_condition = (
        instant >= datetime.combine(start_date, time.min, UTC)
        if start_date
        else lit(True)
    )
    end_condition = (
        instant <= datetime.combine(end_date, time.max, UTC) if end_date else lit(True)
    )
    return start_condition & end_condition


def utc_day_fraction(instant: Column | str) -> Column:
    """Return the fraction of the UTC day elapsed at `instant`, in [0, 1)."""
    return pmod(unix_seconds(instant), lit(_SECONDS_PER_DAY)) / _SECONDS_PER_DAY


def millis_between(start: Column | str, end: Column | str) -> Column:
    return unix_millis(end) - unix_millis(start)


def shift_timestamp(instant: Column | str, offset: timedelta) -> Column:
    """Add a fixed duration to `instant`. Unlike Spark intervals, this is unaffected by DST transitions."""
    return timestamp_micros(unix_micros(instant) + to_micros(offset))


def time_bucket(instant: Column | str, width: timedelta) -> Column:
    """Return the bucket index of `instant`: the time since the epoch, floor-divided by `width`."""
    epoch_micros = unix_micros(instant)
    width_micros = lit(to_micros(width))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, width_micros), width_micros
    )


def period_start(day: Column, grain: str) -> Column:
    """Truncate `day` to the start of its day, week or month. Weeks start on Monday."""
    if grain not in GRAINS:
        raise ValueError(f"Unknown grain {grain!r}; choose from {', '.join(GRAINS)}")
    return day if grain == "day" else trunc(day, grain)


def explode_periods(day: Column, grains: tuple[str, ...] = GRAINS) -> Column:
    """Explode `day` into one (grain, period_start) row per grain."""
    periods = [
        struct(lit(g).alias("grain"), period_start(day, g).alias("period_start"))
        for g in grains
    ]
    return inline(array(*periods))
