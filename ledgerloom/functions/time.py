"""UTC timestamps, yearly windows and time decay, all independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# A yearly window, an inclusive (start, end) range of naive datetimes, or None for the full history.
Period = int | tuple[datetime, datetime] | None

# Each yearly window ends, and the next one starts, at 00:00 on 21 December.
YEAR_WINDOW_END_MONTH = 12
YEAR_WINDOW_END_DAY = 21

# Exponential decay rate of a transfer's weight, per day.
DECAY_RATE = 0.01


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")


def utc_time(seconds: Column) -> Column:
    """Convert Unix seconds to a ``timestamp_ntz`` in UTC."""
    return F.timestamp_add("SECOND", seconds, _epoch())


def utc_day(seconds: Column) -> Column:
    """Convert Unix seconds to a UTC date."""
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to Unix seconds, preserving fractional seconds."""
    return (timestamp - _epoch()).cast("decimal(18,6)").cast("double")


def age_in_days(timestamp: Column, reference_time: Column) -> Column:
    """Return the number of whole 24-hour periods from ``timestamp`` to ``reference_time``.

    Avoids ``timestampdiff``, which uses the session time zone and can be off by one day across a
    DST transition.
    """
    return F.extract(F.lit("DAY"), reference_time - timestamp)


def decay_weight(age_days: Column, rate: float | Column = DECAY_RATE) -> Column:
    """Return the exponentially decayed weight after ``age_days`` days."""
    return F.exp(-rate * age_days)


def _year_window_end(year: Column) -> Column:
    return F.make_date(
        year, F.lit(YEAR_WINDOW_END_MONTH), F.lit(YEAR_WINDOW_END_DAY)
    ).cast("timestamp_ntz")


def period_bounds(period: int | tuple[datetime, datetime]) -> list[Column]:
    """Return the inclusive start and end timestamps of a period."""
    if isinstance(period, tuple):
        return [F.lit(bound.isoformat()).cast("timestamp_ntz") for bound in period]
    return [_year_window_end(F.lit(period - 1)), _year_window_end(F.lit(period))]


def in_period(timestamp: Column, period: Period) -> Column:
    """Return whether ``timestamp`` falls within the period, inclusive of both bounds."""
    return F.lit(True) if period is None else timestamp.between(*period_bounds(period))


def month_key(timestamp: Column) -> Column:
    """Return the calendar month as a ``yyyyMM`` integer, such as 201305."""
    return F.year(timestamp) * 100 + F.month(timestamp)


def month_key_range(period: int | tuple[datetime, datetime]) -> range:
    """Return a range that covers the ``month_key`` of every timestamp in a period."""
    if isinstance(period, tuple):
        start_key, end_key = (bound.year * 100 + bound.month for bound in period)
    else:
        start_key, end_key = (
            year * 100 + YEAR_WINDOW_END_MONTH for year in (period - 1, period)
        )
    return range(start_key, end_key + 1)


def window_years(timestamp: Column) -> Column:
    """Return the years whose window contains ``timestamp``: two on a boundary, otherwise one."""
    year = F.year(timestamp)
    return (
        F.when(timestamp < _year_window_end(year), F.array(year))
        .when(timestamp > _year_window_end(year), F.array(year + 1))
        .otherwise(F.array(year, year + 1))
    )
