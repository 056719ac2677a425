"""Calendar and epoch arithmetic in UTC, independent of the session timezone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_format,
    date_from_unix_date,
    expr,
    month,
    pmod,
    timestamp_add,
    timestamp_seconds,
    unix_micros,
    when,
    year,
)

from millrace.functions.columns import ColumnLike, as_column
from millrace.functions.numeric import floor_div

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 60 * SECONDS_PER_MINUTE
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799


def months_since_epoch(date: ColumnLike) -> Column:
    """Return the number of months since January 1970, so consecutive months differ by one."""
    return (year(date) - 1970) * 12 + month(date) - 1


def month_start(month_index: ColumnLike) -> Column:
    """Return the first day of the month for a `months_since_epoch` value."""
    return add_months(expr("DATE '1970-01-01'"), as_column(month_index))


def year_month(date: ColumnLike) -> Column:
    """Format a date as YYYY-MM."""
    return date_format(date, "yyyy-MM")


def periods_since_epoch(timestamp: ColumnLike, seconds: int) -> Column:
    """Count the complete periods of length `seconds` from the Unix epoch to `timestamp`."""
    return floor_div(unix_micros(timestamp), seconds * MICROS_PER_SECOND)


def period_start(timestamp: ColumnLike, seconds: int) -> Column:
    """Round `timestamp` down to a multiple of `seconds`."""
    return timestamp_seconds(periods_since_epoch(timestamp, seconds) * seconds)


def utc_date(timestamp: ColumnLike) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        periods_since_epoch(timestamp, SECONDS_PER_DAY).cast("int")
    )


def is_valid_epoch(epoch: ColumnLike) -> Column:
    """Check whether epoch seconds fall within the years 1 to 9999."""
    return as_column(epoch).between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)


def epoch_timestamp(epoch: ColumnLike) -> Column:
    """Convert epoch seconds to a timestamp, returning null outside the years 1 to 9999."""
    return when(is_valid_epoch(epoch), timestamp_seconds(epoch))


def epoch_to_timestamp_ntz(epoch: ColumnLike) -> Column:
    """Convert epoch seconds to a TIMESTAMP_NTZ holding the UTC date and time."""
    return timestamp_add("SECOND", epoch, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"))


def minutes_since_epoch(timestamp: ColumnLike, epoch: ColumnLike) -> Column:
    """Return the minutes from `epoch` (in Unix seconds) to `timestamp`, truncated toward zero.

    Minutes and remainders are subtracted separately to avoid overflow for any 64-bit `epoch`.
    """
    minutes = periods_since_epoch(timestamp, SECONDS_PER_MINUTE) - floor_div(
        epoch, SECONDS_PER_MINUTE
    )
    remainder_micros = (
        pmod(unix_micros(timestamp), SECONDS_PER_MINUTE * MICROS_PER_SECOND)
        - pmod(epoch, SECONDS_PER_MINUTE) * MICROS_PER_SECOND
    )
    return (
        when((minutes > 0) & (remainder_micros < 0), minutes - 1)
        .when((minutes < 0) & (remainder_micros > 0), minutes + 1)
        .otherwise(minutes)
    )
