"""Timestamp arithmetic and formatting, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)


def period_number(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the number of periods of ``duration`` from the Unix epoch to the timestamp, rounded down."""
    micros = F.unix_micros(timestamp)
    period_micros = F.lit(duration // MICROSECOND)
    return F.call_function("div", micros - F.pmod(micros, period_micros), period_micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's calendar date in UTC."""
    return F.date_from_unix_date(
        period_number(timestamp, timedelta(days=1)).cast("int")
    )


def format_watermark(timestamp: Column | str) -> Column:
    """Format a timestamp like ``2025-06-01 08:15:42.120500+00:00``, omitting fractional seconds if they are zero.

    Casting the string back to a timestamp returns the original value.
    """
    second_of_day = F.pmod(
        period_number(timestamp, timedelta(seconds=1)), F.lit(86_400)
    )
    microsecond = F.pmod(F.unix_micros(timestamp), F.lit(1_000_000))
    return F.concat(
        utc_date(timestamp).cast("string"),
        F.format_string(
            " %02d:%02d:%02d",
            F.floor(second_of_day / 3600),
            F.floor(second_of_day / 60) % 60,
            second_of_day % 60,
        ),
        F.when(microsecond > 0, F.format_string(".%06d", microsecond)).otherwise(""),
        F.lit("+00:00"),
    )
