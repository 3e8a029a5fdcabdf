"""Date arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    concat,
    date_sub,
    day,
    format_string,
    hour,
    lit,
    minute,
    second,
    weekday,
    when,
    year,
)


def month_key(date: Column) -> Column:
    """Format a date as ``yyyy-MM``, which sorts chronologically."""
    return date.cast("string").substr(1, 7)


def month_start(month: Column) -> Column:
    """Return the first day of a ``yyyy-MM`` month."""
    return concat(month, lit("-01")).try_cast("date")


def week_start(date: Column) -> Column:
    """Return the Monday on or before ``date``."""
    return date_sub(date, weekday(date))


def whole_months_between(date: Column, reference_date: Column) -> Column:
    """Count the whole calendar months that ``date`` can be shifted toward ``reference_date`` without passing it.

    ``months_between`` is not equivalent: it differs when the day of month doesn't exist in a shorter month.
    """
    month_diff = (
        (year(reference_date) - year(date)) * 12
        + F.month(reference_date)
        - F.month(date)
    )
    shifted = add_months(date, month_diff)
    return F.abs(month_diff) - when(
        date <= reference_date, shifted > reference_date
    ).otherwise(shifted < reference_date).cast("int")


def format_day_first_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``dd/MM/yyyy HH:mm:ss``."""
    parts = (
        extract(timestamp) for extract in (day, F.month, year, hour, minute, second)
    )
    return format_string("%02d/%02d/%04d %02d:%02d:%02d", *parts)
