"""Numeric helpers that handle null, NaN and infinite values, and aggregate forecast error metrics."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    call_function,
    coalesce,
    floor,
    format_string,
    get,
    greatest,
    least,
    lit,
    log1p,
    rint,
    signum,
    sqrt,
    try_divide,
    when,
)

_INT_MAX = 2**31 - 1

# Replaces values at or below -1, where ln(1 + x) is undefined.
LOG_FLOOR = -0.999999


def is_finite(number: Column) -> Column:
    """Return false for null, NaN and infinite values, otherwise true. Never returns null."""
    return (F.abs(number) < math.inf).eqNullSafe(True)


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(number), number)


def median_of_three(first: Column, second: Column, third: Column) -> Column:
    """Return the median of three numbers as a double, or null if any of them is null."""
    median = greatest(least(first, second), least(greatest(first, second), third))
    return when(
        first.isNotNull() & second.isNotNull() & third.isNotNull(),
        median.cast("double"),
    )


def median_of_sorted(values: Column, count: Column) -> Column:
    """Return the median of the first ``count`` elements of a sorted array, or null if there are none."""
    return (
        get(values, ((count - 1) / 2).cast("int")) / 2
        + get(values, (count / 2).cast("int")) / 2
    )


def to_whole_nights(prediction: Column) -> Column:
    """Truncate a prediction to whole nights. Negative, null and non-finite values become 0."""
    nights = least(prediction, lit(_INT_MAX)).cast("int")
    return when(is_finite(prediction) & (prediction > 0), nights).otherwise(0)


def format_integer(number: Column) -> Column:
    """Round a number half to even and format it without decimals."""
    return coalesce(
        rint(number).try_cast("bigint").cast("string"), format_string("%.0f", number)
    )


def format_plain_decimal(number: Column) -> Column:
    """Format a number at full precision without scientific notation."""
    default_str = number.cast("string")
    fixed_point_str = call_function("format_number", number, lit("0.0" + "#" * 339))
    return when(default_str.contains("E"), fixed_point_str).otherwise(default_str)


def signed_log(number: Column) -> Column:
    """Compute ``sign(x) * log1p(abs(x))``, which preserves the sign and is defined at zero."""
    return signum(number) * log1p(F.abs(number))


def magnitude_bucket(number: Column) -> Column:
    """Return a log-scale bucket index that is non-decreasing in ``number``. Buckets are about 1% wide."""
    return floor(signed_log(number) * 100)


def rmse(actual: Column, pred: Column) -> Column:
    """Compute the root mean squared error."""
    return sqrt(avg((actual - pred) ** 2))


def mae(actual: Column, pred: Column) -> Column:
    """Compute the mean absolute error."""
    return avg(F.abs(actual - pred))


def mape(actual: Column, pred: Column) -> Column:
    """Compute the mean absolute error relative to ``actual + 1``, so months with no bookings are included.

    Returns null if any actual is -1.
    """
    return when(
        ~bool_or(actual == -1), avg(F.abs(try_divide(actual - pred, actual + 1)))
    )


def rmsle(actual: Column, pred: Column) -> Column:
    """Compute the root mean squared logarithmic error.

    This is the primary metric. It penalises underestimates more, which suits a label that misses late bookings.
    """
    log_actual, log_pred = (
        log1p(when(nights <= -1, LOG_FLOOR).otherwise(nights))
        for nights in (actual, pred)
    )
    return rmse(log_actual, log_pred)


ERROR_METRICS = {"rmse": rmse, "mae": mae, "mape": mape, "rmsle": rmsle}
