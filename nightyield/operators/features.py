"""Feature definitions shared by the feature store, training and scoring.

The expressions are cached because building them takes longer than applying them to a batch of requests.
"""

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, day, dayofyear, month, quarter, try_divide, year

from nightyield.functions.dates import month_start, whole_months_between
from nightyield.functions.numbers import median_of_three
from nightyield.functions.parsing import luxury_flag, money, property_bucket
from nightyield.operators.calendar import unpack_nights
from nightyield.schemas import FEATURE_TABLES, FEES, KEYS

LAGS = (1, 2, 3)


def with_lags(monthly_df: DataFrame, ahead: int = 0) -> DataFrame:
    """Add price and booking lags from each listing's three previous rows.

    Lags count observed rows, not calendar months: after a gap, lag 1 is the last observed month.
    With ``ahead=1``, each row gets the lags of the row that would follow it.
    """
    # Each listing has one row per month, so window partitions stay small.
    listing_window = Window.partitionBy("id").orderBy("year_month")
    price_lags = {
        f"price_lag_{lag}": F.lag("txn_price", lag - ahead).over(listing_window)
        for lag in LAGS
    }
    booking_lags = {
        f"booked_lag_{lag}": F.lag("booked", lag - ahead).over(listing_window)
        for lag in LAGS
    }
    return monthly_df.withColumns(price_lags | booking_lags)


def with_trends(monthly_df: DataFrame) -> DataFrame:
    """Add lags, lag differences and rolling medians to a time series of ``txn_price`` and ``booked``."""
    return with_lags(monthly_df).withColumns(_build_trend_exprs()).drop("booked_lag_2")


@cache
def _build_trend_exprs() -> dict[str, Column]:
    """Build row-level trend expressions from the lags. The current ``booked`` is excluded to avoid label leakage."""
    price = col("txn_price")
    last_booked = col("booked_lag_1")
    price_median = median_of_three(price, col("price_lag_1"), col("price_lag_2"))
    booked_median = median_of_three(
        last_booked, col("booked_lag_2"), col("booked_lag_3")
    )
    return {
        **{f"price_minus_lag_{lag}": price - col(f"price_lag_{lag}") for lag in LAGS},
        "price_ma_3": price_median,
        "price_minus_ma_3": price - price_median,
        "booked_lag1_minus_lag3": last_booked - col("booked_lag_3"),
        "booked_lag1_ma3": booked_median,
        "booked_lag1_minus_lag1ma3": last_booked - booked_median,
    }


def with_row_features(lagged_df: DataFrame, from_snapshot: bool = False) -> DataFrame:
    """Add all features that depend only on the current row and its lag columns.

    Ages and year flags are computed as of the snapshot date if ``from_snapshot`` is set. Otherwise they use the
    first day of the month, since requests have no snapshot date.
    """
    as_of_df = lagged_df.withColumn(
        "_day", col("scraped_date") if from_snapshot else month_start(col("year_month"))
    )
    return as_of_df.withColumns(_build_row_feature_exprs() | _build_trend_exprs()).drop(
        "_day", "booked_lag_2"
    )


@cache
def _build_row_feature_exprs() -> dict[str, Column]:
    """Build expressions, as of ``_day``, for the features that do not depend on other months."""
    as_of_date = col("_day")
    return {
        "property_type": property_bucket(col("property_type")),
        "luxury_flag": luxury_flag(col("cancellation_policy")),
        "neighbourhood": col("neighbourhood_cleansed"),
        "host_months": whole_months_between(col("host_since"), as_of_date),
        "month_since_first_review": whole_months_between(
            col("first_review"), as_of_date
        ),
        "month_since_last_review": whole_months_between(col("last_review"), as_of_date),
        "month": month(as_of_date),
        "quarter": quarter(as_of_date),
        "year": year(as_of_date),
        "year_start": dayofyear(as_of_date) == 1,
        "year_end": (month(as_of_date) == 12) & (day(as_of_date) == 31),
        "price_per_guest": try_divide("txn_price", "guests_included"),
    }


def with_features(panel_df: DataFrame, from_snapshot: bool = True) -> DataFrame:
    """Add all feature columns to the panel."""
    return with_row_features(with_lags(panel_df), from_snapshot)


def build_feature_table(panel_df: DataFrame, table_name: str) -> DataFrame:
    """Build one feature store table. Expressions used only by other tables are pruned from the query plan."""
    return with_features(panel_df).select(*KEYS, *FEATURE_TABLES[table_name])


def build_nightly_price_features(packed_panel_df: DataFrame) -> DataFrame:
    """Build price and fee features per listing and night."""
    monthly_df = packed_panel_df.withColumns(
        {name: money(col(name)) for name in ("monthly_price", "weekly_price")}
    )
    price_per_guest = try_divide("txn_price", "guests_included").alias(
        "price_per_guest"
    )
    return unpack_nights(monthly_df).select(
        "id",
        "date",
        "base_price",
        "txn_price",
        price_per_guest,
        "monthly_price",
        "weekly_price",
        *FEES,
    )
