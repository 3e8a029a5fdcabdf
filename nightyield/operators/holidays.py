"""Public holiday features per listing and month. Holidays affect demand in ways the month number doesn't capture."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    col,
    day,
    element_at,
    lit,
    lower,
    trim,
    when,
    year,
)

from nightyield.functions.dates import month_start
from nightyield.operators.relational import join_lookup
from nightyield.operators.validation import conform_to_schema
from nightyield.schemas import KEYS
from nightyield.session import checkpoint

HOLIDAY_SCHEMA = {"country": "string", "day": "date"}


def build_holiday_features(
    packed_panel_df: DataFrame, holidays_df: DataFrame
) -> DataFrame:
    """Count the ``holidays`` in each panel row's country and month, and the ``holiday_nights`` observed for the listing.

    ``holidays_df`` is any table with ``country`` and ``day`` columns. Countries are trimmed and matched
    case-insensitively, and duplicate dates count once. Both counts are null if ``holidays_df`` has no rows for
    that country and year.

    Each month's holidays are encoded as a bitmask, like the nights in the packed panel, so no unpacking is needed.
    """
    days_df = conform_to_schema(holidays_df, HOLIDAY_SCHEMA, "the holidays").dropna()
    bit = call_function("shiftleft", lit(1), day("day") - 1)
    masks = array(
        *(
            bit_or(when(F.month("day") == month, bit).otherwise(0))
            for month in range(1, 13)
        )
    )
    masks_df = checkpoint(
        days_df.groupBy(
            _country_join_key().alias("place"), year("day").alias("year")
        ).agg(masks.alias("masks"))
    )

    first_day = month_start(col("year_month"))
    monthly_df = packed_panel_df.select(*KEYS, "country", "seen_days")
    monthly_df = monthly_df.withColumns(
        {"place": _country_join_key(), "year": year(first_day)}
    )
    holiday_mask = element_at("masks", F.month(first_day))
    return join_lookup(monthly_df, masks_df, ["place", "year"], "left").select(
        *KEYS,
        "country",
        bit_count(holiday_mask).alias("holidays"),
        bit_count(holiday_mask.bitwiseAND(col("seen_days"))).alias("holiday_nights"),
    )


def _country_join_key() -> Column:
    return lower(trim("country"))
