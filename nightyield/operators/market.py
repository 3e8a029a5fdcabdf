"""Market-level aggregations of supply, prices and listing attributes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    lower,
    percentile_approx,
    trim,
    try_divide,
    when,
)

from nightyield.functions.numbers import magnitude_bucket
from nightyield.functions.parsing import parse_days_ago, parse_list_items
from nightyield.operators.calendar import PACKED_MONTH_COLUMNS, unpack_nights
from nightyield.operators.relational import with_running_aggregates
from nightyield.schemas import KEYS
from nightyield.session import checkpoint

_MARKET_KEYS = ["year_month", "neighbourhood"]
_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def weighted_median(
    counts_df: DataFrame, keys: Sequence[str], value_column: str, weight_column: str
) -> DataFrame:
    """Compute the exact ``median`` per group from one row per value, with its frequency in ``weight_column``.

    Null values are ignored. The median is derived from cumulative counts, so no task has to hold a whole group.
    """
    cumulative_df = with_running_aggregates(
        counts_df.filter(col(value_column).isNotNull()),
        keys,
        order=[value_column],
        block=magnitude_bucket(col(value_column)),
        aggregates={"_below": (F.sum, col(weight_column))},
        totals={"_all": "_below"},
    )
    median_rows_df = cumulative_df.filter(
        (col("_all") - 2 * coalesce("_below", lit(0))).between(
            0, 2 * col(weight_column)
        )
    )
    return median_rows_df.groupBy(*keys).agg(
        (F.min(value_column) / 2 + F.max(value_column) / 2).alias("median")
    )


def summarise_markets(packed_panel_df: DataFrame) -> DataFrame:
    """Compute supply, occupancy, median price and revenue per month and neighbourhood."""
    renamed_df = packed_panel_df.withColumnRenamed(
        "neighbourhood_cleansed", "neighbourhood"
    )
    monthly_df = checkpoint(
        renamed_df.select(*_MARKET_KEYS, "host_id", *PACKED_MONTH_COLUMNS)
    )
    supply_df = monthly_df.groupBy(*_MARKET_KEYS).agg(
        count("*").alias("listings"), count_distinct("host_id").alias("hosts")
    )
    nights_df = unpack_nights(monthly_df)
    price_counts_df = checkpoint(
        nights_df.groupBy(*_MARKET_KEYS, "txn_price").agg(
            count("*").alias("nights"),
            count("booked").alias("known"),
            count_if(col("booked") == 1).alias("booked"),
        )
    )
    medians_df = weighted_median(price_counts_df, _MARKET_KEYS, "txn_price", "nights")
    combined_df = supply_df.unionByName(
        price_counts_df, allowMissingColumns=True
    ).unionByName(medians_df, allowMissingColumns=True)
    return combined_df.groupBy(*_MARKET_KEYS).agg(
        F.sum("listings").alias("listings"),
        F.sum("hosts").alias("hosts"),
        F.sum("nights").alias("nights"),
        F.sum("booked").alias("booked_nights"),
        try_divide(F.sum("booked"), F.sum("known")).alias("occupancy"),
        F.max("median").alias("median_price"),
        coalesce(F.sum(col("booked") * col("txn_price")), lit(0)).alias("revenue"),
    )


def estimate_price_quantiles(packed_panel_df: DataFrame) -> DataFrame:
    """Compute approximate quantiles of the nightly price per month and room type."""
    priced_nights_df = unpack_nights(packed_panel_df).filter(
        col("txn_price").isNotNull()
    )
    quantiles_df = priced_nights_df.groupBy("year_month", "room_type").agg(
        count("*").alias("nights"),
        percentile_approx(
            "txn_price", list(_QUANTILES.values()), _QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    return quantiles_df.withColumns(
        {name: col("quantiles")[i] for i, name in enumerate(_QUANTILES)}
    ).drop("quantiles")


def explode_listing_items(panel_df: DataFrame) -> DataFrame:
    """Explode amenities and verifications into one row per listing-month, ``kind`` and ``item``, with price and bookings."""
    parsed_df = panel_df.withColumns(
        {
            "amenity": parse_list_items(col("amenities"), "{}", '"'),
            "verification": parse_list_items(col("host_verifications"), "[]", "'"),
        }
    )
    unpivoted_df = parsed_df.unpivot(
        [*KEYS, "txn_price", "booked"], ["amenity", "verification"], "kind", "items"
    )
    return unpivoted_df.select(
        *KEYS, "kind", explode("items").alias("item"), "txn_price", "booked"
    )


def summarise_items(items_df: DataFrame) -> DataFrame:
    """Compute listing counts, mean bookings and mean price for each item from ``explode_listing_items``."""
    return items_df.groupBy("kind", "item").agg(
        count("*").alias("listing_months"),
        count_distinct("id").alias("listings"),
        avg("booked").alias("mean_booked"),
        avg("txn_price").alias("mean_price"),
    )


def with_activity(panel_df: DataFrame, max_idle_days: int = 90) -> DataFrame:
    """Add ``days_since_update`` and ``is_active`` to identify abandoned listings, whose blocked nights appear booked."""
    updated_text = lower(trim("calendar_updated"))
    is_active = when(updated_text == "never", False).otherwise(
        col("days_since_update") <= max_idle_days
    )
    return panel_df.withColumn(
        "days_since_update", parse_days_ago(updated_text)
    ).withColumn("is_active", is_active)


def flag_active(panel_df: DataFrame, max_idle_days: int = 90) -> DataFrame:
    """Return bookings per listing and month, with a flag for whether the host still updates the calendar."""
    return with_activity(
        panel_df.select(*KEYS, "calendar_updated", "booked"), max_idle_days
    )
