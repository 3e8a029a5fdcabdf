"""Parse raw snapshot strings into typed columns. Rows with invalid values are never dropped."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    lower,
    struct,
    when,
)

from nightyield.functions.dates import month_key
from nightyield.functions.numbers import finite
from nightyield.functions.parsing import booked_flag, flag, iso_date, money, percentage
from nightyield.operators.snapshots import get_file_dates, with_file_metadata
from nightyield.operators.validation import require_columns
from nightyield.schemas import FEES, RAW_CALENDAR_SCHEMA, RAW_LISTING_SCHEMA, names

# Maps raw column names to the shorter names used in cleansed listings.
LISTING_RENAMES = {
    "minimum_minimum_nights": "min_minimum_nights",
    "maximum_minimum_nights": "max_minimum_nights",
    "minimum_maximum_nights": "min_maximum_nights",
    "maximum_maximum_nights": "max_maximum_nights",
    "minimum_nights_avg_ntm": "avg_minimum_nights",
    "maximum_nights_avg_ntm": "avg_maximum_nights",
    "calculated_host_listings_count": "host_listings_count",
    "calculated_host_listings_count_entire_homes": "host_entire_homes",
    "calculated_host_listings_count_private_rooms": "host_private_rooms",
    "calculated_host_listings_count_shared_rooms": "host_shared_rooms",
}

_CATEGORY_COLUMNS = names("property_type room_type bed_type cancellation_policy")
_DATE_COLUMNS = names(
    "last_scraped calendar_last_scraped first_review last_review host_since"
)
_RATE_COLUMNS = names("host_response_rate host_acceptance_rate")
_FLAG_COLUMNS = names("""
    instant_bookable is_business_travel_ready require_guest_profile_picture require_guest_phone_verification
    is_location_exact host_is_superhost host_has_profile_pic host_identity_verified
""")

# Parser for each raw column. Columns not listed here pass through unchanged.
_LISTING_PARSERS = {
    **{
        name: finite
        for name, data_type in RAW_LISTING_SCHEMA.items()
        if data_type == "double"
    },
    **dict.fromkeys(_CATEGORY_COLUMNS, lower),
    **dict.fromkeys(_DATE_COLUMNS, iso_date),
    **dict.fromkeys(_RATE_COLUMNS, percentage),
    **dict.fromkeys(_FLAG_COLUMNS, flag),
    **dict.fromkeys(FEES, money),
}
_CALENDAR_PARSERS = {
    "date": iso_date,
    "available": booked_flag,
    "price": money,
    "adjusted_price": money,
}


def require_calendar_columns(raw_df: DataFrame) -> None:
    """Raise if ``raw_df`` is missing a required calendar snapshot column."""
    require_columns(raw_df, [*RAW_CALENDAR_SCHEMA, "source_file"], "calendar snapshots")


def require_listing_columns(raw_df: DataFrame) -> None:
    """Raise if ``raw_df`` is missing a required listing snapshot column."""
    require_columns(raw_df, [*RAW_LISTING_SCHEMA, "source_file"], "listing snapshots")


def parse_listings(raw_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select, parse and rename listing columns, passing through ``extra_columns``. Stateless, so it supports streaming."""
    require_listing_columns(raw_df)
    exprs = (
        (
            _LISTING_PARSERS[name](col(name)).alias(name)
            if name in _LISTING_PARSERS
            else name
        )
        for name in RAW_LISTING_SCHEMA
    )
    return raw_df.select(*exprs, *extra_columns, "source_file").withColumnsRenamed(
        LISTING_RENAMES
    )


def parse_nights(
    raw_df: DataFrame, date_expr: Column, *extra_columns: Column | str
) -> DataFrame:
    """Parse calendar rows using ``date_expr`` as the ``date`` column, passing through ``extra_columns``."""
    # Most nights have no discount, so reuse the parsed price when both strings match.
    base_price = when(
        col("price") == col("adjusted_price"), col("txn_price")
    ).otherwise(money(col("price")))
    return raw_df.withColumn("txn_price", money(col("adjusted_price"))).select(
        col("listing_id").alias("id"),
        date_expr.alias("date"),
        "available",
        booked_flag(col("available")).alias("booked"),
        base_price.alias("base_price"),
        "txn_price",
        *extra_columns,
        "source_file",
    )


def parse_calendar(raw_df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Parse calendar rows, passing through ``extra_columns``. Stateless, so it supports streaming."""
    require_calendar_columns(raw_df)
    return parse_nights(raw_df, iso_date(col("date")), *extra_columns)


def cleanse_listings(raw_df: DataFrame) -> DataFrame:
    """Parse listings, replacing each row's scrape date with the date and month of its source file."""
    require_listing_columns(raw_df)
    file_dates_df = get_file_dates(raw_df, "last_scraped").withColumn(
        "year_month", month_key(col("scraped_date"))
    )
    return parse_listings(
        with_file_metadata(raw_df, file_dates_df), "scraped_date", "year_month"
    ).drop("last_scraped")


def cleanse_calendar(raw_df: DataFrame) -> DataFrame:
    """Parse calendar rows and add the scrape date of their source file."""
    require_calendar_columns(raw_df)
    return parse_calendar(
        with_file_metadata(raw_df, get_file_dates(raw_df, "date")), "scraped_date"
    )


def count_parse_failures(
    raw_calendar_df: DataFrame, raw_listings_df: DataFrame
) -> DataFrame:
    """Count the non-empty values that parse to null, per file and column.

    Invalid values never fail a job, so use this report to detect format changes. Columns with no failures are omitted.
    """
    require_calendar_columns(raw_calendar_df)
    require_listing_columns(raw_listings_df)

    def count_failures(
        raw_df: DataFrame, kind: str, parsers: Mapping[str, Callable[[Column], Column]]
    ) -> DataFrame:
        count_exprs = []
        for name, parser in parsers.items():
            non_empty_count = count_if(col(name).cast("string") != "")
            failure_count = (non_empty_count - count(parser(col(name)))).alias(
                "unparsed_cells"
            )
            count_exprs.append(
                struct(
                    lit(name).alias("column_name"),
                    non_empty_count.alias("filled_cells"),
                    failure_count,
                )
            )
        file_counts_df = raw_df.groupBy("source_file").agg(
            array(*count_exprs).alias("counts")
        )
        return file_counts_df.select(
            lit(kind).alias("kind"), "source_file", inline("counts")
        )

    calendar_df = count_failures(raw_calendar_df, "calendar", _CALENDAR_PARSERS)
    return calendar_df.unionByName(
        count_failures(raw_listings_df, "listings", _LISTING_PARSERS)
    ).filter(col("unparsed_cells") > 0)
