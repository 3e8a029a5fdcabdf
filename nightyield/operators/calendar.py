"""Deduplicate overlapping calendar snapshots, aggregate them by listing and night, week or month, and audit the results.

The calendar is by far the largest table, so it is shuffled only once, into a *packed* format: one row per listing
and period, with a bit or array element for each day. The aggregation state has a fixed size regardless of how often
a listing was scraped, and is partially aggregated before the shuffle. Joins and windows run on the packed rows, and
nights are unpacked last.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    getbit,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    shiftright,
    sort_array,
    substring,
    try_divide,
    unix_date,
    weekday,
    when,
    xxhash64,
)

from nightyield.functions.dates import month_start, week_start
from nightyield.functions.numbers import median_of_sorted
from nightyield.operators.cleansing import (
    require_calendar_columns,
    parse_calendar,
    parse_nights,
)
from nightyield.operators.relational import lookup
from nightyield.operators.snapshots import Schedule, get_file_dates, number_files
from nightyield.schemas import KEYS, names
from nightyield.session import checkpoint

_PRICE_COLUMNS = ("base_price", "txn_price")

# Bitmask and price array columns of a packed row.
PACKED_MONTH_COLUMNS = names(
    "seen_days known_days booked_days base_price_days txn_price_days base_prices txn_prices"
)

# 2^14 buckets per sketch give a standard error below one percent.
_HLL_PRECISION = 14


def build_snapshot_schedule(raw_df: DataFrame) -> Schedule:
    """Build the schedule of effective date ranges for the calendar files. Reads only two columns."""
    require_calendar_columns(raw_df)
    return Schedule.of(get_file_dates(raw_df, "date"))


def select_effective_rows(
    raw_df: DataFrame, schedule: Schedule | None = None
) -> DataFrame:
    """Return parsed rows within their file's effective date range. Duplicate nights within a file are retained.

    The join compares dates as strings, which avoids parsing any dates or the prices of superseded rows.
    """
    schedule = schedule or build_snapshot_schedule(raw_df)
    # The join implies this filter, but the scan needs an explicit filter to prune the other files.
    filtered_df = raw_df.filter(
        col("source_file").isin([span.source_file for span in schedule.spans])
    )
    days_df = schedule.days(raw_df.sparkSession).withColumnRenamed("date", "night")
    date_lookup_df = days_df.select(
        "source_file", col("night").cast("string").alias("date"), "night", "year_month"
    )
    matched_df = filtered_df.drop("night", "year_month").join(
        date_lookup_df, ["source_file", "date"]
    )
    return parse_nights(matched_df, col("night"), "year_month")


def trim_snapshots(raw_df: DataFrame) -> DataFrame:
    """Return one row per listing and night, from the latest snapshot that precedes the night.

    Duplicates within that snapshot are resolved by taking the maximum of each value.
    """
    schedule = build_snapshot_schedule(raw_df)
    nights_df = unpack_nights(pack_months(select_effective_rows(raw_df, schedule)))
    return nights_df.join(schedule.days(raw_df.sparkSession), "date", "left").select(
        "id", "date", "booked", *_PRICE_COLUMNS, "scraped_date", "source_file"
    )


def pack_months(nights_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Pack nights into one row per listing, month and ``extra_keys``, taking the maximum values of duplicates."""
    return _pack(
        nights_df.withColumn("day", F.day("date") - 1),
        ["id", "year_month", *extra_keys],
        length=31,
    )


def pack_months_by_file(raw_df: DataFrame) -> DataFrame:
    """Pack raw calendar rows into one row per listing, month and file, retaining snapshot overlaps."""
    # Rows with invalid dates set no bits, so it is cheapest to drop their empty groups after aggregating.
    nights_df = parse_calendar(raw_df, substring("date", 1, 7).alias("year_month"))
    return pack_months(nights_df, "source_file").filter(col("seen_days").isNotNull())


def explode_day_mask(monthly_df: DataFrame, mask_column: str) -> DataFrame:
    """Explode monthly rows into one row per set bit of ``mask_column``, adding ``day`` (the bit index) and ``date``."""
    return (
        monthly_df.withColumn("date", month_start(col("year_month")))
        .withColumn("day", explode(sequence(lit(0), lit(30))))
        .filter(getbit(mask_column, "day") == 1)
        .withColumn("date", date_add("date", "day"))
    )


def get_packed_file_dates(packed_df: DataFrame) -> DataFrame:
    """Return the ``scraped_date`` of each file in the output of ``pack_months_by_file``."""
    seen_mask = col("seen_days")
    first_day_offset = bit_count(
        bitwise_not(seen_mask).bitwiseAND(seen_mask - 1).cast("long")
    )
    first_night = date_add(month_start(col("year_month")), first_day_offset)
    return packed_df.groupBy("source_file").agg(
        F.min(first_night).alias("scraped_date")
    )


def unpack_nights(packed_df: DataFrame) -> DataFrame:
    """Explode packed months into nightly rows with ``date``, ``booked`` and prices. Other columns pass through."""
    booked = when(
        getbit("known_days", "day") == 1, getbit("booked_days", "day").cast("int")
    )
    prices = {price: col(f"{price}s")[col("day")] for price in _PRICE_COLUMNS}
    return (
        explode_day_mask(packed_df, "seen_days")
        .withColumns({"booked": booked, **prices})
        .drop("day", *PACKED_MONTH_COLUMNS)
    )


def with_monthly_aggregates(packed_df: DataFrame) -> DataFrame:
    """Add counts of observed ``nights`` and ``booked`` nights, and exact median prices, to each packed row."""
    # A descending sort puts null prices last.
    sorted_df = packed_df.withColumns(
        {price: sort_array(f"{price}s", asc=False) for price in _PRICE_COLUMNS}
    )
    return sorted_df.withColumns(
        {
            "nights": bit_count("seen_days").cast("long"),
            "booked": bit_count("booked_days").cast("long"),
            **{
                price: median_of_sorted(col(price), count=bit_count(f"{price}_days"))
                for price in _PRICE_COLUMNS
            },
        }
    )


def aggregate_monthly_calendar(nights_df: DataFrame) -> DataFrame:
    """Compute median prices and booked nights per listing and month. The input may contain duplicate nights."""
    return with_monthly_aggregates(pack_months(nights_df)).select(
        "id", "year_month", *_PRICE_COLUMNS, "booked"
    )


def aggregate_weekly_calendar(nights_df: DataFrame) -> DataFrame:
    """Compute observed nights, booked nights and median prices per listing and week.

    Weeks start on Monday. The input may contain duplicate nights.
    """
    keyed_df = nights_df.withColumns(
        {"week_start": week_start(col("date")), "day": weekday("date")}
    )
    weekly_df = _pack(keyed_df, ["id", "week_start"], length=7)
    return with_monthly_aggregates(weekly_df).select(
        "id", "week_start", "nights", "booked", *_PRICE_COLUMNS
    )


def _pack(nights_df: DataFrame, keys: list[str], length: int) -> DataFrame:
    day = col("day")
    booked = col("booked")
    prices = {name: col(name) for name in _PRICE_COLUMNS}
    bit = call_function("shiftleft", lit(1), day)
    day_filters = [day == i for i in range(length)]
    return nights_df.groupBy(*keys).agg(
        bit_or(bit).alias("seen_days"),
        bit_or(when(booked.isNotNull(), bit).otherwise(0)).alias("known_days"),
        bit_or(when(booked == 1, bit).otherwise(0)).alias("booked_days"),
        *(
            bit_or(when(price.isNotNull(), bit).otherwise(0)).alias(f"{name}_days")
            for name, price in prices.items()
        ),
        *(
            array(*(F.max(when(is_day, price)) for is_day in day_filters)).alias(
                f"{name}s"
            )
            for name, price in prices.items()
        ),
    )


def audit_files(raw_df: DataFrame) -> DataFrame:
    """Report each calendar file's effective date range and its kept, undated, overlapping and duplicate row counts."""
    spans_df = build_snapshot_schedule(raw_df).table(raw_df.sparkSession)
    night, is_effective = col("date"), col("kept")
    nights_df = parse_calendar(raw_df).join(spans_df, "source_file", "left")
    nights_df = nights_df.withColumn(
        "kept", (night < col("keep_before")).eqNullSafe(True)
    )

    # Pack 64 days into each bitmask to count distinct nights without shuffling one row per night.
    effective_bit = call_function(
        "shiftleft", is_effective.cast("long"), unix_date(night).bitwiseAND(63)
    )
    date_buckets_df = nights_df.groupBy(
        "source_file", "id", shiftright(unix_date(night), 6)
    ).agg(
        F.min(night).alias("first_night"),
        F.max("keep_before").alias("keep_before"),
        count("*").alias("row_count"),
        count_if(night.isNull()).alias("undated_rows"),
        count_if(night.isNotNull() & ~is_effective).alias("overlap_rows"),
        bit_count(bit_or(effective_bit)).alias("kept_nights"),
    )
    totals_df = date_buckets_df.groupBy("source_file").agg(
        F.min("first_night").alias("scraped_date"),
        coalesce(F.max("keep_before"), F.min("first_night")).alias("keep_before"),
        F.sum("row_count").alias("row_count"),
        count_distinct("id").alias("listings"),
        F.sum("undated_rows").alias("undated_rows"),
        F.sum("overlap_rows").alias("overlap_rows"),
        coalesce(F.sum("kept_nights"), lit(0)).alias("kept_nights"),
    )
    classified_count = col("undated_rows") + col("overlap_rows") + col("kept_nights")
    return totals_df.withColumn("duplicate_rows", col("row_count") - classified_count)


def compute_late_booking_pickup(raw_df: DataFrame) -> DataFrame:
    """Count the nights booked or released between consecutive snapshots, by lead time in weeks."""
    packed_df = checkpoint(
        pack_months_by_file(raw_df).select(
            *KEYS, "source_file", "seen_days", "known_days", "booked_days"
        )
    )
    files_df = lookup(number_files(get_packed_file_dates(packed_df)))

    # Each file is the later snapshot in one pair and the earlier in the next, so one aggregation compares all pairs.
    is_earlier = col("is_earlier")
    exploded_df = packed_df.join(files_df, "source_file").withColumn(
        "is_earlier", explode(lit([0, 1]))
    )
    pairs_df = exploded_df.groupBy(
        (col("file_number") + is_earlier).alias("file_number"), *KEYS
    ).agg(
        when(count("*") == 2, bit_and("known_days")).otherwise(0).alias("in_both"),
        F.max(when(is_earlier == 1, col("booked_days"))).alias("earlier"),
        F.max(when(is_earlier == 0, col("booked_days"))).alias("later"),
    )
    nights_df = explode_day_mask(
        pairs_df.filter(col("in_both") != 0).join(files_df, "file_number"), "in_both"
    )

    was_booked = getbit("earlier", "day")
    is_booked = getbit("later", "day")
    weekly_df = nights_df.groupBy(
        "source_file",
        (datediff("date", "scraped_date") / 7).cast("int").alias("lead_week"),
    ).agg(
        count("*").alias("nights"),
        count_if(was_booked == 0).alias("free_before"),
        count_if(was_booked < is_booked).alias("picked_up"),
        count_if(was_booked > is_booked).alias("released"),
    )
    return weekly_df.withColumn("pickup_rate", try_divide("picked_up", "free_before"))


def estimate_distinct_counts(raw_df: DataFrame) -> DataFrame:
    """Estimate distinct listings and listing-nights per month and overall (``all``) in one pass, using HyperLogLog."""
    nights_df = parse_calendar(raw_df, substring("date", 1, 7).alias("month"))
    sketches_df = nights_df.groupBy(
        when(col("date").isNotNull(), col("month")).alias("year_month")
    ).agg(
        count("*").alias("row_count"),
        hll_sketch_agg("id", _HLL_PRECISION).alias("listings"),
        hll_sketch_agg(xxhash64("id", "date"), _HLL_PRECISION).alias("listing_nights"),
    )
    valid_df = sketches_df.filter(col("year_month").isNotNull())
    periods_df = valid_df.withColumn("period", explode(array("year_month", lit("all"))))
    return periods_df.groupBy("period").agg(
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("listings")).alias("listings"),
        hll_sketch_estimate(hll_union_agg("listing_nights")).alias("listing_nights"),
    )
