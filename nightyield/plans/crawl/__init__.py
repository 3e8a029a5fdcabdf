"""Queries that build the panel from the raw calendar and listing snapshots, and audit the intermediate steps."""

from pyspark.sql import DataFrame, SparkSession

from nightyield.operators import calendar, cleansing, panel, validation
from nightyield.plans import setup, views
from nightyield.schemas import KEYS


def cleanse_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every raw listing row into typed columns and add the date and month of its source file."""
    raw_listings = spark.read.parquet(f"{data_dir}/listing_snapshots.parquet")
    return cleansing.cleanse_listings(raw_listings).select(
        *views.CLEANSED_LISTING_COLUMNS
    )


def cleanse_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every raw calendar row into typed columns and add the date of its source file."""
    raw_calendar = spark.read.parquet(f"{data_dir}/calendar_snapshots.parquet")
    return cleansing.cleanse_calendar(raw_calendar)


def unparsed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-empty values that failed to parse, per file and column."""
    raw_calendar = spark.read.parquet(f"{data_dir}/calendar_snapshots.parquet")
    raw_listings = spark.read.parquet(f"{data_dir}/listing_snapshots.parquet")
    return cleansing.count_parse_failures(raw_calendar, raw_listings)


def trim_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one row per listing and night, using the latest snapshot as of that night."""
    raw_calendar = spark.read.parquet(f"{data_dir}/calendar_snapshots.parquet")
    return calendar.trim_snapshots(raw_calendar)


def monthly_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate nights booked and median prices per listing and month."""
    raw_calendar = spark.read.parquet(f"{data_dir}/calendar_snapshots.parquet")
    return calendar.aggregate_monthly_calendar(
        calendar.select_effective_rows(raw_calendar)
    )


def weekly_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate nights booked and median prices per listing and week, for hosts who set weekly prices."""
    raw_calendar = spark.read.parquet(f"{data_dir}/calendar_snapshots.parquet")
    return calendar.aggregate_weekly_calendar(
        calendar.select_effective_rows(raw_calendar)
    )


def join_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each listing-month's bookings and prices to that month's listing snapshot."""
    raw_calendar = spark.read.parquet(f"{data_dir}/calendar_snapshots.parquet")
    raw_listings = spark.read.parquet(f"{data_dir}/listing_snapshots.parquet")
    return panel.build_panel(raw_calendar, raw_listings).select(*views.PANEL_COLUMNS)


def impute_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing sizes, prices, fees and rates, write the panel, and return those columns with their sources."""
    raw_calendar = spark.read.parquet(f"{data_dir}/calendar_snapshots.parquet")
    raw_listings = spark.read.parquet(f"{data_dir}/listing_snapshots.parquet")
    imputed = panel.impute(panel.build_panel(raw_calendar, raw_listings))
    return setup.store(imputed, "filled-panel").select(
        *KEYS, *panel.IMPUTED_COLUMNS, *panel.FILL_COUNT_COLUMNS
    )


def profile_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data type and non-null count of each panel column, to reveal missing values and parse failures."""
    raw_calendar = spark.read.parquet(f"{data_dir}/calendar_snapshots.parquet")
    raw_listings = spark.read.parquet(f"{data_dir}/listing_snapshots.parquet")
    return validation.profile_columns(panel.build_panel(raw_calendar, raw_listings))


def panel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings per month that match in the panel join, are unmatched on either side, or have several snapshots."""
    raw_calendar = spark.read.parquet(f"{data_dir}/calendar_snapshots.parquet")
    raw_listings = spark.read.parquet(f"{data_dir}/listing_snapshots.parquet")
    return panel.compute_panel_coverage(
        *panel.prepare_panel_inputs(raw_calendar, raw_listings)
    )


def snapshot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each calendar file's effective dates and its undated, superseded and duplicate rows."""
    raw_calendar = spark.read.parquet(f"{data_dir}/calendar_snapshots.parquet")
    return calendar.audit_files(raw_calendar)


def late_booking_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the available nights that are booked by the next snapshot, which the monthly label partly misses."""
    raw_calendar = spark.read.parquet(f"{data_dir}/calendar_snapshots.parquet")
    return calendar.compute_late_booking_pickup(raw_calendar)


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct listing and listing-night counts in the raw calendars, per month and overall."""
    raw_calendar = spark.read.parquet(f"{data_dir}/calendar_snapshots.parquet")
    return calendar.estimate_distinct_counts(raw_calendar)
