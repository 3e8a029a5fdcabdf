"""Queries that build, persist and export the feature tables."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from nightyield.jobs import monthly_cycle
from nightyield.operators import holidays
from nightyield.operators.features import (
    build_feature_table,
    build_nightly_price_features,
)
from nightyield.operators.panel import build_panel, build_packed_panel
from nightyield.plans import setup, views
from nightyield.session import stage_as_parquet
from nightyield.sources.database import Database


def listing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listing attributes per listing-month, with a bucketed property type and a luxury flag."""
    raw_calendar = spark.read.parquet(f"{data_dir}/calendar_snapshots.parquet")
    raw_listings = spark.read.parquet(f"{data_dir}/listing_snapshots.parquet")
    return build_feature_table(
        build_panel(raw_calendar, raw_listings), "fs_list_monthly"
    )


def price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing-month's price per guest, fees, three price lags and rolling median."""
    raw_calendar = spark.read.parquet(f"{data_dir}/calendar_snapshots.parquet")
    raw_listings = spark.read.parquet(f"{data_dir}/listing_snapshots.parquet")
    return build_feature_table(
        build_panel(raw_calendar, raw_listings), "fs_price_monthly"
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing-month's length-of-stay limits and availability."""
    raw_calendar = spark.read.parquet(f"{data_dir}/calendar_snapshots.parquet")
    raw_listings = spark.read.parquet(f"{data_dir}/listing_snapshots.parquet")
    return build_feature_table(
        build_panel(raw_calendar, raw_listings), "fs_cal_monthly"
    )


def booked_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing-month's nights booked, with lags and a rolling median over prior months only."""
    raw_calendar = spark.read.parquet(f"{data_dir}/calendar_snapshots.parquet")
    raw_listings = spark.read.parquet(f"{data_dir}/listing_snapshots.parquet")
    return build_feature_table(
        build_panel(raw_calendar, raw_listings), "fs_booked_monthly"
    )


def review_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing-month's review scores and the whole months since its first and last review."""
    raw_calendar = spark.read.parquet(f"{data_dir}/calendar_snapshots.parquet")
    raw_listings = spark.read.parquet(f"{data_dir}/listing_snapshots.parquet")
    return build_feature_table(
        build_panel(raw_calendar, raw_listings), "fs_review_monthly"
    )


def location_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing-month's address and coordinates."""
    raw_calendar = spark.read.parquet(f"{data_dir}/calendar_snapshots.parquet")
    raw_listings = spark.read.parquet(f"{data_dir}/listing_snapshots.parquet")
    return build_feature_table(
        build_panel(raw_calendar, raw_listings), "fs_location_monthly"
    )


def host_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing-month's host attributes, including tenure in whole months."""
    raw_calendar = spark.read.parquet(f"{data_dir}/calendar_snapshots.parquet")
    raw_listings = spark.read.parquet(f"{data_dir}/listing_snapshots.parquet")
    return build_feature_table(
        build_panel(raw_calendar, raw_listings), "fs_host_monthly"
    )


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing-month's time-of-year features."""
    raw_calendar = spark.read.parquet(f"{data_dir}/calendar_snapshots.parquet")
    raw_listings = spark.read.parquet(f"{data_dir}/listing_snapshots.parquet")
    return build_feature_table(
        build_panel(raw_calendar, raw_listings), "fs_time_monthly"
    )


def daily_price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prices and fees per listing and night, for nightly pricing."""
    raw_calendar = spark.read.parquet(f"{data_dir}/calendar_snapshots.parquet")
    raw_listings = spark.read.parquet(f"{data_dir}/listing_snapshots.parquet")
    return build_nightly_price_features(build_packed_panel(raw_calendar, raw_listings))


def holiday_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the public holidays per listing-month, and how many of them appear in the listing's calendar."""
    raw_calendar = spark.read.parquet(f"{data_dir}/calendar_snapshots.parquet")
    raw_listings = spark.read.parquet(f"{data_dir}/listing_snapshots.parquet")
    holiday_rows = [
        {"country": country, "day": day}
        for country, days in setup.HOLIDAYS.items()
        for day in days.split()
    ]
    holiday_calendar = spark.createDataFrame(pa.Table.from_pylist(holiday_rows))
    return holidays.build_holiday_features(
        build_packed_panel(raw_calendar, raw_listings), holiday_calendar
    )


def export_scoring_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the monthly cycle's history and request files as CSV, and read both back with their ``file_role``."""
    raw_calendar = spark.read.parquet(f"{data_dir}/calendar_snapshots.parquet")
    raw_listings = spark.read.parquet(f"{data_dir}/listing_snapshots.parquet")
    output_dir = setup.new_output_folder(spark, "scoring-files")
    monthly_cycle.export_scoring_files(
        raw_calendar,
        raw_listings,
        output_dir,
        setup.FIRST_HISTORY_MONTH,
        setup.TEST_MONTH,
    )
    history = monthly_cycle.read_scoring_file(spark, output_dir, "history").withColumn(
        "file_role", lit("history")
    )
    request = monthly_cycle.read_scoring_file(spark, output_dir, "request").withColumn(
        "file_role", lit("request")
    )
    return history.unionByName(request)
