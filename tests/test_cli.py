"""Tests for the CLI workflow from raw snapshots to prices, where each step reads the previous step's output."""

import gzip

import pytest
from pyspark.sql.functions import col, when
from nightyield.jobs.monthly_cycle import run_monthly_cycle
from nightyield.models.demand import Boosting
from nightyield.sources.tables import Table
from tests.building import values
from tests.comparing import data_dir


def test_monthly_cycle_overwrites_target_month_and_ignores_its_bookings(
    spark, tmp_path
):
    calendar_df = spark.read.parquet(
        f"{data_dir('sf0.001')}/calendar_snapshots.parquet"
    )
    listings_df = spark.read.parquet(f"{data_dir('sf0.001')}/listing_snapshots.parquet")
    cycle_args = ("2020-06", Boosting(trees=2, max_depth=3), str(tmp_path))
    first_run = values(run_monthly_cycle(calendar_df, listings_df, *cycle_args))
    unbooked_df = calendar_df.withColumn(
        "available", when(col("date") >= "2020-06", "t").otherwise(col("available"))
    )
    assert (
        first_run
        and values(run_monthly_cycle(unbooked_df, listings_df, *cycle_args))
        == first_run
    )
