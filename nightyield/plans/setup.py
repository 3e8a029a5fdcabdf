"""Shared configuration for the predefined queries and helpers for writing their side outputs."""

import logging

from pyspark.sql import DataFrame, SparkSession

from nightyield.models.demand import Boosting
from nightyield.session import new_work_folder

log = logging.getLogger(__name__)

# The pricing cycle: three months of history, the last used for validation, followed by the month to test and price.
FIRST_HISTORY_MONTH = "2020-03"
VALIDATION_MONTH = "2020-05"
TEST_MONTH = "2020-06"

# Use few trees and a high learning rate to train in seconds. ``Boosting()`` has the production defaults.
QUICK_BOOSTING = Boosting(trees=10, learning_rate=0.6, max_depth=4)

# The market's public holidays for the years covered by the scraped data.
HOLIDAYS = {"Meridovia": """
        2019-01-01 2019-04-19 2019-04-22 2019-05-01 2019-06-10 2019-12-25 2019-12-26
        2020-01-01 2020-04-10 2020-04-13 2020-05-01 2020-06-01 2020-12-25 2020-12-26
    """}


def new_output_folder(spark: SparkSession, name: str) -> str:
    """Log and return a unique folder path for a query's output."""
    folder = new_work_folder(spark, name)
    log.info("Storing %s in %s", name, folder)
    return folder


def store(df: DataFrame, name: str) -> DataFrame:
    """Write a side output to a new folder as Parquet and read it back."""
    folder = new_output_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def report_rejected_inputs(rejected_inputs: DataFrame, name: str) -> None:
    """Write a query's rejected inputs to Parquet and log a warning if there are any."""
    folder = new_work_folder(rejected_inputs.sparkSession, name)
    rejected_inputs.write.parquet(folder)
    if (
        rejected_count := rejected_inputs.sparkSession.read.schema(
            rejected_inputs.schema
        )
        .parquet(folder)
        .count()
    ):
        log.warning(
            "%d %s, listed in %s", rejected_count, name.replace("-", " "), folder
        )
