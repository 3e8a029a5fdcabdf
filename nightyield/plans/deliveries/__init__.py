"""Queries over the delivered CSV files in ``snapshot_files``."""

from pyspark.sql import DataFrame, SparkSession

from nightyield.plans import setup, views
from nightyield.session import run_concurrently
