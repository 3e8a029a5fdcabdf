"""Queries over the experiment tracking table. Those that modify it use a persisted copy of ``model_tracker``."""

from pyspark.sql import DataFrame, SparkSession
from nightyield.plans import setup
from nightyield.sources.database import Database
