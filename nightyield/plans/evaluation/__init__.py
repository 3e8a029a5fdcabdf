"""Queries that validate and evaluate the hold-out predictions of model runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from nightyield.operators.history import build_model_features
from nightyield.plans import setup
from nightyield.session import checkpoint
