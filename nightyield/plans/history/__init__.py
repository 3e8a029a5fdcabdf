"""Queries that prepare model features from the monthly history and the requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nightyield.jobs.scoring import validate_requests
from nightyield.models.encoding import FeatureEncoder
from nightyield.models.selection import split_by_month
from nightyield.operators import history
from nightyield.plans import setup, views
from nightyield.plans.setup import FIRST_HISTORY_MONTH, TEST_MONTH, VALIDATION_MONTH
from nightyield.schemas import CATEGORICAL_FEATURES, KEYS
from nightyield.session import checkpoint
from nightyield.sources.layouts import MONTH, cluster_by_partition, filter_range
from nightyield.sources.tables import Table


def read_table_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full history partitioned by month and read back the three months before the test month."""
    table = Table(spark, setup.new_output_folder(spark, "history"), partition_by=MONTH)
    listing_history = spark.read.parquet(f"{data_dir}/listing_history.parquet")
    table.replace(cluster_by_partition(listing_history))
    return filter_range(table.read(), FIRST_HISTORY_MONTH, VALIDATION_MONTH)


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build model features for every listing and month in the history."""
    listing_history = spark.read.parquet(f"{data_dir}/listing_history.parquet")
    return history.build_model_features(listing_history).select(
        *views.MODEL_VIEW_COLUMNS
    )


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build model features for each requested listing and month, with lag features from the history."""
    requests = spark.read.parquet(f"{data_dir}/price_requests.parquet")
    listing_history = spark.read.parquet(f"{data_dir}/listing_history.parquet")
    return history.build_request_features(
        validate_requests(requests), listing_history
    ).select(*views.MODEL_VIEW_COLUMNS)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each model feature between the training history and the requests."""
    requests = spark.read.parquet(f"{data_dir}/price_requests.parquet")
    listing_history = spark.read.parquet(f"{data_dir}/listing_history.parquet")
    return history.compute_feature_drift(
        history.build_model_features(listing_history),
        history.build_request_features(requests, listing_history),
    )


def fill_missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert missing months into each listing's time series so that lags align with calendar months."""
    listing_history = spark.read.parquet(f"{data_dir}/listing_history.parquet")
    return history.fill_missing_months(history.get_price_series(listing_history))


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign feature rows to the training or test split by month."""
    listing_history = spark.read.parquet(f"{data_dir}/listing_history.parquet")
    split = split_by_month(history.build_model_features(listing_history), TEST_MONTH)
    return split.rows.select(
        *KEYS, "split", col("booked").cast("double").alias("actual")
    )


def split_train_val_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign feature rows to the training, validation or test split by month."""
    listing_history = spark.read.parquet(f"{data_dir}/listing_history.parquet")
    split = split_by_month(
        history.build_model_features(listing_history), TEST_MONTH, VALIDATION_MONTH
    )
    return split.rows.select(
        *KEYS, "split", col("booked").cast("double").alias("actual")
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a one-hot encoder on the training split, save and reload it, and return each row's indicator names."""
    listing_history = spark.read.parquet(f"{data_dir}/listing_history.parquet")
    categorical_features = checkpoint(
        history.build_model_features(listing_history).select(
            *KEYS, *CATEGORICAL_FEATURES
        )
    )
    split = split_by_month(categorical_features, TEST_MONTH, VALIDATION_MONTH)
    encoder_path = setup.new_output_folder(spark, "encoder")
    FeatureEncoder.fit(split.train).save(spark, encoder_path)
    return (
        FeatureEncoder.load(spark, encoder_path)
        .with_slots(split.rows)
        .drop(*CATEGORICAL_FEATURES)
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write feature vectors with their keys and labels, and summarise each vector position per split."""
    listing_history = spark.read.parquet(f"{data_dir}/listing_history.parquet")
    split = split_by_month(
        checkpoint(history.build_model_features(listing_history)),
        TEST_MONTH,
        VALIDATION_MONTH,
    )
    encoder = FeatureEncoder.fit(split.train)
    vectors = encoder.encode(split.rows).select(*KEYS, "split", "booked", "features")
    return encoder.describe(setup.store(vectors, "feature-matrix"), by="split")
