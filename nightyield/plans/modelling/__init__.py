"""Queries that fit, compare and explain demand models."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nightyield.jobs import training
from nightyield.models import demand, feature_groups, selection
from nightyield.models.demand import (
    Boosting,
    NewListingModel,
    get_first_month_rows,
    predict_with_actuals,
)
from nightyield.models.early_stopping import fit_with_early_stopping
from nightyield.models.local import LocalModels
from nightyield.models.selection import split_by_month
from nightyield.operators.history import build_model_features
from nightyield.plans import setup
from nightyield.plans.setup import QUICK_BOOSTING, TEST_MONTH, VALIDATION_MONTH
from nightyield.session import checkpoint, stage_as_parquet

LOG_ERROR_BOOSTING = replace(QUICK_BOOSTING, loss="squared_log")
# Allow enough trees to reach the early stopping patience of 20 rounds without improvement.
EARLY_STOPPING_BOOSTING = replace(QUICK_BOOSTING, trees=30)
STAGED_BOOSTING = replace(QUICK_BOOSTING, trees=30)
# Listings first seen in or after this month are treated as new.
NEW_LISTINGS_FROM = "2020-01"


def fit_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the global model on the full history, save it, and score the history with the saved model."""
    listing_history = spark.read.parquet(f"{data_dir}/listing_history.parquet")
    features = checkpoint(build_model_features(listing_history))
    return predict_with_actuals(
        training.train_and_save(
            features, QUICK_BOOSTING, setup.new_output_folder(spark, "model")
        ),
        features,
    )


def resume_demand_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the global model in three checkpointed stages and return each stage's error.

    Training stops after the second stage and then resumes from the saved model.
    """
    model_path = setup.new_output_folder(spark, "model")

    def run_training(stop_after: int | None) -> DataFrame:
        listing_history = spark.read.parquet(f"{data_dir}/listing_history.parquet")
        return training.train_in_stages(
            build_model_features(listing_history),
            STAGED_BOOSTING,
            model_path,
            stages=3,
            stop_after=stop_after,
        )

    return run_training(stop_after=2).union(run_training(stop_after=None))


def train_and_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the months before the test month and return test predictions with the actual booked nights."""
    return _run_holdout(spark, data_dir, QUICK_BOOSTING)


def fit_log_error_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ``train_and_predict`` holdout with squared log error loss, which penalises underestimates more."""
    return _run_holdout(spark, data_dir, LOG_ERROR_BOOSTING)


def fit_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit with early stopping, save the best model, and return the training and validation RMSLE after each tree."""
    listing_history = spark.read.parquet(f"{data_dir}/listing_history.parquet")
    split = split_by_month(
        checkpoint(build_model_features(listing_history)), TEST_MONTH, VALIDATION_MONTH
    )
    fit_result = fit_with_early_stopping(split, EARLY_STOPPING_BOOSTING)
    fit_result.model.save(spark, setup.new_output_folder(spark, "model"))
    return fit_result.learning_curve(spark)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the global model's features by tree split count."""
    return demand.feature_importance(spark, fit_and_save_model(spark, data_dir))


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each of the latest three months with a model trained on all preceding months."""
    listing_history = spark.read.parquet(f"{data_dir}/listing_history.parquet")
    return selection.rolling_backtest(
        checkpoint(build_model_features(listing_history)), QUICK_BOOSTING
    )


def tune_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search two tree depths and two loss functions on the validation month, then test and save the best model."""
    listing_history = spark.read.parquet(f"{data_dir}/listing_history.parquet")
    split = split_by_month(
        stage_as_parquet(build_model_features(listing_history)),
        TEST_MONTH,
        VALIDATION_MONTH,
    )
    trial = selection.tune(split, QUICK_BOOSTING)
    trial.model.save(spark, setup.new_output_folder(spark, "model"))
    return trial.results


def feature_group_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate whether host details, amenities, cleaned place names or calendar activity improve the forecast.

    Saves every fitted model.
    """
    raw_calendar = spark.read.parquet(f"{data_dir}/calendar_snapshots.parquet")
    raw_listings = spark.read.parquet(f"{data_dir}/listing_snapshots.parquet")
    features = feature_groups.candidate_rows(raw_calendar, raw_listings)
    output_folder = setup.new_output_folder(spark, "feature-groups")
    return feature_groups.compare_groups(
        features, LOG_ERROR_BOOSTING, VALIDATION_MONTH, output_folder
    )


def local_demand_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the test month with one model per neighbourhood, falling back to the global model for sparse history."""
    listing_history = spark.read.parquet(f"{data_dir}/listing_history.parquet")
    split = split_by_month(
        stage_as_parquet(build_model_features(listing_history)), TEST_MONTH
    )
    models = LocalModels.fit(split.train, QUICK_BOOSTING)
    models.save(spark, setup.new_output_folder(spark, "local-models"))
    return predict_with_actuals(
        models, split.test, "neighbourhood", "model_level", "train_rows"
    )


def new_listing_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each new listing's first month (cold start) using only host-provided features."""
    listing_history = spark.read.parquet(f"{data_dir}/listing_history.parquet")
    features = checkpoint(build_model_features(listing_history))
    model = NewListingModel.fit(features.filter(col("year_month") < NEW_LISTINGS_FROM))
    return predict_with_actuals(
        model,
        get_first_month_rows(features).filter(col("year_month") >= NEW_LISTINGS_FROM),
    )


def fit_and_save_model(spark: SparkSession, data_dir: str) -> str:
    """Fit the global model on the full history, save it, and return its path."""
    model_path = setup.new_output_folder(spark, "model")
    listing_history = spark.read.parquet(f"{data_dir}/listing_history.parquet")
    demand.fit_demand_model(
        stage_as_parquet(build_model_features(listing_history)), QUICK_BOOSTING
    ).save(spark, model_path)
    return model_path


def _run_holdout(
    spark: SparkSession, data_dir: str, boosting_config: Boosting
) -> DataFrame:
    listing_history = spark.read.parquet(f"{data_dir}/listing_history.parquet")
    split = split_by_month(
        checkpoint(build_model_features(listing_history)), TEST_MONTH
    )
    trial = selection.train_and_predict(split, boosting_config)
    trial.model.save(spark, setup.new_output_folder(spark, "model"))
    return trial.results
