"""Evaluate whether additional features improve the base model's forecast, one feature group at a time."""

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from nightyield.functions.numbers import rmsle
from nightyield.functions.parsing import parse_list_items
from nightyield.models.demand import Boosting, TrainingSet, predict_with_actuals
from nightyield.operators.calendar import aggregate_monthly_calendar
from nightyield.operators.features import with_features
from nightyield.operators.market import with_activity
from nightyield.operators.panel import get_latest_monthly_listings, prepare_panel_inputs
from nightyield.operators.places import PLACE_COLUMNS, clean_place_names
from nightyield.operators.validation import require_rows
from nightyield.schemas import (
    CATEGORICAL_FEATURES,
    KEYS,
    MODEL_COLUMNS,
    NUMERIC_FEATURES,
    names,
)
from nightyield.session import map_concurrently, stage_as_parquet, run_concurrently


class FeatureGroup(NamedTuple):
    """Columns to add to the base features. Each categorical value or array element gets an indicator."""

    numeric: tuple[str, ...] = ()
    categorical: tuple[str, ...] = ()


GROUPS = {
    "base": FeatureGroup(),
    "host": FeatureGroup(
        names("host_entire_homes host_private_rooms host_shared_rooms"),
        names("host_response_time verifications"),
    ),
    "amenities": FeatureGroup(categorical=("amenities",)),
    "places": FeatureGroup(categorical=PLACE_COLUMNS),
    "activity": FeatureGroup(names("days_since_update is_active")),
}


def candidate_rows(raw_calendar: DataFrame, raw_listings: DataFrame) -> DataFrame:
    """Build the training table, including the columns of all ``GROUPS``."""
    (nights_df, listings_df), places_df = run_concurrently(
        raw_calendar.sparkSession,
        lambda: prepare_panel_inputs(raw_calendar, raw_listings),
        lambda: clean_place_names(raw_listings),
    )
    cleaned_df = listings_df.drop(*PLACE_COLUMNS).join(
        places_df, ["id", "source_file"], "left"
    )
    panel_df = with_activity(
        aggregate_monthly_calendar(nights_df).join(
            get_latest_monthly_listings(cleaned_df), list(KEYS)
        )
    )
    extra_cols = [
        name
        for group in GROUPS.values()
        for name in (*group.numeric, *group.categorical)
    ]
    array_cols = {
        "amenities": parse_list_items(col("amenities"), "{}", '"'),
        "verifications": parse_list_items(col("host_verifications"), "[]", "'"),
    }
    return (
        with_features(panel_df)
        .withColumns(array_cols)
        .select(*MODEL_COLUMNS, *extra_cols)
    )


def compare_groups(
    df: DataFrame, boosting: Boosting, validation_month: str, model_dir: str
) -> DataFrame:
    """Fit one model per group on the months before ``validation_month``, and save it under the group's name.

    Returns each group's number of added features, its validation RMSLE, and its ``gain`` over the base model.
    """
    spark = df.sparkSession
    df = stage_as_parquet(df)
    month = col("year_month")
    train_df = df.filter(month < validation_month)
    val_df = df.filter(month == validation_month)
    require_rows(val_df, "the validation month")

    def evaluate_group(name: str) -> dict:
        numeric = NUMERIC_FEATURES + GROUPS[name].numeric
        categorical = CATEGORICAL_FEATURES + GROUPS[name].categorical
        training = TrainingSet.prepare(
            train_df, numeric, categorical, hash_buckets=boosting.hash_buckets
        )
        model = training.boost(boosting)
        model.save(spark, f"{model_dir}/{name}")
        error = rmsle(col("actual"), col("pred"))
        metrics = (
            predict_with_actuals(model, val_df)
            .agg(count("*").alias("val_rows"), error.alias("val_rmsle"))
            .first()
        )
        summary = {
            "feature_group": name,
            "width": len(model.encoder.feature_names),
            "train_rows": training.row_count,
        }
        return summary | metrics.asDict()

    baseline, *candidates = map_concurrently(spark, evaluate_group, GROUPS)
    return spark.createDataFrame(pa.Table.from_pylist([baseline, *candidates])).select(
        "feature_group",
        (col("width") - baseline["width"]).cast("int").alias("added_features"),
        "train_rows",
        "val_rows",
        "val_rmsle",
        (baseline["val_rmsle"] - col("val_rmsle")).alias("gain"),
    )
