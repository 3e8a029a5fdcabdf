"""Per-neighbourhood demand models, with a global fallback for neighbourhoods with too little training data."""

import math
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    concat,
    cos,
    lit,
    pmod,
    sin,
    when,
    xxhash64,
    zip_with,
)

from nightyield.functions.numbers import signed_log
from nightyield.models.demand import Boosting, DemandModel, TrainingSet
from nightyield.models.encoding import FeatureEncoder
from nightyield.models.least_squares import fit_groups
from nightyield.operators.relational import lookup, salted_join
from nightyield.schemas import BOOKED_TRENDS, LABEL, NUMERIC_FEATURES
from nightyield.session import stage_as_parquet, run_concurrently
from nightyield.sources.commits import CommitLog

_ROWS_PER_SHARD = 100_000


def _with_indicators(rows: DataFrame, encoder: FeatureEncoder) -> DataFrame:
    """Add the ``_indicators`` array, excluding neighbourhood because it is constant within a local model."""
    categories = {
        name: values
        for name, values in encoder.categories.items()
        if name != "neighbourhood"
    }
    encoded_df = replace(encoder, categories=categories).with_indicators(rows)
    return encoded_df.withColumn("_indicators", vector_to_array("_indicators"))


def _feature_columns() -> list[Column]:
    """Return a local model's feature expressions, intercept first, excluding the category indicators."""
    # A linear model needs long-tailed features on a log scale, and a flag for each missing value.
    numeric_cols = {name: col(name).cast("double") for name in NUMERIC_FEATURES}
    scaled_cols = (
        column if name in BOOKED_TRENDS else signed_log(column)
        for name, column in numeric_cols.items()
    )
    month_angle = col("month") * math.pi / 6
    return [
        lit(1.0),
        *(coalesce(column, lit(0.0)) for column in scaled_cols),
        *(column.isNull().cast("double") for column in numeric_cols.values()),
        sin(month_angle),
        cos(month_angle),
    ]


def _fit_ridge_models(
    rows: DataFrame, encoder: FeatureEncoder, min_rows: int, penalty: float
) -> DataFrame:
    def compute_gram_matrix(group_pdf: pd.DataFrame) -> np.ndarray:
        matrix = np.column_stack(
            [
                group_pdf.filter(like="_term_"),
                np.stack(group_pdf["_indicators"]),
                group_pdf[LABEL],
            ]
        )
        return matrix.T @ matrix

    def solve_ridge(gram_matrix: np.ndarray) -> np.ndarray:
        count = gram_matrix[0, 0]
        means = gram_matrix[0, 1:] / count
        centred = gram_matrix[1:, 1:] - count * np.outer(means, means)
        variances = np.diag(centred)[:-1] / count
        penalties = penalty * np.where(variances > 1e-9, variances, 1)
        slopes = np.linalg.solve(
            centred[:-1, :-1] + np.diag(penalties), centred[:-1, -1]
        )
        return np.concatenate([[means[-1] - means[:-1] @ slopes], slopes])

    counts_df = rows.groupBy("neighbourhood").agg(F.count("*").alias("train_rows"))
    eligible_df = lookup(
        counts_df.where(
            col("neighbourhood").isNotNull() & (col("train_rows") >= min_rows)
        )
    )
    # Co-locate each neighbourhood's rows so they share one matrix, but shard large neighbourhoods to avoid skew.
    shard = pmod(
        xxhash64("id", "year_month"), ceil(col("train_rows") / _ROWS_PER_SHARD)
    )
    sharded_df = (
        rows.join(eligible_df, "neighbourhood")
        .withColumn("_shard", shard)
        .repartition("neighbourhood", "_shard")
    )
    encoded_df = _with_indicators(
        sharded_df.sortWithinPartitions("neighbourhood"), encoder
    )
    # Separate columns transfer to NumPy in bulk. An array column would be packed and unpacked for every row.
    feature_cols = (
        feature.alias(f"_term_{idx}") for idx, feature in enumerate(_feature_columns())
    )
    train_df = encoded_df.select("neighbourhood", *feature_cols, "_indicators", LABEL)
    models_df = fit_groups(train_df, "neighbourhood", compute_gram_matrix, solve_ridge)
    return models_df.join(eligible_df, "neighbourhood").withColumnRenamed(
        "solution", "coefficients"
    )


@dataclass(frozen=True)
class LocalModels:
    """A table of ridge regressions keyed by ``neighbourhood``, with a boosted-tree fallback for all other rows."""

    local: DataFrame
    fallback: DemandModel
    fallback_rows: int

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        boosting: Boosting,
        min_rows: int = 500,
        penalty: float = 20.0,
    ) -> "LocalModels":
        """Fit the fallback and, in one job, a separate model for each neighbourhood with at least ``min_rows`` rows."""
        training = TrainingSet.for_trees(rows, boosting)
        local_df, fallback = run_concurrently(
            rows.sparkSession,
            lambda: stage_as_parquet(
                _fit_ridge_models(rows, training.encoder, min_rows, penalty)
            ),
            lambda: training.boost(boosting),
        )
        return cls(local_df, fallback, training.row_count)

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``pred``, along with the ``model_level`` and ``train_rows`` of the model that produced it."""
        joined_df = salted_join(rows, self.local, ["neighbourhood"], "left")
        scored_df = _with_indicators(
            self.fallback.predict(joined_df), self.fallback.encoder
        )
        features = concat(array(*_feature_columns()), "_indicators")
        weighted_features = zip_with(
            features, "coefficients", lambda feature, weight: feature * weight
        )
        local_pred = aggregate(weighted_features, lit(0.0), lambda acc, x: acc + x)
        is_global = col("coefficients").isNull()
        output_cols = {
            "pred": when(is_global, col("pred")).otherwise(
                self.fallback.floored(local_pred)
            ),
            "model_level": when(is_global, "global").otherwise("local"),
            "train_rows": coalesce("train_rows", lit(self.fallback_rows)),
        }
        return scored_df.withColumns(output_cols).drop("_indicators", "coefficients")

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish these models as the current version at ``path``."""

        def write_models(model_dir: str) -> None:
            self.local.write.parquet(f"{model_dir}/local")
            self.fallback.save(spark, f"{model_dir}/global")

        CommitLog(spark, path).publish(write_models, fallback_rows=self.fallback_rows)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LocalModels":
        """Load the current version of the models from ``path``."""
        model_dir, metadata = CommitLog(spark, path).published()
        fallback = DemandModel.load(spark, f"{model_dir}/global")
        return cls(
            spark.read.parquet(f"{model_dir}/local"),
            fallback,
            metadata["fallback_rows"],
        )
