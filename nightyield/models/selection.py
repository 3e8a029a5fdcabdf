"""Model selection using time-based holdout splits. Independent fits run concurrently."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from nightyield.functions.numbers import rmsle
from nightyield.models.demand import (
    LOSSES,
    Boosting,
    DemandModel,
    TrainingSet,
    fit_demand_model,
    predict_with_actuals,
)
from nightyield.operators.validation import require_rows
from nightyield.schemas import PREDICTION_SCHEMA, to_ddl
from nightyield.session import map_concurrently


@dataclass(frozen=True)
class Split:
    """A dataset whose ``split`` column assigns each row to ``train``, ``val`` or ``test``."""

    rows: DataFrame

    @property
    def train(self) -> DataFrame:
        """The rows before the first holdout month."""
        return self.rows.filter(col("split") == "train")

    @property
    def validation(self) -> DataFrame:
        """The rows in the validation month; empty if there is none."""
        return self.rows.filter(col("split") == "val")

    @property
    def test(self) -> DataFrame:
        """The rows in the test month."""
        return self.rows.filter(col("split") == "test")


def split_by_month(
    df: DataFrame, test_month: str, validation_month: str | None = None
) -> Split:
    """Hold out one test month and optionally one validation month. Months between or after them are dropped."""
    if validation_month is not None and validation_month >= test_month:
        raise ValueError(
            f"The validation month {validation_month} must precede the test month {test_month}"
        )
    month = col("year_month")
    last_month = df.agg(F.max(month)).first()[0]
    if last_month is None or last_month < test_month:
        raise ValueError(f"The data ends before the test month {test_month}")

    split = when(month < (validation_month or test_month), "train").when(
        month == test_month, "test"
    )
    if validation_month is not None:
        split = split.when(month == validation_month, "val")
    return Split(df.withColumn("split", split).filter(col("split").isNotNull()))


@dataclass(frozen=True)
class Trial:
    """A fitted model and its evaluation results."""

    model: DemandModel
    results: DataFrame


def train_and_predict(split: Split, regressor: Boosting | Estimator) -> Trial:
    """Fit boosted trees, or any MLlib regressor, on the training months and predict the test month."""
    if isinstance(regressor, Boosting):
        model = fit_demand_model(split.train, regressor)
    else:
        model = TrainingSet.prepare(split.train, impute=True).fit(regressor)
    return Trial(model, predict_with_actuals(model, split.test))


def rolling_backtest(
    df: DataFrame, boosting: Boosting, num_months: int = 3
) -> DataFrame:
    """Predict each of the latest ``num_months`` months with a model retrained on all earlier data."""
    month = col("year_month")
    latest_months = (
        df.select(month).distinct().orderBy(month.desc()).take(num_months + 1)
    )

    def backtest(test_month: str) -> DataFrame:
        training = TrainingSet.for_trees(df.filter(month < test_month), boosting)
        predictions_df = predict_with_actuals(
            training.boost(boosting), df.filter(month == test_month)
        )
        return predictions_df.withColumn(
            "train_rows", lit(training.row_count).cast("long")
        )

    # Skip the earliest month fetched: it is either the extra one or the first in the data, with nothing to train on.
    results = map_concurrently(
        df.sparkSession, backtest, [row.year_month for row in latest_months[:-1]]
    )
    if not results:
        return df.sparkSession.createDataFrame(
            [], to_ddl({**PREDICTION_SCHEMA, "train_rows": "bigint"})
        )
    return reduce(DataFrame.unionByName, results)


def tune(
    split: Split,
    base: Boosting,
    depths: Sequence[int] = (3, 6),
    losses: Sequence[str] = LOSSES,
) -> Trial:
    """Grid search over depths and losses by validation RMSLE, and evaluate only the best model on the test month.

    Ties go to the smaller depth, then to the loss listed first.
    """
    require_rows(split.validation, "the validation month")
    spark = split.rows.sparkSession
    training = TrainingSet.for_trees(split.train, base)
    configs = [
        replace(base, max_depth=depth, loss=loss)
        for depth in sorted(depths)
        for loss in losses
    ]

    def compute_rmsle(df: DataFrame, model: DemandModel) -> float | None:
        return (
            predict_with_actuals(model, df)
            .agg(rmsle(col("actual"), col("pred")))
            .first()[0]
        )

    def fit_and_validate(boosting: Boosting) -> tuple[DemandModel, float]:
        model = training.boost(boosting)
        return model, compute_rmsle(split.validation, model)

    models, val_errors = zip(*map_concurrently(spark, fit_and_validate, configs))
    best_idx = val_errors.index(min(val_errors))
    test_error = compute_rmsle(split.test, models[best_idx])
    is_best = [idx == best_idx for idx in range(len(configs))]
    results = {
        "max_depth": pa.array([config.max_depth for config in configs], pa.int32()),
        "loss": [config.loss for config in configs],
        "val_rmsle": val_errors,
        "is_best": is_best,
        "test_rmsle": pa.array(
            [test_error if selected else None for selected in is_best], pa.float64()
        ),
    }
    return Trial(models[best_idx], spark.createDataFrame(pa.table(results)))
