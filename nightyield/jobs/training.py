"""Train demand models and save them for scoring."""

from collections.abc import Sequence
from dataclasses import replace
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, xxhash64

from nightyield.functions.numbers import rmse
from nightyield.jobs.ledger import Ledger
from nightyield.models.demand import (
    Boosting,
    DemandModel,
    TrainingSet,
    fit_demand_model,
    predict_with_actuals,
)
from nightyield.models.early_stopping import fit_with_early_stopping
from nightyield.models.ensembles import concat_ensembles
from nightyield.models.selection import Split, split_by_month
from nightyield.operators.evaluation import evaluate
from nightyield.schemas import LABEL, MODEL_COLUMNS
from nightyield.session import checkpoint, map_concurrently, stage_as_parquet
from nightyield.sources.commits import CommitLog
from nightyield.sources.tables import Table

_STAGE_REPORT_SCHEMA = (
    "stage int, trees int, resumed boolean, train_rows bigint, train_rmse double"
)


def train_and_save(df: DataFrame, config: Boosting, model_path: str) -> DemandModel:
    """Fit a model on all rows and save it. Return the reloaded model, which is what downstream jobs will load."""
    fit_demand_model(df, config).save(df.sparkSession, model_path)
    return DemandModel.load(df.sparkSession, model_path)


def train_in_stages(
    df: DataFrame,
    config: Boosting,
    model_path: str,
    stages: int,
    stop_after: int | None = None,
) -> DataFrame:
    """Start or resume training in equal, checkpointed ``stages``, optionally stopping after stage ``stop_after``.

    Each stage appends trees without changing earlier ones. Checkpoints are stored under ``model_path``, keyed by the
    training data and settings, so only an identical run is resumed. The final model matches ``train_and_save`` whether
    or not training was interrupted. Only the final model becomes the current version at ``model_path``.

    Returns one row per stage fitted by this call: the cumulative ``trees``, whether training ``resumed`` from a
    checkpoint, the ``train_rows``, and the ``train_rmse`` of the reloaded model.
    """
    if not 1 <= stages <= config.trees or config.trees % stages:
        raise ValueError(
            f"{config.trees} trees can't be fitted in {stages} equal stages"
        )
    df = stage_as_parquet(df)
    spark = df.sparkSession
    regressor = config.regressor(config.trees // stages)
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*MODEL_COLUMNS, *map(isnull, MODEL_COLUMNS)).cast("decimal(20)")
    row_count, checksum = df.agg(count("*"), F.sum(row_hash)).first()
    checkpoint_path = f"{model_path}/stages/{sha256(f'{config} {stages} {checksum}'.encode()).hexdigest()[:16]}"

    completed_stages = CommitLog(spark, checkpoint_path).version()
    model = DemandModel.load(spark, checkpoint_path) if completed_stages else None
    training_set = (
        TrainingSet.encoded(df, row_count, model.encoder)
        if model
        else TrainingSet.for_trees(df, config)
    )
    (learner, unscored), report_rows = training_set.start(config), []
    scored = (
        checkpoint(learner.add_to_score(unscored, model.regressor))
        if model
        else unscored
    )
    for stage in range(
        completed_stages + 1,
        (stages if stop_after is None else min(stop_after, stages)) + 1,
    ):
        new_trees = (
            learner.further_trees(scored, regressor)
            if model
            else learner.first_trees(scored, regressor)
        )
        config.model(
            training_set.encoder,
            concat_ensembles(model.regressor, new_trees) if model else new_trees,
        ).save(spark, checkpoint_path)
        model = DemandModel.load(spark, checkpoint_path)
        scored = checkpoint(learner.add_to_score(unscored, model.regressor))
        (train_rmse,) = (
            learner.scores(scored)
            .agg(rmse(col(LABEL), model.nights(col("score"))))
            .first()
        )
        report_rows.append(
            (
                stage,
                model.regressor.getNumTrees,
                completed_stages > 0,
                row_count,
                train_rmse,
            )
        )
    if completed_stages + len(report_rows) == stages:
        model.save(spark, model_path)
    return spark.createDataFrame(report_rows, _STAGE_REPORT_SCHEMA)


def train_base_model(
    training_table: DataFrame,
    config: Boosting,
    model_path: str,
    validation_month: str,
    test_month: str,
) -> DataFrame:
    """Choose the number of trees by early stopping on a validation month, then refit on the full training table.

    The table may come from the feature store or from its published copy. The learning curve is written to
    ``<model_path>/learning_curve``. Returns the saved model's prediction for every row, with the ``best_round``.
    """
    df = stage_as_parquet(training_table)
    spark = df.sparkSession
    early_stopping = fit_with_early_stopping(
        split_by_month(df, test_month, validation_month), config
    )
    Table(spark, f"{model_path}/learning_curve").replace(
        early_stopping.learning_curve(spark).coalesce(1)
    )
    model = train_and_save(
        df, replace(config, trees=early_stopping.best_round), model_path
    )
    return predict_with_actuals(model, df).withColumn(
        "best_round", lit(early_stopping.best_round)
    )


def run_experiment(
    split: Split, configs: Sequence[Boosting], ledger: Ledger, model_dir: str
) -> int:
    """Fit one model per config, log their test metrics in order under a new experiment, and return its id.

    Each model is saved as ``experiment-<id>/submission-<id>`` in ``model_dir``. Nothing is logged unless every
    model is evaluated successfully.
    """
    spark = split.rows.sparkSession
    config_by_buckets = {config.hash_buckets: config for config in configs}
    training_sets = {
        buckets: TrainingSet.for_trees(split.train, config)
        for buckets, config in config_by_buckets.items()
    }
    experiment_id = ledger.next_experiment_id()

    def train_and_evaluate(submission_id: int) -> DataFrame:
        config = configs[submission_id - 1]
        model = training_sets[config.hash_buckets].boost(config)
        model.save(
            spark, f"{model_dir}/experiment-{experiment_id}/submission-{submission_id}"
        )
        return evaluate(predict_with_actuals(model, split.test))

    for config, metrics in zip(
        configs, map_concurrently(spark, train_and_evaluate, range(1, len(configs) + 1))
    ):
        ledger.submit(metrics, experiment_id, comment=str(config))
    return experiment_id
