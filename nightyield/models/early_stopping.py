"""Early stopping: find the number of trees after which the validation error stops improving."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from nightyield.functions.numbers import rmsle
from nightyield.models.demand import Boosting, DemandModel, Learner, TrainingSet
from nightyield.models.ensembles import concat_ensembles
from nightyield.models.selection import Split
from nightyield.operators.validation import require_rows
from nightyield.schemas import LABEL
from nightyield.session import checkpoint

# Stop boosting after this many rounds without improvement.
PATIENCE = 20

# Number of trees evaluated per pass over the data.
_TREES_PER_PASS = 32


@dataclass(frozen=True)
class EarlyStoppingResult:
    """The RMSLE after each boosting round, and the model from the best round."""

    train_rmsle: Sequence[float]
    validation_rmsle: Sequence[float]
    best_round: int
    round_limit: int
    model: DemandModel

    def learning_curve(self, spark: SparkSession) -> DataFrame:
        """Return the training and validation RMSLE per boosting round, numbered from 1."""
        rounds = pa.array(range(1, len(self.train_rmsle) + 1), pa.int32())
        errors = pa.table(
            {
                "round": rounds,
                "train_rmsle": self.train_rmsle,
                "val_rmsle": self.validation_rmsle,
            }
        )
        return spark.createDataFrame(errors).select(
            "*",
            (col("round") == self.best_round).alias("is_best"),
            lit(self.round_limit).alias("round_limit"),
        )


def best_round(errors: Sequence[float]) -> int:
    """Return the earliest boosting round (1-based) with the lowest error."""
    return errors.index(min(errors)) + 1


def fit_with_early_stopping(
    split: Split, config: Boosting, patience: int = PATIENCE
) -> EarlyStoppingResult:
    """Boost on the training rows until the validation RMSLE fails to improve for ``patience`` consecutive rounds.

    MLlib can't monitor this metric, so trees are fitted in blocks and evaluated after each. Row scores carry over
    between blocks, so earlier trees are never refitted or re-evaluated, and the trees match those of an uninterrupted
    fit. The first block has ``2 * patience`` trees; later blocks end at the round where early stopping would trigger,
    so they fit no unnecessary trees.
    """
    if min(config.trees, patience) < 1:
        raise ValueError(
            "Early stopping needs at least one tree, and a patience of at least one"
        )
    require_rows(split.validation, "the validation month")
    training_set = TrainingSet.for_trees(split.train, config)
    learner, train_df = training_set.start(config)
    val_df = learner.unscored(
        learner.encode(split.validation.dropna(subset=[LABEL])), config.log_label
    )
    train_df, val_df = train_df.withColumn("split", lit("train")), val_df.withColumn(
        "split", lit("val")
    )

    blocks, train_errors, val_errors = [], [], []
    while True:
        if blocks:
            train_df, val_df = (
                checkpoint(learner.add_to_score(df, blocks[-1]))
                for df in (train_df, val_df)
            )
            last_round = min(best_round(val_errors) + patience, config.trees)
            blocks.append(
                learner.further_trees(
                    train_df, config.regressor(last_round - len(val_errors))
                )
            )
        else:
            blocks.append(
                learner.first_trees(
                    train_df, config.regressor(min(2 * patience, config.trees))
                )
            )
        block = config.model(training_set.encoder, blocks[-1])
        for train_error, val_error in _errors_by_round(
            learner, block, train_df.unionByName(val_df)
        ):
            train_errors.append(train_error)
            val_errors.append(val_error)
            best = best_round(val_errors)
            if len(val_errors) in (best + patience, config.trees):
                model = config.model(
                    training_set.encoder, concat_ensembles(*blocks, count=best)
                )
                return EarlyStoppingResult(
                    train_errors, val_errors, best, config.trees, model
                )


def _errors_by_round(
    learner: Learner, block: DemandModel, scored_df: DataFrame
) -> Iterator[tuple[float, float]]:
    """Yield the training and validation RMSLE after each tree in ``block``, with one aggregation per batch of trees."""
    error = rmsle(col(LABEL), block.nights(col("score"))).alias("error")
    for start in range(0, block.regressor.getNumTrees, _TREES_PER_PASS):
        base_df = (
            learner.add_to_score(
                scored_df, concat_ensembles(block.regressor, count=start)
            )
            if start
            else scored_df
        )
        batch = concat_ensembles(block.regressor, start=start, count=_TREES_PER_PASS)
        errors_df = (
            learner.scores_by_tree(base_df, batch).groupBy("split", "pos").agg(error)
        )
        errors = {(row.split, row.pos): row.error for row in errors_df.collect()}
        yield from (
            (errors["train", i], errors["val", i]) for i in range(batch.getNumTrees)
        )
