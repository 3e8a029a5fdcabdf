"""Demand model that predicts monthly nights booked from a listing's attributes, recent history and price.

Also provides a feature importance report and a simpler cold-start model for listings with no history.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from threading import Lock
from typing import Any, Protocol

from pyspark.ml import Estimator, Model, pipeline, regression, tuning
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    expm1,
    greatest,
    lit,
    log1p,
    rank,
    try_divide,
    when,
)

from nightyield.models.binned import BinnedLearner
from nightyield.models.encoding import FeatureEncoder
from nightyield.models.ensembles import VectorLearner
from nightyield.operators.relational import first_per_key
from nightyield.schemas import (
    CATEGORICAL_FEATURES,
    FEES,
    KEYS,
    LABEL,
    NUMERIC_FEATURES,
    names,
)
from nightyield.session import checkpoint, run_concurrently
from nightyield.sources.commits import CommitLog

LOSSES = ("squared", "squared_log")

# (min, max) cells, i.e. rows x features, per training task. MLlib's trees use four bytes per cell regardless of
# sparsity. Below the minimum a task is mostly overhead; above the maximum it no longer fits in memory.
_CELLS_PER_TASK = (2_000_000, 50_000_000)
# Every task adds a set of histograms to merge, so only exceed this count when memory requires it.
_PREFERRED_TASKS = 64
# Above this many cells, binning is worth the Python overhead. It tests every row at every node, so trees must be shallow.
_BINNED_CELLS = 16_000_000
_BINNED_DEPTH = 10

Learner = VectorLearner | BinnedLearner

# Allowlist of modules from which a saved regressor's class may be loaded.
_MODEL_MODULES = {module.__name__: module for module in (pipeline, regression, tuning)}

# The fields a host can enter for a new listing.
_CATEGORICAL_COLUMNS = names("property_type room_type bed_type neighbourhood")
_AMOUNT_COLUMNS = (
    *names(
        "accommodates bathrooms bedrooms beds square_feet guests_included txn_price"
    ),
    *FEES,
)
_LOG_AMOUNT_COLUMNS = [f"log_{name}" for name in _AMOUNT_COLUMNS]


class Forecaster(Protocol):
    """Interface for scoring model rows."""

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``pred``, the expected nights booked."""


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for the gradient-boosted trees. The defaults are the production values."""

    trees: int = 1000
    learning_rate: float = 0.01
    max_depth: int = 6
    loss: str = "squared"
    seed: int = 29
    floor_at_zero: bool = (
        False  # predictions can be negative, and a few such rows dominate a log error
    )
    hash_buckets: int | None = (
        None  # see ``FeatureEncoder``; set it for categorical features with thousands of values
    )

    def __post_init__(self) -> None:
        if self.loss not in LOSSES:
            raise ValueError(f"The loss must be one of {', '.join(LOSSES)}")

    def __str__(self) -> str:
        return "boosted trees: " + ", ".join(
            f"{name}={value}" for name, value in asdict(self).items()
        )

    def regressor(self, trees: int) -> GBTRegressor:
        """Build the MLlib estimator. It fits trees to twice the residual, so the step size is half the learning rate."""
        return GBTRegressor(
            maxIter=trees,
            stepSize=self.learning_rate / 2,
            maxDepth=self.max_depth,
            seed=self.seed,
        )

    @property
    def log_label(self) -> bool:
        """Whether the trees fit ``ln(1 + booked)``."""
        return self.loss == "squared_log"

    def unscored(self, vectors_df: DataFrame) -> DataFrame:
        """Add the training ``label`` and an initial ``score`` of zero."""
        return VectorLearner.unscored(vectors_df, self.log_label)

    def model(
        self, encoder: FeatureEncoder, ensemble: GBTRegressionModel
    ) -> "DemandModel":
        """Wrap an ensemble fitted with this config in a ``DemandModel``."""
        return DemandModel(encoder, ensemble, self.log_label, self.floor_at_zero)


@dataclass(frozen=True)
class DemandModel:
    """A fitted encoder and MLlib regressor.

    With ``log_label`` the regressor predicts ``ln(1 + booked)``; ``floor_at_zero`` clips negative predictions to zero.
    """

    encoder: FeatureEncoder
    regressor: Model
    log_label: bool = False
    floor_at_zero: bool = False

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``pred``, the unrounded predicted nights. Scoring is row-wise, so partitioning is preserved."""
        scored_df = self.regressor.transform(self.encoder.encode(rows))
        return scored_df.withColumn("pred", self.nights(col("prediction"))).drop(
            "features", "prediction"
        )

    def nights(self, raw_prediction: Column) -> Column:
        """Convert the regressor's raw prediction to nights booked."""
        return self.floored(expm1(raw_prediction) if self.log_label else raw_prediction)

    def floored(self, nights: Column) -> Column:
        """Clip negative ``nights`` to zero if ``floor_at_zero`` is set."""
        return greatest(lit(0), nights) if self.floor_at_zero else nights

    def save(self, spark: SparkSession, path: str) -> None:
        """Atomically publish this as the current model at ``path``. Concurrent readers get the previous version."""
        model_cls = type(self.regressor)
        CommitLog(spark, path).publish(
            self.regressor.save,
            regressor=[model_cls.__module__, model_cls.__name__],
            encoder=asdict(self.encoder),
            log_label=self.log_label,
            floor_at_zero=self.floor_at_zero,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DemandModel":
        """Load the current model from ``path``."""
        model_dir, metadata = CommitLog(spark, path).published()
        module, name = metadata["regressor"]
        model_cls = getattr(_MODEL_MODULES.get(module), name, None)
        if not (isinstance(model_cls, type) and issubclass(model_cls, Model)):
            raise ValueError(
                f"The regressor at {path} is a {module}.{name}, which is no model of MLlib"
            )
        return cls(
            FeatureEncoder(**metadata["encoder"]),
            model_cls.load(model_dir),
            metadata["log_label"],
            metadata["floor_at_zero"],
        )


@dataclass(frozen=True)
class TrainingSet:
    """Training rows that are encoded lazily and reused across fits."""

    encoder: FeatureEncoder
    rows: DataFrame
    row_count: int
    _prepared: dict[str, Any] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )
    _lock: Lock = field(default_factory=Lock, init=False, repr=False, compare=False)

    @classmethod
    def prepare(
        cls,
        rows: DataFrame,
        numeric_cols: Sequence[str] = NUMERIC_FEATURES,
        categorical: Sequence[str] = CATEGORICAL_FEATURES,
        **encoding: Any,
    ) -> "TrainingSet":
        """Build a training set by fitting a ``FeatureEncoder`` on the given columns with the ``encoding`` options."""
        row_count, encoder = run_concurrently(
            rows.sparkSession,
            rows.count,
            lambda: FeatureEncoder.fit(rows, numeric_cols, categorical, **encoding),
        )
        return cls.encoded(rows, row_count, encoder)

    @classmethod
    def encoded(
        cls, rows: DataFrame, row_count: int, encoder: FeatureEncoder
    ) -> "TrainingSet":
        """Build a training set from ``rows``, their count and an already fitted encoder."""
        if row_count == 0:
            raise ValueError("No rows to train on")
        return cls(encoder, rows, row_count)

    @classmethod
    def for_trees(cls, rows: DataFrame, config: Boosting) -> "TrainingSet":
        """Build a training set with all feature columns, encoded according to ``config``."""
        return cls.prepare(rows, hash_buckets=config.hash_buckets)

    def fit(self, regressor: Estimator) -> DemandModel:
        """Fit any MLlib regressor with default column names. Non-tree models need a set prepared with ``impute``."""
        labelled_df = self.vectors.select(
            "features", col(LABEL).cast("double").alias("label")
        )
        return DemandModel(self.encoder, regressor.fit(labelled_df))

    def boost(self, config: Boosting) -> DemandModel:
        """Fit all boosted trees in a single run."""
        learner, unscored_df = self.start(config)
        return config.model(
            self.encoder,
            learner.first_trees(unscored_df, config.regressor(config.trees)),
        )

    def start(self, config: Boosting) -> tuple[Learner, DataFrame]:
        """Return the faster learner for this data size, and the rows encoded for it, ready for the first tree."""

        def prepare_binned() -> tuple[Learner, DataFrame]:
            keys = self._laid_out(self.rows.select(*KEYS))
            binned_learner = BinnedLearner.fit(
                self.rows, keys, self.row_count, self.encoder, config.seed
            )
            return binned_learner, binned_learner.store(self.rows, self.row_count)

        is_large = self.row_count * len(self.encoder.feature_names) > _BINNED_CELLS
        if is_large and config.max_depth <= _BINNED_DEPTH and not self.encoder.medians:
            learner, encoded_df = self._once(f"bins {config.seed}", prepare_binned)
        else:
            learner = VectorLearner(self.encoder)
            encoded_df = self.vectors
        return learner, learner.unscored(encoded_df, config.log_label)

    @property
    def vectors(self) -> DataFrame:
        """The ``features`` and label of each row, checkpointed so that executor loss only requires a re-read."""
        return self._once(
            "vectors",
            lambda: checkpoint(
                VectorLearner(self.encoder).encode(self._laid_out(self.rows))
            ),
        )

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        """Repartition and sort the rows deterministically by key.

        Sampling is positional, so this makes the model independent of input order and cluster configuration.
        """
        num_partitions = num_training_tasks(
            self.row_count, len(self.encoder.feature_names)
        )
        return rows.repartition(num_partitions, *KEYS).sortWithinPartitions(*KEYS)

    def _once(self, cache_key: str, compute: Callable[[], Any]) -> Any:
        with self._lock:
            if cache_key not in self._prepared:
                self._prepared[cache_key] = compute()
            return self._prepared[cache_key]


def num_training_tasks(row_count: int, width: int) -> int:
    """Return the number of training tasks for ``row_count`` vectors of ``width`` features."""
    max_tasks, min_tasks = (
        math.ceil(row_count * width / cells) for cells in _CELLS_PER_TASK
    )
    return max(min_tasks, min(max_tasks, _PREFERRED_TASKS))


def as_forecaster(spark: SparkSession, model: str | Forecaster) -> Forecaster:
    """Return ``model`` if it is a forecaster; otherwise load the ``DemandModel`` at that path."""
    return model if hasattr(model, "predict") else DemandModel.load(spark, model)


def fit_demand_model(rows: DataFrame, config: Boosting) -> DemandModel:
    """Fit the global boosted-tree model on model rows."""
    return TrainingSet.for_trees(rows, config).boost(config)


def predict_with_actuals(
    model: Forecaster, rows: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return each row's keys and ``passthrough_cols`` with its ``actual`` and predicted nights."""
    return model.predict(rows).select(
        *KEYS, *passthrough_cols, col(LABEL).cast("double").alias("actual"), "pred"
    )


def feature_importance(spark: SparkSession, model_path: str) -> DataFrame:
    """Return each feature column's split count, share of the total gain, and rank by split count.

    Category and missing-value indicators count toward their source column. The unpartitioned windows only
    process one row per feature column.
    """
    model_dir, metadata = CommitLog(spark, model_path).published()
    encoder = FeatureEncoder(**metadata["encoder"])
    nodes_df = spark.read.parquet(f"{model_dir}/data").select(
        col("treeID").alias("tree"), "nodeData.*"
    )
    weights_df = spark.read.parquet(f"{model_dir}/treesMetadata").toDF(
        "tree", "settings", "weight"
    )

    widths = {
        **dict.fromkeys(encoder.numeric, 1),
        **{name: len(values) for name, values in encoder.categories.items()},
    }
    vector_layout = [*widths.items(), *((name, 1) for name in encoder.medians)]
    column_by_index = concat(
        *(array_repeat(lit(name), width) for name, width in vector_layout)
    )
    # The first tree fits the label and has weight 1. Later trees fit twice the residual,
    # so their splits reduce the squared error in proportion to gain * weight * (1 - weight).
    gain_scale = when(col("weight") == 1, 1).otherwise(
        col("weight") * (1 - col("weight"))
    )
    splits_df = nodes_df.filter(col("leftChild") >= 0).join(weights_df, "tree")
    gains_df = splits_df.select(
        column_by_index[col("split.featureIndex")].alias("feature"),
        (col("gain") * col("rawCount") * gain_scale).alias("gain"),
    )
    totals_df = (
        spark.range(1, numPartitions=1)
        .select(explode(lit(list(widths))).alias("feature"))
        .unionByName(gains_df, allowMissingColumns=True)
        .groupBy("feature")
        .agg(count("gain").alias("split_count"), F.sum("gain").alias("gain"))
    )
    return totals_df.select(
        "feature",
        "split_count",
        coalesce(
            try_divide("gain", F.sum("gain").over(Window.partitionBy())), lit(0)
        ).alias("gain_share"),
        rank().over(Window.orderBy(desc("split_count"))).alias("ranking"),
    )


@dataclass(frozen=True)
class NewListingModel:
    """Cold-start ridge regression on the fields a host enters for a new listing, before any review or booking."""

    model: DemandModel

    @classmethod
    def fit(cls, rows: DataFrame, reg_param: float = 0.1) -> "NewListingModel":
        """Fit on model rows. Listings of any age can be used, since all features are also available for new ones."""
        features_df = cls._with_terms(rows)
        training_set = TrainingSet.prepare(
            features_df,
            _LOG_AMOUNT_COLUMNS,
            [*_CATEGORICAL_COLUMNS, "season"],
            impute=True,
        )
        return cls(
            replace(
                training_set.fit(LinearRegression(regParam=reg_param)),
                floor_at_zero=True,
            )
        )

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a non-negative ``pred`` column."""
        return self.model.predict(self._with_terms(rows)).drop(
            *_LOG_AMOUNT_COLUMNS, "season"
        )

    @staticmethod
    def _with_terms(rows: DataFrame) -> DataFrame:
        # Demand depends on price relative to comparable listings, and that ratio is a difference in log space.
        log_cols = {
            log_name: when(col(name) >= 0, log1p(name))
            for log_name, name in zip(_LOG_AMOUNT_COLUMNS, _AMOUNT_COLUMNS)
        }
        return rows.withColumns({**log_cols, "season": col("month").cast("string")})


def get_first_month_rows(rows: DataFrame) -> DataFrame:
    """Return the row for each listing's first month."""
    return first_per_key(rows, ["id"], "year_month")
