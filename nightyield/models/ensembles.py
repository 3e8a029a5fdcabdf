"""Incremental training of boosted ensembles, where fitting in blocks gives the same model as a single fit.

MLlib has no warm start, but squared error depends only on the residuals, so each additional tree can be a new fit
on the residuals of the existing trees. MLlib gives the first tree of every fit a weight of 1, ignoring the learning
rate. Only the first block is therefore a multi-tree fit; later trees are fitted one at a time and then weighted.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, log1p, posexplode

from nightyield.models.encoding import FeatureEncoder
from nightyield.schemas import LABEL
from nightyield.session import checkpoint

# Trade-off: each fit re-evaluates the trees added since the last checkpoint, but checkpoints copy all training rows.
_TREES_PER_CHECKPOINT = 25

# Internal node index -> (feature index, threshold, left child index), with parents before their children.
NodeSplits = dict[int, tuple[int, float, int]]


@dataclass(frozen=True)
class VectorLearner:
    """Gradient boosting steps implemented with MLlib on the feature vectors from ``encoder``."""

    encoder: FeatureEncoder

    def encode(self, rows: DataFrame) -> DataFrame:
        """Return the feature vector and label of each row."""
        return self.encoder.encode(rows).select("features", LABEL)

    @staticmethod
    def unscored(encoded_df: DataFrame, log_label: bool) -> DataFrame:
        """Add the training target ``label`` and an initial ``score`` of zero."""
        label = log1p(LABEL) if log_label else col(LABEL).cast("double")
        return encoded_df.withColumns({"label": label, "score": lit(0.0)})

    def first_trees(
        self, unscored_df: DataFrame, regressor: GBTRegressor
    ) -> GBTRegressionModel:
        """Fit the first block of trees in an ensemble."""
        return regressor.fit(unscored_df)

    def further_trees(
        self, scored_df: DataFrame, regressor: GBTRegressor
    ) -> GBTRegressionModel:
        """Fit additional trees on the residuals of the current scores."""
        return further_trees(scored_df, regressor)

    def add_to_score(
        self, scored_df: DataFrame, trees: GBTRegressionModel
    ) -> DataFrame:
        """Add the predictions of ``trees`` to each row's ``score``."""
        return add_to_score(scored_df, trees)

    def scores(self, scored_df: DataFrame) -> DataFrame:
        """Return each row's label and ``score``."""
        return scored_df.select(LABEL, "score")

    def scores_by_tree(
        self, scored_df: DataFrame, trees: GBTRegressionModel
    ) -> DataFrame:
        """Return each row's ``split``, label and cumulative ``score`` after each tree, indexed by ``pos``."""
        score_cols = ["score", *(f"score_{idx}" for idx in range(trees.getNumTrees))]
        for tree, weight, prev_col, next_col in zip(
            trees.trees, trees.treeWeights, score_cols, score_cols[1:]
        ):
            updated_score = col(prev_col) + weight * col("prediction")
            scored_df = (
                tree.transform(scored_df)
                .withColumn(next_col, updated_score)
                .drop("prediction")
            )
        return scored_df.select(
            "split", LABEL, posexplode(array(*score_cols[1:])).alias("pos", "score")
        )


def further_trees(scored_df: DataFrame, regressor: GBTRegressor) -> GBTRegressionModel:
    """Continue boosting with ``regressor`` from the cumulative ``score`` and return only the new trees.

    ``scored_df`` must also have ``features`` and ``label``. As in MLlib, each tree fits the negative gradient of the
    squared error, which is twice the residual. The same seed and rows give every tree the same candidate splits.
    """
    single_tree_regressor = regressor.copy().setMaxIter(1)
    negative_gradient = (2 * (col("label") - col("score"))).alias("label")
    checkpoint_df = scored_df
    weighted_trees = []
    pending_trees = []
    while len(weighted_trees) < regressor.getMaxIter():
        if len(pending_trees) == _TREES_PER_CHECKPOINT:
            scored_df = checkpoint_df = checkpoint(scored_df)
            pending_trees = []
        (tree,) = single_tree_regressor.fit(
            scored_df.select("features", negative_gradient)
        )._java_obj.trees()
        weighted_trees.append((tree, regressor.getStepSize()))
        pending_trees.append(weighted_trees[-1])
        scored_df = add_to_score(checkpoint_df, build_ensemble(pending_trees))
    return build_ensemble(weighted_trees)


def add_to_score(scored_df: DataFrame, trees: GBTRegressionModel) -> DataFrame:
    """Add the predictions of ``trees`` to each row's ``score``."""
    return (
        trees.transform(scored_df)
        .withColumn("score", col("score") + col("prediction"))
        .drop("prediction")
    )


def concat_ensembles(
    *blocks: GBTRegressionModel, count: int | None = None, start: int = 0
) -> GBTRegressionModel:
    """Concatenate the blocks into one ensemble, optionally keeping only ``count`` trees from index ``start``."""
    models = [block._java_obj for block in blocks]
    return build_ensemble(
        [pair for model in models for pair in zip(model.trees(), model.treeWeights())][
            start:
        ][:count]
    )


def build_ensemble(weighted_trees: list[tuple]) -> GBTRegressionModel:
    """Build a model from (JVM tree, weight) pairs. This is only possible through the JVM constructor."""
    sc = SparkSession.active().sparkContext
    mllib = sc._jvm.org.apache.spark.ml.regression
    trees = sc._gateway.new_array(
        mllib.DecisionTreeRegressionModel, len(weighted_trees)
    )
    weights = sc._gateway.new_array(sc._jvm.double, len(weighted_trees))
    for idx, (tree, weight) in enumerate(weighted_trees):
        trees[idx], weights[idx] = tree, weight
    return GBTRegressionModel(
        mllib.GBTRegressionModel(trees[0].uid(), trees, weights, trees[0].numFeatures())
    )


def build_tree(
    splits: NodeSplits, sums: Sequence[Sequence[float]], width: int
) -> JavaObject:
    """Build a JVM tree over ``width`` features. ``sums`` holds each node's count, sum and sum of squares."""
    sc = SparkSession.active().sparkContext
    pkg = sc._jvm.org.apache.spark
    leaf_cls = pkg.ml.tree.LeafNode
    node_cls = pkg.ml.tree.InternalNode
    split_cls = pkg.ml.tree.ContinuousSplit
    variance_cls = pkg.mllib.tree.impurity.VarianceCalculator

    def build_node(idx: int) -> JavaObject:
        count, total, sum_squares = map(float, sums[idx])
        moments = sc._gateway.new_array(sc._jvm.double, 3)
        moments[0], moments[1], moments[2] = count, total, sum_squares
        mean = total / count
        impurity = (sum_squares - total * total / count) / count
        stats = variance_cls(moments, round(count))
        if idx not in splits:
            return leaf_cls(mean, impurity, stats)
        feature, threshold, left = splits[idx]
        gain = float(
            sum(
                n * (child_sum / n - mean) ** 2
                for n, child_sum, _ in sums[left : left + 2]
            )
            / count
        )
        return node_cls(
            mean,
            impurity,
            gain,
            build_node(left),
            build_node(left + 1),
            split_cls(feature, threshold),
            stats,
        )

    return pkg.ml.regression.DecisionTreeRegressionModel(build_node(0), width)


def read_trees(trees: GBTRegressionModel) -> Iterator[tuple[NodeSplits, list[float]]]:
    """Yield each tree's splits and the weighted prediction of each of its nodes."""
    for tree, weight in zip(trees._java_obj.trees(), trees.treeWeights):
        nodes, splits = [tree.rootNode()], {}
        for idx, node in enumerate(nodes):
            if node.numDescendants():
                split = node.split()
                splits[idx] = (split.featureIndex(), split.threshold(), len(nodes))
                nodes += [node.leftChild(), node.rightChild()]
        yield splits, [weight * node.prediction() for node in nodes]


def sample_for_splits(rows: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Reproduce the sample MLlib uses to find candidate splits. ``DataFrame.sample`` would select different rows."""
    spark = rows.sparkSession
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sampled_rdd = rows._jdf.javaRDD().sample(False, fraction, sample_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, rows._jdf.schema()), spark
    )
