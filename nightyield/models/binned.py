"""Histogram-based gradient boosting for large training sets. Rows are binned once and reused across trees and fits.

MLlib stores four bytes per row and indicator, scans them all for each level of each tree, and rebuilds them for
every fit. Here a numeric feature takes one byte, indicators are stored sparsely, and rows are packed into blocks.
For each level, tasks aggregate residuals by node and bin, and only these histograms are collected to the driver.

Split candidates and split selection follow MLlib, so the trees match and are returned as an MLlib model.
Only tie-breaking may differ: in MLlib it depends on rounding errors, whereas here the first split is chosen.
"""

import math
import sys
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, struct, xxhash64

from nightyield.models import ensembles
from nightyield.models.encoding import MISSING, FeatureEncoder
from nightyield.schemas import KEYS, LABEL
from nightyield.session import checkpoint

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Same as MLlib: the bins per numeric feature, and the sample size used to compute bin thresholds.
_BINS = 32
_SAMPLE_ROWS = 10_000

# (min, max) rows per task. Smaller tasks are mostly overhead; the maximum caps a task's input size.
_ROWS_PER_TASK = (100_000, 500_000)
_BATCHES_PER_BLOCK = 3
# A task buffers up to this many blocks before emitting output, so bulk data rarely flows both ways at once.
_MAX_BUFFERED_BLOCKS = 32
# Limits on the bins aggregated per pass (across all nodes) and on the partial sums merged on the driver.
_BINS_PER_PASS = 100_000
_PARTIAL_SUMS = 32
# Trade-off: every pass re-evaluates the trees since the last checkpoint, but a checkpoint copies all blocks.
_TREES_PER_CHECKPOINT = 10

_BLOCK_SCHEMA = "bins binary, owners binary, marks binary, actual binary, score binary"


class _Tree(NamedTuple):
    """A binned tree. ``splits`` maps each internal node, parents first, to (column, last left bin, left child)."""

    splits: dict[int, tuple[int, int, int]]
    outputs: np.ndarray


class _Block:
    """A block of rows: ``bins`` per numeric feature, and sparse indicators as row (``owners``) and column (``marks``)."""

    def __init__(self, record: pa.RecordBatch) -> None:
        def read_array(name: str, dtype: type) -> np.ndarray:
            return np.frombuffer(record[name][0].as_buffer(), dtype)

        self.record = record
        self.actual = read_array("actual", np.float64)
        self.score = read_array("score", np.float64)
        self.owners = read_array("owners", np.uint16)
        self.marks = read_array("marks", np.int32)
        self.bins = read_array("bins", np.uint8).reshape(-1, len(self.actual))

    def label(self) -> np.ndarray:
        """Return the training label, log-transformed if ``log_label`` is set."""
        return (
            np.log1p(self.actual)
            if self.record["log_label"][0].as_py()
            else self.actual
        )

    def leaves(self, splits: dict[int, tuple[int, int, int]]) -> np.ndarray:
        """Return the leaf node ID for each row."""
        node_ids = np.zeros(len(self.actual), np.min_scalar_type(2 * len(splits)))
        for node, (column, split_bin, left_child) in splits.items():
            if column < len(self.bins):
                goes_right = self.bins[column] > split_bin
            else:
                goes_right = np.zeros(len(node_ids), bool)
                goes_right[self.owners[self.marks == column - len(self.bins)]] = True
            node_ids += (node_ids == node) * (
                goes_right + node_ids.dtype.type(left_child - node)
            )
        return node_ids

    def score_after(self, trees: Sequence[_Tree]) -> np.ndarray:
        """Return each row's score plus the outputs of ``trees``."""
        return sum(
            (tree.outputs.take(self.leaves(tree.splits)) for tree in trees), self.score
        )

    def sums(
        self,
        target: np.ndarray,
        groups: np.ndarray,
        count: int,
        bins: int,
        num_indicators: int,
    ) -> np.ndarray:
        """Build histograms of the row count and ``target`` sum for ``count`` groups, skipping rows in group -1.

        Each histogram has ``bins`` entries per numeric feature, then one per indicator, then the group total.
        """

        def scatter_add(
            indices: np.ndarray, values: np.ndarray, *shape: int
        ) -> np.ndarray:
            totals = np.zeros((count, *shape), complex)
            np.add.at(totals.ravel(), indices, values)
            return totals

        # Each addition updates four totals: a complex value packs the count and sum, and features are processed in pairs.
        packed, mask = 1 + 1j * target, groups >= 0
        rows = np.flatnonzero(mask)
        entries = np.flatnonzero(mask.take(self.owners))
        group_ids = groups.take(rows)
        values = packed.take(rows)
        entry_rows = self.owners.take(entries).astype(np.intp)
        offsets, numeric_sums = group_ids * bins**2, []
        for pair in batched(self.bins, 2):
            joint_sums = scatter_add(
                offsets + (pair[0] * np.uint16(bins) + pair[-1]).take(rows),
                values,
                bins,
                bins,
            )
            numeric_sums += [joint_sums.sum(axis=2), joint_sums.sum(axis=1)][
                : len(pair)
            ]
        indicator_sums = scatter_add(
            groups.take(entry_rows) * num_indicators + self.marks.take(entries),
            packed.take(entry_rows),
            num_indicators,
        )
        histograms = np.hstack(
            [*numeric_sums, indicator_sums, scatter_add(group_ids, values, 1)]
        )
        return np.array([histograms.real, histograms.imag])


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Block]:
    records = (batch.slice(i, 1) for batch in batches for i in range(len(batch)))
    return (
        _Block(record)
        for chunk in batched(records, _MAX_BUFFERED_BLOCKS)
        for record in chunk
    )


def _sum_over_blocks(
    blocks_df: DataFrame, block_fn: Callable[[_Block], np.ndarray], num_partitions: int
) -> np.ndarray:
    """Apply ``block_fn`` to every block and return the flattened element-wise sum."""

    def sum_arrays(arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        if (first := next(arrays, None)) is not None:
            yield pa.record_batch({"sums": [sum(arrays, first).tobytes()]})

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return sum_arrays(
            np.frombuffer(partial.as_buffer())
            for batch in batches
            for partial in batch["sums"]
        )

    sums_df = blocks_df.mapInArrow(
        lambda batches: sum_arrays(map(block_fn, _iter_blocks(batches))), "sums binary"
    )
    if num_partitions > _PARTIAL_SUMS:
        sums_df = sums_df.repartition(
            min(math.isqrt(num_partitions), _PARTIAL_SUMS)
        ).mapInArrow(merge_partial_sums, "sums binary")
    return sum(np.frombuffer(row.sums) for row in sums_df.collect())


def _feature_columns(rows: DataFrame, encoder: FeatureEncoder) -> list[Column]:
    """Return the numeric and ``tokens`` columns. Arrow casts common types far faster than a projection this wide."""
    arrow_castable = {
        name
        for name, dtype in rows.dtypes
        if dtype in ("boolean", "int", "bigint", "double")
    }
    numeric_cols = (
        F.col(name) if name in arrow_castable else F.col(name).cast("double")
        for name in encoder.numeric
    )
    return [
        *(col.alias(f"number_{i}") for i, col in enumerate(numeric_cols)),
        encoder.tokens(rows).alias("tokens"),
    ]


def _sample_features(
    rows: DataFrame,
    keys: DataFrame,
    feature_cols: Sequence[Column],
    fraction: float,
    seed: int,
) -> pa.Table:
    """Sample ``keys`` by position and return ``feature_cols`` for the matching rows. Only those rows are shuffled."""
    # Number rows with duplicate keys so that each sampled key matches a distinct row.
    join_key = struct(*KEYS).alias("_key")
    key_window = Window.partitionBy(*KEYS)
    numbered_keys = keys.select(
        join_key, F.row_number().over(key_window.orderBy(*KEYS)).alias("_copy")
    )
    sampled_keys = broadcast(
        checkpoint(ensembles.sample_for_splits(numbered_keys, fraction, seed))
    )
    matched_df = (
        rows.select("*", join_key)
        .join(sampled_keys, "_key", "left_semi")
        .select(*KEYS, "_key", *feature_cols)
    )
    row_number = F.row_number().over(key_window.orderBy(xxhash64(*matched_df.columns)))
    return (
        matched_df.withColumn("_copy", row_number)
        .join(sampled_keys, ["_key", "_copy"], "left_semi")
        .toArrow()
    )


def _compute_bin_thresholds(sample: np.ndarray, expected_size: int) -> np.ndarray:
    """Return midpoints that split the sample, zero-padded to ``expected_size``, into roughly equal-frequency bins."""
    nonzero = sample[sample != 0]
    values, counts = np.unique(
        np.append(nonzero, np.zeros(max(expected_size - len(nonzero), 0))),
        return_counts=True,
    )
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= _BINS:
        return midpoints
    thresholds = []
    cumulative_counts = np.cumsum(counts).tolist()
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        target_count = (len(thresholds) + 1) * expected_size / _BINS
        if abs(current_count - target_count) < abs(next_count - target_count):
            thresholds.append(midpoint)
    return np.array(thresholds)


@dataclass(frozen=True)
class BinnedLearner:
    """The equivalent of ``VectorLearner`` for blocks of binned rows.

    ``thresholds`` and ``indicators`` hold the split candidates, keyed by index in the encoder's feature vector.
    """

    encoder: FeatureEncoder
    thresholds: dict[int, np.ndarray]
    indicators: dict[int, str]

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        keys: DataFrame,
        row_count: int,
        encoder: FeatureEncoder,
        seed: int,
    ) -> "BinnedLearner":
        """Compute thresholds from the ``rows`` MLlib would sample if they were partitioned and sorted like ``keys``."""
        expected_size = min(_SAMPLE_ROWS, row_count)
        numeric_indices = range(len(encoder.numeric))
        sample = _sample_features(
            rows, keys, _feature_columns(rows, encoder), expected_size / row_count, seed
        )
        thresholds = {
            i: _compute_bin_thresholds(
                _fill_missing(sample[f"number_{i}"]), expected_size
            )
            for i in numeric_indices
        }
        token_counts = Counter(
            token for tokens in sample["tokens"].to_pylist() for token in set(tokens)
        )
        indexed_indicators = enumerate(encoder.indicators, len(encoder.numeric))
        non_constant = {
            i: name
            for i, name in indexed_indicators
            if 0 < token_counts[name] < expected_size
        }
        return cls(
            encoder,
            {i: edges for i, edges in thresholds.items() if len(edges)},
            non_constant,
        )

    def encode(self, rows: DataFrame) -> DataFrame:
        """Encode model rows as blocks, with scores initialised to zero."""
        thresholds = self.thresholds
        vocabulary = pa.array(self.indicators.values(), pa.string())

        def encode_block(batch: pa.RecordBatch) -> pa.RecordBatch:
            actual = batch[LABEL].to_numpy(zero_copy_only=False)
            numeric = [
                _fill_missing(column)
                for column in batch.drop_columns(["tokens", LABEL]).columns
            ]
            if not all(np.isfinite(values).all() for values in (actual, *numeric)):
                raise ValueError("Labels and features must be finite numbers")
            indicator_indices = (
                pc.index_in(batch["tokens"].flatten(), vocabulary)
                .fill_null(-1)
                .to_numpy()
            )
            row_indices = np.repeat(
                np.arange(len(batch)), batch["tokens"].value_lengths().to_numpy()
            )
            # Deduplicate so that a token repeated within a row sets its indicator only once.
            entries = np.sort(
                (row_indices << 32 | indicator_indices)[indicator_indices >= 0]
            )
            entries = entries[np.diff(entries, prepend=-1) > 0]
            bins = [
                (numeric[i] > edges[:, None]).sum(axis=0, dtype=np.uint8)
                for i, edges in thresholds.items()
            ]
            arrays = {
                "bins": np.array(bins, np.uint8),
                "owners": (entries >> 32).astype(np.uint16),
                "marks": entries.astype(np.int32),
                "actual": actual,
                "score": np.zeros(len(batch)),
            }
            return pa.record_batch(
                {name: [values.tobytes()] for name, values in arrays.items()}
            )

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tables = map(
                pa.Table.from_batches, batched(filter(len, batches), _BATCHES_PER_BLOCK)
            )
            blocks = (
                encode_block(batch)
                for table in tables
                for batch in table.combine_chunks().to_batches(2**16)
            )
            for chunk in batched(blocks, _MAX_BUFFERED_BLOCKS):
                yield from chunk

        return rows.select(
            *_feature_columns(rows, self.encoder), F.col(LABEL).cast("double")
        ).mapInArrow(encode_partition, _BLOCK_SCHEMA)

    def store(self, rows: DataFrame, row_count: int) -> DataFrame:
        """Encode the rows, repartition them to use the cores evenly, and checkpoint the result."""
        cores = rows.sparkSession.sparkContext.defaultParallelism
        max_tasks, min_tasks = (math.ceil(row_count / size) for size in _ROWS_PER_TASK)
        return checkpoint(
            self.encode(rows).repartition(
                min(max_tasks, math.ceil(min_tasks / cores) * cores)
            )
        )

    @staticmethod
    def unscored(encoded_df: DataFrame, log_label: bool) -> DataFrame:
        """Add the ``log_label`` flag to prepare the blocks for the first tree."""
        return encoded_df.withColumn("log_label", lit(log_label))

    def first_trees(
        self, unscored_df: DataFrame, regressor: GBTRegressor
    ) -> GBTRegressionModel:
        """Fit the same trees that ``regressor`` would fit from scratch."""
        return self._boost(unscored_df, regressor, opening=True)

    def further_trees(
        self, scored_df: DataFrame, regressor: GBTRegressor
    ) -> GBTRegressionModel:
        """Continue boosting from the current scores, returning the trees that ``regressor`` would fit next."""
        return self._boost(scored_df, regressor, opening=False)

    def add_to_score(
        self, scored_df: DataFrame, trees: GBTRegressionModel
    ) -> DataFrame:
        """Add the output of ``trees`` to the scores in each block."""
        return _update_scores(scored_df, self._on_bins(trees))

    def scores(self, scored_df: DataFrame) -> DataFrame:
        """Return each row's label and ``score``."""

        def unpack_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                pa.record_batch({LABEL: block.actual, "score": block.score})
                for block in _iter_blocks(batches)
            )

        return scored_df.mapInArrow(unpack_blocks, f"{LABEL} double, score double")

    def scores_by_tree(
        self, scored_df: DataFrame, trees: GBTRegressionModel
    ) -> DataFrame:
        """Return each row's ``split``, label and cumulative ``score`` after every tree, indexed by ``pos``."""
        binned_trees = self._on_bins(trees)

        def unpack_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _iter_blocks(batches):
                columns = {
                    "split": pa.repeat(block.record["split"][0], len(block.actual)),
                    LABEL: block.actual,
                }
                for i, tree in enumerate(binned_trees):
                    block.score = block.score_after([tree])
                    yield pa.record_batch(
                        columns
                        | {
                            "pos": np.full(len(block.score), i, np.int32),
                            "score": block.score,
                        }
                    )

        return scored_df.mapInArrow(
            unpack_blocks, f"split string, {LABEL} double, pos int, score double"
        )

    def _boost(
        self, scored_df: DataFrame, regressor: GBTRegressor, opening: bool
    ) -> GBTRegressionModel:
        """Fit each tree to twice the residual. With ``opening``, the first instead fits the label and has weight 1."""
        num_partitions = scored_df.rdd.getNumPartitions()
        columns = self._columns()
        num_features = len(self.encoder.feature_names)
        steps = [(2.0, regressor.getStepSize())] * regressor.getMaxIter()
        weighted_trees, pending_trees = [], []
        for chunk in batched(
            [(1.0, 1.0), *steps[1:]] if opening else steps, _TREES_PER_CHECKPOINT
        ):
            if pending_trees:
                scored_df = checkpoint(_update_scores(scored_df, pending_trees))
                pending_trees = []
            factors = [factor for factor, _ in chunk]
            sums_by_tree = []
            for factor, weight in chunk:
                splits, sums = self._grow(
                    scored_df,
                    num_partitions,
                    pending_trees,
                    factor,
                    regressor.getMaxDepth(),
                )
                pending_trees.append(
                    _Tree(
                        splits,
                        np.array([weight * (total / count) for count, total in sums]),
                    )
                )
                sums_by_tree.append(sums)
            squares_by_tree = _node_sums_of_squares(
                scored_df, num_partitions, pending_trees, factors
            )
            for tree, sums, squares, (_, weight) in zip(
                pending_trees, sums_by_tree, squares_by_tree, chunk
            ):
                splits = tree.splits.items()
                feature_splits = {
                    node: (columns[i][0], columns[i][1][split_bin], left_child)
                    for node, (i, split_bin, left_child) in splits
                }
                weighted_trees.append(
                    (
                        ensembles.build_tree(
                            feature_splits,
                            np.column_stack([sums, squares]),
                            num_features,
                        ),
                        weight,
                    )
                )
        return ensembles.build_ensemble(weighted_trees)

    def _grow(
        self,
        scored_df: DataFrame,
        num_partitions: int,
        pending_trees: list[_Tree],
        factor: float,
        depth: int,
    ) -> tuple:
        """Grow a tree and return its splits and node sums.

        Uses histogram subtraction: only the smaller child is aggregated, and its sibling is derived from the parent.
        """
        num_numeric = len(self.thresholds)
        num_indicators = len(self.indicators)
        # A larger-than-expected sample can give a numeric feature one extra bin.
        bins = max(map(len, self.thresholds.values()), default=0) + 1
        histogram_size = num_numeric * bins + num_indicators + 1
        splits = {}

        def compute_histograms(
            nodes: Sequence[int],
        ) -> Iterator[tuple[int, np.ndarray]]:
            for chunk in batched(nodes, max(_BINS_PER_PASS // histogram_size, 1)):
                groups = np.full(2 * len(splits) + 1, -1)
                groups[list(chunk)] = range(len(chunk))

                def aggregate_block(block: _Block) -> np.ndarray:
                    target = factor * (block.label() - block.score_after(pending_trees))
                    return block.sums(
                        target,
                        groups.take(block.leaves(splits)),
                        len(chunk),
                        bins,
                        num_indicators,
                    )

                yield from zip(
                    chunk,
                    _sum_over_blocks(scored_df, aggregate_block, num_partitions)
                    .reshape(2, len(chunk), histogram_size)
                    .swapaxes(0, 1),
                )

        level_histograms = dict(compute_histograms([0]))
        sums = [level_histograms[0][:, -1]]
        if not np.isfinite(sums[0]).all():
            raise ValueError("The loss is undefined for some of the labels")
        for remaining_depth in reversed(range(depth)):
            sibling_and_parent = {}
            for node, histogram in sorted(level_histograms.items()):
                if best_split := _find_best_split(histogram, num_numeric, bins):
                    column, split_bin, left_sums = best_split
                    splits[node] = (column, split_bin, len(sums))
                    sums += [left_sums, histogram[:, -1] - left_sums]
                    smaller, larger = sorted(
                        (len(sums) - 2, len(sums) - 1), key=lambda child: sums[child][0]
                    )
                    sibling_and_parent[smaller] = (larger, histogram)
            level_histograms = (
                dict(compute_histograms(list(sibling_and_parent)))
                if remaining_depth
                else {}
            )
            level_histograms |= {
                sibling_and_parent[node][0]: sibling_and_parent[node][1] - histogram
                for node, histogram in level_histograms.items()
            }
        return splits, sums

    def _columns(self) -> list[tuple[int, list[float]]]:
        """Return the feature vector index and thresholds of each block column."""
        return [(i, edges.tolist()) for i, edges in self.thresholds.items()] + [
            (i, [0.5]) for i in self.indicators
        ]

    def _on_bins(self, trees: GBTRegressionModel) -> list[_Tree]:
        """Convert split thresholds to bin indices. The trees must have been fitted with the same rows and seed."""
        columns = enumerate(self._columns())
        bin_lookup = {
            (feature, edge): (column, i)
            for column, (feature, edges) in columns
            for i, edge in enumerate(edges)
        }
        binned_trees = []
        for feature_splits, outputs in ensembles.read_trees(trees):
            if any(
                (feature, edge) not in bin_lookup
                for feature, edge, _ in feature_splits.values()
            ):
                raise ValueError(
                    "The trees were fitted on other rows or with another seed"
                )
            splits = {
                node: (*bin_lookup[feature, edge], left_child)
                for node, (feature, edge, left_child) in feature_splits.items()
            }
            binned_trees.append(_Tree(splits, np.array(outputs)))
        return binned_trees


def _fill_missing(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return values.cast(pa.float64(), safe=False).fill_null(MISSING).to_numpy()


def _node_sums_of_squares(
    scored_df: DataFrame,
    num_partitions: int,
    trees: Sequence[_Tree],
    factors: Sequence[float],
) -> list[np.ndarray]:
    """Return the sum of squared targets per tree and node. Splits don't depend on it, but saved trees include it."""

    def sum_squares_by_leaf(block: _Block) -> Iterator[np.ndarray]:
        label = block.label()
        for tree, factor in zip(trees, factors):
            yield np.bincount(
                block.leaves(tree.splits),
                (factor * (label - block.score)) ** 2,
                len(tree.outputs),
            )
            block.score = block.score_after([tree])

    flat_sums = _sum_over_blocks(
        scored_df,
        lambda block: np.concatenate(list(sum_squares_by_leaf(block))),
        num_partitions,
    )
    squares_by_tree = np.split(
        flat_sums, np.cumsum([len(tree.outputs) for tree in trees])[:-1]
    )
    for tree, squares in zip(trees, squares_by_tree):
        for node, (_, _, left_child) in reversed(tree.splits.items()):
            squares[node] = squares[left_child] + squares[left_child + 1]
    return squares_by_tree


def _update_scores(scored_df: DataFrame, trees: Sequence[_Tree]) -> DataFrame:
    score_index = scored_df.columns.index("score")

    def rescore_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            yield block.record.set_column(
                score_index, "score", pa.array([block.score_after(trees).tobytes()])
            )

    return scored_df.mapInArrow(rescore_blocks, scored_df.schema)


def _find_best_split(
    histogram: np.ndarray, num_numeric: int, bins: int
) -> tuple[int, int, np.ndarray] | None:
    """Return (column, last left bin, left sums) of the split that reduces squared error most, or None if none does."""
    total = histogram[:, -1:]
    num_numeric_bins = num_numeric * bins
    cumulative = (
        histogram[:, :num_numeric_bins]
        .reshape(2, num_numeric, bins)
        .cumsum(axis=2)
        .reshape(2, num_numeric_bins)
    )
    left = np.concatenate(
        [cumulative, total - histogram[:, num_numeric_bins:-1]], axis=1
    )
    right = total - left
    with np.errstate(divide="ignore", invalid="ignore"):
        mean_diffs = left[1] / left[0] - right[1] / right[0]
        gains = np.where(
            left[0] * right[0] > 0, left[0] * right[0] / total[0] * mean_diffs**2, 0
        )
    # Ignore differences within rounding error so that the result doesn't depend on row order.
    if gains.max(initial=0) <= 1e-20 * (total[0, 0] + total[1, 0] ** 2 / total[0, 0]):
        return None
    best = int(np.argmax(gains >= gains.max() * (1 - 1e-10)))
    column, split_bin = (
        divmod(best, bins)
        if best < num_numeric_bins
        else (num_numeric + best - num_numeric_bins, 0)
    )
    return column, split_bin, left[:, best].copy()
