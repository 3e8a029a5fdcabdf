"""Encode model columns as feature vectors: numeric values, one-hot category indicators and missing-value flags."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    get,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    sequence,
    transform,
    try_divide,
    unwrap_udt,
    when,
    xxhash64,
)

from nightyield.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from nightyield.sources.commits import CommitLog

# Missing-value sentinel for tree models. It is below any real value, so one split isolates the missing rows.
MISSING = -1e300

# Limit the vocabulary size because it is shipped to every executor as part of the model.
MAX_INDICATORS = 500_000


def _vector_size_metadata(width: int) -> dict:
    """Return column metadata declaring the vector size, so MLlib doesn't run a job to infer it."""
    return {"ml_attr": {"num_attrs": width}}


@lru_cache(maxsize=16)
def _dense_vectors(
    fill_values: tuple[tuple[str, float], ...], flagged_cols: tuple[str, ...]
) -> dict[str, Column]:
    """Build the numeric and missing-flag vector columns. Cached, as this takes longer than scoring a few rows."""
    parts = {
        "_numbers": [
            coalesce(col(name).cast("double"), lit(fill_value))
            for name, fill_value in fill_values
        ],
        "_markers": [col(name).isNull().cast("double") for name in flagged_cols],
    }
    arrays = (
        (name, array(*values), _vector_size_metadata(len(values)))
        for name, values in parts.items()
        if values
    )
    return {
        name: array_to_vector(values).alias(name, metadata=metadata)
        for name, values, metadata in arrays
    }


def _values(
    rows: DataFrame, column: str, hash_buckets: int | None, prefix: str = ""
) -> Column:
    """Convert a categorical column, either a string or an array of strings, to an array of tokens."""

    def to_token(value: Column) -> Column:
        if hash_buckets:
            value = when(
                value.isNotNull(),
                concat(lit("#"), pmod(xxhash64(value), lit(hash_buckets))),
            )
        return concat(lit(prefix), value)

    is_array = dict(rows.dtypes)[column].startswith("array")
    return (
        coalesce(transform(column, to_token), array())
        if is_array
        else array(to_token(col(column)))
    )


def _compute_medians(rows: DataFrame, numeric: Sequence[str]) -> dict[str, float]:
    median_exprs = (
        percentile_approx(col(name).cast("double"), 0.5).alias(name) for name in numeric
    )
    return rows.agg(*median_exprs).fillna(0).first().asDict()


@dataclass(frozen=True)
class FeatureEncoder:
    """Encodes numeric and categorical columns as vectors, using the category values seen in training.

    A null numeric value is imputed from ``medians`` and gets a missing-value flag. Columns without a median use the
    ``MISSING`` sentinel, which only suits tree models. With ``hash_buckets``, each categorical column is hashed into
    at most that many indicators, which bounds the vector size regardless of cardinality.
    """

    numeric: Sequence[str]
    categories: Mapping[str, Sequence[str]]
    medians: Mapping[str, float] = field(default_factory=dict)
    hash_buckets: int | None = None

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        numeric: Sequence[str] = NUMERIC_FEATURES,
        categorical: Sequence[str] = CATEGORICAL_FEATURES,
        impute: bool = False,
        hash_buckets: int | None = None,
        max_indicators: int = MAX_INDICATORS,
    ) -> "FeatureEncoder":
        """Collect all category values in one pass and, if ``impute`` is set, all numeric medians in a second.

        Values are sorted by code point and none is dropped. More than ``max_indicators`` values raise ``ValueError``.
        """
        arrays = array(*(_values(rows, name, hash_buckets) for name in categorical))
        values_df = rows.select(
            posexplode(arrays).alias("category", "value")
        ).withColumn("value", explode("value"))
        distinct_values = (
            values_df.filter(col("value").isNotNull())
            .distinct()
            .take(max_indicators + 1)
        )
        if len(distinct_values) > max_indicators:
            raise ValueError(
                f"The categories have over {max_indicators} values, too many without hash_buckets"
            )
        categories: dict[str, list[str]] = {name: [] for name in categorical}
        for column_idx, value in sorted(distinct_values):
            categories[categorical[column_idx]].append(value)
        return cls(
            list(numeric),
            categories,
            _compute_medians(rows, numeric) if impute else {},
            hash_buckets,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureEncoder":
        """Load the encoder at ``path``, whether saved standalone or as part of a model."""
        return cls(**CommitLog(spark, path).published()[1]["encoder"])

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish this encoder as the current version at ``path``."""
        CommitLog(spark, path).publish(encoder=asdict(self))

    @property
    def indicators(self) -> list[str]:
        """The indicator names in vector order, formatted as ``column=value``."""
        return [
            f"{column}={value}"
            for column, values in self.categories.items()
            for value in values
        ]

    @property
    def feature_names(self) -> list[str]:
        """The feature names in vector order."""
        return [
            *self.numeric,
            *self.indicators,
            *(f"{name} missing" for name in self.medians),
        ]

    def encode(self, rows: DataFrame) -> DataFrame:
        """Add the ``features`` vector column. A null or unseen category leaves all of its indicators at 0."""
        fill_values = tuple(
            (name, self.medians.get(name, MISSING)) for name in self.numeric
        )
        dense_cols = _dense_vectors(fill_values, tuple(self.medians))
        parts = {
            "_numbers": self.numeric,
            "_indicators": self.indicators,
            "_markers": self.medians,
        }
        assembler = VectorAssembler(
            inputCols=[name for name in parts if parts[name]], outputCol="_features"
        )
        features = col("_features").alias(
            "features", metadata=_vector_size_metadata(len(self.feature_names))
        )
        assembled_df = assembler.transform(
            self.with_indicators(rows).select("*", *dense_cols.values())
        )
        return assembled_df.select("*", features).drop(*parts, "_features")

    def with_slots(self, rows: DataFrame) -> DataFrame:
        """Add ``<category>_slot``, the active indicator's index or null, and ``width``, the total indicator count."""
        indexed_df = self.with_indicators(rows).withColumn(
            "_indicators", unwrap_udt("_indicators")["indices"]
        )
        slots, offset = {}, 0
        for column, values in self.categories.items():
            active_indices = F.filter(
                "_indicators",
                lambda idx: (idx >= offset) & (idx < offset + len(values)),
            )
            slots[f"{column}_slot"] = get(active_indices, 0)
            offset += len(values)
        return indexed_df.withColumns({**slots, "width": lit(offset)}).drop(
            "_indicators"
        )

    def describe(self, encoded_df: DataFrame, by: str) -> DataFrame:
        """Return each feature's missing count, non-zero count and mean, grouped by the ``by`` column."""
        vectors_df = encoded_df.select(by, unwrap_udt("features").alias("vector"))
        # Explode only the stored entries, so the cost doesn't grow with the number of indicators.
        entries_df = vectors_df.select(
            by, "vector.indices", posexplode("vector.values").alias("at", "value")
        )
        value = col("value")
        stats_df = entries_df.groupBy(
            by, coalesce(col("indices")[col("at")], "at").alias("position")
        ).agg(
            count_if(value == MISSING).alias("missing_count"),
            count_if(~value.isin(0.0, MISSING)).alias("nonzero_count"),
            F.sum(when(value != MISSING, value)).alias("total"),
        )
        width = len(self.feature_names)
        all_positions = explode(sequence(lit(0), lit(width - 1)))
        name_lookup = pa.table(
            {
                "position": pa.array(range(width), pa.int32()),
                "feature": self.feature_names,
            }
        )
        mean = try_divide("total", col("count") - col("missing_count"))
        return (
            encoded_df.groupBy(by)
            .count()
            .withColumn("position", all_positions)
            .join(stats_df, [by, "position"], "left")
            .fillna(0)
            .join(
                broadcast(encoded_df.sparkSession.createDataFrame(name_lookup)),
                "position",
            )
            .select(
                by,
                "position",
                "feature",
                "missing_count",
                "nonzero_count",
                mean.alias("mean_value"),
            )
        )

    def with_indicators(self, rows: DataFrame) -> DataFrame:
        """Add the sparse vector ``_indicators``."""
        # MLlib rejects an empty vocabulary. Tokens are never empty, so the placeholder never matches.
        vocabulary = self.indicators or [""]
        vectorizer = CountVectorizerModel.from_vocabulary(
            vocabulary, "_tokens", "_indicators", binary=True
        )
        return vectorizer.transform(rows.withColumn("_tokens", self.tokens(rows))).drop(
            "_tokens"
        )

    def tokens(self, rows: DataFrame) -> Column:
        """Return each row's category values as an array of ``column=value`` tokens, matching ``indicators``."""
        return concat(
            *(
                _values(rows, name, self.hash_buckets, f"{name}=")
                for name in self.categories
            )
        )
