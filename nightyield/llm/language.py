"""Language identification by sparse multinomial logistic regression on TF-IDF weighted character n-grams.

The weights are learned by FTRL-Proximal with an elastic net (McMahan et al., "Ad click prediction: a view from
the trenches", 2013) on shards whose states are averaged after each epoch. Probabilities are then calibrated by
temperature scaling on a held-out set (Guo et al., "On calibration of modern neural networks", 2017).
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    array_max,
    array_position,
    coalesce,
    col,
    crc32,
    element_at,
    exp,
    lit,
    map_from_arrays,
    pmod,
    row_number,
    size,
    struct,
    when,
    xxhash64,
)

from nightyield.llm.batches import (
    SLICE_BYTES,
    to_list_array,
    pad_texts,
    map_text_slices,
    slice_texts,
    utf8_buffers,
    sanitize_utf8,
)
from nightyield.llm.frames import materialise
from nightyield.session import tune_session
from nightyield.sources.commits import CommitLog

UNDETERMINED = "und"

# Character 1- to 3-grams are hashed to this many bits, then packed into 32 bits with the row index within the slice.
_FEATURE_BITS = 18
_FEATURES = 1 << _FEATURE_BITS
_LONGEST_NGRAM = 3

# Digits and ASCII punctuation carry no language signal, so they are replaced with spaces.
_NON_LETTER_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)

_CALIBRATION_SHARE = 5
_EXAMPLES_PER_SHARD = 2_000


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and its probability, using a model trained without the ``held_out`` rows."""
    tune_session(spark)
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").withColumn(
        "held_out", is_held_out()
    )
    model = LanguageModel.fit(documents.filter(~col("held_out")))
    return model.predict(documents.select("doc_id", "held_out", "text")).drop("text")


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set excluded from training; false for a null id."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Document frequencies are always computed over all labelled rows."""

    max_examples: int = (
        12_000  # maximum size of the random training sample, split evenly across languages
    )
    epochs: int = 3
    alpha: float = (
        1.0  # a weight's learning rate is alpha / (beta + the norm of its gradients so far)
    )
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    seed: int = 0

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the FTRL weights from the accumulated adjusted gradients ``z`` and squared gradients ``n``."""
        return (
            -np.sign(z)
            * np.maximum(np.abs(z) - self.l1, 0)
            / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. Its size depends only on the number of languages, at one megabyte each."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray  # shape (features, languages); mostly zeros
    temperature: float = 1.0

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> "LanguageModel":
        """Train on the rows that have a non-null ``lang`` and at least one letter in ``text``.

        Examples are deduplicated per language. If no rows qualify, the model always predicts ``UNDETERMINED``.
        """
        df = labelled_df.select(
            sanitize_utf8("text").alias("text"), col("lang").cast("string")
        )
        df = df.filter(col("lang").isNotNull() & has_letter("text"))
        distinct_count = approx_count_distinct("text", rsd=0.02)
        text_counts = dict(df.groupBy("lang").agg(distinct_count).collect())
        idf = _compute_idf(df)
        languages = tuple(sorted(text_counts))
        if not languages:
            return cls(languages, idf, np.zeros((_FEATURES, 0), np.float32))

        examples = materialise(_sample_by_language(df, text_counts, config))
        is_calibration = col("rank") % _CALIBRATION_SHARE == 0
        weights = _fit_ftrl(examples.filter(~is_calibration), idf, languages, config)
        logits = cls(languages, idf, weights)._logits(labelled_df.sparkSession)
        holdout = (
            examples.filter(is_calibration)
            .select("lang", logits.alias("logits"))
            .toArrow()
        )
        return cls(languages, idf, weights, _fit_temperature(holdout, languages))

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish this model as the current version at ``path``."""
        weights = to_list_array(
            np.arange(_FEATURES + 1) * len(self.languages), self.weights.ravel()
        )
        model_df = spark.createDataFrame(
            pa.table(
                {"feature": np.arange(_FEATURES), "idf": self.idf, "weights": weights}
            )
        )
        CommitLog(spark, path).publish(
            model_df.write.parquet,
            languages=self.languages,
            temperature=self.temperature,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load the current model version from ``path``."""
        folder, metadata = CommitLog(spark, path).published()
        table = spark.read.parquet(folder).toArrow().sort_by("feature")
        weights = (
            pc.list_flatten(table["weights"])
            .to_numpy()
            .reshape(_FEATURES, len(metadata["languages"]))
        )
        return cls(
            tuple(metadata["languages"]),
            table["idf"].to_numpy(),
            weights,
            metadata["temperature"],
        )

    def predict(self, documents: DataFrame) -> DataFrame:
        """Add or replace ``lang_pred`` and its probability ``score``, keeping all rows and other columns.

        Only ``text`` is used, and it is never truncated. Null texts and texts without letters get ``UNDETERMINED`` and
        a score of 0. Ties go to the language that sorts first, and empty input gives an empty result.
        """
        return self._judged(documents.drop("lang_pred", "score")).select(
            "row.*", "lang_pred", "score"
        )

    def keep_identified(
        self,
        documents: DataFrame,
        min_score: float,
        wanted: Sequence[str] | None = None,
    ) -> DataFrame:
        """Filter to rows predicted as a ``wanted`` language (default: any trained one) with at least ``min_score``."""
        is_allowed = col("lang_pred").isin(
            list(self.languages if wanted is None else wanted)
        )
        return (
            self._judged(documents)
            .filter(is_allowed & (col("score") >= min_score))
            .select("row.*")
        )

    def _judged(self, documents: DataFrame) -> DataFrame:
        logits = self._logits(documents.sparkSession)
        languages = lit(list(self.languages)).cast("array<string>")
        scored_df = documents.select(struct("*").alias("row"), logits.alias("logits"))
        is_classifiable = has_letter("row.text") & (size("logits") > 0)
        scored_df = scored_df.withColumns(
            {"top": array_max("logits"), "legible": is_classifiable}
        )
        prediction = element_at(
            languages, array_position("logits", col("top")).cast("int")
        )
        sum_exp = aggregate(
            "logits", lit(0.0), lambda acc, logit: acc + exp(logit - col("top"))
        )
        return scored_df.select(
            "row",
            when(col("legible"), prediction).otherwise(UNDETERMINED).alias("lang_pred"),
            when(col("legible"), 1 / sum_exp).otherwise(0.0).alias("score"),
        )

    def _logits(self, spark: SparkSession) -> Column:
        shared = spark.sparkContext.broadcast(
            (self.idf, np.ascontiguousarray(self.weights.T / self.temperature))
        )
        return map_text_slices(
            "text", partial(_logits, shared=shared), "array<double>", SLICE_BYTES // 4
        )


def has_letter(text_column: str) -> Column:
    """Return whether the text contains a letter in any script; false for null."""
    return coalesce(sanitize_utf8(text_column).rlike(r"\p{L}"), lit(False))


def _ngram_counts(
    texts: pa.LargeStringArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return n-gram feature indices, counts and row offsets in CSR layout. Every text has at least one feature."""
    texts = pad_texts(pc.utf8_lower(texts), " ", " " * (_LONGEST_NGRAM - 1))
    cleaned_bytes = utf8_buffers(texts)[0].tobytes().translate(
        _NON_LETTER_TO_SPACE
    ) + b" " * (_LONGEST_NGRAM - 1)
    code_points = np.frombuffer(cleaned_bytes.decode().encode("utf-32-le"), "<u4")
    lengths = pc.utf8_length(texts).to_numpy()
    base_keys = np.arange(len(texts) + 1, dtype=np.uint32) << _FEATURE_BITS
    row_bits = np.repeat(base_keys[:-1], lengths)
    last_positions = np.cumsum(lengths) - 1

    keys = np.empty((_LONGEST_NGRAM, len(row_bits)), np.uint32)
    hashes = np.zeros(len(row_bits), np.uint32)
    for offset in range(_LONGEST_NGRAM):
        hashes = (
            (hashes ^ (hashes >> 15)) + code_points[offset : offset + len(row_bits)]
        ) * np.uint32(0x9E3779B1)
        keys[offset] = row_bits | hashes >> (32 - _FEATURE_BITS)
    # The longest n-gram starting at a text's last padding character would include the first letter of the next text.
    keys[-1, last_positions] = keys[0, last_positions]

    keys = np.sort(keys, axis=None)
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    unique_keys = keys[starts]
    return (
        (unique_keys % _FEATURES).astype(np.intp),
        np.diff(starts, append=len(keys)),
        np.searchsorted(unique_keys, base_keys),
    )


def _tf_idf(
    texts: pa.LargeStringArray, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalised TF-IDF vectors with sublinear term frequency, in the same layout as ``_ngram_counts``."""
    features, counts, bounds = _ngram_counts(texts)
    values = (1 + np.log(counts)) * idf[features]
    return (
        features,
        values
        / np.repeat(np.sqrt(np.add.reduceat(values**2, bounds[:-1])), np.diff(bounds)),
        bounds,
    )


def _logits(texts: pa.LargeStringArray, shared: Broadcast) -> pa.ListArray:
    idf, language_weights = shared.value
    features, values, bounds = _tf_idf(texts, idf)
    logits = np.array(
        [
            np.add.reduceat(weights[features] * values, bounds[:-1])
            for weights in language_weights
        ]
    )
    return to_list_array(
        np.arange(len(texts) + 1) * len(language_weights), logits.T.ravel()
    )


def _compute_idf(df: DataFrame) -> np.ndarray:
    """Compute inverse document frequencies in a single scan. An extra feature holds the total document count."""

    def count_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        frequencies = np.zeros(_FEATURES + 1, np.int64)
        for batch in batches:
            for texts in slice_texts(batch["text"], SLICE_BYTES // 4):
                np.add.at(frequencies, _ngram_counts(texts)[0], 1)
            frequencies[-1] += len(batch)
        features = np.flatnonzero(frequencies)
        yield pa.record_batch({"feature": features, "rows": frequencies[features]})

    partial_counts = df.select("text").mapInArrow(
        count_frequencies, "feature long, rows long"
    )
    counts = (
        partial_counts.groupBy("feature").agg(F.sum("rows").alias("rows")).toArrow()
    )
    totals = np.zeros(_FEATURES + 1)
    totals[counts["feature"].to_numpy()] = counts["rows"].to_numpy()
    return (1 + np.log((1 + totals[-1]) / (1 + totals[:-1]))).astype(np.float32)


def _sample_by_language(
    df: DataFrame, text_counts: dict[str, int], config: TrainingConfig
) -> DataFrame:
    """Sample distinct, untruncated texts by hash before any shuffle, and assign a random ``rank`` per language.

    ``text_counts`` holds approximate counts per language. It must exclude duplicates, as they are sampled together.
    """
    quota = max(config.max_examples // len(text_counts), 1)
    rates = map_from_arrays(
        lit(list(text_counts)),
        lit([(1.25 * quota + 20) / n for n in text_counts.values()]),
    )
    sampled_df = df.withColumn(
        "lot", xxhash64(lit(config.seed), "text") / 2.0**64 + 0.5
    )
    sampled_df = sampled_df.filter(col("lot") < rates[col("lang")]).distinct()
    ranked_df = sampled_df.withColumn(
        "rank", row_number().over(Window.partitionBy("lang").orderBy("lot"))
    )
    return ranked_df.filter(col("rank") <= quota)


def _fit_ftrl(
    examples: DataFrame,
    idf: np.ndarray,
    languages: Sequence[str],
    config: TrainingConfig,
) -> np.ndarray:
    """Fit the weights with FTRL. In each epoch, shards train online from the broadcast state and emit their deltas."""
    num_shards = math.ceil(examples.count() / _EXAMPLES_PER_SHARD) or 1
    shards = examples.withColumn(
        "shard", pmod(xxhash64("lot"), lit(num_shards))
    ).groupBy("shard")
    state = np.zeros((_FEATURES, 2, len(languages)), np.float32)

    def train_shard(shard: pa.Table) -> pa.Table:
        idf_weights, initial_state = broadcast_state.value
        shard = shard.sort_by([("lot", "ascending"), ("lang", "ascending")])
        local_state = initial_state.copy()
        shard = shard.take(
            np.random.default_rng([config.seed, epoch]).permutation(len(shard))
        )
        labels = iter(shard["lang"].to_pylist())
        for texts in slice_texts(shard["text"].combine_chunks(), SLICE_BYTES // 4):
            features, values, bounds = _tf_idf(texts, idf_weights)
            for indices, tf_idf in zip(
                np.split(features, bounds[1:-1]), np.split(values, bounds[1:-1])
            ):
                local_state[indices] = _ftrl_update(
                    local_state[indices], tf_idf, languages.index(next(labels)), config
                )
        changed = np.flatnonzero(local_state != initial_state)
        return pa.table(
            {
                "cell": changed,
                "change": local_state.flat[changed] - initial_state.flat[changed],
            }
        )

    for epoch in range(config.epochs):
        broadcast_state = examples.sparkSession.sparkContext.broadcast((idf, state))
        deltas = shards.applyInArrow(train_shard, "cell long, change float")
        mean_deltas = (
            deltas.groupBy("cell")
            .agg((F.sum("change") / num_shards).alias("change"))
            .toArrow()
        )
        state.flat[mean_deltas["cell"].to_numpy()] += mean_deltas["change"].to_numpy()
        broadcast_state.unpersist()
    return config.weights(state[:, 0], state[:, 1])


def _ftrl_update(
    state: np.ndarray, values: np.ndarray, label: int, config: TrainingConfig
) -> np.ndarray:
    """Run one FTRL step on an example and return the updated state of its features."""
    z, n = state[:, 0], state[:, 1]
    weights = config.weights(z, n)
    errors = np.exp(_log_softmax(values @ weights))
    errors[label] -= 1
    gradient = np.outer(values, errors)
    new_n = n + gradient**2
    return np.stack(
        [z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / config.alpha * weights, new_n],
        axis=1,
    )


def _fit_temperature(holdout: pa.Table, languages: Sequence[str]) -> float:
    """Find the temperature that minimises log loss. Label smoothing keeps it from collapsing to zero."""
    if len(holdout) < 2 or len(languages) < 2:
        return 1.0
    logits = np.array(holdout["logits"].to_pylist())
    one_hot = np.array(holdout["lang"].to_pylist())[:, None] == np.array(languages)
    targets = np.where(one_hot, len(holdout) + 1, 1 / (len(languages) - 1)) / (
        len(holdout) + 2
    )
    return float(
        max(
            np.geomspace(0.05, 20, 241),
            key=lambda t: (targets * _log_softmax(logits / t)).sum(),
        )
    )


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    return logits - np.logaddexp.reduce(logits, axis=-1, keepdims=True)
