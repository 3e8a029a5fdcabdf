"""Test language identification on held-out texts in three synthetic languages, two of which are similar."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from nightyield.llm import language
from nightyield.llm.language import LanguageModel, TrainingConfig
from tests.building import make_df, values
from tests.llm.building import (
    EDGE_CASE_ROWS,
    make_documents,
    preserves_colliding_columns,
    random_text,
    with_colliding_columns,
)

pytestmark = pytest.mark.usefixtures("spark")

ALPHABETS = {"aa": "aaeeioklmnst", "bb": "aeiooukllmnrs", "cc": "абвгдеж"}
LABELLED_SCHEMA = "text string, lang string"


def make_examples(seeds: range) -> list[tuple]:
    indexed_langs = list(enumerate(ALPHABETS))
    return [
        (random_text(3 * seed + i, 1 + seed % 12, ALPHABETS[lang]), lang)
        for seed in seeds
        for i, lang in indexed_langs
    ]


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    edge_cases = [
        (None, "dd"),
        ("", "dd"),
        ("12 !", "dd"),
        ("unlabelled", None),
        *[("kalo", "aa")] * 300,
    ]
    return LanguageModel.fit(
        with_colliding_columns(
            make_df(LABELLED_SCHEMA, make_examples(range(1200)) + edge_cases)
        ),
        TrainingConfig(max_examples=3000),
    )


def test_held_out_predictions_are_accurate_and_calibrated(model):
    predictions = model.predict(
        make_df(LABELLED_SCHEMA, make_examples(range(2000, 2500)))
    ).toPandas()
    is_correct = predictions.lang == predictions.lang_pred
    assert is_correct.mean() > 0.93 and is_correct[predictions.lang == "cc"].all()
    assert (
        abs(predictions.score.mean() - is_correct.mean()) < 0.025
        and is_correct[predictions.score < 0.8].mean() < 0.85
    )


def test_save_and_load_preserves_predictions(spark, model, tmp_path):
    model.save(spark, str(tmp_path))
    df = make_df(LABELLED_SCHEMA, make_examples(range(3000, 3010)))
    assert values(LanguageModel.load(spark, str(tmp_path)).predict(df)) == values(
        model.predict(df)
    )


def test_model_is_sparse_and_excludes_languages_without_alphabetic_text(model):
    seen_features = model.idf < model.idf.max()
    assert (
        model.languages == tuple(ALPHABETS)
        and np.mean(model.weights[seen_features] == 0) > 0.2
    )


def test_scores_all_edge_case_rows_and_rejects_texts_without_letters(model):
    documents_df = make_documents(
        [*EDGE_CASE_ROWS, (1, "12 34 !"), (2, random_text(1, 100_000, ALPHABETS["bb"]))]
    )
    predictions_df = model.predict(model.predict(documents_df))
    actual = values(predictions_df, "doc_id", "lang_pred", "score")
    assert (
        preserves_colliding_columns(predictions_df)
        and len(actual) == len(EDGE_CASE_ROWS) + 2
        and all(0 <= row[2] <= 1 for row in actual)
    )
    assert [row for row in actual if row[1] == "und"] == [
        (doc_id, "und", 0) for doc_id in (1, 900, 901, 902)
    ]
    assert values(
        model.keep_identified(documents_df.where(col("doc_id") < 903), 0.6), "doc_id"
    ) == [(2,)]
    assert (
        values(
            model.keep_identified(
                documents_df.where(col("doc_id") < 903), 0.0, wanted=["aa"]
            ),
            "doc_id",
        )
        == []
    )


def test_duplicates_do_not_displace_training_examples_of_the_same_language(spark):
    duplicates_df = spark.range(300_000).select(
        lit("ёж").alias("text"), lit("cc").alias("lang")
    )
    fitted_model = LanguageModel.fit(
        make_df(LABELLED_SCHEMA, make_examples(range(100))).union(duplicates_df)
    )
    predictions = (
        fitted_model.predict(make_df(LABELLED_SCHEMA, make_examples(range(2000, 2200))))
        .where(col("lang") == "cc")
        .toPandas()
    )
    assert (predictions.lang_pred == "cc").all() and predictions.score.mean() > 0.9


def test_features_match_reference_character_ngram_tf_idf():
    texts = ["Abba, ab 12", "baab é", "b"]
    padded_texts = [
        " " + "".join(char if char.isalpha() else " " for char in text.lower()) + "  "
        for text in texts
    ]
    counts = [
        Counter(
            f"{text}  "[i : i + size] for i in range(len(text)) for size in (1, 2, 3)
        )
        for text in padded_texts
    ]
    # The last trigram, which is all padding, is counted as a single space.
    counts = [term_counts - Counter(["   "]) + Counter(" ") for term_counts in counts]
    doc_freqs = Counter(ngram for term_counts in counts for ngram in term_counts)

    idf = language._compute_idf(make_df("text string", [(text,) for text in texts]))
    _, feature_values, bounds = language._tf_idf(
        pa.array(texts, pa.large_string()), idf
    )
    for term_counts, actual in zip(counts, np.split(feature_values, bounds[1:-1])):
        raw_tf_idf = [
            (1 + math.log(count)) * (1 + math.log(4 / (1 + doc_freqs[ngram])))
            for ngram, count in term_counts.items()
        ]
        assert sorted(actual) == pytest.approx(
            sorted(value / math.hypot(*raw_tf_idf) for value in raw_tf_idf)
        )


def test_ftrl_update_minimises_cumulative_regularised_loss():
    config = TrainingConfig(l1=0.3)
    state = np.zeros((1, 2, 2))
    candidates = np.linspace(-3, 3, 60_001)
    # Track the loss for each candidate weight of the first language. The second language's weight is its negation.
    loss = (
        config.l1 * abs(candidates)
        + (config.l2 + config.beta / config.alpha) * candidates**2 / 2
    )
    weight = norm = 0.0
    for value, label in [
        (0.5, 0),
        (1.0, 0),
        (0.8, 0),
        (1.0, 1),
        (0.3, 1),
        (1.0, 1),
        (1.0, 1),
    ]:
        gradient = value * (1 / (1 + math.exp(-2 * weight * value)) - (label == 0))
        sigma = (math.hypot(norm, gradient) - norm) / config.alpha
        norm = math.hypot(norm, gradient)
        loss += gradient * candidates + sigma * (candidates - weight) ** 2 / 2
        weight = candidates[loss.argmin()]
        state = language._ftrl_update(state, np.array([value]), label, config)
        assert config.weights(*state[0]) == pytest.approx([weight, -weight], abs=1e-3)


def test_model_fitted_on_empty_input_predicts_undetermined():
    model = LanguageModel.fit(make_df(LABELLED_SCHEMA, []))
    assert values(
        model.predict(make_documents([(1, "word")])), "lang_pred", "score"
    ) == [("und", 0)]
    assert values(model.predict(make_documents([])), "score") == []
