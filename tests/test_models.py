"""Tests for demand models on synthetic data where each listing has a fixed base demand and bookings fall with price."""

import math
import random
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, LinearRegression
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    cos,
    exp,
    greatest,
    lit,
    sin,
    when,
)
from nightyield.jobs.scoring import predict_demand_curves
from nightyield.jobs.training import train_base_model, train_in_stages
from nightyield.models import (
    early_stopping,
    ensembles,
    feature_groups,
    local,
    selection,
)
from nightyield.models.demand import (
    Boosting,
    DemandModel,
    NewListingModel,
    TrainingSet,
    feature_importance,
    get_first_month_rows,
    fit_demand_model,
    predict_with_actuals,
    num_training_tasks,
)
from nightyield.models.selection import split_by_month
from nightyield.operators.history import build_model_features
from nightyield.session import checkpoint
from nightyield.sources.commits import CommitLog
from nightyield.sources.tables import Table
from tests.building import (
    NAN,
    history,
    make_history_row,
    make_request_row,
    make_requests,
    values,
)

SMALL_BOOSTING = Boosting(trees=4, learning_rate=0.6, max_depth=3)


def make_market_rows() -> list[dict]:
    rng, rows = random.Random(3), []
    for listing in range(240):
        beds = listing % 4 + 1
        neighbourhood = ["Quay", "Quay", "Rise", "Quay", None, f"Hamlet {listing % 5}"][
            listing % 6
        ]
        base_demand = rng.uniform(6, 24)
        for month in range(1, 7):
            markup = rng.uniform(0.7, 1.5)
            booked = min(31, max(0, round(base_demand / markup + rng.gauss(0, 1))))
            price = NAN if rng.random() < 0.02 else 50 * beds * markup
            room_type = "never seen" if (month, listing) == (6, 0) else "home"
            attributes = {
                "beds": beds,
                "neighbourhood_cleansed": neighbourhood,
                "room_type": room_type,
                "guests_included": listing % 3,
            }
            rows.append(
                make_history_row(listing, f"2020-0{month}", price, booked, **attributes)
            )
    return rows


def rmse(actual, predicted) -> float:
    return math.sqrt(np.mean((actual - predicted) ** 2))


def rmsle(results: pd.DataFrame) -> float:
    """Return the RMSLE, clipping predictions <= -1 to just above -1 and leaving other negatives unchanged."""
    return rmse(
        np.log1p(results.actual),
        np.log1p(results.pred.where(results.pred > -1, -0.999999)),
    )


def relative_rmse(results: pd.DataFrame) -> float:
    """Return the RMSE relative to that of the best constant baseline."""
    assert np.isfinite(results.pred).all()
    return rmse(results.actual, results.pred) / results.actual.std()


@pytest.fixture(scope="module")
def rows(spark):
    return checkpoint(build_model_features(history(make_market_rows())))


@pytest.fixture(scope="module")
def model(rows) -> DemandModel:
    return fit_demand_model(rows, SMALL_BOOSTING)


@pytest.fixture(scope="module")
def model_path(spark, model, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("model"))
    model.save(spark, path)
    return path


@pytest.fixture
def fitted_trees(monkeypatch) -> list[int]:
    """Record the tree count of each subsequent GBTRegressor.fit call."""
    tree_counts, original_fit = [], GBTRegressor.fit
    monkeypatch.setattr(
        GBTRegressor,
        "fit",
        lambda self, df: tree_counts.append(self.getMaxIter())
        or original_fit(self, df),
    )
    return tree_counts


def test_interrupted_training_resumes_from_last_commit_and_yields_same_model(
    spark, rows, tmp_path, fitted_trees
):
    def raise_interrupted(*_, **__):
        raise InterruptedError

    boosting = replace(SMALL_BOOSTING, trees=6, loss="squared_log")
    resumed_path = str(tmp_path / "a")
    baseline_path = str(tmp_path / "b")
    first_stage_report = values(
        train_in_stages(rows, boosting, resumed_path, stages=3, stop_after=1)
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CommitLog, "commit", raise_interrupted)
        train_in_stages(rows, boosting, resumed_path, stages=3)
    with pytest.raises(FileNotFoundError):
        DemandModel.load(spark, resumed_path)

    report = first_stage_report + values(
        train_in_stages(rows.repartition(3), boosting, resumed_path, stages=3)
    )
    assert [row[:4] for row in report] == [
        (1, 2, False, 1440),
        (2, 4, True, 1440),
        (3, 6, True, 1440),
    ]
    assert (
        values(train_in_stages(rows, boosting, resumed_path, stages=3)) == []
        and sum(fitted_trees) == 2 * 4
    )

    errors = [
        row[-1]
        for row in values(train_in_stages(rows, boosting, baseline_path, stages=3))
    ]
    assert [row[-1] for row in report] == pytest.approx(errors) and errors[0] > errors[
        1
    ] > errors[2]
    results, baseline_results = (
        predict_with_actuals(DemandModel.load(spark, path), rows)
        for path in (resumed_path, baseline_path)
    )
    assert values(results) == values(baseline_results)
    assert rmse(results.toPandas().actual, results.toPandas().pred) == pytest.approx(
        errors[2]
    )
    assert feature_importance(spark, resumed_path).agg(F.sum("gain_share")).first()[
        0
    ] == pytest.approx(1)


def test_staged_training_matches_single_fit(spark, rows, tmp_path, monkeypatch):
    monkeypatch.setattr(ensembles, "_TREES_PER_CHECKPOINT", 2)
    boosting = Boosting(trees=8, learning_rate=0.1, max_depth=3)
    train_in_stages(rows, boosting, str(tmp_path), stages=2)
    staged_model = DemandModel.load(spark, str(tmp_path))
    baseline_model = fit_demand_model(rows, boosting)
    assert staged_model.regressor.treeWeights == baseline_model.regressor.treeWeights
    actual, expected = (
        [row[-1] for row in values(predict_with_actuals(model, rows))]
        for model in (staged_model, baseline_model)
    )
    assert actual == pytest.approx(expected, abs=1e-9)


def test_continued_boosting_matches_single_fit_with_sampled_splits(spark):
    sinusoids = spark.range(40_000, numPartitions=2).select(
        sin("id").alias("x"), cos(col("id") * 7).alias("y")
    )
    features = array_to_vector(array("x", "y"))
    label = exp("x") * col("y") + col("x")
    vectors = checkpoint(
        sinusoids.select(
            features.alias("features"), label.alias("label"), lit(0.0).alias("score")
        )
    )
    baseline_model = SMALL_BOOSTING.regressor(3).fit(vectors)
    first_tree = ensembles.concat_ensembles(baseline_model, count=1)
    remaining_trees = ensembles.further_trees(
        ensembles.add_to_score(vectors, first_tree), SMALL_BOOSTING.regressor(2)
    )
    comparison_df = baseline_model.transform(
        ensembles.add_to_score(
            vectors, ensembles.concat_ensembles(first_tree, remaining_trees)
        )
    )
    assert comparison_df.where(F.abs(col("score") - col("prediction")) > 1e-9).isEmpty()


def test_staged_training_restarts_when_data_or_config_changes(rows, tmp_path):
    two_tree_config = replace(SMALL_BOOSTING, trees=2)
    for train_df, boosting in [
        (rows, two_tree_config),
        (rows.withColumn("beds", rows.beds + 1), two_tree_config),
        (rows, replace(two_tree_config, seed=1)),
    ]:
        report = train_in_stages(
            train_df, boosting, str(tmp_path), stages=2, stop_after=1
        )
        assert values(report, "stage", "resumed") == [(1, False)]
    with pytest.raises(ValueError, match="equal stages"):
        train_in_stages(rows, SMALL_BOOSTING, str(tmp_path), stages=3)


def test_save_load_round_trip_preserves_predictions(spark, rows, model, model_path):
    assert values(
        predict_with_actuals(DemandModel.load(spark, model_path), rows)
    ) == values(predict_with_actuals(model, rows))


def test_model_is_invariant_to_row_order_and_duplicates(rows, model):
    shuffled_df = build_model_features(
        history(
            random.Random(4).sample(
                make_market_rows() * 2, k=2 * len(make_market_rows())
            )
        ).repartition(5)
    )
    assert values(
        predict_with_actuals(fit_demand_model(shuffled_df, SMALL_BOOSTING), rows)
    ) == values(predict_with_actuals(model, rows))


def test_predicted_demand_decreases_with_price(model_path):
    requests_df = make_requests(
        make_request_row(i, i, "2020-07", 40 * (i % 4 + 1), beds=i % 4 + 1)
        for i in range(0, 250, 5)
    )
    booked = (
        predict_demand_curves(requests_df, history(make_market_rows()), model_path)
        .toPandas()
        .groupby("grid_pos")
        .booked.mean()
    )
    assert booked.is_monotonic_decreasing and booked[10] < 0.9 * booked[0]


def test_feature_importance_identifies_known_signals(spark, model, model_path):
    importance = feature_importance(spark, model_path).toPandas().set_index("feature")
    assert len(importance) == 59 and importance.gain_share.sum() == pytest.approx(1)
    assert (
        importance.split_count.sum()
        == (model.regressor.totalNumNodes - SMALL_BOOSTING.trees) / 2
    )
    assert (
        importance.ranking.tolist()
        == importance.split_count.rank(method="min", ascending=False).tolist()
    )
    assert importance.loc["year_end"].tolist()[:2] == [0, 0]
    assert {name.split("_")[0] for name in importance.gain_share.nlargest(2).index} == {
        "booked",
        "price",
    }


@pytest.mark.parametrize(
    "regressor",
    [
        lambda: replace(SMALL_BOOSTING, loss="squared_log"),
        lambda: DecisionTreeRegressor(maxDepth=6),
        LinearRegression,
    ],
    ids=["boosted", "tree", "linear"],
)
def test_regressor_beats_constant_baseline_on_test_month(
    spark, rows, regressor, tmp_path
):
    trial = selection.train_and_predict(split_by_month(rows, "2020-06"), regressor())
    assert "room_type=never seen" not in trial.model.encoder.indicators
    assert (
        trial.results.count() == 240 and relative_rmse(trial.results.toPandas()) < 0.7
    )
    trial.model.save(spark, str(tmp_path))
    assert values(
        predict_with_actuals(DemandModel.load(spark, str(tmp_path)), rows)
    ) == values(predict_with_actuals(trial.model, rows))


def test_load_rejects_non_mllib_model_class(spark, tmp_path):
    CommitLog(spark, str(tmp_path)).publish(regressor=["os", "path"])
    with pytest.raises(ValueError, match="no model of MLlib"):
        DemandModel.load(spark, str(tmp_path))


def test_feature_hashing_bounds_vector_size_and_task_count_scales_with_data_size(
    spark, rows, tmp_path
):
    high_cardinality_df = rows.withColumn("neighbourhood", concat("id", "year_month"))
    fit_demand_model(high_cardinality_df, replace(SMALL_BOOSTING, hash_buckets=8)).save(
        spark, str(tmp_path)
    )
    model = DemandModel.load(spark, str(tmp_path))
    assert (
        len(model.encoder.categories["neighbourhood"]) == 8
        and relative_rmse(predict_with_actuals(model, high_cardinality_df).toPandas())
        < 0.7
    )
    assert [
        num_training_tasks(500_000, num_features) for num_features in (1, 100, 10_000)
    ] == [1, 25, 100]


def test_negative_predictions_are_evaluated_unless_floored_at_zero(
    spark, rows, tmp_path
):
    # Mostly zero labels and a high learning rate make the model overshoot into negative predictions.
    sparse_df = checkpoint(
        rows.withColumn("booked", greatest(col("booked") - 20, lit(0)))
    )
    split = split_by_month(sparse_df, "2020-06", "2020-05")
    boosting = Boosting(trees=3, learning_rate=2.0, max_depth=3)
    trial = selection.tune(split, boosting, depths=[3], losses=["squared"])
    results = predict_with_actuals(trial.model, split.validation).toPandas()
    assert (results.pred < -1).any() and results.pred.between(-0.999, -0.001).any()

    train_base_model(sparse_df, boosting, str(tmp_path), "2020-05", "2020-06")
    curve = [
        error
        for _, error in values(
            Table(spark, str(tmp_path / "learning_curve")).read(), "round", "val_rmsle"
        )
    ]
    assert curve[-1] == pytest.approx(
        rmsle(results)
    ) and trial.results.first().val_rmsle == pytest.approx(curve[-1])

    replace(trial.model, floor_at_zero=True).save(spark, str(tmp_path))
    floored_results = predict_with_actuals(
        DemandModel.load(spark, str(tmp_path)), split.validation
    ).toPandas()
    assert floored_results.pred.tolist() == results.pred.clip(0).tolist()


def test_only_informative_feature_group_improves_validation_error(
    spark, rows, tmp_path
):
    extra_columns = {
        name: lit(0)
        for group in feature_groups.GROUPS.values()
        for name in group.numeric
    }
    null_string = lit(None).cast("string")
    extra_columns |= {
        name: null_string
        for group in feature_groups.GROUPS.values()
        for name in group.categorical
    }
    informative_amenities = when(
        col("booked") > 15, array(lit("pool"), lit("pool"), "year_month")
    )
    extra_columns |= {"amenities": informative_amenities, "city": lit("Quayside")}
    comparison_df = feature_groups.compare_groups(
        rows.withColumns(extra_columns),
        replace(SMALL_BOOSTING, trees=1),
        "2020-03",
        str(tmp_path),
    )
    results_by_group = {
        row[0]: row[1:] for row in values(comparison_df.drop("val_rmsle"))
    }
    assert (
        results_by_group.pop("amenities")[:3] == (3, 480, 240)
        and comparison_df.where(col("gain") > 0.05).count() == 1
    )
    feature_counts = {"base": 0, "host": 3, "places": 1, "activity": 2}
    assert results_by_group == {
        name: (num_features, 480, 240, pytest.approx(0))
        for name, num_features in feature_counts.items()
    }
    assert (
        "amenities=pool"
        in DemandModel.load(spark, str(tmp_path / "amenities")).encoder.indicators
    )


def test_backtest_does_not_leak_test_month_labels(rows):
    first_quarter_df = rows.where(col("year_month") <= "2020-03")
    results = selection.rolling_backtest(first_quarter_df, SMALL_BOOSTING)
    assert values(results.select("year_month", "train_rows").distinct()) == [
        ("2020-02", 240),
        ("2020-03", 480),
    ]
    relabelled_df = first_quarter_df.withColumn(
        "booked", when(col("year_month") == "2020-03", 0).otherwise(rows.booked)
    )
    assert values(
        selection.rolling_backtest(relabelled_df, SMALL_BOOSTING).drop("actual")
    ) == values(results.drop("actual"))


def test_early_stopping_respects_patience_and_returns_best_model(
    rows, monkeypatch, fitted_trees
):
    monkeypatch.setattr(early_stopping, "_TREES_PER_PASS", 2)
    split = split_by_month(rows, "2020-06", "2020-05")
    boosting = Boosting(trees=32, learning_rate=1.6, max_depth=3)
    fit_result = early_stopping.fit_with_early_stopping(split, boosting, 2)
    assert len(fit_result.validation_rmsle) == fit_result.best_round + 2 < 32
    assert fit_result.validation_rmsle[fit_result.best_round - 1] == min(
        fit_result.validation_rmsle
    )

    # Training continued past the first batch of trees, evaluated every fitted tree, and refitted none.
    num_rounds = len(fit_result.train_rmsle)
    assert fitted_trees[0] == 4 < num_rounds == sum(fitted_trees)

    last_round_model = fit_demand_model(
        split.train, replace(boosting, trees=num_rounds)
    )
    for fitted_model, round_index in (
        (fit_result.model, fit_result.best_round - 1),
        (last_round_model, -1),
    ):
        for split_df, errors in (
            (split.train, fit_result.train_rmsle),
            (split.validation, fit_result.validation_rmsle),
        ):
            results = predict_with_actuals(fitted_model, split_df).toPandas()
            assert rmsle(results) == pytest.approx(errors[round_index])


def test_early_stopping_respects_round_limit_and_model_can_be_saved(
    spark, rows, tmp_path
):
    fit_result = early_stopping.fit_with_early_stopping(
        split_by_month(rows, "2020-06", "2020-05"), SMALL_BOOSTING
    )
    curve = fit_result.learning_curve(spark).toPandas()
    assert (
        curve["round"].tolist() == [1, 2, 3, 4]
        and curve.is_best.sum() == 1
        and set(curve.round_limit) == {4}
    )
    fit_result.model.save(spark, str(tmp_path))
    reloaded_model = DemandModel.load(spark, str(tmp_path))
    assert values(predict_with_actuals(reloaded_model, rows)) == values(
        predict_with_actuals(fit_result.model, rows)
    )


def test_tuning_evaluates_only_best_model_on_test_set(rows):
    split = split_by_month(rows, "2020-06", "2020-05")
    trial = selection.tune(split, replace(SMALL_BOOSTING, trees=2), depths=[4, 1])
    metrics = trial.results.toPandas()
    assert (
        metrics.is_best.tolist()
        == metrics.test_rmsle.notna().tolist()
        == list(metrics.val_rmsle == metrics.val_rmsle.min())
    )
    results = predict_with_actuals(trial.model, split.test).toPandas()
    assert metrics.test_rmsle.max() == pytest.approx(rmsle(results))


def test_local_model_depends_only_on_its_neighbourhood_regardless_of_sharding(
    spark, rows, monkeypatch, tmp_path
):
    split = split_by_month(rows, "2020-06")
    local.LocalModels.fit(split.train, SMALL_BOOSTING, min_rows=200).save(
        spark, str(tmp_path)
    )
    models = local.LocalModels.load(spark, str(tmp_path))
    results = predict_with_actuals(
        models, split.test, "neighbourhood", "model_level", "train_rows"
    ).toPandas()
    neighbourhoods_by_model = (
        results.groupby(["model_level", "train_rows"]).neighbourhood.agg(set).to_dict()
    )
    assert neighbourhoods_by_model == {
        ("local", 600): {"Quay"},
        ("local", 200): {"Rise"},
        ("global", 1200): {None, *(f"Hamlet {i}" for i in range(5))},
    }
    assert relative_rmse(results[results.model_level == "local"]) < 0.6
    high_demand_df = split.test.where(col("neighbourhood") == "Quay").withColumn(
        "booked_lag_1", lit(500)
    )
    assert models.predict(high_demand_df).where(col("pred") <= 31).isEmpty()

    monkeypatch.setattr(local, "_ROWS_PER_SHARD", 70)
    quay_train_df = split.train.where(col("neighbourhood") == "Quay")
    quay_only_models = local.LocalModels.fit(
        quay_train_df, replace(SMALL_BOOSTING, trees=1), min_rows=200
    )
    expected_coefficients = (
        models.local.where(col("neighbourhood") == "Quay").first().coefficients
    )
    assert quay_only_models.local.first().coefficients == pytest.approx(
        expected_coefficients, abs=1e-6
    )


def test_local_model_terms_are_passed_as_scalar_columns(rows, monkeypatch):
    captured_dtypes = []
    original_fit = local.fit_groups
    monkeypatch.setattr(
        local,
        "fit_groups",
        lambda terms, *args: captured_dtypes.extend(terms.dtypes)
        or original_fit(terms, *args),
    )
    models = local.LocalModels.fit(rows, replace(SMALL_BOOSTING, trees=1), min_rows=500)
    assert [name for name, dtype in captured_dtypes if dtype.startswith("array")] == [
        "_indicators"
    ]
    results = predict_with_actuals(
        models, rows.where(col("neighbourhood") == "Quay")
    ).toPandas()
    assert results.pred.mean() == pytest.approx(results.actual.mean())


def test_new_listing_model_uses_only_host_provided_features(rows):
    model = NewListingModel.fit(rows.where(col("id") < 180))
    first_month_df = get_first_month_rows(rows.where(col("id") >= 180))
    assert values(first_month_df.select("year_month").distinct()) == [("2020-01",)]
    assert (
        relative_rmse(
            predict_with_actuals(model, rows.where(col("id") >= 180)).toPandas()
        )
        < 0.95
    )
    history_features = {
        "booked_lag_1": lit(31),
        "number_of_reviews": lit(500),
        "host_is_superhost": lit(1),
    }
    established_df = first_month_df.withColumns(history_features)
    assert values(predict_with_actuals(model, established_df)) == values(
        predict_with_actuals(model, first_month_df)
    )


def test_new_listing_model_is_price_sensitive_at_large_currency_scale(rows):
    scaled_df = rows.withColumn("txn_price", col("txn_price") * 15000)
    model = NewListingModel.fit(scaled_df)
    baseline_df, doubled_price_df = (
        model.predict(scaled_df.withColumn("txn_price", col("txn_price") * rate))
        for rate in (1, 2)
    )
    assert (
        doubled_price_df.agg(avg("pred")).first()[0]
        < 0.7 * baseline_df.agg(avg("pred")).first()[0]
    )


def test_training_rejects_empty_input_and_unsupported_loss(rows):
    with pytest.raises(ValueError, match="No rows"):
        fit_demand_model(rows.limit(0), SMALL_BOOSTING)
    with pytest.raises(ValueError, match="loss"):
        Boosting(loss="absolute")
