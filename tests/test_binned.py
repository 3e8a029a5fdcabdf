"""Tests comparing binned gradient boosting with MLlib's implementation on synthetic training data."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql.functions import coalesce, col, get, lit, when

from nightyield.jobs.scoring import predict_demand_curves
from nightyield.jobs.training import train_in_stages
from nightyield.models import binned, demand
from nightyield.models.demand import Boosting, DemandModel, TrainingSet
from nightyield.models.early_stopping import fit_with_early_stopping
from nightyield.models.selection import split_by_month, tune
from nightyield.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from nightyield.session import stage_as_parquet
from tests.building import (
    history,
    make_history_row,
    make_request_row,
    make_requests,
    values,
)

SMALL_BOOSTING = Boosting(trees=3, learning_rate=0.6, max_depth=3)


@pytest.fixture(scope="module")
def rows(spark):
    """Return a training set larger than the sample used to compute split thresholds."""
    rng, num_rows = np.random.default_rng(5), 18_000
    price = rng.normal(100, 30, num_rows)
    beds = rng.integers(0, 5, num_rows)
    area = rng.integers(0, 4, num_rows)
    price_missing = rng.random(num_rows) < 0.1
    has_pool = rng.random(num_rows) < 0.3
    booked = (
        np.where(price_missing, 5, 22 - price / 10)
        + beds
        + 6 * (area == 1)
        + 5 * has_pool
        + rng.normal(0, 1, num_rows)
    )
    data = {
        "id": np.arange(num_rows) // 6,
        "year_month": [f"2020-0{i % 6 + 1}" for i in range(num_rows)],
        "txn_price": pa.array(price, mask=price_missing),
        "beds": beds,
        "year_start": rng.random(num_rows) < 0.5,
        "neighbourhood": [["Quay", "Rise", "Vale", None][i] for i in area],
        "amenities": [
            ["pool", "wifi", "pool"] if pool else [["wifi"], None][i % 2]
            for i, pool in enumerate(has_pool)
        ],
        "booked": booked.round().clip(0).astype(int),
    }
    defaults = dict.fromkeys(NUMERIC_FEATURES, lit(0)) | dict.fromkeys(
        CATEGORICAL_FEATURES, lit("home")
    )
    missing_columns = {
        name: value for name, value in defaults.items() if name not in data
    }
    return stage_as_parquet(
        spark.createDataFrame(pa.table(data)).withColumns(missing_columns)
    )


def force_binned_fit(monkeypatch) -> None:
    """Route every training set to the binned learner and fail the test if MLlib's fit is called."""
    monkeypatch.setattr(demand, "_BINNED_CELLS", 0)
    monkeypatch.setattr(
        GBTRegressor, "fit", lambda *_: pytest.fail("A large set was fitted on vectors")
    )


def get_saved_nodes(spark, model: DemandModel, model_dir) -> np.ndarray:
    """Save the regressor and return the persisted statistics and split of each tree node."""
    model.regressor.save(str(model_dir))
    nodes_df = spark.read.parquet(f"{model_dir}/data").select("treeID", "nodeData.*")
    split_columns = [
        "split.featureIndex",
        coalesce(get("split.leftCategoriesOrThreshold", 0), lit(0)).alias("cut"),
    ]
    return np.array(
        values(
            nodes_df.select(
                "treeID",
                "id",
                "prediction",
                "impurity",
                "rawCount",
                "gain",
                *split_columns,
            )
        )
    )


@pytest.mark.parametrize(
    ("loss", "hash_buckets"), [("squared", None), ("squared_log", 16)]
)
def test_binned_fit_matches_mllib_trees(
    spark, rows, monkeypatch, tmp_path, loss, hash_buckets
):
    monkeypatch.setattr(binned, "_TREES_PER_CHECKPOINT", 2)
    monkeypatch.setattr(binned, "_ROWS_PER_TASK", (4_000, 5_000))
    monkeypatch.setattr(binned, "_PARTIAL_SUMS", 2)
    monkeypatch.setattr(binned, "_BINS_PER_PASS", 100)
    training_set = TrainingSet.prepare(
        rows,
        categorical=(*CATEGORICAL_FEATURES, "amenities"),
        hash_buckets=hash_buckets,
    )
    expected = training_set.boost(replace(SMALL_BOOSTING, loss=loss))
    force_binned_fit(monkeypatch)
    actual = training_set.boost(replace(SMALL_BOOSTING, loss=loss))
    assert actual.regressor.treeWeights == expected.regressor.treeWeights
    assert get_saved_nodes(spark, actual, tmp_path / "a") == pytest.approx(
        get_saved_nodes(spark, expected, tmp_path / "b"), abs=1e-9
    )


def test_binned_fit_includes_rows_with_duplicate_or_null_keys(rows, monkeypatch):
    force_binned_fit(monkeypatch)
    null_id_df = rows.withColumns(
        {"id": lit(None).cast("long"), "year_month": lit("2020-01")}
    )
    results = demand.predict_with_actuals(
        demand.fit_demand_model(null_id_df, replace(SMALL_BOOSTING, trees=1)), rows
    ).toPandas()
    assert results.pred.mean() == pytest.approx(results.actual.mean())
    assert (results.actual - results.pred).std() < 0.7 * results.actual.std()


def test_binned_fit_rejects_null_labels(rows, monkeypatch):
    force_binned_fit(monkeypatch)
    with pytest.raises(Exception, match="must be finite"):
        demand.fit_demand_model(
            rows.withColumn("booked", when(col("id") > 0, col("booked"))),
            SMALL_BOOSTING,
        )


def test_tuning_bins_training_set_once_for_all_configs(rows, monkeypatch):
    split = split_by_month(rows, "2020-06", "2020-05")
    store_calls = []
    original_store = binned.BinnedLearner.store
    expected = values(tune(split, SMALL_BOOSTING, depths=(1, 3)).results)
    force_binned_fit(monkeypatch)
    monkeypatch.setattr(
        binned.BinnedLearner,
        "store",
        lambda *args: store_calls.append(args) or original_store(*args),
    )
    assert values(tune(split, SMALL_BOOSTING, depths=(1, 3)).results) == [
        pytest.approx(row) for row in expected
    ]
    assert len(store_calls) == 1


def test_binned_fit_resumes_from_saved_model_without_per_tree_mllib_fit(
    spark, rows, monkeypatch, tmp_path
):
    baseline_model = demand.fit_demand_model(rows, SMALL_BOOSTING)
    path = str(tmp_path / "model")
    train_in_stages(rows, SMALL_BOOSTING, path, stages=3, stop_after=1)
    force_binned_fit(monkeypatch)
    train_in_stages(rows, SMALL_BOOSTING, path, stages=3, stop_after=2)
    report = values(
        train_in_stages(rows.repartition(3), SMALL_BOOSTING, path, stages=3)
    )
    results = demand.predict_with_actuals(baseline_model, rows).toPandas()
    assert report == [
        (
            3,
            3,
            True,
            18_000,
            pytest.approx(((results.actual - results.pred) ** 2).mean() ** 0.5),
        )
    ]
    actual = get_saved_nodes(spark, DemandModel.load(spark, path), tmp_path / "a")
    assert actual == pytest.approx(
        get_saved_nodes(spark, baseline_model, tmp_path / "b"), abs=1e-9
    )


def test_binned_early_stopping_matches_mllib_learning_curve(rows, monkeypatch):
    is_unlabelled = (col("year_month") == "2020-05") & (col("id") < 9)
    split = split_by_month(
        rows.withColumn("booked", when(~is_unlabelled, col("booked"))),
        "2020-06",
        "2020-05",
    )
    expected = fit_with_early_stopping(split, SMALL_BOOSTING, patience=1)
    force_binned_fit(monkeypatch)
    actual = fit_with_early_stopping(split, SMALL_BOOSTING, patience=1)
    assert actual.best_round == expected.best_round == 3
    assert actual.train_rmsle == pytest.approx(expected.train_rmsle)
    assert actual.validation_rmsle == pytest.approx(expected.validation_rmsle)


def test_saved_binned_model_matches_mllib_demand_curves(
    spark, rows, monkeypatch, tmp_path
):
    history_df = history(make_history_row(i, "2020-06", 60, 10) for i in range(5))
    requests_df = make_requests(
        make_request_row(i, i, "2020-07", 70, beds=i) for i in range(5)
    )
    expected = values(
        predict_demand_curves(
            requests_df, history_df, demand.fit_demand_model(rows, SMALL_BOOSTING)
        )
    )
    force_binned_fit(monkeypatch)
    demand.fit_demand_model(rows, SMALL_BOOSTING).save(spark, str(tmp_path))
    assert (
        len(expected) == 55
        and values(predict_demand_curves(requests_df, history_df, str(tmp_path)))
        == expected
    )
