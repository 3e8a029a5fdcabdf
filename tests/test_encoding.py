"""Tests for time-based splits and feature encoding."""

import pytest
from pyspark.sql.functions import col, lit

from nightyield.models.encoding import MISSING, FeatureEncoder
from nightyield.models.selection import split_by_month
from tests.building import column, make_df, values

pytestmark = pytest.mark.usefixtures("spark")

INPUT_SCHEMA = "at int, size double, flag boolean, kind string, area string"


def test_split_by_month_is_chronological():
    df = make_df("year_month string", [(f"2020-0{month}",) for month in range(1, 7)])
    assert column(split_by_month(df, "2020-03").rows, "split") == [
        "train",
        "train",
        "test",
    ]
    assert values(split_by_month(df, "2020-05", "2020-02").rows) == [
        ("2020-01", "train"),
        ("2020-02", "val"),
        ("2020-05", "test"),
    ]
    with pytest.raises(ValueError, match="ends before"):
        split_by_month(df, "2020-07")
    with pytest.raises(ValueError, match="must precede"):
        split_by_month(df, "2020-03", "2020-03")


def test_one_hot_encoding_uses_code_point_order_and_ignores_unseen_categories(
    spark, tmp_path
):
    train_rows = [
        (0, 1.0, True, kind, "x") for kind in ["b", "a", "B", "😀", "Ａ", None]
    ]
    FeatureEncoder.fit(
        make_df(INPUT_SCHEMA, train_rows), ["size", "flag"], ["kind", "area"]
    ).save(spark, str(tmp_path))
    encoder = FeatureEncoder.load(spark, str(tmp_path))
    assert encoder.feature_names == [
        "size",
        "flag",
        "kind=B",
        "kind=a",
        "kind=b",
        "kind=Ａ",
        "kind=😀",
        "area=x",
    ]

    df = make_df(INPUT_SCHEMA, [(0, 2.5, True, "a", "x"), (1, None, False, "z", None)])
    vectors = [
        vector.toArray().tolist()
        for vector in column(encoder.encode(df), "features", by="at")
    ]
    assert vectors == [[2.5, 1, 0, 1, 0, 0, 0, 1], [MISSING, 0, 0, 0, 0, 0, 0, 0]]
    slots = values(encoder.with_slots(df), "at", "kind_slot", "area_slot", "width")
    assert slots == [(0, 1, 5, 6), (1, None, None, 6)]
    summary_df = encoder.describe(
        encoder.encode(df).select(lit("all").alias("part"), "features"), by="part"
    )
    assert values(summary_df.drop("part"))[:4] == [
        (0, "size", 1, 1, 2.5),
        (1, "flag", 0, 1, 0.5),
        (2, "kind=B", 0, 0, 0),
        (3, "kind=a", 0, 1, 0.5),
    ]


def test_all_null_categorical_columns_add_no_features():
    df = make_df(INPUT_SCHEMA, [(0, 1.0, None, None, None)])
    encoder = FeatureEncoder.fit(df, ["size"], ["kind", "area"])
    assert encoder.encode(df).first().features.toArray().tolist() == [1]
    assert values(encoder.with_slots(df), "kind_slot", "width") == [(None, 0)]


def test_imputation_uses_training_median_and_adds_missing_indicators():
    train_df = make_df(
        INPUT_SCHEMA, [(0, size, None, "a", None) for size in (1.0, 5.0, 900.0, None)]
    )
    encoder = FeatureEncoder.fit(train_df, ["size", "flag"], ["kind"], impute=True)
    assert encoder.feature_names == [
        "size",
        "flag",
        "kind=a",
        "size missing",
        "flag missing",
    ]
    assert encoder.encode(
        train_df.filter(col("size").isNull())
    ).first().features.toArray().tolist() == [5, 0, 1, 1, 1]


def test_exceeding_max_indicators_raises_instead_of_truncating():
    with pytest.raises(ValueError, match="too many"):
        FeatureEncoder.fit(
            make_df(INPUT_SCHEMA, [(0, 1.0, None, "a", "b")]),
            ["size"],
            ["kind", "area"],
            max_indicators=1,
        )
