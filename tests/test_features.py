"""Tests for history, request and candidate price features."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import col

from nightyield.operators import relational
from nightyield.operators.history import (
    compute_feature_drift,
    fill_missing_months,
    build_model_features,
    get_price_series,
    build_request_features,
)
from nightyield.operators.holidays import build_holiday_features
from nightyield.operators.panel import build_packed_panel
from nightyield.operators.pricing import build_candidate_features
from nightyield.schemas import (
    FEATURE_TABLES,
    FORECAST_REQUEST_SCHEMA,
    MODEL_COLUMNS,
    NUMERIC_FEATURES,
    RAW_LISTING_SCHEMA,
)
from tests.building import (
    NAN,
    column,
    make_calendar_rows,
    make_df,
    history,
    make_history_row,
    physical_plan,
    make_raw_calendar,
    make_raw_listings,
    make_request_row,
    make_requests,
    values,
    make_listing_row,
)

pytestmark = pytest.mark.usefixtures("spark")

SERIES = [
    make_history_row(1, "2020-01", 100, 10),
    make_history_row(1, "2020-02", 120, 20),
    make_history_row(1, "2020-03", 90, 5),
    make_history_row(1, "2020-05", NAN, 8),
    make_history_row(1, "2020-06", 110, 30),
]


def test_schemas_have_expected_column_counts():
    assert [
        len(RAW_LISTING_SCHEMA),
        len(FORECAST_REQUEST_SCHEMA),
        len(MODEL_COLUMNS),
        len(NUMERIC_FEATURES),
    ] == [75, 41, 62, 54]
    assert [len(columns) + 2 for columns in FEATURE_TABLES.values()] == [
        18,
        15,
        12,
        8,
        13,
        12,
        15,
        7,
    ]


def test_lags_use_observed_rows_and_medians_require_three_values():
    stale_snapshot = make_history_row(1, "2020-02", 999, 31, day=1)
    features = build_model_features(
        history([*reversed(SERIES), *SERIES, stale_snapshot])
    )
    assert values(
        features,
        "year_month",
        "price_lag_1",
        "price_ma_3",
        "booked_lag1_minus_lag3",
        "booked_lag1_ma3",
    ) == [
        ("2020-01", None, None, None, None),
        ("2020-02", 100, None, None, None),
        ("2020-03", 120, 100, None, None),
        ("2020-05", 90, None, -5, 10),
        ("2020-06", None, None, -12, 8),
    ]


def test_features_do_not_leak_current_month_bookings():
    modified_series = [*SERIES[:-1], make_history_row(1, "2020-06", 110, 0)]
    before, after = (
        build_model_features(history(rows)).drop("booked")
        for rows in (SERIES, modified_series)
    )
    assert values(before) == values(after)


def test_model_features_are_anchored_to_month_start():
    rows = [
        make_history_row(
            1,
            "2020-01",
            100,
            1,
            day=20,
            host_since=date(2019, 12, 15),
            guests_included=0,
        )
    ]
    rows += [
        make_history_row(
            1,
            "2020-12",
            100,
            1,
            day=31,
            host_since=date(2019, 12, 15),
            guests_included=4,
        )
    ]
    columns = [
        "year_month",
        "host_months",
        "year_start",
        "year_end",
        "quarter",
        "price_per_guest",
    ]
    assert values(build_model_features(history(rows)), *columns) == [
        ("2020-01", 0, True, False, 1, None),
        ("2020-12", 11, False, False, 4, 25),
    ]


def test_requests_override_history_and_feed_subsequent_lags():
    request_rows = [
        make_request_row(1, 1, "2020-03", 500),
        make_request_row(2, 1, "2020-03", 95),
        make_request_row(3, 1, "2020-04", 70),
    ]
    features = build_request_features(
        make_requests(
            [*request_rows, *request_rows, make_request_row(4, 2, "2020-07", NAN)]
        ),
        history(SERIES),
    )
    assert features.columns == list(MODEL_COLUMNS)
    columns = [
        "id",
        "year_month",
        "txn_price",
        "price_lag_1",
        "booked",
        "booked_lag_1",
        "booked_lag_3",
    ]
    assert values(features, *columns) == [
        (1, "2020-03", 95, 120, None, 20, None),
        (1, "2020-04", 70, 95, None, None, 10),
        (2, "2020-07", None, None, None, None, None),
    ]


def test_accepts_uppercase_columns_without_request_id_or_scraped_date():
    def to_raw_schema(df):
        return df.select(
            *(col(name).cast("string").alias(name.upper()) for name in df.columns)
        )

    requests_df = to_raw_schema(
        make_requests([make_request_row(1, 1, "2020-07", 130)] * 2).drop("request_id")
    )
    features = build_request_features(
        requests_df, to_raw_schema(history(SERIES).drop("scraped_date"))
    )
    assert values(features, "price_minus_lag_1", "booked_lag_1") == [(20, 30)]


def test_candidate_lags_are_independent_of_grid_price():
    request_rows = [
        make_request_row(1, 1, "2020-03", 100.4),
        make_request_row(2, 1, "2020-04", 50),
        make_request_row(3, 2, "2020-04", NAN),
    ]
    candidates = build_candidate_features(make_requests(request_rows), history(SERIES))
    lags = candidates.select(
        "year_month", "price_lag_1", "price_lag_2", "booked_lag_1"
    ).distinct()
    assert values(lags) == [("2020-03", 120, 100, 20), ("2020-04", 100.4, 120, None)]
    march_candidates = candidates.filter(col("year_month") == "2020-03")
    assert (
        column(march_candidates, "price_ma_3", by="grid_pos") == [100, 110] + [120] * 9
    )


def test_missing_months_forward_fill_price_only():
    rows = [
        make_history_row(1, "2018-10", 80, 3),
        make_history_row(1, "2018-11", None, 4),
        make_history_row(1, "2019-02", 90, 5),
    ]
    assert values(fill_missing_months(get_price_series(history(rows))).drop("id")) == [
        ("2018-10", True, 80, 3, None, None),
        ("2018-11", True, None, 4, 80, 3),
        ("2018-12", False, 80, None, None, 4),
        ("2019-01", False, 80, None, 80, None),
        ("2019-02", True, 90, 5, 80, None),
    ]


def test_drift_measures_numeric_and_categorical_shifts():
    history_df = history(
        make_history_row(i, "2020-01", 100, 1, beds=beds, room_type="home")
        for i, beds in enumerate([1, 3, 1, 3])
    )
    attributes = [(0, 5, "home"), (1, 4, "yurt"), (2, None, "yurt"), (3, None, None)]
    requests_df = make_requests(
        make_request_row(i, i, "2020-02", 100, beds=beds, room_type=room_type)
        for i, beds, room_type in attributes
    )
    drift = {
        row[0]: row[1:]
        for row in values(
            compute_feature_drift(
                build_model_features(history_df),
                build_request_features(requests_df, history_df),
            )
        )
    }
    assert len(drift) == 59
    assert drift["beds"] == (0, 0.5, pytest.approx(2.5), None)
    assert drift["room_type"] == (0, 0.25, 0.75, 0.5)
    assert drift["price_lag_1"] == (1, 0, None, None)


def test_history_rows_are_not_null_padded_to_request_schema(configure):
    configure("spark.sql.debug.maxToStringFields", 1_000)
    history_df = history(
        make_history_row(i, "2020-01", 100, 1) for i in range(4)
    ).repartition(2)
    features = build_request_features(
        make_requests([make_request_row(1, 1, "2020-02", 120, beds=3)]), history_df
    )
    assert 0 < len(set(re.findall(r"null AS (\w+)#", physical_plan(features)))) <= 3
    assert values(features, "beds", "txn_price", "price_lag_1", "booked_lag_1") == [
        (3, 120, 100, 1)
    ]


@pytest.mark.parametrize("broadcast_rows", [relational.BROADCAST_ROWS, 0])
def test_holidays_are_counted_per_month_and_null_outside_calendar_coverage(
    monkeypatch, broadcast_rows
):
    monkeypatch.setattr(relational, "BROADCAST_ROWS", broadcast_rows)
    countries = {1: " NORland ", 2: "Norland", 3: "Elsewhere", 4: None}
    calendar_rows = (
        make_calendar_rows("a", 1, "2019-11-01", 61)
        + make_calendar_rows("b", 1, "2020-01-01", 5)
        + make_calendar_rows("a", 2, "2019-12-25", 1) * 2
    )
    calendar_rows += [
        (listing, "2019-12-31", None, None, None, "a") for listing in (2, 3, 4)
    ]
    scrape_dates = ("2019-11-01", "2019-12-01", "2020-01-01")
    listing_rows = [
        make_listing_row(day, listing, day, country=country)
        for listing, country in countries.items()
        for day in scrape_dates
    ]
    holiday_rows = [
        ("norland ", "2019-12-31"),
        *(("Norland", f"2019-12-{day:02}") for day in (1, 25, 31)),
    ]
    holidays_df = make_df(
        "country string, day string",
        [*holiday_rows, ("Norland", "2020-02-30"), (None, "2019-12-31")],
    )
    assert values(
        build_holiday_features(
            build_packed_panel(
                make_raw_calendar(calendar_rows), make_raw_listings(listing_rows)
            ),
            holidays_df,
        )
    ) == [
        (1, "2019-11", " NORland ", 0, 0),
        (1, "2019-12", " NORland ", 3, 3),
        (1, "2020-01", " NORland ", None, None),
        (2, "2019-12", "Norland", 3, 2),
        (3, "2019-12", "Elsewhere", None, None),
        (4, "2019-12", None, None, None),
    ]
