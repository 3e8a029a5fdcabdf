"""Tests for reports and audits, using synthetic data small enough to verify by hand."""

import math
from datetime import date

import pytest
from pytest import approx

from nightyield.operators import market, price_review
from nightyield.operators.cleansing import count_parse_failures
from nightyield.operators.features import build_nightly_price_features
from nightyield.operators.panel import (
    FILL_COUNT_COLUMNS,
    impute,
    build_packed_panel,
    compute_panel_coverage,
    prepare_panel_inputs,
)
from nightyield.schemas import PREDICTION_SCHEMA
from tests.building import (
    NAN,
    make_calendar_rows,
    make_df,
    make_raw_calendar,
    make_raw_listings,
    values,
    make_listing_row,
)

pytestmark = pytest.mark.usefixtures("spark")

JANUARY, NEW_YEAR = "2020-01", "2020-01-01"
KEY_SCHEMA = "id bigint, year_month string"
RUN_PREDICTION_SCHEMA = {"run_id": "bigint", **PREDICTION_SCHEMA}


def test_market_summary_deduplicates_nights_and_does_not_count_unknown_as_available():
    booked_rows = make_calendar_rows("a", 1, NEW_YEAR, 2, 100, "f")
    available_rows = make_calendar_rows("a", 2, NEW_YEAR, 1, 40)
    calendar_rows = [
        *booked_rows,
        *booked_rows,
        *available_rows,
        *make_calendar_rows("a", 2, "2020-01-02", 1, 60, "?"),
        *make_calendar_rows("a", 3, NEW_YEAR, 1, 10),
    ]
    quay_listings = [
        make_listing_row(
            "a", listing_id, NEW_YEAR, neighbourhood_cleansed="Quay", host_id=7
        )
        for listing_id in (1, 2)
    ]
    panel_df = build_packed_panel(
        make_raw_calendar(calendar_rows),
        make_raw_listings([*quay_listings, make_listing_row("a", 3, NEW_YEAR)]),
    )
    assert values(market.summarise_markets(panel_df)) == [
        (JANUARY, None, 1, 0, 1, 0, 0, 10, 0),
        (JANUARY, "Quay", 2, 1, 4, 2, approx(2 / 3), 80, 200),
    ]


def test_panel_coverage_reports_unmatched_listings_per_source():
    calendar_rows = [
        row
        for listing_id in (1, 2, 3)
        for row in make_calendar_rows("a", listing_id, NEW_YEAR, 3)
    ]
    listing_rows = [
        make_listing_row("a", 1, NEW_YEAR),
        make_listing_row("b", 1, "2020-01-20"),
        *[make_listing_row("a", 4, NEW_YEAR)] * 2,
    ]
    panel_inputs = prepare_panel_inputs(
        make_raw_calendar(calendar_rows),
        make_raw_listings([*listing_rows, make_listing_row("c", 1, "2020-02-01")]),
    )
    assert values(compute_panel_coverage(*panel_inputs)) == [
        (JANUARY, 1, 2, 1, 1),
        ("2020-02", 0, 0, 1, 0),
    ]


def test_nightly_features_include_listing_fees_and_price_per_guest():
    calendar_rows = [(1, NEW_YEAR, "t", "$120.00", "$90.00", "a")]
    calendar_rows += make_calendar_rows("a", 2, NEW_YEAR, 1, 50) + make_calendar_rows(
        "a", 3, NEW_YEAR, 1
    )
    family_listing = make_listing_row(
        "a",
        1,
        NEW_YEAR,
        guests_included=4,
        monthly_price="$2,000.00",
        weekly_price="?",
        cleaning_fee="$9",
    )
    panel_df = build_packed_panel(
        make_raw_calendar(calendar_rows),
        make_raw_listings(
            [family_listing, make_listing_row("a", 2, NEW_YEAR, guests_included=0)]
        ),
    )
    assert values(build_nightly_price_features(panel_df)) == [
        (1, date(2020, 1, 1), 120, 90, 22.5, 2000, None, None, 9, None),
        (2, date(2020, 1, 1), 50, 50, *[None] * 6),
    ]


def test_parse_failure_counts_ignore_null_and_empty_values():
    raw_values = [
        ("2020-02-30", "t", "€5", ""),
        (NEW_YEAR, None, "$5", None),
        (NEW_YEAR, "f", "x", ""),
    ]
    calendar_rows = [(1, *row, "a") for row in raw_values]
    listing_rows = [
        make_listing_row(
            "b", 1, NEW_YEAR, beds=NAN, host_response_rate="N/A", host_is_superhost="t"
        )
    ]
    assert values(
        count_parse_failures(
            make_raw_calendar(calendar_rows), make_raw_listings(listing_rows)
        )
    ) == [
        ("calendar", "a", "date", 3, 1),
        ("calendar", "a", "price", 3, 2),
        ("listings", "b", "beds", 1, 1),
        ("listings", "b", "host_response_rate", 1, 1),
    ]


def test_items_are_deduplicated_per_listing_month():
    rows = [
        (1, JANUARY, 100, 10, '{Wifi, wifi ,"Pots, pans",}', "['email']"),
        (1, "2020-02", None, 20, "{WIFI}", "None"),
        (2, JANUARY, 50, 3, "{Wifi}", None),
        (3, JANUARY, 1, 1, "Wifi", "[]"),
    ]
    panel_df = make_df(
        f"{KEY_SCHEMA}, txn_price double, booked bigint, amenities string, host_verifications string",
        rows,
    )
    assert values(market.summarise_items(market.explode_listing_items(panel_df))) == [
        ("amenity", "pots, pans", 1, 1, 10, 100),
        ("amenity", "wifi", 3, 2, 11, 75),
        ("verification", "email", 1, 1, 10, 100),
    ]


def test_listing_is_active_if_updated_within_ninety_days():
    cases = {
        " Today ": (0, True),
        "a week ago": (7, True),
        "3 months ago": (90, True),
        "13 weeks ago": (91, False),
        "never": (None, False),
        "2 years ago": (None, None),
        None: (None, None),
    }
    rows = [(listing_id, JANUARY, text, 0) for listing_id, text in enumerate(cases)]
    panel_df = make_df(f"{KEY_SCHEMA}, calendar_updated string, booked bigint", rows)
    assert [row[-2:] for row in values(market.flag_active(panel_df))] == list(
        cases.values()
    )


def test_impute_uses_forward_fill_then_peer_median_then_monthly_median():
    rows = [
        (1, JANUARY, "Quay", "home", 1),
        (1, "2020-02", "Quay", "home", None),
        (2, JANUARY, "Quay", "home", 4),
        (3, JANUARY, "Quay", "home", None),
        (3, "2020-02", "Quay", "home", None),
        (3, "2020-03", "Quay", "home", 0),
        (4, JANUARY, None, "home", 9),
        (5, JANUARY, None, "home", None),
    ]
    imputed_df = impute(
        make_df(
            f"{KEY_SCHEMA}, neighbourhood_cleansed string, room_type string, beds double",
            rows,
        ),
        ["beds"],
    )
    assert [
        row[2:]
        for row in values(imputed_df, "id", "year_month", "beds", *FILL_COUNT_COLUMNS)
    ] == [
        (1, 0, 0, 0, 0),
        (1, 1, 0, 0, 0),
        (4, 0, 0, 0, 0),
        (2.5, 0, 1, 0, 0),
        (None, 0, 0, 0, 1),
        (0, 0, 0, 0, 0),
        (9, 0, 0, 0, 0),
        (4, 0, 0, 1, 0),
    ]


def test_revenue_uplift_excludes_curves_without_base_price():
    points_by_listing = {
        1: [(1.0, 100), (1.5, 150)],
        2: [(1.0, 300), (1.5, 200)],
        3: [(1.5, 900)],
        4: [(1.0, 0), (2.0, 10)],
    }
    rows = [
        (listing_id, JANUARY, *point)
        for listing_id, curve in points_by_listing.items()
        for point in curve
    ]
    neighbourhoods_df = make_df(
        f"{KEY_SCHEMA}, neighbourhood string",
        [(listing_id, JANUARY, "Quay") for listing_id in (1, 2, 3)],
    )
    assert values(
        price_review.compute_revenue_uplift(
            make_df(f"{KEY_SCHEMA}, price_rate double, revenue double", rows),
            neighbourhoods_df,
        )
    ) == [
        (JANUARY, None, 1, 1, 0, 10, None),
        (JANUARY, "Quay", 2, 1, 400, 450, 0.125),
    ]


def test_backtest_uses_curve_point_nearest_to_actual_price():
    points = [
        (listing_id, JANUARY, *point)
        for listing_id in (1, 2, 3, 4)
        for point in ((100, 9), (120, 3))
    ]
    actuals = [
        (1, JANUARY, 110, 4),
        (2, JANUARY, 119, 7),
        (3, JANUARY, 121, 0),
        (4, JANUARY, None, 0),
    ]
    curves_df = make_df(f"{KEY_SCHEMA}, price double, booked int", points)
    report_df = price_review.backtest_curves(
        curves_df, make_df(f"{KEY_SCHEMA}, txn_price double, booked bigint", actuals)
    )
    assert values(report_df) == [(JANUARY, 3, 1, 0.5, 4.5, approx(math.log(2)))]
