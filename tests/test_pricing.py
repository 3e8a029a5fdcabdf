"""Tests for price grids, demand curves, price optimisation and price review."""

import random
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, input_file_name

from nightyield.jobs import scoring
from nightyield.operators import price_review
from nightyield.operators.pricing import (
    PriceGrid,
    select_best_prices,
    select_best_prices_by_cost,
    generate_candidate_prices,
    build_curves_from_scores,
    cleanse_scores,
)
from nightyield.schemas import CANDIDATE_SCORE_SCHEMA
from nightyield.sources.tables import Table
from tests.building import (
    INF,
    NAN,
    FormulaModel,
    column,
    make_df,
    history,
    make_history_row,
    physical_plan,
    make_request_row,
    make_requests,
    values,
)

pytestmark = pytest.mark.usefixtures("spark")


def make_score_rows(
    nights_by_price: dict[float, float], listing: int = 1, year_month: str = "2020-01"
) -> list[tuple]:
    return [
        (listing, year_month, price / 100, price, nights)
        for price, nights in nights_by_price.items()
    ]


def build_curves(*rows: tuple):
    return build_curves_from_scores(make_df(CANDIDATE_SCORE_SCHEMA, rows))


NON_MONOTONIC_SCORES = make_score_rows({100: 12, 110: 13, 120: 10, 130: 11, 150: 7})


def test_price_grid_rounds_half_to_even():
    grid = generate_candidate_prices(
        make_requests([make_request_row(1, 1, "2020-07", 25)])
    )
    assert column(grid, "price", by="grid_pos") == [
        25,
        28,
        30,
        32,
        35,
        38,
        40,
        43,
        45,
        48,
        50,
    ]
    assert column(grid, "price_rate", by="grid_pos") == [
        1 + position * 0.1 for position in range(11)
    ]


def test_price_grid_is_configurable_and_does_not_fall_back_to_older_requests():
    requests_df = make_requests(
        [
            make_request_row(1, 1, "2020-07", 100),
            make_request_row(2, 2, "2020-07", 100),
            make_request_row(3, 2, "2020-07", INF),
        ]
    )
    assert values(
        generate_candidate_prices(requests_df, PriceGrid(3, 3)), "id", "price"
    ) == [(1, 100), (1, 200), (1, 300)]
    with pytest.raises(ValueError):
        PriceGrid(prices=0)


def test_demand_curves_are_non_increasing_and_partitioned_by_month():
    curves = build_curves(
        *NON_MONOTONIC_SCORES, *make_score_rows({90: 1}, year_month="2020-02")
    ).filter(col("year_month") == "2020-01")
    assert values(curves, "price", "booked", "revenue") == [
        (100, 12, 1200),
        (110, 12, 1320),
        (120, 10, 1200),
        (130, 10, 1300),
        (150, 7, 1050),
    ]


def test_duplicate_prices_and_rescored_candidates_use_minimum_score():
    edge_case_rows = [
        (1, "2020-01", 1.1, 100, 4.9),
        (1, "2020-01", 1.2, NAN, 0),
        (1, "2020-01", 1.3, 130, NAN),
    ]
    assert column(
        build_curves(
            *make_score_rows({100: 9}), *make_score_rows({100: 6}), *edge_case_rows
        ),
        "booked",
        by="price_rate",
    ) == [4, 4, 0]


def test_long_curve_is_split_into_blocks_and_matches_brute_force(monkeypatch):
    monkeypatch.setattr("nightyield.operators.pricing._LONG_CURVE", 20)
    rng = random.Random(9)
    prices = [rng.randint(-20, 200) for _ in range(300)]
    rows = [
        *NON_MONOTONIC_SCORES,
        *(
            (2, "2020-01", rng.random(), price, 40 - price / 9 + rng.gauss(0, 2))
            for price in prices
        ),
    ]
    expected = [
        (
            listing,
            rate,
            price,
            min(int(row[4]) for row in rows if row[0] == listing and row[3] <= price),
        )
        for listing, _, rate, price, _ in rows
    ]
    curves = build_curves(*rows, *rows)
    assert values(curves, "id", "price_rate", "price", "booked") == sorted(expected)
    assert "_block" in physical_plan(curves)


def test_best_prices_keep_all_ties_on_long_curves(monkeypatch):
    monkeypatch.setattr("nightyield.operators.pricing._LONG_CURVE", 20)
    rows = [
        *NON_MONOTONIC_SCORES,
        *make_score_rows(dict.fromkeys(range(-5, 60), 0), listing=2),
        *make_score_rows(dict.fromkeys(range(60), 1), listing=3),
    ]
    best_prices = select_best_prices_by_cost(
        cleanse_scores(make_df(CANDIDATE_SCORE_SCHEMA, rows)), [0]
    ).drop("hosting_cost")
    assert (
        values(best_prices) == values(select_best_prices(build_curves(*rows)))
        and best_prices.count() == 1 + 65 + 1
    )


def test_best_prices_keep_ties_and_increase_with_hosting_cost():
    curves = build_curves(
        *NON_MONOTONIC_SCORES, *make_score_rows({100: 12, 120: 10}, listing=2)
    )
    assert values(select_best_prices(curves), "id", "price") == [
        (1, 110),
        (2, 100),
        (2, 120),
    ]
    best_prices_by_cost = select_best_prices_by_cost(
        cleanse_scores(make_df(CANDIDATE_SCORE_SCHEMA, NON_MONOTONIC_SCORES)),
        [0, 100, 900],
    )
    assert values(best_prices_by_cost, "hosting_cost", "price", "obj") == [
        (0, 110, 1320),
        (100, 150, 350),
        (900, 150, -5250),
    ]


def test_zero_revenue_ties_regardless_of_price_sign():
    assert values(
        select_best_prices(build_curves(*make_score_rows({-10: 0, 0: 0, 10: 0}))),
        "price",
    ) == [(-10,), (0,), (10,)]


def test_best_prices_are_ranked_and_binned_by_rate():
    best_prices = build_curves(
        *(
            make_score_rows({price: 5}, listing)[0]
            for listing, price in enumerate([200, 200, 190, 120, 50])
        )
    )
    ranked_df = price_review.rank_by_rate(best_prices)
    assert column(ranked_df, "ranking", by="id") == [1, 1, 3, 4, 5]
    assert values(
        price_review.top_and_bottom(ranked_df, 2), "side", "position", "id"
    ) == [
        ("bottom", 1, 4),
        ("bottom", 2, 3),
        ("top", 1, 0),
        ("top", 2, 1),
    ]
    assert values(
        price_review.compute_rate_histogram(best_prices),
        "price_rate",
        "bin",
        "bin_share",
    ) == [
        (0.5, 0, 0.2),
        (1.2, 2, 0.2),
        (1.9, 9, 0.6),
        (2.0, 9, 0.6),
    ]


def test_inelastic_flag_requires_constant_demand_across_distinct_prices():
    series = price_review.build_curve_series(
        build_curves(
            *NON_MONOTONIC_SCORES[:3],
            *make_score_rows({9.5: 3, 100: 3}, 2),
            *make_score_rows({100: 3}, 3),
        )
    )
    assert values(series, "id", "curve", "inelastic") == [
        (1, "100:12;110:12;120:10", False),
        (2, "10:3;100:3", True),
        (3, "100:3", False),
    ]


@pytest.fixture
def tables():
    request_rows = [
        make_request_row(1, 1, "2020-07", 100),
        make_request_row(2, 2, "2020-07", 100),
        make_request_row(3, 3, "2020-07", 100),
    ]
    return make_requests(request_rows), history(
        [
            make_history_row(1, "2020-06", 100, 20),
            make_history_row(2, "2020-06", 100, 0),
        ]
    )


def test_optimiser_finds_optimum_for_known_demand_function(tables):
    prices = scoring.optimise_prices(*tables, FormulaModel())
    zero_demand_rows = [(2, price, 0) for price in range(100, 201, 10)]
    assert values(prices, "id", "price", "obj") == [
        (1, 150, 2250),
        *zero_demand_rows,
        (3, 200, 2400),
    ]
    prices_with_cost = scoring.optimise_prices(
        *tables, FormulaModel(), top_rate=3, prices=5, hosting_cost=100
    )
    assert values(prices_with_cost.filter(col("id") == 1), "price", "obj") == [
        (200, 1000)
    ]


def test_candidates_are_never_shuffled(tables):
    plan_after_explode = physical_plan(
        scoring.optimise_prices(*tables, FormulaModel())
    ).split("Generate")[0]
    assert "Window" in plan_after_explode and "Exchange" not in plan_after_explode


def test_forecasts_are_whole_nights(tables):
    assert values(scoring.predict_demand(*tables, FormulaModel()), "id", "booked") == [
        (1, 20),
        (2, 0),
        (3, 12),
    ]


def test_rejects_missing_request_columns_and_empty_requests(tables):
    requests_df, history_df = tables
    with pytest.raises(ValueError, match="requests: base_price, beds$"):
        scoring.optimise_prices(
            requests_df.drop("beds", "base_price"), history_df, FormulaModel()
        )
    with pytest.raises(ValueError, match="No rows"):
        scoring.predict_demand(make_requests([]), history_df, FormulaModel())


def test_price_review_writes_all_tables_in_one_run(spark, tables, tmp_path):
    summary = scoring.review_prices(
        *tables, FormulaModel(), str(tmp_path), PriceGrid(2, 3)
    )
    assert values(summary) == [
        (0, 1.0, 3, 1, 0.2, 5),
        (1, 1.5, 3, 2, 0.4, 3),
        (2, 2.0, 3, 2, 0.4, 1),
    ]
    row_counts = [
        Table(spark, str(tmp_path / name)).read().count()
        for name in ("curves", "ranking", "top_and_bottom")
    ]
    assert row_counts == [3, 5, 10]


def test_price_review_without_curves_returns_full_grid(tables, tmp_path):
    null_price_requests = make_requests([make_request_row(1, 1, "2020-07", None)])
    summary = scoring.review_prices(
        null_price_requests, tables[1], FormulaModel(), str(tmp_path), PriceGrid(2, 2)
    )
    assert values(summary) == [(0, 1.0, 0, 0, None, None), (1, 2.0, 0, 0, None, None)]


def test_prediction_reads_only_history_file_for_requested_listing(tmp_path):
    history_df = history(
        make_history_row(listing, f"2020-0{month}", 100, listing % 9 + month)
        for listing in range(200)
        for month in (4, 5, 6)
    )
    stored_df = scoring.write_history_table(history_df, str(tmp_path), buckets=8)
    requests_df = make_requests([make_request_row(1, 7, "2020-07", 150)])
    listing_file = stored_df.filter(col("id") == 7).select(input_file_name()).first()[0]
    other_files = set(stored_df.inputFiles()) - {listing_file}
    # Corrupt the other files so that reading any of them would fail.
    for path in other_files:
        Path(urlparse(path).path).write_bytes(b"made up")
    assert len(other_files) == 7
    assert values(scoring.predict_demand(requests_df, stored_df, FormulaModel())) == [
        (7, "2020-07", 150, 8)
    ]
