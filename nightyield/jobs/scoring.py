"""Forecast demand and recommend prices with a saved model.

``model`` is either the path of a saved ``DemandModel`` or a loaded object with a compatible ``predict`` method.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from nightyield.functions.numbers import to_whole_nights
from nightyield.models.demand import Forecaster, as_forecaster
from nightyield.operators import price_review
from nightyield.operators.history import get_latest_scrapes, build_request_features
from nightyield.operators.pricing import (
    DEFAULT_GRID,
    PriceGrid,
    select_best_prices,
    build_candidate_features,
    build_monotone_curves,
)
from nightyield.operators.validation import require_columns, require_rows
from nightyield.schemas import FORECAST_REQUEST_SCHEMA, KEYS, PRICE_REQUEST_SCHEMA
from nightyield.session import checkpoint, map_concurrently
from nightyield.sources.layouts import Buckets
from nightyield.sources.tables import Table


def write_history_table(
    history: DataFrame, path: str, buckets: int | None = None
) -> DataFrame:
    """Create or replace the table at ``path`` with the latest scrapes in ``history``, bucketed and sorted by listing.

    Scoring a few requests against the returned DataFrame reads about one row group from one file per request.
    """
    layout = (
        Buckets(["id"], buckets)
        if buckets
        else Buckets.for_rows(["id"], history.count())
    )
    return (
        Table(history.sparkSession, path)
        .replace(get_latest_scrapes(history), layout)
        .read()
    )


def validate_requests(
    requests: DataFrame, columns: Iterable[str] = FORECAST_REQUEST_SCHEMA
) -> DataFrame:
    """Check that ``requests`` is non-empty and has all required ``columns``, then return it unchanged."""
    require_columns(requests, columns, "the requests")
    require_rows(requests, "the requests")
    return requests


def score(features: DataFrame, model: str | Forecaster) -> DataFrame:
    """Set ``booked`` to the model's forecast in whole nights."""
    predictions = as_forecaster(features.sparkSession, model).predict(features)
    return predictions.withColumn("booked", to_whole_nights(col("pred")))


def predict_demand(
    requests: DataFrame, history: DataFrame, model: str | Forecaster
) -> DataFrame:
    """Predict booked nights for each requested listing and month at its ``txn_price``."""
    return score(
        build_request_features(validate_requests(requests), history), model
    ).select(*KEYS, "txn_price", "booked")


def predict_demand_curves(
    requests: DataFrame,
    history: DataFrame,
    model: str | Forecaster,
    grid: PriceGrid = DEFAULT_GRID,
) -> DataFrame:
    """Predict booked nights and revenue at each request's candidate prices. Demand is non-increasing in price."""
    scored = score(
        build_candidate_features(
            validate_requests(requests, PRICE_REQUEST_SCHEMA), history, grid
        ),
        model,
    )
    return build_monotone_curves(
        scored.select(*KEYS, "grid_pos", "price_rate", "price", "booked")
    )


def optimise_prices(
    requests: DataFrame,
    history: DataFrame,
    model: str | Forecaster,
    top_rate: float = DEFAULT_GRID.top_rate,
    prices: int = DEFAULT_GRID.prices,
    hosting_cost: float = 0,
) -> DataFrame:
    """Return the prices that maximise each request's revenue net of ``hosting_cost`` per booked night, including ties.

    Evaluates ``prices`` candidates per request, from ``base_price`` up to ``top_rate * base_price``.
    """
    return select_best_prices(
        predict_demand_curves(requests, history, model, PriceGrid(top_rate, prices)),
        hosting_cost,
    )


def review_prices(
    requests: DataFrame,
    history: DataFrame,
    model: str | Forecaster,
    output_dir: str,
    grid: PriceGrid = DEFAULT_GRID,
    hosting_cost: float = 0,
) -> DataFrame:
    """Optimise prices, write review tables to ``output_dir``, and return the best prices' distribution over the grid.

    The ``curves``, ``ranking`` and ``top_and_bottom`` tables all come from a single scoring pass.
    """
    spark = requests.sparkSession
    curves = checkpoint(predict_demand_curves(requests, history, model, grid))
    best_prices = checkpoint(select_best_prices(curves, hosting_cost))
    ranking = price_review.rank_by_rate(best_prices)
    reports = {
        "curves": price_review.build_curve_series(curves),
        "ranking": ranking,
        "top_and_bottom": price_review.top_and_bottom(ranking),
    }
    map_concurrently(
        spark,
        lambda name: Table(spark, f"{output_dir}/{name}").replace(reports[name]),
        reports,
    )
    return price_review.summarise_grid(curves, best_prices, grid)
