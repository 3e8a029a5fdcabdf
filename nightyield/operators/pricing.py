"""Generate candidate prices, build demand curves from their scores, and select the best price on each curve."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, least, lit, posexplode, rint

from nightyield.functions.numbers import is_finite, magnitude_bucket, to_whole_nights
from nightyield.operators.features import with_row_features
from nightyield.operators.history import (
    build_request_lags,
    get_latest_requests,
    conform_requests,
)
from nightyield.operators.relational import (
    first_per_key,
    lookup,
    salted_join,
    with_running_aggregates,
)
from nightyield.operators.validation import require_columns
from nightyield.schemas import CANDIDATE_SCORE_SCHEMA, KEYS, PRICE_REQUEST_SCHEMA
from nightyield.session import checkpoint

# Curves above this point count, which exceeds any price grid, are split across tasks to avoid skew.
_LONG_CURVE = 2_000


@dataclass(frozen=True)
class PriceGrid:
    """A grid of ``prices`` evenly spaced base price multipliers, from 1 to ``top_rate``."""

    top_rate: float = 2.0
    prices: int = 11

    def __post_init__(self) -> None:
        if self.prices < 1 or not np.isfinite(self.top_rate):
            raise ValueError(
                "A price grid needs a finite top rate and at least one price"
            )

    def positions(self) -> Column:
        """Return a generator column that emits every ``grid_pos`` with its ``price_rate``."""
        rates = np.linspace(1, self.top_rate, self.prices).tolist()
        return posexplode(lit(rates)).alias("grid_pos", "price_rate")

    def expand(self, df: DataFrame, base: str = "base_price") -> DataFrame:
        """Explode rows by grid position, rounding ``price`` half to even. Drop rows without a finite base price."""
        exploded = df.filter(is_finite(col(base))).select("*", self.positions())
        return exploded.withColumn("price", rint(col("price_rate") * col(base)))


DEFAULT_GRID = PriceGrid()


def generate_candidate_prices(
    requests: DataFrame, grid: PriceGrid = DEFAULT_GRID
) -> DataFrame:
    """Generate the candidate prices for each requested listing and month."""
    latest_requests = get_latest_requests(
        conform_requests(requests, PRICE_REQUEST_SCHEMA)
    )
    return grid.expand(latest_requests).select(
        *KEYS, "grid_pos", "base_price", "price_rate", "price"
    )


def build_candidate_features(
    requests: DataFrame, history: DataFrame, grid: PriceGrid = DEFAULT_GRID
) -> DataFrame:
    """Build the model features for every candidate price.

    Lags are computed before a request is exploded, so they come from the same actual history rather than from
    other candidates, and the candidates are never shuffled.
    """
    base_requests = conform_requests(requests, PRICE_REQUEST_SCHEMA).withColumn(
        "txn_price", col("base_price")
    )
    candidates = grid.expand(build_request_lags(base_requests, history))
    return with_row_features(candidates.withColumn("txn_price", col("price")))


def cleanse_scores(scores: DataFrame) -> DataFrame:
    """Keep raw candidate scores with a finite price and convert their predictions to whole nights ``booked``."""
    require_columns(scores, CANDIDATE_SCORE_SCHEMA, "candidate scores")
    valid_scores = scores.filter(is_finite(col("price")))
    return valid_scores.select(
        *KEYS, "price_rate", "price", to_whole_nights(col("pred")).alias("booked")
    )


def deduplicate_scores(points: DataFrame) -> DataFrame:
    """Deduplicate to one point per candidate, keeping the lowest score."""
    return points.groupBy(*KEYS, "price_rate", "price").agg(
        F.min("booked").alias("booked")
    )


def build_monotone_curves(points: DataFrame) -> DataFrame:
    """Make demand non-increasing in price with a running minimum over each grid-sized curve, and add ``revenue``."""
    monotone = points.withColumn(
        "booked", F.min("booked").over(Window.partitionBy(*KEYS).orderBy("price"))
    )
    return monotone.withColumn("revenue", rint(col("price") * col("booked")))


def _split_curves_by_length(points: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Build the short and any long demand curves from ``cleanse_scores`` output, splitting long ones across tasks."""
    oversized_keys = (
        points.groupBy(*KEYS).count().filter(col("count") > _LONG_CURVE).drop("count")
    )
    if oversized_keys.isEmpty():
        return build_monotone_curves(deduplicate_scores(points)), None
    long_keys = lookup(oversized_keys)
    short_curves, long_curves = (
        deduplicate_scores(points.join(long_keys, list(KEYS), how))
        for how in ("anti", "semi")
    )
    # Sort the lowest score first among equal prices, so that they all get the same running minimum.
    with_running_min = with_running_aggregates(
        long_curves,
        KEYS,
        order=["price", "booked", "price_rate"],
        block=magnitude_bucket(col("price")),
        aggregates={"_cheaper": (F.min, col("booked"))},
    )
    monotone = with_running_min.withColumn("booked", least("booked", "_cheaper")).drop(
        "_cheaper"
    )
    return build_monotone_curves(short_curves), monotone.withColumn(
        "revenue", rint(col("price") * col("booked"))
    )


def build_curves_from_scores(scores: DataFrame) -> DataFrame:
    """Build demand curves of any length from externally produced candidate scores."""
    short_curves, long_curves = _split_curves_by_length(cleanse_scores(scores))
    return (
        short_curves if long_curves is None else short_curves.unionByName(long_curves)
    )


def _objective(cost: Column | float) -> Column:
    return rint(col("revenue") - col("booked").cast("double") * cost)


def select_best_prices(curves: DataFrame, hosting_cost: float = 0) -> DataFrame:
    """Select all points of each grid-sized curve that maximise ``obj``: revenue minus a cost per booked night."""
    return first_per_key(
        curves.withColumn("obj", _objective(hosting_cost)), KEYS, desc("obj"), ties=True
    )


def select_best_prices_by_cost(
    points: DataFrame, hosting_costs: Sequence[float]
) -> DataFrame:
    """Select the best prices per ``hosting_cost`` on curves of any length built from ``cleanse_scores`` output.

    All points of a long curve may be tied, so it is joined to its maximum rather than ranked in a single task.
    """
    keys = [*KEYS, "hosting_cost"]
    costs = explode(lit(sorted(set(hosting_costs))))

    def with_objective(curves: DataFrame) -> DataFrame:
        return curves.withColumn("hosting_cost", costs).withColumn(
            "obj", _objective(col("hosting_cost"))
        )

    short_curves, long_curves = _split_curves_by_length(points)
    best_prices = first_per_key(
        with_objective(short_curves), keys, desc("obj"), ties=True
    )
    if long_curves is None:
        return best_prices
    long_curves = with_objective(checkpoint(long_curves))
    return best_prices.unionByName(
        salted_join(
            long_curves,
            long_curves.groupBy(*keys).agg(F.max("obj").alias("obj")),
            [*keys, "obj"],
        )
    )
