"""Reports for reviewing a pricing run before its prices are published."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    element_at,
    greatest,
    least,
    lit,
    min_by,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from nightyield.functions.numbers import mae, magnitude_bucket, rmsle, format_integer
from nightyield.operators.pricing import PriceGrid
from nightyield.operators.relational import lookup, with_running_aggregates
from nightyield.schemas import KEYS


def build_curve_series(curves: DataFrame) -> DataFrame:
    """Serialise each curve as ``price:booked;...`` and flag it ``inelastic`` if demand does not vary with price."""
    points = sort_array(collect_list(struct("price", "price_rate", "booked")))
    series = curves.groupBy(*KEYS).agg(points.alias("series"))
    first_point = element_at("series", 1)
    last_point = element_at("series", -1)
    formatted_points = transform(
        "series",
        lambda point: concat(format_integer(point.price), lit(":"), point.booked),
    )
    return series.select(
        *KEYS,
        size("series").alias("points"),
        array_join(formatted_points, ";").alias("curve"),
        first_point.booked.alias("max_booked"),
        last_point.booked.alias("min_booked"),
        (
            (first_point.booked == last_point.booked)
            & (first_point.price < last_point.price)
        ).alias("inelastic"),
    )


def compute_rate_histogram(best_prices: DataFrame) -> DataFrame:
    """Compute the share of best prices at each rate, and in each of ten bins between rates 1 and 2."""
    counts = best_prices.groupBy("price_rate").agg(F.count("*").alias("winners"))
    # The epsilon stops floating-point error from putting a rate such as 1.2 in the bin below.
    scaled_rate = (col("price_rate") - 1) * 10 + 0.000001
    binned = counts.withColumn(
        "bin", greatest(lit(0), least(lit(9), scaled_rate)).cast("int")
    )
    bin_counts = binned.groupBy("bin").agg(F.sum("winners").alias("in_bin"))
    bin_counts = bin_counts.withColumn(
        "total", F.sum("in_bin").over(Window.partitionBy())
    )
    return binned.join(broadcast(bin_counts), "bin").select(
        "price_rate",
        "winners",
        (col("winners") / col("total")).alias("share"),
        "bin",
        (col("in_bin") / col("total")).alias("bin_share"),
    )


def rank_by_rate(best_prices: DataFrame) -> DataFrame:
    """Rank all best prices by descending rate; ties share the lowest rank.

    Ranks are computed from the counts per rate, which avoids a global sort of the input.
    """
    rates = with_running_aggregates(
        best_prices.groupBy("price_rate").count(),
        keys=[],
        order=[desc("price_rate")],
        block=-magnitude_bucket(col("price_rate")),
        aggregates={"higher": (F.sum, col("count"))},
    )
    ranks = lookup(
        rates.select("price_rate", (coalesce("higher", lit(0)) + 1).alias("ranking"))
    )
    return best_prices.join(ranks, "price_rate").select(
        *KEYS, "price_rate", "price", "ranking"
    )


def top_and_bottom(ranked: DataFrame, count: int = 10) -> DataFrame:
    """Return the top and bottom ``count`` rows of a ranking, each numbered from its own end."""

    def select_side(label: str, direction: Callable[[str], Column]) -> DataFrame:
        order = [direction(column) for column in ("ranking", *KEYS, "price")]
        position = row_number().over(Window.orderBy(*order))
        return (
            ranked.orderBy(*order)
            .limit(count)
            .select(lit(label).alias("side"), position.alias("position"), "*")
        )

    return select_side("top", asc).unionByName(select_side("bottom", desc))


def summarise_grid(
    curves: DataFrame, best_prices: DataFrame, grid: PriceGrid
) -> DataFrame:
    """Return one row per grid position with its curve count and the count, share and rank of its best prices."""
    position_counts = (
        curves.sparkSession.range(1, numPartitions=1)
        .select(grid.positions())
        .unionByName(
            curves.select("grid_pos", "price_rate", lit(True).alias("tried")),
            allowMissingColumns=True,
        )
        .unionByName(
            best_prices.select("grid_pos", "price_rate", lit(True).alias("won")),
            allowMissingColumns=True,
        )
        .groupBy("grid_pos", "price_rate")
        .agg(F.count("tried").alias("curves"), F.count("won").alias("winners"))
    )
    best_count = col("winners")
    return position_counts.select(
        "*",
        try_divide(best_count, F.sum(best_count).over(Window.partitionBy())).alias(
            "share"
        ),
        when(
            best_count > 0,
            F.sum(best_count).over(Window.orderBy(desc("grid_pos"))) - best_count + 1,
        ).alias("ranking"),
    )


def compute_revenue_uplift(curves: DataFrame, features: DataFrame) -> DataFrame:
    """Compute the expected revenue uplift of the best prices over the base prices, per month and neighbourhood."""
    revenues = curves.groupBy(*KEYS).agg(
        F.max(when(col("price_rate") == 1, col("revenue"))).alias("base"),
        F.max("revenue").alias("best"),
    )
    base_revenue = col("base")
    best_revenue = col("best")
    enriched = revenues.filter(base_revenue.isNotNull()).join(
        features.select(*KEYS, "neighbourhood"), list(KEYS), "left"
    )
    return enriched.groupBy("year_month", "neighbourhood").agg(
        F.count("*").alias("curves"),
        count_if(best_revenue > base_revenue).alias("improved"),
        F.sum(base_revenue).alias("base_revenue"),
        F.sum(best_revenue).alias("best_revenue"),
        try_divide(
            F.sum(best_revenue) - F.sum(base_revenue), F.sum(base_revenue)
        ).alias("uplift"),
    )


def backtest_curves(curves: DataFrame, history: DataFrame) -> DataFrame:
    """Compute monthly error metrics for past curves against the nights booked at the price actually charged.

    The prediction is the curve point nearest to that price, with ties going to the lower price. Curves whose price
    range excludes it are counted in ``outside_grid`` but not scored. A positive ``bias`` means overprediction.
    """
    price = col("price")
    charged = col("charged")
    actual = col("actual")
    pred = col("pred")
    actuals = history.select(
        *KEYS, col("txn_price").alias("charged"), col("booked").alias("actual")
    )
    nearest_pred = min_by("booked", struct(F.abs(price - charged), price))
    predictions = (
        curves.join(actuals.filter(charged.isNotNull()), list(KEYS))
        .groupBy(*KEYS, "charged", "actual")
        .agg(
            when(charged.between(F.min(price), F.max(price)), nearest_pred).alias(
                "pred"
            )
        )
    )
    return predictions.groupBy("year_month").agg(
        F.count("*").alias("curves"),
        count_if(pred.isNull()).alias("outside_grid"),
        avg(pred - actual).alias("bias"),
        mae(actual, pred).alias("mae"),
        rmsle(actual, pred).alias("rmsle"),
    )
