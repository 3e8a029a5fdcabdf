"""Price elasticity of demand, estimated as the slope of ``ln(1 + booked)`` on ``ln(txn_price)``."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lit,
    ln,
    log1p,
    nanvl,
    regr_slope,
    rint,
    struct,
    when,
)

from nightyield.models.least_squares import fit_groups
from nightyield.session import checkpoint

# Below this residual variance in log price, the slope can't be identified separately from the fixed effects.
_MIN_PRICE_VARIANCE = 1e-8


def estimate_listing_elasticity(features_df: DataFrame) -> DataFrame:
    """Estimate each listing's slope over its positive-price months; null if fewer than three or the price is constant."""
    has_positive_price = col("txn_price") > 0
    price = when(has_positive_price, col("txn_price"))
    booked = when(has_positive_price, col("booked"))
    slope = when(F.min(booked) == F.max(booked), 0).otherwise(
        regr_slope(log1p(booked), ln(price))
    )
    is_estimable = (count(price) >= 3) & (F.min(price) < F.max(price))
    return features_df.groupBy("id").agg(
        count(price).alias("months"),
        when(is_estimable, F.round(slope, 6)).alias("elasticity"),
    )


def estimate_market_elasticity(features_df: DataFrame) -> DataFrame:
    """Estimate each room type's slope with listing and month fixed effects, using an exact solve.

    Centring each listing's rows on their mean (the within transformation) removes the listing effects, of which there
    may be billions. That leaves one unknown per month plus the slope, so the system only grows with the month count.
    """
    observation = struct(
        "year_month", ln("txn_price").alias("x"), log1p("booked").alias("y")
    )
    listings = checkpoint(
        features_df.where(col("txn_price") > 0)
        .groupBy("room_type", "id")
        .agg(collect_list(observation).alias("seen"))
        .select("room_type", col("seen.year_month").alias("months"), "seen.x", "seen.y")
    )
    months = np.array(
        sorted(
            row[0] for row in listings.select(explode("months")).distinct().collect()
        )
    )
    num_months = len(months)

    def compute_cross_products(pdf: pd.DataFrame) -> np.ndarray:
        """Return the cross-products of the centred month indicators, log price and log demand.

        The last row holds the row and listing counts.
        """
        month_counts = pdf["months"].map(len).to_numpy()
        listing_indices = np.repeat(np.arange(len(pdf)), month_counts)
        month_indices = np.searchsorted(
            months, np.concatenate(pdf["months"].to_numpy()).astype(str)
        )
        observed = np.zeros((len(pdf), num_months))
        observed[listing_indices, month_indices] = 1
        centred = np.zeros((2, len(pdf), num_months))
        centred[:, listing_indices, month_indices] = [
            np.concatenate(pdf[name].to_numpy()) for name in ("x", "y")
        ]
        centred -= observed * centred.sum(axis=2, keepdims=True) / month_counts[:, None]

        products = np.zeros((num_months + 3, num_months + 3))
        products[:num_months, :num_months] = (
            np.diag(observed.sum(axis=0)) - (observed.T / month_counts) @ observed
        )
        products[:num_months, num_months:-1] = centred.sum(axis=1).T
        products[num_months:-1, num_months:-1] = np.einsum(
            "aij,bij->ab", centred, centred
        )
        products[-1, :2] = month_counts.sum(), len(pdf)
        return products

    def solve(products: np.ndarray) -> np.ndarray:
        row_count, listing_count = products[-1, :2]
        month_sums = products[:num_months, num_months:-1]
        # Month effects are only identified up to a constant, so use the pseudo-inverse.
        inverse = np.linalg.pinv(
            products[:num_months, :num_months], rcond=1e-12, hermitian=True
        )
        (xx, xy), _ = (
            products[num_months:-1, num_months:-1] - month_sums.T @ inverse @ month_sums
        )
        return np.array(
            [
                row_count,
                listing_count,
                xy / xx if xx / row_count >= _MIN_PRICE_VARIANCE else np.nan,
            ]
        )

    return fit_groups(listings, "room_type", compute_cross_products, solve).select(
        "room_type",
        rint(col("solution")[0]).cast("long").alias("row_count"),
        rint(col("solution")[1]).cast("long").alias("listings"),
        nanvl(col("solution")[2], lit(None)).alias("elasticity"),
    )
