"""Build the panel: one row per listing and month, with bookings, prices and listing attributes.

Missing numeric values can be imputed from a listing's own history or from similar listings, never from later months.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    last,
    posexplode,
    when,
)

from nightyield.operators.calendar import (
    select_effective_rows,
    aggregate_monthly_calendar,
    pack_months,
    build_snapshot_schedule,
)
from nightyield.operators.cleansing import cleanse_listings
from nightyield.operators.market import weighted_median
from nightyield.operators.relational import first_per_key, salted_join
from nightyield.schemas import FEES, KEYS, names
from nightyield.session import checkpoint, stage_as_parquet, run_concurrently

IMPUTED_COLUMNS = (
    *names("bathrooms bedrooms beds square_feet base_price txn_price"),
    *FEES,
    *names("host_response_rate host_acceptance_rate review_scores_rating"),
)
FILL_COUNT_COLUMNS = names("from_listing from_peers from_month still_missing")

_PEER_GROUP_KEYS = ["year_month", "neighbourhood_cleansed", "room_type"]


def get_latest_monthly_listings(listings_df: DataFrame) -> DataFrame:
    """Deduplicate cleansed listings, keeping the latest snapshot per listing and month."""
    valid_df = listings_df.filter(col("year_month").isNotNull())
    return first_per_key(
        valid_df, KEYS, desc("scraped_date"), desc("source_file")
    ).drop("source_file")


def build_panel(raw_calendar_df: DataFrame, raw_listings_df: DataFrame) -> DataFrame:
    """Build the panel from raw snapshots, dropping listing-months that are missing from either input.

    Both sides are already partitioned by listing and month, so the join adds no shuffle.
    """
    nights_df, listings_df = prepare_panel_inputs(raw_calendar_df, raw_listings_df)
    return aggregate_monthly_calendar(nights_df).join(
        get_latest_monthly_listings(listings_df), list(KEYS)
    )


def build_panel_range(
    raw_calendar_df: DataFrame,
    raw_listings_df: DataFrame,
    first_month: str,
    last_month: str,
) -> DataFrame:
    """Build the panel for an inclusive range of months.

    Once the calendar file dates are known, only the files effective in that range are read.
    """
    nights_df, listings_df = run_concurrently(
        raw_calendar_df.sparkSession,
        lambda: select_effective_rows(
            raw_calendar_df,
            build_snapshot_schedule(raw_calendar_df).touching(first_month, last_month),
        ),
        lambda: cleanse_listings(raw_listings_df).filter(
            col("year_month").between(first_month, last_month)
        ),
    )
    return aggregate_monthly_calendar(nights_df).join(
        get_latest_monthly_listings(listings_df), list(KEYS)
    )


def build_packed_panel(
    raw_calendar_df: DataFrame, raw_listings_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Build the panel with nights in packed format. ``how="left"`` keeps months with no matching listing."""
    nights_df, listings_df = prepare_panel_inputs(raw_calendar_df, raw_listings_df)
    return pack_months(nights_df).join(
        get_latest_monthly_listings(listings_df), list(KEYS), how
    )


def prepare_panel_inputs(
    raw_calendar_df: DataFrame, raw_listings_df: DataFrame
) -> list[DataFrame]:
    """Return the effective calendar rows and the cleansed listings, computing their file dates concurrently."""
    spark = raw_calendar_df.sparkSession
    return run_concurrently(
        spark,
        lambda: select_effective_rows(raw_calendar_df),
        lambda: cleanse_listings(raw_listings_df),
    )


def compute_panel_coverage(nights_df: DataFrame, listings_df: DataFrame) -> DataFrame:
    """Count the listings per month that are matched, present in only one input, or found in multiple snapshots."""
    night_counts_df = nights_df.groupBy(*KEYS).agg(count("*").alias("nights"))
    valid_df = listings_df.filter(col("year_month").isNotNull())
    file_counts_df = valid_df.groupBy(*KEYS).agg(
        count_distinct("source_file").alias("files")
    )
    joined_df = night_counts_df.join(file_counts_df, list(KEYS), "full")
    return joined_df.groupBy("year_month").agg(
        count_if((col("nights") > 0) & (col("files") > 0)).alias("matched"),
        count_if(col("files").isNull()).alias("calendar_only"),
        count_if(col("nights").isNull()).alias("listing_only"),
        count_if(col("files") > 1).alias("multi_snapshot"),
    )


def impute(panel_df: DataFrame, columns: Sequence[str] = IMPUTED_COLUMNS) -> DataFrame:
    """Impute nulls in ``columns`` and add the ``FILL_COUNT_COLUMNS`` to each panel row.

    Fallbacks are tried in order: the listing's last non-null value, the exact monthly median of listings with the
    same neighbourhood and room type, then the overall monthly median. Imputed values are never used to impute others.
    """
    panel_df = stage_as_parquet(panel_df)
    medians_df = _compute_group_medians(panel_df, columns)
    listing_window = Window.partitionBy("id").orderBy("year_month")
    forward_filled = array(
        *(
            last(col(name).cast("double"), ignorenulls=True).over(listing_window)
            for name in columns
        )
    )
    monthly_medians_df = medians_df.filter(col("room_type").isNull()).select(
        "year_month", col("medians").alias("_month")
    )
    joined_df = panel_df.withColumn("_listing", forward_filled).join(
        broadcast(monthly_medians_df), "year_month", "left"
    )
    peer_medians_df = medians_df.withColumnRenamed("medians", "_peers")
    joined_df = salted_join(
        joined_df,
        peer_medians_df,
        _PEER_GROUP_KEYS,
        "left",
        sizes=panel_df.groupBy(*_PEER_GROUP_KEYS).count(),
    )

    fallbacks = [col("_listing"), col("_peers"), col("_month")]
    candidates = {
        name: [col(name), *(fallback[i] for fallback in fallbacks)]
        for i, name in enumerate(columns)
    }
    # Count the nulls in each row before imputation and after each of the three fallbacks.
    null_counts = [
        sum(
            coalesce(*exprs[: num_fallbacks + 1]).isNull().cast("int")
            for exprs in candidates.values()
        )
        for num_fallbacks in range(len(FILL_COUNT_COLUMNS))
    ]
    fill_counts = {
        name: before - after
        for name, before, after in zip(
            FILL_COUNT_COLUMNS, null_counts, [*null_counts[1:], 0]
        )
    }
    imputed_df = joined_df.withColumns(
        {name: coalesce(*exprs) for name, exprs in candidates.items()} | fill_counts
    )
    return imputed_df.select(*panel_df.columns, *FILL_COUNT_COLUMNS)


def _compute_group_medians(panel_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute a ``medians`` array per peer group and per month. Monthly rollups have a null neighbourhood and room type."""
    unpivoted_df = panel_df.select(
        *_PEER_GROUP_KEYS,
        posexplode(array(*(col(name).cast("double") for name in columns)))
    )
    peer_counts_df = checkpoint(
        unpivoted_df.filter(col("col").isNotNull())
        .groupBy(*_PEER_GROUP_KEYS, "pos", "col")
        .count()
    )
    monthly_counts_df = peer_counts_df.groupBy("year_month", "pos", "col").agg(
        F.sum("count").alias("count")
    )
    combined_df = peer_counts_df.dropna().unionByName(
        monthly_counts_df, allowMissingColumns=True
    )
    medians_df = weighted_median(
        combined_df, [*_PEER_GROUP_KEYS, "pos"], "col", "count"
    )
    median_exprs = (
        F.max(when(col("pos") == i, col("median"))) for i in range(len(columns))
    )
    return checkpoint(
        medians_df.groupBy(*_PEER_GROUP_KEYS).agg(array(*median_exprs).alias("medians"))
    )
