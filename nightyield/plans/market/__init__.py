"""Market analysis queries: supply, prices, locations and price elasticity of demand."""

from pyspark.sql import DataFrame, SparkSession

from nightyield.models import clustering, elasticity
from nightyield.operators import market, places
from nightyield.operators.cleansing import cleanse_listings
from nightyield.operators.history import build_model_features
from nightyield.operators.panel import build_panel, build_packed_panel
from nightyield.plans import setup


def market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate supply, occupancy, median price and revenue by month and neighbourhood."""
    raw_calendar = spark.read.parquet(f"{data_dir}/calendar_snapshots.parquet")
    raw_listings = spark.read.parquet(f"{data_dir}/listing_snapshots.parquet")
    return market.summarise_markets(build_packed_panel(raw_calendar, raw_listings))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate nightly price quantiles by month and room type, to check base prices and the search range."""
    raw_calendar = spark.read.parquet(f"{data_dir}/calendar_snapshots.parquet")
    raw_listings = spark.read.parquet(f"{data_dir}/listing_snapshots.parquet")
    return market.estimate_price_quantiles(
        build_packed_panel(raw_calendar, raw_listings, how="left")
    )


def amenity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each listing-month's amenities and host verifications, and return prevalence, demand and price per item."""
    raw_calendar = spark.read.parquet(f"{data_dir}/calendar_snapshots.parquet")
    raw_listings = spark.read.parquet(f"{data_dir}/listing_snapshots.parquet")
    listing_items = market.explode_listing_items(
        build_panel(raw_calendar, raw_listings)
    )
    return market.summarise_items(setup.store(listing_items, "listing-items"))


def active_listing_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the listing-months whose host updated the calendar within 90 days."""
    raw_calendar = spark.read.parquet(f"{data_dir}/calendar_snapshots.parquet")
    raw_listings = spark.read.parquet(f"{data_dir}/listing_snapshots.parquet")
    return market.flag_active(build_panel(raw_calendar, raw_listings))


def clean_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the spelling of each listing snapshot's city, state, postcode, location and host neighbourhood."""
    raw_listings = spark.read.parquet(f"{data_dir}/listing_snapshots.parquet")
    return places.clean_place_names(raw_listings)


def place_name_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mapping from original to corrected spellings that ``clean_place_names`` applies."""
    raw_listings = spark.read.parquet(f"{data_dir}/listing_snapshots.parquet")
    return places.get_spelling_corrections(raw_listings)


def cluster_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listings into twelve local markets by their latest coordinates."""
    raw_listings = spark.read.parquet(f"{data_dir}/listing_snapshots.parquet")
    listings = cleanse_listings(raw_listings)
    return clustering.cluster_locations(clustering.get_latest_locations(listings))


def listing_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each listing's price elasticity of demand from its own history."""
    listing_history = spark.read.parquet(f"{data_dir}/listing_history.parquet")
    return elasticity.estimate_listing_elasticity(build_model_features(listing_history))


def market_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price elasticity per room type, controlling for listing quality and seasonality."""
    listing_history = spark.read.parquet(f"{data_dir}/listing_history.parquet")
    return elasticity.estimate_market_elasticity(build_model_features(listing_history))
