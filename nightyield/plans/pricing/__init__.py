"""Queries that forecast demand, optimise prices and review the recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nightyield.jobs import monthly_cycle, scoring
from nightyield.models import nightly
from nightyield.models.nightly import BookingClassifier
from nightyield.operators import price_review, pricing
from nightyield.operators.calendar import select_effective_rows
from nightyield.operators.history import build_model_features, get_price_series
from nightyield.plans import setup, views
from nightyield.plans.modelling import fit_and_save_model
from nightyield.plans.setup import QUICK_BOOSTING, TEST_MONTH
from nightyield.session import checkpoint

# Hosting cost scenarios, per booked night, for comparing optimal prices.
HOSTING_COSTS = (20, 50, 100)


def price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate eleven candidate prices for each request, from 1x to 2x its base price."""
    requests = spark.read.parquet(f"{data_dir}/price_requests.parquet")
    return pricing.generate_candidate_prices(requests)


def candidate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build history-based features for every candidate price."""
    requests = spark.read.parquet(f"{data_dir}/price_requests.parquet")
    listing_history = spark.read.parquet(f"{data_dir}/listing_history.parquet")
    return pricing.build_candidate_features(requests, listing_history).select(
        *views.CANDIDATE_COLUMNS
    )


def predict_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the global model, then forecast booked nights for each request."""
    requests = spark.read.parquet(f"{data_dir}/price_requests.parquet")
    listing_history = spark.read.parquet(f"{data_dir}/listing_history.parquet")
    return scoring.predict_demand(
        requests, listing_history, fit_and_save_model(spark, data_dir)
    )


def demand_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the global model, then forecast booked nights and revenue at each request's candidate prices."""
    requests = spark.read.parquet(f"{data_dir}/price_requests.parquet")
    listing_history = spark.read.parquet(f"{data_dir}/listing_history.parquet")
    return scoring.predict_demand_curves(
        requests, listing_history, fit_and_save_model(spark, data_dir)
    )


def optimise_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the global model, then recommend the revenue-maximising prices for each request."""
    requests = spark.read.parquet(f"{data_dir}/price_requests.parquet")
    listing_history = spark.read.parquet(f"{data_dir}/listing_history.parquet")
    return scoring.optimise_prices(
        requests, listing_history, fit_and_save_model(spark, data_dir)
    )


def diagnose_optimised_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the optimiser, write its diagnostics, and return the distribution of optimal prices over the price grid."""
    output_folder = setup.new_output_folder(spark, "price-review")
    requests = spark.read.parquet(f"{data_dir}/price_requests.parquet")
    listing_history = spark.read.parquet(f"{data_dir}/listing_history.parquet")
    return scoring.review_prices(
        requests, listing_history, fit_and_save_model(spark, data_dir), output_folder
    )


def snapshots_to_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly cycle end to end, from raw snapshots through training to stored prices."""
    output_folder = setup.new_output_folder(spark, "monthly-cycle")
    raw_calendar = spark.read.parquet(f"{data_dir}/calendar_snapshots.parquet")
    raw_listings = spark.read.parquet(f"{data_dir}/listing_snapshots.parquet")
    return monthly_cycle.run_monthly_cycle(
        raw_calendar, raw_listings, TEST_MONTH, QUICK_BOOSTING, output_folder
    )


def monotone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert an external model's candidate scores into demand curves that are non-increasing in price."""
    scores = spark.read.parquet(f"{data_dir}/candidate_scores.parquet")
    return pricing.build_curves_from_scores(scores)


def best_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the revenue-maximising prices on each ``monotone_demand`` curve."""
    scores = spark.read.parquet(f"{data_dir}/candidate_scores.parquet")
    return pricing.select_best_prices_by_cost(pricing.cleanse_scores(scores), [0]).drop(
        "hosting_cost"
    )


def best_price_by_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the profit-maximising prices on each ``monotone_demand`` curve for each hosting cost."""
    scores = spark.read.parquet(f"{data_dir}/candidate_scores.parquet")
    return pricing.select_best_prices_by_cost(
        pricing.cleanse_scores(scores), HOSTING_COSTS
    )


def price_rate_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of optimal prices by price rate."""
    return price_review.compute_rate_histogram(best_price(spark, data_dir))


def rank_price_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all optimal prices by their relative increase over the base price."""
    return price_review.rank_by_rate(checkpoint(best_price(spark, data_dir)))


def top_bottom_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten and bottom ten optimal prices by price rate."""
    return price_review.top_and_bottom(rank_price_rate(spark, data_dir))


def demand_curve_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each demand curve into an ordered series and flag curves that do not vary with price."""
    return price_review.build_curve_series(monotone_demand(spark, data_dir))


def revenue_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected revenue uplift of optimal prices over base prices, by month and neighbourhood."""
    listing_history = spark.read.parquet(f"{data_dir}/listing_history.parquet")
    return price_review.compute_revenue_uplift(
        monotone_demand(spark, data_dir), build_model_features(listing_history)
    )


def curve_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the ``monotone_demand`` curves against actual booked nights at the prices charged, per month."""
    listing_history = spark.read.parquet(f"{data_dir}/listing_history.parquet")
    actuals = get_price_series(listing_history)
    return price_review.backtest_curves(monotone_demand(spark, data_dir), actuals)


def nightly_booking_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the booking probability of each labelled night in the test month, training on earlier nights."""
    classifier, nights = _prepare_classifier_and_nights(spark, data_dir)
    predictions = classifier.predict(
        nights.filter((col("year_month") == TEST_MONTH) & col("booked").isNotNull())
    )
    return predictions.select("id", "date", "txn_price", "booked", "probability")


def optimise_nightly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the booking classifier to find the price that maximises expected revenue for each night of the test month."""
    classifier, nights = _prepare_classifier_and_nights(spark, data_dir)
    return nightly.best_nightly_prices(
        nights.filter(col("year_month") == TEST_MONTH), classifier
    )


def optimise_weekly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the optimal price multiplier for each week starting in the test month, for hosts who price weekly."""
    classifier, nights = _prepare_classifier_and_nights(spark, data_dir)
    return nightly.optimise_weekly_rates(
        nightly.filter_weeks_starting_in(nights, TEST_MONTH), classifier
    )


def _prepare_classifier_and_nights(
    spark: SparkSession, data_dir: str
) -> tuple[BookingClassifier, DataFrame]:
    raw_calendar = spark.read.parquet(f"{data_dir}/calendar_snapshots.parquet")
    nights = nightly.with_listing_history(select_effective_rows(raw_calendar))
    classifier = BookingClassifier.fit(nights.filter(col("year_month") < TEST_MONTH))
    classifier.save(spark, setup.new_output_folder(spark, "booking-classifier"))
    return classifier, nights
