"""Predict the probability that a night is booked at a given price, and use it to optimise nightly prices."""

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    cos,
    count,
    desc,
    exp,
    greatest,
    lit,
    ln,
    sin,
    when,
)

from nightyield.functions.dates import month_key, month_start, week_start
from nightyield.operators.calendar import (
    pack_months,
    unpack_nights,
    with_monthly_aggregates,
)
from nightyield.operators.pricing import DEFAULT_GRID, PriceGrid
from nightyield.operators.relational import first_per_key, repartition_if_oversized
from nightyield.operators.validation import require_rows
from nightyield.schemas import KEYS
from nightyield.session import checkpoint
from nightyield.sources.commits import CommitLog

# This many months unpack to about 600,000 nights, whose features take about 80 MB during training.
_MONTHS_PER_TASK = 20_000

# Sorting this many candidate prices to select the best takes under 500 MB.
_CANDIDATES_PER_TASK = 1_000_000


def _feature_columns() -> dict[str, Column]:
    """Return the classifier's feature expressions over ``with_listing_history`` output. Nulls default to zero."""
    log_price = ln("txn_price")
    occupancy = F.col("usual_occupancy")
    month_angle = F.month("date") * math.pi / 6
    feature_cols = {
        "markup": log_price - F.col("usual_log_price"),
        "price_change": log_price - F.col("last_log_price"),
        "price_level": ln(F.col("txn_price") / 100),
        "no_price": log_price.isNull(),
        "usual_odds": ln(occupancy / (1 - occupancy)),
        "occupancy_change": F.col("last_occupancy") - occupancy,
        "no_record": occupancy.isNull(),
        "season_sine": sin(month_angle),
        "season_cosine": cos(month_angle),
        **{
            f"weekday_{weekday}": F.weekday("date") == weekday
            for weekday in range(1, 7)
        },
    }
    return {
        name: coalesce(column.cast("double"), lit(0.0))
        for name, column in feature_cols.items()
    }


def with_listing_history(nights: DataFrame) -> DataFrame:
    """Deduplicate nights and add each listing's price and occupancy history, computed from earlier months only.

    Months are checkpointed while still packed, since training and scoring both read them. Spark sizes tasks by the
    packed size, a small fraction of the unpacked size, so oversized partitions are repartitioned before unpacking.
    """
    window = Window.partitionBy("id").orderBy("year_month")
    last_month = window.rowsBetween(-1, -1)
    prior_months = window.rowsBetween(Window.unboundedPreceding, -1)
    log_price = ln("txn_price")
    history_cols = {
        "last_occupancy": F.sum("booked").over(last_month)
        / F.sum("nights").over(last_month),
        "usual_occupancy": (F.sum("booked").over(prior_months) + 1)
        / (F.sum("nights").over(prior_months) + 2),
        # Fall back to the current month's price, so listings without price history still respond to price.
        "last_log_price": coalesce(avg(log_price).over(last_month), log_price),
        "usual_log_price": coalesce(avg(log_price).over(prior_months), log_price),
    }
    monthly_df = checkpoint(
        with_monthly_aggregates(pack_months(nights)).withColumns(history_cols)
    )
    return unpack_nights(repartition_if_oversized(monthly_df, KEYS, _MONTHS_PER_TASK))


@dataclass(frozen=True)
class BookingClassifier:
    """A logistic regression over nights from ``with_listing_history``. Its predictions vary smoothly with price."""

    fitted: LogisticRegressionModel

    @classmethod
    def fit(cls, nights: DataFrame) -> "BookingClassifier":
        """Fit on all nights with a non-null ``booked`` label."""
        labelled_df = nights.filter(F.col("booked").isNotNull())
        require_rows(labelled_df, "the nights to train on")
        feature_cols = _feature_columns()
        features = array_to_vector(array(*feature_cols.values()))
        # Down-weight prices more than a factor of e above or below the usual price: the larger the deviation,
        # the more likely it is a typo. The weights apply only to training, not scoring.
        weight = 1 / greatest(lit(1), feature_cols["markup"] ** 2)
        train_df = labelled_df.select(
            features.alias("features"), "booked", weight.alias("weight")
        )
        lr = LogisticRegression(
            labelCol="booked",
            weightCol="weight",
            family="binomial",
            regParam=1e-4,
            tol=1e-4,
        )
        return cls(lr.fit(train_df))

    def predict(self, nights: DataFrame) -> DataFrame:
        """Add the booking ``probability`` at ``txn_price``, as a column expression that needs no feature vector."""
        weights = self.fitted.coefficients.toArray().tolist()
        log_odds = sum(
            (col * weight for col, weight in zip(_feature_columns().values(), weights)),
            self.fitted.intercept,
        )
        return nights.withColumn("probability", 1 / (1 + exp(-log_odds)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish this classifier as the current version at ``path``."""
        CommitLog(spark, path).publish(self.fitted.save, terms=list(_feature_columns()))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BookingClassifier":
        """Load the current version of the classifier from ``path``."""
        model_dir, metadata = CommitLog(spark, path).published()
        if metadata["terms"] != list(_feature_columns()):
            raise ValueError(
                f"The classifier at {path} was fitted on other features and has to be fitted again"
            )
        return cls(LogisticRegressionModel.load(model_dir))


def best_nightly_prices(
    nights: DataFrame, classifier: BookingClassifier, grid: PriceGrid = DEFAULT_GRID
) -> DataFrame:
    """Select the candidate with the highest expected revenue per positively priced night. Ties go to the cheapest."""
    keys = ["id", "date"]
    base_prob = F.max(when(F.col("grid_pos") == 0, F.col("probability"))).over(
        Window.partitionBy(*keys)
    )
    scored_df = _score_candidate_prices(nights, classifier, grid, keys=keys).withColumn(
        "base_probability", base_prob
    )
    best_df = first_per_key(
        scored_df, keys, desc("expected_revenue"), "grid_pos"
    ).withColumn("txn_price", F.col("asked"))
    return best_df.select(
        *keys,
        "txn_price",
        "grid_pos",
        "price",
        "probability",
        "base_probability",
        "expected_revenue",
    )


def filter_weeks_starting_in(nights: DataFrame, month: str) -> DataFrame:
    """Keep the nights of weeks whose Monday falls in ``month``, including any in the following month."""
    if "year_month" in nights.columns:
        # The date filter implies this one, but only a filter on year_month prunes other months before unpacking.
        next_month = month_key(add_months(month_start(lit(month)), 1))
        nights = nights.filter(F.col("year_month").isin(month, next_month))
    return nights.filter(month_key(week_start(F.col("date"))) == month)


def optimise_weekly_rates(
    nights: DataFrame, classifier: BookingClassifier, grid: PriceGrid = DEFAULT_GRID
) -> DataFrame:
    """Select the price multiplier that maximises expected revenue for each listing and week (starting Monday)."""
    keys = ["id", "week_start"]
    scored_df = _score_candidate_prices(
        nights.withColumn("week_start", week_start(F.col("date"))),
        classifier,
        grid,
        keys,
    )
    weekly_df = scored_df.groupBy(*keys, "grid_pos", "price_rate").agg(
        count("*").alias("nights"),
        F.sum("probability").alias("expected_nights"),
        F.sum("expected_revenue").alias("expected_revenue"),
    )
    base_revenue = F.max(when(F.col("grid_pos") == 0, F.col("expected_revenue"))).over(
        Window.partitionBy(*keys)
    )
    return first_per_key(
        weekly_df.withColumn("base_revenue", base_revenue),
        keys,
        desc("expected_revenue"),
        "grid_pos",
    )


def _score_candidate_prices(
    nights: DataFrame, classifier: BookingClassifier, grid: PriceGrid, keys: list[str]
) -> DataFrame:
    """Score every candidate price for each night, forcing the probability to be non-increasing in price.

    Nights are partitioned by ``keys`` before they are expanded, so the candidates are never shuffled. Spark would size
    those partitions by the much smaller input, so the partition count is derived from the number of candidates to sort.
    """
    priced_df = nights.filter(F.col("txn_price") > 0).withColumn(
        "asked", F.col("txn_price")
    )
    num_partitions = math.ceil(priced_df.count() * grid.prices / _CANDIDATES_PER_TASK)
    partitioned_df = priced_df.repartition(
        max(num_partitions, nights.sparkSession.sparkContext.defaultParallelism), *keys
    )
    scored_df = classifier.predict(
        grid.expand(partitioned_df, base="asked").withColumn(
            "txn_price", F.col("price")
        )
    )
    price_window = Window.partitionBy(*dict.fromkeys([*keys, "date"])).orderBy("price")
    monotonic_df = scored_df.withColumn(
        "probability", F.min("probability").over(price_window)
    )
    return monotonic_df.withColumn(
        "expected_revenue", F.col("price") * F.col("probability")
    )
