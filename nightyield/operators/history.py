"""Build model features for the monthly history and for forecast requests, and measure feature drift between them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    lag,
    last,
    lead,
    lit,
    make_ym_interval,
    posexplode,
    sequence,
    stddev_pop,
    struct,
    try_divide,
    when,
    xxhash64,
)

from nightyield.functions.dates import month_key, month_start
from nightyield.operators.features import with_features, with_lags, with_row_features
from nightyield.operators.relational import first_per_key, prefilter_by_keys
from nightyield.operators.validation import conform_to_schema, has_column
from nightyield.schemas import (
    CATEGORICAL_FEATURES,
    FORECAST_REQUEST_SCHEMA,
    HISTORY_SCHEMA,
    KEYS,
    MODEL_COLUMNS,
    NUMERIC_FEATURES,
)
from nightyield.session import checkpoint, map_concurrently

_SERIES_COLUMNS = (*KEYS, "txn_price", "booked")


def latest_scrape_order() -> list[Column]:
    """Return the sort order that puts a month's latest scrape first.

    Files without scrape dates may contain duplicate months, so bookings and price break ties.
    """
    return [desc("scraped_date"), desc("booked"), desc("txn_price")]


def _conform_history(history_df: DataFrame) -> DataFrame:
    return conform_to_schema(
        history_df, HISTORY_SCHEMA, "the history", optional={"scraped_date": "date"}
    )


def conform_requests(requests_df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Conform requests to ``schema``. If there is no ``request_id`` column, derive it by hashing the schema's columns."""
    conformed_df = conform_to_schema(
        requests_df, schema, "the requests", optional={"request_id": "bigint"}
    )
    return (
        conformed_df
        if has_column(requests_df, "request_id")
        else conformed_df.withColumn("request_id", xxhash64(*schema))
    )


def get_latest_requests(requests_df: DataFrame) -> DataFrame:
    """Deduplicate the output of ``conform_requests`` by listing and month, keeping the highest ``request_id``."""
    return first_per_key(requests_df, KEYS, desc("request_id"))


def get_latest_scrapes(history_df: DataFrame) -> DataFrame:
    """Conform the history to its schema and return the latest scrape per listing and month."""
    tiebreakers = (
        [] if has_column(history_df, "scraped_date") else [xxhash64(*HISTORY_SCHEMA)]
    )
    return first_per_key(
        _conform_history(history_df), KEYS, *latest_scrape_order(), *tiebreakers
    )


def get_price_series(history_df: DataFrame) -> DataFrame:
    """Return each listing's monthly price and bookings, the only history values needed to compute lags."""
    return first_per_key(
        _conform_history(history_df), KEYS, *latest_scrape_order()
    ).select(*_SERIES_COLUMNS)


def build_model_features(history_df: DataFrame) -> DataFrame:
    """Build the model columns for every listing and month in the history."""
    return with_features(get_latest_scrapes(history_df), from_snapshot=False).select(
        *MODEL_COLUMNS
    )


def build_request_lags(requests_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return the latest request per listing and month, with lags computed as if it were upserted into the history.

    ``requests_df`` is the output of ``conform_requests``. A request replaces the history row for its month, so the
    lags of a later request contain the earlier request's price and null bookings.

    Only five history columns are read. For small batches, only the requested listings are shuffled, and if the
    history is bucketed or sorted by listing, only their files are read.
    """
    series_df = prefilter_by_keys(
        _conform_history(history_df).select(*_SERIES_COLUMNS, "scraped_date"),
        requests_df,
        "id",
    )
    # Nest the request attributes in a struct so the union adds one null to each history row instead of forty.
    request_struct = struct(
        *(name for name in requests_df.columns if name not in _SERIES_COLUMNS)
    ).alias("_request")
    combined_df = requests_df.select(*KEYS, "txn_price", request_struct).unionByName(
        series_df, allowMissingColumns=True
    )
    is_request = col("_request").isNotNull()
    deduplicated_df = first_per_key(
        combined_df,
        KEYS,
        is_request.desc(),
        desc("_request.request_id"),
        *latest_scrape_order()
    )
    lagged_df = with_lags(deduplicated_df).filter(is_request)
    request_columns = (
        name if name in _SERIES_COLUMNS else col("_request")[name].alias(name)
        for name in requests_df.columns
    )
    return lagged_df.select(
        *request_columns,
        *lagged_df.drop(*requests_df.columns, "_request", "scraped_date").columns
    )


def build_request_features(requests_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Build the model columns for each requested listing and month, with a null label."""
    lagged_df = build_request_lags(
        conform_requests(requests_df, FORECAST_REQUEST_SCHEMA), history_df
    )
    return with_row_features(lagged_df).select(*MODEL_COLUMNS)


def build_lag_lookup(history_df: DataFrame) -> DataFrame:
    """Build a point-in-time lag lookup, where each row is valid for months in ``(after_month, until_month]``."""
    next_month = lead("year_month").over(Window.partitionBy("id").orderBy("year_month"))
    intervals_df = with_lags(get_price_series(history_df), ahead=1).withColumn(
        "until_month", next_month
    )
    return intervals_df.withColumnRenamed("year_month", "after_month").drop(
        "txn_price", "booked"
    )


def build_independent_request_features(
    requests_df: DataFrame, lag_lookup_df: DataFrame
) -> DataFrame:
    """Build features for each conformed request independently, using the output of ``build_lag_lookup``."""
    month = col("year_month")
    until = col("until_month")
    join_condition = (
        (col("id") == col("listing"))
        & (col("after_month") < month)
        & (until.isNull() | (month <= until))
    )
    lagged_df = requests_df.join(
        lag_lookup_df.withColumnRenamed("id", "listing"), join_condition, "left"
    )
    return with_row_features(lagged_df.drop("listing", "after_month", "until_month"))


def fill_missing_months(series_df: DataFrame) -> DataFrame:
    """Insert rows for the gaps in each listing's monthly series, forward-filling the last known price."""
    listing_window = Window.partitionBy("id").orderBy("year_month")
    start_date = month_start(col("year_month"))
    is_observed = col("gap") == 0
    intervals_df = series_df.select(
        "*",
        last("txn_price", ignorenulls=True).over(listing_window).alias("known_price"),
        coalesce(
            add_months(lead(start_date).over(listing_window), -1), start_date
        ).alias("last_month"),
    )
    month_starts = sequence(start_date, "last_month", make_ym_interval(months=lit(1)))
    filled_df = intervals_df.select(
        "*", posexplode(month_starts).alias("gap", "first_day")
    ).select(
        "id",
        month_key(col("first_day")).alias("year_month"),
        is_observed.alias("observed"),
        when(is_observed, col("txn_price"))
        .otherwise(col("known_price"))
        .alias("txn_price"),
        when(is_observed, col("booked")).alias("booked"),
    )
    return filled_df.withColumns(
        {
            "previous_price": lag("txn_price").over(listing_window),
            "previous_booked": lag("booked").over(listing_window),
        }
    )


def compute_feature_drift(training_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Compute each model feature's null rates and its drift between the training data and the requests.

    For numeric features, ``shift`` is the difference in means, in training standard deviations. For categorical
    features, it is the total variation distance between the two distributions, and ``unseen_share`` is the
    fraction of requests with a category not seen in training.
    """
    is_request, value = col("asked"), col("value")
    # Checkpoint the inputs separately. A shared stage would allocate tasks by compressed size, leaving too little
    # parallelism for the request lags.
    training_df, requests_df = map_concurrently(
        training_df.sparkSession, checkpoint, [training_df, requests_df]
    )
    combined_df = training_df.withColumn("asked", lit(False)).unionByName(
        requests_df.withColumn("asked", lit(True))
    )
    null_indicator = value.isNull().cast("int")

    def unpivot_features(features: Sequence[str], data_type: str) -> DataFrame:
        values = array(*(col(name).cast(data_type) for name in features))
        exploded_df = combined_df.select(
            "asked", posexplode(values).alias("at", "value")
        )
        return exploded_df.withColumn("feature", lit(list(features))[col("at")])

    training_value = when(~is_request, value)
    request_value = when(is_request, value)
    numeric_drift_df = unpivot_features(NUMERIC_FEATURES, "double").groupBy("feature")
    numeric_drift_df = numeric_drift_df.agg(
        avg(when(~is_request, null_indicator)).alias("training_missing"),
        avg(when(is_request, null_indicator)).alias("request_missing"),
        try_divide(
            avg(request_value) - avg(training_value), stddev_pop(training_value)
        ).alias("shift"),
    )

    counts_df = unpivot_features(CATEGORICAL_FEATURES, "string").groupBy(
        "feature", "value"
    )
    counts_df = counts_df.agg(
        count_if(~is_request).alias("trained"), count_if(is_request).alias("requests")
    )
    totals_df = counts_df.groupBy("feature").agg(
        F.sum("trained").alias("all_trained"), F.sum("requests").alias("all_asked")
    )
    training_share = try_divide("trained", "all_trained")
    request_share = try_divide("requests", "all_asked")
    frequencies_df = counts_df.join(broadcast(totals_df), "feature")
    categorical_drift_df = frequencies_df.groupBy("feature").agg(
        F.sum(training_share * null_indicator).alias("training_missing"),
        F.sum(request_share * null_indicator).alias("request_missing"),
        (F.sum(F.abs(request_share - training_share)) / 2).alias("shift"),
        F.sum(
            request_share * (value.isNotNull() & (training_share == 0)).cast("int")
        ).alias("unseen_share"),
    )
    return numeric_drift_df.unionByName(categorical_drift_df, allowMissingColumns=True)
