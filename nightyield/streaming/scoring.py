"""Streaming jobs that score forecast requests, select the best prices and compute run metrics."""

from pyspark.sql import DataFrame

from nightyield.jobs.scoring import score
from nightyield.models.demand import Forecaster, as_forecaster
from nightyield.operators.evaluation import error_metrics
from nightyield.operators.history import (
    build_independent_request_features,
    build_lag_lookup,
)
from nightyield.operators.pricing import (
    select_best_prices_by_cost,
    deduplicate_scores,
    cleanse_scores,
)
from nightyield.operators.relational import lookup
from nightyield.operators.validation import conform_to_schema
from nightyield.schemas import FORECAST_REQUEST_SCHEMA, KEYS, to_ddl, parse_schema
from nightyield.session import checkpoint
from nightyield.sources.layouts import MONTH, cluster_by_partition, list_partitions
from nightyield.sources.tables import Table
from nightyield.streaming.live import (
    LiveTable,
    UpsertTable,
    should_compact,
    build_stream_writer,
)

_FORECAST_SCHEMA = parse_schema(
    "request_id bigint, id bigint, year_month string, txn_price double, booked int"
)
_BEST_PRICE_SCHEMA = parse_schema(
    "id bigint, year_month string, price_rate double, price double, booked int, revenue double, obj double"
)


def score_request_stream(
    requests_df: DataFrame,
    history_df: DataFrame,
    model: str | Forecaster,
    folder: str,
    trigger_interval: str | None = None,
) -> LiveTable:
    """Append one forecast per ``request_id``, using the model and history as of query start.

    Lag features come only from the history, never from other requests, so results don't depend on batching.
    The query state is the set of request IDs seen so far. Output goes to a plain Parquet folder, ``answers``.
    """
    typed_df = conform_to_schema(
        requests_df, {"request_id": "bigint", **FORECAST_REQUEST_SCHEMA}, "the requests"
    )
    spark = requests_df.sparkSession
    output_path = f"{folder}/answers"
    forecaster = as_forecaster(spark, model)
    # Cache the lags partitioned and sorted by the join key, so each batch shuffles only its own requests.
    lags_df = (
        Table(spark, f"{folder}/lags").replace(build_lag_lookup(history_df)).read()
    )
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lags_df = (
        lags_df.repartition(num_partitions, "id").sortWithinPartitions("id").persist()
    )
    lags_df.count()

    forecasts_df = score(
        build_independent_request_features(
            typed_df.dropDuplicates(["request_id"]), lags_df
        ),
        forecaster,
    ).select(*_FORECAST_SCHEMA)
    query = build_stream_writer(forecasts_df, folder, trigger_interval).start(
        output_path, format="parquet"
    )

    def read_forecasts() -> DataFrame:
        if not query.isActive:
            lags_df.unpersist()
        return spark.read.schema(to_ddl(_FORECAST_SCHEMA)).parquet(output_path)

    return LiveTable(query, read_forecasts)


def maintain_best_prices(
    scores_df: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
    hosting_cost: float = 0,
) -> LiveTable:
    """Incrementally maintain the best prices for each listing-month.

    All scores are retained because a late one can lower demand at every higher price. Each batch recomputes only
    the affected demand curves and upserts their best prices.
    """
    scores_table = Table(scores_df.sparkSession, f"{folder}/points", partition_by=MONTH)
    best_prices_table = UpsertTable(
        scores_df.sparkSession, f"{folder}/best_prices", _BEST_PRICE_SCHEMA, KEYS
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scores_table.append(deduplicate_scores(batch_df), batch_id)
        affected_keys_df = lookup(batch_df.select(*KEYS).distinct())
        affected_scores_df = scores_table.read(list_partitions(affected_keys_df)).join(
            affected_keys_df, list(KEYS), "left_semi"
        )
        best_prices_table.write(
            select_best_prices_by_cost(affected_scores_df, [hosting_cost]).drop(
                "hosting_cost"
            ),
            batch_id,
        )
        if should_compact(batch_id):
            scores_table.replace(
                cluster_by_partition(deduplicate_scores(scores_table.read()))
            )

    return LiveTable.start(
        cleanse_scores(scores_df),
        best_prices_table.read,
        process_batch,
        folder,
        trigger_interval,
    )


def maintain_run_metrics(
    predictions_df: DataFrame, folder: str, trigger_interval: str | None = None
) -> LiveTable:
    """Incrementally maintain each run's error metrics. The query state is a few running sums per run."""
    metrics_df = error_metrics(predictions_df)
    table = UpsertTable(
        predictions_df.sparkSession,
        f"{folder}/run_metrics",
        dict(metrics_df.dtypes),
        ["run_id"],
    )
    # Materialise every batch, even a replay that the table skips, or Spark won't commit its state.
    return LiveTable.start(
        metrics_df,
        table.read,
        lambda batch_df, batch_id: table.write(checkpoint(batch_df), batch_id),
        folder,
        trigger_interval,
    )
