"""Monthly jobs that turn raw snapshots into price recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nightyield.jobs.scoring import optimise_prices
from nightyield.jobs.training import train_and_save
from nightyield.models.demand import Boosting
from nightyield.operators.history import build_model_features
from nightyield.operators.panel import build_panel, build_panel_range
from nightyield.schemas import FORECAST_REQUEST_SCHEMA, HISTORY_SCHEMA
from nightyield.session import checkpoint, map_concurrently
from nightyield.sources.csv_files import read_export, write_export
from nightyield.sources.layouts import MONTH
from nightyield.sources.tables import Table

SCORING_FILE_COLUMNS = {
    **FORECAST_REQUEST_SCHEMA,
    "base_price": "double",
    "booked": "bigint",
}


def export_scoring_files(
    raw_calendar: DataFrame,
    raw_listings: DataFrame,
    export_dir: str,
    first_month: str,
    request_month: str,
) -> dict[str, str]:
    """Split the panel into the ``request`` and ``history`` CSV exports, and return the directory of each.

    ``request`` holds ``request_month``, and ``history`` holds the preceding months starting at ``first_month``.
    Existing exports in ``export_dir`` are overwritten.
    """
    month = col("year_month")
    panel = build_panel_range(raw_calendar, raw_listings, first_month, request_month)
    df = checkpoint(panel.select(*SCORING_FILE_COLUMNS))
    exports = {
        "history": df.filter(month < request_month),
        "request": df.filter(month == request_month),
    }
    paths = map_concurrently(
        panel.sparkSession,
        lambda name: write_export(exports[name], f"{export_dir}/{name}"),
        exports,
    )
    return dict(zip(exports, paths))


def read_scoring_file(
    spark: SparkSession, export_dir: str, export_name: str
) -> DataFrame:
    """Read the ``history`` or ``request`` export from ``export_dir``."""
    return read_export(spark, f"{export_dir}/{export_name}", SCORING_FILE_COLUMNS)


def run_monthly_cycle(
    raw_calendar: DataFrame,
    raw_listings: DataFrame,
    month: str,
    config: Boosting,
    output_dir: str,
) -> DataFrame:
    """Train on the months before ``month`` and optimise that month's prices, using current prices as the base.

    Saves the model to ``<output_dir>/model``, overwrites the month's partition of ``<output_dir>/prices``, and
    returns the stored prices. Bookings from the target month are never used.
    """
    panel = checkpoint(
        build_panel(raw_calendar, raw_listings).select(*HISTORY_SCHEMA, "scraped_date")
    )
    history = panel.filter(col("year_month") < month)
    requests = (
        panel.filter(col("year_month") == month)
        .withColumn("base_price", col("txn_price"))
        .drop("booked")
    )

    model = train_and_save(
        checkpoint(build_model_features(history)), config, f"{output_dir}/model"
    )
    prices_table = Table(panel.sparkSession, f"{output_dir}/prices", partition_by=MONTH)
    prices_table.replace_partitions(optimise_prices(requests, history, model), [month])
    return prices_table.read([month])
