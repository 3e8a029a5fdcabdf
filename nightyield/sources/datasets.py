"""Input readers: batch reads with format detection, and streaming reads from folders."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from nightyield.schemas import (
    CANDIDATE_SCORE_SCHEMA,
    FORECAST_REQUEST_SCHEMA,
    HISTORY_SCHEMA,
    PREDICTION_SCHEMA,
    RAW_CALENDAR_SCHEMA,
    RAW_LISTING_SCHEMA,
    to_ddl,
)
from nightyield.sources.csv_files import (
    COMPRESSED,
    ends_inside_quotes,
    name_glob,
    original_name,
)
from nightyield.sources.tables import Table

# Read schema for each streaming input.
STREAM_SCHEMAS: Mapping[str, Mapping[str, str]] = {
    "snapshot_files": {"file_name": "string", "body": "string"},
    "calendar_snapshots": {**RAW_CALENDAR_SCHEMA, "source_file": "string"},
    "listing_snapshots": {**RAW_LISTING_SCHEMA, "source_file": "string"},
    "listing_history": {**HISTORY_SCHEMA, "scraped_date": "date"},
    "price_requests": {"request_id": "bigint", **FORECAST_REQUEST_SCHEMA},
    "candidate_scores": CANDIDATE_SCORE_SCHEMA,
    "run_predictions": {"run_id": "bigint", **PREDICTION_SCHEMA},
}


def read_path(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``Table``, Parquet or, by extension, CSV. CSV files must share a header and are read as strings."""
    if path.endswith(tuple(f".csv{suffix}" for suffix in ("", *COMPRESSED))):
        # Files are splittable unless a field contains a line break.
        is_multiline = (
            not spark.read.text(path).filter(ends_inside_quotes(col("value"))).isEmpty()
        )
        return spark.read.csv(
            path, header=True, multiLine=is_multiline, escape='"', enforceSchema=False
        )
    table = Table(spark, path)
    return table.read() if table.exists() else spark.read.parquet(path)


def stream_dataset(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``folder`` using the schema declared for the input ``name``."""
    return (
        _stream_reader(spark, files_per_batch)
        .schema(to_ddl(STREAM_SCHEMAS[name]))
        .parquet(folder)
    )


def stream_drop_folder(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the ``file_name`` and ``path`` of CSV files that land in ``folder``, without reading their content."""
    reader = (
        _stream_reader(spark, files_per_batch)
        .format("binaryFile")
        .option("pathGlobFilter", name_glob("*.csv"))
    )
    files_df = reader.schema(
        "path string, modificationTime timestamp, length long, content binary"
    ).load(folder)
    return files_df.select(
        original_name("_metadata.file_name").alias("file_name"), "path"
    )


def _stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    return (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )
