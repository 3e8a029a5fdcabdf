"""Builders and helpers for small test DataFrames. All data is synthetic."""

from collections.abc import Iterable, Mapping
from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nightyield.schemas import (
    FORECAST_REQUEST_SCHEMA,
    HISTORY_SCHEMA,
    RAW_CALENDAR_SCHEMA,
    RAW_LISTING_SCHEMA,
    to_ddl,
)

NAN, INF = float("nan"), float("inf")


def make_df(schema: str | Mapping[str, str], rows: Iterable[tuple | dict]) -> DataFrame:
    """Build a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    spark_schema = StructType.fromDDL(
        schema if isinstance(schema, str) else to_ddl(schema)
    )
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(spark_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return SparkSession.active().createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def values(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    collected = [
        tuple(row) for row in rows.select(*(columns or rows.columns)).collect()
    ]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def column(rows: DataFrame, name: str, by: str = "year_month") -> list:
    """Collect the values of column ``name``, sorted by column ``by``."""
    return [row[1] for row in values(rows, by, name)]


def evaluate(expression: Column, schema: str, rows: Iterable) -> list:
    """Evaluate ``expression`` on each row and return the results in input order."""
    indexed_rows = [
        (index, *(row if isinstance(row, tuple) else (row,)))
        for index, row in enumerate(rows)
    ]
    # The shuffle prevents constant folding, so Spark generates code as it would for real data.
    df = make_df(f"at int, {schema}", indexed_rows).repartition(2)
    return column(df.select("at", expression.alias("result")), "result", by="at")


def make_calendar_rows(
    source_file: str,
    listing: int,
    start: str,
    days: int,
    price: float = 100,
    available: str = "t",
) -> list[tuple]:
    """Build consecutive daily calendar rows for one listing in one source file."""
    nights = (date.fromisoformat(start) + timedelta(offset) for offset in range(days))
    return [
        (
            listing,
            night.isoformat(),
            available,
            f"${price:,.2f}",
            f"${price:,.2f}",
            source_file,
        )
        for night in nights
    ]


def make_raw_calendar(rows: Iterable[tuple]) -> DataFrame:
    return make_df({**RAW_CALENDAR_SCHEMA, "source_file": "string"}, rows)


def make_listing_row(
    source_file: str, listing: int, day: str | None, **extra_fields: object
) -> dict:
    """Build a raw listing row."""
    return {
        "source_file": source_file,
        "id": listing,
        "last_scraped": day,
        **extra_fields,
    }


def make_raw_listings(rows: Iterable[dict]) -> DataFrame:
    return make_df({**RAW_LISTING_SCHEMA, "source_file": "string"}, rows)


def make_history_row(
    listing: int,
    year_month: str,
    price: float | None,
    booked: int,
    day: int = 10,
    **extra_fields: object,
) -> dict:
    """Build a listing history row."""
    scraped_date = date.fromisoformat(f"{year_month}-{day:02}")
    return dict(
        id=listing,
        year_month=year_month,
        txn_price=price,
        booked=booked,
        scraped_date=scraped_date,
        **extra_fields,
    )


def history(rows: Iterable[dict]) -> DataFrame:
    return make_df({**HISTORY_SCHEMA, "scraped_date": "date"}, rows)


def make_request_row(
    request_id: int,
    listing: int,
    year_month: str,
    price: float | None,
    **extra_fields: object,
) -> dict:
    """Build a forecast request row, using ``price`` for both ``txn_price`` and ``base_price``."""
    return (
        dict(
            request_id=request_id,
            id=listing,
            year_month=year_month,
            txn_price=price,
            base_price=price,
        )
        | extra_fields
    )


def make_requests(rows: Iterable[dict]) -> DataFrame:
    return make_df(
        {"request_id": "bigint", **FORECAST_REQUEST_SCHEMA, "base_price": "double"},
        rows,
    )


class FormulaModel:
    """A stub forecaster that is easy to check by hand: last month's bookings minus a tenth of the price increase."""

    def predict(self, rows: DataFrame) -> DataFrame:
        previous_booked = coalesce("booked_lag_1", lit(12))
        price_change = coalesce("price_minus_lag_1", lit(0))
        return rows.withColumn("pred", previous_booked - price_change / 10)


def physical_plan(rows: DataFrame) -> str:
    """Return the physical plan as text. After a collect, this is the final adaptive plan."""
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def clear_catalog() -> None:
    """Drop the project's tables to simulate a new process with no metastore. They are external, so files remain."""
    spark = SparkSession.active()
    for table in spark.sql("SHOW TABLES LIKE 'nightyield_*'").collect():
        spark.sql(f"DROP TABLE {table.tableName}")
