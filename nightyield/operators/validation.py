"""Fail-fast input validation, schema enforcement and column profiling."""

from collections.abc import Iterable, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, inline, lit, struct, try_divide

from nightyield.functions.numbers import finite
from nightyield.functions.parsing import parse_as_type


def has_column(df: DataFrame, name: str) -> bool:
    """Return whether ``df`` has the column in any letter case. ``name`` must be lowercase."""
    return name in map(str.lower, df.columns)


def require_columns(df: DataFrame, required: Iterable[str], description: str) -> None:
    """Raise unless ``df`` is a DataFrame with all required columns, in any letter case."""
    if not isinstance(df, DataFrame):
        raise TypeError(
            f"Expected a DataFrame of {description}, got {type(df).__name__}"
        )
    missing = sorted(set(required) - {name.lower() for name in df.columns})
    if missing:
        raise ValueError(f"Missing columns in {description}: {', '.join(missing)}")


def require_rows(df: DataFrame, description: str) -> None:
    """Raise if ``df`` is empty."""
    if df.isEmpty():
        raise ValueError(f"No rows in {description}")


def conform_to_schema(
    df: DataFrame,
    schema: Mapping[str, str],
    description: str,
    optional: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select and cast the declared columns. Strings are parsed, and NaN and infinite values become null.

    Missing ``optional`` columns are filled with null; any other missing column raises an error.
    """
    require_columns(df, schema, description)
    source_types = {name.lower(): dtype for name, dtype in df.dtypes}
    target_types = {**schema, **(optional or {})}
    return df.select(
        *(
            _cast_column(name, source_types.get(name), dtype)
            for name, dtype in target_types.items()
        )
    )


@cache
def _cast_column(name: str, source_type: str | None, target_type: str) -> Column:
    """Cast column ``name`` to ``target_type``. A missing column (``source_type`` is None) becomes a typed null."""
    value = col(name) if source_type else lit(None)
    if source_type == "string" != target_type:
        return parse_as_type(value, target_type).alias(name)
    return (
        finite(value.try_cast(target_type))
        if target_type == "double"
        else value.try_cast(target_type)
    ).alias(name)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its data type, non-null count and null share, computed in a single pass."""
    counts = (
        struct(
            lit(name).alias("column_name"),
            lit(dtype).alias("data_type"),
            count(f"`{name}`").alias("filled"),
        )
        for name, dtype in df.dtypes
    )
    totals = df.agg(count("*").alias("row_count"), array(*counts).alias("counts"))
    return totals.select("row_count", inline("counts")).select(
        "column_name",
        "data_type",
        "row_count",
        col("filled").alias("non_null_count"),
        try_divide(col("row_count") - col("filled"), "row_count").alias("null_share"),
    )
