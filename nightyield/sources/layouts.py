"""Partitioning and bucketing layouts for stored tables."""

import math
from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

MONTH = "year_month"

# (min, max) rows per bucket. Smaller buckets are mostly overhead; larger ones are slow to sort in one task.
_ROWS_PER_BUCKET = (50_000, 2_000_000)
# Each bucket adds a file to every partition, so exceed this count only when buckets would otherwise be too large.
_PREFERRED_BUCKETS = 64
# Spark's default limit.
_MAX_BUCKETS = 100_000

# Smaller hash partitions cost more in folder overhead than pruning saves, and the catalog has to list them all.
_ROWS_PER_PARTITION = 250_000
_MAX_PARTITIONS = 4_096


class Hashed(NamedTuple):
    """Hash partitioning on an integer column, for tables without a month column."""

    column: str
    partitions: int

    @classmethod
    def for_rows(cls, column: str, row_count: int) -> "Hashed":
        """Return a hash partitioning spec sized for ``row_count`` rows."""
        return cls(
            column,
            min(max(math.ceil(row_count / _ROWS_PER_PARTITION), 1), _MAX_PARTITIONS),
        )


class Buckets(NamedTuple):
    """A Spark bucketing spec. Identically bucketed tables join without a shuffle, and a lookup reads one bucket."""

    columns: Sequence[str]
    number: int

    @classmethod
    def for_rows(cls, columns: Sequence[str], row_count: int) -> "Buckets":
        """Return a bucketing spec sized for ``row_count`` rows."""
        max_buckets, min_buckets = (
            math.ceil(row_count / bucket_size) for bucket_size in _ROWS_PER_BUCKET
        )
        return cls(
            columns,
            min(
                max(min_buckets, min(max_buckets, _PREFERRED_BUCKETS), 1), _MAX_BUCKETS
            ),
        )

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition to one task per bucket. Spark skips the shuffle if ``df`` is already partitioned this way."""
        return df.repartition(self.number, *self.columns)


def partition_name(partition_by: str | Hashed) -> Column:
    """Return an expression for each row's partition value."""
    if isinstance(partition_by, Hashed):
        key_hash = xxhash64(col(partition_by.column).cast("long"))
        return pmod(key_hash, lit(partition_by.partitions)).cast("string")
    return col(partition_by)


def list_partitions(df: DataFrame, partition_by: str | Hashed = MONTH) -> list[str]:
    """Collect the sorted distinct months or hash partitions of ``df``. The result doesn't scale with row count."""
    return sorted(
        name
        for (name,) in df.select(partition_name(partition_by)).distinct().collect()
        if name
    )


def cluster_by_partition(
    df: DataFrame, partition_by: str | Hashed = MONTH
) -> DataFrame:
    """Rebalance ``df`` so each partition is written as a few evenly sized files. Large partitions are split."""
    return (
        df.withColumn("_part", partition_name(partition_by))
        .hint("rebalance", "_part")
        .drop("_part")
    )


def filter_range(
    df: DataFrame, start: Any = None, end: Any = None, column: str = MONTH
) -> DataFrame:
    """Filter on ``column`` between ``start`` and ``end`` inclusive. Return all rows if either bound is missing."""
    return (
        df
        if start is None or end is None
        else df.filter(col(column).between(start, end))
    )
