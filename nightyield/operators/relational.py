"""Join, window and partitioning helpers shared by the operators, designed to handle skewed keys."""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from nightyield.session import checkpoint

# Maximum row count for broadcasting a narrow table: roughly 10 MB.
BROADCAST_ROWS = 200_000

# Maximum number of keys to inline in an IN filter.
FILTER_KEYS = 1_000

# A hot key gets one salt value per ROWS_PER_SALT rows. Only the largest keys are salted, which bounds the size of
# the hot key broadcast; every other key holds less than 1/10,000 of all rows.
ROWS_PER_SALT = 20_000
MAX_HOT_KEYS = 10_000


def first_per_key(
    rows: DataFrame, keys: Sequence[str], *order: Column | str, ties: bool = False
) -> DataFrame:
    """Keep each key's first row by ``order`` or, with ``ties``, all rows that rank first.

    Spark applies the limit within each input partition before the shuffle, so even a skewed
    key shuffles only its top-ranked rows from each partition.
    """
    rank = (F.rank() if ties else row_number()).over(
        Window.partitionBy(*keys).orderBy(*order)
    )
    return rows.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")


def repartition_if_oversized(
    df: DataFrame, keys: Sequence[str], rows_per_task: int
) -> DataFrame:
    """Repartition by ``keys`` if any partition exceeds ``rows_per_task``. ``df`` must be cheap to count."""
    partition_sizes = df.groupBy(spark_partition_id().alias("task")).count()
    num_partitions, total_rows, max_rows = partition_sizes.agg(
        count("*"), F.sum("count"), F.max("count")
    ).first()
    if not num_partitions or max_rows <= rows_per_task:
        return df
    return df.repartition(
        max(num_partitions, math.ceil(total_rows / rows_per_task)), *keys
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a narrow table is small enough to broadcast. ``df`` must be cheap to count."""
    return df.count() <= BROADCAST_ROWS


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table passes ``is_broadcastable``."""
    return broadcast(df) if is_broadcastable(df) else df


def lookup(rows: DataFrame) -> DataFrame:
    """Prepare a narrow, derived table for a join with a much larger one.

    Spark learns the size of an aggregate only after it has begun to shuffle the other side too, so the table is
    checkpointed and counted first. A small table is broadcast, which avoids shuffling the large side. Otherwise
    both sides get a plain shuffle, whose skewed partitions adaptive query execution (AQE) can split.
    """
    return broadcast_if_small(checkpoint(rows))


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup_df`` (one row per key), salting hot keys to spread their distinct rows across tasks.

    Args:
        how: ``"inner"`` or ``"left"``.
        sizes: the ``keys`` with their ``count`` in ``rows``, if already computed.
    """
    sizes = rows.groupBy(*keys).count() if sizes is None else sizes
    hot_keys = (
        sizes.filter(col("count") > ROWS_PER_SALT)
        .orderBy(desc("count"), *keys)
        .limit(MAX_HOT_KEYS)
    )
    # Null keys never match but still need salting, so wrap the keys in a struct for a null-safe comparison.
    key_struct = struct(*keys).alias("_key")
    salt_counts = broadcast(
        hot_keys.select(key_struct, ceil(col("count") / ROWS_PER_SALT).alias("_salts"))
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.select("*", key_struct).join(salt_counts, "_key", "left")
        return joined.select("*", salt.alias("_salt")).drop("_key", "_salts")

    num_salts = coalesce("_salts", lit(1))
    salted_rows = with_salt(rows, pmod(xxhash64("*"), num_salts))
    replicated_lookup = with_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    return salted_rows.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a narrow, materialised ``lookup_df``: broadcast it if small, else use ``salted_join``."""
    if is_broadcastable(lookup_df):
        return rows.join(broadcast(lookup_df), list(keys), how)
    return salted_join(rows, lookup_df, keys, how, sizes)


def prefilter_by_keys(df: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Return a superset of the ``df`` rows whose ``key`` occurs in ``wanted``, which must be cheap to count.

    Small key sets become a pushed-down filter that prunes buckets and row groups. Larger ones use a broadcast semi
    join. Above the broadcast limit all rows are returned, since filtering would need the shuffle it aims to reduce.
    """
    keys = wanted.select(key)
    key_count = keys.count()
    if key_count <= FILTER_KEYS:
        return df.filter(col(key).isin([row[key] for row in keys.collect()]))
    return (
        df.join(broadcast(keys), key, "left_semi")
        if key_count <= BROADCAST_ROWS
        else df
    )


def exclude_existing_keys(rows: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is not in ``existing``, without shuffling ``existing`` when ``rows`` is small."""
    matched = existing.join(lookup(rows.select(key).distinct()), key, "left_semi")
    return rows.join(lookup(matched.select(key)), key, "left_anti")


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    block: Column,
    aggregates: Mapping[str, tuple[Callable[[str], Column], Column]],
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows of each group, without sending a whole group to one task.

    Each group is split into blocks of consecutive rows. The per-block aggregates are accumulated, and every
    block is then seeded with one carry-in row holding the aggregate of all preceding blocks.

    Args:
        keys: grouping columns; if empty, the whole table is one group.
        order: an ordering that is unique within a group.
        block: a block ID that is non-decreasing along ``order`` and changes often enough to keep blocks small.
        aggregates: new column -> (``F.sum``, ``F.min`` or ``F.max``, value), computed over the rows strictly
            before the current row, and therefore null in a group's first row.
        totals: new column -> name in ``aggregates``, to also compute that aggregate over the whole group.
    """
    totals = totals or {}
    agg_exprs = {name: agg_func(name) for name, (agg_func, _) in aggregates.items()}
    values = {name: value for name, (_, value) in aggregates.items()}
    block_rows = rows.withColumns({"_block": block, "_carried": lit(False), **values})

    group_window = Window.partitionBy(*keys)
    preceding_blocks = group_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_aggregates = block_rows.groupBy(*keys, "_block").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    carry_in_rows = block_aggregates.select(
        *keys,
        "_block",
        lit(True).alias("_carried"),
        *(expr.over(preceding_blocks).alias(name) for name, expr in agg_exprs.items()),
        *(
            agg_exprs[name].over(group_window).alias(total)
            for total, name in totals.items()
        ),
    )

    block_window = Window.partitionBy(*keys, "_block").orderBy(desc("_carried"), *order)
    preceding_rows = block_window.rowsBetween(Window.unboundedPreceding, -1)
    running_exprs = {
        name: expr.over(preceding_rows) for name, expr in agg_exprs.items()
    }
    total_exprs = {total: first(total).over(preceding_rows) for total in totals}
    accumulated = block_rows.unionByName(
        carry_in_rows, allowMissingColumns=True
    ).withColumns(running_exprs | total_exprs)
    return accumulated.filter(~col("_carried")).drop("_block", "_carried")
