"""Shuffle rows uniformly at random into equal-sized shards, using a single exchange of the rows.

Based on Gustedt, "Randomized permutations in a coarse grained parallel environment" (2003). Under a uniform
permutation, the row counts sent from each partition to each shard follow a multivariate hypergeometric
distribution. This communication matrix is sampled first, each partition is permuted and split accordingly, and
each shard is permuted again after the exchange.

If the partitions-by-shards matrix would be too large, it is sampled for groups of consecutive shards. Splitting a
group's permutation into its shards is equivalent to sampling a second matrix, and loses no parallelism.
"""

import json
import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    coalesce,
    col,
    crc32,
    floor,
    from_json,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    rand,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from nightyield.llm.frames import materialise
from nightyield.session import tune_session

SHARDS = 40

# Storage size of a record, excluding its text.
_RECORD_OVERHEAD_BYTES = 16

# Maximum number of cells in the communication matrix. Shards are grouped until it fits.
MATRIX_CELLS = 1 << 19

# Target rows per block. Groups are permuted in blocks so that no task holds a whole shard. The total block count is
# capped at ``MATRIX_CELLS`` to bound the broadcast of their offsets; beyond that, blocks grow instead.
BLOCK_ROWS = 1_000

# ``monotonically_increasing_id`` stores the row's position in this many low bits, and the partition id above them.
_POSITION_BITS = 33


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum for a uniform shuffle into shards of equal row counts."""
    tune_session(spark)
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    text_bytes = coalesce("text", lit("")).cast("binary")
    return shuffle_into_shards(documents, SHARDS).select(
        "doc_id",
        (length(text_bytes).cast("long") + _RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def shuffle_into_shards(
    rows: DataFrame, num_shards: int, seed: int = 0, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Randomly assign each row a zero-based ``shard`` and a contiguous, zero-based ``slot`` within that shard.

    Shard sizes differ by at most one row, with the larger shards first. Assignment ignores column values, so nulls,
    long texts and duplicates are treated like any other row. Empty input returns an empty result. Existing ``shard``
    or ``slot`` columns are replaced and all others kept. The same seed and input partitioning give the same shuffle.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    # Materialise the permuted partitions so that row ids (``ticket``) stay stable if later stages are recomputed.
    packed = (
        rows.drop("shard", "slot")
        .select(struct("*").alias("row"))
        .coalesce(MATRIX_CELLS)
    )
    permuted = packed.sortWithinPartitions(rand(seed))
    indexed = materialise(permuted.withColumn("ticket", monotonically_increasing_id()))
    indexed = indexed.withColumn("source", shiftright("ticket", _POSITION_BITS))

    partition_sizes = dict(sorted(indexed.groupBy("source").count().collect()))
    shard_size, remainder = divmod(sum(partition_sizes.values()), num_shards)
    num_groups = min(num_shards, MATRIX_CELLS // max(len(partition_sizes), 1))
    group_bounds = np.arange(num_groups + 1) * num_shards // num_groups
    group_sizes = np.diff(
        group_bounds * shard_size + np.minimum(group_bounds, remainder)
    ).tolist()
    ends = communication_matrix(
        list(partition_sizes.values()), group_sizes, np.random.default_rng(seed)
    ).cumsum(axis=1)
    splits_json = json.dumps(
        [
            {"source": source, "ends": source_ends}
            for source, source_ends in zip(partition_sizes, ends.tolist())
        ]
    )
    splits = inline(
        from_json(lit(splits_json), "array<struct<source: long, ends: array<long>>>")
    )

    blocks_per_group = min(
        max(math.ceil(max(group_sizes) / block_rows), 1), MATRIX_CELLS // num_groups
    )
    shuffle_key = xxhash64(lit(seed), "ticket")
    group_id = _bisect_right(
        col("ends"), col("ticket") % (1 << _POSITION_BITS), num_groups
    )
    routed = indexed.join(
        broadcast(rows.sparkSession.range(1).select(splits)), "source"
    )
    routed = routed.select(
        "row",
        (group_id * blocks_per_group + pmod(shuffle_key, lit(blocks_per_group))).alias(
            "block"
        ),
        shuffle_key.alias("lot"),
    )

    # This unpartitioned window runs over at most ``MATRIX_CELLS`` block counts.
    block_offset = F.sum("count").over(Window.orderBy("block")) - col("count")
    offsets = (
        routed.groupBy("block").count().select("block", block_offset.alias("offset"))
    )
    # Each partition receives consecutive blocks, so it holds a contiguous range of slots in as few shards as possible.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_id = floor(
        col("block") * num_partitions / (num_groups * blocks_per_group)
    ).cast("int")
    shuffled = (
        routed.join(broadcast(offsets), "block")
        .withColumn("task", partition_id)
        .repartitionById(num_partitions, "task")
    )
    global_position = (
        col("offset")
        + row_number().over(Window.partitionBy("task", "block").orderBy("lot"))
        - 1
    )
    return shuffled.withColumn("place", global_position).select(
        "row.*", *_shard_and_slot(col("place"), shard_size, remainder)
    )


def write_shards(rows: DataFrame, path: str, num_shards: int, seed: int = 0) -> None:
    """Shuffle the rows and write them to the new directory ``path`` as Parquet, partitioned by shard.

    Reading a shard's files in filename order yields its rows in ``slot`` order. The total file count is less than
    the number of shards plus the number of shuffle partitions.
    """
    shuffled = shuffle_into_shards(rows, num_shards, seed)
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def communication_matrix(
    partition_sizes: list[int], shard_sizes: list[int], rng: np.random.Generator
) -> np.ndarray:
    """Sample the number of rows each source partition sends to each shard under a uniformly random permutation."""
    matrix = np.zeros((len(partition_sizes), len(shard_sizes)), np.int64)
    capacities = list(shard_sizes)
    for source, unassigned in enumerate(partition_sizes):
        remaining_capacity = sum(capacities)
        for shard, capacity in enumerate(capacities):
            remaining_capacity -= capacity
            matrix[source, shard] = assigned = _sample_hypergeometric(
                capacity, remaining_capacity, unassigned, rng
            )
            capacities[shard] -= assigned
            unassigned -= assigned
    return matrix


def _sample_hypergeometric(
    good: int, bad: int, draws: int, rng: np.random.Generator
) -> int:
    """Sample the number of good items in ``draws`` draws without replacement, even beyond NumPy's 10**9 limit.

    Sampling is equivalent to taking the items with the smallest random keys. Drawing the first bit of every key
    reduces this to the same problem on about half of the items.
    """
    successes = 0
    while max(good, bad) >= 10**9:
        low_good = int(rng.binomial(good, 0.5))
        low_bad = int(rng.binomial(bad, 0.5))
        if draws <= low_good + low_bad:
            good, bad = low_good, low_bad
        else:
            successes = successes + low_good
            draws = draws - low_good - low_bad
            good, bad = good - low_good, bad - low_bad
    return successes + int(rng.hypergeometric(good, bad, draws))


def _shard_and_slot(place: Column, size: int, remainder: int) -> tuple[Column, Column]:
    """Map the global position ``place`` to a shard and slot.

    Each shard has ``size`` rows, and the first ``remainder`` shards have one extra.
    """
    large_shard_args = (place, lit(size + 1))
    small_shard_args = (place - remainder, lit(max(size, 1)))
    shard = greatest(
        call_function("div", *large_shard_args), call_function("div", *small_shard_args)
    )
    return shard.cast("int").alias("shard"), (
        place - shard * size - least(shard, lit(remainder))
    ).alias("slot")


def _bisect_right(ends: Column, place: Column, size: int) -> Column:
    """Binary search ``ends``, a sorted array of length ``size``, for the index of the first value above ``place``."""

    def advance(index: Column, step: Column) -> Column:
        return when(get(ends, index + step - 1) <= place, index + step).otherwise(index)

    return aggregate(
        lit([1 << bit for bit in reversed(range(size.bit_length()))]), lit(0), advance
    )
