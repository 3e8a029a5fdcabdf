"""Pack tokenised documents into as few fixed-length training sequences as possible.

Only documents longer than a sequence are split. Chunks that do not fill a sequence are distributed evenly across
batches of bounded size (the ``lot`` column). Each batch is packed by an island-model genetic algorithm with one task
per ``Island``; between epochs, each island's best packing migrates to the next island in a ring. The search uses only
chunk lengths, so the token ids stay in storage.

Each island follows Falkenauer, "A hybrid grouping genetic algorithm for bin packing" (1996): genes are whole bins,
and fitness favours fewer, more unevenly filled bins. A packing is an array that maps each item to its bin.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    explode,
    first,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
)

from nightyield.llm.batches import (
    SLICE_BYTES,
    sizes_to_bounds,
    to_list_array,
    map_text_slices,
    concat_ranges,
    to_struct_array,
)
from nightyield.llm.frames import materialise
from nightyield.llm.tokenizing import (
    BatchTokenizer,
    load_tokenizer,
    resolve_tokenizer_path,
)
from nightyield.session import tune_session

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
PACKING_TOKENIZER = "byte_bpe_50k.json"

_ISLAND_SCHEMA = "lot long, island int, migrant boolean, lengths array<int>, packings array<array<int>>, bins int"

_UNPLACED = -1

# Limits how many bins a crossover injects or a mutation repacks.
_GENE_BATCH_SIZE = 48


@dataclass(frozen=True)
class EvolutionConfig:
    """Search budget and random seed for the genetic packing algorithm."""

    lot_size: int = (
        16_000  # chunks per batch; even an optimal packing wastes half a sequence per batch on average
    )
    islands: int = 3
    population: int = 4
    epochs: int = 3
    offspring: int = 30  # per island and epoch
    seed: int = 0


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset of each document chunk, with its token ids replaced by a checksum."""
    tune_session(spark)
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    chunks = chunk_documents(documents, resolve_tokenizer_path(PACKING_TOKENIZER))
    return pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def chunk_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenise each row, append ``end_id`` and split the ids into chunks of ``capacity``; the first may be shorter.

    Returns ``doc_id``, the zero-based chunk index ``piece``, the ``start`` token offset in the document, ``length``,
    and ``ids`` encoded as little-endian uint32. A null or empty text yields one chunk containing only ``end_id``.
    Duplicate rows and null document ids are chunked like any other row, and extra columns are ignored.
    """
    tokenizer = load_tokenizer(documents.sparkSession, tokenizer_path)
    chunk_fn = partial(
        _chunk_texts, tokenizer=tokenizer, capacity=capacity, end_id=end_id
    )
    chunks = map_text_slices(
        "text",
        chunk_fn,
        "array<struct<piece: int, start: long, length: long, ids: binary>>",
        2 * SLICE_BYTES,
    )
    return documents.select("doc_id", chunks.alias("pieces")).select(
        "doc_id", inline("pieces")
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    config: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Add a ``sequence_id`` and ``offset`` to every row, laying out each sequence contiguously from offset 0.

    Packing uses only ``length``, so duplicate rows are all placed. A row whose length is null, or not strictly
    between 0 and ``capacity``, gets its own sequence. Existing ``sequence_id`` and ``offset`` columns are replaced,
    and empty input gives empty output. The result is deterministic for a given seed and input partitioning.
    """
    rows = chunks.drop("sequence_id", "offset").select(struct("*").alias("row"))
    indexed_rows = materialise(rows.withColumn("ticket", monotonically_increasing_id()))
    short_chunks = indexed_rows.select("ticket", "row.length").filter(
        col("length").between(1, capacity - 1)
    )

    # Assign each partition's chunks round-robin in length order, so all batches get the same length distribution.
    round_robin_index = monotonically_increasing_id() + F.hash(spark_partition_id())
    batch_id = pmod(
        round_robin_index, lit(math.ceil(short_chunks.count() / config.lot_size) or 1)
    )
    batched_chunks = short_chunks.sortWithinPartitions("length", "ticket").withColumn(
        "lot", batch_id
    )
    members = sort_array(
        collect_list(struct(col("length").cast("int").alias("length"), "ticket"))
    )
    batches = materialise(batched_chunks.groupBy("lot").agg(members.alias("members")))
    best_packings = _evolve_packings(
        batches.select("lot", col("members.length").alias("lengths")), capacity, config
    )

    binned = batches.join(best_packings, "lot").select(
        "lot", inline(arrays_zip("members", "packing")).alias("member", "bin")
    )
    bin_window = Window.partitionBy("lot", "bin").orderBy("member.ticket")
    placements = binned.select(
        "member.ticket",
        first("member.ticket").over(bin_window).alias("sequence_id"),
        (F.sum("member.length").over(bin_window) - col("member.length")).alias(
            "offset"
        ),
    )
    return indexed_rows.join(placements, "ticket", "left").select(
        "row.*",
        coalesce("sequence_id", "ticket").alias("sequence_id"),
        coalesce("offset", lit(0)).alias("offset"),
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and the ``doc_ids`` and ``offsets`` of its chunks."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed_chunks.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _chunk_texts(
    texts: pa.LargeStringArray, tokenizer: BatchTokenizer, capacity: int, end_id: int
) -> pa.ListArray:
    tokens = tokenizer.ids(texts)
    bounds = tokens.offsets.to_numpy().astype(np.int64)
    ids = np.insert(tokens.values.to_numpy(), bounds[1:], end_id).astype(
        "<u4", copy=False
    )
    sizes = np.diff(bounds) + 1

    chunk_counts = -(-sizes // capacity)
    chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    ends = (
        np.repeat(sizes - (chunk_counts - 1) * capacity, chunk_counts)
        + chunk_indices * capacity
    )
    starts = np.maximum(ends - capacity, 0)
    byte_offsets = pa.array(4 * sizes_to_bounds(ends - starts), pa.int32()).buffers()[1]
    encoded_ids = pa.Array.from_buffers(
        pa.binary(), len(chunk_indices), [None, byte_offsets, pa.py_buffer(ids)]
    )
    chunks = to_struct_array(
        piece=chunk_indices.astype(np.int32),
        start=starts,
        length=ends - starts,
        ids=encoded_ids,
    )
    return to_list_array(sizes_to_bounds(chunk_counts), chunks)


def _evolve_packings(
    batches: DataFrame, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Run the genetic algorithm and return the best ``packing`` found for each batch."""
    islands = batches.withColumns(
        {"migrant": lit(False), "packings": array().cast("array<array<int>>")}
    )
    islands = islands.withColumn(
        "island", explode(sequence(lit(0), lit(config.islands - 1)))
    )
    # Islands hold little data but are compute-heavy, so their partitions must not be coalesced by size.
    num_partitions = int(batches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for epoch in range(config.epochs):
        island_groups = islands.repartition(num_partitions, "lot", "island").groupBy(
            "lot", "island"
        )
        islands = island_groups.applyInArrow(
            _make_epoch_fn(epoch, capacity, config), _ISLAND_SCHEMA
        )
    best_packing = min_by(col("packings")[0], struct("bins", "island"))
    return (
        islands.filter(col("migrant")).groupBy("lot").agg(best_packing.alias("packing"))
    )


def _make_epoch_fn(
    epoch: int, capacity: int, config: EvolutionConfig
) -> Callable[[pa.Table], pa.Table]:
    """Build the ``applyInArrow`` function that evolves an island's population and incoming migrant for one epoch.

    The function emits two rows: the island's new population, and its best packing as a migrant to the next island.
    """

    def run_epoch(group: pa.Table) -> pa.Table:
        group = group.sort_by("migrant")
        batch_id = group["lot"][0].as_py()
        island_id = group["island"][0].as_py()
        lengths = group["lengths"][0].values
        island = Island(
            lengths.to_numpy(),
            capacity,
            np.random.default_rng([config.seed, batch_id, island_id, epoch]),
        )
        packings = [
            packing.values.to_numpy()
            for row in group["packings"]
            for packing in row.values
        ]
        parents = packings or island.founders(config.population)
        packings = [
            packing.astype(np.int32)
            for packing in island.evolve(parents, config.population, config.offspring)
        ]
        return pa.table(
            {
                "lot": [batch_id, batch_id],
                "island": pa.array(
                    [island_id, (island_id + 1) % config.islands], pa.int32()
                ),
                "migrant": [False, True],
                "lengths": pa.array([lengths.to_numpy(), None], pa.list_(pa.int32())),
                "packings": pa.array(
                    [packings, packings[:1]], pa.list_(pa.list_(pa.int32()))
                ),
                "bins": pa.array([island.cost(packings[0])[0]] * 2, pa.int32()),
            }
        )

    return run_epoch


class Island:
    """Genetic bin-packing solver for items with the given ``lengths``, each from 1 to ``capacity``."""

    def __init__(self, lengths: np.ndarray, capacity: int, rng: np.random.Generator):
        self.lengths = lengths
        self.capacity = capacity
        self.rng = rng
        self.fewest_bins = max(
            -(-int(lengths.sum()) // capacity), int((2 * lengths > capacity).sum())
        )

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Build the initial population: one best-fit decreasing packing, with the rest from the exact-fit heuristic.

        This guarantees that the final result is never worse than best-fit decreasing.
        """
        empty_packing = np.full(len(self.lengths), _UNPLACED)
        return [
            self.best_fit(empty_packing),
            *(self._exact_fit(empty_packing) for _ in range(population_size - 1)),
        ]

    def evolve(
        self, population: list[np.ndarray], population_size: int, num_offspring: int
    ) -> list[np.ndarray]:
        """Generate up to ``num_offspring`` children and return the ``population_size`` fittest packings, best first.

        Stops early once the best packing reaches the lower bound on the bin count.
        """
        packings_by_cost = {self.cost(packing): packing for packing in population}
        for _ in range(num_offspring):
            costs = sorted(packings_by_cost)[:population_size]
            if costs[0][0] <= self.fewest_bins:
                break
            packings_by_cost = {cost: packings_by_cost[cost] for cost in costs}
            *tournament, donor_rank = self.rng.integers(len(costs), size=3)
            child = self._mutate(
                self.crossover(
                    packings_by_cost[costs[min(tournament)]],
                    packings_by_cost[costs[donor_rank]],
                )
            )
            packings_by_cost[self.cost(child)] = child
        return [
            packings_by_cost[cost]
            for cost in sorted(packings_by_cost)[:population_size]
        ]

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return the bin count and the negated sum of squared bin loads, so that ties favour uneven loads."""
        bin_loads = self._fills(packing)
        return len(bin_loads), -int(bin_loads @ bin_loads)

    def crossover(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled donor bins, drop recipient bins that share their items, and best-fit the displaced items."""
        load_gains = self._fills(donor)[donor] - self._fills(recipient)[recipient]
        selected_items = np.argsort(-load_gains * self.rng.random(len(load_gains)))[
            : self.rng.integers(1, _GENE_BATCH_SIZE // 4)
        ]
        is_injected = np.isin(donor, donor[selected_items])
        child = np.where(
            np.isin(recipient, recipient[is_injected]), _UNPLACED, recipient
        )
        child[is_injected] = donor[is_injected] + recipient.max() + 1
        return self.best_fit(child)

    def best_fit(self, partial_packing: np.ndarray) -> np.ndarray:
        """Apply best-fit decreasing: assign each unplaced item, longest first, to the fullest bin that can hold it."""
        packing = _renumber_bins(partial_packing)
        free_space = self.capacity - self._fills(packing)
        open_bins = sorted(
            zip(
                free_space[free_space > 0].tolist(), np.flatnonzero(free_space).tolist()
            )
        )
        num_bins = len(free_space)
        unplaced_items = np.flatnonzero(packing == _UNPLACED)
        for length, item in sorted(
            zip(self.lengths[unplaced_items].tolist(), unplaced_items.tolist()),
            reverse=True,
        ):
            if (best_index := bisect_left(open_bins, (length,))) < len(open_bins):
                remaining, bin_id = open_bins.pop(best_index)
            else:
                remaining = self.capacity
                bin_id = num_bins
                num_bins = num_bins + 1
            packing[item] = bin_id
            if remaining > length:
                insort(open_bins, (remaining - length, bin_id))
        return packing

    def _mutate(self, packing: np.ndarray) -> np.ndarray:
        """Repack a sample of underfilled bins along with some random bins, and keep the result if it is no worse."""
        free_space = self.capacity - self._fills(packing)
        underfilled_bins = np.argsort(-free_space * self.rng.random(len(free_space)))[
            :_GENE_BATCH_SIZE
        ]
        bins_to_repack = np.append(
            underfilled_bins, self.rng.integers(len(free_space), size=_GENE_BATCH_SIZE)
        )
        return min(
            self._exact_fit(
                np.where(np.isin(packing, bins_to_repack), _UNPLACED, packing)
            ),
            packing,
            key=self.cost,
        )

    def _exact_fit(self, partial_packing: np.ndarray) -> np.ndarray:
        """Start each new bin with the longest unplaced item, and try to fill it exactly with one or two final items."""
        packing = _renumber_bins(partial_packing)
        capacity = self.capacity
        items_by_length = defaultdict(list)
        unplaced_items = np.flatnonzero(packing == _UNPLACED)
        for length, item in zip(
            self.lengths[unplaced_items].tolist(), unplaced_items.tolist()
        ):
            items_by_length[length].append(item)
        # Track available lengths in a bitset and its reverse, so one shift aligns all pairs with a given sum.
        length_bits, reversed_bits = sum(
            1 << length for length in items_by_length
        ), sum(1 << capacity - length for length in items_by_length)

        def find_longest(lengths: int, limit: int) -> int:
            return max((lengths & ((2 << limit) - 1)).bit_length() - 1, 0)

        def choose_next_length(remaining: int) -> int:
            if not remaining or length_bits >> remaining & 1:
                return remaining
            pair_bits = length_bits & (reversed_bits >> capacity - remaining)
            pair_length = find_longest(
                pair_bits, int(remaining * split_ratio)
            ) or find_longest(pair_bits, (remaining - 1) // 2)
            return (
                pair_length
                or find_longest(length_bits, remaining // 3)
                or find_longest(length_bits, remaining)
            )

        bin_id = int(packing.max(initial=_UNPLACED))
        split_ratio = self.rng.uniform(0.35, 0.5)
        while length_bits:
            bin_id, remaining, length = (
                bin_id + 1,
                capacity,
                find_longest(length_bits, capacity),
            )
            while length:
                packing[items_by_length[length].pop()] = bin_id
                if not items_by_length[length]:
                    length_bits, reversed_bits = (
                        length_bits ^ 1 << length,
                        reversed_bits ^ 1 << capacity - length,
                    )
                length = choose_next_length(remaining := remaining - length)
        return packing

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing - _UNPLACED, self.lengths)[1:].astype(np.int64)


def _renumber_bins(partial_packing: np.ndarray) -> np.ndarray:
    """Return a copy of the packing with its bins numbered consecutively from 0."""
    is_used = np.bincount(partial_packing - _UNPLACED, minlength=1) > 0
    is_used[0] = False
    return (np.cumsum(is_used) + _UNPLACED)[partial_packing - _UNPLACED]
