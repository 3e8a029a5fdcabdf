"""Detect near-duplicate documents by grouping SimHash fingerprints within a small Hamming distance.

Fingerprints are deduplicated first, then assigned to blocks of bounded size so that every near-duplicate pair shares
at least one block. Each block is searched with a ``GrayIndex``, and tasks emit only spanning edges.

The index follows Tang, Yu, Aref, Malluhi and Ouzzani, "Efficient processing of Hamming-distance-based
similarity-search queries over MapReduce" (2015). Neighbours in Gray order differ in few bits, so runs of them share
long bit patterns. Each pattern is stored once, in the highest node whose codes all share it. A search accumulates
the Hamming distance as it descends, and prunes a subtree as soon as the distance exceeds the threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_and,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    lower,
    lpad,
    sequence,
    size,
    struct,
    to_json,
    transform,
)
from xxhash import xxh64_intdigest

from nightyield.llm.batches import (
    TokenizedWords,
    sizes_to_bounds,
    map_text_slices,
    concat_ranges,
    bounds_to_row_indices,
    shingle_ranges,
    slice_by_weight,
)
from nightyield.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    build_spanning_edges,
    union_sets,
)
from nightyield.llm.frames import document_key, with_document_key, materialise
from nightyield.operators.relational import broadcast_if_small, salted_join
from nightyield.session import tune_session

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BLOCK_SIZE = 50_000

_HASH_SEED = 42
_BLOCK_KEYS = ["mask", "pattern"]

_FAN_OUT = 4
_SEARCH_BATCH_SIZE = 1 << 17


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its connected component of near duplicates."""
    tune_session(spark)
    groups = find_near_duplicate_groups(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash as a long: each bit is set if it is set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words forms a
    single shingle. Null or blank texts have fingerprint 0.
    """
    return map_text_slices(
        text, partial(_compute_simhashes, width=shingle_words), "long"
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are linked when at most ``max_distance`` bits differ. Null and blank texts have fingerprint 0 and are
    linked like any other. Long texts are not truncated, and duplicate rows are preserved. ``component_id`` is null
    only if every id in the component is null. Extra columns are ignored, and empty input returns an empty result.
    """
    grouped = _group_documents(documents, shingle_words, max_distance, block_size)
    return grouped.select(
        "document.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicate_groups`` group, chosen by smallest id, with all its columns."""
    grouped = _group_documents(documents, shingle_words, max_distance, block_size)
    key_counts = grouped.groupBy(
        "document", (col("document") == col("first")).alias("stays")
    ).count()
    duplicate_keys = materialise(
        key_counts.filter(~col("stays") | (col("count") > 1)).drop("count")
    )
    keyed_rows = with_document_key(documents)
    unique_rows = keyed_rows.join(
        broadcast_if_small(duplicate_keys), "document", "left_anti"
    )
    duplicate_rows = keyed_rows.join(
        broadcast_if_small(duplicate_keys.filter(col("stays"))), "document", "left_semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy("document").orderBy(to_json("row"))
    )
    deduplicated = (
        duplicate_rows.withColumn("copy", row_number)
        .filter(col("copy") == 1)
        .drop("copy")
    )
    return unique_rows.unionByName(deduplicated).select("row.*")


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return edges (``a``, ``b``) that span each near-duplicate component of the distinct ``fingerprint`` values."""
    if not 0 <= max_distance < 64 or block_size < 1 << max_distance:
        raise ValueError(
            "max_distance must be from 0 to 63, and block_size at least 2 to that power"
        )
    members = _assign_blocks(
        fingerprints.select("fingerprint"), max_distance + 1, block_size
    )
    blocks = (
        members.groupBy(*_BLOCK_KEYS)
        .agg(collect_list("fingerprint").alias("codes"))
        .filter(size("codes") > 1)
    )
    return blocks.select("codes").mapInArrow(
        partial(_search_blocks, max_distance=max_distance), EDGE_SCHEMA
    )


def _compute_simhashes(texts: pa.LargeStringArray, width: int) -> pa.Array:
    words = TokenizedWords(texts)
    text_buffer, offsets = words.spaced()
    starts, ends, bounds = shingle_ranges(words.bounds[:-1], words.bounds[1:], width)
    byte_ranges = zip(memoryview(offsets[starts]), memoryview(offsets[ends] - 1))
    hashes = np.fromiter(
        (
            xxh64_intdigest(text_buffer[start:end], _HASH_SEED)
            for start, end in byte_ranges
        ),
        "<u8",
        len(starts),
    )

    # A histogram per byte takes 8 passes over the hashes, whereas counting each bit would take 64.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    bin_offsets = bounds_to_row_indices(bounds) * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > np.diff(bounds)[:, None]
    return pa.array(np.packbits(majority).view("<i8"))


def _group_documents(
    documents: DataFrame, shingle_words: int, max_distance: int, block_size: int
) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint`` and ``first``, the key of its group's canonical document."""
    fingerprinted = materialise(
        documents.select(
            document_key().alias("document"),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    nulls_last_key = struct(isnull("document.doc_id").alias("unnamed"), "document")
    distinct = materialise(
        fingerprinted.groupBy("fingerprint").agg(
            F.min(nulls_last_key).alias("own"), count("*").alias("count")
        )
    )

    components = connected_components(
        find_near_duplicate_edges(distinct, max_distance, block_size)
    )
    linked = distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    component_labels = linked.groupBy("component").agg(F.min("own").alias("shared"))
    node_labels = salted_join(components, component_labels, ["component"]).select(
        col("node").alias("fingerprint"), "shared"
    )
    canonical_key = coalesce("shared", "own").document.alias("first")
    labels = distinct.join(node_labels, "fingerprint", "left").select(
        "fingerprint", canonical_key
    )
    return salted_join(fingerprinted, labels, ["fingerprint"], sizes=distinct)


def _assign_blocks(
    fingerprints: DataFrame, num_bands: int, block_size: int
) -> DataFrame:
    """Assign fingerprints to blocks whose members share the same bit ``pattern`` under the block's ``mask``.

    By the pigeonhole principle, fingerprints that differ in fewer than ``num_bands`` bits match on at least one band.
    Oversized blocks are split the same way, using only the bits that still vary among their members.
    """
    completed = []
    pending = fingerprints.withColumn(
        "masks",
        F.array(*(lit(mask).cast("long") for mask in _initial_masks(num_bands))),
    )
    while True:
        members = pending.select("fingerprint", explode("masks").alias("mask"))
        members = members.withColumn(
            "pattern", col("fingerprint").bitwiseAND(col("mask"))
        )
        if completed:
            members = materialise(members.distinct())
        varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        block_stats = members.groupBy(*_BLOCK_KEYS).agg(
            count("*").alias("count"), varying_bits.alias("varying")
        )
        oversized = materialise(
            block_stats.filter(col("count") > block_size).withColumn(
                "masks", _refine_masks(num_bands)
            )
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, completed, members)
        joined = salted_join(
            members,
            oversized.select(*_BLOCK_KEYS, "masks"),
            _BLOCK_KEYS,
            "left",
            sizes=oversized,
        )
        completed.append(joined.filter(col("masks").isNull()).drop("masks"))
        pending = joined.filter(col("masks").isNotNull())


def _initial_masks(num_bands: int) -> list[int]:
    """Distribute the 64 bits round-robin across ``num_bands`` masks, returned as signed integers."""
    masks = [
        sum(1 << bit for bit in range(band, 64, num_bands)) for band in range(num_bands)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _refine_masks(num_bands: int) -> Column:
    """Build one mask per band, covering all bits outside ``varying`` and a round-robin share of those inside."""
    all_bits = F.array(*(lit(bit).cast("long") for bit in _initial_masks(64)))
    varying_bits = F.filter(all_bits, lambda bit: col("varying").bitwiseAND(bit) != 0)

    def build_mask(band: Column) -> Column:
        band_bits = F.filter(varying_bits, lambda _, i: i % num_bands == band)
        return aggregate(
            band_bits, bitwise_not("varying"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return transform(sequence(lit(0), lit(num_bands - 1)), build_mask)


def _search_blocks(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for blocks in slice_by_weight(
            batch["codes"], batch["codes"].value_lengths().to_numpy(), BLOCK_SIZE
        ):
            index = GrayIndex(
                blocks.flatten().to_numpy().view(np.uint64),
                sizes_to_bounds(blocks.value_lengths().to_numpy()),
            )
            roots = np.arange(len(index.codes))
            for a, b in index.near_pairs(max_distance):
                union_sets(roots, a, b)
            yield build_spanning_edges(index.codes.view(np.int64), roots)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each code in the reflected binary Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> shift)
    return codes


@dataclass
class _TreeLevel:
    """The nodes at one depth of a ``GrayIndex``."""

    mask: (
        np.ndarray
    )  # bits shared by all codes in a node's subtree, excluding those stored in an ancestor
    pattern: np.ndarray  # values of the masked bits
    first_code: np.ndarray
    children: np.ndarray | None  # child offsets into the next level; None for leaves


class GrayIndex:
    """Hamming-distance index with one tree per group of a ragged array. ``codes`` holds each group in Gray order."""

    def __init__(self, codes: np.ndarray, bounds: np.ndarray):
        self._trees = bounds_to_row_indices(bounds)
        self.codes = codes[np.lexsort((gray_rank(codes), self._trees))]
        level = _TreeLevel(
            np.full(len(codes), ~np.uint64(0)), self.codes, np.arange(len(codes)), None
        )
        self._levels = [level]
        while (widths := np.diff(bounds)).max(initial=1) > 1:
            child_starts = np.flatnonzero(
                concat_ranges(np.zeros_like(widths), widths) % _FAN_OUT == 0
            )
            shared_ones = np.bitwise_and.reduceat(
                level.mask & level.pattern, child_starts
            )
            shared_zeros = np.bitwise_and.reduceat(
                level.mask & ~level.pattern, child_starts
            )
            parents = _TreeLevel(
                shared_ones | shared_zeros,
                shared_ones,
                level.first_code[child_starts],
                np.append(child_starts, len(level.mask)),
            )
            level.mask &= ~np.repeat(parents.mask, np.diff(parents.children))
            level = parents
            bounds = sizes_to_bounds(-(-widths // _FAN_OUT))
            self._levels.insert(0, level)

    def near_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield indices into ``codes`` of same-group pairs within ``max_distance`` bits, in batches of bounded size."""
        stack = [
            (
                0,
                np.arange(len(self.codes)),
                self._trees,
                np.zeros(len(self.codes), np.uint8),
            )
        ]
        while stack:
            depth, queries, nodes, distances = stack.pop()
            level = self._levels[depth]
            distances = distances + np.bitwise_count(
                (self.codes[queries] ^ level.pattern[nodes]) & level.mask[nodes]
            )
            is_candidate = (distances <= max_distance) & (
                level.first_code[nodes] < queries
            )
            queries = queries[is_candidate]
            nodes = nodes[is_candidate]
            distances = distances[is_candidate]
            if level.children is None:
                yield queries, nodes
                continue
            child_counts = level.children[nodes + 1] - level.children[nodes]
            frontier = (
                np.repeat(queries, child_counts),
                concat_ranges(level.children[nodes], child_counts),
                np.repeat(distances, child_counts),
            )
            for start in range(0, child_counts.sum(), _SEARCH_BATCH_SIZE):
                stack.append(
                    (
                        depth + 1,
                        *(
                            array[start : start + _SEARCH_BATCH_SIZE]
                            for array in frontier
                        ),
                    )
                )
