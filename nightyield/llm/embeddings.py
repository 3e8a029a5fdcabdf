"""Near-duplicate detection for embeddings: group vectors whose cosine similarity meets a threshold.

Identical vectors are deduplicated first. Each distinct vector is assigned to a home cell of a ``MultiIndex`` and probes
its nearest cells, where it is compared with their vectors by exact cosine similarity. Oversized cells are split into
tiles rather than truncated. Pairs are never shuffled: a task emits only a count and one spanning edge per vector.

A very large cluster of near duplicates would still have quadratic cost, so its centroid becomes a *hub*. By the
triangle inequality, vectors within half the threshold angle of a hub all match, and are counted instead of compared.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    first,
    flatten,
    greatest,
    inline,
    lit,
    map_entries,
    map_from_entries,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    transform,
    transform_values,
    when,
    xxhash64,
)

from nightyield.llm.batches import to_list_array
from nightyield.llm.components import connected_components, union_sets
from nightyield.llm.frames import materialise
from nightyield.llm.multi_index import MultiIndex, l2_normalize, chunk_rows
from nightyield.operators.relational import join_lookup, salted_join
from nightyield.session import tune_session

# Sentinel for vectors that are not assigned to a hub.
_NO_HUB = -1
# Sample size for hub detection, and the member count a hub must exceed. Together they bound the number of hubs.
_HUB_SAMPLE, _HUB_MEMBERS = 8_192, 4
# Prevents rounding error from putting the similarity of two hub members below the threshold.
_HUB_MARGIN = 1e-9

# Ratio of a tile's probe-side row limit to its build-side row limit.
_PROBE_TO_BUILD_RATIO = 4
# Cells are processed in waves, each of which shuffles roughly this many copies of the vectors.
_PROBES_PER_WAVE = 3

_MATCH_SCHEMA = "node long, links long, root long"


@dataclass(frozen=True)
class SearchConfig:
    """Similarity search settings, with production defaults.

    Attributes:
        threshold: Minimum cosine similarity for a match.
        recall: Target recall for pairs exactly at the threshold. More similar pairs have higher recall.
        cell_rows: Target average number of distinct vectors per cell.
        tile_rows: Maximum expected number of a cell's build-side vectors per task. Does not affect recall.
        sample_rows, sample_values: Maximum number of vectors, and of total vector elements, used to fit the index.
            All vectors are still indexed and queried.
    """

    threshold: float = 0.95
    recall: float = 0.98
    cell_rows: int = 128
    tile_rows: int = 1_024
    sample_rows: int = 100_000
    sample_values: int = 8_000_000
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall <= 1):
            raise ValueError("threshold and recall must be above 0 and at most 1")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count, its group, and whether it is the group's representative."""
    tune_session(spark)
    return find_near_duplicate_vectors(
        spark.read.parquet(f"{data_dir}/embeddings.parquet")
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and a ``kept`` flag for each row of ``vec_id`` and ``embedding``.

    ``n_links`` counts the other rows found with cosine similarity at or above the threshold, computed in double
    precision. ``component_id`` is the smallest id in the connected component, and the row with that id is kept.

    Null, empty and zero vectors, and those with a null or non-finite element, have no matches. Vectors of different
    dimensions never match. Duplicate rows are all returned and match each other. ``component_id`` is null only if
    every id in the component is null. Extra columns are ignored, and empty input gives an empty result.
    """
    vector_type = (
        "array<float>"
        if embeddings.select("embedding").dtypes[0][1] == "array<float>"
        else "array<double>"
    )
    vector = col("embedding").cast(vector_type)
    # Use two hashes, because a single 64-bit hash would collide across billions of vectors.
    digest = when(
        _is_valid_vector(vector),
        array(xxhash64(vector), xxhash64(size(vector), vector)),
    )
    hashed_df = embeddings.select(
        col("vec_id").cast("long"), digest.alias("digest"), vector.alias("vector")
    )
    valid_df = hashed_df.filter(col("digest").isNotNull())
    deduplicated_df = valid_df.groupBy("digest").agg(
        first("vector").alias("vector"),
        F.min("vec_id").alias("first_id"),
        count("*").alias("count"),
    )
    nodes = materialise(
        deduplicated_df.withColumn("node", monotonically_increasing_id())
    )

    matches = _find_matches(nodes.select("node", "count", "vector"), search)
    components = connected_components(
        matches.select(col("node").alias("a"), col("root").alias("b"))
    )
    min_ids = (
        nodes.join(components, "node")
        .groupBy("component")
        .agg(F.min("first_id").alias("shared_id"))
    )
    labels = (
        nodes.join(
            matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(salted_join(components, min_ids, ["component"]), "node", "left")
        .select(
            "digest",
            (coalesce("links", lit(0)) + col("count") - 1).alias("n_links"),
            coalesce("shared_id", "first_id").alias("component_id"),
        )
    )
    labelled_df = salted_join(
        valid_df.drop("vector"), labels, ["digest"], sizes=nodes
    ).drop("digest")
    invalid_df = hashed_df.filter(col("digest").isNull()).select(
        "vec_id", lit(0), "vec_id"
    )
    return labelled_df.union(invalid_df).withColumn(
        "kept", col("vec_id").eqNullSafe(col("component_id"))
    )


def _is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-zero, finite and free of nulls. Spark orders NaN above all other numbers."""
    max_abs = greatest(array_max(vector), -array_min(vector))
    return (
        (size(array_compact(vector)) == size(vector))
        & (max_abs > 0)
        & (max_abs < math.inf)
    )


def _find_matches(vectors: DataFrame, search: SearchConfig) -> DataFrame:
    """Return partial match counts (``links``) per ``node``, each with an edge to a ``root`` node."""
    spark = vectors.sparkSession
    width_counts = vectors.groupBy(size("vector").alias("width")).count()
    dominant = width_counts.orderBy(desc("count"), "width").first()
    if dominant is None:
        return spark.createDataFrame([], _MATCH_SCHEMA)
    index, hubs = _fit(
        vectors.filter(size("vector") == dominant.width),
        dominant.width,
        dominant["count"],
        search,
    )

    # These are smaller than the sample. Broadcast plain arrays, because class definitions are not shipped with them.
    fitted = spark.sparkContext.broadcast((index.codebooks, index.probes, hubs))
    assign = partial(_assign_hubs_and_cells, fitted=fitted, threshold=search.threshold)
    indexed_df = materialise(
        vectors.mapInArrow(
            assign, f"{vectors.schema.toDDL()}, hub int, cells array<long>"
        )
    )
    tile_plan = materialise(_plan_tiles(indexed_df, search.tile_rows))
    num_waves = math.ceil(index.probes / _PROBES_PER_WAVE)

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile, search.threshold)

    match_dfs = [_match_within_hubs(indexed_df)] if len(hubs) else []
    for wave in range(num_waves):
        probes_df = _explode_probes(indexed_df).filter(
            pmod(xxhash64("cell"), lit(num_waves)) == wave
        )
        tiles = _tiles(probes_df, tile_plan).groupBy("cell", "width", "shelf", "lot")
        match_dfs.append(materialise(tiles.applyInArrow(verify, _MATCH_SCHEMA)))
    return reduce(DataFrame.unionByName, match_dfs)


def _fit(
    vectors: DataFrame, width: int, total: int, search: SearchConfig
) -> tuple[MultiIndex, np.ndarray]:
    """Fit the index and hubs on an order-independent sample drawn from ``total`` vectors of dimension ``width``."""
    num_codes = math.ceil(math.sqrt(total / search.cell_rows))
    sample_size = max(
        min(
            max(32 * num_codes, _HUB_SAMPLE // 2),
            search.sample_rows,
            search.sample_values // width,
        ),
        1,
    )
    sample_hash = xxhash64(lit(search.seed), "vector")
    sampled_df = vectors.filter(
        pmod(sample_hash, lit(total)) < sample_size + 4 * math.sqrt(sample_size) + 32
    )
    sampled_vectors = (
        sampled_df.select("vector")
        .orderBy(sample_hash)
        .limit(sample_size)
        .toArrow()["vector"]
    )
    sample = _to_unit_vectors(sampled_vectors.combine_chunks())
    index = MultiIndex.fit(
        sample, num_codes, search.threshold, search.recall, search.seed
    )
    return index, _find_hubs(
        sample[:_HUB_SAMPLE], search.tile_rows / total, search.threshold
    )


def _find_hubs(sample: np.ndarray, min_fraction: float, threshold: float) -> np.ndarray:
    """Return the centroids of near-duplicate clusters that contain more than ``min_fraction`` of the sample."""
    size_cutoff = max(min_fraction * len(sample), _HUB_MEMBERS)
    sizes = np.concatenate(
        [
            (chunk @ sample.T >= threshold).sum(axis=1)
            for chunk in chunk_rows(sample, len(sample))
        ]
    )
    candidates = sample[sizes > size_cutoff]
    centroids = []
    while len(candidates):
        in_cluster = np.append(True, candidates[1:] @ candidates[0] >= threshold)
        if in_cluster.sum() > size_cutoff:
            centroids.append(candidates[in_cluster].mean(axis=0))
        candidates = candidates[~in_cluster]
    return l2_normalize(np.reshape(centroids, (-1, sample.shape[1])))


def _to_unit_vectors(vectors: pa.ListArray) -> np.ndarray:
    return l2_normalize(vectors.flatten().to_numpy().reshape(len(vectors), -1))


def _assign_hubs_and_cells(
    batches: Iterator[pa.RecordBatch], fitted: Broadcast, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Add each vector's ``hub`` and the ``cells`` it probes."""
    codebooks, probes, hubs = fitted.value
    index = MultiIndex(codebooks, probes)
    hub_threshold = math.cos(math.acos(threshold) / 2) + _HUB_MARGIN
    for batch in batches:
        widths = batch["vector"].value_lengths().to_numpy()
        for width in np.unique(widths):
            rows = batch.filter(widths == width)
            unit_vectors = _to_unit_vectors(rows["vector"])
            hub_ids = np.full(len(rows), _NO_HUB)
            if len(hubs) and width == index.width:
                similarities = unit_vectors @ hubs.T
                hub_ids = np.where(
                    similarities.max(axis=1) >= hub_threshold,
                    similarities.argmax(axis=1),
                    hub_ids,
                )
            cells = to_list_array(
                np.arange(len(rows) + 1) * index.probes,
                index.nearest_cells(unit_vectors).ravel(),
            )
            yield rows.append_column(
                "hub", pa.array(hub_ids, pa.int32())
            ).append_column("cells", cells)


def _match_within_hubs(indexed_df: DataFrame) -> DataFrame:
    members = indexed_df.filter(col("hub") != _NO_HUB)
    hubs = broadcast(
        members.groupBy("hub").agg(
            F.sum("count").alias("total"), F.min("node").alias("root")
        )
    )
    return members.join(hubs, "hub").select(
        "node", (col("total") - col("count")).alias("links"), "root"
    )


def _explode_probes(indexed_df: DataFrame) -> DataFrame:
    """Return one row per vector and probed ``cell``, along with the vector's ``home`` cell."""
    with_home_df = indexed_df.withColumns(
        {"width": size("vector"), "home": col("cells")[0]}
    )
    return with_home_df.withColumn("cell", explode("cells"))


def _plan_tiles(indexed_df: DataFrame, tile_rows: int) -> DataFrame:
    """Return ``cuts`` for each oversized cell: build (``shelves``) and probe (``lots``) bucket counts by hub."""
    max_probe_rows = tile_rows * _PROBE_TO_BUILD_RATIO
    hub = col("hub")
    build_count = col("residents")
    build_count_agg = count_if(col("cell") == col("home")).alias("residents")
    hub_counts = (
        _explode_probes(indexed_df)
        .groupBy("cell", "hub")
        .agg(count("*").alias("count"), build_count_agg)
    )
    sizes = struct(
        build_count, when(hub == _NO_HUB, 0).otherwise(col("count")).alias("members")
    )
    cell_stats = hub_counts.groupBy("cell").agg(
        F.sum("count").alias("count"),
        F.sum(build_count).alias("residents"),
        map_from_entries(collect_list(when(build_count > 0, struct(hub, sizes)))).alias(
            "cuts"
        ),
    )

    def count_buckets(_: Column, hub_sizes: Column) -> Column:
        num_probe_buckets = greatest(
            ceil((col("count") - hub_sizes.members) / max_probe_rows), lit(1)
        )
        return struct(
            ceil(hub_sizes.residents / tile_rows).alias("shelves"),
            num_probe_buckets.alias("lots"),
        )

    oversized_cells = cell_stats.filter(
        (col("count") > max_probe_rows) | (build_count > tile_rows)
    )
    return oversized_cells.withColumn("cuts", transform_values("cuts", count_buckets))


def _tiles(probes_df: DataFrame, tile_plan: DataFrame) -> DataFrame:
    """Assign each cell's rows to tiles, one per pair of build bucket (``shelf``) and probe bucket (``lot``).

    In an oversized cell, each hub has its own build buckets, which its members do not probe.
    """
    joined_df = join_lookup(
        probes_df, tile_plan.select("cell", "cuts"), ["cell"], "left", sizes=tile_plan
    )
    hub = col("hub")
    splits = col("cuts")
    is_home = col("cell") == col("home")

    def assign(
        build_bucket: Column, probe_bucket: Column, is_build: Column, is_probe: bool
    ) -> Column:
        fields = {
            "shelf": build_bucket,
            "lot": probe_bucket.cast("long"),
            "resident": is_build,
            "visitor": lit(is_probe),
        }
        return struct(*(field.alias(name) for name, field in fields.items()))

    def assign_probe_tiles(entry: Column) -> Column:
        probe_bucket = pmod(xxhash64(lit("lot"), "node"), entry.value.lots)
        build_buckets = sequence(lit(0), entry.value.shelves - 1)
        return transform(
            build_buckets,
            lambda i: assign(array(entry.key, i), probe_bucket, lit(False), True),
        )

    home_bucket = array(hub, pmod(xxhash64("node"), splits[hub].shelves))
    num_probe_buckets = splits[hub].lots
    build_tiles = transform(
        sequence(lit(0), num_probe_buckets - 1),
        lambda i: assign(home_bucket, i, lit(True), False),
    )
    splits_to_probe = F.filter(
        map_entries(splits), lambda entry: (hub == _NO_HUB) | (entry.key != hub)
    )
    probe_tiles = flatten(transform(splits_to_probe, assign_probe_tiles))
    single_tile = array(assign(array().cast("array<long>"), lit(0), is_home, True))
    tiles = (
        when(splits.isNull(), single_tile)
        .when(is_home, concat(build_tiles, probe_tiles))
        .otherwise(probe_tiles)
    )
    tiled_df = joined_df.select(
        "cell",
        "width",
        "node",
        "count",
        "hub",
        "home",
        "cells",
        "vector",
        inline(tiles),
    )
    return tiled_df.withColumn("cells", when(col("resident"), col("cells")))


def _verify_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Compare a tile's probe (``visitor``) and build (``resident``) rows, and return match counts and roots.

    A match is counted for the probe vector. It is also counted for the build vector, unless that vector probes the
    other's home cell and counts it there. Each side therefore counts a match exactly once.
    """
    nodes, counts, hubs, home_cells = (
        tile[name].to_numpy() for name in ("node", "count", "hub", "home")
    )
    build_rows, probe_rows = (
        np.flatnonzero(tile[role].to_numpy()) for role in ("resident", "visitor")
    )
    match_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    if len(build_rows):
        unit_vectors = _to_unit_vectors(tile["vector"].combine_chunks())
        probed_cells = (
            tile["cells"]
            .take(build_rows)
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(build_rows), -1)
        )
        unique_home_cells, home_indices = np.unique(home_cells, return_inverse=True)
        is_reciprocal = np.zeros((len(unique_home_cells), len(build_rows)), bool)
        build_index, probe_rank = np.nonzero(np.isin(probed_cells, unique_home_cells))
        is_reciprocal[
            np.searchsorted(unique_home_cells, probed_cells[build_index, probe_rank]),
            build_index,
        ] = True
        for chunk in chunk_rows(probe_rows, len(build_rows)):
            row, column = np.nonzero(
                unit_vectors[chunk] @ unit_vectors[build_rows].T >= threshold
            )
            a, b = chunk[row], build_rows[column]
            is_match = (nodes[a] != nodes[b]) & (
                (hubs[a] != hubs[b]) | (hubs[a] == _NO_HUB)
            )
            is_one_sided = is_match & ~is_reciprocal[home_indices[a], column]
            np.add.at(match_counts, a[is_match], counts[b[is_match]])
            np.add.at(match_counts, b[is_one_sided], counts[a[is_one_sided]])
            union_sets(roots, a[is_match], b[is_match])
    should_emit = (match_counts > 0) | (roots != np.arange(len(tile)))
    return pa.table(
        {
            "node": nodes[should_emit],
            "links": match_counts[should_emit],
            "root": nodes[roots[should_emit]],
        }
    )
