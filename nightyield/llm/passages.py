"""Remove long passages that are exact or near duplicates of a passage in an earlier document.

A paragraph is either a line of at least ``min_words`` words, or a group of shorter lines delimited by blank or long
lines, as in wrapped text. Identical paragraphs are deduplicated and then bucketed with MinHash LSH. Candidate pairs
are verified by the exact Jaccard similarity of their shingles, and the resulting edges are clustered into connected
components.

A duplicate passage can also be embedded in a longer paragraph, where paragraph matching misses it. Identical sliding
windows of ``min_words`` words therefore form clusters too, regardless of position.

Rather than indexing every overlapping window, only the short *excerpt* with the smallest hash in each window is
indexed (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Consecutive windows that select the same excerpt form a
*run*. Identical windows select identical excerpts, so a run is unique if its excerpt occurs in no other document.
Inside a duplicate passage, all runs of an excerpt are identical and match in full. Runs differ only near the passage
boundaries, so individual windows are compared only there, once per distinct run.

Each cluster is kept in the document with the smallest id and removed from all others.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from nightyield.llm.batches import (
    RangeHasher,
    TokenizedWords,
    sizes_to_bounds,
    to_list_array,
    mix64,
    map_text_slices,
    concat_ranges,
    bounds_to_row_indices,
    shingle_ranges,
    strings,
    to_struct_array,
    sanitize_utf8,
)
from nightyield.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    build_spanning_edges,
    union_sets,
)
from nightyield.llm.frames import document_key, with_document_key, materialise
from nightyield.llm.spans import (
    total_span_length,
    extract_span_texts,
    merge_spans,
    replace_spans,
)
from nightyield.operators.relational import salted_join
from nightyield.session import tune_session

UNITS_TYPE = "array<struct<key: long, start: int, end: int>>"
RUNS_TYPE = "array<struct<key: long, run: long, start: int, end: int>>"

_PARAGRAPH_FIELDS = f"paragraphs: {UNITS_TYPE}, words: array<int>, bands: array<array<long>>, texts: array<string>"
_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class PassageDedupConfig:
    """Settings for duplicate passage detection. Words are split on ASCII whitespace, with A-Z lower-cased."""

    min_words: int = (
        51  # minimum length to remove; every exact duplicate this long is removed with word precision
    )
    excerpt_words: int = (
        24  # does not affect results; shorter excerpts give a smaller index but more false positives
    )
    shingle_words: int = 5
    similarity: float = 0.8
    recall: float = (
        0.99  # minimum LSH collision probability for two paragraphs at the similarity threshold
    )
    max_hashes: int = 40
    tile_words: int = (
        50_000  # approximate words per block when comparing the members of a large bucket
    )

    def __post_init__(self) -> None:
        if not 1 <= self.excerpt_words <= self.min_words or not (
            0 < self.similarity < 1 and 0 < self.recall < 1
        ):
            raise ValueError(
                "excerpt_words must be from 1 to min_words, and similarity and recall between 0 and 1"
            )

    def banding(self) -> tuple[int, int]:
        """Return the most selective (bands, hashes per band) that meets ``recall``, within ``max_hashes`` if possible."""
        for rows_per_band in range(self.max_hashes, 0, -1):
            num_bands = math.ceil(
                math.log1p(-self.recall) / math.log1p(-(self.similarity**rows_per_band))
            )
            if num_bands * rows_per_band <= self.max_hashes:
                break
        return num_bands, rows_per_band


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document without the long passages seen in earlier documents, plus the removed spans and counts."""
    tune_session(spark)
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    return remove_repeated_passages(documents).select(
        "doc_id",
        "text",
        size("shared_spans").cast("long").alias("n_shared"),
        size("removed_spans").cast("long").alias("n_removed"),
        total_span_length(col("removed_spans")).alias("removed_chars"),
        "removed_spans",
    )


def remove_repeated_passages(
    documents: DataFrame, repeats: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Remove duplicate passages from ``text``, preserving all rows and columns.

    Adds or replaces ``removed_spans`` and ``shared_spans``, both relative to the original text. Shared spans also
    include passages that are kept because they first occur in this document.

    Null, empty and short texts are returned unchanged, and long texts are searched in full. Rows with the same
    ``doc_id`` count as one document, and repetition within a document is not treated as duplication. A null id is
    treated as the maximum long value. Empty input gives empty output.
    """
    rows = with_document_key(documents.drop("removed_spans", "shared_spans"))
    rows = rows.join(
        materialise(find_repeated_spans(documents, repeats)), "document", "left"
    )
    deduplicated_text = replace_spans(
        col("row.text"), col("removed_spans"), lambda _: lit("")
    )
    span_columns = (
        coalesce(name, array()).alias(name)
        for name in ("removed_spans", "shared_spans")
    )
    return rows.withColumn(
        "row", col("row").withField("text", deduplicated_text)
    ).select("row.*", *span_columns)


def find_repeated_spans(
    documents: DataFrame, repeats: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Return the ``document`` key, ``removed_spans`` and ``shared_spans`` of each document that shares a passage."""
    segments = map_text_slices(
        "text",
        partial(_segment_texts, repeats=repeats),
        f"struct<runs: {RUNS_TYPE}, {_PARAGRAPH_FIELDS}>",
    )
    units = materialise(
        documents.select(
            document_key().alias("document"), segments.alias("cut")
        ).select("document", "cut.*")
    )

    paragraph_fields = arrays_zip(col("paragraphs.key").alias("key"), "words", "bands")
    signatures = (
        units.select(inline(paragraph_fields))
        .groupBy("key", "words", "bands")
        .agg(count("*").alias("copies"))
    )
    texts = units.select(
        inline(
            arrays_zip(col("paragraphs.key").alias("key"), col("texts").alias("text"))
        )
    )
    components = connected_components(
        _find_similar_paragraphs(materialise(signatures), texts, repeats)
    )

    paragraphs = units.select("document", inline("paragraphs"))
    paragraphs = salted_join(
        paragraphs, components.withColumnRenamed("node", "key"), ["key"], "left"
    )
    paragraphs = materialise(
        paragraphs.select(
            "document", coalesce("component", "key").alias("key"), "start", "end"
        )
    )
    windows = _find_shared_windows(
        documents, units.select("document", inline("runs")), repeats.min_words
    )
    shared_spans = (
        _find_shared_units(paragraphs, _ownership_order(), _ownership_order())
        .drop("key")
        .unionByName(windows)
    )

    span = struct("start", "end")
    return shared_spans.groupBy("document").agg(
        merge_spans(collect_set(when(col("owner") < _ownership_order(), span))).alias(
            "removed_spans"
        ),
        merge_spans(collect_set(span)).alias("shared_spans"),
    )


def _find_similar_paragraphs(
    signatures: DataFrame, texts: DataFrame, repeats: PassageDedupConfig
) -> DataFrame:
    """Return edges between distinct paragraphs, with at least the connectivity of verifying all pairs in each bucket.

    Each member of an LSH bucket is first compared with the bucket's leader, its most frequent paragraph. Matches are
    marked ``settled``, which resolves a large group of near duplicates in linear time. Only unmatched members are
    then compared with the rest of the bucket. If there are many, as with templated text, prefix filtering limits
    the comparisons to members that share one of their rarest shingles.
    """
    members = signatures.select(
        explode("bands").alias("bucket"), "key", "words", "copies"
    )
    bucket_sizes = materialise(
        members.groupBy("bucket").count().filter(col("count") > 1)
    )
    members = materialise(
        salted_join(members, bucket_sizes.drop("count"), ["bucket"], sizes=bucket_sizes)
    )
    leaders = members.groupBy("bucket").agg(
        max_by("key", struct("copies", "key")).alias("leader")
    )
    members = salted_join(members, leaders, ["bucket"], sizes=bucket_sizes).filter(
        col("key") != col("leader")
    )
    members = materialise(members.drop("copies"))

    candidate_keys = members.select(
        explode(array("key", "leader")).alias("key")
    ).distinct()
    shingle_hashes = map_text_slices(
        "text", partial(_shingle_hashes, width=repeats.shingle_words), "array<long>"
    )
    # Avoid a semi-join: Spark would push it below the deduplication and send all copies of a text to one task.
    shingle_sets = texts.dropDuplicates(["key"]).join(candidate_keys, "key")
    shingle_sets = materialise(
        shingle_sets.select("key", array_distinct(shingle_hashes).alias("shingles"))
    )

    pairs = members.select("key", "leader").distinct()
    pair_counts = pairs.groupBy("leader").count()
    comparisons = salted_join(
        pairs.join(shingle_sets, "key"),
        shingle_sets.toDF("leader", "leading"),
        ["leader"],
        sizes=pair_counts,
    )
    comparisons = comparisons.withColumn(
        "common", size(array_intersect("shingles", "leading"))
    )
    jaccard = col("common") / (size("shingles") + size("leading") - col("common"))
    checked_pairs = materialise(
        comparisons.select(
            "key", "leader", (jaccard >= repeats.similarity).alias("settled")
        )
    )

    members = materialise(members.join(checked_pairs, ["key", "leader"]).drop("leader"))
    tiles = _tiles(
        _split_large_buckets(members, shingle_sets, repeats), repeats.tile_words
    )
    tiles = (
        tiles.join(shingle_sets, "key")
        .groupBy("tile")
        .agg(collect_list(struct("key", "shingles")).alias("members"))
    )
    tile_edges = tiles.select("members").mapInArrow(
        partial(_compare_tiles, similarity=repeats.similarity), EDGE_SCHEMA
    )
    leader_edges = checked_pairs.filter(col("settled")).select(
        col("key").alias("a"), col("leader").alias("b")
    )
    return leader_edges.unionByName(tile_edges)


def _split_large_buckets(
    members: DataFrame, shingle_sets: DataFrame, repeats: PassageDedupConfig
) -> DataFrame:
    """Reassign the members of a large bucket to one sub-bucket per prefix shingle when that lowers comparison cost.

    The prefix filter (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008) loses
    no edges: two similar sets share one of their rarest shingles, within an even shorter prefix of the smaller set.
    """
    large_buckets = materialise(
        _build_comparison_blocks(members, repeats.tile_words).filter(col("open") > 1)
    )
    if large_buckets.isEmpty():
        return members
    large_bucket_members = salted_join(
        members, large_buckets.select("bucket"), ["bucket"], sizes=large_buckets
    )
    sub_buckets = large_bucket_members.join(
        _prefix_shingles(
            shingle_sets.join(large_bucket_members, "key", "left_semi"),
            repeats.similarity,
        ),
        "key",
    )
    sub_buckets = materialise(
        sub_buckets.withColumns(
            {"origin": col("bucket"), "bucket": xxhash64("bucket", "shingle")}
        )
    )

    # A relevant pair includes a member that did not match its leader and a member with the shingle in its shorter
    # prefix. Only the smaller of these two groups needs to be compared against all members.
    word_count = col("words")
    in_short_prefix = col("early")
    use_prefix = (
        F.sum(
            word_count * (in_short_prefix.cast("int") - (~col("settled")).cast("int"))
        )
        < 0
    )
    strategies = materialise(
        sub_buckets.groupBy("bucket").agg(
            use_prefix.alias("by_prefix"), count("*").alias("count")
        )
    )
    sub_buckets = salted_join(
        sub_buckets, strategies.drop("count"), ["bucket"], sizes=strategies
    )
    sub_buckets = materialise(
        sub_buckets.withColumn(
            "settled",
            when(col("by_prefix"), ~in_short_prefix).otherwise(col("settled")),
        )
    )

    split_costs = (
        _build_comparison_blocks(sub_buckets, repeats.tile_words, "origin")
        .groupBy("origin")
        .agg(F.sum("sent").alias("sent_if_split"))
    )
    costs = large_buckets.withColumnRenamed("bucket", "origin").join(
        split_costs, "origin", "left"
    )
    buckets_to_split = materialise(
        costs.filter(coalesce("sent_if_split", lit(0)) < col("sent")).select(
            "origin", "count"
        )
    )
    flagged_members = salted_join(
        members.withColumn("origin", col("bucket")),
        buckets_to_split,
        ["origin"],
        "left",
        sizes=buckets_to_split,
    )
    split_members = salted_join(
        sub_buckets, buckets_to_split, ["origin"], sizes=buckets_to_split
    )
    return (
        flagged_members.filter(col("count").isNull())
        .select(members.columns)
        .union(split_members.select(members.columns))
    )


def _prefix_shingles(shingle_sets: DataFrame, similarity: float) -> DataFrame:
    """Return one row per ``key`` and prefix ``shingle`` shared with another set; ``early`` marks the shorter prefix."""
    shingles = shingle_sets.select("key", explode("shingles").alias("shingle"))
    shingle_counts = materialise(shingles.groupBy("shingle").count())
    rarest_first = sort_array(collect_list(struct("count", "shingle"))).alias("ranked")
    ranked = (
        salted_join(shingles, shingle_counts, ["shingle"], sizes=shingle_counts)
        .groupBy("key")
        .agg(rarest_first)
    )
    exploded = ranked.select(
        "key", size("ranked").alias("size"), posexplode("ranked").alias("place", "own")
    )
    # Upper bound on the fraction of the set that overlaps if this is the first common shingle, plus rounding tolerance.
    max_overlap = 1 - col("place") / col("size") + 1e-9
    prefixes = exploded.filter((max_overlap >= similarity) & (col("own.count") > 1))
    return prefixes.select(
        "key",
        "own.shingle",
        (max_overlap >= 2 * similarity / (1 + similarity)).alias("early"),
    )


def _build_comparison_blocks(
    members: DataFrame, tile_words: int, *extra_keys: str
) -> DataFrame:
    """Compute block counts and shuffle cost for each bucket that still needs comparisons.

    ``closed`` counts the blocks of ``settled`` members, ``open`` counts the blocks of all other members, and ``sent``
    is the number of words shuffled to the bucket's tiles.
    """
    is_settled = col("settled")
    word_count = col("words")
    open_words, closed_words = (
        F.sum(when(condition, word_count).otherwise(0))
        for condition in (~is_settled, is_settled)
    )
    open_blocks = ceil(open_words / tile_words)
    closed_blocks = ceil(closed_words / tile_words)
    bucket_sizes = members.groupBy("bucket", *extra_keys).agg(
        count("*").alias("count"),
        open_blocks.alias("open"),
        closed_blocks.alias("closed"),
        (
            F.sum(word_count.cast("double")) * open_blocks
            + open_words.cast("double") * closed_blocks
        ).alias("sent"),
    )
    return bucket_sizes.filter((col("count") > 1) & (col("open") > 0))


def _tiles(members: DataFrame, tile_words: int) -> DataFrame:
    """Split each bucket into two-block tiles, so every ``key`` not yet ``settled`` shares a ``tile`` with every other."""
    is_settled = col("settled")
    open_blocks = col("open")
    closed_blocks = col("closed")
    bucket_sizes = _build_comparison_blocks(members, tile_words)
    block_id = when(is_settled, open_blocks + pmod("key", closed_blocks)).otherwise(
        pmod("key", open_blocks)
    )
    num_paired_blocks = when(is_settled, open_blocks).otherwise(
        open_blocks + closed_blocks
    )
    block_pairs = salted_join(
        members, bucket_sizes.drop("count"), ["bucket"], sizes=bucket_sizes
    ).select(
        "bucket",
        "key",
        block_id.alias("own"),
        explode(sequence(lit(0), num_paired_blocks - 1)).alias("other"),
    )
    tiles = block_pairs.groupBy(
        "bucket", least("own", "other"), greatest("own", "other")
    )
    tiles = tiles.agg(sort_array(collect_list("key")).alias("keys"))
    # The same paragraphs often collide in several bands, so deduplicate the tiles to compare them only once.
    distinct_tiles = tiles.select("keys").filter(size("keys") > 1).distinct()
    return distinct_tiles.select(xxhash64("keys").alias("tile"), "keys").select(
        "tile", explode("keys").alias("key")
    )


def _segment_texts(
    texts: pa.LargeStringArray, repeats: PassageDedupConfig
) -> pa.StructArray:
    words = TokenizedWords(texts)
    line_bounds = np.searchsorted(
        words.starts, np.append(0, np.flatnonzero(words.data == ord("\n")))
    )
    is_short = np.pad(
        (np.diff(line_bounds) > 0) & (np.diff(line_bounds) < repeats.min_words), 1
    )
    paragraph_bounds = np.union1d(
        line_bounds[~(is_short[:-1] & is_short[1:])], words.bounds
    )
    is_long_enough = np.diff(paragraph_bounds) >= repeats.min_words
    starts = paragraph_bounds[:-1][is_long_enough]
    ends = paragraph_bounds[1:][is_long_enough]
    text_bounds = np.searchsorted(starts, words.bounds)
    sizes = words.ends[ends - 1] - words.starts[starts]
    bands = _minhash_bands(words, starts, ends, repeats)
    paragraph_texts = strings(
        words.data[concat_ranges(words.starts[starts], sizes)], sizes_to_bounds(sizes)
    )
    return to_struct_array(
        runs=_as_runs(words, repeats.min_words, repeats.excerpt_words),
        paragraphs=_as_units(words, starts, ends),
        words=to_list_array(text_bounds, (ends - starts).astype(np.int32)),
        bands=to_list_array(
            text_bounds,
            to_list_array(
                np.arange(len(bands) + 1) * bands.shape[1], bands.ravel().view(np.int64)
            ),
        ),
        texts=to_list_array(text_bounds, paragraph_texts.cast(pa.string())),
    )


def _minhash_bands(
    words: TokenizedWords,
    starts: np.ndarray,
    ends: np.ndarray,
    repeats: PassageDedupConfig,
) -> np.ndarray:
    """Hash the MinHash values in each band, returning an array of shape (paragraphs, bands)."""
    *ranges, bounds = shingle_ranges(starts, ends, repeats.shingle_words)
    hashes, (num_bands, rows_per_band) = words.hash(*ranges), repeats.banding()
    keys = np.zeros((len(starts), num_bands), np.uint64)
    for i, multiplier in enumerate(
        mix64(np.arange(1, num_bands * rows_per_band + 1, dtype=np.uint64)) | 1
    ):
        keys[:, i // rows_per_band] = mix64(
            keys[:, i // rows_per_band]
            + np.minimum.reduceat(hashes * multiplier, bounds[:-1])
        )
    return keys


def _shingle_hashes(texts: pa.LargeStringArray, width: int) -> pa.ListArray:
    words = TokenizedWords(texts)
    *ranges, bounds = shingle_ranges(words.bounds[:-1], words.bounds[1:], width)
    return to_list_array(bounds, words.hash(*ranges).view(np.int64))


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], similarity: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if edge_batches := [
            _find_tile_edges(tile.values, similarity) for tile in batch["members"]
        ]:
            yield pa.concat_batches(edge_batches)


def _find_tile_edges(members: pa.StructArray, similarity: float) -> pa.RecordBatch:
    """Return spanning edges that connect the similar members of a tile.

    Common shingles are counted for all pairs at once by multiplying the incidence matrix by its transpose.
    """
    shingle_sets = members.field("shingles")
    sizes = shingle_sets.value_lengths().to_numpy()
    _, columns, shingle_counts = np.unique(
        shingle_sets.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = shingle_counts[columns] > 1
    rows = bounds_to_row_indices(sizes_to_bounds(sizes))[is_shared]
    columns = (np.cumsum(shingle_counts > 1) - 1)[columns[is_shared]]

    intersection_sizes = np.zeros((len(sizes), len(sizes)))
    num_columns = columns.max(initial=-1) + 1
    for batch_start in range(0, num_columns, _SHINGLE_BATCH_SIZE):
        incidence = np.zeros(
            (len(sizes), min(_SHINGLE_BATCH_SIZE, num_columns - batch_start)),
            np.float32,
        )
        in_batch = (columns >= batch_start) & (
            columns < batch_start + _SHINGLE_BATCH_SIZE
        )
        incidence[rows[in_batch], columns[in_batch] - batch_start] = 1
        intersection_sizes += incidence @ incidence.T
    roots = np.arange(len(sizes))
    union_sets(
        roots,
        *np.nonzero(
            intersection_sizes / (sizes[:, None] + sizes - intersection_sizes)
            >= similarity
        ),
    )
    return build_spanning_edges(members.field("key").to_numpy(), roots)


def _as_units(
    words: TokenizedWords, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    """Convert ascending word ranges to one ``UNITS_TYPE`` array per text, with each range's hash as its ``key``."""
    keys = words.hash(starts, ends).view(np.int64)
    return to_list_array(
        np.searchsorted(starts, words.bounds),
        to_struct_array(key=keys, **words.positions(starts, ends)),
    )


def _as_runs(
    words: TokenizedWords, window_words: int, excerpt_words: int
) -> pa.ListArray:
    """Return one ``RUNS_TYPE`` array per text, where ``key`` hashes the excerpt and ``run`` hashes the whole run."""
    window_starts = _window_starts(words, window_words)
    excerpt_starts = _winnow(words, window_words, excerpt_words)[window_starts]
    is_run_start = np.diff(excerpt_starts, prepend=-1) > 0
    excerpt_starts = excerpt_starts[is_run_start]
    starts = window_starts[is_run_start]
    ends = window_starts[np.roll(is_run_start, -1)] + window_words

    # Include word spacing in the run hash so that matching runs have their windows at the same offsets.
    spacing_hashes = RangeHasher(mix64(np.diff(words.starts).view(np.uint64)))(
        starts, ends - 1
    )
    keys = words.hash(excerpt_starts, excerpt_starts + excerpt_words)
    run_hashes = words.hash(starts, ends) + spacing_hashes
    runs = to_struct_array(
        key=keys.view(np.int64),
        run=run_hashes.view(np.int64),
        **words.positions(starts, ends),
    )
    return to_list_array(np.searchsorted(starts, words.bounds), runs)


def _ownership_order() -> Column:
    """Return the sort key that decides which document keeps a passage: lowest ``doc_id`` first, nulls last."""
    return coalesce("document.doc_id", lit(np.iinfo(np.int64).max))


def _find_shared_units(
    units: DataFrame, first: Column, last: Column, *extra_aggs: Column
) -> DataFrame:
    """Return the units whose ``key`` occurs in multiple documents, with the earliest document as ``owner``.

    ``first`` and ``last`` are the earliest and latest documents a unit represents. ``extra_aggs`` are computed per key.
    """
    key_stats = units.groupBy("key").agg(
        F.min(first).alias("owner"),
        F.max(last).alias("latest"),
        count("*").alias("count"),
        *extra_aggs,
    )
    key_stats = materialise(
        key_stats.filter(col("owner") < col("latest")).drop("latest")
    )
    return salted_join(units, key_stats.drop("count"), ["key"], sizes=key_stats)


def _find_shared_windows(
    documents: DataFrame, runs: DataFrame, window_words: int
) -> DataFrame:
    """Return spans (``document``, ``start``, ``end``, ``owner``) that together cover exactly the shared windows.

    ``runs`` holds the exploded ``RUNS_TYPE`` arrays of ``documents``: one row per run, with its ``document`` key.
    """
    all_equal = (F.min("run") == F.max("run")).alias("all_equal")
    runs = materialise(
        _find_shared_units(
            runs, _ownership_order(), _ownership_order(), all_equal
        ).drop("key")
    )
    differing_runs = runs.filter(~col("all_equal"))
    distinct_runs = materialise(
        differing_runs.groupBy("run").agg(
            F.min(struct("document", "start", "end")).alias("sample"),
            F.min(_ownership_order()).alias("first"),
            F.max(_ownership_order()).alias("last"),
            count("*").alias("count"),
        )
    )

    windows = materialise(_expand_run_windows(documents, distinct_runs, window_words))
    # Every window in a run contains the run's excerpt, so any subset of them merges into one contiguous span.
    run_spans = (
        _find_shared_units(windows, col("first"), col("last"))
        .groupBy("run", "owner")
        .agg(F.min("start").alias("low"), F.max("end").alias("high"))
        .groupBy("run")
        .agg(collect_list(struct("low", "high", "owner")).alias("parts"))
    )
    document_spans = salted_join(
        differing_runs, run_spans, ["run"], sizes=distinct_runs
    ).select("document", "start", inline("parts"))
    document_spans = document_spans.select(
        "document",
        (col("start") + col("low")).alias("start"),
        (col("start") + col("high")).alias("end"),
        "owner",
    )
    return (
        runs.filter(col("all_equal"))
        .select(document_spans.columns)
        .union(document_spans)
    )


def _expand_run_windows(
    documents: DataFrame, distinct_runs: DataFrame, width: int
) -> DataFrame:
    """Return the windows of each distinct run, read from its ``sample``, with offsets relative to the run's start."""
    run_struct = struct("sample.start", "sample.end", "run", "first", "last")
    runs_by_document = distinct_runs.groupBy("sample.document").agg(
        collect_list(run_struct).alias("runs")
    )
    sample_documents = documents.select(document_key().alias("document"), "text").join(
        runs_by_document, "document"
    )
    run_texts = sample_documents.select(
        inline(
            arrays_zip(
                "runs",
                extract_span_texts(sanitize_utf8("text"), col("runs")).alias("text"),
            )
        )
    )
    run_windows = run_texts.select(
        "runs",
        map_text_slices("text", partial(_hash_windows, width=width), UNITS_TYPE).alias(
            "windows"
        ),
    )
    return run_windows.select("runs.run", "runs.first", "runs.last", inline("windows"))


def _hash_windows(texts: pa.LargeStringArray, width: int) -> pa.ListArray:
    words = TokenizedWords(texts)
    starts = _window_starts(words, width)
    return _as_units(words, starts, starts + width)


def _window_starts(words: TokenizedWords, width: int) -> np.ndarray:
    return concat_ranges(
        words.bounds[:-1], np.maximum(np.diff(words.bounds) - width + 1, 0)
    )


def _winnow(words: TokenizedWords, window_words: int, excerpt_words: int) -> np.ndarray:
    """Return the starting word index of the minimum-hash excerpt in each sliding window."""
    positions = np.arange(len(words.starts) - excerpt_words + 1)
    rolling_min = words.hash(
        positions, positions + excerpt_words
    ) << 32 | positions.view(np.uint64)
    excerpts_per_window = window_words - excerpt_words + 1
    num_covered = 1
    while step := min(num_covered, excerpts_per_window - num_covered):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        num_covered = num_covered + step
    return (rolling_min & 0xFFFFFFFF).view(np.int64)
