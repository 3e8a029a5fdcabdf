"""Detect and remove benchmark contamination in training documents.

The benchmark's word windows (n-grams) are broadcast as a hash set, and every window of every document is looked up
map-side. Each hash match is then verified word by word, so a hash collision never flags a document.

A benchmark that is too large for one broadcast is split into blocks. A single Bloom filter over all blocks after the
first selects candidate passages, and only those passages are checked against each of these blocks.
"""

from functools import partial, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    inline,
    lit,
    octet_length,
    sha2,
    shiftright,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from nightyield.llm.batches import (
    RangeHasher,
    TokenizedWords,
    sizes_to_bounds,
    byte_class_table,
    to_list_array,
    mix64,
    map_text_slices,
    concat_ranges,
    bounds_to_row_indices,
    shingle_ranges,
    strings,
    to_struct_array,
)
from nightyield.llm.frames import document_key, with_document_key, materialise
from nightyield.llm.spans import total_span_length, merge_spans, replace_spans, span
from nightyield.session import tune_session

WINDOW_WORDS = 10

# The DuckDB SQL equivalent of ``benchmark_contamination``.
BENCHMARK_CONTAMINATION_SQL = Path(__file__).with_name("benchmark_contamination.sql")

# Maximum bytes of benchmark text per broadcast. The broadcast index is about seven times as large.
BLOCK_BYTES = 8 << 20

# Maximum Bloom filter size, at one byte per two benchmark bytes. A fuller filter only yields more candidate passages.
FILTER_BYTES = 64 << 20
_BLOOM_NUM_HASHES = 6

# Words consist of a-z, digits and all non-ASCII characters.
_WORD_BYTES = byte_class_table(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_HIT_FIELDS = {"words": _SPANS_TYPE, "spans": _SPANS_TYPE, "item_ids": "array<string>"}
_PASSAGES_TYPE = "array<struct<first_word: int, start: int, text: string>>"


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document match a benchmark item, with a digest of the matched item ids."""
    tune_session(spark)
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, matched word count ``n_hit``, ``spans`` and sorted ``item_ids``.

    ``benchmark`` has ``item_id`` and ``text``. A window is ``window_words`` consecutive words of an item, or the
    whole item if it is shorter. Matching ignores ASCII case and ASCII punctuation. Every word inside a matched
    window counts as a hit.

    Null texts in either input have no words, and long texts are searched in full. Item ids are deduplicated and
    returned as strings, with null as the empty string. Duplicate documents are preserved, extra columns are ignored,
    and an empty benchmark matches nothing. A benchmark larger than ``block_bytes`` is broadcast block by block, which
    costs one extra scan of the texts regardless of the number of blocks.
    """
    scanned = _scan_documents(
        documents.select("doc_id", "text"), benchmark, window_words, block_bytes
    )
    return scanned.select(
        "row.doc_id",
        "n_words",
        total_span_length(merge_spans(col("words"))).alias("n_hit"),
        merge_spans(col("spans")).alias("spans"),
        sort_array(array_distinct("item_ids")).alias("item_ids"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows in which ``find_contamination`` finds a match, preserving all columns."""
    return (
        _scan_documents(documents, benchmark, window_words, block_bytes)
        .filter(F.size("spans") == 0)
        .select("row.*")
    )


def remove_contaminated_spans(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove the spans found by ``find_contamination`` from each text, preserving all rows and columns."""
    scanned = _scan_documents(
        documents, benchmark, window_words, block_bytes
    ).withColumn("spans", merge_spans(col("spans")))
    cleaned_text = replace_spans(col("row.text"), col("spans"), lambda _: lit(""))
    return scanned.select(
        col("row").withField("text", cleaned_text).alias("row")
    ).select("row.*")


def _scan_documents(
    documents: DataFrame, benchmark: DataFrame, window_words: int, block_bytes: int
) -> DataFrame:
    """Return each input ``row`` as a struct, with its ``n_words`` and ``_HIT_FIELDS``. Hits may overlap or repeat."""

    def match_block(text_column: str, block: DataFrame) -> Column:
        index = block.sparkSession.sparkContext.broadcast(
            _build_window_index(block.toArrow(), window_words)
        )
        fields = ", ".join(
            f"{name}: {data_type}" for name, data_type in _HIT_FIELDS.items()
        )
        return map_text_slices(
            text_column,
            partial(_scan_texts, shared=index),
            f"struct<n_words: long, {fields}>",
        ).alias("found")

    first_block, *extra_blocks = _split_benchmark(benchmark, block_bytes)
    scanned = (
        with_document_key(documents)
        .select("document", "row", match_block("row.text", first_block))
        .select("document", "row", "found.*")
    )
    if not extra_blocks:
        return scanned

    bloom = _build_bloom_filter(
        extra_blocks,
        window_words,
        min(len(extra_blocks) * block_bytes // 2 + 1, FILTER_BYTES),
    )
    find_candidates = partial(
        _find_candidate_passages,
        shared=documents.sparkSession.sparkContext.broadcast(bloom),
    )
    candidates = documents.select(
        document_key().alias("document"),
        map_text_slices("text", find_candidates, _PASSAGES_TYPE).alias("passages"),
    )
    passages = materialise(candidates.select("document", inline("passages")).distinct())

    def shift_spans(spans_column: str, offset_column: str) -> Column:
        return transform(
            spans_column,
            lambda s: span(s.start + col(offset_column), s.end + col(offset_column)),
        )

    def find_block_hits(block: DataFrame) -> DataFrame:
        matched = passages.select(
            "document", "first_word", "start", match_block("text", block)
        ).filter(F.size("found.spans") > 0)
        words = shift_spans("found.words", "first_word")
        spans = shift_spans("found.spans", "start")
        return materialise(
            matched.select(
                "document", words.alias("words"), spans.alias("spans"), "found.item_ids"
            )
        )

    hits_agg = struct(
        *(flatten(collect_list(name)).alias(name) for name in _HIT_FIELDS)
    )
    extra_hits = (
        reduce(DataFrame.union, map(find_block_hits, extra_blocks))
        .groupBy("document")
        .agg(hits_agg.alias("more"))
    )
    merged_columns = {
        name: coalesce(concat(name, f"more.{name}"), name) for name in _HIT_FIELDS
    }
    return scanned.join(extra_hits, "document", "left").withColumns(merged_columns)


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Split the items into blocks of at most ``block_bytes`` plus one item, deduplicating them if a split is needed."""
    items = benchmark.select(
        col("item_id").cast("string"), col("text").cast("string")
    ).fillna("")
    size = octet_length("item_id") + octet_length("text") + 1
    if (items.agg(F.sum(size)).first()[0] or 0) <= block_bytes:
        return [items]

    # Compute a prefix sum over 1,024 hash buckets, so only the bucket totals go through one task and are broadcast.
    bucketed = items.distinct().withColumns(
        {"size": size, "lane": shiftright(xxhash64("item_id", "text"), 54)}
    )
    buckets = bucketed.groupBy("lane").agg(F.sum("size").alias("size"))
    buckets = buckets.select(
        "lane",
        (F.sum("size").over(Window.orderBy("lane")) - col("size")).alias("lane_start"),
    )
    offset_in_bucket = F.sum("size").over(
        Window.partitionBy("lane").orderBy("item_id", "text")
    ) - col("size")
    block_id = floor((col("lane_start") + offset_in_bucket) / block_bytes)
    assigned = materialise(
        bucketed.join(broadcast(buckets), "lane").select(
            "item_id", "text", block_id.alias("block")
        )
    )
    return [
        assigned.filter(col("block") == row.block)
        for row in assigned.select("block").distinct().collect()
    ]


def _build_bloom_filter(
    blocks: list[DataFrame], width: int, filter_bytes: int
) -> tuple[np.ndarray, list[int]]:
    """Return a Bloom filter of the blocks' windows and the distinct window sizes in words, in ascending order."""
    bits = np.zeros(filter_bytes, np.uint8)
    sizes = set()
    for block in blocks:
        words = _tokenize_items(block.toArrow())
        starts, ends, _ = shingle_ranges(words.bounds[:-1], words.bounds[1:], width)
        sizes.update(np.unique(ends - starts).tolist())
        hashes = words.hash(starts, ends)
        for probe in range(_BLOOM_NUM_HASHES):
            np.bitwise_or.at(bits, *_bloom_bit_position(hashes, probe, filter_bytes))
    return bits, sorted(sizes)


def _bloom_bit_position(
    hashes: np.ndarray, probe: int, filter_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Bloom filter byte index and bit mask of each hash for the given probe."""
    mixed = mix64(hashes + probe)
    return (mixed >> 3) % filter_bytes, 1 << (mixed & 7).astype(np.uint8)


def _find_candidate_passages(
    texts: pa.LargeStringArray, shared: Broadcast
) -> pa.ListArray:
    """Return the passages covered by windows that pass the Bloom filter, as ``_PASSAGES_TYPE``.

    Every true match is fully contained in one passage.
    """
    words, (bits, sizes) = TokenizedWords(texts, _WORD_BYTES), shared.value
    remaining_words = np.repeat(words.bounds[1:], np.diff(words.bounds)) - np.arange(
        len(words.starts)
    )
    max_sizes = np.zeros_like(remaining_words)
    for size in sizes:
        starts = np.flatnonzero(remaining_words >= size)
        hashes = words.hash(starts, starts + size)
        for probe in range(_BLOOM_NUM_HASHES):
            byte_index, bit_mask = _bloom_bit_position(hashes, probe, len(bits))
            is_set = bits[byte_index] & bit_mask > 0
            starts, hashes = starts[is_set], hashes[is_set]
        max_sizes[starts] = size

    starts, ends = _merge_ranges(np.flatnonzero(max_sizes), max_sizes[max_sizes > 0])
    lengths = words.ends[ends - 1] - words.starts[starts]
    passages = to_struct_array(
        first_word=(starts - words.bounds[words.text_of(starts)]).astype(np.int32),
        start=words.positions(starts, ends)["start"],
        text=strings(
            words.data[concat_ranges(words.starts[starts], lengths)],
            sizes_to_bounds(lengths),
        ).cast(pa.string()),
    )
    return to_list_array(np.searchsorted(starts, words.bounds), passages)


def _merge_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping ranges and return their starts and ends. The input must be sorted by start."""
    running_max_end = np.maximum.accumulate(starts + sizes)
    is_new_range = starts >= np.concatenate([[0], running_max_end])[:-1]
    return starts[is_new_range], running_max_end[np.roll(is_new_range, -1)]


def _tokenize_items(items: pa.Table) -> TokenizedWords:
    return TokenizedWords(
        items["text"].combine_chunks().cast(pa.large_string()), _WORD_BYTES
    )


def _build_window_index(items: pa.Table, width: int) -> dict:
    """Build an index of the items' windows, sorted by hash, with a bitmap prefilter that rejects most non-matches."""
    words = _tokenize_items(items)
    encoded = words.strings().dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    starts, ends, bounds = shingle_ranges(words.bounds[:-1], words.bounds[1:], width)
    hashes = _hasher(word_ids)(starts, ends)

    # Deduplicate the windows, storing each once with the list of items that contain it.
    window_word_ids = np.full((len(starts), width), -1, np.int32)
    for offset in range(width):
        in_window = starts + offset < ends
        window_word_ids[in_window, offset] = word_ids[starts[in_window] + offset]
    order = np.lexsort((*window_word_ids.T, hashes))
    group_starts = np.flatnonzero(
        np.diff(window_word_ids[order], axis=0, prepend=-1).any(axis=1)
    )
    unique_indices = order[group_starts]

    bitmap = np.zeros(1 << (8 * len(unique_indices)).bit_length(), bool)
    bitmap[hashes % len(bitmap)] = True
    return {
        "vocabulary": encoded.dictionary,
        "word_ids": word_ids,
        "bitmap": bitmap,
        "hashes": hashes[unique_indices],
        "starts": starts[unique_indices].astype(np.int32),
        "sizes": (ends - starts)[unique_indices].astype(np.int32),
        "all_sizes": np.unique(ends - starts).tolist(),
        "item_bounds": np.append(group_starts, len(order)).astype(np.int32),
        "items": bounds_to_row_indices(bounds)[order].astype(np.int32),
        "item_ids": items["item_id"].combine_chunks().cast(pa.string()),
    }


def _hasher(word_ids: np.ndarray) -> RangeHasher:
    return RangeHasher(mix64((word_ids + 1).astype(np.uint64)))


def _find_window_matches(
    words: TokenizedWords, index: dict
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word position of each verified match and the position of its window in ``index``."""
    word_ids = (
        pc.index_in(words.strings(), index["vocabulary"]).fill_null(-1).to_numpy()
    )
    hasher = _hasher(word_ids)
    # A window cannot contain an out-of-vocabulary word or extend past the end of its text.
    positions = np.arange(len(word_ids))
    stops = np.where(
        word_ids < 0, positions, np.repeat(words.bounds[1:], np.diff(words.bounds))
    )
    remaining_words = np.minimum.accumulate(stops[::-1])[::-1] - positions

    verified = [np.empty((2, 0), np.int64)]
    for size in index["all_sizes"]:
        starts = np.flatnonzero(remaining_words >= size)
        hashes = hasher(starts, starts + size)
        is_candidate = index["bitmap"][hashes % len(index["bitmap"])]
        low, high = (
            np.searchsorted(index["hashes"], hashes[is_candidate], side)
            for side in ("left", "right")
        )
        starts = np.repeat(starts[is_candidate], high - low)
        matches = concat_ranges(low, high - low)
        is_match = index["sizes"][matches] == size
        for offset in range(size):
            expected_ids = index["word_ids"].take(
                index["starts"][matches] + offset, mode="clip"
            )
            is_match &= word_ids[starts + offset] == expected_ids
        verified.append(np.stack([starts[is_match], matches[is_match]]))
    starts, matches = np.hstack(verified)
    order = np.argsort(starts)
    return starts[order], matches[order]


def _scan_texts(texts: pa.LargeStringArray, shared: Broadcast) -> pa.StructArray:
    words = TokenizedWords(texts, _WORD_BYTES)
    index = shared.value
    starts, matches = _find_window_matches(words, index)

    span_starts, span_ends = _merge_ranges(starts, index["sizes"][matches])
    span_bounds = np.searchsorted(span_starts, words.bounds)
    text_starts = words.bounds[words.text_of(span_starts)]
    word_spans = to_struct_array(
        start=(span_starts - text_starts).astype(np.int32),
        end=(span_ends - text_starts).astype(np.int32),
    )

    items = [[]] * len(texts)
    match_bounds = np.searchsorted(starts, words.bounds)
    for row in np.flatnonzero(np.diff(match_bounds)):
        matched_windows = np.unique(matches[match_bounds[row] : match_bounds[row + 1]])
        low = index["item_bounds"][matched_windows]
        high = index["item_bounds"][matched_windows + 1]
        items[row] = np.unique(index["items"][concat_ranges(low, high - low)])
    items = pa.array(items, pa.list_(pa.int32()))

    return to_struct_array(
        n_words=np.diff(words.bounds),
        words=to_list_array(span_bounds, word_spans),
        spans=to_list_array(
            span_bounds, to_struct_array(**words.positions(span_starts, span_ends))
        ),
        item_ids=to_list_array(items.offsets, index["item_ids"].take(items.values)),
    )
