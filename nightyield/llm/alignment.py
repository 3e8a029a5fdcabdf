"""Align the tokens of two tokenizers by byte overlap, for cross-tokenizer distillation.

Tokenizers A and B split the same bytes, so aligning them amounts to merging two sorted lists of token end offsets.
The merge follows Odeh, Green, Mwassi, Shmueli and Birk, "Merge path" (2012). Binary searches along evenly spaced
diagonals partition it into segments of equal work, regardless of document boundaries. The segments are independent,
so each step is vectorised across all of them, and one very long text takes no more steps than many short ones.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    monotonically_increasing_id,
    posexplode,
    sha2,
    shiftright,
    size,
    struct,
    try_validate_utf8,
    when,
)

from nightyield.llm.batches import (
    SLICE_BYTES,
    sizes_to_bounds,
    to_list_array,
    pad_texts,
    slice_by_weight,
    slice_texts,
    utf8_buffers,
)
from nightyield.llm.frames import materialise
from nightyield.llm.tokenizing import (
    BatchTokenizer,
    load_tokenizer,
    resolve_tokenizer_path,
)
from nightyield.session import tune_session

TOKENIZER_A = "byte_bpe_50k.json"
TOKENIZER_B = "piece_bpe_32k.model"

# Number of token end offsets processed per merge segment. Does not affect the results.
MERGE_SEGMENT_STEPS = 100

# Number of most frequent id pairs to broadcast (about 12 MB). These include all hot keys.
MAX_COMMON_PAIRS = 500_000

# An id pair is packed into one integer as (a_id << PAIR_BITS) | b_id.
PAIR_BITS = 21

_ALIGNMENT_SCHEMA = """
    doc_id long, a_ids array<int>, b_ids array<int>, link_a array<int>, link_b array<int>, n_groups long,
    groups string, pairs array<long>, pair_links array<int>
"""


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's token alignment and the corpus frequency of its token pairs."""
    tune_session(spark)
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    summaries = align_tokens(
        documents,
        resolve_tokenizer_path(TOKENIZER_A),
        resolve_tokenizer_path(TOKENIZER_B),
    ).select(
        "doc_id",
        size("a_ids").cast("long").alias("n_a"),
        size("b_ids").cast("long").alias("n_b"),
        "n_groups",
        size("link_a").cast("long").alias("n_links"),
        when(col("n_groups") > 0, sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256"),
        "pairs",
        "pair_links",
    )
    with_support = with_corpus_support(summaries)
    return with_support.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def align_tokens(
    documents: DataFrame,
    a_path: str,
    b_path: str,
    segment_steps: int = MERGE_SEGMENT_STEPS,
) -> DataFrame:
    """Tokenize each text, prefixed with a space, with both tokenizers and align the tokens. Requires no shuffle.

    Output columns, in addition to ``doc_id``:

    - ``a_ids``, ``b_ids``: the token ids. No special tokens are added, and any in the input are treated as plain text.
    - ``link_a``, ``link_b``: the token positions of each link (two tokens whose bytes overlap), in order.
    - ``n_groups``, ``groups``: the spans between shared token boundaries, formatted as ``a1,a2|b1;a3|b2,b3``.
    - ``pairs``, ``pair_links``: the distinct linked id pairs, and the number of links for each.

    A text yields no tokens if it is null or empty, or if either tokenizer fails to round-trip its bytes exactly. All
    other texts are aligned without truncation. Duplicate rows and null ids are preserved, extra columns are ignored,
    and empty input produces empty output.
    """
    if segment_steps < 1:
        raise ValueError("piece_steps must be at least 1")
    tokenizers = (
        load_tokenizer(documents.sparkSession, path, special_tokens=False)
        for path in (a_path, b_path)
    )
    texts = documents.select(
        col("doc_id").cast("long"), try_validate_utf8(col("text").cast("string"))
    )
    return texts.toDF("doc_id", "text").mapInArrow(
        partial(_align_batches, _Aligner(*tokenizers, segment_steps)), _ALIGNMENT_SCHEMA
    )


def count_token_pairs(aligned: DataFrame) -> DataFrame:
    """Count the rows containing each linked ``pair`` of ``a_id`` and ``b_id``.

    ``is_best`` flags the pairs with the highest ``count`` per ``a_id``, including ties. They map A's vocabulary to B's.
    """
    counts = aligned.select(explode("pairs").alias("pair")).groupBy("pair").count()
    id_cols = {
        "a_id": shiftright("pair", PAIR_BITS),
        "b_id": col("pair") % (1 << PAIR_BITS),
    }
    # Each window partition has at most one row per id in B's vocabulary.
    max_count = F.max("count").over(Window.partitionBy("a_id"))
    counts_with_ids = counts.withColumns(
        {name: value.cast("int") for name, value in id_cols.items()}
    )
    return counts_with_ids.withColumn("is_best", col("count") == max_count)


def with_corpus_support(
    aligned: DataFrame, max_broadcast_pairs: int = MAX_COMMON_PAIRS
) -> DataFrame:
    """Replace the pair columns with ``n_best`` (links with a best pair) and ``count_sum`` (pair counts over all links).

    The input is materialised first, so drop unneeded columns beforehand. The ``max_broadcast_pairs`` most frequent
    pairs use a broadcast join. Only links with rarer pairs, if any, are shuffled.
    """
    passthrough = struct(
        *(aligned[f"`{name}`"] for name in aligned.drop("pairs", "pair_links").columns)
    ).alias("row")
    indexed = materialise(
        aligned.select(
            monotonically_increasing_id().alias("number"),
            passthrough,
            "pairs",
            "pair_links",
        )
    )
    counts = materialise(count_token_pairs(indexed).select("pair", "count", "is_best"))

    doc_pairs = indexed.select(
        "number", "pair_links", posexplode("pairs").alias("at", "pair")
    )
    doc_pairs = doc_pairs.select(
        "number", "pair", col("pair_links")[col("at")].alias("links")
    )
    top_pairs = broadcast(
        counts.orderBy(desc("count"), "pair").limit(max_broadcast_pairs)
    )
    joined = doc_pairs.join(top_pairs, "pair")
    if counts.count() > max_broadcast_pairs:
        joined = joined.unionByName(
            doc_pairs.join(top_pairs, "pair", "left_anti").join(counts, "pair")
        )
    totals = joined.groupBy("number").agg(
        F.sum(when(col("is_best"), col("links"))).alias("n_best"),
        F.sum(col("links") * col("count")).alias("count_sum"),
    )
    with_support = (
        indexed.select("number", "row")
        .join(totals, "number", "left")
        .fillna(0, ["n_best", "count_sum"])
    )
    return with_support.select("row.*", "n_best", "count_sum")


def partition_merge_path(
    a_ends: np.ndarray, b_ends: np.ndarray, segment_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each merge segment's start indices into ``a_ends`` and ``b_ends``. On ties, A comes first."""
    diagonals = np.arange(0, len(a_ends) + len(b_ends), segment_steps)
    low = np.maximum(diagonals - len(b_ends), 0)
    high = np.minimum(diagonals, len(a_ends))
    while len(active := np.flatnonzero(low < high)):
        mid = (low[active] + high[active]) // 2
        a_first = a_ends[mid] <= b_ends[diagonals[active] - mid - 1]
        low[active[a_first]], high[active[~a_first]] = mid[a_first] + 1, mid[~a_first]
    return low, diagonals - low


def find_token_overlaps(
    a_ends: np.ndarray, b_ends: np.ndarray, segment_steps: int = MERGE_SEGMENT_STEPS
) -> tuple[np.ndarray, ...]:
    """Return each link's A index, B index and group, given sorted end offsets for two tokenizations of the same bytes."""
    a_pos, b_pos = partition_merge_path(a_ends, b_ends, segment_steps)
    sentinels = np.full(segment_steps + 1, np.iinfo(np.int64).max)
    a_offsets, b_offsets = (
        np.concatenate([[0], ends, sentinels]) for ends in (a_ends, b_ends)
    )
    prev_end = np.maximum(a_offsets[a_pos], b_offsets[b_pos])
    a_indices, b_indices, group_ids = np.empty((3, segment_steps, len(a_pos)), np.int32)
    is_link = np.empty((segment_steps, len(a_pos)), bool)
    group_counts = np.zeros(len(a_pos), np.int32)
    for step in range(segment_steps):
        a_end = a_offsets[1:][a_pos]
        b_end = b_offsets[1:][b_pos]
        next_end = np.minimum(a_end, b_end)
        # When both tokens end at the same offset, B advances in a separate step that covers no bytes.
        a_indices[step], b_indices[step], group_ids[step], is_link[step] = (
            a_pos,
            b_pos,
            group_counts,
            (next_end > prev_end) & (a_pos < len(a_ends)),
        )
        group_counts += a_end == b_end
        advance_a = a_end <= b_end
        a_pos = a_pos + advance_a
        b_pos = b_pos + ~advance_a
        prev_end = next_end
    # Convert segment-local group ids to global ids. A segment's group 0 continues the previous unfinished group.
    group_ids += np.cumsum(group_counts, dtype=np.int32) - group_counts
    link_indices = np.flatnonzero(is_link.T)
    return tuple(
        matrix.T.ravel()[link_indices] for matrix in (a_indices, b_indices, group_ids)
    )


@dataclass(frozen=True)
class _Tokens:
    """One tokenizer's output for a slice of texts: token ``ids``, per-text ``bounds``, and slice-wide byte ``ends``."""

    ids: np.ndarray
    bounds: np.ndarray
    ends: np.ndarray


@dataclass
class _Aligner:
    a: BatchTokenizer
    b: BatchTokenizer
    piece_steps: int

    def tokenized(self, texts: pa.LargeStringArray) -> dict[str, pa.Array]:
        """Prefix non-empty texts with a space and return the texts with the token ids from both tokenizers."""
        prefixed = pc.if_else(pc.equal(texts, ""), texts, pad_texts(texts, " ", ""))
        a_ids, b_ids = (
            tokenizer.ids(texts if tokenizer.adds_space else prefixed)
            for tokenizer in (self.a, self.b)
        )
        return {
            "texts": prefixed.cast(pa.large_binary()),
            "a_ids": a_ids,
            "b_ids": b_ids,
        }

    def aligned(
        self, texts: pa.LargeBinaryArray, a_ids: pa.ListArray, b_ids: pa.ListArray
    ) -> dict[str, pa.Array]:
        """Align a slice of texts in a single merge, since every text ends on a token boundary for both tokenizers."""
        (a, a_valid), (b, b_valid) = _locate_tokens(
            self.a, a_ids, texts
        ), _locate_tokens(self.b, b_ids, texts)
        if not (is_valid := a_valid & b_valid).all():
            masked_ids = (
                pc.if_else(is_valid, ids, pa.scalar([], ids.type))
                for ids in (a_ids, b_ids)
            )
            return self.aligned(pc.if_else(is_valid, texts, b""), *masked_ids)
        link_a, link_b, group_ids = find_token_overlaps(
            a.ends, b.ends, self.piece_steps
        )
        link_bounds = np.searchsorted(link_a, a.bounds)
        link_counts = np.diff(link_bounds)

        last_links = np.flatnonzero(np.diff(group_ids, append=-1))
        a_group_offsets, b_group_offsets = (
            np.append(0, link[last_links] + 1) for link in (link_a, link_b)
        )
        group_bounds = np.searchsorted(a_group_offsets, a.bounds)

        row_prefixes = np.arange(len(texts) + 1) << 2 * PAIR_BITS
        packed_keys = (
            np.repeat(row_prefixes[:-1], link_counts)
            | a.ids[link_a].astype(np.int64) << PAIR_BITS
            | b.ids[link_b]
        )
        packed_keys, pair_counts = np.unique(packed_keys, return_counts=True)
        pair_bounds = np.searchsorted(packed_keys, row_prefixes)
        return {
            "a_ids": to_list_array(a.bounds, a.ids),
            "b_ids": to_list_array(b.bounds, b.ids),
            "link_a": to_list_array(
                link_bounds, link_a - np.repeat(a.bounds[:-1], link_counts)
            ),
            "link_b": to_list_array(
                link_bounds, link_b - np.repeat(b.bounds[:-1], link_counts)
            ),
            "n_groups": pa.array(np.diff(group_bounds)),
            "groups": self._written(a, b, a_group_offsets, b_group_offsets),
            "pairs": to_list_array(pair_bounds, packed_keys & (1 << 2 * PAIR_BITS) - 1),
            "pair_links": to_list_array(pair_bounds, pair_counts.astype(np.int32)),
        }

    @cached_property
    def _numerals(self) -> pa.LargeStringArray:
        """Lookup table of every token id as a decimal string, followed by each of the four possible separators."""
        vocab_size = max(len(tokenizer.token_bytes) for tokenizer in (self.a, self.b))
        return pa.array(
            [f"{id_}{sep}" for id_ in range(vocab_size) for sep in (",", "|", ";", "")],
            pa.large_string(),
        )

    def _written(
        self,
        a: _Tokens,
        b: _Tokens,
        a_group_offsets: np.ndarray,
        b_group_offsets: np.ndarray,
    ) -> pa.StringArray:
        """Format each text's groups as a string, given the groups' offsets into the tokens of A and B."""
        sizes = np.stack(
            [np.diff(a_group_offsets), np.diff(b_group_offsets)], axis=1
        ).ravel()
        is_a_token = np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)
        lookup_indices = np.empty(len(is_a_token), np.int32)
        bounds = a.bounds + b.bounds
        (
            lookup_indices[np.flatnonzero(is_a_token)],
            lookup_indices[np.flatnonzero(~is_a_token)],
        ) = (4 * a.ids, 4 * b.ids)
        lookup_indices[a_group_offsets[1:] + b_group_offsets[:-1] - 1] += 1
        lookup_indices[a_group_offsets[1:] + b_group_offsets[1:] - 1] += 2
        lookup_indices[bounds[bounds > 0] - 1] |= 3
        return _concat_row_bytes(self._numerals.take(lookup_indices), bounds).cast(
            pa.string()
        )


def _align_batches(
    aligner: _Aligner, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_ids = batch["doc_id"]
        # Tokenization benefits from large slices, but alignment needs about 100x the text size in memory.
        for texts in slice_texts(batch["text"], 2 * SLICE_BYTES):
            tokenized = pa.record_batch(
                {"doc_id": doc_ids[: len(texts)], **aligner.tokenized(texts)}
            )
            doc_ids = doc_ids[len(texts) :]
            for sub_batch in slice_by_weight(
                tokenized, pc.binary_length(texts).to_numpy(), SLICE_BYTES // 4
            ):
                yield pa.record_batch(
                    {
                        "doc_id": sub_batch["doc_id"],
                        **aligner.aligned(*sub_batch.columns[1:]),
                    }
                )


def _locate_tokens(
    tokenizer: BatchTokenizer, token_ids: pa.ListArray, texts: pa.LargeBinaryArray
) -> tuple[_Tokens, np.ndarray]:
    """Return the flattened tokens with their byte offsets, and a mask of the texts that round-trip exactly."""
    ids = token_ids.flatten().to_numpy()
    bounds = sizes_to_bounds(token_ids.value_lengths().to_numpy())
    token_bytes = tokenizer.token_bytes.take(ids)
    round_trips = pc.equal(_concat_row_bytes(token_bytes, bounds), texts).to_numpy(
        zero_copy_only=False
    )
    return (
        _Tokens(
            ids.astype(np.int32),
            bounds.astype(np.int32),
            utf8_buffers(token_bytes)[1][1:],
        ),
        round_trips,
    )


def _concat_row_bytes(parts: pa.Array, bounds: np.ndarray) -> pa.LargeBinaryArray:
    """Concatenate the strings in each row of a ragged array into one binary value."""
    data, offsets = utf8_buffers(parts)
    buffers = [None, pa.py_buffer(offsets[bounds]), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
