"""Count tokens per document without encoding the documents to token ids.

A tokenizer splits text into pre-tokens, then splits each pre-token into pieces independently. Piece counts are
therefore computed once per distinct pre-token in the corpus, joined to its per-document frequencies, and summed.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    coalesce,
    col,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
)

from nightyield.llm.batches import (
    SLICE_BYTES,
    to_list_array,
    map_text_slices,
    bounds_to_row_indices,
    slice_texts,
    sanitize_utf8,
)
from nightyield.llm.frames import materialise
from nightyield.llm.tokenizing import (
    BatchTokenizer,
    load_tokenizer,
    resolve_tokenizer_path,
)
from nightyield.session import tune_session

COUNTING_TOKENIZER = "word_bpe_49k.json"

# Maximum number of tokens that fit in one training sequence.
TOKEN_LIMIT = 2048

# Broadcast up to this many of the most common short pre-tokens. These hot keys account for most of the join.
MAX_COMMON_PRE_TOKENS = 100_000
_MAX_COMMON_PRE_TOKEN_BYTES = 64

# Each row is either document metadata or a partial posting list: a pre-token, ``documents`` and ``frequencies``.
_INVERTED_INDEX_SCHEMA = "document long, doc_id long, n_bytes long, pre_token string, documents array<long>, frequencies array<int>"


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``TOKEN_LIMIT``."""
    tune_session(spark)
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    counts = count_tokens(documents, resolve_tokenizer_path(COUNTING_TOKENIZER))
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def count_tokens(
    documents: DataFrame, tokenizer_path: str, common: int = MAX_COMMON_PRE_TOKENS
) -> DataFrame:
    """Return ``doc_id``, the UTF-8 size ``n_bytes`` and the exact token count ``n_tokens`` for each row.

    Null texts are treated as empty, and long texts are not truncated. Duplicate rows and null ids each produce
    their own output row, extra columns are ignored, and empty input produces an empty result.
    """
    tokenizer = load_tokenizer(documents.sparkSession, tokenizer_path)
    row_id = monotonically_increasing_id().alias("document")
    with_row_ids = documents.select(
        row_id, col("doc_id").cast("long"), sanitize_utf8("text").alias("text")
    )
    # Metadata and posting rows are materialised by the same task attempt, so their row ids are consistent.
    index = materialise(
        with_row_ids.mapInArrow(
            partial(_build_inverted_index, tokenizer=tokenizer), _INVERTED_INDEX_SCHEMA
        )
    )
    postings = index.filter(col("pre_token").isNotNull()).select(
        "pre_token", "documents", "frequencies"
    )
    piece_count = map_text_slices("pre_token", tokenizer.count_pieces, "int")
    lexicon = materialise(
        postings.groupBy("pre_token").count().withColumn("pieces", piece_count)
    )

    short_pre_tokens = lexicon.filter(
        octet_length("pre_token") <= _MAX_COMMON_PRE_TOKEN_BYTES
    )
    hot_keys = broadcast(
        short_pre_tokens.orderBy(desc("count"), "pre_token").limit(common).drop("count")
    )
    rare_postings = postings.join(hot_keys, "pre_token", "left_anti").join(
        lexicon.drop("count"), "pre_token"
    )
    joined = postings.join(hot_keys, "pre_token").unionByName(rare_postings)
    exploded = joined.select(
        "pieces",
        inline(arrays_zip("documents", "frequencies")).alias("document", "frequency"),
    )
    totals = exploded.groupBy("document").agg(
        F.sum(col("pieces").cast("long") * col("frequency")).alias("n_tokens")
    )

    document_counts = index.filter(col("pre_token").isNull()).join(
        totals, "document", "left"
    )
    return document_counts.select(
        "doc_id", "n_bytes", coalesce("n_tokens", lit(0)).alias("n_tokens")
    )


def _build_inverted_index(
    batches: Iterator[pa.RecordBatch], tokenizer: BatchTokenizer
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slice_texts(batch["text"], 2 * SLICE_BYTES):
            rows = batch[: len(texts)]
            batch = batch[len(texts) :]
            pre_tokens = tokenizer.pre_tokens(texts)
            encoded = pre_tokens.values.dictionary_encode()
            posting_keys = encoded.indices.to_numpy().astype(np.int64) * len(
                texts
            ) + bounds_to_row_indices(pre_tokens.offsets.to_numpy())
            posting_keys, frequencies = np.unique(posting_keys, return_counts=True)
            bounds = np.searchsorted(
                posting_keys, np.arange(len(encoded.dictionary) + 1) * len(texts)
            )

            metadata = {
                "document": rows["document"],
                "doc_id": rows["doc_id"],
                "n_bytes": pc.binary_length(texts),
            }
            postings = {
                "pre_token": encoded.dictionary,
                "documents": to_list_array(
                    bounds, rows["document"].to_numpy()[posting_keys % len(texts)]
                ),
                "frequencies": to_list_array(bounds, frequencies.astype(np.int32)),
            }
            yield from pa.concat_tables(
                [pa.table(metadata), pa.table(postings)], promote_options="default"
            ).to_batches()
