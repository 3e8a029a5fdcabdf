"""Test token alignment against the two tokenizer libraries and a byte-by-byte reference."""

import hashlib
import random
from collections import Counter
from functools import cache
from itertools import accumulate

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from nightyield.llm import alignment
from nightyield.llm.alignment import (
    align_tokens,
    partition_merge_path,
    find_token_overlaps,
    count_token_pairs,
    with_corpus_support,
)
from nightyield.llm.tokenizing import resolve_tokenizer_path
from tests.building import values
from tests.comparing import data_dir
from tests.llm.building import EDGE_CASE_ROWS, make_documents, sort_rows, random_text

TOKENIZER_PATHS = [
    resolve_tokenizer_path(name)
    for name in (alignment.TOKENIZER_A, alignment.TOKENIZER_B)
]

# Synthetic edge cases: special tokens, SentencePiece's space marker, whitespace runs and multi-token characters.
TEXTS = [
    "a <|endoftext|> <s></s> <unk> <0x41>",
    "one▁mark",
    "  two  spaces \n\n\tit's 12,345. ",
    "🙂東京 ﬁ\r\n",
    " ",
]
ROWS = [
    *enumerate(
        [
            *TEXTS,
            *(random_text(seed % 7, 60 + seed) for seed in range(12)),
            random_text(20, 250_000),
        ]
    ),
    *EDGE_CASE_ROWS,
]


def reference_links(
    a_sizes: list[int], b_sizes: list[int]
) -> list[tuple[int, int, int]]:
    """Map each byte to its A token, B token and group, and return the distinct index triples."""
    a, b = (
        [i for i, size in enumerate(sizes) for _ in range(size)]
        for sizes in (a_sizes, b_sizes)
    )
    shared_boundaries = set(accumulate(a_sizes)) & set(accumulate(b_sizes))
    return sorted(
        set(
            zip(
                a,
                b,
                accumulate(
                    int(offset in shared_boundaries) for offset in range(len(a))
                ),
                strict=True,
            )
        )
    )


@cache
def tokenizers() -> tuple[Tokenizer, SentencePieceProcessor]:
    tokenizer_a = Tokenizer.from_file(TOKENIZER_PATHS[0])
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(model_file=TOKENIZER_PATHS[1])


@cache
def plain_alignment(
    text: str | None,
) -> tuple[list[int], list[int], list[tuple[int, int, int]], str]:
    """Return the reference token ids for A and B, the alignment links and the serialised groups."""
    tokenizer_a, tokenizer_b = tokenizers()
    b_ids = tokenizer_b.encode(text or "")
    pieces = [
        (tokenizer_b.id_to_piece(token), tokenizer_b.is_byte(token)) for token in b_ids
    ]
    piece_bytes = [
        bytes([int(piece[1:-1], 16)]) if is_byte else piece.replace("▁", " ").encode()
        for piece, is_byte in pieces
    ]
    if not text or b"".join(piece_bytes) != f" {text}".encode():
        return [], [], [], ""
    encoded = tokenizer_a.encode(f" {text}", add_special_tokens=False)
    a_ids = encoded.ids
    links = reference_links(list(map(len, encoded.tokens)), list(map(len, piece_bytes)))
    groups = {}
    for a_index, b_index, group in links:
        a_tokens, b_tokens = groups.setdefault(group, ({}, {}))
        a_tokens[a_index], b_tokens[b_index] = str(a_ids[a_index]), str(b_ids[b_index])
    serialised = ";".join(
        "|".join(",".join(side.values()) for side in sides) for sides in groups.values()
    )
    return a_ids, b_ids, links, serialised


def reference_summary(rows: list[tuple]) -> list[tuple]:
    aligned = [plain_alignment(text) for _, text in rows]
    pairs = [
        [(a[a_index], b[b_index]) for a_index, b_index, _ in links]
        for a, b, links, _ in aligned
    ]
    counts = Counter(pair for doc_pairs in pairs for pair in set(doc_pairs))
    max_counts = Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    return sort_rows(
        (
            *(doc_id, len(a), len(b), groups.count("|"), len(links)),
            sum(counts[pair] == max_counts[pair[0]] for pair in doc_pairs),
            sum(counts[pair] for pair in doc_pairs),
            groups and hashlib.sha256(groups.encode()).hexdigest(),
        )
        for (doc_id, _), (a, b, links, groups), doc_pairs in zip(rows, aligned, pairs)
    )


@pytest.mark.parametrize("piece_steps", [1, 2, 3, 7, 64, 1000])
def test_merge_path_partitions_are_balanced_and_yield_the_same_groups(piece_steps):
    rng = random.Random(piece_steps)
    boundaries = [
        [[*sorted(rng.sample(range(1, 90), rng.randint(0, 80))), 90] for _ in "ab"]
        for _ in range(50)
    ]
    # Add a case where one group spans every partition, and a case with identical token boundaries.
    boundaries += [[[*range(1, 90, 2), 90], range(2, 91, 2)], [range(1, 91)] * 2]
    for a_ends, b_ends in (map(np.array, pair) for pair in boundaries):
        merged = sorted([(end, "a") for end in a_ends] + [(end, "b") for end in b_ends])
        prefix_counts = [
            Counter(side for _, side in merged[:i])
            for i in range(0, len(merged), piece_steps)
        ]
        assert list(zip(*partition_merge_path(a_ends, b_ends, piece_steps))) == [
            (counts["a"], counts["b"]) for counts in prefix_counts
        ]
        expected = reference_links(
            np.diff(a_ends, prepend=0).tolist(), np.diff(b_ends, prepend=0).tolist()
        )
        assert list(zip(*find_token_overlaps(a_ends, b_ends, piece_steps))) == expected


def test_alignment_matches_reference_for_edge_cases_and_long_texts(spark):
    expected = []
    for doc_id, text in ROWS:
        a_ids, b_ids, links, groups = plain_alignment(text)
        expected.append(
            (
                doc_id,
                a_ids,
                b_ids,
                [link[0] for link in links],
                [link[1] for link in links],
                groups,
            )
        )
    actual = values(
        align_tokens(make_documents(ROWS), *TOKENIZER_PATHS),
        "doc_id",
        "a_ids",
        "b_ids",
        "link_a",
        "link_b",
        "groups",
    )
    assert actual == sort_rows(expected)
    assert [row[0] for row in actual if not row[1]] == [1, 900, 901]


@pytest.mark.parametrize("common", [alignment.MAX_COMMON_PAIRS, 10])
def test_support_is_the_same_whether_pairs_are_broadcast_or_shuffled(spark, common):
    aligned_df = align_tokens(make_documents(ROWS), *TOKENIZER_PATHS).select(
        "doc_id", "pairs", "pair_links"
    )
    expected = sort_rows((row[0], *row[5:7]) for row in reference_summary(ROWS))
    assert values(with_corpus_support(aligned_df, common)) == expected


def test_token_pairs_are_counted_once_per_row(spark):
    (a_id,), (b_id,), *_ = plain_alignment("the")
    aligned_df = align_tokens(
        make_documents([(1, "the the the"), (2, "the"), (2, "the")]), *TOKENIZER_PATHS
    )
    assert values(
        count_token_pairs(aligned_df), "a_id", "b_id", "count", "is_best"
    ) == [(a_id, b_id, 3, True)]


def test_handles_empty_input_and_null_text(spark):
    assert (
        values(with_corpus_support(align_tokens(make_documents([]), *TOKENIZER_PATHS)))
        == []
    )
    aligned_df = align_tokens(make_documents([(1, None)]), *TOKENIZER_PATHS)
    assert values(with_corpus_support(aligned_df)) == [(1, [], [], [], [], 0, "", 0, 0)]


def test_token_alignment_job_matches_reference(spark):
    input_dir = data_dir("sf0.001")
    rows = values(
        spark.read.parquet(f"{input_dir}/documents.parquet"), "doc_id", "text"
    )
    assert values(alignment.token_alignment(spark, input_dir)) == reference_summary(
        rows
    )
