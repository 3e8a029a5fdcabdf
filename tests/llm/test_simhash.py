"""Tests for SimHash fingerprints, the Gray-order index and near-duplicate groups against brute-force references."""

import random
from itertools import combinations

import numpy as np
import pytest

from nightyield.llm.simhash import (
    GrayIndex,
    drop_near_duplicates,
    gray_rank,
    find_near_duplicate_groups,
    find_near_duplicate_edges,
)
from tests.building import make_df, values
from tests.llm.brute_force import simhash
from tests.llm.building import (
    EDGE_CASE_ROWS,
    make_documents,
    replace_words,
    find_components,
    sort_rows,
    preserves_colliding_columns,
    random_text,
)

pytestmark = pytest.mark.usefixtures("spark")

ROWS = [
    *(
        (i, replace_words(random_text(i % 3, 400), *range(0, 40 * (i // 3), 40)))
        for i in range(30)
    ),
    (40, random_text(0, 400).replace("a", "A").replace(" ", " \n")),
    (41, random_text(7, 120_000)),
    (None, random_text(1, 400)),
    *EDGE_CASE_ROWS,
]


def reference_hamming_pairs(hashes, max_distance: int = 3) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(sorted(hashes), 2)
        if (a ^ b).bit_count() <= max_distance
    ]


def make_clustered_hashes(count: int) -> list[int]:
    rng = random.Random(count)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for _ in range(count)
    )
    return list({rng.choice(centres) ^ mask for mask in flip_masks})


def test_gray_rank_inverts_gray_code():
    ranks = np.array([0, 1, 2, 77, 2**63, 2**64 - 1], np.uint64)
    assert gray_rank(ranks ^ (ranks >> 1)).tolist() == ranks.tolist()


@pytest.mark.parametrize("distance", [0, 3, 6])
def test_index_finds_each_near_pair_within_a_group_once(distance):
    hashes = make_clustered_hashes(1200)
    index = GrayIndex(np.array(hashes, np.uint64), np.array([0, 1, 6, len(hashes)]))
    actual = [
        sorted(pair)
        for pair_indices in index.near_pairs(distance)
        for pair in index.codes[np.stack(pair_indices).T].tolist()
    ]
    assert sorted(map(tuple, actual)) == sorted(
        reference_hamming_pairs(hashes[1:6], distance)
        + reference_hamming_pairs(hashes[6:], distance)
    )


def test_splitting_oversized_blocks_preserves_connected_components():
    hashes = make_clustered_hashes(500)
    signed_df = make_df(
        "fingerprint bigint",
        [(fingerprint - (fingerprint >> 63 << 64),) for fingerprint in hashes],
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in values(find_near_duplicate_edges(signed_df, block_size=40))
    ]
    assert find_components(hashes, edges) == find_components(
        hashes, reference_hamming_pairs(hashes)
    )


@pytest.fixture(scope="module")
def expected() -> list[tuple]:
    """Return the expected (doc_id, fingerprint, group) for each row."""
    hashes = [simhash(text) for _, text in ROWS]
    groups = find_components(hashes, reference_hamming_pairs(set(hashes)))
    assert 1 < max(map(len, groups.values()))
    return [
        (doc_id, fingerprint, groups[fingerprint])
        for (doc_id, _), fingerprint in zip(ROWS, hashes)
    ]


def min_doc_id(group: frozenset, expected: list[tuple]) -> int | None:
    return min(
        (
            doc_id
            for doc_id, _, doc_group in expected
            if doc_group == group and doc_id is not None
        ),
        default=None,
    )


def test_assigns_fingerprint_and_min_doc_id_of_group_to_each_row(expected):
    actual = [
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in find_near_duplicate_groups(
            make_documents(ROWS)
        ).collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, fingerprint, min_doc_id(group, expected))
        for doc_id, fingerprint, group in expected
    )


def test_deduplication_keeps_one_row_per_group(expected):
    deduplicated_df = drop_near_duplicates(make_documents(ROWS))
    rows = values(deduplicated_df, "doc_id", "text")
    assert preserves_colliding_columns(deduplicated_df) and set(rows) <= set(ROWS)
    assert [row[:1] for row in rows] == sort_rows(
        (min_doc_id(group, expected),) for group in {row[2] for row in expected}
    )


def test_deduplication_handles_empty_input():
    assert drop_near_duplicates(make_documents([])).isEmpty()
