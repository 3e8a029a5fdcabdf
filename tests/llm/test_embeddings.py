"""Test near-duplicate detection on embeddings against exact all-pairs cosine similarity."""

from dataclasses import replace

import numpy as np
import pytest

from nightyield.llm import embeddings
from nightyield.llm.embeddings import SearchConfig, find_near_duplicate_vectors
from nightyield.llm.multi_index import MultiIndex, l2_normalize
from nightyield.operators import relational
from tests.building import INF, NAN, make_df, values
from tests.llm.building import find_components, sort_rows, with_colliding_columns


def table(rows, element_type: str = "float"):
    return with_colliding_columns(
        make_df(f"vec_id bigint, embedding array<{element_type}>", rows)
    )


def make_vectors_with_cosines(
    unit_vectors: np.ndarray, cosines: np.ndarray | float, rng: np.random.Generator
) -> np.ndarray:
    """Generate random unit vectors with the given cosine similarities to ``unit_vectors``."""
    noise = rng.standard_normal(unit_vectors.shape)
    cosines = np.reshape(cosines, (-1, 1))
    orthogonal = l2_normalize(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosines * unit_vectors + np.sqrt(1 - cosines**2) * orthogonal


def get_actual_and_expected_pairs(
    vectors: np.ndarray, search: SearchConfig
) -> tuple[list[tuple], list[tuple]]:
    rounded = vectors.astype(np.float32).astype(np.float64)
    norms = np.linalg.norm(rounded, axis=1)
    adjacency = rounded @ rounded.T / np.outer(norms, norms) >= search.threshold
    components = find_components(
        range(len(rounded)),
        ((a, b) for a, row in enumerate(adjacency) for b in row.nonzero()[0].tolist()),
    )
    expected = [
        (i, int(row.sum()) - 1, min(components[i]), i == min(components[i]))
        for i, row in enumerate(adjacency)
    ]
    return (
        values(find_near_duplicate_vectors(table(enumerate(rounded.tolist())), search)),
        expected,
    )


def test_nearest_cells_are_ordered_by_distance():
    unit_vectors = l2_normalize(np.random.default_rng(1).standard_normal((300, 9)))
    index = replace(MultiIndex.fit(unit_vectors, 6, 0.95, 0.9), probes=36)
    centroids = np.array(
        [
            np.append(first, second)
            for first in index.codebooks[0]
            for second in index.codebooks[1]
        ]
    )
    by_distance = np.linalg.norm(unit_vectors[:, None] - centroids, axis=2).argsort(
        axis=1
    )
    assert (index.nearest_cells(unit_vectors) == by_distance).all()
    assert (
        replace(index, probes=4).nearest_cells(unit_vectors) == by_distance[:, :4]
    ).all()


@pytest.mark.parametrize(
    "search",
    [SearchConfig(), SearchConfig(cell_rows=2)],
    ids=["production", "fine grid"],
)
def test_recall_near_threshold_meets_target_without_false_positives(spark, search):
    rng = np.random.default_rng(2)
    unit_vectors = l2_normalize(rng.standard_normal((1500, 64)))
    neighbours = make_vectors_with_cosines(
        unit_vectors, np.repeat([0.951, 0.949], [1000, 500]), rng
    )
    actual, expected = get_actual_and_expected_pairs(
        np.vstack([unit_vectors, 3 * neighbours]), search
    )
    assert all(
        row == expected_row or row == (row[0], 0, row[0], True)
        for row, expected_row in zip(actual, expected, strict=True)
    )
    assert all(actual[i][1] == actual[i + 1500][1] for i in range(1500))
    assert sum(row[1] for row in actual) >= 0.96 * sum(row[1] for row in expected) > 0


def test_skewed_cells_are_tiled_without_broadcast_and_keep_all_matches(
    spark, monkeypatch
):
    rng = np.random.default_rng(3)
    centre = l2_normalize(rng.standard_normal((1, 12)))
    # Build a cluster with a dense core where only some pairs match, plus exact duplicates of a few vectors.
    cluster = make_vectors_with_cosines(
        centre.repeat(300, axis=0), rng.uniform(0.93, 0.9999, 300), rng
    )
    vectors = rng.permutation(
        np.vstack(
            [cluster, cluster[:5].repeat(20, axis=0), rng.standard_normal((300, 12))]
        )
    )
    original_fit = embeddings._fit

    def fit_with_exhaustive_probing(*args) -> tuple[MultiIndex, np.ndarray]:
        index, hubs = original_fit(*args)
        return replace(index, probes=index.cell_count), hubs

    monkeypatch.setattr(relational, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(embeddings, "_fit", fit_with_exhaustive_probing)
    actual, expected = get_actual_and_expected_pairs(
        vectors, SearchConfig(cell_rows=200, tile_rows=25)
    )
    assert actual == expected


def test_cost_scales_at_most_linearly_with_near_duplicate_cluster_size(
    spark, monkeypatch
):
    original_tiles = embeddings._tiles
    tile_row_counts = []

    def spy_on_tiles(*args):
        tile_row_counts[-1] += original_tiles(*args).count()
        return original_tiles(*args)

    monkeypatch.setattr(embeddings, "_tiles", spy_on_tiles)
    for size in (800, 3200):
        rng = np.random.default_rng(4)
        random_vectors = rng.standard_normal((400, 32))
        tile_row_counts.append(0)
        near_duplicates = make_vectors_with_cosines(
            l2_normalize(random_vectors[:1]).repeat(size, axis=0), 0.998, rng
        )
        actual, expected = get_actual_and_expected_pairs(
            np.vstack([random_vectors, near_duplicates]),
            SearchConfig(cell_rows=10_000, tile_rows=100),
        )
        assert actual == expected
    assert tile_row_counts[1] < 4 * tile_row_counts[0]


def test_invalid_vectors_never_match_and_duplicate_rows_match_each_other(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, None],
        [NAN, 1.0],
        [INF, 1.0],
        [-INF, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, None),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (None, [2.0, 2.0]),
    ]
    rows += [
        (22, [-1.0, -1.0]),
        (23, [1.0, 1.0, 0.0]),
        (23, [1.0, 1.0, 0.0]),
        (24, [5.0]),
        (25, [0.5]),
    ]
    expected = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(len(invalid_vectors)), None, 22]
    ]
    expected += [
        (20, 2, 20, True),
        (21, 2, 20, False),
        (None, 2, 20, False),
        (24, 1, 24, True),
        (25, 1, 24, False),
    ]
    assert values(find_near_duplicate_vectors(table(rows, "double"))) == sort_rows(
        [*expected, *[(23, 1, 23, True)] * 2]
    )


def test_handles_fewer_than_two_valid_vectors(spark):
    assert values(find_near_duplicate_vectors(table([]))) == []
    assert values(find_near_duplicate_vectors(table([(1, [3.0]), (2, None)]))) == [
        (1, 0, 1, True),
        (2, 0, 2, True),
    ]
    with pytest.raises(ValueError, match="threshold"):
        SearchConfig(threshold=0)
