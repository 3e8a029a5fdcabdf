"""Tests for shuffling into shards: exact shard sizes, row preservation and uniform randomness."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from nightyield.llm import sharding
from nightyield.llm.sharding import (
    communication_matrix,
    shuffle_into_shards,
    write_shards,
)
from tests.building import values
from tests.llm.building import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    preserves_colliding_columns,
)

pytestmark = pytest.mark.usefixtures("spark")


def test_every_row_gets_a_unique_slot_including_duplicates():
    rows = [*EDGE_CASE_ROWS, (1, "long" * 200_000), *[(2, "copy")] * 200]
    shuffled_df = shuffle_into_shards(
        shuffle_into_shards(make_documents(rows), 2), 7, block_rows=8
    )
    assignments = values(shuffled_df, "shard", "slot", "doc_id", "text")
    assert preserves_colliding_columns(shuffled_df) and sort_rows(
        row[2:] for row in assignments
    ) == sort_rows(rows)
    assert [row[:2] for row in assignments] == [
        (shard, slot) for shard in range(7) for slot in range(30 - (shard == 6))
    ]


def test_shuffle_is_deterministic_per_seed_and_uncorrelated_with_input_order(
    spark, tmp_path
):
    ids_df = spark.range(6000, numPartitions=5)
    write_shards(ids_df, str(tmp_path / "shards"), 4, seed=1)
    written_rows = values(
        spark.read.parquet(str(tmp_path / "shards")), "id", "shard", "slot"
    )
    assert (
        written_rows
        == values(shuffle_into_shards(ids_df, 4, seed=1))
        != values(shuffle_into_shards(ids_df, 4, seed=2))
    )
    row_id, shard, slot = np.array(written_rows).T
    assert (
        np.abs(np.corrcoef([row_id, row_id % 1200, shard, slot])[:2, 2:]).max() < 0.05
    )


def test_shards_are_written_as_few_files_in_slot_order(spark, tmp_path):
    write_shards(spark.range(15_000, numPartitions=4), str(tmp_path / "shards"), 3)
    shard_files = [
        sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        for shard in range(3)
    ]
    assert (
        3
        < sum(map(len, shard_files))
        < 3 + int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    for files in shard_files:
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(5_000))


def test_large_shard_count_respects_matrix_limit_and_keeps_exact_sizes(
    spark, monkeypatch
):
    matrices, sample_matrix = [], communication_matrix
    monkeypatch.setattr(sharding, "MATRIX_CELLS", 100)
    monkeypatch.setattr(
        sharding,
        "communication_matrix",
        lambda *args: matrices.append(sample_matrix(*args)) or matrices[-1],
    )
    assignments = values(
        shuffle_into_shards(spark.range(20_003, numPartitions=14), 1000),
        "shard",
        "slot",
        "id",
    )
    assert matrices[0].shape == (14, 7)
    assert [row[:2] for row in assignments] == [
        (shard, slot) for shard in range(1000) for slot in range(20 + (shard < 3))
    ]
    ids = np.array([row[2] for row in assignments])
    assert (
        sorted(ids) == list(range(20_003))
        and abs(np.corrcoef(ids, range(20_003))[0, 1]) < 0.03
    )
    # All six orderings of three consecutive rows should be about equally frequent.
    _, counts = np.unique(
        ids[:19_998].reshape(-1, 3).argsort(axis=1), axis=0, return_counts=True
    )
    assert len(counts) == 6 and np.abs(counts - 1111).max() < 125


@pytest.mark.parametrize("unit", [10, 10**10])
def test_communication_matrix_has_exact_marginals_and_hypergeometric_cells(unit):
    row_sums = [3 * unit, 0, 5 * unit]
    column_sums = [2 * unit, 6 * unit]
    rng = np.random.default_rng(1)
    samples = np.array(
        [communication_matrix(row_sums, column_sums, rng) for _ in range(3000)]
    )
    assert (
        (samples.sum(axis=2) == row_sums).all()
        and (samples.sum(axis=1) == column_sums).all()
        and samples.min() >= 0
    )
    z_scores = (samples[:, 0, 0] - 3 * unit / 4) / np.sqrt(
        3 * unit * (1 / 4) * (3 / 4) * 5 * unit / (8 * unit - 1)
    )
    assert abs(z_scores.mean()) < 0.07 and abs(z_scores.std() - 1) < 0.05


def test_handles_fewer_rows_than_shards():
    assert values(
        shuffle_into_shards(make_documents(EDGE_CASE_ROWS[:2]), 40), "shard", "slot"
    ) == [(0, 0), (1, 0)]
    assert values(shuffle_into_shards(make_documents([]), 40), "shard") == []
