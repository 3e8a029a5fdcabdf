"""Generate a dirty copy of the input tables for tests, with synthetic nulls, invalid values, duplicates and a hot key."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.building import INF, NAN

# Table name -> (non-nullable columns, deduplication key columns).
_INPUT_CONSTRAINTS = {
    "calendar_snapshots": (["listing_id", "source_file"], []),
    "listing_snapshots": (["id", "source_file"], ["id", "source_file"]),
    "listing_history": (
        ["id", "year_month", "scraped_date", "booked"],
        ["id", "year_month", "scraped_date"],
    ),
    "price_requests": (
        ["request_id", "requested_at", "id", "year_month"],
        ["request_id"],
    ),
    "candidate_scores": (["id", "year_month", "price_rate"], []),
    "run_predictions": (["run_id"], []),
    "model_tracker": (["experiment_id", "submission_id", "datetime"], []),
    "tracker_deletions": (["experiment_id", "submission_id"], []),
}
_DIRTY_VALUES = {
    pa.string(): [
        None,
        "",
        " ",
        "NaN",
        "2020-1-5",
        "2020-02-30",
        " t",
        "$1,2,3.5",
        "Ö'\"\n,",
    ],
    pa.float64(): [None, NAN, INF, -INF, 0.0, -1.0, 0.5],
}


def write_dirty_copy(source_dir: str, target_dir: Path) -> str:
    """Write a dirty copy of the tables in ``source_dir`` to ``target_dir`` and return the output path."""
    rng = random.Random(8)
    for name in ("snapshot_files", "model_runs"):
        pq.write_table(
            pq.read_table(f"{source_dir}/{name}.parquet"),
            target_dir / f"{name}.parquet",
        )
    for name, (non_null_columns, key_columns) in _INPUT_CONSTRAINTS.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        if key_columns:
            rows = list(
                {
                    tuple(row[column] for column in key_columns): row for row in rows
                }.values()
            )
        for row in rows:
            for field in table.schema:
                if field.name not in non_null_columns and rng.random() < 0.015:
                    row[field.name] = rng.choice(_DIRTY_VALUES.get(field.type, [None]))
        rows += rng.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 2)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema),
            target_dir / f"{name}.parquet",
            row_group_size=5000,
        )
    return str(target_dir)
