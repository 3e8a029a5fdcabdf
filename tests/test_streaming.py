"""Tests for streaming jobs: edge-case batches and recovery from a failure between a batch write and its checkpoint."""

from collections.abc import Callable, Sequence
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from nightyield.jobs.scoring import predict_demand
from nightyield.operators import relational
from nightyield.operators.calendar import (
    select_effective_rows,
    aggregate_monthly_calendar,
)
from nightyield.operators.history import build_model_features
from nightyield.schemas import CANDIDATE_SCORE_SCHEMA, RAW_CALENDAR_SCHEMA
from nightyield.sources.commits import CommitLog
from nightyield.sources.datasets import STREAM_SCHEMAS, stream_dataset
from nightyield.streaming import live as live_tables
from nightyield.streaming.scoring import (
    score_request_stream,
    maintain_best_prices,
    maintain_run_metrics,
)
from nightyield.streaming.snapshots import (
    get_file_log,
    ingest_calendar_files,
    maintain_lag_features,
    maintain_listings,
    maintain_monthly_calendar,
)
from tests.building import (
    NAN,
    FormulaModel,
    make_calendar_rows,
    clear_catalog,
    make_df,
    history,
    make_history_row,
    make_raw_calendar,
    make_raw_listings,
    make_request_row,
    make_requests,
    values,
    make_listing_row,
)


@pytest.fixture
def resume(spark, tmp_path, configure):
    """Return a runner that appends batches to the source and processes all pending files, one per micro-batch."""
    configure("spark.sql.shuffle.partitions", 2)
    source_path = str(tmp_path / "source")
    job_path = str(tmp_path / "job")

    def run(job: Callable, dataset: str, batches: Sequence[DataFrame]) -> DataFrame:
        for batch_df in batches:
            batch_df.coalesce(1).write.parquet(source_path, mode="append")
        return job(
            stream_dataset(spark, source_path, dataset, files_per_batch=1),
            folder=job_path,
        ).result()

    return run


@pytest.fixture
def feed(resume, monkeypatch):
    """Return a runner that processes batches in order, with one simulated crash and restart.

    The crash occurs right after the first commit of the second batch, and the catalog is cleared
    before the restart. Tables are compacted every two batches.
    """
    monkeypatch.setattr(live_tables, "COMPACT_EVERY", 2)
    original_commit = CommitLog.commit

    def commit_then_fail(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise InterruptedError("stopped for the test")

    def run(job: Callable, dataset: str, batches: Sequence[DataFrame]) -> DataFrame:
        resume(job, dataset, batches[:1])
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped for the test"
        ):
            patch.setattr(CommitLog, "commit", commit_then_fail)
            resume(job, dataset, batches[1:])
        clear_catalog()
        return resume(job, dataset, [])

    return run


@pytest.fixture
def written_by(spark, resume):
    """Return a runner that processes one more batch and reads the rows it wrote to the job's table.

    The runner asserts that the table still references all previously written files.
    """

    def run(job: Callable, dataset: str, batch_df: DataFrame) -> DataFrame:
        files_before = set(resume(job, dataset, []).inputFiles())
        files_after = set(resume(job, dataset, [batch_df]).inputFiles())
        assert files_before < files_after
        return spark.read.parquet(*files_after - files_before)

    return run


def test_files_are_ingested_once_and_rejections_are_logged(spark, feed, tmp_path):
    valid_csv = (
        ",".join(RAW_CALENDAR_SCHEMA) + "\n1,2020-01-02,t,$1,$1\n1,2020-01-02,t,$1,$1\n"
    )
    reordered_csv = (
        "extra,adjusted_price,price,available,date,listing_id\nx,$2,$2,f,2020-02-01,2\n"
    )
    batches = [
        [
            ("calendar_a.csv", valid_csv),
            ("calendar_a.csv", valid_csv),
            ("calendar_b.csv", "listing_id\n2\n"),
        ],
        [("calendar_a.csv", valid_csv), ("calendar_b.csv", reordered_csv)],
        [("notes.txt", valid_csv)],
    ]
    batch_dfs = [make_df("file_name string, body string", rows) for rows in batches]
    raw_df = feed(ingest_calendar_files, "snapshot_files", batch_dfs)
    assert values(raw_df, "listing_id", "scraped_date") == [
        (1, date(2020, 1, 2))
    ] * 2 + [(2, date(2020, 2, 1))]
    assert values(
        get_file_log(spark, str(tmp_path / "job")).read(), "file_name", "status"
    ) == [
        ("calendar_a.csv", "ok"),
        ("calendar_b.csv", "missing_columns"),
        ("calendar_b.csv", "ok"),
    ]


def test_monthly_calendar_matches_batch_result_as_files_arrive_and_snapshot_dates_change(
    feed,
):
    batches = [
        [
            *make_calendar_rows("a", 1, "2020-01-20", 80, 10, "f"),
            *make_calendar_rows("a", 2, "2020-01-20", 80, 10, "f"),
        ],
        make_calendar_rows("b", 1, "2020-01-30", 60, 20)
        + make_calendar_rows("b", 4, "2020-01-30", 9, 20)
        + make_calendar_rows("c", 1, "2020-03-10", 40, 30),
        [(1, "junk", "t", "$1", "$1", "undated")],
        make_calendar_rows("b", 3, "2020-01-05", 3, 25)
        + make_calendar_rows("c", 5, "2020-03-12", 40, 35)
        + make_calendar_rows("c", 1, "2020-03-10", 9, 99),
    ]
    result_df = feed(
        maintain_monthly_calendar,
        "calendar_snapshots",
        [make_raw_calendar(rows) for rows in batches],
    )
    assert values(result_df) == values(
        aggregate_monthly_calendar(
            select_effective_rows(make_raw_calendar(sum(batches, [])))
        )
    )
    assert 4 not in {row[0] for row in values(result_df)}


def test_late_arriving_older_snapshot_updates_only_first_seen(feed):
    batches = [
        [
            make_listing_row("b", 1, "2020-02-01", beds=2),
            make_listing_row("b", 2, "junk"),
        ],
        [make_listing_row("c", 1, "2020-02-01", room_type="Loft")],
        [
            make_listing_row("a", 1, "2020-01-01", beds=1),
            make_listing_row("b", 1, "2020-02-01", beds=2),
        ],
    ]
    result_df = feed(
        maintain_listings,
        "listing_snapshots",
        [make_raw_listings(rows) for rows in batches],
    )
    actual = values(
        result_df, "id", "first_seen", "last_seen", "source_file", "beds", "room_type"
    )
    assert actual == [(1, date(2020, 1, 1), date(2020, 2, 1), "c", None, "loft")]


@pytest.mark.parametrize("broadcast_rows", [relational.BROADCAST_ROWS, 0])
def test_late_months_and_newer_snapshots_update_lag_features(
    feed, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(relational, "FILTER_KEYS", 0)
    monkeypatch.setattr(relational, "BROADCAST_ROWS", broadcast_rows)
    batches = [
        [
            make_history_row(1, "2020-04", 40, 4),
            make_history_row(1, "2020-05", 50, 5),
            make_history_row(1, "2020-01", 10, 1),
            make_history_row(2, "2020-01", 7, 7),
        ],
        [
            make_history_row(1, "2020-02", 20, 2),
            make_history_row(1, "2020-04", 99, 9, day=1),
            make_history_row(2, "2020-01", 7, 7),
        ],
        [
            make_history_row(1, "2020-03", 30, 3),
            make_history_row(1, "2020-01", NAN, 0, day=20),
            make_history_row(1, "2020-05", 50, 6, day=20),
        ],
    ]
    result_df = feed(
        maintain_lag_features, "listing_history", [history(rows) for rows in batches]
    ).drop("scraped_date")
    assert values(result_df) == values(
        build_model_features(history(sum(batches, []))), *result_df.columns
    )


def test_lag_features_write_only_changed_rows_after_many_batches(resume, written_by):
    rows = [
        make_history_row(1, f"{2019 + i // 12}-{i % 12 + 1:02}", 10 + i, i)
        for i in range(23)
    ]
    other_listing_row = make_history_row(2, "2019-03", 5, 5)
    late_rows = [
        make_history_row(1, "2019-02", 99, 9, day=20),
        make_history_row(1, "2020-01", 1, 1, day=1),
    ]
    batches = [[*rows[:6], other_listing_row], *([row] for row in rows[6:])]
    resume(maintain_lag_features, "listing_history", list(map(history, batches)))
    written_df = written_by(
        maintain_lag_features, "listing_history", history([*late_rows, rows[-1]])
    )
    assert values(written_df, "id", "year_month") == [
        (1, f"2019-0{month}") for month in (2, 3, 4, 5)
    ]
    result_df = resume(maintain_lag_features, "listing_history", []).drop(
        "scraped_date"
    )
    assert values(result_df) == values(
        build_model_features(history([*rows, other_listing_row, *late_rows])),
        *result_df.columns,
    )


def test_listing_upsert_writes_only_listings_in_batch(resume, written_by):
    resume(
        maintain_listings,
        "listing_snapshots",
        [
            make_raw_listings(
                make_listing_row("a", listing_id, "2020-01-01")
                for listing_id in range(2000)
            )
        ],
    )
    updates_df = make_raw_listings(
        make_listing_row("b", listing_id, "2020-02-01")
        for listing_id in range(0, 2000, 20)
    )
    written_df = written_by(maintain_listings, "listing_snapshots", updates_df)
    assert (
        values(written_df, "first_seen", "last_seen")
        == [(date(2020, 1, 1), date(2020, 2, 1))] * 100
    )
    assert resume(maintain_listings, "listing_snapshots", []).count() == 2000


def test_single_listing_month_batch_writes_one_calendar_row(resume, written_by):
    resume(
        maintain_monthly_calendar,
        "calendar_snapshots",
        [make_raw_calendar(make_calendar_rows("a", 1, "2020-01-20", 30))],
    )
    written_df = written_by(
        maintain_monthly_calendar,
        "calendar_snapshots",
        make_raw_calendar(make_calendar_rows("a", 2, "2020-02-03", 5)),
    )
    assert values(written_df, "id", "year_month") == [(2, "2020-02")]


def test_requests_are_scored_independently_and_exactly_once(resume, tmp_path):
    history_df = history(
        [
            make_history_row(1, "2020-04", 100, 9),
            make_history_row(1, "2020-06", 100, 20),
        ]
    )
    request_rows = [
        make_request_row(1, 1, "2020-07", 150),
        make_request_row(2, 1, "2020-08", 120),
        make_request_row(3, 1, "2020-06", 110),
    ]
    request_rows += [
        make_request_row(4, 1, "2020-07", NAN),
        make_request_row(5, 1, "2020-04", 80),
    ]
    batches = [
        make_requests(request_rows[:1] * 2),
        make_requests(request_rows[:3]),
        make_requests(request_rows[2:]),
        make_requests(request_rows[:1]),
    ]

    def start_scoring(stream_df, folder):
        return score_request_stream(stream_df, history_df, FormulaModel(), folder)

    expected = [
        (
            row["request_id"],
            *predict_demand(make_requests([row]), history_df, FormulaModel()).first(),
        )
        for row in request_rows
    ]
    resume(start_scoring, "price_requests", batches[:2])
    # Delete the checkpoint commit file to simulate a crash between writing the second batch and committing it.
    (tmp_path / "job/progress/commits/1").unlink()
    (tmp_path / "job/progress/commits/.1.crc").unlink(missing_ok=True)
    assert values(resume(start_scoring, "price_requests", batches[2:])) == expected
    assert [prediction[-1] for prediction in expected] == [15, 18, 8, 20, 12]


def test_request_stream_with_missing_columns_is_rejected(spark, tmp_path):
    stream_df = stream_dataset(spark, str(tmp_path), "price_requests").drop("beds")
    with pytest.raises(ValueError, match="requests: beds"):
        score_request_stream(stream_df, history([]), FormulaModel(), str(tmp_path))


def test_late_candidate_score_retracts_previous_best_prices(feed):
    batches = [
        [
            (1, "2020-01", 1.2, 120, 10),
            (1, "2020-01", 1.5, 150, 8),
            (2, "2020-02", 1.0, 50, 3),
        ],
        [(1, "2020-01", 1.0, 100, 11), (1, "2020-01", 1.2, 120, 2)],
        [(3, "2020-01", 1.0, None, 5)],
        [(1, "2020-01", 1.1, 110, 10)],
    ]
    result_df = feed(
        maintain_best_prices,
        "candidate_scores",
        [make_df(CANDIDATE_SCORE_SCHEMA, rows) for rows in batches],
    )
    assert values(result_df, "id", "price", "obj") == [
        (1, 100, 1100),
        (1, 110, 1100),
        (2, 50, 150),
    ]


def test_run_metrics_count_each_row_once_and_become_null_after_invalid_row(feed):
    batches = [
        [(1, 1, "2020-06", 0, 3), (2, 1, "2020-06", 1, 1)],
        [(1, 1, "2020-06", 0, 3), (1, 2, "2020-06", 5, 5)],
        [(2, None, "2020-06", 1, 1)],
    ]
    result_df = feed(
        maintain_run_metrics,
        "run_predictions",
        [make_df(STREAM_SCHEMAS["run_predictions"], rows) for rows in batches],
    )
    assert values(result_df, "run_id", "row_count", "bad_rows", "mae") == [
        (1, 3, 0, 2),
        (2, 2, 1, None),
    ]
