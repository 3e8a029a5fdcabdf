"""Tests that compare the predefined queries with their reference SQL and check their physical plans."""

import re
from concurrent.futures import Future, ThreadPoolExecutor

import numpy as np
import pytest

from nightyield.operators.panel import build_panel_range
from nightyield.plans import (
    crawl,
    deliveries,
    evaluation,
    experiments,
    features,
    history,
    market,
    pricing,
)
from nightyield.plans.statements import STATEMENT_PATHS, build_statement
from tests.building import physical_plan
from tests.comparing import assert_same_rows, data_dir, run_sql
from tests.roughening import write_dirty_copy

DECLARED_QUERIES = {
    name: getattr(module, name)
    for module in (
        crawl,
        deliveries,
        evaluation,
        experiments,
        features,
        history,
        market,
        pricing,
    )
    for name in STATEMENT_PATHS
    if getattr(getattr(module, name, None), "__module__", None) == module.__name__
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_dirty_copy(data_dir("sf0.001"), tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="module")
def outcomes(spark, folder) -> dict[str, Future]:
    """Return a future with each declared query's result and final plan. The queries are small, so they run concurrently."""

    def run_query(query):
        df = query(spark, folder)
        return df.toArrow(), physical_plan(df)

    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_query, query)
            for name, query in DECLARED_QUERIES.items()
        }


@pytest.mark.parametrize("name", DECLARED_QUERIES)
def test_query_matches_reference_sql(outcomes, folder, name):
    actual, _ = outcomes[name].result()
    assert actual.num_rows > 0
    assert_same_rows(actual, run_sql(build_statement(name), folder))


@pytest.mark.parametrize("name", DECLARED_QUERIES)
def test_query_avoids_python_udfs_and_uses_only_equi_joins(outcomes, name):
    _, plan = outcomes[name].result()
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoopJoin", plan)


def test_feature_table_prunes_unused_columns(spark, folder, configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)
    read_schemas = re.findall(
        r"ReadSchema: struct<(.*)>",
        physical_plan(features.booked_features(spark, folder)),
    )
    assert sorted(read_schemas) == [
        "id:bigint,source_file:string",
        "listing_id:bigint,date:string,available:string,source_file:string",
    ]


def test_panel_range_pushes_down_calendar_source_file_filter(spark, folder, configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)
    raw_calendar = spark.read.parquet(f"{folder}/calendar_snapshots.parquet")
    raw_listings = spark.read.parquet(f"{folder}/listing_snapshots.parquet")
    plan = physical_plan(
        build_panel_range(raw_calendar, raw_listings, "2020-03", "2020-04")
    )
    source_files_sql = (
        f"SELECT DISTINCT source_file FROM ({build_statement('trim_snapshots')})"
    )
    expected_files = run_sql(
        f"{source_files_sql} WHERE date BETWEEN '2020-03-01' AND '2020-04-30'", folder
    )["source_file"]
    pushed_files = re.search(r"PushedFilters: \[.*?In\(source_file, \[(.*?)]", plan)[1]
    assert sorted(pushed_files.split(",")) == sorted(expected_files.to_pylist())


def test_approx_quantile_rank_error_is_within_half_a_percent(spark):
    source_dir = data_dir("sf0.01")
    exact = run_sql(
        f"""
        SELECT strftime(date, '%Y-%m') AS month, room_type, list(night.txn_price ORDER BY night.txn_price) AS prices
        FROM ({build_statement("trim_snapshots")}) AS night
        LEFT JOIN ({build_statement("panel")}) AS panel ON panel.id = night.id AND year_month = strftime(date, '%Y-%m')
        WHERE night.txn_price IS NOT NULL
        GROUP BY ALL
        """,
        source_dir,
    )
    prices_by_group = {
        (row["month"], row["room_type"]): row["prices"] for row in exact.to_pylist()
    }
    estimates = market.approx_price_quantiles(spark, source_dir).collect()
    assert len(estimates) == len(prices_by_group)
    for row in estimates:
        prices = prices_by_group[row.year_month, row.room_type]
        assert row.nights == len(prices)
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), row[3:]):
            assert np.quantile(prices, quantile - 0.005, method="lower") <= estimate
            assert estimate <= np.quantile(prices, quantile + 0.005, method="higher")


def test_approx_distinct_counts_are_within_five_percent(spark):
    source_dir = data_dir("sf0.01")
    exact = run_sql(
        f"""
        SELECT coalesce(month, 'all') AS period, count(*), count(DISTINCT id), count(DISTINCT (id, date))
        FROM (SELECT *, strftime(date, '%Y-%m') AS month FROM ({build_statement("cleanse_calendar")}) WHERE date IS NOT NULL)
        GROUP BY ROLLUP (month)
        ORDER BY period
        """,
        source_dir,
    )
    estimates = sorted(crawl.approx_distinct_keys(spark, source_dir).collect())
    for estimate, expected in zip(
        estimates, (tuple(row.values()) for row in exact.to_pylist()), strict=True
    ):
        assert estimate[:2] == expected[:2] and estimate[2:] == pytest.approx(
            expected[2:], rel=0.05
        )
