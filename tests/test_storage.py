"""Tests for file-backed tables and relational database tables."""

import random
import re
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, raise_error, spark_partition_id, when

from nightyield.sources.commits import CommitLog, ConcurrentWriteError
from nightyield.sources.database import SETTINGS_PREFIX, Database
from nightyield.sources.layouts import MONTH, Buckets, Hashed, filter_range
from nightyield.sources.tables import Table
from nightyield.streaming import live
from tests.building import clear_catalog, make_df, physical_plan, values

COLUMNS = {"id": "bigint", "year_month": "string", "note": "string"}
ROWS = [
    (1, "2020-01", "a"),
    (1, "2020-02", None),
    (2, "2020-02", ""),
    (3, "2020-03", "Øskervå"),
]


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "a table"), partition_by=MONTH).replace(
        make_df(COLUMNS, ROWS)
    )


def test_replace_removes_stale_rows_without_affecting_existing_readers(spark, table):
    snapshot_df, old_name = table.read(), table.name
    table.replace(make_df(COLUMNS, ROWS[:1]))
    assert values(table.read()) == ROWS[:1]
    assert values(snapshot_df) == ROWS
    (superseded_folder,) = table.superseded_folders()
    assert values(spark.read.parquet(superseded_folder), *COLUMNS) == ROWS
    assert values(
        table.replace(make_df(COLUMNS, [])).read()
    ) == [] and not spark.catalog.tableExists(old_name)
    assert dict(table.read().dtypes) == COLUMNS


def test_filter_range_applies_only_with_both_bounds_and_prunes_partitions(table):
    filtered_df = filter_range(table.read(), "2020-02", "2020-03")
    assert values(filtered_df) == ROWS[1:]
    assert {path.split("year_month=")[1][:7] for path in filtered_df.inputFiles()} == {
        "2020-02",
        "2020-03",
    }
    assert values(filter_range(table.read(), "2020-02", None)) == ROWS
    assert values(filter_range(table.read(), 2, 2, column="id")) == ROWS[2:3]


def test_failed_write_leaves_table_unchanged(spark, table):
    note_col = when(col("id") == 99, raise_error("stop")).otherwise("").alias("note")
    failing_df = spark.range(100).select(
        "id", lit("2020-01").alias("year_month"), note_col
    )
    with pytest.raises(Exception, match="stop"):
        table.replace(failing_df)
    assert values(table.read()) == ROWS


def test_replace_partitions_can_clear_a_partition_and_preserves_other_files(table):
    january_files = [path for path in table.read().inputFiles() if "2020-01" in path]
    table.replace_partitions(
        make_df(COLUMNS, [(7, "2020-02", "new"), (8, "2020-01", "ignored")]),
        ["2020-02", "2020-03"],
    )
    assert values(table.read()) == [ROWS[0], (7, "2020-02", "new")]
    assert set(january_files) < set(table.read().inputFiles())


def test_batch_append_is_idempotent_after_table_rewrite(table):
    batch_df = make_df(
        "note string, id bigint, year_month string", [("z", 9, "2020-01")]
    )
    table.append(batch_df, batch=0)
    table.replace(table.read())
    table.append(batch_df, batch=0)
    assert values(table.read()) == [*ROWS, (9, "2020-01", "z")]
    with pytest.raises(ValueError, match="Expected the columns"):
        table.append(batch_df.drop("note"))


def test_table_is_registered_in_catalog_with_only_current_partitions(spark, table):
    table.append(make_df(COLUMNS, [(4, "2020-01", "b"), (5, None, "undated")]))
    table.replace_partitions(
        make_df(COLUMNS, [(6, "2020-02", "c")]), ["2020-02", "2020-03"]
    )
    assert spark.catalog.getTable(table.name).tableType == "EXTERNAL"
    expected = [(1, "2020-01"), (4, "2020-01"), (5, None), (6, "2020-02")]
    assert values(spark.sql(f"SELECT id, year_month FROM {table.name}")) == expected


def test_missing_or_stale_catalog_entry_is_resynced(table, monkeypatch):
    def fail_registration(*_):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(Table, "_register", fail_registration)
        with pytest.raises(InterruptedError):
            table.append(
                make_df(COLUMNS, [(4, "2020-02", "b"), (4, "2020-03", "b")]), batch=7
            )
        with pytest.raises(InterruptedError):
            table.replace_partitions(make_df(COLUMNS, []), ["2020-02"])
    expected = [ROWS[0], ROWS[3], (4, "2020-03", "b")]
    assert values(table.read()) == expected

    clear_catalog()
    table.append(make_df(COLUMNS, ROWS), batch=7)
    assert values(table.read()) == expected and table.partitions() == [
        "2020-01",
        "2020-03",
    ]


def test_catalog_rebuild_registers_current_partitions_in_one_statement(
    spark, table, monkeypatch
):
    table.replace_partitions(
        make_df(COLUMNS, [(6, "2020-02", "replaced again")]), ["2020-02", "2020-03"]
    )
    table.replace_partitions(make_df(COLUMNS, [(7, "2020-02", "c")]), ["2020-02"])
    table.append(make_df(COLUMNS, [(8, "2020-02", "d")]))
    clear_catalog()
    original_sql, statements = spark.sql, []
    monkeypatch.setattr(
        spark,
        "sql",
        lambda query, *args: statements.append(query) or original_sql(query, *args),
    )
    assert values(table.read()) == [ROWS[0], (7, "2020-02", "c"), (8, "2020-02", "d")]
    assert [
        query.count("PARTITION (") for query in statements if "PARTITION (" in query
    ] == [3]


def test_append_metadata_overhead_does_not_grow_with_commit_count(
    spark, tmp_path, monkeypatch
):
    table = Table(spark, str(tmp_path))
    batch_df = spark.range(1, numPartitions=1)
    original_sql = spark.sql
    statements = []
    monkeypatch.setattr(
        spark,
        "sql",
        lambda query, *args: statements[-1].append(query) or original_sql(query, *args),
    )
    for batch_id in range(40):
        statements.append([])
        table.append(batch_df, batch_id)
    second_batch_sql, last_batch_sql = (
        [re.sub(r"\d+", "", query) for query in statements[i]] for i in (1, -1)
    )
    assert second_batch_sql == last_batch_sql and not any(
        "SHOW PARTITIONS" in query for query in last_batch_sql
    )
    sizes = [
        state_file.stat().st_size
        for state_file in tmp_path.glob("_commits/*/state.json")
    ]
    assert len(sizes) == 40 and max(sizes) < min(sizes) + 10
    assert table.read().count() == 40


def test_append_and_replace_partitions_preserve_bucketing(spark, tmp_path, configure):
    configure("spark.sql.sources.bucketing.autoBucketedScan.enabled", False)
    table = Table(spark, str(tmp_path), MONTH).replace(
        make_df(COLUMNS, ROWS), Buckets(["id"], 5)
    )
    table.append(make_df(COLUMNS, [(key, "2020-03", "more") for key in range(20)]))
    table.replace_partitions(
        make_df(COLUMNS, [(key, "2020-02", "new") for key in range(20)]), ["2020-02"]
    )
    clear_catalog()
    filtered_df = table.read().filter(col("id") == 1)
    assert values(filtered_df, "note") == [("a",), ("more",), ("new",)]
    assert "SelectedBucketsCount: 1 out of 5" in physical_plan(filtered_df)
    assert [
        Buckets.for_rows(["id"], row_count).number
        for row_count in (0, 10**6, 10**8, 10**10)
    ] == [1, 20, 64, 5000]


def test_exactly_one_concurrent_writer_commits_a_version(spark, tmp_path, monkeypatch):
    def try_publish(log: CommitLog, writer_id: int) -> bool:
        try:
            log.publish(after=0, name=writer_id)
        except ConcurrentWriteError:
            return False
        return True

    for log in (CommitLog(spark, str(tmp_path / str(trial))) for trial in range(20)):
        with monkeypatch.context() as patch, ThreadPoolExecutor(3) as pool:
            patch.setattr(CommitLog, "_is_free", lambda *_: True)
            succeeded = list(pool.map(try_publish, [log] * 3, range(3)))
        assert (
            sum(succeeded) == 1
            and succeeded[log.published()[1]["name"]]
            and not try_publish(log, 3)
        )


def test_reading_missing_table_raises_unless_schema_is_provided(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()
    assert values(Table(spark, str(tmp_path), columns=COLUMNS).read()) == []


def test_read_rejects_mismatched_partitioning(spark, tmp_path):
    Table(spark, str(tmp_path), Hashed("id", 2)).replace(make_df(COLUMNS, ROWS))
    with pytest.raises(ValueError, match="is partitioned by"):
        Table(spark, str(tmp_path), Hashed("id", 3)).read()


def test_upserts_replace_and_delete_by_key_across_compactions_and_replayed_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(live, "COMPACT_EVERY", 3)
    table, expected = (
        live.UpsertTable(spark, str(tmp_path), {"id": "int", "x": "int"}, ["id"]),
        {},
    )
    batches = [
        {1: [1, 2], 2: [3]},
        {1: [4]},
        {2: [None], 3: [5, 5]},
        {1: [None]},
        {},
        {2: [6]},
    ]
    for batch_id, changes in enumerate(batches):
        changes_df = make_df(
            "id int, x int", [(key, x) for key, xs in changes.items() for x in xs]
        )
        for _ in range(2):
            table.write(changes_df, batch_id, delete_where=col("x").isNull())
        expected |= changes
        assert values(table.read()) == sorted(
            (key, x) for key, xs in expected.items() for x in xs if x
        )
    assert values(table.versions()) == values(table.read())


@pytest.fixture(scope="module")
def database(spark) -> Database:
    return Database.from_session(spark)


def test_database_supports_replace_append_and_predicate_pushdown(spark, database):
    database.replace(make_df(COLUMNS, [(9, "2020-02", "stale")]), "notes")
    database.replace(make_df(COLUMNS, ROWS[:3]), "notes")
    database.append(make_df(COLUMNS, ROWS[2:]), "notes", keys=["id"])
    filtered_df = Database(database.url, connections=2).read(
        spark, "notes", "2020-02", "2020-03"
    )
    assert values(filtered_df) == ROWS[1:]
    assert "GreaterThanOrEqual(year_month" in physical_plan(
        filtered_df
    ) and "numPartitions=2" in physical_plan(filtered_df)


def test_database_write_is_retried_when_task_retry_duplicates_rows(
    spark, database, monkeypatch
):
    original_write = Database._write
    copy_counts = iter([2, 1])
    df_by_copy_count = {1: make_df(COLUMNS, ROWS), 2: make_df(COLUMNS, ROWS * 2)}
    monkeypatch.setattr(
        Database,
        "_write",
        lambda self, _, *args: original_write(
            self, df_by_copy_count[next(copy_counts)], *args
        ),
    )
    database.replace(make_df(COLUMNS, ROWS), "retried")
    assert values(database.read(spark, "retried")) == ROWS


def test_failed_database_replace_rolls_back(spark, database, monkeypatch):
    database.replace(make_df(COLUMNS, ROWS), "steady")
    monkeypatch.setattr(
        Database,
        "_rename",
        lambda *_: "a statement that fails after the old table was dropped",
    )
    with pytest.raises(Exception, match="Syntax error"):
        database.replace(make_df(COLUMNS, ROWS[:1]), "steady")
    assert values(database.read(spark, "steady")) == ROWS


def test_database_replace_all_is_atomic(spark, database, monkeypatch):
    table_names = ["first", "second", "third"]
    original_rename = Database._rename

    def read_tables() -> list[list[tuple]]:
        return [values(database.read(spark, name)) for name in table_names]

    database.replace_all(dict.fromkeys(table_names, make_df(COLUMNS, ROWS)))
    replacements = dict.fromkeys(table_names, make_df(COLUMNS, ROWS[:1]))
    with pytest.raises(Exception, match="stop"):
        database.replace_all(
            replacements
            | {
                "third": spark.range(1).select(
                    raise_error("stop").cast("int").alias("id")
                )
            }
        )
    with monkeypatch.context() as patch, pytest.raises(Exception, match="Syntax error"):
        patch.setattr(
            Database,
            "_rename",
            lambda *args: "a stop" if args[-1] == "third" else original_rename(*args),
        )
        database.replace_all(replacements)
    assert read_tables() == [ROWS] * 3
    assert database._numbers(
        "SELECT COUNT(*) FROM SYS.SYSTABLES WHERE TABLENAME LIKE 'staging%'"
    ) == [0]
    database.replace_all(replacements)
    assert read_tables() == [ROWS[:1]] * 3


@pytest.mark.parametrize(
    "wanted",
    [(), ("2020-02", "2020-02"), (100, 299, "id")],
    ids=["all", "month", "ids"],
)
def test_jdbc_partitions_are_balanced_despite_outlier_and_null_ids(
    spark, database, wanted
):
    ids = [None, -(10**18), *random.Random(1).sample(range(400), 400), 10**18]
    skewed_df = make_df(
        COLUMNS,
        [(key, "2020-02" if (key or 0) >= 200 else "2020-01", "") for key in ids],
    )
    database.replace(skewed_df, "skewed")
    result_df = Database(database.url, connections=4).read(spark, "skewed", *wanted)
    partition_sizes = [
        count
        for _, count in values(
            result_df.groupBy(spark_partition_id().alias("task")).count()
        )
    ]
    assert (
        len(partition_sizes) == 4 and max(partition_sizes) - min(partition_sizes) <= 4
    )
    assert values(result_df) == values(filter_range(skewed_df, *wanted))


def test_database_range_read_supports_arbitrary_tables_and_columns(spark, database):
    rows = [(date(2020, 1, day), float(day)) for day in (1, 2, 3)]
    database.replace(make_df("`Order` date, amount double", rows), 'odd "name"')
    assert (
        values(
            database.read(spark, 'odd "name"', rows[1][0], rows[2][0], column="Order")
        )
        == rows[1:]
    )
    assert (
        values(database.read(spark, 'odd "name"', rows[1][0], None, column="Order"))
        == rows
    )


def test_connection_settings_load_from_session_and_repr_hides_password(
    spark, configure
):
    # The URL and password are dummy values; no connection is opened.
    for name, value in {
        "url": "jdbc:postgresql://db.invalid/x",
        "password": "made-up",
        "connections": "3",
    }.items():
        configure(SETTINGS_PREFIX + name, value)
    database = Database.from_session(spark)
    assert database == Database(
        "jdbc:postgresql://db.invalid/x", {"password": "made-up"}, 3
    )
    assert "made-up" not in repr(database)
