"""JDBC access to a relational database with standard quoting and transactional DDL, such as PostgreSQL.

Executors write to a staging table, then a single transaction applies the change. Readers never see a partial write,
and a failed job leaves the target table unchanged.
"""

import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass, field
from itertools import pairwise
from numbers import Number
from pathlib import Path
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from nightyield.session import map_concurrently, is_local_mode, new_work_folder
from nightyield.sources.layouts import MONTH, filter_range

SETTINGS_PREFIX = "spark.nightyield.jdbc."

_MAX_WRITE_ATTEMPTS = 3
_JDBC_BATCH_SIZE = "10000"
_JDBC_PACKAGE = "org.apache.spark.sql.execution.datasources.jdbc"


def _quote_identifiers(*names: str) -> str:
    return ", ".join('"' + name.replace('"', '""') + '"' for name in names)


def _to_sql_literal(value: Any) -> str:
    """Format a value as a SQL literal, quoting everything except numbers."""
    return (
        str(value)
        if isinstance(value, Number)
        else "'" + str(value).replace("'", "''") + "'"
    )


def _build_exists_clause(
    outer_table: str, inner_table: str, keys: Sequence[str]
) -> str:
    join_condition = " AND ".join(
        f"{_quote_identifiers(inner_table)}.{_quote_identifiers(key)} = {_quote_identifiers(outer_table)}.{_quote_identifiers(key)}"
        for key in keys
    )
    return f"EXISTS (SELECT 1 FROM {_quote_identifiers(inner_table)} WHERE {join_condition})"


@dataclass(frozen=True)
class Database:
    """A database defined by a JDBC URL, Spark JDBC options such as ``user``, and a per-table connection limit.

    Table and column names are quoted, so they are used exactly as given.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database":
        """Return the database at ``spark.nightyield.jdbc.url``, using other settings under that prefix as options.

        Without a URL, a local session falls back to a new embedded Derby database visible only to this process.
        """
        options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        if "url" in options:
            url = options.pop("url")
            connections = int(options.pop("connections", cls.connections))
            return cls(url, options, connections)
        folder_uri = urlparse(new_work_folder(spark, "database"))
        if not is_local_mode(spark) or folder_uri.scheme not in ("", "file"):
            raise RuntimeError(
                f"Set {SETTINGS_PREFIX}url to a database that all executors can reach"
            )
        Path(folder_uri.path).mkdir(parents=True)
        spark.sparkContext.setSystemProperty(
            "derby.stream.error.file", f"{folder_uri.path}/derby.log"
        )
        return cls(f"jdbc:derby:{folder_uri.path}/tables;create=true")

    def read(
        self,
        spark: SparkSession,
        table: str,
        start: Any = None,
        end: Any = None,
        column: str = MONTH,
    ) -> DataFrame:
        """Read a table, pushing down a range filter on ``column`` if both bounds are given.

        The read is split evenly across connections on the table's first int or bigint column, if it has one.
        """
        options = {"fetchsize": _JDBC_BATCH_SIZE, **self.options}
        df = spark.read.jdbc(self.url, _quote_identifiers(table), properties=options)
        if partition_column := next(
            (
                _quote_identifiers(name)
                for name, dtype in df.dtypes
                if dtype in ("int", "bigint")
            ),
            None,
        ):
            source_sql = (
                f"{_quote_identifiers(table)} WHERE {partition_column} IS NOT NULL"
            )
            if start is not None and end is not None:
                source_sql += f" AND {_quote_identifiers(column)} BETWEEN {_to_sql_literal(start)} AND {_to_sql_literal(end)}"
            if bounds := self._quantiles(partition_column, source_sql):
                inner_predicates = [
                    f"{partition_column} > {low} AND {partition_column} <= {high}"
                    for low, high in pairwise(bounds)
                ]
                predicates = [
                    f"{partition_column} <= {bounds[0]} OR {partition_column} IS NULL",
                    *inner_predicates,
                    f"{partition_column} > {bounds[-1]}",
                ]
                df = spark.read.jdbc(
                    self.url,
                    _quote_identifiers(table),
                    predicates=predicates,
                    properties=options,
                )
        return filter_range(df, start, end, column)

    def exists(self, table: str) -> bool:
        """Return whether the table exists in the current schema."""
        with self._connection() as connection:
            result_set = connection.getMetaData().getTables(
                None, connection.getSchema(), table, None
            )
            return any(
                result_set.getString("TABLE_NAME") == table
                for _ in iter(result_set.next, False)
            )

    def replace(self, df: DataFrame, table: str) -> None:
        """Create or replace a table."""
        self.replace_all({table: df})

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Create or replace several tables atomically in one transaction."""
        with ExitStack() as stack:
            spark, statements = SparkSession.active(), []
            staging_tables = map_concurrently(
                spark, lambda df: stack.enter_context(self._staged(df)), tables.values()
            )
            for table, staging_table in zip(tables, staging_tables):
                statements += [f"DROP TABLE {_quote_identifiers(table)}"] * self.exists(
                    table
                ) + [self._rename(staging_table, table)]
            self._transact(*statements)

    def append(self, df: DataFrame, table: str, keys: Sequence[str]) -> None:
        """Insert rows whose ``keys`` are not yet in the table, creating it if needed. Reruns are idempotent."""
        with self._staged(df, keys) as staging_table:
            column_list = _quote_identifiers(*df.columns)
            new_rows_sql = f"SELECT {column_list} FROM {_quote_identifiers(staging_table)} WHERE NOT {_build_exists_clause(staging_table, table, keys)}"
            insert_sql = f"INSERT INTO {_quote_identifiers(table)} ({column_list}) {new_rows_sql}"
            self._transact(
                insert_sql if self.exists(table) else self._rename(staging_table, table)
            )

    def delete(self, keys: DataFrame, table: str) -> None:
        """Delete rows that match a row in ``keys`` on all of its columns."""
        with self._staged(keys, keys.columns) as staging_table:
            self._transact(
                f"DELETE FROM {_quote_identifiers(table)} WHERE {_build_exists_clause(table, staging_table, keys.columns)}"
            )

    @contextmanager
    def _staged(
        self, df: DataFrame, index_columns: Sequence[str] = ()
    ) -> Iterator[str]:
        """Write ``df`` to a staging table and yield its name. The table is dropped on exit unless it was renamed.

        A task lost just after its commit is retried and inserts duplicates. A row count check detects this
        and triggers a rewrite of the staging table.
        """
        staging_table = f"staging_{uuid.uuid4().hex[:16]}"
        expected_count = df.count()
        try:
            for _ in range(_MAX_WRITE_ATTEMPTS):
                self._write(df, staging_table)
                if self._numbers(
                    f"SELECT COUNT(*) FROM {_quote_identifiers(staging_table)}"
                ) == [expected_count]:
                    break
            else:
                raise RuntimeError(
                    f"The database does not hold the {expected_count} rows that were written to it"
                )
            if index_columns:
                self._transact(
                    f"CREATE INDEX {_quote_identifiers(f'{staging_table}_keys')} ON {_quote_identifiers(staging_table)} ({_quote_identifiers(*index_columns)})"
                )
            yield staging_table
        finally:
            if self.exists(staging_table):
                self._transact(f"DROP TABLE {_quote_identifiers(staging_table)}")

    def _write(self, df: DataFrame, table: str) -> None:
        options = {
            "numPartitions": str(self.connections),
            "batchsize": _JDBC_BATCH_SIZE,
            **self.options,
        }
        if MONTH in df.columns:
            # Month range filters need comparisons, which some databases don't support on their unbounded text type.
            options["createTableColumnTypes"] = f"{MONTH} VARCHAR(7)"
        df.write.jdbc(self.url, _quote_identifiers(table), "overwrite", options)

    def _rename(self, table: str, new_name: str) -> str:
        template = (
            "RENAME TABLE {} TO {}"
            if self.url.startswith("jdbc:derby:")
            else "ALTER TABLE {} RENAME TO {}"
        )
        return template.format(_quote_identifiers(table), _quote_identifiers(new_name))

    def _quantiles(self, column: str, source_sql: str) -> list[int]:
        """Return bounds that split ``source_sql`` into one partition per connection. Ranking runs in the database."""
        (row_count,) = self._numbers(f"SELECT COUNT(*) FROM {source_sql}")
        ordered_sql = f"SELECT {column} AS cut FROM {source_sql} ORDER BY {column}"
        ranked_sql = (
            f"SELECT cut, ROW_NUMBER() OVER () AS place FROM ({ordered_sql}) AS ordered"
        )
        rows_per_partition = max(math.ceil(row_count / self.connections), 1)
        boundary_condition = (
            f"MOD(place, {rows_per_partition}) = 0 AND place < {row_count}"
        )
        return sorted(
            set(
                self._numbers(
                    f"SELECT cut FROM ({ranked_sql}) AS ranked WHERE {boundary_condition}"
                )
            )
        )

    def _numbers(self, query: str) -> list[int]:
        with self._connection() as connection:
            result_set = connection.createStatement().executeQuery(query)
            return [result_set.getLong(1) for _ in iter(result_set.next, False)]

    def _transact(self, *statements: str) -> None:
        with self._connection() as connection:
            for statement in statements:
                connection.createStatement().execute(statement)
            connection.commit()

    @contextmanager
    def _connection(self) -> Iterator[Any]:
        """Yield a connection from Spark's JDBC connection factory. Uncommitted changes are rolled back on exit."""
        jvm = SparkSession.active()._jvm
        settings = jvm.PythonUtils.toScalaMap(
            {**self.options, "url": self.url, "dbtable": "unused"}
        )
        options = getattr(jvm, f"{_JDBC_PACKAGE}.JDBCOptions")(settings)
        factory = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).createConnectionFactory(options)
        with closing(factory.apply(-1)) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
            finally:
                connection.rollback()
