"""Helpers for starting streaming queries and upserting their output into tables."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from nightyield.operators.relational import first_per_key
from nightyield.sources.tables import Table

# Number of micro-batches between compactions. Compaction bounds the number of folders a read has to list.
COMPACT_EVERY = 200


@dataclass(frozen=True)
class LiveTable:
    """A running streaming query and a function to ``read`` the table it maintains."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    @classmethod
    def start(
        cls,
        stream_df: DataFrame,
        read: Callable[[], DataFrame],
        process_batch: Callable[[DataFrame, int], None],
        folder: str,
        trigger_interval: str | None,
    ) -> "LiveTable":
        """Start a query that calls ``process_batch`` with each micro-batch's new or updated rows and its ID."""
        return cls(
            build_stream_writer(stream_df, folder, trigger_interval)
            .outputMode("update")
            .foreachBatch(process_batch)
            .start(),
            read,
        )

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.read()


def build_stream_writer(
    stream_df: DataFrame, folder: str, trigger_interval: str | None
) -> DataStreamWriter:
    """Build a stream writer that checkpoints under ``folder``.

    With a ``trigger_interval`` such as ``"5 minutes"``, the query keeps running. Without one, it processes all
    available data and stops.
    """
    writer = stream_df.writeStream.option("checkpointLocation", f"{folder}/progress")
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )


def should_compact(batch: int) -> bool:
    """Return whether compaction is due, which is after every ``COMPACT_EVERY`` batches."""
    return (batch + 1) % COMPACT_EVERY == 0


class UpsertTable:
    """A merge-on-read table that upserts by appending new row versions, so a batch writes only what it changes.

    Reads return the rows from each key's latest batch. Periodic compaction rewrites the table with those rows sorted
    by key, so selective key lookups can skip most files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str],
        keys: Sequence[str],
    ) -> None:
        self._table = Table(
            spark, path, columns={**columns, "batch": "bigint", "deleted": "boolean"}
        )
        self._keys = keys

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self._current().drop("batch", "deleted")

    def versions(self) -> DataFrame:
        """Return all stored row versions, including superseded ones not yet compacted. Requires no shuffle."""
        return self._table.read().drop("batch", "deleted")

    def write(
        self, rows: DataFrame, batch: int, delete_where: Column | None = None
    ) -> None:
        """Upsert ``rows`` by key, once per ``batch``. Rows matching ``delete_where`` are written as tombstones."""
        is_deleted = (
            lit(False) if delete_where is None else delete_where.eqNullSafe(True)
        )
        self._table.append(
            rows.withColumns({"batch": lit(batch).cast("long"), "deleted": is_deleted}),
            batch,
        )
        if should_compact(batch):
            self._table.replace(self._current().sort(*self._keys))

    def _current(self) -> DataFrame:
        return first_per_key(
            self._table.read(), self._keys, desc("batch"), ties=True
        ).filter(~col("deleted"))
