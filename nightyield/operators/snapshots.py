"""Snapshot file dates and the effective date range of each calendar file."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    date_sub,
    explode,
    least,
    lit,
    sequence,
)

from nightyield.functions.dates import month_key
from nightyield.functions.parsing import iso_date
from nightyield.operators.relational import lookup, with_running_aggregates


def get_file_dates(raw: DataFrame, date_column: str) -> DataFrame:
    """Return each ``source_file`` with its ``scraped_date``: the earliest valid date in ``date_column``, or null."""
    return raw.groupBy("source_file").agg(
        F.min(iso_date(col(date_column))).alias("scraped_date")
    )


def with_file_metadata(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Left join the metadata in ``files`` on ``source_file``, replacing any existing columns of the same name."""
    metadata_columns = [name for name in files.columns if name != "source_file"]
    return raw.drop(*metadata_columns).join(lookup(files), "source_file", "left")


class SnapshotInterval(NamedTuple):
    """A file and its effective date range, from ``start`` (inclusive) to ``keep_before`` (exclusive)."""

    source_file: str
    start: date
    keep_before: date

    def months(self) -> set[str]:
        """Return the months that the interval overlaps."""
        return {
            str(self.start + timedelta(offset))[:7]
            for offset in range((self.keep_before - self.start).days)
        }


_INTERVAL_SCHEMA = pa.schema(
    {"source_file": pa.string(), "start": pa.date32(), "keep_before": pa.date32()}
)


@dataclass(frozen=True)
class Schedule:
    """The effective intervals of the calendar files.

    Only one file is effective per date, so a schedule has at most one interval and one row of ``days`` per calendar
    day, regardless of the number of files and rows. This bound makes it safe to collect and broadcast.
    """

    spans: Sequence[SnapshotInterval]

    @classmethod
    def of(cls, files: DataFrame) -> "Schedule":
        """Build from ``get_file_dates`` output. A file is effective until the next snapshot, the last for a month.

        If several files share a date, only the last by name is used.
        """
        dated_files = files.filter(col("scraped_date").isNotNull())
        last_file_per_date = dated_files.groupBy("scraped_date").agg(
            F.max("source_file").alias("file")
        )
        default_end = least(add_months("scraped_date", 1), lit(date.max))
        snapshots = sorted(
            last_file_per_date.withColumn("month_on", default_end).collect()
        )
        end_dates = [following.scraped_date for following in snapshots[1:]] + [
            last.month_on for last in snapshots[-1:]
        ]
        return cls(
            [
                SnapshotInterval(snapshot.file, snapshot.scraped_date, end)
                for snapshot, end in zip(snapshots, end_dates)
            ]
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the intervals as a DataFrame with a broadcast hint."""
        return broadcast(
            spark.createDataFrame(
                pa.Table.from_pylist(
                    [span._asdict() for span in self.spans], _INTERVAL_SCHEMA
                )
            )
        )

    def days(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``date`` with its ``year_month``, its ``source_file`` and that file's ``scraped_date``."""
        days = self.table(spark).select(
            explode(sequence("start", date_sub("keep_before", 1))).alias("date"),
            col("start").alias("scraped_date"),
            "source_file",
        )
        return broadcast(days.withColumn("year_month", month_key(col("date"))))

    def keep(self, nights: DataFrame) -> DataFrame:
        """Filter typed calendar rows to those within an effective interval of their ``source_file``."""
        intervals = self.table(nights.sparkSession).withColumnRenamed(
            "source_file", "span_file"
        )
        in_interval = (col("date") >= col("start")) & (col("date") < col("keep_before"))
        return nights.join(
            intervals,
            (col("source_file") == col("span_file")) & in_interval,
            "left_semi",
        )

    def months(self) -> set[str]:
        """Return the months that any interval overlaps."""
        return {month for span in self.spans for month in span.months()}

    def touching(self, first_month: str, last_month: str) -> "Schedule":
        """Return a schedule of the intervals that overlap an inclusive range of months."""
        return Schedule(
            [
                span
                for span in self.spans
                if any(first_month <= m <= last_month for m in span.months())
            ]
        )

    def changes(self, other: "Schedule") -> "Schedule":
        """Return the symmetric difference: the intervals where a file is effective in only one of the schedules."""
        bounds: dict[str, list[date]] = {}
        for span in (*self.spans, *other.spans):
            bounds.setdefault(span.source_file, []).extend(
                [span.start, span.keep_before]
            )
        # Whether or not two intervals overlap, they differ between the first two and the last two sorted bounds.
        diffs = (
            SnapshotInterval(file, *pair)
            for file, dates in bounds.items()
            for pair in batched(sorted(dates), 2)
        )
        return Schedule([span for span in diffs if span.start < span.keep_before])


def number_files(files: DataFrame) -> DataFrame:
    """Return the dated files with a zero-based ``file_number``, ordered by date and then by name."""
    numbered = with_running_aggregates(
        files.filter(col("scraped_date").isNotNull()),
        keys=[],
        order=["scraped_date", "source_file"],
        block=col("scraped_date"),
        aggregates={"file_number": (F.sum, lit(1))},
    )
    return numbered.fillna({"file_number": 0})
