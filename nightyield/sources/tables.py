"""External Parquet tables in Spark's catalog, updated by adding and dropping partitions, never by overwriting.

Each write goes to a new folder, which is then registered as new partitions. Commits missing from the catalog are
registered on first use, so a job can safely fail at any point and a session needs no metastore to find a table.
"""

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nightyield.schemas import to_ddl
from nightyield.sources.catalog import ExternalTable, Partition, save_in_buckets
from nightyield.sources.commits import CommitLog
from nightyield.sources.layouts import MONTH, Buckets, Hashed, partition_name


class Table:
    """A table stored under ``path``. Supports only one writer at a time.

    Args:
        partition_by: ``MONTH`` or ``Hashed``, so that partitions can be read and replaced independently.
        columns: column names and types. If given, the table reads as empty before its first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | Hashed | None = None,
        columns: Mapping[str, str] | None = None,
    ) -> None:
        self.partition_by = partition_by
        self._spark = spark
        self._log = CommitLog(spark, path)
        self._columns = columns

    @property
    def name(self) -> str:
        """The table's catalog name, for use in SQL. Valid until the whole table is replaced."""
        return self._register(self._last_write()).name

    @property
    def buckets(self) -> Buckets | None:
        """The bucketing spec set by the last full replace and used by all later writes."""
        return _parse_buckets(self._last_write())

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._log.version() > 0

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read all or the given ``partitions``. As with any catalog table, Spark lists them at planning time."""
        if self._columns and not self.exists():
            # limit(0) lets the optimiser eliminate the empty relation.
            return self._spark.createDataFrame([], to_ddl(self._columns)).limit(0)
        last_commit = self._last_write()
        # Spark only uses a catalog table's actual size for planning when there is a partition filter.
        partition_filter = (
            col("write_id") > 0
            if partitions is None
            else col(*last_commit["folders_by"]).isin(list(partitions))
        )
        return (
            self._spark.table(self._register(last_commit).name)
            .filter(partition_filter)
            .select(*last_commit["columns"])
        )

    def partitions(self) -> list[str]:
        """Return the non-empty partitions in sorted order."""
        return sorted(
            {
                partition
                for _, partition in self._register(self._last_write()).partitions()
            }
        )

    def replace(
        self, df: DataFrame, buckets: Buckets | None = None, batch: int | None = None
    ) -> "Table":
        """Create or replace the table. Only its immediate predecessor stays in the catalog, for active readers."""
        last_commit = (
            self._log.published()[1]
            if self.exists()
            else {"version": 0, "batch": batch}
        )
        # Spark can't bucket by a partition column.
        partition_column = (
            MONTH
            if self.partition_by == MONTH and not (buckets and MONTH in buckets.columns)
            else "part"
        )
        layout = {
            "partition_by": self.partition_by,
            "folders_by": [partition_column] if self.partition_by else [],
        }
        lineage = {
            "first": last_commit["version"] + 1,
            "first_before": last_commit.get("first"),
        }
        self._write(
            df,
            last_commit
            | layout
            | lineage
            | {"columns": dict(df.dtypes), "buckets": buckets},
        )
        if last_commit.get("first_before"):
            ExternalTable(
                self._spark, self._log.published(last_commit["first_before"])[0]
            ).drop()
        return self

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        """Append rows, creating the table if needed. A streaming ``batch`` that is already committed is skipped."""
        if not self.exists():
            self.replace(df, batch=batch)
        elif (
            (last_commit := self._last_write())["batch"] is None
            or batch is None
            or batch > last_commit["batch"]
        ):
            self._write(
                df, last_commit if batch is None else last_commit | {"batch": batch}
            )

    def replace_partitions(self, df: DataFrame, partitions: Collection[str]) -> None:
        """Replace ``partitions`` with their rows in ``df``, clearing any with no rows. Others are left untouched."""
        replacement_df = df.filter(
            partition_name(self.partition_by).isin(list(partitions))
        )
        if self.exists():
            self._write(replacement_df, self._last_write(), replaced=sorted(partitions))
        else:
            self.replace(replacement_df)

    def superseded_folders(self) -> list[str]:
        """Return unreferenced write folders. They are safe to delete once no running job reads or writes them."""
        write_ids = {
            int(write_id)
            for write_id, *_ in self._register(self._last_write()).partitions()
        }
        active_folders = {
            self._log.published(write_id)[1]["folder"] for write_id in write_ids
        }
        unused_folders = set(self._log.subfolders(self._log.root)) - active_folders
        return sorted(
            f"{self._log.root}/{name}"
            for name in unused_folders
            if name.startswith("write=")
        )

    def _last_write(self) -> dict:
        _, last_commit = self._log.published()
        if _parse_partitioning(last_commit) != self.partition_by:
            raise ValueError(
                f"The table at {self._log.root} is partitioned by {_parse_partitioning(last_commit)}"
            )
        return last_commit

    def _write(
        self, df: DataFrame, metadata: dict, replaced: Collection[str] = ()
    ) -> None:
        if dict(df.dtypes) != metadata["columns"]:
            raise ValueError(
                f"Expected the columns {to_ddl(metadata['columns'])}, got {to_ddl(dict(df.dtypes))}"
            )
        df = df.withColumns(
            {
                column: partition_name(self.partition_by)
                for column in metadata["folders_by"]
            }
        )
        buckets = _parse_buckets(metadata)
        writer = (
            (buckets.arrange(df) if buckets else df)
            .write.format("parquet")
            .partitionBy(metadata["folders_by"])
        )
        save = (
            partial(save_in_buckets, self._spark, writer, buckets)
            if buckets
            else writer.save
        )
        inherited_metadata = {
            key: value
            for key, value in metadata.items()
            if key not in ("version", "folder", "replaced")
        }
        self._log.publish(
            save, after=metadata["version"], replaced=replaced, **inherited_metadata
        )
        self._register(self._last_write())

    def _register(self, last_commit: dict) -> ExternalTable:
        """Sync the catalog table with the commit log up to ``last_commit`` and return it."""
        partition_schema = {"write_id": "bigint"} | dict.fromkeys(
            last_commit["folders_by"], "string"
        )
        table = ExternalTable(
            self._spark,
            self._log.published(last_commit["first"])[0],
            list(partition_schema),
        )
        table.create(
            last_commit["columns"] | partition_schema, _parse_buckets(last_commit)
        )
        missing_versions = range(
            int(table.properties().get("next_write", last_commit["first"])),
            last_commit["version"] + 1,
        )
        partition_locations, replaced_by = {}, {}
        for version in missing_versions:
            folder, commit = self._log.published(version)
            subfolders = self._log.subfolders(folder) if self.partition_by else [""]
            partition_locations |= {
                (str(version), subfolder.partition("=")[2]): f"{folder}/{subfolder}"
                for subfolder in subfolders
            }
            replaced_by |= dict.fromkeys(commit["replaced"], version)

        def is_replaced(partition: Partition) -> bool:
            return int(partition[0]) < replaced_by.get(partition[1], 0)

        table.add_partitions(
            {
                partition: folder
                for partition, folder in partition_locations.items()
                if not is_replaced(partition)
            }
        )
        if replaced_by:
            table.drop_partitions(filter(is_replaced, table.partitions()))
        if missing_versions:
            table.set_property("next_write", missing_versions.stop)
        return table


def get_stored_partitioning(spark: SparkSession, path: str) -> str | Hashed | None:
    """Return the partitioning of the table at ``path``, or None if it is unpartitioned or doesn't exist."""
    log = CommitLog(spark, path)
    return _parse_partitioning(log.published()[1]) if log.version() else None


def _parse_partitioning(commit: dict) -> str | Hashed | None:
    return (
        Hashed(*commit["partition_by"])
        if isinstance(commit["partition_by"], list)
        else commit["partition_by"]
    )


def _parse_buckets(commit: dict) -> Buckets | None:
    return commit["buckets"] and Buckets(*commit["buckets"])
