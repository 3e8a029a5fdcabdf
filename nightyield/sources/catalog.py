"""DDL for external, partitioned Parquet tables in the Spark catalog. The statements change metadata only."""

import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from hashlib import sha256
from itertools import batched

from pyspark.sql import DataFrameWriter, SparkSession

from nightyield.sources.layouts import Buckets

Partition = tuple[str, ...]

_PARTITIONS_PER_STATEMENT = 200


@dataclass(frozen=True)
class ExternalTable:
    """An external table stored at ``location`` and partitioned by the columns in ``keys``."""

    spark: SparkSession
    location: str
    keys: Sequence[str] = ()

    @property
    def name(self) -> str:
        """The table name in the session's current database, derived from a hash of ``location``."""
        return f"nightyield_{sha256(self.location.encode()).hexdigest()[:20]}"

    def create(self, schema: Mapping[str, str], buckets: Buckets | None) -> None:
        """Register the table in the catalog if it does not exist."""
        columns_ddl = ", ".join(
            f"`{name}` {data_type}" for name, data_type in schema.items()
        )
        bucket_clause = (
            f"CLUSTERED BY ({', '.join(buckets.columns)}) INTO {buckets.number} BUCKETS"
            if buckets
            else ""
        )
        storage_clause = f"USING parquet PARTITIONED BY ({', '.join(self.keys)}) {bucket_clause} LOCATION :path"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns_ddl}) {storage_clause}",
            {"path": self.location},
        )

    def drop(self) -> None:
        """Drop the table from the catalog if it exists."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")

    def partitions(self) -> list[Partition]:
        """Return the partition column values of each registered partition."""
        paths = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return [
            tuple(segment.partition("=")[2] for segment in path.split("/"))
            for (path,) in paths
        ]

    def add_partitions(self, locations: Mapping[Partition, str]) -> None:
        """Register partitions at the given locations, skipping any that already exist."""
        for batch in batched(locations, _PARTITIONS_PER_STATEMENT):
            path_params = {
                f"path_{index}": locations[values] for index, values in enumerate(batch)
            }
            partition_clauses = " ".join(
                f"{self._spec(values)} LOCATION :{param_name}"
                for values, param_name in zip(batch, path_params)
            )
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partition_clauses}",
                path_params,
            )

    def drop_partitions(self, partitions: Iterable[Partition]) -> None:
        """Drop the given partitions from the catalog if they exist."""
        if partition_specs := ", ".join(map(self._spec, partitions)):
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {partition_specs}")

    def properties(self) -> dict[str, str]:
        """Return the table properties."""
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())

    def set_property(self, key: str, value: int) -> None:
        """Set a table property."""
        self.spark.sql(f"ALTER TABLE {self.name} SET TBLPROPERTIES ({key} = {value})")

    def _spec(self, values: Partition) -> str:
        return f"PARTITION ({', '.join(f'{key} = {value!r}' for key, value in zip(self.keys, values))})"


def save_in_buckets(
    spark: SparkSession, writer: DataFrameWriter, buckets: Buckets, folder: str
) -> None:
    """Write bucketed, sorted files to a new folder.

    Spark supports bucketed writes only for tables, so this creates an external staging table and then drops it.
    """
    staging_table = f"nightyield_draft_{uuid.uuid4().hex[:16]}"
    writer.bucketBy(buckets.number, *buckets.columns).sortBy(
        *buckets.columns
    ).saveAsTable(staging_table, path=folder)
    spark.sql(f"DROP TABLE {staging_table}")
