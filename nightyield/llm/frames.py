"""Helpers to materialise intermediate DataFrames and join them back to documents with null or duplicate ids."""

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, xxhash64

from nightyield.session import new_work_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per-session reference count of the writes using the config above. The last write to finish unsets it.
_active_writes: Counter[SparkSession] = Counter()
_active_writes_lock = threading.Lock()


def materialise(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared work folder so they survive executor loss, and clean up their shuffle files."""
    spark = rows.sparkSession
    path = new_work_folder(spark, "corpus")
    with _shuffle_cleanup_enabled(spark):
        rows.write.option("parquet.block.size", 32 << 20).parquet(
            path, compression="zstd"
        )
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    with _active_writes_lock:
        owns_conf = (
            _active_writes[spark] > 0
            or spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is None
        )
        if owns_conf:
            _active_writes[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _active_writes_lock:
            _active_writes[spark] -= owns_conf
            if owns_conf and not _active_writes[spark]:
                spark.conf.unset(_SHUFFLE_CLEANUP_CONF)


def document_key() -> Column:
    """Return a join key that distinguishes documents with a null or duplicate ``doc_id``. Duplicate rows share it."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    )


def with_document_key(documents: DataFrame) -> DataFrame:
    """Return the ``document`` join key, with the input columns nested in a ``row`` struct to avoid name collisions."""
    return documents.select(document_key().alias("document"), struct("*").alias("row"))
