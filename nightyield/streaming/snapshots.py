"""Streaming jobs for scraped data: delivered files, calendars, listings and monthly history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from nightyield.operators.calendar import (
    aggregate_monthly_calendar,
    pack_months_by_file,
    get_packed_file_dates,
    unpack_nights,
)
from nightyield.operators.cleansing import require_calendar_columns, parse_listings
from nightyield.operators.features import LAGS, with_trends
from nightyield.operators.history import latest_scrape_order
from nightyield.operators.relational import (
    broadcast_if_small,
    first_per_key,
    prefilter_by_keys,
    exclude_existing_keys,
)
from nightyield.operators.snapshots import Schedule
from nightyield.operators.validation import (
    conform_to_schema,
    has_column,
    require_columns,
)
from nightyield.schemas import KEYS, RAW_CALENDAR_SCHEMA, to_ddl, parse_schema
from nightyield.session import checkpoint, map_concurrently
from nightyield.sources.csv_files import CALENDAR_FILES, FolderDelivery, TableDelivery
from nightyield.sources.layouts import MONTH, cluster_by_partition, list_partitions
from nightyield.sources.tables import Table
from nightyield.streaming.live import LiveTable, UpsertTable, should_compact

_RAW_ROW_SCHEMA = {
    "source_file": "string",
    **RAW_CALENDAR_SCHEMA,
    "scraped_date": "date",
}
_FILE_LOG_SCHEMA = parse_schema(
    "file_name string, kind string, status string, missing_columns string, row_count bigint"
)
_MONTHLY_SCHEMA = parse_schema(
    "id bigint, year_month string, base_price double, txn_price double, booked bigint"
)

_SCRAPE_SCHEMA = parse_schema(
    "id bigint, year_month string, scraped_date date, txn_price double, booked bigint"
)


def get_file_log(spark: SparkSession, folder: str) -> Table:
    """Return the log of files seen by ``ingest_calendar_files``, with validation status and any rejection reason."""
    return Table(spark, f"{folder}/files", columns=_FILE_LOG_SCHEMA)


def ingest_calendar_files(
    files: DataFrame, folder: str, trigger_interval: str | None = None
) -> LiveTable:
    """Append the records of each valid calendar file exactly once.

    ``files`` is a stream of ``file_name`` with either the file's ``path`` or its ``body``. Files that were already
    loaded are skipped. Rejected files can be redelivered.
    """
    has_path = has_column(files, "path")
    require_columns(
        files, ["file_name", "path" if has_path else "body"], "delivered files"
    )
    raw_table = Table(files.sparkSession, f"{folder}/calendar", columns=_RAW_ROW_SCHEMA)
    file_log = get_file_log(files.sparkSession, folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_files_df = exclude_existing_keys(
            batch_df, file_log.read().filter(col("status") == "ok"), "file_name"
        )
        new_files_df = checkpoint(new_files_df.dropDuplicates(["file_name"]))
        if has_path:
            # The collect is bounded by the stream's limit on files per batch.
            delivery = FolderDelivery.of_files(
                batch_df.sparkSession, [row.path for row in new_files_df.collect()]
            )
        else:
            delivery = TableDelivery(new_files_df)
        raw_table.append(delivery.load(CALENDAR_FILES), batch_id)
        file_log.append(delivery.validate(CALENDAR_FILES), batch_id)
        if should_compact(batch_id):
            file_log.replace(file_log.read().sort("file_name"))

    return LiveTable.start(
        files.filter(CALENDAR_FILES.matches),
        raw_table.read,
        process_batch,
        folder,
        trigger_interval,
    )


def maintain_monthly_calendar(
    raw_calendar_df: DataFrame, folder: str, trigger_interval: str | None = None
) -> LiveTable:
    """Incrementally maintain bookings and median prices per listing-month.

    All nights are retained because a late row can change its file's scrape date and reassign nights to another file.
    A batch recomputes only listing-months that gain nights from an authoritative file or have a day reassigned.
    """
    require_calendar_columns(raw_calendar_df)
    spark = raw_calendar_df.sparkSession
    nights_table = Table(spark, f"{folder}/nights", partition_by=MONTH)
    file_dates_table = Table(spark, f"{folder}/file_dates")
    monthly_table = UpsertTable(
        spark, f"{folder}/monthly_calendar", _MONTHLY_SCHEMA, KEYS
    )

    def get_schedule_as_of(batch_id: int) -> Schedule:
        file_dates_df = file_dates_table.read().filter(col("batch") <= batch_id)
        return Schedule.of(
            file_dates_df.groupBy("source_file").agg(
                F.min("scraped_date").alias("scraped_date")
            )
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        packed_df = checkpoint(pack_months_by_file(batch_df))
        file_dates_df = get_packed_file_dates(packed_df).withColumn(
            "batch", lit(batch_id).cast("long")
        )
        new_rows_by_table = {
            nights_table: cluster_by_partition(packed_df),
            file_dates_table: file_dates_df,
        }
        map_concurrently(
            spark,
            lambda table: table.append(new_rows_by_table[table], batch_id),
            new_rows_by_table,
        )

        previous_schedule, current_schedule = map_concurrently(
            spark, get_schedule_as_of, [batch_id - 1, batch_id]
        )
        schedule_changes = previous_schedule.changes(current_schedule)
        reassigned_df = schedule_changes.keep(
            unpack_nights(nights_table.read(schedule_changes.months()))
        )
        affected_keys_df = checkpoint(
            reassigned_df.unionByName(current_schedule.keep(unpack_nights(packed_df)))
            .select(*KEYS)
            .distinct()
        )

        stored_df = nights_table.read(list_partitions(affected_keys_df)).join(
            broadcast_if_small(affected_keys_df), list(KEYS), "left_semi"
        )
        recomputed_df = aggregate_monthly_calendar(
            current_schedule.keep(unpack_nights(stored_df))
        )
        monthly_table.write(
            affected_keys_df.join(recomputed_df, list(KEYS), "left"),
            batch_id,
            delete_where=col("booked").isNull(),
        )
        if should_compact(batch_id):
            file_dates_table.replace(file_dates_table.read().sort("batch"))

    return LiveTable.start(
        raw_calendar_df, monthly_table.read, process_batch, folder, trigger_interval
    )


def maintain_listings(
    raw_listings_df: DataFrame, folder: str, trigger_interval: str | None = None
) -> LiveTable:
    """Maintain one cleansed row per listing from its latest scrape, with its first and last seen dates.

    The table is the only state. Each batch is merged with the stored rows for its listings and upserts one row
    per listing.
    """
    typed_df = parse_listings(raw_listings_df).filter(col("last_scraped").isNotNull())
    attribute_columns = [
        "source_file",
        *(
            name
            for name in typed_df.columns
            if name not in ("id", "last_scraped", "source_file")
        ),
    ]
    scraped_date = col("last_scraped")
    scrapes_df = typed_df.select(
        "id",
        scraped_date.alias("first_seen"),
        scraped_date.alias("last_seen"),
        *attribute_columns,
    )
    table = UpsertTable(
        raw_listings_df.sparkSession,
        f"{folder}/listings",
        dict(scrapes_df.dtypes),
        ["id"],
    )
    latest_scrape = F.max(struct("last_seen", *attribute_columns))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merged_df = (
            _union_with_stored(batch_df, table)
            .groupBy("id")
            .agg(
                F.min("first_seen").alias("first_seen"),
                latest_scrape.alias("latest"),
                F.max("is_new").alias("is_new"),
            )
        )
        table.write(
            merged_df.filter(col("is_new")).select("id", "first_seen", "latest.*"),
            batch_id,
        )

    return LiveTable.start(
        scrapes_df, table.read, process_batch, folder, trigger_interval
    )


def maintain_lag_features(
    history: DataFrame, folder: str, trigger_interval: str | None = None
) -> LiveTable:
    """Incrementally maintain price and booking lag features for each listing-month.

    The table is the only state, since each row records its scrape date. A new month or a newer scrape affects its
    own row and the next three, and a batch writes only those. Older or duplicate scrapes are dropped in favour of
    the stored row and cause no writes.
    """
    spark = history.sparkSession
    columns = dict(
        with_trends(spark.createDataFrame([], to_ddl(_SCRAPE_SCHEMA))).dtypes
    )
    table = UpsertTable(spark, f"{folder}/lag_features", columns, KEYS)
    lag_window = (
        Window.partitionBy("id").orderBy("year_month").rowsBetween(-max(LAGS), 0)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_df = first_per_key(
            _union_with_stored(batch_df, table), KEYS, *latest_scrape_order(), "is_new"
        )
        features_df = with_trends(
            latest_df.withColumn("is_new", F.max("is_new").over(lag_window))
        )
        table.write(features_df.filter(col("is_new")).drop("is_new"), batch_id)

    return LiveTable.start(
        conform_to_schema(history, _SCRAPE_SCHEMA, "the history"),
        table.read,
        process_batch,
        folder,
        trigger_interval,
    )


def _union_with_stored(batch_df: DataFrame, table: UpsertTable) -> DataFrame:
    """Union the batch, flagged ``is_new``, with its listings' stored versions. May also include other listings."""
    stored_df = prefilter_by_keys(
        table.versions().select(batch_df.columns), batch_df, "id"
    )
    return stored_df.withColumn("is_new", lit(False)).union(
        batch_df.withColumn("is_new", lit(True))
    )
