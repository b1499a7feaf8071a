"""Queries that replay an export through the streaming jobs and summarize their output."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from spendlake.model import (
    FACT_SOURCE_COLUMNS,
    LOADED_AT,
    PERIOD,
    SOURCE_FILE,
    STAGING_SCHEMA,
)
from spendlake.operators.silver import to_silver
from spendlake.operators.star import to_fact
from spendlake.reports.questions import aggregate_payments, aggregate_by_period
from spendlake.sources.bronze import EXTRACT_DATE, read_all_days
from spendlake.sources.export import (
    BRONZE,
    DROP_FOLDER,
    REQUESTS,
    STAGING,
    ExportReader,
)
from spendlake.sources.scratch import make_scratch_path
from spendlake.sources.tables import VersionedTable
from spendlake.streaming import conversations, ingest, jobs, layers

DEFAULT_NUM_BATCHES = 3


def _make_stream_paths(spark: SparkSession) -> tuple[str, str]:
    """Return scratch paths for a stream's output table and checkpoint."""
    root = make_scratch_path(spark, "stream")
    return f"{root}/table", f"{root}/checkpoint"


def _get_files_per_batch(n_files: int, batches: int) -> int:
    return max(1, ceil(n_files / batches))


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Watch the drop folder and stage each CSV file exactly once.

    Returns the staging table's row counts and payment totals per file and period.
    """
    export = ExportReader(spark, data_dir)
    path, checkpoint = _make_stream_paths(spark)
    folder = export.restore_drop_folder()
    staging_table = VersionedTable(spark, path)
    files_per_batch = _get_files_per_batch(export.table(DROP_FOLDER).count(), batches)
    ingest.watch_drop_folder(
        folder, staging_table, checkpoint, files_per_batch
    ).awaitTermination()
    ingest.ingest_skipped_files(folder, staging_table)
    return aggregate_payments(
        to_silver(staging_table.read_or_empty(STAGING_SCHEMA)), SOURCE_FILE, *PERIOD
    )


def stream_bronze_to_silver(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Cast bronze rows as they arrive and append them to a silver table covering all extracts.

    Returns that table's row counts and totals per extract date and period.
    """
    folder = ExportReader(spark, data_dir).restore_bronze()
    path, checkpoint = _make_stream_paths(spark)
    n_files = len(read_all_days(spark, folder).inputFiles())
    bronze_stream = jobs.watch_bronze(
        spark, folder, _get_files_per_batch(n_files, batches)
    )
    layers.append_to_silver(bronze_stream, path, checkpoint).awaitTermination()
    return aggregate_by_period(
        spark.read.schema(to_silver(bronze_stream).schema).parquet(path), EXTRACT_DATE
    )


def stream_fact_refresh(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Refresh a fact table from a stream of extracts, keeping the latest extract per period.

    Returns the final row counts and payment totals per period and ministry, with the extract date.
    """
    bronze_stream = ExportReader(spark, data_dir).replay(
        BRONZE, batches, [EXTRACT_DATE, *FACT_SOURCE_COLUMNS]
    )
    path, checkpoint = _make_stream_paths(spark)
    fact_table = layers.current_fact_table(spark, path)
    layers.keep_fact_current(bronze_stream, fact_table, checkpoint).awaitTermination()
    fact_df = fact_table.read_or_empty(
        to_fact(to_silver(bronze_stream), keep=[EXTRACT_DATE]).schema
    )
    return aggregate_payments(fact_df, *PERIOD, "id_orgao", EXTRACT_DATE)


def stream_monthly_totals(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Update each ministry's monthly totals as staging rows arrive, never dropping late data."""
    staging_stream = ExportReader(spark, data_dir).replay(
        STAGING, batches, [LOADED_AT, *FACT_SOURCE_COLUMNS]
    )
    path, checkpoint = _make_stream_paths(spark)
    totals_table = VersionedTable(spark, path)
    layers.keep_monthly_totals(
        staging_stream, totals_table, checkpoint
    ).awaitTermination()
    return totals_table.read_or_empty(
        layers.aggregate_monthly_totals(staging_stream).schema
    )


def stream_drop_reloaded_rows(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Deduplicate rows across loads of the same file, even when it is reloaded months later.

    Returns the deduplicated row counts and payment totals per file.
    """
    staging_stream = ExportReader(spark, data_dir).replay(STAGING, batches)
    path, checkpoint = _make_stream_paths(spark)
    deduplicated_table = VersionedTable(spark, path)
    ingest.drop_reloaded_rows(
        staging_stream, deduplicated_table, checkpoint
    ).awaitTermination()
    return aggregate_payments(
        to_silver(deduplicated_table.read_or_empty(STAGING_SCHEMA)), SOURCE_FILE
    )


def stream_request_sessions(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Sessionize the question service's requests using a 10-minute inactivity gap."""
    request_stream = ExportReader(spark, data_dir).replay(REQUESTS, batches)
    path, checkpoint = _make_stream_paths(spark)
    activity_table = VersionedTable(spark, path)
    conversations.track_activity(
        request_stream, activity_table, checkpoint
    ).awaitTermination()
    return conversations.sessionize_activity(
        activity_table.read_or_empty(conversations.ACTIVITY_SCHEMA)
    )
