"""Streaming jobs that ingest new CSV files into staging and deduplicate reloaded rows."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendlake.functions.hashes import digest
from spendlake.model import LOADED_AT, SOURCE_COLUMNS, SOURCE_FILE
from spendlake.operators.joins import filter_by_batch_keys
from spendlake.plans.staging import DEFAULT_LAYOUT, Layout, load_history, stage_files
from spendlake.session import create_isolated_session
from spendlake.sources.csv_files import CsvFiles
from spendlake.sources.drop_folder import is_candidate, is_hidden, list_folder
from spendlake.sources.folders import Folder
from spendlake.sources.scratch import checkpoint as stored_once
from spendlake.sources.tables import VersionedTable
from spendlake.streaming.sinks import start_merge_stream

ROW_DIGEST = "row_digest"

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_MAX_FILE_AGE = "100000d"
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


def watch_drop_folder(
    drop_folder: str,
    staging: VersionedTable,
    checkpoint: str,
    files_per_batch: int = 10_000,
    every: str | None = None,
    layout: Layout = DEFAULT_LAYOUT,
) -> StreamingQuery:
    """Stage files as they arrive, once per path. Files must be moved in atomically.

    The stream carries only paths and sizes. Tasks read the files the same way as the batch
    loader, and `load_history` reports which files failed and why.
    """
    root = Folder(staging.spark, drop_folder).qualified()
    # Cap listing parallelism; Spark would otherwise launch one task per file in the batch.
    listing_conf = {
        _LISTING_PARALLELISM_SETTING: str(staging.spark.sparkContext.defaultParallelism)
    }
    new_files_df = (
        create_isolated_session(staging.spark, listing_conf)
        .readStream.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .options(
            recursiveFileLookup=True,
            maxFileAge=_MAX_FILE_AGE,
            maxFilesPerTrigger=files_per_batch,
        )
        .load(root)
        .selectExpr(f"substr(path, {len(root) + 2}) AS file_path", "length AS size")
    )

    def stage_batch(listing_df: DataFrame, batch_name: str) -> None:
        files = CsvFiles.from_folder(root, stored_once(listing_df))
        stage_files(files, staging, datetime.now(UTC), batch_name, layout)

    return start_merge_stream(new_files_df, staging, stage_batch, checkpoint, every)


def ingest_skipped_files(
    drop_folder: str, staging: VersionedTable, layout: Layout = DEFAULT_LAYOUT
) -> None:
    """Stage or report the empty and hidden CSV files that the streaming file source skips.

    Run this while `watch_drop_folder` is stopped, since a table supports one writer at a time.
    """
    is_skipped = (F.col("size") == 0) | is_hidden()
    listing_df = (
        list_folder(staging.spark, drop_folder)
        .filter(is_candidate() & is_skipped)
        .join(load_history(staging), "file_path", "left_anti")
    )
    if not listing_df.isEmpty():
        files = CsvFiles.from_folder(drop_folder, listing_df)
        stage_files(files, staging, datetime.now(UTC), layout=layout)


def deduplicate_new_rows(
    batch_df: DataFrame, existing_df: DataFrame | None
) -> DataFrame:
    """Return the earliest occurrence of each row not in `existing_df`, with its digest.

    Rows are shuffled once, by digest. Each output partition is sorted by source file, so later
    batches can skip Parquet row groups and pages that belong to other source files.
    """
    row_digest = digest(F.to_json(F.array(*SOURCE_COLUMNS, SOURCE_FILE)))
    row_number = F.row_number().over(Window.partitionBy(ROW_DIGEST).orderBy(LOADED_AT))
    new_df = (
        batch_df.withColumn(ROW_DIGEST, row_digest)
        .withColumn("copy", row_number)
        .filter("copy = 1")
    )
    if existing_df is not None:
        existing_digests_df = filter_by_batch_keys(
            existing_df, batch_df, SOURCE_FILE
        ).select(ROW_DIGEST)
        new_df = new_df.join(existing_digests_df, ROW_DIGEST, "left_anti")
    return new_df.select(*batch_df.columns, ROW_DIGEST).sortWithinPartitions(
        SOURCE_FILE
    )


def drop_reloaded_rows(
    staging: DataFrame, table: VersionedTable, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append rows deduplicated per source file, no matter how late a duplicate arrives.

    The target table serves as the deduplication state: it stores a SHA-256 digest per row, and a
    batch checks only the digests of its own source files. Duplicates are reduced map-side, before
    the shuffle.
    """

    def append_new_rows(batch_df: DataFrame, batch_name: str) -> None:
        table.append(
            deduplicate_new_rows(batch_df, table.read() if table.exists() else None),
            batch_name,
        )

    source_df = staging.select(*SOURCE_COLUMNS, LOADED_AT, SOURCE_FILE)
    return start_merge_stream(source_df, table, append_new_rows, checkpoint, every)
