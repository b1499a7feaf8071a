"""Entry points for streaming jobs that read from a Parquet landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spendlake.model import REQUEST_SCHEMA, STAGING_SCHEMA
from spendlake.sources.bronze import BRONZE_SCHEMA, with_extract_date
from spendlake.sources.tables import VersionedTable
from spendlake.streaming import conversations, ingest, layers

FILES_PER_BATCH = 10_000


def _read_parquet_stream(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int
) -> DataFrame:
    return spark.readStream.load(
        folder, "parquet", schema, maxFilesPerTrigger=files_per_batch
    )


def watch_bronze(
    spark: SparkSession, folder: str, files: int = FILES_PER_BATCH
) -> DataFrame:
    """Read the bronze directory as a stream of raw rows with their `extract_date`."""
    return with_extract_date(_read_parquet_stream(spark, folder, BRONZE_SCHEMA, files))


def watch_staging_rows(
    spark: SparkSession, folder: str, files: int = FILES_PER_BATCH
) -> DataFrame:
    return _read_parquet_stream(spark, folder, STAGING_SCHEMA, files)


def watch_requests(
    spark: SparkSession, folder: str, files: int = FILES_PER_BATCH
) -> DataFrame:
    return _read_parquet_stream(spark, folder, REQUEST_SCHEMA, files)


# Job name -> (source reader, stream processor, target factory).
JOBS = {
    "silver": (watch_bronze, layers.append_to_silver, lambda spark, path: path),
    "fact": (watch_bronze, layers.keep_fact_current, layers.current_fact_table),
    "totals": (watch_staging_rows, layers.keep_monthly_totals, VersionedTable),
    "unique-rows": (watch_staging_rows, ingest.drop_reloaded_rows, VersionedTable),
    "activity": (watch_requests, conversations.track_activity, VersionedTable),
}


def start_job(
    spark: SparkSession,
    job_name: str,
    source: str,
    target: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start or resume one of `JOBS`, storing its checkpoint under the target directory."""
    read_source, start_query, open_target = JOBS[job_name]
    return start_query(
        read_source(spark, source),
        open_target(spark, target),
        f"{target}/_checkpoint",
        every,
    )
