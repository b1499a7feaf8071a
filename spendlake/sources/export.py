"""Read an export of the lake's inputs: one Parquet table per input, all in one folder."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.sources.archive import restore_folder
from spendlake.sources.bronze import EXTRACT_DATE, write_extracts
from spendlake.sources.scratch import make_scratch_path

STAGING = "stg_gastos"
BRONZE = "bronze_gastos"
DROP_FOLDER = "csv_files"
REQUESTS = "agent_requests"
MESSAGES = "chat_messages"
RUNS = "job_runs"


@dataclass(frozen=True)
class ExportReader:
    """Reads exported tables, or restores them to the input layout that the jobs expect.

    The export is never modified; restored copies are written to the cluster's shared folder.
    """

    spark: SparkSession
    folder: str

    def table(self, table_name: str) -> DataFrame:
        return self.spark.read.parquet(self._path(table_name))

    def restore_drop_folder(self) -> str:
        """Restore the archived files to a scratch folder and return its path."""
        path = make_scratch_path(self.spark, "drop")
        restore_folder(self.table(DROP_FOLDER), path)
        return path

    def restore_bronze(self) -> str:
        """Restore the daily bronze partitions to a scratch folder and return its path."""
        path = make_scratch_path(self.spark, "bronze")
        write_extracts(self.table(BRONZE), path)
        return path

    def replay(
        self, table_name: str, n_batches: int, columns: Sequence[str] = ("*",)
    ) -> DataFrame:
        """Replay a table as a file stream in roughly `n_batches` micro-batches.

        A table with enough files is streamed in place. Otherwise the selected columns are
        rewritten to enough files for every micro-batch to use all cores.
        """
        path = self._path(table_name)
        df = self.table(table_name).select(*columns)
        n_files = len(df.inputFiles())
        if n_files < n_batches or n_files == 1:
            path = make_scratch_path(self.spark, "replay")
            n_target_files = n_batches * self.spark.sparkContext.defaultParallelism
            df.write.option(
                "maxRecordsPerFile", ceil(df.count() / n_target_files)
            ).parquet(path)
            n_files = len(self.spark.read.schema(df.schema).parquet(path).inputFiles())
        reader = self.spark.readStream.schema(df.schema)
        return reader.option(
            "maxFilesPerTrigger", max(1, ceil(n_files / n_batches))
        ).parquet(path)

    def _path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"


def filter_extract_by_day(bronze_df: DataFrame, day: date) -> DataFrame:
    """Filter an exported bronze table to one day, dropping `extract_date` to match its partition."""
    return bronze_df.filter(F.col(EXTRACT_DATE) == day.isoformat()).drop(EXTRACT_DATE)


def list_extract_days(bronze_df: DataFrame) -> list[date]:
    """Return the distinct extract dates of an exported bronze table in ascending order."""
    return sorted(day for (day,) in bronze_df.select(EXTRACT_DATE).distinct().collect())
