"""Bronze layer: one full, untyped Parquet extract of the staging table per day."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.model import STAGING_SCHEMA
from spendlake.sources.folders import Folder
from spendlake.sources.parquet import parquet_writer, read_parquet

ROWS_PER_FILE = 35_000
EXTRACT_DATE = "extract_date"
DAY_PARTITIONS = ("year", "month", "day")
BRONZE_SCHEMA = f"{STAGING_SCHEMA}, year int, month int, day int"

# Daily partition path: the month is zero-padded, the day is not.
_DAY_PARTITION_FORMAT = "year=%d/month=%02d/day=%d"


def format_day_partition(day: date) -> str:
    return _DAY_PARTITION_FORMAT % (day.year, day.month, day.day)


def format_day_partition_column(date_col: str) -> Column:
    """Column expression equivalent of `format_day_partition`."""
    return F.format_string(
        _DAY_PARTITION_FORMAT, F.year(date_col), F.month(date_col), F.day(date_col)
    )


def write_extracts(
    extracts_df: DataFrame, base_path: str, replace_days: bool = False
) -> None:
    """Write rows to daily partitions based on `extract_date`, without a shuffle.

    Rows are appended by default. If `replace_days` is set, the partitions present in the input
    are overwritten. Other partitions are never modified.
    """
    partitioned_df = extracts_df.withColumns(
        {
            "year": F.year(EXTRACT_DATE),
            "month": F.date_format(EXTRACT_DATE, "MM"),
            "day": F.day(EXTRACT_DATE),
        }
    )
    (
        parquet_writer(partitioned_df.drop(EXTRACT_DATE))
        .partitionBy(*DAY_PARTITIONS)
        .options(maxRecordsPerFile=ROWS_PER_FILE, partitionOverwriteMode="dynamic")
        .mode("overwrite" if replace_days else "append")
        .save(base_path)
    )


def read_day(spark: SparkSession, base_path: str, day: date) -> DataFrame | None:
    """Read one day's extract with schema merging, or return None if it is missing or empty.

    Only that day's partition is listed. Any other failure is raised.
    """
    path = f"{base_path}/{format_day_partition(day)}"
    if Folder(spark, path).is_empty():
        return None
    return spark.read.option("mergeSchema", "true").parquet(path)


def with_extract_date(bronze_df: DataFrame) -> DataFrame:
    """Replace the `year`, `month` and `day` partition columns with `extract_date`."""
    return bronze_df.withColumn(EXTRACT_DATE, F.make_date(*DAY_PARTITIONS)).drop(
        *DAY_PARTITIONS
    )


def read_days(spark: SparkSession, base_path: str, days: Iterable[date]) -> DataFrame:
    """Read the given days' extracts with their `extract_date`, skipping missing partitions."""
    requested_paths = (f"{base_path}/{format_day_partition(day)}" for day in days)
    paths = [path for path in requested_paths if Folder(spark, path).exists()]
    return with_extract_date(read_parquet(spark, BRONZE_SCHEMA, paths, base_path))


def read_all_days(spark: SparkSession, base_path: str) -> DataFrame:
    """Read all extracts, including the `year`, `month` and `day` partition columns."""
    return read_parquet(
        spark, BRONZE_SCHEMA, [base_path] if Folder(spark, base_path).exists() else []
    )
