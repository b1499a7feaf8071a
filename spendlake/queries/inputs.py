"""Shared query inputs: loaders that expose an export as each layer, and default parameters."""

from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from spendlake.functions.periods import year_pushdown_filter
from spendlake.model import PERIOD_TEXT
from spendlake.operators.silver import to_silver, with_action
from spendlake.operators.star import Star, to_fact
from spendlake.plans.chains import Lake
from spendlake.plans.gold import GoldLayer
from spendlake.sources.csv_files import CsvFiles
from spendlake.sources.export import (
    BRONZE,
    DROP_FOLDER,
    REQUESTS,
    STAGING,
    ExportReader,
    filter_extract_by_day,
)
from spendlake.sources.scratch import make_scratch_path

BUDGET_YEAR = 2025
RUN_TIME = datetime(2026, 1, 15, 12, tzinfo=UTC)


def load_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return ExportReader(spark, data_dir).table(STAGING)


def load_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_silver(load_staging(spark, data_dir))


def load_budget_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver rows with the budget action as a string column."""
    return to_silver(with_action(load_staging(spark, data_dir)))


def load_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_fact(load_silver(spark, data_dir))


def load_star_schema(spark: SparkSession, data_dir: str) -> Star:
    return Star.from_silver(load_silver(spark, data_dir))


def load_star_schema_for_year(spark: SparkSession, data_dir: str, year: int) -> Star:
    """Load the star schema with full dimensions and a year filter pushed down to the fact scan."""
    staging_df = load_staging(spark, data_dir)
    fact_df = to_fact(
        to_silver(staging_df.filter(year_pushdown_filter(PERIOD_TEXT, year)))
    )
    return replace(Star.from_silver(to_silver(staging_df)), fact=fact_df)


def load_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return ExportReader(spark, data_dir).table(BRONZE)


def build_silver_for_day(bronze: DataFrame, day: date) -> DataFrame:
    return to_silver(filter_extract_by_day(bronze, day))


def load_archived_files(spark: SparkSession, data_dir: str) -> CsvFiles:
    return CsvFiles.from_archive(ExportReader(spark, data_dir).table(DROP_FOLDER))


def load_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return ExportReader(spark, data_dir).table(REQUESTS)


def create_scratch_lake(spark: SparkSession, **path_overrides: str) -> Lake:
    """Create an empty lake in the shared scratch directory."""
    return Lake.under(make_scratch_path(spark, "lake"), **path_overrides)


def create_scratch_gold(spark: SparkSession) -> GoldLayer:
    return create_scratch_lake(spark).open_gold(spark)
