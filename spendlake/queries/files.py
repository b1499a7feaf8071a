"""Queries on the drop folder's CSV files."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.model import STAGING_SCHEMA
from spendlake.operators import file_checks
from spendlake.plans.staging import load_folder
from spendlake.queries.inputs import RUN_TIME, load_archived_files, create_scratch_lake
from spendlake.reports import repairs
from spendlake.sources.export import ExportReader
from spendlake.sources.reports import store_report
from spendlake.sources.scratch import make_scratch_path
from spendlake.sources.tables import VersionedTable


def csv_to_staging(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load the drop folder into a new staging table, skipping files that fail validation."""
    lake = create_scratch_lake(spark)
    load_folder(
        spark,
        ExportReader(spark, data_dir).restore_drop_folder(),
        lake.staging,
        run_time,
    )
    return VersionedTable(spark, lake.staging).read_or_empty(STAGING_SCHEMA)


def csv_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's load status and failure reason, if any."""
    return file_checks.load_report(load_archived_files(spark, data_dir))


def header_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each header variant in the files to its staging name, silver name and type."""
    return file_checks.summarize_header_variants(load_archived_files(spark, data_dir))


def file_layout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's period column, header collisions, and available measures and dimensions."""
    return file_checks.layout_report(load_archived_files(spark, data_dir))


def any_layout_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each money column by period for files of any layout, and report header collisions."""
    totals, collisions = file_checks.money_totals(load_archived_files(spark, data_dir))
    store_report(collisions, make_scratch_path(spark, "clashes"), warn_if=F.lit(True))
    return totals


def staging_committed_as_float(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the column 'Valor Empenhado' to floating point, failing files where it can't be."""
    return file_checks.check_float_conversion(
        load_archived_files(spark, data_dir), "valor_empenhado"
    )


def copied_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate another file's records, and the payments they would double-count."""
    return repairs.find_duplicate_files(
        file_checks.staging_rows(load_archived_files(spark, data_dir))
    )
