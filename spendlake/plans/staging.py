"""Ingest the drop folder into the append-only staging table, and extract staging to bronze."""

import logging
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.functions.clock import as_utc, timestamp_literal, local_day
from spendlake.functions.headers import clean_name
from spendlake.functions.money import parse_float
from spendlake.model import LOADED_AT, SOURCE_COLUMNS, SOURCE_FILE
from spendlake.operators.file_checks import (
    REPORT_SCHEMA,
    load_report,
    build_staged_load_report,
    staging_rows,
)
from spendlake.sources.bronze import EXTRACT_DATE, format_day_partition, write_extracts
from spendlake.sources.csv_files import CsvFiles
from spendlake.sources.drop_folder import is_candidate, list_folder
from spendlake.sources.folders import Folder
from spendlake.sources.jdbc import JdbcTable
from spendlake.sources.parquet import read_parquet
from spendlake.sources.reports import store_report
from spendlake.sources.scratch import checkpoint, materialize_to_parquet
from spendlake.sources.tables import Version, VersionedTable

log = logging.getLogger(__name__)

# Each version lists all load reports to date, so the latest version has the full load history.
_LOAD_REPORTS_KEY = "load_reports"


@dataclass(frozen=True)
class Layout:
    """Expected staging columns, by normalized name. Files with any other header are rejected.

    Values remain strings, except in `as_float`, where a non-numeric value fails the whole file.
    """

    columns: Sequence[str] = SOURCE_COLUMNS
    as_float: str | None = None

    def __post_init__(self) -> None:
        if invalid_names := [
            name for name in self.columns if not name or name != clean_name(name)
        ]:
            raise ValueError(
                f"These columns are not given by their clean names: {invalid_names}"
            )
        if self.as_float not in (None, *self.columns):
            raise ValueError(f"{self.as_float} is not among the columns")


DEFAULT_LAYOUT = Layout()


class _StagingLoad:
    """The `rows` to append to staging from a set of files. Loading is all-or-nothing per file."""

    def __init__(self, files: CsvFiles, layout: Layout, run_time: datetime):
        self._refused = None
        if layout.as_float:
            self._refused = checkpoint(_find_files_with_invalid_floats(files, layout))
            files = files.without(self._refused)
        self._files, self._columns = files, layout.columns
        data_columns = (
            parse_float(name).alias(name) if name == layout.as_float else name
            for name in layout.columns
        )
        audit_columns = timestamp_literal(run_time).alias(LOADED_AT), SOURCE_FILE
        self.rows = staging_rows(files, layout.columns).select(
            *data_columns, *audit_columns
        )

    def refuse(self, errors: Mapping[str, str]) -> None:
        """Mark the given files as rejected by the database in the load report."""
        rows = [(name, "refused", 0, error) for name, error in errors.items()]
        rejected = self.rows.sparkSession.createDataFrame(rows, REPORT_SCHEMA)
        self._files = self._files.without(rejected)
        self._refused = (
            rejected if self._refused is None else rejected.union(self._refused)
        )

    def store_report(self, staged_rows: DataFrame, staging_folder: str) -> str:
        """Write the per-file load report, log failures, and return the report's path."""
        report = build_staged_load_report(self._files, staged_rows, self._columns)
        if self._refused is not None:
            report = report.union(self._refused)
        has_error = F.col("error").isNotNull()
        return store_report(report, f"{staging_folder}/_reports", warn_if=has_error)


def _find_files_with_invalid_floats(files: CsvFiles, layout: Layout) -> DataFrame:
    raw_value = F.col(layout.as_float)
    error = F.format_string(
        f"{layout.as_float} holds '%s', which is no number", F.min(raw_value)
    )
    return (
        staging_rows(files, layout.columns)
        .filter(raw_value.isNotNull() & parse_float(layout.as_float).isNull())
        .groupBy(F.col(SOURCE_FILE).alias("file_path"))
        .agg(F.lit("bad_value"), F.lit(0), error)
    )


def load_folder(
    spark: SparkSession,
    drop_folder: str,
    staging_folder: str,
    run_time: datetime,
    batch: str | None = None,
    layout: Layout = DEFAULT_LAYOUT,
    database: JdbcTable | None = None,
) -> DataFrame:
    """Append the folder's valid CSV files to staging and return the per-file load report.

    A rerun appends duplicates unless it uses the same `batch` name. If `database` is given, rows
    are appended there on every run and the staging folder stores only the reports.
    """
    listing = list_folder(spark, drop_folder)
    files = CsvFiles.from_folder(drop_folder, listing)
    if listing.filter(is_candidate()).isEmpty():
        log.warning("No CSV files in %s; nothing is written", drop_folder)
        return load_report(files)
    if database is None:
        return stage_files(
            files, VersionedTable(spark, staging_folder), run_time, batch, layout
        )
    load = _StagingLoad(files, layout, run_time)
    rows = materialize_to_parquet(load.rows, "staged")
    if errors := database.append_files(rows):
        load.refuse(errors)
        rows = rows.filter(~F.col(SOURCE_FILE).isin(*errors))
    return read_parquet(spark, REPORT_SCHEMA, [load.store_report(rows, staging_folder)])


def stage_files(
    files: CsvFiles,
    staging: VersionedTable,
    run_time: datetime,
    batch: str | None = None,
    layout: Layout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Validate and load the files in one pass, committing the rows and load report together."""
    if staging.holds(batch):
        log.info("Batch %s is already staged", batch)
        versions = range(staging.current().number)
        first_match = bisect_left(
            versions, True, key=lambda n: batch in staging.version(n).batches
        )
        version = staging.version(first_match)
    else:
        load = _StagingLoad(files, layout, run_time)
        prior_reports = _report_names(staging.latest())

        def write_report(staged_rows: DataFrame) -> dict[str, str]:
            report_name = load.store_report(staged_rows, staging.path).rpartition("/")[
                2
            ]
            return {_LOAD_REPORTS_KEY: " ".join([*prior_reports, report_name])}

        version = staging.append(load.rows, batch, write_report)
    return _read_reports(staging, _report_names(version)[-1:])


def _report_names(version: Version | None) -> list[str]:
    return version.properties.get(_LOAD_REPORTS_KEY, "").split() if version else []


def _read_reports(staging: VersionedTable, names: list[str]) -> DataFrame:
    paths = [f"{staging.path}/_reports/{name}" for name in names]
    return read_parquet(staging.spark, REPORT_SCHEMA, paths)


def load_history(staging: VersionedTable) -> DataFrame:
    """Return the reports for all loads in the staging table."""
    return _read_reports(staging, _report_names(staging.latest()))


def extract_to_bronze(
    staging: DataFrame,
    bronze_folder: str,
    run_time: datetime,
    replace_day: bool = False,
) -> None:
    """Write a full, unmodified snapshot of staging to the bronze partition for the run's local date.

    Existing extracts are preserved unless `replace_day` is set, which overwrites that partition.
    Retries with the same run time are idempotent wherever the run failed: a day's first extract
    overwrites its partial output, and later ones are written to a temporary folder, then moved in.
    """
    spark = staging.sparkSession
    day = local_day(run_time)
    run_id = f"{as_utc(run_time):%Y%m%dT%H%M%S.%f}"
    journal, target = (
        Folder(spark, bronze_folder) / name
        for name in ("_runs", format_day_partition(day))
    )
    is_first, is_written, is_finished = (
        (journal / f"{run_id}.{step}").exists()
        for step in ("first", "written", "finished")
    )
    if is_finished and not replace_day:
        log.info("The extract of %s is already in bronze", run_time)
        return

    extract = staging.withColumn(EXTRACT_DATE, F.lit(day.isoformat()).cast("date"))
    if replace_day or is_first:
        write_extracts(extract, bronze_folder, replace_days=True)
    elif target.is_empty():
        journal.publish_note(f"{run_id}.first", "")
        write_extracts(extract, bronze_folder)
    else:
        if not is_written:
            temp_folder = f"{run_id}-{uuid4().hex}"
            write_extracts(extract, f"{journal.path}/{temp_folder}")
            journal.publish_note(f"{run_id}.written", temp_folder)
        (
            journal / journal.read_note(f"{run_id}.written") / format_day_partition(day)
        ).move_files_into(target)
    if not is_finished:
        journal.publish_note(f"{run_id}.finished", "")
