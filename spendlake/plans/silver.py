"""Build the typed silver table from a daily bronze extract."""

import logging
from datetime import datetime
from functools import reduce
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.functions.clock import timestamp_literal, local_day
from spendlake.functions.money import row_count, total
from spendlake.model import (
    PAID,
    PROCESSED_AT,
    SILVER_DATABASE,
    SILVER_TABLE,
    TOTAL_TYPE,
)
from spendlake.operators.silver import split_by_validity, to_silver
from spendlake.session import map_concurrently
from spendlake.sources.bronze import EXTRACT_DATE, format_day_partition, read_day
from spendlake.sources.catalog import ensure_database, qualify_table_name
from spendlake.sources.parquet import create_empty_df
from spendlake.sources.tables import VersionedTable

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "tb_quarentena"

_HISTORY_SCHEMA = f"version bigint, {EXTRACT_DATE} date, n_rows bigint, paid {TOTAL_TYPE}, is_current boolean"


class SilverLayer:
    """Silver layer stored in a folder. Each write is a full overwrite and creates a new version."""

    def __init__(
        self, spark: SparkSession, folder: str, database: str = SILVER_DATABASE
    ):
        self.spark = spark
        self.folder = folder
        self.database = database
        self.name = qualify_table_name(database, SILVER_TABLE)
        self.table = VersionedTable(spark, f"{folder}/{SILVER_TABLE}")
        self.quarantine = VersionedTable(spark, f"{folder}/{QUARANTINE_TABLE}")

    def refresh(
        self, bronze_folder: str, run_time: datetime, validate: bool = False
    ) -> bool:
        """Overwrite silver with the extract for the run's local date; False if missing or empty."""
        day = local_day(run_time)
        extract = read_day(self.spark, bronze_folder, day)
        if extract is None or extract.isEmpty():
            log.warning(
                "No extract in %s/%s; silver is unchanged",
                bronze_folder,
                format_day_partition(day),
            )
            self.register()
            return False
        properties = {EXTRACT_DATE: day.isoformat()}
        if validate:
            self.replace_validated(extract, run_time, **properties)
        else:
            self.replace(to_silver(extract), run_time, **properties)
        return True

    def replace(self, rows: DataFrame, run_time: datetime, **properties: str) -> None:
        """Overwrite silver with typed rows.

        Schema evolution adds new columns, retains missing ones and rejects type changes.
        """
        timestamped_rows = rows.withColumn(PROCESSED_AT, timestamp_literal(run_time))
        self.table.overwrite(timestamped_rows, properties=properties)
        self.register()

    def replace_validated(
        self, raw: DataFrame, run_time: datetime, **properties: str
    ) -> None:
        """Overwrite silver with the valid raw rows and the quarantine table with the rest."""
        accepted, rejected = split_by_validity(raw)
        writes = (
            lambda: self.replace(accepted, run_time, **properties),
            lambda: self.quarantine.overwrite(rejected, properties=properties),
        )
        map_concurrently(self.spark, call, writes)
        self.quarantine.register(qualify_table_name(self.database, QUARANTINE_TABLE))

    def history(self) -> DataFrame:
        """Scan each version's files and return its extract date, row count and total paid."""
        versions = self.table.history()
        summaries = (
            self.table.read(version.number).agg(
                F.lit(version.number),
                F.lit(version.properties.get(EXTRACT_DATE)).cast("date"),
                row_count(),
                total(PAID) if PAID in version.schema.names else F.lit(None),
                F.lit(version is versions[-1]),
            )
            for version in versions
        )
        return reduce(
            DataFrame.union, summaries, create_empty_df(self.spark, _HISTORY_SCHEMA)
        )

    def register(self) -> None:
        """Create the database or update its location, and point the table at the latest version."""
        ensure_database(self.spark, self.database, f"{self.folder}/{self.database}.db")
        if self.table.exists():
            self.table.register(self.name)
