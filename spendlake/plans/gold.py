"""Build the gold star schema from the silver table and register it in the catalog."""

import json
import logging
from collections.abc import Callable
from datetime import datetime
from functools import partial, reduce
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.functions.clock import timestamp_literal
from spendlake.functions.money import row_count, total
from spendlake.model import (
    CALENDAR_TABLE,
    DIMENSIONS,
    FACT_LOADED_AT,
    FACT_TABLE,
    GOLD_DATABASE,
    GOLD_SCHEMAS,
    PAID,
    PERIOD,
    TOTAL_TYPE,
    Dimension,
)
from spendlake.operators.changes import compare_periods, filter_changed_periods
from spendlake.operators.star import (
    build_calendar_dimension,
    get_measure_columns,
    build_named_dimension,
    to_fact,
)
from spendlake.plans.silver import SilverLayer
from spendlake.session import map_concurrently
from spendlake.sources.catalog import (
    ensure_external_table,
    ensure_database,
    qualify_table_name,
)
from spendlake.sources.folders import Folder
from spendlake.sources.parquet import create_empty_df
from spendlake.sources.scratch import checkpoint
from spendlake.sources.tables import MissingTableError, VersionedTable

log = logging.getLogger(__name__)

_HISTORY_SCHEMA = f"version bigint, table_name string, n_rows bigint, n_periods bigint, paid {TOTAL_TYPE}"


class GoldLayer:
    """Gold layer stored in a folder. The constructor creates its database or updates its location.

    Each completed build or restore creates a version of the whole star schema, numbered from 0,
    with a manifest recording the corresponding version of each table.
    """

    def __init__(self, spark: SparkSession, folder: str, database: str = GOLD_DATABASE):
        self.spark = spark
        self.folder = folder
        self.database = database
        self.fact = VersionedTable(spark, f"{folder}/{FACT_TABLE}", PERIOD)
        self._versions = Folder(spark, f"{folder}/_versions")
        ensure_database(spark, database, f"{folder}/{database}.db")

    def table(self, name: str) -> DataFrame:
        """Read a table through the catalog, as a SQL query would."""
        return self.spark.table(qualify_table_name(self.database, name))

    def refresh(
        self, silver: SilverLayer, run_time: datetime, changed_only: bool = False
    ) -> list[str]:
        """Build gold from the current silver version, skipping dimensions already built from it."""
        version = silver.table.current()
        rows = silver.table.read(version.number)
        return self.build(rows, run_time, changed_only, source=version.folders[0])

    def build(
        self,
        silver: DataFrame,
        run_time: datetime,
        changed_only: bool = False,
        source: str | None = None,
    ) -> list[str]:
        """Write and register the tables whose required columns are present; return their names.

        Dimensions are fully overwritten. Fact partitions are overwritten only for periods in the
        input or, with `changed_only`, for periods that changed. Tables are written concurrently,
        and each write reads only the columns it needs.
        """
        required_measure = get_measure_columns(silver)[:1] or ["a vl_ column"]
        write_fact = self.write_changed_periods if changed_only else self.write_fact
        table_specs: dict[str, tuple[list[str], Callable[[], object]]] = {
            FACT_TABLE: (
                [*PERIOD, *required_measure],
                partial(write_fact, silver, run_time),
            ),
            CALENDAR_TABLE: ([*PERIOD], partial(self.write_calendar, silver, source)),
        }
        for dimension in DIMENSIONS:
            table_specs[dimension.table] = (
                [dimension.silver_code, dimension.silver_name],
                partial(self.write_dimension, silver, dimension, source),
            )
        writes = {}
        for table, (required_columns, write) in table_specs.items():
            if missing := [
                column for column in required_columns if column not in silver.columns
            ]:
                log.warning(
                    "Skipping %s: silver lacks %s", table, " and ".join(missing)
                )
            else:
                writes[table] = write
        map_concurrently(self.spark, call, writes.values())
        self._note_version()
        return list(writes)

    def build_unless_empty(self, silver: DataFrame, run_time: datetime) -> None:
        """Run `build`, or record a version without changing any table if the input is empty."""
        if silver.isEmpty():
            self._note_version()
        else:
            self.build(silver, run_time)

    def write_fact(self, silver: DataFrame, run_time: datetime) -> None:
        """Overwrite the fact partitions for the periods in the input, including null periods."""
        self._replace_periods(to_fact(silver), run_time)

    def write_changed_periods(self, silver: DataFrame, run_time: datetime) -> DataFrame:
        """Overwrite only the changed fact partitions and return each period's change status."""
        batch = to_fact(silver)
        existing = (
            self.fact.read().drop(FACT_LOADED_AT)
            if self.fact.exists()
            else batch.limit(0)
        )
        period_diff = checkpoint(compare_periods(existing, batch))
        self._replace_periods(filter_changed_periods(batch, period_diff), run_time)
        return period_diff

    def _replace_periods(self, fact_rows: DataFrame, run_time: datetime) -> None:
        self.fact.overwrite_partitions(
            fact_rows.withColumn(FACT_LOADED_AT, timestamp_literal(run_time))
        )
        self.fact.register(qualify_table_name(self.database, FACT_TABLE))

    def write_dimension(
        self, silver: DataFrame, dimension: Dimension, source: str | None = None
    ) -> None:
        rows = build_named_dimension(silver, dimension)
        self.publish(dimension.table, rows.orderBy(*rows.columns), source)

    def write_calendar(self, silver: DataFrame, source: str | None = None) -> None:
        self.publish(
            CALENDAR_TABLE, build_calendar_dimension(silver).orderBy(*PERIOD), source
        )

    def publish(self, name: str, rows: DataFrame, source: str | None = None) -> None:
        """Atomically overwrite an unpartitioned table, then register it."""
        table = self._stored(name)
        table.overwrite(rows, batch=source)
        table.register(qualify_table_name(self.database, name))

    def register(self) -> None:
        """Register the gold tables found in the folder, e.g. to populate or recover a catalog."""
        for name, table in self._written_tables().items():
            table.register(qualify_table_name(self.database, name))

    def restore(self, version: int) -> None:
        """Restore an earlier version as the latest. Writes only metadata, regardless of table size.

        If a restore is interrupted between tables, rerun it to complete it.
        """
        table_versions = self._table_versions(version)
        for name, table in self._written_tables().items():
            table.restore(table_versions.get(name))
        self.register()
        self._note_version()

    def read(self, name: str, version: int) -> DataFrame:
        """Read a table as of a gold version; return an empty DataFrame if it did not exist yet."""
        table_version = self._table_versions(version).get(name)
        if table_version is None:
            return create_empty_df(self.spark, GOLD_SCHEMAS[name])
        return self._stored(name).read(table_version)

    def history(self) -> DataFrame:
        """Return row counts per version and table, plus the fact's period count and total paid."""

        def summarize(version: int, name: str) -> DataFrame:
            rows = self.read(name, version)
            fact_metrics = [F.lit(None), F.lit(None)]
            if name == FACT_TABLE:
                paid = PAID if PAID in rows.columns else F.lit(None)
                fact_metrics = [F.count_distinct(F.struct(*PERIOD)), total(paid)]
            return rows.agg(F.lit(version), F.lit(name), row_count(), *fact_metrics)

        versions = range(len(self._versions.names()))
        summaries = (
            summarize(version, name) for version in versions for name in GOLD_SCHEMAS
        )
        return reduce(
            DataFrame.union, summaries, create_empty_df(self.spark, _HISTORY_SCHEMA)
        )

    def _note_version(self) -> None:
        manifest = {
            name: table.current().number
            for name, table in self._written_tables().items()
        }
        self._versions.publish_note(
            f"{len(self._versions.names())}.json", json.dumps(manifest)
        )

    def _table_versions(self, version: int) -> dict[str, int]:
        if not (self._versions / f"{version}.json").exists():
            raise MissingTableError(f"{self.folder} has no version {version}")
        return json.loads(self._versions.read_note(f"{version}.json"))

    def _written_tables(self) -> dict[str, VersionedTable]:
        return {
            name: table
            for name in GOLD_SCHEMAS
            if (table := self._stored(name)).exists()
        }

    def _stored(self, name: str) -> VersionedTable:
        if name == FACT_TABLE:
            return self.fact
        return VersionedTable(self.spark, f"{self.folder}/{name}")


def create_missing_gold_tables(
    spark: SparkSession, folder: str, database: str = GOLD_DATABASE
) -> None:
    """Create an empty table for each table in the published schema missing from the catalog."""
    if not spark.catalog.databaseExists(database):
        ensure_database(spark, database, f"{folder}/{database}.db")
    for table, columns in GOLD_SCHEMAS.items():
        ensure_external_table(
            spark, qualify_table_name(database, table), f"{folder}/{table}", columns
        )
