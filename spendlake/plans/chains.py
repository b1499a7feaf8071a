"""End-to-end pipelines across the layers. Each job reads the previous job's stored output.

Every step either overwrites its output or skips completed work, so an interrupted run can be
resumed by rerunning it with the same run time.
"""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.functions.clock import as_utc, from_micros, local_day_of
from spendlake.functions.money import row_count
from spendlake.model import GOLD_DATABASE, SILVER_DATABASE
from spendlake.plans.gold import GoldLayer
from spendlake.plans.silver import SilverLayer
from spendlake.plans.staging import (
    DEFAULT_LAYOUT,
    Layout,
    extract_to_bronze,
    load_folder,
)
from spendlake.sources.bronze import (
    EXTRACT_DATE,
    format_day_partition_column,
    read_days,
)
from spendlake.sources.folders import Folder
from spendlake.sources.tables import VersionedTable

log = logging.getLogger(__name__)

LAYERS = ("staging", "bronze", "silver", "gold")


@dataclass(frozen=True)
class Lake:
    """Storage paths and catalog database names for the lake's layers."""

    staging: str
    bronze: str
    silver: str
    gold: str
    silver_database: str = SILVER_DATABASE
    gold_database: str = GOLD_DATABASE

    @classmethod
    def under(cls, root: str, **overrides: str) -> "Lake":
        """Return a lake with one subfolder of `root` per layer, unless overridden."""
        folders = {layer: f"{root}/{layer}" for layer in LAYERS}
        return cls(**(folders | overrides))

    def open_silver(self, spark: SparkSession) -> SilverLayer:
        return SilverLayer(spark, self.silver, self.silver_database)

    def open_gold(self, spark: SparkSession) -> GoldLayer:
        return GoldLayer(spark, self.gold, self.gold_database)

    def versioned_tables(self, spark: SparkSession) -> list[VersionedTable]:
        """Return the existing versioned tables. Every layer except bronze is versioned."""
        paths = [
            f"{layer}/{name}"
            for layer in (self.silver, self.gold)
            for name in Folder(spark, layer).names()
        ]
        tables = (VersionedTable(spark, path) for path in (self.staging, *paths))
        return [table for table in tables if table.exists()]


def run_daily(
    spark: SparkSession, lake: Lake, run_time: datetime, changed_only: bool = False
) -> None:
    """Refresh silver from bronze and, if that succeeds, refresh gold from silver."""
    silver = lake.open_silver(spark)
    silver.refresh(lake.bronze, run_time)
    if silver.table.exists():
        lake.open_gold(spark).refresh(silver, run_time, changed_only)
    else:
        log.warning("There is no silver table yet; gold is not built")


def run_backfill(spark: SparkSession, lake: Lake, runs: DataFrame) -> None:
    """Execute runs (`run_id`, `started_at`) in chronological order, skipping completed ones."""
    journal = Folder(spark, f"{lake.gold}/_finished_runs")
    finished_run_ids = set(journal.names())
    schedule = runs.select(F.unix_micros("started_at"), "run_id").collect()
    for started_at, run_id in sorted(schedule):
        if str(run_id) not in finished_run_ids:
            run_time = from_micros(started_at)
            run_daily(spark, lake, run_time)
            journal.publish_note(str(run_id), run_time.isoformat())


def run_from_files(
    spark: SparkSession,
    drop_folder: str,
    lake: Lake,
    run_time: datetime,
    layout: Layout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Run the full pipeline on the drop folder and return the per-file load report."""
    batch = f"run of {as_utc(run_time).isoformat()}"
    report = load_folder(spark, drop_folder, lake.staging, run_time, batch, layout)
    staging = VersionedTable(spark, lake.staging)
    if staging.exists():
        extract_to_bronze(staging.read(), lake.bronze, run_time, replace_day=True)
    run_daily(spark, lake, run_time)
    return report


def resolve_run_folders(runs: DataFrame, bronze_folder: str) -> DataFrame:
    """Return the bronze partition folder each run reads, with its status and row count."""
    run_dates = runs.select("run_id", local_day_of("started_at").alias("ref_date"))
    days = [day for (day,) in run_dates.select("ref_date").distinct().collect()]
    extracts = read_days(runs.sparkSession, bronze_folder, days)
    row_counts = extracts.groupBy(F.col(EXTRACT_DATE).alias("ref_date")).agg(
        row_count()
    )
    return run_dates.join(row_counts, "ref_date", "left").select(
        "run_id",
        "ref_date",
        format_day_partition_column("ref_date").alias("folder"),
        F.expr("if(n_rows > 0, 'found', 'missing') AS status"),
        F.zeroifnull("n_rows").alias("n_rows"),
    )
