"""Queries on successive extracts and loads: change detection and incremental refresh results."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.functions.clock import in_utc_year, utc_day_of
from spendlake.model import FACT_TABLE, LOADED_AT, PERIOD, SOURCE_FILE
from spendlake.operators.silver import to_silver, with_action
from spendlake.operators.star import Star
from spendlake.plans import incremental
from spendlake.plans.gold import GoldLayer
from spendlake.queries.inputs import (
    RUN_TIME,
    load_bronze,
    create_scratch_gold,
    build_silver_for_day,
    load_silver,
    load_staging,
)
from spendlake.reports import consistency
from spendlake.reports.questions import aggregate_payments, aggregate_by_period
from spendlake.sources.export import list_extract_days
from spendlake.sources.scratch import make_scratch_path
from spendlake.sources.tables import VersionedTable

FIRST_DAY = date(2026, 1, 12)
EARLIER_DAYS = (date(2026, 1, 13), date(2026, 1, 15))
NEXT_DAY = date(2026, 1, 16)
DISTANT_DAYS = (date(2026, 1, 13), date(2026, 1, 17))


def _build_gold_from_extracts(bronze: DataFrame, days: Sequence[date]) -> GoldLayer:
    gold = create_scratch_gold(bronze.sparkSession)
    for day in days:
        gold.write_fact(build_silver_for_day(bronze, day), RUN_TIME)
    return gold


def fact_partition_overwrite(
    spark: SparkSession, data_dir: str, days: Sequence[date] = DISTANT_DAYS
) -> DataFrame:
    """Load extracts into the fact table in order, each overwriting only its period partitions."""
    return aggregate_by_period(
        _build_gold_from_extracts(load_bronze(spark, data_dir), days).table(FACT_TABLE)
    )


def changed_periods_refresh(
    spark: SparkSession,
    data_dir: str,
    stored_days: Sequence[date] = EARLIER_DAYS,
    day: date = NEXT_DAY,
) -> DataFrame:
    """Refresh a stored fact table from a full extract, rewriting only the periods that changed."""
    bronze = load_bronze(spark, data_dir)
    gold = _build_gold_from_extracts(bronze, stored_days)
    return gold.write_changed_periods(build_silver_for_day(bronze, day), RUN_TIME)


def layer_reconciliation(
    spark: SparkSession,
    data_dir: str,
    stored_days: Sequence[date] = EARLIER_DAYS,
    day: date = NEXT_DAY,
) -> DataFrame:
    """Reconcile a stored fact table with a newer silver snapshot to find stale and missing data."""
    bronze = load_bronze(spark, data_dir)
    fact_df = _build_gold_from_extracts(bronze, stored_days).fact.read()
    return consistency.reconcile(build_silver_for_day(bronze, day), fact_df)


def orphan_fact_keys(
    spark: SparkSession, data_dir: str, days: Sequence[date] = DISTANT_DAYS
) -> DataFrame:
    """Find foreign keys orphaned when a refresh keeps old periods but drops their dimension rows."""
    bronze = load_bronze(spark, data_dir)
    gold = create_scratch_gold(spark)
    for day in days:
        gold.build(build_silver_for_day(bronze, day), RUN_TIME)
    return consistency.find_orphan_keys(Star.from_catalog(spark, gold.database))


def gold_rollback(
    spark: SparkSession,
    data_dir: str,
    days: Sequence[date] = (FIRST_DAY, *EARLIER_DAYS, NEXT_DAY),
    version: int = 1,
    later_days: Sequence[date] = DISTANT_DAYS[1:],
) -> DataFrame:
    """Refresh gold daily, roll back to `version`, resume, and return the version history."""
    bronze = load_bronze(spark, data_dir)
    gold = create_scratch_gold(spark)
    for day in days:
        gold.build_unless_empty(build_silver_for_day(bronze, day), RUN_TIME)
    gold.restore(version)
    for day in later_days:
        gold.build_unless_empty(build_silver_for_day(bronze, day), RUN_TIME)
    return gold.history()


def bronze_day_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the inserts, updates and deletes of budget lines between successive extracts."""
    bronze = load_bronze(spark, data_dir)
    return consistency.diff_extracts(
        to_silver(with_action(bronze)), list_extract_days(bronze)
    )


def dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each extract into the dimensions, keeping one row per id and never deleting rows."""
    bronze = load_bronze(spark, data_dir)
    members_table = VersionedTable(spark, make_scratch_path(spark, "members"))
    for day in list_extract_days(bronze):
        incremental.merge_dimension_members(
            members_table, build_silver_for_day(bronze, day), day
        )
    return members_table.read_or_empty(incremental.MEMBERS_SCHEMA).drop("named_on")


def latest_load_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staging rows one load year at a time, keeping only the latest load of each file."""
    silver_df = load_silver(spark, data_dir)
    table = incremental.latest_loads_table(
        spark, make_scratch_path(spark, "latest-loads")
    )
    for (year,) in sorted(
        silver_df.select(F.year(utc_day_of(LOADED_AT))).distinct().collect()
    ):
        incremental.merge_latest_loads(
            table, silver_df.filter(in_utc_year(LOADED_AT, year))
        )
    return aggregate_payments(
        table.read_or_empty(silver_df.schema), SOURCE_FILE, *PERIOD, LOADED_AT
    )


def reload_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the files that were staged more than once, and whether each reload changed anything."""
    return consistency.find_reloads(load_staging(spark, data_dir))


def first_reported_vs_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how late-arriving rows and reloads revised each ministry's monthly payments."""
    return consistency.compute_payment_revisions(load_silver(spark, data_dir))
