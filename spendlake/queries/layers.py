"""Queries that run the batch jobs and return their persisted output."""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from spendlake import model
from spendlake.operators.silver import QUARANTINE_FLAGS
from spendlake.plans import chains
from spendlake.plans.gold import GoldLayer
from spendlake.plans.silver import SilverLayer
from spendlake.plans.staging import extract_to_bronze
from spendlake.queries.inputs import (
    RUN_TIME,
    load_bronze,
    create_scratch_gold,
    create_scratch_lake,
    build_silver_for_day,
    load_silver,
    load_staging,
)
from spendlake.sources.bronze import read_all_days
from spendlake.sources.catalog import describe_tables
from spendlake.sources.export import RUNS, ExportReader, list_extract_days
from spendlake.sources.parquet import create_empty_df

EXTRACTION_TIME = datetime(2026, 1, 16, 1, 30, tzinfo=UTC)


def _read_registered_fact(gold: GoldLayer) -> DataFrame:
    """Return the fact table in published column order, or an empty DataFrame if it is missing."""
    empty_df = create_empty_df(gold.spark, model.GOLD_SCHEMAS[model.FACT_TABLE])
    if not gold.fact.exists():
        return empty_df
    return gold.table(model.FACT_TABLE).select(empty_df.columns)


def _publish_layers(
    spark: SparkSession, data_dir: str, run_time: datetime
) -> tuple[SilverLayer, GoldLayer]:
    lake = create_scratch_lake(spark)
    silver = lake.open_silver(spark)
    gold = lake.open_gold(spark)
    silver.replace(load_silver(spark, data_dir), run_time)
    gold.refresh(silver, run_time)
    return silver, gold


def _publish_dimension(
    spark: SparkSession, data_dir: str, dimension: model.Dimension
) -> DataFrame:
    gold = create_scratch_gold(spark)
    gold.write_dimension(load_silver(spark, data_dir), dimension)
    return gold.table(dimension.table)


def staging_to_bronze(
    spark: SparkSession, data_dir: str, run_time: datetime = EXTRACTION_TIME
) -> DataFrame:
    """Extract the full staging table into the bronze partition for the run's local date."""
    lake = create_scratch_lake(spark)
    extract_to_bronze(load_staging(spark, data_dir), lake.bronze, run_time)
    return read_all_days(spark, lake.bronze)


def bronze_to_silver(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build and register the typed silver table from the run date's extract."""
    silver = create_scratch_lake(spark).open_silver(spark)
    refreshed = silver.refresh(ExportReader(spark, data_dir).restore_bronze(), run_time)
    return (
        spark.table(silver.name)
        if refreshed
        else create_empty_df(spark, model.SILVER_SCHEMA)
    )


def silver_to_gold(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build the star schema from a stored silver table and return the registered fact table."""
    _, gold = _publish_layers(spark, data_dir, run_time)
    return _read_registered_fact(gold)


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every logged run of the daily pipeline in order and return the final fact table."""
    export = ExportReader(spark, data_dir)
    lake = create_scratch_lake(spark, bronze=export.restore_bronze())
    chains.run_backfill(spark, lake, export.table(RUNS))
    return _read_registered_fact(lake.open_gold(spark))


def files_to_gold(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the full pipeline from the drop folder to gold and return the registered fact table."""
    lake = create_scratch_lake(spark)
    chains.run_from_files(
        spark, ExportReader(spark, data_dir).restore_drop_folder(), lake, run_time
    )
    return _read_registered_fact(lake.open_gold(spark))


def run_bronze_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve which bronze folder each logged run reads, and whether it exists."""
    export = ExportReader(spark, data_dir)
    return chains.resolve_run_folders(export.table(RUNS), export.restore_bronze())


def dim_orgao(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and register the ministry dimension."""
    return _publish_dimension(spark, data_dir, model.MINISTRY)


def dim_gestao(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and register the administration dimension."""
    return _publish_dimension(spark, data_dir, model.ADMINISTRATION)


def dim_unidade_gestora(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and register the managing unit dimension."""
    return _publish_dimension(spark, data_dir, model.MANAGING_UNIT)


def dim_unidade_orcamentaria(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and register the budget unit dimension."""
    return _publish_dimension(spark, data_dir, model.BUDGET_UNIT)


def dim_tempo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and register the calendar dimension."""
    gold = create_scratch_gold(spark)
    gold.write_calendar(load_silver(spark, data_dir))
    return gold.table(model.CALENDAR_TABLE)


def catalog_registration(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Publish silver and gold, re-register their tables, and list the resulting catalog entries."""
    catalog_dfs = []
    for layer in _publish_layers(spark, data_dir, run_time):
        layer.register()
        catalog_dfs.append(describe_tables(spark, layer.database, layer.folder))
    return reduce(DataFrame.union, catalog_dfs)


def silver_version_history(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Overwrite silver with each extract in order and return its version history."""
    bronze = load_bronze(spark, data_dir)
    silver = create_scratch_lake(spark).open_silver(spark)
    for day in list_extract_days(bronze):
        silver.replace(
            build_silver_for_day(bronze, day), run_time, extract_date=day.isoformat()
        )
    return silver.history()


def silver_quarantine(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Validate staging rows while loading silver and return the quarantined rows."""
    silver = create_scratch_lake(spark).open_silver(spark)
    silver.replace_validated(load_staging(spark, data_dir), run_time)
    detail_cols = (
        model.PERIOD_TEXT,
        "codigo_orgao_superior",
        "codigo_unidade_gestora",
        "valor_pago_r",
    )
    return silver.quarantine.read().select(
        model.LOADED_AT, model.SOURCE_FILE, *detail_cols, *QUARANTINE_FLAGS
    )
