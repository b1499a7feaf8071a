"""Data quality queries: values lost in type casting, and entity resolution for dimensions."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.queries.inputs import (
    load_budget_lines,
    create_scratch_gold,
    load_silver,
    load_staging,
)
from spendlake.reports import consistency, identity, repairs, spellings
from spendlake.session import map_concurrently


def money_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the exact amount parsed from each raw money string in staging."""
    return spellings.profile_money_formats(load_staging(spark, data_dir))


def code_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which raw codes cast to the same integer and which fail to cast."""
    return spellings.profile_code_formats(load_staging(spark, data_dir))


def period_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the year and month parsed from each period string, and which strings are invalid."""
    return spellings.profile_period_formats(load_staging(spark, data_dir))


def typing_loss_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values per column that silently become null when cast to the silver schema."""
    return spellings.profile_cast_failures(load_staging(spark, data_dir))


def misspelled_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the amount missing from each monthly total due to nonstandard period formats."""
    return repairs.find_misspelled_periods(load_silver(spark, data_dir))


def missing_ministries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute a payment's missing ministry from the one its unit belonged to at the time."""
    return repairs.impute_missing_ministries(load_silver(spark, data_dir))


def dimension_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate dimension keys and measure how much join fan-out would inflate totals."""
    return consistency.find_key_conflicts(load_silver(spark, data_dir))


def name_spelling_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each variant of a dimension name to the canonical spelling for its id."""
    return identity.map_canonical_spellings(load_silver(spark, data_dir))


def similar_unit_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match unit names to detect misspellings and duplicate units."""
    return identity.find_similar_unit_names(load_silver(spark, data_dir))


def unit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the versioned history of each managing unit's name and ministry."""
    return identity.build_unit_history(load_silver(spark, data_dir))


def unit_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each managing unit's lineage across name and code changes."""
    return identity.resolve_unit_lineages(load_silver(spark, data_dir))


def classification_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and register a dimension for each classification not in the star schema."""
    lines = load_budget_lines(spark, data_dir)
    gold = create_scratch_gold(spark)

    def publish_dimension(name: str) -> DataFrame:
        gold.publish(
            f"dim_{name}", identity.build_classification_dimension(lines, name)
        )
        return gold.table(f"dim_{name}").select(F.lit(name).alias("dimension"), "*")

    return reduce(
        DataFrame.union,
        map_concurrently(spark, publish_dimension, identity.OTHER_CLASSIFICATIONS),
    )
