"""Spending queries: common business questions and budget execution reports."""

from pyspark.sql import DataFrame, SparkSession

from spendlake.model import COMMITTED, PAID
from spendlake.queries.inputs import (
    BUDGET_YEAR,
    load_fact,
    load_budget_lines,
    create_scratch_gold,
    load_silver,
    load_star_schema,
    load_star_schema_for_year,
)
from spendlake.reports import budget, questions
from spendlake.service.guard import DEFAULT_LIMIT
from spendlake.sources.scratch import materialize_to_parquet

CUBE_TABLE = "cubo_gastos"


def total_paid_in_year(
    spark: SparkSession, data_dir: str, year: int = BUDGET_YEAR
) -> DataFrame:
    """Return the total amount paid in a year."""
    return questions.compute_measure_total(
        load_star_schema_for_year(spark, data_dir, year).fact, PAID, year
    )


def total_committed_in_month(
    spark: SparkSession, data_dir: str, year: int = BUDGET_YEAR, month: int = 11
) -> DataFrame:
    """Return the total amount committed in a month."""
    return questions.compute_measure_total(
        load_star_schema_for_year(spark, data_dir, year).fact, COMMITTED, year, month
    )


def top_orgaos_by_paid(
    spark: SparkSession,
    data_dir: str,
    year: int = BUDGET_YEAR,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return the top ministries by amount paid in a year."""
    return questions.top_ministries(
        load_star_schema_for_year(spark, data_dir, year), year, limit
    )


def month_detail(
    spark: SparkSession,
    data_dir: str,
    year: int = BUDGET_YEAR,
    month: int = 1,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """List one month's largest payments with the names of their ministries and units."""
    return questions.get_top_payments(
        load_star_schema_for_year(spark, data_dir, year), year, month, limit
    )


def totals_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum all measures per year by ministry, administration, managing unit and budget unit."""
    return questions.aggregate_by_dimension(load_star_schema(spark, data_dir))


def totals_by_semester(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum all measures per year and semester."""
    return questions.aggregate_by_semester(load_star_schema(spark, data_dir))


def star_flat_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the fact table denormalized with names and semester, without join fan-out."""
    return materialize_to_parquet(
        questions.denormalize_fact(load_star_schema(spark, data_dir)), "flat"
    )


def name_search_totals(
    spark: SparkSession, data_dir: str, search: str = "Coordenação"
) -> DataFrame:
    """Return yearly payments for units whose name matches `search`, ignoring case and accents."""
    return questions.aggregate_matching_units(load_silver(spark, data_dir), search)


def monthly_statement_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each ministry's monthly totals as Brazilian currency strings."""
    return questions.format_monthly_statements(load_fact(spark, data_dir))


def spending_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and register a cube of totals over year, month, ministry and administration."""
    gold = create_scratch_gold(spark)
    gold.publish(CUBE_TABLE, questions.compute_cube_totals(load_fact(spark, data_dir)))
    return gold.table(CUBE_TABLE)


def execution_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the liquidated-to-committed and paid-to-liquidated ratios per ministry and year."""
    return budget.compute_execution_rates(load_fact(spark, data_dir))


def carryover_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each budget unit's carryover payables with the prior year's unpaid balance."""
    return budget.compute_carryover_balance(load_fact(spark, data_dir))


def year_to_date_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fiscal year-to-date totals for each managing unit."""
    return budget.compute_year_to_date_totals(load_fact(spark, data_dir))


def monthly_trend_by_orgao(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled monthly series per ministry with growth and trailing 12-month totals."""
    return budget.compute_monthly_trend(load_fact(spark, data_dir))


def top_units_per_orgao(
    spark: SparkSession, data_dir: str, places: int = 3
) -> DataFrame:
    """Return the top units by amount paid per ministry and year, with their prior-year rank."""
    return budget.top_units(load_fact(spark, data_dir), places)


def hierarchy_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly payments by unit, subordinate body, ministry and whole government."""
    return budget.compute_hierarchy_subtotals(load_silver(spark, data_dir))


def function_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each year's payments by government function and subfunction."""
    return budget.compute_function_shares(load_silver(spark, data_dir))


def program_action_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly cash cost and number of executing units per program and action."""
    return budget.compute_action_costs(load_budget_lines(spark, data_dir))


def current_vs_capital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare current and capital expenditure per ministry and year."""
    return budget.compare_current_and_capital(load_silver(spark, data_dir))


def unit_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify managing units by cumulative share of each year's payments."""
    return budget.compute_unit_concentration(load_fact(spark, data_dir))
