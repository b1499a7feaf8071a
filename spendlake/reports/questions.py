"""Common analytical queries on the star schema."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlake.functions.money import format_money, measure_totals, row_count, total
from spendlake.functions.periods import semester
from spendlake.functions.text import normalize_text
from spendlake.model import (
    COMMITTED,
    DIMENSIONS,
    FACT_COLUMNS,
    FACT_IDS,
    LIQUIDATED,
    MANAGING_UNIT,
    MEASURES,
    MINISTRY,
    PAID,
    PERIOD,
)
from spendlake.operators.filters import filter_valid_periods
from spendlake.operators.joins import Lookup
from spendlake.operators.star import Star, min_name, unpivot_dimension_ids
from spendlake.session import map_concurrently

CUBE_COLUMNS = (*PERIOD, "id_orgao", "id_gestao")


def _in_period(year: int, month: int | None = None) -> Column:
    in_year = F.col("ano") == year
    return in_year if month is None else in_year & (F.col("mes") == month)


def _rollup_aggregates() -> list[Column]:
    return [F.sum("n_rows").alias("n_rows"), *measure_totals()]


def compute_measure_total(
    fact: DataFrame, measure: str, year: int, month: int | None = None
) -> DataFrame:
    """Return one row with a measure's `total` and `n_rows` for a year or a single month."""
    return fact.filter(_in_period(year, month)).agg(
        total(measure).alias("total"), row_count()
    )


def top_ministries(star: Star, year: int, limit: int) -> DataFrame:
    """Return the top ministries by amount paid in a year, with their `position` and name."""
    sort_cols = F.desc_nulls_last("paid"), F.asc_nulls_last("id_orgao")
    rank_window = Window.partitionBy("ano").orderBy(*sort_cols)
    return (
        star.fact.filter(_in_period(year))
        .groupBy("ano", "id_orgao")
        .agg(total(PAID).alias("paid"))
        .orderBy(*sort_cols)
        .limit(limit)
        .withColumn("position", F.row_number().over(rank_window))
        .join(star.names(MINISTRY), "id_orgao", "left")
        .select("position", "id_orgao", "nome_orgao", "paid")
    )


def get_top_payments(star: Star, year: int, month: int, limit: int) -> DataFrame:
    """Return a month's rows with the largest payments. Names are joined after the limit."""
    tiebreakers = map(
        F.asc_nulls_last, ("id_orgao", "id_unidade_gestora", COMMITTED, LIQUIDATED)
    )
    dimension_cols = (
        "id_orgao",
        "nome_orgao",
        "id_unidade_gestora",
        "nome_unidade_gestora",
    )
    return (
        star.fact.filter(_in_period(year, month))
        .orderBy(F.desc_nulls_last(PAID), *tiebreakers)
        .limit(limit)
        .join(star.names(MINISTRY), "id_orgao", "left")
        .join(star.names(MANAGING_UNIT), "id_unidade_gestora", "left")
        .select(*dimension_cols, COMMITTED, LIQUIDATED, PAID)
    )


def aggregate_by_dimension(star: Star) -> DataFrame:
    """Sum all measures per year and member of each of the four dimensions.

    The fact table is pre-aggregated once by id combination, and the result is reused for all four.
    """
    names = star.members().groupBy("dimension", "id").agg(min_name("nome"))
    base_totals = star.fact.groupBy("ano", *FACT_IDS).agg(
        row_count(), *measure_totals()
    )
    return (
        unpivot_dimension_ids(base_totals, "ano", "n_rows", *MEASURES)
        .groupBy("dimension", "id", "ano")
        .agg(*_rollup_aggregates())
        .join(names, ["dimension", "id"], "left")
        .select("dimension", "id", "ano", "nome", "n_rows", *MEASURES)
    )


def aggregate_by_period(rows: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute `n_rows` and all measure totals, grouped by period and any `extra_keys`."""
    return rows.groupBy(*extra_keys, *PERIOD).agg(row_count(), *measure_totals())


def aggregate_payments(rows: DataFrame, *keys: str) -> DataFrame:
    """Compute `n_rows` and total `paid` per group."""
    return rows.groupBy(*keys).agg(row_count(), total(PAID).alias("paid"))


def aggregate_by_semester(star: Star) -> DataFrame:
    """Sum all measures per year and semester. The semester is null when the year is null."""
    semester_expr = F.when(F.col("ano").isNotNull(), semester())
    by_semester = star.fact.groupBy("ano", semester_expr.alias("semestre"))
    return by_semester.agg(row_count(), *measure_totals())


def denormalize_fact(star: Star) -> DataFrame:
    """Add the semester and one name per dimension to each fact row, preserving the row count."""
    join_specs = [(star.calendar.select(*PERIOD, "semestre"), PERIOD)]
    join_specs += [(star.names(dim), [dim.id_column]) for dim in DIMENSIONS]
    rows = star.fact
    for lookup in map_concurrently(
        rows.sparkSession, lambda spec: Lookup.of(*spec), join_specs
    ):
        rows = lookup.join_to(rows, same_keys=star.fact)
    return rows.select(
        *FACT_COLUMNS, "semestre", *(dim.name_column for dim in DIMENSIONS)
    )


def aggregate_matching_units(silver: DataFrame, query: str) -> DataFrame:
    """Sum yearly payments for units with any name containing `query` after normalization.

    All rows of a matching unit are included, even those recorded under another name.
    """
    unit_col = MANAGING_UNIT.silver_code
    spellings = silver.select(unit_col, MANAGING_UNIT.silver_name).distinct()
    is_match = normalize_text(MANAGING_UNIT.silver_name).contains(
        normalize_text(F.lit(query))
    )
    matches = (
        spellings.groupBy(unit_col)
        .agg(F.bool_or(is_match).alias("matches"))
        .filter("matches")
    )
    return aggregate_payments(silver, unit_col, "ano").join(
        matches.select(unit_col), unit_col
    )


def format_monthly_statements(fact: DataFrame) -> DataFrame:
    """Format each ministry's monthly totals as currency, using an empty string for null totals."""
    formatted_totals = (
        F.coalesce(format_money(total(measure)), F.lit("")).alias(name)
        for name, measure in (("committed_text", COMMITTED), ("paid_text", PAID))
    )
    return (
        filter_valid_periods(fact).groupBy("id_orgao", *PERIOD).agg(*formatted_totals)
    )


def compute_cube_totals(fact: DataFrame) -> DataFrame:
    """Compute totals for all 16 grouping sets from one pre-aggregation at the finest grain."""
    base_totals = fact.groupBy(*CUBE_COLUMNS).agg(row_count(), *measure_totals())
    grouping_labels = (
        F.when(F.grouping(column) == 0, column) for column in CUBE_COLUMNS
    )
    return (
        base_totals.cube(*CUBE_COLUMNS)
        .agg(
            F.concat_ws(",", *grouping_labels).alias("grouped_by"),
            *_rollup_aggregates()
        )
        .select("grouped_by", *base_totals.columns)
    )
