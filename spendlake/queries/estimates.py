"""Approximate and predictive queries: sketches, weighted sampling and small models."""

from pyspark.sql import DataFrame, SparkSession

from spendlake.operators.filters import filter_valid_periods
from spendlake.queries.inputs import (
    BUDGET_YEAR,
    load_fact,
    load_budget_lines,
    load_silver,
)
from spendlake.reports import estimates, learning
from spendlake.sources.scratch import materialize_to_parquet


def approx_distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct budget line count per ministry from stored, mergeable sketches."""
    sketches = materialize_to_parquet(
        estimates.build_line_sketches(load_budget_lines(spark, data_dir)), "sketches"
    )
    return estimates.estimate_distinct_lines(sketches)


def approx_payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate central and upper-tail payment quantiles per ministry and year."""
    return estimates.estimate_payment_quantiles(load_fact(spark, data_dir))


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find hot keys (ids with a large share of rows) in the fact table's four key columns."""
    return estimates.find_hot_keys(load_fact(spark, data_dir), share)


def sampled_paid_estimate(
    spark: SparkSession, data_dir: str, rows_per_year: int = 2_000
) -> DataFrame:
    """Materialize a small weighted sample of the fact table and estimate yearly payments from it."""
    fact = load_fact(spark, data_dir)
    sample = materialize_to_parquet(
        estimates.draw_weighted_sample(fact, rows_per_year), "sample"
    )
    groups = filter_valid_periods(fact).select("ano", "id_orgao").distinct()
    return estimates.estimate_paid_totals(sample, groups)


def monthly_paid_forecast(
    spark: SparkSession, data_dir: str, year: int = BUDGET_YEAR
) -> DataFrame:
    """Forecast each ministry's monthly payments for `year` from its prior years."""
    return learning.forecast_monthly_payments(load_fact(spark, data_dir), year)


def unit_season_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster managing units by the monthly seasonality of their payments."""
    return learning.cluster_units_by_seasonality(load_fact(spark, data_dir))


def function_from_action_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the government area from the action name to impute missing codes."""
    return learning.predict_areas_from_action_names(load_silver(spark, data_dir))
