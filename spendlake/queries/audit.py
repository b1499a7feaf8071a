"""Queries that screen spending for auditors."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from spendlake.queries.inputs import load_fact, load_budget_lines
from spendlake.reports import audit


def stage_order_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find budget lines where paid exceeded liquidated, or liquidated exceeded committed."""
    return audit.find_stage_order_violations(load_budget_lines(spark, data_dir))


def commitment_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each negative commitment to the latest preceding commitment of the same magnitude."""
    return audit.match_commitment_reversals(load_budget_lines(spark, data_dir))


def payment_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag in months between commitment and payment."""
    return audit.compute_payment_lag(load_budget_lines(spark, data_dir))


def payment_outliers(
    spark: SparkSession, data_dir: str, factor: Fraction = Fraction(10)
) -> DataFrame:
    """Flag monthly payments that are high or low outliers for their budget line."""
    return audit.find_payment_outliers(load_budget_lines(spark, data_dir), factor)


def year_end_rush(
    spark: SparkSession, data_dir: str, share: Fraction = Fraction(1, 4)
) -> DataFrame:
    """Find managing units whose liquidations are concentrated in December."""
    return audit.find_year_end_spikes(load_fact(spark, data_dir), share)


def first_digit_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the leading digits of each ministry's payments with Benford's law."""
    return audit.compute_benford_distribution(load_fact(spark, data_dir))


def monetary_unit_sample(
    spark: SparkSession, data_dir: str, size: int = 500
) -> DataFrame:
    """Draw a reproducible audit sample weighted by payment amount."""
    return audit.draw_monetary_unit_sample(load_budget_lines(spark, data_dir), size)


def unit_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive months in which a managing unit reported no data."""
    return audit.find_reporting_gaps(load_fact(spark, data_dir))
