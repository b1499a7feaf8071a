"""Suggested corrections for amounts that are double-counted or unattributed in gold.

These reports are advisory only: the layers retain the values from the source files.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlake.functions.hashes import fingerprint
from spendlake.functions.money import parse_money, row_count, total, sum_or_zero
from spendlake.functions.periods import parse_period, normalize_period, is_valid_period
from spendlake.model import (
    MANAGING_UNIT,
    MINISTRY,
    PAID,
    PERIOD,
    PERIOD_TEXT,
    SOURCE_COLUMNS,
    SOURCE_FILE,
)
from spendlake.operators.filters import filter_valid_periods, filter_without_pushdown
from spendlake.operators.joins import join_lookup
from spendlake.sources.scratch import checkpoint


def find_duplicate_files(raw: DataFrame) -> DataFrame:
    """Find files whose content was also staged under another name, with the duplicated payments.

    Each duplicate references the lexicographically first file with the same rows, so the output
    has one row per duplicate rather than one per pair.
    """
    file_summaries = checkpoint(
        raw.groupBy(SOURCE_FILE).agg(
            fingerprint(SOURCE_COLUMNS).alias("content"),
            row_count(),
            total(parse_money("valor_pago_r")).alias("paid"),
        )
    )
    canonical_files = (
        file_summaries.groupBy("content")
        .agg(F.min(SOURCE_FILE).alias("copy_of"), row_count("n_files"))
        .filter("n_files > 1")
    )
    return (
        join_lookup(file_summaries, canonical_files, ["content"], "inner")
        .filter(F.col(SOURCE_FILE) != F.col("copy_of"))
        .select(SOURCE_FILE, "copy_of", "n_rows", "paid")
    )


def find_misspelled_periods(silver: DataFrame) -> DataFrame:
    """Report the rows and payments missing from each month due to a nonstandard period format."""
    period_variants = (
        silver.groupBy(PERIOD_TEXT, *PERIOD)
        .agg(row_count(), total(PAID).alias("paid"))
        .withColumns(
            {"was_valid": is_valid_period(), "respelled": normalize_period(PERIOD_TEXT)}
        )
        .withColumns(parse_period("respelled"))
    )
    was_valid = F.col("was_valid")
    return (
        filter_valid_periods(period_variants)
        .groupBy(*PERIOD)
        .agg(
            sum_or_zero(F.when(was_valid, F.col("paid"))).alias("counted_paid"),
            F.sum(F.when(~was_valid, F.col("n_rows"))).alias("missed_rows"),
            sum_or_zero(F.when(~was_valid, F.col("paid"))).alias("missed_paid"),
        )
        .filter("missed_rows > 0")
    )


def impute_missing_ministries(silver: DataFrame) -> DataFrame:
    """Sum each unit's monthly payments that have no ministry and impute one.

    Uses the unit's most frequent ministry that month, breaking ties by lowest code. If the month
    has none, forward-fills from the latest earlier month that does; otherwise it stays null.
    """
    unit_col = MANAGING_UNIT.silver_code
    ministry_col = MINISTRY.silver_code
    is_missing = F.expr(f"({ministry_col} > 0) IS NOT TRUE")
    mode_expr = F.min(F.when(~is_missing, F.struct(-F.col("n_rows"), ministry_col)))[
        ministry_col
    ]
    forward_fill_window = Window.partitionBy(unit_col).orderBy(*PERIOD)
    return (
        filter_without_pushdown(silver, is_valid_period() & (F.col(unit_col) > 0))
        .groupBy(unit_col, *PERIOD, ministry_col)
        .agg(row_count(), total(PAID).alias("paid"))
        .groupBy(unit_col, *PERIOD)
        .agg(
            mode_expr.alias(ministry_col),
            F.sum(F.when(is_missing, F.col("n_rows"))).alias("n_rows"),
            sum_or_zero(F.when(is_missing, F.col("paid"))).alias("paid"),
        )
        .withColumn(
            ministry_col,
            F.last(ministry_col, ignorenulls=True).over(forward_fill_window),
        )
        .filter("n_rows > 0")
    )
