"""Filters on typed columns that avoid re-evaluating their parsing expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.functions.periods import is_valid_period


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter like `df.where(condition)`, but prevent predicate pushdown.

    Use this when most rows match and the scan cannot use the predicate. Spark pushes a filter below
    the projection that casts the columns, duplicating the parsing expression for every column
    reference. Exploding to zero or one row gives the same result and is not pushed down.
    """
    return df.withColumn("_kept", F.explode(F.when(condition, F.array(F.lit(0))))).drop(
        "_kept"
    )


def filter_valid_periods(df: DataFrame, *required_columns: str) -> DataFrame:
    """Return the rows with a valid period and no nulls in the required columns."""
    not_null_sql = " AND ".join(
        ["true", *(f"{column} IS NOT NULL" for column in required_columns)]
    )
    return filter_without_pushdown(df, is_valid_period() & F.expr(not_null_sql))
