"""Data profiling reports on how raw strings are parsed into silver's typed columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.functions.codes import parse_code
from spendlake.functions.headers import silver_name
from spendlake.functions.money import parse_money, row_count
from spendlake.functions.periods import parse_period, is_valid_period
from spendlake.model import (
    RAW_CODE_COLUMNS,
    RAW_MONEY_COLUMNS,
    MONEY_TYPE,
    PERIOD,
    PERIOD_TEXT,
)
from spendlake.operators.silver import to_silver


def profile_money_formats(raw: DataFrame) -> DataFrame:
    """Count each distinct string across money columns, with its `amount` (null if unparseable)."""
    values = raw.select(F.explode(F.array(*RAW_MONEY_COLUMNS)).alias("raw")).dropna()
    return values.groupBy("raw").agg(
        parse_money("raw").alias("amount"), row_count("n_cells")
    )


def profile_code_formats(raw: DataFrame) -> DataFrame:
    """Count each distinct string per code column, with its `code` (null if unparseable)."""
    code_cols = [
        F.col(source).alias(silver_name(source)) for source in RAW_CODE_COLUMNS
    ]
    return (
        raw.unpivot([], code_cols, "column_name", "raw")
        .dropna()
        .groupBy("column_name", "raw")
        .agg(parse_code("raw").alias("code"), row_count())
    )


def profile_period_formats(raw: DataFrame) -> DataFrame:
    """Count each distinct period string, including null, with its year, month and validity."""
    return (
        raw.groupBy(F.col(PERIOD_TEXT).alias("raw"))
        .agg(row_count())
        .withColumns(parse_period("raw"))
        .withColumn("is_valid", is_valid_period())
        .select("raw", *PERIOD, "is_valid", "n_rows")
    )


def profile_cast_failures(raw: DataFrame) -> DataFrame:
    """Count source nulls, failed casts, successful casts and distinct values per typed column.

    All columns share one scan and one shuffle of their distinct typed values.
    """
    sources = {
        silver_name(source): source
        for source in (*RAW_CODE_COLUMNS, *RAW_MONEY_COLUMNS)
    }
    sources |= dict.fromkeys(PERIOD, PERIOD_TEXT)
    stack_args = ", ".join(
        f"'{name}', raw.{source} IS NULL, cast({name} AS {MONEY_TYPE})"
        for name, source in sources.items()
    )
    zero_count_rows = raw.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(sources))), F.lit(True), F.lit(None), F.lit(0)
    )
    return (
        to_silver(raw.withColumn("raw", F.struct("*")))
        .selectExpr(
            f"stack({len(sources)}, {stack_args}) AS (column_name, is_missing, value)"
        )
        .groupBy("column_name", "is_missing", "value")
        .agg(row_count())
        .union(zero_count_rows)
        .groupBy("column_name")
        .agg(
            F.expr("sum(if(is_missing, n_rows, 0)) AS n_source_null"),
            F.expr("sum(if(NOT is_missing AND value IS NULL, n_rows, 0)) AS n_lost"),
            F.expr("sum(if(value IS NOT NULL, n_rows, 0)) AS n_typed"),
            F.count("value").alias("n_distinct"),
        )
    )
