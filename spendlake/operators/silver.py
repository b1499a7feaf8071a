"""Cast raw columns by naming convention in a single projection, with no shuffle or dropped rows."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from spendlake.functions.codes import parse_code, parse_text_code
from spendlake.functions.headers import (
    clean_name,
    find_period_column,
    silver_name,
    infer_silver_type,
)
from spendlake.functions.money import parse_money
from spendlake.functions.periods import parse_period, is_valid_period
from spendlake.model import MEASURES, RAW_MONEY_COLUMNS, MONEY_TYPE
from spendlake.operators.filters import filter_without_pushdown

ACTION = "action"
QUARANTINE_FLAGS = ("bad_period", "bad_key", "bad_amount")


class HeaderError(ValueError):
    """Raised when a header normalizes to an empty or duplicate column name."""


def _resolve_silver_names(headers: Sequence[str]) -> list[str]:
    header_by_name: dict[str, str] = {}
    for header in headers:
        name = silver_name(header)
        if not name:
            raise HeaderError(
                f"Header {header!r} has no letter or digit to name a column by"
            )
        if name in header_by_name:
            raise HeaderError(
                f"Headers {header_by_name[name]!r} and {header!r} both become {name}"
            )
        header_by_name[name] = header
    return list(header_by_name)


def _cast_to_silver_type(field: StructField) -> Column:
    """Convert a column to its silver type.

    Numeric columns are cast directly: parsing them as Brazilian text would drop the decimal point.
    """
    target_type = infer_silver_type(field.name)
    if isinstance(field.dataType, NumericType):
        return F.col(field.name).try_cast(target_type)
    return (
        parse_money(field.name) if target_type == MONEY_TYPE else parse_code(field.name)
    )


def to_silver(raw_df: DataFrame, text_codes: Collection[str] = ()) -> DataFrame:
    """Convert all input columns to their silver names and types, and add `ano` and `mes`.

    Unparseable values become null. `ano` and `mes` are added only if there is a period column.
    Code columns listed in `text_codes` remain strings, for classifications with alphanumeric codes.
    """
    renamed_df = raw_df.toDF(*_resolve_silver_names(raw_df.columns))
    typed_columns = {
        field.name: (
            parse_text_code(field.name)
            if field.name in text_codes
            else _cast_to_silver_type(field)
        )
        for field in renamed_df.schema
        if infer_silver_type(field.name)
    }
    period_column = find_period_column(
        [clean_name(header) for header in raw_df.columns]
    )
    return renamed_df.withColumns(
        typed_columns
        | (parse_period(silver_name(period_column)) if period_column else {})
    )


def with_action(raw_df: DataFrame) -> DataFrame:
    """Add the action code as a string, since the integer `cd_acao` loses alphanumeric codes."""
    return raw_df.withColumn(ACTION, parse_text_code("codigo_acao"))


def split_by_validity(raw_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into valid silver rows and quarantined rows with their raw values and error flags."""
    amount_parse_failures = (
        f"(raw.{raw_column} IS NOT NULL AND {measure} IS NULL)"
        for raw_column, measure in zip(RAW_MONEY_COLUMNS, MEASURES, strict=True)
    )
    flagged_df = to_silver(raw_df.withColumn("raw", F.struct("*"))).withColumns(
        {
            "bad_period": ~is_valid_period(),
            "bad_key": F.expr(
                "(cd_orgao_superior > 0 AND cd_unidade_gestora > 0) IS NOT TRUE"
            ),
            "bad_amount": F.expr(" OR ".join(amount_parse_failures)),
        }
    )
    is_invalid = F.expr(" OR ".join(QUARANTINE_FLAGS))
    valid_df = filter_without_pushdown(flagged_df, ~is_invalid).drop(
        "raw", *QUARANTINE_FLAGS
    )
    return valid_df, filter_without_pushdown(flagged_df, is_invalid).select(
        "raw.*", *QUARANTINE_FLAGS
    )
