"""Parsing, exact aggregation and formatting of Brazilian currency amounts.

The parsers take a column name and use SQL expressions, which keeps plan construction fast for
tables with dozens of typed columns.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlake.functions.text import quoted
from spendlake.model import MEASURES, MONEY_TYPE, TOTAL_TYPE

_MANTISSA_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
DECIMAL_NUMBER_PATTERN = rf"^ *+({_MANTISSA_PATTERN}(?:[eE][+-]?\d++)?) *\z"

# Spark's decimal cast is exact for strings of spaces, punctuation and digits. However, it accepts
# tabs and non-ASCII digits, rejects 0e99 and hangs on 1e-999999999. Other strings are therefore
# validated first: zeros have their exponent stripped, and other exponents may have up to 4 digits.
_PLAIN_TEXT_PATTERN = r"^[ -9]*\z"
_CASTABLE_PART_PATTERN = (
    rf"^ *+(?={_MANTISSA_PATTERN}[eE][+-]?\d++ *\z)"
    rf"([+-]?[0.]++(?=[eE])|{_MANTISSA_PATTERN}[eE](?:-0*\d{{1,4}}|\+?0*\d{{1,4}}\b))"
)


def _normalize_decimal_separator(text_sql: str) -> str:
    return f"replace(replace({text_sql}, '.', ''), ',', '.')"


def parse_money(column: str) -> Column:
    """Parse an amount such as 'R$ 1.500,00' as 1500.00; null on invalid input or overflow.

    Rounds half away from zero. Dots are always thousands separators, so '12.5' becomes 125.00.
    """
    number_sql = _normalize_decimal_separator(f"replace({quoted(column)}, 'R$', '')")
    validated_sql = f"regexp_extract({number_sql}, r'{_CASTABLE_PART_PATTERN}')"
    castable_sql = f"if({number_sql} RLIKE r'{_PLAIN_TEXT_PATTERN}', {number_sql}, {validated_sql})"
    return F.expr(f"try_cast({castable_sql} AS {MONEY_TYPE})")


def parse_float(column: str) -> Column:
    """Parse a number such as '1.500,255' as the double 1500.255; a currency symbol yields null."""
    number_sql = _normalize_decimal_separator(quoted(column))
    return F.expr(
        f"try_cast(regexp_extract({number_sql}, r'{DECIMAL_NUMBER_PATTERN}') AS double)"
    )


def format_money(amount: Column) -> Column:
    """Format an amount as 'R$ 1.234,56' or 'R$ -0,50', preserving nulls."""
    return F.concat(F.lit("R$ "), F.translate(F.format_number(amount, 2), ",.", ".,"))


def to_cents(amount: str) -> Column:
    """Convert a row-level amount to integer cents."""
    return (F.col(amount) * 100).cast("bigint")


def total(amount: Column | str) -> Column:
    """Return the exact sum of non-null amounts, or null if there are none."""
    return F.sum(amount).cast(TOTAL_TYPE)


def sum_or_zero(amount: Column | str) -> Column:
    """Return the exact sum, treating null amounts as zero."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL_TYPE)


def row_count(alias: str = "n_rows") -> Column:
    return F.count("*").alias(alias)


def measure_totals(measures: Iterable[str] = MEASURES) -> list[Column]:
    """Return a sum expression for each measure, aliased to the measure name."""
    return [total(measure).alias(measure) for measure in measures]


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded ratio, or null if the denominator is null or zero."""
    numerator, denominator = (
        F.col(col) if isinstance(col, str) else col for col in (numerator, denominator)
    )
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
