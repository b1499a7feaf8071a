"""Parse budget classification codes from strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlake.functions.text import quoted

# The digits-only branch is just a fast path for the most common format.
_CODE_PATTERN = r"^(?:\d{1,9}\z| *[+-]?0*\d{1,10}(?:\.\d*)? *\z)"


def parse_code_sql(text_sql: str) -> str:
    """Return SQL that applies the `parse_code` logic to an arbitrary SQL expression."""
    integer_part_sql = f"try_cast(substring_index({text_sql}, '.', 1) AS int)"
    return f"if({text_sql} RLIKE r'{_CODE_PATTERN}', {integer_part_sql}, NULL)"


def parse_code(column: str) -> Column:
    """Parse a code such as '0032', ' 32 ' or '32.7' as 32; null on letters or int32 overflow."""
    return F.expr(parse_code_sql(quoted(column)))


def parse_text_code(column: str) -> Column:
    """Trim and uppercase an alphanumeric code, such as a budget action code; null if empty."""
    return F.expr(f"nullif(upper(trim({quoted(column)})), '')")
