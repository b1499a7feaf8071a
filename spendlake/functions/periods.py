"""Parsing and date arithmetic for budget periods, identified by `ano` (year) and `mes` (month)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlake.functions.codes import parse_code_sql
from spendlake.functions.text import quoted

_FOUR_DIGIT_YEAR = "ano BETWEEN 1000 AND 9999"

# Fast path: nearly all periods use this format and can be parsed without splitting.
_STANDARD_PERIOD_PATTERN = r"^\d{4}/\d\d\z"


def parse_period(column: str) -> dict[str, Column]:
    """Parse text like '2025/01' into `ano` and `mes`, each null if malformed. No range checks."""
    text_sql = quoted(column)

    def parse_part(position: int, fast_path_sql: str) -> Column:
        fallback_sql = parse_code_sql(f"split_part({text_sql}, '/', {position})")
        return F.expr(
            f"if({text_sql} RLIKE r'{_STANDARD_PERIOD_PATTERN}', int({fast_path_sql}), {fallback_sql})"
        )

    return {
        "ano": parse_part(1, f"substr({text_sql}, 1, 4)"),
        "mes": parse_part(2, f"substr({text_sql}, 6, 2)"),
    }


def normalize_period(column: str) -> Column:
    """Normalize '202503', '2025-03' and '03/2025' to '2025/03'; leave other formats unchanged."""
    year_first = F.regexp_replace(
        column, r"^ *(\d{4})(?:-(\d\d?)|(\d\d)) *\z", "$1/$2$3"
    )
    return F.regexp_replace(year_first, r"^ *(\d\d?)/(\d{4}) *\z", "$2/$1")


def year_pushdown_filter(column: str, year: int) -> Column:
    """Build a prefilter that matches every period string in a year, with few false positives.

    Unlike a predicate on the parsed `ano`, this one is pushed down to the Parquet scan, which
    then skips row groups from other years.
    """
    return F.col(column).contains(str(abs(year)))


def is_valid_period() -> Column:
    """Check that `ano` is in 1000-9999 and `mes` is in 1-12. Never returns null."""
    return F.expr(f"({_FOUR_DIGIT_YEAR} AND mes BETWEEN 1 AND 12) IS TRUE")


def semester() -> Column:
    return F.expr("CASE WHEN mes > 6 THEN 2 WHEN mes <= 6 THEN 1 END")


def year_start() -> Column:
    """Return January 1 of `ano`, or null if it is not a four-digit year."""
    return F.expr(f"if({_FOUR_DIGIT_YEAR}, make_date(ano, 1, 1), NULL)")


def month_index() -> Column:
    """Convert a valid period to a month index, where consecutive months differ by one."""
    return F.expr("ano * 12L + mes - 1")


def period_from_index(index: Column) -> dict[str, Column]:
    """Convert a month index back to `ano` and `mes`."""
    return {"ano": F.floor(index / 12).cast("int"), "mes": (index % 12 + 1).cast("int")}


def month_start(index: Column) -> Column:
    """Return the first day of the month with the given index."""
    return F.make_date(*period_from_index(index).values(), F.lit(1))
