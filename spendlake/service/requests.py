"""Parse and deduplicate requests to the question service."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.functions.text import lower_unaccented

STATEMENT_PARAMETER = "query"
_WHITESPACE = " \t\r\n"


def extract_statement(parameters: Iterable[Mapping | None] | None) -> str | None:
    """Return the trimmed value of the first `query` parameter, or None if missing or empty."""
    matches = (
        param
        for param in parameters or ()
        if param and param.get("name") == STATEMENT_PARAMETER
    )
    return (next(matches, {}).get("value") or "").strip(_WHITESPACE) or None


def extract_statement_column(parameters_col: str) -> Column:
    """Build the column expression equivalent of `extract_statement` for a request log."""
    first_match = F.get(
        F.filter(parameters_col, lambda param: param["name"] == STATEMENT_PARAMETER), 0
    )
    return F.nullif(F.btrim(first_match["value"], F.lit(_WHITESPACE)), F.lit(""))


def requests_all_rows(question_col: str) -> Column:
    """Check whether the question has the whole word 'todos', which disables the default limit."""
    return F.coalesce(
        lower_unaccented(question_col).rlike(r"(?<!\p{L})todos(?!\p{L})"), F.lit(False)
    )


def deduplicate_requests(log_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return one row per request with its `statement`, since the log may contain duplicates."""
    return log_df.select(
        "request_id",
        extract_statement_column("parameters").alias("statement"),
        *extra_cols
    ).distinct()
