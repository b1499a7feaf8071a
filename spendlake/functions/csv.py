"""Column expressions for parsing the CSV dialect used in the drop folder.

Spark's CSV reader matches columns by position across files and ignores unterminated quotes, so
it cannot handle mixed schemas or detect truncated files.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ENCODING = "ISO-8859-1"

# Field values treated as null, whether quoted or not.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Only a leading quote opens a quoted field, and CR ends a record only when followed by LF.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))(?:[^;\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf'(?>[^"\r\n]*+(?=\r?\n)|{_FIELD_PATTERN}(?:;{_FIELD_PATTERN})*+)'


def split_records(text: Column) -> Column:
    """Split text into records, skipping empty lines. A trailing '' marks an unterminated quote."""
    record_or_remainder_pattern = (
        rf"(?s)\G(?:\r?\n)*+(?!\z)(?:({_RECORD_PATTERN})(?:\r?\n|\z)|.++)"
    )
    return F.regexp_extract_all(text, F.lit(record_or_remainder_pattern))


def complete_records_length(text: Column) -> Column:
    """Return the length of the text before the first incomplete record."""
    return F.length(
        F.regexp_extract(text, rf"\A(?:{_RECORD_PATTERN}(?:\r?\n|\z))*+", 0)
    )


def split_fields(record: str) -> str:
    """Return SQL that splits a record into unquoted fields."""
    unquoted_sql = f"""if(startswith(field, '"'), concat(
        replace(regexp_extract(field, r'\\A"({_QUOTED_CONTENT_PATTERN})"'), '""', '"'),
        regexp_extract(field, r'(?s)\\A"{_QUOTED_CONTENT_PATTERN}"(.*)')), field)"""
    fields_sql = f"regexp_extract_all({record} || ';', r'({_FIELD_PATTERN});')"
    return f"""CASE
        WHEN NOT contains({record}, '"') THEN split({record}, ';')
        WHEN {record} RLIKE r'\\A"[^"]*+(?:";"[^"]*+)*+"\\z'
            THEN split(substr({record}, 2, length({record}) - 2), '";"')
        ELSE transform({fields_sql}, field -> {unquoted_sql}) END"""


def split_values(record: str) -> str:
    """Return SQL that splits a data record into fields, mapping `NULL_TOKENS` to null."""
    tokens_sql = ", ".join(f"'{token}'" for token in NULL_TOKENS)
    max_token_length = max(map(len, NULL_TOKENS))
    is_null_token = (
        f"octet_length(value) <= {max_token_length} AND value IN ({tokens_sql})"
    )
    return (
        f"transform({split_fields(record)}, value -> if({is_null_token}, NULL, value))"
    )
