"""Small test corpora. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [None, "", " \t\n", "one", "É é   \x00 😀", "\r\n\r\n", "x" * 5000]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = [
    "rest",
    "row",
    "spans",
    "found",
    "new",
    "cut",
    "pattern",
    "words",
    "bucket",
    "a.b`c",
]


def lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_random_words(
    rng: random.Random, n_words: int, n_distinct: int = 5000
) -> list[str]:
    return [
        f"w{rng.randrange(n_distinct)}{'é' * rng.randrange(2)}" for _ in range(n_words)
    ]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], n_parts: int = 3
) -> DataFrame:
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
    table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows], schema
    )
    return spark.createDataFrame(table).repartition(n_parts)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def kept_clashing_columns(row) -> bool:
    return all(row[name] == name for name in CONFLICTING_COLUMN_NAMES)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
