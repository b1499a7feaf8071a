"""Row identity and deduplication rules for operators that compare rows.

IDs are integers. Rows with a null ID are dropped and produce no output. Rows with the same ID are
deduplicated, keeping the row with the maximum content value.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.functions.text import quoted


@dataclass(frozen=True)
class Corpus:
    """Rows deduplicated by ID, with their count and an upper bound on their total size."""

    rows: DataFrame
    n_rows: int
    size: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        id_col: str = "doc_id",
        content_col: str = "text",
        size: Column | None = None,
    ) -> "Corpus":
        """Build a corpus, shuffling only IDs and sizes unless there are duplicate IDs."""
        df = df.filter(F.col(id_col).isNotNull())
        id_stats_df = df.groupBy(id_col).agg(
            F.count("*").alias("n"),
            F.max(F.lit(0) if size is None else size).alias("size"),
        )
        n_rows, max_rows_per_id, total_size = id_stats_df.agg(
            F.count("*"), F.max("n"), F.sum("size")
        ).first()
        if n_rows and max_rows_per_id > 1:
            row_struct = F.struct("*")
            max_row = F.max_by(
                row_struct, F.struct(content_col, F.xxhash64(row_struct.cast("string")))
            )
            df = df.groupBy(id_col).agg(max_row.alias("row")).select("row.*")
        return cls(df, n_rows, total_size or 0)

    def texts_in_order(self) -> DataFrame:
        """Return `doc_id` and `text`, sorted by ID within each partition.

        A task's shuffle output depends on which documents share a chunk. Sorting keeps that output
        deterministic when the task is retried after an executor failure.
        """
        return self.rows.select(
            F.col("doc_id").cast("long"), "text"
        ).sortWithinPartitions("doc_id")


def nest_extra_columns(df: DataFrame) -> DataFrame:
    """Nest all columns but `doc_id` and `text` in `rest` to avoid clashing with temporary ones."""
    extra_columns = [df[quoted(name)] for name in df.drop("doc_id", "text").columns]
    return df.select(
        "doc_id", "text", F.struct(extra_columns or F.lit(0)).alias("rest")
    )


def restore_columns(
    df: DataFrame, original_df: DataFrame, new_columns: Mapping[str, Column] = {}
) -> DataFrame:
    """Restore `original_df`'s columns and append `new_columns`, replacing any of the same name."""
    columns = (
        (F.col(name) if name in ("doc_id", "text") else F.col("rest")[name]).alias(name)
        for name in original_df.drop(*new_columns).columns
    )
    return df.select(
        *columns, *(value.alias(name) for name, value in new_columns.items())
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it per array element."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]
