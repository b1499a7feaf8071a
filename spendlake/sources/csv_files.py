"""Parse the drop folder's semicolon-delimited Latin-1 files, each with its own schema.

Files are read with Spark's file sources and parsed with built-in functions. A small file is one
row, so it is validated and loaded in a single pass. A large file is read as lines in parallel and
regrouped into chunks aligned to record boundaries.
"""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.functions.csv import ENCODING, split_fields, split_records, split_values
from spendlake.functions.headers import describe_headers, find_period_column_expr
from spendlake.operators.joins import join_lookup
from spendlake.sources.csv_pieces import (
    split_at_record_boundaries,
    group_lines_into_segments,
)
from spendlake.sources.drop_folder import DropFolder, is_candidate

# Maximum number of bytes of a single file that a task holds at a time.
CHUNK_BYTES = 16 << 20

_LINES_PER_BLOCK = 100_000


def is_well_formed() -> Column:
    """Check that a file has a header, no wider record, no unclosed quote and no read error."""
    is_complete_sql = "open_quote IS NOT TRUE AND read_error IS NULL"
    return F.expr(f"size(headers) > 0 AND widest = size(headers) AND {is_complete_sql}")


def _with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column through a generator so that filter pushdown cannot inline and recompute it."""
    return df.withColumn(name, F.explode(F.array(value)))


def _parse_texts(texts_df: DataFrame) -> DataFrame:
    """Parse each `text` into its `first` record, data `records` and validation columns."""
    data_lines = "slice(lines, if(has_header, 2, 1), size(lines))"
    df = _with_column_evaluated_once(
        texts_df, "lines", split_records(F.col("text"))
    ).drop("text")
    df = _with_column_evaluated_once(df, "first", F.expr(split_fields("get(lines, 0)")))
    df = _with_column_evaluated_once(
        df,
        "records",
        F.expr(f"transform({data_lines}, line -> {split_values('line')})"),
    )
    max_fields = (
        "greatest(array_size(first), array_max(transform(records, r -> size(r))), 0)"
    )
    checks = {
        "widest": F.expr(max_fields),
        "open_quote": F.expr("try_element_at(lines, -1) = ''"),
    }
    return df.withColumns(checks).drop("lines", "has_header")


def _parse_in_chunks(segments_df: DataFrame) -> DataFrame:
    """Parse large files in chunks, attaching the file's header and validation columns to each."""
    chunks_df = split_at_record_boundaries(segments_df)
    header_chunk = F.when(F.col("first").isNotNull(), F.col("piece"))
    file_metadata_df = (
        _parse_texts(chunks_df.withColumn("has_header", F.lit(True)))
        .groupBy("file_path")
        .agg(
            F.min(header_chunk).alias("header_piece"),
            F.struct(
                F.min_by("first", header_chunk).alias("first"),
                F.max("widest").alias("widest"),
                F.max("ends_open").alias("open_quote"),
            ).alias("file"),
        )
    )
    joined_df = join_lookup(chunks_df, file_metadata_df, ["file_path"])
    joined_df = joined_df.withColumn("has_header", F.expr("piece <=> header_piece"))
    return _parse_texts(joined_df).select("file_path", "records", "file.*")


@dataclass(frozen=True)
class _Archive:
    """Adapter exposing a table of `file_path` and `file_bytes` with the `DropFolder` interface."""

    table: DataFrame

    def _texts(self, condition: Column) -> DataFrame:
        candidates_df = self.table.filter(is_candidate() & condition)
        return candidates_df.select(
            "file_path", F.decode("file_bytes", ENCODING).alias("text")
        )

    def listing(self) -> DataFrame:
        return self.table.select("file_path", F.lit(0).alias("size"))

    def small_texts(self, threshold_bytes: int) -> DataFrame:
        return self._texts(F.length("file_bytes") <= threshold_bytes)

    def large_stretches(self, threshold_bytes: int) -> DataFrame | None:
        large_files_df = self._texts(F.length("file_bytes") > threshold_bytes)
        if large_files_df.isEmpty():
            return None
        lines = F.regexp_extract_all("text", F.lit(r"[^\n]*+\n|[^\n]++"), 0)
        lines_df = large_files_df.select(
            "file_path", F.posexplode(lines).alias("number", "line")
        )
        block = F.expr(f"number div {_LINES_PER_BLOCK}")
        return group_lines_into_segments(
            lines_df.withColumn("block", block), threshold_bytes
        )

    def without(self, excluded_df: DataFrame) -> "_Archive":
        paths_df = excluded_df.select("file_path")
        return _Archive(join_lookup(self.table, paths_df, ["file_path"], "left_anti"))


@dataclass(frozen=True)
class CsvFiles:
    """A set of CSV files. Files over `piece_bytes` are chunked, which does not affect results."""

    source: DropFolder | _Archive
    piece_bytes: int

    @classmethod
    def from_archive(
        cls, archive_df: DataFrame, piece_bytes: int | None = None
    ) -> "CsvFiles":
        """Create a file set from a table of `file_path` and `file_bytes`."""
        return cls(_Archive(archive_df), piece_bytes or CHUNK_BYTES)

    @classmethod
    def from_folder(
        cls, path: str, listing_df: DataFrame, piece_bytes: int | None = None
    ) -> "CsvFiles":
        """Create a file set from a folder listing. Non-candidate files are never opened."""
        return cls(DropFolder(path, listing_df), piece_bytes or CHUNK_BYTES)

    def without(self, excluded_df: DataFrame) -> "CsvFiles":
        """Return the files whose `file_path` is not in `excluded_df`."""
        return replace(self, source=self.source.without(excluded_df))

    @cached_property
    def _large_stretches(self) -> DataFrame | None:
        return self.source.large_stretches(self.piece_bytes)

    @property
    def has_cut_files(self) -> bool:
        return self._large_stretches is not None

    @cached_property
    def _pieces(self) -> DataFrame:
        small_files_df = self.source.small_texts(self.piece_bytes)
        chunks_df = _parse_texts(small_files_df.withColumn("has_header", F.lit(True)))
        if self.has_cut_files:
            chunks_df = chunks_df.unionByName(_parse_in_chunks(self._large_stretches))
        return _with_column_evaluated_once(
            chunks_df, "headers", describe_headers(F.coalesce("first", F.array()))
        )

    def outlines(self) -> DataFrame:
        """Return each file's `headers`, `period_column`, `n_records` and validation columns."""
        metadata_cols = ["file_path", "headers", "widest", "open_quote"]
        summary_df = self._pieces.selectExpr(
            *metadata_cols, "bigint(size(records)) AS n_records"
        )
        if self.has_cut_files:
            summary_df = summary_df.groupBy(*metadata_cols).agg(
                F.sum("n_records").alias("n_records")
            )
        read_failed = is_candidate() & (F.col("size") > 0) & F.col("n_records").isNull()
        return (
            self.source.listing()
            .join(summary_df, "file_path", "left")
            .withColumn(
                "read_error",
                F.when(read_failed, "the file is gone or cannot be read whole"),
            )
            .withColumn("headers", F.coalesce("headers", F.array()))
            .withColumn(
                "period_column", find_period_column_expr(F.col("headers.clean"))
            )
        )

    def blocks(self) -> DataFrame:
        """Return the `records` and headers of well-formed files, one bounded chunk per row."""
        extra_cols = {
            "read_error": F.lit(None),
            "period_column": find_period_column_expr(F.col("headers.clean")),
        }
        return self._pieces.withColumns(extra_cols).filter(is_well_formed())
