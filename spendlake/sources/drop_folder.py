"""List and read the files in a folder using Spark's built-in file sources."""

import re
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from spendlake.functions.csv import ENCODING
from spendlake.operators.joins import join_lookup
from spendlake.sources.csv_pieces import group_lines_into_segments
from spendlake.sources.folders import HIDDEN_PREFIXES, Folder
from spendlake.sources.parquet import create_empty_df
from spendlake.sources.scratch import checkpoint, make_scratch_path

LISTING_SCHEMA = "file_path string, size bigint"

# Maximum number of file names pushed down as a scan filter; larger sets use a semi join.
_PUSHED_NAMES = 10_000

_COPY_PREFIX = "copy"
_BYTE_ORDER_MARK = "ï»¿"


def is_candidate() -> Column:
    """Check whether `file_path` is a top-level .csv file."""
    return F.expr("endswith(file_path, '.csv') AND NOT contains(file_path, '/')")


def is_hidden() -> Column:
    return F.left("file_path", F.lit(1)).isin(*HIDDEN_PREFIXES)


def _extract_relative_path(folder: Folder, uri_col: str, prefix: str = "") -> Column:
    """Convert a file URI to a path relative to `folder`, stripping the file name `prefix`."""
    origin = r"^\w+:(?://[^/]*)?"
    path = F.url_decode(
        F.replace(F.regexp_replace(uri_col, origin, ""), F.lit("+"), F.lit("%2B"))
    )
    return F.substr(
        path, F.lit(len(re.sub(origin, "", folder.qualified()) + prefix) + 2)
    )


def _scan(folder: Folder, file_format: str) -> DataFrame:
    """Read a folder recursively, skipping missing or corrupt files."""
    reader = folder.spark.read.format(file_format).options(
        recursiveFileLookup=True, lineSep="\n"
    )
    escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder.qualified())
    return reader.options(ignoreMissingFiles=True, ignoreCorruptFiles=True).load(
        escaped_path
    )


def list_folder(spark: SparkSession, path: str) -> DataFrame:
    """Snapshot each file's `file_path` and `size`, including empty and top-level hidden files."""
    folder = Folder(spark, path)
    if not folder.exists():
        return create_empty_df(spark, LISTING_SCHEMA)
    files_df = _scan(folder, "binaryFile")
    sizes_df = files_df.select(
        _extract_relative_path(folder, "_metadata.file_path"), "length"
    )
    # Empty files appear only in Spark's file index. Embed it in the plan without leaving the JVM.
    index_df = spark.range(1).select(
        F.explode(F.lit(files_df._jdf.inputFiles())).alias("uri")
    )
    listing_df = sizes_df.union(
        index_df.select(_extract_relative_path(folder, "uri"), F.lit(0))
    ).toDF("file_path", "size")
    if hidden_files := folder.hidden_files():
        listing_df = listing_df.union(
            spark.createDataFrame(hidden_files, LISTING_SCHEMA)
        )
    return checkpoint(listing_df.groupBy("file_path").agg(F.max("size").alias("size")))


@dataclass(frozen=True)
class DropFolder:
    """Latin-1 text reader for the candidate CSV files among a folder's `listed` files."""

    path: str
    listed: DataFrame

    def listing(self) -> DataFrame:
        return self.listed

    def without(self, excluded_df: DataFrame) -> "DropFolder":
        return DropFolder(
            self.path,
            checkpoint(self.listed.join(excluded_df, "file_path", "left_anti")),
        )

    def small_texts(self, threshold_bytes: int) -> DataFrame:
        """Read the `text` of each file no larger than `threshold_bytes`."""
        if not self._summary.largest:
            return create_empty_df(
                self.listed.sparkSession, "file_path string, text string"
            )
        files_df = self._read("binaryFile", F.col("file_size") <= threshold_bytes)
        return files_df.select("file_path", F.decode("content", ENCODING).alias("text"))

    def large_stretches(self, threshold_bytes: int) -> DataFrame | None:
        """Read files larger than `threshold_bytes` as segments, or return None if there are none.

        Spark drops line endings, the byte order mark (BOM) and the rest of any block it fails to
        read. Byte counts distinguish these cases, so each file is restored exactly or excluded.
        """
        if self._summary.largest <= threshold_bytes:
            return None
        line = F.concat(F.decode(F.col("value").cast("binary"), ENCODING), F.lit("\n"))
        lines_df = self._read("text", F.col("file_size") > threshold_bytes).withColumn(
            "line", line
        )
        segments_df = group_lines_into_segments(lines_df, threshold_bytes)
        position = F.struct("block", "stretch")
        missing_bytes = F.col("size") - F.col("n_read")
        complete_files_df = (
            segments_df.groupBy("file_path")
            .agg(F.sum(F.length("text")), F.min(position), F.max(position))
            .toDF("file_path", "n_read", "first", "last")
            .join(self._candidates, "file_path")
            .filter(missing_bytes.isin(-1, 0, 2, 3))
        )
        had_bom = (position == F.col("first")) & (missing_bytes > 0)
        has_extra_newline = (position == F.col("last")) & missing_bytes.isin(-1, 2)
        text = F.left("text", F.length("text") - has_extra_newline.cast("int"))
        restored_text = F.concat_ws("", F.when(had_bom, _BYTE_ORDER_MARK), text)
        valid_segments_df = join_lookup(
            segments_df, complete_files_df, ["file_path"], "inner"
        )
        return valid_segments_df.withColumn("text", restored_text).select(
            segments_df.columns
        )

    @cached_property
    def _candidates(self) -> DataFrame:
        return self.listed.filter(is_candidate() & (F.col("size") > 0))

    @cached_property
    def _summary(self) -> Row:
        """The candidates' `largest` size, `hidden` names and all `names` (None if too many).

        `names` are hex-encoded so that they need no escaping in SQL.
        """
        max_size = F.zeroifnull(F.max("size")).alias("largest")
        hidden_names = F.collect_list(F.when(is_hidden(), F.col("file_path"))).alias(
            "hidden"
        )
        hex_names = F.collect_list(F.hex("file_path")).alias("names")
        summary = (
            self._candidates.limit(_PUSHED_NAMES + 1)
            .agg(max_size, hidden_names, hex_names)
            .first()
        )
        if len(summary.names) <= _PUSHED_NAMES:
            return summary
        return self._candidates.agg(
            max_size, hidden_names, F.lit(None).alias("names")
        ).first()

    @cached_property
    def _folders(self) -> dict[str, Folder]:
        """The folders to scan, keyed by file name prefix.

        Spark skips hidden files, so they are first copied to a scratch folder under visible names.
        """
        spark = self.listed.sparkSession
        folders = {"": Folder(spark, self.path)}
        scratch_folder = Folder(spark, make_scratch_path(spark, "hidden-files"))
        for name in self._summary.hidden:
            if (folders[""] / name).try_copy(scratch_folder / f"{_COPY_PREFIX}{name}"):
                folders[_COPY_PREFIX] = scratch_folder
        return folders

    def _read(self, file_format: str, size_filter: Column) -> DataFrame:
        scans = (
            _scan(folder, file_format).select(
                "*",
                _extract_relative_path(folder, "_metadata.file_path", prefix).alias(
                    "file_path"
                ),
                "_metadata.file_size",
                F.col("_metadata.file_block_start").alias("block"),
            )
            for prefix, folder in self._folders.items()
        )
        df = reduce(DataFrame.union, scans).filter(is_candidate() & size_filter)
        if hex_names := self._summary.names:
            df = df.filter(f"hex(file_path) IN ({', '.join(map(repr, hex_names))})")
        if file_format == "text":
            df = df.withColumn("number", F.monotonically_increasing_id())
        return (
            df
            if hex_names
            else join_lookup(df, self._candidates, ["file_path"], "left_semi")
        )
