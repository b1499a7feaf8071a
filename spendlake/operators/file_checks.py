"""Validate the headers and structure of CSV files and convert their records to rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.functions.headers import MONEY_PREFIX
from spendlake.functions.money import parse_float, parse_money, row_count, total
from spendlake.functions.periods import parse_period
from spendlake.functions.text import quoted
from spendlake.model import DIMENSIONS, PERIOD, SOURCE_COLUMNS, SOURCE_FILE
from spendlake.sources.csv_files import CsvFiles, is_well_formed
from spendlake.sources.drop_folder import is_candidate
from spendlake.sources.scratch import checkpoint

LOADED = "loaded"
REPORT_SCHEMA = "file_path string, status string, n_rows bigint, error string"


def _header_index(name_field: str, name: Column) -> Column:
    """Return the zero-based index of the header with this clean or staged name, or -1 if absent."""
    return (F.array_position(F.col(f"headers.{name_field}"), name) - 1).cast("int")


def _has_header_collision(name_field: str) -> Column:
    return F.expr(f"size(array_distinct(headers.{name_field})) < size(headers)")


def _colliding_headers(name_field: str) -> Column:
    is_duplicate = f"size(array_remove(headers.{name_field}, header.{name_field})) < size(headers) - 1"
    return F.expr(f"filter(headers, header -> {is_duplicate})")


def _unknown_headers(columns: Sequence[str]) -> Column:
    return F.array_except("headers.clean", F.split(F.lit(" ".join(columns)), " "))


def load_report(files: CsvFiles, columns: Sequence[str] = SOURCE_COLUMNS) -> DataFrame:
    """Validate each file against `columns` and return its load status, row count and error."""
    unknown = _unknown_headers(columns)
    field_count_error = F.format_string(
        "a record has %d fields, the header %d", "widest", F.size("headers")
    )
    collisions = F.to_json(_colliding_headers("clean")["raw"])
    checks = [
        (~is_candidate(), "skipped", F.lit(None)),
        (F.col("read_error").isNotNull(), "unreadable", F.col("read_error")),
        (F.col("open_quote"), "malformed", F.lit("a quote is left open")),
        (F.size("headers") == 0, "empty", F.lit("the file has no header")),
        (~is_well_formed(), "malformed", field_count_error),
        (
            _has_header_collision("clean"),
            "bad_header",
            F.format_string("headers clash: %s", collisions),
        ),
        (
            F.size(unknown) > 0,
            "bad_header",
            F.format_string("unknown: %s", F.to_json(unknown)),
        ),
    ]

    def build_outcome(status: str, error: Column) -> Column:
        return F.struct(
            F.lit(status).alias("status"), error.cast("string").alias("error")
        )

    outcome = F.coalesce(
        *(
            F.when(failed, build_outcome(status, error))
            for failed, status, error in checks
        ),
        build_outcome(LOADED, F.lit(None)),
    )
    return (
        files.outlines()
        .withColumn("outcome", outcome)
        .selectExpr(
            "file_path",
            "outcome.status",
            f"if(outcome.status = '{LOADED}', n_records, 0) AS n_rows",
            "outcome.error",
        )
    )


def build_staged_load_report(
    files: CsvFiles, staged_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Build the `load_report` from stored `staging_rows`, rereading only files with no staged rows.

    A file that staged no rows but has some now was still being written or temporarily unavailable.
    """
    row_counts_df = staged_df.groupBy(F.col(SOURCE_FILE).alias("file_path")).agg(
        row_count()
    )
    unstaged_df = load_report(files.without(row_counts_df), columns).selectExpr(
        "file_path",
        "if(n_rows > 0, 'unreadable', status) AS status",
        "0L AS n_rows",
        "if(n_rows > 0, 'the file changed while it was read', error) AS error",
    )
    return unstaged_df.union(
        row_counts_df.select("file_path", F.lit(LOADED), "n_rows", F.lit(None))
    )


def staging_rows(files: CsvFiles, columns: Sequence[str] = SOURCE_COLUMNS) -> DataFrame:
    """Read loadable files into string `columns`, matched by clean name, plus the source file."""
    positions = (
        f"int(array_position(headers.clean, '{name}')) - 1" for name in columns
    )
    fields = (
        f"get(record, at[{index}]) AS {quoted(name)}"
        for index, name in enumerate(columns)
    )
    return (
        files.blocks()
        .filter(
            ~_has_header_collision("clean") & (F.size(_unknown_headers(columns)) == 0)
        )
        .selectExpr("file_path", "records", f"array({', '.join(positions)}) AS at")
        .withColumn("record", F.explode("records"))
        .selectExpr(*fields, f"file_path AS {SOURCE_FILE}")
    )


def summarize_header_variants(files: CsvFiles) -> DataFrame:
    """List each raw header in the well-formed files with its mapped names, type and file count."""
    headers_df = (
        files.outlines()
        .filter(is_well_formed())
        .select(F.inline(F.array_distinct("headers")))
    )
    return (
        headers_df.groupBy("raw", "staged", "silver", "type")
        .count()
        .toDF("raw_header", "staged_name", "silver_name", "silver_type", "n_files")
    )


def layout_report(files: CsvFiles) -> DataFrame:
    """Summarize the layout of each well-formed file based only on its headers.

    Reports the period column, whether headers collide, and the number of measures and dimensions.
    """
    names = F.array_distinct("headers.silver")
    dimensions_present = (
        F.array_contains(names, dimension.silver_code)
        & F.array_contains(names, dimension.silver_name)
        for dimension in DIMENSIONS
    )
    return (
        files.outlines()
        .filter(is_well_formed())
        .select(
            "file_path",
            "period_column",
            _has_header_collision("silver").alias("has_clash"),
            F.size(F.filter(names, lambda name: name.startswith(MONEY_PREFIX))).alias(
                "n_measures"
            ),
            F.size(F.array_remove(F.array(*dimensions_present), False)).alias(
                "n_dimensions"
            ),
        )
    )


def money_totals(files: CsvFiles) -> tuple[DataFrame, DataFrame]:
    """Return per-period totals of every money column in the files, and any header collisions.

    A file in which several headers map to the same silver name is excluded from the totals. It
    forms its own group in the aggregation, so a single scan produces both results.
    """
    indexed_headers = (
        "transform(headers.silver, (measure, position) -> struct(measure, position))"
    )
    measures = F.expr(
        f"filter({indexed_headers}, header -> startswith(header.measure, '{MONEY_PREFIX}'))"
    )
    collision = F.struct("file_path", _colliding_headers("silver").alias("headers"))
    aggregated_df = checkpoint(
        files.blocks()
        .select(
            F.when(_has_header_collision("silver"), collision).alias("clash"),
            F.when(~_has_header_collision("silver"), F.col("records")).alias("records"),
            measures.alias("measures"),
            _header_index("clean", F.col("period_column")).alias("period_position"),
        )
        .withColumn("record", F.explode_outer("records"))
        .withColumn("period", F.get("record", "period_position"))
        .withColumns(parse_period("period"))
        .select("clash", *PERIOD, "record", F.inline_outer("measures"))
        .withColumn("amount", F.get("record", "position"))
        .groupBy("clash", *PERIOD, "measure")
        .agg(
            F.count("record").alias("n_records"),
            total(parse_money("amount")).alias("total"),
        )
    )
    collisions_df = (
        aggregated_df.select(
            "clash.file_path", F.posexplode("clash.headers").alias("place", "header")
        )
        .distinct()
        .groupBy("file_path", F.col("header.silver").alias("silver_name"))
        .agg(F.sort_array(F.collect_list("header.raw")).alias("headers"))
    )
    return (
        aggregated_df.filter("n_records > 0 AND measure IS NOT NULL").drop("clash"),
        collisions_df,
    )


def check_float_conversion(files: CsvFiles, staged_name: str) -> DataFrame:
    """Check per file whether all non-null values in the `staged_name` column parse as floats.

    Only files with exactly one column of that name are included.
    """
    has_single_match = (
        F.size(F.array_remove("headers.staged", staged_name)) == F.size("headers") - 1
    )
    return (
        files.blocks()
        .filter(has_single_match)
        .select(
            "file_path",
            "records",
            _header_index("staged", F.lit(staged_name)).alias("position"),
        )
        .withColumn("record", F.explode_outer("records"))
        .withColumn("text", F.get("record", "position"))
        .withColumn("value", parse_float("text"))
        .groupBy("file_path")
        .agg(
            (F.count("value") == F.count("text")).alias("converted"),
            F.count("value").alias("n_values"),
            F.sum("value").alias("total"),
        )
        .selectExpr(
            "file_path",
            "if(converted, 'converted', 'failed') AS status",
            "if(converted, n_values, NULL) AS n_values",
            "if(converted, total, NULL) AS total",
        )
    )
