"""Deduplicate runs of lines across a corpus, as in C4 (Raffel et al., 2020).

Uses built-in functions only. Windows are shuffled as 128-bit hashes, an aggregation finds the first
occurrence of each, and the join back to all occurrences is salted for hot keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.functions.text import quoted
from spendlake.llm.corpus import Corpus, nest_extra_columns, let, restore_columns
from spendlake.operators.joins import join_lookup
from spendlake.sources.scratch import materialize_to_parquet

_HASH_COLUMNS = ["high", "low"]


def _split_lines() -> Column:
    return F.split("text", "\n")


def _windows(documents: DataFrame, width: int) -> DataFrame:
    """Return the hash, start line and exclusive end of each window of `width` non-blank lines."""
    numbered_lines = F.transform(
        _split_lines(),
        lambda line, n: F.struct(
            F.btrim(line, F.lit(" \t\r")).alias("s"), n.alias("n")
        ),
    )

    def build_windows(lines: Column) -> Column:
        n_windows = F.greatest(F.array_size(lines) - (width - 1), F.lit(0))
        return F.arrays_zip(
            *(F.slice(lines, k + 1, n_windows).alias(str(k)) for k in range(width))
        )

    non_blank_lines = F.filter(numbered_lines, lambda line: line["s"] != "")
    line_cols = [f"line_{k}" for k in range(width)]
    text_cols = [f"{name}.s" for name in line_cols]
    return (
        documents.select("doc_id", F.inline(let(non_blank_lines, build_windows)))
        .toDF("doc_id", *line_cols)
        .select(
            *(
                F.xxhash64(F.lit(hash_col), *text_cols).alias(hash_col)
                for hash_col in _HASH_COLUMNS
            ),
            "doc_id",
            F.col(f"{line_cols[0]}.n").alias("start"),
            (F.col(f"{line_cols[-1]}.n") + 1).alias("end"),
        )
    )


def _merge_windows(windows: Column) -> Column:
    """Merge overlapping or adjacent windows, which must be sorted by both start and end."""
    opening = F.filter(
        windows, lambda w, k: F.ifnull(F.get(windows, k - 1).end < w.start, k >= 0)
    )
    closing = F.filter(
        windows, lambda w, k: F.ifnull(F.get(windows, k + 1).start > w.end, k >= 0)
    )
    return F.zip_with(
        opening,
        closing,
        lambda a, b: F.struct(a.start.alias("start"), b.end.alias("end")),
    )


def _find_repeated_spans(documents: DataFrame, width: int) -> DataFrame:
    windows = materialize_to_parquet(_windows(documents, width), "line-windows")
    position = F.struct("doc_id", "start")
    first_occurrences = windows.groupBy(*_HASH_COLUMNS).agg(
        F.min(position).alias("first"), F.count("*").alias("n")
    )
    return (
        join_lookup(
            windows, first_occurrences.filter("n > 1").drop("n"), _HASH_COLUMNS, "inner"
        )
        .filter(position > F.col("first"))
        .groupBy("doc_id")
        .agg(
            let(
                F.sort_array(F.collect_list(F.struct("start", "end"))), _merge_windows
            ).alias("spans")
        )
    )


def _remove_spans(lines: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.array_size(lines))
    retained_slices = F.zip_with(
        starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
    )
    return F.array_join(F.flatten(retained_slices), "\n")


def _deduplicate_lines(documents: DataFrame, width: int) -> DataFrame:
    """Return deduplicated text and removed `spans` (null if none), with extra columns nested."""
    if width < 1:
        raise ValueError("A window needs at least one line")
    df = Corpus.of(documents).rows
    spans = F.col("spans")
    deduplicated_text = let(_split_lines(), lambda lines: _remove_spans(lines, spans))
    return (
        nest_extra_columns(df)
        .join(
            materialize_to_parquet(_find_repeated_spans(df, width), "repeated-lines"),
            "doc_id",
            "left",
        )
        .withColumn(
            "text", F.when(spans.isNull(), F.col("text")).otherwise(deduplicated_text)
        )
    )


def remove_repeated_lines(documents: DataFrame, width: int = 3) -> DataFrame:
    """Remove all but the first occurrence of every window of `width` lines.

    Occurrences are found in the original input and ordered by `doc_id`, then position. Lines are
    split on line feeds and compared after trimming spaces, tabs and carriage returns. Blank lines
    do not count towards a window, and are dropped only if they fall inside a removed one.

    Returns the documents with updated `text`, `n_lines_removed` and `removed_lines` (zero-based,
    end-exclusive line spans), replacing existing columns with those names. Null and empty texts and
    those with too few lines are unchanged; long texts are not truncated. Null and duplicate ids are
    handled as in `spendlake.llm.corpus`. Empty input gives empty output.
    """
    spans = F.coalesce("spans", F.array())
    n_removed = F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    result_columns = {"n_lines_removed": n_removed, "removed_lines": spans}
    return restore_columns(
        _deduplicate_lines(documents, width), documents, result_columns
    )


def deduplicate_corpus_lines(documents: DataFrame, width: int = 3) -> DataFrame:
    """Deduplicate as in `remove_repeated_lines`, dropping documents that become blank as a result.

    Returns only the input columns. `n_chars`, if present, is recomputed for modified documents.
    """
    is_unchanged = F.col("spans").isNull()
    result_columns = {}
    df = _deduplicate_lines(documents, width).filter(
        is_unchanged | F.col("text").rlike(r"\S")
    )
    if "n_chars" in documents.columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        result_columns["n_chars"] = F.when(
            is_unchanged, F.col("rest.n_chars")
        ).otherwise(length)
    return restore_columns(df, documents, result_columns).select(
        *map(quoted, documents.columns)
    )
