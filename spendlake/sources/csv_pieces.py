"""Regroup the lines of large CSV files into chunks aligned to record boundaries.

A task cannot know whether its first line continues a quoted field, so each segment of lines is
scanned from both initial quote states. A segment either resets the state to a known value,
preserves it, or toggles it. Its actual end state is that of the last reset, inverted once for each
toggle since. This step processes only one small metadata row per segment.

The `stretch` and `piece` columns hold the segment index and chunk index, respectively.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlake.functions.csv import complete_records_length
from spendlake.operators.joins import join_lookup
from spendlake.sources.scratch import checkpoint, checkpoint_and_measure

_SEGMENT_KEY = ["file_path", "block", "stretch"]
_BYTES_PER_TASK = 64 << 20


def group_lines_into_segments(lines_df: DataFrame, segment_bytes: int) -> DataFrame:
    """Concatenate lines into `text` segments of roughly `segment_bytes` each.

    Lines must include their line endings and be numbered within ordered blocks.
    """
    block_window = Window.partitionBy("file_path", "block").orderBy("number")
    end_offset = F.sum(F.length("line")).over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("number", "line")))
    return checkpoint(
        lines_df.withColumn("stretch", F.floor(end_offset / segment_bytes))
        .groupBy(*_SEGMENT_KEY)
        .agg(F.array_join(sorted_lines.line, "").alias("text"))
    )


def _find_record_boundaries(segments_df: DataFrame) -> DataFrame:
    """Find each segment's last record boundary (0 if none) and the chunk that ends there."""
    text, length = F.col("text"), F.col("length")
    file_window = Window.partitionBy("file_path").orderBy("block", "stretch")
    opens_quote = F.col("outside") < length
    stays_quoted = F.col("inside") < length
    reset_state = F.when(
        opens_quote == stays_quoted, opens_quote.cast("int") - F.col("flips")
    )
    last_reset_state = F.zeroifnull(
        F.last(reset_state, ignorenulls=True).over(file_window)
    )
    starts_quoted = F.lag("is_open", default=False).over(file_window)
    boundary_if_quoted = complete_records_length(F.concat(F.lit('"'), text)) - 1
    has_boundary = F.col("cut") > 0
    full_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        segments_df.select(
            *_SEGMENT_KEY,
            F.length(text).alias("length"),
            complete_records_length(text).alias("outside"),
            F.greatest(boundary_if_quoted, F.lit(0)).alias("inside"),
        )
        .withColumn("flips", F.count_if(opens_quote & ~stays_quoted).over(file_window))
        .withColumn("is_open", F.pmod(last_reset_state + F.col("flips"), F.lit(2)) == 1)
        .withColumn(
            "cut", F.when(starts_quoted, F.col("inside")).otherwise(F.col("outside"))
        )
        .select(
            *_SEGMENT_KEY,
            "length",
            "cut",
            (
                F.count_if(has_boundary).over(file_window) - has_boundary.cast("int")
            ).alias("piece"),
            F.last("is_open").over(full_window).alias("ends_open"),
        )
    )


def split_at_record_boundaries(segments_df: DataFrame) -> DataFrame:
    """Regroup segments into record-aligned chunks, each with its `piece` index and `text`.

    A file with an unclosed quote (`ends_open`) yields no records, so its chunks are left empty.
    """
    boundaries_df, metrics = checkpoint_and_measure(
        _find_record_boundaries(segments_df), size=F.zeroifnull(F.sum("length"))
    )
    n_partitions = max(
        boundaries_df.sparkSession.sparkContext.defaultParallelism,
        metrics["size"] // _BYTES_PER_TASK,
    )
    fragments = F.expr(
        "if(ends_open, array(''), array(left(text, cut), substr(text, cut + 1)))"
    )
    sorted_fragments = F.sort_array(
        F.collect_list(F.struct("block", "stretch", "half"))
    )
    return checkpoint(
        join_lookup(segments_df, boundaries_df, _SEGMENT_KEY)
        .select(
            *_SEGMENT_KEY,
            "ends_open",
            "piece",
            "cut",
            F.posexplode(fragments).alias("later", "half"),
        )
        .withColumn("piece", F.expr("piece + if(cut > 0, later, 0)"))
        .repartition(n_partitions, "file_path", "piece")
        .groupBy("file_path", "piece", "ends_open")
        .agg(F.array_join(sorted_fragments.half, "").alias("text"))
    )
