"""Detect which periods a full extract changes, so that a refresh can skip unchanged ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.functions.hashes import fingerprint
from spendlake.functions.money import row_count
from spendlake.model import PERIOD
from spendlake.operators.joins import join_lookup


def compare_periods(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return each period's outcome and resulting row count for a refresh with the batch.

    A period is unchanged if both sides have the same rows, including duplicate counts. Only
    per-period fingerprints are shuffled, since a row-level comparison would cost more than
    rewriting the rows. A column missing from one side is treated as null on that side.
    """
    combined_df = existing_df.withColumn("is_new", F.lit(False)).unionByName(
        batch_df.withColumn("is_new", F.lit(True)), allowMissingColumns=True
    )
    content_summary = F.struct(
        row_count(), fingerprint(combined_df.drop("is_new").columns)
    ).alias("content")
    return (
        combined_df.groupBy(*PERIOD, "is_new")
        .agg(content_summary)
        .groupBy(*PERIOD)
        .agg(
            F.expr("""CASE WHEN every(is_new) THEN 'added'
                        WHEN every(NOT is_new) THEN 'kept'
                        WHEN min(content) = max(content) THEN 'unchanged'
                        ELSE 'rewritten' END AS outcome"""),
            F.expr("max_by(content.n_rows, is_new) AS n_rows"),
        )
    )


def filter_changed_periods(batch_df: DataFrame, outcomes_df: DataFrame) -> DataFrame:
    """Filter the batch to the periods that `compare_periods` marked as added or rewritten."""
    period = F.struct(*PERIOD).alias("period")
    changed_df = outcomes_df.filter("outcome IN ('added', 'rewritten')").select(period)
    return join_lookup(
        batch_df.select("*", period), changed_df, ["period"], "left_semi"
    ).drop("period")
