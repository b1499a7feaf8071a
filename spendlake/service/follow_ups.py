"""Resolve follow-up messages such as 'E em 2024?' using earlier context from their session.

A plain message contains only phrases from `PLAIN` and specifies each intent part at most once. It
is a follow-up if it starts with 'e' or specifies just one part. A follow-up inherits its missing
parts from the previous message, through chains of any length.

To avoid sorting a whole session in one task, messages are range-partitioned and forward-filled
within each session's slice of a partition. The same step then runs on one summary row per slice to
link chains across partition boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlake.operators.joins import join_lookup
from spendlake.operators.star import Star
from spendlake.service.intents import PARTS, as_struct, plain_intent, with_parts
from spendlake.service.phrases import UNKNOWN, with_phrases
from spendlake.service.vocabulary import OFF_LIMITS, PLAIN
from spendlake.sources.scratch import materialize_to_parquet

IDLE_TIMEOUT_SECONDS = 600

_INHERITED_COLUMNS = (*PARTS, "year")


def _read(log_df: DataFrame, star: Star) -> DataFrame:
    messages_df = log_df.select(
        "request_id", "session_id", "requested_at", "input_text"
    ).distinct()
    part_names = F.array_distinct(
        F.transform("said", lambda phrase: F.substring_index(phrase, "=", 1))
    )
    is_plain = (
        ~F.arrays_overlap("words", F.lit(OFF_LIMITS.split()))
        & ~F.array_contains("said", f"{UNKNOWN}=")
        & (F.array_size(part_names) == F.array_size("said"))
    )
    is_follow_up = is_plain & (
        F.get("words", 0).eqNullSafe("e") | (F.array_size("said") == 1)
    )
    return with_parts(
        with_phrases(materialize_to_parquet(messages_df, "messages"), PLAIN, star)
    ).select(
        "request_id",
        "session_id",
        *(F.unix_micros("requested_at").alias(name) for name in ("began", "ended")),
        is_follow_up.alias("is_follow_up"),
        (~is_follow_up | F.col("session_id").isNull()).alias("opens"),
        F.struct("request_id", is_plain.alias("is_plain")).alias("origin"),
        *_INHERITED_COLUMNS,
    )


def _forward_fill_context(
    df: DataFrame, partition_col: str, order_cols: Sequence[str], idle_seconds: float
) -> DataFrame:
    """Forward-fill intent parts and `origin` per `chain`. Chain 0 may start before the partition."""
    ordered_window = Window.partitionBy(partition_col).orderBy(*order_cols)
    running_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    chain_window = running_window.partitionBy(partition_col, "chain")
    gap_micros = F.col("began") - F.lag("ended").over(ordered_window)
    filled_cols = {
        name: F.last(name, ignorenulls=True).over(chain_window)
        for name in _INHERITED_COLUMNS
    }
    return (
        df.withColumn("is_late", gap_micros > round(idle_seconds * 1_000_000))
        .withColumn(
            "chain", F.count_if(F.col("opens") | F.col("is_late")).over(running_window)
        )
        .withColumns(filled_cols | {"origin": F.first("origin").over(chain_window)})
    )


def _build_follow_up_chains(messages_df: DataFrame, idle_seconds: float) -> DataFrame:
    order_cols = ["began", "request_id"]
    slice_key = F.struct("session_id", F.spark_partition_id().alias("number"))
    partitioned_df = materialize_to_parquet(messages_df, "readings").repartitionByRange(
        "session_id", *order_cols
    )
    chains_df = _forward_fill_context(
        partitioned_df.withColumn("slice", slice_key), "slice", order_cols, idle_seconds
    )
    chains_df = materialize_to_parquet(chains_df, "chains")

    state = F.struct("origin", *_INHERITED_COLUMNS)
    summaries_df = chains_df.groupBy("slice").agg(
        F.min("began").alias("began"),
        F.max("ended").alias("ended"),
        (F.max("chain") > 0).alias("opens"),
        F.max_by(state, F.struct(*order_cols)).alias("state"),
    )
    summaries_df = summaries_df.select("*", "slice.*", "state.*")
    filled_summaries_df = _forward_fill_context(
        summaries_df, "session_id", ["number"], idle_seconds
    )
    previous_state = F.lag(state).over(
        Window.partitionBy("session_id").orderBy("number")
    )
    carryover_df = filled_summaries_df.withColumn("before", previous_state).filter(
        "NOT is_late"
    )
    carryover_df = carryover_df.select(
        "slice", F.lit(0).cast("long").alias("chain"), "before"
    )
    return (
        join_lookup(chains_df.filter("is_follow_up"), carryover_df, ["slice", "chain"])
        .withColumns(
            {name: F.coalesce(name, f"before.{name}") for name in _INHERITED_COLUMNS}
        )
        .withColumn("origin", F.coalesce("before.origin", "origin"))
    )


def resolve_follow_ups(
    log_df: DataFrame,
    star: Star,
    budget_year: int,
    idle_seconds: float = IDLE_TIMEOUT_SECONDS,
) -> DataFrame:
    """Return each follow-up's `request_id`, its chain's `first_request_id` and resolved `intent`.

    A gap longer than `idle_seconds` or a null session ID ends a chain. The intent is null if the
    chain did not start with a plain message or has not specified a measure.
    """
    intent = plain_intent(budget_year)
    is_complete = F.col("origin.is_plain") & F.col("measure").isNotNull()
    follow_ups_df = _build_follow_up_chains(_read(log_df, star), idle_seconds).select(
        "request_id",
        F.col("origin.request_id").alias("first_request_id"),
        F.when(is_complete, as_struct(intent)).alias("intent"),
    )
    return materialize_to_parquet(follow_ups_df, "follow-ups")
