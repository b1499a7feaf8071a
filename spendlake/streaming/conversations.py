"""Sessionize query service requests into conversations separated by an idle timeout.

Requests are pre-aggregated by session and time slot. A slot is as long as the timeout, so its
requests always belong to the same conversation. Even a skewed session reduces to one row per slot,
and a late request only appends a partial aggregate, which may merge two conversations on read.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendlake.service.requests import extract_statement_column
from spendlake.sources.tables import VersionedTable
from spendlake.streaming.sinks import deduplicate_stream, start_merge_stream

IDLE_TIMEOUT_SECONDS = 600
ACTIVITY_SCHEMA = (
    "session_id string, slot bigint, started_at timestamp, ended_at timestamp, "
    "n_requests bigint, n_without_sql bigint"
)


def _aggregate_spans(spans_df: DataFrame, group_column: str) -> DataFrame:
    return spans_df.groupBy("session_id", group_column).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("n_requests").alias("n_requests"),
        F.sum("n_without_sql").alias("n_without_sql"),
    )


def track_activity(
    requests: DataFrame,
    activity: VersionedTable,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Deduplicate requests and append per-slot aggregates. State holds one row per request."""
    spans_df = requests.filter("session_id IS NOT NULL").select(
        "request_id",
        "session_id",
        F.floor(F.unix_seconds("requested_at") / IDLE_TIMEOUT_SECONDS).alias("slot"),
        F.col("requested_at").alias("started_at"),
        extract_statement_column("parameters")
        .isNull()
        .cast("int")
        .alias("n_without_sql"),
    )

    def append_batch(batch_df: DataFrame, batch_name: str) -> None:
        request_spans_df = batch_df.withColumns(
            {"ended_at": F.col("started_at"), "n_requests": F.lit(1)}
        )
        activity.append(_aggregate_spans(request_spans_df, "slot"), batch_name)

    return start_merge_stream(
        deduplicate_stream(spans_df),
        activity,
        append_batch,
        checkpoint,
        every,
        "update",
    )


def sessionize_activity(activity: DataFrame) -> DataFrame:
    """Merge each session's slots into conversations, split at gaps over `IDLE_TIMEOUT_SECONDS`."""
    slot_window = Window.partitionBy("session_id").orderBy("slot")
    gap_micros = F.unix_micros("started_at") - F.unix_micros(
        F.lag("ended_at").over(slot_window)
    )
    sessionized_df = (
        _aggregate_spans(activity, "slot")
        .withColumn("begins", gap_micros > IDLE_TIMEOUT_SECONDS * 1_000_000)
        .withColumn("conversation", F.count_if("begins").over(slot_window))
    )
    return _aggregate_spans(sessionized_df, "conversation").drop("conversation")
