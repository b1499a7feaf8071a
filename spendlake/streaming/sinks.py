"""Helpers for starting streaming queries and writing micro-batches idempotently."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spendlake.session import session_settings
from spendlake.sources.tables import VersionedTable, format_stream_batch_name

# RocksDB keeps state on executor disk instead of the heap, and only changelogs are checkpointed.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row only in its first micro-batch. Requires the 'update' output mode.

    `dropDuplicates` would shuffle all duplicates of a row to one task, whereas an aggregation
    combines them map-side. Relies on `current_timestamp` being fixed per batch, even on replay.
    """
    return (
        stream_df.withColumn("_arrived", F.current_timestamp())
        .groupBy(*stream_df.columns)
        .agg(F.expr("min(_arrived) = max(_arrived) AS _is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def start(
    writer: DataStreamWriter, checkpoint: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a query at an interval such as '1 minute', or with `availableNow` if none is given."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def start_merge_stream(
    stream_df: DataFrame,
    table: VersionedTable,
    merge_batch: Callable[[DataFrame, str], None],
    checkpoint: str,
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `merge_batch(batch_df, batch_name)` once per micro-batch.

    The callback must write to `table` under that batch name. Spark may replay the last batch on
    restart. If it is already committed, its rows go to the noop sink, because they must still be
    consumed for the streaming state to advance.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_name = format_stream_batch_name(
            spark.sparkContext.getLocalProperty("sql.streaming.queryId"), batch_id
        )
        if table.holds(batch_name):
            batch_df.write.format("noop").mode("append").save()
        else:
            merge_batch(batch_df, batch_name)

    with session_settings(spark, _STATE_STORE_SETTINGS):
        writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
            process_batch
        )
        return start(writer, checkpoint, trigger_interval)
