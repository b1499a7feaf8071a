"""Streaming jobs that incrementally update the silver, fact and monthly totals tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendlake.functions.money import row_count, total
from spendlake.model import (
    COMMITTED,
    FACT_SOURCE_COLUMNS,
    LIQUIDATED,
    LOADED_AT,
    PAID,
    PERIOD,
)
from spendlake.operators.silver import to_silver
from spendlake.operators.star import to_fact
from spendlake.sources.bronze import EXTRACT_DATE
from spendlake.sources.tables import VersionedTable
from spendlake.streaming.sinks import start, start_merge_stream

_TOTALS_KEY = (*PERIOD, "id_orgao")


def append_to_silver(
    bronze: DataFrame, folder: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Cast rows to silver types and append them to a Parquet table partitioned by extract date."""
    writer = to_silver(bronze).writeStream.format("parquet").partitionBy(EXTRACT_DATE)
    return start(writer.option("path", folder), checkpoint, every)


def current_fact_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the target table for `keep_fact_current`, partitioned by period."""
    return VersionedTable(spark, path, PERIOD)


def keep_fact_current(
    bronze: DataFrame, fact: VersionedTable, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Keep the latest extract of each period in the fact table, regardless of arrival order.

    A newer extract date overwrites the partition, the same date appends to it, and an older date
    is ignored. Table properties track each period's date, so no batch reads or rewrites existing
    rows.
    """
    period = F.format_string("%s/%s", *PERIOD)
    max_extract_date = F.max(EXTRACT_DATE).cast("string")

    def merge_batch(batch_df: DataFrame, batch_name: str) -> None:
        fact_df = to_fact(to_silver(batch_df), keep=[EXTRACT_DATE])
        latest_dates = dict(fact.current().properties) if fact.exists() else {}
        partitions = fact_df.groupBy(*PERIOD).agg(period, max_extract_date).collect()
        stale_partitions, latest_extract_keys = [], []
        for year, month, period_key, extract_date in partitions:
            if extract_date > latest_dates.get(period_key, ""):
                stale_partitions.append((year, month))
                latest_dates[period_key] = extract_date
            latest_extract_keys.append(f"{period_key} {latest_dates[period_key]}")
        latest_df = fact_df.filter(
            F.concat_ws(" ", period, EXTRACT_DATE).isin(latest_extract_keys)
        )
        fact.append(
            latest_df.hint("rebalance", *PERIOD),
            batch_name,
            latest_dates,
            replacing=stale_partitions,
        )

    # Column pruning inside foreachBatch does not reach the source scan, so select columns first.
    projected_df = bronze.select(EXTRACT_DATE, *FACT_SOURCE_COLUMNS)
    return start_merge_stream(projected_df, fact, merge_batch, checkpoint, every)


def aggregate_monthly_totals(staging: DataFrame) -> DataFrame:
    """Compute totals and the latest load timestamp per ministry and period."""
    return (
        to_fact(to_silver(staging), keep=[LOADED_AT])
        .groupBy(*_TOTALS_KEY)
        .agg(
            row_count(),
            total(COMMITTED).alias("committed"),
            total(LIQUIDATED).alias("liquidated"),
            total(PAID).alias("paid"),
            F.max(LOADED_AT).alias("last_load"),
        )
    )


def keep_monthly_totals(
    staging: DataFrame,
    totals: VersionedTable,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Materialize `aggregate_monthly_totals`, upserting the groups each micro-batch changes."""

    def upsert_batch(updates_df: DataFrame, batch_name: str) -> None:
        """Upsert totals by key. Row counts only grow, so the highest `n_rows` is the latest."""
        if totals.exists():
            latest_totals = F.max_by(
                F.struct(*updates_df.drop(*_TOTALS_KEY).columns), "n_rows"
            )
            grouped = updates_df.unionByName(totals.read()).groupBy(*_TOTALS_KEY)
            updates_df = grouped.agg(latest_totals.alias("newest")).select(
                *_TOTALS_KEY, "newest.*"
            )
        totals.overwrite(updates_df, batch_name)

    return start_merge_stream(
        aggregate_monthly_totals(staging),
        totals,
        upsert_batch,
        checkpoint,
        every,
        "update",
    )
