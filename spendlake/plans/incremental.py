"""Idempotent merges of incremental batches into stored tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.functions.clock import utc_day_of
from spendlake.functions.money import row_count
from spendlake.model import LOADED_AT, SOURCE_FILE
from spendlake.operators.joins import (
    Lookup,
    filter_by_batch_keys,
    estimate_broadcast_size,
)
from spendlake.operators.star import unpivot_dimension_members
from spendlake.sources.scratch import checkpoint, checkpoint_and_measure
from spendlake.sources.tables import VersionedTable

LOAD_MONTH = "load_month"
MEMBERS_SCHEMA = (
    "dimension string, id int, nome string, named_on date, first_seen date, last_seen date, "
    "is_active boolean"
)
_LATEST_DAY = "latest_day"


def latest_loads_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the target table for `merge_latest_loads`. Each load is in one monthly partition."""
    return VersionedTable(spark, path, [LOAD_MONTH])


def merge_latest_loads(table: VersionedTable, batch: DataFrame) -> None:
    """Merge silver rows into the table, keeping only the latest load of each source file.

    A load must not span batches. Only partitions containing a superseded load are read and
    rewritten; rows from new files are appended.
    """
    batch = batch.withColumn(LOAD_MONTH, F.trunc(utc_day_of(LOADED_AT), "month"))
    existing = table.read() if table.exists() else batch.limit(0)
    incoming_loads = checkpoint(
        batch.groupBy(SOURCE_FILE).agg(F.max(LOADED_AT).alias(LOADED_AT))
    )
    existing_loads = filter_by_batch_keys(existing, incoming_loads, SOURCE_FILE).select(
        SOURCE_FILE, F.col(LOADED_AT).alias("stored_load"), LOAD_MONTH
    )
    newer_loads, metrics = checkpoint_and_measure(
        incoming_loads.join(existing_loads.distinct(), SOURCE_FILE, "left").filter(
            f"stored_load IS NULL OR stored_load < {LOADED_AT}"
        ),
        loads=F.count("*"),
        n_bytes=estimate_broadcast_size([SOURCE_FILE, LOADED_AT]),
        superseded_months=F.collect_set(F.col(LOAD_MONTH).cast("string")),
    )
    if not metrics["loads"]:
        return
    months = list(metrics["superseded_months"])
    candidates = batch.withColumn("is_stored", F.lit(False)).unionByName(
        existing.filter(F.col(LOAD_MONTH).isin(months)).withColumn(
            "is_stored", F.lit(True)
        ),
        allowMissingColumns=True,
    )
    latest_loads = newer_loads.select(SOURCE_FILE, F.col(LOADED_AT).alias("winner"))
    merged = (
        Lookup(latest_loads, [SOURCE_FILE], metrics["n_bytes"])
        .join_to(candidates)
        .filter(f"if(is_stored, winner IS NULL, {LOADED_AT} = winner)")
    )
    table.append(
        merged.select(*candidates.drop("is_stored").columns), replacing=zip(months)
    )


def merge_dimension_members(
    table: VersionedTable, silver: DataFrame, day: date
) -> None:
    """Upsert an extract's dimension members, one row per dimension and id. Ids are never deleted.

    Each id gets its most frequent name from the latest day with a non-null name, with ties broken
    by ascending name. That day is stored too, so a late extract cannot overwrite a newer name.
    """
    previous = table.latest()
    extract_date = F.lit(day.isoformat()).cast("date")
    latest_day = max(
        day.isoformat(), previous.properties[_LATEST_DAY] if previous else ""
    )
    precedence = F.expr(
        "if(nome IS NULL, NULL, struct(-unix_date(named_on), -n_rows, nome))"
    )
    members = (
        unpivot_dimension_members(silver)
        .filter("id IS NOT NULL")
        .groupBy("dimension", "id", "nome")
        .agg(row_count())
        .withColumns(
            dict.fromkeys(("named_on", "first_seen", "last_seen"), extract_date)
        )
        .unionByName(
            table.read_or_empty(MEMBERS_SCHEMA)
            .drop("is_active")
            .withColumn("n_rows", F.lit(0))
        )
        .groupBy("dimension", "id")
        .agg(
            F.min_by("nome", precedence).alias("nome"),
            F.min_by("named_on", precedence).alias("named_on"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("is_active", F.col("last_seen") == latest_day)
    )
    table.overwrite(members, properties={_LATEST_DAY: latest_day})
