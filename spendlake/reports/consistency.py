"""Consistency checks across loads, extracts and layers."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlake.functions.clock import utc_midnight
from spendlake.functions.money import measure_totals, row_count, total, sum_or_zero
from spendlake.functions.periods import month_index, month_start, is_valid_period
from spendlake.model import LOADED_AT, PAID, PERIOD, SOURCE_COLUMNS, SOURCE_FILE
from spendlake.operators.joins import join_lookup, join_null_safe
from spendlake.operators.silver import ACTION, to_silver
from spendlake.operators.star import (
    Star,
    unpivot_dimension_ids,
    unpivot_dimension_members,
    to_fact,
)
from spendlake.sources.bronze import EXTRACT_DATE
from spendlake.sources.scratch import checkpoint

LOAD_KEY = (SOURCE_FILE, LOADED_AT)


def _summarize_groups(rows: DataFrame, keys: tuple[str, ...], name: str) -> DataFrame:
    """Aggregate each group's row count and totals into one struct for null-safe comparison."""
    return rows.groupBy(*keys).agg(F.struct(row_count(), *measure_totals()).alias(name))


def find_reloads(raw: DataFrame) -> DataFrame:
    """List every load of each reloaded file and flag whether it matches the previous load.

    Loads are compared row by row only when their row counts and paid totals match. Each row
    counts +1 in its own load and -1 in the next, so identical loads net to zero for every row.
    """
    file_window = Window.partitionBy(SOURCE_FILE)
    load_window = file_window.orderBy(LOADED_AT)
    load_summary = F.struct("n_rows", "paid")
    loads = checkpoint(
        to_silver(raw)
        .groupBy(*LOAD_KEY)
        .agg(row_count(), total(PAID).alias("paid"))
        .withColumns(
            {
                "load_no": F.row_number().over(load_window),
                "looks_same": load_summary == F.lag(load_summary).over(load_window),
                "next_looks_same": load_summary
                == F.lead(load_summary).over(load_window),
            }
        )
        .filter("looks_same IS NOT NULL OR next_looks_same IS NOT NULL")
    )
    candidate_loads = loads.filter("looks_same OR next_looks_same").drop(
        "n_rows", "paid"
    )
    signed_counts_sql = """inline(array(
        struct(if(looks_same, load_no, NULL) AS load_no, 1 AS copies),
        struct(if(next_looks_same, load_no + 1, NULL) AS load_no, -1 AS copies)))"""
    comparisons = (
        join_lookup(raw, candidate_loads, LOAD_KEY, "inner")
        .selectExpr(SOURCE_FILE, *SOURCE_COLUMNS, signed_counts_sql)
        .filter("load_no IS NOT NULL")
        .groupBy(SOURCE_FILE, "load_no", *SOURCE_COLUMNS)
        .agg(F.sum("copies").alias("surplus"))
        .groupBy(SOURCE_FILE, "load_no")
        .agg(F.expr("every(surplus = 0) AS same_rows"))
    )
    return loads.join(comparisons, [SOURCE_FILE, "load_no"], "left").selectExpr(
        *LOAD_KEY,
        "load_no",
        "n_rows",
        "paid",
        "looks_same AND same_rows AS same_as_previous",
    )


def compute_payment_revisions(silver: DataFrame) -> DataFrame:
    """Compare each ministry's monthly payments as of one month after period end with the latest.

    Each point-in-time total uses only the latest load of each file before that time.
    """
    keys = (*PERIOD, "cd_orgao_superior")
    per_load = checkpoint(
        silver.groupBy(*LOAD_KEY, *keys).agg(total(PAID).alias("paid"))
    )
    replaced_at = F.lead(LOADED_AT).over(
        Window.partitionBy(SOURCE_FILE).orderBy(LOADED_AT)
    )
    loads = per_load.select(*LOAD_KEY).distinct().withColumn("replaced_at", replaced_at)

    cutoff = utc_midnight(month_start(month_index() + 2))
    is_current = F.col("replaced_at").isNull()
    active_at_cutoff = (F.col(LOADED_AT) < cutoff) & (
        is_current | (F.col("replaced_at") >= cutoff)
    )
    return (
        per_load.filter(is_valid_period())
        .join(loads, list(LOAD_KEY))
        .groupBy(*keys)
        .agg(
            sum_or_zero(F.when(active_at_cutoff, F.col("paid"))).alias("first_paid"),
            sum_or_zero(F.when(is_current, F.col("paid"))).alias("current_paid"),
        )
        .withColumn("revision", F.expr("current_paid - first_paid"))
    )


def _aggregate_by_id(fact: DataFrame, count_alias: str, paid: Column) -> DataFrame:
    by_id = (
        unpivot_dimension_ids(fact, PAID)
        .filter("id IS NOT NULL")
        .groupBy("dimension", "id")
    )
    return by_id.agg(row_count(count_alias), paid.alias("paid"))


def find_key_conflicts(silver: DataFrame) -> DataFrame:
    """Find ids with multiple dimension rows and how much join fan-out overstates their payments."""
    return (
        unpivot_dimension_members(silver, PAID)
        .filter("id IS NOT NULL")
        .groupBy("dimension", "id", "nome")
        .agg(row_count(), F.sum(PAID).alias(PAID))
        .groupBy("dimension", "id")
        .agg(
            row_count("n_names"),
            F.sum("n_rows").alias("n_fact_rows"),
            sum_or_zero(PAID).alias("paid"),
        )
        .filter("n_names > 1")
        .withColumn("overstated", F.expr("paid * (n_names - 1)"))
    )


def find_orphan_keys(star: Star) -> DataFrame:
    """Find foreign keys in the fact table that have no matching dimension row."""
    totals = _aggregate_by_id(star.fact, "n_rows", total(PAID))
    return totals.join(star.members(), ["dimension", "id"], "left_anti")


def reconcile(silver: DataFrame, fact: DataFrame) -> DataFrame:
    """Reconcile row counts and totals between silver and the fact table by period and ministry."""
    keys = (*PERIOD, "id_orgao")
    summaries = _summarize_groups(to_fact(silver), keys, "silver"), _summarize_groups(
        fact, keys, "gold"
    )
    return join_null_safe(*summaries, keys, "full").selectExpr(
        *keys,
        "zeroifnull(silver.n_rows) AS silver_rows",
        "zeroifnull(gold.n_rows) AS gold_rows",
        f"silver.{PAID} AS silver_paid",
        f"gold.{PAID} AS gold_paid",
        """CASE WHEN gold IS NULL THEN 'only_silver'
                WHEN silver IS NULL THEN 'only_gold'
                WHEN silver = gold THEN 'match'
                ELSE 'differs' END AS status""",
    )


def diff_extracts(lines: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return the monthly budget lines inserted, updated or deleted by each full extract.

    `days` must list every extract date. Each line's summary is compared with its summary in the
    previous extract, and a delete is emitted if the line is missing from the next extract.
    """
    keys = (*PERIOD, "cd_unidade_gestora", ACTION)
    window = Window.partitionBy(*keys).orderBy("extract")
    extract_dates = F.lit([day.isoformat() for day in sorted(days)]).cast("array<date>")
    extract = F.col("extract")
    summary = F.col("summary")
    prior_summary = F.when(
        F.lag(extract).over(window) == extract - 1, F.lag(summary).over(window)
    )
    is_deleted_next = F.lead(extract, default=len(days) + 1).over(window) > extract + 1
    changes_sql = """inline(array(
        struct(extract, before AS old, summary AS new),
        struct(extract + 1 AS extract, if(vanishes, summary, NULL) AS old, NULL AS new)))"""
    return (
        _summarize_groups(lines, (EXTRACT_DATE, *keys), "summary")
        .withColumn(
            "extract", F.array_position(extract_dates, F.col(EXTRACT_DATE)).cast("int")
        )
        .withColumns({"before": prior_summary, "vanishes": is_deleted_next})
        .selectExpr(*keys, changes_sql)
        .filter("extract > 1 AND old IS DISTINCT FROM new")
        .withColumn(EXTRACT_DATE, F.element_at(extract_dates, extract))
        .selectExpr(
            EXTRACT_DATE,
            *keys,
            """CASE WHEN old IS NULL THEN 'inserted'
                    WHEN new IS NULL THEN 'deleted'
                    ELSE 'updated' END AS change""",
            "zeroifnull(old.n_rows) AS old_rows",
            "zeroifnull(new.n_rows) AS new_rows",
            f"old.{PAID} AS old_paid",
            f"new.{PAID} AS new_paid",
        )
    )
