"""Tests for the physical plan properties that keep jobs efficient on large tables."""

import re

import pytest
from pyspark.sql import functions as F

from spendlake.model import PAID
from spendlake.operators.star import Star
from spendlake.queries import audit, estimates, quality, spending
from spendlake.queries.inputs import (
    load_fact,
    load_silver,
    load_staging,
    load_star_schema,
)
from spendlake.reports import questions
from spendlake.session import session_settings
from spendlake.sources.scratch import materialize_to_parquet
from spendlake.streaming.ingest import deduplicate_new_rows


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def stored_star(spark, desk_on, typical):
    return Star.from_catalog(spark, desk_on(typical).database)


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


def test_type_casting_is_single_projection_without_shuffle_or_python_udf(
    spark, typical, plan_of
):
    for df in (load_silver(spark, typical), load_fact(spark, typical)):
        operators = re.findall(r"^[ +-]*(?:\*\(\d\) )?(\w+)", plan_of(df), re.MULTILINE)
        assert operators == ["Project", "ColumnarToRow", "FileScan"]


def test_raw_scan_pushes_down_year_filter_and_prunes_columns(spark, typical, plan_of):
    plan = plan_of(spending.total_paid_in_year(spark, typical))
    assert "StringContains(ano_e_mes_do_lancamento,2025)" in plan
    assert (
        "ReadSchema: struct<ano_e_mes_do_lancamento:string,valor_pago_r:string>" in plan
    )


def test_monthly_total_prunes_fact_partitions_and_columns(stored_star, plan_of):
    plan = plan_of(questions.compute_measure_total(stored_star.fact, PAID, 2025, 11))
    assert re.search(r"PartitionFilters: \[[^]]*ano#\d+ = 2025[^]]*mes#\d+ = 11", plan)
    assert f"ReadSchema: struct<{PAID}:decimal(18,2)>" in plan


def test_calendar_filter_triggers_dynamic_partition_pruning(stored_star, plan_of):
    joined_df = stored_star.fact.join(
        stored_star.calendar.filter("semestre = 2"), ["ano", "mes"]
    )
    assert "dynamicpruning" in plan_of(joined_df.agg(F.sum(PAID)))


def test_top_payments_avoids_global_sort(stored_star, plan_of):
    plan = plan_of(questions.get_top_payments(stored_star, 2025, 1, 100))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_denormalize_fact_broadcasts_only_dimensions_below_threshold(
    spark, typical, plan_of
):
    assert (
        count_shuffles(
            plan_of(questions.denormalize_fact(load_star_schema(spark, typical)))
        )
        == 0
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        plan = plan_of(questions.denormalize_fact(load_star_schema(spark, typical)))
    assert re.search(r"BroadcastHashJoin \[id_orgao", plan)
    assert re.search(r"SortMergeJoin \[id_unidade_gestora#\d+, _salt", plan)


def test_totals_by_dimension_scans_once_for_measures_and_once_for_names(
    spark, typical, plan_of
):
    assert plan_of(spending.totals_by_dimension(spark, typical)).count("FileScan") == 2


@pytest.mark.parametrize(
    "query",
    [spending.totals_by_dimension, spending.top_orgaos_by_paid, spending.month_detail],
)
def test_names_are_deduplicated_before_sorting(spark, awkward, plan_of, query):
    plan = plan_of(query(spark, awkward))
    scan_stages = [
        fragment.rpartition("Exchange ")[2] for fragment in plan.split("FileScan")[:-1]
    ]
    assert len(scan_stages) > 1
    assert not any("Sort" in stage for stage in scan_stages)


def test_deduplication_shuffles_batch_once_and_pushes_down_file_filter(
    spark, awkward, plan_of
):
    staging_df = load_staging(spark, awkward)
    existing_df = materialize_to_parquet(deduplicate_new_rows(staging_df, None), "seen")
    batch_df = staging_df.withColumn(
        "source_file_name",
        F.concat(F.lit("new.csv"), F.left("source_file_name", F.lit(0))),
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(deduplicate_new_rows(batch_df, existing_df))
    assert re.findall(r"Exchange \w+\((\w+)#\d+, \d+\)", plan) == [
        "row_digest"
    ] * count_shuffles(plan)
    assert count_shuffles(plan) == 2 and "Partial" in plan
    assert "EqualTo(source_file_name,new.csv)" in plan


@pytest.mark.parametrize(
    ("query", "n_shuffles"),
    [
        (spending.execution_rates, 1),
        (spending.totals_by_semester, 1),
        (quality.dimension_key_conflicts, 2),
        (spending.year_to_date_by_unit, 2),
        (spending.monthly_trend_by_orgao, 2),
        (spending.function_shares, 2),
        (audit.commitment_reversals, 2),
        (audit.payment_outliers, 2),
        (audit.stage_order_breaches, 2),
        (audit.payment_lag, 3),
        (quality.typing_loss_profile, 2),
        (estimates.approx_hot_keys, 2),
    ],
)
def test_reports_scan_once_and_aggregate_before_shuffle(
    spark, typical, plan_of, query, n_shuffles
):
    plan = plan_of(query(spark, typical))
    assert plan.count("FileScan") == 1
    assert count_shuffles(plan) == n_shuffles
    assert "Aggregate" in plan.rpartition("Exchange ")[2].splitlines()[1]
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)
