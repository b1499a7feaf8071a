"""Tests comparing sketch- and sample-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from spendlake.model import FACT_COLUMNS, MEASURES, PAID
from spendlake.queries import estimates as queries
from spendlake.queries.inputs import load_fact
from spendlake.reports import estimates
from tests.compare import to_multiset, fetch


@pytest.fixture(scope="module", params=["large", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def create_fact_df(df, **column_exprs):
    """Build fact rows for a single month and ministry, overriding columns with the given SQL expressions."""
    defaults = dict.fromkeys(FACT_COLUMNS, "1") | {"ano": "2025"}
    return df.selectExpr(
        *(
            f"cast({sql} AS {'decimal(18,2)' if name in MEASURES else 'int'}) AS {name}"
            for name, sql in (defaults | column_exprs).items()
        )
    )


def test_approx_distinct_lines_is_within_five_percent(spark, data_dir):
    exact_sql = """
        SELECT cd_orgao_superior, ano, count(DISTINCT (cd_unidade_gestora, action))
        FROM budget_lines WHERE cd_orgao_superior IS NOT NULL
        GROUP BY GROUPING SETS ((cd_orgao_superior, ano), cd_orgao_superior, ano)"""
    exact_counts = {row[:2]: row[2] for row in fetch(data_dir, exact_sql)}
    result = queries.approx_distinct_lines(spark, data_dir).collect()
    assert Counter(row[:2] for row in result) == Counter(exact_counts.keys())
    for row in result:
        assert row.n_lines == pytest.approx(exact_counts[row[:2]], rel=0.05, abs=2)


def assert_close_in_rank(row, sorted_amounts):
    assert row.n_rows == len(sorted_amounts)
    tolerance = 0.005 * len(sorted_amounts) + 1
    for name, quantile in estimates.QUANTILES.items():
        first = bisect_left(sorted_amounts, row[name]) + 1
        last = bisect_right(sorted_amounts, row[name])
        assert first <= last
        assert first - tolerance <= quantile * len(sorted_amounts) <= last + tolerance


def test_quantiles_stay_within_tolerance_after_merging_many_sketches(spark):
    fact_df = create_fact_df(
        spark.range(1, 1_000_001, numPartitions=100), vl_pago_r="id"
    )
    assert_close_in_rank(
        estimates.estimate_payment_quantiles(fact_df).first(), range(1, 1_000_001)
    )


def test_finds_hot_key_when_cardinality_exceeds_sketch_capacity(spark):
    unit_id_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 WHEN id % 3 > 0 THEN id END"
    fact_df = create_fact_df(
        spark.range(500_000, numPartitions=9), id_unidade_gestora=unit_id_expr
    )
    [hot_key] = (
        estimates.find_hot_keys(fact_df)
        .filter("dimension = 'unidade_gestora'")
        .collect()
    )
    assert (hot_key.id, hot_key.n_rows) == (-1, pytest.approx(5_000, abs=500))


def test_weighted_sample_is_subset_of_input_and_deterministic_per_seed(spark, typical):
    fact_df = load_fact(spark, typical)
    sample, same_seed, other_seed = (
        to_multiset(estimates.draw_weighted_sample(fact_df, 100, seed))
        for seed in (1, 1, 2)
    )
    assert sample == same_seed != other_seed
    assert (
        to_multiset(estimates.draw_weighted_sample(fact_df.repartition(6), 100, seed=1))
        == sample
    )
    assert {row[:-1] for row in sample} <= set(to_multiset(fact_df))


def test_weighted_sample_estimates_total_of_small_duplicate_payments(spark):
    fact_df = create_fact_df(
        spark.range(300_000), id_unidade_gestora="if(id % 3 = 0, -1, id)"
    )
    duplicates_df = estimates.draw_weighted_sample(fact_df, 100).filter(
        "id_unidade_gestora = -1"
    )
    [(estimate,)] = duplicates_df.agg(F.sum(F.col(PAID) * F.col("weight"))).collect()
    assert estimate == pytest.approx(100_000, rel=0.05)
