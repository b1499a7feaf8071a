"""Fast approximate aggregates based on bounded-size sketches and samples."""

import random
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.functions.money import to_cents, ratio, row_count, total
from spendlake.functions.periods import is_valid_period
from spendlake.model import FACT_COLUMNS, MONEY_TYPE, PAID
from spendlake.operators.filters import filter_valid_periods, filter_without_pushdown
from spendlake.operators.joins import join_null_safe
from spendlake.operators.running_totals import systematic_draws
from spendlake.operators.silver import ACTION
from spendlake.operators.star import unpivot_dimension_ids

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# These sketch sizes give a standard error of 0.8% for distinct counts, a rank error of 0.07% for
# quantiles, and a count error of at most 0.1% of all rows for frequent ids.
_HLL_LG_CONFIG_K = 14
_QUANTILE_SKETCH_SIZE = 4_096
_MAX_TRACKED_IDS = 3_000
_COUNT_ERROR = 0.001

# Merge sketches in two stages so that no single task receives a sketch from every other task.
_NUM_MERGE_BUCKETS = 64

_HASH_RANGE = 1 << 53

# Unlike double sums, decimal sums are deterministic regardless of task completion order.
_EXACT_SUM_TYPE = "decimal(38,12)"


def _with_merge_bucket(rows: DataFrame) -> DataFrame:
    return rows.withColumn("lane", F.spark_partition_id() % _NUM_MERGE_BUCKETS)


def build_line_sketches(lines: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of budget lines per ministry and year."""
    keys = ("cd_orgao_superior", "ano")
    line_key = F.concat(F.col("cd_unidade_gestora").cast("string"), F.lit(":"), ACTION)
    return (
        _with_merge_bucket(
            filter_valid_periods(lines, *keys, "cd_unidade_gestora", ACTION)
        )
        .groupBy(*keys, "lane")
        .agg(F.hll_sketch_agg(line_key, _HLL_LG_CONFIG_K).alias("sketch"))
        .groupBy(*keys)
        .agg(F.hll_union_agg("sketch").alias("sketch"))
    )


def estimate_distinct_lines(sketches: DataFrame) -> DataFrame:
    """Estimate distinct lines from sketches per ministry and year, per ministry, and per year."""
    ministry, year = "cd_orgao_superior", "ano"
    grouped = sketches.groupingSets(
        [[ministry, year], [ministry], [year]], ministry, year
    )
    return grouped.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_lines")
    )


def estimate_payment_quantiles(fact: DataFrame) -> DataFrame:
    """Estimate quantiles of positive payments per ministry and year.

    The KLL sketch stores integer cents, so each estimate is an actual payment amount.
    """
    keys = ("ano", "id_orgao")
    payments = filter_without_pushdown(fact, is_valid_period() & (F.col(PAID) > 0))
    merged_sketch = F.expr(
        f"kll_merge_agg_bigint(sketch, {_QUANTILE_SKETCH_SIZE}) AS sketch"
    )
    quantile_exprs = (
        (
            F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank)).cast(
                "decimal(20,0)"
            )
            / 100
        )
        .cast(MONEY_TYPE)
        .alias(name)
        for name, rank in QUANTILES.items()
    )
    return (
        _with_merge_bucket(payments.select(*keys, to_cents(PAID).alias("cents")))
        .groupBy(*keys, "lane")
        .agg(
            row_count(),
            F.kll_sketch_agg_bigint("cents", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .groupBy(*keys)
        .agg(F.sum("n_rows").alias("n_rows"), merged_sketch)
        .select(*keys, "n_rows", *quantile_exprs)
    )


def find_hot_keys(fact: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find ids that account for at least `min_share` of the rows.

    Ids just below the threshold may also be returned. Only sketches are shuffled, regardless of
    key cardinality.
    """
    if min_share < 2 * _COUNT_ERROR:
        raise ValueError(
            f"The sketch cannot tell shares below {2 * _COUNT_ERROR} apart"
        )
    sketch = F.expr(f"approx_top_k_accumulate(id, {_MAX_TRACKED_IDS}) AS sketch")
    merge_exprs = (
        F.expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_IDS}) AS sketch"),
        F.sum("all_rows").alias("all_rows"),
    )
    frequent_items = F.expr(
        f"inline(approx_top_k_estimate(sketch, {_MAX_TRACKED_IDS}))"
    )
    return (
        _with_merge_bucket(unpivot_dimension_ids(fact))
        .groupBy("dimension", "lane")
        .agg(sketch, row_count("all_rows"))
        .groupBy("dimension")
        .agg(*merge_exprs)
        .select("dimension", "all_rows", frequent_items)
        .filter("item IS NOT NULL")
        .filter(F.col("count") >= F.col("all_rows") * (min_share - _COUNT_ERROR))
        .selectExpr("dimension", "item AS id", "count AS n_rows")
    )


def draw_weighted_sample(
    fact: DataFrame, rows_per_year: int, seed: int = 0
) -> DataFrame:
    """Sample up to `rows_per_year` fact rows per year, weighted by absolute payment amount.

    Rows are hashed into buckets within each ministry and payment sign, and weighted reservoir
    sampling selects one row per bucket. The buckets are then sampled systematically in ministry
    order, which bounds the error of any ministry's weighted total to two of that year's sampling
    intervals. Duplicate rows are treated as one row with their combined size. Per-row randomness
    comes from content hashes, so the sample is independent of input partitioning and order.
    """
    size = F.col("size")
    bucket = F.pmod(F.xxhash64(F.lit(seed), *FACT_COLUMNS), F.lit(2 * rows_per_year))
    row_hash = F.pmod(F.xxhash64(F.lit(seed), size, *FACT_COLUMNS), F.lit(_HASH_RANGE))
    sort_key = -F.log((row_hash + 1) / _HASH_RANGE) / size.cast("double")
    buckets = (
        filter_without_pushdown(fact, is_valid_period() & (F.col(PAID) != 0))
        .groupBy(*FACT_COLUMNS)
        .agg(total(F.abs(PAID)).alias("size"))
        .groupBy("ano", "id_orgao", F.signum(PAID).alias("sign"), bucket.alias("cell"))
        .agg(
            total(size).alias("size"),
            F.min(F.struct(sort_key, *FACT_COLUMNS)).alias("winner"),
        )
    )
    start_offset = Fraction(random.Random(seed).randint(1, 1_000), 1_000)
    sort_cols = ["id_orgao", "sign", "cell"]
    sample = systematic_draws(
        buckets, ["ano"], sort_cols, "size", rows_per_year, start_offset
    )
    weight = (
        ratio("total_size", F.abs(f"winner.{PAID}")) * F.col("n_hits") / rows_per_year
    )
    return sample.select(
        *(f"winner.{column}" for column in FACT_COLUMNS), weight.alias("weight")
    )


def estimate_paid_totals(sample: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the sample count and estimated total paid for each row of `groups`; 0 if unsampled."""
    weighted_paid = (F.col(PAID) * F.col("weight")).cast(_EXACT_SUM_TYPE)
    estimates = sample.groupBy(*groups.columns).agg(
        row_count("n_sampled"),
        F.sum(weighted_paid).cast("double").alias("paid_estimate"),
    )
    all_groups = join_null_safe(groups, estimates, groups.columns, "left")
    return all_groups.fillna(0, ["n_sampled", "paid_estimate"])
