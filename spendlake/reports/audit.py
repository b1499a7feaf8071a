"""Audit checks on spending data.

A budget line is keyed by managing unit and action. Functions that take `lines` expect silver
rows with the action as a string column (`with_action`) and only use rows with a non-null budget
line key and a valid period.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlake.functions.money import to_cents, ratio, total, sum_or_zero
from spendlake.functions.periods import month_index, month_start
from spendlake.model import COMMITTED, LIQUIDATED, PAID, PERIOD
from spendlake.operators.filters import filter_valid_periods, filter_without_pushdown
from spendlake.operators.running_totals import systematic_draws
from spendlake.operators.silver import ACTION

BUDGET_LINE_KEY = ("cd_unidade_gestora", ACTION)


def _positive_or_null(measure: str) -> Column:
    return F.when(F.col(measure) > 0, F.col(measure))


def find_stage_order_violations(lines: DataFrame) -> DataFrame:
    """Find budget lines where a stage's year-to-date total ever exceeded the previous stage's."""

    def compute_excess(later_stage: str, earlier_stage: str) -> Column:
        return sum_or_zero(later_stage) - sum_or_zero(earlier_stage)

    rules = {
        "paid_over_liquidated": compute_excess(PAID, LIQUIDATED),
        "liquidated_over_committed": compute_excess(LIQUIDATED, COMMITTED),
    }
    ytd_window = Window.partitionBy(*BUDGET_LINE_KEY, "ano").orderBy("mes")
    stack_args = (column for rule in rules for column in (F.lit(rule), F.col(rule)))
    return (
        filter_valid_periods(lines, *BUDGET_LINE_KEY)
        .groupBy(*BUDGET_LINE_KEY, *PERIOD)
        .agg(*(excess.alias(rule) for rule, excess in rules.items()))
        .withColumns({rule: F.sum(rule).over(ytd_window) for rule in rules})
        .select(
            *BUDGET_LINE_KEY,
            *PERIOD,
            F.stack(F.lit(len(rules)), *stack_args).alias("rule", "excess"),
        )
        .filter("excess > 0")
        .groupBy(*BUDGET_LINE_KEY, "ano", "rule")
        .agg(
            F.min("mes").alias("first_mes"),
            F.count("*").cast("int").alias("n_months"),
            F.max("excess").alias("max_excess"),
        )
    )


def match_commitment_reversals(lines: DataFrame) -> DataFrame:
    """Match each negative commitment to the latest month to date that committed the same amount."""
    committed = F.col(COMMITTED)
    as_of_window = Window.partitionBy(*BUDGET_LINE_KEY, "amount").orderBy(*PERIOD)
    origin_month = F.col("origin")
    return (
        filter_without_pushdown(
            filter_valid_periods(lines, *BUDGET_LINE_KEY), committed != 0
        )
        .groupBy(*BUDGET_LINE_KEY, *PERIOD, F.abs(committed).alias("amount"))
        .agg(
            F.count_if(committed < 0).alias("n_rows"),
            F.bool_or(committed > 0).alias("commits"),
        )
        .withColumn(
            "origin", F.max(F.when(F.col("commits"), month_index())).over(as_of_window)
        )
        .filter("n_rows > 0")
        .withColumns(
            {
                "committed_in": month_start(origin_month),
                "months_between": (month_index() - origin_month).cast("int"),
            }
        )
        .drop("commits", "origin")
    )


def compute_payment_lag(lines: DataFrame) -> DataFrame:
    """Sum payments by lag in months, matching them to each budget line's commitments in FIFO order.

    The monthly running totals of both stages are sorted into one sequence of breakpoints (`mark`).
    The amount between two adjacent breakpoints has a single commitment month and a single payment
    month, given by each stage's next breakpoint. A budget line has at most 24 breakpoints a year.
    """
    stage_measures = {"committed": COMMITTED, "paid": PAID}
    year_window = Window.partitionBy(*BUDGET_LINE_KEY, "ano")
    descending_window = year_window.orderBy(F.desc("mark"))

    def get_next_breakpoint_month(stage: str) -> Column:
        return F.min(F.when(F.col("stage") == stage, F.col("mes"))).over(
            descending_window
        )

    def build_breakpoint(stage: str) -> Column:
        running_total = F.when(
            F.col(stage).isNotNull(), F.sum(stage).over(year_window.orderBy("mes"))
        )
        return F.struct(F.lit(stage).alias("stage"), running_total.alias("mark"))

    return (
        filter_valid_periods(lines, *BUDGET_LINE_KEY)
        .groupBy(*BUDGET_LINE_KEY, *PERIOD)
        .agg(
            *(
                total(_positive_or_null(measure)).alias(stage)
                for stage, measure in stage_measures.items()
            )
        )
        .withColumn("marks", F.array(*map(build_breakpoint, stage_measures)))
        .select(*BUDGET_LINE_KEY, *PERIOD, F.inline("marks"))
        .filter("mark IS NOT NULL")
        .withColumns(
            {
                "lag_months": get_next_breakpoint_month("paid")
                - get_next_breakpoint_month("committed"),
                "amount": F.col("mark")
                - F.zeroifnull(F.lead("mark").over(descending_window)),
            }
        )
        .filter("lag_months IS NOT NULL AND amount > 0")
        .groupBy("cd_unidade_gestora", "ano", "lag_months")
        .agg(total("amount").alias("amount"))
    )


def _with_double_median(rows: DataFrame, value: str, name: str) -> DataFrame:
    """Add twice each budget line's median (the sum of its two middle values) to avoid half cents."""
    line_window = Window.partitionBy(*BUDGET_LINE_KEY)
    ranked_df = rows.withColumn(
        "place", F.row_number().over(line_window.orderBy(value))
    )
    median_weight = F.expr(
        "int(place = (n_months + 1) div 2) + int(place = n_months div 2 + 1)"
    )
    weighted_value = F.when(median_weight > 0, F.col(value) * median_weight)
    return ranked_df.withColumn(name, F.sum(weighted_value).over(line_window))


def find_payment_outliers(
    lines: DataFrame, mad_threshold: Fraction, min_months: int = 12
) -> DataFrame:
    """Find outliers in each budget line's monthly payments, using exact arithmetic.

    An outlier is more than `mad_threshold` median absolute deviations (MAD) from the median.
    """
    monthly_df = (
        filter_valid_periods(lines, *BUDGET_LINE_KEY)
        .groupBy(*BUDGET_LINE_KEY, *PERIOD)
        .agg(total(PAID).alias("paid"))
        .filter("paid IS NOT NULL")
        .withColumn("n_months", F.count("*").over(Window.partitionBy(*BUDGET_LINE_KEY)))
        .filter(F.col("n_months") >= min_months)
    )
    deviations_df = _with_double_median(monthly_df, "paid", "double_median").withColumn(
        "double_distance", F.expr("abs(2 * paid - double_median)")
    )
    scaled_deviation = 2 * F.col("double_distance")
    scaled_mad = F.col("fourfold_mad")
    return (
        _with_double_median(deviations_df, "double_distance", "fourfold_mad")
        .filter(
            (scaled_mad > 0)
            & (
                scaled_deviation * mad_threshold.denominator
                > scaled_mad * mad_threshold.numerator
            )
        )
        .selectExpr(
            *BUDGET_LINE_KEY,
            *PERIOD,
            "paid",
            "double(double_median) / 2 AS median_paid",
            "double(fourfold_mad) / 4 AS mad",
        )
    )


def find_year_end_spikes(fact: DataFrame, threshold: Fraction) -> DataFrame:
    """Find units whose December share of yearly liquidations exceeds `threshold`.

    The `streak` column counts consecutive years above the threshold.
    """
    unit_key = "id_unidade_gestora"
    year_total = F.col("year_liquidated")
    december_total = F.col("december_liquidated")
    unit_window = Window.partitionBy(unit_key).orderBy("ano")
    december_amount = F.when(F.col("mes") == 12, F.col(LIQUIDATED))
    is_consecutive_year = F.lag("ano").over(unit_window).eqNullSafe(F.col("ano") - 1)
    return (
        filter_valid_periods(fact, unit_key)
        .groupBy(unit_key, "ano")
        .agg(
            sum_or_zero(LIQUIDATED).alias("year_liquidated"),
            sum_or_zero(december_amount).alias("december_liquidated"),
        )
        .filter(
            (year_total > 0)
            & (
                december_total * threshold.denominator
                > year_total * threshold.numerator
            )
        )
        .withColumn("december_share", ratio(december_total, year_total))
        .withColumn("first_year", F.when(~is_consecutive_year, F.col("ano")))
        .withColumn("streak", F.col("ano") - F.max("first_year").over(unit_window) + 1)
        .drop("first_year")
    )


def compute_benford_distribution(fact: DataFrame) -> DataFrame:
    """Compare the leading-digit distribution of each ministry's payments with Benford's law."""
    leading_digit = F.left(to_cents(PAID).cast("string"), F.lit(1))
    counts_df = fact.groupBy("id_orgao", leading_digit.alias("first")).count()
    digit_counts = (
        F.sum(F.expr(f"if(first = '{digit}', count, 0)")) for digit in range(1, 10)
    )
    mean_deviation = F.expr("avg(abs(observed - expected))").over(
        Window.partitionBy("id_orgao")
    )
    return (
        counts_df.groupBy("id_orgao")
        .agg(F.array(*digit_counts).alias("tallies"))
        .withColumn(
            "n_amounts", F.expr("aggregate(tallies, 0L, (sum, tally) -> sum + tally)")
        )
        .filter("id_orgao IS NOT NULL AND n_amounts > 0")
        .select(
            "id_orgao", "n_amounts", F.posexplode("tallies").alias("index", "n_rows")
        )
        .selectExpr(
            "id_orgao",
            "index + 1 AS digit",
            "n_rows",
            "n_rows / n_amounts AS observed",
            "log10(1 + 1 / (index + 1)) AS expected",
        )
        .withColumn("mean_deviation", mean_deviation)
    )


def draw_monetary_unit_sample(lines: DataFrame, size: int) -> DataFrame:
    """Draw a deterministic sample of monthly budget line payments, with each cent equally likely."""
    item_key = (*BUDGET_LINE_KEY, *PERIOD)
    monthly_df = (
        filter_valid_periods(lines, *BUDGET_LINE_KEY)
        .groupBy(*item_key)
        .agg(total(_positive_or_null(PAID)).alias("paid"))
    )
    sample_df = systematic_draws(
        monthly_df.filter("paid > 0"), [], item_key, "paid", size
    )
    return sample_df.select(*item_key, "paid", "n_hits")


def find_reporting_gaps(fact: DataFrame) -> DataFrame:
    """Find ranges of missing months between two reported months for each managing unit."""
    unit_key = "id_unidade_gestora"
    month = F.col("month")
    next_reported_month = F.col("resumed")
    return (
        filter_valid_periods(fact, unit_key)
        .select(unit_key, month_index().alias("month"))
        .distinct()
        .withColumn(
            "resumed", F.lead(month).over(Window.partitionBy(unit_key).orderBy(month))
        )
        .filter(next_reported_month > month + 1)
        .select(
            unit_key,
            month_start(month + 1).alias("gap_start"),
            month_start(next_reported_month - 1).alias("gap_end"),
            (next_reported_month - month - 1).cast("int").alias("n_months"),
        )
    )
