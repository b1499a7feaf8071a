"""Budget execution reports by time period and classification.

All reports use only rows with a valid period and treat null amounts as zero.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlake.functions.money import ratio, row_count, total, sum_or_zero
from spendlake.functions.periods import month_index, period_from_index
from spendlake.model import (
    COMMITTED,
    DEBT_CANCELLED,
    DEBT_LISTED,
    DEBT_SETTLED,
    LIQUIDATED,
    PAID,
    PERIOD,
)
from spendlake.operators.filters import filter_valid_periods
from spendlake.operators.joins import join_lookup
from spendlake.operators.running_totals import running_totals
from spendlake.operators.silver import ACTION
from spendlake.sources.scratch import checkpoint

# Economic category codes.
CURRENT_SPENDING = 3
CAPITAL_SPENDING = 4

HIERARCHY = ("cd_orgao_superior", "cd_orgao_subordinado", "cd_unidade_gestora")

# ABC analysis thresholds. A unit is assigned the first band whose threshold exceeds the
# cumulative share of all higher-ranked units.
CONCENTRATION_BANDS = {"A": Fraction(80, 100), "B": Fraction(95, 100), "C": Fraction(1)}

_STAGE_MEASURES = {"committed": COMMITTED, "liquidated": LIQUIDATED, "paid": PAID}


def _sum_by_group(
    rows: DataFrame, *keys: Column | str, **measures: Column | str
) -> DataFrame:
    sum_exprs = (sum_or_zero(measure).alias(name) for name, measure in measures.items())
    return rows.groupBy(*keys).agg(*sum_exprs)


def compute_execution_rates(fact: DataFrame) -> DataFrame:
    """Compute the liquidated/committed and paid/liquidated ratios per ministry and year."""
    return _sum_by_group(
        filter_valid_periods(fact), "ano", "id_orgao", **_STAGE_MEASURES
    ).withColumns(
        {
            "liquidation_rate": ratio("liquidated", "committed"),
            "payment_rate": ratio("paid", "liquidated"),
        }
    )


def compute_carryover_balance(fact: DataFrame) -> DataFrame:
    """Compute each budget unit's yearly carryover debt and prior-year unpaid commitments."""
    unit_col = "id_unidade_orcamentaria"
    debts = {
        "listed": DEBT_LISTED,
        "cancelled": DEBT_CANCELLED,
        "settled": DEBT_SETTLED,
    }
    yearly = _sum_by_group(
        filter_valid_periods(fact, unit_col),
        "ano",
        unit_col,
        **debts,
        **_STAGE_MEASURES,
    )
    prior_year_window = Window.partitionBy(unit_col).orderBy("ano").rangeBetween(-1, -1)
    return yearly.select(
        "ano",
        unit_col,
        *debts,
        F.expr("listed - cancelled - settled AS balance"),
        F.expr("sum(committed - paid)").over(prior_year_window).alias("prior_unpaid"),
    )


def compute_year_to_date_totals(fact: DataFrame) -> DataFrame:
    """Compute each managing unit's year-to-date totals for every month in which it has rows."""
    unit_col = "id_unidade_gestora"
    ytd_window = Window.partitionBy(unit_col, "ano").orderBy("mes")
    ytd_exprs = (
        F.sum(stage).over(ytd_window).alias(f"ytd_{stage}") for stage in _STAGE_MEASURES
    )
    monthly = _sum_by_group(
        filter_valid_periods(fact), unit_col, *PERIOD, **_STAGE_MEASURES
    )
    return monthly.select(unit_col, *PERIOD, "paid", *ytd_exprs)


def compute_monthly_trend(fact: DataFrame) -> DataFrame:
    """Compute monthly payments, year-over-year growth and trailing 12-month totals per ministry.

    Gaps between a ministry's first and last month are filled with zero.
    """
    monthly = _sum_by_group(
        filter_valid_periods(fact, "id_orgao"), "id_orgao", *PERIOD, paid=PAID
    )
    month_window = Window.partitionBy("id_orgao").orderBy("month")
    month = F.col("month")
    gap_filled = (
        monthly.withColumn("month", month_index())
        .withColumn("until", F.coalesce(F.lead(month).over(month_window) - 1, month))
        .select(
            "id_orgao",
            "paid",
            F.posexplode(F.sequence(month, "until")).alias("gap", "month"),
        )
        .withColumn("paid", F.expr("if(gap = 0, paid, 0)"))
    )
    return (
        gap_filled.withColumns(period_from_index(month))
        .withColumn("paid_year_before", F.lag("paid", 12).over(month_window))
        .select(
            "id_orgao",
            *PERIOD,
            "paid",
            "paid_year_before",
            ratio(F.expr("paid - paid_year_before"), F.abs("paid_year_before")).alias(
                "growth"
            ),
            F.sum("paid").over(month_window.rowsBetween(-11, 0)).alias("trailing_paid"),
        )
    )


def top_units(fact: DataFrame, places: int) -> DataFrame:
    """Return the top `places` units by amount paid per ministry and year, with prior-year rank.

    Avoids ranking all of a ministry's units: each task emits only its local top N, and the
    prior-year rank is computed as one plus the number of units that ranked higher that year.
    """
    unit_col = "id_unidade_gestora"
    keys = ["ano", "id_orgao", unit_col]
    totals = checkpoint(
        _sum_by_group(filter_valid_periods(fact, *keys), *keys, paid=PAID)
    )
    rank_window = Window.partitionBy("ano", "id_orgao").orderBy(
        F.desc("paid"), unit_col
    )
    top_n = totals.withColumn("position", F.row_number().over(rank_window))
    top_n = top_n.filter(F.col("position") <= places)

    sort_key_sql = f"struct(-paid, {unit_col}) AS standing"
    prior_year = totals.selectExpr("ano + 1 AS ano", *keys[1:], sort_key_sql)
    prior_year_peers = prior_year.selectExpr("ano", "id_orgao", "standing AS rival")
    prior_ranks = (
        prior_year_peers.join(top_n.join(prior_year, keys), ["ano", "id_orgao"])
        .groupBy(*keys)
        .agg(F.expr("int(count_if(rival < standing) + 1) AS previous_position"))
    )
    output_cols = ("ano", "id_orgao", "position", unit_col, "paid", "previous_position")
    return top_n.join(prior_ranks, keys, "left").select(*output_cols)


def compute_hierarchy_subtotals(silver: DataFrame) -> DataFrame:
    """Roll up yearly payments from unit to government, with each subtotal's share of its parent."""
    unit_totals = (
        filter_valid_periods(silver)
        .groupBy("ano", *HIERARCHY)
        .agg(row_count(), sum_or_zero(PAID).alias("paid"))
    )
    grouping_sets = [["ano", *HIERARCHY[:depth]] for depth in range(len(HIERARCHY) + 1)]
    depth = len(HIERARCHY) - F.bit_count(F.grouping_id())
    subtotals = checkpoint(
        unit_totals.groupingSets(grouping_sets, "ano", *HIERARCHY).agg(
            depth.alias("depth"),
            F.sum("n_rows").alias("n_rows"),
            total("paid").alias("paid"),
        )
    )

    def build_parent_key(parent_depth: Column) -> Column:
        codes = (
            F.when(parent_depth > level, F.col(code_col)).alias(code_col)
            for level, code_col in enumerate(HIERARCHY)
        )
        return F.struct("ano", parent_depth.alias("depth"), *codes).alias("parent")

    parents = subtotals.filter(F.col("depth") < len(HIERARCHY)).select(
        build_parent_key(F.col("depth")), F.col("paid").alias("parent_paid")
    )
    children = subtotals.select("*", build_parent_key(F.col("depth") - 1))
    share = ratio("paid", "parent_paid").alias("share_of_parent")
    return join_lookup(children, parents, ["parent"]).select(
        "ano", "depth", *HIERARCHY, "n_rows", "paid", share
    )


def compute_function_shares(silver: DataFrame) -> DataFrame:
    """Compute yearly payments and their shares by government function and subfunction."""

    def compute_share(*partition_cols: str) -> Column:
        return ratio("paid", F.sum("paid").over(Window.partitionBy(*partition_cols)))

    return (
        _sum_by_group(
            filter_valid_periods(silver), "ano", "cd_funcao", "cd_subfuncao", paid=PAID
        )
        .withColumn("share_of_year", compute_share("ano"))
        .withColumn("share_of_funcao", compute_share("ano", "cd_funcao"))
        .select(
            "ano",
            "cd_funcao",
            "cd_subfuncao",
            "paid",
            "share_of_funcao",
            "share_of_year",
        )
    )


def compute_action_costs(lines: DataFrame) -> DataFrame:
    """Compute each action's yearly cash outflow, unit count and cost rank within its programme."""
    keys = ("ano", "cd_programa_orcamentario", ACTION)
    measures = {"committed": COMMITTED, "paid": PAID, "settled": DEBT_SETTLED}
    per_unit = _sum_by_group(
        filter_valid_periods(lines), *keys, "cd_unidade_gestora", **measures
    )
    rank_window = Window.partitionBy(*keys[:2]).orderBy(F.desc("cash_out"))
    return (
        per_unit.groupBy(*keys)
        .agg(
            total("committed").alias("committed"),
            total(F.expr("paid + settled")).alias("cash_out"),
            F.count("cd_unidade_gestora").alias("n_units"),
        )
        .withColumn("cost_rank", F.rank().over(rank_window))
    )


def compare_current_and_capital(silver: DataFrame) -> DataFrame:
    """Compare current and capital spending per ministry and year."""
    category = F.col("cd_categoria_economica")
    paid = F.col(PAID)
    is_current = category.eqNullSafe(CURRENT_SPENDING)
    is_capital = category.eqNullSafe(CAPITAL_SPENDING)
    totals = _sum_by_group(
        filter_valid_periods(silver),
        "ano",
        "cd_orgao_superior",
        current_paid=F.when(is_current, paid),
        capital_paid=F.when(is_capital, paid),
        other_paid=F.when(~(is_current | is_capital), paid),
    )
    total_paid = F.expr("current_paid + capital_paid + other_paid")
    return totals.withColumn("capital_share", ratio("capital_paid", total_paid))


def compute_unit_concentration(fact: DataFrame) -> DataFrame:
    """Rank units with positive yearly payments, largest first, with cumulative share and band."""
    unit_col = "id_unidade_gestora"
    totals = _sum_by_group(
        filter_valid_periods(fact, unit_col), "ano", unit_col, paid=PAID
    ).filter("paid > 0")
    ranked = running_totals(
        totals.withColumn("units", F.lit(1)),
        ["ano"],
        [F.desc("paid"), unit_col],
        ["paid", "units"],
    )
    preceding_paid = F.expr("running_paid - paid")
    total_paid = F.col("total_paid")
    band_exprs = (
        F.when(
            preceding_paid * threshold.denominator < total_paid * threshold.numerator,
            band,
        )
        for band, threshold in CONCENTRATION_BANDS.items()
    )
    return ranked.select(
        "ano",
        unit_col,
        "paid",
        F.col("running_units").alias("position"),
        ratio("running_paid", total_paid).alias("cumulative_share"),
        F.coalesce(*band_exprs).alias("band"),
    )
