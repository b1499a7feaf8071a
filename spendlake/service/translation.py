"""Translate the intent of a Portuguese question into a SELECT statement on the gold tables.

The only user input interpolated into SQL is numbers and the alphanumeric part of a search name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.model import FACT_TABLE
from spendlake.operators.star import Star
from spendlake.service.intents import AMOUNT_SQL, FOLDED_NAME_SQL, SERIES
from spendlake.service.phrases import looked_up
from spendlake.service.questions import read_questions

# SQL templates. Rankings aggregate by dimension ID before joining to one name per ID.
_TOTAL_TEMPLATE = f"SELECT %s FROM {FACT_TABLE}%s"
_SERIES_TEMPLATE = (
    f"SELECT %1$s, %2$s FROM {FACT_TABLE}%3$s GROUP BY %1$s ORDER BY %1$s%4$s"
)
_RANKING_TEMPLATE = (
    f"SELECT n.nome, t.* FROM (SELECT id_%1$s, %2$s FROM {FACT_TABLE}%3$s GROUP BY id_%1$s) t "
    "LEFT JOIN (SELECT id_%1$s, MIN(nome_%1$s) AS nome FROM dim_%1$s GROUP BY id_%1$s) n "
    "ON n.id_%1$s = t.id_%1$s ORDER BY 3 %4$s NULLS LAST, 2 NULLS LAST%5$s"
)
_ROWS_TEMPLATE = (
    f"SELECT ano, mes, id_orgao, id_unidade_gestora, %1$s FROM {FACT_TABLE}%2$s "
    "ORDER BY 5 %3$s NULLS LAST, 1 NULLS LAST, 2 NULLS LAST, 3 NULLS LAST, 4 NULLS LAST%4$s"
)
_MEMBERS_TEMPLATE = (
    f"SELECT id_%1$s, nome_%1$s FROM dim_%1$s WHERE {FOLDED_NAME_SQL % 'nome_%1$s'} "
    "LIKE '%%%2$s%%' ORDER BY 1 NULLS LAST, 2%3$s"
)

_AGGREGATE_TEMPLATES = {
    "sum": "SUM(%s)",
    "mean": "ROUND(AVG(CAST(%s AS DECIMAL(31, 14))), 2)",
    "max": "MAX(%s)",
    "min": "MIN(%s)",
    "cumulative": "SUM(SUM(%s)) OVER (PARTITION BY ano ORDER BY mes)",
    "first_year": "MIN(ano)",
    "last_year": "MAX(ano)",
}
_TIME_GRAINS = {
    "ano": "ano",
    "semestre": "ano, CASE WHEN mes > 6 THEN 2 ELSE 1 END",
    "mes": "ano, mes",
}


def _build_where_clause() -> Column:
    """Build the WHERE clause. The year range is a separate predicate to allow partition pruning."""
    fmt = F.format_string
    first_month = F.col("first_month")
    last_month = F.col("last_month")
    first_year, last_year = (F.floor(month / 12) for month in (first_month, last_month))
    has_period = first_month.isNotNull()
    is_time_based = F.col("by").isin(*SERIES) | F.col("statistic").endswith("_year")
    first_month_of_year = first_month % 12 + 1
    last_month_of_year = last_month % 12 + 1
    multi_year_template = (
        "mes BETWEEN 1 AND 12 AND (ano > %d OR mes >= %d) AND (ano < %d OR mes <= %d)"
    )
    month_filter = F.when(
        first_year == last_year,
        fmt("mes BETWEEN %d AND %d", first_month_of_year, last_month_of_year),
    )
    month_filter = month_filter.otherwise(
        fmt(
            multi_year_template,
            first_year,
            first_month_of_year,
            last_year,
            last_month_of_year,
        )
    )
    member_filters = (
        F.when(F.array_size(ids) > 0, fmt(f"{column} IN (%s)", F.concat_ws(", ", ids)))
        for column, ids in (("id_orgao", "ministries"), ("id_unidade_gestora", "units"))
    )
    conditions = F.concat_ws(
        " AND ",
        F.when(has_period, fmt("ano BETWEEN %d AND %d", first_year, last_year)),
        F.when(is_time_based & ~has_period, "ano BETWEEN 1000 AND 9999"),
        F.when(~F.col("whole_years"), month_filter).when(
            F.col("by").isin("mes", "semestre"), "mes BETWEEN 1 AND 12"
        ),
        F.concat(F.lit("mes <> "), "except_month"),
        F.concat(
            F.lit("("),
            F.nullif(F.concat_ws(" OR ", *member_filters), F.lit("")),
            F.lit(")"),
        ),
    )
    return F.regexp_replace(conditions, "^(?=.)", " WHERE ")


def _build_statement() -> Column:
    """Build the SQL statement from the `INTENT` columns and their `filters`."""
    fmt = F.format_string
    statistic = F.col("statistic")
    group_by = F.col("by")

    def build_aggregate(measure: Column) -> Column:
        return F.printf(
            looked_up(_AGGREGATE_TEMPLATES, statistic), looked_up(AMOUNT_SQL, measure)
        )

    aggregates = F.array_join(F.transform("measures", build_aggregate), ", ")
    amount = looked_up(AMOUNT_SQL, F.get("measures", 0))
    count = F.when(group_by == "", "COUNT(*)").otherwise(
        fmt("COUNT(DISTINCT id_%s)", group_by)
    )
    direction = F.when(F.col("ascending"), "ASC").otherwise("DESC")
    limit = F.expr("coalesce(concat(' LIMIT ', row_limit), '')")
    return (
        F.when(statistic == "count", fmt(_TOTAL_TEMPLATE, count, "filters"))
        .when(
            statistic == "rows",
            fmt(_ROWS_TEMPLATE, amount, "filters", direction, limit),
        )
        .when(
            statistic == "members",
            fmt(_MEMBERS_TEMPLATE, group_by, "sought_name", limit),
        )
        .when(group_by == "", fmt(_TOTAL_TEMPLATE, aggregates, "filters"))
        .when(
            group_by.isin(*SERIES),
            fmt(
                _SERIES_TEMPLATE,
                looked_up(_TIME_GRAINS, group_by),
                aggregates,
                "filters",
                limit,
            ),
        )
        .when(
            group_by.isNotNull(),
            fmt(_RANKING_TEMPLATE, group_by, aggregates, "filters", direction, limit),
        )
    )


def translate_requests(
    log_df: DataFrame, budget_year: int, star: Star | None = None
) -> DataFrame:
    """Translate each request's `input_text` to SQL and report the `outcome`.

    The outcome is 'translated' with a `statement`, or 'asked_back' or 'declined' with a `reply`.
    Without a `star` for name lookups, a question that names a ministry or unit gets a
    clarification request ('asked_back').
    """
    return (
        read_questions(log_df, budget_year, star)
        .select("*", "intent.*")
        .withColumn("filters", _build_where_clause())
        .select(
            "request_id",
            "input_text",
            "outcome",
            _build_statement().alias("statement"),
            "reply",
        )
    )
