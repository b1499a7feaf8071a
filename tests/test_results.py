"""Tests for batched query results and their intermediate row counts. All data is synthetic."""

import pytest

from spendlake.operators import joins
from spendlake.operators.silver import to_silver
from spendlake.operators.star import Star
from spendlake.plans.gold import GoldLayer
from spendlake.service.desk import QuestionDesk
from spendlake.sources.export import REQUESTS
from tests.exports import NOON, make_df, make_raw_row, request

N_UNITS = 300
MAX_AMOUNT = "9999999999999999,99"


@pytest.fixture(scope="module")
def desk(spark, tmp_path_factory):
    def make_row(period, unit, paid, committed=None):
        ids = {
            "codigo_unidade_gestora": unit and str(unit),
            "codigo_orgao_superior": "1",
        }
        return make_raw_row(period, paid, valor_empenhado_r=committed) | ids

    units = range(1, N_UNITS + 1)
    rows = [
        *(make_row("2025/01", unit, f"{unit},00") for unit in units),
        *(make_row("2025/02", unit, f"{unit % 5 - 2},01") for unit in units),
        *(make_row("2025/02", unit, "0,00") for unit in units),
        *(
            make_row("2023/01", unit, None, "1" if unit == N_UNITS else None)
            for unit in units
        ),
        *(make_row(f"2024/{month:02}", 7, MAX_AMOUNT) for month in range(1, 13)),
        make_row("2025/02", None, "2,01"),
        make_row("2025/13", 9, "5000"),
    ]
    gold = GoldLayer(spark, str(tmp_path_factory.mktemp("gold")), "gold_for_results")
    gold.build(to_silver(make_df(spark, rows)), NOON)
    return QuestionDesk(spark, gold.database)


@pytest.fixture(scope="module")
def star(spark, desk):
    return Star.from_catalog(spark, desk.database)


def create_request_log_df(spark, questions):
    return make_df(
        spark,
        [request(i, input_text=text) for i, text in enumerate(questions)],
        REQUESTS,
    )


def count_shuffled_rows(plan):
    """Return the total number of shuffle records written by an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    records_written = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
    return child_total + (
        records_written.get().value() if records_written.isDefined() else 0
    )


def test_join_lists_matches_left_join_across_pages_stripes_and_batches(
    spark, monkeypatch
):
    for name, size in {"_PAGE_LINES": 3, "_STRIPES": 2, "_ROWS_PER_BATCH": 2}.items():
        monkeypatch.setattr(joins, name, size)
    lengths = [0, 1, 3, 4, 6, 7, 20]
    lines = [(n, i + 1, f"{n}.{i}") for n in [*lengths, 30] for i in range(n)]
    lines = spark.createDataFrame(lines, "list int, position int, text string")
    rows = [
        (n, reader) for n in [*lengths, None] for reader in (1, 1, 2, 3, 4, 5, None)
    ]
    rows = spark.createDataFrame(rows, "list int, reader int")
    actual_df = joins.join_lists(rows, lines, "list")
    expected_df = rows.join(lines, "list", "left")
    assert sorted(actual_df.collect(), key=str) == sorted(
        expected_df.collect(), key=str
    )
