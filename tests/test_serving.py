"""Tests for request serving, with DuckDB as the reference engine. All requests are synthetic."""

import re
import time
import unicodedata
from collections import defaultdict
from decimal import Decimal
from functools import cache

import duckdb
import pytest

from spendlake.model import DIMENSIONS
from spendlake.operators.silver import to_silver
from spendlake.queries.sql_checks import load_query_sql
from spendlake.service import serving
from spendlake.service.desk import QuestionDesk, first_row_text
from spendlake.sources.export import REQUESTS
from tests.compare import connect, fetch, values
from tests.exports import NOON, make_df, make_raw_row, request

FOUND_PREFIX = "✅ Resultado encontrado: "

# Takes hours to run: hashes two million rows, which tasks read one at a time.
LONG_RUNNING_QUERY = """
    SELECT MAX(sha2(repeat(string(x), 1000000), 512))
    FROM (SELECT a.mes + b.mes AS x FROM ft_gastos a, ft_gastos b DISTRIBUTE BY x)"""


@cache
def brute_force(data_dir):
    """Run each request in DuckDB and return (id, question, SQL, text rows or error status)."""
    conn = connect(data_dir)
    tables = {name: name for name in ("dim_tempo", *(dim.table for dim in DIMENSIONS))}
    conn.execute("CREATE SCHEMA gold_db")
    for table, query in (tables | {"ft_gastos": "silver_to_gold"}).items():
        conn.execute(f"CREATE TABLE gold_db.{table} AS {load_query_sql(query)}")
    conn.execute("USE gold_db")

    @cache
    def run_statement(statement):
        if statement is None:
            return "missing"
        try:
            statement_types = [
                parsed.type for parsed in conn.extract_statements(statement)
            ]
            if statement_types != [duckdb.StatementType.SELECT] or statement.startswith(
                "SHOW"
            ):
                return "refused"
            rows = conn.execute(statement).fetchall()
        except duckdb.ConversionException:
            return "failed"
        except duckdb.Error:
            return "refused"
        return [
            " | ".join("" if value is None else str(value) for value in row)
            for row in rows
        ]

    requests_sql = "SELECT DISTINCT request_id, input_text, statement FROM requests "
    requests_sql += "JOIN agent_requests USING (request_id)"
    return [
        (*entry, run_statement(entry[2])) for entry in fetch(data_dir, requests_sql)
    ]


def expected_reply(rows):
    if isinstance(rows, str):
        return "error", "❌ Erro:"
    if not rows:
        return "empty", "ℹ️ A consulta não retornou dados"
    if re.fullmatch(r"-?\d+(\.\d+)?", rows[0]):
        return "found", f"{FOUND_PREFIX}R$ {Decimal(rows[0]):,.2f}".translate(
            str.maketrans(",.", ".,")
        )
    return "found", FOUND_PREFIX + rows[0]


def assert_exported(result_df, data_dir):
    exported = defaultdict(list)
    for statement, position, text in sorted(result_df.collect()):
        exported[statement].append(text)
        assert position == len(exported[statement])
    expected = {statement: rows for _, _, statement, rows in brute_force(data_dir)}
    assert exported == {
        key: rows for key, rows in expected.items() if rows and type(rows) is list
    }


@pytest.mark.parametrize(
    ("statement", "text"),
    [
        ("SELECT 2025", FOUND_PREFIX + "R$ 2.025,00"),
        ("SELECT -0.5", FOUND_PREFIX + "R$ -0,50"),
        ("SELECT '1,500'", FOUND_PREFIX + "R$ 1.500,00"),
        ("SELECT CAST(2.675 AS DOUBLE)", FOUND_PREFIX + "R$ 2,67"),
        ("SELECT 1.5E7", FOUND_PREFIX + "R$ 15.000.000,00"),
        ("SELECT 90071992547409930.01", FOUND_PREFIX + "R$ 90.071.992.547.409.930,01"),
        (
            "SELECT 'd''á', NULL, 1.50, DATE '2025-01-31'",
            FOUND_PREFIX + "d'á |  | 1.50 | 2025-01-31",
        ),
        ("SELECT NULL", FOUND_PREFIX),
        ("SELECT 1 WHERE false", "ℹ️ A consulta não retornou dados"),
    ],
)
def test_single_request_returns_formatted_first_row(desk_on, awkward, statement, text):
    assert desk_on(awkward).answer(request(1, statement)).text == text


@pytest.mark.parametrize("call", [{}, request(1, " \n"), request(1, "SELECT 1 / 0")])
def test_failed_request_returns_error_message(desk_on, awkward, call):
    assert re.fullmatch("❌ Erro: .+", desk_on(awkward).answer(call).text)


def test_running_service_reads_latest_data_after_each_refresh(spark, lake):
    gold = lake.open_gold(spark)
    service = QuestionDesk(spark, gold.database)
    payload = request(
        1, "SELECT nome_gestao, vl_pago_r FROM ft_gastos NATURAL JOIN dim_gestao"
    )
    for name, paid in (("Antes", "1"), ("Depois", "2")):
        gold.build(
            to_silver(make_df(spark, [make_raw_row(paid=paid, nome_gestao=name)])), NOON
        )
        assert service.answer(payload).text == f"{FOUND_PREFIX}{name} | {paid}.00"


def test_slow_statement_is_cancelled_without_blocking_others(spark, desk_on, awkward):
    database = desk_on(awkward).database
    requests_df = make_df(
        spark, [request(1, LONG_RUNNING_QUERY), request(2, "SELECT 1")], REQUESTS
    )
    report_df = serving.build_execution_report(
        QuestionDesk(spark, database, time_limit=3), requests_df
    )
    assert values(report_df, "status") == ["completed", "timed_out"]
    deadline = time.monotonic() + 30
    while spark.sparkContext.statusTracker().getActiveJobsIds():
        assert time.monotonic() < deadline
        time.sleep(0.1)


def test_validation_counts_toward_timeout_and_is_not_retried(spark, desk_on, awkward):
    service = QuestionDesk(spark, desk_on(awkward).database, time_limit=0.5)
    validated = []
    service.guard.check = lambda statement: (validated.append(statement), time.sleep(3))
    requests_df = make_df(
        spark, [request(1, "SELECT 1"), request(2, "SELECT 2")], REQUESTS
    )
    assert (
        values(serving.build_execution_report(service, requests_df), "status")
        == ["timed_out"] * 2
    )
    assert sorted(validated) == ["SELECT 1", "SELECT 2"]


@pytest.mark.parametrize("questions", [["?"], ["?", "todos"]])
def test_error_past_row_limit_fails_regardless_of_other_requests(
    spark, desk_on, awkward, questions
):
    row_number_sql = "SELECT ROW_NUMBER() OVER (ORDER BY vl_pago_r) AS x FROM ft_gastos"
    statement = f"SELECT 1 / (x - 500) FROM ({row_number_sql}) t"
    requests = [
        request(i, statement, input_text=text) for i, text in enumerate(questions)
    ]
    assert serving.count_delivered_rows(
        desk_on(awkward), make_df(spark, requests, REQUESTS)
    ).isEmpty()


def test_statements_execute_once_per_distinct_plan(desk_on, awkward):
    equivalent = [
        "SELECT COUNT(*) FROM ft_gastos WHERE mes = 1",
        "select count(*) AS n\nfrom ft_gastos f /* January */ where f.mes = 1;",
    ]
    failing = ["SELECT 1 / 0", "select 1/0 AS x"]
    distinct = [
        "SELECT COUNT(*) FROM ft_gastos WHERE mes = 2",
        "SELECT 1.0",
        "SELECT 1.00",
    ]
    executed_queries = []

    def record_and_run(query):
        executed_queries.append(query)
        return first_row_text(query)

    outcomes = serving.execute_statements(
        desk_on(awkward), [*equivalent, *failing, *distinct, "DROP"], record_and_run
    )
    assert len(executed_queries) == 2 + len(distinct)
    for statement, outcome in outcomes.items():
        expected = desk_on(awkward).attempt(statement, first_row_text)
        assert (outcome.status, outcome.value) == (expected.status, expected.value)
