"""Tests for translating standard SQL to Spark SQL, using DuckDB as the reference."""

from itertools import product

import duckdb
import pytest

from spendlake.service.dialect import to_spark_sql

NUMBERS_TABLE = "(VALUES (1), (2), (3), (NULL)) AS numbers (n)"
SUBQUERY_PREDICATES = ["n > 5", "n = 2", "n < 3", "n IS NULL", "n IS DISTINCT FROM 1"]
STATEMENTS = [
    f"SELECT n FROM {NUMBERS_TABLE} ORDER BY n NULLS LAST FETCH FIRST ROW ONLY",
    f"SELECT n FROM {NUMBERS_TABLE} ORDER BY n NULLS LAST offset 1 rows /* x */ fetch next 2 rows only;",
    f"SELECT n FROM {NUMBERS_TABLE} ORDER BY n NULLS LAST OFFSET 3 ROWS",
    "SELECT CAST(1.5 AS DOUBLE PRECISION), CAST(7 AS VARCHAR)",
    'SELECT t.órgão + "d\'Água" FROM (SELECT 1 AS órgão, 2 AS "d\'Água") t ORDER BY órgão',
    r"SELECT 'a\b' LIKE 'a\b', 'a\b' LIKE 'a\%', 'a%' LIKE 'a\%' ESCAPE '\', length('\n')",
    "SELECT 'FETCH FIRST 1 ROWS ONLY -- it''s é' /* = ANY ( */ -- > ALL (",
    f"SELECT SUM(n) FROM {NUMBERS_TABLE} HAVING "
    "NOT CASE WHEN true THEN SUM(n) END * (1 + 1) < ALL (SELECT 9)",
    f"SELECT n FROM {NUMBERS_TABLE} WHERE n >= ALL (SELECT n FROM {NUMBERS_TABLE} WHERE n > ANY (VALUES (1)))",
    f"SELECT m FROM (VALUES (1), (3)) t (m) WHERE 2 > ALL (SELECT n FROM {NUMBERS_TABLE} WHERE n = m)",
    "SELECT a, b FROM (VALUES (abs(-1), 'x'), (2, upper('y'))) AS t (a, b) ORDER BY a",
]
ORDER_BY_STATEMENTS = [
    f"SELECT n FROM {NUMBERS_TABLE} ORDER BY n",
    f"SELECT n FROM {NUMBERS_TABLE} ORDER BY nullif(n % 2, 0) asc, n DESC NULLS FIRST; -- end",
    f"SELECT n FROM {NUMBERS_TABLE} order by n nulls first limit 2",
    f"SELECT n FROM {NUMBERS_TABLE} ORDER BY 1 OFFSET 1 ROW FETCH FIRST ROW ONLY",
    f'SELECT n AS "range" FROM {NUMBERS_TABLE} ORDER BY range ASC LIMIT 1',
    f"SELECT (SELECT n FROM {NUMBERS_TABLE} ORDER BY n LIMIT 1), 'ORDER BY a, b'",
    "SELECT n, SUM(n) OVER (ORDER BY n ROWS 1 PRECEDING), RANK() OVER (ORDER BY -n) AS place "
    f"FROM {NUMBERS_TABLE} ORDER BY place",
    f"SELECT PERCENTILE_CONT(0.5) WITHIN GROUP (ORDER BY n) FROM {NUMBERS_TABLE}",
]


@pytest.fixture
def run(desk_on, awkward):
    return lambda statement: desk_on(awkward).guard.check(statement).result.collect()


@pytest.mark.parametrize("statement", STATEMENTS)
def test_standard_sql_results_match_duckdb(run, statement):
    assert run(statement) == duckdb.sql(statement).fetchall()


@pytest.mark.parametrize("statement", ORDER_BY_STATEMENTS)
def test_order_by_defaults_to_nulls_last(run, statement):
    assert run(statement) == duckdb.sql(statement).fetchall()


@pytest.mark.parametrize("condition", SUBQUERY_PREDICATES)
def test_any_and_all_follow_three_valued_logic(run, condition):
    subquery = f"(SELECT n FROM {NUMBERS_TABLE} WHERE {condition})"
    combinations = product(["=", "<>", "<", ">="], ["ANY", "ALL"])
    predicates = ", ".join(
        f"n {operator} {quantifier} {subquery}" for operator, quantifier in combinations
    )
    statement = f"SELECT n, {predicates} FROM {NUMBERS_TABLE} ORDER BY 1 NULLS LAST"
    assert run(statement) == duckdb.sql(statement).fetchall()


def test_rejects_deeply_nested_quantified_subqueries():
    with pytest.raises(ValueError):
        to_spark_sql("SELECT 1 WHERE 1 > ALL (" * 30 + "SELECT 1" + ")" * 30)
