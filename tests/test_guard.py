"""Which statements may run on gold. The hostile ones are made up for the test."""

import pytest

from spendlake.service.guard import QueryRefusedError


@pytest.fixture(scope="module")
def desk(spark, desk_on, awkward):
    """Yield a query service with private tables and views both inside and outside its database."""
    service = desk_on(awkward)
    database = service.database
    spark.sql(f"CREATE TABLE {database}.private (id int) USING parquet")
    spark.sql(f"CREATE VIEW {database}.private_view AS SELECT 1 AS id")
    spark.sql("CREATE TABLE default.dim_orgao (id_orgao int) USING parquet")
    spark.range(1).createOrReplaceTempView("callers_view")
    spark.range(1).createOrReplaceGlobalTempView("shared_view")
    yield service
    spark.catalog.dropTempView("callers_view")
    spark.catalog.dropGlobalTempView("shared_view")
    spark.sql(f"DROP VIEW {database}.private_view")
    for table in (f"{database}.private", "default.dim_orgao"):
        spark.sql(f"DROP TABLE {table}")


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT 1",
        "VALUES (1), (2)",
        "VALUES (levenshtein(repeat('a', 900000), repeat('b', 900000)))",
        "TABLE dim_tempo",
        "select sum(VL_PAGO_R) from FT_GASTOS;",
        "-- no DELETE; really\nSELECT * FROM dim_orgao /* DROP TABLE x; */ ; -- end",
        "SELECT 1 FROM dim_orgao WHERE nome_orgao IN ('x; DROP TABLE dim_orgao', 'reflect(', '\\')",
        'SELECT "id_orgao" AS "insert" FROM dim_orgao',
        "WITH private AS (SELECT ano FROM dim_tempo) SELECT * FROM private UNION SELECT 1",
        "SELECT ano, RANK() OVER (ORDER BY SUM(vl_pago_r)) FROM ft_gastos GROUP BY ROLLUP (ano)",
        "SELECT (SELECT MAX(nome_orgao) FROM dim_orgao WHERE id_orgao = t.mes) FROM dim_tempo t",
        "SELECT YEAR(data_ref), COALESCE(NULLIF(mes, 1), 0), CURRENT_DATE FROM dim_tempo",
    ],
)
def test_allows_read_only_queries_on_gold(desk, statement):
    assert desk.guard.check(statement).result.columns


@pytest.mark.parametrize(
    "statement",
    [
        "/* SELECT */ drop table dim_gestao",
        "INSERT INTO dim_orgao VALUES (1, 'x')",
        "WITH x AS (SELECT * FROM dim_orgao) INSERT INTO dim_orgao SELECT * FROM x",
        "FROM dim_gestao INSERT INTO dim_orgao SELECT *",
        "INSERT OVERWRITE DIRECTORY 'made-up' USING parquet SELECT 1",
        "MERGE INTO dim_orgao d USING dim_gestao g ON true WHEN MATCHED THEN DELETE",
        "UPDATE ft_gastos SET vl_pago_r = 0",
        "DELETE FROM ft_gastos",
        "TRUNCATE TABLE dim_tempo",
        "CREATE TABLE copia AS SELECT * FROM dim_orgao",
        "ALTER TABLE dim_tempo ADD COLUMNS (x int)",
        "SET spark.sql.runSQLOnFiles = true",
        "SHOW TABLES",
        "EXPLAIN SELECT 1",
        "CACHE TABLE dim_orgao",
        "EXECUTE IMMEDIATE 'DROP TABLE dim_orgao'",
        "BEGIN DROP TABLE dim_orgao; END",
        "SELECT 1; SELECT 2",
        "SELECT 1; UNION SELECT 2",
        "SELECT SUM(vl_pago_r FROM ft_gastos WHERE",
        "SELECT nome_funcao FROM ft_gastos",
        "SELECT * FROM private",
        "SELECT * FROM private_view",
        "SELECT * FROM default.dim_orgao",
        "SELECT * FROM IDENTIFIER('priv' || 'ate')",
        "SELECT * FROM callers_view",
        "SELECT * FROM global_temp.shared_view",
        "WITH unused AS (SELECT * FROM private) SELECT 1",
        "SELECT 1 FROM dim_orgao WHERE id_orgao IN (SELECT (SELECT MAX(id) FROM private))",
        "SELECT * FROM parquet.`{export}/job_runs.parquet`",
        "SELECT input_file_name() FROM dim_orgao",
        "SELECT _metadata.file_path FROM dim_orgao",
        "SELECT * FROM range(10)",
        "SELECT java_method('java.lang.Math', 'abs', -1)",
        "SELECT 1 FROM dim_orgao ORDER BY TRY_REFLECT('java.lang.Math', 'abs', id_orgao)",
        "VALUES (reflect('java.lang.Math', 'abs', -1))",
    ],
)
def test_rejects_disallowed_or_invalid_statements(desk, awkward, statement):
    with pytest.raises(QueryRefusedError):
        desk.guard.check(statement.format(export=awkward))


@pytest.mark.parametrize(
    "form",
    [
        "VALUES ({})",
        "SELECT * FROM IDENTIFIER({})",
        "SELECT * FROM dim_orgao LIMIT length({})",
        "SELECT * FROM range(length({}))",
        "SELECT from_json('1', {})",
        "SELECT to_json(array(1), map('a', {}))",
        "SELECT * FROM dim_orgao PIVOT (COUNT(*) FOR nome_orgao IN ({}))",
    ],
)
def test_validation_does_not_execute_reflection_calls(spark, desk, form):
    reflect_call = "reflect('java.lang.System', 'setProperty', 'spendlake.test', 'ran')"
    with pytest.raises(QueryRefusedError):
        desk.guard.check(form.format(reflect_call))
    assert spark._jvm.System.clearProperty("spendlake.test") is None


def test_table_options_cannot_override_path(desk, awkward):
    override_df = desk.query(f"SELECT * FROM dim_orgao WITH ('path' = '{awkward}')")
    assert (
        override_df.inputFiles() == desk.query("SELECT * FROM dim_orgao").inputFiles()
    )


def test_coalesce_hint_is_ignored(desk, capsys):
    desk.query("SELECT /*+ COALESCE(1) */ * FROM ft_gastos", limit=None).explain()
    assert "Coalesce" not in capsys.readouterr().out


def test_validation_does_not_trigger_spark_jobs(spark, desk):
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    spark.sparkContext.setJobGroup("checking", "checking a statement")
    desk.guard.check(
        "SELECT raise_error('ran'), (SELECT COUNT(*) FROM ft_gastos) FROM dim_orgao"
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert get_job_ids("checking") == []


@pytest.mark.parametrize(
    ("statement", "n_rows"),
    [
        ("SELECT * FROM ft_gastos", 100),
        ("SELECT * FROM ft_gastos -- LIMIT 500", 100),
        ("SELECT * FROM (SELECT * FROM ft_gastos LIMIT 500)", 100),
        ("(SELECT * FROM ft_gastos LIMIT 500) UNION ALL SELECT * FROM ft_gastos", 100),
        ("SELECT * FROM ft_gastos LIMIT 500;", 500),
        ("SELECT * FROM ft_gastos FETCH FIRST 500 ROWS ONLY", 500),
        ("WITH t AS (SELECT * FROM ft_gastos) SELECT * FROM t LIMIT 120 OFFSET 1", 120),
        ("SELECT COUNT(*) FROM ft_gastos HAVING COUNT(*) > 1000", 1),
    ],
)
def test_only_outermost_limit_overrides_default_limit(desk, statement, n_rows):
    assert desk.query(statement).count() == n_rows
