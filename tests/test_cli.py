"""End-to-end CLI tests, from synthetic input files to query answers."""

import json
from uuid import uuid4

import pytest

from spendlake.cli import main
from spendlake.sources.export import REQUESTS, STAGING
from spendlake.sources.tables import VersionedTable
from tests.compare import values
from tests.exports import HEADER, drop_folder, make_raw_row, request, write_file

RUN_TIME_ARGS = ("--run-time", "2026-01-15T09:00-03:00")
TOTAL_PAID_REQUEST = {
    "parameters": [{"name": "query", "value": "SELECT SUM(vl_pago_r) FROM ft_gastos"}]
}


@pytest.fixture
def folder(tmp_path):
    return drop_folder(
        tmp_path / "drop", {"a.csv": HEADER + "2025/01;R$ 10,00\n" * 150}
    )


@pytest.fixture
def command(spark, tmp_path, capsys):
    """Return a helper that runs a CLI command against the test's lake and returns its stdout."""

    def run_command(*args, exit_code=0):
        assert main([*map(str, args), "--lake", str(tmp_path / "lake")]) == exit_code
        return capsys.readouterr().out

    return run_command


def test_individual_jobs_build_queryable_lake(spark, command, folder):
    assert "loaded" in command("load", folder, *RUN_TIME_ARGS)
    for job in ("extract", "silver", "gold"):
        command(job, *RUN_TIME_ARGS)
    spark.sql("DROP DATABASE gold_db CASCADE")
    assert (
        command("answer", json.dumps(TOTAL_PAID_REQUEST))
        == "✅ Resultado encontrado: R$ 1.500,00\n"
    )
    assert "R$ 1.500,00" in command(
        "ask", "Quanto foi pago em janeiro?", "--year", 2025
    )
    assert "2026-01-15" in command("history")
    command("restore", 0)
    assert "1 | ft_gastos | 150 | 1 | 1500.00" in command("history", "gold")
    assert "1500.00" in command("report", "top_ministries", "year=2025", "limit=1")
    command("report", "top_ministries", "year=2025", exit_code=1)


def test_sql_command_gives_read_only_access_after_full_run(
    spark, command, folder, tmp_path, caplog
):
    command("run", folder, *RUN_TIME_ARGS)
    command("sql", "DROP TABLE ft_gastos", exit_code=1)
    assert "refused" in caplog.text
    assert command("sql", "SELECT vl_pago_r FROM ft_gastos").count("10.00") == 100
    self_join_sql = "SELECT a.vl_pago_r FROM ft_gastos a JOIN ft_gastos b USING (mes)"
    assert command("sql", self_join_sql, "--all").count("10.00") == 150 * 150
    command("sql", "SELECT mes FROM ft_gastos", "--all", "--output", tmp_path / "all")
    assert values(spark.read.parquet(str(tmp_path / "all")), "mes") == [1] * 150


def test_watch_output_can_be_compacted(command, folder):
    command("watch", folder)
    command("watch", folder)
    assert command("unneeded", "--keep", 1) == ""
    command("compact")
    assert len(command("unneeded", "--keep", 1).splitlines()) == 1


def test_supports_jdbc_staging(command, folder, tmp_path):
    config_path = tmp_path / "database.json"
    config_path.write_text(
        json.dumps({"url": f"jdbc:derby:memory:{uuid4().hex};create=true"})
    )
    command("load", folder, "--jdbc", config_path)
    command("extract", "--jdbc", config_path, *RUN_TIME_ARGS)
    command("daily", "--changed-only", *RUN_TIME_ARGS)
    assert "R$ 1.500,00" in command("answer", json.dumps(TOTAL_PAID_REQUEST))


@pytest.mark.parametrize(
    ("job", "n_rows"), [("fact", 2), ("totals", 1), ("unique-rows", 1), ("activity", 1)]
)
def test_streaming_job_populates_target_table(spark, command, tmp_path, job, n_rows):
    source = tmp_path / "landing"
    target = str(tmp_path / "target")
    row, table = (
        (request(1), REQUESTS) if job == "activity" else (make_raw_row(), STAGING)
    )
    write_file(source / "twice.parquet", [row, row], table)
    if job == "fact":
        command("extract", "--parquet", source)
        source = tmp_path / "lake" / "bronze"
    assert main(["stream", job, str(source), target]) == 0
    assert VersionedTable(spark, target).read().count() == n_rows


def test_job_with_missing_input_fails_with_message(command, caplog):
    command("gold", exit_code=1)
    assert "No table has been written" in caplog.text


def test_named_query_runs_on_export(spark, awkward, capsys):
    assert main(["query", "period_parse", awkward]) == 0
    assert "07/2025" in capsys.readouterr().out
