"""Tests for the silver and gold jobs, individually and as a pipeline, including failure recovery."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from spendlake.model import (
    FACT_TABLE,
    GOLD_SCHEMAS,
    MANAGING_UNIT,
    MEASURES,
    PAID,
    PERIOD,
)
from spendlake.operators.silver import to_silver
from spendlake.operators.star import Star
from spendlake.plans import chains
from spendlake.plans.gold import GoldLayer
from spendlake.plans.silver import SilverLayer
from spendlake.plans.staging import extract_to_bronze
from spendlake.queries.inputs import load_silver
from spendlake.reports.consistency import find_orphan_keys, reconcile
from spendlake.session import session_settings
from spendlake.sources.bronze import read_all_days
from spendlake.sources.export import RUNS
from spendlake.sources.tables import MissingTableError, VersionedTable
from tests.compare import to_multiset, get_file_mtimes, values
from tests.exports import HEADER, NOON, drop_folder, make_df, make_raw_row

DAY = timedelta(days=1)


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def stop(*_, **__):
    raise SimulatedJobFailure


def load_bronze_rows(spark, lake, run_time, *rows):
    extract_to_bronze(
        make_df(spark, [make_raw_row(*row) for row in rows]), lake.bronze, run_time
    )


def test_silver_refresh_reads_only_run_date_partition_and_skips_if_missing(
    spark, lake, caplog
):
    load_bronze_rows(spark, lake, NOON, ("2025/01", "1"))
    corrupt_partition = Path(lake.bronze, "year=2026/month=01/day=14")
    corrupt_partition.mkdir()
    (corrupt_partition / "part.parquet").write_text(
        "made-up bytes that are not Parquet"
    )

    silver = lake.open_silver(spark)
    assert silver.refresh(lake.bronze, NOON)
    assert not silver.refresh(lake.bronze, NOON + DAY)
    assert values(spark.table(silver.name), PAID) == [1]
    assert "day=16; silver is unchanged" in caplog.text


def test_validated_refresh_quarantines_invalid_rows(spark, lake):
    load_bronze_rows(
        spark, lake, NOON, ("2025/01", "1"), ("2025/13", "2"), ("2025/01", "n/d")
    )
    silver = lake.open_silver(spark)
    silver.refresh(lake.bronze, NOON, validate=True)
    assert values(spark.table(silver.name), PAID) == [1]
    quarantine_df = spark.table(f"{silver.database}.tb_quarentena")
    flagged_df = quarantine_df.select("valor_pago_r", "bad_period", "bad_amount")
    assert sorted(flagged_df.collect()) == [("2", True, False), ("n/d", False, True)]


def test_gold_refresh_reconciles_with_silver_and_is_idempotent(spark, lake, awkward):
    silver = lake.open_silver(spark)
    gold = lake.open_gold(spark)
    silver.replace(load_silver(spark, awkward), NOON)
    snapshots = []
    for _ in range(2):
        assert set(gold.refresh(silver, NOON)) == set(GOLD_SCHEMAS)
        snapshots.append(
            {table: to_multiset(gold.table(table)) for table in GOLD_SCHEMAS}
        )
    assert snapshots[0] == snapshots[1]

    star = Star.from_catalog(spark, gold.database)
    assert set(values(reconcile(silver.table.read(), star.fact), "status")) == {"match"}
    assert find_orphan_keys(star).isEmpty()
    assert set(to_multiset(star.fact.select(*PERIOD))) == set(
        to_multiset(star.calendar.select(*PERIOD))
    )
    assert not get_file_mtimes(lake.gold, "_SUCCESS")


def test_dimension_is_sorted_by_id_across_files(spark, lake, awkward):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        lake.open_gold(spark).write_dimension(
            load_silver(spark, awkward), MANAGING_UNIT
        )
    files = sorted(Path(lake.gold).rglob("*.parquet"))
    ids = [id for file in files for id in pq.ParquetFile(file).read()[0].to_pylist()]
    assert len(files) > 1 and ids[0] is None
    assert ids == sorted(ids, key=lambda id: (id is not None, id))


@pytest.mark.parametrize(
    ("missing", "skipped"),
    [
        (["nm_gestao", *MEASURES], {"dim_gestao", FACT_TABLE}),
        (["cd_orgao_superior"], {"dim_orgao"}),
        (PERIOD, {"dim_tempo", FACT_TABLE}),
    ],
)
def test_tables_with_missing_source_columns_are_skipped(
    spark, lake, missing, skipped, caplog
):
    gold = lake.open_gold(spark)
    written_tables = gold.build(
        to_silver(make_df(spark, [make_raw_row()])).drop(*missing), NOON
    )
    assert set(written_tables) == set(GOLD_SCHEMAS) - skipped
    assert values(spark.sql(f"SHOW TABLES IN {gold.database}"), "tableName") == sorted(
        written_tables
    )
    assert all(f"Skipping {table}" in caplog.text for table in skipped)


def test_gold_is_not_built_until_silver_succeeds(spark, lake, monkeypatch):
    chains.run_daily(spark, lake, NOON)
    load_bronze_rows(spark, lake, NOON, ("2025/01", "1"))
    monkeypatch.setattr(VersionedTable, "_publish", stop)
    with pytest.raises(SimulatedJobFailure):
        chains.run_daily(spark, lake, NOON)
    assert not Path(lake.gold).exists()


def test_backfill_resumes_interrupted_run(spark, lake, monkeypatch):
    load_bronze_rows(spark, lake, NOON, ("2025/01", "1"), ("2025/02", "2"))
    load_bronze_rows(spark, lake, NOON + DAY, ("2025/02", "20"), ("2025/03", "30"))
    start_times = {7: NOON, 3: NOON + DAY}
    runs_df = make_df(
        spark,
        [{"run_id": id, "started_at": ts} for id, ts in start_times.items()],
        RUNS,
    )
    chains.run_backfill(spark, lake, runs_df.filter("run_id = 7"))
    january_mtimes = get_file_mtimes(lake.gold, "ano=2025/mes=1/*.parquet")

    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(GoldLayer, "write_fact", stop)
        chains.run_backfill(spark, lake, runs_df)
    chains.run_backfill(spark, lake, runs_df)
    assert values(lake.open_gold(spark).table(FACT_TABLE), PAID) == [1, 20, 30]
    assert (
        get_file_mtimes(lake.gold, "ano=2025/mes=1/*.parquet") == january_mtimes != {}
    )


def test_retry_after_failure_at_each_step_creates_no_duplicates(
    spark, lake, tmp_path, monkeypatch
):
    folder = drop_folder(
        tmp_path / "drop", {"a.csv": HEADER + "2025/01;1\n" * 2, "b.csv": '"'}
    )
    for target, step in (
        (chains, "extract_to_bronze"),
        (SilverLayer, "register"),
        (GoldLayer, "publish"),
    ):
        with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
            patch.setattr(target, step, stop)
            chains.run_from_files(spark, folder, lake, NOON)
    report_df = chains.run_from_files(spark, folder, lake, NOON)
    layer_dfs = (
        VersionedTable(spark, lake.staging).read(),
        read_all_days(spark, lake.bronze),
        spark.table(lake.open_silver(spark).name),
        lake.open_gold(spark).table(FACT_TABLE),
    )
    assert [df.count() for df in layer_dfs] == [2, 2, 2, 2]
    assert values(report_df, "status") == ["loaded", "malformed"]


def test_interrupted_restore_completes_on_retry_without_rewriting_data(
    spark, lake, monkeypatch
):
    gold, snapshots = lake.open_gold(spark), []
    for rows in (
        [make_raw_row("2025/01", "1")],
        [make_raw_row(p, "2", nome_gestao="B") for p in ("2025/01", None)],
    ):
        gold.build(to_silver(make_df(spark, rows)), NOON)
        snapshots.append(
            {table: to_multiset(gold.table(table)) for table in GOLD_SCHEMAS}
        )
    mtimes_before_restore = get_file_mtimes(lake.gold)

    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr("spendlake.sources.catalog.unregister_table", stop)
        gold.restore(0)
    assert all(
        to_multiset(gold.table(name)) in [snapshot[name] for snapshot in snapshots]
        for name in GOLD_SCHEMAS
    )
    gold.restore(0)
    assert {
        table: to_multiset(gold.table(table)) for table in GOLD_SCHEMAS
    } == snapshots[0]
    assert values(spark.sql(f"SHOW TABLES IN {gold.database}"), "tableName") == sorted(
        GOLD_SCHEMAS
    )
    assert [values(gold.read(FACT_TABLE, version), PAID) for version in range(3)] == [
        [1],
        [2, 2],
        [1],
    ]
    assert get_file_mtimes(lake.gold) == mtimes_before_restore
    with pytest.raises(MissingTableError):
        gold.restore(3)
