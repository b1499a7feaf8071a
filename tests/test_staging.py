"""Tests for loading files into staging and extracting to bronze. All files are synthetic."""

from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from spendlake.plans.staging import Layout, extract_to_bronze, load_folder, load_history
from spendlake.sources.bronze import read_all_days, read_day, write_extracts
from spendlake.sources.folders import Folder
from spendlake.sources.tables import VersionedTable
from tests.compare import to_multiset, get_file_mtimes, values
from tests.exports import HEADER, NOON, drop_folder

CSV_FILES = {
    "good.csv": HEADER + "2025/01;1,00\n2025/02;2,00\n",
    "late defect.csv": HEADER + "2025/01;3,00\n" * 5_000 + "2025/01;3,00;extra\n",
    "header only.csv": HEADER,
    "notes.txt": "not a table",
}
EXPECTED_OUTCOMES = {
    ("good.csv", "loaded", 2): 1,
    ("late defect.csv", "malformed", 0): 1,
    ("header only.csv", "loaded", 0): 1,
    ("notes.txt", "skipped", 0): 1,
}


@pytest.fixture
def folder(tmp_path):
    return drop_folder(tmp_path / "drop", CSV_FILES)


def test_malformed_file_adds_no_rows_and_rerun_appends_again(
    spark, folder, lake, caplog
):
    for _ in range(2):
        assert (
            to_multiset(load_folder(spark, folder, lake.staging, NOON).drop("error"))
            == EXPECTED_OUTCOMES
        )
    staging_table = VersionedTable(spark, lake.staging)
    assert values(staging_table.read(), "valor_pago_r") == [
        "1,00",
        "1,00",
        "2,00",
        "2,00",
    ]
    assert load_history(staging_table).count() == 2 * len(CSV_FILES)
    assert "a record has 3 fields, the header 2" in caplog.text


def test_load_with_batch_id_is_idempotent(spark, folder, lake):
    for _ in range(2):
        report_df = load_folder(spark, folder, lake.staging, NOON, batch="january")
        assert to_multiset(report_df.drop("error")) == EXPECTED_OUTCOMES
    assert VersionedTable(spark, lake.staging).read().count() == 2


@pytest.mark.parametrize("files", [{}, {"notes.txt": "not a table"}])
def test_load_without_csv_files_writes_nothing(spark, tmp_path, lake, files, caplog):
    report_df = load_folder(
        spark, drop_folder(tmp_path / "drop", files), lake.staging, NOON
    )
    assert values(report_df, "status") == ["skipped"] * len(files)
    assert not Path(lake.staging).exists()
    assert "No CSV files" in caplog.text


def test_extended_layout_adds_float_column_and_rejects_non_numeric_files(
    spark, tmp_path, lake
):
    first_folder = drop_folder(tmp_path / "first", {"old.csv": "Nome\nantes\n"})
    load_folder(spark, first_folder, lake.staging, NOON, layout=Layout(["nome"]))
    files = {
        "numbers.csv": "Valor Empenhado;Nome\n1.500,255;a\n;b\n",
        "currency.csv": "Valor Empenhado\n1,00\nR$ 1,00\n",
    }
    extended_layout = Layout(["nome", "valor_empenhado"], as_float="valor_empenhado")
    second_folder = drop_folder(tmp_path / "second", files)
    report_df = load_folder(
        spark, second_folder, lake.staging, NOON, layout=extended_layout
    )
    assert sorted(report_df.collect()) == [
        (
            "currency.csv",
            "bad_value",
            0,
            "valor_empenhado holds 'R$ 1,00', which is no number",
        ),
        ("numbers.csv", "loaded", 2, None),
    ]
    staged_df = (
        VersionedTable(spark, lake.staging).read().select("nome", "valor_empenhado")
    )
    assert dict(staged_df.collect()) == {"antes": None, "a": 1500.255, "b": None}


@pytest.mark.parametrize("arguments", [(["Valor Pago"],), ([""],), (["nome"], "valor")])
def test_layout_rejects_invalid_or_unknown_column_names(arguments):
    with pytest.raises(ValueError):
        Layout(*arguments)


def test_extract_partitions_by_local_date_and_limits_records_per_file(spark, lake):
    run_time = datetime(2026, 3, 6, 1, 30, tzinfo=UTC)
    extract_to_bronze(spark.range(80_000, numPartitions=1), lake.bronze, run_time)
    files = Path(lake.bronze, "year=2026/month=03/day=5").glob("*.parquet")
    assert sorted(pq.read_metadata(file).num_rows for file in files) == [
        10_000,
        35_000,
        35_000,
    ]


@pytest.mark.parametrize(("replace_day", "expected"), [(False, [1, 2]), (True, [2])])
def test_extract_leaves_earlier_partitions_unchanged(
    spark, lake, replace_day, expected
):
    extract_to_bronze(spark.range(1), lake.bronze, NOON - timedelta(days=1))
    mtimes_before = get_file_mtimes(lake.bronze)
    extract_to_bronze(spark.range(1, 2), lake.bronze, NOON, replace_day)
    extract_to_bronze(
        spark.range(2, 3), lake.bronze, NOON + timedelta(hours=1), replace_day
    )
    assert mtimes_before.items() <= get_file_mtimes(lake.bronze).items()
    assert values(read_day(spark, lake.bronze, NOON.date()), "id") == expected


def test_extract_retry_is_idempotent_without_completion_marker(
    spark, lake, monkeypatch
):
    def write_then_crash(*args):
        write_extracts(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("spendlake.plans.staging.write_extracts", write_then_crash)
        extract_to_bronze(spark.range(2), lake.bronze, NOON)
    for _ in range(2):
        extract_to_bronze(spark.range(2), lake.bronze, NOON)
        assert values(read_day(spark, lake.bronze, NOON.date()), "id") == [0, 1]


@pytest.mark.parametrize("n_renames", range(4))
def test_same_day_extract_is_appended_exactly_once_after_crash_at_any_step(
    spark, lake, monkeypatch, n_renames
):
    """The extract commits in four renames: a marker, two data files and a second marker."""
    original_rename = Folder._try_rename
    renamed_paths = []

    def rename_or_crash(source, target):
        if len(renamed_paths) == n_renames:
            raise InterruptedError
        renamed_paths.append(target)
        return original_rename(source, target)

    second_extract_args = (
        spark.range(1, 3, numPartitions=2),
        lake.bronze,
        NOON + timedelta(hours=1),
    )
    extract_to_bronze(spark.range(1), lake.bronze, NOON)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "_try_rename", rename_or_crash)
        extract_to_bronze(*second_extract_args)
    extract_to_bronze(*second_extract_args)
    assert values(read_day(spark, lake.bronze, NOON.date()), "id") == [0, 1, 2]
    assert read_all_days(spark, lake.bronze).count() == 3


def test_read_day_tolerates_missing_partition_but_raises_on_corrupt_file(spark, lake):
    corrupt_partition = Path(lake.bronze, "year=2026/month=01/day=15")
    corrupt_partition.mkdir(parents=True)
    (corrupt_partition / "part.parquet").write_text(
        "made-up bytes that are not Parquet"
    )
    assert read_day(spark, lake.bronze, date(2026, 1, 14)) is None
    with pytest.raises(Exception, match="(?i)footer"):
        read_day(spark, lake.bronze, date(2026, 1, 15))
