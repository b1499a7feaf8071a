"""Tests for reading CSV files from the drop folder. Files are synthetic and often deliberately malformed."""

import csv
import random
import re
from collections import Counter

import pytest

from spendlake.functions.csv import NULL_TOKENS
from spendlake.operators.file_checks import load_report, money_totals, staging_rows
from spendlake.session import session_settings
from spendlake.sources.archive import restore_folder
from spendlake.sources.csv_files import CsvFiles
from spendlake.sources.drop_folder import list_folder
from spendlake.sources.export import ExportReader
from tests.compare import to_multiset, values
from tests.exports import HEADER, make_csv_bytes, drop_folder


def open_files(spark, folder, piece_bytes=None):
    return CsvFiles.from_folder(
        str(folder), list_folder(spark, str(folder)), piece_bytes
    )


@pytest.mark.parametrize("piece_bytes", [None, 50])
def test_random_values_round_trip(spark, tmp_path, piece_bytes):
    rng, expected = random.Random(5), Counter()
    tokens = ["a", "ç", ";", '"', '""', "\n", "\r\n", " ", "NA", "\\", "0"]
    for file_index, quoting in enumerate([csv.QUOTE_MINIMAL, csv.QUOTE_ALL] * 2):
        columns = rng.sample("abc", 3)
        rows = [
            {
                name: "".join(rng.choices(tokens, k=rng.randint(0, 9)))
                for name in columns
            }
            for _ in range(100)
        ]
        content = make_csv_bytes(
            [columns, *(row.values() for row in rows)], quoting=quoting
        )
        (tmp_path / f"{file_index}.csv").write_bytes(content)
        for row in rows:
            fields = (None if row[name] in NULL_TOKENS else row[name] for name in "abc")
            expected[(*fields, f"{file_index}.csv")] += 1
    assert (
        to_multiset(staging_rows(open_files(spark, tmp_path, piece_bytes), list("abc")))
        == expected
    )


@pytest.mark.parametrize("piece_bytes", [3, 16])
def test_splitting_random_files_preserves_load_report_and_rows(
    spark, tmp_path, piece_bytes
):
    rng = random.Random(piece_bytes)
    tokens = ['"', '"', ";", "\n", "\n", "\r\n", "\r", "x"]
    file_contents = {
        f"{file_index}.csv": rng.choice(["a;b;c\n", '\n\n"c";a\r\n', ""])
        + "".join(rng.choices(tokens, k=rng.randint(0, 40)))
        for file_index in range(400)
    }
    drop_folder(tmp_path, file_contents)
    whole_files = open_files(spark, tmp_path)
    split_files = open_files(spark, tmp_path, piece_bytes)
    assert split_files.has_cut_files
    for read in (load_report, staging_rows):
        assert to_multiset(read(split_files, list("abc"))) == to_multiset(
            read(whole_files, list("abc"))
        )


def test_split_archive_read_matches_whole_file_read(spark, awkward):
    export = ExportReader(spark, awkward)
    whole_files = open_files(spark, export.restore_drop_folder())
    split_files = CsvFiles.from_archive(export.table("csv_files"), piece_bytes=40)
    for read in (load_report, staging_rows):
        assert to_multiset(read(split_files)) == to_multiset(read(whole_files))


def test_split_read_matches_whole_file_read_above_filename_pushdown_limit(
    spark, awkward, monkeypatch
):
    folder = ExportReader(spark, awkward).restore_drop_folder()
    expected = [
        to_multiset(read(open_files(spark, folder)))
        for read in (load_report, staging_rows)
    ]
    monkeypatch.setattr("spendlake.sources.drop_folder._PUSHED_NAMES", 3)
    split_files = open_files(spark, folder, piece_bytes=20)
    assert [
        to_multiset(read(split_files)) for read in (load_report, staging_rows)
    ] == expected


def test_staging_plan_has_no_python_udf_or_shuffle(spark, tmp_path, capsys):
    drop_folder(tmp_path, {"a.csv": HEADER})
    staging_rows(open_files(spark, tmp_path)).explain()
    plan = capsys.readouterr().out
    assert "FileScan binaryFile" in plan and not re.search(
        "Python|Arrow|Exchange", plan
    )


def test_large_file_is_split_across_partitions(spark, tmp_path):
    drop_folder(tmp_path, {"large.csv": HEADER + '2025/01;"1,\n00"\n' * 20_000})
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "30001"}):
        staging_df = staging_rows(open_files(spark, tmp_path, piece_bytes=4_000))
    assert to_multiset(staging_df.select("valor_pago_r")) == {("1,\n00",): 20_000}
    rows_per_partition = to_multiset(staging_df.selectExpr("spark_partition_id()"))
    assert rows_per_partition.total() == 20_000
    assert len(rows_per_partition) == min(spark.sparkContext.defaultParallelism, 81)


@pytest.mark.parametrize("piece_bytes", [None, 10])
def test_file_deleted_after_listing_fails_without_affecting_others(
    spark, tmp_path, piece_bytes
):
    drop_folder(
        tmp_path, dict.fromkeys(["stays.csv", "goes.csv"], HEADER + "2025/01;1\n")
    )
    listing = list_folder(spark, str(tmp_path))
    (tmp_path / "goes.csv").unlink()
    files = CsvFiles.from_folder(str(tmp_path), listing, piece_bytes)
    statuses = dict(load_report(files).select("file_path", "status").collect())
    assert statuses == {"stays.csv": "loaded", "goes.csv": "unreadable"}
    assert values(staging_rows(files), "source_file_name") == ["stays.csv"]


def test_load_report_has_error_iff_file_failed(spark, awkward):
    report_df = load_report(
        CsvFiles.from_archive(ExportReader(spark, awkward).table("csv_files"))
    )
    for row in report_df.collect():
        assert bool(row.error) == (row.status not in ("loaded", "skipped")), row


def test_column_name_collision_reports_both_headers(spark, tmp_path):
    drop_folder(tmp_path, {"a.csv": "Valor X;Valor Y;vl x\n1;2;3\n", "b.csv": HEADER})
    totals_df, collisions_df = money_totals(open_files(spark, tmp_path))
    assert totals_df.isEmpty()
    assert collisions_df.collect() == [("a.csv", "vl_x", ["Valor X", "vl x"])]


def test_restore_folder_prevents_path_traversal(spark, tmp_path):
    paths = [
        "a.csv",
        "sub/b.csv",
        "../out.csv",
        "sub/../../out.csv",
        f"{tmp_path}/out.csv",
    ]
    archive_df = spark.createDataFrame(
        [(path, b"x") for path in paths], ["file_path", "file_bytes"]
    )
    restore_folder(archive_df, str(tmp_path / "drop"))
    listing = list_folder(spark, str(tmp_path))
    assert values(listing, "file_path") == ["drop/a.csv", "drop/sub/b.csv"]
