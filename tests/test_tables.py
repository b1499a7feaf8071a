from pathlib import Path
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from spendlake.session import session_settings
from spendlake.sources import catalog
from spendlake.sources.tables import MissingTableError, TypeChangeError, VersionedTable
from tests.compare import to_multiset, get_file_mtimes, values


@pytest.fixture
def table(spark, lake):
    return VersionedTable(spark, f"{lake.silver}/table")


@pytest.fixture
def name(spark, lake):
    catalog.ensure_database(spark, lake.silver_database, f"{lake.silver}/db")
    return f"{lake.silver_database}.trial"


def create_periods_df(spark, *rows):
    return spark.createDataFrame(list(rows), "ano int, mes int, note string")


def test_overwritten_versions_are_readable_by_version_number(spark, table):
    with pytest.raises(MissingTableError):
        table.read()
    for n_rows in range(5):
        assert table.overwrite(spark.range(n_rows)).number == n_rows
    assert [table.read(version.number).count() for version in table.history()] == list(
        range(5)
    )
    with pytest.raises(MissingTableError):
        table.read(5)


def test_failed_write_does_not_commit_version(spark, table, name):
    table.overwrite(spark.range(2))
    table.register(name)
    with pytest.raises(Exception, match="stopped"):
        table.overwrite(
            spark.range(99).selectExpr("if(id = 98, raise_error('stopped'), id) AS id")
        )
    assert len(table.history()) == 1
    assert values(table.read(), "id") == values(spark.table(name), "id") == [0, 1]


def test_table_can_be_overwritten_from_itself(spark, table):
    table.overwrite(spark.range(3))
    table.overwrite(table.read().selectExpr("id + 10 AS id"))
    assert values(table.read(), "id") == [10, 11, 12]


def test_schema_evolution_merges_columns_and_rejects_type_changes(spark, table, name):
    for columns in (["1 AS kept", "'x' AS gone"], ["2.5 AS added", "2 AS kept"]):
        table.overwrite(spark.range(1).selectExpr(*columns))
        table.register(name)
    with pytest.raises(
        TypeChangeError, match="kept is stored as int and cannot become string"
    ):
        table.overwrite(spark.range(1).selectExpr("'3' AS kept"))
    result_df = spark.table(name)
    assert result_df.dtypes == [
        ("kept", "int"),
        ("gone", "string"),
        ("added", "decimal(2,1)"),
    ]
    assert result_df.collect() == [(2, None, 2.5)]


def test_append_with_batch_id_is_idempotent(spark, table):
    for batch_id in ("2026/01", "2026/01", "2026/02", "2026/01"):
        table.append(spark.range(1).select(F.lit(batch_id).alias("batch")), batch_id)
    assert values(table.read(), "batch") == ["2026/01", "2026/02"]


def test_concurrent_write_conflict_fails_later_commit(spark, table):
    def commit_concurrent_write(_):
        VersionedTable(spark, table.path).append(spark.range(1))

    with pytest.raises(FileExistsError):
        table.append(spark.range(5, 9), properties=commit_concurrent_write)
    assert values(table.read(), "id") == [0]


def test_compaction_preserves_rows_and_batch_ids_and_leaves_old_folders_unreferenced(
    spark, table
):
    for i in range(3):
        table.append(spark.range(i, i + 1), f"batch {i}")
    assert table.unneeded_folders() == []
    old_folders = [f"{table.path}/{folder}" for folder in table.current().folders]
    table.compact()
    assert values(table.read(), "id") == [0, 1, 2]
    assert len(table.read().inputFiles()) == 1
    assert table.holds("batch 0")
    assert table.unneeded_folders(keep_versions=2) == []
    assert table.unneeded_folders() == sorted(old_folders)
    assert all(Path(folder).exists() for folder in old_folders)


def test_append_can_replace_partitions(spark, lake):
    table = VersionedTable(spark, lake.gold, ["ano", "mes"])
    table.append(
        create_periods_df(
            spark, (2025, 1, "stays"), (2025, 11, "goes"), (None, -1, "goes")
        )
    )
    table.append(
        create_periods_df(spark, (2025, 1, "new")), replacing=[(2025, 11), (None, -1)]
    )
    assert to_multiset(table.read()) == {(2025, 1, "stays"): 1, (2025, 1, "new"): 1}


def test_overwrite_partitions_replaces_only_partitions_in_batch(spark, lake, name):
    table = VersionedTable(spark, lake.gold, ["ano", "mes"])
    table.overwrite_partitions(
        create_periods_df(spark, (2024, 12, "a"), (2025, 1, "a"), (None, None, "a"))
    )
    table.register(name)
    assert spark.table(name).count() == 3
    mtimes_before = get_file_mtimes(lake.gold, "ano=2024/**/*.parquet")

    batch_df = create_periods_df(
        spark, (2025, 1, "b"), (2025, 2, "b"), (None, None, "b")
    )
    for df in (batch_df, batch_df, batch_df.limit(0)):
        table.overwrite_partitions(df)
        table.register(name)
        assert to_multiset(spark.table(name).select(batch_df.columns)) == {
            (2024, 12, "a"): 1,
            **to_multiset(batch_df),
        }
    assert get_file_mtimes(lake.gold, "ano=2024/**/*.parquet") == mtimes_before != {}


def test_writes_multiple_files_for_large_partition_and_one_for_small(spark, lake):
    skewed_df = spark.range(120_000, numPartitions=8).selectExpr(
        "2025 AS ano", "if(id % 1000 = 0, 2, 1) AS mes", "xxhash64(id) AS filler"
    )
    table = VersionedTable(spark, lake.gold, ["ano", "mes"])
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k"}
    ):
        table.overwrite_partitions(skewed_df)
    assert len(get_file_mtimes(lake.gold, "ano=2025/mes=1/**/*.parquet")) >= 4
    assert len(get_file_mtimes(lake.gold, "ano=2025/mes=2/**/*.parquet")) == 1
    assert table.read().count() == 120_000


def test_new_column_is_null_in_existing_partitions(spark, lake, name):
    table = VersionedTable(spark, lake.gold, ["ano", "mes"])
    extended_df = create_periods_df(spark, (2, 2, "b")).withColumn("x", F.lit(7))
    for df in (create_periods_df(spark, (1, 1, "a")), extended_df):
        table.overwrite_partitions(df)
        table.register(name)
    assert dict(spark.table(name).select("note", "x").collect()) == {"a": None, "b": 7}


def test_register_switches_to_new_version_without_dropping_table(spark, table, name):
    table.overwrite(spark.range(1))
    table.register(name)
    spark.sql(f"COMMENT ON TABLE {name} IS 'survives'")
    assert spark.table(name).count() == 1
    table.overwrite(spark.range(2))
    table.register(name)
    assert spark.table(name).count() == 2
    assert spark.catalog.getTable(name).description == "survives"


def test_catalog_entry_uses_column_order_of_registered_table(spark, lake, name):
    for columns in (["a", "b"], ["b", "a"]):
        table = VersionedTable(spark, f"{lake.silver}/{columns[0]}")
        table.overwrite(spark.createDataFrame([(1, 2)], columns))
        table.register(name)
        assert spark.table(name).columns == columns


def test_unregister_keeps_data_and_register_rejects_managed_table(spark, table, name):
    table.overwrite(spark.range(2))
    table.register(name)
    catalog.unregister_table(spark, name)
    assert not spark.catalog.tableExists(name)
    assert table.read().count() == 2

    spark.range(3).write.saveAsTable(name)
    with pytest.raises(ValueError, match="not an external table"):
        table.register(name)
    assert spark.table(name).count() == 3


def test_ensure_database_updates_location(spark, lake, tmp_path):
    for folder in ("first", "it's moved"):
        catalog.ensure_database(spark, lake.gold_database, str(tmp_path / folder))
    location = spark.catalog.getDatabase(lake.gold_database).locationUri
    assert unquote(location) == f"file:{tmp_path}/it's moved"
