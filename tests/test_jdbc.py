"""Tests for JDBC staging. They use Spark's bundled in-memory Derby, so no server or port is needed."""

from dataclasses import replace
from datetime import timedelta
from uuid import uuid4

import pytest

from spendlake.plans.staging import extract_to_bronze, load_folder
from spendlake.sources.bronze import read_day
from spendlake.sources.jdbc import JdbcTable
from spendlake.sources.tables import VersionedTable
from tests.compare import to_multiset, values
from tests.exports import HEADER, NOON, drop_folder, make_df, make_raw_row


@pytest.fixture
def database():
    url = f"jdbc:derby:memory:{uuid4().hex};create=true"
    return JdbcTable(url, "stg_gastos", connections=4)


def test_partitioned_read_extracts_all_rows_to_bronze_unchanged(spark, database, lake):
    timestamps = (NOON + timedelta(days=day, microseconds=7) for day in range(40))
    df = make_df(
        spark,
        [
            make_raw_row(paid=None, nome_acao=" ç\n", load_timestamp=ts)
            for ts in timestamps
        ],
    )
    database.append(df)
    database.append(df)
    staging_df = database.read(spark)
    assert (
        len(to_multiset(staging_df.selectExpr("spark_partition_id()")))
        == database.connections
    )
    extract_to_bronze(staging_df, lake.bronze, NOON)
    assert to_multiset(read_day(spark, lake.bronze, NOON.date())) == to_multiset(
        df.union(df)
    )


def test_read_includes_rows_with_null_partition_column(spark, database):
    table = replace(database, split_column='"id"')
    table.append(spark.createDataFrame([(None,)], "id bigint"))
    assert values(table.read(spark), "id") == [None]
    table.append(spark.range(9))
    assert values(table.read(spark), "id") == [None, *range(9)]


def test_files_are_loaded_into_the_database(spark, database, lake, tmp_path):
    folder = drop_folder(
        tmp_path / "drop", {"a.csv": HEADER + "2025/01;007\n", "b.csv": '"'}
    )
    report_df = load_folder(spark, folder, lake.staging, NOON, database=database)
    assert values(report_df, "status") == ["loaded", "malformed"]
    assert values(database.read(spark), "valor_pago_r") == ["007"]
    assert not VersionedTable(spark, lake.staging).exists()


def test_single_load_is_partitioned_across_all_connections(spark, database):
    database.append(make_df(spark, [make_raw_row()] * 200))
    assert (
        len(to_multiset(database.read(spark).selectExpr("spark_partition_id()")))
        == database.connections
    )


def test_file_violating_constraint_inserts_no_rows_and_does_not_block_others(
    spark, database, lake, tmp_path
):
    database.append(make_df(spark, []))
    with database._connection(spark) as connection:
        connection.createStatement().execute(
            'ALTER TABLE stg_gastos ADD CHECK (LENGTH("valor_pago_r") < 5)'
        )
    files = {
        "a.csv": HEADER + "2025/01;1\n",
        "it's.csv": HEADER + "2025/01;2\n2025/01;too long\n",
    }
    folder = drop_folder(tmp_path / "drop", files)
    report_df = load_folder(spark, folder, lake.staging, NOON, database=database)
    assert sorted(report_df.drop("error").collect()) == [
        ("a.csv", "loaded", 1),
        ("it's.csv", "refused", 0),
    ]
    assert values(database.read(spark), "valor_pago_r") == ["1"]


def test_repr_omits_credentials():
    # The URL and password are dummy values.
    table = JdbcTable(
        "jdbc:x://db.invalid/x?password=made-up", "t", {"password": "made-up"}
    )
    assert "made-up" not in repr(table)
