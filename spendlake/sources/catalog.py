"""Register Parquet folders as external tables and read catalog metadata."""

import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import takewhile

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendlake.functions.money import row_count
from spendlake.functions.text import quoted
from spendlake.sources.folders import Folder
from spendlake.sources.parquet import create_empty_df

log = logging.getLogger(__name__)

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_LISTING_SCHEMA = (
    "database_name string, table_name string, column_name string, data_type string, "
    "is_partition boolean, n_rows bigint"
)


@dataclass(frozen=True)
class _Entry:
    """Catalog metadata for a table."""

    types: dict[str, str]
    partition_by: list[str]
    location: str
    is_external: bool
    is_parquet: bool

    @classmethod
    def of(cls, spark: SparkSession, table_name: str) -> "_Entry":
        """Parse DESCRIBE output: columns, partition columns again, a blank row, then details."""
        rows = [
            row[:2]
            for row in spark.sql(f"DESCRIBE TABLE EXTENDED {table_name}").collect()
        ]
        columns = [row for row in takewhile(any, rows) if not row[0].startswith("#")]
        types = dict(columns)
        details = dict(rows[len(columns) :])
        return cls(
            types,
            partition_by=[column for column, _ in columns[len(types) :]],
            location=details.get("Location", ""),
            is_external=details.get("Type") == "EXTERNAL",
            is_parquet=details.get("Provider") == "parquet",
        )

    def fits(self, schema: StructType) -> bool:
        """Check for an unpartitioned external Parquet table with this schema and column order."""
        expected_types = [
            (column.name, column.dataType.simpleString()) for column in schema
        ]
        schema_matches = (
            list(self.types.items()) == expected_types and not self.partition_by
        )
        return self.is_external and self.is_parquet and schema_matches


def qualify_table_name(database: str, table: str) -> str:
    return f"{quoted(database)}.{quoted(table)}"


def _location_sql(spark: SparkSession, path: str) -> str:
    escaped = Folder(spark, path).qualified().replace("\\", "\\\\").replace("'", "\\'")
    return f"LOCATION '{escaped}'"


def ensure_database(spark: SparkSession, database: str, path: str) -> None:
    """Create the database at `path`, or update its location if it already exists.

    Older Hive metastores reject the update. This only warns, as each table has its own location.
    """
    location = _location_sql(spark, path)
    if not spark.catalog.databaseExists(quoted(database)):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)} {location}")
        return
    try:
        spark.sql(f"ALTER DATABASE {quoted(database)} SET {location}")
    except AnalysisException as error:
        if "does not support altering database location" not in str(error):
            raise
        log.warning("The metastore keeps the old location of %s", database)


def unregister_table(spark: SparkSession, table_name: str) -> None:
    """Drop an external table, keeping its files. Reject managed tables to prevent data loss."""
    if not _Entry.of(spark, table_name).is_external:
        raise ValueError(
            f"{table_name} is not an external table; dropping it would delete its data"
        )
    spark.sql(f"DROP TABLE {table_name}")


def ensure_external_table(
    spark: SparkSession,
    table_name: str,
    path: str,
    schema_ddl: str,
    partition_by: Sequence[str] = (),
) -> None:
    """Create an external Parquet table if no table with that name exists."""
    partition_sql = (
        f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
        if partition_by
        else ""
    )
    storage_sql = f"USING parquet {partition_sql} {_location_sql(spark, path)}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} ({schema_ddl}) {storage_sql}")


def register_table(
    spark: SparkSession, table_name: str, path: str, schema: StructType
) -> None:
    """Idempotently register the Parquet folder at `path` as an external table.

    If the schema is unchanged, the location is updated in place so the table stays available.
    """
    entry = (
        _Entry.of(spark, table_name) if spark.catalog.tableExists(table_name) else None
    )
    if entry is None or not entry.fits(schema):
        if entry is not None:
            unregister_table(spark, table_name)
        ensure_external_table(spark, table_name, path, schema.toDDL())
    elif entry.location != Folder(spark, path).qualified():
        spark.sql(f"ALTER TABLE {table_name} SET {_location_sql(spark, path)}")


def register_partitions(
    spark: SparkSession,
    table_name: str,
    base_path: str,
    schema: StructType,
    partition_by: Sequence[str],
    paths: Mapping[str, str],
) -> None:
    """Register a partitioned table. `paths` maps partitions such as 'ano=2025/mes=1' to folders.

    The catalog updates partition locations one at a time, so a shadow table is built and swapped
    in. Readers never see a partial update, but the table may be briefly unavailable.
    """
    shadow_table = re.sub("(?=`?$)", "_next", table_name, count=1)
    if spark.catalog.tableExists(shadow_table):
        unregister_table(spark, shadow_table)
    ensure_external_table(spark, shadow_table, base_path, schema.toDDL(), partition_by)
    if paths:
        specs = (
            re.sub("=([^/]*)", r"='\1'", partition).replace("/", ", ")
            for partition in paths
        )
        specs = (spec.replace(f"'{NULL_PARTITION}'", "null") for spec in specs)
        locations = (_location_sql(spark, path) for path in paths.values())
        partition_sql = " ".join(map("PARTITION ({}) {}".format, specs, locations))
        spark.sql(f"ALTER TABLE {shadow_table} ADD {partition_sql}")
    if spark.catalog.tableExists(table_name):
        unregister_table(spark, table_name)
    spark.sql(f"ALTER TABLE {shadow_table} RENAME TO {table_name}")


def describe_tables(spark: SparkSession, database: str, base_path: str) -> DataFrame:
    """Return one row per column of the database's tables under `base_path`, with row counts."""
    prefix = Folder(spark, base_path).qualified() + "/"

    def describe_table(table: str, entry: _Entry) -> DataFrame:
        columns = (
            F.struct(
                *map(
                    F.lit,
                    (database, table, name.lower(), dtype, name in entry.partition_by),
                )
            )
            for name, dtype in entry.types.items()
        )
        count_df = spark.table(qualify_table_name(database, table)).agg(row_count())
        return count_df.select(F.inline(F.array(*columns)), "n_rows")

    tables_df = spark.sql(f"SHOW TABLES IN {quoted(database)}").filter(
        "NOT isTemporary"
    )
    entries = {
        table: _Entry.of(spark, qualify_table_name(database, table))
        for (table,) in tables_df.select("tableName").collect()
    }
    dfs = (
        describe_table(*item)
        for item in entries.items()
        if item[1].location.startswith(prefix)
    )
    return reduce(DataFrame.union, dfs, create_empty_df(spark, _LISTING_SCHEMA))
