"""Read and write a staging table in a relational database over JDBC."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field, replace
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from spendlake.model import LOADED_AT, SOURCE_FILE

ROWS_PER_INSERT = 1_000
ROWS_PER_FETCH = 35_000

# Appended rows are hashed evenly across this column's values, so any load can be read in parallel.
SLICE_COLUMN = "load_slice"
_N_SLICES = 4_096

# SQLSTATE classes caused by invalid rows: data exception and integrity constraint violation.
_DATA_ERROR_SQLSTATE_CLASSES = ("22", "23")


@dataclass(frozen=True)
class JdbcTable:
    """A table accessed over JDBC. `properties` holds additional JDBC options, such as the user.

    Reads are partitioned into `connections` ranges of `split_column` (numeric, date or timestamp).
    It defaults to `SLICE_COLUMN`, or to the load timestamp for tables created without that column.
    """

    url: str = field(repr=False)
    table: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    split_column: str | None = None
    connections: int = 32

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the full table, excluding `SLICE_COLUMN`. No other table is accessed.

        The bounds set the partition stride and do not filter rows: the outer ranges are
        unbounded, and one includes nulls.
        """
        reader = self._reader(spark).options(
            dbtable=self.table, fetchsize=ROWS_PER_FETCH
        )
        unpartitioned_df = reader.load()
        default_column = (
            SLICE_COLUMN if SLICE_COLUMN in unpartitioned_df.columns else LOADED_AT
        )
        column = self.split_column or self._quoted(spark, default_column)
        query = f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM {self.table}"
        bounds_df = self._reader(spark).load(query=query)
        low, high = bounds_df.selectExpr("string(low)", "string(high)").first()
        if low is None:
            return unpartitioned_df.drop(SLICE_COLUMN)
        return reader.load(
            partitionColumn=column,
            lowerBound=low,
            upperBound=high,
            numPartitions=self.connections,
        ).drop(SLICE_COLUMN)

    def append(self, df: DataFrame) -> None:
        """Insert rows using one transaction per connection, creating the table if needed."""
        self._write(self._fitted(df), "append")

    def append_files(self, df: DataFrame) -> dict[str, str]:
        """Insert each source file's rows atomically and return the error for each rejected file.

        Tasks write to a landing table without constraints. The database then copies all rows in
        one statement, falling back to one statement per file if any row is rejected.
        """
        spark, df = df.sparkSession, self._fitted(df)
        landing = replace(self, table=f"spendlake_landing_{uuid4().hex[:12]}")
        columns = ", ".join(self._quoted(spark, column) for column in df.columns)
        insert_sql = f"INSERT INTO {self.table} ({columns}) SELECT {columns} FROM {landing.table}"
        source_file_col = self._quoted(spark, SOURCE_FILE)
        insert_file_sql = (
            f"{insert_sql} WHERE CAST({source_file_col} AS VARCHAR(1024)) = ?"
        )
        landing._write(df.limit(0), "error")
        with self._connection(spark) as connection:
            try:
                landing._write(df, "append")
                if _try_execute_transaction(connection, insert_sql) is None:
                    return {}
                files = df.select(SOURCE_FILE).distinct().toLocalIterator()
                results = (
                    (
                        name,
                        _try_execute_transaction(connection, insert_file_sql, [name]),
                    )
                    for (name,) in files
                )
                return {name: error for name, error in results if error}
            finally:
                _try_execute_transaction(connection, f"DROP TABLE {landing.table}")

    def _fitted(self, df: DataFrame) -> DataFrame:
        """Create the table if needed, and add `SLICE_COLUMN` to `df` if the table has it."""
        sliced_df = df.withColumn(
            SLICE_COLUMN, F.pmod(F.hash(F.monotonically_increasing_id()), _N_SLICES)
        )
        self._write(sliced_df.limit(0), "ignore")
        target_df = self._reader(df.sparkSession).load(dbtable=self.table)
        return sliced_df if SLICE_COLUMN in target_df.columns else df

    def _write(self, df: DataFrame, mode: str) -> None:
        df.write.format("jdbc").options(**self.properties).mode(mode).save(
            url=self.url,
            dbtable=self.table,
            batchsize=ROWS_PER_INSERT,
            numPartitions=self.connections,
        )

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        return spark.read.format("jdbc").options(**self.properties, url=self.url)

    def _quoted(self, spark: SparkSession, column: str) -> str:
        dialects = getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects")
        return dialects.get(self.url).quoteIdentifier(column)

    @contextmanager
    def _connection(self, spark: SparkSession) -> Iterator:
        props = spark._jvm.java.util.Properties()
        for key, value in self.properties.items():
            props.setProperty(key, str(value))
        with closing(
            spark._jvm.java.sql.DriverManager.getConnection(self.url, props)
        ) as connection:
            yield connection


def _try_execute_transaction(
    connection, sql: str, params: Iterable[str] = ()
) -> str | None:
    """Execute a statement as one transaction.

    Return None on success, or the message of a data or constraint error. Other errors are raised.
    """
    with closing(connection.prepareStatement(sql)) as statement:
        for index, param in enumerate(params, 1):
            statement.setString(index, param)
        try:
            statement.executeUpdate()
        except Py4JJavaError as error:
            if not (error.java_exception.getSQLState() or "").startswith(
                _DATA_ERROR_SQLSTATE_CLASSES
            ):
                raise
            return error.java_exception.getMessage()
    return None
