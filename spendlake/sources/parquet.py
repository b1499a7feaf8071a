"""Parquet read and write settings shared by all layers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType


def read_parquet(
    spark: SparkSession,
    schema: StructType | str,
    paths: Sequence[str],
    base_path: str | None = None,
) -> DataFrame:
    """Read zero or more Parquet folders, discovering partition columns under `base_path`."""
    if not paths:
        return create_empty_df(spark, schema)
    reader = spark.read.schema(schema)
    return (reader.option("basePath", base_path) if base_path else reader).parquet(
        *paths
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def parquet_writer(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrameWriter:
    """Return a Parquet writer that omits _SUCCESS markers, which can confuse catalog crawlers."""
    writer = df.write.format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
