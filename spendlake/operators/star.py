"""Gold star schema: one fact row per silver row, four named dimensions and a calendar."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.functions.headers import MONEY_PREFIX
from spendlake.functions.periods import semester, year_start
from spendlake.model import (
    CALENDAR_TABLE,
    DIMENSIONS,
    FACT_TABLE,
    GOLD_DATABASE,
    PERIOD,
    Dimension,
)


def build_named_dimension(silver: DataFrame, dimension: Dimension) -> DataFrame:
    """Return distinct (code, name) pairs, including nulls. A renamed id has multiple rows."""
    pairs = silver.select(dimension.silver_code, dimension.silver_name).distinct()
    return pairs.toDF(dimension.id_column, dimension.name_column)


def build_calendar_dimension(silver: DataFrame) -> DataFrame:
    """Return distinct periods, including invalid ones, with their year start date and semester."""
    periods = silver.select(*PERIOD).distinct()
    return periods.withColumns({"data_ref": year_start(), "semestre": semester()})


def get_measure_columns(silver: DataFrame) -> list[str]:
    return [column for column in silver.columns if column.startswith(MONEY_PREFIX)]


def to_fact(silver: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the period, available dimension ids, measures and `keep` columns from silver."""
    id_exprs = [
        f"{dimension.silver_code} AS {dimension.id_column}"
        for dimension in DIMENSIONS
        if dimension.silver_code in silver.columns
    ]
    return silver.selectExpr(*PERIOD, *id_exprs, *get_measure_columns(silver), *keep)


def unpivot_dimension_ids(fact: DataFrame, *keep: str) -> DataFrame:
    """Unpivot fact rows to (`dimension`, `id`) so all dimensions can be processed in one pass."""
    id_columns = [
        F.col(dimension.id_column).alias(dimension.name) for dimension in DIMENSIONS
    ]
    return fact.unpivot(list(keep), id_columns, "dimension", "id")


def unpivot_dimension_members(silver: DataFrame, *keep: str) -> DataFrame:
    """Unpivot each silver row into one (`dimension`, `id`, `nome`) row per dimension."""
    member_structs = ", ".join(
        f"struct('{dim.name}' AS dimension, {dim.silver_code} AS id, {dim.silver_name} AS nome)"
        for dim in DIMENSIONS
    )
    return silver.selectExpr(f"inline(array({member_structs}))", *keep)


def min_name(column: str) -> Column:
    """Aggregate distinct members to the first non-null name in sort order.

    Spark sorts all input rows to compute a string `min`, and optimizes away a `distinct` before
    a bare `min`. The count preserves the `distinct`, so only the distinct names are sorted.
    """
    return F.when(F.count(column) > 0, F.min(column)).alias(column)


@dataclass(frozen=True)
class Star:
    """Gold tables for reports, loaded from the catalog or derived directly from silver."""

    fact: DataFrame
    calendar: DataFrame
    dimensions: Mapping[Dimension, DataFrame]
    silver: DataFrame | None = None

    @classmethod
    def from_silver(cls, silver: DataFrame) -> "Star":
        dimensions = {
            dimension: build_named_dimension(silver, dimension)
            for dimension in DIMENSIONS
        }
        return cls(
            to_fact(silver), build_calendar_dimension(silver), dimensions, silver
        )

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str = GOLD_DATABASE) -> "Star":
        def read_table(name: str) -> DataFrame:
            return spark.table(f"{database}.{name}")

        dimensions = {
            dimension: read_table(dimension.table) for dimension in DIMENSIONS
        }
        return cls(read_table(FACT_TABLE), read_table(CALENDAR_TABLE), dimensions)

    def names(self, dimension: Dimension) -> DataFrame:
        """Return one name per id. Joining the full dimension would double-count renamed ids."""
        name = min_name(dimension.name_column)
        return self.dimensions[dimension].groupBy(dimension.id_column).agg(name)

    def members(self) -> DataFrame:
        """Return the rows of all named dimensions as (`dimension`, `id`, `nome`)."""
        if self.silver is not None:
            return unpivot_dimension_members(self.silver).distinct()
        member_dfs = (
            df.select(F.lit(dimension.name), "*").toDF("dimension", "id", "nome")
            for dimension, df in self.dimensions.items()
        )
        return reduce(DataFrame.union, member_dfs)
