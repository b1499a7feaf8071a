"""Join helpers for nullable keys and skewed data."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.functions.text import quoted
from spendlake.sources.scratch import checkpoint, checkpoint_and_measure

MAX_PUSHDOWN_KEYS = 1_000

# A key is hot if it accounts for more than 1/N of the rows, where N is this value. There are
# therefore fewer than N hot keys, with fewer than 2N salts in total.
_HOT_KEY_PARTS = 10_000
_BYTES_PER_FIELD = 16

_PAGE_LINES = 256
_STRIPES = 64
_ROWS_PER_BATCH = 50_000


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join. Each join key column appears once in the result."""

    def pack_keys(df: DataFrame) -> DataFrame:
        return df.withColumn("_key", F.struct(*keys)).drop(*keys)

    return (
        pack_keys(left_df)
        .join(pack_keys(right_df), "_key", how)
        .select("_key.*", "*")
        .drop("_key")
    )


def estimate_broadcast_size(columns: Sequence[str]) -> Column:
    """Return an aggregate expression estimating the broadcast size of these columns in bytes."""
    text_bytes = F.octet_length(F.struct(*map(quoted, columns)).cast("string"))
    return F.zeroifnull(F.sum(text_bytes + _BYTES_PER_FIELD * len(columns)))


@dataclass(frozen=True)
class Lookup:
    """A checkpointed table with few rows per key and a size estimate, for joins to skewed data."""

    table: DataFrame
    keys: list[str]
    n_bytes: int

    @classmethod
    def of(cls, table: DataFrame, keys: Sequence[str]) -> "Lookup":
        table, metrics = checkpoint_and_measure(
            table, n_bytes=estimate_broadcast_size(table.columns)
        )
        return cls(table, list(keys), metrics["n_bytes"])

    def join_to(
        self, rows: DataFrame, how: str = "left", same_keys: DataFrame | None = None
    ) -> DataFrame:
        """Perform a "left", "inner", "left_semi" or "left_anti" join with `rows` on the left.

        The lookup table is broadcast only if it fits the session's broadcast threshold. Otherwise
        both sides are shuffled, and each hot key is salted in proportion to its row count. Pass
        `same_keys` to detect hot keys from a cheaper DataFrame with the same key distribution.
        """
        if self.n_bytes <= _get_broadcast_threshold(rows.sparkSession):
            return rows.join(F.broadcast(self.table), self.keys, how)
        hot_keys_df = _find_hot_keys(
            rows if same_keys is None else same_keys, self.keys
        )
        return _join_salted(rows, self.table, self.keys, F.broadcast(hot_keys_df), how)


def join_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with few rows per key."""
    return Lookup.of(table, keys).join_to(rows, how)


def join_lists(rows: DataFrame, lines: DataFrame, key: str) -> DataFrame:
    """Left join `rows` to lists of any length, whose `lines` have a one-based `position` per key.

    Only the first page of each list is replicated as a lookup. The remaining pages are assigned
    round-robin to a fixed number of stripes, and each stripe is joined to each batch of the key's
    rows. Even if many rows share a long list, the join output is spread over many tasks and never
    shuffled. Both inputs are read several times.
    """
    on_first_page = F.col("position") <= _PAGE_LINES
    first_joined_df = join_lookup(rows, lines.filter(on_first_page), [key])
    overflow_df = lines.filter(~on_first_page)
    if overflow_df.isEmpty():
        return first_joined_df
    overflow_df = overflow_df.withColumn(
        "_page", F.expr(f"(position - 1) div {_PAGE_LINES} - 1")
    )
    stripe_counts_df = overflow_df.groupBy(key).agg(
        F.expr(f"least(max(_page) + 1, {_STRIPES}) AS _stripes")
    )
    batch_counts_df = rows.groupBy(key).agg(
        F.ceil(F.count("*") / _ROWS_PER_BATCH).alias("_batches")
    )
    counts_lookup = Lookup.of(stripe_counts_df.join(batch_counts_df, key), [key])

    join_keys = [key, "_stripe", "_batch"]
    line_struct = F.struct(*lines.drop(key).columns)
    # Set the partition count explicitly, or AQE would coalesce partitions because the input is small.
    n_partitions = max(_STRIPES, rows.sparkSession.sparkContext.defaultParallelism)
    pages_df = (
        counts_lookup.join_to(overflow_df, "inner")
        .withColumn("_stripe", F.col("_page") % _STRIPES)
        .withColumn("_batch", F.expr("explode(sequence(0, _batches - 1))"))
        .repartition(n_partitions, *join_keys)
        .groupBy(*join_keys, "_page")
        .agg(F.collect_list(line_struct).alias("_lines"))
    )
    replicated_df = (
        counts_lookup.join_to(rows, "inner")
        .withColumn("_batch", F.pmod(F.xxhash64(*rows.columns), "_batches"))
        .withColumn("_stripe", F.expr("explode(sequence(0, _stripes - 1))"))
        .repartition(n_partitions, *join_keys)
    )
    overflow_joined_df = pages_df.join(replicated_df.hint("merge"), join_keys).select(
        *rows.columns, F.inline("_lines")
    )
    return first_joined_df.unionByName(overflow_joined_df)


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").lower()
    number, unit = re.fullmatch(r"\s*(-?\d+)([kmgtp]?)b?\s*", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def _find_hot_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Return the hot keys, always fewer than `_HOT_KEY_PARTS`, with salt counts in `_salts`."""
    counts_df, metrics = checkpoint_and_measure(
        rows.groupBy(*keys).count(), rows=F.sum("count")
    )
    rows_per_salt = (metrics["rows"] or 0) // _HOT_KEY_PARTS + 1
    n_salts = F.ceil(F.col("count") / rows_per_salt).alias("_salts")
    return checkpoint(counts_df.select(*keys, n_salts).filter("_salts > 1"))


def _join_salted(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    hot_keys_df: DataFrame,
    how: str,
) -> DataFrame:
    """Join with hot keys salted by partition ID, which unlike a random salt is stable on retry."""
    salted_rows_df = rows.join(hot_keys_df, keys, "left").withColumn(
        "_salt", F.expr("spark_partition_id() % coalesce(_salts, 1)")
    )
    salted_lookup_df = lookup_df.join(hot_keys_df, keys, "left").withColumn(
        "_salt", F.expr("explode(sequence(0, coalesce(_salts, 1) - 1))")
    )
    joined_df = salted_rows_df.join(
        salted_lookup_df.drop("_salts").hint("merge"), [*keys, "_salt"], how
    )
    return joined_df.drop("_salt", "_salts")


def filter_by_batch_keys(
    existing_df: DataFrame, batch: DataFrame, key: str
) -> DataFrame:
    """Return the existing rows whose `key` occurs in the batch, using predicate pushdown.

    This lets Parquet skip data that a small batch cannot match. Above `MAX_PUSHDOWN_KEYS` distinct
    keys, a range filter is pushed down instead of an IN list, followed by a semi join.
    """
    keys_df = batch.select(key).distinct()
    key_values = [value for (value,) in keys_df.take(MAX_PUSHDOWN_KEYS + 1)]
    if len(key_values) <= MAX_PUSHDOWN_KEYS:
        return existing_df.filter(F.col(key).isin(key_values))
    keys_df, bounds = checkpoint_and_measure(
        keys_df, least=F.min(key), greatest=F.max(key)
    )
    in_range_df = existing_df.filter(
        F.col(key).between(bounds["least"], bounds["greatest"])
    )
    return join_lookup(in_range_df, keys_df, [key], "left_semi")
