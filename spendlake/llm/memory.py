"""Limit memory use in Python workers, which run outside the executor heap and outlive tasks."""

import pyarrow as pa
from pyspark.sql import SparkSession

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 2 MB, unless the session already configures a size.

    Each task holds several off-heap copies of a batch, and Spark's default is 64 MB.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, "2m")


def release_freed_memory() -> None:
    """Return unused memory to the OS, since Arrow and NumPy cannot reuse what the other freed."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
