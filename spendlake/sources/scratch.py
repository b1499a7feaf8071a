"""Store intermediate results in the cluster's shared folder so they survive executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from spendlake.session import is_local, session_settings
from spendlake.sources.parquet import parquet_writer, read_parquet

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not is_local(sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="spendlake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/spendlake-{label}-{uuid4().hex}"


def materialize_to_parquet(rows: DataFrame, label: str) -> DataFrame:
    """Write rows as Parquet to a new scratch folder and read them back.

    The write's shuffle files are never reused, so immediate shuffle cleanup is enabled.
    """
    path = make_scratch_path(rows.sparkSession, label)
    with session_settings(rows.sparkSession, {_SHUFFLE_CLEANUP_SETTING: "true"}):
        parquet_writer(rows).save(path)
    return read_parquet(rows.sparkSession, rows.schema, [path])


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint rows so that reuse gives stable results without rescanning the source."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_and_measure(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint rows and collect aggregate metrics in the same pass."""
    observation = Observation()
    aliased_metrics = (metric.alias(name) for name, metric in metrics.items())
    return checkpoint(rows.observe(observation, *aliased_metrics)), observation.get
