"""Write job reports to Parquet and log the first few findings."""

import logging
from uuid import uuid4

from pyspark.sql import Column, DataFrame

from spendlake.sources.parquet import parquet_writer

log = logging.getLogger(__name__)

_MAX_LOGGED_FINDINGS = 20


def store_report(report_df: DataFrame, base_path: str, warn_if: Column) -> str:
    """Write the report to a new subfolder and return its path."""
    path = f"{base_path}/{uuid4().hex}"
    parquet_writer(report_df).save(path)
    stored_df = report_df.sparkSession.read.schema(report_df.schema).parquet(path)
    findings = stored_df.filter(warn_if).take(_MAX_LOGGED_FINDINGS + 1)
    for finding in findings[:_MAX_LOGGED_FINDINGS]:
        log.warning("%s", finding.asDict())
    if len(findings) > _MAX_LOGGED_FINDINGS:
        log.warning("There are more findings; all are in %s", path)
    return path
