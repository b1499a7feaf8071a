"""Time out and cancel Spark jobs without affecting other jobs in the session."""

from collections.abc import Callable
from concurrent.futures import Future, wait
from itertools import cycle
from threading import Thread
from uuid import uuid4

from pyspark import InheritableThread
from pyspark.sql import SparkSession

TIME_LIMIT_SECONDS = 30.0

_CANCEL_INTERVAL_SECONDS = 0.1

# The fair scheduler shares cores between pools but runs jobs FIFO within a pool. Pools are never
# removed, so a fixed set is reused round-robin.
_SCHEDULER_POOLS = cycle([f"statements-{number}" for number in range(32)])


def run_with_timeout[Result](
    spark: SparkSession, timeout_seconds: float | None, func: Callable[[], Result]
) -> Result:
    """Return the result of `func`, or raise `TimeoutError` as soon as the timeout expires.

    A query can launch several jobs, so cancellation repeats in the background until `func` exits.
    A task computing a large cross join may ignore the interrupt. On a cluster, Spark's task reaper
    then kills its executor, while a local session has to wait for the task to finish.
    """
    sc = spark.sparkContext
    job_tag = f"spendlake-{uuid4().hex}"
    future: Future[Result] = Future()

    def run_with_job_tag() -> None:
        sc.addJobTag(job_tag)
        sc.setInterruptOnCancel(True)
        sc.setLocalProperty("spark.scheduler.pool", next(_SCHEDULER_POOLS))
        try:
            future.set_result(func())
        except Exception as error:
            future.set_exception(error)

    def cancel_until_done() -> None:
        while not future.done():
            sc.cancelJobsWithTag(job_tag)
            wait([future], _CANCEL_INTERVAL_SECONDS)

    InheritableThread(run_with_job_tag, session=spark, daemon=True).start()
    if wait([future], timeout_seconds).done:
        return future.result()
    Thread(target=cancel_until_done, daemon=True).start()
    raise TimeoutError(
        f"The statement was ended at the time limit of {timeout_seconds:g} seconds"
    )
