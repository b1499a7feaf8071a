"""Run ad-hoc statements on the gold tables with validation, a timeout and error handling."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.model import GOLD_DATABASE
from spendlake.service.deadline import TIME_LIMIT_SECONDS, run_with_timeout
from spendlake.service.guard import (
    DEFAULT_LIMIT,
    ValidatedQuery,
    QueryValidator,
    QueryRefusedError,
    summarize_error,
)
from spendlake.service.messages import reply, row_texts
from spendlake.service.requests import STATEMENT_PARAMETER, extract_statement

COMPLETED = "completed"
REFUSED = "refused"
FAILED = "failed"
TIMED_OUT = "timed_out"
MISSING = "missing"

MISSING_STATEMENT_MESSAGE = (
    f"The request has no parameter '{STATEMENT_PARAMETER}' with a statement"
)


class StatementOutcome(NamedTuple):
    """A statement's final status, with a `value` on success or an error message in `problem`."""

    status: str
    problem: str | None = None
    value: object = None


class Answer(NamedTuple):
    """The reply to a request. `status` is 'found', 'empty' or 'error'."""

    status: str
    message: str
    detail: str | None

    @property
    def text(self) -> str:
        return f"{self.message} {self.detail}" if self.detail else self.message


def first_row_text(query: ValidatedQuery) -> str | None:
    """Return the first row as text, or None. Fetching only one row avoids a full sort."""
    rows = row_texts(query.result.limit(1)).collect()
    return rows[0].row_text if rows else None


class QuestionDesk:
    """Runs statements on the registered gold tables, up to `workers` at a time."""

    def __init__(
        self,
        spark: SparkSession,
        database: str = GOLD_DATABASE,
        time_limit: float | None = TIME_LIMIT_SECONDS,
        workers: int = 8,
    ):
        self.spark = spark
        self.database = database
        self.guard = QueryValidator(spark, database)
        self.time_limit = time_limit
        self.workers = workers

    def query(self, statement: str, limit: int | None = DEFAULT_LIMIT) -> DataFrame:
        """Return a lazy DataFrame, capped at `limit` rows unless the statement has its own LIMIT.

        Raises `QueryRefusedError` if validation fails.
        """
        self.guard.refresh()
        return self.guard.check(statement).limited(limit)

    def attempt(
        self, statement: str | None, action: Callable[[ValidatedQuery], object]
    ) -> StatementOutcome:
        """Validate the statement and run `action` on it, both within the time limit.

        Errors are reported in the outcome instead of being raised.
        """
        if statement is None:
            return StatementOutcome(MISSING, MISSING_STATEMENT_MESSAGE)
        try:
            value = run_with_timeout(
                self.spark, self.time_limit, lambda: action(self.guard.check(statement))
            )
        except QueryRefusedError as error:
            return StatementOutcome(REFUSED, str(error))
        except TimeoutError as error:
            return StatementOutcome(TIMED_OUT, str(error))
        except Exception as error:
            return StatementOutcome(FAILED, summarize_error(error))
        return StatementOutcome(COMPLETED, value=value)

    def answer(self, request: Mapping) -> Answer:
        """Run the statement in the request's `parameters` and reply with its first row."""
        self.guard.refresh()
        outcome = self.attempt(
            extract_statement(request.get("parameters")), first_row_text
        )
        text_cols = (
            F.lit(text).cast("string") for text in (outcome.value, outcome.problem)
        )
        return Answer(*self.spark.sql("VALUES (0)").select(*reply(*text_cols)).first())
