"""Serve a request log in batch.

Spark plans SQL on the driver, so each distinct statement is submitted once from there, with
bounded concurrency. Statements that differ only in formatting or aliases share one execution.
Requests and result rows stay on the executors, where the outcomes are joined back to the requests.
"""

import logging
from collections.abc import Callable, Sequence
from itertools import batched
from threading import Lock
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendlake.operators.joins import join_lookup
from spendlake.service.desk import (
    COMPLETED,
    MISSING,
    MISSING_STATEMENT_MESSAGE,
    TIMED_OUT,
    StatementOutcome,
    QuestionDesk,
    first_row_text,
)
from spendlake.service.guard import DEFAULT_LIMIT, ValidatedQuery
from spendlake.service.messages import reply, row_texts
from spendlake.service.requests import (
    requests_all_rows,
    deduplicate_requests,
    extract_statement_column,
)
from spendlake.session import map_concurrently
from spendlake.sources.parquet import parquet_writer, read_parquet
from spendlake.sources.scratch import make_scratch_path

_log = logging.getLogger(__name__)

STATEMENT_BATCH_SIZE = 2_000

_OUTCOME_SCHEMA = "statement string, status string, problem string"

# `monotonically_increasing_id` stores the row number within a partition in its lower 33 bits.
_PARTITION_ID_STRIDE = 1 << 33


class _Plan:
    """A hashable key for deduplicating queries with semantically equivalent plans."""

    def __init__(self, query: ValidatedQuery):
        self._query = query
        self._hash = query.result.semanticHash()

    def __hash__(self) -> int:
        return self._hash

    def __eq__(self, other: "_Plan") -> bool:
        left, right = self._query, other._query
        same_limit_rule = left.has_own_limit == right.has_own_limit
        return same_limit_rule and left.result.sameSemantics(right.result)


def execute_statements(
    service: QuestionDesk,
    statements: Sequence[str],
    action: Callable[[ValidatedQuery], object],
) -> dict[str, StatementOutcome]:
    """Validate all statements, run each distinct plan once and return outcomes by statement."""
    canonical_by_plan: dict[_Plan, str] = {}
    canonical_by_statement: dict[str, str] = {}
    lock = Lock()

    def execute_statement(statement: str) -> StatementOutcome:
        def run_once_per_plan(query: ValidatedQuery) -> object:
            plan = _Plan(query)
            with lock:
                canonical_by_statement[statement] = canonical_by_plan.setdefault(
                    plan, statement
                )
            return (
                action(query)
                if canonical_by_statement[statement] == statement
                else None
            )

        outcome = service.attempt(statement, run_once_per_plan)
        if outcome.status == TIMED_OUT:
            _log.warning("%s: %.200s", outcome.problem, statement)
        return outcome

    results = map_concurrently(
        service.spark, execute_statement, statements, service.workers
    )
    outcomes = dict(zip(statements, results, strict=True))
    return {
        statement: outcomes[canonical_by_statement.get(statement, statement)]
        for statement in statements
    }


def _execute_logged_statements(
    service: QuestionDesk,
    log_df: DataFrame,
    action: Callable[[ValidatedQuery], object],
    value_type: str,
) -> DataFrame:
    """Run each distinct `statement` in the log and store its `status`, `problem` and `value`."""
    spark = service.spark
    scratch_path = make_scratch_path(service.spark, "outcomes")
    schema = StructType.fromDDL(f"{_OUTCOME_SCHEMA}, value {value_type}")
    statements_df = (
        log_df.select(extract_statement_column("parameters").alias("statement"))
        .distinct()
        .dropna()
    )

    service.guard.refresh()
    paths = []
    for batch in batched(statements_df.toLocalIterator(), STATEMENT_BATCH_SIZE):
        outcomes = execute_statements(service, [row.statement for row in batch], action)
        records = [
            {"statement": sql, **outcome._asdict()} for sql, outcome in outcomes.items()
        ]
        paths.append(f"{scratch_path}/{len(paths)}")
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        parquet_writer(spark.createDataFrame(table, schema).coalesce(1)).save(paths[-1])
    return read_parquet(spark, schema, paths)


def _count_rows(df: DataFrame) -> int:
    """Count rows while evaluating every column, since a plain count would hide runtime errors."""
    return row_texts(df).agg(F.count("*"), F.max(F.octet_length("row_text"))).first()[0]


def validate_requests(service: QuestionDesk, log_df: DataFrame) -> DataFrame:
    """Label each request's statement 'allowed', 'refused' or 'missing' without running it."""
    outcomes_df = _execute_logged_statements(
        service, log_df, lambda query: None, "string"
    )
    return join_lookup(
        deduplicate_requests(log_df), outcomes_df, ["statement"]
    ).selectExpr(
        "request_id",
        "statement",
        f"nvl2(status, if(status = '{COMPLETED}', 'allowed', 'refused'), '{MISSING}') AS verdict",
        "problem AS reason",
    )


def answer_requests(service: QuestionDesk, log_df: DataFrame) -> DataFrame:
    """Return a reply per request: the first result row, an empty-result message or an error."""
    outcomes_df = _execute_logged_statements(service, log_df, first_row_text, "string")
    reply_col = F.struct(*reply(F.col("value"), F.col("problem"))).alias("reply")
    missing_statement_reply = F.struct(
        *reply(F.lit(""), F.lit(MISSING_STATEMENT_MESSAGE))
    )
    return (
        join_lookup(
            deduplicate_requests(log_df),
            outcomes_df.select("statement", reply_col),
            ["statement"],
        )
        .withColumn("reply", F.coalesce("reply", missing_statement_reply))
        .select("request_id", "reply.*")
    )


def count_delivered_rows(
    service: QuestionDesk, log_df: DataFrame, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return the limit rule and delivered row count for each successful request.

    Statements are evaluated in full, so a failure past the row limit does not depend on which other
    requests share the statement. Statements that time out are logged and omitted from the output.
    """

    def compute_result_stats(query: ValidatedQuery) -> tuple[bool, int]:
        return query.has_own_limit, _count_rows(query.result)

    all_rows_requested = requests_all_rows("input_text")
    outcomes_df = _execute_logged_statements(
        service, log_df, compute_result_stats, "struct<own: boolean, n_rows: bigint>"
    )
    completed_df = outcomes_df.where(F.col("status") == COMPLETED).select(
        "statement", "value.*"
    )
    requests_df = deduplicate_requests(log_df, all_rows_requested.alias("wants_all"))
    return join_lookup(requests_df, completed_df, ["statement"], "inner").selectExpr(
        "request_id",
        "CASE WHEN own THEN 'own' WHEN wants_all THEN 'all' ELSE 'default' END AS limit_rule",
        f"if(own OR wants_all, n_rows, least(n_rows, {limit:d})) AS n_rows",
    )


def build_execution_report(service: QuestionDesk, log_df: DataFrame) -> DataFrame:
    """Run each statement in full and report the outcome per request.

    The `status` is 'completed' with `n_rows`, or else 'timed_out', 'failed', 'refused' or
    'missing' with a `detail`.
    """

    def count_result_rows(query: ValidatedQuery) -> int:
        return _count_rows(query.result)

    outcomes_df = _execute_logged_statements(
        service, log_df, count_result_rows, "bigint"
    )
    return join_lookup(deduplicate_requests(log_df), outcomes_df, ["statement"]).select(
        "request_id",
        "statement",
        F.coalesce("status", F.lit(MISSING)).alias("status"),
        F.col("value").alias("n_rows"),
        F.nvl2("statement", "problem", F.lit(MISSING_STATEMENT_MESSAGE)).alias(
            "detail"
        ),
    )


def export_results(
    service: QuestionDesk, log_df: DataFrame, output_path: str
) -> DataFrame:
    """Write the full result of each distinct statement; return all rows with their `position`.

    Each result keeps the partitioning of its sort. Rows are numbered within each partition on
    write, then offset by the row counts of the preceding partitions on read.
    """

    def write_result(query: ValidatedQuery) -> str:
        result_id = f"r{uuid4().hex}"
        numbered_df = row_texts(query.result).withColumn(
            "row_id", F.monotonically_increasing_id()
        )
        parquet_writer(numbered_df).save(f"{output_path}/rows/result_id={result_id}")
        return result_id

    outcomes_df = _execute_logged_statements(service, log_df, write_result, "string")
    index_df = outcomes_df.withColumnRenamed("value", "result_id")
    parquet_writer(index_df).mode("append").save(f"{output_path}/statements")

    completed_df = index_df.where(F.col("status") == COMPLETED).select(
        "result_id", "statement"
    )
    paths = [] if completed_df.isEmpty() else [f"{output_path}/rows"]
    stored_df = read_parquet(
        service.spark, "row_text string, row_id bigint, result_id string", paths
    )
    rows_df = stored_df.withColumn("part", F.expr(f"row_id div {_PARTITION_ID_STRIDE}"))
    cumulative_count = F.sum("count").over(
        Window.partitionBy("result_id").orderBy("part")
    )
    offsets_df = (
        rows_df.groupBy("result_id", "part")
        .count()
        .select(
            "result_id",
            "part",
            (cumulative_count - F.col("count")).alias("rows_before"),
        )
        .join(completed_df, "result_id")
    )
    return join_lookup(rows_df, offsets_df, ["result_id", "part"], "inner").selectExpr(
        "statement",
        f"rows_before + row_id % {_PARTITION_ID_STRIDE} + 1 AS position",
        "row_text",
    )
