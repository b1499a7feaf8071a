"""Validate that a statement is a read-only query on the published schema, without running it.

Validation uses Spark's own parser and analyzer, so comments, literals and nesting cannot bypass
it. `spark.sql` executes commands eagerly, so the statement must first parse as a query.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from spendlake.model import GOLD_DATABASE, GOLD_SCHEMAS
from spendlake.service.dialect import to_spark_sql
from spendlake.session import create_isolated_session

DEFAULT_LIMIT = 100

_SESSION_SETTINGS = {
    "spark.sql.runSQLOnFiles": "false",
    "spark.sql.variable.substitute": "false",
    "spark.sql.optimizer.disableHints": "true",
    "spark.sql.caseSensitive": "false",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
    "spark.sql.session.timeZone": "UTC",
}

# Spark plan nodes and expressions that the validator matches by class name.
_CATALYST_PACKAGE_PREFIX = "org.apache.spark.sql.catalyst."
_TABLE_SCAN = "org.apache.spark.sql.execution.datasources.LogicalRelation"
_ALLOWED_SOURCE_NODES = {
    "OneRowRelation",
    "LocalRelation",
    "ResolvedInlineTable",
    "CTERelationRef",
    "UnionLoopRef",
}
_CODE_EXECUTION_NODES = {
    "CallMethodViaReflection",
    "TryReflect",
    "ScriptTransformation",
    "ScalaUDF",
    "PythonUDF",
}
_FILE_METADATA_NODES = {"InputFileName", "InputFileBlockStart", "InputFileBlockLength"}
_LIMIT_NODES = {"GlobalLimit", "LimitAll"}


class QueryRefusedError(Exception):
    """The statement is not exactly one valid read-only query on the published schema."""


def summarize_error(error: BaseException) -> str:
    """Return the first line of the error, without the plan or stack trace that Spark appends."""
    cause = getattr(error, "java_exception", None)
    message = str(error) if cause is None else cause.toString()
    return message.strip().partition("\n")[0] or type(error).__name__


@dataclass(frozen=True)
class ValidatedQuery:
    """A query that passed validation and has not been executed yet."""

    result: DataFrame
    has_own_limit: bool

    def limited(self, limit: int | None = DEFAULT_LIMIT) -> DataFrame:
        """Return the result, capped at `limit` rows unless the outermost query has a LIMIT."""
        return (
            self.result
            if self.has_own_limit or limit is None
            else self.result.limit(limit)
        )


class QueryValidator:
    """Validates statements in an isolated session without the caller's temporary views or UDFs."""

    def __init__(self, spark: SparkSession, database: str = GOLD_DATABASE):
        self.session = create_isolated_session(spark, _SESSION_SETTINGS)
        self.session.catalog.setCurrentDatabase(database)
        self._caller = spark
        self._published = {(database.lower(), table) for table in GOLD_SCHEMAS}

    def refresh(self) -> None:
        """Invalidate cached gold table metadata, since jobs write from another session."""
        for table in GOLD_SCHEMAS:
            if self.session.catalog.tableExists(table):
                self.session.catalog.refreshTable(table)

    def check(self, statement: str) -> ValidatedQuery:
        """Validate the statement and return a runnable query, or raise `QueryRefusedError`."""
        try:
            statement = to_spark_sql(statement)
            has_own_limit = self._parse_as_query(statement)
            result_df = self.session.sql(statement)
            plan = json.loads(result_df._jdf.queryExecution().analyzed().toJSON())
        except Exception as error:
            raise QueryRefusedError(summarize_error(error)) from error
        for node in _walk_plan(plan):
            if violation := self._objection(node):
                raise QueryRefusedError(violation)
        return ValidatedQuery(result_df, has_own_limit)

    def _parse_as_query(self, statement: str) -> bool:
        """Raise unless the statement is a single query; return whether it has a top-level LIMIT.

        `parseQuery` rejects a trailing semicolon. Once `parsePlan` has confirmed there is only one
        statement, replacing all semicolons with spaces cannot change the statement type.
        """
        parser = self.session._jsparkSession.sessionState().sqlParser()
        with self._own_settings():
            parser.parsePlan(statement)
            plan = parser.parseQuery(statement.replace(";", " "))
        while plan.nodeName() in ("UnresolvedWith", "WithWindowDefinition"):
            plan = plan.child()
        return plan.nodeName() in _LIMIT_NODES

    @contextmanager
    def _own_settings(self) -> Iterator[None]:
        """Temporarily activate the isolated session.

        The parser reads its settings from the thread's active session.
        """
        session_class = getattr(
            self.session._jvm, "org.apache.spark.sql.classic.SparkSession"
        )
        session_class.setActiveSession(self.session._jsparkSession)
        try:
            yield
        finally:
            session_class.setActiveSession(self._caller._jsparkSession)

    def _objection(self, node: dict) -> str | None:
        node_type = node["class"].rpartition(".")[2]
        if node["class"] == _TABLE_SCAN:
            identifier = (node.get("catalogTable") or {}).get("identifier", {})
            name = identifier.get("database"), identifier.get("table")
            return (
                None
                if name in self._published
                else f"{name[0]}.{name[1]} is not published"
            )
        if node_type in _CODE_EXECUTION_NODES or not node["class"].startswith(
            _CATALYST_PACKAGE_PREFIX
        ):
            return f"The statement calls code outside SQL ({node_type})"
        if node_type in _FILE_METADATA_NODES or (
            node_type == "AttributeReference" and node["name"] == "_metadata"
        ):
            return "The statement asks for the files behind a table"
        is_source = ".plans.logical." in node["class"] and node["num-children"] == 0
        if node_type == "View" or (
            is_source and node_type not in _ALLOWED_SOURCE_NODES
        ):
            return f"The statement reads something that is not a published table ({node_type})"
        return None


def _walk_plan(plan: object) -> Iterator[dict]:
    """Yield every operator and expression in a JSON query plan, including subqueries."""
    stack = [plan]
    while stack:
        item = stack.pop()
        if isinstance(item, list):
            stack.extend(item)
        elif isinstance(item, dict):
            stack.extend(item.values())
            if "class" in item:
                yield item
