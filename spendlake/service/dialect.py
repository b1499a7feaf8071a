"""Rewrite standard SQL syntax that Spark does not support, and default to NULLS LAST ordering.

Literals, quoted identifiers and comments are masked first so their contents are not treated as SQL.
Validation runs on the rewritten statement, so it does not depend on these rewrites being correct.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import pairwise

_MAX_REWRITE_LENGTH = 1 << 20

_MASKED_TEXT_PATTERN = re.compile(
    r"""(?P<comment>--[^\n]*|/\*(?>/\*.*?\*/|.)*?\*/)|'(?:[^']|'')*'|"(?:[^"]|"")*"|`[^`]*`|\0""",
    re.DOTALL,
)
_FETCH_PATTERN = r"FETCH\s+(?:FIRST|NEXT)\s+(?:(?P<n>\d+)\s+)?ROWS?\s+ONLY"
_REWRITE_RULES = {
    rf"(?:(?P<offset>OFFSET\s+\d+)\s+(?:ROWS?\s+)?)?{_FETCH_PATTERN}": (
        lambda match: f"LIMIT {match['n'] or 1} {match['offset'] or ''}"
    ),
    r"(OFFSET\s+\d+)\s+ROWS?": r"\1",
    r"DOUBLE\s+PRECISION": "DOUBLE",
    r"CHAR(?:ACTER)?\s+VARYING": "VARCHAR",
    r"AS\s+VARCHAR(?=\s*\))": "AS STRING",
    r"(?=\w*[^\W\x00-\x7F])\w+": r"`\g<0>`",
}
_QUANTIFIER_PATTERN = re.compile(r"(?i)(<>|!=|<=|>=|=|<|>)\s*(ALL|ANY|SOME)\s*(?=\()")
_OPERAND_BOUNDARY_TOKENS = set(
    "( , SELECT DISTINCT WHERE HAVING ON BY AND OR NOT WHEN THEN ELSE".split()
)
_NESTING_DELTAS = {"(": 1, "CASE": 1, ")": -1, "END": -1}
_SORT_KEY_BOUNDARY_PATTERN = re.compile(
    r"(?i)(?P<nulls>\bNULLS\s+(?:FIRST|LAST)\s*)?(?P<border>[(),;]|\|>|\Z"
    r"|(?<![\w.])(?:LIMIT|OFFSET|WINDOW|ROWS|RANGE)\b(?=\s*+(?!(?:ASC|DESC|NULLS|LIMIT)\b)[\w(]))"
)


def _tokenize(sql: str, start: int, end: int) -> Iterable[re.Match]:
    return re.compile(r"[(),]|[\w.]+").finditer(sql, start, end)


def _skip_parentheses(sql: str, start: int) -> int:
    depth = 0
    for token in _tokenize(sql, start, len(sql)):
        depth += (token[0] == "(") - (token[0] == ")")
        if depth == 0:
            return token.end()
    raise ValueError("A parenthesis is left open")


def _find_operand_start(sql: str, end: int) -> int:
    depth = 0
    for token in reversed(list(_tokenize(sql, 0, end))):
        if depth == 0 and token[0].upper() in _OPERAND_BOUNDARY_TOKENS:
            return token.end()
        depth += _NESTING_DELTAS.get(token[0].upper(), 0)
    return 0


def _build_quantified_comparison(
    operand: str, operator: str, is_all: bool, subquery: str
) -> str:
    """Express an ANY/ALL comparison with IN or MIN/MAX, handling empty subqueries and nulls."""

    def build_scalar_subquery(aggregate: str) -> str:
        return f"(SELECT {aggregate} FROM {subquery} AS quantified (v))"

    identity, logical_op = ("TRUE", " AND ") if is_all else ("FALSE", " OR ")
    predicates = [
        f"{operand} {operator} {build_scalar_subquery(bound)}"
        for bound in ("MIN(v)", "MAX(v)")
    ]
    if operator == ("<>" if is_all else "="):
        in_branch = f"WHEN ({operand}) IN {subquery} THEN NOT {identity}"
        predicates = [
            f"CASE {in_branch} WHEN ({operand}) IS NOT NULL THEN {identity} END"
        ]
    predicates.append(
        build_scalar_subquery(f"CASE WHEN COUNT(v) = COUNT(*) THEN {identity} END")
    )
    if is_all:
        return f" ({logical_op.join(predicates)} OR {build_scalar_subquery('COUNT(*)')} = 0)"
    return f" (({logical_op.join(predicates)}) AND {build_scalar_subquery('COUNT(*)')} > 0)"


def _rewrite_quantifiers(sql: str) -> str:
    while match := _QUANTIFIER_PATTERN.search(sql):
        operator = match[1].replace("!=", "<>")
        is_all = match[2].upper() == "ALL"
        start = _find_operand_start(sql, match.start())
        end = _skip_parentheses(sql, match.end())
        operand = sql[start : match.start()]
        subquery = sql[match.end() : end]
        subquery = _rewrite_quantifiers(subquery)
        sql = (
            sql[:start]
            + _build_quantified_comparison(operand, operator, is_all, subquery)
            + sql[end:]
        )
        if len(sql) > _MAX_REWRITE_LENGTH:
            raise ValueError("The statement nests too many comparisons with ANY or ALL")
    return sql


def _rewrite_computed_values(sql: str) -> str:
    """Rewrite VALUES lists with function calls, which Spark would evaluate during validation."""
    for match in reversed(list(re.finditer(r"(?i)\bVALUES\s*(?=\()", sql))):
        rows, end = [], match.end()
        while separator := re.compile(r"\s*,\s*(?=\()" if rows else "").match(sql, end):
            end = _skip_parentheses(sql, separator.end())
            rows.append(sql[separator.end() : end])
        if any("(" in row[1:] for row in rows):
            structs = ", ".join(f"struct{row}" for row in rows)
            sql = f"{sql[: match.start()]}(SELECT inline(array({structs}))){sql[end:]}"
    return sql


def _find_keys_without_null_ordering(sql: str) -> Iterator[int]:
    """Yield the end offset of each ORDER BY key that has no NULLS FIRST or NULLS LAST."""
    for order_by in re.finditer(r"(?i)\bORDER\s+BY\b", sql):
        depth = 0
        for match in _SORT_KEY_BOUNDARY_PATTERN.finditer(sql, order_by.end()):
            boundary = match["border"]
            if depth == 0 and boundary != "(":
                if not match["nulls"]:
                    yield match.start()
                if boundary != ",":
                    break
            depth += (boundary == "(") - (boundary == ")")


def _add_nulls_last(sql: str) -> str:
    """Add NULLS LAST to sort keys that have no explicit null ordering.

    Spark sorts nulls first in ascending order, which would put them in the reply's first row.
    """
    offsets = [0, *sorted(_find_keys_without_null_ordering(sql)), len(sql)]
    return " NULLS LAST ".join(sql[start:end] for start, end in pairwise(offsets))


def to_spark_sql(statement: str) -> str:
    """Translate a standard SQL statement to equivalent Spark SQL."""
    masked_tokens: list[str] = []

    def mask_token(match: re.Match) -> str:
        # Backslashes are literal in standard SQL, but Spark treats them as escape characters.
        masked_tokens.append(
            match[0].replace("\\", "\\\\") if match[0][0] == "'" else match[0]
        )
        return " " if match["comment"] else f"\0{len(masked_tokens) - 1}\0"

    sql = _MASKED_TEXT_PATTERN.sub(mask_token, statement)
    # Spark's LIKE needs a second level of escaping, unless it has an explicit ESCAPE clause.
    for index in map(int, re.findall(r"(?i)\bI?LIKE\s*\0(\d+)\0(?!\s*ESCAPE\b)", sql)):
        masked_tokens[index] = masked_tokens[index].replace("\\", "\\\\")
    for pattern, replacement in _REWRITE_RULES.items():
        sql = re.sub(rf"(?i)\b{pattern}\b", replacement, sql)
    sql = _rewrite_quantifiers(_rewrite_computed_values(_add_nulls_last(sql)))
    return re.sub(r"\0(\d+)\0", lambda match: masked_tokens[int(match[1])], sql)
