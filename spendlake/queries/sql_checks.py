"""Independent DuckDB SQL reference implementations of the named queries.

`sql/<query>.sql` reads the export's tables as views of the same names. It may also reference the
CTEs in `sql/shared` and the `typed(<relation>)` macro, which casts raw rows to the silver schema.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_TYPED_MACRO_PATTERN = re.compile(r"typed\((\w+)\)")


def _read(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def has_sql(query_name: str) -> bool:
    return (_SQL_DIR / f"{query_name}.sql").exists()


def load_query_sql(query_name: str) -> str:
    """Load the query's reference SQL as a single self-contained statement."""
    return prepend_shared_ctes(_read(query_name))


def prepend_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs referenced directly or transitively, and expand `typed` macros."""
    ctes: dict[str, str] = {}

    def expand(sql: str) -> str:
        for name in re.findall(r"(?:FROM |JOIN |typed\()(\w+)\b(?!\()", sql):
            if name not in ctes and has_sql(f"shared/{name}"):
                ctes[name] = expand(_read(f"shared/{name}"))
        cast_sql = _read("shared/typed")
        return _TYPED_MACRO_PATTERN.sub(
            lambda match: f"(WITH raw AS (FROM {match[1]})\n{cast_sql})", sql
        )

    body = expand(statement)
    definitions = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{body})" if ctes else body
