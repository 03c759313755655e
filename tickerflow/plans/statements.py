"""DuckDB SQL reference implementations of the named queries, used to validate their results.

Each statement references the input tables by name. It may also use the CTEs in ``sql/shared`` by declaring
them on its first line: ``-- uses: <name>, <name>``.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_USES_PATTERN = re.compile(r"\A-- uses: (.*)\n")


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL statement."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    )


def load_statement(query_name: str) -> str:
    """Load a query's SQL as a single self-contained statement."""
    return _prepend_ctes((_SQL_DIR / f"{query_name}.sql").read_text(encoding="utf-8"))


def load_exact_statement(query_name: str) -> str:
    """Load the ``sql/exact`` statement that computes reference values for an approximate or nondeterministic query."""
    return load_statement(f"exact/{query_name}")


def _prepend_ctes(sql: str) -> str:
    """Prepend a ``WITH`` clause defining the shared CTEs that ``sql`` uses, if any."""
    ctes = _collect_ctes(sql, {})
    if not ctes:
        return sql
    definitions = ",\n".join(
        f"{cte_name} AS (\n{cte_sql})" for cte_name, cte_sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{sql})"


def _collect_ctes(sql: str, ctes: dict[str, str]) -> dict[str, str]:
    """Recursively add the shared CTEs that ``sql`` uses to ``ctes``, in dependency order."""
    uses_match = _USES_PATTERN.match(sql)
    for cte_name in uses_match.group(1).split(", ") if uses_match else []:
        if cte_name not in ctes:
            cte_sql = (_SQL_DIR / "shared" / f"{cte_name}.sql").read_text(
                encoding="utf-8"
            )
            _collect_ctes(cte_sql, ctes)[cte_name] = cte_sql
    return ctes
