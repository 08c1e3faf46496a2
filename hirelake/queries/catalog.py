"""Registry of queries by name, with their equivalent reference SQL."""

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib.resources import files

from pyspark.sql import DataFrame

from hirelake.queries import (
    analysis,
    landing,
    loading,
    market,
    modelling,
    monitoring,
    quality,
    serving,
    staging,
    streams,
)

MODULES = (
    landing,
    loading,
    modelling,
    staging,
    quality,
    monitoring,
    market,
    analysis,
    serving,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

# These queries do not need a data directory when given a warehouse.
STORED_QUERIES = {"warehouse_table_counts"} | {
    name
    for name in QUERIES
    if any(name in vars(m) for m in (monitoring, market, analysis))
}

_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    sql_dir = files("hirelake.queries") / "sql"
    return {
        f.name.removesuffix(".sql"): f.read_text(encoding="utf-8")
        for f in sql_dir.iterdir()
    }


def has_sql(name: str) -> bool:
    return name in _load_statements()


def get_sql(name: str) -> str:
    """Return a single DuckDB statement that reproduces the query from the source tables."""
    return inline_sql_dependencies(_load_statements()[name])


def inline_sql_dependencies(statement: str) -> str:
    """Prepend the ``sql/`` files named in the statement's ``-- uses: a, b`` directive as CTEs."""
    ctes = [
        f"{name} AS (\n{_load_statements()[name]})"
        for name in _resolve_dependencies(statement)
    ]
    with_clause = "WITH " + ",\n".join(ctes) + "\n" if ctes else ""
    return f"{with_clause}SELECT * FROM (\n{statement})"


def _resolve_dependencies(statement: str) -> list[str]:
    direct = [
        name for line in _USES_DIRECTIVE.findall(statement) for name in line.split(", ")
    ]
    transitive = [
        dep
        for name in direct
        for dep in _resolve_dependencies(_load_statements()[name])
    ]
    return list(dict.fromkeys(transitive + direct))
