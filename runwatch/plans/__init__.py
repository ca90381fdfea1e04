"""Named queries that run each job, stream, report and model against a folder of input tables.

Every query is a function of ``(spark, folder)`` that returns a DataFrame. The folder is never modified:
jobs write to copies in the session's checkpoint directory.

Where a query can be expressed in plain SQL, ``sql/<query>.sql`` holds a straightforward DuckDB reference
implementation, intended for small tables only. The tests compare the two results.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from runwatch.plans import (
    completion,
    dependencies,
    failures,
    history,
    learning,
    ledgers,
    mapping,
    outbox,
    reliability,
    stages,
    streams,
)

QUERY_MODULES = (
    failures,
    completion,
    history,
    mapping,
    ledgers,
    outbox,
    reliability,
    dependencies,
    streams,
    learning,
    stages,
)
_SQL_DIR = resources.files(__name__) / "sql"


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }


def load_equivalent_sql(query_name: str) -> str | None:
    """Load a query's equivalent DuckDB statement over the input tables, or return None if it has none."""
    sql_file = _SQL_DIR / f"{query_name}.sql"
    return with_shared_ctes(sql_file.read_text("utf-8")) if sql_file.is_file() else None


def with_shared_ctes(statement: str) -> str:
    ctes = (_SQL_DIR / "shared_terms.sql").read_text("utf-8")
    return f"{ctes}SELECT * FROM (\n{statement}\n)"
