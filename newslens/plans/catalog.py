"""Lookup of predefined queries and their SQL definitions by name."""

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

from newslens import plans

Query = Callable[[SparkSession, str], DataFrame]

_INCLUDE_PATTERN = re.compile(r"^-- include (\w+)", re.MULTILINE)


def all_queries() -> dict[str, Query]:
    """Discover all public query functions and return them keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        if module_info.ispkg:
            module = import_module(f"{plans.__name__}.{module_info.name}.queries")
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module.__name__ and not name.startswith("_"):
                    queries[name] = function
    return queries


def load_sql_definition(query: Query) -> str | None:
    """Return the DuckDB SQL equivalent of `query`, or None if it has no SQL definition.

    The SQL runs against views of the data directory's tables. Each "-- include NAME" line is
    replaced with the common table expressions in `shared_sql/NAME.sql`.
    """
    package = query.__module__.rpartition(".")[0]
    sql_file = resources.files(package) / f"{query.__name__}.sql" if package else None
    if not (sql_file and sql_file.is_file()):
        return None
    shared_dir = resources.files(plans) / "shared_sql"
    return _INCLUDE_PATTERN.sub(
        lambda match: (shared_dir / f"{match[1]}.sql").read_text("utf-8").rstrip(),
        sql_file.read_text("utf-8"),
    )
