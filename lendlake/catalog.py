"""Catalog of queries and jobs that can be run by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

_PACKAGES = ("jobs", "streaming", "plans", "listings", "models")


def all_queries() -> dict[str, Query]:
    """Return the public functions that require only `spark` and `source`, keyed by name."""
    queries = {}
    for package in (import_module(f"lendlake.{name}") for name in _PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                import_module(module_info.name), _is_query
            ):
                if function.__module__ == module_info.name:
                    queries[name] = function
    return queries


def get_equivalent_sql(query: Query) -> str | None:
    """Return the DuckDB SQL equivalent of a query with default arguments, or None if missing.

    Each `-- include: name` line in the SQL file expands to the shared fragment `sql/name.sql`.
    """
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package) / "sql" / f"{query.__name__}.sql"
    if not sql_file.is_file():
        return None
    return "".join(map(_expand, sql_file.read_text("utf-8").splitlines(keepends=True)))


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    parameters = inspect.signature(member).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "source"]


def _expand(line: str) -> str:
    directive, _, name = line.strip().partition(": ")
    if directive != "-- include":
        return line
    return (resources.files("lendlake") / "sql" / f"{name}.sql").read_text("utf-8")
