"""Registry of named queries: all public `(spark, data_dir)` functions in the query modules."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

_MODULES = (
    "plans.queries",
    "plans.steps",
    "ingest.queries",
    "quality.queries",
    "analytics.queries",
    "tracking.queries",
    "models.queries",
    "streaming.queries",
)
_INCLUDE = re.compile(r"\{\{(\w+)/(\w+)\}\}")


def get_named_queries() -> dict[str, Query]:
    """Return the query functions keyed by name, in definition order."""
    modules = [import_module(f"tarebook.{name}") for name in _MODULES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_reference_sql(query: Query) -> str | None:
    """Return a query's reference DuckDB SQL over the input tables, or None if it has none.

    The SQL is stored in the `sql` directory next to the query module and shares no code with it,
    so tests use it as an independent oracle. `{{package/name}}` includes another SQL file as a
    subquery.
    """
    if not query.__module__.startswith("tarebook."):
        return None
    package = query.__module__.split(".")[1]
    return (
        _load_sql(package, query.__name__)
        if _file(package, query.__name__).is_file()
        else None
    )


def _file(package: str, name: str):
    return resources.files(f"tarebook.{package}") / "sql" / f"{name}.sql"


def _load_sql(package: str, name: str) -> str:
    sql = _file(package, name).read_text("utf-8")
    return _INCLUDE.sub(lambda match: f"(\n{_load_sql(*match.groups())})", sql)
