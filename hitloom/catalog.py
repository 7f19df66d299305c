"""Registry of built-in queries and the reference SQL that defines their expected results."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

_ROOT = Path(__file__).parent
_QUERY_MODULES = (
    "operators.ingest",
    "operators.traffic",
    "operators.events",
    "operators.visitors",
    "operators.properties",
    "operators.behavior",
    "operators.revenue",
    "operators.vitals",
    "operators.heatmaps",
    "operators.replays",
    "operators.maintenance",
    "operators.outage",
    "streaming",
)


def get_builtin_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public query functions, whose first parameters are ``spark, folder``, by name."""
    return {
        name: function
        for package in _QUERY_MODULES
        for name, function in vars(import_module(f"hitloom.{package}.queries")).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }


def list_sql_queries() -> list[str]:
    """Return the names of the built-in queries that have a reference SQL file."""
    sql_names = {path.stem for path in _ROOT.rglob("*.sql")}
    return [name for name in get_builtin_queries() if name in sql_names]


def load_sql(name: str) -> str:
    """Load DuckDB SQL from ``<name>.sql``, expanding each ``{{other}}`` into a subquery."""
    (path,) = _ROOT.rglob(f"{name}.sql")
    template = path.read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", template)
