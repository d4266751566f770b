"""Look up the predefined queries and their SQL statements by name."""

import importlib
import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PLANS_DIR = Path(__file__).parent


def discover_queries() -> dict[str, Query]:
    """Return every public function defined in the ``queries`` modules, keyed by name."""
    subpackages = sorted(path.parent.name for path in _PLANS_DIR.glob("*/queries.py"))
    modules = [
        importlib.import_module(f"{__package__}.{subpackage}.queries")
        for subpackage in subpackages
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    """Return whether the query ``name`` has an equivalent SQL file."""
    return any(_PLANS_DIR.glob(f"*/{name}.sql"))


def load_sql(name: str) -> str:
    """Load the DuckDB statement ``name``, recursively replacing each ``${other}`` with the statement it names."""
    (path,) = _PLANS_DIR.glob(f"*/{name}.sql")
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: load_sql(match[1]),
        path.read_text(encoding="utf-8"),
    )
