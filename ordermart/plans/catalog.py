"""Discover this package's queries and their reference SQL, keyed by name."""

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

from ordermart import plans

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each topic package's `queries` module, keyed by name."""
    queries = {}
    for topic in _list_topic_packages():
        module = import_module(f"{topic}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return queries


def load_all_sql() -> dict[str, str]:
    """Load all available reference SQL as complete DuckDB statements over views named `raw_<table>`."""
    return {
        name: statement
        for topic in _list_topic_packages()
        for name, statement in load_package_sql(topic).items()
    }


def load_package_sql(package: str) -> dict[str, str]:
    """Load a package's `.sql` files, prepending the shared CTEs from `base_tables.sql` to each."""
    base_ctes = (resources.files(plans) / "base_tables.sql").read_text("utf-8").rstrip()
    statements = {}
    for file in resources.files(package).iterdir():
        if file.name.endswith(".sql"):
            query = re.sub(
                r"^WITH\b", ",", file.read_text("utf-8"), count=1, flags=re.MULTILINE
            )
            statements[file.name.removesuffix(".sql")] = f"{base_ctes}\n{query}"
    return statements


def _list_topic_packages() -> list[str]:
    return [
        module.name
        for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
        if module.ispkg
    ]
