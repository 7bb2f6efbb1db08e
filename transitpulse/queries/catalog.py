"""Look up queries and their equivalent SQL by name."""

import inspect
from collections.abc import Callable
from importlib import resources
from string import Template

from pyspark.sql import DataFrame, SparkSession

from transitpulse.queries import (
    activity,
    delays,
    documents,
    estimates,
    ingestion,
    points,
    streams,
    volume,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (ingestion, volume, documents, activity, delays, points, streams, estimates)
_SQL_FOLDER = resources.files(__package__) / "sql"


def get_all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_equivalent_sql() -> dict[str, str]:
    """Return DuckDB SQL that reproduces each exact query's result independently of Spark.

    In the SQL files, a `$name` placeholder expands to the contents of `shared/name.sql`.
    """
    files = sorted(
        (file for file in _SQL_FOLDER.iterdir() if file.is_file()),
        key=lambda file: file.name,
    )
    return {
        file.name.removesuffix(".sql"): _expand_sql_template(
            file.read_text(encoding="utf-8")
        )
        for file in files
    }


def _expand_sql_template(sql: str) -> str:
    template = Template(sql.strip())
    includes = {
        name: _SQL_FOLDER / "shared" / f"{name}.sql"
        for name in template.get_identifiers()
    }
    return template.safe_substitute(
        {
            name: _expand_sql_template(file.read_text(encoding="utf-8"))
            for name, file in includes.items()
        }
    )
