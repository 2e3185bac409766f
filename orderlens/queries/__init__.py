"""Registry of all jobs and reports, each exposed as a function of ``(spark, data_dir)``.

``data_dir`` holds the input tables as ``NAME.parquet`` and is treated as read-only. Queries that
write tables use a new scratch warehouse, so they act as an end-to-end dry run on real data.
"""

from collections.abc import Callable
from importlib.resources import files
from inspect import getmembers, isfunction
from string import Template

from pyspark.sql import DataFrame, SparkSession

from orderlens.queries import (
    cities,
    cleaning,
    estimates,
    jobs,
    live,
    profiling,
    quality,
    sales,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (jobs, cleaning, profiling, quality, cities, sales, live, estimates)


def get_all_queries() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    return {
        name: query
        for module in TOPICS
        for name, query in getmembers(module, isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def get_equivalent_sql(name: str) -> str | None:
    """Return the DuckDB statement equivalent to the named query, or None if there is none.

    The statements are written independently of the Spark code to cross-check it. In the SQL files,
    ``${other}`` expands to the statement in ``other.sql``.
    """
    sql_file = files(__name__) / "sql" / f"{name}.sql"
    if not sql_file.is_file():
        return None
    template = Template(sql_file.read_text(encoding="utf-8").strip())
    subqueries = {key: get_equivalent_sql(key) for key in template.get_identifiers()}
    return template.safe_substitute(subqueries)
