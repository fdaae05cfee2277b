"""Reference implementations of the jobs in DuckDB SQL, written for clarity rather than scale.

They document each job's output and give the tests an independent implementation to compare against. A query
reads the fleet's tables by name, and can reference any other query in this package by its file name.

DuckDB optimises away a range predicate that Parquet statistics appear to decide, even though those statistics
exclude NaN. Some range predicates therefore include an ``isfinite`` check that looks redundant.
"""

import re
from importlib.resources import files


def build_query(name: str) -> str:
    """Build a job's SQL query, with its dependencies prepended as CTEs."""
    sql_by_name = {
        path.name.removesuffix(".sql"): path.read_text() for path in _list_sql_files()
    }
    ctes = [
        f"{cte_name} AS MATERIALIZED (\n{sql_by_name[cte_name]})"
        for cte_name in _resolve_dependency_order(name, sql_by_name)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def names() -> list[str]:
    """Return the sorted names of the queries in this package."""
    return sorted(path.name.removesuffix(".sql") for path in _list_sql_files())


def _list_sql_files() -> list:
    return [path for path in files(__name__).iterdir() if path.name.endswith(".sql")]


def _resolve_dependency_order(name: str, sql_by_name: dict[str, str]) -> list[str]:
    sources = [
        source
        for source in re.findall(r"(?:FROM|JOIN) (\w+)", sql_by_name[name])
        if source in sql_by_name
    ]
    dependencies = [
        dependency
        for source in sources
        for dependency in _resolve_dependency_order(source, sql_by_name)
    ]
    return list(dict.fromkeys([*dependencies, name]))
